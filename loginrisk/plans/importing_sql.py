"""DuckDB reference queries for the import jobs. Tests compare the Spark jobs against them."""

from __future__ import annotations

from loginrisk.plans.loading_sql import (
    BOUNDS_CHECK,
    PARSED_CTES,
    build_typed_records_sql,
)
from loginrisk.schema import DIMENSIONS, LOCATIONS, LOGINS, Table


def _build_dimension_keys_sql(table: Table) -> str:
    name_column = table.columns[1]
    natural_key = (
        "row(city, country, latitude, longitude)" if table == LOCATIONS else name_column
    )
    name_is_null = "false" if table == LOCATIONS else f"{name_column} IS NULL"
    return f"""
        SELECT line_id, load_no, '{table.name}' AS table_name, source_id,
            CASE WHEN rejected THEN 'rejected' WHEN known IS NULL AND opening = [load_no, line_id] THEN 'inserted'
                ELSE 'matched' END AS outcome,
            if(rejected, NULL, coalesce(known, (SELECT coalesce(max({table.key}), 0) FROM {table.name})
                + dense_rank() OVER (PARTITION BY rejected, known IS NULL ORDER BY opening))) AS warehouse_id
        FROM (
            SELECT *, min([load_no, line_id]) OVER (PARTITION BY rejected, identity) AS opening
            FROM (
                SELECT line_id, load_no, {table.key} AS source_id, {natural_key} AS identity,
                    {name_is_null} OR line_id IN (SELECT line_id FROM bounds) AS rejected
                FROM ({build_typed_records_sql(table)})
            )
            LEFT JOIN (SELECT {natural_key} AS identity, min({table.key}) AS known FROM {table.name} GROUP BY 1)
            USING (identity)
        )"""


_KEYED = f"{PARSED_CTES}, bounds AS ({BOUNDS_CHECK}), keyed AS ({' UNION ALL '.join(map(_build_dimension_keys_sql, DIMENSIONS))})"

DIMENSION_KEYS = f"WITH {_KEYED} FROM keyed"

_KEY_LOOKUPS = ", ".join(
    f"""(SELECT min(warehouse_id) FROM keyed k WHERE k.load_no = r.load_no AND table_name = '{table.name}'
        AND source_id = r.{table.key} HAVING count(DISTINCT warehouse_id) = 1) AS new_{table.key}"""
    for table in DIMENSIONS
)

IMPORTED_LOGINS = f"""
    WITH {_KEYED},
    checked AS (
        SELECT *, CASE
            WHEN event_id IS NULL OR event_timestamp IS NULL OR login_status IS NULL THEN 'missing_value'
            WHEN line_id IN (SELECT line_id FROM bounds) THEN 'too_long'
            WHEN {" OR ".join(f"({t.key} IS NOT NULL AND new_{t.key} IS NULL)" for t in DIMENSIONS)}
                THEN 'unknown_reference'
        END AS problem
        FROM (SELECT *, {_KEY_LOOKUPS} FROM ({build_typed_records_sql(LOGINS)}) r)
    ),
    decided AS (
        SELECT *, coalesce(problem, if(
            row_number() OVER (PARTITION BY event_id, problem ORDER BY load_no, line_id) = 1, 'imported', 'duplicate'
        )) AS outcome
        FROM checked
    )
    SELECT line_id, load_no, event_id AS source_event_id, outcome,
        if(outcome = 'imported', (SELECT coalesce(max(event_id), 0) FROM fact_login_events)
            + row_number() OVER (PARTITION BY outcome ORDER BY load_no, line_id), NULL) AS event_id,
        {", ".join(f"if(outcome = 'imported', new_{t.key}, NULL) AS {t.key}" for t in DIMENSIONS)},
        event_timestamp, login_status, ip_address
    FROM decided"""
