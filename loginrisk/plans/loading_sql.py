"""Reference DuckDB SQL for the loading jobs. Tests compare the Spark output against these queries."""

from __future__ import annotations

from loginrisk.plans.scoring_sql import (
    REASONS,
    SCORED,
    build_enriched_logins_sql,
    build_queue_sql,
    build_scores_sql,
)
from loginrisk.schema import (
    DIMENSIONS,
    ID_TYPE,
    LOGINS,
    TEXT_TYPE,
    TIME,
    WAREHOUSE_TABLES,
    Field,
    Table,
)

_SCHEMA_VALUES = ", ".join(
    f"('{t.name}', '{f.name}', '{f.type}', {f.max_length or 'NULL'}, {f.name == t.key}, {f.required}, {f.unique})"
    for t in WAREHOUSE_TABLES
    for f in t.fields
)

# ``judged`` has one row per record, with a reject reason if it is malformed.
# ``cells`` has one row per well-formed record and column.
PARSED_CTES = f"""
    declared(table_name, column_name, kind, max_length, is_key, is_required, is_unique) AS (VALUES {_SCHEMA_VALUES}),
    split AS (
        SELECT *, if(
            regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",]*))+'),
            list_transform(
                regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^",]*)', 1),
                lambda f: nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '')
            ), NULL) AS parts
        FROM landing_lines SEMI JOIN declared USING (table_name)
    ),
    headers AS (
        SELECT load_no, table_name, file_name, line_id AS header_id, parts AS names,
            (SELECT count(*) FROM declared d WHERE d.table_name = h.table_name AND list_contains(parts, column_name))
                = len(parts) AS usable
        FROM (FROM split QUALIFY line_id = min(line_id) OVER (PARTITION BY load_no, table_name, file_name)) h
    ),
    bound AS (
        SELECT *, parts[list_position(names, column_name)] AS field_text
        FROM split JOIN headers USING (load_no, table_name, file_name) JOIN declared USING (table_name)
        WHERE line_id > header_id AND line <> ''
    ),
    judged AS (
        SELECT line_id, load_no, table_name, file_name, line, CASE
            WHEN bool_and(usable) IS NOT TRUE THEN 'header'
            WHEN bool_and(len(parts) = len(names)) IS NOT TRUE THEN 'shape'
            WHEN NOT bool_and(field_text IS NULL OR CASE kind
                WHEN 'string' THEN true
                WHEN 'bigint' THEN regexp_full_match(field_text, '-?[0-9]{{1,18}}')
                WHEN 'timestamp_ntz' THEN field_text >= '0001' AND field_text
                    IS NOT DISTINCT FROM strftime(TRY_CAST(field_text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')
                    AND length(field_text) = 19
                ELSE regexp_full_match(field_text, '-?[0-9]{{1,18}}([.][0-9]+)?') END) THEN 'type'
        END AS reason
        FROM bound GROUP BY line_id, load_no, table_name, file_name, line
    ),
    cells AS (FROM bound SEMI JOIN (FROM judged WHERE reason IS NULL) USING (line_id))"""

_PRIMARY_KEY_CHECK = """
    SELECT load_no, table_name, TRY_CAST(field_text AS BIGINT) AS key_value, count(*) AS records,
        min(line_id) AS first_line_id
    FROM cells WHERE is_key GROUP BY 1, 2, 3 HAVING count(*) > 1 OR key_value IS NULL"""

_UNIQUE_CHECK = """
    SELECT n.load_no, n.table_name, n.field_text AS repeated_name, count(*) AS records,
        count(DISTINCT TRY_CAST(k.field_text AS BIGINT)) AS distinct_ids, min(line_id) AS first_line_id
    FROM cells n JOIN cells k USING (line_id)
    WHERE n.is_unique AND k.is_key AND n.field_text IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) > 1"""

_NOT_NULL_CHECK = """
    SELECT load_no, table_name, column_name, count(line_id) AS records,
        count(line_id) - count(field_text) AS null_records
    FROM (
        SELECT table_name, column_name, unnest((SELECT list(DISTINCT load_no) FROM landing_lines)) AS load_no
        FROM declared WHERE is_required
    )
    LEFT JOIN cells USING (load_no, table_name, column_name) GROUP BY 1, 2, 3"""

_FOREIGN_KEY_CHECK = """
    SELECT load_no, column_name, TRY_CAST(field_text AS BIGINT) AS missing_id, count(*) AS records,
        min(line_id) AS first_line_id
    FROM cells f
    WHERE kind = 'bigint' AND NOT is_key AND field_text IS NOT NULL AND NOT EXISTS (
        FROM cells d WHERE d.is_key AND d.load_no = f.load_no AND d.column_name = f.column_name
            AND TRY_CAST(d.field_text AS BIGINT) = TRY_CAST(f.field_text AS BIGINT)
    )
    GROUP BY 1, 2, 3"""

BOUNDS_CHECK = """
    SELECT line_id, column_name, load_no, table_name, if(kind = 'string', 'too_long', 'overflow') AS problem, field_text
    FROM cells
    WHERE length(field_text) > max_length
        OR (kind = 'decimal(9,6)' AND abs(TRY_CAST(field_text AS DECIMAL(30, 6))) >= 1000)"""


def build_typed_records_sql(table: Table) -> str:
    columns = ", ".join(
        f"TRY_CAST(max(field_text) FILTER (column_name = '{f.name}') AS {f.type.removesuffix('_ntz')}) AS {f.name}"
        for f in table.fields
    )
    return f"SELECT line_id, load_no, {columns} FROM cells WHERE table_name = '{table.name}' GROUP BY 1, 2"


MALFORMED_RECORDS = f"WITH {PARSED_CTES} FROM judged WHERE reason IS NOT NULL"
TYPED_LOGINS = f"WITH {PARSED_CTES} {build_typed_records_sql(LOGINS)}"
PRIMARY_KEY_VIOLATIONS = f"WITH {PARSED_CTES} {_PRIMARY_KEY_CHECK}"
UNIQUE_VIOLATIONS = f"WITH {PARSED_CTES} {_UNIQUE_CHECK}"
REQUIRED_NULL_COUNTS = f"WITH {PARSED_CTES} {_NOT_NULL_CHECK}"
FOREIGN_KEY_VIOLATIONS = f"WITH {PARSED_CTES} {_FOREIGN_KEY_CHECK}"
VALUES_OUT_OF_BOUNDS = f"WITH {PARSED_CTES} {BOUNDS_CHECK}"

REGISTRATION_TIMES = f"""
    WITH {PARSED_CTES}
    SELECT line_id, t.load_no, t.table_name, TRY_CAST(k.field_text AS BIGINT) AS row_id,
        TRY_CAST(if(list_contains(t.names, t.column_name), t.field_text, '2025-06-15 00:00:00') AS TIMESTAMP)
            AS registered_at,
        NOT list_contains(t.names, t.column_name) AS defaulted
    FROM cells t JOIN cells k USING (line_id) WHERE t.column_name IN ('created_at', 'first_seen') AND k.is_key"""

_ACCEPTED_LOADS_CTE = f"""
    accepted_loads AS (
        SELECT load_no FROM landing_lines SEMI JOIN declared USING (table_name)
        GROUP BY load_no HAVING count(DISTINCT table_name) = {len(WAREHOUSE_TABLES)}
        EXCEPT SELECT load_no FROM judged WHERE reason IS NOT NULL
        EXCEPT SELECT load_no FROM ({_NOT_NULL_CHECK}) WHERE null_records > 0
        {" ".join(f"EXCEPT SELECT load_no FROM ({check})" for check in (_PRIMARY_KEY_CHECK, _UNIQUE_CHECK, _FOREIGN_KEY_CHECK, BOUNDS_CHECK))}
    )"""

RELOAD_COUNTS = f"""
    WITH {PARSED_CTES}, {_ACCEPTED_LOADS_CTE},
    offers AS (
        SELECT load_no, table_name, count(line_id) AS offered_rows, load_no IN (FROM accepted_loads) AS accepted
        FROM (
            SELECT table_name, unnest((SELECT list(DISTINCT load_no) FROM landing_lines)) AS load_no
            FROM declared WHERE is_key
        )
        LEFT JOIN judged USING (load_no, table_name) GROUP BY 1, 2
    )
    SELECT *, coalesce(
        last_value(if(accepted, offered_rows, NULL) IGNORE NULLS) OVER (PARTITION BY table_name ORDER BY load_no), 0
    ) AS stored_rows
    FROM offers"""

_LOADED_TABLE_CTES = ", ".join(
    f"loaded_{table.name} AS ({build_typed_records_sql(table)} HAVING load_no = (SELECT max(load_no) FROM accepted_loads))"
    for table in WAREHOUSE_TABLES
)

LATEST_LOAD_QUEUE = f"""
    WITH {PARSED_CTES}, {_ACCEPTED_LOADS_CTE}, {_LOADED_TABLE_CTES}
    SELECT * EXCLUDE (event_id) FROM ({build_queue_sql(build_scores_sql(build_enriched_logins_sql("loaded_fact_login_events", "loaded_")))})"""

ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{table.name}' AS table_name, count(*) AS row_count FROM {table.name}"
    for table in WAREHOUSE_TABLES
)

COLUMN_PROFILES = " UNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
        count(*) FILTER ({name} IS NULL) AS null_count, count(DISTINCT {name}) AS distinct_count FROM {table.name}"""
    for table in WAREHOUSE_TABLES
    for name in table.columns
)


def _build_csv_field_sql(field: Field) -> str:
    name = field.name
    quoted = f"""if(regexp_matches({name}, '[,"\\r\\n]'), '"' || replace({name}, '"', '""') || '"', {name})"""
    formatted = {TEXT_TYPE: quoted, TIME: f"strftime({name}, '%Y-%m-%d %H:%M:%S')"}.get(
        field.type, f"{name}::VARCHAR"
    )
    return f"coalesce({formatted}, '')"


def _build_reject_reason_sql(table: Table) -> str:
    malformed_templates = {
        TEXT_TYPE: "regexp_matches({}, '[\\r\\n]')",
        ID_TYPE: "{} NOT BETWEEN -999999999999999999 AND 999999999999999999",
        TIME: "year({}) NOT BETWEEN 1 AND 9999",
    }
    duplicate_template = "{0} IN (SELECT {0} FROM {1} GROUP BY 1 HAVING count(*) > 1)"
    constraint_checks = [
        f"coalesce({f.name}::VARCHAR, '') = ''" for f in table.fields if f.required
    ]
    constraint_checks += [
        f"length({f.name}) > {f.max_length}" for f in table.fields if f.max_length
    ]
    constraint_checks += [
        duplicate_template.format(f.name, table.name) for f in table.fields if f.unique
    ]
    foreign_key_checks = [
        f"{dim.key} IS NOT NULL AND {dim.key} NOT IN (SELECT {dim.key} FROM {dim.name} WHERE {_build_reject_reason_sql(dim)} IS NULL)"
        for dim in DIMENSIONS
        if table == LOGINS
    ]
    return f"""CASE
        WHEN {" OR ".join(malformed_templates.get(f.type, "false").format(f.name) for f in table.fields)} THEN 'unreadable'
        WHEN {" OR ".join(constraint_checks)} THEN 'constraint'
        WHEN {" OR ".join(foreign_key_checks) or "false"} THEN 'reference' END"""


EXPORTED_RECORDS = " UNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, {table.key} AS row_id,
        concat_ws(',', {", ".join(map(_build_csv_field_sql, table.fields))}) AS record, {_build_reject_reason_sql(table)} AS set_aside
    FROM {table.name}""" for table in WAREHOUSE_TABLES
)

DELIVERED_SCORES = f"""
    SELECT event_id, username, event_timestamp, composite_score, risk_tier, coalesce({REASONS}, '') AS reasons,
        priority_rank
    FROM {SCORED} LEFT JOIN (SELECT event_id, priority_rank FROM ({build_queue_sql(SCORED)})) USING (event_id)"""

ALL_LOGINS = f"SELECT {', '.join(LOGINS.columns)} FROM fact_login_events"
