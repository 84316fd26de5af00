"""Jobs that import another system's CSV extracts into a stored warehouse, mapping source IDs to surrogate keys."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginrisk.functions.columns import all_not_null
from loginrisk.operators import imports
from loginrisk.operators.imports import RECORD_POSITION_COLUMNS
from loginrisk.operators.ranking import get_max_key
from loginrisk.plans import derived
from loginrisk.plans.loading import read_records
from loginrisk.schema import DIMENSIONS, LANDING_LINES, LOGINS, WAREHOUSE_TABLES
from loginrisk.sources.landing import filter_malformed_records
from loginrisk.sources.scratch import materialize
from loginrisk.sources.store import Store, StoredTable, TableWrite
from loginrisk.sources.stored_warehouse import to_stored_table, open_working_copy

ID_MAP = StoredTable(
    "source_id_map",
    key=("source", "load_no", "table_name", "source_id", "warehouse_id"),
)
IMPORTED_LOGINS = StoredTable("imported_logins")
QUARANTINE = StoredTable(
    "import_quarantine", key=("source", "table_name", *RECORD_POSITION_COLUMNS)
)


def assign_dimension_keys(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    source: str = "extract",
    load_time: datetime | None = None,
) -> DataFrame:
    """Match extracted users, devices, locations and applications to existing rows, and assign keys to new ones."""
    store = open_working_copy(spark, data_dir, target, *DIMENSIONS)
    records = materialize(read_records(spark, data_dir))
    outcomes, writes = _register_dimensions(
        store, records, source, load_time or datetime.now()
    )
    store.commit(
        *writes,
        _quarantine_records(records, outcomes.filter("outcome = 'rejected'"), source),
    )
    return outcomes.select(
        "line_id", "load_no", "table_name", "source_id", "outcome", "warehouse_id"
    )


def source_login_import(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    source: str = "extract",
    load_time: datetime | None = None,
) -> DataFrame:
    """Import the extracted logins and their new dimension rows, and return each login record's outcome.

    All writes are committed atomically. ``source`` names the system whose IDs the extracts use; logins already
    imported from that system are skipped.
    """
    store = open_working_copy(spark, data_dir, target, *WAREHOUSE_TABLES)
    load_time = load_time or datetime.now()
    records = materialize(read_records(spark, data_dir))
    dimension_outcomes, writes = _register_dimensions(store, records, source, load_time)
    mapped_logins = materialize(
        imports.map_login_dimension_keys(records, dimension_outcomes, load_time)
    )

    def read_imported_logins() -> DataFrame | None:
        return (
            store.read(IMPORTED_LOGINS).filter(F.col("source") == source)
            if store.has(IMPORTED_LOGINS)
            else None
        )

    max_key = get_max_key(LOGINS.key, store.read(to_stored_table(LOGINS)))
    keyed = materialize(
        imports.assign_new_login_keys(
            mapped_logins, read_imported_logins(), max_key
        ).withColumn("source", F.lit(source))
    )
    invalid = mapped_logins.filter(all_not_null("problem")).select(
        *RECORD_POSITION_COLUMNS,
        F.lit(LOGINS.name).alias("table_name"),
        F.col("problem").alias("outcome"),
    )
    rejected = invalid.unionByName(
        dimension_outcomes.filter("outcome = 'rejected'").select(*invalid.columns)
    )
    new_logins = imports.get_import_outcomes(mapped_logins, keyed).filter(
        "outcome = 'imported'"
    )
    writes += [
        IMPORTED_LOGINS.append(keyed),
        _quarantine_records(records, rejected, source),
    ]
    derived.commit_logins(store, new_logins, *writes)
    return imports.get_import_outcomes(mapped_logins, read_imported_logins()).select(
        "line_id", "load_no", "source_event_id", "outcome", *LOGINS.columns
    )


def _register_dimensions(
    store: Store, records: DataFrame, source: str, load_time: datetime
) -> tuple[DataFrame, list[TableWrite]]:
    """Return each dimension record's outcome, plus the writes for the new rows and the ID mapping."""
    outcome_dfs, writes = [], []
    for table in DIMENSIONS:
        matched = materialize(
            imports.match_dimension_records(
                records, table, store.read(to_stored_table(table)), load_time
            )
        )
        inserted = matched.filter("outcome = 'inserted'").withColumn(
            table.key, F.col("warehouse_id")
        )
        writes.append(to_stored_table(table).append(inserted.select(*table.columns)))
        source_id = F.col(table.key).alias("source_id")
        outcome_dfs.append(
            matched.select(
                *RECORD_POSITION_COLUMNS,
                "table_name",
                source_id,
                "outcome",
                "warehouse_id",
            )
        )
    outcomes = reduce(DataFrame.unionByName, outcome_dfs)
    id_map = (
        outcomes.withColumn("source", F.lit(source))
        .select(*ID_MAP.key)
        .dropna()
        .distinct()
    )
    return outcomes, [*writes, ID_MAP.upsert(id_map)]


def _quarantine_records(
    records: DataFrame, rejected: DataFrame, source: str
) -> TableWrite:
    reasons = rejected.select(
        "table_name", *RECORD_POSITION_COLUMNS, F.col("outcome").alias("reason")
    )
    invalid = records.select(*LANDING_LINES.columns).join(
        reasons, ["table_name", *RECORD_POSITION_COLUMNS]
    )
    return QUARANTINE.upsert(
        filter_malformed_records(records)
        .unionByName(invalid)
        .withColumn("source", F.lit(source))
    )
