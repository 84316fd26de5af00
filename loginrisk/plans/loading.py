"""Full-load jobs: validate CSV extracts, reload the warehouse from them, and export it."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from loginrisk.operators import quality
from loginrisk.operators.rules import build_reasons, standard_rules
from loginrisk.operators.scoring import VIEW_COLUMNS, score_logins
from loginrisk.operators.triage import QUEUE_LENGTH, build_queue
from loginrisk.plans.views import publish_view, query_warehouse
from loginrisk.schema import LANDING_LINES, LOGINS, WAREHOUSE_TABLES, Field, Table
from loginrisk.settings import DEFAULT_SETTINGS, ScoringSettings
from loginrisk.sources import landing
from loginrisk.sources.database import Database, get_configured_database
from loginrisk.sources.export import (
    get_latest_export_path,
    export_csv,
    read_exported_records,
)
from loginrisk.sources.files import Folder
from loginrisk.sources.scratch import materialize, temporary_scratch
from loginrisk.sources.store import Store, StoredTable, open_store
from loginrisk.sources.stored_warehouse import (
    create_warehouse,
    open_warehouse,
    replace_warehouse,
    read_stored_warehouse,
)
from loginrisk.sources.tables import Warehouse, read_table

log = logging.getLogger(__name__)

# Dry runs use a fixed load time so that their results are reproducible.
DRY_RUN_LOAD_TIME = datetime(2025, 6, 15)

MALFORMED_RECORDS = StoredTable("unreadable_records")
VIOLATIONS = StoredTable("violations")
LOAD_COUNTS = StoredTable("load_counts")
STAGED_LOGINS = StoredTable("staged_logins")
QUEUE = StoredTable("priority_queue")


@dataclass(frozen=True)
class LoadReport:
    """The result of a load.

    ``problems`` has one row per table and violation type; ``counts`` has the input and stored row counts.
    """

    problems: list[Row]
    counts: DataFrame

    @property
    def accepted(self) -> bool:
        return not self.problems


def reload_from_csv(
    spark: SparkSession,
    csv_folder: str,
    target: str,
    load_no: int = 1,
    load_time: datetime | None = None,
    ignore_other_files: bool = False,
) -> LoadReport:
    """Replace the five tables at ``target`` with a CSV extract if the entire extract passes validation.

    Every table must have a file. Every CSV file must match a table unless ``ignore_other_files`` is set. A rejected
    or interrupted load leaves the stored tables unchanged. The load's malformed records, violations and row counts
    are written to the store at ``<target>/last_load``.
    """
    folder = get_latest_export_path(spark, csv_folder) or csv_folder
    tables, unmatched_files = landing.list_files(spark, folder)
    with temporary_scratch():
        records = landing.read_csv_folder(spark, folder, load_no)
        return _reload(
            Store(spark, target),
            records,
            tables,
            [] if ignore_other_files else unmatched_files,
            load_no,
            load_time,
        )


def _reload(
    store: Store,
    records: DataFrame,
    tables: set[str],
    unmatched_files: list[str],
    load_no: int,
    load_time: datetime | None,
) -> LoadReport:
    """Validate one load and replace the warehouse if there are no violations.

    ``tables`` names the tables that have a file. Unmatched files are reported with their path as the table name.
    """
    spark = store.spark
    audit_store = Store(store.spark, f"{store.root}/last_load")
    create_warehouse(store)
    with temporary_scratch():
        records = materialize(
            records.withColumn("line", F.when(F.isnotnull("reason"), F.col("line")))
        )
        violations = quality.summarize_violations(records)
        file_violations = [
            (load_no, table.name, "no_file", 0)
            for table in WAREHOUSE_TABLES
            if table.name not in tables
        ]
        file_violations += [
            (load_no, path, "unmatched_file", 0) for path in unmatched_files
        ]
        if file_violations:
            violations = violations.union(
                spark.createDataFrame(file_violations, violations.schema)
            )
        audit_store.commit(
            MALFORMED_RECORDS.replace(landing.filter_malformed_records(records)),
            VIOLATIONS.replace(violations),
            drop_others=True,
        )
        problems = sorted(audit_store.read(VIOLATIONS).collect())
        if problems:
            summary = ", ".join(
                f"{row.table_name}: {row.problem} ({row.records})" for row in problems
            )
            log.warning("Load %s into %s is rejected. %s", load_no, store.root, summary)
        else:
            load_time = load_time or datetime.now()
            replace_warehouse(
                store,
                Warehouse.of(
                    lambda table: landing.to_typed_rows(records, table, load_time)
                ),
            )

        counts = (
            quality.count_table_rows(read_stored_warehouse(store))
            .join(records.groupBy("table_name").count(), "table_name", "left")
            .select(
                F.lit(load_no).alias("load_no"),
                "table_name",
                F.coalesce("count", F.lit(0)).alias("offered_rows"),
                F.lit(not problems).alias("accepted"),
                F.col("row_count").alias("stored_rows"),
            )
        )
        return LoadReport(problems, audit_store.save(LOAD_COUNTS, counts))


def _has_landing_lines(spark: SparkSession, data_dir: str) -> bool:
    return Folder(spark, data_dir).exists(f"{LANDING_LINES.name}.parquet")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read records from the folder's landing lines table, falling back to its CSV files.

    Raises ``ValueError`` if a CSV file does not match a warehouse table.
    """
    if _has_landing_lines(spark, folder):
        return landing.read_landing_lines(read_table(spark, folder, LANDING_LINES))
    folder = get_latest_export_path(spark, folder) or folder
    _, unmatched_files = landing.list_files(spark, folder)
    if unmatched_files:
        raise ValueError(
            f"these files are named after no warehouse table: {', '.join(unmatched_files)}"
        )
    return landing.read_csv_folder(spark, folder)


def warehouse_reload(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    load_time: datetime | None = None,
    strict: bool = False,
    ignore_other_files: bool = False,
) -> DataFrame:
    """Apply each load atomically, in order, and return the input and stored row counts per table.

    Loads come from the folder's landing lines table, falling back to its CSV files. With ``strict``, the job fails
    if the last load is rejected, so that a scheduler can detect stale tables.
    """
    store = open_store(spark, target)
    if _has_landing_lines(spark, data_dir):
        records = read_records(spark, data_dir)
        reports = [
            _reload(
                store,
                records.filter(F.col("load_no") == load_no),
                tables,
                [],
                load_no,
                load_time,
            )
            for load_no, tables in landing.get_tables_by_load(
                read_table(spark, data_dir, LANDING_LINES)
            ).items()
        ]
    else:
        reports = [
            reload_from_csv(
                spark, data_dir, store.root, 1, load_time, ignore_other_files
            )
        ]
    if not reports:
        create_warehouse(store)
        schema = "load_no int, table_name string, offered_rows bigint, accepted boolean, stored_rows bigint"
        return spark.createDataFrame([], schema)
    if strict and not reports[-1].accepted:
        raise ValueError(f"the last load is rejected: {reports[-1].problems}")
    return reduce(DataFrame.unionByName, [report.counts for report in reports])


def csv_to_queue_run(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    length: int = QUEUE_LENGTH,
    settings: ScoringSettings = DEFAULT_SETTINGS,
    strict: bool = False,
    ignore_other_files: bool = False,
) -> DataFrame:
    """Run the pipeline end to end: validate and load CSV extracts, publish the scoring view and save the queue."""
    target = open_store(spark, target).root
    warehouse_reload(
        spark, data_dir, target, strict=strict, ignore_other_files=ignore_other_files
    )
    publish_view(spark, target, settings=settings)
    scores = query_warehouse(spark, target, "SELECT * FROM risk_scores")
    queue = Store(spark, target).save(
        QUEUE, build_queue(scores, length, standard_rules(settings))
    )
    return queue.orderBy("priority_rank", "event_id").drop("event_id")


def csv_rejects(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine malformed CSV records with their reject reason: ``header``, ``shape`` or ``type``."""
    return open_store(spark, target).save(
        MALFORMED_RECORDS,
        landing.filter_malformed_records(read_records(spark, data_dir)),
    )


def csv_typed_logins(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stage well-formed login records cast to their schema types, regardless of each file's column order."""
    return open_store(spark, target).save(
        STAGED_LOGINS, landing.to_typed_rows(read_records(spark, data_dir), LOGINS)
    )


def load_defaults(
    spark: SparkSession, data_dir: str, load_time: datetime | None = None
) -> DataFrame:
    """Return user and device registration times, defaulting to the load time if the file omits that column."""
    return landing.resolve_registration_times(
        read_records(spark, data_dir), load_time or datetime.now()
    )


def rehearse_load_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registration times that a load would assign, using the fixed dry-run load time."""
    return load_defaults(spark, data_dir, DRY_RUN_LOAD_TIME)


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate and null primary keys per load and table."""
    return quality.find_primary_key_violations(read_records(spark, data_dir))


def check_unique_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate usernames, device fingerprints and application names within each load."""
    return quality.find_unique_violations(read_records(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each required column per load."""
    records = read_records(spark, data_dir)
    loads = (
        read_table(spark, data_dir, LANDING_LINES)
        if _has_landing_lines(spark, data_dir)
        else records
    )
    return quality.count_required_nulls(records, loads)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find login foreign keys that have no matching dimension row in the same load."""
    return quality.find_foreign_key_violations(read_records(spark, data_dir))


def check_value_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strings that exceed their column's maximum length and coordinates that overflow their type."""
    return quality.find_out_of_bounds_values(read_records(spark, data_dir))


def warehouse_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each warehouse table's row count from the file footers, as a quick post-load check."""
    return quality.count_table_rows(open_warehouse(spark, data_dir))


def warehouse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every warehouse column with row, null and distinct counts."""
    return quality.profile_columns(open_warehouse(spark, data_dir))


def warehouse_csv_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the warehouse as reloadable CSV files and return the exported and quarantined records."""
    target = open_store(spark, target).root
    log.info(
        "The current export of %s is %s",
        target,
        export_csv(open_warehouse(spark, data_dir), target),
    )
    return read_exported_records(spark, target)


def database_round_trip(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Load the warehouse into a relational database and read the logins back from it."""
    database = database or get_configured_database(spark)
    database.load(open_warehouse(spark, data_dir))
    return database.read(spark, LOGINS)


def score_database(
    spark: SparkSession,
    database: Database,
    length: int = QUEUE_LENGTH,
    settings: ScoringSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Score the warehouse in ``database`` and overwrite its ``risk_scores`` and ``priority_queue`` tables.

    Each source table is read once. Returns the scores read back from the database, joined with their queue rank.
    """
    rules = standard_rules(settings)
    with temporary_scratch():
        warehouse = Warehouse.of(lambda table: materialize(database.read(spark, table)))
        scores = materialize(score_logins(warehouse, settings).select(*VIEW_COLUMNS))
        queue = build_queue(scores, length, rules)
        results = {
            "risk_scores": scores.select("*", build_reasons(rules)),
            "priority_queue": queue.select("event_id", *queue.drop("event_id").columns),
        }
        tables = [
            Table(name, tuple(Field(*column) for column in df.dtypes))
            for name, df in results.items()
        ]
        database.replace(list(zip(tables, results.values())))
    stored_scores, stored_queue = (database.read(spark, table) for table in tables)
    return stored_scores.join(
        stored_queue.select("event_id", "priority_rank"), "event_id", "left"
    ).select(
        "event_id",
        "username",
        "event_timestamp",
        "composite_score",
        "risk_tier",
        "reasons",
        "priority_rank",
    )


def database_scoring_run(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    length: int = QUEUE_LENGTH,
) -> DataFrame:
    """Load the warehouse into a relational database, score that copy, and write the scores and queue back."""
    database = database or get_configured_database(spark)
    database.load(open_warehouse(spark, data_dir))
    return score_database(spark, database, length)
