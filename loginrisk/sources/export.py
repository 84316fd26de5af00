"""Export the warehouse as reloadable UTF-8 CSV files with headers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loginrisk.functions.columns import any_of, all_not_null
from loginrisk.functions.csv_text import format_field, is_malformed, quote
from loginrisk.operators.enrich import with_unmatched_keys
from loginrisk.operators.joins import skew_join
from loginrisk.schema import LOGINS, Table
from loginrisk.sources.landing import read_numbered_lines
from loginrisk.sources.scratch import materialize, temporary_scratch
from loginrisk.sources.store import Store, StoredTable
from loginrisk.sources.tables import Warehouse

REJECTED_ROWS = StoredTable("set_aside")

# Quote only where needed, escape quotes by doubling, preserve whitespace and write timestamps with second precision.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def export_csv(warehouse: Warehouse, target: str) -> str:
    """Write one folder of CSV files per table and return their parent folder.

    Rows that would fail validation on reload go to the ``REJECTED_ROWS`` table in ``target`` instead, with a rejection
    reason. The export replaces the previous one only after all writes complete: a reload from ``target`` reads only
    the folder returned by ``get_latest_export_path``.
    """
    store = Store(warehouse.spark, target)
    folder = store.new_folder("exports")
    with temporary_scratch():
        validated = {
            table: materialize(_with_rejection_reason(df, table))
            for table, df in warehouse.dimensions()
        }
        exported = Warehouse(
            *[df.filter(F.isnull("set_aside")) for df in validated.values()],
            warehouse.logins,
        )
        foreign_key_reason = F.when(F.size("unmatched") > 0, "reference")
        validated[LOGINS] = materialize(
            _with_rejection_reason(
                with_unmatched_keys(exported, null_is_unmatched=False), LOGINS
            ).withColumn("set_aside", F.coalesce("set_aside", foreign_key_reason))
        )
        rejected_dfs = []
        for table, df in validated.items():
            valid_df = df.filter(F.isnull("set_aside")).select(*table.columns)
            valid_df.write.options(**_CSV_OPTIONS).csv(f"{folder}/{table.name}")
            report_columns = [
                F.lit(table.name).alias("table_name"),
                F.col(table.key).alias("row_id"),
                _record(table),
            ]
            rejected_dfs.append(
                df.filter(all_not_null("set_aside")).select(
                    *report_columns, "set_aside"
                )
            )
        commit_metadata = {"export": folder.removeprefix(f"{store.root}/")}
        store.commit(
            REJECTED_ROWS.replace(reduce(DataFrame.unionByName, rejected_dfs)),
            notes=commit_metadata,
        )
    store.free_unused()
    return folder


def get_latest_export_path(spark: SparkSession, target: str) -> str | None:
    """Return the path of the latest completed export to ``target``, or None if there is none."""
    store = Store(spark, target)
    return store.note("export") and f"{store.root}/{store.note('export')}"


def read_exported_records(spark: SparkSession, target: str) -> DataFrame:
    """Read the raw text of every record in the latest export, with its table, ID and rejection reason, if any."""
    lines = read_numbered_lines(spark, get_latest_export_path(spark, target)).filter(
        F.col("line_id") > 1
    )
    row_id = F.substring_index("line", ",", 1).try_cast("bigint")
    exported_df = lines.select(
        "table_name", row_id.alias("row_id"), F.col("line").alias("record")
    )
    return exported_df.unionByName(
        Store(spark, target).read(REJECTED_ROWS), allowMissingColumns=True
    )


def _record(table: Table) -> Column:
    fields = [
        quote(format_field(F.col(field.name), field.type)) for field in table.fields
    ]
    return F.concat_ws(",", *fields).alias("record")


def _with_rejection_reason(df: DataFrame, table: Table) -> DataFrame:
    """Add a ``set_aside`` rejection reason for malformed values and constraint violations, excluding foreign keys."""
    formatted = {
        field: format_field(F.col(field.name), field.type) for field in table.fields
    }
    malformed = any_of(
        text.rlike(r"[\r\n]") | is_malformed(text, field.type)
        for field, text in formatted.items()
    )
    violations = [text.isNull() for field, text in formatted.items() if field.required]
    violations += [
        F.length(text) > field.max_length
        for field, text in formatted.items()
        if field.max_length
    ]
    for name in (field.name for field in table.fields if field.unique):
        duplicates = (
            df.groupBy(name)
            .agg(F.count("*").alias(f"{name}_uses"))
            .filter(F.col(f"{name}_uses") > 1)
        )
        df = skew_join(df, materialize(duplicates), [name], "left", spread_by=table.key)
        violations.append(all_not_null(f"{name}_uses"))
    return df.withColumn(
        "set_aside",
        F.when(malformed, "unreadable").when(any_of(violations), "constraint"),
    )
