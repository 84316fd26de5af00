"""Data quality checks for declared constraints, and profiling of stored tables.

Parquet enforces no constraints, so records are validated before loading. Each check is a filter or one aggregation,
so skewed values are partially aggregated before the shuffle. Each load is validated independently.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loginrisk.functions.columns import all_not_null
from loginrisk.schema import (
    COORDINATE_TYPE,
    DIMENSIONS,
    ID_TYPE,
    LOGINS,
    WAREHOUSE_TABLES,
    Field,
    Table,
)
from loginrisk.sources.landing import (
    case_by_table,
    get_raw_field,
    filter_parsed_records,
    filter_malformed_records,
)
from loginrisk.sources.tables import Warehouse


def _primary_key() -> Column:
    return F.col("fields")[0].try_cast(ID_TYPE)


def _cells(records: DataFrame, field_filter: Callable[[Field], bool]) -> DataFrame:
    """Unpivot parsed records to one row per selected field, with ``column_name``, ``max_length`` and ``field_text``."""
    tables = [
        table for table in WAREHOUSE_TABLES if any(map(field_filter, table.fields))
    ]

    def build_field_struct(table: Table, field: Field) -> Column:
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(field.max_length).cast("int").alias("max_length"),
            get_raw_field(table, field).alias("field_text"),
        )

    field_structs = case_by_table(
        lambda table: F.array(
            *[
                build_field_struct(table, field)
                for field in table.fields
                if field_filter(field)
            ]
        ),
        tables,
    )
    return (
        filter_parsed_records(records)
        .filter(F.col("table_name").isin([t.name for t in tables]))
        .select("*", F.inline(field_structs))
    )


def find_primary_key_violations(records: DataFrame) -> DataFrame:
    """Find duplicate or null primary keys."""
    return (
        filter_parsed_records(records)
        .groupBy("load_no", "table_name", _primary_key().alias("key_value"))
        .agg(F.count("*").alias("records"), F.min("line_id").alias("first_line_id"))
        .filter((F.col("records") > 1) | F.isnull("key_value"))
    )


def find_unique_violations(records: DataFrame) -> DataFrame:
    """Find duplicate non-null values in columns declared unique."""
    return (
        _cells(records, lambda field: field.unique)
        .filter(all_not_null("field_text"))
        .groupBy("load_no", "table_name", F.col("field_text").alias("repeated_name"))
        .agg(
            F.count("*").alias("records"),
            F.count_distinct(_primary_key()).alias("distinct_ids"),
            F.min("line_id").alias("first_line_id"),
        )
        .filter(F.col("records") > 1)
    )


def count_required_nulls(records: DataFrame, loads: DataFrame) -> DataFrame:
    """Count nulls in required columns for every ``load_no`` in ``loads``, including loads with no records."""
    required_columns = [
        F.struct(
            F.lit(table.name).alias("table_name"),
            F.lit(field.name).alias("column_name"),
        )
        for table in WAREHOUSE_TABLES
        for field in table.fields
        if field.required
    ]
    expected = (
        loads.select("load_no")
        .distinct()
        .select("load_no", F.inline(F.array(*required_columns)))
    )
    counts = (
        _cells(records, lambda field: field.required)
        .groupBy(*expected.columns)
        .agg(
            F.count("*").alias("records"),
            F.count_if(F.isnull("field_text")).alias("null_records"),
        )
    )
    return expected.join(counts, expected.columns, "left").fillna(
        0, ["records", "null_records"]
    )


def find_foreign_key_violations(records: DataFrame) -> DataFrame:
    """Find login foreign keys missing from the same load's dimensions, using one aggregation instead of joins."""
    dimension_keys = {table.key for table in DIMENSIONS}
    return (
        _cells(records, lambda field: field.name in dimension_keys)
        .filter(all_not_null("field_text"))
        .groupBy(
            "load_no",
            "column_name",
            F.col("field_text").try_cast(ID_TYPE).alias("missing_id"),
        )
        .agg(
            F.count("*").alias("records"),
            F.min("line_id").alias("first_line_id"),
            F.bool_and(F.col("table_name") == LOGINS.name).alias("only_in_logins"),
        )
        .filter("only_in_logins")
        .drop("only_in_logins")
    )


def find_out_of_bounds_values(records: DataFrame) -> DataFrame:
    """Find strings that exceed their column's maximum length and coordinates that overflow their type."""
    raw_value = F.col("field_text")
    overflows = (
        F.isnull("max_length")
        & raw_value.isNotNull()
        & raw_value.try_cast(COORDINATE_TYPE).isNull()
    )
    violation_type = F.when(F.length(raw_value) > F.col("max_length"), "too_long").when(
        overflows, "overflow"
    )
    return (
        _cells(
            records,
            lambda field: field.max_length is not None or field.type == COORDINATE_TYPE,
        )
        .select(
            "line_id",
            "column_name",
            "load_no",
            "table_name",
            violation_type.alias("problem"),
            raw_value,
        )
        .filter(all_not_null("problem"))
    )


def summarize_violations(records: DataFrame) -> DataFrame:
    """Summarize all checks as one row per load, table and violation type. A valid load produces no rows."""

    def to_summary_schema(
        df: DataFrame, violation_type: Column, count: Column
    ) -> DataFrame:
        return df.select(
            "load_no",
            "table_name",
            violation_type.alias("problem"),
            count.alias("records"),
        )

    violations = [
        to_summary_schema(
            filter_malformed_records(records),
            F.concat(F.lit("unreadable_"), "reason"),
            F.lit(1),
        ),
        to_summary_schema(
            find_primary_key_violations(records), F.lit("primary_key"), F.col("records")
        ),
        to_summary_schema(
            find_unique_violations(records), F.lit("repeated_name"), F.col("records")
        ),
        to_summary_schema(
            count_required_nulls(records, records),
            F.lit("missing_value"),
            F.col("null_records"),
        ),
        to_summary_schema(
            find_foreign_key_violations(records).withColumn(
                "table_name", F.lit(LOGINS.name)
            ),
            F.lit("unknown_id"),
            F.col("records"),
        ),
        to_summary_schema(
            find_out_of_bounds_values(records), F.col("problem"), F.lit(1)
        ),
    ]
    return (
        reduce(DataFrame.unionByName, violations)
        .filter(F.col("records") > 0)
        .groupBy("load_no", "table_name", "problem")
        .agg(F.sum("records").alias("records"))
    )


def count_table_rows(warehouse: Warehouse) -> DataFrame:
    counts = [
        df.agg(F.lit(table.name).alias("table_name"), F.count("*").alias("row_count"))
        for table, df in warehouse.tables()
    ]
    return reduce(DataFrame.unionByName, counts)


def profile_columns(warehouse: Warehouse) -> DataFrame:
    """Compute row, null and exact distinct counts for every column, scanning each table once."""

    def build_column_stats(table: Table, name: str) -> Column:
        return F.struct(
            F.lit(table.name).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(name)).alias("null_count"),
            F.count_distinct(name).alias("distinct_count"),
        )

    profiles = [
        df.agg(
            F.array(*[build_column_stats(table, name) for name in table.columns]).alias(
                "columns"
            )
        )
        for table, df in warehouse.tables()
    ]
    return reduce(DataFrame.unionByName, profiles).select(F.inline("columns"))
