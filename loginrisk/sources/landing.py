"""Parse CSV extracts of the warehouse tables into *records*.

A record is a line parsed against its file's header: ``fields`` holds the values in schema order, ``places`` holds each
schema column's 1-based position in the header (0 if absent), and ``reason`` holds the parse error ('header', 'shape'
or 'type'), or null if there is none. Large files are read in parallel splits.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loginrisk.functions.clock import timestamp_ntz_literal
from loginrisk.functions.columns import any_of, evaluate_once
from loginrisk.functions.csv_text import is_malformed, split_fields, unquote
from loginrisk.operators.joins import skew_join
from loginrisk.schema import LANDING_LINES, WAREHOUSE_TABLES, Field, Table
from loginrisk.sources.scratch import materialize

_TABLE_NAMES = [table.name for table in WAREHOUSE_TABLES]
_FILE_KEY_COLUMNS = ["load_no", "table_name", "file_name"]
_TABLE_PATH_PATTERN = (
    rf".*/(?:table_name=(?=\w+/))?({'|'.join(_TABLE_NAMES)})(?:/|[-.][^/]*$)"
)
_CSV_FILE_PATTERN = r"(?i)\.csv[^/]*$"


def case_by_table(
    build_expr: Callable[[Table], Column], tables: Sequence[Table] = WAREHOUSE_TABLES
) -> Column:
    """Return ``build_expr(table)`` for the table matching each row's ``table_name``, or null if none matches."""
    return F.coalesce(
        *[
            F.when(F.col("table_name") == table.name, build_expr(table))
            for table in tables
        ]
    )


def list_files(spark: SparkSession, folder: str) -> tuple[set[str], list[str]]:
    """Return the names of tables with files under ``folder``, and the CSV-like file paths that match no table."""
    matches = {
        path: re.match(_TABLE_PATH_PATTERN, path)
        for path in _read_text(spark, folder).inputFiles()
    }
    all_files = spark.read.text(str(folder), recursiveFileLookup=True).inputFiles()
    unmatched_files = [
        path
        for path in all_files
        if not matches.get(path) and re.search(_CSV_FILE_PATTERN, path)
    ]
    return {match[1] for match in matches.values() if match}, sorted(unmatched_files)


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of the warehouse table files under ``folder``, with line numbers and each file's column layout.

    A file belongs to a table if it is named ``<table>.csv`` or ``<table>-<anything>.csv``, or is under a folder
    named ``<table>`` or ``table_name=<table>``. ``list_files`` reports the files that are skipped.
    """
    # Within a file split, the generated IDs are consecutive and in line order. Materialize them, because a second
    # scan could use different split boundaries if executors were added or removed in the meantime.
    lines = materialize(
        _read_text(spark, folder).select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("line"),
        )
    )
    file_window = Window.partitionBy("file_name").orderBy("split")
    splits = (
        lines.groupBy("file_name", "split")
        .agg(
            F.count("*").alias("lines"),
            F.min("serial").alias("start"),
            F.min_by("line", "serial").alias("opening"),
        )
        .select(
            "file_name",
            "split",
            F.regexp_extract("file_name", _TABLE_PATH_PATTERN, 1).alias("table_name"),
            _strip_carriage_return(F.first("opening").over(file_window)).alias(
                "header"
            ),
            (
                F.sum("lines").over(file_window) - F.col("lines") - F.col("start") + 1
            ).alias("offset"),
        )
        .filter(F.col("table_name") != "")
    )
    return lines.join(materialize(_with_layout(splits)), ["file_name", "split"]).select(
        (F.col("serial") + F.col("offset")).alias("line_id"),
        "table_name",
        "file_name",
        "line",
        "places",
        "width",
    )


def read_csv_folder(spark: SparkSession, folder: str, load_no: int = 1) -> DataFrame:
    """Read records from UTF-8 CSV files with headers under ``folder``; ``line_id`` is the line number in the file."""
    lines = read_numbered_lines(spark, folder).filter(F.col("line_id") > 1)
    return _parse_lines(
        lines.withColumns(
            {"load_no": F.lit(load_no), "line": _strip_carriage_return(F.col("line"))}
        )
    )


def read_landing_lines(lines: DataFrame) -> DataFrame:
    """Parse a table of raw CSV lines into records. Each file's header is its line with the lowest ``line_id``."""
    table_lines = lines.filter(F.col("table_name").isin(_TABLE_NAMES))
    layouts = materialize(_with_layout(_extract_headers(table_lines)))
    return _parse_lines(
        skew_join(table_lines, layouts, _FILE_KEY_COLUMNS, spread_by="line_id").filter(
            F.col("line_id") > F.col("header_id")
        )
    )


def get_tables_by_load(lines: DataFrame) -> dict[int, set[str]]:
    """Map each load number in ``lines``, in ascending order, to the warehouse tables with a file in that load."""
    known_table_name = F.when(
        F.col("table_name").isin(_TABLE_NAMES), F.col("table_name")
    )
    loads = lines.groupBy("load_no").agg(F.collect_set(known_table_name)).collect()
    return {load_no: set(tables) for load_no, tables in sorted(loads)}


def filter_parsed_records(records: DataFrame) -> DataFrame:
    return records.filter(F.isnull("reason"))


def filter_malformed_records(records: DataFrame) -> DataFrame:
    return records.filter(F.isnotnull("reason")).select(
        *LANDING_LINES.columns, "reason"
    )


def get_raw_field(table: Table, field: Field) -> Column:
    return F.col("fields")[table.fields.index(field)]


def is_omitted(table: Table, field: Field) -> Column:
    return F.get("places", table.fields.index(field)) == 0


def parse_field(table: Table, field: Field, load_time: datetime) -> Column:
    """Cast a field to its declared type. A default applies only when the column is absent from the file."""
    value = get_raw_field(table, field).try_cast(field.type)
    if field.defaults_to_load_time:
        return F.when(
            is_omitted(table, field), timestamp_ntz_literal(load_time)
        ).otherwise(value)
    return value


def to_typed_rows(
    records: DataFrame, table: Table, load_time: datetime | None = None
) -> DataFrame:
    """Return the successfully parsed records for ``table``, cast to its schema."""
    columns = [
        parse_field(table, field, load_time or datetime.now()).alias(field.name)
        for field in table.fields
    ]
    return (
        filter_parsed_records(records)
        .filter(F.col("table_name") == table.name)
        .select("line_id", "load_no", *columns)
    )


def resolve_registration_times(records: DataFrame, load_time: datetime) -> DataFrame:
    """Return each record's registration time and whether it was defaulted, for tables with a load-time default."""
    defaults = {
        table: field
        for table in WAREHOUSE_TABLES
        for field in table.fields
        if field.defaults_to_load_time
    }

    def build_registration_struct(table: Table) -> Column:
        return F.struct(
            parse_field(table, table.fields[0], load_time).alias("row_id"),
            parse_field(table, defaults[table], load_time).alias("registered_at"),
            is_omitted(table, defaults[table]).alias("defaulted"),
        )

    return (
        filter_parsed_records(records)
        .filter(F.col("table_name").isin([table.name for table in defaults]))
        .withColumn(
            "registration", case_by_table(build_registration_struct, list(defaults))
        )
        .select("line_id", "load_no", "table_name", "registration.*")
    )


def _read_text(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.text(
        str(folder),
        lineSep="\n",
        recursiveFileLookup=True,
        pathGlobFilter="*.{csv,csv.gz,txt}",
    )


def _strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _extract_headers(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*_FILE_KEY_COLUMNS).agg(
        F.min("line_id").alias("header_id"), F.min_by("line", "line_id").alias("header")
    )


def _with_layout(headers: DataFrame) -> DataFrame:
    """Add the column positions (``places``) and count (``width``) from ``header``; ``width`` is null if it is invalid."""
    names = F.col("names")
    schema_columns = case_by_table(lambda table: F.lit(table.columns))
    is_valid_header = names.isNotNull() & (
        F.size(F.array_intersect(names, schema_columns)) == F.size(names)
    )
    return headers.withColumn(
        "names", F.transform(split_fields(F.col("header")), unquote)
    ).withColumns(
        {
            "places": F.transform(
                schema_columns, lambda name: F.array_position(names, name).cast("int")
            ),
            "width": F.when(is_valid_header, F.size(names)),
        }
    )


def _parse_lines(lines: DataFrame) -> DataFrame:
    # A separate expression per column would make the generated method too large for the JVM to compile.
    fields = F.transform(
        "places", lambda position: unquote(F.get("quoted", position - 1))
    )
    malformed = case_by_table(
        lambda table: any_of(
            is_malformed(get_raw_field(table, f), f.type) for f in table.fields
        )
    )
    reason = (
        F.when(F.isnull("width"), "header")
        .when(F.isnull("quoted") | (F.size("quoted") != F.col("width")), "shape")
        .when(malformed, "type")
    )
    return (
        lines.filter(F.col("line") != "")
        .withColumn("quoted", evaluate_once(split_fields(F.col("line"))))
        .withColumn("fields", evaluate_once(fields))
        .select(*LANDING_LINES.columns, "places", "fields", reason.alias("reason"))
    )
