"""Map records imported from another source to the warehouse's surrogate keys."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loginrisk.functions.columns import any_of, all_not_null
from loginrisk.operators.joins import skew_join
from loginrisk.operators.ranking import assign_surrogate_keys, get_max_key
from loginrisk.schema import COORDINATE_TYPE, DIMENSIONS, LOGINS, Table
from loginrisk.sources.landing import get_raw_field, parse_field, filter_parsed_records
from loginrisk.sources.scratch import materialize

# A record's position in its extract, which also defines the processing order.
RECORD_POSITION_COLUMNS = ("load_no", "line_id", "file_name")


def _validate_records(
    records: DataFrame, table: Table, load_time: datetime
) -> DataFrame:
    """Cast a table's parsed records to their declared types and add ``problem``, the row-level error or null."""
    raw_fields = {field: get_raw_field(table, field) for field in table.fields}
    missing = any_of(
        raw.isNull() for field, raw in raw_fields.items() if field.required
    )
    too_long = [
        F.length(raw) > field.max_length
        for field, raw in raw_fields.items()
        if field.max_length
    ]
    coordinates = [
        raw for field, raw in raw_fields.items() if field.type == COORDINATE_TYPE
    ]
    overflows = [
        raw.isNotNull() & raw.try_cast(COORDINATE_TYPE).isNull() for raw in coordinates
    ]
    validation_error = F.when(missing, "missing_value").when(
        any_of([*too_long, *overflows]), "too_long"
    )
    typed_columns = [
        parse_field(table, field, load_time).alias(field.name) for field in table.fields
    ]
    return (
        filter_parsed_records(records)
        .filter(F.col("table_name") == table.name)
        .select(
            *RECORD_POSITION_COLUMNS, *typed_columns, validation_error.alias("problem")
        )
    )


def _natural_key(table: Table) -> Column:
    """Build a null-safe natural key from the unique column, or from all attributes if there is none."""
    key_columns = [
        field.name for field in table.fields if field.unique
    ] or table.columns[1:]
    return F.struct(*key_columns).alias("identity")


def match_dimension_records(
    records: DataFrame, table: Table, existing: DataFrame, load_time: datetime
) -> DataFrame:
    """Return a dimension's records with their ``outcome`` and ``warehouse_id``; the key column keeps the source id.

    A valid record is 'matched' to the lowest existing id with the same natural key. If there is none, the first
    record with that key is 'inserted' with the next available id, and later ones match it. Invalid records are
    'rejected'.
    """
    validated = materialize(
        _validate_records(records, table, load_time).select("*", _natural_key(table))
    )
    existing_ids = existing.groupBy(_natural_key(table)).agg(
        F.min(table.key).alias("warehouse_id")
    )
    natural_keys = materialize(
        validated.filter(F.isnull("problem"))
        .groupBy("identity")
        .agg(F.min(F.struct(*RECORD_POSITION_COLUMNS)).alias("first"))
        .join(existing_ids, "identity", "left")
    )
    unmatched = natural_keys.filter(F.isnull("warehouse_id")).select("*", "first.*")
    new_ids = assign_surrogate_keys(
        unmatched,
        "warehouse_id",
        RECORD_POSITION_COLUMNS,
        after=get_max_key(table.key, existing),
    ).drop(*RECORD_POSITION_COLUMNS)
    id_lookup = new_ids.unionByName(
        natural_keys.filter(all_not_null("warehouse_id")).drop("first"),
        allowMissingColumns=True,
    )
    outcome = F.when(all_not_null("problem"), "rejected").when(
        F.col("first") == F.struct(*RECORD_POSITION_COLUMNS), "inserted"
    )
    return skew_join(
        validated, materialize(id_lookup), ["identity"], "left", spread_by="line_id"
    ).select(
        *RECORD_POSITION_COLUMNS,
        F.lit(table.name).alias("table_name"),
        *table.columns,
        outcome.otherwise("matched").alias("outcome"),
        F.when(F.isnull("problem"), F.col("warehouse_id")).alias("warehouse_id"),
    )


def map_login_dimension_keys(
    records: DataFrame, id_map: DataFrame, load_time: datetime
) -> DataFrame:
    """Return login records with foreign keys mapped to warehouse ids, plus ``source_event_id`` and ``problem``.

    A source id is mapped only if ``id_map`` has exactly one warehouse id for it within the same load.
    """
    key_mappings = materialize(
        id_map.groupBy("table_name", "load_no", "source_id")
        .agg(
            F.min("warehouse_id").alias("translated"),
            F.max("warehouse_id").alias("highest"),
        )
        .filter("translated = highest")
    )
    logins = source = _validate_records(records, LOGINS, load_time).withColumnRenamed(
        "event_id", "source_event_id"
    )
    validation_error = F.when(F.isnull("source_event_id"), "missing_value").otherwise(
        F.col("problem")
    )
    for table in DIMENSIONS:
        lookup = key_mappings.filter(
            F.col("table_name") == table.name
        ).withColumnRenamed("source_id", table.key)
        join_keys = ["load_no", table.key]
        reference_error = F.when(
            all_not_null(table.key) & F.isnull("translated"), "unknown_reference"
        )
        logins = (
            skew_join(
                logins,
                lookup.select(*join_keys, "translated"),
                join_keys,
                "left",
                spread_by="line_id",
                source=source,
            )
            .withColumns(
                {
                    "problem": F.coalesce(validation_error, reference_error),
                    table.key: F.col("translated"),
                }
            )
            .drop("translated")
        )
    return logins


def assign_new_login_keys(
    mapped_logins: DataFrame, imported: DataFrame | None, last_key: int
) -> DataFrame:
    """Return a new ``event_id`` and the first valid record's position for each source id not yet ``imported``."""
    first_records = (
        mapped_logins.filter(F.isnull("problem"))
        .groupBy("source_event_id")
        .agg(F.min(F.struct(*RECORD_POSITION_COLUMNS)).alias("at"))
    )
    if imported is not None:
        first_records = first_records.join(imported, "source_event_id", "left_anti")
    return assign_surrogate_keys(
        materialize(first_records.select("source_event_id", "at.*")),
        "event_id",
        RECORD_POSITION_COLUMNS,
        after=last_key,
    )


def get_import_outcomes(mapped_logins: DataFrame, imported: DataFrame) -> DataFrame:
    """Return every login record with its ``outcome``. Warehouse ids are null unless the record was ``imported``."""
    outcome = F.coalesce(
        "problem", F.when(all_not_null("event_id"), "imported"), F.lit("duplicate")
    )
    id_columns = [LOGINS.key, *[table.key for table in DIMENSIONS]]
    return mapped_logins.join(
        imported, ["source_event_id", *RECORD_POSITION_COLUMNS], "left"
    ).select(
        *RECORD_POSITION_COLUMNS,
        "source_event_id",
        outcome.alias("outcome"),
        *[
            F.when(outcome == "imported", F.col(name)).alias(name)
            for name in id_columns
        ],
        *[name for name in LOGINS.columns if name not in id_columns],
    )
