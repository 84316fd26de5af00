"""Parquet readers that apply the declared schemas, and a container for the five warehouse tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loginrisk.functions.clock import timestamp_ntz_literal
from loginrisk.schema import WAREHOUSE_TABLES, Field, Table


@dataclass(frozen=True)
class Warehouse:
    """The star schema: the logins fact table and its four dimensions."""

    users: DataFrame
    devices: DataFrame
    locations: DataFrame
    applications: DataFrame
    logins: DataFrame

    @classmethod
    def of(cls, reader: Callable[[Table], DataFrame]) -> Warehouse:
        return cls(*[reader(table) for table in WAREHOUSE_TABLES])

    @property
    def spark(self) -> SparkSession:
        return self.logins.sparkSession

    def tables(self) -> list[tuple[Table, DataFrame]]:
        """Return (table definition, DataFrame) pairs, dimensions first."""
        return list(
            zip(
                WAREHOUSE_TABLES,
                (
                    self.users,
                    self.devices,
                    self.locations,
                    self.applications,
                    self.logins,
                ),
            )
        )

    def dimensions(self) -> list[tuple[Table, DataFrame]]:
        return self.tables()[:-1]

    def with_logins(self, logins: DataFrame) -> Warehouse:
        """Return a copy with ``logins`` as the fact table and the same dimensions."""
        return replace(self, logins=logins)


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read ``<data_dir>/<table name>.parquet`` with the declared schema instead of inferring it."""
    return spark.read.schema(table.ddl).parquet(f"{data_dir}/{table.name}.parquet")


def read_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    return Warehouse.of(lambda table: read_table(spark, data_dir, table))


def conform_to_schema(
    df: DataFrame, table: Table, load_time: datetime | None = None
) -> DataFrame:
    """Select, order and cast the columns of ``df`` to the declared schema, matching by name.

    Missing columns are filled with null, or with ``load_time`` (now, if omitted) where that is the field's default.
    """
    input_cols = set(df.columns)

    def resolve_column(field: Field) -> Column:
        if field.name in input_cols:
            return F.col(field.name)
        return (
            timestamp_ntz_literal(load_time or datetime.now())
            if field.defaults_to_load_time
            else F.lit(None)
        )

    return df.select(
        *[
            resolve_column(field).cast(field.type).alias(field.name)
            for field in table.fields
        ]
    )
