"""Read and write the five warehouse tables in a ``Store``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loginrisk.schema import LOGINS, Table
from loginrisk.sources.store import Store, StoredTable, date_partition, open_store
from loginrisk.sources.tables import (
    Warehouse,
    conform_to_schema,
    read_table,
    read_warehouse,
)


def to_stored_table(table: Table) -> StoredTable:
    partition_spec = (
        date_partition("event_timestamp", "login_date") if table == LOGINS else None
    )
    return StoredTable(table.name, key=(table.key,), partition_by=partition_spec)


def read_stored_warehouse(store: Store) -> Warehouse:
    return Warehouse.of(lambda table: store.read(to_stored_table(table)))


def replace_warehouse(store: Store, warehouse: Warehouse) -> None:
    """Overwrite all five tables atomically and drop everything derived from their previous contents."""
    writes = [
        to_stored_table(table).replace(conform_to_schema(df, table))
        for table, df in warehouse.tables()
    ]
    store.commit(*writes, drop_others=True)


def create_warehouse(store: Store) -> None:
    """Create the five warehouse tables as empty tables if they do not already exist."""
    if not store.has(to_stored_table(LOGINS)):
        replace_warehouse(
            store,
            Warehouse.of(lambda table: conform_to_schema(store.spark.range(0), table)),
        )


def open_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Read the warehouse from ``data_dir``, either a store or a directory of ``<table>.parquet`` datasets."""
    store = Store(spark, data_dir)
    return (
        read_stored_warehouse(store)
        if store.has(to_stored_table(LOGINS))
        else read_warehouse(spark, data_dir)
    )


def open_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read one table from the store at ``data_dir``, falling back to ``<table>.parquet``."""
    store = Store(spark, data_dir)
    return (
        store.read(to_stored_table(table))
        if store.has(to_stored_table(table))
        else read_table(spark, data_dir, table)
    )


def open_working_copy(
    spark: SparkSession, data_dir: str, target: str | None, *tables: Table
) -> Store:
    """Open the store at ``target`` and copy any missing ``tables`` into it from ``data_dir``."""
    store = open_store(spark, target)
    missing = [table for table in tables if not store.has(to_stored_table(table))]
    if missing:
        store.commit(
            *[
                to_stored_table(table).replace(open_table(spark, data_dir, table))
                for table in missing
            ]
        )
    return store
