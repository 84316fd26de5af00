"""Scoring views that persist across sessions. Only their definitions are stored, alongside the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loginrisk.operators.scoring import publish_scores
from loginrisk.settings import DEFAULT_SETTINGS, ScoringSettings
from loginrisk.sources.store import Store
from loginrisk.sources.stored_warehouse import read_stored_warehouse


def _open_view_store(spark: SparkSession, folder: str) -> Store:
    """Open the view definition store, which is separate from the tables so that views survive a reload."""
    return Store(spark, f"{folder}/views")


def publish_view(
    spark: SparkSession,
    folder: str,
    name: str = "risk_scores",
    settings: ScoringSettings = DEFAULT_SETTINGS,
) -> None:
    """Create or replace a persistent scoring view definition for the warehouse in ``folder``."""
    view_store = _open_view_store(spark, folder)
    view_store.commit(
        notes={
            "scoring": {
                **view_store.note("scoring", {}),
                name.lower(): settings.to_dict(),
            }
        }
    )


def query_warehouse(spark: SparkSession, folder: str, statement: str) -> DataFrame:
    """Run SQL against the current snapshot of the five warehouse tables and the published views in ``folder``."""
    warehouse = read_stored_warehouse(Store(spark, folder))
    for table, df in warehouse.tables():
        df.createOrReplaceTempView(table.name)
    for name, settings in _open_view_store(spark, folder).note("scoring", {}).items():
        publish_scores(warehouse, ScoringSettings.from_dict(settings), name)
    return spark.sql(statement)
