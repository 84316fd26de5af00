"""Parallel JDBC reads and writes for a warehouse in a relational database.

JDBC converts timestamps through the JVM time zone, which corrupts wall-clock times around daylight saving transitions.
Timestamp columns are therefore used only when the JVM runs in UTC. In any other zone, timestamps are transferred as
strings and tables with timestamp columns are rejected. Executors are assumed to use the driver's time zone.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginrisk.schema import TIME, Table
from loginrisk.sources.scratch import is_local_mode, create_scratch_folder
from loginrisk.sources.tables import Warehouse, conform_to_schema

DATABASE_URL_SETTING = "spark.loginrisk.jdbcUrl"


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. ``properties`` holds the user, password and any other Spark JDBC options."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def load(self, warehouse: Warehouse) -> dict[str, int]:
        """Overwrite the five warehouse tables and return the verified row counts."""
        return self.replace(warehouse.tables())

    def replace(
        self, tables: Sequence[tuple[Table, DataFrame]], max_attempts: int = 3
    ) -> dict[str, int]:
        """Overwrite the given tables, creating any that are missing, and return the verified row counts.

        If an executor is lost just after committing, its rows are written twice. The row count check detects these
        duplicates and the load is retried.
        """
        expected_counts = {table.name: df.count() for table, df in tables}
        for _ in range(max_attempts):
            self._replace_rows(tables)
            actual_counts = {
                t.name: self._ask(df.sparkSession, "COUNT(*) AS row_count", t)[0]
                for t, df in tables
            }
            if actual_counts == expected_counts:
                return actual_counts
        raise RuntimeError(
            f"the database holds {actual_counts} rows after a load of {expected_counts}"
        )

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        """Read a table with its declared schema, partitioned into one key range per connection."""
        unpartitioned_df = self._open(spark, table)
        key = next(
            name for name in unpartitioned_df.columns if name.lower() == table.key
        )
        quoted_key = spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier(key)
        min_key, max_key = self._ask(
            spark, f"MIN({quoted_key}) AS low_key, MAX({quoted_key}) AS high_key", table
        )
        if min_key is None:
            return conform_to_schema(unpartitioned_df, table)
        df = spark.read.jdbc(
            self.url,
            table.name,
            key,
            min_key,
            max_key,
            self.connections,
            properties=self._options(),
        )
        return conform_to_schema(df, table)

    def read_warehouse(self, spark: SparkSession) -> Warehouse:
        return Warehouse.of(lambda table: self.read(spark, table))

    def _open(self, spark: SparkSession, table: Table) -> DataFrame:
        df = spark.read.jdbc(self.url, table.name, properties=self._options())
        if not _is_jvm_timezone_utc(spark) and any(
            dtype.startswith("timestamp") for _, dtype in df.dtypes
        ):
            raise RuntimeError(
                f"table {table.name} has timestamp columns; run Spark with -Duser.timezone=UTC"
            )
        return df

    def _exists(self, spark: SparkSession, table: Table) -> bool:
        jvm = spark.sparkContext._jvm
        jdbc = jvm.org.apache.spark.sql.execution.datasources.jdbc
        options = jdbc.JdbcOptionsInWrite(
            self.url, table.name, jvm.PythonUtils.toScalaMap(self._options())
        )
        connection = (
            jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
            .createConnectionFactory(options)
            .apply(-1)
        )
        try:
            return jdbc.JdbcUtils.tableExists(connection, options)
        finally:
            connection.close()

    def _outgoing(self, df: DataFrame, table: Table) -> DataFrame:
        spark, df = df.sparkSession, conform_to_schema(df, table)
        if _is_jvm_timezone_utc(spark):
            return df
        if self._exists(spark, table):
            self._open(spark, table)
        return df.withColumns(
            {
                name: F.col(name).cast("string")
                for name, dtype in df.dtypes
                if dtype == TIME
            }
        )

    def _replace_rows(self, tables: Sequence[tuple[Table, DataFrame]]) -> None:
        """Truncate the tables in reverse order, then load them in order, to preserve referential integrity."""
        tables = [(table, self._outgoing(df, table)) for table, df in tables]
        for table, df in reversed(tables):
            empty_df = df.filter(F.lit(False))
            empty_df.write.jdbc(
                self.url,
                table.name,
                "overwrite",
                {"truncate": "true", **self._options()},
            )
        for table, df in tables:
            df.repartition(self.connections, table.key).write.jdbc(
                self.url, table.name, "append", self._options()
            )

    def _options(self) -> dict[str, str]:
        return {
            "preferTimestampNTZ": "true",
            "batchsize": "10000",
            "fetchsize": "10000",
            **self.properties,
        }

    def _ask(self, spark: SparkSession, aggregates: str, table: Table) -> tuple:
        subquery = f"(SELECT {aggregates} FROM {table.name}) answer"
        return tuple(
            spark.read.jdbc(self.url, subquery, properties=self._options()).first()
        )


def _is_jvm_timezone_utc(spark: SparkSession) -> bool:
    return (
        spark.sparkContext._jvm.java.time.ZoneId.systemDefault().normalized().getId()
        == "Z"
    )


def get_configured_database(spark: SparkSession) -> Database:
    """Return the database configured on the session, falling back to a temporary embedded Derby database.

    An embedded database is visible only to its own process, so a cluster must be configured with an external one.
    """
    url = spark.conf.get(DATABASE_URL_SETTING, None)
    if url:
        return Database(url)
    scratch_uri = urlparse(create_scratch_folder(spark, "database"))
    if not is_local_mode(spark) or scratch_uri.scheme not in ("", "file"):
        raise RuntimeError(
            f"set {DATABASE_URL_SETTING} to a database that every executor can reach"
        )
    spark.sparkContext._jvm.System.setProperty(
        "derby.stream.error.file", f"{scratch_uri.path}/derby.log"
    )
    return Database(f"jdbc:derby:{scratch_uri.path}/warehouse;create=true")
