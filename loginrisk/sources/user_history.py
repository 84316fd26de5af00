"""Login history partitioned and sorted for lookups by user and time, similar to a database index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loginrisk.functions.columns import all_not_null
from loginrisk.operators.slices import with_window_measures, position
from loginrisk.schema import LOGIN_ORDER, LOGINS
from loginrisk.sources.scratch import materialize
from loginrisk.sources.store import Store, StoredTable

LOGIN_HISTORY = StoredTable(
    "login_history", partition_by="user_bucket", sort_by=("user_id", "position")
)


def _user_bucket(user_id: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(user_id.cast("bigint")), F.lit(buckets)).cast("int")


def write_history(store: Store, logins: DataFrame, buckets: int | None = None) -> None:
    """Write logins hash-partitioned by user and sorted, adding each login's ``position`` in the user's history.

    ``buckets`` defaults to the number of shuffle partitions. Unlike a ``bucketBy`` bucket, the partition of a
    high-volume account is written and read by many tasks.
    """
    buckets = buckets or int(store.spark.conf.get("spark.sql.shuffle.partitions"))
    numbered_logins = with_window_measures(
        logins, ["user_id"], LOGIN_ORDER, position=position()
    )
    history = numbered_logins.withColumn(
        "user_bucket", _user_bucket(F.col("user_id"), buckets)
    )
    store.commit(LOGIN_HISTORY.replace(history), notes={"user_buckets": buckets})


def read_user_history(store: Store, user_id: int) -> DataFrame:
    """Read one user's logins in chronological order, scanning a single partition."""
    in_bucket = F.col("user_bucket") == _user_bucket(
        F.lit(user_id), store.note("user_buckets")
    )
    history = store.read(LOGIN_HISTORY).filter(
        in_bucket & (F.col("user_id") == user_id)
    )
    return history.orderBy("position").select(*LOGINS.columns)


def read_surrounding_logins(
    store: Store, anchors: DataFrame, max_offset: int = 3
) -> DataFrame:
    """For each ``event_id`` in ``anchors``, read the same user's logins within ``max_offset`` positions of it."""
    history = store.read(LOGIN_HISTORY).filter(all_not_null("user_id"))
    lookup = materialize(
        history.join(anchors, "event_id", "left_semi")
        .withColumn(
            "relative_position",
            F.explode(F.sequence(F.lit(-max_offset), F.lit(max_offset))),
        )
        .select(
            F.col("event_id").alias("anchor_event_id"),
            "relative_position",
            "user_id",
            (F.col("position") + F.col("relative_position")).alias("position"),
        )
    )
    return history.join(lookup, ["user_id", "position"]).select(
        "anchor_event_id", "relative_position", *LOGINS.columns
    )
