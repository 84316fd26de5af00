"""Shuffle a corpus into shards with equal row counts, using a two-pass external shuffle.

The first pass partitions the rows by a seeded hash into buckets that fit in a task's memory. The second applies a
Fisher-Yates shuffle to each bucket and writes it. The concatenated buckets form a uniform permutation of the
corpus, and each shard is a contiguous range of it.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loginrisk.llm.tables import has_duplicate_ids, row_hash, text_bytes
from loginrisk.llm.tasks import map_buckets
from loginrisk.operators.slices import before, with_window_measures
from loginrisk.sources.scratch import materialize, release

_ROW_BYTES = 64


def write_shards(
    docs: DataFrame,
    output_path: str,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = 16 << 20,
) -> DataFrame:
    """Write ``docs`` in shuffled order to the new directory ``output_path``, and return the written rows.

    Adds the columns ``shard`` and ``slot``, the row's contiguous zero-based position in its shard. Shard ``n`` is the
    Parquet partition ``shard=n``, with each file sorted by slot. Shard row counts differ by at most one. The order
    depends on the rows, ``seed`` and ``bucket_bytes`` (the target text size per bucket), not on input partitioning.

    Every row is written, regardless of nulls or text length. Duplicate rows, such as those from dataset mixing, are
    shuffled independently of each other. An input column named ``shard`` or ``slot`` gets the prefix ``input_``.
    An empty table gives a directory without shards.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    distinct_rows = _with_copies(_resolve_output_name_conflicts(docs), seed)
    row_metadata = materialize(distinct_rows.select("draw", "bytes", "copies"))
    total_rows, total_bytes = (
        total or 0
        for total in row_metadata.agg(
            F.sum("copies"), F.expr("sum(copies * bytes)")
        ).first()
    )
    num_buckets = max(num_shards, total_bytes // bucket_bytes + 1)

    bucket_counts = materialize(
        _assign_random_buckets(row_metadata, num_buckets)
        .groupBy("bucket")
        .agg(F.sum("copies").alias("rows"))
    )
    headers = with_window_measures(
        bucket_counts, [], ["bucket"], earlier=before(F.sum, F.col("rows"))
    ).select("bucket", F.coalesce("earlier", F.lit(0)).alias("first_position"))
    records = _assign_random_buckets(distinct_rows, num_buckets).unionByName(
        headers, allowMissingColumns=True
    )

    schema = (
        StructType([records.schema["row"]]).add("slot", "long").add("shard", "integer")
    )
    permute = partial(
        _shuffle_bucket,
        np.array([shard * total_rows // num_shards for shard in range(num_shards)]),
        seed,
    )
    shuffled = map_buckets(records, num_buckets, permute, schema).select(
        "row.*", "slot", "shard"
    )
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_path
    )
    release(distinct_rows, row_metadata, bucket_counts)
    return docs.sparkSession.read.schema(shuffled.schema).parquet(output_path)


def _resolve_output_name_conflicts(docs: DataFrame) -> DataFrame:
    for name in ("shard", "slot"):
        unique_name = name
        while unique_name in [column.lower() for column in docs.columns]:
            unique_name = f"input_{unique_name}"
        docs = docs.withColumnRenamed(name, unique_name)
    return docs


def _with_copies(docs: DataFrame, seed: int) -> DataFrame:
    """Return each distinct ``row`` with its number of ``copies``, its seeded hash (``draw``) and its size."""
    keyed = docs.select(
        F.struct("*").alias("row"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
        row_hash(docs).alias("tie_break"),
        (text_bytes() + _ROW_BYTES).alias("bytes"),
    )
    if not has_duplicate_ids(docs):
        return keyed.withColumn("copies", F.lit(1).cast("long"))
    return materialize(keyed.groupBy(*keyed.columns).agg(F.count("*").alias("copies")))


def _assign_random_buckets(df: DataFrame, num_buckets: int) -> DataFrame:
    """Assign each copy a random ``bucket``. A row with more copies than buckets is spread evenly across them all."""
    copies = F.col("copies")
    copy_number = F.col("number")
    bucket = F.pmod(
        F.when(copies > num_buckets, F.hash("draw") + copy_number).otherwise(
            F.xxhash64("draw", copy_number)
        ),
        num_buckets,
    )
    return df.withColumn(
        "number", F.explode(F.sequence(F.lit(1), F.least(copies, F.lit(num_buckets))))
    ).withColumns(
        {
            "bucket": bucket.cast("int"),
            "copies": F.expr(f"(copies - number) div {num_buckets} + 1"),
        }
    )


def _shuffle_bucket(shard_starts: np.ndarray, seed: int, bucket: pa.Table) -> pa.Table:
    """Shuffle a bucket, sorting it first so that a retried task writes the same rows to the same slots.

    One row is the bucket's header, which has null ``copies`` and holds the bucket's global start offset.
    """
    sort_keys = ["draw", "tie_break"]
    order = pc.sort_indices(
        bucket.select(sort_keys), [(key, "ascending") for key in sort_keys]
    ).to_numpy()
    order = np.repeat(order, bucket["copies"].fill_null(0).to_numpy()[order])
    # NumPy's shuffle is the Fisher-Yates algorithm.
    np.random.default_rng([seed % 2**64, bucket["bucket"][0].as_py()]).shuffle(order)
    positions = pc.max(bucket["first_position"]).as_py() + np.arange(len(order))
    shard_ids = np.searchsorted(shard_starts, positions, side="right") - 1
    return pa.table(
        {
            "row": bucket["row"].take(order),
            "slot": positions - shard_starts[shard_ids],
            "shard": shard_ids.astype(np.int32),
        }
    )
