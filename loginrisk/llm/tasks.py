"""Helpers for running NumPy code inside Spark tasks on Arrow batches of bounded size."""

from __future__ import annotations

import io
import itertools
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from loginrisk.llm.arrays import find_runs
from loginrisk.sources.files import Folder
from loginrisk.sources.scratch import materialize, create_scratch_folder

Batches = Iterable[pa.RecordBatch]

# Small enough that the arrays derived from one chunk fit in the CPU caches.
CHUNK_BYTES = 1 << 20
# Maximum number of payloads that a record batch is split into; with more, they would be too small to compress well.
FAN_OUT = 1024

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROW_BYTES = 64
_MAX_TASKS = 1 << 17
_PACKED_BATCH_SCHEMA = "bucket int, parcel binary"
_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Make this library importable in the executors' Python workers, and limit the Arrow batch size.

    Several copies of each batch are held off-heap, so a size limit is set unless the session already has one.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, 2 * CHUNK_BYTES)
    if spark.sparkContext not in _contexts_with_package:
        _ship_package(spark)
        _contexts_with_package.add(spark.sparkContext)


def _ship_package(spark: SparkSession) -> None:
    package = Path(__file__).resolve().parents[1]
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module in sorted(package.rglob("*.py")):
            zip_file.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(spark, create_scratch_folder(spark, "code"))
    name = f"{package.name}-workers.zip"
    stream = folder.file_system.create(folder.hadoop_path(name), False)
    try:
        stream.write(archive.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(
        folder.file_system.makeQualified(folder.hadoop_path(name)).toString()
    )


def iter_chunks(
    batches: Batches, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into chunks of about ``chunk_bytes`` of ``text``, preserving order. Texts are never split."""
    buffered, remaining_bytes = [], chunk_bytes
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
            + _ROW_BYTES
        )
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        start = 0
        while start < len(batch):
            stop = min(
                len(batch),
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
            )
            buffered.append(batch.slice(start, stop - start))
            remaining_bytes = remaining_bytes - (offsets[stop] - offsets[start])
            start = stop
            if remaining_bytes <= 0:
                chunk = pa.concat_batches(buffered)
                buffered = []
                remaining_bytes = chunk_bytes
                yield chunk
    if buffered:
        yield pa.concat_batches(buffered)


def coalesce_batches(rows: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they have at least ``rows`` rows; the last may have fewer."""
    buffered, row_count = [], 0
    for batch in batches:
        buffered.append(batch)
        row_count += len(batch)
        if row_count >= rows:
            coalesced = pa.concat_batches(buffered)
            buffered = []
            row_count = 0
            yield coalesced
    if row_count:
        yield pa.concat_batches(buffered)


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    prepare_workers(rows.sparkSession)

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_partition, schema)


def map_chunks(
    rows: DataFrame,
    func: Callable[[Batches], Batches],
    schema: str | StructType,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to the chunks of each partition of ``rows``, which must have a ``text`` column."""
    return map_batches(
        rows, lambda batches: func(iter_chunks(batches, chunk_bytes)), schema
    )


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    result_type: str | DataType,
) -> Column:
    """Apply ``func`` to chunks of ``text`` as an Arrow UDF; the other columns never leave the JVM."""
    prepare_workers(spark)

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(chunk["text"])
                for chunk in iter_chunks([pa.record_batch({"text": texts})])
            ]
        )

    return F.arrow_udf(apply_in_chunks, result_type)("text")


def bucket_count(spark: SparkSession, total_bytes: float, bucket_bytes: int) -> int:
    """Return a bucket count that keeps the average within ``bucket_bytes``, with at least one per shuffle partition."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        int(total_bytes // bucket_bytes) + 1,
    )


def map_buckets(
    rows: DataFrame,
    buckets: int,
    func: Callable[[pa.Table], pa.Table],
    schema: str | StructType,
) -> DataFrame:
    """Group by the int column ``bucket`` and apply ``func`` to each group, spreading buckets evenly over partitions."""
    prepare_workers(rows.sparkSession)

    def process_bucket(bucket: pa.Table) -> pa.Table:
        # Workers are reused, and Arrow's allocator would otherwise retain the previous bucket's memory.
        pa.default_memory_pool().release_unused()
        return func(bucket)

    return (
        rows.repartitionById(min(buckets, _MAX_TASKS), "bucket")
        .groupBy("bucket")
        .applyInArrow(process_bucket, schema)
    )


def shuffle_packed(
    rows: DataFrame,
    scatter: Callable[[Batches], Batches],
    records: pa.Schema,
    buckets: int,
    gather: Callable[[pa.RecordBatch], pa.Table],
    schema: str,
    combine: Callable[[Batches], Batches] = iter,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Map chunks of ``rows`` to records with ``scatter``, shuffle by ``bucket``, and apply ``gather`` to each bucket.

    Intended for many small records (with schema ``records``), where Spark's per-row overhead would exceed the data size.
    Records in a batch with the same destination are shuffled as one compressed payload, after the map-side ``combine``
    optionally shrinks or reroutes them. With more than ``fan_out`` buckets the shuffle runs in multiple stages, one per
    digit of the bucket id, so payloads stay large at any scale. The buckets are then processed in as many passes as
    there are stages. Each pass rereads the input and frees its shuffle files, so extra stages need no extra disk.

    Each task sorts its rows by ``doc_id`` and its payloads by their bytes. A task retried after executor loss
    therefore routes every record as before, even if only some buckets are still pending.
    """
    num_stages = next(
        count for count in itertools.count(1) if fan_out**count >= buckets
    )
    radix = next(base for base in itertools.count(1) if base**num_stages >= buckets)

    def build_pass(pass_index: int) -> DataFrame:
        def scatter_and_pack(chunks: Batches) -> Batches:
            pass_batches = (
                batch.filter(batch["bucket"].to_numpy() % num_stages == pass_index)
                for batch in scatter(chunks)
            )
            return (
                _pack_batch(batch, radix ** (num_stages - 1))
                for batch in combine(pass_batches)
            )

        payloads = map_chunks(
            rows.sortWithinPartitions("doc_id"), scatter_and_pack, _PACKED_BATCH_SCHEMA
        )
        for digit in reversed(range(num_stages - 1)):
            payloads = map_buckets(
                payloads,
                buckets,
                partial(_repack_for_next_shuffle, records, radix**digit),
                _PACKED_BATCH_SCHEMA,
            )
        return map_buckets(
            payloads,
            buckets,
            lambda arrived: gather(_unpack_batches(arrived, records)),
            schema,
        )

    return (
        build_pass(0)
        if num_stages == 1
        else reduce(
            DataFrame.union,
            [materialize(build_pass(pass_index)) for pass_index in range(num_stages)],
        )
    )


def _repack_for_next_shuffle(
    records: pa.Schema, stride: int, arrived: pa.Table
) -> pa.Table:
    return pa.table(
        _pack_batch(_unpack_batches(arrived.sort_by("parcel"), records), stride)
    )


def _pack_batch(batch: pa.RecordBatch, stride: int) -> pa.RecordBatch:
    """Build one compressed payload per range of ``stride`` buckets, routed by its hash to a bucket in that range."""
    range_ids = batch["bucket"].to_numpy() // stride
    order = np.argsort(range_ids.astype(np.uint16), kind="stable")
    batch, range_ids = batch.take(order), range_ids[order]
    run_starts, counts = find_runs(range_ids)
    compressor = zstandard.ZstdCompressor(level=1)
    payloads = [
        compressor.compress(batch.slice(start, count).serialize())
        for start, count in zip(run_starts, counts)
    ]
    bucket_ids = [
        int(r) * stride + xxhash.xxh3_64_intdigest(p) % stride
        for r, p in zip(range_ids[run_starts], payloads)
    ]
    return pa.record_batch(
        {
            "bucket": pa.array(bucket_ids, pa.int32()),
            "parcel": pa.array(payloads, pa.binary()),
        }
    )


def _unpack_batches(arrived: pa.Table, records: pa.Schema) -> pa.RecordBatch:
    decompress = zstandard.ZstdDecompressor().decompress
    return pa.concat_batches(
        [
            pa.ipc.read_record_batch(pa.py_buffer(decompress(payload.as_py())), records)
            for payload in arrived["parcel"]
        ]
    )
