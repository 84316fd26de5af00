"""Read and write a corpus as a single Huffman-coded stream of token ids.

A token folder contains:

- ``codebook.json``: the block size and the code length of every id, which determines the canonical code. It is
  written last, so its presence marks the folder as complete.
- ``segments/part=N/``: Parquet files, with partitions in stream order. Each row is a segment of whole documents:
  ``start`` and ``end`` (its stream offsets), ``doc_ids``, ``doc_tokens``, the encoded ``bits``, and
  ``checkpoints``, the bit offset of each block. Each block can be decoded independently.

Parquet is used only as a container, so that Spark can commit the files on any file system and retry failed tasks.
"""

from __future__ import annotations

import itertools
import json
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginrisk.llm.arrays import to_binary_array, counts_to_offsets, find_runs
from loginrisk.llm.huffman import HuffmanCode, limited_code_lengths
from loginrisk.llm.tables import deduplicate_by_id
from loginrisk.llm.tasks import Batches, map_batches, map_chunks
from loginrisk.llm.tokenizing import Encoder
from loginrisk.sources.files import Folder
from loginrisk.sources.scratch import materialize, release

_CODEBOOK_FILENAME = "codebook.json"
_RAW_SEGMENTS_SCHEMA = "part int, offset long, tokens long, doc_ids array<long>, doc_tokens array<long>, ids binary"
_SEGMENTS_SCHEMA = "start long, end long, doc_ids array<long>, doc_tokens array<long>, checkpoints array<long>, bits binary"
_TEXT_CHUNK_BYTES = 10 << 20
_SEGMENT_TOKENS = 1 << 19
# Rows are about 1 MB each, so the Parquet writer must check its buffered size after every row.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "4",
    "parquet.enable.dictionary": "false",
}


def write_token_files(
    docs_df: DataFrame,
    target: str,
    tokenizer_file: str,
    end_id: int,
    max_code_bits: int = 18,
    block_tokens: int = 512,
) -> None:
    """Write each text's token ids, followed by ``end_id``, to the new folder ``target`` in ascending ``doc_id`` order.

    The Huffman code is built from corpus-wide token counts. ``max_code_bits`` bounds the decoding table size and
    must be large enough for the number of distinct ids. ``tokenizer_file`` is read only on the driver.

    A null or empty text produces only ``end_id``, and texts are never truncated. Rows with a null id are dropped,
    and the rest are deduplicated by id, keeping the maximum text value. Other columns are ignored. Empty input
    produces a folder that reads back as empty.
    """
    spark = docs_df.sparkSession
    encoder = Encoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    vocab_size = max(encoder.vocabulary_size, end_id + 1)
    id_type = np.min_scalar_type(vocab_size - 1)
    sorted_df = (
        deduplicate_by_id(docs_df.select(F.col("doc_id").cast("long"), "text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    tokenize = partial(
        _tokenize_to_segments, spark.sparkContext.broadcast(encoder), end_id, id_type
    )
    raw_segments_df = materialize(
        map_chunks(sorted_df, tokenize, _RAW_SEGMENTS_SCHEMA, _TEXT_CHUNK_BYTES),
        **_LARGE_ROW_PARQUET_OPTIONS,
    )

    code_lengths = limited_code_lengths(
        _count_token_ids(raw_segments_df, vocab_size, id_type), max_code_bits
    )
    tokens_per_partition = dict(
        sorted(raw_segments_df.groupBy("part").agg(F.sum("tokens")).collect())
    )
    part_starts = dict(
        zip(
            tokens_per_partition,
            itertools.accumulate(tokens_per_partition.values(), initial=0),
        )
    )
    encode = partial(
        _encode_segments, HuffmanCode(code_lengths, block_tokens), part_starts, id_type
    )
    encoded_df = map_batches(
        raw_segments_df, encode, f"{_SEGMENTS_SCHEMA}, part string"
    ).sortWithinPartitions("part", "start")
    encoded_df.write.options(
        compression="none", **_LARGE_ROW_PARQUET_OPTIONS
    ).partitionBy("part").parquet(f"{target}/segments")
    release(raw_segments_df)

    codebook = {
        "end_id": end_id,
        "block_tokens": block_tokens,
        "code_lengths": code_lengths.tolist(),
    }
    Folder(spark, target).publish_text(
        _CODEBOOK_FILENAME, json.dumps(codebook), f"_{_CODEBOOK_FILENAME}"
    )


def read_codebook(spark: SparkSession, folder: str) -> HuffmanCode:
    codebook = json.loads(Folder(spark, folder).read_text(_CODEBOOK_FILENAME))
    return HuffmanCode(codebook["code_lengths"], codebook["block_tokens"])


def read_segments(spark: SparkSession, folder: str) -> DataFrame:
    return (
        spark.read.schema(_SEGMENTS_SCHEMA)
        .option("recursiveFileLookup", True)
        .parquet(f"{folder}/segments")
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode a token folder into one row per document.

    The columns are ``doc_id``, ``start`` (stream offset), ``n_tokens`` and ``ids`` (little-endian 32-bit integers).
    """
    decode = partial(_decode_documents, read_codebook(spark, folder))
    return map_batches(
        read_segments(spark, folder),
        decode,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, end: int
) -> DataFrame:
    """Read the tokens in ``[start, end)``, returning one row of ``start`` and ``ids`` per overlapping segment.

    Only blocks that overlap the range are decoded, so a training run can resume from any offset. Offsets outside
    the stream are ignored, and an empty range returns no rows.
    """
    segments_df = read_segments(spark, folder).filter(
        (F.col("end") > start) & (F.col("start") < end) & F.lit(start < end)
    )
    decode = partial(_decode_range, read_codebook(spark, folder), start, end)
    return map_batches(
        segments_df.drop("doc_ids", "doc_tokens"), decode, "start long, ids binary"
    )


def _tokenize_to_segments(
    encoder: Broadcast[Encoder], end_id: int, id_type: np.dtype, chunks: Batches
) -> Batches:
    partition_id = TaskContext.get().partitionId()
    offset = 0
    for chunk in chunks:
        ids, counts = encoder.value.encode(chunk["text"])
        ids = np.insert(ids.astype(id_type), np.cumsum(counts), end_id)
        doc_ids = chunk["doc_id"].to_numpy()
        doc_offsets = counts_to_offsets(counts + 1)
        for first_doc, num_docs in zip(*find_runs(doc_offsets[:-1] // _SEGMENT_TOKENS)):
            segment_doc_offsets = doc_offsets[first_doc : first_doc + num_docs + 1]
            yield pa.record_batch(
                {
                    "part": pa.array([partition_id], pa.int32()),
                    "offset": [offset + segment_doc_offsets[0]],
                    "tokens": [segment_doc_offsets[-1] - segment_doc_offsets[0]],
                    "doc_ids": [doc_ids[first_doc : first_doc + num_docs]],
                    "doc_tokens": [np.diff(segment_doc_offsets)],
                    "ids": [
                        ids[segment_doc_offsets[0] : segment_doc_offsets[-1]].tobytes()
                    ],
                }
            )
        offset += len(ids)


def _count_token_ids(
    raw_segments_df: DataFrame, vocab_size: int, id_type: np.dtype
) -> np.ndarray:
    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                counts += np.bincount(
                    np.frombuffer(ids.as_buffer(), id_type), minlength=vocab_size
                )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "seen": counts[counts > 0]}
        )

    partial_counts_df = map_batches(
        raw_segments_df.select("ids"), count_partition, "id long, seen long"
    )
    totals = partial_counts_df.groupBy("id").agg(F.sum("seen").alias("seen")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["seen"].to_numpy()
    return counts


def _encode_segments(
    code: HuffmanCode, part_starts: dict[int, int], id_type: np.dtype, batches: Batches
) -> Batches:
    for batch in batches:
        for segment in batch.to_struct_array():
            partition_id = segment["part"].as_py()
            start = part_starts[partition_id] + segment["offset"].as_py()
            bits, checkpoints = code.encode(
                np.frombuffer(segment["ids"].as_buffer(), id_type)
            )
            yield pa.record_batch(
                {
                    "start": [start],
                    "end": [start + segment["tokens"].as_py()],
                    "doc_ids": [segment["doc_ids"].values.to_numpy()],
                    "doc_tokens": [segment["doc_tokens"].values.to_numpy()],
                    "checkpoints": [checkpoints],
                    "bits": [bits],
                    "part": [f"{partition_id:07d}"],
                }
            )


def _decode_documents(code: HuffmanCode, batches: Batches) -> Batches:
    for batch in batches:
        for segment in batch.to_struct_array():
            counts = segment["doc_tokens"].values.to_numpy()
            doc_offsets = counts_to_offsets(counts)
            ids = code.decode(
                segment["bits"].as_py(),
                segment["checkpoints"].values.to_numpy(),
                doc_offsets[-1],
            )
            yield pa.record_batch(
                {
                    "doc_id": segment["doc_ids"].values,
                    "start": segment["start"].as_py() + doc_offsets[:-1],
                    "n_tokens": counts,
                    "ids": to_binary_array(
                        ids.astype("<u4", copy=False), 4 * doc_offsets
                    ).cast(pa.binary()),
                }
            )


def _decode_range(code: HuffmanCode, start: int, end: int, batches: Batches) -> Batches:
    for batch in batches:
        for segment in batch.to_pylist():
            first_offset = max(start - segment["start"], 0)
            last_offset = min(end, segment["end"]) - segment["start"] - 1
            first_block, offset_in_block = divmod(first_offset, code.block_symbols)
            checkpoints = segment["checkpoints"][
                first_block : last_offset // code.block_symbols + 1
            ]
            ids = code.decode(
                segment["bits"],
                checkpoints,
                offset_in_block + last_offset - first_offset + 1,
            )[offset_in_block:]
            yield pa.record_batch(
                {
                    "start": [segment["start"] + first_offset],
                    "ids": [ids.astype("<u4").tobytes()],
                }
            )
