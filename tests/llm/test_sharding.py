"""Tests for the external shuffle: no data loss, balanced shards and a deterministic, uniform order."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from loginrisk.llm import jobs
from loginrisk.llm.sharding import write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    query_corpus,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows


def assert_shards_contiguous_and_balanced(rows, num_shards: int) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    counts = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert sum(counts) == len(rows) and max(counts) - min(counts) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def collect_ordered_doc_ids(sharded_df) -> list:
    return [row.doc_id for row in sharded_df.orderBy("shard", "slot").collect()]


def test_order_is_uniform_and_depends_on_seed_not_partitioning(spark, tmp_path):
    docs = documents(spark, [(doc_id, "text") for doc_id in range(3001)])
    sharded_df = write_shards(docs, f"{tmp_path}/a", 7, bucket_bytes=10_000)
    assert_shards_contiguous_and_balanced(sharded_df.collect(), 7)
    order = collect_ordered_doc_ids(sharded_df)
    assert sorted(order) == list(range(3001))
    assert (
        abs(np.corrcoef(order, range(3001))[0, 1]) < 0.06
        and 0.47 < np.mean(np.diff(order) > 0) < 0.53
    )
    assert order == collect_ordered_doc_ids(
        write_shards(docs.repartition(5), f"{tmp_path}/b", 7, bucket_bytes=10_000)
    )
    assert order != collect_ordered_doc_ids(
        write_shards(docs, f"{tmp_path}/c", 7, seed=-1, bucket_bytes=10_000)
    )
    slots_by_file = [
        pq.read_table(file)["slot"].to_pylist()
        for file in tmp_path.glob("a/shard=*/*.parquet")
    ]
    assert len(slots_by_file) > 7 and all(
        slots == sorted(slots) for slots in slots_by_file
    )


def test_writes_all_edge_case_rows_and_spreads_duplicates_across_shards(
    spark, tmp_path
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a"),
        (None, "b"),
        (50, "long " * 400_000),
        *[(60, "again")] * 100,
    ]
    rows += [(doc_id, "once") for doc_id in range(100, 300)]
    docs = with_clashing_columns(
        documents(spark, rows), "shard", "slot", "input_slot", "copy"
    )
    sharded_df = write_shards(
        docs.selectExpr("*", "map(1, 2) AS pairs"), f"{tmp_path}/out", 4
    )
    assert sharded_df.columns[2:5] == ["input_shard", "input_input_slot", "input_slot"]
    assert_same_rows(sharded_df.select("doc_id", "text"), rows)
    assert_shards_contiguous_and_balanced(sharded_df.collect(), 4)
    assert (
        max(
            Counter(
                row.shard for row in sharded_df.filter("doc_id = 60").collect()
            ).values()
        )
        < 45
    )


def test_duplicate_rows_and_hot_ids_do_not_skew_buckets(spark, tmp_path):
    rows = [
        *[(1, "again")] * 2001,
        *[(None, f"text {n}") for n in range(2000)],
        *[(n, "once") for n in range(2000)],
    ]
    sharded_df = write_shards(
        documents(spark, rows), f"{tmp_path}/out", 1, bucket_bytes=21_000
    )
    assert_same_rows(sharded_df.select("doc_id", "text"), rows)
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in tmp_path.glob("out/shard=0/*.parquet")
    ]
    assert len(row_counts) == 20 and max(row_counts) < 1.25 * len(rows) / 20


@pytest.mark.parametrize("count", [0, 2])
def test_fewer_rows_than_shards(spark, tmp_path, count):
    sharded_rows = write_shards(
        documents(spark, [(doc_id, "text") for doc_id in range(count)]),
        f"{tmp_path}/out",
        5,
    ).collect()
    assert len(sharded_rows) == count
    assert_shards_contiguous_and_balanced(sharded_rows, 5)


def test_existing_output_path_is_not_overwritten(spark, tmp_path):
    (tmp_path / "precious").write_text("kept")
    with pytest.raises(Exception, match="already exists"):
        write_shards(documents(spark, [(1, "text")]), str(tmp_path), 2)
    assert (tmp_path / "precious").read_text() == "kept"


def test_job_reports_sizes_and_checksums_of_written_texts(spark, small_data):
    report = jobs.shuffled_shards(spark, small_data)
    assert_shards_contiguous_and_balanced(report.collect(), 40)
    texts = query_corpus(small_data, "SELECT doc_id, encode(text) FROM documents")
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "rows", None)
        for doc_id, text in texts
    ]
    assert sorted(collect_rows(report.drop("shard", "slot"))) == sorted(expected)
