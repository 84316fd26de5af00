"""Tests for substring deduplication against a brute-force sliding-window reference."""

from __future__ import annotations

import random
from collections import Counter
from functools import partial
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from loginrisk.llm import jobs, jobs_sql, shingles, substrings
from loginrisk.llm.shingles import Shingling, find_common_shingles
from loginrisk.llm.substrings import (
    WindowSettings,
    remove_repeated_passages,
    extract_super_kmers,
)
from loginrisk.llm.tasks import shuffle_packed
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_prose,
    query_corpus,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_rows


def brute_force(rows, window_size: int) -> list[tuple]:
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        words = split_words(text)
        windows = [
            tuple(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        ]
        removed = {
            i + j
            for i, window in enumerate(windows)
            if window in seen
            for j in range(window_size)
        }
        seen.update(windows)
        result.append(
            (
                doc_id,
                len(words),
                len(removed),
                " ".join(w for i, w in enumerate(words) if i not in removed),
            )
        )
    return result


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    rng = random.Random(2)
    passages = [random_prose(rng, length) for length in (12, 13, 14, 30, 80)]
    long_text = random_prose(rng, 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "la " * 40,
        "la " * 13,
        "la " * 12,
        long_text,
        long_text[500_000:500_600],
    ]
    texts += [
        f"{random_prose(rng, rng.randint(0, 25))} {rng.choice(passages)}\n{random_prose(rng, 20)}"
        for _ in range(200)
    ]
    texts += (
        [passages[-1]] * 100
        + [apply_random_edits(rng, passages[-1], 3) for _ in range(40)]
        + [(random_prose(rng, 20) + " ") * 3]
    )
    return list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))


@pytest.mark.parametrize(
    "settings", [WindowSettings(), WindowSettings(3, 3), WindowSettings(50, 1)], ids=str
)
def test_removed_words_match_brute_force(spark, corpus, settings):
    deduplicated_df = remove_repeated_passages(
        documents(spark, corpus), settings, keep_spacing=False
    )
    assert_same_rows(
        deduplicated_df.drop("removed"), brute_force(corpus, settings.window_words)
    )


def test_multi_stage_shuffle_with_many_buckets_matches_brute_force(spark, corpus):
    with mock.patch.object(
        substrings, "shuffle_packed", partial(shuffle_packed, fan_out=3)
    ):
        deduplicated_df = remove_repeated_passages(
            documents(spark, corpus), WindowSettings(bucket_bytes=300_000), False
        )
    assert_same_rows(deduplicated_df.drop("removed"), brute_force(corpus, 13))


def test_repeated_spans_are_correct_when_all_window_hashes_collide():
    texts = [
        "a b c d e",
        "b a c d e",
        "x a b c d e y",
        "la di " * 50_000,
        "di la " * 50_000 + "end",
    ]
    records = pa.record_batch(
        {
            "doc_id": range(5),
            "start": [0] * 5,
            "words": [len(split_words(text)) for text in texts],
            "text": texts,
        }
    )
    with mock.patch.object(
        substrings, "gram_hashes", lambda hashes, length: np.zeros_like(hashes)
    ):
        spans = substrings._find_repeated_spans(5, records)
    assert [tuple(span.values()) for span in spans.to_pylist()] == [
        (2, 1, 6),
        (4, 0, 100_000),
    ]


def test_shared_boilerplate_does_not_skew_buckets(spark):
    rng = random.Random(3)
    boilerplate = random_prose(rng, 12)
    rows = [
        (doc_id, f"{random_prose(rng, 15)} {boilerplate} {random_prose(rng, 15)}")
        for doc_id in range(2000)
    ]
    common_shingles = find_common_shingles(
        documents(spark, rows), Shingling(4, fold_case=False)
    )
    chunk = pa.record_batch(list(map(list, zip(*rows))), ["doc_id", "text"])
    bucket_counts = Counter(
        extract_super_kmers(chunk, WindowSettings(), common_shingles, 50)[
            "bucket"
        ].to_pylist()
    )
    assert max(bucket_counts.values()) < 1.5 * sum(bucket_counts.values()) / 50


def test_common_shingle_table_keeps_most_frequent_within_size_limit(spark):
    rows = [
        (
            doc_id,
            f"own{doc_id} everywhere {'often' * (doc_id % 2)} sometimes{doc_id % 10}",
        )
        for doc_id in range(300)
    ]
    with mock.patch.object(shingles, "MAX_COMMON", 5):
        assert (
            len(find_common_shingles(documents(spark, rows), Shingling(1)).levels) == 2
        )


def test_preserves_spacing_reports_spans_and_handles_edge_case_rows(spark):
    rows = [(1, "a b c")] * 2 + [
        (2, " x\ty\n\na b  c z  "),
        (3, None),
        (None, "x y a"),
        (4, "a"),
        (4, "q a b c"),
    ]
    docs = with_clashing_columns(documents(spark, rows), "spans", "n_words")
    assert sorted(
        collect_rows(remove_repeated_passages(docs, WindowSettings(3, 2)))
    ) == [
        (1, 3, 0, [], "a b c"),
        (2, 6, 3, [(2, 5)], "x\ty\n\nz"),
        (3, 0, 0, [], ""),
        (4, 4, 3, [(1, 4)], "q"),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_removes_nothing_from_table_without_words(spark, rows):
    assert collect_rows(remove_repeated_passages(documents(spark, rows))) == [
        (doc_id, 0, 0, [], "") for doc_id, _ in rows
    ]


def test_job_matches_reference_sql(spark, medium_data):
    expected = query_corpus(medium_data, jobs_sql.REPEATED_PASSAGES_SQL)
    assert any(0 < num_removed < num_words for _, num_words, num_removed, _ in expected)
    assert_same_rows(jobs.repeated_passages(spark, medium_data), expected)
