"""Test alignment against a reference Smith-Waterman, and leak detection on injected synthetic benchmark items."""

from __future__ import annotations

import random
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loginrisk.llm import alignment, jobs
from loginrisk.llm.alignment import (
    LeakSettings,
    SeedIndex,
    normalise_words,
    smith_waterman,
)
from loginrisk.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    build_leak_report,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_prose,
    query_corpus,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows

BENCHMARK_ITEM = (
    "Which river flows through the old harbour town of Velmora in early spring?"
)
SEQUENCES = st.lists(st.integers(0, 3), min_size=1, max_size=14)


def reference_alignment_score(pattern, text) -> int:
    scores = np.zeros((len(pattern) + 1, len(text) + 1), int)
    for i, pattern_token in enumerate(pattern):
        for j, text_token in enumerate(text):
            diagonal_score = scores[i, j] + (2 if pattern_token == text_token else -1)
            scores[i + 1, j + 1] = max(
                0, diagonal_score, scores[i, j + 1] - 1, scores[i + 1, j] - 1
            )
    return scores.max()


def make_benchmark(spark, rows):
    return documents(spark, rows, "item_id")


def collect_copies(items: list[str], texts: list[str]) -> list[tuple]:
    words = normalise_words(pa.array(items))
    copies = SeedIndex(words, np.full(len(words), 10.0), LeakSettings()).copies_in(
        pa.array(texts)
    )
    return list(
        zip(
            *[
                copies[name].tolist()
                for name in ("text", "item", "points", "start", "end")
            ]
        )
    )


@given(SEQUENCES, SEQUENCES)
@settings(deadline=None)
def test_alignment_score_and_span_match_reference(pattern, text):
    [score], [start], [end] = smith_waterman(np.array([pattern]), np.array([text]))
    assert (
        score
        == reference_alignment_score(pattern, text)
        == reference_alignment_score(pattern, text[start:end])
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 4000])
def test_detects_injected_copies_without_false_positives(spark, block_bytes):
    rng = random.Random(13)
    items = [random_prose(rng, rng.randint(20, 60)) for _ in range(30)] + [
        random_prose(rng, 700)
    ]
    perturbations = [
        lambda text: text,
        lambda text: text.upper().replace(".", " —").replace(" ", " \n"),
        lambda text: apply_random_edits(rng, text, len(text.split()) // 6),
        lambda text: " ".join(
            "changed" if i % 4 == 3 else word for i, word in enumerate(text.split())
        ),
        lambda text: " ".join(text.split()[-14:]),
    ]
    injected = [
        (item_id, perturb(text))
        for item_id, text in enumerate(items)
        for perturb in perturbations
    ]
    injected += [(0, items[0])] * 300
    rows = [
        (
            doc_id,
            f"{random_prose(rng, doc_id % 90)} {copy} {random_prose(rng, doc_id % 7)}",
        )
        for doc_id, (_, copy) in enumerate(injected)
    ]
    rows += [(-1, f"{random_prose(rng, 200_000)} {items[1]}")] + [
        (1000 + i, random_prose(rng, 300)) for i in range(400)
    ]
    leaks_df = find_leaks(
        documents(spark, rows),
        make_benchmark(spark, enumerate(items)),
        block_bytes=block_bytes,
    )
    expected = [
        (-1, 1),
        *[(doc_id, item_id) for doc_id, (item_id, _) in enumerate(injected)],
    ]
    assert_same_rows(leaks_df.select("doc_id", "item_id"), expected)


def test_edited_copy_has_expected_score_and_span(spark):
    text = "Quiz time! Which river runs through the harbour town of Velmora in early spring? Nobody knows."
    docs_df = documents(spark, [(1, text), (2, "the old harbour town is quiet")])
    leaks_df = find_leaks(docs_df, make_benchmark(spark, [(7, BENCHMARK_ITEM)]))
    assert collect_rows(leaks_df.drop("row_key")) == [
        (1, 7, 2 * 11 - 1 - 1, 20 / 26, 2, 14)
    ]


def test_detects_copies_in_text_without_spaces():
    rng = random.Random(19)

    def random_ideographs(count: int) -> str:
        return "".join(chr(rng.randrange(0x4E00, 0x5600)) for _ in range(count))

    first = random_ideographs(10)
    second = random_ideographs(14)
    texts = [
        f"{random_ideographs(50)}{first}，{second}{random_ideographs(9)}。",
        f"{random_ideographs(3)}「{first}」{second[:6]}これ{second[7:]}！",
        f"{random_ideographs(300)}{first[:7]}{random_ideographs(300)}",
        f"🙂 {BENCHMARK_ITEM}",
    ]
    assert collect_copies([f"{first}，{second}？", BENCHMARK_ITEM], texts) == [
        (0, 0, 48, 50, 74),
        (1, 0, 45, 3, 27),
        (3, 1, 26, 1, 14),
    ]


def test_duplicate_passage_is_aligned_once_and_reported_per_item():
    with mock.patch.object(
        alignment, "smith_waterman", side_effect=smith_waterman
    ) as mock_align:
        copies = collect_copies(
            ["ha " * 6400, BENCHMARK_ITEM, "ha " * 128], ["ha " * 1280]
        )
    assert copies == [(0, 0, 256, 0, 128), (0, 2, 256, 0, 128)]
    assert sum(len(call.args[0]) for call in mock_align.call_args_list) == 1280 // 128


def test_results_are_independent_of_hit_batch_size():
    rng = random.Random(18)
    items = [f"Pick the right answer: {random_prose(rng, 30)}" for _ in range(40)]
    texts = [
        f"{random_prose(rng, 50)} {apply_random_edits(rng, item, 3)} Pick the right answer. {item}"
        for item in items[:10]
    ]
    baseline = collect_copies(items, texts)
    assert [copy[:3] for copy in baseline] == [(i, i, 2 * 34) for i in range(10)]
    with mock.patch.object(alignment, "_HITS_AT_ONCE", 25):
        assert collect_copies(items, texts) == baseline


def test_handles_edge_case_documents_and_benchmark_items(spark):
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (None, "yes or no"), (50, "clean twin")]
    docs_df = with_clashing_columns(
        documents(
            spark,
            [
                *clean_rows,
                (None, BENCHMARK_ITEM),
                (50, BENCHMARK_ITEM),
                (50, BENCHMARK_ITEM),
            ],
        ),
        "row_key",
        "item_id",
    )
    edge_case_items = [
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (None, BENCHMARK_ITEM),
        (2, None),
        (3, "?"),
        (4, "yes"),
    ]
    benchmark_df = with_clashing_columns(make_benchmark(spark, edge_case_items))
    decontaminated_df = drop_contaminated(docs_df, benchmark_df)
    assert decontaminated_df.columns == docs_df.columns
    assert_same_rows(decontaminated_df.select("doc_id", "text"), clean_rows)
    flagged_rows = [(doc_id, True, [1], 1.0) for doc_id in (None, 50, 50)]
    assert_same_rows(
        build_leak_report(docs_df, benchmark_df),
        [*flagged_rows, *[(doc_id, False, [], 0.0) for doc_id, _ in clean_rows]],
    )


@pytest.mark.parametrize(
    "docs, items",
    [
        ([], [(1, BENCHMARK_ITEM)]),
        ([(1, BENCHMARK_ITEM)], []),
        ([(1, BENCHMARK_ITEM)], [(1, "?")]),
    ],
)
def test_finds_no_leaks_when_either_input_has_no_words(spark, docs, items):
    assert (
        collect_rows(find_leaks(documents(spark, docs), make_benchmark(spark, items)))
        == []
    )


def test_job_flags_all_verbatim_copies_and_few_other_documents(spark, medium_data):
    query = "SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    verbatim_ids = {doc_id for (doc_id,) in query_corpus(medium_data, query)}
    flagged_ids = {
        row.doc_id
        for row in jobs.benchmark_leaks(spark, medium_data)
        .filter("contaminated")
        .collect()
    }
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 2 * len(verbatim_ids)
    )
