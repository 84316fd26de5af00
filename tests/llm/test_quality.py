"""Tests for the label model against known rates and the quality scorer against held-out labels."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from loginrisk.llm.quality import fit_quality_model, filter_by_quality, score_quality
from loginrisk.llm.tables import DOCUMENTS
from loginrisk.llm.text_measures import AnalysedTexts
from loginrisk.llm.weak_labels import Labeller, LabelModel, standard_labellers
from loginrisk.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_prose,
    query_corpus,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def model(spark, medium_data):
    random_labeller = Labeller(
        "coin",
        False,
        lambda measures: (measures.punctuation * 1e6).astype(int) % 4 == 0,
    )
    train_df = read_table(spark, medium_data, DOCUMENTS).filter("doc_id % 2 = 0")
    return fit_quality_model(
        train_df, [*standard_labellers(), random_labeller], max_training_rows=400
    )


def test_expectation_maximisation_recovers_simulated_labeller_accuracies():
    rng = np.random.default_rng(10)
    votes_good = np.array([False, False, False, True, True])
    is_good = rng.random(200_000) < 0.7
    fired = rng.random((200_000, 5)) < np.where(
        is_good[:, None], [0.02, 0.1, 0.4, 0.9, 0.6], [0.9, 0.8, 0.9, 0.1, 0.4]
    )
    model = LabelModel.fit(
        votes_good, *np.unique(fired @ 2 ** np.arange(5), return_counts=True)
    )
    true_accuracies = [
        np.mean(is_good[fired[:, labeller]] == votes_good[labeller])
        for labeller in range(5)
    ]
    assert model.accuracies == pytest.approx(
        true_accuracies, abs=0.01
    ) and model.good_share == pytest.approx(0.7, abs=0.01)


def test_held_out_accuracy(spark, medium_data, model):
    labels = dict(
        query_corpus(
            medium_data, "SELECT doc_id, quality = 1 FROM labels WHERE doc_id % 2 = 1"
        )
    )
    predictions = dict(
        score_quality(read_table(spark, medium_data, DOCUMENTS), model)
        .select("doc_id", "keep")
        .collect()
    )
    assert (
        np.mean([predictions[doc_id] for doc_id, is_good in labels.items() if is_good])
        >= 0.99
    )
    assert (
        np.mean(
            [
                not predictions[doc_id]
                for doc_id, is_good in labels.items()
                if not is_good
            ]
        )
        >= 0.85
    )


def test_random_labeller_gets_low_estimated_accuracy(model):
    assert model.accuracies["coin"] < 0.3 < 0.9 < model.accuracies["many_symbols"]


def test_filter_keeps_all_documents_in_clean_corpus(spark):
    rng = random.Random(11)
    docs = documents(
        spark,
        [(doc_id, random_prose(rng, rng.randint(1, 400))) for doc_id in range(300)],
    )
    assert filter_by_quality(docs, fit_quality_model(docs)).count() == 300


def transliterate(text: str, first_letter: str, full_stop: str) -> str:
    """Lowercase ``text``, map a-z to the code points starting at ``first_letter`` and replace full stops."""
    letter_map = {ord("a") + offset: ord(first_letter) + offset for offset in range(26)}
    return text.lower().translate({**letter_map, ord("."): full_stop})


def test_filter_keeps_long_and_non_latin_prose_and_drops_non_ascii_junk(spark):
    rng = random.Random(13)
    scripts = [("a", "."), ("а", "."), ("क", "।"), ("ا", "۔"), ("ሀ", "።"), ("ա", "։")]
    good_texts = [
        transliterate(random_prose(rng, rng.randint(150, 500)), *script)
        for script in scripts
        for _ in range(40)
    ]
    good_texts += [
        transliterate(random_prose(rng, 2000), "一", "。").replace(" ", "")
        for _ in range(10)
    ] + [random_prose(rng, 1_500_000)]
    # Synthetic low-quality text: runs of pictograms, and text decoded with the wrong encoding.
    bad_texts = [
        " ".join(
            "".join(rng.choices("★█░✔➤🔥💰", k=rng.randint(2, 6))) for _ in range(80)
        )
        for _ in range(20)
    ]
    bad_texts += [
        random_prose(rng, 200).translate(dict.fromkeys(map(ord, "aeiou"), "\ufffd"))
        for _ in range(20)
    ]
    docs = documents(spark, enumerate(good_texts + bad_texts))
    filtered_df = filter_by_quality(docs, fit_quality_model(docs))
    assert sorted(row.doc_id for row in filtered_df.select("doc_id").collect()) == list(
        range(len(good_texts))
    )


def test_multibyte_characters_count_once_and_invalid_utf8_counts_as_symbols():
    # The last three are intentionally malformed: each contains a truncated UTF-8 sequence.
    texts = [
        "AB 12 #".encode(),
        "ÄЖ ١٢ 🔥".encode(),
        b"AB 12 \xf0\x9f",
        b"\xe2 AB 12",
        b"AB 12 \xf0",
    ]
    measures = AnalysedTexts(pa.array(texts)).measures
    for ratios in (
        measures.capitals,
        measures.digits,
        measures.symbols,
        measures.non_words,
    ):
        assert ratios[0] > 0 and (ratios == ratios[0]).all()


def test_edge_case_rows_are_scored_and_retained_rows_are_unchanged(spark, model):
    rng = random.Random(12)
    good_rows = [
        (1, random_prose(rng, 200)),
        (None, random_prose(rng, 90)),
        (2, random_prose(rng, 60_000)),
    ]
    good_rows.append(
        (
            8,
            f"{random_prose(rng, 6)} Orders 20250309114 and 20250310227 came to 1480 and 96310.",
        )
    )
    # Synthetic low-quality rows.
    bad_rows = [
        (3, None),
        (4, ""),
        (5, " \n"),
        (6, "buy " * 500),
        (7, "### $$$ &&& *** " * 30),
    ]
    docs = with_clashing_columns(
        documents(spark, [*good_rows, good_rows[0], *bad_rows]),
        "score",
        "keep",
        "pattern",
    )
    filtered_df = filter_by_quality(docs, model)
    assert filtered_df.columns == docs.columns
    assert_same_rows(filtered_df.select("doc_id", "text"), [*good_rows, good_rows[0]])
    edge_case_docs = with_clashing_columns(
        documents(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2]),
        "score",
        "pattern",
    )
    scores = [
        row.score
        for row in score_quality(
            edge_case_docs, fit_quality_model(edge_case_docs)
        ).collect()
    ]
    assert (
        len(scores) == 2 * len(EDGE_CASE_TEXTS)
        and scores.count(0) == 6
        and all(0 <= score <= 1 for score in scores)
    )


def test_empty_training_table_gives_neutral_model(spark):
    neutral_model = fit_quality_model(documents(spark, []))
    assert collect_rows(score_quality(documents(spark, []), neutral_model)) == []
    assert collect_rows(
        score_quality(documents(spark, [(1, "text")]), neutral_model)
    ) == [(1, 0.5, True)]
