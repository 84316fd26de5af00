"""Tests for Viterbi against exhaustive search and parsing against held-out transcripts. All chats are synthetic."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from loginrisk.llm.transcripts import (
    fit_transcript_model,
    format_transcripts,
    render_chatml,
    viterbi,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_prose,
    with_clashing_columns,
)
from tests.support import collect_rows

LABELLED_SCHEMA = "text string, turn_starts array<struct<line: int, role: string>>"
KNOWN_STYLES = [
    ("System: ", "User: ", "Assistant: "),
    ("[setup] ", "[client] ", "[agent] "),
    ("<|s|>", "<|q|>", "<|a|>"),
]
UNSEEN_STYLE = ("**Preface:** ", "**Robin:** ", "**Helper Bot:** ")


def make_transcript(
    rng: random.Random, style: tuple, marker_drop_rate: float = 0.05
) -> tuple[str, list, list]:
    """Generate a random transcript and return its text, turn starts and turns."""
    marker_by_role = dict(zip(("system", "user", "assistant"), style))
    roles = ["system"] * (rng.random() < 0.3) + ["user", "assistant"] * rng.randint(
        2, 4
    )
    lines, turn_starts, turns = [], [], []
    for role in roles:
        content = random_prose(
            rng, rng.randint(40, 150) if role == "assistant" else rng.randint(3, 25)
        )
        content += rng.choice(
            ["\nNote: this is no speaker.", "\n\nA new paragraph.", *[""] * 8]
        )
        turn_starts.append((len(lines), role))
        turns.append({"role": role, "content": content})
        lines += [
            *(
                ("" if rng.random() < marker_drop_rate else marker_by_role[role])
                + content
            ).split("\n"),
            "",
        ]
    return "\n".join(lines), turn_starts, turns


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(14)
    rows = [make_transcript(rng, rng.choice(KNOWN_STYLES))[:2] for _ in range(1000)]
    edge_case_rows = [
        (None, [(0, "user")]),
        ("text", None),
        ("text", []),
        ("a\nb", [None, (1, None), (9, "user"), (None, "x")]),
    ]
    return fit_transcript_model(
        spark.createDataFrame(rows + edge_case_rows, LABELLED_SCHEMA)
    )


def test_viterbi_matches_exhaustive_search():
    rng = np.random.default_rng(15)
    for length in (1, 2, 3, 4, 5) * 4:
        initial, final, transitions, emissions = (
            rng.normal(size=shape) for shape in (3, 3, (3, 3), (length, 3))
        )
        scores = {
            path: initial[path[0]]
            + final[path[-1]]
            + sum(transitions[path[:-1], path[1:]])
            + sum(emissions[range(length), path])
            for path in itertools.product(range(3), repeat=length)
        }
        assert tuple(viterbi(initial, transitions, final, emissions)) == max(
            scores, key=scores.get
        )


@pytest.mark.parametrize(
    "styles, lost_markers, least",
    [(KNOWN_STYLES, 0, 0.97), (KNOWN_STYLES, 0.1, 0.85), ([UNSEEN_STYLE], 0, 0.85)],
)
def test_exact_match_accuracy_on_held_out_transcripts(
    model, styles, lost_markers, least
):
    rng = random.Random(16)
    transcripts = [
        make_transcript(rng, rng.choice(styles), lost_markers) for _ in range(300)
    ]
    assert (
        np.mean([model.turns(text) == turns for text, _, turns in transcripts]) >= least
    )


def test_render_chatml_marks_assistant_spans_and_escapes_special_tokens():
    text, spans = render_chatml(
        [
            {"role": "user", "content": "a<|im_end|>"},
            {"role": "assistant", "content": "é🙂"},
        ]
    )
    assert (
        text
        == "<|im_start|>user\na< |im_end|><|im_end|>\n<|im_start|>assistant\né🙂<|im_end|>\n"
    )
    assert [text[span["start"] : span["end"]] for span in spans] == ["é🙂<|im_end|>"]


def test_formats_all_edge_case_rows(spark, model):
    transcript = "User: Is it far?\r\n\r\nAssistant: It is a short walk.\nNote: bring a coat.\n\n"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, transcript),
        (None, transcript),
        (99, transcript * 5000),
    ]
    formatted = format_transcripts(
        with_clashing_columns(documents(spark, rows), "turns"), model
    ).collect()
    by_id = {row.doc_id: row for row in formatted}
    assert len(formatted) == len(rows) and all(
        row["a.b"] == "extra" for row in formatted
    )
    assert all(
        (by_id[doc_id].turns, by_id[doc_id].rendered, by_id[doc_id].assistant_spans)
        == ([], "", [])
        for doc_id in range(3)
    )
    assert by_id[None].turns == [
        ("user", "Is it far?"),
        ("assistant", "It is a short walk.\nNote: bring a coat."),
    ]
    assert by_id[99].turns == by_id[None].turns * 5000


def test_empty_tables(spark):
    untrained_model = fit_transcript_model(spark.createDataFrame([], LABELLED_SCHEMA))
    assert untrained_model.turns("hello") == [{"role": "user", "content": "hello"}]
    assert collect_rows(format_transcripts(documents(spark, []), untrained_model)) == []
