"""Parse plain-text chat transcripts into turns and render them in a canonical format.

Speaker markers in scraped chats are inconsistent, sometimes missing, and easily confused with ordinary lines such as
``Note: ...``, so lines are not classified independently. A hidden Markov model has two states per role, turn start
and turn continuation, and each line emits a few features. Viterbi decoding finds the most likely state sequence.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from loginrisk.llm.arrays import counts_to_offsets
from loginrisk.llm.tasks import Batches, map_chunks, apply_text_udf

ROLES = ("user", "assistant", "system", "tool", "unknown")
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# A speaker marker is a name of one or two words, as in "Name:", "### Name:", "**Name:**", "[Name]" or "<|Name|>".
_SPEAKER_PATTERN = r"([^\W\d_][\w.'-]{0,19}(?: \w[\w.'-]{0,19})?)"
_COLON_MARKER_PATTERN = (
    r"(?:#{1,4} |> )?\*{0,2}" + _SPEAKER_PATTERN + r"\*{0,2}:\*{0,2}(?:[ \t]|$)"
)
_BRACKET_MARKER_PATTERN = r"(?:\[|<\|?)" + _SPEAKER_PATTERN + r"(?:\]|\|?>):?[ \t]?"
_SPEAKER_MARKER_RE = re.compile(
    rf"[ \t]*(?:{_COLON_MARKER_PATTERN}|{_BRACKET_MARKER_PATTERN})"
)
_END_PUNCTUATION = ".?!:,"
_NAME_BUCKETS = 4096

# Cardinality of each line feature: layout, speaker name, speaker order, length, end punctuation and first-letter case.
_FEATURE_SIZES = np.array([32, _NAME_BUCKETS, 9, 12, len(_END_PUNCTUATION) + 1, 3])
_FEATURE_OFFSETS = counts_to_offsets(_FEATURE_SIZES)
# State 2r starts a turn of role r and state 2r + 1 continues it. One extra state marks the transcript's start and end.
_NUM_STATES = 2 * len(ROLES)
_COUNTS_SHAPE = (_NUM_STATES + 1, _NUM_STATES + 1 + int(_FEATURE_OFFSETS[-1]))

_PARSED_SCHEMA = pa.schema(
    {
        "turns": pa.list_(pa.struct({"role": pa.string(), "content": pa.string()})),
        "rendered": pa.string(),
        "assistant_spans": pa.list_(
            pa.struct({"start": pa.int32(), "end": pa.int32()})
        ),
    }
)


class _TranscriptLines:
    """A transcript's lines, with and without candidate speaker markers, and their features."""

    def __init__(self, transcript: str | None) -> None:
        self.whole = (
            re.split(r"\r?\n", transcript)
            if transcript and not transcript.isspace()
            else []
        )
        markers = [_SPEAKER_MARKER_RE.match(line) for line in self.whole]
        self.unmarked = [
            line[marker.end() :] if marker else line
            for line, marker in zip(self.whole, markers)
        ]
        names = [marker and marker[marker.lastindex] for marker in markers]
        styles = [
            marker and marker[0].replace(name, "", 1).strip()
            for marker, name in zip(markers, names)
        ]
        name_counts = Counter(filter(None, names))
        style_counts = Counter(filter(None, styles))
        speaker_order = {name: min(index, 3) for index, name in enumerate(name_counts)}
        dominant_style = max(style_counts, key=style_counts.get, default=None)
        uses_markers = bool(markers and markers[0]) or style_counts[dominant_style] > 1

        rows, after_blank = [], True
        for line, content, name, style in zip(self.whole, self.unmarked, names, styles):
            content = content.strip()
            is_blank = not line.strip()
            line_type = (
                0
                if is_blank
                else 1 if not name else 2 if style == dominant_style else 3
            )
            rows.append(
                (
                    8 * line_type + 4 * uses_markers + 2 * after_blank + (not rows),
                    (
                        1 + zlib.crc32(name.lower().encode()) % (_NAME_BUCKETS - 1)
                        if name
                        else 0
                    ),
                    (
                        1 + 2 * speaker_order[name] + (name_counts[name] > 1)
                        if name
                        else 0
                    ),
                    min(len(content).bit_length(), 11),
                    _END_PUNCTUATION.find(content[-1]) + 1 if content else 0,
                    content[:1].isupper() + 2 * content[:1].islower(),
                )
            )
            after_blank = is_blank
        self.features = (
            np.array(rows, np.intp).reshape(-1, len(_FEATURE_SIZES))
            + _FEATURE_OFFSETS[:-1]
        )


def viterbi(
    start_scores: np.ndarray,
    transitions: np.ndarray,
    end_scores: np.ndarray,
    emissions: np.ndarray,
) -> list[int]:
    """Return the most likely state sequence, with one state per row of ``emissions``.

    All arguments are in log space. Ties resolve to the lower state index.
    """
    scores = start_scores + emissions[0]
    backpointers = np.empty((len(emissions) - 1, len(start_scores)), np.uint8)
    for step_backpointers, step_emissions in zip(backpointers, emissions[1:]):
        path_scores = scores[:, None] + transitions
        step_backpointers[:] = path_scores.argmax(axis=0)
        scores = path_scores.max(axis=0) + step_emissions
    states = [int((scores + end_scores).argmax())]
    for step_backpointers in backpointers[::-1].tolist():
        states.append(step_backpointers[states[-1]])
    return states[::-1]


@dataclass(frozen=True)
class TranscriptModel:
    """Transition and emission log-probabilities of the hidden Markov model."""

    transitions: np.ndarray
    emissions: np.ndarray

    def turns(self, transcript: str | None) -> list[dict[str, str]]:
        """Parse a transcript into turns. Speaker markers are stripped only from lines that start a turn."""
        lines = _TranscriptLines(transcript)
        if not lines.whole:
            return []
        transitions = self.transitions[:-1, :-1]
        start_scores = self.transitions[-1, :-1]
        end_scores = self.transitions[:-1, -1]
        turns = []
        for line_index, state in enumerate(
            viterbi(
                start_scores,
                transitions,
                end_scores,
                self.emissions[lines.features].sum(axis=1),
            )
        ):
            if state % 2 == 0:
                turns.append((ROLES[state // 2], [lines.unmarked[line_index]]))
            else:
                turns[-1][1].append(lines.whole[line_index])
        return [
            {"role": role, "content": "\n".join(content).rstrip().lstrip("\n")}
            for role, content in turns
        ]


def fit_transcript_model(labelled_df: DataFrame) -> TranscriptModel:
    """Fit the model by counting transitions and emissions in transcripts (``text``) labelled with ``turn_starts``.

    ``turn_starts`` is an array of (``line``, ``role``) with zero-based line numbers. Null roles, roles not in
    ``ROLES`` and lines before the first turn map to ``unknown``. Entries without a valid line number are ignored,
    as are transcripts without text or turns. The count matrix has a fixed size, and the model is uniform if there
    is no training data.
    """

    def count_partition(chunks: Batches) -> Batches:
        counts = np.zeros(_COUNTS_SHAPE, np.int64)
        for chunk in chunks:
            for row in chunk.to_pylist():
                lines = _TranscriptLines(row["text"])
                if lines.whole and row["turn_starts"]:
                    states = _states_from_labels(len(lines.whole), row["turn_starts"])
                    np.add.at(
                        counts, ([_NUM_STATES, *states], [*states, _NUM_STATES]), 1
                    )
                    np.add.at(
                        counts,
                        (np.array(states)[:, None], _NUM_STATES + 1 + lines.features),
                        1,
                    )
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "seen": counts[counts > 0]}
        )

    partial_counts_df = map_chunks(
        labelled_df.select("text", "turn_starts"),
        count_partition,
        "cell long, seen long",
    )
    totals = (
        partial_counts_df.groupBy("cell").agg(F.sum("seen").alias("seen")).toArrow()
    )
    counts = np.zeros(_COUNTS_SHAPE)
    counts.flat[totals["cell"].to_numpy()] = totals["seen"].to_numpy()

    from_state, to_state = np.indices((_NUM_STATES + 1, _NUM_STATES + 1))
    is_valid_transition = (to_state % 2 == 0) | (from_state // 2 == to_state // 2)
    counts_by_feature = np.split(
        counts[:-1, _NUM_STATES + 1 :], _FEATURE_OFFSETS[1:-1], axis=1
    )
    emissions = np.hstack(
        [
            _log_probabilities(values + 1 / values.shape[1])
            for values in counts_by_feature
        ]
    )
    return TranscriptModel(
        _log_probabilities((counts[:, : _NUM_STATES + 1] + 0.1) * is_valid_transition),
        emissions.T.copy(),
    )


def render_chatml(turns: list[dict[str, str]]) -> tuple[str, list[dict[str, int]]]:
    """Render turns as ChatML and return the text along with the assistant's character spans for loss masking.

    Each span covers an assistant turn's content and end marker. Turn delimiters inside the content are escaped by
    inserting a space, so content cannot inject a turn.
    """
    parts, spans, offset = [], [], 0
    for turn in turns:
        content = turn["content"]
        for delimiter in (TURN_START, TURN_END):
            content = content.replace(delimiter, f"{delimiter[0]} {delimiter[1:]}")
        header = f"{TURN_START}{turn['role']}\n"
        body = f"{content}{TURN_END}"
        if turn["role"] == "assistant":
            spans.append(
                {"start": offset + len(header), "end": offset + len(header) + len(body)}
            )
        parts.append(f"{header}{body}\n")
        offset += len(parts[-1])
    return "".join(parts), spans


def format_transcripts(transcripts_df: DataFrame, model: TranscriptModel) -> DataFrame:
    """Parse the ``text`` column and replace it with ``turns``, ``rendered`` and ``assistant_spans``.

    A null or blank transcript has no turns and renders as an empty string. Transcripts are never truncated, and
    duplicate rows are preserved. Other columns pass through unchanged, including nulls, unless they share a name
    with one of the three output columns, in which case they are overwritten. Empty input returns an empty DataFrame.
    """

    def parse(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                (turns, *render_chatml(turns))
                for turns in map(model.turns, texts.to_pylist())
            ],
            pa.struct(_PARSED_SCHEMA),
        )

    parsed_col = apply_text_udf(
        transcripts_df.sparkSession, parse, from_arrow_schema(_PARSED_SCHEMA)
    )
    return (
        transcripts_df.drop(*_PARSED_SCHEMA.names)
        .select("*", F.inline(F.array(parsed_col)))
        .drop("text")
    )


def _states_from_labels(line_count: int, turn_starts: list[dict | None]) -> list[int]:
    role_by_line = {
        0: None,
        **{start["line"]: start["role"] for start in turn_starts if start},
    }
    states = []
    for line in range(line_count):
        if line in role_by_line:
            states.append(
                2
                * ROLES.index(
                    role_by_line[line] if role_by_line[line] in ROLES else "unknown"
                )
            )
        else:
            states.append(states[-1] | 1)
    return states


def _log_probabilities(counts: np.ndarray) -> np.ndarray:
    probs = counts / counts.sum(axis=1, keepdims=True)
    return np.log(probs, out=np.full(probs.shape, -np.inf), where=probs > 0)
