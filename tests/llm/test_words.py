"""Tests for word splitting, hashing and rechunking of texts within a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from loginrisk.llm.arrays import HashIndex
from loginrisk.llm.tasks import iter_chunks
from loginrisk.llm.words import Words
from tests.llm.corpus import split_words

LONG_WORDS = st.text("ab", min_size=38, max_size=45)
TEXTS = st.lists(
    st.none() | st.text(" \t\n\x0c\x00aab\xa0é🙂", max_size=60) | LONG_WORDS
)


@given(TEXTS)
@settings(deadline=None)
def test_words_and_hashes_are_consistent_with_regex_split(texts):
    words = Words(pa.array(["sliced off", *texts], pa.string()).slice(1))
    expected = [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert words.single_spaced().to_pylist() == [
        f"{word} ".encode() for word in expected
    ]
    assert (
        len(set(expected))
        == len(set(words.hashes))
        == len(set(zip(expected, words.hashes)))
    )


@given(st.lists(TEXTS, max_size=4), st.integers(1, 500))
@settings(deadline=None)
def test_chunks_preserve_rows_in_order_and_exceed_size_by_at_most_one_row(
    batches, chunk_bytes
):
    chunks = list(
        iter_chunks(
            [
                pa.record_batch({"text": pa.array(texts, pa.string())})
                for texts in batches
            ],
            chunk_bytes,
        )
    )
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == sum(
        batches, []
    )
    assert all(
        sum(len((text or "").encode()) for text in chunk["text"].to_pylist()[:-1])
        < chunk_bytes
        for chunk in chunks
    )


@given(st.sets(st.integers(0, 5000)), st.lists(st.integers(0, 5000)))
def test_hash_index_lookup_matches_set_membership(keys, lookup_keys):
    index = HashIndex(np.array(sorted(keys), np.uint64))
    lookup_positions, key_positions = index.find(np.array(lookup_keys, np.uint64))
    assert list(zip(lookup_positions, index.keys[key_positions])) == [
        (i, key) for i, key in enumerate(lookup_keys) if key in keys
    ]
