"""Tests for Huffman codes against exhaustive search and token files against the reference tokenizer."""

from __future__ import annotations

import itertools
import os
import random
import zlib
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loginrisk.llm import jobs, token_files, tokenizing
from loginrisk.llm.huffman import HuffmanCode, limited_code_lengths
from loginrisk.llm.token_files import (
    read_segments,
    read_token_files,
    read_token_range,
    write_token_files,
)
from loginrisk.llm.tokenizing import Encoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_prose,
    query_corpus,
    with_clashing_columns,
)
from tests.support import collect_rows

FRAGMENTS = [
    *" " * 6,
    *"\n\t\x1c\x85\xa0   　aZ7é漢🙂.,'",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


def expected_stream(rows, end_id: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file())
    offset = 0
    stream = []
    for doc_id, text in sorted(rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        stream.append((doc_id, offset, len(ids), np.array(ids, "<u4").tobytes()))
        offset += len(ids)
    return stream


@given(st.lists(st.integers(1, 1000), min_size=1, max_size=6), st.integers(3, 4))
@settings(deadline=None, max_examples=50)
def test_length_limited_prefix_code_is_optimal(counts, max_length):
    lengths = limited_code_lengths(np.array([0, *counts]), max_length)
    assert (
        lengths[0] == 0
        and lengths.max() <= max_length
        and (0.5 ** lengths[1:].astype(int)).sum() <= 1
    )
    feasible = (
        c
        for c in itertools.product(range(1, max_length + 1), repeat=len(counts))
        if sum(0.5**n for n in c) <= 1
    )
    assert np.dot(lengths[1:], counts) == min(np.dot(code, counts) for code in feasible)


def test_codes_are_canonical():
    bits, checkpoints = HuffmanCode([2, 1, 3, 3], block_symbols=2).encode(
        np.array([1, 0, 2, 3])
    )
    assert (bits, checkpoints.tolist()) == (bytes([0b0_10_110_11, 0b1_0000000]), [0, 3])


def test_rejects_too_many_symbols_for_length_limit():
    with pytest.raises(ValueError):
        limited_code_lengths(np.ones(9, np.int64), 3)


@given(
    st.lists(st.integers(0, 39), min_size=1, max_size=200),
    st.integers(1, 30),
    st.sampled_from([6, 11, 18]),
)
@settings(deadline=None)
def test_blocks_decode_independently(symbols, block_size, max_length):
    code = HuffmanCode(limited_code_lengths(2 ** np.arange(40), max_length), block_size)
    bits, checkpoints = code.encode(np.array(symbols))
    assert code.decode(bits, checkpoints, len(symbols)).tolist() == symbols
    last_block = symbols[block_size * (len(checkpoints) - 1) :]
    assert code.decode(bits, checkpoints[-1:], len(last_block)).tolist() == last_block


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    rng, path = random.Random(8), tokenizer_file(name)
    encoder = Encoder(Path(path).read_text(encoding="utf-8"))
    tokenizer = Tokenizer.from_file(path)
    chunks = [
        ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 25))) for _ in range(600)]
        for _ in range(5)
    ]
    with mock.patch.object(tokenizing, "_REMEMBERED_BYTES", 20_000):
        for texts in [[None], EDGE_CASE_TEXTS, EDGE_CASE_TEXTS, *chunks]:
            ids, counts = encoder.encode(pa.array(texts, pa.string()))
            expected = [
                tokenizer.encode(text or "", add_special_tokens=False).ids
                for text in texts
            ]
            assert (ids.tolist(), counts.tolist()) == (
                sum(expected, []),
                [len(token_ids) for token_ids in expected],
            )


def test_edge_case_rows_and_multi_segment_text_round_trip(spark, tmp_path):
    rng = random.Random(9)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (-5, random_prose(rng, 250_000)),
        *[(2**40 + i, random_prose(rng, 50)) for i in range(200)],
    ]
    docs = with_clashing_columns(
        documents(spark, [*reversed(rows), rows[3], (3, "a"), (None, "b")]),
        "part",
        "ids",
    )
    write_token_files(docs, str(tmp_path), tokenizer_file(), end_id=70_000)
    expected = expected_stream(rows, 70_000)
    assert sorted(collect_rows(read_token_files(spark, str(tmp_path)))) == expected
    compressed_bytes = (
        read_segments(spark, str(tmp_path)).selectExpr("sum(length(bits))").first()[0]
    )
    assert compressed_bytes < sum(num_tokens for _, _, num_tokens, _ in expected)


def test_reads_arbitrary_token_ranges_from_checkpoints(spark, tmp_path):
    rng = random.Random(19)
    rows = [(doc_id, random_prose(rng, 40)) for doc_id in range(60)]
    with mock.patch.object(token_files, "_TEXT_CHUNK_BYTES", 2000):
        write_token_files(
            documents(spark, rows),
            str(tmp_path),
            tokenizer_file(),
            end_id=2,
            block_tokens=16,
        )
    stream = b"".join(ids for *_, ids in expected_stream(rows, 2))
    [(boundary, length)] = collect_rows(
        read_segments(spark, str(tmp_path)).selectExpr("min(`end`)", "max(`end`)")
    )
    assert boundary < length == len(stream) // 4
    for start, end in [
        (-5, length + 5),
        (16, 32),
        (37, 38),
        (boundary - 21, boundary + 35),
        (9, 9),
        (length, length + 1),
    ]:
        slices = sorted(
            collect_rows(read_token_range(spark, str(tmp_path), start, end))
        )
        assert b"".join(ids for _, ids in slices) == stream[4 * max(start, 0) : 4 * end]
        assert all(ids and stream.startswith(ids, 4 * offset) for offset, ids in slices)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_tables_without_text_round_trip(spark, tmp_path, rows):
    write_token_files(documents(spark, rows), str(tmp_path), tokenizer_file(), end_id=2)
    assert sorted(
        collect_rows(read_token_files(spark, str(tmp_path)))
    ) == expected_stream(rows, 2)


def test_job_checksums_match_reference_tokenizer(spark, small_data):
    stream = expected_stream(
        query_corpus(small_data, "SELECT doc_id, text FROM documents"), 2
    )
    assert sorted(collect_rows(jobs.token_stream(spark, small_data))) == [
        (*row, zlib.crc32(ids)) for *row, ids in stream
    ]
