"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import itertools
import random
import re

import duckdb
import pyarrow as pa

_SYLLABLES = "ba ke li mo nu ra se ti vo zu dé ña".split()
VOCABULARY = [
    "".join(parts)
    for size in (1, 2, 3, 4)
    for parts in itertools.product(_SYLLABLES, repeat=size)
]
_ZIPF_CUM_WEIGHTS = list(
    itertools.accumulate(1 / (rank + 10) for rank in range(len(VOCABULARY)))
)

# Tokenisation edge cases: no words, too few words, unusual whitespace, and characters of every UTF-8 byte length.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "two\twords",
    " two  words ",
    "no break and wide \x1c spaces\x85 here 　 too",
    "Ünï çödé 漢字 🙂 and a NUL \x00 byte",
    "x" * 5000,
]


def random_words(rng: random.Random, num_words: int) -> list[str]:
    return rng.choices(VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=num_words)


def random_prose(rng: random.Random, num_words: int) -> str:
    words = random_words(rng, num_words)
    sentences = []
    start = 0
    while start < num_words:
        end = start + rng.randint(5, 18)
        sentences.append(
            " ".join(words[start:end]).capitalize()
            + rng.choice([". ", ". ", ". ", ".\n"])
        )
        start = end
    return "".join(sentences).rstrip()


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply up to ``num_edits`` random word substitutions, insertions or deletions to ``text``."""
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.choice([0, 1, 1])] = random_words(
            rng, rng.choice([0, 1, 1])
        )
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, rows, id_column: str = "doc_id"):
    """Create a DataFrame from (id, text) rows."""
    rows = list(rows)
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    return spark.createDataFrame(pa.table({id_column: ids, "text": texts})).coalesce(3)


def with_clashing_columns(df, *names: str):
    """Add columns to ``df`` whose names collide with an operator's output or internal columns."""
    return df.selectExpr(
        "*",
        *[f"'extra' AS `{name}`" for name in (*names, "row", "bucket", "draw", "a.b")],
    )


def query_corpus(data_dir: str, query: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for table in ("documents", "labels", "benchmark", "embeddings", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(query).fetchall()
