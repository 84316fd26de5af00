"""Corpus table schemas and shared helpers for document DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loginrisk.schema import ID_TYPE, TEXT_TYPE, Field, Table
from loginrisk.sources.scratch import materialize

DOCUMENTS = Table(
    "documents",
    (
        Field("doc_id", ID_TYPE),
        Field("text", TEXT_TYPE),
        Field("lang", TEXT_TYPE),
        Field("source", TEXT_TYPE),
        Field("n_chars", "bigint"),
    ),
)
EMBEDDINGS = Table(
    "embeddings", (Field("vec_id", ID_TYPE), Field("embedding", "array<float>"))
)
PAGES = Table(
    "pages",
    (Field("page_id", ID_TYPE), Field("url", TEXT_TYPE), Field("html", TEXT_TYPE)),
)
BENCHMARK = Table("benchmark", (Field("item_id", ID_TYPE), Field("text", TEXT_TYPE)))


def word_count() -> Column:
    """Return the number of words in ``text``, split on ASCII whitespace; 0 if it is null."""
    return F.coalesce(
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)
    ).cast("long")


def text_bytes() -> Column:
    """Return the UTF-8 byte length of ``text``; 0 if it is null."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")


def total_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(text_bytes())).first()[0] or 0


def row_hash(df: DataFrame) -> Column:
    """Hash all columns, regardless of type, as a deterministic tie-breaker for rows that share an id."""
    return F.xxhash64(
        *[F.col(f"`{name.replace('`', '``')}`").cast("string") for name in df.columns]
    )


def has_duplicate_ids(docs: DataFrame) -> bool:
    return docs.groupBy("doc_id").count().filter("count > 1").count() > 0


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``, and keep the row with the lexicographically greatest text for each id.

    Only the ids are shuffled unless there are duplicates.
    """
    docs_with_id = docs.filter(F.col("doc_id").isNotNull())
    if not has_duplicate_ids(docs_with_id):
        return docs_with_id
    max_row = F.max_by(F.struct("*"), F.struct("text", row_hash(docs)))
    return materialize(
        docs_with_id.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")
    )
