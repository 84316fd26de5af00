"""Jobs that run the corpus operators with production settings on the tables in a data directory."""

from __future__ import annotations

import itertools
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginrisk.llm.decontamination import build_leak_report
from loginrisk.llm.jaccard import jaccard_components
from loginrisk.llm.mixing import MixPlan, Source, plan_mix
from loginrisk.llm.neighbours import build_index, search_index
from loginrisk.llm.quality import fit_quality_model, score_quality
from loginrisk.llm.sharding import write_shards
from loginrisk.llm.substrings import remove_repeated_passages
from loginrisk.llm.tables import BENCHMARK, DOCUMENTS, EMBEDDINGS, PAGES, text_bytes
from loginrisk.llm.token_files import read_token_files, write_token_files
from loginrisk.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_pages
from loginrisk.sources.scratch import create_scratch_folder
from loginrisk.sources.tables import read_table

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
NUM_SHARDS = 40
RECORD_HEADER_BYTES = 16
END_OF_DOCUMENT_ID = 2


def rotating_weights(sources: Sequence[Source]) -> dict[Source, int]:
    return dict(zip(sources, itertools.cycle([3, 1, 2])))


def plan_training_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix 1.5x the corpus size, with source weights cycling through 3, 1, 2 and at most two epochs each."""
    return plan_mix(docs, rotating_weights, volume=1.5, max_epochs=2)


def write_training_shards(docs: DataFrame, target: str | None = None) -> DataFrame:
    """Shuffle ``docs`` into ``NUM_SHARDS`` shards and write them to ``target`` (a scratch directory by default)."""
    return write_shards(
        docs,
        target or f"{create_scratch_folder(docs.sparkSession, 'shards')}/corpus",
        NUM_SHARDS,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix, with its source's size and target."""
    return plan_training_mix(read_table(spark, data_dir, DOCUMENTS)).report()


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.8 on five-word shingles."""
    return jaccard_components(read_table(spark, data_dir, DOCUMENTS))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to its host's reputation in the link graph."""
    return classify_pages(read_table(spark, data_dir, PAGES), URL_RULES)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each embedding whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, EMBEDDINGS)
    return search_index(
        build_index(vectors), vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )


def token_stream(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as Huffman-coded token ids, then read them back to report offsets and checksums."""
    target = target or create_scratch_folder(spark, "tokens")
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    write_token_files(
        read_table(spark, data_dir, DOCUMENTS),
        target,
        tokenizer_file,
        END_OF_DOCUMENT_ID,
    )
    return read_token_files(spark, target).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def shuffled_shards(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Shuffle all documents into 40 shards with equal row counts and report their positions in the written files."""
    return write_training_shards(read_table(spark, data_dir, DOCUMENTS), target).select(
        "doc_id",
        (text_bytes() + RECORD_HEADER_BYTES).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove word 13-grams seen in earlier documents, and report removed word counts and a hash of the kept text."""
    cleaned = remove_repeated_passages(
        read_table(spark, data_dir, DOCUMENTS), keep_spacing=False
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on weak labels from the same corpus."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    return score_quality(docs, fit_quality_model(docs))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a verbatim or edited copy of a benchmark item, and which item matched."""
    return build_leak_report(
        read_table(spark, data_dir, DOCUMENTS), read_table(spark, data_dir, BENCHMARK)
    )
