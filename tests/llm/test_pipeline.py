"""End-to-end tests of the corpus pipeline on synthetic documents with known expected outcomes."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from loginrisk.llm.tables import BENCHMARK, DOCUMENTS
from loginrisk.sources.scratch import materialize
from loginrisk.sources.tables import read_table
from tests.llm.corpus import (
    apply_random_edits,
    random_prose,
    random_words,
    with_clashing_columns,
    split_words,
)
from tests.support import collect_rows


def write_corpus(spark, data_dir, docs: list[tuple], benchmark_items: list[str]) -> str:
    rows = [
        (doc_id, text, None, [None, "web", "books"][(doc_id or 0) % 3], None)
        for doc_id, text in docs
    ]
    spark.createDataFrame(rows, DOCUMENTS.ddl).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.createDataFrame(
        list(enumerate(benchmark_items)), BENCHMARK.ddl
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(17)
    benchmark_item = random_prose(rng, 30)
    clean = [
        (doc_id, random_prose(rng, rng.randint(150, 400))) for doc_id in range(200)
    ] + [(None, random_prose(rng, 80))]
    clean.append((200, random_prose(rng, 20_000)))
    duplicates = [
        (300 + i, apply_random_edits(rng, clean[i][1], i % 2)) for i in range(20)
    ] + [clean[50]]
    contaminated = [
        (400 + i, f"{random_prose(rng, 200)} {benchmark_item}") for i in range(5)
    ]
    low_quality = [(500 + i, "$$$ ".join(random_words(rng, 80))) for i in range(25)] + [
        (600, None),
        (601, ""),
    ]
    data_dir = write_corpus(
        spark,
        tmp_path,
        clean + duplicates + contaminated + low_quality,
        [benchmark_item],
    )

    docs_df = with_clashing_columns(
        read_table(spark, data_dir, DOCUMENTS), "score", "component_id", "copies"
    )
    input_columns, id_counts = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = materialize(stage(spark, docs_df, data_dir))
        id_counts[name] = Counter(row.doc_id for row in docs_df.collect())
    assert id_counts["quality"] == Counter(
        doc_id for doc_id, _ in clean + duplicates + contaminated
    )
    assert id_counts["near_duplicates"] == Counter(
        doc_id for doc_id, _ in clean + contaminated
    )
    assert id_counts["decontamination"] == Counter(doc_id for doc_id, _ in clean)
    assert id_counts["sharding"] == id_counts["mixing"] and set(
        id_counts["mixing"].values()
    ) == {1, 2}
    word_counts = {doc_id: len(split_words(text)) for doc_id, text in clean}
    assert (
        1.35
        < sum(
            word_counts[doc_id] * copies
            for doc_id, copies in id_counts["mixing"].items()
        )
        / sum(word_counts.values())
        < 1.65
    )

    shards_df = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/shards")
    assert shards_df.columns == [*DOCUMENTS.columns, "slot", "shard"]
    assert set(collect_rows(shards_df)) == set(
        collect_rows(docs_df.select(shards_df.columns))
    )


def test_empty_corpus_produces_no_shards(spark, tmp_path):
    assert (
        collect_rows(corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])))
        == []
    )
