"""From raw documents to shuffled training shards: filter, deduplicate, decontaminate, mix and shard.

    python corpus_pipeline.py /data/corpus /data/shards

Each stage consumes the full output of the previous one. Intermediate results are materialized as Parquet in the
shared scratch directory, so losing an executor never recomputes an earlier stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from loginrisk.llm.decontamination import drop_contaminated
from loginrisk.llm.jaccard import drop_near_duplicates
from loginrisk.llm.jobs import plan_training_mix, write_training_shards
from loginrisk.llm.quality import fit_quality_model, filter_by_quality
from loginrisk.llm.tables import BENCHMARK, DOCUMENTS
from loginrisk.session import build_session
from loginrisk.sources.scratch import materialize, release
from loginrisk.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on weak labels from the same corpus."""
    return filter_by_quality(docs, fit_quality_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, BENCHMARK))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share; a document sampled twice yields two rows."""
    return plan_training_mix(docs).documents()


def shard(
    spark: SparkSession, docs: DataFrame, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Write the rows in shuffled order, and return them with their ``shard`` and ``slot``."""
    return write_training_shards(docs, target)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Write shards to the new directory ``target``, or to scratch."""
    docs = read_table(spark, sf_dir, DOCUMENTS)
    *transform_stages, (_, write_stage) = STAGES
    for _, stage in transform_stages:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_docs)
    shards = write_stage(spark, docs, sf_dir, target)
    release(docs)
    return shards


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("target", help="a new folder for the shards")
    args = parser.parse_args()
    print(
        f"{run(build_session(), args.data_dir, args.target).count()} rows written to {args.target}"
    )


if __name__ == "__main__":
    main()
