"""A weakly supervised quality classifier that needs no labelled documents.

Heuristic labellers vote on every document. A label model weights their votes, and its posteriors train a logistic
regression on hashed features, which also scores documents on which the heuristics abstain or disagree.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loginrisk.llm.arrays import to_list_array
from loginrisk.llm.tasks import Batches, map_chunks, apply_text_udf
from loginrisk.llm.text_measures import FEATURE_COUNT, AnalysedTexts
from loginrisk.llm.weak_labels import (
    MAX_LABELLERS,
    Labeller,
    LabelModel,
    sigmoid,
    standard_labellers,
    compute_vote_bitmasks,
)
from loginrisk.sources.scratch import materialize, release

_TRAINING_STEPS = 80
_LEARNING_RATE = 0.5
_MOMENTUM = 0.9
_L2_PENALTY = 1e-5


@dataclass(frozen=True)
class QualityModel:
    """A linear classifier, with the estimated ``accuracies`` of the labellers used to train it."""

    weights: np.ndarray
    bias: float
    accuracies: dict[str, float]

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is high quality; 0 for a text without words."""
        analysed = AnalysedTexts(texts)
        rows, features, values = analysed.features()
        log_odds = self.bias + np.bincount(
            rows, self.weights[features] * values, len(texts)
        )
        return np.where(analysed.words.counts > 0, sigmoid(log_odds), 0.0)


def fit_quality_model(
    docs: DataFrame,
    labellers: Sequence[Labeller] | None = None,
    max_training_rows: int = 10_000,
    seed: int = 0,
) -> QualityModel:
    """Fit the label model to the votes on all ``docs``, and the classifier to a seeded sample of them.

    The sample has at most ``max_training_rows`` documents, whose features are collected to the driver. Texts without
    words are excluded. A model fitted to an empty table scores every text with words 0.5.
    """
    labellers = standard_labellers() if labellers is None else labellers
    if not 1 <= len(labellers) <= MAX_LABELLERS:
        raise ValueError(f"the label model takes from 1 to {MAX_LABELLERS} labellers")
    hashed_docs = docs.select(
        "text", F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw")
    )

    def apply_labellers(chunks: Batches) -> Batches:
        for chunk in chunks:
            analysed = AnalysedTexts(chunk["text"])
            votes = pa.record_batch(
                {
                    "draw": chunk["draw"],
                    "pattern": compute_vote_bitmasks(labellers, analysed.measures),
                }
            )
            yield votes.filter(analysed.words.counts > 0)

    votes = materialize(
        map_chunks(hashed_docs, apply_labellers, "draw long, pattern long")
    )
    pattern_counts = votes.groupBy("pattern").count().toArrow().sort_by("pattern")
    label_model = LabelModel.fit(
        [labeller.good for labeller in labellers],
        pattern_counts["pattern"].to_numpy(),
        pattern_counts["count"].to_numpy(),
    )

    # Pre-filter to hashes low enough to be sampled, so the sort does not grow with the corpus.
    sample_fraction = (
        2 * max_training_rows / max(pattern_counts["count"].to_numpy().sum(), 1)
    )
    candidates = votes.filter(
        F.col("draw") / 2.0**64 + 0.5 <= sample_fraction
    ).distinct()
    sampled_votes = F.broadcast(candidates.orderBy("draw").limit(max_training_rows))
    sample = hashed_docs.join(sampled_votes, "draw").distinct()
    schema = "draw long, pattern long, features array<int>, values array<float>"
    examples = map_chunks(sample, _featurise_chunks, schema).toArrow().sort_by("draw")
    release(votes)
    weights, bias = _fit_logistic_regression(
        examples, label_model.posteriors(examples["pattern"].to_numpy())
    )
    accuracies = dict(
        zip([labeller.name for labeller in labellers], label_model.accuracies.tolist())
    )
    return QualityModel(weights, bias, accuracies)


def score_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``score`` (the probability that the text is high quality) and ``keep`` for each input row.

    A text that is null or has no words scores 0, and texts are never truncated. ``min_score`` is inclusive.
    Duplicate rows and rows with a null id are each scored. Other columns are ignored, and an empty table
    gives an empty result.
    """
    return docs.select("doc_id", _score_column(docs, model).alias("score")).withColumn(
        "keep", F.col("score") >= min_score
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that ``score_quality`` keeps, preserving all columns regardless of name. Needs no shuffle."""
    return docs.filter(_score_column(docs, model) >= min_score)


def _score_column(docs: DataFrame, model: QualityModel) -> Column:
    return apply_text_udf(
        docs.sparkSession, lambda texts: pa.array(model.score(texts)), "double"
    )


def _featurise_chunks(chunks: Batches) -> Batches:
    for chunk in chunks:
        rows, features, values = AnalysedTexts(chunk["text"]).features()
        flat_indices, inverse = np.unique(
            rows * FEATURE_COUNT + features, return_inverse=True
        )
        counts = np.bincount(flat_indices // FEATURE_COUNT, minlength=len(chunk))
        yield pa.record_batch(
            {
                "draw": chunk["draw"],
                "pattern": chunk["pattern"],
                "features": to_list_array(
                    (flat_indices % FEATURE_COUNT).astype(np.int32), counts
                ),
                "values": to_list_array(
                    np.bincount(inverse, values).astype(np.float32), counts
                ),
            }
        )


def _fit_logistic_regression(
    examples: pa.Table, labels: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression to soft labels by gradient descent with momentum. The last weight is the bias."""
    weights = np.zeros(FEATURE_COUNT + 1)
    velocity = np.zeros(FEATURE_COUNT + 1)
    if len(examples):
        counts = pc.list_value_length(examples["features"]).to_numpy()
        features = pc.list_flatten(examples["features"]).to_numpy().astype(np.intp)
        values = pc.list_flatten(examples["values"]).to_numpy()
        row_offsets = np.cumsum(counts) - counts
        for _ in range(_TRAINING_STEPS):
            log_odds = weights[-1] + np.add.reduceat(
                weights.astype(np.float32).take(features) * values, row_offsets
            )
            errors = ((sigmoid(log_odds) - labels) / len(labels)).astype(np.float32)
            gradient = np.append(
                np.bincount(
                    features, np.repeat(errors, counts) * values, FEATURE_COUNT
                ),
                errors.sum(),
            )
            velocity = _MOMENTUM * velocity - _LEARNING_RATE * (
                gradient + _L2_PENALTY * weights
            )
            weights += velocity
    return weights[:-1], float(weights[-1])
