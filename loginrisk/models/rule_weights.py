"""Rule weight estimation and score calibration from analyst verdicts.

Both models train on counts per combination of fired rules. There are at most 256 combinations, so the logins
are scanned once, regardless of the number of solver iterations.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginrisk.models.training import repartition_deterministically
from loginrisk.operators.feedback import derive_labels
from loginrisk.operators.joins import hash_join
from loginrisk.operators.rules import POINT_COLUMNS
from loginrisk.sources.scratch import materialize


def fit_rule_weights(
    scores: DataFrame, verdicts: DataFrame, l2_penalty: float = 0.005
) -> DataFrame:
    """Fit a logistic regression of verdicts on fired rules. Return no rows unless both classes are present.

    The objective is the mean log loss plus ``l2_penalty`` times the sum of the squared rule weights.
    """
    fired_rules = F.array(
        *[(F.col(name) > 0).cast("int") for name in POINT_COLUMNS]
    ).alias("fired")
    label = F.col("confirmed").cast("double").alias("label")
    counts = materialize(
        scores.join(derive_labels(verdicts), "event_id")
        .groupBy(fired_rules, label)
        .count()
    )
    if counts.select("label").distinct().count() < 2:
        return scores.sparkSession.createDataFrame(
            [], "term string, weight double, examples bigint"
        )

    estimator = LogisticRegression(
        weightCol="count",
        regParam=2 * l2_penalty,
        standardization=False,
        tol=1e-8,
        maxIter=500,
    )
    training_df = repartition_deterministically(
        counts, 2 ** (len(POINT_COLUMNS) + 1), ["fired", "label"]
    )
    model = estimator.fit(training_df.withColumn("features", array_to_vector("fired")))
    weights = {
        **dict(zip(POINT_COLUMNS, model.coefficients)),
        "intercept": model.intercept,
    }
    with_intercept = F.array_append("fired", 1)
    terms = [
        F.struct(
            F.lit(term).alias("term"),
            F.lit(float(weight)).alias("weight"),
            F.sum(with_intercept[index] * F.col("count")).alias("examples"),
        )
        for index, (term, weight) in enumerate(weights.items())
    ]
    return counts.agg(F.array(*terms).alias("terms")).select(F.inline("terms"))


def calibrate(scores: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Estimate the attack probability for each labelled score using isotonic regression."""
    counts = materialize(
        hash_join(scores, derive_labels(verdicts), "event_id")
        .groupBy("composite_score")
        .agg(
            F.count("*").alias("labelled"),
            F.count_if("confirmed").alias("true_positives"),
        )
    )
    if counts.isEmpty():
        return counts.withColumn("probability", F.lit(None).cast("double"))
    training_df = counts.withColumns(
        {
            "features": F.col("composite_score").cast("double"),
            "label": F.col("true_positives") / F.col("labelled"),
        }
    )
    model = IsotonicRegression(weightCol="labelled", predictionCol="probability").fit(
        training_df
    )
    return model.transform(training_df).select(*counts.columns, "probability")
