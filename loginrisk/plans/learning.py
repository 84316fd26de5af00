"""Jobs that train a model, store it, and apply the stored model."""

from __future__ import annotations

import logging

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginrisk.functions.columns import all_not_null
from loginrisk.functions.logins import login_date
from loginrisk.models import affinity, anomaly, hours, rule_weights, segments, verdicts
from loginrisk.models.training import get_holdout_start, compute_roc_auc
from loginrisk.operators.feedback import derive_labels
from loginrisk.operators.joins import hash_join
from loginrisk.operators.scoring import score_logins
from loginrisk.plans.backtesting import incident_overlay
from loginrisk.schema import LOGINS, VERDICTS
from loginrisk.settings import DEFAULT_SETTINGS, ScoringSettings
from loginrisk.sources.scratch import materialize
from loginrisk.sources.store import Store, StoredTable, open_store
from loginrisk.sources.stored_warehouse import open_table, open_warehouse

log = logging.getLogger(__name__)

RULE_WEIGHTS = StoredTable("learned_rule_weights")
CLASSIFIER_QUALITY = StoredTable("verdict_classifier_quality")
SEGMENT_CENTROIDS = StoredTable("segment_centres")
OVERALL_HOURS = StoredTable("overall_hour_profile")
USER_HOURS = StoredTable("user_hour_profiles")
USER_HABITS = StoredTable("user_habits")
USER_DEVICES = StoredTable("user_devices")
COMMON_HABITS = StoredTable("common_habits")
ANOMALY_QUALITY = StoredTable("anomaly_model_quality")
PEER_AFFINITIES = StoredTable("peer_affinities")
AFFINITY_QUALITY = StoredTable("affinity_model_quality")


def _report_model_metrics(store: Store, table: StoredTable, metrics: DataFrame) -> None:
    """Store and log a model's evaluation metrics. They are only a row or two, so collecting them is safe."""
    log.info(
        "%s: %s",
        table.name,
        [row.asDict() for row in store.save(table, metrics).collect()],
    )


def learned_rule_weights(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Jointly fit the eight rule weights to analyst verdicts, as candidates to replace the manually set points."""
    scores = score_logins(open_warehouse(spark, data_dir))
    weights = rule_weights.fit_rule_weights(
        scores, open_table(spark, data_dir, VERDICTS)
    )
    return open_store(spark, target).save(RULE_WEIGHTS, weights)


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate scores to attack probabilities using isotonic (non-decreasing) regression."""
    return rule_weights.calibrate(
        score_logins(open_warehouse(spark, data_dir)),
        open_table(spark, data_dir, VERDICTS),
    )


def load_classifier(store: Store) -> RandomForestClassificationModel | None:
    """Load the store's latest verdict classifier, or return None if there were too few verdicts to train one."""
    model_path = store.note("verdict_classifier")
    return RandomForestClassificationModel.load(model_path) if model_path else None


def verdict_classifier(
    spark: SparkSession, data_dir: str, target: str | None = None, seed: int = 0
) -> DataFrame:
    """Predict the probability that analysts confirm each login in the last 30 days, training on earlier data."""
    store = open_store(spark, target)
    analyst_verdicts = open_table(spark, data_dir, VERDICTS)
    features = materialize(
        verdicts.build_login_features(open_warehouse(spark, data_dir))
    )
    holdout_start = get_holdout_start(features)
    train_labels = derive_labels(
        analyst_verdicts.filter(F.col("decided_at").cast("date") < holdout_start)
    )
    train_df = materialize(
        hash_join(
            features.filter(F.col("login_date") < holdout_start),
            train_labels,
            "event_id",
        )
    )
    model = verdicts.train(train_df, seed)
    model_path = store.new_folder("verdict_classifier") if model else None
    if model:
        model.save(model_path)
    store.commit(notes={"verdict_classifier": model_path})

    scored_holdout = verdicts.predict(
        features.filter(F.col("login_date") >= holdout_start), load_classifier(store)
    )
    predictions = materialize(
        scored_holdout.select("event_id", "composite_score", "probability")
    )
    labelled = hash_join(predictions, derive_labels(analyst_verdicts), "event_id")
    _report_model_metrics(
        store,
        CLASSIFIER_QUALITY,
        compute_roc_auc(labelled, F.col("probability"), F.col("confirmed"), decimals=4),
    )
    return predictions


def behavior_segments(
    spark: SparkSession, data_dir: str, target: str | None = None, seed: int = 0
) -> DataFrame:
    """Cluster users by login pattern (e.g. office workers, night staff, travellers) for peer baselines."""
    segmented = segments.segment_users(
        segments.build_segment_features(open_table(spark, data_dir, LOGINS)), seed=seed
    )
    open_store(spark, target).commit(
        SEGMENT_CENTROIDS.replace(segments.compute_centroids(segmented))
    )
    return segmented


def personal_hour_model(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Score the last 30 days of logins against each user's historical login hours instead of a global rule."""
    store = open_store(spark, target)
    logins = open_table(spark, data_dir, LOGINS).filter(all_not_null("user_id"))
    is_holdout = login_date() >= get_holdout_start(logins)
    train_df = logins.filter(~is_holdout)
    global_profile = materialize(hours.build_global_hour_profile(train_df))
    store.commit(
        OVERALL_HOURS.replace(global_profile),
        USER_HOURS.replace(hours.build_user_hour_profiles(train_df, global_profile)),
    )
    return hours.score_login_hours(
        logins.filter(is_holdout), store.read(USER_HOURS), store.read(OVERALL_HOURS)
    )


def login_anomaly_model(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Score backtest logins with an unsupervised per-user anomaly model, and evaluate it on the injected incidents."""
    store = open_store(spark, target)
    warehouse = open_warehouse(spark, data_dir)
    backtest = warehouse.with_logins(incident_overlay(spark, data_dir))
    features = materialize(
        anomaly.extract_anomaly_features(backtest, "event_id", "incident_id")
    )
    store.commit(
        USER_HABITS.replace(anomaly.fit_user_profiles(features)),
        USER_DEVICES.replace(anomaly.count_device_logins(features)),
        COMMON_HABITS.replace(anomaly.fit_population_profile(features)),
    )

    scored = anomaly.score_anomalies(
        features, *map(store.read, (USER_HABITS, USER_DEVICES, COMMON_HABITS))
    )
    scored = materialize(
        scored.select("event_id", "user_id", "incident_id", "anomaly_score")
    )
    _report_model_metrics(
        store,
        ANOMALY_QUALITY,
        compute_roc_auc(
            scored, F.col("anomaly_score"), all_not_null("incident_id"), decimals=2
        ),
    )
    return scored


def access_affinity_model(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Score each first use of an application or location by how many of the user's peers had used it before.

    Each month is scored by a model fitted on earlier months, so all stored metrics are out-of-sample.
    """
    store = open_store(spark, target)
    usage = materialize(affinity.summarise_usage(open_warehouse(spark, data_dir)))
    affinities = store.save(PEER_AFFINITIES, affinity.fit_affinities(usage))
    scored = materialize(affinity.score_first_uses(usage, affinities))
    _report_model_metrics(store, AFFINITY_QUALITY, affinity.evaluate_affinities(scored))
    return scored


def affinity_discounted_scores(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: ScoringSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Score logins, omitting new-location points where peer affinity makes the location plausible."""
    first_use_scores = access_affinity_model(spark, data_dir, target)
    return affinity.discount_first_uses(
        open_warehouse(spark, data_dir), first_use_scores, settings
    )
