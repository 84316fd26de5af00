"""DuckDB reference queries for the closed-form models. Tests compare the Spark jobs against them."""

from loginrisk.plans.scoring_sql import SCORED
from loginrisk.plans.tuning_sql import LABELS

# Isotonic regression (max-min formula): of the ranges containing a score, take the min mean per lower bound, then the max.
CALIBRATION = f"""
    WITH counts AS (
        SELECT composite_score, count(*) AS labelled, count(*) FILTER (confirmed) AS true_positives
        FROM {SCORED} JOIN {LABELS} USING (event_id) GROUP BY 1
    ),
    ranges AS (
        SELECT a.composite_score AS low, b.composite_score AS high,
            sum(b.true_positives) OVER upward / sum(b.labelled) OVER upward AS mean
        FROM counts a JOIN counts b ON a.composite_score <= b.composite_score
        WINDOW upward AS (PARTITION BY a.composite_score ORDER BY b.composite_score)
    )
    SELECT composite_score, labelled, true_positives, max(mean) AS probability
    FROM (
        SELECT counts.*, low, min(mean) AS mean FROM counts JOIN ranges ON composite_score BETWEEN low AND high
        GROUP BY 1, 2, 3, 4
    ) GROUP BY 1, 2, 3"""

HOUR_RATINGS = """
    WITH logins AS (
        SELECT event_id, user_id, hour(event_timestamp)::INT AS login_hour,
            (event_timestamp::DATE <= max(event_timestamp::DATE) OVER () - 30)::INT AS trains
        FROM fact_login_events WHERE user_id IS NOT NULL
    )
    SELECT event_id, user_id, login_hour,
        (sum(trains) OVER (PARTITION BY user_id, login_hour)
            + 24 * (sum(trains) OVER (PARTITION BY login_hour) + 1) / (sum(trains) OVER () + 24))
            / (sum(trains) OVER (PARTITION BY user_id) + 24) AS probability,
        -log2(probability) AS surprise_bits
    FROM logins QUALIFY trains = 0"""
