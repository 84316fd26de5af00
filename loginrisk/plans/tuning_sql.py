"""DuckDB SQL reference queries for the tuning reports. Tests validate the Spark jobs against these queries."""

from loginrisk.operators.rules import POINT_COLUMNS
from loginrisk.plans.scoring_sql import POINT_COLUMNS_SQL, SCORED, micros_between

LABELS = """(
    SELECT event_id, verdict = 'true_positive' AS confirmed FROM analyst_verdicts
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY decided_at DESC, verdict_id DESC) = 1
        AND verdict IN ('true_positive', 'false_positive')
)"""

_NAMES_IF_FIRED = ", ".join(f"if({name} > 0, '{name}', NULL)" for name in POINT_COLUMNS)
FIRED_RULES = f"list_sort(list_distinct([{_NAMES_IF_FIRED}]))"

_SCORES_BY_RULE = f"(SELECT *, unnest({list(POINT_COLUMNS)}) AS rule_name, unnest([{POINT_COLUMNS_SQL}]) AS points FROM {SCORED})"

USER_RANKING = f"""
    SELECT user_id, username, count(*) AS logins, count(*) FILTER (composite_score >= 50) AS high_alerts,
        max(composite_score) AS top_score,
        sum(composite_score * 0.5 ** ({micros_between("event_timestamp", "latest")} / 864e8 / 7)) AS current_risk,
        rank() OVER (ORDER BY top_score DESC, high_alerts DESC) AS risk_rank
    FROM (SELECT *, max(event_timestamp) OVER () AS latest FROM {SCORED}) GROUP BY 1, 2"""

RISK_ROLLUP = f"""
    SELECT grouping(department, country, sensitivity_level, risk_tier)::INT AS rolled_up, department, country,
        sensitivity_level, risk_tier, count(*) AS logins, count(DISTINCT user_id) AS users,
        max(composite_score) AS top_score, avg(composite_score) AS mean_score
    FROM {SCORED} GROUP BY CUBE (department, country, sensitivity_level, risk_tier) HAVING count(*) > 0"""

RULE_COMBINATIONS = f"""
    SELECT coalesce(array_to_string({FIRED_RULES}, ','), '') AS rule_set, composite_score, count(*) AS logins,
        count(DISTINCT user_id) AS users, min(event_id) AS first_event_id
    FROM {SCORED} GROUP BY 1, 2"""

DAILY_ALERT_LOAD = f"""
    SELECT login_date, count(*) AS logins, count(*) FILTER (by_rule) AS static_alerts,
        count(*) FILTER (by_score) AS scored_alerts, count(*) FILTER (by_rule AND by_score) AS both_alerts,
        count(DISTINCT user_id) FILTER (by_rule) AS static_users,
        count(DISTINCT user_id) FILTER (by_score) AS scored_users
    FROM (
        SELECT *, pts_failed_login + pts_after_hours > 0 OR NOT device_seen_before AS by_rule,
            composite_score >= 50 AS by_score
        FROM {SCORED}
    ) GROUP BY 1"""

_TIERS = ("low", "medium", "high", "critical")
_TIER_COUNTS = ", ".join(
    f"count(*) FILTER (lower(risk_tier) = '{tier}') AS {tier}" for tier in _TIERS
)
_TIER_SHARES = [
    (f"((p.{tier} + 1) / (p.logins + 4))", f"((q.{tier} + 1) / (q.logins + 4))")
    for tier in _TIERS
]

WEEKLY_DRIFT = f"""
    WITH weeks AS (
        SELECT date_trunc('week', login_date)::DATE AS week_start, count(*) AS logins, {_TIER_COUNTS},
            avg(composite_score) AS mean_score
        FROM {SCORED} GROUP BY 1
    )
    SELECT p.*, {" + ".join(f"({p} - {q}) * ln({p} / {q})" for p, q in _TIER_SHARES)} AS drift
    FROM weeks p LEFT JOIN weeks q ON q.week_start = p.week_start - 7"""

RULE_EFFECTIVENESS = f"""
    SELECT rule_name, count(points) AS fired, count(*) FILTER (len({FIRED_RULES}) = 1) AS fired_alone,
        count(*) FILTER (composite_score BETWEEN 50 AND 49 + points) AS decisive,
        count(*) FILTER (confirmed) AS true_positives, count(*) FILTER (NOT confirmed) AS false_positives,
        avg(confirmed::INT) AS hit_rate
    FROM (SELECT unnest({list(POINT_COLUMNS)}) AS rule_name)
    LEFT JOIN (FROM {_SCORES_BY_RULE} WHERE points > 0) USING (rule_name) LEFT JOIN {LABELS} USING (event_id)
    GROUP BY 1"""

THRESHOLD_SWEEP = f"""
    SELECT cutoff::INT AS cutoff, count(event_id) AS alerts, count(DISTINCT user_id) AS alerted_users,
        count(*) FILTER (confirmed) AS true_positives, count(*) FILTER (NOT confirmed) AS false_positives,
        avg(confirmed::INT) AS alert_precision, true_positives / nullif(max(true_positives) OVER (), 0) AS alert_recall
    FROM range(0, 150, 5) cutoffs(cutoff)
    LEFT JOIN (FROM {SCORED} LEFT JOIN {LABELS} USING (event_id)) ON composite_score >= cutoff
    GROUP BY cutoffs.cutoff"""

ADAPTIVE_SCORES = f"""
    WITH rules AS (SELECT *, date_trunc('month', login_date)::DATE AS month_start FROM {_SCORES_BY_RULE}),
    standing AS (
        SELECT month_start, event_id, verdict
        FROM (SELECT DISTINCT month_start FROM rules) JOIN analyst_verdicts ON decided_at < month_start
        QUALIFY row_number() OVER (PARTITION BY month_start, event_id ORDER BY decided_at DESC, verdict_id DESC) = 1
    ),
    factors AS (
        SELECT s.month_start, rule_name, 2 * (count(*) FILTER (verdict = 'true_positive') + 1)
            / (count(*) FILTER (verdict IN ('true_positive', 'false_positive')) + 2) AS factor
        FROM standing s JOIN rules r ON r.event_id = s.event_id AND r.month_start < s.month_start AND points > 0
        GROUP BY 1, 2
    )
    SELECT event_id, month_start, composite_score, sum(points * coalesce(factor, 1)) AS adaptive_score
    FROM rules LEFT JOIN factors USING (month_start, rule_name) GROUP BY 1, 2, 3"""
