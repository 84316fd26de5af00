"""DuckDB reference queries for the feed jobs. Tests compare the Spark jobs against them."""

from __future__ import annotations

from loginrisk.plans.behavior_sql import DAILY_BASELINES, build_baselines_sql
from loginrisk.plans.scoring_sql import (
    POINT_COLUMNS_SQL,
    SCORED,
    build_enriched_logins_sql,
    build_scores_sql,
)
from loginrisk.schema import DIMENSIONS, LOGINS

LOGIN_COLUMNS = ", ".join(LOGINS.columns)

_HAS_UNKNOWN_ID = " OR ".join(
    f"({t.key} IS NOT NULL AND {t.key} NOT IN (SELECT {t.key} FROM {t.name}))"
    for t in DIMENSIONS
)

_VALIDATED_DELIVERIES = f"""(
    SELECT DISTINCT *, CASE
        WHEN event_timestamp IS NULL OR login_status IS NULL THEN 'missing_value'
        WHEN length(login_status) > 20 OR length(ip_address) > 45 THEN 'too_long'
        WHEN {_HAS_UNKNOWN_ID} THEN 'unknown_reference'
        WHEN event_id IS NULL THEN 'no_key'
    END AS problem FROM login_feed
)"""

LATEST_DELIVERIES = f"""(
    FROM {_VALIDATED_DELIVERIES} WHERE problem IS NULL QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY event_id)
)"""

_MERGED = f"""(
    SELECT {LOGIN_COLUMNS} FROM {LATEST_DELIVERIES}
    UNION ALL FROM fact_login_events ANTI JOIN {LATEST_DELIVERIES} USING (event_id)
)"""


def _with_action(after: str, before: str, key: str) -> str:
    return f"""
        WITH now AS (FROM {after}), earlier AS (FROM {before}), differing AS (FROM now EXCEPT FROM earlier)
        SELECT *, 'unchanged' AS action FROM (FROM now INTERSECT FROM earlier)
        UNION ALL SELECT *, 'updated' FROM differing SEMI JOIN earlier USING ({key})
        UNION ALL SELECT *, 'inserted' FROM differing ANTI JOIN earlier USING ({key})"""


DELIVERY_OUTCOMES = f"""
    SELECT delivery_id, event_id, coalesce(problem, if(
        delivery_id > min(delivery_id) OVER (PARTITION BY event_id, problem)
            OR event_id IN (SELECT event_id FROM fact_login_events),
        'duplicate', 'appended'
    )) AS outcome
    FROM {_VALIDATED_DELIVERIES}"""

MERGED_LOGINS = _with_action(_MERGED, "fact_login_events", "event_id")

KEYED_DELIVERIES = f"""
    SELECT delivery_id, row_number() OVER (ORDER BY delivery_id) + (
        SELECT coalesce(max(event_id), 0) FROM (FROM fact_login_events UNION ALL BY NAME FROM login_feed)
    ) AS event_id, {", ".join(LOGINS.columns[1:])}
    FROM {_VALIDATED_DELIVERIES} WHERE problem = 'no_key'"""

_USERS_AFTER = """(
    WITH winners AS (
        FROM user_feed
        WHERE length(username) <= 50 AND coalesce(greatest(length(department), length(role)), 0) <= 50
            AND coalesce(length(full_name), 0) <= 100
        QUALIFY row_number() OVER (PARTITION BY username ORDER BY changed_at DESC, change_id DESC) = 1
    )
    FROM dim_user ANTI JOIN winners USING (username)
    UNION ALL
    SELECT user_id, username, w.full_name, w.department, w.role, created_at
    FROM dim_user JOIN winners w USING (username)
    UNION ALL
    SELECT (SELECT coalesce(max(user_id), 0) FROM dim_user) + row_number() OVER (ORDER BY change_id), username,
        full_name, department, role, TIMESTAMP '2025-06-15 00:00:00'
    FROM winners ANTI JOIN dim_user USING (username)
)"""

UPSERTED_USERS = _with_action(_USERS_AFTER, "dim_user", "user_id")

SCORE_CHANGES = f"""
    SELECT event_id,
        CASE WHEN o.points IS NULL THEN 'added' WHEN n.points IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
        o.composite_score AS old_score, o.risk_tier AS old_tier, n.composite_score AS new_score, n.risk_tier AS new_tier
    FROM (SELECT *, [{POINT_COLUMNS_SQL}] AS points FROM {SCORED}) o
    FULL JOIN (SELECT *, [{POINT_COLUMNS_SQL}] AS points FROM {build_scores_sql(build_enriched_logins_sql(_MERGED))}) n USING (event_id)
    WHERE o.points IS DISTINCT FROM n.points"""

REFRESHED_BASELINES = _with_action(
    f"({build_baselines_sql(_MERGED)})", f"({DAILY_BASELINES})", "user_id, login_date"
)
