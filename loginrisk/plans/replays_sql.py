"""Reference DuckDB SQL for each stream's final result. Tests compare the Spark output against these queries."""

from loginrisk.plans.feeds_sql import LOGIN_COLUMNS, LATEST_DELIVERIES
from loginrisk.plans.scoring_sql import (
    POINT_COLUMNS_SQL,
    SCORED,
    micros_between,
    build_queue_sql,
)

CURRENT_LOGINS = f"""
    SELECT {LOGIN_COLUMNS}, delivery_id, received_at, received_at > event_timestamp + INTERVAL 24 HOUR AS late
    FROM {LATEST_DELIVERIES}"""

VERDICT_MATCHES = f"""
    SELECT verdict_id, event_id, user_id, login_status, verdict,
        {micros_between("event_timestamp", "decided_at")} / 36e8 AS hours_to_verdict
    FROM analyst_verdicts JOIN fact_login_events USING (event_id) WHERE hours_to_verdict BETWEEN 0 AND 168"""

LIVE_SCORES = f"SELECT event_id, user_id, event_timestamp, composite_score, risk_tier, {POINT_COLUMNS_SQL} FROM {SCORED}"

LIVE_QUEUE = build_queue_sql(SCORED)

FAILURE_DAYS = """
    SELECT user_id, event_timestamp::DATE AS login_date, count(*) AS failures, min(event_timestamp) AS first_at,
        max(event_timestamp) AS last_at
    FROM fact_login_events WHERE login_status = 'failure' AND user_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 5"""

NEW_DEVICE_ALERTS = """
    SELECT user_id, device_id, event_id, event_timestamp, login_status, ip_address
    FROM fact_login_events WHERE user_id IS NOT NULL AND device_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, device_id ORDER BY event_timestamp, event_id) = 1
        AND row_number() OVER (PARTITION BY user_id ORDER BY event_timestamp, event_id) > 1"""

SESSIONS = """
    SELECT user_id, device_id, min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at, count(*) AS logins,
        count(*) FILTER (login_status = 'success') AS successes, count(*) FILTER (login_status = 'failure') AS failures
    FROM (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id, device_id ORDER BY event_timestamp) AS session_no
        FROM (
            SELECT *, event_timestamp - INTERVAL 30 MINUTE
                > lag(event_timestamp) OVER (PARTITION BY user_id, device_id ORDER BY event_timestamp) AS opens
            FROM fact_login_events WHERE user_id IS NOT NULL AND device_id IS NOT NULL
        )
    )
    GROUP BY user_id, device_id, session_no"""

SPRAY_ALERTS = """
    SELECT ip_address, window_start, count(*) AS logins, count(*) FILTER (login_status = 'failure') AS failures,
        count(DISTINCT user_id) FILTER (login_status = 'failure') AS failed_users
    FROM (
        SELECT *, time_bucket(INTERVAL 15 MINUTE, event_timestamp) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
        FROM fact_login_events WHERE ip_address <> ''
    )
    GROUP BY 1, 2 HAVING failed_users >= 10 AND failures * 2 > logins"""
