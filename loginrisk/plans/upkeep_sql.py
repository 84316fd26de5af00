"""DuckDB SQL reference queries for the maintenance jobs. Tests validate the Spark jobs against these queries."""

from __future__ import annotations

from loginrisk.operators.scoring import VIEW_COLUMNS
from loginrisk.plans.behavior_sql import DORMANT_ACCOUNTS
from loginrisk.plans.feeds_sql import (
    DELIVERY_OUTCOMES,
    LOGIN_COLUMNS,
    MERGED_LOGINS,
    UPSERTED_USERS,
)
from loginrisk.plans.scoring_sql import build_enriched_logins_sql, build_scores_sql

_APPENDED = f"""(
    FROM fact_login_events
    UNION SELECT {LOGIN_COLUMNS} FROM login_feed
    SEMI JOIN (FROM ({DELIVERY_OUTCOMES}) WHERE outcome = 'appended') USING (delivery_id)
)"""

SCORES_AFTER_APPEND = f"SELECT {', '.join(VIEW_COLUMNS)} FROM {build_scores_sql(build_enriched_logins_sql(_APPENDED))}"

CHANGES_PER_DATE = f"""
    SELECT login_date, count(was) AS logins_before, count(*) - count(was) AS added, count(*) - count(action) AS removed,
        count(was) FILTER (action = 'updated') AS changed, count(action) AS logins_after,
        bool_or(action IS DISTINCT FROM 'unchanged') AS rewritten
    FROM (SELECT event_id, event_timestamp::DATE AS login_date, true AS was FROM fact_login_events)
    FULL JOIN (SELECT event_id, event_timestamp::DATE AS login_date, action FROM ({MERGED_LOGINS}))
    USING (event_id, login_date)
    GROUP BY login_date"""

USER_VERSIONS = f"""
    WITH states AS (
        SELECT user_id, username, full_name, department, role, NULL::TIMESTAMP AS valid_from FROM dim_user
        UNION ALL
        SELECT user_id, username, f.full_name, f.department, f.role, changed_at
        FROM user_feed f JOIN ({UPSERTED_USERS}) USING (username)
        WHERE greatest(length(username), length(f.department), length(f.role)) <= 50
            AND coalesce(length(f.full_name), 0) <= 100
        QUALIFY row_number() OVER (PARTITION BY username, changed_at ORDER BY change_id DESC) = 1
    ),
    openings AS (
        FROM states QUALIFY [full_name, department, role] IS DISTINCT FROM
            lag([full_name, department, role]) OVER (PARTITION BY user_id ORDER BY valid_from NULLS FIRST)
    ),
    versions AS (
        SELECT user_id, (row_number() OVER account)::INT AS version_no, * EXCLUDE (user_id),
            lead(valid_from) OVER account AS valid_to
        FROM openings WINDOW account AS (PARTITION BY user_id ORDER BY valid_from NULLS FIRST)
    ),
    logins AS ({MERGED_LOGINS})
    SELECT *, (
        SELECT count(*) FROM logins l WHERE l.user_id = v.user_id
            AND (event_timestamp < valid_from OR event_timestamp >= valid_to) IS NOT TRUE
    ) AS logins
    FROM versions v"""

ERASED_ROWS = f"""
    WITH accounts AS ({DORMANT_ACCOUNTS}), gone AS (FROM fact_login_events SEMI JOIN accounts USING (user_id))
    SELECT table_name, row_id, count(*) AS deleted_rows
    FROM (
        SELECT 'dim_user' AS table_name, user_id AS row_id FROM accounts
        UNION ALL SELECT 'fact_login_events', event_id FROM gone
        UNION ALL SELECT 'location_allowlist', user_id FROM location_allowlist SEMI JOIN accounts USING (user_id)
        UNION ALL SELECT 'analyst_verdicts', verdict_id FROM analyst_verdicts SEMI JOIN gone USING (event_id)
        UNION ALL SELECT 'dim_device', device_id FROM dim_device SEMI JOIN gone USING (device_id)
            ANTI JOIN (FROM fact_login_events ANTI JOIN gone USING (event_id)) USING (device_id)
    )
    GROUP BY 1, 2"""
