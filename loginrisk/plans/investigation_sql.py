"""DuckDB reference queries for the investigation jobs. Tests compare the Spark jobs against them."""

from loginrisk.plans.scoring_sql import SCORED
from loginrisk.plans.tuning_sql import FIRED_RULES, LABELS

_FAILURES = """(
    SELECT *, event_timestamp::DATE AS login_date FROM fact_login_events
    WHERE login_status = 'failure' AND user_id IS NOT NULL
)"""

_SUCCESSES = "(FROM fact_login_events WHERE login_status = 'success' AND user_id IS NOT NULL AND device_id IS NOT NULL)"

TAKEOVER_CHAINS = f"""
    WITH breaches AS (
        SELECT user_id, device_id, b.event_id AS breach_event_id, b.event_timestamp AS breach_at, count(*) AS failures,
            min(f.event_timestamp) AS first_failure_at
        FROM (
            FROM {_SUCCESSES}
            QUALIFY row_number() OVER (PARTITION BY user_id, device_id ORDER BY event_timestamp, event_id) = 1
        ) b JOIN {_FAILURES} f USING (user_id, device_id)
        WHERE f.event_timestamp < b.event_timestamp AND f.event_timestamp >= b.event_timestamp - INTERVAL 96 HOUR
        GROUP BY 1, 2, 3, 4 HAVING count(*) >= 5
    )
    SELECT b.*, p.event_id AS pivot_event_id, p.application_id AS pivot_application_id
    FROM breaches b
    LEFT JOIN (FROM {_SUCCESSES} JOIN dim_application USING (application_id) WHERE sensitivity_level = 'high') p
        ON p.user_id = b.user_id AND p.device_id = b.device_id AND p.event_id <> breach_event_id
        AND p.event_timestamp <= breach_at + INTERVAL 15 MINUTE
    QUALIFY row_number() OVER (PARTITION BY breach_event_id ORDER BY p.event_timestamp, p.event_id) = 1"""

FAILURE_STREAKS = f"""
    SELECT user_id, min(login_date) AS first_date, max(login_date) AS last_date,
        count(DISTINCT login_date)::INT AS streak_days, count(*) AS failures, count(DISTINCT device_id) AS devices,
        count(DISTINCT ip_address) AS addresses
    FROM (
        SELECT *, login_date - (dense_rank() OVER (PARTITION BY user_id ORDER BY login_date))::INT AS streak
        FROM (FROM {_FAILURES} QUALIFY count(*) OVER (PARTITION BY user_id, login_date) >= 5)
    )
    GROUP BY user_id, streak HAVING streak_days >= 3"""

FAILURE_BURSTS = f"""
    SELECT event_id, user_id, event_timestamp,
        count(*) OVER (
            PARTITION BY user_id ORDER BY epoch_us(event_timestamp) RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW
        ) AS failures_24h,
        count(*) OVER (PARTITION BY user_id, login_date) AS failures_on_date,
        failures_on_date < 5 AS missed_by_daily_rule
    FROM {_FAILURES} QUALIFY failures_24h >= 5"""

SIMILAR_SOURCES = f"""
    WITH targets AS (
        SELECT *, count(*) OVER (PARTITION BY ip_address) AS size
        FROM (SELECT DISTINCT ip_address, user_id FROM {_FAILURES} WHERE ip_address <> '') QUALIFY size >= 10
    )
    SELECT a.ip_address AS ip_a, b.ip_address AS ip_b, count(*) AS shared_users,
        count(*) / (a.size + b.size - count(*)) AS similarity
    FROM targets a JOIN targets b ON a.user_id = b.user_id AND a.ip_address < b.ip_address
    GROUP BY 1, 2, a.size, b.size HAVING similarity >= 0.5"""

ALERT_CASES = f"""
    SELECT first(event_id ORDER BY event_timestamp, event_id) AS first_event_id, user_id,
        min(event_timestamp) AS opened_at, max(event_timestamp) AS last_at, count(*) AS alerts,
        max(composite_score) AS top_score, first(event_id ORDER BY composite_score DESC, event_id) AS top_event_id,
        len(list_distinct(flatten(list({FIRED_RULES}))))::INT AS rules
    FROM (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_timestamp, event_id) AS case_no
        FROM (
            SELECT *, event_timestamp - INTERVAL 24 HOUR
                > lag(event_timestamp) OVER (PARTITION BY user_id ORDER BY event_timestamp, event_id) AS opens
            FROM {SCORED} WHERE composite_score >= 25
        )
    )
    GROUP BY user_id, case_no"""

THROTTLED_ALERTS = f"""
    WITH RECURSIVE alerts AS MATERIALIZED (
        SELECT event_id, user_id, event_timestamp, composite_score FROM {SCORED} WHERE composite_score >= 25
    ),
    sent AS (
        (FROM alerts QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_timestamp, event_id) = 1)
        UNION ALL
        SELECT a.* FROM sent s JOIN alerts a
            ON a.user_id = s.user_id AND a.event_timestamp >= s.event_timestamp + INTERVAL 24 HOUR
        QUALIFY row_number() OVER (PARTITION BY a.user_id ORDER BY a.event_timestamp, a.event_id) = 1
    )
    SELECT s.*, count(a.event_id) AS held, max(a.composite_score) AS held_top_score
    FROM sent s LEFT JOIN alerts a ON a.user_id = s.user_id AND a.event_id <> s.event_id
        AND a.event_timestamp >= s.event_timestamp AND a.event_timestamp < s.event_timestamp + INTERVAL 24 HOUR
    GROUP BY 1, 2, 3, 4"""

ATTACK_CONTEXT = f"""
    WITH history AS (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_timestamp, event_id) AS place
        FROM fact_login_events
    )
    SELECT a.event_id AS anchor_event_id, (n.place - a.place)::INT AS relative_position, n.* EXCLUDE (place)
    FROM (FROM history JOIN {LABELS} USING (event_id) WHERE confirmed) a
    JOIN history n ON n.user_id = a.user_id AND n.place BETWEEN a.place - 3 AND a.place + 3"""

_PROPAGATION_CTES = ", ".join(f"""on_devices_{step} AS (
        SELECT device_id, avg(risk) AS risk FROM links JOIN on_users_{step - 1} USING (user_id) GROUP BY 1
    ),
    on_users_{step} AS (
        SELECT user_id, own_risk, (own_risk + coalesce(avg(d.risk), own_risk)) / 2 AS risk
        FROM on_users_0 LEFT JOIN links USING (user_id) LEFT JOIN on_devices_{step} d USING (device_id) GROUP BY 1, 2
    )""" for step in range(1, 11))

PROPAGATED_RISK = f"""
    WITH scores AS MATERIALIZED (SELECT user_id, device_id, login_status, composite_score FROM {SCORED}),
    links AS MATERIALIZED (SELECT DISTINCT user_id, device_id FROM scores WHERE login_status = 'success'),
    on_users_0 AS (SELECT user_id, max(composite_score) AS own_risk, own_risk AS risk FROM scores GROUP BY 1),
    {_PROPAGATION_CTES}
    SELECT user_id, own_risk, risk AS spread_risk FROM on_users_10"""
