"""DuckDB reference queries for the behavior jobs. Tests compare the Spark output against these queries."""

from __future__ import annotations

from loginrisk.plans.scoring_sql import (
    SCORED,
    km_between,
    build_enriched_logins_sql,
    micros_between,
)

RESEQUENCED_LOGINS = """
    SELECT row_number() OVER (ORDER BY user_id NULLS LAST, event_timestamp, event_id) AS new_event_id, *
    FROM fact_login_events"""

DUPLICATE_ATTEMPTS = """
    SELECT event_id, min(event_id) OVER same AS original_event_id, count(*) OVER same AS copies
    FROM fact_login_events
    WINDOW same AS (
        PARTITION BY user_id, device_id, location_id, application_id, event_timestamp, login_status, ip_address
    )
    QUALIFY event_id <> original_event_id"""

FIRST_USES = " UNION ALL ".join(
    f"""SELECT user_id, '{kind}' AS kind, {kind}_id AS item_id, count(*) AS logins, min(event_timestamp) AS first_at,
        max(event_timestamp) AS last_at, first(event_id ORDER BY event_timestamp, event_id) AS first_event_id,
        min(event_timestamp) FILTER (login_status = 'success') AS first_success_at
    FROM fact_login_events WHERE user_id IS NOT NULL AND {kind}_id IS NOT NULL GROUP BY 1, 2, 3"""
    for kind in ("device", "location")
)

REACTIVATIONS = f"""
    SELECT event_id, user_id, event_timestamp, login_status, lag(event_id) OVER history AS previous_event_id,
        {micros_between("lag(event_timestamp) OVER history", "event_timestamp")} / 864e8 AS silent_days,
        device_id = lag(device_id) OVER history AS same_device,
        location_id = lag(location_id) OVER history AS same_location,
        sensitivity_level IS NOT DISTINCT FROM 'high' AS sensitive_app
    FROM {build_enriched_logins_sql()} WINDOW history AS (PARTITION BY user_id ORDER BY event_timestamp, event_id)
    QUALIFY silent_days >= 60"""

DORMANT_ACCOUNTS = f"""
    FROM (
        SELECT user_id, username, department, if(last_login_at IS NULL, 'never_used', 'dormant') AS state,
            last_login_at,
            {micros_between("last_login_at", "(SELECT max(event_timestamp) FROM fact_login_events)")} // 86400000000
                AS idle_days
        FROM dim_user
        LEFT JOIN (SELECT user_id, max(event_timestamp) AS last_login_at FROM fact_login_events GROUP BY 1)
            USING (user_id)
    ) WHERE coalesce(idle_days >= 60, true)"""


def build_baselines_sql(logins: str) -> str:
    def build_mode_sql(list_column: str) -> str:
        negative_count = f"-len(list_filter({list_column}, lambda other: other = v))"
        return f"list_sort(list_transform(list_distinct({list_column}), lambda v: [{negative_count}, v]))[1][2]"

    return f"""
        SELECT user_id, login_date, logins, failures, list_sort(list_distinct(devices)) AS device_ids,
            list_sort(list_distinct(places)) AS location_ids, list_sort(list_distinct(hours)) AS login_hours,
            {build_mode_sql("devices")} AS typical_device_id, {build_mode_sql("places")} AS typical_location_id,
            {build_mode_sql("hours")}::INT AS typical_hour
        FROM (
            SELECT user_id, event_timestamp::DATE AS login_date, count(*) AS logins,
                count(*) FILTER (login_status = 'failure') AS failures, list(device_id) AS devices,
                list(location_id) AS places, list(hour(event_timestamp)::INT) AS hours
            FROM {logins} WHERE user_id IS NOT NULL GROUP BY 1, 2
        )"""


DAILY_BASELINES = build_baselines_sql("fact_login_events")

VOLUME_DEVIATIONS = """
    WITH daily AS (
        SELECT user_id, event_timestamp::DATE AS login_date, count(*) AS logins
        FROM fact_login_events WHERE user_id IS NOT NULL GROUP BY 1, 2
    ),
    lookback AS (
        SELECT *, login_date - unnest(range(1, 29))::INT AS past_date
        FROM (FROM daily QUALIFY login_date >= min(login_date) OVER (PARTITION BY user_id) + 28)
    )
    SELECT l.user_id, l.login_date, l.logins, avg(coalesce(d.logins, 0)) AS baseline_mean,
        stddev_samp(coalesce(d.logins, 0)) AS baseline_stddev,
        (l.logins - baseline_mean) / nullif(baseline_stddev, 0) AS z_score
    FROM lookback l LEFT JOIN daily d ON d.user_id = l.user_id AND d.login_date = l.past_date GROUP BY 1, 2, 3"""

RARE_ACCESS = """
    SELECT *, count(*) OVER (PARTITION BY department, application_id) AS app_users,
        count(DISTINCT user_id) OVER (PARTITION BY department) AS department_users
    FROM (
        SELECT user_id, application_id, department, sensitivity_level, count(*) AS logins,
            min(event_timestamp) AS first_at
        FROM fact_login_events JOIN dim_user USING (user_id) JOIN dim_application USING (application_id)
        WHERE login_status = 'success' AND department IS NOT NULL GROUP BY 1, 2, 3, 4
    )
    QUALIFY app_users * 5 <= department_users"""

IMPOSSIBLE_TRIPS = f"""
    SELECT event_id, user_id, origin.event_id AS previous_event_id, origin.location_id AS from_location_id,
        location_id AS to_location_id, distance_km, hours_since_prev AS hours,
        distance_km / hours_since_prev AS speed_kmh
    FROM {SCORED} WHERE impossible_travel_flag"""

RECURRING_PAIRS = f"""
    SELECT user_id, least(origin.location_id, location_id) AS low_location_id,
        greatest(origin.location_id, location_id) AS high_location_id, count(*) AS trips,
        count(*) FILTER (origin.location_id < location_id) AS trips_from_low, count(DISTINCT login_date) AS trip_days,
        min(event_timestamp) AS first_at, max(event_timestamp) AS last_at
    FROM {SCORED} WHERE impossible_travel_flag GROUP BY 1, 2, 3 HAVING count(*) >= 3"""

SIMULTANEOUS_LOGINS = f"""
    WITH placed AS (
        FROM fact_login_events JOIN dim_location USING (location_id)
        WHERE login_status = 'success' AND latitude IS NOT NULL AND longitude IS NOT NULL
    )
    SELECT user_id, event_timestamp, count(DISTINCT a.event_id) AS logins, count(DISTINCT a.location_id) AS locations,
        min(a.event_id) AS first_event_id, max({km_between("a", "b")}) AS max_distance_km
    FROM placed a JOIN (SELECT DISTINCT user_id, event_timestamp, latitude, longitude FROM placed) b
        USING (user_id, event_timestamp)
    GROUP BY 1, 2 HAVING max_distance_km > 300"""

FREQUENT_LOCATIONS = """
    SELECT user_id, location_id, count(DISTINCT event_timestamp::DATE) AS location_days, active_days,
        max(event_timestamp) AS last_at,
        EXISTS (FROM location_allowlist a WHERE a.user_id = s.user_id AND a.location_id = s.location_id) AS allowlisted
    FROM (
        SELECT *, count(DISTINCT event_timestamp::DATE) OVER (PARTITION BY user_id) AS active_days
        FROM fact_login_events WHERE login_status = 'success' AND user_id IS NOT NULL AND location_id IS NOT NULL
    ) s
    GROUP BY user_id, location_id, active_days HAVING location_days >= 5 AND location_days * 5 >= active_days"""
