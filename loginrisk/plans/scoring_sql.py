"""Reference DuckDB SQL for the scoring jobs. Tests compare the Spark output against these queries."""

from __future__ import annotations

from loginrisk.operators.rules import POINT_COLUMNS
from loginrisk.operators.scoring import VIEW_COLUMNS

POINT_COLUMNS_SQL = ", ".join(POINT_COLUMNS)


def build_tier_sql(score: str, thresholds: tuple[int, int, int] = (25, 50, 80)) -> str:
    tier_index = " + ".join(
        f"({score} >= {threshold})::INT" for threshold in thresholds
    )
    return f"['LOW', 'MEDIUM', 'HIGH', 'CRITICAL'][1 + {tier_index}]"


def micros_between(start: str, end: str) -> str:
    return f"(epoch_us({end}) - epoch_us({start}))"


def km_between(a: str, b: str) -> str:
    """Build a SQL expression for the great-circle distance in km between two rows or structs with coordinates."""
    haversine = f"""(sin(radians(({b}.latitude - {a}.latitude)::DOUBLE) / 2) ** 2
        + cos(radians({a}.latitude::DOUBLE)) * cos(radians({b}.latitude::DOUBLE))
        * sin(radians(({b}.longitude - {a}.longitude)::DOUBLE) / 2) ** 2)"""
    return f"(12742 * asin(sqrt(if({haversine} > 1, 1, {haversine}))))"


def build_enriched_logins_sql(
    logins: str = "fact_login_events", prefix: str = ""
) -> str:
    return f"""(FROM {logins} JOIN {prefix}dim_user USING (user_id) JOIN {prefix}dim_device USING (device_id)
        JOIN {prefix}dim_location USING (location_id) JOIN {prefix}dim_application USING (application_id))"""


def build_scores_sql(
    source: str = build_enriched_logins_sql(),
    points: tuple[int, ...] = (10, 20, 25, 10, 30, 15, 35, 40),
    hours: tuple[int, int] = (6, 21),
    failures: int = 5,
    days: int = 60,
    km: int = 300,
    kmh: int = 900,
    tiers: tuple[int, int, int] = (25, 50, 80),
    comparable: str = "gap_us IS NOT NULL",
) -> str:
    """Build a subquery that scores the enriched logins in ``source`` (see ``build_enriched_logins_sql``)."""
    conditions = (
        "login_status = 'failure'",
        f"{comparable} AND NOT device_seen_before",
        f"{comparable} AND NOT location_seen_before",
        f"hour(event_timestamp) NOT BETWEEN {hours[0]} AND {hours[1]}",
        f"failures_same_day >= {failures}",
        f"sensitivity_level = 'high' AND (pts_new_device + pts_unusual_location > 0 OR gap_us >= {days} * 864e8)",
        f"gap_us >= {days} * 864e8",
        "impossible_travel_flag",
    )
    rules_sql = ", ".join(
        f"if({cond}, {pts}, 0) AS {name}"
        for cond, pts, name in zip(conditions, points, POINT_COLUMNS)
    )
    return f"""(
        SELECT *, {" + ".join(POINT_COLUMNS)} AS composite_score, {build_tier_sql("composite_score", tiers)} AS risk_tier
        FROM (SELECT *, {rules_sql} FROM (
            SELECT *, gap_us / 864e8 AS days_since_last_login, origin.city AS prev_city,
                {micros_between("origin.moment", "event_timestamp")} AS trip_us, trip_us / 36e8 AS hours_since_prev,
                {km_between("origin", "here")} AS distance_km,
                if(login_status = 'success', coalesce(
                    trip_us > 0 AND distance_km > {km} AND distance_km / hours_since_prev > {kmh}, false
                ), NULL) AS impossible_travel_flag
            FROM (
                SELECT *, event_timestamp::DATE AS login_date,
                    rank() OVER (PARTITION BY user_id, device_id ORDER BY event_timestamp) > 1 AS device_seen_before,
                    rank() OVER (PARTITION BY user_id, location_id ORDER BY event_timestamp) > 1
                        AS location_seen_before,
                    epoch_us(event_timestamp)
                        - lag(epoch_us(event_timestamp)) OVER (PARTITION BY user_id ORDER BY event_timestamp, event_id)
                        AS gap_us,
                    (sum((login_status = 'failure')::INT) OVER (PARTITION BY user_id, event_timestamp::DATE))::BIGINT
                        AS failures_same_day,
                    if(login_status = 'success',
                        lag(struct_pack(event_id, moment := event_timestamp, location_id, latitude, longitude, city))
                            OVER (PARTITION BY user_id, login_status ORDER BY event_timestamp, event_id),
                        NULL) AS origin
                FROM {source}
            ) here
        ))
    )"""


SCORED = build_scores_sql()

REASONS = """array_to_string(list_filter([
    if(pts_failed_login > 0, 'Failed login attempt', NULL),
    if(pts_new_device > 0, 'New device never used by this user', NULL),
    if(pts_unusual_location > 0, 'Location never used by this user', NULL),
    if(pts_after_hours > 0, 'After-hours login', NULL),
    if(pts_many_failures > 0, 'Five or more failures same day', NULL),
    if(pts_sensitive_app_risky_context > 0, 'Sensitive app accessed in risky context', NULL),
    if(pts_dormant_reactivation > 0,
        format('Dormant account reactivated after {} days', (gap_us + 43200000000) // 86400000000), NULL),
    if(pts_impossible_travel > 0,
        format('Impossible travel: {} km from {} in {}.{} hours', round_even(distance_km, 0)::BIGINT, prev_city,
            (trip_us + 180000000) // 3600000000, (trip_us + 180000000) // 360000000 % 10), NULL)
], lambda phrase: phrase IS NOT NULL), ', ')"""


def build_queue_sql(scores: str) -> str:
    return f"""
        SELECT event_id, rank() OVER (ORDER BY composite_score DESC) AS priority_rank, username, device_fingerprint,
            format('{{}}, {{}}', city, country) AS location, app_name, event_timestamp, login_status, composite_score,
            risk_tier, coalesce({REASONS}, '') AS reasons
        FROM {scores} ORDER BY priority_rank, event_id LIMIT 20"""


ENRICHED_EVENTS = f"""
    SELECT event_id, user_id, username, device_id, device_fingerprint, location_id, city, country, latitude,
        longitude, application_id, app_name, sensitivity_level, event_timestamp, login_status,
        hour(event_timestamp)::INT AS login_hour, dayofweek(event_timestamp)::INT AS day_of_week
    FROM {build_enriched_logins_sql()}"""

UNSCORED_LOGINS = """
    SELECT event_id, f.user_id, event_timestamp, login_status, list_filter([
        if(u.user_id IS NULL, 'user_id', ''), if(d.device_id IS NULL, 'device_id', ''),
        if(l.location_id IS NULL, 'location_id', ''), if(a.application_id IS NULL, 'application_id', '')
    ], lambda name: name <> '') AS unmatched
    FROM fact_login_events f
    LEFT JOIN dim_user u ON u.user_id = f.user_id
    LEFT JOIN dim_device d ON d.device_id = f.device_id
    LEFT JOIN dim_location l ON l.location_id = f.location_id
    LEFT JOIN dim_application a ON a.application_id = f.application_id
    WHERE u.user_id IS NULL OR d.device_id IS NULL OR l.location_id IS NULL OR a.application_id IS NULL"""

RISK_SCORES = f"SELECT {', '.join(VIEW_COLUMNS)} FROM {SCORED}"

PRIORITY_QUEUE = f"SELECT * EXCLUDE (event_id) FROM ({build_queue_sql(SCORED)})"

EXPLAINED_SCORES = f"""
    SELECT event_id, user_id, login_date, composite_score, risk_tier,
        rank() OVER (ORDER BY composite_score DESC) AS priority_rank, coalesce({REASONS}, '') AS reasons
    FROM {SCORED}"""

DEPARTMENT_QUEUES = f"""
    SELECT event_id, login_date, department,
        rank() OVER (PARTITION BY login_date, department ORDER BY composite_score DESC) AS priority_rank,
        user_id, composite_score, risk_tier, coalesce({REASONS}, '') AS reasons
    FROM (
        FROM {SCORED} WHERE composite_score > 0
        QUALIFY row_number() OVER (PARTITION BY user_id, login_date ORDER BY composite_score DESC, event_id) = 1
    )
    QUALIFY row_number() OVER (PARTITION BY login_date, department ORDER BY composite_score DESC, event_id) <= 20"""

_STRICT_SCORED = build_scores_sql(
    points=(5, 15, 30, 5, 35, 20, 25, 50),
    hours=(7, 19),
    failures=3,
    days=30,
    km=500,
    kmh=800,
    tiers=(30, 60, 90),
)
STRICT_SCORES = f"SELECT event_id, composite_score, risk_tier, {POINT_COLUMNS_SQL} FROM {_STRICT_SCORED}"

POINT_IN_TIME_SCORES = f"""
    SELECT event_id, composite_score, failures_so_far,
        composite_score - pts_many_failures + if(failures_so_far >= 5, 30, 0) AS live_score,
        {build_tier_sql("live_score")} AS live_tier
    FROM (
        SELECT *, (sum((login_status = 'failure')::INT)
            OVER (PARTITION BY user_id, login_date ORDER BY event_timestamp, event_id))::BIGINT AS failures_so_far
        FROM {SCORED}
    )"""

_STRICTLY_EARLIER = "ORDER BY epoch_us(event_timestamp) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

TRUSTED_HISTORY_SCORES = f"""
    SELECT event_id, composite_score, device_trusted, location_trusted, days_since_success,
        pts_failed_login + pts_after_hours + pts_many_failures + pts_impossible_travel + if(
            days_since_success IS NULL, 0,
            if(device_trusted, 0, 20) + if(location_trusted, 0, 25) + if(days_since_success >= 60, 35, 0) + if(
                sensitivity_level = 'high' AND NOT (device_trusted AND location_trusted AND days_since_success < 60),
                15, 0
            )
        ) AS trusted_score,
        {build_tier_sql("trusted_score")} AS trusted_tier
    FROM (
        SELECT *,
            count(success_us) OVER (PARTITION BY user_id, device_id {_STRICTLY_EARLIER}) > 0 AS device_trusted,
            count(success_us) OVER (PARTITION BY user_id, location_id {_STRICTLY_EARLIER}) > 0 AS location_trusted,
            (epoch_us(event_timestamp) - max(success_us) OVER (PARTITION BY user_id {_STRICTLY_EARLIER})) / 864e8
                AS days_since_success
        FROM (SELECT *, if(login_status = 'success', epoch_us(event_timestamp), NULL) AS success_us FROM {SCORED})
    )"""

ALLOWLIST_SCORES = f"""
    SELECT *, composite_score - if(suppressed, 40, 0) AS adjusted_score, {build_tier_sql("adjusted_score")} AS adjusted_tier
    FROM (
        SELECT event_id, composite_score, pts_impossible_travel > 0
            AND EXISTS (FROM location_allowlist a WHERE a.user_id = s.user_id AND a.location_id = s.location_id)
            AND EXISTS (FROM location_allowlist a WHERE a.user_id = s.user_id AND a.location_id = s.start_id)
            AS suppressed
        FROM (SELECT *, origin.location_id AS start_id FROM {SCORED}) s
    )"""

FAMILIAR_TRAVEL_SCORES = f"""
    WITH scores AS (SELECT *, origin.location_id AS start_id FROM {SCORED}),
    places AS (
        SELECT user_id, location_id, min(event_timestamp) + INTERVAL 168 HOUR AS familiar_from
        FROM scores WHERE login_status = 'success' GROUP BY 1, 2
    )
    SELECT event_id, composite_score,
        pts_impossible_travel > 0 AND hours_since_prev >= 1
            AND event_timestamp >= a.familiar_from AND event_timestamp >= b.familiar_from AS suppressed,
        composite_score - if(suppressed, 40, 0) AS adjusted_score, {build_tier_sql("adjusted_score")} AS adjusted_tier
    FROM scores s
    LEFT JOIN places a ON a.user_id = s.user_id AND a.location_id = s.start_id
    LEFT JOIN places b ON b.user_id = s.user_id AND b.location_id = s.location_id"""


def _ipv4_to_int(ip: str) -> str:
    """Build a SQL expression that converts a canonical dotted-decimal IPv4 address to an integer.

    The expression is null for any other input, including octets with leading zeros.
    """
    octets = [
        f"TRY_CAST(split_part({ip}, '.', {position}) AS UTINYINT)::BIGINT"
        for position in (1, 2, 3, 4)
    ]
    ip_int = " + ".join(
        f"{octet} * {256 ** power}" for octet, power in zip(octets, (3, 2, 1, 0))
    )
    return f"if({ip} = concat_ws('.', {', '.join(octets)}), {ip_int}, NULL)"


VPN_TAGGED_LOGINS = f"""
    SELECT event_id, user_id, ip_address, cidr, provider
    FROM (SELECT *, {_ipv4_to_int("ip_address")} AS address FROM fact_login_events)
    JOIN (
        SELECT *, 1::BIGINT << greatest(32 - bits, 0) AS span, {_ipv4_to_int("base")} // span * span AS low
        FROM (
            SELECT *, split_part(cidr, '/', 1) AS base, TRY_CAST(split_part(cidr, '/', 2) AS UTINYINT)::INT AS bits
            FROM vpn_exits
        )
        WHERE bits <= 32 AND cidr = base || '/' || bits
    ) ON address >= low AND address < low + span
    WHERE coalesce(event_timestamp >= listed_from, true) AND coalesce(event_timestamp < listed_to, true)
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY bits DESC, cidr, provider NULLS LAST) = 1"""

_NON_VPN_LOGINS = "(FROM fact_login_events ANTI JOIN tagged USING (event_id))"

VPN_AWARE_SCORES = f"""
    WITH tagged AS ({VPN_TAGGED_LOGINS})
    SELECT event_id, s.composite_score, direct.event_id IS NULL AS via_vpn,
        coalesce(direct.impossible_travel_flag, false) AS travel_flag,
        s.composite_score - s.pts_impossible_travel + if(travel_flag, 40, 0) AS adjusted_score,
        {build_tier_sql("adjusted_score")} AS adjusted_tier
    FROM {SCORED} s LEFT JOIN {build_scores_sql(build_enriched_logins_sql(_NON_VPN_LOGINS))} direct USING (event_id)"""
