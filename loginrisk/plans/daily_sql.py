"""DuckDB reference query for daily scoring, as a full recomputation. Tests compare the Spark job against it."""

from loginrisk.plans.scoring_sql import POINT_COLUMNS_SQL, SCORED

DAILY_SCORES = f"""
    SELECT event_id, login_date,
        greatest(0, 3 - ((SELECT max(event_timestamp)::DATE FROM fact_login_events) - login_date))::INT AS run_no,
        composite_score, risk_tier, {POINT_COLUMNS_SQL}
    FROM {SCORED}"""
