"""DuckDB reference queries for the backtesting jobs. Tests compare the Spark output against these queries."""

from loginrisk.operators.scoring import VIEW_COLUMNS
from loginrisk.plans.scoring_sql import (
    RISK_SCORES,
    build_enriched_logins_sql,
    build_scores_sql,
)
from loginrisk.plans.tuning_sql import FIRED_RULES

BACKTEST_LOGINS = """
    SELECT * EXCLUDE (scenario, silence_after) FROM incident_events
    UNION ALL
    SELECT *, NULL FROM fact_login_events f
    WHERE event_id NOT IN (SELECT event_id FROM incident_events)
        AND NOT EXISTS (FROM incident_events i WHERE i.user_id = f.user_id AND i.silence_after < f.event_timestamp)"""

INCIDENT_REPORT = f"""
    SELECT i.incident_id, count(*) AS injected, count(composite_score) AS scored, max(composite_score) AS top_score,
        arg_max(risk_tier, composite_score) AS top_tier,
        first(s.event_id ORDER BY composite_score DESC NULLS LAST, s.event_id) AS top_event_id, min(place) AS best_rank,
        list_sort(list_distinct(flatten(list(coalesce(fired, []))))) AS rules_fired,
        coalesce(top_score >= 50, false) AS surfaced
    FROM incident_events i LEFT JOIN (
        SELECT *, rank() OVER (ORDER BY composite_score DESC) AS place, {FIRED_RULES} AS fired
        FROM {build_scores_sql(build_enriched_logins_sql(f"({BACKTEST_LOGINS})"))}
    ) s ON s.event_id = i.event_id
    GROUP BY 1"""

SCENARIO_RECALL = f"""
    SELECT scenario, count(*) AS incidents, count(*) FILTER (top_score >= 50) AS surfaced,
        avg(report.surfaced::INT) AS recall, avg(top_score) AS mean_top_score, min(best_rank) AS best_rank
    FROM ({INCIDENT_REPORT}) report
    JOIN (SELECT DISTINCT incident_id, scenario FROM incident_events) USING (incident_id) GROUP BY 1"""

COLD_START_DIFFERENCES = f"""
    WITH fixed AS ({RISK_SCORES}), unfixed AS (SELECT {", ".join(VIEW_COLUMNS)} FROM {build_scores_sql(comparable="true")})
    SELECT 'before' AS side, * FROM (FROM unfixed EXCEPT FROM fixed)
    UNION ALL SELECT 'after', * FROM (FROM fixed EXCEPT FROM unfixed)"""
