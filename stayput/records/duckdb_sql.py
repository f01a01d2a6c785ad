"""DuckDB SQL equivalents of the system-of-record queries."""

from stayput.functions.duckdb_sql import day, level, pair_join_condition

LATEST_SCORES_SQL = f"""
SELECT user_id, prod_id, score, {level("score")} AS risk_level, model_version, scored_at, id AS event_id
FROM ai_scored_event
WHERE user_id IS NOT NULL AND prod_id IS NOT NULL AND scored_at IS NOT NULL AND score BETWEEN 0 AND 1
QUALIFY row_number() OVER (PARTITION BY user_id, prod_id ORDER BY scored_at DESC, id DESC) = 1
"""

USER_METRICS_UPSERT_SQL = f"""
WITH winners AS (
    SELECT i.* EXCLUDE (event_id), CASE WHEN m.user_id IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
    FROM ({LATEST_SCORES_SQL}) i LEFT JOIN ai_user_metrics m ON {pair_join_condition("m", "i")}
    WHERE m.scored_at IS NULL OR m.scored_at <= i.scored_at)
SELECT * FROM winners
UNION ALL BY NAME
SELECT *, 'kept' AS outcome FROM ai_user_metrics ANTI JOIN winners USING (user_id, prod_id)
"""

# The appended events, excluding the generated IDs because their values are unspecified.
NEW_SCORED_EVENTS_SQL = f"""
SELECT * FROM (
    SELECT user_id, prod_id, 'batch' AS event_type, {day("scored_at")} AS feature_date, score,
           0.7::DECIMAL(5, 4) AS threshold, model_version, '[]' AS explanation, scored_at
    FROM ai_user_metrics WHERE model_version IS NOT NULL AND scored_at IS NOT NULL AND score BETWEEN 0 AND 1)
ANTI JOIN ai_scored_event USING (user_id, prod_id, feature_date, event_type, model_version)
"""
