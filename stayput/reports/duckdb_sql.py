"""DuckDB SQL equivalents of the dashboard queries."""

from stayput.evaluation.duckdb_sql import factors_sql
from stayput.functions.duckdb_sql import LAST_DAY, period_contains, is_active, level

MONTHLY_CHURN_RATE_SQL = f"""
WITH opening AS (
    SELECT DISTINCT user_id, prod_id, month_start
    FROM subscriptions
    JOIN (SELECT make_date(2025, m, 1) AS month_start FROM range(1, 7) months(m))
      ON {period_contains("month_start - 1")}),
rates AS (
    SELECT prod_id, month_start, count(*) AS opening, count(*) FILTER (NOT stayed) AS churned,
           churned / count(*) AS churn_rate
    FROM (SELECT *, {is_active("o", "last_day(o.month_start)")} AS stayed FROM opening o)
    GROUP BY prod_id, month_start)
SELECT r.*, r.churn_rate / nullif(b.churn_rate, 0) - 1 AS relative_change
FROM rates r LEFT JOIN rates b ON b.prod_id = r.prod_id AND last_day(b.month_start) + 1 = r.month_start
"""

RISK_DASHBOARD_SQL = f"""
WITH prices AS (
    SELECT user_id, prod_id, plan_price FROM plan_events WHERE ts IS NOT NULL AND plan_price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, prod_id ORDER BY ts DESC, plan_event_id DESC) = 1)
SELECT prod_id, CASE WHEN score BETWEEN 0 AND 1 THEN {level("score")} ELSE 'unscored' END AS risk_level,
       count(*) AS n_pairs, avg(score) FILTER (score BETWEEN 0 AND 1) AS mean_score,
       count(*) FILTER (scored_at IS NULL OR scored_at < TIMESTAMPTZ '2025-06-23 00:00:00+00') AS stale,
       coalesce(sum(plan_price), 0)::DECIMAL(28, 2) AS plan_revenue
FROM (SELECT DISTINCT user_id, prod_id FROM subscriptions WHERE {period_contains(LAST_DAY)})
LEFT JOIN ai_user_metrics USING (user_id, prod_id)
LEFT JOIN prices USING (user_id, prod_id)
GROUP BY 1, 2
"""

SUBSCRIPTION_DETAIL_VIEW_SQL = f"""
WITH last_events AS (
    SELECT user_id, prod_id, id AS event_id, explanation FROM ai_scored_event
    QUALIFY id = max(id) OVER (PARTITION BY user_id, prod_id)),
reasons AS (
    SELECT event_id, factor AS top_factor, contribution FROM ({factors_sql("SELECT * FROM last_events")})
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY contribution DESC, factor) = 1),
last_actions AS (
    SELECT user_id, prod_id, action_type AS last_action, created_at AS last_action_at FROM ai_action_log
    WHERE result = 'success' AND created_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, prod_id ORDER BY created_at DESC, id DESC) = 1)
SELECT user_id, prod_id, score, risk_level, event_id, top_factor, contribution, last_action, last_action_at
FROM ai_user_metrics
LEFT JOIN last_events USING (user_id, prod_id)
LEFT JOIN reasons USING (event_id)
LEFT JOIN last_actions USING (user_id, prod_id)
"""
