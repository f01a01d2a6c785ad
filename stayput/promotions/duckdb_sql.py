"""DuckDB SQL equivalents of the promotion queries."""

from stayput.features.duckdb_sql import CANCEL_SIGNALS_SQL
from stayput.functions.duckdb_sql import (
    LAST_DAY,
    period_contains,
    day,
    is_active,
    json_string,
    month,
    pair_join_condition,
)

ISSUED_COUPONS_SQL = f"""
SELECT *, {month(day("created_at"))} AS month_start FROM ai_action_log
WHERE action_type = 'coupon' AND result = 'success' AND user_id IS NOT NULL AND created_at IS NOT NULL
"""


def _recommendations_sql(rule_set: str) -> str:
    return f"""
WITH pairs AS (
    SELECT user_id, prod_id, score, risk_level,
           (SELECT count(*) FROM ({CANCEL_SIGNALS_SQL}) e
            WHERE {pair_join_condition("e", "m")} AND kind = 'page_view'
              AND day BETWEEN {LAST_DAY} - 14 AND {LAST_DAY} - 1) AS cancel_page_visit_14d
    FROM ai_user_metrics m)
SELECT p.*, rule_id, coalesce(action_type, 'none') AS action_type, coupon_id
FROM pairs p
LEFT JOIN promo_rules r ON rule_set = '{rule_set}'
      AND (r.risk_level IS NULL OR r.risk_level = p.risk_level) AND (r.prod_id IS NULL OR r.prod_id = p.prod_id)
      AND (min_score IS NULL OR score >= min_score)
      AND (min_cancel_visits IS NULL OR cancel_page_visit_14d >= min_cancel_visits)
QUALIFY row_number() OVER (PARTITION BY p.user_id, p.prod_id ORDER BY priority, rule_id) = 1
"""


PROMO_RECOMMEND_SQL = _recommendations_sql("live")

RULE_CHANGE_IMPACT_SQL = f"""
SELECT l.action_type AS live_action, d.action_type AS draft_action, count(*) AS n_pairs,
       count(DISTINCT user_id) AS n_users, avg(l.score) FILTER (l.score BETWEEN 0 AND 1) AS mean_score
FROM ({PROMO_RECOMMEND_SQL}) l JOIN ({_recommendations_sql("draft")}) d USING (user_id, prod_id) GROUP BY ALL
"""

COUPON_CAP_SQL = f"""
SELECT id, user_id, month_start,
       CASE WHEN (user_id, month_start) IN (SELECT (user_id, month_start) FROM ({ISSUED_COUPONS_SQL}))
            THEN 'already_issued'
            WHEN row_number() OVER (PARTITION BY user_id, month_start ORDER BY scored_at, score DESC, id) = 1
            THEN 'granted' ELSE 'capped' END AS decision
FROM (SELECT *, {month(day("scored_at"))} AS month_start FROM ai_scored_event)
WHERE user_id IS NOT NULL AND scored_at IS NOT NULL AND score >= threshold
"""

COUPON_CAP_AUDIT_SQL = f"""
SELECT id, user_id, month_start, (row_number() OVER issues)::INTEGER AS issue_no,
       first(id) OVER issues AS first_id
FROM ({ISSUED_COUPONS_SQL})
WINDOW issues AS (PARTITION BY user_id, month_start ORDER BY created_at, id)
QUALIFY issue_no > 1
"""

COUPON_CONVERSION_SQL = f"""
WITH issues AS (
    SELECT month_start, coalesce({json_string("payload", "$.params.coupon_id")}, '') AS coupon_id,
           EXISTS (SELECT 1 FROM payments p
                   WHERE {pair_join_condition("p", "i")} AND status = 'success' AND coupon_amt > 0
                     AND ts >= created_at AND ts < created_at + INTERVAL 336 HOUR) AS paid,
           later <= {LAST_DAY} AS is_mature, {is_active("i", "i.later")} AS stayed
    FROM (SELECT *, {day("created_at")} + 30 AS later FROM ({ISSUED_COUPONS_SQL})) i WHERE prod_id IS NOT NULL)
SELECT month_start, coupon_id, count(*) AS issued, count(*) FILTER (paid) AS converted,
       converted / issued AS conversion_rate, count(*) FILTER (is_mature) AS matured,
       count(*) FILTER (is_mature AND stayed) AS retained
FROM issues GROUP BY month_start, coupon_id
"""

ACTION_AUDIT_TRAIL_SQL = """
SELECT a.id, action_type, result, related_event_id, model_version, score, threshold,
       CASE WHEN related_event_id IS NULL THEN 'unlinked'
            WHEN a.user_id IS DISTINCT FROM e.user_id OR a.prod_id IS DISTINCT FROM e.prod_id THEN 'other_pair'
            WHEN created_at < scored_at THEN 'before_score'
            WHEN action_type = 'coupon' AND score < threshold THEN 'below_threshold'
            ELSE 'ok' END AS finding
FROM ai_action_log a LEFT JOIN ai_scored_event e ON e.id = related_event_id
"""

AB_ASSIGN_SQL = """
SELECT DISTINCT user_id, (('0x' || md5('retention:' || user_id)[:8])::BIGINT % 100)::INTEGER AS bucket,
       CASE WHEN bucket < 50 THEN 'control' ELSE 'treatment' END AS arm
FROM subscriptions
"""

AB_READOUT_SQL = f"""
WITH users AS (
    SELECT arm,
           user_id NOT IN (SELECT user_id FROM subscriptions WHERE {period_contains(LAST_DAY)}) AS churned,
           EXISTS (SELECT 1 FROM ai_scored_event e WHERE e.user_id = u.user_id AND score >= 0.7
                   AND {month("feature_date")} = DATE '2025-05-01') AS high_risk,
           EXISTS (SELECT 1 FROM payments p WHERE p.user_id = u.user_id AND status = 'success'
                   AND coupon_amt > 0 AND {day("ts")} BETWEEN DATE '2025-05-01' AND {LAST_DAY}) AS converted,
           (SELECT count(*) FROM ai_action_log a
            WHERE a.user_id = u.user_id AND action_type = 'message' AND result = 'success'
              AND {day("created_at")} BETWEEN DATE '2025-05-01' AND {LAST_DAY}) AS sends
    FROM ({AB_ASSIGN_SQL}) u
    WHERE user_id IN (SELECT user_id FROM subscriptions WHERE {period_contains("DATE '2025-05-01'")})),
arms AS (
    SELECT arm, count(*) AS n_users, avg(churned::INTEGER) AS churn_rate,
           count(*) FILTER (high_risk) AS high_risk_users,
           avg(converted::INTEGER) FILTER (high_risk) AS conversion_rate, sum(sends)::BIGINT AS sends
    FROM users GROUP BY arm)
SELECT a.*, a.churn_rate / nullif(c.churn_rate, 0) - 1 AS churn_change,
       100 * (a.conversion_rate - c.conversion_rate) AS conversion_lift_pp,
       1 - (a.sends / a.n_users) / nullif(c.sends / c.n_users, 0) AS send_reduction
FROM arms a LEFT JOIN arms c ON c.arm = 'control' AND a.arm <> 'control'
"""

AB_SIGNIFICANCE_SQL = f"""
WITH readout AS ({AB_READOUT_SQL}),
rates AS (
    SELECT arm, 'churn_rate' AS kpi, churn_rate AS rate, n_users AS n FROM readout
    UNION ALL SELECT arm, 'conversion_rate', conversion_rate, high_risk_users FROM readout),
compared AS (
    SELECT a.*, c.rate AS control_rate, c.n AS control_n, a.rate - c.rate AS difference,
           1.959963984540054 * sqrt(a.rate * (1 - a.rate) / a.n + c.rate * (1 - c.rate) / c.n) AS margin
    FROM rates a JOIN rates c ON c.kpi = a.kpi AND c.arm = 'control' AND a.arm <> 'control')
SELECT * EXCLUDE (margin), difference - margin AS ci_low, difference + margin AS ci_high,
       coalesce(margin > 0 AND abs(difference) > margin, false) AS significant
FROM compared
"""
