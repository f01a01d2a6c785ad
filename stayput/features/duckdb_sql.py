"""DuckDB SQL reference implementations of the label and feature queries."""

from stayput.functions.duckdb_sql import (
    LAST_DAY,
    ascii_lower,
    period_contains,
    day,
    label,
    pair_join_condition,
    tokens,
)

_SNAPSHOT_KEY = "user_id, prod_id, feature_date"

CHURN_LABEL_SQL = f"""
SELECT user_id, prod_id, d AS feature_date,
       CASE WHEN d + 7 <= {LAST_DAY}
            THEN CAST(max(coalesce(sbsc_end_dt, DATE '9999-12-31')) <= d + 7 AS INTEGER) END AS label
FROM subscriptions
JOIN (SELECT DATE '2025-01-06' + CAST(7 * week AS INTEGER) AS d FROM range(26) weeks(week)) ON {period_contains("d")}
GROUP BY user_id, prod_id, d
"""

DEDUPLICATED_PAYMENTS_SQL = f"SELECT DISTINCT *, {day('ts')} AS day FROM payments"

CANCEL_SIGNALS_SQL = f"""
SELECT DISTINCT *, {day("ts")} AS day FROM behavior_logs
WHERE kind IN ('search', 'faq_view', 'page_view') AND user_id IS NOT NULL AND prod_id IS NOT NULL
  AND ts IS NOT NULL AND (contains({ascii_lower("detail")}, 'cancel') OR contains(detail, '해지'))
"""

_PLAN_SWITCHES_SQL = f"""
SELECT user_id, prod_id, {day("ts")} AS day, plan_price < lag(plan_price) OVER history AS is_downgrade
FROM plan_events WHERE ts IS NOT NULL AND plan_id IS NOT NULL
WINDOW history AS (PARTITION BY user_id, prod_id ORDER BY ts, plan_event_id)
QUALIFY plan_id <> lag(plan_id) OVER history
"""


def _trailing_window_sql(
    events_sql: str, windows: tuple[int, ...], **aggregates: str
) -> str:
    """Build SQL for each aggregate over each trailing window, replacing ``IN_WINDOW`` with the window predicate."""
    columns = ", ".join(
        f"{aggregate.replace('IN_WINDOW', f'day >= feature_date - {window}')} AS {name}_{window}d"
        for name, aggregate in aggregates.items()
        for window in windows
    )
    return f"""
SELECT l.user_id, l.prod_id, feature_date, {columns}
FROM ({CHURN_LABEL_SQL}) l
LEFT JOIN ({events_sql}) e ON {pair_join_condition("e", "l")} AND day BETWEEN feature_date - 30 AND feature_date - 1
GROUP BY l.user_id, l.prod_id, feature_date
"""


PAYMENT_FEATURES_SQL = _trailing_window_sql(
    DEDUPLICATED_PAYMENTS_SQL,
    (14, 30),
    fail_cnt="count(*) FILTER (status = 'fail' AND IN_WINDOW)",
    succ_cnt="count(*) FILTER (status = 'success' AND IN_WINDOW)",
    coupon_amt="coalesce(sum(coupon_amt) FILTER (status = 'success' AND IN_WINDOW), 0)::DECIMAL(28, 2)",
    refund_amt="coalesce(sum(amount) FILTER (status = 'refund' AND IN_WINDOW), 0)::DECIMAL(28, 2)",
    avg_amt="avg(amount) FILTER (status = 'success' AND IN_WINDOW)",
)

PLAN_CHANGE_FEATURES_SQL = _trailing_window_sql(
    _PLAN_SWITCHES_SQL,
    (14, 30),
    switch_cnt="count(*) FILTER (IN_WINDOW)",
    downgraded="(count(*) FILTER (is_downgrade AND IN_WINDOW) > 0)::INTEGER",
)

BEHAVIOR_FEATURES_SQL = _trailing_window_sql(
    CANCEL_SIGNALS_SQL,
    (14,),
    cancel_keyword_search="count(*) FILTER (kind = 'search' AND IN_WINDOW)",
    faq_cancel_views="count(*) FILTER (kind = 'faq_view' AND IN_WINDOW)",
    cancel_page_visit="count(*) FILTER (kind = 'page_view' AND IN_WINDOW)",
)

SEQUENCE_FEATURES_SQL = f"""
WITH events AS (
    SELECT user_id, prod_id, day, status AS what FROM ({DEDUPLICATED_PAYMENTS_SQL}) WHERE status IN ('fail', 'success')
    UNION ALL SELECT user_id, prod_id, day, 'switch' FROM ({_PLAN_SWITCHES_SQL})
    UNION ALL SELECT user_id, prod_id, day, kind FROM ({CANCEL_SIGNALS_SQL})),
days AS (SELECT {_SNAPSHOT_KEY}, feature_date - unnest(range(1, 15))::INTEGER AS day FROM ({CHURN_LABEL_SQL})),
steps AS (
    SELECT {_SNAPSHOT_KEY}, day,
           [count(*) FILTER (what = 'fail'), count(*) FILTER (what = 'success'),
            count(*) FILTER (what = 'switch'), count(*) FILTER (what = 'search'),
            count(*) FILTER (what = 'faq_view'), count(*) FILTER (what = 'page_view')]::DOUBLE[] AS step
    FROM days LEFT JOIN events USING (user_id, prod_id, day) GROUP BY ALL)
SELECT {_SNAPSHOT_KEY}, list(step ORDER BY day) AS x_seq FROM steps GROUP BY ALL
"""

FEATURE_TABLE_SQL = f"""
SELECT * FROM ({CHURN_LABEL_SQL})
JOIN ({PAYMENT_FEATURES_SQL}) USING ({_SNAPSHOT_KEY})
JOIN ({PLAN_CHANGE_FEATURES_SQL}) USING ({_SNAPSHOT_KEY})
JOIN ({BEHAVIOR_FEATURES_SQL}) USING ({_SNAPSHOT_KEY})
"""

SERVING_SNAPSHOT_SQL = f"""
SELECT {_SNAPSHOT_KEY}, (DATE '2025-06-25' - feature_date)::INTEGER AS age_days, * EXCLUDE ({_SNAPSHOT_KEY}, label)
FROM ({FEATURE_TABLE_SQL}) WHERE feature_date <= DATE '2025-06-25'
QUALIFY feature_date = max(feature_date) OVER (PARTITION BY user_id, prod_id)
"""

TIME_SPLIT_SQL = f"""
SELECT *, CASE WHEN feature_date + 7 < DATE '2025-05-05' THEN 'train'
               WHEN feature_date >= DATE '2025-05-05' AND feature_date + 7 < DATE '2025-06-02'
               THEN 'validation'
               WHEN feature_date >= DATE '2025-06-02' THEN 'test' END AS split
FROM ({CHURN_LABEL_SQL}) WHERE label IS NOT NULL AND split IS NOT NULL
"""

FEATURE_PROFILE_SQL = f"""
WITH wide AS (
    SELECT split, COLUMNS('_(14|30)d$')::DOUBLE
    FROM ({FEATURE_TABLE_SQL}) JOIN ({TIME_SPLIT_SQL}) USING ({_SNAPSHOT_KEY})),
summary AS (
    SELECT split, feature, count(*) AS n, count(*) - count(value) AS n_null, avg(value) AS mean_value,
           stddev_pop(value) AS std_value, min(value) AS min_value, max(value) AS max_value
    FROM wide UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE split))) GROUP BY ALL)
SELECT s.*, (s.mean_value - t.mean_value) / nullif(t.std_value, 0) AS mean_shift
FROM summary s LEFT JOIN summary t ON t.feature = s.feature AND t.split = 'train' AND s.split <> 'train'
"""

CANCEL_KEYWORD_DISCOVERY_SQL = f"""
WITH searches AS (SELECT user_id, prod_id, {day("ts")} AS day, detail FROM behavior_logs WHERE kind = 'search'),
words AS (SELECT user_id, {label("e", "e.day")} AS label, unnest({tokens("detail")}) AS token FROM searches e)
SELECT token, count(DISTINCT user_id) AS n_users, count(DISTINCT user_id) FILTER (label = 1) AS churn_users,
       churn_users / n_users AS churn_share, contains(token, 'cancel') OR contains(token, '해지') AS is_keyword
FROM words WHERE label IS NOT NULL GROUP BY token HAVING n_users >= 3
"""

EXACT_CANCEL_INTENT_USERS_SQL = f"""
SELECT feature_date, coalesce(kind, 'any') AS kind, count(DISTINCT user_id) AS n_users
FROM (SELECT user_id, kind, day + unnest(range(1, 15))::INTEGER AS feature_date FROM ({CANCEL_SIGNALS_SQL})) s
WHERE feature_date BETWEEN DATE '2025-01-01' AND {LAST_DAY}
GROUP BY feature_date, ROLLUP (s.kind)
"""
