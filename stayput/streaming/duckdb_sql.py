"""DuckDB reference queries for the streaming jobs' output tables, computed over the full input."""

from stayput.features.duckdb_sql import CANCEL_SIGNALS_SQL
from stayput.functions.duckdb_sql import day, month, pair_join_condition
from stayput.ingest.duckdb_sql import PARSED_LOG_LINES_SQL
from stayput.promotions.duckdb_sql import ISSUED_COUPONS_SQL

_ON_TIME_CONDITION = (
    "received_at BETWEEN ts - INTERVAL 24 HOUR AND ts + INTERVAL 24 HOUR"
)
_BEHAVIOR_COUNTS_SQL = """count(*) FILTER (kind = 'search') AS cancel_keyword_search_14d,
             count(*) FILTER (kind = 'faq_view') AS faq_cancel_views_14d,
             count(*) FILTER (kind = 'page_view') AS cancel_page_visit_14d"""

ON_TIME_EVENTS_SQL = f"""
SELECT DISTINCT event_id, user_id, prod_id, ts, kind, detail, event_date
FROM ({PARSED_LOG_LINES_SQL}) WHERE reason IS NULL AND {_ON_TIME_CONDITION}
"""

ON_TIME_BEHAVIOR_COUNTS_SQL = f"""
SELECT user_id, prod_id, feature_date, {_BEHAVIOR_COUNTS_SQL}
FROM (SELECT *, day + unnest(range(1, 15))::INTEGER AS feature_date
      FROM ({CANCEL_SIGNALS_SQL}) WHERE {_ON_TIME_CONDITION})
GROUP BY ALL
"""

MERGED_BEHAVIOR_COUNTS_SQL = f"""
WITH behavior_logs AS (
    SELECT event_id, user_id, prod_id, ts, kind, detail, NOT bool_or({_ON_TIME_CONDITION}) AS was_set_aside
    FROM ({PARSED_LOG_LINES_SQL}) WHERE reason IS NULL GROUP BY ALL)
SELECT user_id, prod_id, feature_date, {_BEHAVIOR_COUNTS_SQL}, count(*) FILTER (was_set_aside) AS recovered
FROM (SELECT *, day + unnest(range(1, 15))::INTEGER AS feature_date FROM ({CANCEL_SIGNALS_SQL}))
GROUP BY ALL
"""

# All events eligible to trigger a user's monthly coupon. Arrival order determines which one does.
COUPON_TRIGGERS_SQL = f"""
SELECT * FROM (
    SELECT user_id, {month(day("scored_at"))} AS month_start, 'SAVE10' AS coupon_id, id AS related_event_id,
           prod_id
    FROM ai_scored_event e
    WHERE score >= 0.7 AND scored_at IS NOT NULL
      AND EXISTS (SELECT 1 FROM ({CANCEL_SIGNALS_SQL}) v WHERE {pair_join_condition("v", "e")} AND kind = 'page_view'
                  AND day BETWEEN feature_date - 14 AND feature_date - 1))
ANTI JOIN ({ISSUED_COUPONS_SQL}) USING (user_id, month_start)
"""
