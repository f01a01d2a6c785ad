"""DuckDB SQL equivalents of the jobs that don't require a model."""

from stayput.functions.duckdb_sql import LAST_DAY, is_active, pair_join_condition
from stayput.messaging.duckdb_sql import (
    PASSAGE_RETRIEVAL_SQL,
    PASSAGES_SQL,
    verdict_sql,
)
from stayput.promotions.duckdb_sql import ISSUED_COUPONS_SQL, PROMO_RECOMMEND_SQL
from stayput.reports.duckdb_sql import SUBSCRIPTION_DETAIL_VIEW_SQL

PROMOTION_RUN_SQL = f"""
SELECT user_id, prod_id, rule_id, action_type, coupon_id,
       CASE WHEN action_type <> 'coupon' THEN 'issued'
            WHEN user_id IN (SELECT user_id FROM ({ISSUED_COUPONS_SQL}) WHERE month_start = DATE '2025-06-01')
              OR row_number() OVER (PARTITION BY user_id, action_type
                                    ORDER BY score DESC NULLS LAST, prod_id) > 1 THEN 'capped'
            ELSE 'issued' END AS outcome,
       (SELECT max(id) FROM ai_scored_event e WHERE {pair_join_condition("e", "r")}) AS related_event_id
FROM ({PROMO_RECOMMEND_SQL}) r WHERE rule_id IS NOT NULL AND {is_active("r", LAST_DAY)}
"""

# Mark placeholders with a control character first, so substituted text is never mistaken for a placeholder.
MESSAGE_GENERATION_SQL = rf"""
WITH briefs AS (
    SELECT user_id, prod_id, rule_id, doc_id, passage_no, holder_name, coupon_id, top_factor, passage,
           regexp_replace(message_template, '\{{(name|coupon|factor|passage)\}}', chr(1) || '\1', 'g') AS marked
    FROM ({PROMOTION_RUN_SQL})
    JOIN (SELECT rule_id, message_template FROM promo_rules) USING (rule_id)
    JOIN ({SUBSCRIPTION_DETAIL_VIEW_SQL}) USING (user_id, prod_id)
    JOIN (SELECT user_id, prod_id, holder_name FROM subscriptions
          QUALIFY sbsc_id = max(sbsc_id) OVER (PARTITION BY user_id, prod_id)) USING (user_id, prod_id)
    LEFT JOIN (SELECT * FROM ({PASSAGE_RETRIEVAL_SQL}) WHERE rank = 1) USING (user_id, prod_id)
    LEFT JOIN (SELECT * EXCLUDE (prod_id) FROM ({PASSAGES_SQL})) USING (doc_id, passage_no)
    WHERE outcome = 'issued')
SELECT user_id, prod_id, rule_id, doc_id, passage_no,
       marked.replace(chr(1) || 'name', coalesce(holder_name, ''))
             .replace(chr(1) || 'coupon', coalesce(coupon_id, ''))
             .replace(chr(1) || 'factor', coalesce(top_factor, ''))
             .replace(chr(1) || 'passage', coalesce(passage, '')) AS message,
       {verdict_sql("message")} AS verdict
FROM briefs
"""
