"""DuckDB SQL equivalents of the monitoring queries."""

from stayput.functions.duckdb_sql import (
    LAST_DAY,
    label,
    level,
    month,
    pair_join_condition,
)


def ranking_metrics_sql(scored_sql: str, by: str, tie_breaker: str = "id DESC") -> str:
    """Build SQL for the ranking metrics of ``scored_sql`` per ``by`` group, using the rank-sum formula for ROC-AUC."""
    return f"""
SELECT {by}, count(*) AS n, count(*) FILTER (label = 1) AS positives,
       (sum(mid_rank * label) - positives * (positives + 1) / 2) / nullif(positives * (n - positives), 0)
           AS roc_auc,
       avg(precision_here) FILTER (label = 1) AS pr_auc,
       avg(label) FILTER (place <= 10) AS precision_at_k
FROM (SELECT *,
             rank() OVER (PARTITION BY {by} ORDER BY score)
                 + (count(*) OVER (PARTITION BY {by}, score) - 1) / 2 AS mid_rank,
             avg(label) OVER (PARTITION BY {by} ORDER BY score DESC) AS precision_here,
             row_number() OVER (PARTITION BY {by} ORDER BY score DESC, {tie_breaker}) AS place
      FROM ({scored_sql}))
GROUP BY {by}
"""


def factors_sql(events_sql: str) -> str:
    """Build SQL that unnests the explanations in ``events_sql`` into one row per well-formed factor."""
    return f"""
SELECT * EXCLUDE (item), json_extract_string(item, '$.name') AS factor,
       TRY_CAST(json_extract_string(item, '$.contribution') AS DOUBLE) AS contribution
FROM (SELECT *, unnest(json_extract(explanation, '$[*]')) AS item FROM ({events_sql}))
WHERE json_type(item, '$.name') = 'VARCHAR'
  AND json_type(item, '$.contribution') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
"""


_LATEST_SCORES_SQL = """
SELECT * FROM ai_scored_event
WHERE user_id IS NOT NULL AND prod_id IS NOT NULL AND feature_date IS NOT NULL AND model_version IS NOT NULL
  AND score BETWEEN 0 AND 1
QUALIFY id = max(id) OVER (PARTITION BY user_id, prod_id, feature_date, model_version)
"""

SCORE_OUTCOMES_SQL = f"""
SELECT id, user_id, prod_id, feature_date, model_version, score, {level("score")} AS risk_level,
       {label("e", "e.feature_date")} AS label
FROM ({_LATEST_SCORES_SQL}) e
"""

_LABELLED_OUTCOMES_SQL = f"""
SELECT *, {month("feature_date")} AS month_start FROM ({SCORE_OUTCOMES_SQL}) WHERE label IS NOT NULL
"""

_RANKED_OUTCOMES_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY model_version ORDER BY score DESC, id DESC) AS place,
       count(*) OVER (PARTITION BY model_version) AS version_rows,
       sum(label) OVER (PARTITION BY model_version) AS version_positives
FROM ({_LABELLED_OUTCOMES_SQL})
"""

PRECISION_AT_K_SQL = f"""
SELECT model_version, k, count(*) AS n, count(*) FILTER (label = 1) AS positives, avg(label) AS precision_at_k
FROM ({_RANKED_OUTCOMES_SQL}) JOIN (VALUES (10), (100), (1000)) sizes(k) ON place <= k GROUP BY ALL
"""

ROC_AUC_SQL = f"""
SELECT count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
       (sum(mid_rank * label) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS roc_auc
FROM (SELECT label, rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2 AS mid_rank
      FROM ({_LABELLED_OUTCOMES_SQL}))
"""

PR_AUC_SQL = f"""
SELECT model_version, n, positives, positives / n AS base_rate, pr_auc
FROM ({ranking_metrics_sql(_LABELLED_OUTCOMES_SQL, "model_version")})
"""

METRICS_BY_PRODUCT_SQL = ranking_metrics_sql(
    _LABELLED_OUTCOMES_SQL, "model_version, prod_id"
)

MODEL_KPI_GATE_SQL = f"""
SELECT *, coalesce(roc_auc >= 0.78, false) AS roc_ok,
       coalesce(pr_auc >= 1.3 * (positives / n), false) AS pr_ok,
       precision_at_k >= 0.35 AS precision_ok, roc_ok AND pr_ok AND precision_ok AS passed
FROM ({ranking_metrics_sql(_LABELLED_OUTCOMES_SQL, "model_version, month_start")})
"""

THRESHOLD_SWEEP_SQL = f"""
SELECT model_version, threshold, count(*) FILTER (score >= threshold) AS sends,
       count(*) FILTER (score >= threshold AND label = 1) AS hits, sends / count(*) AS send_share,
       hits / nullif(sends, 0) AS precision_rate, hits / nullif(sum(label), 0) AS recall_rate
FROM (SELECT *, (unnest(range(1, 20)) * 0.05)::DECIMAL(5, 4) AS threshold FROM ({_LABELLED_OUTCOMES_SQL}))
GROUP BY model_version, threshold
"""

SEND_BUDGET_THRESHOLD_SQL = f"""
WITH counted AS (
    SELECT o.model_version, o.score,
           count(*) FILTER (o.score >= threshold) OVER whole AS old_sends,
           count(*) FILTER (o.score >= threshold AND label = 1) OVER whole AS old_hits,
           count(*) OVER above AS sends, count(*) FILTER (label = 1) OVER above AS hits
    FROM ({_LABELLED_OUTCOMES_SQL}) o JOIN ai_scored_event USING (id)
    WINDOW whole AS (PARTITION BY o.model_version),
           above AS (PARTITION BY o.model_version ORDER BY o.score DESC))
SELECT model_version, old_sends, old_hits, min(score) FILTER (fits) AS new_threshold,
       coalesce(max(sends) FILTER (fits), 0) AS new_sends, coalesce(max(hits) FILTER (fits), 0) AS new_hits
FROM (SELECT *, sends <= old_sends * 7 // 10 AS fits FROM counted) GROUP BY ALL
"""

SCORE_DECILES_SQL = f"""
SELECT model_version, decile, n, positives, mean_score, positives / n AS churn_rate,
       churn_rate / nullif(version_positives / version_rows, 0) AS lift,
       sum(positives) OVER (PARTITION BY model_version ORDER BY decile) / nullif(version_positives, 0) AS gain
FROM (SELECT model_version, (10 * (place - 1) // version_rows + 1)::INTEGER AS decile, version_rows,
             version_positives, count(*) AS n, count(*) FILTER (label = 1) AS positives,
             avg(score) AS mean_score
      FROM ({_RANKED_OUTCOMES_SQL}) GROUP BY ALL)
"""

WARNING_LEAD_TIME_SQL = f"""
SELECT sbsc_id, sbsc_end_dt, count(DISTINCT feature_date)::INTEGER AS warning_days,
       min(feature_date) AS first_warning, (sbsc_end_dt - min(feature_date))::INTEGER AS lead_days
FROM subscriptions s
LEFT JOIN ai_scored_event e ON {pair_join_condition("e", "s")} AND score >= threshold AND feature_date >= sbsc_start_dt
      AND feature_date BETWEEN sbsc_end_dt - 30 AND sbsc_end_dt - 1
WHERE sbsc_end_dt > sbsc_start_dt AND sbsc_end_dt <= {LAST_DAY}
GROUP BY sbsc_id, sbsc_end_dt
"""

SCORE_DRIFT_SQL = f"""
WITH shares AS (
    SELECT model_version, date_trunc('week', feature_date)::DATE AS week_start, bin, count(*) AS n,
           avg(score) AS mean_score,
           greatest(count(*) FILTER (least(floor(score * 10), 9) = bin) / count(*), 0.0001) AS a
    FROM (SELECT *, unnest(range(10)) AS bin FROM ({_LATEST_SCORES_SQL})) GROUP BY 1, 2, 3)
SELECT model_version, week_start, n, min(mean_score) AS mean_score, sum((a - b) * ln(a / b)) AS psi
FROM (SELECT *, first(a) OVER (PARTITION BY model_version, bin ORDER BY week_start) AS b FROM shares)
GROUP BY ALL
"""

RISK_TRANSITIONS_SQL = f"""
SELECT model_version, from_level, risk_level AS to_level, count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY model_version, from_level) AS share, avg(label) AS churn_rate
FROM (SELECT *, lag(risk_level) OVER (PARTITION BY user_id, prod_id, model_version ORDER BY feature_date)
                AS from_level
      FROM ({SCORE_OUTCOMES_SQL}))
WHERE from_level IS NOT NULL GROUP BY model_version, from_level, risk_level
"""

FACTOR_SUMMARY_SQL = f"""
SELECT model_version, factor, count(*) AS mentions, avg(contribution) AS mean_contribution,
       count(*) FILTER (place = 1) AS times_top
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY contribution DESC, factor) AS place
      FROM ({factors_sql(_LATEST_SCORES_SQL)}))
GROUP BY ALL
"""
