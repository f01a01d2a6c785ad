"""Dashboard reports for churn rates, risk by product and subscription details."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayput.features.labels import active_pairs, is_active_on
from stayput.functions.dates import utc_midnight, month_start
from stayput.functions.risk import (
    RiskThresholds,
    explanation_factors,
    risk_level,
    strongest_factor,
)
from stayput.operators.ranking import first_per_key
from stayput.sources.schemas import PAIR_KEY

STALE_AFTER_DAYS = 7


def churn_by_month(
    subscriptions: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute opening subscribers and churn per product for each month from ``start_date`` through ``end_date``."""
    n_months = (
        (end_date.year - start_date.year) * 12 + end_date.month - start_date.month + 1
    )
    month_ends = [
        month_start(start_date, offset) - timedelta(days=1)
        for offset in range(n_months + 1)
    ]
    prev_month_window = (
        Window.partitionBy("prod_id").orderBy("month").rangeBetween(-1, -1)
    )
    return (
        subscriptions.groupBy(*PAIR_KEY)
        .agg(
            F.array(
                *[F.count_if(is_active_on(month_end)) > 0 for month_end in month_ends]
            ).alias("active")
        )
        .selectExpr(
            "prod_id", "active", f"explode(sequence(0, {n_months - 1})) AS month"
        )
        .filter("active[month]")
        .groupBy("prod_id", "month")
        .agg(
            F.expr("count(*) AS opening"),
            F.expr("count_if(NOT active[month + 1]) AS churned"),
        )
        .withColumn("churn_rate", F.expr("churned / opening"))
        .withColumn("rate_before", F.first("churn_rate").over(prev_month_window))
        .selectExpr(
            "prod_id",
            f"add_months(DATE '{month_start(start_date)}', month) AS month_start",
            "opening",
            "churned",
            "churn_rate",
            "try_divide(churn_rate, rate_before) - 1 AS relative_change",
        )
    )


def risk_by_product(
    subscriptions: DataFrame,
    current_scores: DataFrame,
    plan_events: DataFrame,
    as_of_date: date,
    thresholds: RiskThresholds = RiskThresholds(),
) -> DataFrame:
    """Aggregate pairs active on ``as_of_date`` by product and risk level, with score freshness and plan revenue.

    The risk level is recomputed from the score because stored levels may be based on older thresholds.
    """
    latest_prices = (
        plan_events.filter("ts IS NOT NULL AND plan_price IS NOT NULL")
        .groupBy(*PAIR_KEY)
        .agg(F.expr("max_by(plan_price, struct(ts, plan_event_id)) AS price"))
    )
    stale_cutoff = utc_midnight(as_of_date - timedelta(days=STALE_AFTER_DAYS))
    return (
        active_pairs(subscriptions, as_of_date)
        .join(current_scores, list(PAIR_KEY), "left")
        .join(latest_prices, list(PAIR_KEY), "left")
        .withColumn(
            "risk_level", F.coalesce(risk_level("score", thresholds), F.lit("unscored"))
        )
        .groupBy("prod_id", "risk_level")
        .agg(
            F.expr("count(*) AS n_pairs"),
            F.expr(
                "avg(IF(risk_level = 'unscored', NULL, double(score))) AS mean_score"
            ),
            F.expr(
                f"count_if(scored_at IS NULL OR scored_at < TIMESTAMP '{stale_cutoff}') AS stale"
            ),
            F.expr("CAST(coalesce(sum(price), 0) AS decimal(28,2)) AS plan_revenue"),
        )
    )


def get_top_factors(history: DataFrame) -> DataFrame:
    """Return each pair's latest ``event_id``, with the explanation's ``top_factor`` and its ``contribution``."""
    return (
        first_per_key(
            history.select(*PAIR_KEY, "id", "explanation"), PAIR_KEY, [F.desc("id")]
        )
        .withColumn("factors", explanation_factors())
        .withColumn("top", strongest_factor("factors"))
        .selectExpr(
            *PAIR_KEY, "id AS event_id", "top.name AS top_factor", "top.contribution"
        )
    )


def subscription_details(
    current_scores: DataFrame, history: DataFrame, action_log: DataFrame
) -> DataFrame:
    """Return each scored pair with the top factor of its latest score and its latest successful action."""
    successful_actions = action_log.filter(
        "result = 'success' AND created_at IS NOT NULL"
    )
    latest_actions = first_per_key(
        successful_actions, PAIR_KEY, [F.desc("created_at"), F.desc("id")]
    ).selectExpr(
        *PAIR_KEY, "action_type AS last_action", "created_at AS last_action_at"
    )
    return (
        current_scores.select(*PAIR_KEY, "score", "risk_level")
        .join(get_top_factors(history), list(PAIR_KEY), "left")
        .join(latest_actions, list(PAIR_KEY), "left")
    )
