"""Cancellation intent analysis of behavior logs: keyword discovery and distinct user counts."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayput.features.events import CANCEL_KEYWORDS, is_cancel_signal
from stayput.features.labels import (
    LabelRule,
    collect_subscription_periods,
    covered_until,
)
from stayput.features.snapshots import SHORT_WINDOW
from stayput.functions.dates import is_in_date_range, utc_midnight, utc_day
from stayput.functions.text import contains_any, tokens
from stayput.operators.lookup import lookup_join
from stayput.sources.schemas import PAIR_KEY

# 2^14 registers give a standard error of 0.8 percent.
SKETCH_PRECISION = 14


def churn_share_by_token(
    logs: DataFrame, subscriptions: DataFrame, rule: LabelRule, min_users: int = 3
) -> DataFrame:
    """Count distinct users per search token, and how many churned within the label horizon of the search.

    Tokens with a high ``churn_share`` and a false ``is_keyword`` are candidates for the keyword list.
    """
    searches = (
        logs.filter(
            "kind = 'search' AND user_id IS NOT NULL AND prod_id IS NOT NULL AND detail IS NOT NULL"
        )
        .filter(F.col("ts") < utc_midnight(rule.last_labelled_day + timedelta(days=1)))
        .select(*PAIR_KEY, utc_day("ts").alias("day"), "detail")
    )
    return (
        lookup_join(
            searches, collect_subscription_periods(subscriptions), PAIR_KEY, "inner"
        )
        .withColumn("label", rule.label("day", covered_until("day")))
        .filter("label IS NOT NULL")
        .select("user_id", "label", F.explode(tokens("detail")).alias("token"))
        .groupBy("token", "user_id")
        .agg(F.expr("max(label) AS churned"))
        .groupBy("token")
        .agg(F.expr("count(*) AS n_users"), F.expr("sum(churned) AS churn_users"))
        .filter(f"n_users >= {min_users}")
        .withColumn("churn_share", F.expr("churn_users / n_users"))
        .withColumn("is_keyword", contains_any("token", CANCEL_KEYWORDS))
    )


def estimate_intent_users(
    logs: DataFrame, first: date, last: date, window_days: int = SHORT_WINDOW
) -> DataFrame:
    """Estimate distinct users with a cancel signal in the ``window_days`` before each date, by kind and overall.

    The logs are scanned once to build a HyperLogLog sketch per day and kind; only sketches are shuffled.
    """
    daily_sketches = (
        logs.filter(
            is_cancel_signal()
            & is_in_date_range("ts", first - timedelta(days=window_days), last)
        )
        .groupBy(utc_day("ts").alias("day"), "kind")
        .agg(F.hll_sketch_agg("user_id", SKETCH_PRECISION).alias("users"))
    )
    return (
        daily_sketches.withColumn(
            "feature_date", F.expr(f"explode(sequence(day + 1, day + {window_days}))")
        )
        .filter(F.col("feature_date").between(first, last))
        .withColumn("kind", F.expr("explode(array(kind, 'any'))"))
        .groupBy("feature_date", "kind")
        .agg(F.expr("hll_sketch_estimate(hll_union_agg(users)) AS n_users"))
    )
