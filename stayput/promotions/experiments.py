"""A/B experiments: deterministic assignment of users to arms, and business KPIs per arm."""

from collections.abc import Mapping
from datetime import date, timedelta
from functools import partial, reduce
from itertools import accumulate
from statistics import NormalDist
from types import MappingProxyType

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayput.features.labels import is_active_on
from stayput.functions.dates import is_in_date_range, month_start
from stayput.functions.risk import RiskThresholds
from stayput.promotions.coupons import DISCOUNTED_PAYMENT
from stayput.sources.catalog import Sources

NUM_BUCKETS = 100
EQUAL_ARMS = MappingProxyType({"control": 1, "treatment": 1})


def with_arm(
    users: DataFrame, experiment: str, weights: Mapping[str, float] = EQUAL_ARMS
) -> DataFrame:
    """Add ``bucket`` and ``arm`` columns, giving the arms consecutive bucket ranges proportional to their weights.

    The bucket is a hash of only the experiment name and ``user_id``, so it is stable across runs and systems.
    """
    total_weight = sum(weights.values())
    if total_weight <= 0 or min(weights.values()) < 0:
        raise ValueError("arm weights must not be negative, nor all zero")
    digest = F.md5(F.concat(F.lit(f"{experiment}:"), "user_id"))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % NUM_BUCKETS
    upper_bounds = [
        round(NUM_BUCKETS * cum_weight / total_weight)
        for cum_weight in accumulate(weights.values())
    ]
    arm = F.coalesce(
        *[
            F.when(F.col("bucket") < bound, name)
            for name, bound in zip(weights, upper_bounds)
        ]
    )
    return users.withColumn("bucket", bucket.cast("int")).withColumn("arm", arm)


def compute_user_outcomes(
    sources: Sources,
    start_date: date,
    end_date: date,
    thresholds: RiskThresholds = RiskThresholds(),
) -> DataFrame:
    """Return one row per user active on ``start_date``, with their outcomes through ``end_date``.

    ``high_risk`` is based on scores from the period's first calendar month. The four sources are
    unioned and then aggregated by user, which requires one shuffle and no joins.
    """
    in_first_month = F.col("feature_date").between(
        start_date, month_start(start_date, 1) - timedelta(days=1)
    )
    fact_dfs = [
        sources.subscriptions.filter(
            is_active_on(start_date) | is_active_on(end_date)
        ).select(
            "user_id",
            is_active_on(start_date).alias("enrolled"),
            is_active_on(end_date).alias("stayed"),
        ),
        sources.score_history.filter(in_first_month)
        .filter(f"score >= {thresholds.high}")
        .selectExpr("user_id", "true AS high_risk"),
        sources.payments.filter(is_in_date_range("ts", start_date, end_date))
        .filter(DISCOUNTED_PAYMENT)
        .selectExpr("user_id", "true AS converted"),
        sources.action_log.filter(is_in_date_range("created_at", start_date, end_date))
        .filter("action_type = 'message' AND result = 'success'")
        .selectExpr("user_id", "true AS sent"),
    ]
    flags = ("enrolled", "stayed", "high_risk", "converted")
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), fact_dfs)
        .groupBy("user_id")
        .agg(
            *[F.expr(f"count_if({flag}) > 0 AS {flag}") for flag in flags],
            F.expr("count(sent) AS sends"),
        )
        .filter("enrolled")
        .drop("enrolled")
    )


def compare_arms(outcomes: DataFrame, control_arm: str = "control") -> DataFrame:
    """Compute churn, high-risk user conversion and sends per ``arm``, and compare each to the control arm."""
    return _join_control_stats(outcomes, control_arm).selectExpr(
        "* EXCEPT (control)",
        "try_divide(churn_rate, control.churn_rate) - 1 AS churn_change",
        "100 * (conversion_rate - control.conversion_rate) AS conversion_lift_pp",
        "1 - try_divide(sends / n_users, control.sends / control.n_users) AS send_reduction",
    )


def confidence_intervals(
    outcomes: DataFrame, control_arm: str = "control", confidence: float = 0.95
) -> DataFrame:
    """Compute the difference from control and its confidence interval per treatment ``arm`` and ``kpi``.

    Intervals use the normal approximation. A difference is ``significant`` if its interval excludes zero.
    """
    z = NormalDist().inv_cdf((1 + confidence) / 2)
    variance = "try_divide(rate * (1 - rate), n) + try_divide(control_rate * (1 - control_rate), control_n)"
    return (
        _join_control_stats(outcomes, control_arm)
        .filter("control IS NOT NULL")
        .selectExpr(
            "arm",
            """stack(2, 'churn_rate', churn_rate, n_users, control.churn_rate, control.n_users,
                     'conversion_rate', conversion_rate, high_risk_users, control.conversion_rate,
                     control.high_risk_users) AS (kpi, rate, n, control_rate, control_n)""",
        )
        .selectExpr(
            "*",
            "rate - control_rate AS difference",
            f"difference - {z} * sqrt({variance}) AS ci_low",
            f"difference + {z} * sqrt({variance}) AS ci_high",
            "coalesce(ci_low < ci_high AND (ci_low > 0 OR ci_high < 0), false) AS significant",
        )
    )


def _join_control_stats(outcomes: DataFrame, control_arm: str) -> DataFrame:
    """Aggregate metrics per arm and attach the control arm's as a ``control`` struct (null on its own row)."""
    arm_stats = outcomes.groupBy("arm").agg(
        F.expr("count(*) AS n_users"),
        F.expr("count_if(NOT stayed) / count(*) AS churn_rate"),
        F.expr("count_if(high_risk) AS high_risk_users"),
        F.expr(
            "try_divide(count_if(high_risk AND converted), count_if(high_risk)) AS conversion_rate"
        ),
        F.expr("sum(sends) AS sends"),
    )
    # There are at most NUM_BUCKETS arms, so it is safe to collect them into one array for the control lookup.
    control_stats = F.get(
        F.filter(
            "arms", lambda x: (x["arm"] == control_arm) & (F.col("arm") != control_arm)
        ),
        0,
    )
    collected_stats = arm_stats.selectExpr("collect_list(struct(*)) AS arms")
    return (
        collected_stats.selectExpr("arms", "inline(arms)")
        .withColumn("control", control_stats)
        .drop("arms")
    )
