"""Backtest promotion rule sets under the monthly coupon cap, counting sends and churners reached."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayput.features.snapshots import SNAPSHOT_KEY
from stayput.promotions.coupons import USER_MONTH_KEYS
from stayput.promotions.rules import VISITS, recommend
from stayput.session import materialized, create_small_df

_REPORT_SCHEMA = """rule_set string, month_start date, n bigint, churners bigint, sends bigint, coupons bigint, capped bigint,
             reached bigint"""


def replay_rule_sets(scored: DataFrame, rules: DataFrame) -> DataFrame:
    """Return counts per rule set and month over scored, labelled snapshots, assuming no previously issued coupons.

    One coupon is sent per user and month, chosen by earliest date, then highest score, then lowest product ID. The
    rest are ``capped`` with no fallback action. Labels are used only for the ``churners`` and ``reached`` counts.
    """
    month = F.trunc("feature_date", "month").alias("month_start")
    snapshots = materialized(
        scored.select(*SNAPSHOT_KEY, month, "score", "risk_level", VISITS, "label")
    )
    rule_sets = sorted(
        name for (name,) in rules.select("rule_set").distinct().collect()
    )
    reports = [
        _aggregate_by_month(recommend(snapshots, rules, name)).select(F.lit(name), "*")
        for name in rule_sets
    ]
    return reduce(
        DataFrame.union,
        reports,
        create_small_df(scored.sparkSession, [], _REPORT_SCHEMA),
    )


def _aggregate_by_month(recommendations: DataFrame) -> DataFrame:
    """Compute monthly counts, applying the cap by aggregating per user and month to avoid sorting skewed keys."""
    is_coupon = "action_type = 'coupon'"
    is_other_action = "rule_id IS NOT NULL AND action_type <> 'coupon'"
    first_coupon_label = f"min_by(label, struct(feature_date, -round(score, 9), prod_id)) FILTER (WHERE {is_coupon})"
    return (
        recommendations.groupBy(*USER_MONTH_KEYS)
        .agg(
            F.expr("count(*) AS n"),
            F.expr("sum(label) AS churners"),
            F.expr(f"count_if({is_coupon}) AS wanted"),
            F.expr(f"{first_coupon_label} AS coupon_label"),
            F.expr(f"count_if({is_other_action}) AS others"),
            F.expr(f"count_if({is_other_action} AND label = 1) AS others_reached"),
        )
        .groupBy("month_start")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("sum(churners) AS churners"),
            F.expr("sum(others) + count(coupon_label) AS sends"),
            F.expr("count(coupon_label) AS coupons"),
            F.expr("sum(wanted) - count(coupon_label) AS capped"),
            F.expr("sum(others_reached) + count_if(coupon_label = 1) AS reached"),
        )
    )
