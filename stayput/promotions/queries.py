"""Promotion, experiment and audit queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from stayput import settings
from stayput.functions.dates import utc_month
from stayput.promotions import coupons, experiments, rules
from stayput.promotions.audit import trace_actions
from stayput.sources.catalog import Sources
from stayput.sources.schemas import PAIR_KEY


def promo_recommend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend a promotion for each scored user-product pair using the live rules, before any cap."""
    sources = Sources(spark, sf_dir)
    return rules.recommend(_scored_pairs(sources), sources.promo_rules)


def rule_change_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the actions recommended by the live and draft rule sets."""
    sources = Sources(spark, sf_dir)
    return rules.compare_rule_sets(_scored_pairs(sources), sources.promo_rules)


def coupon_cap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the monthly coupon cap decision for each score at or above its threshold."""
    sources = Sources(spark, sf_dir)
    candidates = (
        sources.score_history.filter(
            "score >= threshold AND user_id IS NOT NULL AND scored_at IS NOT NULL"
        )
        .select("id", "user_id", "scored_at", "score")
        .withColumn("month_start", utc_month("scored_at"))
    )
    decisions = coupons.apply_monthly_cap(
        candidates, sources.action_log, ["scored_at", "-score", "id"]
    )
    return decisions.select("id", "user_id", "month_start", "decision")


def coupon_cap_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return logged coupons that exceeded the cap of one per user per month."""
    return coupons.find_cap_violations(Sources(spark, sf_dir).action_log)


def coupon_conversion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute discounted-payment conversion and subscription retention per coupon and month."""
    sources = Sources(spark, sf_dir)
    return coupons.conversion_by_coupon(
        sources.action_log,
        sources.payments,
        sources.subscriptions,
        settings.OBSERVED_THROUGH,
    )


def action_audit_trail(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each logged action to its scored event and flag actions that the score does not justify."""
    sources = Sources(spark, sf_dir)
    return trace_actions(sources.action_log, sources.score_history)


def ab_assign(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each user a bucket and arm in the retention experiment."""
    users = Sources(spark, sf_dir).subscriptions.select("user_id").distinct()
    return experiments.with_arm(users, settings.EXPERIMENT)


def ab_readout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each retention experiment arm to control on churn, high-risk conversion and sends."""
    return experiments.compare_arms(_experiment_outcomes(Sources(spark, sf_dir)))


def ab_significance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Test the retention experiment's churn and conversion differences for statistical significance."""
    return experiments.confidence_intervals(
        _experiment_outcomes(Sources(spark, sf_dir))
    )


def _experiment_outcomes(sources: Sources) -> DataFrame:
    outcomes = experiments.compute_user_outcomes(
        sources, settings.EXPERIMENT_START, settings.OBSERVED_THROUGH
    )
    return experiments.with_arm(outcomes, settings.EXPERIMENT)


def _scored_pairs(sources: Sources) -> DataFrame:
    scores = sources.current_scores.select(*PAIR_KEY, "score", "risk_level")
    return rules.with_cancel_visits(
        scores, sources.behavior_logs, settings.OBSERVED_THROUGH
    )
