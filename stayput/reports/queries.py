"""Dashboard queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from stayput import settings
from stayput.reports.dashboard import (
    churn_by_month,
    risk_by_product,
    subscription_details,
)
from stayput.sources.catalog import Sources


def monthly_churn_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each product's monthly churn rate and its month-over-month change."""
    return churn_by_month(
        Sources(spark, sf_dir).subscriptions,
        settings.PERIOD_START,
        settings.OBSERVED_THROUGH,
    )


def risk_dashboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize active user-product pairs, stale scores and plan revenue by product and risk level."""
    sources = Sources(spark, sf_dir)
    as_of_date = settings.OBSERVED_THROUGH
    return risk_by_product(
        sources.subscriptions, sources.current_scores, sources.plan_events, as_of_date
    )


def subscription_detail_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each scored pair's current score, top contributing factor and latest successful action."""
    sources = Sources(spark, sf_dir)
    return subscription_details(
        sources.current_scores, sources.score_history, sources.action_log
    )
