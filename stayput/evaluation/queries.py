"""Monitoring reports for the score history in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayput import settings
from stayput.evaluation import metrics, monitoring, thresholds
from stayput.evaluation.outcomes import (
    SCORING_KEY,
    get_latest_scored_events,
    build_score_outcomes,
    warnings_before_cancellation,
)
from stayput.features.labels import LabelRule
from stayput.session import materialized
from stayput.sources.catalog import Sources

TOP_K_VALUES = (10, 100, 1000)


def score_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each historical score with its risk level and churn label."""
    return _load_outcomes(spark, sf_dir).select(
        "id", *SCORING_KEY, "score", "risk_level", "label"
    )


def precision_at_k(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute precision at k = 10, 100 and 1000 for each model."""
    return metrics.precision_at(
        _load_labelled_outcomes(spark, sf_dir), ["id"], TOP_K_VALUES, ["model_version"]
    )


def roc_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact ROC AUC over the full score history."""
    auc_metrics = metrics.areas_under_curves(_load_labelled_outcomes(spark, sf_dir))
    return auc_metrics.selectExpr("positives", "n - positives AS negatives", "roc_auc")


def pr_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact average precision and the base rate for each model."""
    auc_metrics = metrics.areas_under_curves(
        _load_labelled_outcomes(spark, sf_dir), ["model_version"]
    )
    return auc_metrics.selectExpr(
        "model_version", "n", "positives", "positives / n AS base_rate", "pr_auc"
    )


def compute_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the three ranking metrics per model and product to show where a model underperforms."""
    return _ranking_metrics(_load_labelled_outcomes(spark, sf_dir), "prod_id")


def model_kpi_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each model's monthly metrics against the three model KPIs."""
    monthly = _load_labelled_outcomes(spark, sf_dir).withColumn(
        "month_start", F.trunc("feature_date", "month")
    )
    return metrics.with_kpi_checks(_ranking_metrics(monthly, "month_start"))


def threshold_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute send volume, precision and recall per model at thresholds from 0.05 to 0.95."""
    return thresholds.sweep_thresholds(_load_labelled_outcomes(spark, sf_dir))


def send_budget_threshold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the threshold that cuts each model's send volume by 30 percent, and count the churners still reached."""
    return thresholds.threshold_within_budget(_load_labelled_outcomes(spark, sf_dir))


def score_deciles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare predicted and observed churn per model and score decile."""
    return thresholds.decile_table(_load_labelled_outcomes(spark, sf_dir))


def warning_lead_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether any model warned of each cancellation, and the lead time in days."""
    sources = Sources(spark, sf_dir)
    return warnings_before_cancellation(
        sources.score_history, sources.subscriptions, settings.OBSERVED_THROUGH
    )


def score_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure drift in each model's weekly score distribution, using its first week as the baseline."""
    return monitoring.weekly_drift(
        get_latest_scored_events(Sources(spark, sf_dir).score_history)
    )


def risk_transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize risk level transitions between each pair's consecutive scores, and how often churn follows."""
    return monitoring.risk_level_transitions(_load_outcomes(spark, sf_dir))


def factor_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the factors in each model's stored explanations and their contributions."""
    return monitoring.summarize_factors(
        get_latest_scored_events(Sources(spark, sf_dir).score_history)
    )


def _load_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    sources = Sources(spark, sf_dir)
    return build_score_outcomes(
        sources.score_history,
        sources.subscriptions,
        LabelRule(settings.OBSERVED_THROUGH),
    )


def _load_labelled_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _load_outcomes(spark, sf_dir).filter("label IS NOT NULL")


def _ranking_metrics(outcomes: DataFrame, group_col: str) -> DataFrame:
    group_cols = ["model_version", group_col]
    return metrics.ranking_metrics(
        materialized(outcomes.select(*group_cols, "id", "score", "label")),
        ["id"],
        group_cols,
    )
