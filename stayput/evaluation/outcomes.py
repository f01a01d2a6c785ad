"""Compare historical churn scores with observed outcomes."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayput.features.labels import LabelRule, with_label
from stayput.functions.risk import RiskThresholds, risk_level
from stayput.operators.lookup import lookup_join
from stayput.sources.schemas import PAIR_KEY

SCORING_KEY = (*PAIR_KEY, "feature_date", "model_version")
WARNING_WINDOW_DAYS = 30


def get_latest_scored_events(history: DataFrame) -> DataFrame:
    """Return the latest valid scored event per user-product pair, feature date and model version."""
    key_not_null = " AND ".join(f"{column} IS NOT NULL" for column in SCORING_KEY)
    return (
        history.filter(f"{key_not_null} AND score BETWEEN 0 AND 1")
        .groupBy(*SCORING_KEY)
        .agg(
            F.expr("max(id) AS id"),
            *[
                F.expr(f"max_by({column}, id) AS {column}")
                for column in ("score", "threshold", "explanation")
            ],
        )
    )


def build_score_outcomes(
    history: DataFrame,
    subscriptions: DataFrame,
    rule: LabelRule,
    thresholds: RiskThresholds = RiskThresholds(),
) -> DataFrame:
    """Add ``risk_level`` and the ``label`` for the feature date to :func:`get_latest_scored_events`."""
    scores = get_latest_scored_events(history).withColumn(
        "risk_level", risk_level("score", thresholds)
    )
    return with_label(scores, subscriptions, "feature_date", rule)


def warnings_before_cancellation(
    history: DataFrame,
    subscriptions: DataFrame,
    observed_through: date,
    window_days: int = WARNING_WINDOW_DAYS,
) -> DataFrame:
    """Return the number of warning days and the first warning's lead time per ended subscription period.

    A warning is a score at or above its threshold within the last ``window_days`` of the period.
    """
    warning_dates = (
        history.filter(
            "score >= threshold AND user_id IS NOT NULL AND prod_id IS NOT NULL"
        )
        .groupBy(*PAIR_KEY)
        .agg(F.expr("collect_set(feature_date) AS days"))
    )
    ended_periods = subscriptions.filter(
        f"sbsc_end_dt > sbsc_start_dt AND sbsc_end_dt <= DATE '{observed_through}'"
    )
    in_window = f"day >= sbsc_start_dt AND datediff(sbsc_end_dt, day) BETWEEN 1 AND {window_days}"
    return (
        lookup_join(
            ended_periods.select("sbsc_id", *PAIR_KEY, "sbsc_start_dt", "sbsc_end_dt"),
            warning_dates,
            PAIR_KEY,
        )
        .withColumn(
            "days", F.expr(f"filter(coalesce(days, array()), day -> {in_window})")
        )
        .selectExpr(
            "sbsc_id",
            "sbsc_end_dt",
            "size(days) AS warning_days",
            "array_min(days) AS first_warning",
            "datediff(sbsc_end_dt, first_warning) AS lead_days",
        )
    )
