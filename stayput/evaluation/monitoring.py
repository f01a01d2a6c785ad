"""Monitoring of score drift, risk level transitions and explanation factors."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayput.functions.risk import explanation_factors, strongest_factor
from stayput.sources.schemas import PAIR_KEY

DRIFT_BINS = 10
# Lower bound on each bin's share, so the logarithm stays finite for empty bins.
MIN_BIN_SHARE = 0.0001


def weekly_drift(scores: DataFrame) -> DataFrame:
    """Compute the weekly population stability index (PSI) of each model version's scores against its first week."""
    bin_expr = f"least(floor(score * {DRIFT_BINS}), {DRIFT_BINS - 1})"
    shares_sql = ", ".join(
        f"greatest(count_if(bin = {index}) / count(*), {MIN_BIN_SHARE}D)"
        for index in range(DRIFT_BINS)
    )
    version_window = Window.partitionBy("model_version").orderBy("week_start")
    return (
        scores.selectExpr(
            "model_version",
            "trunc(feature_date, 'week') AS week_start",
            "score",
            f"{bin_expr} AS bin",
        )
        .groupBy("model_version", "week_start")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("avg(double(score)) AS mean_score"),
            F.expr(f"array({shares_sql}) AS shares"),
        )
        .withColumn("first_shares", F.first("shares").over(version_window))
        .withColumn(
            "terms",
            F.expr(
                "zip_with(shares, first_shares, (now, once) -> (now - once) * ln(now / once))"
            ),
        )
        .withColumn(
            "psi", F.expr("aggregate(terms, 0D, (total, term) -> total + term)")
        )
        .select("model_version", "week_start", "n", "mean_score", "psi")
    )


def risk_level_transitions(outcomes: DataFrame) -> DataFrame:
    """Count risk level transitions between consecutive scores of a user-product pair, with the churn rate of each."""
    # Outcomes have one row per pair, model and day, so window partition size is bounded by the number of days.
    pair_window = Window.partitionBy(*PAIR_KEY, "model_version").orderBy("feature_date")
    return (
        outcomes.withColumn("from_level", F.lag("risk_level").over(pair_window))
        .filter("from_level IS NOT NULL")
        .groupBy("model_version", "from_level", F.expr("risk_level AS to_level"))
        .agg(F.expr("count(*) AS moves"), F.expr("avg(label) AS churn_rate"))
        .withColumn(
            "share",
            F.expr("moves / sum(moves) OVER (PARTITION BY model_version, from_level)"),
        )
        .select(
            "model_version", "from_level", "to_level", "moves", "share", "churn_rate"
        )
    )


def summarize_factors(scores: DataFrame) -> DataFrame:
    """Compute each explanation factor's mention count, mean contribution and top-rank count per model version."""
    # Pairs with the same features get the same explanation, so group first to parse each distinct one only once.
    return (
        scores.groupBy("model_version", "explanation")
        .agg(F.expr("count(*) AS events"))
        .withColumn("factors", explanation_factors())
        .withColumn("top", F.array_position("factors", strongest_factor("factors")))
        .selectExpr(
            "model_version",
            "events",
            "top",
            "posexplode_outer(factors) AS (position, item)",
        )
        .filter("position IS NOT NULL")
        .groupBy("model_version", F.expr("item.name AS factor"))
        .agg(
            F.expr("sum(events) AS mentions"),
            F.expr(
                "sum(item.contribution * events) / sum(events) AS mean_contribution"
            ),
            F.expr("sum(IF(position + 1 = top, events, 0)) AS times_top"),
        )
    )
