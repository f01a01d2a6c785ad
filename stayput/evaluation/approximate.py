"""Low-cost approximate metrics for scores in [0, 1]. All rows are used, and only small aggregates are shuffled."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayput.evaluation.metrics import areas_from_counts
from stayput.session import materialized

QUANTILE_ACCURACY = 10_000


def estimate_areas(scored_df: DataFrame, n_quantiles: int = 2_000) -> DataFrame:
    """Return exact ``n`` and ``positives``, with ``roc_auc`` and ``pr_auc`` estimated from a score histogram.

    Scores in the same bin are treated as ties. Bin edges come from ``n_quantiles`` quantiles of the positive-class
    scores: one bin for each quantile value and one between adjacent quantiles. Regardless of skew, a bin with more
    than one distinct score holds at most a fraction ``e = 1 / n_quantiles + 2 / QUANTILE_ACCURACY`` of the positives.
    The worst-case error is therefore ``e / 2`` for ROC-AUC and about ``e * (3 + ln(1 / e) / 2)`` for average
    precision: 0.0004 and 0.005 with the defaults.
    """
    scored_df = materialized(scored_df.select(F.col("score").cast("double"), "label"))
    probabilities = np.linspace(0, 1, n_quantiles + 1).tolist()
    quantiles = np.array(
        scored_df.filter("label = 1").approxQuantile(
            "score", probabilities, 1 / QUANTILE_ACCURACY
        )
    )
    edges = np.unique(
        [-np.inf, 0.0, *quantiles, *np.nextafter(quantiles, np.inf), np.inf]
    )
    bin_counts = (
        Bucketizer(splits=edges.tolist(), inputCol="score", outputCol="bin")
        .transform(scored_df)
        .groupBy("bin")
        .agg(
            F.expr("max(score) AS score"),
            F.expr("count_if(label = 1) AS positives"),
            F.expr("count_if(label = 0) AS negatives"),
        )
    )
    return areas_from_counts(bin_counts.drop("bin"))


def estimate_quantiles(scored_df: DataFrame, quantiles: Sequence[float]) -> DataFrame:
    """Return the exact count ``n`` and a score ``cutoff`` per quantile ``q``, with relative rank error <= 0.0001."""
    array_sql = f"array({', '.join(map(str, quantiles))})"
    return (
        scored_df.selectExpr(
            "count(score) AS n",
            f"percentile_approx(score, {array_sql}, {QUANTILE_ACCURACY}) AS cutoffs",
        )
        .selectExpr("n", "posexplode(cutoffs) AS (position, cutoff)")
        .selectExpr(f"CAST({array_sql}[position] AS decimal(3,2)) AS q", "n", "cutoff")
    )
