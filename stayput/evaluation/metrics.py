"""Exact ranking metrics for rows with a ``score`` and a 0/1 ``label``, overall or grouped by the ``by`` columns.

Rows are first aggregated per distinct score, so ties add no cost and are never split. Running totals over
those counts are computed within narrow score buckets, so no single task sorts an entire ranking.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from stayput.operators.ranking import top_per_key
from stayput.operators.running import running_totals
from stayput.session import materialized

DEFAULT_K = 10
# About 1,000 buckets, highest scores first. Scores outside [0, 1] are clamped into the first or last bucket.
_SCORE_BUCKET_EXPR = "floor(-1024 * least(greatest(score, 0), 1))"
# Decimal scores up to this precision have low enough cardinality per group to skip bucketing.
_FEW_DIGITS = 5


@dataclass(frozen=True)
class KpiTargets:
    """Minimum metric values a model must reach. The average precision target is a multiple of the base rate."""

    roc_auc: float = 0.78
    pr_auc_lift: float = 1.3
    precision_at_k: float = 0.35


def count_by_score(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``positives`` and ``negatives`` per distinct score. A null/NaN score or non-binary label fails the job."""
    error_expr = (
        "raise_error('metrics need a score and a label of 0 or 1 in every row')"
    )
    label_expr = f"IF(label IN (0, 1) AND score IS NOT NULL AND NOT isnan(score), int(label), {error_expr})"
    return scored_df.groupBy(*by, "score").agg(
        F.expr(f"sum({label_expr}) AS positives"),
        F.expr(f"sum(1 - {label_expr}) AS negatives"),
    )


def accumulate_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add cumulative ``tp`` and ``fp`` counts at or above each score, plus ``tp_total`` and ``fp_total``."""
    order_by = [F.desc("score")]
    sum_cols = {"tp": "positives", "fp": "negatives"}
    score_type = counts.schema["score"].dataType
    if (
        by
        and isinstance(score_type, DecimalType)
        and score_type.precision <= _FEW_DIGITS
    ):
        return running_totals(counts, by, order_by, sum_cols)
    return running_totals(
        materialized(counts), by, order_by, sum_cols, blocks=[_SCORE_BUCKET_EXPR]
    )


def curve_points(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ROC and precision-recall curve points, using every distinct score as a ``cutoff``."""
    return accumulate_counts(count_by_score(scored_df, by), by).selectExpr(
        *by,
        "score AS cutoff",
        "tp",
        "fp",
        "try_divide(tp, tp_total) AS tpr",
        "try_divide(fp, fp_total) AS fpr",
        "tp / (tp + fp) AS precision_rate",
    )


def areas_under_curves(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n``, ``positives``, ``roc_auc`` and ``pr_auc``. An undefined AUC is null.

    ``roc_auc`` is the fraction of positive-negative pairs ranked correctly, with ties counted as half. ``pr_auc``
    is average precision: a step-wise sum, not the trapezoidal area that MLlib reports.
    """
    return areas_from_counts(count_by_score(scored_df, by), by)


def areas_from_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the :func:`areas_under_curves` metrics from the output of :func:`count_by_score`."""
    pair_count_expr = "double(sum(positives)) * sum(negatives)"
    return (
        accumulate_counts(counts, by)
        .groupBy(*by)
        .agg(
            F.expr("coalesce(sum(positives + negatives), 0) AS n"),
            F.expr("coalesce(sum(positives), 0) AS positives"),
            F.expr(
                f"try_divide(sum(negatives * (tp - positives / 2)), {pair_count_expr}) AS roc_auc"
            ),
            F.expr(
                "try_divide(sum(positives * (tp / (tp + fp))), sum(positives)) AS pr_auc"
            ),
        )
    )


def precision_at(
    scored_df: DataFrame, key: Sequence[str], ks: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Compute precision at each ``k`` in ``ks``, breaking score ties by descending ``key``."""
    if min(ks) < 1:
        raise ValueError(f"k must be at least 1, got {min(ks)}")
    order_by = [F.desc(column) for column in ("score", *key)]
    unique_ks = sorted(set(ks))
    if by:
        top_k_df = (
            top_per_key(scored_df, by, order_by, max(unique_ks))
            .withColumn("k", F.explode(F.lit(unique_ks)))
            .filter("rank <= k")
        )
    else:
        top_k_df = reduce(
            DataFrame.unionByName,
            [
                scored_df.orderBy(order_by).limit(k).withColumn("k", F.lit(k))
                for k in unique_ks
            ],
        )
    return top_k_df.groupBy(*by, "k").agg(
        F.expr("count(*) AS n"),
        F.expr("sum(label) AS positives"),
        F.expr("avg(label) AS precision_at_k"),
    )


def ranking_metrics(
    scored_df: DataFrame, key: Sequence[str], by: Sequence[str] = (), k: int = DEFAULT_K
) -> DataFrame:
    """Compute the :func:`areas_under_curves` metrics and ``precision_at_k``.

    ``scored_df`` is read twice, so materialize it first if it is expensive to compute.
    """
    auc_df = areas_under_curves(scored_df, by)
    precision_df = precision_at(scored_df, key, [k], by).select(*by, "precision_at_k")
    metric_names = ("n", "positives", "roc_auc", "pr_auc", "precision_at_k")
    return (
        auc_df.unionByName(precision_df, allowMissingColumns=True)
        .groupBy(*by)
        .agg(*[F.expr(f"max({name}) AS {name}") for name in metric_names])
    )


def with_kpi_checks(
    metrics: DataFrame, targets: KpiTargets = KpiTargets()
) -> DataFrame:
    """Add per-target and overall pass flags to :func:`ranking_metrics` output. A null metric fails its check."""
    return metrics.selectExpr(
        "*",
        f"coalesce(roc_auc >= {targets.roc_auc}, false) AS roc_ok",
        f"coalesce(pr_auc >= {targets.pr_auc_lift} * try_divide(positives, n), false) AS pr_ok",
        f"coalesce(precision_at_k >= {targets.precision_at_k}, false) AS precision_ok",
        "roc_ok AND pr_ok AND precision_ok AS passed",
    )
