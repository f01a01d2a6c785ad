"""Score threshold selection. All functions take labelled outcomes and report per model version."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayput.evaluation.metrics import count_by_score
from stayput.operators.running import ID_BLOCK_BITS, running_totals
from stayput.session import materialized

CANDIDATE_THRESHOLDS = tuple(Decimal(step) / 20 for step in range(1, 20))

_VERSION_COLUMNS = ["model_version"]


def sweep_thresholds(
    outcomes: DataFrame, thresholds: Sequence[Decimal] = CANDIDATE_THRESHOLDS
) -> DataFrame:
    """Compute send volume, precision and recall per threshold, counting each score at or above it as a send."""
    thresholds_sql = (
        f"CAST(array({', '.join(map(str, thresholds))}) AS array<decimal(5,4)>)"
    )
    return (
        count_by_score(outcomes, _VERSION_COLUMNS)
        .withColumn("threshold", F.expr(f"explode(array_distinct({thresholds_sql}))"))
        .groupBy(*_VERSION_COLUMNS, "threshold")
        .agg(
            F.expr("sum(IF(score >= threshold, positives + negatives, 0)) AS sends"),
            F.expr("sum(IF(score >= threshold, positives, 0)) AS hits"),
            F.expr("sum(positives + negatives) AS n"),
            F.expr("sum(positives) AS positives"),
        )
        .selectExpr(
            *_VERSION_COLUMNS,
            "threshold",
            "sends",
            "hits",
            "sends / n AS send_share",
            "try_divide(hits, sends) AS precision_rate",
            "try_divide(hits, positives) AS recall_rate",
        )
    )


def threshold_within_budget(
    outcomes: DataFrame, budget_share: Decimal = Decimal("0.7")
) -> DataFrame:
    """Find the lowest threshold that keeps sends within ``budget_share`` of the volume at the stored thresholds."""
    counts = outcomes.groupBy(*_VERSION_COLUMNS, "score").agg(
        F.expr("count(*) AS n"),
        F.expr("sum(label) AS positives"),
        F.expr("count_if(score >= threshold) AS sent"),
        F.expr("count_if(score >= threshold AND label = 1) AS hit"),
    )
    sum_exprs = {"sends": "n", "hits": "positives", "old_sends": "sent"}
    budget_filter = f"FILTER (WHERE sends <= floor(old_sends_total * {budget_share}))"
    return (
        running_totals(counts, _VERSION_COLUMNS, [F.desc("score")], sum_exprs)
        .groupBy(*_VERSION_COLUMNS)
        .agg(
            F.expr("sum(sent) AS old_sends"),
            F.expr("sum(hit) AS old_hits"),
            F.expr(f"min(score) {budget_filter} AS new_threshold"),
            F.expr(f"coalesce(max(sends) {budget_filter}, 0) AS new_sends"),
            F.expr(f"coalesce(max(hits) {budget_filter}, 0) AS new_hits"),
        )
    )


def decile_table(outcomes: DataFrame) -> DataFrame:
    """Compute calibration, lift and cumulative gain per score decile, breaking ties by descending id."""
    ranked = running_totals(
        materialized(outcomes.select(*_VERSION_COLUMNS, "id", "score", "label")),
        _VERSION_COLUMNS,
        [F.desc("id")],
        {"rank": "1"},
        blocks=["-score", f"-shiftright(id, {ID_BLOCK_BITS})"],
    )
    deciles = ranked.groupBy(
        *_VERSION_COLUMNS, F.expr("int(10 * (rank - 1) DIV rank_total + 1) AS decile")
    ).agg(
        F.expr("count(*) AS n"),
        F.expr("sum(label) AS positives"),
        F.expr("avg(double(score)) AS mean_score"),
    )
    return running_totals(
        deciles, _VERSION_COLUMNS, ["decile"], {"found": "positives", "seen": "n"}
    ).selectExpr(
        *_VERSION_COLUMNS,
        "decile",
        "n",
        "positives",
        "mean_score",
        "positives / n AS churn_rate",
        "try_divide(churn_rate, found_total / seen_total) AS lift",
        "try_divide(found, found_total) AS gain",
    )
