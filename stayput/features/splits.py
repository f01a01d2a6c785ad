"""Chronological train/validation/test splits and feature drift statistics."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayput.features.labels import HORIZON_DAYS


def with_split(
    snapshots: DataFrame,
    validation_start: date,
    test_start: date,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Filter to labelled rows and add a ``split`` column.

    Rows whose label horizon overlaps the next split are dropped to prevent label leakage.
    """
    if validation_start > test_start:
        raise ValueError("validation must not start after the test period")
    split_sql = f"""CASE WHEN feature_date >= DATE '{test_start}' THEN 'test'
                     WHEN feature_date + {horizon_days} < DATE '{validation_start}' THEN 'train'
                     WHEN feature_date >= DATE '{validation_start}'
                      AND feature_date + {horizon_days} < DATE '{test_start}' THEN 'validation' END"""
    return snapshots.withColumn("split", F.expr(split_sql)).filter(
        "label IS NOT NULL AND split IS NOT NULL"
    )


def profile_features(df: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Compute statistics per ``split`` and feature, including the mean shift from training in standard deviations."""
    stats_sql = ", ".join(
        f"""struct('{name}' AS feature, count(*) AS n, count(*) - count({name}) AS n_null, avg({name}) AS mean_value,
                   stddev_pop({name}) AS std_value, min({name}) AS min_value, max({name}) AS max_value)"""
        for name in feature_names
    )
    train_stats = F.expr(
        "max(IF(split = 'train', struct(mean_value, std_value), NULL))"
    )
    mean_shift_sql = "IF(split = 'train', NULL, try_divide(mean_value - train.mean_value, train.std_value))"
    return (
        df.selectExpr("split", *[f"double({name}) AS {name}" for name in feature_names])
        .groupBy("split")
        .agg(F.expr(f"array({stats_sql}) AS summaries"))
        .selectExpr("split", "inline(summaries)")
        .withColumn("train", train_stats.over(Window.partitionBy("feature")))
        .withColumn("mean_shift", F.expr(mean_shift_sql))
        .drop("train")
    )
