"""Backtests for monthly retraining, champion/challenger comparison and feature group ablation."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayput.evaluation.metrics import areas_under_curves, ranking_metrics
from stayput.features.labels import HORIZON_DAYS
from stayput.features.snapshots import SNAPSHOT_KEY
from stayput.functions.dates import month_start
from stayput.models.assessment import (
    Model,
    round_scores,
    add_model_scores,
    score_versions,
)
from stayput.models.boosting import TreeSettings, TreeTrainer, train_trees
from stayput.models.ensemble import Ensemble
from stayput.models.examples import filter_labelled, with_static_input
from stayput.session import run_concurrently, materialized


@dataclass(frozen=True)
class SnapshotModelAdapter:
    """Applies a model to snapshots after assembling its feature columns into ``x_static``."""

    model: Model
    feature_names: Sequence[str]

    def transform(self, df: DataFrame) -> DataFrame:
        return self.model.transform(with_static_input(df, self.feature_names))


def retrain_monthly(
    examples: DataFrame,
    months: Sequence[date],
    settings: TreeSettings,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Score each month's labelled examples with trees trained on the labels available before that month."""

    def backtest(month: date) -> DataFrame:
        trainer = TreeTrainer(
            examples.filter(
                F.col("feature_date") < month - timedelta(days=horizon_days)
            )
        )
        test_examples = filter_labelled(examples).filter(
            f"feature_date >= DATE '{month}' AND feature_date < DATE '{month_start(month, 1)}'"
        )
        metadata_cols = {
            "month_start": F.lit(month),
            "n_train": F.lit(trainer.n_rows).cast("bigint"),
        }
        return trainer.fit(settings).transform(test_examples.withColumns(metadata_cols))

    jobs = [partial(backtest, month_start(month)) for month in months]
    return reduce(DataFrame.unionByName, run_concurrently(examples.sparkSession, jobs))


def compare_by_month(snapshots: DataFrame, models: Mapping[str, Ensemble]) -> DataFrame:
    """Compute ranking metrics per model version and month, evaluating all versions on the same labelled snapshots."""
    scored = round_scores(score_labelled(snapshots, models)).withColumn(
        "month_start", F.trunc("feature_date", "month")
    )
    return ranking_metrics(scored, SNAPSHOT_KEY, ["model_version", "month_start"])


def score_labelled(snapshots: DataFrame, models: Mapping[str, Ensemble]) -> DataFrame:
    """Score the labelled snapshots with every model version and materialize the result for evaluation."""
    adapters = {
        version: SnapshotModelAdapter(model, model.trees.feature_names)
        for version, model in models.items()
    }
    return materialized(
        score_versions(filter_labelled(snapshots), adapters, [*SNAPSHOT_KEY, "label"])
    )


def compare_feature_sets(
    snapshots: DataFrame,
    feature_sets: Mapping[str, Sequence[str]],
    settings: TreeSettings,
) -> tuple[DataFrame, DataFrame]:
    """Fit trees per feature set on the ``train`` split and score the other splits with each.

    Returns the scored rows, with one column named after each set, and each set's ROC-AUC and average precision.
    """
    snapshots = materialized(snapshots)

    def train(feature_names: Sequence[str]) -> SnapshotModelAdapter:
        train_examples = with_static_input(
            snapshots.filter("split = 'train'"), feature_names
        )
        return SnapshotModelAdapter(
            train_trees(train_examples, settings, feature_names), feature_names
        )

    models = run_concurrently(
        snapshots.sparkSession,
        [partial(train, names) for names in feature_sets.values()],
    )
    scored = add_model_scores(
        snapshots.filter("split <> 'train'"), dict(zip(feature_sets, models))
    )
    scored = materialized(scored.select(*SNAPSHOT_KEY, "label", *feature_sets))
    unpivoted = scored.unpivot("label", list(feature_sets), "feature_set", "score")
    return scored, areas_under_curves(round_scores(unpivoted), ["feature_set"])
