"""Seeded random search for the ensemble's hyperparameters."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayput.evaluation.metrics import areas_under_curves
from stayput.models.assessment import round_scores
from stayput.models.boosting import TreeSettings, TreeTrainer
from stayput.models.descent import NetworkTrainer
from stayput.models.ensemble import Ensemble, NetworkSettings
from stayput.models.examples import filter_labelled
from stayput.session import run_concurrently, create_small_df, spread

# The search space (inclusive bounds) and the network training settings shared by all trials.
MAX_DEPTH_RANGE = (2, 6)
LEARNING_RATE_RANGE = (0.01, 0.3)
HIDDEN_SIZE_RANGE = (4, 32)
TRIAL_NETWORK = NetworkSettings(epochs=3, rate=0.05)


class Trial(NamedTuple):
    """The hyperparameters of one trial and its ROC-AUC, if defined."""

    trial: int
    max_depth: int
    learning_rate: float
    lstm_hidden: int
    roc_auc: float | None = None


@dataclass(frozen=True)
class SearchResult:
    """All trials in order, with the ensemble each one trained."""

    trials: Sequence[Trial]
    models: Sequence[Ensemble]

    @property
    def best(self) -> Trial:
        """The trial with the highest ROC-AUC. An undefined ROC-AUC counts as 0, and ties go to the earliest trial."""
        return max(self.trials, key=lambda trial: trial.roc_auc or 0)

    @property
    def best_model(self) -> Ensemble:
        return self.models[self.best.trial]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        schema = "trial int, max_depth int, learning_rate double, lstm_hidden int, roc_auc double, is_best boolean"
        return create_small_df(
            spark, [(*trial, trial == self.best) for trial in self.trials], schema
        )


def draw_trials(n_trials: int, seed: int) -> list[Trial]:
    """Sample the search space uniformly. For a given seed, increasing ``n_trials`` extends the same list of trials."""
    if n_trials < 1:
        raise ValueError(f"a search needs at least one trial, got {n_trials}")
    rng = np.random.default_rng(seed)
    return [
        Trial(
            trial=trial_id,
            max_depth=int(rng.integers(*MAX_DEPTH_RANGE, endpoint=True)),
            learning_rate=float(rng.uniform(*LEARNING_RATE_RANGE)),
            lstm_hidden=int(rng.integers(*HIDDEN_SIZE_RANGE, endpoint=True)),
        )
        for trial_id in range(n_trials)
    ]


def search(
    train_df: DataFrame,
    validation_df: DataFrame | None = None,
    n_trials: int = 5,
    seed: int = 0,
    tree_settings: TreeSettings = TreeSettings(),
    network_settings: NetworkSettings = TRIAL_NETWORK,
    feature_names: Sequence[str] | None = None,
) -> SearchResult:
    """Train an ensemble from scratch per trial and evaluate it on ``validation_df``, or ``train_df`` if omitted.

    The data is prepared once. All trials' trees are trained in shared passes over it, as are their networks. A single
    pass over the evaluation data then scores every trial.
    """
    spark = train_df.sparkSession
    trials = draw_trials(n_trials, seed)
    tree_trainer, network_trainer = run_concurrently(
        spark,
        [
            lambda: TreeTrainer(train_df, feature_names),
            lambda: NetworkTrainer(train_df),
        ],
    )
    initial_networks = [
        replace(network_settings, hidden_size=trial.lstm_hidden).untrained(
            network_trainer
        )
        for trial in trials
    ]
    tree_configs = [
        replace(
            tree_settings, max_depth=trial.max_depth, learning_rate=trial.learning_rate
        )
        for trial in trials
    ]
    networks, trees = run_concurrently(
        spark,
        [
            lambda: network_trainer.fit(
                initial_networks, network_settings.epochs, network_settings.rate
            ),
            lambda: tree_trainer.fit_all(tree_configs),
        ],
    )
    models = list(map(Ensemble, trees, networks))
    roc_aucs = _compute_roc_aucs(
        models,
        spread(filter_labelled(train_df if validation_df is None else validation_df)),
    )
    return SearchResult(
        [trial._replace(roc_auc=roc_aucs.get(trial.trial)) for trial in trials], models
    )


def _compute_roc_aucs(
    models: Sequence[Ensemble], df: DataFrame
) -> dict[int, float | None]:
    scores = F.array(
        *[
            (model.trees.probabilities()[0] + model.network.probability()) / 2
            for model in models
        ]
    )
    scored_df = df.select("label", F.posexplode_outer(scores).alias("trial", "score"))
    return dict(
        areas_under_curves(round_scores(scored_df), ["trial"])
        .select("trial", "roc_auc")
        .collect()
    )
