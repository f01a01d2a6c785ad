"""Histogram-based training of gradient-boosted trees with log loss.

In each pass, tasks aggregate gradients and Hessians by leaf and bin, and those histograms determine the next splits.
Growing trees sequentially would take one pass per level of every tree, so tree growth is pipelined: each pass starts
one tree, adds a level to those in progress, and completes the oldest. A tree's upper splits are therefore chosen on
residuals that are a few trees stale, but its last splits and all its leaf values are fitted to the exact residuals
of all preceding trees.
"""

import logging
import math
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayput.models import histograms
from stayput.models.examples import filter_labelled, deduplicate_examples
from stayput.models.forest import Tree
from stayput.models.histograms import (
    BLOCK_FIELDS,
    MAX_BINS,
    SUM_FIELDS,
    Bins,
    BoostingState,
)
from stayput.models.trees import BoostedTrees, Node
from stayput.session import checkpoint_rows

# Pickle the histograms module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(histograms)

_MIN_ROWS_PER_TASK = 20_000

# Checkpoint the row margins after this many trees to limit the completed trees evaluated in each pass.
_TREES_PER_CHECKPOINT = 16

# Approximate number of partial sums merged per task at each level of the tree reduction.
_REDUCE_FAN_IN = 8

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for log-loss gradient boosting. ``l2`` regularizes the values of leaves with little data."""

    n_trees: int = 100
    max_depth: int = 5
    learning_rate: float = 0.1
    min_leaf_rows: int = 20
    max_bins: int = MAX_BINS
    max_leaves: int = 64
    l2: float = 1.0

    def __post_init__(self):
        if (
            min(self.max_depth, self.min_leaf_rows, self.max_leaves, self.l2) <= 0
            or not 2 <= self.max_bins <= MAX_BINS
        ):
            raise ValueError(
                f"depth, leaf rows, leaves and l2 must be positive, and max_bins from 2 to {MAX_BINS}"
            )


def train_trees(
    examples: DataFrame,
    settings: TreeSettings = TreeSettings(),
    feature_names: Sequence[str] | None = None,
) -> BoostedTrees:
    """Fit boosted trees on the ``x_static`` column of the labelled examples."""
    return TreeTrainer(examples, feature_names).fit(settings)


class TreeTrainer:
    """Validates, deduplicates and checkpoints the labelled examples once for reuse across fits."""

    def __init__(self, examples: DataFrame, feature_names: Sequence[str] | None = None):
        labelled_df = filter_labelled(examples).select(
            F.col("x_static").cast("array<double>"), "label"
        )
        feature_stats = (
            labelled_df.selectExpr(
                "label", "posexplode_outer(x_static) AS (position, value)"
            )
            .groupBy("position")
            .agg(
                F.expr("count(*) AS n"),
                F.expr("sum(label) AS positives"),
                F.expr("coalesce(avg(nanvl(value, NULL)), 0) AS mean"),
            )
            .collect()
        )
        if len({row.n for row in feature_stats}) > 1 or any(
            row.position is None for row in feature_stats
        ):
            raise ValueError(
                "x_static must have the same, positive length in every labelled row"
            )
        if feature_names and feature_stats and len(feature_names) != len(feature_stats):
            raise ValueError(
                f"x_static has {len(feature_stats)} values for {len(feature_names)} feature names"
            )
        feature_stats.sort(key=lambda row: row.position)

        self.n_rows, self._positives = (
            (feature_stats[0].n, feature_stats[0].positives)
            if feature_stats
            else (0, 0)
        )
        self._names = list(
            feature_names
            or (f"x{index}" for index in range(len(feature_stats) or _width(examples)))
        )
        self._means = [row.mean for row in feature_stats] or [0.0] * len(self._names)
        self._rows = checkpoint_rows(
            deduplicate_examples(
                labelled_df, "x_static", self.n_rows, _MIN_ROWS_PER_TASK
            )
        )

    def fit(self, settings: TreeSettings = TreeSettings()) -> BoostedTrees:
        """Train from the base rate. No trees are grown if there is only one class or too few rows for two leaves."""
        return self.fit_all([settings])[0]

    def fit_all(self, trials: Sequence[TreeSettings]) -> list[BoostedTrees]:
        """Train an independent model for each trial, sharing the bins and the passes over the data."""
        if len({settings.max_bins for settings in trials}) != 1:
            raise ValueError("models that are trained together need the same max_bins")
        negatives = self.n_rows - self._positives
        base_margin = math.log((self._positives + 0.5) / (negatives + 0.5))
        boosters = list(map(_Booster, trials))
        rows_to_split = self.n_rows if self._positives and negatives else 0
        trainable = [
            booster
            for booster in boosters
            if rows_to_split >= 2 * booster.settings.min_leaf_rows
        ]
        if len(trainable) < len(boosters):
            _log.warning(
                "no trees are grown on %d rows with %d positives",
                self.n_rows,
                self._positives,
            )
        if trainable:
            self._boost(trainable, self._bins(trials[0].max_bins), base_margin)
        return [
            BoostedTrees(self._names, self._means, base_margin, booster.trees)
            for booster in boosters
        ]

    def _bins(self, max_bins: int) -> Bins:
        """Compute quantile bins on the deduplicated rows, so one very frequent row cannot exhaust a feature's bins."""
        fractions_sql = ", ".join(
            f"{fraction}D" for fraction in np.linspace(0, 1, max_bins)
        )
        exprs = [f"nanvl(x_static[{index}], NULL)" for index in range(len(self._names))]
        quantiles_df = self._rows.selectExpr(
            *[f"percentile_approx({e}, array({fractions_sql})) AS q" for e in exprs]
        )
        return Bins.around(quantiles_df.first())

    def _boost(
        self, boosters: Sequence["_Booster"], bins: Bins, base_margin: float
    ) -> None:
        margins = [base_margin] * len(boosters)
        df = checkpoint_rows(
            self._rows.mapInArrow(
                partial(histograms.binned, bins, margins), BLOCK_FIELDS
            )
        )
        n_tasks = df.rdd.getNumPartitions()
        while leaf_counts := [
            len(tree.leaves) for booster in boosters for tree in booster.growing
        ]:
            states = [booster.progress(bins) for booster in boosters]
            sums = _tree_reduce_sums(
                df.mapInArrow(partial(histograms.histograms, bins, states), SUM_FIELDS),
                n_tasks,
            )
            sums_by_tree = iter(
                np.split(
                    sums.reshape(3, sum(leaf_counts), -1),
                    np.cumsum(leaf_counts),
                    axis=1,
                )
            )
            for booster in boosters:
                booster.step(bins, sums_by_tree)
            if any(
                len(booster.unstored) >= _TREES_PER_CHECKPOINT for booster in boosters
            ):
                states = [booster.progress(bins) for booster in boosters]
                df = checkpoint_rows(
                    df.mapInArrow(partial(histograms.advanced, states), BLOCK_FIELDS)
                )
                for booster in boosters:
                    booster.unstored = []


class _Booster:
    """Training state of one model. ``unstored`` holds the completed ``trees`` not yet in the checkpointed margins."""

    def __init__(self, settings: TreeSettings):
        self.settings = settings
        self.trees: list[list[Node]] = []
        self.unstored: list[Tree] = []
        self.growing: deque[_TreeBuilder] = deque()
        self._plant()

    def progress(self, bins: Bins) -> BoostingState:
        return BoostingState(
            self.unstored, [bins.coded(Tree.of(tree.nodes)) for tree in self.growing]
        )

    def step(self, bins: Bins, sums: Iterator[np.ndarray]) -> None:
        for tree in self.growing:
            tree.deepen(bins, next(sums))
        if self.growing and self.growing[0].levels == self.settings.max_depth:
            self.trees.append(self.growing.popleft().nodes)
            self.unstored.append(bins.coded(Tree.of(self.trees[-1])))
        self._plant()

    def _plant(self) -> None:
        if len(self.trees) + len(self.growing) < self.settings.n_trees:
            self.growing.append(_TreeBuilder(self.settings))


class _TreeBuilder:
    def __init__(self, settings: TreeSettings):
        self._settings = settings
        self.nodes = [Node(leaf_value=0.0)]
        self.levels = 0

    @property
    def leaves(self) -> list[int]:
        return [index for index, node in enumerate(self.nodes) if node.feature is None]

    def deepen(self, bins: Bins, sums: np.ndarray) -> None:
        """Refit every leaf and split those with positive gain, up to ``max_leaves``.

        ``sums`` holds the gradient, Hessian and weight by leaf and bin.
        """
        leaves = self.leaves
        totals = sums[:, :, bins.feature == 0].sum(axis=2)
        splits = [
            self._best_split(bins, sums[:, index], totals[:, index])
            for index in range(len(leaves))
        ]
        max_splits = self._settings.max_leaves - len(leaves)
        for rank, index in enumerate(
            sorted(range(len(leaves)), key=lambda index: -splits[index][0])
        ):
            gain, node, left_sums = splits[index]
            if gain > 0 and rank < max_splits:
                self.nodes[leaves[index]] = node._replace(
                    left_node=len(self.nodes), right_node=len(self.nodes) + 1
                )
                self.nodes += [
                    self._leaf(left_sums),
                    self._leaf(totals[:, index] - left_sums),
                ]
            else:
                self.nodes[leaves[index]] = self._leaf(totals[:, index])
        self.levels += 1

    def _best_split(
        self, bins: Bins, sums: np.ndarray, total: np.ndarray
    ) -> tuple[float, Node, np.ndarray]:
        """Return the gain, node and left-child sums of the best split.

        A split is tried after each non-empty bin, with missing values sent to either side.
        """
        cuts = np.flatnonzero((sums[2] > 0) & ~np.isnan(bins.upper))
        if total[2] < 2 * self._settings.min_leaf_rows or not len(cuts):
            return 0.0, Node(), total
        cumsums = np.cumsum(sums, axis=1)
        first_bins = bins.first[bins.feature[cuts]]
        below = cumsums.take(cuts, axis=1) - cumsums.take(first_bins, axis=1)
        missing = sums.take(first_bins, axis=1)
        left_sums = np.hstack([below, below + missing])
        right_sums = total[:, None] - left_sums
        gains = self._fit(left_sums) + self._fit(right_sums) - self._fit(total)
        gains[
            np.minimum(left_sums[2], right_sums[2]) < self._settings.min_leaf_rows
        ] = 0
        best = int(gains.argmax())
        includes_missing, cut_index = divmod(best, len(cuts))
        # If training saw no missing values at this split, send them to the child with more rows.
        missing_left = (
            includes_missing
            if missing[2, cut_index]
            else left_sums[2, best] >= right_sums[2, best]
        )
        node = Node(
            int(bins.feature[cuts[cut_index]]),
            float(bins.upper[cuts[cut_index]]),
            bool(missing_left),
        )
        return gains[best], node, left_sums[:, best]

    def _fit(self, sums: np.ndarray) -> np.ndarray:
        """Return twice the loss reduction from a Newton step on rows with these sums."""
        return np.square(sums[0]) / (sums[1] + self._settings.l2)

    def _leaf(self, sums: np.ndarray) -> Node:
        return Node(
            leaf_value=float(
                -self._settings.learning_rate * sums[0] / (sums[1] + self._settings.l2)
            )
        )


def _tree_reduce_sums(sums: DataFrame, n_tasks: int) -> np.ndarray:
    """Merge the partial sums with a tree reduction.

    The driver collects at most ``_REDUCE_FAN_IN`` rows, whose size depends on the settings, not the data volume.
    """
    while n_tasks > _REDUCE_FAN_IN:
        n_tasks = math.ceil(n_tasks / _REDUCE_FAN_IN)
        sums = sums.repartition(n_tasks).mapInArrow(histograms.added_up, SUM_FIELDS)
    return sum(np.frombuffer(row.as_buffer()) for row in sums.toArrow()["sums"])


def _width(examples: DataFrame) -> int:
    row = examples.select(F.size("x_static")).first()
    return row[0] if row else 0
