"""Executor-side boosted tree inference on one Arrow batch, used when a single SQL expression would be too large."""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Evaluating every split on every row is faster when a tree has at most this many nodes and a batch at least as many rows.
_MAX_NODES_BY_COLUMN = 255


class Tree(NamedTuple):
    """A tree's nodes as parallel arrays, root first. A leaf has no ``threshold`` and both children point to itself."""

    feature: np.ndarray
    threshold: np.ndarray
    missing_left: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, nodes: Sequence[tuple]) -> "Tree":
        rows = [
            (
                (0, np.nan, False, index, index, value)
                if feature is None
                else (feature, *split, 0.0)
            )
            for index, (feature, *split, value) in enumerate(nodes)
        ]
        return cls(*map(np.array, zip(*rows)))

    def step(self, nodes: np.ndarray, values: np.ndarray) -> np.ndarray:
        goes_left = np.where(
            np.isnan(values), self.missing_left[nodes], values <= self.threshold[nodes]
        )
        return np.where(goes_left, self.left[nodes], self.right[nodes])

    def any_split(self, nodes: np.ndarray) -> bool:
        return bool((self.left[nodes] != nodes).any())

    def leaves(self, goes_left: Callable[[int], np.ndarray], n_rows: int) -> np.ndarray:
        """Return each row's leaf index. ``goes_left`` evaluates a node's split condition for all rows.

        Vectorized operations on byte columns are much faster than traversing the tree row by row.
        """
        index_type = np.min_scalar_type(len(self.left)).type

        def find_leaves(node: int) -> np.ndarray:
            if self.left[node] == node:
                return index_type(node)
            left = find_leaves(self.left[node])
            right = find_leaves(self.right[node])
            return right ^ (goes_left(node).view(np.uint8) * (left ^ right))

        return np.broadcast_to(find_leaves(0), n_rows)

    def test(self, columns: np.ndarray, node: int) -> np.ndarray:
        values = columns[self.feature[node]]
        threshold = self.threshold[node]
        return ~(values > threshold) if self.missing_left[node] else values <= threshold


class Forest(NamedTuple):
    """Boosted trees with their base margin and feature means. Duplicate rows are scored once."""

    trees: list[Tree]
    base_margin: float
    means: np.ndarray

    def probabilities(self, column: pa.Array, with_means: bool = False) -> np.ndarray:
        """Return each row's probability and, if ``with_means``, one more per feature with that feature set to its mean.

        A tree is traversed again only for the features whose mean would change the row's decision path.
        """
        inputs, inverse = self._distinct(column)
        rows = np.arange(len(inputs))
        margins = np.full(len(rows), float(self.base_margin))
        margin_deltas = np.zeros(inputs.shape)
        columns = np.ascontiguousarray(inputs.T)
        for tree in self.trees:
            if not with_means and len(tree.left) <= _MAX_NODES_BY_COLUMN <= len(rows):
                margins += tree.value.take(
                    tree.leaves(partial(tree.test, columns), len(rows))
                )
                continue
            nodes = np.zeros_like(rows)
            path_changed = np.zeros(inputs.shape, bool)
            while tree.any_split(nodes):
                features = tree.feature[nodes]
                children = tree.step(nodes, inputs[rows, features])
                if with_means:
                    path_changed[rows, features] |= (
                        tree.step(nodes, self.means[features]) != children
                    )
                nodes = children
            margins += tree.value[nodes]

            row_idx, col_idx = np.nonzero(path_changed)
            alt_nodes = np.zeros_like(row_idx)
            while tree.any_split(alt_nodes):
                features = tree.feature[alt_nodes]
                alt_nodes = tree.step(
                    alt_nodes,
                    np.where(
                        features == col_idx,
                        self.means[col_idx],
                        inputs[row_idx, features],
                    ),
                )
            margin_deltas[row_idx, col_idx] += (
                tree.value[alt_nodes] - tree.value[nodes[row_idx]]
            )
        log_odds = np.column_stack(
            [margins, margins[:, None] + margin_deltas] if with_means else [margins]
        )
        return np.exp(-np.logaddexp(0, -log_odds))[inverse]

    def _distinct(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        width = len(self.means)
        if column.null_count or (column.value_lengths().to_numpy() != width).any():
            raise ValueError(f"the trees take {width} static features")
        inputs = (
            column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)
        )
        _, unique_idx, inverse = np.unique(
            inputs.view(f"V{8 * width}").ravel(), return_index=True, return_inverse=True
        )
        return inputs[unique_idx], inverse
