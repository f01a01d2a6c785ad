"""Boosted trees, and their translation into a SQL expression that scores rows inside the JVM."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayput.models import forest

# Pickle the forest module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(forest)


class Node(NamedTuple):
    """A tree node. Leaves set only ``leaf_value``; split nodes send values <= ``threshold`` to the left child."""

    feature: int | None = None
    threshold: float | None = None
    missing_left: bool | None = None
    left_node: int | None = None
    right_node: int | None = None
    leaf_value: float | None = None


@dataclass(frozen=True)
class BoostedTrees:
    """A GBDT model whose churn log-odds are ``base_margin`` plus one leaf value from each tree (a list of nodes).

    ``feature_means`` holds the training means of the features, used as the baseline for explaining scores.
    """

    feature_names: Sequence[str]
    feature_means: Sequence[float]
    base_margin: float
    trees: Sequence[Sequence[Node]]

    def transform(self, df: DataFrame, output_col: str = "score") -> DataFrame:
        """Add the churn probability predicted from ``x_static``. An array of the wrong length fails the job."""
        n_features = len(self.feature_names)
        # Unpack the features once into plain doubles (NaN for missing) to keep each node's generated code small.
        # Passing them through a generator stops the optimizer from inlining the unpacking back into the nodes.
        inputs = {
            f"_x{index}": f"coalesce(get(x_static, {index}), double('NaN'))"
            for index in range(n_features)
        }
        inputs["_width"] = "size(x_static)"
        unpack_sql = f"inline(array(struct({', '.join(f'{value} AS {name}' for name, value in inputs.items())})))"
        # The lambda keeps the sum out of whole-stage code generation, which would put all trees in one method
        # too large for the JIT compiler. Compiled separately, it is split into methods and runs six times faster.
        base_sql = f"aggregate(array(), {_double_literal(self.base_margin)}, (base, _) -> base)"
        margin_sql = _balanced_sum_sql(
            [base_sql, *(_tree_to_sql(tree, 0) for tree in self.trees)]
        )
        error_sql = f"raise_error('the trees take {n_features} static features')"
        probability = F.expr(
            f"IF(_width = {n_features}, 1 / (1 + exp(-{margin_sql})), {error_sql})"
        )
        return df.selectExpr("*", unpack_sql).select(
            *[f"`{name}`" for name in df.columns if name != output_col],
            probability.alias(output_col),
        )

    def probabilities(self, with_means: bool = False) -> Column:
        """Return an array of the ``x_static`` probability plus, if ``with_means``, one per feature set to its mean.

        Unlike :meth:`transform`, this compiles nothing and shares one Arrow pass with models in the same projection.
        """
        model = forest.Forest(
            list(map(forest.Tree.of, self.trees)),
            self.base_margin,
            np.array(self.feature_means),
        )

        @F.arrow_udf("array<double>")
        def tree_probabilities(inputs: pa.Array) -> pa.Array:
            values = model.probabilities(inputs, with_means)
            return pa.ListArray.from_arrays(
                np.arange(0, values.size + 1, values.shape[1]), values.ravel()
            )

        return tree_probabilities(F.col("x_static").cast("array<double>"))

    def to_document(self) -> dict[str, Any]:
        return {
            "feature_names": list(self.feature_names),
            "feature_means": list(self.feature_means),
            "base_margin": self.base_margin,
            "trees": [[node._asdict() for node in tree] for tree in self.trees],
        }

    @classmethod
    def from_document(cls, document: dict[str, Any]) -> "BoostedTrees":
        trees = [[Node(**node) for node in tree] for tree in document["trees"]]
        return cls(
            document["feature_names"],
            document["feature_means"],
            document["base_margin"],
            trees,
        )


def _tree_to_sql(tree: Sequence[Node], node_index: int) -> str:
    node = tree[node_index]
    if node.feature is None:
        return _double_literal(node.leaf_value)
    feature_col = f"_x{node.feature}"
    left = _tree_to_sql(tree, node.left_node)
    right = _tree_to_sql(tree, node.right_node)
    # Spark orders NaN above all other values, so both conditions are false for NaN and it takes the else branch.
    if node.missing_left:
        return (
            f"IF(-{feature_col} < {_double_literal(-node.threshold)}, {right}, {left})"
        )
    return f"IF({feature_col} <= {_double_literal(node.threshold)}, {left}, {right})"


def _balanced_sum_sql(terms: Sequence[str]) -> str:
    """Build the sum as a balanced expression tree, since a chain of hundreds of additions would nest too deeply."""
    mid = len(terms) // 2
    return (
        f"({_balanced_sum_sql(terms[:mid])} + {_balanced_sum_sql(terms[mid:])})"
        if mid
        else terms[0]
    )


def _double_literal(value: float) -> str:
    return f"{float(value)!r}D"
