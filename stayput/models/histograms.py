"""Executor-side steps of tree training: bin rows, update margins, and aggregate gradients by leaf and bin."""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from stayput.models.forest import Tree

# Each row packs a whole block of examples to avoid Spark's per-row overhead on every pass. Bin codes are stored in
# feature-major order and margins in model-major order.
BLOCK_FIELDS = "codes binary, labels binary, weights binary, margins binary"
BLOCK_ROWS = 32_768
SUM_FIELDS = "sums binary"

# Bin codes are one byte each, and code 0 is reserved for missing values.
MAX_BINS = 255

# Gradients and Hessians are rounded to multiples of this unit. Their sums are then exact up to roughly ten million
# rows, so task completion order cannot affect the choice between two equally good splits.
_FIXED_POINT_UNIT = 2.0**-24


class Bins(NamedTuple):
    """The concatenated bins of all features. Each feature's ``first`` bin is for missing values and has no ``upper`` edge."""

    first: np.ndarray
    feature: np.ndarray
    upper: np.ndarray

    @classmethod
    def around(cls, quantiles: Sequence[Sequence[float] | None]) -> "Bins":
        """Build one bin per distinct quantile of each feature, with edges midway between adjacent quantiles."""
        centres = [np.unique(np.nan_to_num(values or [])) for values in quantiles]
        upper_edges = [
            [np.nan, *(values[:-1] / 2 + values[1:] / 2), np.finfo(float).max]
            for values in centres
        ]
        sizes = list(map(len, upper_edges))
        return cls(
            np.cumsum(sizes) - sizes,
            np.repeat(np.arange(len(sizes)), sizes),
            np.concatenate(upper_edges),
        )

    def encode(self, inputs: np.ndarray) -> np.ndarray:
        """Encode the input values as bin codes, in feature-major order."""
        all_edges = np.split(self.upper, self.first[1:])
        codes = np.stack(
            [
                1 + np.searchsorted(edges[1:-1], values)
                for edges, values in zip(all_edges, inputs.T)
            ]
        )
        return np.where(np.isnan(inputs.T), 0, codes).astype(np.uint8)

    def coded(self, tree: Tree) -> Tree:
        """Return the tree with each threshold replaced by the number of its feature's bins at or below it."""
        below = (self.feature == tree.feature[:, None]) & (
            self.upper <= tree.threshold[:, None]
        )
        return tree._replace(threshold=below.sum(axis=1).astype(np.uint8))


class BoostingState(NamedTuple):
    """One model's finished trees that are not yet applied to the stored margins, and its trees still being grown.

    All thresholds are bin codes, as returned by :meth:`Bins.coded`.
    """

    finished: list[Tree]
    growing: list[Tree]


def binned(
    bins: Bins, margins: Sequence[float], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bin weighted examples into blocks with the ``BLOCK_FIELDS`` schema, given one initial margin per model."""
    for batch in _rebatch_into_blocks(batches):
        inputs = (
            batch["x_static"]
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(batch), -1)
        )
        labels = batch["label"].to_numpy().astype(np.uint8)
        weights = batch["weight"].to_numpy()
        yield _pack_arrays(
            codes=bins.encode(inputs),
            labels=labels,
            weights=weights,
            margins=np.repeat(margins, len(batch)),
        )


def advanced(
    models: Sequence[BoostingState], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block with the finished trees' predictions added to its margins."""
    for block in _decode_blocks(models, batches):
        yield _pack_arrays(**block._asdict())


def histograms(
    bins: Bins, models: Sequence[BoostingState], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per task with the gradient, Hessian and weight sums by leaf and bin of the growing trees."""
    return _total(
        _compute_histograms(bins, models, block)
        for block in _decode_blocks(models, batches)
    )


def added_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the partial histograms of several tasks into one row."""
    return _total(
        np.frombuffer(row.as_buffer()) for batch in batches for row in batch["sums"]
    )


class _Block(NamedTuple):
    codes: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    margins: np.ndarray


def _rebatch_into_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered = []
    for batch in filter(len, batches):
        buffered.append(batch)
        if sum(map(len, buffered)) >= BLOCK_ROWS:
            yield pa.concat_batches(buffered)
            buffered = []
    if buffered:
        yield pa.concat_batches(buffered)


def _decode_blocks(
    models: Sequence[BoostingState], batches: Iterator[pa.RecordBatch]
) -> Iterator[_Block]:
    """Deserialize the stored blocks and add the finished trees' predictions to their margins."""
    for batch in batches:
        for row in zip(*batch.select(_Block._fields).columns):
            codes, labels, weights, margins = (
                np.frombuffer(blob.as_buffer(), dtype)
                for blob, dtype in zip(row, "BBdd")
            )
            codes = codes.reshape(-1, len(labels))
            margins = margins.reshape(-1, len(labels)).copy()
            for model_margins, model in zip(margins, models):
                for tree in model.finished:
                    model_margins += tree.value.take(_assign_leaves(tree, codes))
            yield _Block(codes, labels, weights.copy(), margins)


def _assign_leaves(tree: Tree, codes: np.ndarray) -> np.ndarray:
    return tree.leaves(partial(_goes_left, tree, codes), codes.shape[1])


def _goes_left(tree: Tree, codes: np.ndarray, node: int) -> np.ndarray:
    feature_codes = codes[tree.feature[node]]
    threshold = tree.threshold[node]
    # Subtracting 1 wraps the uint8 missing-value code from 0 to 255, which sends missing values right.
    return (
        feature_codes <= threshold
        if tree.missing_left[node]
        else feature_codes - 1 < threshold
    )


def _compute_histograms(
    bins: Bins, models: Sequence[BoostingState], block: _Block
) -> np.ndarray:
    """Compute a block's histograms. A feature's majority bin, if any, is derived by subtraction from the leaf totals."""
    sizes = np.bincount(bins.feature)
    tree_histograms = []
    sparse_columns = list(map(_to_sparse_codes, block.codes))
    for margins, model in zip(block.margins, models):
        probs = np.exp(-np.logaddexp(0, -margins))
        gradient, hessian = (
            np.rint(
                np.array([probs - block.labels, probs * (1 - probs)])
                / _FIXED_POINT_UNIT
            )
            * _FIXED_POINT_UNIT
        )
        # Pack the gradient and Hessian into one complex number to sum both in a single operation.
        terms = gradient * block.weights + 1j * (hessian * block.weights), block.weights
        by_feature = [[term[rows] for term in terms] for rows, _, _ in sparse_columns]
        for tree in model.growing:
            node_to_leaf = np.cumsum(tree.left == np.arange(len(tree.left))) - 1
            leaf_indices = node_to_leaf.take(_assign_leaves(tree, block.codes))
            n_leaves = node_to_leaf[-1] + 1
            leaf_totals = _sum_by_cell(leaf_indices, terms, n_leaves)
            offsets = leaf_indices * (MAX_BINS + 1)
            tree_histograms.append(np.empty((3, n_leaves, len(bins.upper))))
            for first, size, (rows, codes, majority_code), feature_terms in zip(
                bins.first, sizes, sparse_columns, by_feature
            ):
                sums = _sum_by_cell(
                    offsets[rows] + codes, feature_terms, n_leaves * (MAX_BINS + 1)
                ).reshape(3, n_leaves, -1)[..., :size]
                if majority_code is not None:
                    sums[..., majority_code] = leaf_totals - sums.sum(axis=2)
                tree_histograms[-1][..., first : first + size] = sums
    return np.concatenate(tree_histograms, axis=1).ravel()


def _to_sparse_codes(
    codes: np.ndarray,
) -> tuple[np.ndarray | slice, np.ndarray, int | None]:
    """Return the indices and codes of the rows outside the majority bin, and that bin's code if there is one."""
    counts = np.bincount(codes)
    majority_code = counts.argmax() if 2 * counts.max() > len(codes) else None
    rows = (
        slice(None) if majority_code is None else np.flatnonzero(codes != majority_code)
    )
    return rows, codes[rows].astype(np.intp), majority_code


def _sum_by_cell(
    cells: np.ndarray, terms: Sequence[np.ndarray], n_cells: int
) -> np.ndarray:
    derivatives = np.zeros(n_cells, complex)
    weights = np.zeros(n_cells)
    np.add.at(derivatives, cells, terms[0])
    np.add.at(weights, cells, terms[1])
    return np.array([derivatives.real, derivatives.imag, weights])


def _total(partial_sums: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    if (first := next(partial_sums, None)) is not None:
        total = first.copy()
        for partial_sum in partial_sums:
            total += partial_sum
        yield _pack_arrays(sums=total)


def _pack_arrays(**arrays: np.ndarray) -> pa.RecordBatch:
    """Pack the arrays into one row of binary columns, which Spark transfers much faster than numeric arrays."""
    return pa.record_batch(
        {
            name: pa.array([array.tobytes()], pa.binary())
            for name, array in arrays.items()
        }
    )
