"""Executor-side LSTM and GRU forward and backward passes over one Arrow batch of sequences.

Sequences in a batch vary in length and must not be padded. They are sorted by descending length, so the
rows still active at any step form a prefix and can be processed with one matrix multiplication.

During training, adjacent rows share one state over their common prefix, and backpropagation sums
their gradients into that state.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PROBABILITY_CLIP = 1e-7

# Process rows in chunks of about this many steps to bound memory use and improve CPU cache locality.
_STEPS_PER_CHUNK = 8192
# Larger inputs are scaled down to this magnitude, which still saturates every gate but cannot overflow.
_MAX_ABS_INPUT = 1e150


class Weights(NamedTuple):
    """Gate parameters stacked along the first axis, plus the output layer parameters."""

    W: np.ndarray
    U: np.ndarray
    b: np.ndarray
    Wy: np.ndarray
    by: np.ndarray


class Sequences(NamedTuple):
    """Flattened variable-length sequences. Row ``i`` is ``steps[starts[i]:starts[i] + lengths[i]]``."""

    steps: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _logistic_in_place(x: np.ndarray, scale: float = 1.0) -> np.ndarray:
    """Compute ``scale * sigmoid(scale * x)`` in place using ``exp``, which costs about half as much as ``tanh``."""
    x *= -scale
    with np.errstate(over="ignore"):
        np.exp(x, out=x)
    x += 1
    return np.divide(scale, x, out=x)


def _tanh_in_place(x: np.ndarray) -> np.ndarray:
    return np.subtract(_logistic_in_place(x, 2.0), 1, out=x)


class Lstm:
    """LSTM cell with forget, input and output gates and a candidate. The state is ``(h, c)``."""

    gates = "fioc"
    state_parts = 2

    @staticmethod
    def forward(
        U: np.ndarray, input_proj: np.ndarray, state: tuple
    ) -> tuple[tuple, tuple]:
        h, c = state
        gates = h @ U.mT
        gates += input_proj
        (f, i, o), g = _logistic_in_place(gates[:3]), _tanh_in_place(gates[3])
        new_c = f * c + i * g
        tanh_c = _tanh_in_place(new_c.copy())
        return (o * tanh_c, new_c), (h, c, gates, tanh_c)

    @staticmethod
    def backward(
        U: np.ndarray, cache: tuple, d_state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, tuple]:
        h, c, gates, tanh_c = cache
        (f, i, o, g), (dh, dc) = gates, d_state
        dc = dc + dh * o * (1 - tanh_c**2)
        d_gates = 1 - gates
        for d_gate, factors in zip(
            d_gates, [(f, c, dc), (i, g, dc), (o, tanh_c, dh), (1 + g, i, dc)]
        ):
            for factor in factors:
                d_gate *= factor
        return d_gates, d_gates.mT @ h, ((d_gates @ U).sum(axis=0), dc * f)


class Gru:
    """GRU cell with update and reset gates and a candidate. The state is ``(h,)``."""

    gates = "zrn"
    state_parts = 1

    @staticmethod
    def forward(
        U: np.ndarray, input_proj: np.ndarray, state: tuple
    ) -> tuple[tuple, tuple]:
        (h,) = state
        z, r = sigmoid(input_proj[:2] + h @ U[:2].mT)
        n = np.tanh(input_proj[2] + (r * h) @ U[2].T)
        return (z * h + (1 - z) * n,), (h, z, r, n)

    @staticmethod
    def backward(
        U: np.ndarray, cache: tuple, d_state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, tuple]:
        h, z, r, n = cache
        (dh,) = d_state
        dn = dh * (1 - z) * (1 - n**2)
        d_reset_h = dn @ U[2]
        d_gates = np.stack(
            [dh * (h - n) * z * (1 - z), d_reset_h * h * r * (1 - r), dn]
        )
        dh = dh * z + d_reset_h * r + (d_gates[:2] @ U[:2]).sum(axis=0)
        return d_gates, d_gates.mT @ np.stack([h, h, r * h]), (dh,)


CELLS = {"lstm": Lstm, "gru": Gru}


def unpack_sequences(column: pa.Array, width: int) -> Sequences:
    """View an Arrow column of ``array<array<double>>`` as flat NumPy arrays."""
    steps = column.flatten()
    if (
        column.null_count
        or steps.null_count
        or (steps.value_lengths().to_numpy() != width).any()
    ):
        raise ValueError(
            f"x_seq must not be null, and each of its steps must have {width} values"
        )
    values = steps.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    max_abs = np.abs(values).max(initial=0)
    if not np.isfinite(max_abs):
        raise ValueError("x_seq must hold finite numbers only")
    if max_abs > _MAX_ABS_INPUT:
        values = values / np.maximum(
            np.abs(values).max(axis=1, keepdims=True) / _MAX_ABS_INPUT, 1
        )
    lengths = column.value_lengths().to_numpy().astype(np.int64)
    return Sequences(values, np.cumsum(lengths) - lengths, lengths)


def probabilities(cell: type, weights: Weights, batch: Sequences) -> np.ndarray:
    """Return the churn probability of each sequence. Duplicates, common with count features, are scored once."""
    batch, inverse = _distinct(batch)
    result = np.empty(len(batch.lengths))
    for chunk in _iter_chunks(batch):
        # BLAS uses a different summation order for a single row. Duplicate the longest row to avoid that
        # case, so identical sequences get exactly the same score in any batch.
        rows = np.concatenate([chunk[:1], chunk])
        result[rows] = _apply_output_layer(
            weights, _forward(cell, weights, batch, rows)
        )
    return result[inverse]


def loss_and_gradient(
    cell: type,
    weights: Weights,
    batch: Sequences,
    labels: np.ndarray,
    counts: np.ndarray,
) -> tuple[float, Weights]:
    """Return the clipped log loss and its gradient, each summed over rows weighted by ``counts``."""
    loss, (dW, dU, db, dWy, dby) = 0.0, map(np.zeros_like, weights)
    for rows in _iter_chunks(batch):
        h, tape = _forward_shared_prefixes(cell, weights, batch, rows)
        p = _apply_output_layer(weights, h)
        y = labels[rows]
        clipped = np.clip(p, PROBABILITY_CLIP, 1 - PROBABILITY_CLIP)
        loss -= counts[rows] @ np.log(np.where(y == 1, clipped, 1 - clipped))
        d_logit = counts[rows] * (p - y) * (clipped == p)
        dWy += d_logit @ h
        dby += d_logit.sum()
        d_state = np.zeros((cell.state_parts, 0, h.shape[1]))
        for x, cache, parents, ending_rows, state_ids in reversed(tape):
            if len(state_ids):
                d_next = d_state
                d_state = np.zeros((cell.state_parts, len(x), h.shape[1]))
                d_state[:, : d_next.shape[1]] = d_next
                d_state[0] += np.outer(
                    np.bincount(state_ids, d_logit[ending_rows], len(x)), weights.Wy
                )
            d_gates, d_recurrent, d_prev = cell.backward(weights.U, cache, d_state)
            d_state = (
                np.array(d_prev) if parents is None else _sum_by_index(parents, d_prev)
            )
            dW += d_gates.mT @ x
            dU += d_recurrent
            db += np.ones(len(x)) @ d_gates
    return loss, Weights(dW, dU, db, dWy, dby)


def _forward(
    cell: type, weights: Weights, batch: Sequences, rows: np.ndarray
) -> np.ndarray:
    """Return the final hidden states of ``rows``, which must be sorted by descending length."""
    starts = batch.starts[rows]
    lengths = batch.lengths[rows]
    final_h = np.zeros((len(rows), weights.U.shape[1]))
    state = (final_h.copy(),) * cell.state_parts
    for step in range(lengths[0]):
        n_active = np.count_nonzero(lengths > step)
        x = batch.steps[starts[:n_active] + step]
        input_proj = x @ weights.W.mT + weights.b[:, None]
        state, _ = cell.forward(
            weights.U, input_proj, tuple(part[:n_active] for part in state)
        )
        final_h[:n_active] = state[0]
    return final_h


def _forward_shared_prefixes(
    cell: type, weights: Weights, batch: Sequences, rows: np.ndarray
) -> tuple[np.ndarray, list[tuple]]:
    """Like :func:`_forward`, but share state over adjacent rows' common prefixes and record a backpropagation tape.

    For each step the tape holds the input, the cell's cached activations, the parent index of each state (``None`` if
    no states were shared), the rows that end at that step, and their state indices.
    """
    starts = batch.starts[rows]
    lengths = batch.lengths[rows]
    final_h = np.zeros((len(rows), weights.U.shape[1]))
    tape = []
    state = (np.zeros_like(final_h[:1]),) * cell.state_parts
    is_first = np.arange(len(rows)) == 0
    state_ids = np.zeros(len(rows), np.intp)
    active_counts = np.searchsorted(-lengths, -np.arange(lengths[0] + 1)).tolist()
    for step, (n_active, n_remaining) in enumerate(
        zip(active_counts, active_counts[1:])
    ):
        x, n_states, parents = (
            batch.steps.take(starts[:n_active] + step, axis=0),
            state_ids[n_active - 1] + 1,
            None,
        )
        if n_states < n_active:
            is_first[1:n_active] |= (x[1:] != x[:-1]).any(axis=1)
            first_idx = np.flatnonzero(is_first[:n_active])
            x, parents, state_ids = (
                x.take(first_idx, axis=0),
                state_ids[first_idx],
                np.cumsum(is_first[:n_active]) - 1,
            )
        prev_state = tuple(
            part[:n_states] if parents is None else part.take(parents, axis=0)
            for part in state
        )
        state, cache = cell.forward(
            weights.U, x @ weights.W.mT + weights.b[:, None], prev_state
        )
        ending_rows = slice(n_remaining, n_active)
        final_h[ending_rows] = state[0].take(state_ids[ending_rows], axis=0)
        tape.append((x, cache, parents, ending_rows, state_ids[ending_rows]))
    return final_h, tape


def _sum_by_index(indices: np.ndarray, state_parts: tuple) -> np.ndarray:
    """Sum the rows that share an index, separately for each state component."""
    width = state_parts[0].shape[1]
    flat_indices = (indices[:, None] * width + np.arange(width)).ravel()
    return np.array(
        [
            np.bincount(flat_indices, part.ravel()).reshape(-1, width)
            for part in state_parts
        ]
    )


def _apply_output_layer(weights: Weights, h: np.ndarray) -> np.ndarray:
    return sigmoid((h * weights.Wy).sum(axis=1) + weights.by)


def _iter_chunks(batch: Sequences) -> Iterator[np.ndarray]:
    order = np.argsort(-batch.lengths, kind="stable")
    chunk_ids = np.cumsum(batch.lengths[order]) // _STEPS_PER_CHUNK
    return filter(len, np.split(order, np.flatnonzero(np.diff(chunk_ids)) + 1))


def _distinct(batch: Sequences) -> tuple[Sequences, np.ndarray]:
    """Deduplicate the batch if its sequences all have the same length, and return it with the inverse indices."""
    if not batch.steps.size or np.ptp(batch.lengths):
        return batch, np.arange(len(batch.lengths))
    flat = batch.steps.reshape(len(batch.lengths), -1)
    _, unique_idx, inverse = np.unique(
        flat.view(f"V{flat.strides[0]}").ravel(), return_index=True, return_inverse=True
    )
    return (
        Sequences(batch.steps, batch.starts[unique_idx], batch.lengths[unique_idx]),
        inverse,
    )
