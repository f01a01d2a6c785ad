"""Batched cosine similarity routines that run on the executors."""

from functools import cache

import numpy as np
import pyarrow as pa

# Cosines that are equal when rounded to this many decimals count as tied.
TIE_DECIMALS = 9

# Queries and items per matrix multiplication, sized to fit the CPU caches.
_QUERY_CHUNK, _ITEM_CHUNK = 256, 512

# Above this fraction of non-zero query values, dense matrix multiplication is faster.
_SPARSE_DENSITY_THRESHOLD = 0.1


def unit_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of non-zero vectors of the same dimension to a matrix with L2-normalized rows."""
    vectors = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if np.ptp(vectors.value_lengths().to_numpy()):
        raise ValueError("all vectors must have the same length")
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def best_matches(
    queries: np.ndarray, items: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top ``k`` item indices and cosines. Expects unit vectors; ties go to the lower index."""
    items_f32 = items.astype(np.float32)
    chunks = np.array_split(queries, range(_QUERY_CHUNK, len(queries), _QUERY_CHUNK))
    indices, cosines = zip(*(_scan(chunk, items, items_f32, k) for chunk in chunks))
    return np.concatenate(indices), np.concatenate(cosines)


def best_positive_matches(
    queries: np.ndarray, items: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`best_matches`, but callers must drop non-positive cosines, which pad the unused slots.

    Sparse bag-of-words queries use an inverted index with one posting list per dimension, sorted by descending
    weight. The first ``k`` entries of a query's lists give a lower bound on its top ``k`` cosines. To reach it, an
    item needs a weight of at least ``bound / sum(query weights)`` in one list, so the rest of each list is pruned.
    """
    if (
        min(queries.min(), items.min()) < 0
        or np.count_nonzero(queries) > _SPARSE_DENSITY_THRESHOLD * queries.size
    ):
        return best_matches(queries, items, k)

    @cache
    def get_posting_list(dim: int) -> tuple[np.ndarray, np.ndarray]:
        item_ids = np.flatnonzero(items[:, dim])
        item_ids = item_ids[np.argsort(-items[item_ids, dim])]
        return item_ids, -items[item_ids, dim]

    indices = np.zeros((len(queries), k), np.int64)
    cosines = np.zeros((len(queries), k))
    for row, query in enumerate(queries):
        nonzero_dims = np.flatnonzero(query)
        weights, postings = query[nonzero_dims], list(
            map(get_posting_list, nonzero_dims.tolist())
        )
        seed_ids = np.unique(np.concatenate([item_ids[:k] for item_ids, _ in postings]))
        lower_bound = (
            np.sort(items[seed_ids[:, None], nonzero_dims] @ weights)[-k]
            if len(seed_ids) >= k
            else 0
        )
        min_weight = (lower_bound - 2 * 10**-TIE_DECIMALS) / weights.sum()
        candidates = np.unique(
            np.concatenate(
                [
                    item_ids[: neg_weights.searchsorted(-min_weight)]
                    for item_ids, neg_weights in postings
                ]
            )
        )
        scores = items[candidates[:, None], nonzero_dims] @ weights
        top_k = np.argsort(-np.rint(scores * 10**TIE_DECIMALS), kind="stable")[:k]
        indices[row, : len(top_k)], cosines[row, : len(top_k)] = (
            candidates[top_k],
            scores[top_k],
        )
    return indices, cosines


def _scan(
    queries: np.ndarray, items: np.ndarray, items_f32: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Scan the items in chunks, maintaining a running top ``k`` for each query.

    A float32 pass, allowing for worst-case rounding error, finds the queries whose results a chunk might improve.
    Only those are recomputed in float64 and re-ranked.
    """
    chunk_size = max(k, _ITEM_CHUNK)
    queries_f32 = queries.astype(np.float32)
    error_bound = (items.shape[1] + 2) * np.finfo(np.float32).eps
    initial_cosines = queries @ items[:chunk_size].T
    indices = _top_k_indices(initial_cosines, k)
    cosines = np.take_along_axis(initial_cosines, indices, axis=1)
    for start in range(chunk_size, len(items), chunk_size):
        approx_max = (items_f32[start : start + chunk_size] @ queries_f32.T).max(axis=0)
        rows = np.flatnonzero(approx_max > cosines[:, -1] - error_bound)
        merged = np.hstack(
            [cosines[rows], queries[rows] @ items[start : start + chunk_size].T]
        )
        columns = _top_k_indices(merged, k)
        previous_indices = np.take_along_axis(
            indices[rows], np.minimum(columns, k - 1), axis=1
        )
        indices[rows] = np.where(columns < k, previous_indices, start + columns - k)
        cosines[rows] = np.take_along_axis(merged, columns, axis=1)
    return indices, cosines


def _top_k_indices(cosines: np.ndarray, k: int) -> np.ndarray:
    rounded = np.rint(cosines * 10**TIE_DECIMALS)
    rows = np.arange(len(cosines))
    columns = []
    for _ in range(min(k, cosines.shape[1])):
        columns.append(rounded.argmax(axis=1))
        rounded[rows, columns[-1]] = -np.inf
    return np.stack(columns, axis=1)
