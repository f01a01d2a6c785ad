"""Quality classifier based on random-indexing word vectors (Kanerva, Kristoferson and Holst, 2000).

Each word has two terms, its spelling and its shape, and each term is hashed to a row of an embedding table. Spellings
that collide in one of the ``spelling_rows`` share a vector. Each row has a sparse random *index vector* and a
*context vector*, which is the sum of its neighbours' index vectors over the whole corpus.
A document is represented by its pooled word vectors, which a two-layer network maps to a calibrated probability.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayput.llm.adam import minimize
from stayput.llm.texts import (
    as_numpy,
    as_text,
    hash_strings,
    per_text,
    iter_chunk_slices,
    splitmix64,
    split_words,
)
from stayput.session import materialized

# The broadcast vectors use 192 bytes per row: 51 MB by default, 202 MB at most. Per-task partial sums use twice that.
SPELLING_ROWS = 1 << 18
MAX_SPELLING_ROWS = 1 << 20
SHAPE_ROWS = 1 << 10
BLOCK_ROWS = 256
DIMENSIONS, INDEX_NON_ZEROS = 48, 4
N_FEATURES = 2 * DIMENSIONS + 3

MAX_EXAMPLES = 500_000
BATCH_ROWS, RATE, WEIGHT_DECAY = 256, 0.005, 1e-3
CALIBRATE_ONE_IN = 5
TEMPERATURES = np.geomspace(0.25, 16, 121)

# Word shapes map lowercase letters and non-ASCII bytes to "a", uppercase letters to "A", and digits to "0".
_LOWERCASE_BYTES = ascii_lowercase.encode() + bytes(range(128, 256))
_SHAPE_OF_BYTE = bytes.maketrans(
    _LOWERCASE_BYTES + ascii_uppercase.encode() + digits.encode(),
    b"a" * len(_LOWERCASE_BYTES) + b"A" * 26 + b"0" * 10,
)


@dataclass(frozen=True)
class ClassifierSettings:
    """Hyperparameters for the quality classifier.

    Training uses at most ``max_examples`` labelled documents, a fifth of which are held out for temperature scaling.
    Words are hashed into ``spelling_rows`` vectors, so increase it for larger vocabularies.
    """

    max_examples: int = 20_000
    hidden_units: int = 32
    steps: int = 800
    seed: int = 0
    spelling_rows: int = SPELLING_ROWS

    def __post_init__(self):
        if not 1 <= self.spelling_rows <= MAX_SPELLING_ROWS:
            raise ValueError(f"spelling_rows must be from 1 to {MAX_SPELLING_ROWS}")
        if not 1 <= self.max_examples <= MAX_EXAMPLES:
            raise ValueError(f"max_examples must be from 1 to {MAX_EXAMPLES}")


class Network(NamedTuple):
    """Feed-forward network with standardised inputs, one hidden layer, and logits divided by ``temperature``."""

    mean: np.ndarray
    deviation: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return (
            _forward_pass((features - self.mean) / self.deviation, *self.layers)[1]
            / self.temperature
        )


@dataclass(frozen=True)
class QualityClassifier:
    """Trained network and its broadcast word vectors (spelling rows followed by shape rows)."""

    vectors: Broadcast
    network: Network

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability of label 1, computed from the full text independently of other rows and columns.

        Null or blank text is scored as the zero vector.
        """
        return per_text(
            partial(_score, self.vectors, self.network), "score double", text
        )["score"]


def learn_word_vectors(
    docs: DataFrame,
    text: str = "text",
    settings: ClassifierSettings = ClassifierSettings(),
) -> np.ndarray:
    """Learn the embedding table from ``docs``. Each row is the normalised sum of its unit index and context vectors.

    Each task pre-aggregates into one table and emits it in compressed blocks, so frequent words and duplicate
    documents add no rows to the shuffle.
    """
    n_rows = settings.spelling_rows + SHAPE_ROWS
    blocks = (
        docs.select(as_text(text).alias("text"))
        .mapInArrow(partial(_sum_contexts, n_rows), "start long, sums binary")
        .groupBy("start")
        .applyInArrow(_merge_block, "start long, vectors binary")
        .toArrow()
    )
    blocks_by_start = dict(zip(blocks["start"].to_pylist(), blocks["vectors"]))
    vectors = np.zeros((n_rows, DIMENSIONS), np.float32)
    for start in range(0, n_rows, BLOCK_ROWS):
        block = vectors[start : start + BLOCK_ROWS]
        if start in blocks_by_start:
            block[:] = np.frombuffer(
                blocks_by_start[start].as_py(), np.float32
            ).reshape(block.shape)
        else:
            block[:] = _block_vectors(start, np.zeros(block.shape))
    return vectors


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    id_column: str = "doc_id",
    text: str = "text",
    settings: ClassifierSettings = ClassifierSettings(),
) -> QualityClassifier:
    """Learn word vectors from all ``docs``, then train the network on labelled documents sampled by id hash.

    Null ids and labels other than 0 or 1 are ignored, and examples are deduplicated. If there are no training
    examples, every score is 0.5.
    """
    vectors = docs.sparkSession.sparkContext.broadcast(
        learn_word_vectors(docs, text, settings)
    )
    sort_keys = F.xxhash64(F.lit(settings.seed), "id"), "label"
    labels_df = labels.select(
        labels[id_column].alias("id"), labels[label].cast("double").alias("label")
    )
    sampled_labels = (
        labels_df.filter("id IS NOT NULL AND label IN (0, 1)")
        .distinct()
        .orderBy(*sort_keys)
        .limit(settings.max_examples)
    )
    pooled_features = per_text(
        partial(_feature_lists, vectors), "features array<float>", "text"
    )["features"]
    examples = materialized(
        docs.select(docs[id_column].alias("id"), docs[text].alias("text"))
        .join(F.broadcast(sampled_labels), "id")
        .select("id", "label", pooled_features.alias("features"))
        .distinct()
    )
    sample = (
        examples.orderBy(*sort_keys, "features").limit(settings.max_examples).toArrow()
    )
    features = as_numpy(pc.list_flatten(sample["features"])).reshape(-1, N_FEATURES)
    return QualityClassifier(
        vectors, fit_network(features, as_numpy(sample["label"]), settings)
    )


def fit_network(
    features: np.ndarray, labels: np.ndarray, settings: ClassifierSettings
) -> Network:
    """Fit the network by minimising log loss on 80% of the rows, then calibrate its temperature on the rest."""
    rng = np.random.default_rng(settings.seed)
    n_in = features.shape[1]
    n_hidden = settings.hidden_units
    init_params = [
        rng.normal(0, n_in**-0.5, (n_in, n_hidden)),
        np.zeros(n_hidden),
        np.zeros(n_hidden),
        np.zeros(1),
    ]
    if not len(labels):
        return Network(np.zeros(n_in), np.ones(n_in), init_params)
    is_holdout = np.arange(len(labels)) % CALIBRATE_ONE_IN == CALIBRATE_ONE_IN - 1
    mean = features.mean(axis=0)
    std = features.std(axis=0) + 1e-3
    inputs = (features[~is_holdout] - mean) / std
    targets = labels[~is_holdout]

    def compute_gradients(
        w_hidden: np.ndarray, b_hidden: np.ndarray, w_out: np.ndarray, b_out: np.ndarray
    ) -> tuple:
        batch_indices = rng.integers(len(targets), size=BATCH_ROWS)
        activations, log_odds = _forward_pass(
            inputs[batch_indices], w_hidden, b_hidden, w_out, b_out
        )
        output_grad = (_sigmoid(log_odds) - targets[batch_indices]) / BATCH_ROWS
        hidden_grad = np.outer(output_grad, w_out) * (1 - activations**2)
        return (
            inputs[batch_indices].T @ hidden_grad + WEIGHT_DECAY * w_hidden,
            hidden_grad.sum(axis=0),
            output_grad @ activations + WEIGHT_DECAY * w_out,
            output_grad.sum(keepdims=True),
        )

    network = Network(
        mean, std, minimize(compute_gradients, init_params, settings.steps, RATE)
    )
    return network._replace(
        temperature=best_temperature(
            network.log_odds(features[is_holdout]), labels[is_holdout]
        )
    )


def best_temperature(log_odds: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss.

    Platt's label smoothing prevents a degenerate result when every row is classified correctly.
    """
    if not len(labels):
        return 1.0
    n_positives = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positives + 1) / (n_positives + 2),
        1 / (len(labels) - n_positives + 2),
    )
    losses = [
        np.mean(np.logaddexp(0, log_odds / t) - targets * log_odds / t)
        for t in TEMPERATURES
    ]
    return float(TEMPERATURES[np.argmin(losses)])


def _index_vectors(rows: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Return the sparse index vectors as one (dimension per row, sign) pair for each non-zero component."""
    indices = (
        splitmix64(
            (rows * INDEX_NON_ZEROS + np.arange(INDEX_NON_ZEROS)[:, None]).astype(
                np.uint64
            )
        )
        % DIMENSIONS
    )
    return [
        (dimensions.astype(np.int64), (-1) ** i) for i, dimensions in enumerate(indices)
    ]


def _term_rows(vocabulary: pa.Array, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's spelling row and shape row in the embedding table.

    A word's shape consists of the character classes of its first byte and last three bytes.
    """
    words = vocabulary.cast(pa.large_binary())
    lengths = as_numpy(pc.binary_length(words))
    char_classes = np.frombuffer(
        b"".join([b" ", *as_numpy(words), b" "]).translate(_SHAPE_OF_BYTE), np.uint8
    )
    word_ends = np.cumsum(lengths)
    shapes = char_classes[word_ends - lengths + 1].astype(np.uint64)
    for offset in range(3):
        shapes = (
            shapes << 8
            | char_classes[np.where(offset < lengths, word_ends - offset, 0)]
        )
    spelling_rows = n_rows - SHAPE_ROWS
    spellings = hash_strings(words) % spelling_rows
    return spellings.astype(np.int64), spelling_rows + (
        splitmix64(shapes) % SHAPE_ROWS
    ).astype(np.int64)


def _sum_contexts(
    n_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros((n_rows, DIMENSIONS), np.int64)
    index_vectors = _index_vectors(np.arange(n_rows))
    for batch in batches:
        for chunk_slice in iter_chunk_slices(batch["text"]):
            words = split_words(batch["text"][chunk_slice])
            bigram_starts = np.flatnonzero(np.diff(words.owners) == 0)
            for rows in _term_rows(words.vocabulary, n_rows):
                bigrams = (
                    rows[words.codes[bigram_starts]] * n_rows
                    + rows[words.codes[bigram_starts + 1]]
                )
                bigrams, counts = np.unique(bigrams, return_counts=True)
                left, right = np.divmod(bigrams, n_rows)
                for dimensions, sign in index_vectors:
                    np.add.at(
                        sums.reshape(-1),
                        left * DIMENSIONS + dimensions[right],
                        sign * counts,
                    )
                    np.add.at(
                        sums.reshape(-1),
                        right * DIMENSIONS + dimensions[left],
                        sign * counts,
                    )
    compress = zstandard.ZstdCompressor(1).compress
    for start in range(0, n_rows, BLOCK_ROWS):
        if (block := sums[start : start + BLOCK_ROWS]).any():
            yield pa.record_batch(
                {"start": [start], "sums": [compress(block.tobytes())]}
            )


def _merge_block(partial_sums: pa.Table) -> pa.Table:
    start = partial_sums["start"][0].as_py()
    decompress = zstandard.ZstdDecompressor().decompress
    contexts = sum(
        np.frombuffer(decompress(compressed.as_py()), np.int64)
        for compressed in partial_sums["sums"]
    )
    return pa.table(
        {
            "start": [start],
            "vectors": [
                _block_vectors(start, contexts.reshape(-1, DIMENSIONS)).tobytes()
            ],
        }
    )


def _block_vectors(start: int, contexts: np.ndarray) -> np.ndarray:
    index_vectors = np.zeros(contexts.shape)
    row_offsets = np.arange(len(contexts))
    for dimensions, sign in _index_vectors(start + row_offsets):
        index_vectors[row_offsets, dimensions] += sign
    return _l2_normalize(_l2_normalize(index_vectors) + _l2_normalize(contexts)).astype(
        np.float32
    )


def _pool_features(vectors: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Return each text's mean spelling vector, mean shape vector, and three features that mean pooling loses.

    These are the concentration of words in a few spelling rows, the rate of consecutive repeated words, and the log
    word count.
    """
    words = split_words(texts)
    features = np.zeros((len(texts), N_FEATURES), np.float32)
    n_words = np.maximum(words.per_text, 1)
    n_rows = len(vectors)
    for term, term_rows in enumerate(_term_rows(words.vocabulary, n_rows)):
        keys, counts = np.unique(
            words.owners * n_rows + term_rows[words.codes], return_counts=True
        )
        text_indices, rows = np.divmod(keys, n_rows)
        term_freqs = (counts / n_words[text_indices]).astype(np.float32)
        bounds = np.searchsorted(text_indices, np.arange(len(texts) + 1)).tolist()
        for means, start, stop in zip(
            features[:, term * DIMENSIONS : (term + 1) * DIMENSIONS], bounds, bounds[1:]
        ):
            means[:] = term_freqs[start:stop] @ vectors[rows[start:stop]]
        if term == 0:
            features[:, -3] = np.sqrt(
                np.bincount(text_indices, term_freqs * (counts - 1), len(texts))
                / n_words
            )
    repeats_previous = (np.diff(words.codes) == 0) & (np.diff(words.owners) == 0)
    features[:, -2] = (
        np.bincount(words.owners[1:][repeats_previous], minlength=len(texts)) / n_words
    )
    features[:, -1] = np.log1p(words.per_text)
    return features


def _feature_lists(vectors: Broadcast, texts: pa.Array) -> tuple[list[np.ndarray]]:
    return (list(_pool_features(vectors.value, texts)),)


def _score(vectors: Broadcast, network: Network, texts: pa.Array) -> tuple[np.ndarray]:
    return (_sigmoid(network.log_odds(_pool_features(vectors.value, texts))),)


def _forward_pass(
    inputs: np.ndarray,
    w_hidden: np.ndarray,
    b_hidden: np.ndarray,
    w_out: np.ndarray,
    b_out: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    activations = np.tanh(inputs @ w_hidden + b_hidden)
    return activations, activations @ w_out + b_out


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
