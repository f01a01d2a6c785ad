"""Language identification using multinomial naive Bayes over hashed character n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayput.llm.texts import as_numpy, as_text, per_text, iter_chunk_slices

UNDETERMINED = "und"
MAX_MODEL_BYTES = 256 << 20
MAX_HASH_BITS = 20
STRETCH_CHARACTERS = 1 << 17

# Memory threshold at which a training task flushes its partial counts to Spark.
TASK_COUNT_BYTES = 64 << 20


class SparseCounts(NamedTuple):
    """Sparse count matrix in coordinate (COO) format, with one row per text and one column per hash bucket."""

    rows: np.ndarray
    buckets: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class NgramHasher:
    """Hashes lowercased n-grams of 1 to ``longest`` characters into ``2 ** bits`` buckets.

    All non-letter characters map to the same separator, and n-grams containing only separators are skipped.
    """

    longest: int = 3
    bits: int = 18

    def __post_init__(self):
        if self.longest < 1 or not 1 <= self.bits <= MAX_HASH_BITS:
            raise ValueError(
                f"n-grams need a length of 1 or more and 1 to {MAX_HASH_BITS} hash bits"
            )

    def count(self, texts: pa.Array) -> Iterator[SparseCounts]:
        """Yield a partial n-gram count matrix for each chunk of characters. The matrices sum to the total counts."""
        lowercased = pc.utf8_lower(texts)
        padding = " " * self.longest
        characters = np.array([padding.join(["", *lowercased.to_pylist(), ""])]).view(
            "U1"
        )
        rows = np.repeat(
            np.arange(len(texts), dtype=np.uint32),
            as_numpy(pc.utf8_length(lowercased)) + len(padding),
        )
        for start in range(0, len(rows), STRETCH_CHARACTERS):
            stop = start + STRETCH_CHARACTERS
            yield self._count_stretch(
                characters[start : stop + len(padding)], rows[start:stop]
            )

    def _count_stretch(self, characters: np.ndarray, rows: np.ndarray) -> SparseCounts:
        """Count the n-grams that end in this chunk. The first ``longest`` characters are only left context."""
        has_letter = np.strings.isalpha(characters)
        letters = characters.view(np.uint32) * has_letter
        keys = []
        hashes = np.zeros_like(letters)
        chunk_slice = slice(self.longest, None)
        for _ in range(self.longest):
            hashes = (np.roll(hashes ^ (hashes >> 15), 1) + letters + 1) * np.uint32(
                0x9E3779B1
            )
            keys.append(
                (rows << self.bits | hashes[chunk_slice] >> (32 - self.bits))[
                    has_letter[chunk_slice]
                ]
            )
            has_letter = has_letter | np.roll(has_letter, 1)
        unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        return SparseCounts(
            *np.divmod(unique_keys.astype(np.int64), 1 << self.bits), counts
        )


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes language classifier.

    ``weights`` holds the languages, their log priors, and a log-likelihood matrix with one row per language.
    """

    hasher: NgramHasher
    weights: Broadcast

    def predict(self, text: Column | str = "text") -> Column:
        """Return a struct of ``lang_pred`` and its posterior probability ``score``, computed from the full text.

        The result is ``und`` with score 0 if the text is null, the text has no letters, or the model has no
        languages. Ties are broken by language name in ascending order.
        """
        return per_text(
            partial(_predict, self.hasher, self.weights),
            "lang_pred string, score double",
            text,
        )


def train_language_model(
    docs: DataFrame,
    text: str = "text",
    label: str = "lang",
    hasher: NgramHasher = NgramHasher(),
    smoothing: float = 0.1,
) -> LanguageModel:
    """Train a language classifier from n-gram counts. Null labels are ignored, and rows are not deduplicated.

    Counts are pre-aggregated within each task, so a dominant language does not skew the shuffle. The weight matrix
    scales with the number of languages, not documents, and must fit in ``MAX_MODEL_BYTES``.
    """
    labelled = docs.dropna(subset=label).select(
        docs[label].cast("string").alias("lang"), as_text(text).alias("text")
    )
    max_languages = MAX_MODEL_BYTES // (np.float32().nbytes << hasher.bits)
    doc_counts = dict(sorted(labelled.groupBy("lang").count().take(max_languages + 1)))
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages need fewer than {hasher.bits} hash bits"
        )

    ngram_counts = (
        labelled.mapInArrow(
            partial(_count_by_language, hasher), "lang string, bucket long, n long"
        )
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .groupBy("lang")
        .agg(
            F.collect_list(
                F.struct(F.col("bucket").cast("int"), F.col("n").cast("float"))
            ).alias("cells")
        )
        .toArrow()
    )
    languages = list(doc_counts)
    matrix = np.full((len(languages), 1 << hasher.bits), smoothing, np.float32)
    for language, bucket_counts in zip(
        ngram_counts["lang"].to_pylist(), ngram_counts["cells"]
    ):
        buckets, counts = map(as_numpy, bucket_counts.values.flatten())
        matrix[languages.index(language), buckets] += counts
    # Mask buckets unseen in training: they carry no evidence, and smoothing would make them favour the rarest language.
    seen_mask = (matrix > np.float32(smoothing)).any(axis=0)
    matrix /= np.maximum(
        matrix.sum(axis=1, keepdims=True, where=seen_mask, dtype=np.float64), smoothing
    )
    weights = (
        languages,
        np.log(list(doc_counts.values())),
        np.log(matrix, out=matrix) * seen_mask,
    )
    return LanguageModel(hasher, docs.sparkSession.sparkContext.broadcast(weights))


def _count_by_language(
    hasher: NgramHasher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}

    def flush_counts() -> Iterator[pa.RecordBatch]:
        while totals:
            language, counts = totals.popitem()
            buckets = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(buckets)),
                    "bucket": buckets,
                    "n": counts[buckets],
                }
            )

    for batch in batches:
        for chunk_slice in iter_chunk_slices(batch["text"]):
            labels = batch["lang"][chunk_slice]
            texts = batch["text"][chunk_slice]
            for language in pc.unique(labels).to_pylist():
                if language not in totals:
                    if len(totals) * (8 << hasher.bits) >= TASK_COUNT_BYTES:
                        yield from flush_counts()
                    totals[language] = np.zeros(1 << hasher.bits, np.int64)
                for sparse_counts in hasher.count(
                    texts.filter(pc.equal(labels, language))
                ):
                    np.add.at(
                        totals[language], sparse_counts.buckets, sparse_counts.counts
                    )
    yield from flush_counts()


def _predict(
    hasher: NgramHasher, weights: Broadcast, texts: pa.Array
) -> tuple[list[str], np.ndarray]:
    languages, log_priors, log_likelihoods = weights.value
    if not languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    log_joint, has_letter = np.tile(log_priors, (len(texts), 1)), np.zeros(
        len(texts), bool
    )
    for rows, buckets, counts in hasher.count(texts):
        log_joint += np.column_stack(
            [
                np.bincount(rows, counts * logp[buckets], len(texts))
                for logp in log_likelihoods
            ]
        )
        has_letter[rows] = True
    posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(axis=1)
    labels = [
        languages[i] if is_valid else UNDETERMINED
        for i, is_valid in zip(log_joint.argmax(axis=1), has_letter)
    ]
    return labels, posterior * has_letter
