"""A word-level language model: the probabilistic suffix tree of Ron, Singer and Tishby (1996).

A text is tokenized into its words, with A-Z lower-cased, followed by one end-of-text token. Each node of the tree is a
context of preceding tokens, and its parent is that context without its oldest token. Tokens and contexts are
identified by their 64-bit hashes.

The root predicts ``(count + 0.5) / (tokens + 0.5 * (distinct tokens + 1))``. Every other node discounts each
next-token count by one, and redistributes that probability mass according to its parent's distribution:

    P(token | node) = boost(node, token) + backoff(node) * P(token | parent)

Nodes, boosts and tokens all grow with the corpus, so they are stored in tables. Only the frequent entries are also
broadcast, along with a Bloom filter of all keys, which lets most tokens be scored map-side. Each chunk of texts looks
up its distinct unresolved keys in the tables once, and completes its scores from the results.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayput.llm.texts import (
    as_numpy,
    as_text,
    hash_strings,
    factorize,
    per_text,
    iter_chunk_slices,
    splitmix64,
    split_words,
)
from stayput.operators.lookup import lookup_join
from stayput.session import (
    checkpoint_rows,
    materialized,
    session_conf,
    create_small_df,
    temporary_folder,
)

ROOT = 0

# Broadcast the counts of tokens with at least this share of the corpus, and up to this many nodes and boosts, at about
# 16 bytes each. These limits shift work between map tasks and joins, and never affect a score.
BROADCAST_SHARE = 1e-6
MAX_BROADCAST_NODES = 500_000
MAX_BROADCAST_BOOSTS = 2_000_000

# Non-broadcast entries are looked up in buckets of about this size. The Bloom filter uses one byte per entry, capped at
# this many 8-byte words; a more saturated filter only causes more unnecessary lookups.
BUCKET_ENTRIES = 1_000_000
FILTER_WORDS = 1 << 23

# A context is hot, and pre-aggregated map-side, if it has this share of the corpus and would also fill half a bucket.
# All other occurrences are shuffled into buckets of about this many tokens. Neither setting affects the resulting tree.
HOT_SHARE = 2e-4
TOKENS_PER_BUCKET = 500_000

# A large model scores texts in rounds, so only one round's lookup requests and results are on disk at a time. Lower
# broadcast coverage means more rounds: each requests about this many entries per token of the whole input.
LOOKUP_RATIO_PER_ROUND = 0.25

_CHUNKS_PER_BLOCK = 4
_BATCHES_PER_BLOCK = 32
_FILTER_PART_WORDS = 1 << 15
_MIN_COMPRESSION_BLOCK_BYTES = 512

_LOW_FOOTPRINT_CONF = {
    # Each step is materialized, so its shuffle files can be deleted without waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Texts are processed in chunks anyway, and several copies of a batch are held during the round trip to Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4000000",
}

# Lets rows that are already partitioned by the task that wrote them be grouped by task and row without a shuffle.
_COPARTITION_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

# The first row of a chunk holds its lookup requests (``questions``) and the state needed to score its ``pending`` tokens.
_PARTIAL_SCORE_FIELDS = (
    "n_tokens long, n_known long, base_score double, score double, "
    "questions array<struct<bucket: long, keys: binary>>, pending array<binary>"
)
_ENTRY_BLOCK_FIELDS = "bucket long, keys binary, values binary"
_LOOKUP_RESULT_FIELDS = "row long, bucket long, values binary"
_REMAINING_SCORE_FIELDS = (
    "row long, more_n_known long, more_base_score double, more_score double"
)

# Next-token counts per context: one row per token seen more than once, and a null-token row for the ``n`` seen once.
# A context that is not yet ``retained`` still has to be compared with its parent, which is hot.
_NEXT_TOKEN_FIELDS = "node long, parent long, total long, kinds long, retained boolean, token long, n long"


@dataclass(frozen=True)
class SuffixTreeSettings:
    """Thresholds that determine which contexts become nodes.

    A context of up to ``depth`` tokens is a candidate if it precedes at least ``min_count`` tokens, regardless of
    corpus size. It is retained, with its suffixes, if its next-token distribution diverges from its parent's by at
    least ``min_divergence`` nats.
    """

    depth: int = 3
    min_count: int = 5
    min_divergence: float = 0.02

    def __post_init__(self):
        if self.depth < 1 or self.min_count < 2:
            raise ValueError("a tree needs depth >= 1 and min_count >= 2")


class _TokenBatch(NamedTuple):
    """The ordered tokens of a chunk of texts, as indices into ``hashes``, and their context keys by context length.

    ``before`` holds the token codes at lag 1, lag 2, and so on.
    """

    hashes: np.ndarray
    codes: np.ndarray
    owners: np.ndarray
    before: list[np.ndarray]
    contexts: list[np.ndarray]


class _BroadcastEntries(NamedTuple):
    """A model's broadcast entries, sorted by key, and the 64-bit ``words`` of the Bloom filter of all its keys."""

    keys: np.ndarray
    values: np.ndarray
    words: np.ndarray


@dataclass(frozen=True)
class SuffixTreeModel:
    """A trained suffix tree, stored as three tables.

    - ``nodes``: each retained ``node`` and the root, with its ``parent``, ``total`` occurrences and ``backoff``;
    - ``boosts``: the ``boost`` of each ``token`` that followed a ``node`` more than once, with the node's ``total``;
    - ``tokens``: each distinct training ``token`` with its count ``n``.
    """

    depth: int
    nodes: DataFrame
    boosts: DataFrame
    tokens: DataFrame
    train_tokens: int
    distinct_tokens: int

    def score(
        self,
        docs: DataFrame,
        keep: Sequence[str] = ("doc_id",),
        text: str = "text",
        broadcast_boosts: int = MAX_BROADCAST_BOOSTS,
        broadcast_nodes: int = MAX_BROADCAST_NODES,
    ) -> DataFrame:
        """Score every row of ``docs``, including those with null or duplicate ids. Return the ``keep`` columns and:

        - ``n_tokens``, of which ``n_known`` occur among the ``train_tokens`` training tokens;
        - ``base_score``, the text's log10 probability under the root (unigram) distribution;
        - ``score``, its log10 probability when each token is predicted by its longest retained context.

        A null or empty text consists of just the end-of-text token. A model trained on an empty corpus scores every
        text 0. Texts are never truncated, and other columns are ignored.
        """
        spark = docs.sparkSession
        normalizer = self.train_tokens + 0.5 * (self.distinct_tokens + 1)
        n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        with session_conf(spark, _LOW_FOOTPRINT_CONF):
            entries = _build_lookup_entries(self, broadcast_nodes, broadcast_boosts)
            infrequent = entries.filter("NOT frequent").select("key", "value", "total")
            n_entries, n_lookups = entries.selectExpr(
                "count(*)", "sum(n) FILTER (WHERE NOT frequent)"
            ).first()
            n_buckets = max(n_entries // BUCKET_ENTRIES, n_partitions)
            frequent = (
                entries.filter("frequent")
                .select("key", "value")
                .toArrow()
                .sort_by("key")
            )
            entries_bc = spark.sparkContext.broadcast(
                (
                    *map(as_numpy, frequent.columns),
                    _build_bloom_filter(entries, n_entries),
                )
            )
            codebook_bc = spark.sparkContext.broadcast(
                np.unique(as_numpy(frequent["value"]))
            )
            kernel = partial(
                _score_from_broadcast,
                self.depth,
                entries_bc,
                codebook_bc,
                normalizer,
                n_buckets,
            )
            score_struct = per_text(kernel, _PARTIAL_SCORE_FIELDS, text)
            entry_blocks = infrequent.mapInArrow(
                partial(_partition_entries, n_buckets), _ENTRY_BLOCK_FIELDS
            )

            n_rounds = _choose_num_rounds(
                n_entries - len(frequent), n_lookups, self.train_tokens
            )
            results = []
            if n_rounds > 1:
                entry_blocks = _materialize_by_bucket(entry_blocks, n_buckets)
            for round_index in range(n_rounds):
                texts = docs.filter(
                    F.pmod(F.xxhash64(text), F.lit(n_rounds)) == round_index
                )
                partial_scores = texts.select(
                    F.struct(*keep).alias("kept"), score_struct.alias("sums")
                ).select("kept", "sums.*")
                results.append(
                    _complete_partial_scores(
                        partial_scores,
                        entry_blocks,
                        n_buckets,
                        self.depth,
                        codebook_bc,
                        normalizer,
                    )
                )
        train_tokens = F.lit(self.train_tokens).cast("long").alias("train_tokens")
        scored = reduce(DataFrame.unionByName, results)
        return scored.select(
            "kept.*", "n_tokens", "n_known", train_tokens, "base_score", "score"
        )


def train_suffix_tree(
    docs: DataFrame,
    text: str = "text",
    growth: SuffixTreeSettings = SuffixTreeSettings(),
) -> SuffixTreeModel:
    """Train a model on every token of every row. One pass finds the hot contexts, and two more count next tokens.

    Null texts are treated as empty, and rows are not deduplicated.
    """
    with session_conf(docs.sparkSession, _LOW_FOOTPRINT_CONF):
        return _build_tree(docs.select(as_text(text).alias("text")), growth)


def _build_tree(texts: DataFrame, growth: SuffixTreeSettings) -> SuffixTreeModel:
    spark = texts.sparkSession
    paths = _find_hot_contexts(texts, growth.depth)
    hot_keys = np.array(list(paths), np.int64)
    hot_counts = materialized(
        texts.mapInArrow(
            partial(_count_next_tokens, hot_keys, growth.depth),
            "place int, token long, n long",
        )
        .groupBy("place", "token")
        .agg(F.sum("n").alias("n"))
    )
    tokens = materialized(hot_counts.filter("place = 0").drop("place"))
    train_tokens, distinct_tokens = tokens.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*")
    ).first()

    frequent_tokens = (
        tokens.filter(F.col("n") >= BROADCAST_SHARE * train_tokens)
        .toArrow()
        .sort_by([("n", "descending")])
    )
    vocabulary_bc = spark.sparkContext.broadcast(as_numpy(frequent_tokens["token"]))
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = _choose_num_buckets(texts, train_tokens)
    cold_counts = (
        texts.mapInArrow(
            partial(
                _partition_tokens, hot_keys, vocabulary_bc, growth.depth, n_buckets
            ),
            "bucket long, grams binary",
        )
        .repartition(n_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket: _count_bucket(hot_keys, vocabulary_bc.value, growth, bucket),
            _NEXT_TOKEN_FIELDS,
        )
    )
    next_tokens = materialized(
        _aggregate_hot_next_tokens(
            hot_counts, list(paths.values()), growth.min_count
        ).unionByName(cold_counts)
    )

    already_retained = next_tokens.filter("retained")
    candidates = next_tokens.filter("NOT retained")
    divergences = _estimate_kl_divergences(candidates, tokens, train_tokens)
    divergent_nodes = materialized(
        divergences.filter(F.col("divergence") >= growth.min_divergence).select(
            "node", "parent"
        )
    )
    hot_paths = create_small_df(
        spark, list(paths.items()), "parent long, path array<long>"
    )
    parents = divergent_nodes.select("parent").union(
        already_retained.filter("token IS NULL").select("parent")
    )
    suffixes = parents.join(F.broadcast(hot_paths), "parent").select(
        F.explode("path").alias("node")
    )
    selected_nodes = materialized(
        divergent_nodes.select("node").union(suffixes).distinct()
    )
    retained = already_retained.unionByName(
        materialized(lookup_join(candidates, selected_nodes, ["node"], "left_semi"))
    )

    root = create_small_df(
        spark,
        [(ROOT, None, train_tokens, 1.0)],
        "node long, parent long, total long, backoff double",
    )
    nodes = retained.filter("token IS NULL").selectExpr(
        "node", "parent", "total", "kinds / total AS backoff"
    )
    boosts = retained.filter("token IS NOT NULL").selectExpr(
        "node", "total", "token", "(n - 1) / total AS boost"
    )
    return SuffixTreeModel(
        growth.depth,
        nodes.unionByName(root),
        boosts,
        tokens,
        train_tokens,
        distinct_tokens,
    )


def _choose_num_buckets(texts: DataFrame, tokens: int) -> int:
    return max(
        tokens // TOKENS_PER_BUCKET,
        4 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )


def _find_hot_contexts(texts: DataFrame, depth: int) -> dict[int, list[int]]:
    """Return tree paths by key for the root and at most ``2 / HOT_SHARE`` contexts per length, including all hot ones.

    Each chunk emits the contexts whose local frequency is at least half of ``HOT_SHARE``. A context's unreported
    occurrences total less than that fraction of all tokens, so a hot context still reaches the other half.
    """
    share = HOT_SHARE / 2
    candidates = materialized(
        texts.mapInArrow(
            partial(_emit_hot_context_candidates, depth, share),
            "length long, key long, parent long, n long",
        )
        .groupBy("length", "key", "parent")
        .agg(F.sum("n").alias("n"))
    )
    n_tokens = candidates.filter("length = 0").agg(F.sum("n")).first()[0] or 0
    min_count = (
        max(share, 0.5 / _choose_num_buckets(texts, n_tokens) - share) * n_tokens
    )
    hot_contexts = sorted(
        candidates.filter((F.col("length") > 0) & (F.col("n") >= min_count)).collect()
    )
    paths = {ROOT: [ROOT]}
    for context in hot_contexts:
        paths[context.key] = [*paths[context.parent], context.key]
    return paths


def _aggregate_hot_next_tokens(
    counts: DataFrame, paths: Sequence[list[int]], min_count: int
) -> DataFrame:
    """Return ``_NEXT_TOKEN_FIELDS`` rows for the hot contexts, which ``counts`` identifies by index into ``paths``."""
    context_stats = (
        counts.filter("place > 0")
        .groupBy("place")
        .agg(F.sum("n"), F.count("*"), F.count_if(F.col("n") == 1))
    )
    candidates = [
        (
            index,
            paths[index][-1],
            paths[index][-2],
            total,
            n_distinct,
            False,
            None,
            n_singletons,
        )
        for index, total, n_distinct, n_singletons in context_stats.collect()
        if total >= min_count
    ]
    contexts = create_small_df(
        counts.sparkSession, candidates, f"place int, {_NEXT_TOKEN_FIELDS}"
    )
    repeated = counts.filter("n > 1").join(
        F.broadcast(contexts.drop("token", "n")), "place"
    )
    return contexts.unionByName(repeated, allowMissingColumns=True).drop("place")


def _estimate_kl_divergences(
    next_tokens: DataFrame, tokens: DataFrame, train_tokens: int
) -> DataFrame:
    """Return a leave-one-out estimate of each context's Kullback-Leibler divergence from its parent.

    With a large vocabulary, sampling noise alone makes every context diverge under the plug-in estimate. Here each
    occurrence is predicted from the others. A token seen once or twice then gets only backoff mass, so just the
    remaining tokens need the parent's count.
    """
    repeated = next_tokens.filter("token IS NOT NULL AND n > 2")
    root_counts = tokens.filter("n > 2").withColumns(
        {"node": F.lit(ROOT), "total": F.lit(train_tokens)}
    )
    parent_exprs = "node AS parent", "token", "(n - 1) / (total - 1) AS at_parent"
    parent_probs = repeated.selectExpr(*parent_exprs).unionByName(
        root_counts.selectExpr(*parent_exprs)
    )
    ratio = """CASE WHEN token IS NULL THEN greatest(kinds - 1, 1) WHEN n = 2 THEN kinds
                    ELSE kinds + (n - 2) / at_parent END / (total - 1)"""
    return (
        lookup_join(repeated, parent_probs, ["parent", "token"], "inner")
        .unionByName(
            next_tokens.filter("token IS NULL OR n = 2"), allowMissingColumns=True
        )
        .groupBy("node", "parent")
        .agg(F.expr(f"sum(n * ln({ratio})) / max(total)").alias("divergence"))
    )


def _top_counts_condition(rows: DataFrame, count: str, capacity: int) -> Column:
    """Return a predicate for up to ``capacity`` top rows by ``count``, taking whole log-scale bins (4 per doubling)."""
    count_bin = F.floor(F.log2(count) * 4)
    selected_bins = []
    for bin_id, bin_size in sorted(
        rows.groupBy(count_bin).count().collect(), reverse=True
    ):
        if (capacity := capacity - bin_size) < 0:
            break
        selected_bins.append(bin_id)
    return count_bin.isin(selected_bins)


def _build_lookup_entries(
    model: SuffixTreeModel, max_nodes: int, max_boosts: int
) -> DataFrame:
    """Return counts keyed by token, backoffs by node and boosts by ``node ^ token``, flagged ``frequent`` if broadcast.

    Each ``value`` is an integer divided by ``total``, and applies to ``n`` of the training tokens.
    """
    is_frequent = F.col("n") >= BROADCAST_SHARE * model.train_tokens
    nodes = model.nodes.filter(F.col("node") != ROOT).withColumn("n", F.col("total"))
    boosts = model.boosts.withColumn("n", F.expr("boost * total + 1"))
    return (
        model.tokens.select(
            "token",
            F.col("n").cast("double").alias("value"),
            F.lit(1),
            "n",
            is_frequent,
        )
        .union(
            nodes.select(
                "node",
                "backoff",
                "total",
                "n",
                _top_counts_condition(nodes, "n", max_nodes),
            )
        )
        .union(
            boosts.select(
                F.expr("node ^ token"),
                "boost",
                "total",
                "n",
                _top_counts_condition(boosts, "n", max_boosts),
            )
        )
        .toDF("key", "value", "total", "n", "frequent")
    )


def _choose_num_rounds(
    n_infrequent: int, n_lookups: float | None, train_tokens: int
) -> int:
    """Return the round count for ``n_infrequent`` non-broadcast entries, used ``n_lookups`` times by training tokens.

    A token has a fixed number of terms, so the result is bounded regardless of corpus size.
    """
    if n_infrequent <= BUCKET_ENTRIES:
        return 1
    return math.ceil(
        min(
            n_infrequent / BUCKET_ENTRIES,
            n_lookups / train_tokens / LOOKUP_RATIO_PER_ROUND,
        )
    )


def _materialize_by_bucket(entry_blocks: DataFrame, n_buckets: int) -> DataFrame:
    """Partition the entry blocks by bucket and checkpoint them, so they are not reshuffled in every round."""
    # Checkpointing an adaptive plan would lose its output partitioning.
    with session_conf(
        entry_blocks.sparkSession, {"spark.sql.adaptive.enabled": "false"}
    ):
        return checkpoint_rows(
            entry_blocks.repartition(n_buckets, "bucket").sortWithinPartitions("bucket")
        )


def _complete_partial_scores(
    partial_scores: DataFrame,
    entry_blocks: DataFrame,
    n_buckets: int,
    depth: int,
    codebook_bc: Broadcast,
    normalizer: float,
) -> DataFrame:
    """Resolve the lookup requests in ``partial_scores`` against ``entry_blocks``, and materialize the final scores.

    Only lookup requests and results are shuffled. Pending tokens stay in the files of the ``task`` that produced them.
    """
    spark = partial_scores.sparkSession
    task_id = F.shiftright("row", 33)
    with temporary_folder(spark) as temp_dir, session_conf(spark, _COPARTITION_CONF):
        partial_scores = partial_scores.withColumn(
            "row", F.monotonically_increasing_id()
        ).withColumn("task", task_id)
        partial_scores = materialized(
            partial_scores, f"{temp_dir}/begun", (n_buckets, "task")
        )
        by_bucket = (
            partial_scores.select("row", F.inline("questions"))
            .groupBy("bucket")
            .cogroup(entry_blocks.groupBy("bucket"))
        )
        lookup_results = materialized(
            by_bucket.applyInArrow(_resolve_lookup_requests, _LOOKUP_RESULT_FIELDS),
            f"{temp_dir}/answers",
        )
        pending = partial_scores.filter("pending IS NOT NULL").select(
            "task", "row", "pending"
        )
        by_chunk = pending.groupBy("task", "row").cogroup(
            lookup_results.withColumn("task", task_id).groupBy("task", "row")
        )
        remaining_scores = by_chunk.applyInArrow(
            lambda chunk, results: _score_pending_tokens(
                depth, codebook_bc, normalizer, chunk, results
            ),
            _REMAINING_SCORE_FIELDS,
        )
        total_columns = [
            (F.col(name) + F.coalesce(f"more_{name}", F.lit(0))).alias(name)
            for name in ("n_known", "base_score", "score")
        ]
        return materialized(
            partial_scores.join(remaining_scores, "row", "left").select(
                "kept", "n_tokens", *total_columns
            )
        )


def _bloom_positions(keys: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's Bloom filter word index and the mask of its two bits in that word."""
    return (keys >> 12 & 0xFFFFFFFF) * n_words >> 32, (1 << (keys & 63)) | (
        1 << (keys >> 6 & 63)
    )


def _build_bloom_filter(entries: DataFrame, n_entries: int) -> np.ndarray:
    """Build a Bloom filter of the keys as 64-bit words. Each segment receives only the bit positions in its range."""
    n_words = min(n_entries // 8 + 1, FILTER_WORDS)
    schema = "start long, words binary"

    def emit_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = zstandard.ZstdCompressor(1)
        for block in batched(filter(len, batches), _BATCHES_PER_BLOCK):
            keys = as_numpy(pa.Table.from_batches(block)["key"])
            # A position is a word index, followed by the twelve key bits that select the two bits to set in that word.
            positions = np.sort(_bloom_positions(keys, n_words)[0] << 12 | keys & 0xFFF)
            rows = [
                {
                    "start": segment * _FILTER_PART_WORDS,
                    "words": _pack_numbers(np.diff(positions[span], prepend=0), codec),
                }
                for segment, span in _bucket_slices(
                    (positions >> 12) // _FILTER_PART_WORDS
                )
            ]
            yield pa.RecordBatch.from_pylist(rows)

    def merge_segment(segment: pa.Table) -> pa.Table:
        start = segment["start"][0].as_py()
        codec = zstandard.ZstdDecompressor()
        segment_words = np.zeros(min(n_words - start, _FILTER_PART_WORDS), np.int64)
        for deltas in segment["words"]:
            positions = _unpack_numbers(deltas.as_py(), codec).astype(np.int64).cumsum()
            np.bitwise_or.at(
                segment_words,
                (positions >> 12) - start,
                _bloom_positions(positions, n_words)[1],
            )
        return pa.table({"start": [start], "words": [segment_words.tobytes()]})

    words = np.zeros(n_words, np.int64)
    segments = (
        entries.select("key")
        .mapInArrow(emit_positions, schema)
        .groupBy("start")
        .applyInArrow(merge_segment, schema)
        .toArrow()
    )
    for start, segment_bytes in zip(segments["start"].to_pylist(), segments["words"]):
        words[start : start + _FILTER_PART_WORDS] = np.frombuffer(
            segment_bytes.as_buffer(), np.int64
        )
    return words


def _tokenize(texts: pa.Array, depth: int) -> _TokenBatch:
    words = split_words(pc.ascii_lower(texts))
    # Words are never empty, so the empty string serves as both the end-of-text token and the start padding.
    hashes = np.append(hash_strings(words.vocabulary), hash_strings(pa.array([""])))
    lengths = words.per_text + 1
    text_indices = np.repeat(np.arange(len(texts)), lengths)
    codes = np.full(len(text_indices), len(hashes) - 1)
    codes[np.arange(len(words.codes)) + words.owners] = words.codes
    positions = (
        np.arange(len(text_indices)) - (np.cumsum(lengths) - lengths)[text_indices]
    )

    lagged_codes = [
        np.where(positions >= lag, np.roll(codes, lag), len(hashes) - 1)
        for lag in range(1, depth + 1)
    ]
    return _TokenBatch(
        hashes.view(np.int64),
        codes,
        text_indices,
        lagged_codes,
        _context_keys([hashes[lagged] for lagged in lagged_codes]),
    )


def _context_keys(lagged_hashes: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Compute the context keys for each context length from the token hashes at lag 1, lag 2, and so on."""
    contexts = [np.full(len(lagged_hashes[0]), ROOT, np.uint64)]
    for hashes in lagged_hashes:
        contexts.append(splitmix64(contexts[-1] + hashes.view(np.uint64)))
    return [keys.view(np.int64) for keys in contexts]


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[_TokenBatch]:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            yield _tokenize(batch["text"][chunk], depth)


def _traverse_levels(
    tokens: _TokenBatch, keys: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each level from the root, yield the indices of tokens whose context is in ``keys``, and its index there."""
    token_indices = np.arange(len(tokens.codes))
    for contexts in tokens.contexts:
        nodes = as_numpy(
            pc.index_in(pa.array(contexts[token_indices]), pa.array(keys)).fill_null(-1)
        ).astype(np.int64)
        token_indices = token_indices[nodes >= 0]
        yield token_indices, nodes[nodes >= 0]


def _emit_hot_context_candidates(
    depth: int, share: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tokens in _tokenize_batches(batches, depth):
        token_indices = np.arange(len(tokens.codes))
        for length, contexts in enumerate(tokens.contexts):
            context_codes = factorize(contexts[token_indices])
            counts = np.bincount(context_codes)
            is_frequent = counts >= share * len(tokens.codes)
            sample_indices = np.empty_like(counts)
            sample_indices[context_codes] = token_indices
            sample_indices = sample_indices[is_frequent]
            parents = tokens.contexts[max(length - 1, 0)][sample_indices]
            columns = [
                np.full(len(sample_indices), length),
                contexts[sample_indices],
                parents,
                counts[is_frequent],
            ]
            yield pa.record_batch(columns, ["length", "key", "parent", "n"])
            token_indices = token_indices[is_frequent[context_codes]]


def _count_next_tokens(
    keys: np.ndarray, depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tokens in _tokenize_batches(batches, depth):
        pair_keys = [
            tokens.codes[indices] * len(keys) + nodes
            for indices, nodes in _traverse_levels(tokens, keys)
        ]
        unique_pairs, counts = np.unique(np.concatenate(pair_keys), return_counts=True)
        codes, nodes = np.divmod(unique_pairs, len(keys))
        yield pa.record_batch(
            {
                "place": nodes.astype(np.int32),
                "token": tokens.hashes[codes],
                "n": counts,
            }
        )


def _partition_tokens(
    hot: np.ndarray,
    vocabulary_bc: Broadcast,
    depth: int,
    n_buckets: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pack each token and its preceding tokens as an n-gram, bucketed by its shortest context that is not hot.

    This co-locates all occurrences of that context, and of the longer contexts that end in it, in one bucket.
    """

    def extract_cold_ngrams(
        tokens: _TokenBatch,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        lengths = np.zeros(len(tokens.codes), np.int64)
        for indices, _ in _traverse_levels(tokens, hot):
            lengths[indices] += 1
        indices = np.flatnonzero(lengths <= depth)
        buckets = np.stack(tokens.contexts)[lengths[indices], indices] % n_buckets
        return (
            buckets,
            np.stack([tokens.codes, *tokens.before], dtype=np.int32).take(
                indices, axis=1
            ),
            tokens.hashes,
        )

    codec = zstandard.ZstdCompressor(1)
    for block in batched(
        map(extract_cold_ngrams, _tokenize_batches(batches, depth)), _CHUNKS_PER_BLOCK
    ):
        buckets, ngrams, hashes = zip(*block)
        ngrams = np.hstack(
            [
                codes + offset
                for codes, offset in zip(
                    ngrams, np.cumsum([0, *map(len, hashes)]).tolist()
                )
            ]
        )
        buckets, hashes = np.concatenate(buckets), np.concatenate(hashes)
        order, buckets, starts = _sort_by_bucket(buckets, n_buckets)
        ranks = (
            as_numpy(
                pc.index_in(pa.array(hashes), pa.array(vocabulary_bc.value)).fill_null(
                    -1
                )
            )
            + 1
        )
        bucket_ngrams = np.split(ngrams.take(order, axis=1), starts, 1)[1:]
        packed = [
            _pack_tokens(ranks[codes].ravel(), hashes[codes].ravel(), codec)
            for codes in bucket_ngrams
        ]
        yield pa.record_batch(
            {"bucket": buckets, "grams": pa.array(packed, pa.binary())}
        )


def _sort_by_bucket(
    buckets: np.ndarray, n_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort by bucket, the distinct buckets, and each bucket's start offset in sorted order."""
    order = np.argsort(buckets.astype(np.min_scalar_type(n_buckets)), kind="stable")
    starts = np.flatnonzero(np.diff(buckets[order], prepend=-1))
    return order, buckets[order[starts]], starts


def _to_byte_planes(numbers: np.ndarray, width: int = 4) -> bytes:
    """Split integers into ``width`` byte planes (all first bytes, then all second, ...) so small values compress well."""
    return (
        numbers.astype(f"<u{width}")
        .ravel()
        .view(np.uint8)
        .reshape(-1, width)
        .T.tobytes()
    )


def _from_byte_planes(planes: bytes, width: int = 4) -> np.ndarray:
    return (
        np.column_stack(list(np.frombuffer(planes, np.uint8).reshape(width, -1)))
        .ravel()
        .view(f"<u{width}")
    )


def _pack_numbers(numbers: np.ndarray, codec: zstandard.ZstdCompressor) -> bytes:
    """Compress non-negative integers as byte planes sized to the maximum. Long planes are entropy-coded separately."""
    width = np.min_scalar_type(numbers.max(initial=0)).itemsize
    planes = _to_byte_planes(numbers, width)
    block_size = max(numbers.shape[-1], _MIN_COMPRESSION_BLOCK_BYTES)
    compressor = codec.compressobj(len(planes))
    parts = [bytes([width])]
    for start in range(0, len(planes), block_size):
        parts += compressor.compress(
            planes[start : start + block_size]
        ), compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
    return b"".join([*parts, compressor.flush()])


def _unpack_numbers(packed: bytes, codec: zstandard.ZstdDecompressor) -> np.ndarray:
    return _from_byte_planes(codec.decompress(packed[1:]), packed[0])


def _pack_keys(keys: np.ndarray, codec: zstandard.ZstdCompressor) -> bytes:
    """Delta-encode and compress the top 16 bits of sorted keys, then append the remaining bits uncompressed."""
    key_parts = keys.astype("<i8").view("<u2").reshape(-1, 4)
    key_parts[1:, 3] -= key_parts[:-1, 3].copy()
    return (
        codec.compress(_to_byte_planes(key_parts[:, 3], 2))
        + key_parts[:, :3].T.copy().tobytes()
    )


def _unpack_keys(packed: bytes, codec: zstandard.ZstdDecompressor) -> np.ndarray:
    decompressor = codec.decompressobj()
    high_bits = _from_byte_planes(decompressor.decompress(packed), 2).cumsum(
        dtype="<u2"
    )
    return (
        np.column_stack(
            [*np.frombuffer(decompressor.unused_data, "<u2").reshape(3, -1), high_bits]
        )
        .ravel()
        .view("<i8")
    )


def _pack_tokens(
    ranks: np.ndarray, hashes: np.ndarray, codec: zstandard.ZstdCompressor
) -> bytes:
    """Encode frequent tokens as 1-based ranks in byte planes. Rank 0 is an escape for the next appended raw hash."""
    return (
        codec.compress(_to_byte_planes(ranks))
        + hashes[ranks == 0].astype("<i8").tobytes()
    )


def _unpack_tokens(
    packed: bytes, hashes_by_rank: np.ndarray, codec: zstandard.ZstdDecompressor
) -> np.ndarray:
    decompressor = codec.decompressobj()
    ranks = _from_byte_planes(decompressor.decompress(packed))
    hashes = hashes_by_rank[ranks]
    hashes[ranks == 0] = np.frombuffer(decompressor.unused_data, "<i8")
    return hashes


def _count_bucket(
    hot: np.ndarray,
    vocabulary: np.ndarray,
    growth: SuffixTreeSettings,
    bucket: pa.Table,
) -> pa.Table:
    """Return ``_NEXT_TOKEN_FIELDS`` rows for a bucket's non-hot contexts, pruning those that cannot become nodes."""
    hashes_by_rank = np.append(0, vocabulary)
    codec = zstandard.ZstdDecompressor()
    ngrams = [
        _unpack_tokens(packed, hashes_by_rank, codec).reshape(growth.depth + 1, -1)
        for packed in bucket["grams"].to_pylist()
    ]
    tokens, *lagged_hashes = np.hstack(ngrams)
    contexts = _context_keys(lagged_hashes)
    codes = factorize(tokens)
    token_indices = np.arange(len(tokens))
    parent_probs = np.full(len(tokens), np.nan)
    levels = []
    for length in range(1, growth.depth + 1):
        keys, nodes, totals = np.unique(
            contexts[length][token_indices], return_inverse=True, return_counts=True
        )
        is_hot = _is_in(keys, hot)
        is_candidate = ~is_hot & (totals >= growth.min_count)
        candidate_indices = token_indices[is_candidate[nodes]]
        pair_keys = nodes[is_candidate[nodes]] * len(tokens) + codes[candidate_indices]
        pair_keys, pair_codes, counts = np.unique(
            pair_keys, return_inverse=True, return_counts=True
        )
        pair_nodes = pair_keys // len(tokens)
        sample_indices = np.empty_like(pair_keys)
        sample_indices[pair_codes] = candidate_indices
        total = totals[pair_nodes]
        n_distinct = np.bincount(pair_nodes)[pair_nodes]
        n_singletons = np.bincount(pair_nodes, counts == 1)[pair_nodes]

        # Same estimate as _estimate_kl_divergences. NaN where it needs a hot parent's counts, which this bucket lacks.
        ratios = np.where(
            counts == 1, np.maximum(n_distinct - 1, 1), n_distinct
        ).astype(float)
        needs_parent = counts > 2
        ratios[needs_parent] += (counts[needs_parent] - 2) / parent_probs[
            sample_indices[needs_parent]
        ]
        divergences = (
            np.bincount(pair_nodes, counts * np.log(ratios / (total - 1)))[pair_nodes]
            / total
        )
        parent_probs[candidate_indices] = ((counts - 1) / (total - 1))[pair_codes]

        columns = {
            "node": keys[pair_nodes],
            "parent": contexts[length - 1][sample_indices],
            "total": total,
            "kinds": n_distinct,
        }
        levels.append(
            (
                columns,
                divergences,
                tokens[sample_indices],
                counts,
                n_singletons,
                np.diff(pair_nodes, prepend=-1) > 0,
            )
        )
        # A hot context also occurs in other buckets, so its local count cannot be used for pruning.
        token_indices = token_indices[(is_hot | is_candidate)[nodes]]

    tables, suffixes = [], np.empty(0, np.int64)
    for columns, divergences, next_tokens, counts, n_singletons, is_first in reversed(
        levels
    ):
        columns["retained"] = (divergences >= growth.min_divergence) | _is_in(
            columns["node"], suffixes
        )
        suffixes = columns["parent"][columns["retained"] & is_first]
        should_emit = columns["retained"] | np.isnan(divergences)
        tables.append(
            pa.table({**columns, "token": next_tokens, "n": counts}).filter(
                should_emit & (counts > 1)
            )
        )
        tables.append(
            pa.table({**columns, "n": n_singletons.astype(np.int64)}).filter(
                should_emit & is_first
            )
        )
    return pa.concat_tables(tables, promote_options="default").combine_chunks()


def _is_in(keys: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return as_numpy(pc.is_in(pa.array(keys), pa.array(value_set)))


def _lookup_sorted(
    keys: np.ndarray, values: np.ndarray, wanted: np.ndarray
) -> np.ndarray:
    """Binary-search the sorted ``keys`` for each ``wanted`` key and return its value, or 0 if it is missing."""
    if not len(keys):
        return np.zeros(len(wanted))
    indices = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[indices] == wanted, values[indices], 0)


def _lookup_broadcast(entries: _BroadcastEntries, keys: np.ndarray) -> np.ndarray:
    """Return each key's broadcast value, 0 if the Bloom filter rules it out, or NaN if it needs a table lookup."""
    word_indices, masks = _bloom_positions(keys, len(entries.words))
    hit_indices = np.flatnonzero(entries.words.take(word_indices) & masks == masks)
    values = np.zeros(len(keys))
    unique_keys, inverse = np.unique(keys[hit_indices], return_inverse=True)
    matches = _lookup_sorted(entries.keys, entries.values, unique_keys)
    values[hit_indices] = np.where(matches == 0, np.nan, matches)[inverse]
    return values


def _sum_scores(
    normalizer: float, owners: np.ndarray, terms: np.ndarray, n_texts: int
) -> list[np.ndarray]:
    """Aggregate ``n_known``, ``base_score`` and ``score`` per text over the given tokens.

    A token's ``terms`` are its count, then a backoff and a boost for each context, shortest first; 0 means absent.
    """
    probs = root_probs = (terms[0] + 0.5) / normalizer
    for backoff, boost in zip(terms[1::2], terms[2::2]):
        probs = np.where(backoff > 0, boost + backoff * probs, probs)
    sum_by_text = partial(np.bincount, owners, minlength=n_texts)
    return [
        sum_by_text(terms[0] > 0).astype(np.int64),
        sum_by_text(np.log10(root_probs)),
        sum_by_text(np.log10(probs)),
    ]


def _score_from_broadcast(
    depth: int,
    entries_bc: Broadcast,
    codebook_bc: Broadcast,
    normalizer: float,
    n_buckets: int,
    texts: pa.Array,
) -> tuple:
    """Return ``_PARTIAL_SCORE_FIELDS``: sums over the tokens the broadcast resolves, and lookup requests for the rest."""
    entries = _BroadcastEntries(*entries_bc.value)
    tokens = _tokenize(texts, depth)
    hashes = tokens.hashes[tokens.codes]
    indices = np.arange(len(tokens.codes))
    terms = np.zeros((1 + 2 * depth, len(indices)))
    terms[0] = _lookup_broadcast(entries, tokens.hashes)[tokens.codes]
    for contexts, backoff, boost in zip(tokens.contexts[1:], terms[1::2], terms[2::2]):
        backoff[indices] = _lookup_broadcast(entries, contexts[indices])
        indices = indices[backoff[indices] != 0]
        boost[indices] = _lookup_broadcast(entries, contexts[indices] ^ hashes[indices])

    is_pending = np.isnan(terms).any(axis=0)
    resolved = np.flatnonzero(~is_pending)
    pending = np.flatnonzero(is_pending)
    n_known, base_score, score = _sum_scores(
        normalizer, tokens.owners[resolved], terms.take(resolved, axis=1), len(texts)
    )
    text_indices = tokens.owners[pending]
    hashes = hashes[pending]
    terms = terms.take(pending, axis=1)
    keys = [hashes]
    is_unboosted = ~terms[2::2].any(axis=0)
    for contexts, backoff in zip(tokens.contexts[1:], terms[1::2]):
        keys += [contexts[pending], contexts[pending] ^ hashes]
        # Without boosts, a backoff is just a multiplier, so it can be applied before the lookup results arrive.
        is_factor = is_unboosted & (backoff > 0)
        score = score + np.bincount(
            text_indices[is_factor], np.log10(backoff[is_factor]), len(texts)
        )
        backoff[is_factor] = 0

    chunk_state = (
        _build_lookup_requests(
            text_indices, terms, np.stack(keys), codebook_bc.value, n_buckets
        )
        if len(text_indices)
        else (None, None)
    )
    padding = [None] * (len(texts) - 1)
    return (
        np.bincount(tokens.owners),
        n_known,
        base_score,
        score,
        *([value, *padding] for value in chunk_state),
    )


def _key_range_slices(keys: np.ndarray, n_buckets: int) -> Iterator[tuple[int, slice]]:
    """Range-partition sorted keys, returning each non-empty bucket with its slice of ``keys``."""
    return _bucket_slices(((keys >> 32) + (1 << 31)) * n_buckets >> 32)


def _bucket_slices(buckets: np.ndarray) -> Iterator[tuple[int, slice]]:
    starts = np.flatnonzero(np.diff(buckets, prepend=-1)).tolist()
    return zip(buckets[starts].tolist(), map(slice, starts, [*starts[1:], None]))


def _build_lookup_requests(
    owners: np.ndarray,
    terms: np.ndarray,
    keys: np.ndarray,
    codebook: np.ndarray,
    n_buckets: int,
) -> tuple[list[tuple], list[bytes]]:
    """Return the deduplicated keys of unresolved terms by bucket, and the state needed to reconstruct all terms.

    The state holds each text's token count, bitmasks of the known and requested terms, the delta-encoded indices of
    the known values in ``codebook`` (the sorted distinct broadcast values), and each term's index into the known
    values or the lookup results.
    """
    is_known = terms > 0
    is_requested = np.isnan(terms)
    codec = zstandard.ZstdCompressor(1)
    known_values, known_indices = np.unique(
        terms.take(np.flatnonzero(is_known)), return_inverse=True
    )
    requested_keys, result_indices = np.unique(
        keys.take(np.flatnonzero(is_requested)), return_inverse=True
    )
    requests = [
        (bucket, _pack_keys(requested_keys[span], codec))
        for bucket, span in _key_range_slices(requested_keys, n_buckets)
    ]

    masks = np.packbits([is_known, is_requested])
    deltas = np.diff(np.searchsorted(codebook, known_values), prepend=0)
    pending_state = np.bincount(owners), masks, deltas, known_indices, result_indices
    return requests, [_pack_numbers(numbers, codec) for numbers in pending_state]


def _partition_entries(
    n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack entries into per-bucket blocks. Each value is encoded as a numerator and denominator, both usually small."""
    codec = zstandard.ZstdCompressor(1)
    for block in batched(filter(len, batches), _BATCHES_PER_BLOCK):
        keys, values, totals = map(as_numpy, pa.Table.from_batches(block).columns)
        order = np.argsort(keys)
        keys, fractions = keys[order], np.stack(
            [np.rint(values * totals).astype(np.int64), totals]
        ).take(order, axis=1)
        rows = [
            {
                "bucket": bucket,
                "keys": _pack_keys(keys[span], codec),
                "values": _pack_numbers(fractions[:, span], codec),
            }
            for bucket, span in _key_range_slices(keys, n_buckets)
        ]
        yield pa.RecordBatch.from_pylist(rows)


def _resolve_lookup_requests(questions: pa.Table, entry_blocks: pa.Table) -> pa.Table:
    """Return the values for each chunk's lookup request to a bucket, in request order, with 0 for missing keys."""
    decompressor = zstandard.ZstdDecompressor()
    compressor = zstandard.ZstdCompressor(1)
    requested_keys, entry_keys = (
        pa.chunked_array(
            [
                _unpack_keys(packed, decompressor)
                for packed in table["keys"].to_pylist()
            ],
            pa.int64(),
        )
        for table in (questions, entry_blocks)
    )
    indices = as_numpy(
        pc.index_in(
            requested_keys.combine_chunks(), entry_keys.combine_chunks()
        ).fill_null(len(entry_keys))
    )
    fractions = np.hstack(
        [*_unpack_fractions(entry_blocks, decompressor), [[0], [1]]], dtype=np.int64
    )
    offsets = np.cumsum([0, *map(len, requested_keys.chunks)]).tolist()
    results = [
        _pack_numbers(fractions.take(indices[start:end], axis=1), compressor)
        for start, end in zip(offsets, offsets[1:])
    ]
    return (
        questions.select(["row", "bucket"])
        .append_column("values", pa.array(results, pa.binary()))
        .combine_chunks()
    )


def _unpack_fractions(
    rows: pa.Table, codec: zstandard.ZstdDecompressor
) -> list[np.ndarray]:
    """Decode each row's ``values`` into numerators and denominators."""
    return [
        _unpack_numbers(packed, codec).reshape(2, -1)
        for packed in rows["values"].to_pylist()
    ]


def _score_pending_tokens(
    depth: int,
    codebook_bc: Broadcast,
    normalizer: float,
    pending: pa.Table,
    lookup_results: pa.Table,
) -> pa.Table:
    """Return ``_REMAINING_SCORE_FIELDS`` for a chunk's texts, whose row ids are consecutive from its first row."""
    (chunk,), codec = pending.to_pylist(), zstandard.ZstdDecompressor()
    lengths, masks, deltas, known_indices, result_indices = (
        _unpack_numbers(packed, codec) for packed in chunk["pending"]
    )
    numerators, denominators = np.hstack(
        _unpack_fractions(lookup_results.sort_by("bucket"), codec)
    )
    text_indices = np.repeat(np.arange(len(lengths)), lengths)
    terms = np.zeros((1 + 2 * depth, len(text_indices)))
    is_known, is_requested = (
        np.unpackbits(masks, count=2 * terms.size).view(bool).reshape(2, -1)
    )
    terms.put(
        np.flatnonzero(is_known), codebook_bc.value[deltas.cumsum()].take(known_indices)
    )
    terms.put(
        np.flatnonzero(is_requested), (numerators / denominators).take(result_indices)
    )
    row_ids = chunk["row"] + np.arange(len(lengths))
    sums = _sum_scores(normalizer, text_indices, terms, len(lengths))
    return pa.table(
        [row_ids, *sums], ["row", "more_n_known", "more_base_score", "more_score"]
    )
