"""Tests for the suffix tree language model against a dictionary-based reference implementation."""

import math
import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from stayput.llm import queries, suffix_tree
from stayput.llm.suffix_tree import SuffixTreeSettings, train_suffix_tree
from stayput.session import materialized, session_conf
from tests.llm.corpus import EDGE_CASE_TEXTS, ascii_lower, documents, split_words
from tests.support import (
    NO_BROADCAST,
    assert_rows_equal,
    get_dirty_data_dir,
    get_physical_plan,
    read_table,
    collect_dicts,
    collect_sorted_tuples,
)

GROWTH_SETTINGS = SuffixTreeSettings(depth=3)
PHRASES = ["a x Left", "b x right", "p a x left again", "one", "two", "three", "É", "é"]
TRAINING_TEXTS = [
    " ".join(Random(seed).choices(PHRASES, k=12) + [f"rare{seed % 70}"])
    for seed in range(120)
] + EDGE_CASE_TEXTS


def tokenize(text):
    return [*split_words(ascii_lower(text)), ""]


def iter_token_contexts(text):
    padded = [""] * GROWTH_SETTINGS.depth + tokenize(text)
    for position in range(GROWTH_SETTINGS.depth, len(padded)):
        yield padded[position], [
            tuple(padded[position - length : position])
            for length in range(GROWTH_SETTINGS.depth + 1)
        ]


class ReferenceSuffixTree:
    def __init__(self, texts):
        self.after = defaultdict(Counter)
        for token, contexts in (
            pair for text in texts for pair in iter_token_contexts(text)
        ):
            for context in contexts:
                self.after[context][token] += 1
        min_count = GROWTH_SETTINGS.min_count
        candidates = [
            context
            for context, counts in self.after.items()
            if context and counts.total() >= min_count
        ]
        retained = [
            context
            for context in candidates
            if self.divergence(context) >= GROWTH_SETTINGS.min_divergence
        ]
        self.nodes = {
            (),
            *(context[start:] for context in retained for start in range(len(context))),
        }

    def divergence(self, context):
        counts = self.after[context]
        parent_counts = self.after[context[1:]]
        gain = 0
        for token, n in counts.items():
            leave_one_out = counts - Counter([token])
            ratio = len(leave_one_out) / leave_one_out.total()
            if leave_one_out[token] > 1:
                ratio += (
                    (leave_one_out[token] - 1)
                    / leave_one_out.total()
                    / ((parent_counts[token] - 1) / (parent_counts.total() - 1))
                )
            gain += n * math.log(ratio)
        return gain / counts.total()

    def probability(self, token, context):
        counts = self.after[context]
        if not context:
            return (counts[token] + 0.5) / (counts.total() + 0.5 * (len(counts) + 1))
        return (
            max(counts[token] - 1, 0)
            + len(counts) * self.probability(token, context[1:])
        ) / counts.total()

    def row(self, doc_id, text):
        unigram_counts = self.after[()]
        tokens = tokenize(text)
        longest_contexts = [
            max(self.nodes.intersection(contexts), key=len)
            for _, contexts in iter_token_contexts(text)
        ]
        base_score = sum(math.log10(self.probability(token, ())) for token in tokens)
        score = sum(map(math.log10, map(self.probability, tokens, longest_contexts)))
        return (
            doc_id,
            len(tokens),
            sum(token in unigram_counts for token in tokens),
            unigram_counts.total(),
            base_score,
            score,
        )


@pytest.fixture(scope="module")
def model(spark):
    return train_suffix_tree(documents(spark, TRAINING_TEXTS), growth=GROWTH_SETTINGS)


def test_retains_only_contexts_that_predict_better_than_their_suffix(model):
    reference = ReferenceSuffixTree(TRAINING_TEXTS)
    assert {("b", "x"), ("x",)} <= reference.nodes and (
        "p",
        "a",
        "x",
    ) not in reference.nodes
    assert model.nodes.count() == len(reference.nodes)
    for node in reference.nodes:
        assert sum(
            reference.probability(token, node)
            for token in [*reference.after[()], "unseen"]
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    "share, boosts, nodes",
    [
        (1, 0, 10_000),
        (0.001, 25, 10_000),
        (0, 10_000, 10_000),
        (0, 10_000, 0),
        (0.001, 25, 20),
    ],
)
def test_scores_are_independent_of_broadcast_limits(
    spark, model, monkeypatch, share, boosts, nodes
):
    monkeypatch.setattr(suffix_tree, "BROADCAST_SHARE", share)
    texts = [
        *TRAINING_TEXTS[-20:],
        "b x left never seen",
        "one",
        "one",
        "two",
        "a x " * 5000,
    ]
    doc_ids = [*range(20), None, 7, 7, 7, 8]
    with session_conf(spark, NO_BROADCAST):
        scored = collect_sorted_tuples(
            model.score(
                documents(spark, texts, doc_ids),
                broadcast_boosts=boosts,
                broadcast_nodes=nodes,
            )
        )
    assert_rows_equal(
        scored, list(map(ReferenceSuffixTree(TRAINING_TEXTS).row, doc_ids, texts))
    )


def test_learns_contexts_with_low_relative_frequency(spark):
    rare_texts = ["red old fox runs", "grey old fox sleeps"]
    texts = [
        *rare_texts * GROWTH_SETTINGS.min_count,
        "one two three " * 50_000,
        *TRAINING_TEXTS,
    ]
    reference = ReferenceSuffixTree(texts)
    assert ("red", "old", "fox") in reference.nodes
    model = train_suffix_tree(documents(spark, texts))
    eval_texts = [*rare_texts, *TRAINING_TEXTS]
    assert_rows_equal(
        collect_sorted_tuples(model.score(documents(spark, eval_texts))),
        [reference.row(*doc) for doc in enumerate(eval_texts)],
    )
    assert model.nodes.count() == len(reference.nodes)


@pytest.mark.parametrize("hot_share", [0.05, 3])
def test_scores_are_independent_of_skew_bloom_filter_saturation_and_lookup_rounds(
    spark, monkeypatch, hot_share
):
    monkeypatch.setattr(suffix_tree, "HOT_SHARE", hot_share)
    monkeypatch.setattr(suffix_tree, "FILTER_WORDS", 1)
    monkeypatch.setattr(suffix_tree, "BUCKET_ENTRIES", 50)
    reference = ReferenceSuffixTree(TRAINING_TEXTS)
    docs_df = documents(spark, TRAINING_TEXTS)
    model = train_suffix_tree(docs_df)
    assert model.nodes.count() == len(reference.nodes)
    scored = collect_sorted_tuples(
        model.score(docs_df, broadcast_boosts=0, broadcast_nodes=0)
    )
    assert_rows_equal(
        scored, [reference.row(*doc) for doc in enumerate(TRAINING_TEXTS)]
    )


def test_scoring_without_broadcast_does_not_materialize_per_token_rows(
    spark, model, monkeypatch
):
    row_counts = []

    def materialized_spy(*args):
        df = materialized(*args)
        row_counts.append(df.count())
        return df

    monkeypatch.setattr(suffix_tree, "materialized", materialized_spy)
    texts = ["a x left one two " * 2000, "b x right", "a x left " * 150_000, "three"]
    scored = collect_sorted_tuples(
        model.score(
            documents(spark, texts).coalesce(1), broadcast_boosts=0, broadcast_nodes=0
        )
    )
    assert max(row_counts) < 100
    reference = ReferenceSuffixTree(TRAINING_TEXTS)
    assert_rows_equal(
        [row for row in scored if row[0] != 2],
        [reference.row(doc_id, texts[doc_id]) for doc_id in (0, 1, 3)],
    )


def test_lookup_rounds_do_not_shuffle_model_or_pending_tokens(
    spark, model, monkeypatch
):
    plans = []

    def materialized_spy(df, *args):
        plans.extend(get_physical_plan(df).split("FlatMapCoGroupsInArrow")[1:])
        return materialized(df, *args)

    monkeypatch.setattr(suffix_tree, "materialized", materialized_spy)
    monkeypatch.setattr(suffix_tree, "BUCKET_ENTRIES", model.boosts.count())
    scored = collect_sorted_tuples(
        model.score(
            documents(spark, TRAINING_TEXTS), broadcast_boosts=0, broadcast_nodes=0
        )
    )
    assert len(plans) > 2 and {
        plan.count("Exchange hashpartitioning") for plan in plans
    } == {1}
    reference = ReferenceSuffixTree(TRAINING_TEXTS)
    assert_rows_equal(
        scored, [reference.row(*doc) for doc in enumerate(TRAINING_TEXTS)]
    )


def test_round_count_scales_with_lookups_per_token():
    num_tokens = 10**10
    for lookups_per_token in (0.1, 0.6, 2, 7):
        num_rounds = suffix_tree._choose_num_rounds(
            num_tokens // 10, lookups_per_token * num_tokens, num_tokens
        )
        assert (
            num_rounds - 1
            < lookups_per_token / suffix_tree.LOOKUP_RATIO_PER_ROUND
            <= num_rounds
        )


def test_lookup_encoding_is_lossless_and_compact():
    rng = np.random.default_rng(0)
    keys = np.unique(
        np.append(rng.integers(-(2**63), 2**63, 60_000), [-(2**63), 0, 2**63 - 1])
    )
    totals = np.append(rng.integers(5, 50, len(keys) - 1), 10**12)
    values = rng.integers(1, totals) / totals
    is_stored = keys % 5 != 0
    entries = pa.record_batch({"key": keys, "value": values, "total": totals}).filter(
        is_stored
    )
    bucketed_entries = pa.Table.from_batches(
        suffix_tree._partition_entries(7, iter([entries]))
    )
    unresolved = np.full((1, len(keys)), np.nan)
    requests, _ = suffix_tree._build_lookup_requests(
        np.zeros(len(keys), int), unresolved, keys[None], np.empty(0), 7
    )
    responses = pa.concat_tables(
        suffix_tree._resolve_lookup_requests(
            pa.table({"row": [0], "bucket": [bucket], "keys": [packed_keys]}),
            bucketed_entries[bucket : bucket + 1],
        )
        for bucket, packed_keys in requests
    )
    actual = np.divide(
        *np.hstack(
            suffix_tree._unpack_fractions(responses, zstandard.ZstdDecompressor())
        )
    )
    assert np.array_equal(actual, values * is_stored)
    assert sum(len(packed_keys) for _, packed_keys in requests) + responses[
        "values"
    ].nbytes < 8.5 * len(keys)


def test_partitioned_bloom_filter_sets_exactly_the_expected_bits(spark, monkeypatch):
    monkeypatch.setattr(suffix_tree, "_FILTER_PART_WORDS", 64)
    entries_df = spark.range(5000).selectExpr("xxhash64(id) AS key")
    bloom_filter = suffix_tree._build_bloom_filter(entries_df, 5000)
    expected = np.zeros_like(bloom_filter)
    np.bitwise_or.at(
        expected,
        *suffix_tree._bloom_positions(
            entries_df.toArrow()["key"].to_numpy(), len(bloom_filter)
        ),
    )
    assert np.array_equal(bloom_filter, expected)


def test_model_trained_on_empty_corpus_scores_zero(spark):
    model = train_suffix_tree(documents(spark, []))
    assert collect_sorted_tuples(model.score(documents(spark, ["two words"]))) == [
        (0, 3, 0, 0, 0.0, 0.0)
    ]


def test_outperforms_unigram_baseline_on_held_out_documents(spark):
    tokens_by_doc = {
        doc["doc_id"]: tokenize(doc["text"])
        for doc in read_table(get_dirty_data_dir(), "documents")
    }
    counts = Counter(
        token
        for doc_id, tokens in tokens_by_doc.items()
        if zlib.crc32(b"%d" % doc_id) % 5 != 1
        for token in tokens
    )
    total = counts.total()
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    rows = collect_dicts(queries.language_model_scores(spark, get_dirty_data_dir()))
    assert len(rows) == len(tokens_by_doc)
    for row in rows:
        token_counts = [counts[token] for token in tokens_by_doc[row["doc_id"]]]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (
            len(token_counts),
            sum(map(bool, token_counts)),
            total,
        )
        assert row["base_score"] == pytest.approx(
            sum(math.log10((n + 0.5) / smoothed_total) for n in token_counts)
        )
    assert sum(row["score"] - row["base_score"] for row in rows if row["held_out"]) > 0
