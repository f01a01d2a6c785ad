"""Tests for temperature-based source weights and sampling by block permutation."""

import math
from collections import Counter, defaultdict

import pytest

from stayput.llm import queries
from stayput.llm.mixing import MixPolicy, mix_sources, source_weights
from stayput.session import session_conf, create_small_df
from tests.llm.corpus import with_conflicting_columns, split_words
from tests.support import (
    NO_BROADCAST,
    get_dirty_data_dir,
    read_table,
    collect_dicts,
    collect_sorted_tuples,
)

TOKEN_COUNTS = {"web": 90_000, "books": 9_000, "code": 1_000}


def weights(spark, **policy_kwargs):
    token_counts_df = create_small_df(
        spark, [*TOKEN_COUNTS.items(), ("empty", 0)], "source string, tokens long"
    )
    return {
        row["source"]: row
        for row in collect_dicts(
            source_weights(token_counts_df, MixPolicy(**policy_kwargs))
        )
    }


def test_exponent_is_lowered_to_reach_target_entropy(spark):
    rows_by_source = weights(spark, target_entropy=1.0, max_epochs=100)
    raw_weights = {
        source: tokens ** rows_by_source[source]["exponent"]
        for source, tokens in TOKEN_COUNTS.items()
    }
    assert {
        source: row["weight"] for source, row in rows_by_source.items()
    } == pytest.approx(
        {
            source: weight / sum(raw_weights.values())
            for source, weight in raw_weights.items()
        }
    )
    assert -sum(
        row["weight"] * math.log2(row["weight"]) for row in rows_by_source.values()
    ) == pytest.approx(1.0)


def test_max_epochs_caps_upsampling(spark):
    assert weights(spark, target_entropy=1.5, max_epochs=2.5)["code"]["budget"] == 2_500


def test_unreachable_entropy_is_clamped_and_infeasible_budget_raises(spark):
    assert weights(spark, target_entropy=0.1)["web"]["exponent"] == 1
    assert weights(spark, target_entropy=9, max_epochs=100)["web"][
        "weight"
    ] == pytest.approx(1 / 3)
    with pytest.raises(ValueError, match="more than 4.0 epochs"):
        weights(spark, token_budget=400_001)


def test_each_source_fills_its_budget_with_whole_epochs_and_blocks(spark):
    sources = ["web"] * 900 + ["books"] * 80 + [None] * 20
    rows = [
        (doc_id, "w " * (1 + doc_id % 19), source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [
        (1000, None, "books"),
        (1001, "", "silent"),
        (None, "w w", "books"),
        rows[950],
    ]
    docs_df = with_conflicting_columns(
        create_small_df(spark, rows, "doc_id long, text string, source string")
    )
    policy = MixPolicy(token_budget=6_000, block_documents=8)
    mixed_table = mix_sources(docs_df, policy).toArrow()
    samples_by_source = defaultdict(list)
    for row in mixed_table.to_pylist():
        assert row["ticket"] == row["document"] == "mine"
        samples_by_source[row["source"]].append(row)

    assert set(samples_by_source) == {"web", "books", None} and sum(
        samples[0]["weight"] for samples in samples_by_source.values()
    ) == pytest.approx(1)
    for samples in samples_by_source.values():
        assert (
            abs(sum(row["n_tokens"] for row in samples) - 6_000 * samples[0]["weight"])
            <= 10
        )
    sample_counts = Counter(row["doc_id"] for row in samples_by_source[None])
    assert (
        len(sample_counts) == 20
        and 2 <= min(sample_counts.values())
        and max(sample_counts.values()) - min(sample_counts.values()) <= 1
    )
    assert (
        len({row["doc_id"] for row in samples_by_source["web"]})
        == len(samples_by_source["web"])
        < 900
    )
    assert (
        len({row["block"] for row in samples_by_source["web"]})
        < len(samples_by_source["web"]) / 6
    )
    sorted_books = sorted(samples_by_source["books"], key=lambda row: row["position"])
    first_epoch_blocks, second_epoch_blocks = (
        [*dict.fromkeys(row["block"] for row in sorted_books if row["epoch"] == epoch)]
        for epoch in (0, 1)
    )
    assert (
        second_epoch_blocks
        and first_epoch_blocks[: len(second_epoch_blocks)] != second_epoch_blocks
    )

    with session_conf(spark, NO_BROADCAST):
        rerun_df = mix_sources(
            docs_df.repartition(5).selectExpr("*", "map('a', 1) AS `odd.name`"), policy
        )
        assert collect_sorted_tuples(
            rerun_df, "doc_id", "epoch"
        ) == collect_sorted_tuples(mixed_table, "doc_id", "epoch")


def test_source_mix_rebalances_sources_and_preserves_corpus_size(spark):
    tokens_before, tokens_after = Counter(), Counter()
    for doc in read_table(get_dirty_data_dir(), "documents"):
        tokens_before[doc["source"]] += len(split_words(doc["text"]))
    for source, n_tokens in collect_sorted_tuples(
        queries.source_mix(spark, get_dirty_data_dir()), "source", "n_tokens"
    ):
        tokens_after[source] += n_tokens
    assert tokens_after.total() == pytest.approx(tokens_before.total(), rel=0.02)
    assert min(tokens_before.values()) < min(tokens_after.values()) and max(
        tokens_after.values()
    ) < max(tokens_before.values())
