"""Tests that winnowing finds the same matches as a brute-force sliding-window comparison."""

import re
from itertools import groupby
from random import Random

import pytest

from stayput.llm import decontamination, queries
from stayput.llm.decontamination import ContaminationRule, find_contamination
from stayput.llm.duckdb_sql import BENCHMARK_CONTAMINATION_SQL
from stayput.session import session_conf, create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    ascii_lower,
    documents,
    generate_text,
    run_sql,
    with_conflicting_columns,
)
from tests.support import (
    NO_BROADCAST,
    assert_tables_equal,
    get_dirty_data_dir,
    collect_dicts,
    collect_sorted_tuples,
)


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force_contamination(doc_id, text, items):
    doc_words = words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (key, words(item_text)) for key, item_text in items if words(item_text)
    ):
        window_size = min(13, len(item_words))
        windows = {
            tuple(item_words[start : start + window_size])
            for start in range(len(item_words) - window_size + 1)
        }
        for start in (
            start
            for start in range(len(doc_words))
            if tuple(doc_words[start : start + window_size]) in windows
        ):
            hit_positions.update(range(start, start + window_size))
            matched_ids.update([] if item_id is None else [str(item_id)])
    runs = [
        list(run)
        for is_hit, run in groupby(range(len(doc_words)), hit_positions.__contains__)
        if is_hit
    ]
    return {
        "doc_id": doc_id,
        "n_words": len(doc_words),
        "n_hit": len(hit_positions),
        "spans": [{"start": run[0], "end": run[-1] + 1} for run in runs],
        "items": sorted(matched_ids),
        "contaminated": bool(hit_positions)
        and 20 * len(hit_positions) >= len(doc_words),
    }


def benchmark(spark, items):
    return with_conflicting_columns(create_small_df(spark, items, SCHEMAS["benchmark"]))


@pytest.mark.parametrize(
    "gram, segment, settings", [(5, 512, {}), (2, 7, NO_BROADCAST)]
)
def test_matches_brute_force_across_item_lengths(
    spark, monkeypatch, gram, segment, settings
):
    monkeypatch.setattr(decontamination, "SEGMENT_WORDS", segment)
    rng = Random(gram)

    def sample_text(n, alphabet):
        return " ".join(rng.choices(alphabet, k=n))

    # A small vocabulary forces repeated k-grams and hash ties within a window.
    items = [(n, sample_text(n, "ab" if n > 7 else "abcdefg")) for n in range(1, 30)]
    items += [
        (100, "z " * 20),
        (100, "z " * 20),
        (None, "École 😀"),
        (101, None),
        (102, "?!"),
        (103, "ΟΔΟΣ"),
    ]
    texts = [
        sample_text(rng.randrange(60), alphabet)
        for alphabet in ("ab", "AB", "abcdefg")
        for _ in range(15)
    ]
    texts += [
        f"{sample_text(n % 9, 'uvw')}, {item_text.upper()}; {sample_text(n % 4, 'uvw')}"
        for n, item_text in items[:29]
    ]
    texts += [
        "z " * 12,
        "z " * 13,
        "y " + "z-" * 3000,
        "École, 😀",
        "école 😀",
        "οδος",
        *EDGE_CASE_TEXTS,
    ]
    texts, ids = [*texts, texts[0], texts[1], texts[2]], [
        *range(len(texts)),
        0,
        0,
        None,
    ]
    with session_conf(spark, settings):
        rule = ContaminationRule(gram=gram)
        actual = collect_dicts(
            find_contamination(
                documents(spark, texts, ids), benchmark(spark, items), rule=rule
            )
        )
    assert sorted(actual, key=str) == sorted(
        (brute_force_contamination(*row, items) for row in zip(ids, texts)), key=str
    )


def test_finds_trailing_match_and_applies_five_percent_threshold(spark):
    passage = " ".join(f"w{number}" for number in range(13))
    texts = [f"{generate_text(1, n)} {passage}" for n in (247, 248, 200_000)]
    result_df = find_contamination(
        documents(spark, texts), benchmark(spark, [(1, passage)])
    )
    assert collect_sorted_tuples(result_df, "doc_id", "n_hit", "contaminated") == [
        (0, 13, True),
        (1, 13, False),
        (2, 13, False),
    ]


def test_empty_benchmark_produces_no_matches(spark):
    result_df = find_contamination(
        documents(spark, ["some words", None]), benchmark(spark, [])
    )
    assert collect_sorted_tuples(result_df) == [
        (0, 2, 0, [], [], False),
        (1, 0, 0, [], [], False),
    ]


def test_benchmark_contamination_matches_reference_sql(spark):
    actual = queries.benchmark_contamination(spark, get_dirty_data_dir()).toArrow()
    assert_tables_equal(
        actual, run_sql(get_dirty_data_dir(), BENCHMARK_CONTAMINATION_SQL)
    )
    assert any(actual["contaminated"].to_pylist())


def test_handles_document_with_many_disjoint_matches(spark):
    benchmark_df = create_small_df(
        spark, [("short", "needle")], "item_id string, text string"
    )
    (row,) = find_contamination(
        documents(spark, ["needle hay " * 150_000]), benchmark_df
    ).collect()
    assert row.n_hit == 150_000 and row.spans == [
        (start, start + 1) for start in range(0, 300_000, 2)
    ]
