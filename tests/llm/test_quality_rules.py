"""Tests for the conditional random field (CRF) and document quality rules."""

from collections import Counter
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from stayput.llm import queries, starter_labels
from stayput.llm.chain_crf import ChainCrf
from stayput.llm.quality_rules import train_line_labeller
from stayput.session import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, split_words
from tests.support import (
    get_dirty_data_dir,
    read_table,
    collect_dicts,
    collect_sorted_tuples,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def plain_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    window_counts = Counter(windows)
    n_repeat_words = len(
        {
            start + offset
            for start, window in enumerate(windows)
            if window_counts[window] > 1
            for offset in range(8)
        }
    )
    n_symbols, base_failed = sum(map((text or "").count, "#*$%&|<>")), len(
        words
    ) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


@pytest.fixture(scope="module")
def labeller(spark):
    return train_line_labeller(starter_labels.generate_labelled_lines(spark))


def label_texts(spark, labeller, texts, *fields):
    verdicts_df = (
        documents(spark, texts)
        .select("doc_id", labeller.judge().alias("verdict"))
        .select("doc_id", "verdict.*")
    )
    return [row[1:] for row in collect_sorted_tuples(verdicts_df, "doc_id", *fields)]


@pytest.mark.parametrize("seed", range(10))
def test_crf_decoding_and_expectations_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    crf = ChainCrf(rng.normal(size=3), 2 * rng.normal(size=(2, 2)))
    chains = [rng.normal(size=(length, 3)) for length in (4, 1, 7)]
    best_labels = []
    marginals = []
    transition_counts = np.zeros((2, 2))
    for chain in chains:
        paths = np.array(list(product((0, 1), repeat=len(chain))))
        weights = np.exp(
            paths @ chain @ crf.weights
            + crf.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        best_labels.extend(paths[weights.argmax()])
        marginals.extend(weights @ paths / weights.sum())
        for path, probability in zip(paths, weights / weights.sum()):
            for transition in pairwise(path):
                transition_counts[transition] += probability
    features = np.vstack(chains)
    is_first = np.concatenate([np.arange(len(chain)) == 0 for chain in chains])
    assert crf.decode(features, is_first).tolist() == best_labels
    assert all(
        map(
            np.allclose,
            crf.expectations(features, is_first),
            (marginals, transition_counts),
        )
    )


def test_counts_match_reference_implementation(spark, labeller):
    parts = ["a ", "a ", "b ", "B\n", "\n", "a\r\n", "#<é> "]
    texts = [
        "".join(Random(seed).choices(parts[: 2 + seed % 6], k=seed))
        for seed in range(90)
    ]
    eight_gram = "1 2 3 4 5 6 7 8 "
    texts += [
        *EDGE_CASE_TEXTS,
        eight_gram,
        eight_gram,
        eight_gram * 2 + generate_text(0, 37),
        eight_gram * 2 + generate_text(0, 38),
    ]
    texts.append(generate_text(1, 200_000) + eight_gram * 3)
    assert label_texts(spark, labeller, texts, *COUNT_COLUMNS) == list(
        map(plain_counts, texts)
    )


def test_rejects_documents_with_low_content_share(spark, labeller):
    # The boilerplate and low-quality lines are synthetic test data.
    text = " ".join(generate_text(2, 60).split())
    menu = " | ".join(generate_text(3, 30).split())
    repetitive_text = " ".join(word for word in text.split()[:9] for _ in range(4))
    texts = [
        text,
        f"{menu}\n\n{text}\nAll rights reserved.",
        f"{menu}\n{text[:60]}",
        text.upper(),
        repetitive_text,
        None,
    ]
    assert label_texts(
        spark, labeller, texts, "base_failed", "kept", "boilerplate_lines"
    ) == [
        (False, True, []),
        (False, True, [0, 3]),
        (False, False, [0]),
        (False, False, [0]),
        (False, False, [0]),
        (True, False, []),
    ]


def test_all_lines_default_to_content_without_valid_labels(spark):
    rows = [("a\nb", [True]), ("a", None), (None, [True])]
    invalid_labels_df = create_small_df(
        spark, rows, "text string, boilerplate array<boolean>"
    )
    assert label_texts(
        spark, train_line_labeller(invalid_labels_df), ["A | B | C"], "content_share"
    ) == [(1.0,)]
    assert not train_line_labeller(invalid_labels_df.limit(0)).crf.weights.any()


def test_quality_verdicts_agree_with_held_out_labels(spark):
    texts_by_id = {
        doc["doc_id"]: doc["text"]
        for doc in read_table(get_dirty_data_dir(), "documents")
    }
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_dicts(queries.quality_verdicts(spark, get_dirty_data_dir()))
    }
    assert {
        doc_id: tuple(map(row.get, COUNT_COLUMNS)) for doc_id, row in rows_by_id.items()
    } == {doc_id: plain_counts(text) for doc_id, text in texts_by_id.items()}
    labels = [
        label
        for label in read_table(get_dirty_data_dir(), "labels")
        if label["quality"] is not None
    ]
    labelled_rows = [
        (label["quality"], rows_by_id[label["doc_id"]]) for label in labels
    ]
    is_correct = [
        row["kept"] == quality
        for quality, row in labelled_rows
        if not row["base_failed"]
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct) > 0
