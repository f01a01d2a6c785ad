"""Tests for random-indexing word vectors, the classifier network and its calibration."""

import numpy as np
import pyarrow as pa
import pytest

from stayput.llm import queries
from stayput.llm.quality_classifier import (
    MAX_SPELLING_ROWS,
    SHAPE_ROWS,
    SPELLING_ROWS,
    ClassifierSettings,
    best_temperature,
    fit_network,
    learn_word_vectors,
    train_quality_classifier,
)
from stayput.llm.texts import hash_strings
from stayput.session import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_data_dir, read_table, collect_dicts, collect_sorted_tuples


def scores(spark, classifier, texts):
    return [
        score
        for _, score in collect_sorted_tuples(
            documents(spark, texts).select("doc_id", classifier.score().alias("p"))
        )
    ]


def create_labels_df(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "doc_id long, quality int")
    )


def test_words_with_same_context_get_similar_vectors_regardless_of_partitioning(spark):
    docs_df = documents(
        spark, ["the cat sleeps", "the dog sleeps", "per cent rise", None] * 3
    )
    vectors = learn_word_vectors(docs_df)
    cat, dog, cent = vectors[
        hash_strings(pa.array(["cat", "dog", "cent"])) % SPELLING_ROWS
    ]
    assert cat @ dog > cat @ cent + 0.2
    assert np.array_equal(vectors, learn_word_vectors(docs_df.coalesce(1)))


def test_default_table_size_separates_words_that_collide_in_small_table(spark):
    words = np.array([f"word{number}" for number in range(1000)])
    hashes = hash_strings(pa.array(words))
    small_table_size = 1 << 14
    colliding_pair = np.argwhere(
        np.triu(hashes[:, None] % small_table_size == hashes % small_table_size, 1)
    )[0]
    docs_df = documents(
        spark,
        [
            f"the {words[colliding_pair[0]]} sleeps",
            f"per {words[colliding_pair[1]]} rise",
        ],
    )
    first_vector, second_vector = learn_word_vectors(docs_df)[
        hashes[colliding_pair] % SPELLING_ROWS
    ]
    assert first_vector @ second_vector < 0.5
    assert (
        len(
            learn_word_vectors(docs_df, settings=ClassifierSettings(spelling_rows=1000))
        )
        == 1000 + SHAPE_ROWS
    )
    with pytest.raises(ValueError, match="spelling_rows"):
        ClassifierSettings(spelling_rows=MAX_SPELLING_ROWS + 1)


def test_hidden_layer_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).normal(size=(1500, 2))
    labels = (points[:, 0] * points[:, 1] > 0).astype(float)
    network = fit_network(points[:1000], labels[:1000], ClassifierSettings())
    assert ((network.log_odds(points[1000:]) > 0) == labels[1000:]).mean() > 0.9


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    log_odds = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(log_odds)) < 1 / (1 + np.exp(-log_odds))).astype(float)
    assert best_temperature(3 * log_odds, labels) == pytest.approx(3, rel=0.08)


def test_ignores_invalid_labels_and_scores_edge_case_texts(spark):
    # Deliberately corrupt even-numbered documents to create low-quality examples.
    texts = [
        generate_text(seed) if seed % 2 else generate_text(seed).replace(" ", "$$$ ")
        for seed in range(64)
    ]
    labels = [(seed, seed % 2) for seed in range(60)] + [
        (1, 1),
        (None, 0),
        (3, None),
        (5, 7),
        (999, 0),
    ]
    docs_df = documents(spark, [*texts[:60], texts[0], None], [*range(60), 0, None])
    classifier = train_quality_classifier(
        docs_df,
        create_labels_df(spark, labels),
        settings=ClassifierSettings(max_examples=50),
    )
    text_with_corrupt_suffix = (
        f"{generate_text(0, 2000)} {generate_text(1, 200_000).replace(' ', '$$$ ')}"
    )
    assert [
        score > 0.5
        for score in scores(spark, classifier, [*texts[60:], text_with_corrupt_suffix])
    ] == [0, 1, 0, 1, 0]
    edge_case_scores = scores(spark, classifier, EDGE_CASE_TEXTS)
    assert all(0 <= score <= 1 for score in edge_case_scores) and edge_case_scores[
        0
    ] == pytest.approx(edge_case_scores[1])


def test_scores_default_to_one_half_without_training_examples(spark):
    classifier = train_quality_classifier(
        documents(spark, ["a b"]), create_labels_df(spark, [])
    )
    assert scores(spark, classifier, ["a b", None]) == [0.5, 0.5]


def test_per_class_recall_on_held_out_labels(spark):
    data_dir = get_data_dir("sf0.01")
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_dicts(queries.quality_scores(spark, data_dir))
    }
    assert len(rows_by_id) == len(read_table(data_dir, "documents"))
    labelled_rows = [
        (label["quality"], rows_by_id[label["doc_id"]])
        for label in read_table(data_dir, "labels")
    ]
    for quality in (0, 1):
        is_correct = [
            row["predicted"] == quality
            for label, row in labelled_rows
            if row["held_out"] and label == quality
        ]
        assert sum(is_correct) >= 0.85 * len(is_correct) > 0
