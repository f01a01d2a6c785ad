"""Tests for language identification."""

import math
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from stayput.llm import language, queries
from stayput.llm.language import NgramHasher, train_language_model
from stayput.session import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import (
    get_dirty_data_dir,
    read_table,
    collect_dicts,
    collect_sorted_tuples,
)

TRAINING_ROWS = [
    ("the cat sat", "en"),
    ("the cat sat", "en"),
    ("der Hund", "de"),
    (None, "de"),
    ("le chat", None),
]


def count_ngrams(text: str | None) -> Counter:
    padded = "".join(
        char if char.isalpha() else " " for char in f"  {(text or '').lower()}  "
    )
    ngrams = (
        padded[start : start + n]
        for n in (1, 2, 3)
        for start in range(len(padded) - n + 1)
    )
    return Counter(ngram for ngram in ngrams if ngram.strip())


def trained(spark, rows):
    return train_language_model(
        with_conflicting_columns(
            create_small_df(spark, rows, "text string, lang string")
        )
    )


def predict_languages(spark, model, texts):
    predictions_df = (
        documents(spark, texts)
        .select("doc_id", model.predict().alias("guess"))
        .select("doc_id", "guess.*")
    )
    return [row[1:] for row in collect_sorted_tuples(predictions_df)]


@pytest.mark.parametrize("stretch", [1, 5, 1000])
def test_hashed_counts_match_ngram_counts_for_any_chunk_size(monkeypatch, stretch):
    monkeypatch.setattr(language, "STRETCH_CHARACTERS", stretch)
    texts = ["Abab, ab!", "", "12", "größer 😀 als"]
    bucket_counts = [Counter() for _ in texts]
    for sparse_counts in NgramHasher().count(pa.array(texts)):
        for row, bucket, n in zip(*sparse_counts):
            bucket_counts[row][bucket] += n
    assert [sorted(counts.values()) for counts in bucket_counts] == [
        sorted(count_ngrams(text).values()) for text in texts
    ]


def test_scores_match_naive_bayes_posterior(spark):
    counts_by_lang = {
        lang: sum(
            (count_ngrams(text) for text, label in TRAINING_ROWS if label == lang),
            Counter(),
        )
        for lang in ("de", "en")
    }
    vocabulary = set(counts_by_lang["de"] + counts_by_lang["en"])

    def compute_expected_prediction(text):
        likelihoods = {
            lang: math.prod(
                ((counts[ngram] + 0.1) / (counts.total() + 0.1 * len(vocabulary))) ** n
                for ngram, n in count_ngrams(text).items()
                if ngram in vocabulary
            )
            for lang, counts in counts_by_lang.items()
        }
        best_lang = max(likelihoods, key=likelihoods.get)
        return best_lang, pytest.approx(
            likelihoods[best_lang] / sum(likelihoods.values()), rel=1e-4
        )

    texts = ["h", "at", "und", "e d", "zzz"]
    assert predict_languages(spark, trained(spark, TRAINING_ROWS), texts) == [
        compute_expected_prediction(text) for text in texts
    ]


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(spark):
    mostly_english_text = "der Hund " * 20_000 + "the cat sat " * 150_000
    *edge_case_predictions, long_text_prediction = predict_languages(
        spark, trained(spark, TRAINING_ROWS), [*EDGE_CASE_TEXTS, mostly_english_text]
    )
    assert edge_case_predictions[:4] == [("und", 0.0)] * 4 and {
        lang for lang, _ in edge_case_predictions[4:]
    } <= {"de", "en"}
    assert long_text_prediction == ("en", 1.0)


def test_ties_break_alphabetically_and_empty_model_returns_undetermined(spark):
    assert predict_languages(
        spark, trained(spark, [("aa", "y"), ("aa", "x")]), ["a"]
    ) == [("x", 0.5)]
    assert predict_languages(spark, trained(spark, []), ["words"]) == [("und", 0.0)]


def test_rejects_model_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_MODEL_BYTES", 1 << 20)
    with pytest.raises(ValueError, match="more than 1 languages"):
        trained(spark, TRAINING_ROWS)


def test_language_id_accuracy_on_held_out_documents(spark):
    docs_by_id = {
        doc["doc_id"]: doc for doc in read_table(get_dirty_data_dir(), "documents")
    }
    rows = collect_dicts(queries.language_id(spark, get_dirty_data_dir()))
    assert sorted(row["doc_id"] for row in rows) == sorted(docs_by_id)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1) for row in rows
    )
    held_out_pairs = [
        (row, docs_by_id[row["doc_id"]]) for row in rows if row["held_out"]
    ]
    is_correct = [
        row["lang_pred"] == doc["lang"]
        for row, doc in held_out_pairs
        if doc["lang"] and doc["text"]
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 0
