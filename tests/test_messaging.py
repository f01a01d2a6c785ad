"""Tests for passage chunking, retrieval, message rendering and guardrails. All texts and names are synthetic."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from stayput.functions.risk import explanation_factors, strongest_factor
from stayput.messaging import duckdb_sql, queries
from stayput.messaging.compose import write_messages
from stayput.messaging.guardrails import Guardrails, check_logged_messages
from stayput.messaging.index import VectorIndex
from stayput.messaging.passages import split_into_passages, lexical_encoder
from stayput.operators.similarity import best_matches, best_positive_matches
from stayput.session import get_shared_dir, create_small_df
from stayput.sources.files import Folder
from stayput.warehouse import Warehouse
from tests.support import (
    get_data_dir,
    get_dirty_data_dir,
    create_source_df,
    read_table,
    run_sql,
    collect_sorted_tuples,
    utc,
)


def test_long_document_is_chunked_without_losing_words(spark):
    words = [f"w {i}" for i in range(3001)]
    bodies = [" \t" + " \r\n".join(words) + "\n", " \n", "", None]
    documents_df = create_source_df(
        spark,
        "help_docs",
        [{"doc_id": doc_id, "body": body} for doc_id, body in enumerate(bodies)],
    )
    assert collect_sorted_tuples(
        split_into_passages(documents_df), "doc_id", "passage_no", "passage"
    ) == [(0, i, " ".join(words[30 * i : 30 * i + 30])) for i in range(101)]


def test_lexical_encoder_counts_hashed_tokens(spark):
    cases = {"Cancel, cancel 해지2 ÉK!": ["cancel", "cancel", "해지2"], "?!": []}
    cases[" ".join(map(str, range(900)))] = range(900)
    embeddings = dict(
        collect_sorted_tuples(
            lexical_encoder(
                create_small_df(spark, [(text,) for text in cases], "text string"),
                "text",
            )
        )
    )
    for text, tokens in cases.items():
        buckets = [hashlib.md5(str(token).encode()).digest()[0] for token in tokens]
        assert embeddings[text] == [buckets.count(bucket) for bucket in range(256)]


def test_corpus_embed_accepts_custom_encoder(spark):
    def encode_length(df, text_col):
        return df.withColumn("embedding", F.array(F.length(text_col)))

    passages = collect_sorted_tuples(
        queries.corpus_embed(spark, get_data_dir("sf0.001"), encode_length),
        "passage",
        "embedding",
    )
    assert passages and all(
        embedding == [len(passage)] for passage, embedding in passages
    )


def test_approximate_index_has_high_recall(spark):
    vectors = {
        row["doc_id"]: np.array(row["embedding"])
        for row in read_table(get_dirty_data_dir(), "help_docs")
    }
    exact_matches = collect_sorted_tuples(
        run_sql(get_dirty_data_dir(), duckdb_sql.VECTOR_TOPK_SQL)
    )
    approx_matches = collect_sorted_tuples(
        queries.vector_topk_approx(spark, get_dirty_data_dir())
    )
    assert [row[:2] for row in approx_matches] == [row[:2] for row in exact_matches]
    assert len(
        {(question_id, doc_id) for question_id, _, doc_id, _ in approx_matches}
    ) == len(approx_matches)
    for question_id, _, doc_id, cosine in approx_matches:
        a, b = vectors[question_id], vectors[doc_id]
        assert cosine == pytest.approx(a @ b / np.sqrt((a @ a) * (b @ b)), abs=1e-12)
    kth_cosines = {question_id: cosine for question_id, _, _, cosine in exact_matches}
    assert (
        np.mean(
            [
                cosine >= kth_cosines[question_id] - 1e-6
                for question_id, _, _, cosine in approx_matches
            ]
        )
        >= 0.9
    )


@pytest.mark.parametrize("n_documents", [0, 2, 5])
def test_reloaded_small_index_returns_full_top_k_for_each_question(
    spark, tmp_path, n_documents
):
    vectors = list(enumerate(np.eye(5).tolist()))
    documents_df = create_small_df(
        spark, vectors[:n_documents], "doc_id bigint, embedding array<float>"
    )
    questions_df = create_small_df(
        spark, vectors, "question_id bigint, embedding array<float>"
    )
    VectorIndex.build(documents_df, str(tmp_path))
    assert VectorIndex(spark, str(tmp_path)).search(questions_df).count() == 5 * min(
        3, n_documents
    )


def test_guardrails_report_first_violation(spark):
    cases = {
        None: "empty",
        " \t\r\n" * 9: "empty",
        " ": "ok",
        "🎁" * 5: "ok",
        "🎁" * 6: "too_long",
        "x100% (Sure)x": "banned",
        "무조건": "banned",
        "ＦＲＥＥ": "ok",
    }
    guardrails = Guardrails(max_chars=5, banned=["100% (sure)", "무조건", "free"])
    messages_df = create_small_df(spark, [(text,) for text in cases], "message string")
    assert (
        dict(
            collect_sorted_tuples(
                messages_df.withColumn("verdict", guardrails.verdict())
            )
        )
        == cases
    )


def test_template_values_are_literal_and_rejected_messages_are_quarantined(
    spark, tmp_path
):
    values = {
        "user_id": "u",
        "prod_id": "p",
        "name": " {coupon}$1\\ ",
        "coupon": "SAVE10",
        "passage": "{name}",
    }
    templates = [
        (1, "{{name}}\n{coupon}{factor} {other} {passage}{"),
        (2, "Guaranteed!"),
    ]
    briefs_df = create_small_df(
        spark, templates, "rule_id long, message_template string"
    ).withColumns(
        {
            column: F.lit(values.get(column))
            for column in (*values, "factor", "doc_id", "passage_no")
        }
    )
    warehouse = Warehouse(spark, str(tmp_path))
    scratch_dir = Folder(spark, get_shared_dir(spark))
    initial_scratch_paths = set(scratch_dir.glob("*"))
    for _ in range(2):
        assert (
            write_messages(
                briefs_df,
                warehouse.outbox,
                warehouse.rejected_messages,
                utc("2025-06-30"),
            ).count()
            == 2
        )
    assert set(scratch_dir.glob("*")) <= initial_scratch_paths
    assert collect_sorted_tuples(warehouse.outbox.read(), "message") == [
        ("{ {coupon}$1\\ }\nSAVE10 {other} {name}{",)
    ]
    assert collect_sorted_tuples(
        warehouse.rejected_messages.read(), "message", "verdict"
    ) == [("Guaranteed!", "banned")]


def test_strongest_factor_ignores_malformed_factors(spark):
    tied_json = (
        '[{"name": "b", "contribution": -1}, {"name": "a", "contribution": -1e0}]'
    )
    mixed_json = '[7, null, [], {"name": 1, "contribution": 9}, {"name": "", "contribution": 0.5}]'
    no_factor_cases = [
        '[{"name": "a", "contribution": "9"}]',
        '{"name": "a", "contribution": 9}',
        '"[]"',
        "[]",
        None,
    ]
    explanations_df = create_small_df(
        spark,
        [(text,) for text in (tied_json, mixed_json, *no_factor_cases)],
        "explanation string",
    )
    strongest_df = explanations_df.withColumn("factors", explanation_factors()).select(
        "explanation", strongest_factor("factors")
    )
    assert dict(collect_sorted_tuples(strongest_df)) == {
        tied_json: {"name": "a", "contribution": -1.0},
        mixed_json: {"name": "", "contribution": 0.5},
        **dict.fromkeys(no_factor_cases),
    }


def test_duplicate_json_keys_use_last_value(spark):
    expected_verdicts = {
        '{"a":1,"a":2,"params":{"text":"guaranteed win"}}': "banned",
        '{"params":{"text":"guaranteed","text":"fine"}}': "ok",
        '{"params":[1],"params":{"text":"fine"}}': "ok",
        '{"params":{"text":"fine","text":7}}': "empty",
        '{"params":"{\\"text\\":\\"fine\\"}"}': "empty",
        '[{"params":{"text":"fine"}}]': "empty",
    }
    action_log = [
        {"id": action_id, "action_type": "message", "payload": payload}
        for action_id, payload in enumerate(expected_verdicts)
    ]
    checked_df = check_logged_messages(
        create_source_df(spark, "ai_action_log", action_log)
    )
    assert collect_sorted_tuples(checked_df, "id", "verdict") == list(
        enumerate(expected_verdicts.values())
    )
    explanations_df = create_small_df(
        spark,
        [('[7, {"name": "a", "name": "b", "contribution": 1}]',)],
        "explanation string",
    )
    assert collect_sorted_tuples(
        explanations_df.select(explanation_factors().alias("factors"))
    ) == [([{"name": "b", "contribution": 1.0}],)]


def test_pruned_search_preserves_positive_matches():
    rng = np.random.default_rng(0)
    term_counts = [
        rng.multinomial(rng.integers(1, word_limit, n), [1 / 64] * 64)
        for n, word_limit in ((300, 6), (500, 12))
    ]
    questions, passages = (
        counts / np.linalg.norm(counts, axis=1, keepdims=True) for counts in term_counts
    )
    for items in (passages, passages[:3]):
        indices, cosines = best_positive_matches(questions, items, 3)
        expected_indices, expected_cosines = best_matches(questions, items, 3)
        assert np.allclose(cosines, expected_cosines) and np.array_equal(
            indices[cosines > 0], expected_indices[cosines > 0]
        )
