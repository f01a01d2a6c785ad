"""Integration tests for the cleaning stages, plus empty-table tests for every query."""

import pytest

import corpus_pipeline
from stayput.llm import cleaning, queries, rows
from stayput.session import materialized, session_conf, create_small_df
from tests.llm.corpus import (
    SCHEMAS,
    documents,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import (
    NO_BROADCAST,
    get_data_dir,
    collect_dicts,
    collect_sorted_tuples,
)

QUERIES = [
    queries.language_id,
    queries.language_model_scores,
    queries.benchmark_contamination,
    queries.page_main_text,
    queries.quality_verdicts,
    queries.quality_scores,
    queries.source_mix,
    queries.secret_spans,
    queries.archive_round_trip,
    queries.near_duplicates,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_returns_no_rows_for_empty_tables(spark, empty_folder, query):
    assert query(spark, empty_folder).collect() == []


def test_each_stage_cleans_expected_rows_and_preserves_schema(spark, tmp_path):
    question = generate_text(100, 30)
    long_text = generate_text(1, 20_000)
    # This is a dummy token, not a real credential.
    text_with_secret = f"{generate_text(4)} token = 'k3Jx9QvT27mZ' {generate_text(5)}"
    texts_by_id = {
        1: long_text,
        2: f"{long_text} and more",
        3: f"{generate_text(3)} {question}",
        4: text_with_secret,
        5: generate_text(6).replace(" ", " | "),
        6: None,
        7: "",
        8: generate_text(8),
        None: generate_text(9),
    }
    input_rows = [
        (doc_id, text, None, "web" if doc_id else None, text and len(text) or None)
        for doc_id, text in texts_by_id.items()
    ]
    input_rows += [
        input_rows[7],
        (8, texts_by_id[8], "xx", "web", 1),
        (3, generate_text(10), None, "web", None),
        (None, texts_by_id[8], *[None] * 3),
    ]
    data_dir = write_corpus(spark, tmp_path, benchmark=[(1, question)])
    docs_df = with_conflicting_columns(
        create_small_df(spark, input_rows, SCHEMAS["documents"])
    )

    ids_after_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialized(stage(spark, docs_df, data_dir))
        assert result_df.dtypes == docs_df.dtypes
        ids_after_stage.append(
            [doc_id for (doc_id,) in collect_sorted_tuples(result_df, "doc_id")]
        )
        docs_df = result_df
    assert ids_after_stage == [
        [None, None, 1, 2, 3, 3, 4, 8, 8, 8],
        [None, 1, 3, 3, 4, 8],
        [None, 1, 3, 4, 8],
        [None, 1, 3, 4, 8],
    ]
    redacted = text_with_secret.replace("k3Jx9QvT27mZ", "[SECRET]")
    assert collect_sorted_tuples(
        docs_df.filter("doc_id IN (3, 4)"), "doc_id", "text", "n_chars"
    ) == [
        (3, generate_text(10), None),
        (4, redacted, len(redacted)),
    ]
    mixed_rows = collect_dicts(corpus_pipeline.source_mixing(spark, docs_df, data_dir))
    assert sorted(row["epoch"] for row in mixed_rows if row["source"] is None) == [
        0,
        1,
        2,
        3,
    ]


@pytest.mark.parametrize(
    "stage, n_rows", [("near_dedup", 1), ("decontamination", 3), ("secret_scan", 3)]
)
def test_downstream_stages_accept_null_and_empty_texts(
    spark, empty_folder, stage, n_rows
):
    result_df = dict(corpus_pipeline.STAGES)[stage](
        spark, documents(spark, [None, "", None]), empty_folder
    )
    assert (
        collect_sorted_tuples(result_df, "doc_id", "text")
        == [(0, None), (1, ""), (2, None)][:n_rows]
    )


def test_deduplication_falls_back_to_shuffle_above_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(rows, "MAX_BROADCAST_KEYS", 0)
    docs_df = documents(
        spark,
        [generate_text(0)] * 300 + [generate_text(1), generate_text(1)],
        [*range(300), None, None],
    )
    with session_conf(spark, NO_BROADCAST):
        assert collect_sorted_tuples(
            cleaning.remove_near_duplicates(docs_df), "doc_id", "text"
        ) == [(None, generate_text(1)), (0, generate_text(0))]


def test_pipeline_deduplicates_texts_and_redacts_secrets(spark):
    first_epoch_rows = [
        row
        for row in collect_dicts(corpus_pipeline.run(spark, get_data_dir("sf0.001")))
        if row["epoch"] == 0
    ]
    distinct_texts = {row["text"] for row in first_epoch_rows}
    assert 100 < len(distinct_texts) == len(first_epoch_rows) < 200
    assert all(
        text.count('token = "') == text.count('token = "[SECRET]')
        for text in distinct_texts
    )
