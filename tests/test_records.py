"""Tests that upserts and appends to the record tables are idempotent and safe to retry after an interruption."""

from datetime import date
from decimal import Decimal

import pytest

from stayput.records import duckdb_sql, queries
from stayput.records.actions import append_actions, link_to_events
from stayput.records.scores import append_events, upsert_scores
from stayput.warehouse import RECORD_TABLES, Warehouse
from tests.support import (
    assert_tables_equal,
    get_dirty_data_dir,
    create_source_df,
    read_table,
    run_sql,
    stopped_before_publishing,
    collect_sorted_tuples,
    utc,
    write_sources,
)

EARLY = utc("2025-06-30 01:00")
NOON = utc("2025-06-30 12:00")
LATE = utc("2025-06-30 23:00")


@pytest.fixture
def warehouse_of(spark, tmp_path):
    def create_warehouse(**tables):
        return Warehouse(spark, f"{tmp_path}/out").start_from(
            write_sources(spark, tmp_path, **tables), *RECORD_TABLES
        )

    return create_warehouse


def row(user_id, **values):
    return {"user_id": user_id, "prod_id": "p", **values}


def test_upsert_applies_incoming_score_unless_existing_is_newer(spark, warehouse_of):
    scored_at_by_user = {
        "older": EARLY,
        "tied": NOON,
        "newer": LATE,
        "undated": None,
        "untouched": None,
    }
    existing_rows = [
        row(user_id, scored_at=scored_at, model_version="old")
        for user_id, scored_at in scored_at_by_user.items()
    ]
    incoming_rows = [
        row(user_id, scored_at=NOON)
        for user_id in ("older", "tied", "newer", "undated", "added")
    ]
    table = warehouse_of(ai_user_metrics=existing_rows).current_scores
    merged_df = upsert_scores(
        table, create_source_df(spark, "ai_user_metrics", incoming_rows)
    )
    assert collect_sorted_tuples(merged_df, "user_id", "model_version", "outcome") == [
        ("added", None, "inserted"),
        ("newer", "old", "kept"),
        ("older", None, "updated"),
        ("tied", None, "updated"),
        ("undated", None, "updated"),
        ("untouched", "old", "kept"),
    ]
    upsert_scores(table, create_source_df(spark, "ai_user_metrics", incoming_rows))
    assert_tables_equal(table.read(), merged_df.drop("outcome"))


def test_append_events_is_idempotent_and_assigns_new_ids(spark, warehouse_of):
    common_fields = {
        "event_type": "batch",
        "feature_date": date(2025, 6, 30),
        "model_version": "v",
    }
    score_history = warehouse_of(
        ai_scored_event=[row("known", id=70, **common_fields)]
    ).score_history
    events_df = create_source_df(
        spark,
        "ai_scored_event",
        [
            row(user_id, score=Decimal("0.5"), **common_fields)
            for user_id in ("known", "new")
        ],
    )
    with stopped_before_publishing("ai_scored_event"):
        append_events(score_history, events_df)
    assert collect_sorted_tuples(
        append_events(score_history, events_df), "id", "user_id"
    ) == [(71, "new")]
    assert append_events(score_history, events_df).isEmpty()
    assert collect_sorted_tuples(score_history.read(), "id", "score") == [
        (70, None),
        (71, Decimal("0.5")),
    ]


def test_current_scores_missing_from_sample_history_are_appended(spark):
    appended_df = queries.scored_event_append(spark, get_dirty_data_dir())
    assert_tables_equal(
        appended_df.drop("id"),
        run_sql(get_dirty_data_dir(), duckdb_sql.NEW_SCORED_EVENTS_SQL),
    )
    max_id = max(
        event["id"] for event in read_table(get_dirty_data_dir(), "ai_scored_event")
    )
    assert collect_sorted_tuples(appended_df, "id") == [
        (max_id + offset + 1,) for offset in range(appended_df.count())
    ]


def test_action_links_to_max_event_id_as_of_action_time(spark):
    score_history = [
        row("u", id=event_id, scored_at=scored_at)
        for event_id, scored_at in enumerate([NOON, EARLY, LATE, None])
    ]
    actions = [
        row("u", scored_at=NOON),
        row("u", scored_at=None),
        row("other", scored_at=NOON),
    ]
    events_df = create_source_df(spark, "ai_scored_event", score_history)
    linked_df = link_to_events(
        create_source_df(spark, "ai_user_metrics", actions), events_df, "scored_at"
    )
    assert collect_sorted_tuples(linked_df, "user_id", "related_event_id") == [
        ("other", None),
        ("u", None),
        ("u", 1),
    ]


def test_append_actions_skips_duplicates_and_quarantines_orphans(spark, warehouse_of):
    def make_action(user_id, event_id, result="success", **extra_fields):
        return row(
            user_id,
            related_event_id=event_id,
            action_type="message",
            result=result,
            created_at=NOON,
            **extra_fields,
        )

    warehouse = warehouse_of(
        ai_scored_event=[row("done", id=1), row("retry", id=2)],
        ai_action_log=[
            make_action("done", 1, id=5),
            make_action("retry", 2, "fail", id=6),
        ],
    )
    actions = [
        make_action("done", 1),
        make_action("retry", 2),
        make_action("dangling", 99),
        make_action("unlinked", None),
    ]

    def run_append():
        actions_df = create_source_df(spark, "ai_action_log", actions).drop("id")
        history_df = warehouse.score_history.read()
        outcomes_df = append_actions(
            warehouse.action_log, actions_df, history_df, warehouse.orphan_actions
        )
        return collect_sorted_tuples(outcomes_df, "user_id", "outcome", "id")

    with stopped_before_publishing("ai_action_log"):
        run_append()
    assert run_append() == [
        ("dangling", "orphan", None),
        ("done", "duplicate", None),
        ("retry", "appended", 7),
        ("unlinked", "orphan", None),
    ]
    assert ("retry", "duplicate", None) in run_append()
    assert collect_sorted_tuples(warehouse.action_log.read(), "id") == [
        (5,),
        (6,),
        (7,),
    ]
    assert collect_sorted_tuples(warehouse.orphan_actions.read(), "user_id") == [
        ("dangling",),
        ("unlinked",),
    ]
