"""Test exactly-once stream processing when a micro-batch is interrupted, using synthetic input records."""

import json
from contextlib import contextmanager
from datetime import date, timedelta
from decimal import Decimal
from itertools import count

import pyarrow.parquet as pq
import pytest

from stayput.features.labels import LabelRule
from stayput.features.store import publish_serving
from stayput.ingest.logs import event_table
from stayput.plans.queries import load_production_scorer
from stayput.plans.scoring import build_snapshots_for_day
from stayput.session import get_shared_dir
from stayput.sources.catalog import Sources
from stayput.sources.files import Folder
from stayput.sources.schemas import SCHEMAS
from stayput.streaming import coupons, duckdb_sql, logs, queries, scores
from stayput.streaming.batches import run_available_now
from stayput.streaming.retention import LiveRetention
from stayput.warehouse import RECORD_TABLES, Warehouse
from tests import brute_force
from tests.support import (
    create_arrow_table,
    assert_rows_equal,
    get_data_dir,
    get_dirty_data_dir,
    create_source_df,
    read_table,
    collect_dicts,
    run_sql,
    stopped_before_publishing,
    collect_sorted_tuples,
    utc,
    write_sources,
)

START = utc("2025-06-10 15:00")
DAY = date(2025, 6, 10)
PAIR = {"user_id": "u", "prod_id": "p"}


def later(hours):
    return START + timedelta(hours=hours)


@contextmanager
def nothing_left_in_scratch(spark):
    scratch_dir = Folder(spark, get_shared_dir(spark))
    existing_paths = set(scratch_dir.glob("*/*"))
    yield
    assert set(scratch_dir.glob("*/*")) <= existing_paths


@pytest.fixture
def run_in_batches(spark, tmp_path):
    """Return a micro-batch runner that interrupts the last batch's write to the given table, then restarts the job."""

    @nothing_left_in_scratch(spark)
    def run(schema_name, build_writer, interrupted_table, *batches):
        (tmp_path / "inbox").mkdir()
        stream_df = spark.readStream.schema(SCHEMAS[schema_name]).parquet(
            f"{tmp_path}/inbox"
        )
        for batch_number, rows in enumerate(batches, 1):
            pq.write_table(
                create_arrow_table(schema_name, rows),
                tmp_path / "inbox" / f"{batch_number}.parquet",
            )
            if batch_number == len(batches):
                with stopped_before_publishing(interrupted_table):
                    run_available_now(
                        spark, build_writer(stream_df, f"{tmp_path}/checkpoint")
                    )
            run_available_now(spark, build_writer(stream_df, f"{tmp_path}/checkpoint"))

    return run


def test_log_lines_are_routed_to_exactly_one_table(spark, tmp_path, run_in_batches):
    line_ids = count()

    def make_line(event_id, event_hour, arrival_hour):
        body = json.dumps({"event_id": event_id, "ts": later(event_hour).isoformat()})
        return {
            "line_id": next(line_ids),
            "body": body,
            "received_at": later(arrival_hour),
        }

    live_log = logs.LiveLog(spark, f"{tmp_path}/log")
    run_in_batches(
        "landing_lines",
        live_log.ingest,
        "deferred",
        [
            make_line(1, 24, 0),
            make_line(1, 24, 0),
            make_line(2, 60, 0),
            make_line(3, 9000, 1),
            make_line("bad", 9000, 1),
        ],
        [make_line(4, 72, 48), make_line(7, 200, 200)],
        # Out-of-order file: its timestamps lag the previous batch by more than four days.
        [
            make_line(1, 24, 48),
            make_line(5, 24, 48),
            make_line(2, 60, 48),
            make_line(6, 23.9, 48),
            make_line("junk", 0, 48),
        ],
    )
    assert collect_sorted_tuples(live_log.events.read(), "event_id") == [
        (1,),
        (2,),
        (4,),
        (5,),
        (7,),
    ]
    assert collect_sorted_tuples(live_log.quarantine.read(), "line_id", "reason") == [
        (4, "bad_id"),
        (11, "bad_id"),
    ]
    assert collect_sorted_tuples(live_log.deferred.read(), "line_id") == [
        (2,),
        (3,),
        (10,),
    ]
    assert dict(collect_sorted_tuples(live_log.ledger.read())) == {
        "event": 5,
        "repeat": 2,
        "deferred": 3,
        "quarantined": 2,
    }


def test_interrupted_merge_completes_before_merging_newer_lines(spark, tmp_path):
    def store_batch(tag, *arrivals):
        event = {**PAIR, "ts": START.isoformat(), "kind": "search", "detail": "cancel"}
        lines = [
            {
                "body": json.dumps({**event, "event_id": event_id}),
                "received_at": later(delay_hours),
            }
            for event_id, delay_hours in arrivals
        ]
        live_log.store(create_source_df(spark, "landing_lines", lines), tag)

    live_log = logs.LiveLog(spark, str(tmp_path))
    store_batch("first", (1, 0), (1, 50), (2, 50), (2, -50))
    with stopped_before_publishing("counts"):
        live_log.merge_deferred()
    store_batch("second", (2, 0), (3, 50))
    live_log.merge_deferred()
    commits = live_log.counts.commits()
    live_log.merge_deferred()
    assert live_log.counts.commits() == commits
    assert (
        collect_sorted_tuples(
            live_log.counts.read(), "cancel_keyword_search_14d", "recovered"
        )
        == [(3, 2)] * 14
    )
    assert dict(collect_sorted_tuples(live_log.ledger.read())) == {
        "event": 3,
        "repeat": 3,
        "deferred": 0,
        "quarantined": 0,
    }


def test_on_time_signals_are_counted_exactly_once(spark, tmp_path, run_in_batches):
    def make_signal(event_id, event_hour, arrival_hour, kind="search"):
        time_fields = {"ts": later(event_hour), "received_at": later(arrival_hour)}
        return {
            **PAIR,
            "event_id": event_id,
            "kind": kind,
            "detail": "cancel",
            **time_fields,
        }

    signals_table = event_table(spark, f"{tmp_path}/signals")
    counts_table = logs.behavior_table(spark, f"{tmp_path}/counts")
    run_in_batches(
        "behavior_logs",
        lambda events_df, checkpoint: logs.count_signal_stream(
            events_df, signals_table, counts_table, checkpoint
        ),
        "counts",
        [
            make_signal(1, 0, 0),
            make_signal(2, 48, 24, "page_view"),
            make_signal(3, 9000, 24),
        ],
        [make_signal(1, 0, 0), make_signal(4, 0, 24), make_signal(5, 0, 25)],
    )
    assert [row[2:6] for row in collect_sorted_tuples(counts_table.read())] == [
        (
            DAY + timedelta(days=day_offset),
            2 * (day_offset <= 14),
            0,
            int(day_offset >= 3),
        )
        for day_offset in range(1, 17)
    ]


def test_upsert_ignores_stale_scores(spark, tmp_path, run_in_batches):
    def make_event(event_id, hours, score):
        return {
            **PAIR,
            "id": event_id,
            "scored_at": later(hours),
            "score": Decimal(score),
        }

    table = scores.live_score_table(spark, f"{tmp_path}/scores")
    run_in_batches(
        "ai_scored_event",
        lambda events_df, checkpoint: scores.upsert_score_stream(
            events_df, table, checkpoint
        ),
        "scores",
        [make_event(5, 1, "0.7")],
        [make_event(9, 0, "0.1"), make_event(4, 1, "0.2"), make_event(6, 2, "-1")],
    )
    assert collect_sorted_tuples(table.read(), "event_id", "risk_level") == [
        (5, "high")
    ]


def test_coupon_cap_is_enforced_across_batches(spark, tmp_path, run_in_batches):
    def make_event(event_id, user_id, hours=0, day=DAY):
        time_fields = {"feature_date": day, "scored_at": later(hours)}
        return {
            **PAIR,
            "id": event_id,
            "user_id": user_id,
            "score": Decimal(1),
            **time_fields,
        }

    visits = [
        {
            **PAIR,
            "user_id": user_id,
            "kind": "page_view",
            "detail": "/cancel",
            "ts": later(-24),
        }
        for user_id in "abc"
    ]
    issued_coupons = [
        {
            "id": 7,
            "user_id": "b",
            "action_type": "coupon",
            "result": "success",
            "created_at": later(48),
        }
    ]
    sources = write_sources(
        spark, tmp_path, behavior_logs=visits, ai_action_log=issued_coupons
    )
    action_log = (
        Warehouse(spark, f"{tmp_path}/out").start_from(sources, "action_log").action_log
    )
    stored_counts, live_counts = (
        logs.behavior_table(spark, f"{tmp_path}/{name}") for name in ("stored", "live")
    )
    stored_counts.create_if_missing()

    def build_writer(events_df, checkpoint):
        """Build the stream writer first, then append the visit counts."""
        writer = coupons.trigger_coupons(
            events_df, [stored_counts, live_counts], action_log, checkpoint
        )
        live_counts.append(logs.compute_window_counts(sources.behavior_logs), "visits")
        return writer

    run_in_batches(
        "ai_scored_event",
        build_writer,
        "ai_action_log",
        [
            make_event(1, "a"),
            make_event(2, "a"),
            make_event(3, "b"),
            make_event(4, "c", day=DAY - timedelta(days=1)),
        ],
        [
            make_event(5, "a", -1),
            make_event(6, "a", -24 * 30),
            make_event(7, "no visit"),
        ],
    )
    assert collect_sorted_tuples(
        action_log.read(), "id", "user_id", "related_event_id"
    ) == [(7, "b", None), (8, "a", 1), (9, "a", 6)]


def test_requests_are_answered_and_recorded_exactly_once(
    spark, tmp_path, run_in_batches
):
    def make_request(line_id, **body):
        return {
            "line_id": line_id,
            "body": json.dumps({**PAIR, **body}),
            "received_at": later(-line_id),
        }

    sources = write_sources(
        spark, tmp_path, subscriptions=[{**PAIR, "sbsc_start_dt": DAY}]
    )
    warehouse = Warehouse(spark, f"{tmp_path}/out").start_from(sources, *RECORD_TABLES)
    warehouse.features.build(sources, [DAY], LabelRule(DAY))
    publish_serving(warehouse.features, warehouse.serving, DAY)
    scorer = load_production_scorer(Sources(spark, get_data_dir("sf0.001")))
    responses_table = scores.response_table(spark, f"{tmp_path}/responses")
    run_in_batches(
        "landing_lines",
        lambda lines_df, checkpoint: scores.score_request_stream(
            lines_df, scorer, warehouse, responses_table, checkpoint
        ),
        "responses",
        [make_request(1), make_request(2), make_request(3, prod_id=5)],
        [make_request(4, user_id="U"), make_request(5)],
    )
    statuses = [
        status
        for _, status in collect_sorted_tuples(
            responses_table.read(), "line_id", "status"
        )
    ]
    assert statuses == ["scored", "scored", "invalid", "unknown", "scored"]
    history_df = warehouse.score_history.read()
    assert collect_sorted_tuples(history_df, "event_type", "scored_at") == [
        ("realtime", later(-line_id)) for line_id in (5, 2, 1)
    ]
    assert collect_sorted_tuples(history_df, "id") == [(1,), (2,), (3,)]
    assert collect_sorted_tuples(warehouse.current_scores.read(), "scored_at") == [
        (later(-1),)
    ]


def test_streaming_scores_match_batch_scores(spark):
    sources = Sources(spark, get_data_dir("sf0.001"))
    batch_scores_df = load_production_scorer(sources).score(
        build_snapshots_for_day(sources, date(2025, 6, 30))
    )
    expected = {
        (user_id, prod_id): score
        for user_id, prod_id, score in collect_sorted_tuples(
            batch_scores_df, "user_id", "prod_id", "score"
        )
    }
    responses = collect_dicts(queries.stream_risk_score(spark, sources.folder))
    request_line_ids = [
        line["line_id"]
        for line in read_table(sources.folder, "landing_lines")
        if line["feed"] == "requests"
    ]
    assert sorted(response["line_id"] for response in responses) == sorted(
        request_line_ids
    )
    for response in responses:
        assert response["score"] == pytest.approx(
            expected.get((response["user_id"], response["prod_id"]))
        )
        assert (response["status"] == "scored") == (response["score"] is not None)


def test_issues_one_coupon_per_eligible_user_month(spark):
    triggers = collect_sorted_tuples(
        run_sql(get_dirty_data_dir(), duckdb_sql.COUPON_TRIGGERS_SQL)
    )
    issued_coupons = collect_sorted_tuples(
        queries.stream_coupon_trigger(spark, get_dirty_data_dir())
    )
    assert [row[:2] for row in issued_coupons] == sorted({row[:2] for row in triggers})
    assert issued_coupons and set(issued_coupons) <= set(triggers)


def test_compaction_limits_read_amplification_without_full_rewrite(spark, tmp_path):
    table = scores.live_score_table(spark, f"{tmp_path}/scores")
    table.replace(
        create_source_df(
            spark, "ai_user_metrics", [{**PAIR, "user_id": "old"}]
        ).selectExpr("*", "0 AS event_id")
    )
    (tmp_path / "inbox").mkdir()
    for batch_number in range(40):
        event = {
            **PAIR,
            "id": batch_number,
            "scored_at": later(batch_number),
            "score": Decimal(1),
        }
        pq.write_table(
            create_arrow_table("ai_scored_event", [event]),
            tmp_path / "inbox" / f"{batch_number}.parquet",
        )
    reader = spark.readStream.schema(SCHEMAS["ai_scored_event"]).option(
        "maxFilesPerTrigger", 1
    )
    writer = scores.upsert_score_stream(
        reader.parquet(f"{tmp_path}/inbox"), table, f"{tmp_path}/checkpoint"
    )
    with nothing_left_in_scratch(spark):
        run_available_now(spark, writer, partitions=1)

    assert collect_sorted_tuples(table.read(), "user_id", "event_id") == [
        ("old", 0),
        ("u", 39),
    ]
    user_ids_per_file = [
        pq.ParquetFile(path).read()["user_id"].to_pylist()
        for path in tmp_path.glob("scores/*/*.parquet")
    ]
    assert sum("old" in user_ids for user_ids in user_ids_per_file) == 1
    assert (
        len({path.rpartition("/")[0] for path in table.read().inputFiles()})
        == 1 + 2 + 8
    )


def test_request_features_are_point_in_time_correct(spark, tmp_path, run_in_batches):
    line_ids = count(1)

    def make_line(feed, arrival_hour, **body):
        return {
            "line_id": next(line_ids),
            "feed": feed,
            "body": json.dumps({**PAIR, **body}),
            "received_at": later(arrival_hour),
        }

    def make_visit(event_id, arrival_hour, event_hour=0):
        return make_line(
            "logs",
            arrival_hour,
            event_id=event_id,
            ts=later(event_hour).isoformat(),
            kind="page_view",
            detail="cancel",
        )

    subscriptions = [
        {"user_id": user_id, "prod_id": prod_id, "sbsc_start_dt": DAY}
        for user_id, prod_id in ("up", "uq", "vp")
    ]
    subscriptions[0]["sbsc_end_dt"] = DAY + timedelta(days=1)
    rule = {
        "rule_id": 1,
        "rule_set": "live",
        "priority": 1,
        "min_cancel_visits": 1,
        "action_type": "coupon",
    }
    sources = write_sources(
        spark,
        tmp_path,
        subscriptions=subscriptions,
        behavior_logs=[{"event_id": 99}],
        promo_rules=[{**rule, "coupon_id": "C"}],
        ai_action_log=[
            {
                "id": 7,
                "user_id": "v",
                "action_type": "coupon",
                "result": "success",
                "created_at": START,
            }
        ],
    )
    warehouse = Warehouse(spark, f"{tmp_path}/out").start_from(
        sources, "score_history", "action_log"
    )
    pipeline = LiveRetention(
        sources,
        warehouse,
        DAY,
        load_production_scorer(Sources(spark, get_data_dir("sf0.001"))),
    )
    run_in_batches(
        "landing_lines",
        pipeline.stream,
        "signals",
        [
            make_line("requests", 0),
            make_visit(1, 0),
            make_line("requests", 0),
            make_visit(99, 1),
            make_visit(2, 1, -50),
            make_visit(3, 1, -20),
        ],
        [
            make_visit(1, 2),
            make_line("requests", 2),
            make_visit(4, 2),
            *[make_line("requests", 3, prod_id=prod_id) for prod_id in ("q", "r", 1)],
        ],
    )

    (model,) = (
        row
        for row in read_table(get_data_dir("sf0.001"), "model_registry")
        if row["model_version"] == "v2.0.0"
    )

    def expected_score(visits_yesterday, visits_today):
        feature_values = {
            "cancel_page_visit_14d": visits_yesterday + visits_today,
            "avg_amt_14d": None,
            "avg_amt_30d": None,
        }
        x_seq = [
            [0] * 5 + [visits] for visits in [0] * 12 + [visits_yesterday, visits_today]
        ]
        x_static = [feature_values.get(name, 0) for name in model["feature_names"]]
        return brute_force.ensemble_probability(model, x_static, x_seq)

    assert_rows_equal(
        collect_sorted_tuples(
            pipeline.decisions.read(),
            "line_id",
            "cancel_page_visit_14d",
            "score",
            "coupon_id",
            "outcome",
        ),
        [
            (1, 0, expected_score(0, 0), None, None),
            (3, 1, expected_score(0, 1), "C", "issued"),
            (8, 2, expected_score(1, 1), "C", "capped"),
            (10, 0, expected_score(0, 0), None, None),
        ],
    )
    history_by_id = {
        row["id"]: row for row in collect_dicts(warehouse.score_history.read())
    }
    (coupon,) = collect_dicts(warehouse.action_log.read().filter("id > 7"))
    assert sorted(history_by_id) == [1, 2, 3, 4]
    assert float(history_by_id[coupon["related_event_id"]]["score"]) == round(
        expected_score(0, 1), 4
    )
