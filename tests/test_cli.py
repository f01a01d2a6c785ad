"""End-to-end tests for the command-line entry points."""

import json
from datetime import date

import pytest

from stayput.cli import main
from stayput.ingest.logs import event_table
from stayput.models.registry import ModelRegistry
from stayput.session import get_shared_dir
from stayput.sources.files import Folder
from stayput.warehouse import Warehouse
from tests.support import get_data_dir, collect_sorted_tuples, write_sources


def run(command, **options):
    """Run a CLI command, converting ``a_b=1`` to ``--a-b 1`` and ``a_b=True`` to ``--a-b``."""
    argv = command.split()
    for name, value in options.items():
        argv += [
            f"--{name.replace('_', '-')}",
            *([] if value is True else [str(value)]),
        ]
    main(argv)


def test_help_lists_commands(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "end-to-end" in capsys.readouterr().out


def test_train_and_evaluate(spark, tmp_path):
    examples_path = f"{get_data_dir('sf0.001')}/model_examples.parquet"
    model_options = {
        "examples": examples_path,
        "registry": tmp_path,
        "model_version": "v1",
    }
    run(
        "train",
        **model_options,
        trees=2,
        max_depth=2,
        cell="gru",
        hidden_size=4,
        epochs=1,
        rate=0.1,
    )
    model = ModelRegistry(spark, str(tmp_path)).load("v1")
    assert (len(model.trees.trees), model.network.cell, model.network.hidden_size) == (
        2,
        "gru",
        4,
    )
    run("evaluate", **model_options, k=5, result=tmp_path / "metrics")
    assert spark.read.parquet(f"{tmp_path}/metrics").first().roc_auc > 0.5


def test_score_and_promote_with_custom_thresholds(spark, tmp_path):
    path_options = {"sources": get_data_dir("sf0.001"), "warehouse": tmp_path}
    model_options = {
        "registry": f"{get_data_dir('sf0.001')}/model_registry.parquet",
        "model_version": "v2.1.0",
    }
    run("init", **path_options)
    run("embed-corpus", **path_options)
    run("score", **path_options, **model_options, day="2025-07-01", medium=0, high=0)
    run(
        "promote",
        **path_options,
        run_time="2025-07-01T22:00+09:00",
        messages=True,
        result=tmp_path / "actions",
    )
    warehouse = Warehouse(spark, str(tmp_path))
    risk_levels = collect_sorted_tuples(
        warehouse.current_scores.read().filter("model_version = 'v2.1.0'"), "risk_level"
    )
    assert set(risk_levels) == {("high",)}
    actions = collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/actions"), "user_id", "action_type"
    )
    assert len(actions) == len(risk_levels)
    coupon_users = [user for user, action in actions if action == "coupon"]
    num_issued = len(actions) - len(coupon_users) + len(set(coupon_users))
    assert (
        warehouse.action_log.read()
        .filter("created_at = '2025-07-01T13:00:00Z'")
        .count()
        == num_issued
    )
    assert (
        warehouse.outbox.read().count() + warehouse.rejected_messages.read().count()
        == num_issued
    )


def test_build_features_mature_labels_backfill_and_publish_serving(spark, tmp_path):
    path_options = {"sources": get_data_dir("sf0.001"), "warehouse": tmp_path}
    warehouse = Warehouse(spark, str(tmp_path))
    run(
        "build-features",
        **path_options,
        days="2025-05-01",
        observed_through="2025-05-20",
        horizon=30,
    )
    assert set(collect_sorted_tuples(warehouse.features.read(), "label")) == {(None,)}
    run("mature-labels", **path_options, observed_through="2025-06-30", horizon=30)
    assert set(collect_sorted_tuples(warehouse.features.read(), "label")) == {
        (0,),
        (1,),
    }
    run("backfill", **path_options, since="2025-04-01")
    assert len(warehouse.features.commits()) == 2
    run("publish-serving", warehouse=tmp_path, day="2025-05-03")
    assert set(collect_sorted_tuples(warehouse.serving.read(), "age_days")) == {(2,)}


def test_batch_ingestion_includes_late_events_deferred_by_stream(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    with (tmp_path / "raw" / "made-up.jsonl").open("w") as file:
        for i, ts in enumerate(["2025-06-28T10:00:00Z", "2025-06-01T10:00:00Z"]):
            envelope = {"line_id": i, "received_at": "2025-06-28T10:00:01Z"}
            print(
                json.dumps({**envelope, "body": json.dumps({"event_id": i, "ts": ts})}),
                file=file,
            )
    run("stream-logs", inbox=tmp_path / "raw", warehouse=tmp_path)
    assert collect_sorted_tuples(
        event_table(spark, f"{tmp_path}/live_logs/events").read(), "event_id"
    ) == [(0,)]
    run(
        "ingest-logs", source=tmp_path / "raw", target=tmp_path / "logs", collected=True
    )
    assert collect_sorted_tuples(
        event_table(spark, f"{tmp_path}/logs/events").read(), "event_id"
    ) == [(0,), (1,)]


def test_logs_without_envelope_are_streamed_merged_and_used_in_features(
    spark, tmp_path
):
    entity_key = {"user_id": "u", "prod_id": "p"}
    page_view = {
        **entity_key,
        "ts": "2025-06-28T10:00:00Z",
        "kind": "page_view",
        "detail": "/cancel",
    }
    lines = [
        json.dumps({**page_view, "event_id": event_id}) for event_id in (1, 2, 3, 3)
    ] + ["junk", "junk"]
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "made-up.jsonl").write_text("\n".join(lines))
    run("stream-logs", inbox=tmp_path / "raw", warehouse=tmp_path)
    run("merge-deferred", warehouse=tmp_path, result=tmp_path / "ledger")
    outcome_counts = dict(
        collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/ledger"))
    )
    assert outcome_counts == {"event": 3, "repeat": 1, "deferred": 0, "quarantined": 2}

    sources = write_sources(
        spark,
        tmp_path / "in",
        subscriptions=[{**entity_key, "sbsc_start_dt": date(2025, 1, 1)}],
    )
    input_options = {
        "sources": sources.folder,
        "ingested": f"behavior_logs={tmp_path}/live_logs/events",
    }
    run(
        "build-features",
        **input_options,
        warehouse=tmp_path,
        days="2025-06-30",
        observed_through="2025-06-30",
    )
    assert collect_sorted_tuples(
        Warehouse(spark, str(tmp_path)).features.read(), "cancel_page_visit_14d"
    ) == [(3,)]


def test_query_command_prints_results(spark, capsys):
    run("query promotions.ab_assign", sources=get_data_dir("sf0.001"))
    assert "treatment" in capsys.readouterr().out


def test_command_cleans_up_temporary_files(spark):
    scratch_dir = Folder(spark, get_shared_dir(spark))
    files_before = scratch_dir.glob("*")
    run("query messaging.corpus_embed", sources=get_data_dir("sf0.001"))
    assert set(scratch_dir.glob("*")) <= set(files_before)
