"""Check stored models' scores on the sample tables against brute-force reference implementations."""

import json
from collections import Counter, defaultdict
from contextlib import suppress
from datetime import timedelta
from itertools import groupby, product
from operator import itemgetter

import numpy as np
import pytest

from stayput.evaluation.metrics import KpiTargets
from stayput.features import duckdb_sql as features_sql
from stayput.features.queries import weekly_snapshots
from stayput.features.snapshots import MODEL_FEATURES
from stayput.ingest.duckdb_sql import LOG_INGEST_SQL, PARSED_LOG_LINES_SQL
from stayput.models import queries
from stayput.models.ensemble import Ensemble
from stayput.models.recurrent import RecurrentNet
from stayput.models.registry import (
    ModelRegistry,
    UnknownModelError,
    load_network,
    model_from_table,
    save_network,
)
from stayput.models.trees import BoostedTrees, Node
from stayput.plans import queries as plans
from stayput.plans.deploy import deploy
from stayput.promotions.duckdb_sql import ISSUED_COUPONS_SQL
from stayput.session import session_conf, create_small_df
from stayput.sources.catalog import Sources
from stayput.streaming.queries import stream_live_retention
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    get_data_dir,
    get_dirty_data_dir,
    read_table,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
    utc,
    write_sources,
)

STUMPS = BoostedTrees(
    ["a", "b"],
    [0.0, 0.0],
    -0.5,
    [
        [Node(0, 0.0, True, 1, 2), Node(leaf_value=-1.0), Node(leaf_value=1.0)],
        [Node(1, -1.5, False, 2, 1), Node(leaf_value=0.25), Node(leaf_value=-1e-5)],
        [Node(leaf_value=0.125)],
    ],
)


def expected_risk_level(score):
    return "high" if score >= 0.7 else "medium" if score >= 0.4 else "low"


@pytest.fixture(scope="module")
def stored():
    return {
        row["model_version"]: row
        for row in read_table(get_dirty_data_dir(), "model_registry")
    }


@pytest.fixture(scope="module")
def examples(stored):
    """Return the sample examples with their expected probabilities under the lab-1 model."""
    rows = read_table(get_dirty_data_dir(), "model_examples")
    model = stored["lab-1"]
    tensors = brute_force.parse_tensors(model["lstm"])
    for row in rows:
        row["p_gbdt"] = brute_force.tree_probability(model, row["x_static"])
        row["p_lstm"] = brute_force.network_probability(tensors, row["x_seq"])
        row["score"] = (row["p_gbdt"] + row["p_lstm"]) / 2
    return rows


@pytest.fixture(scope="module")
def ranked(examples):
    return [
        (round(row["score"], 9), row["example_id"], row["label"])
        for row in examples
        if row["label"] is not None
    ]


def read_snapshots(data_dir):
    snapshot_sql = f"SELECT * FROM ({features_sql.FEATURE_TABLE_SQL}) NATURAL JOIN ({features_sql.SEQUENCE_FEATURES_SQL})"
    return run_sql(data_dir, snapshot_sql).to_pylist()


def expected_score(model, row):
    return brute_force.ensemble_probability(
        model, [row[name] for name in model["feature_names"]], row["x_seq"]
    )


@pytest.fixture(scope="module")
def snapshots():
    return read_snapshots(get_data_dir("sf0.001"))


def test_tree_splits_handle_boundary_and_missing_values(spark):
    values = [None, float("nan"), -1.5, -0.0, 0.0, 5e-324, -1e308, 1e308]
    rows = list(enumerate([a, b] for a in values for b in values))
    scored_df = STUMPS.transform(
        create_small_df(spark, rows, "id int, x_static array<double>").repartition(2)
    )
    expected = [
        (row_id, brute_force.tree_probability(STUMPS.to_document(), x))
        for row_id, x in rows
    ]
    assert_rows_equal(collect_sorted_tuples(scored_df, "id", "score"), expected)


@pytest.mark.parametrize("cell", ["lstm", "gru"])
@pytest.mark.parametrize(
    "sequences",
    [
        [[], [[1.0, 2.0]], [[0.1, -0.2]] * 9000, [[1e200, -1e9], [0.0, 0.0]]],
        [[[1.0, 0.0]], [[0.0, 1.0]]] * 3,
        [[], []],
    ],
    ids=["mixed lengths", "repeats", "all empty"],
)
def test_networks_score_variable_length_sequences_without_truncation(
    spark, cell, sequences
):
    network = RecurrentNet.initial(2, 3, cell)
    df = create_small_df(
        spark, list(enumerate(sequences)), "id int, x_seq array<array<double>>"
    ).coalesce(1)
    expected = [
        (row_id, brute_force.network_probability(network.tensors, x))
        for row_id, x in enumerate(sequences)
    ]
    assert_rows_equal(
        collect_sorted_tuples(network.transform(df), "id", "score"), expected
    )


def test_sequence_scores_are_independent_of_batch_size(spark):
    examples_df = Sources(spark, get_data_dir("sf0.001")).model_examples
    network = RecurrentNet.initial(3, 16)
    batched_scores = collect_sorted_tuples(
        network.transform(examples_df), "example_id", "score"
    )
    with session_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        assert (
            collect_sorted_tuples(network.transform(examples_df), "example_id", "score")
            == batched_scores
        )


def test_rejects_wrong_input_dimensions(spark):
    df = create_small_df(
        spark, [([1.0], [[1.0]])], "x_static array<double>, x_seq array<array<double>>"
    )
    with pytest.raises(Exception, match="take 2 static features"):
        STUMPS.transform(df).collect()
    with pytest.raises(Exception, match="must have 2 values"):
        RecurrentNet.initial(2, 3).transform(df).collect()


def test_ensemble_and_component_scores_match_reference(spark, examples):
    def expected_rows(*columns):
        return [
            tuple(row[column] for column in ("example_id", *columns))
            for row in examples
        ]

    assert_rows_equal(
        collect_sorted_tuples(queries.ensemble_score(spark, get_dirty_data_dir())),
        expected_rows("p_gbdt", "p_lstm", "score"),
    )
    assert_rows_equal(
        collect_sorted_tuples(queries.gbdt_score(spark, get_dirty_data_dir())),
        expected_rows("p_gbdt"),
    )
    assert_rows_equal(
        collect_sorted_tuples(queries.lstm_score(spark, get_dirty_data_dir())),
        expected_rows("p_lstm"),
    )


def test_gru_scores_match_reference(spark, stored, examples):
    tensors = brute_force.parse_tensors(stored["lab-1"]["gru"])
    expected = [
        (row["example_id"], brute_force.network_probability(tensors, row["x_seq"]))
        for row in examples
    ]
    assert_rows_equal(
        collect_sorted_tuples(queries.gru_score(spark, get_dirty_data_dir())), expected
    )


def test_log_loss(spark, stored, examples, ranked):
    expected = [
        (
            version,
            len(ranked),
            brute_force.log_loss(
                brute_force.parse_tensors(stored[version]["lstm"]), examples
            ),
        )
        for version in queries.LAB_MODELS
    ]
    assert_rows_equal(
        collect_sorted_tuples(queries.lstm_log_loss(spark, get_dirty_data_dir())),
        expected,
    )


def test_exact_and_approximate_ranking_metrics(spark, ranked):
    expected = brute_force.ranking_metrics(ranked)
    assert_rows_equal(
        collect_sorted_tuples(queries.ensemble_evaluate(spark, get_dirty_data_dir())),
        [expected],
    )
    assert collect_sorted_tuples(
        queries.ranking_metrics_approx(spark, get_dirty_data_dir())
    ) == [pytest.approx(expected[:4], abs=0.005)]


def test_roc_pr_curve(spark, ranked):
    scores = np.array([row[0] for row in ranked])
    labels = np.array([row[2] for row in ranked])
    points = collect_sorted_tuples(
        queries.roc_pr_curve(spark, get_dirty_data_dir()), "cutoff", "tp", "fp"
    )
    assert [(float(cutoff), tp, fp) for cutoff, tp, fp in points] == [
        (cutoff, labels[scores >= cutoff].sum(), (1 - labels)[scores >= cutoff].sum())
        for cutoff in np.unique(scores)
    ]


def test_approximate_score_quantiles(spark, examples):
    scores = np.array([row["score"] for row in examples])
    quantiles = collect_sorted_tuples(
        queries.score_quantiles_approx(spark, get_dirty_data_dir())
    )
    assert [(float(q), n) for q, n, _ in quantiles] == [
        (q, len(scores)) for q in queries.SCORE_QUANTILES
    ]
    for q, _, cutoff in quantiles:
        assert np.abs(scores - cutoff).min() < 1e-12
        assert (scores <= cutoff).mean() == pytest.approx(float(q), abs=0.005)


def test_int8_quantization_error(spark, stored, examples):
    tensors = brute_force.parse_tensors(stored["lab-1"]["lstm"])
    for name in [name for name in tensors if name[0] in "WU"]:
        scale = np.abs(tensors[name]).max() / 127
        tensors[name] = (
            np.trunc(tensors[name] / scale + np.copysign(0.5, tensors[name])) * scale
        )
    errors_by_transition = defaultdict(list)
    for row in examples:
        quantized_score = (
            row["p_gbdt"] + brute_force.network_probability(tensors, row["x_seq"])
        ) / 2
        errors_by_transition[
            expected_risk_level(row["score"]), expected_risk_level(quantized_score)
        ].append(abs(row["score"] - quantized_score))
    expected = [
        (*transition, len(errors), sum(errors) / len(errors), max(errors))
        for transition, errors in errors_by_transition.items()
    ]
    assert_rows_equal(
        collect_sorted_tuples(queries.int8_score_check(spark, get_dirty_data_dir())),
        expected,
    )


def test_model_save_load_preserves_scores(spark, stored, examples):
    expected = [("lab-1", row["example_id"], row["score"]) for row in examples]
    for row in examples:
        score = brute_force.ensemble_probability(
            stored["lab-init"], row["x_static"], row["x_seq"]
        )
        expected.append(("lab-init", row["example_id"], score))
    assert_rows_equal(
        collect_sorted_tuples(queries.model_save_load(spark, get_dirty_data_dir())),
        expected,
    )


def test_publish_is_atomic_and_versions_are_immutable(spark, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    model = Ensemble(STUMPS, RecurrentNet.initial(2, 3, "gru"))
    with pytest.raises(TypeError):
        registry.publish("v1", model, report={"cannot be stored": object()})
    assert registry.versions() == []
    with pytest.raises(UnknownModelError):
        registry.load("v1")
    registry.publish("v1", model)
    with pytest.raises(FileExistsError):
        registry.publish("v1", model)
    assert registry.load("v1").trees == STUMPS
    assert registry.load("v1").network.to_document() == model.network.to_document()
    with pytest.raises(UnknownModelError):
        model_from_table(Sources(spark, get_dirty_data_dir()).model_registry, "v1")


def test_standalone_network_save_load_round_trip(spark, tmp_path):
    network = RecurrentNet.initial(3, 5)
    save_network(spark, network, str(tmp_path))
    assert load_network(spark, str(tmp_path)).to_document() == network.to_document()


def test_batch_risk_scores_and_top_factors(spark, stored, snapshots):
    model = stored["v2.0.0"]
    expected_scores = []
    expected_factors = []
    for row in (row for row in snapshots if str(row["feature_date"]) == "2025-06-30"):
        key, values = (row["user_id"], row["prod_id"]), [
            row[name] for name in model["feature_names"]
        ]
        score = brute_force.ensemble_probability(model, values, row["x_seq"])
        contributions = [
            (
                name,
                score
                - brute_force.ensemble_probability(
                    model, [*values[:i], mean, *values[i + 1 :]], row["x_seq"]
                ),
            )
            for i, (name, mean) in enumerate(
                zip(model["feature_names"], model["feature_means"])
            )
        ]
        contributions.sort(key=lambda item: (-round(item[1], 9), item[0]))
        expected_scores.append((*key, score, expected_risk_level(score)))
        expected_factors += [
            (*key, rank, *contribution)
            for rank, contribution in enumerate(contributions[:3], 1)
        ]
    result_df = plans.batch_risk_scoring(spark, get_data_dir("sf0.001"))
    assert_rows_equal(
        collect_sorted_tuples(result_df, "user_id", "prod_id", "score", "risk_level"),
        expected_scores,
    )
    assert_rows_equal(
        collect_sorted_tuples(plans.top_factors(spark, get_data_dir("sf0.001"))),
        expected_factors,
    )

    existing_metrics = {
        (row["user_id"], row["prod_id"]): row
        for row in read_table(get_data_dir("sf0.001"), "ai_user_metrics")
    }
    for row in collect_dicts(result_df):
        existing_row = existing_metrics.get((row["user_id"], row["prod_id"]), {})
        if (existing_row.get("scored_at") or row["scored_at"]) > row["scored_at"]:
            assert row["current_score"] == existing_row["score"]
        else:
            assert float(row["current_score"]) == round(row["score"], 4)


def test_challenger_backtest(spark, stored, snapshots):
    labelled_rows = sorted(
        (row for row in snapshots if row["label"] is not None),
        key=lambda row: row["feature_date"],
    )

    def to_ranking_row(model, row):
        return (
            round(expected_score(model, row), 9),
            (row["user_id"], row["prod_id"], row["feature_date"]),
            row["label"],
        )

    expected = [
        (
            version,
            month,
            *brute_force.ranking_metrics(
                [to_ranking_row(stored[version], row) for row in rows]
            ),
        )
        for version in ("v2.0.0", "v2.1.0")
        for month, rows in groupby(
            labelled_rows, key=lambda row: row["feature_date"].replace(day=1)
        )
    ]
    assert_rows_equal(
        collect_sorted_tuples(
            queries.challenger_backtest(spark, get_data_dir("sf0.001"))
        ),
        expected,
    )


def test_ingested_logs_update_features_and_scores(spark, tmp_path, stored, snapshots):
    table_names = (
        "subscriptions",
        "payments",
        "plan_events",
        "behavior_logs",
        "landing_lines",
        "model_registry",
    )
    tables = {name: read_table(get_data_dir("sf0.001"), name) for name in table_names}
    baseline_by_key = {
        (row["user_id"], row["prod_id"]): row
        for row in snapshots
        if str(row["feature_date"]) == "2025-06-30"
    }
    # Synthetic page views for one subscription: a new event, its duplicate, an existing ID, and one past the cutoff.
    (user_id, prod_id), existing_event_id = (
        min(baseline_by_key),
        tables["behavior_logs"][0]["event_id"],
    )
    for i, (event_id, day) in enumerate(
        [(-1, 29), (-1, 29), (existing_event_id, 29), (-2, 30)]
    ):
        event = {
            "event_id": event_id,
            "ts": f"2025-06-{day}T10:00:00Z",
            "kind": "page_view",
            "detail": "/cancel",
        }
        body = json.dumps({**event, "user_id": user_id, "prod_id": prod_id})
        tables["landing_lines"].append(
            {**tables["landing_lines"][0], "line_id": ~i, "feed": "logs", "body": body}
        )
    data_dir = write_sources(spark, tmp_path / "landed", **tables).folder

    new_events = run_sql(
        data_dir,
        f"SELECT * FROM ({LOG_INGEST_SQL}) ANTI JOIN behavior_logs USING (event_id)",
    ).to_pylist()
    merged_sources = write_sources(
        spark,
        tmp_path / "full",
        **{**tables, "behavior_logs": tables["behavior_logs"] + new_events},
    )
    count_cols = (
        "cancel_keyword_search_14d",
        "faq_cancel_views_14d",
        "cancel_page_visit_14d",
    )
    expected = {}
    for row in (
        row
        for row in read_snapshots(merged_sources.folder)
        if str(row["feature_date"]) == "2025-06-30"
    ):
        baseline = baseline_by_key[key := (row["user_id"], row["prod_id"])]
        scores = [
            expected_score(stored["v2.0.0"], snapshot) for snapshot in (baseline, row)
        ]
        expected[key] = (
            *key,
            *map(row.get, count_cols),
            sum(row[c] - baseline[c] for c in count_cols),
            *scores,
            expected_risk_level(scores[1]),
        )
    assert_rows_equal(
        collect_sorted_tuples(plans.ingest_to_risk_score(spark, data_dir)),
        list(expected.values()),
    )
    *_, new_signals, score_before, score, _ = expected[user_id, prod_id]
    assert new_signals >= 1 and score > score_before


def test_promotion_backtest(spark, stored, snapshots):
    rows = [
        {**row, "score": expected_score(stored["v2.0.0"], row)}
        for row in snapshots
        if row["label"] is not None
    ]
    rows.sort(
        key=lambda row: (row["feature_date"], -round(row["score"], 9), row["prod_id"])
    )
    rules = read_table(get_data_dir("sf0.001"), "promo_rules")
    totals = defaultdict(Counter)
    issued_coupon_keys = set()
    for rule_set, row in product({rule["rule_set"] for rule in rules}, rows):
        group_key = rule_set, row["feature_date"].replace(day=1)
        action, _ = brute_force.recommendation(
            rules, rule_set, {**row, "risk_level": expected_risk_level(row["score"])}
        )
        capped = (
            action == "coupon" and (*group_key, row["user_id"]) in issued_coupon_keys
        )
        issued_coupon_keys.update([(*group_key, row["user_id"])] * (action == "coupon"))
        sent = action != "none" and not capped
        totals[group_key].update(
            n=1, churners=row["label"], sends=sent, coupons=sent and action == "coupon"
        )
        totals[group_key].update(capped=capped, reached=sent and row["label"])
    assert collect_sorted_tuples(
        plans.promotion_backtest(spark, get_data_dir("sf0.001"))
    ) == sorted((*group_key, *counts.values()) for group_key, counts in totals.items())


def test_model_deploy(spark, stored, snapshots):
    def quantize(tensor):
        weights = np.array(tensor["weights"])
        scale = np.abs(tensor["weights"]).max() / 127
        return (
            {**tensor, "weights": np.round(weights / scale) * scale}
            if tensor["name"][0] in "WU"
            else tensor
        )

    models = {
        "v2.1.0-int8": {
            **stored["v2.1.0"],
            "lstm": list(map(quantize, stored["v2.1.0"]["lstm"])),
        }
    }
    models |= {version: stored[version] for version in ("v2.1.0", "v2.0.0")}
    test_rows = [
        row
        for row in snapshots
        if row["label"] is not None and row["feature_date"].month == 6
    ]
    eval_results = {}
    for version, model in models.items():
        scores = [expected_score(model, row) for row in test_rows]
        ranking_rows = [
            (round(score, 9), tuple(row.values())[:3], row["label"])
            for score, row in zip(scores, test_rows)
        ]
        n, positives, roc_auc, pr_auc, precision = metrics = (
            brute_force.ranking_metrics(ranking_rows)
        )
        passed = (
            (roc_auc or 0) >= 0.78
            and pr_auc >= 1.3 * positives / n
            and precision >= 0.35
        )
        eval_results[version] = (*metrics, np.mean(scores), passed)
    deployed_version = next(
        (version for version in models if eval_results[version][-1]), "v2.0.0"
    )
    serving_scores = [
        expected_score(models[deployed_version], row)
        for row in snapshots
        if row["label"] is None
    ]
    serving_stats = (
        True,
        len(serving_scores),
        sum(score >= 0.7 for score in serving_scores),
        np.mean(serving_scores),
    )
    expected = [
        (
            version,
            *eval_results[version],
            *(
                serving_stats
                if version == deployed_version
                else (False, None, None, None)
            ),
        )
        for version in models
    ]
    assert_rows_equal(
        collect_sorted_tuples(plans.model_deploy(spark, get_data_dir("sf0.001"))),
        expected,
    )


def test_quantized_model_meeting_kpis_is_deployed_idempotently(spark, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    data_dir = get_data_dir("sf0.001")
    for version in ("old", "new"):
        registry.publish(
            version, model_from_table(Sources(spark, data_dir).model_registry, "v2.1.0")
        )
    with pytest.raises(UnknownModelError):
        registry.in_service()
    registry.put_into_service("old")
    snapshots_df = weekly_snapshots(spark, data_dir, MODEL_FEATURES)
    first_run, second_run = (
        collect_sorted_tuples(
            deploy(registry, "new", snapshots_df, KpiTargets(0, 0, 0))
        )
        for _ in range(2)
    )
    assert first_run == second_run and [row[0] for row in first_run if row[-1]] == [
        "new-int8"
    ]
    assert [
        (deployment["previous"], deployment["version"])
        for deployment in registry.deployments()
    ] == [(None, "old"), ("old", "new-int8")]
    original_size, quantized_size = (
        next(tmp_path.glob(f"{name}/lstm-*.json")).stat().st_size
        for name in ("new", "new-int8")
    )
    assert quantized_size < original_size / 3


def test_live_retention_stream_matches_sequential_replay(spark, tmp_path, stored):
    data_dir = get_data_dir("sf0.001")
    cutoff = utc("2025-06-30")
    # Shift events before 30 June back one day so that Monday's snapshot holds the features as of 1 July.
    tables = {
        name: read_table(data_dir, name)
        for name in ("payments", "plan_events", "behavior_logs")
    }
    shifted_tables = {
        name: [
            {**row, "ts": row["ts"] - timedelta(days=1)}
            for row in rows
            if row["ts"] and row["ts"] < cutoff
        ]
        for name, rows in tables.items()
    }
    initial_sources = write_sources(
        spark,
        tmp_path,
        subscriptions=read_table(data_dir, "subscriptions"),
        **shifted_tables,
    )
    features_by_key = {
        (row["user_id"], row["prod_id"]): row
        for row in read_snapshots(initial_sources.folder)
        if row["label"] is None
    }
    signals = run_sql(
        data_dir,
        f"""WITH behavior_logs AS ({PARSED_LOG_LINES_SQL}) SELECT * FROM ({features_sql.CANCEL_SIGNALS_SQL})
            WHERE reason IS NULL AND abs(epoch(received_at) - epoch(ts)) <= 86400 AND day <= '2025-06-30'""",
    )
    signals = {row["line_id"]: row for row in signals.to_pylist()}
    seen_event_ids = {row["event_id"] for row in tables["behavior_logs"]}
    issued_coupon_keys = {
        (row["user_id"], row["month_start"])
        for row in run_sql(data_dir, ISSUED_COUPONS_SQL).to_pylist()
    }
    feature_by_kind = {
        "search": "cancel_keyword_search",
        "faq_view": "faq_cancel_views",
        "page_view": "cancel_page_visit",
    }
    rules = read_table(data_dir, "promo_rules")
    expected = []
    for line in sorted(
        read_table(data_dir, "landing_lines"),
        key=lambda line: (line["received_at"], line["line_id"]),
    ):
        if (signal := signals.get(line["line_id"])) and signal[
            "event_id"
        ] not in seen_event_ids:
            seen_event_ids.add(signal["event_id"])
            if row := features_by_key.get((signal["user_id"], signal["prod_id"])):
                row[f"{feature_by_kind[signal['kind']]}_14d"] += 1
                row["x_seq"][13 + (signal["day"] - cutoff.date()).days][
                    3 + list(feature_by_kind).index(signal["kind"])
                ] += 1
        if line["feed"] == "requests" and (
            row := features_by_key.get(key := parse_requested_pair(line["body"]))
        ):
            score = expected_score(stored["v2.0.0"], row)
            action = brute_force.recommendation(
                rules,
                "live",
                {**row, "score": score, "risk_level": expected_risk_level(score)},
            )
            user_month = (key[0], line["received_at"].date().replace(day=1))
            outcome = None
            if action[0] == "coupon":
                outcome = "capped" if user_month in issued_coupon_keys else "issued"
                issued_coupon_keys.add(user_month)
            visits = row["cancel_page_visit_14d"]
            expected.append(
                (
                    line["line_id"],
                    *key,
                    visits,
                    score,
                    expected_risk_level(score),
                    *action,
                    outcome,
                )
            )
    assert_rows_equal(
        collect_sorted_tuples(stream_live_retention(spark, data_dir)), expected
    )


def parse_requested_pair(body):
    with suppress(ValueError, TypeError, KeyError):
        pair = itemgetter("user_id", "prod_id")(json.loads(body))
        return pair if all(isinstance(value, str) for value in pair) else None
