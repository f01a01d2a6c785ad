"""End-to-end tests for the scheduled jobs, including a restart after an interrupted run."""

import json
from collections import Counter
from datetime import date, timedelta
from statistics import fmean

import pytest

from stayput import settings
from stayput.functions.dates import utc_midnight
from stayput.functions.risk import RiskThresholds
from stayput.models.boosting import TreeSettings
from stayput.models.ensemble import NetworkSettings
from stayput.models.registry import model_from_table
from stayput.plans.end_to_end import run_end_to_end
from stayput.plans.queries import churn_end_to_end, score_response
from stayput.plans.scoring import Scorer
from stayput.sources.catalog import Sources
from stayput.warehouse import Warehouse
from tests.support import (
    get_data_dir,
    read_table,
    collect_dicts,
    stopped_before_publishing,
    write_sources,
)

SMALL_TREES = TreeSettings(n_trees=20, max_depth=3, max_bins=64)


@pytest.fixture(scope="module")
def sources(spark):
    return Sources(spark, get_data_dir("sf0.01"))


@pytest.fixture(scope="module")
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture(scope="module")
def result(sources, warehouse):
    """Interrupt the pipeline at its last step, then rerun it. Risk thresholds are low enough to trigger coupons."""
    dates = (settings.OBSERVED_THROUGH, settings.PERIOD_START)
    thresholds = RiskThresholds(0.3, 0.33)

    def run_pipeline():
        return run_end_to_end(
            sources, warehouse, *dates, SMALL_TREES, NetworkSettings(), thresholds
        )

    with stopped_before_publishing("ai_action_log"):
        run_pipeline()
    return collect_dicts(run_pipeline())


def get_appended_rows(table, sources, table_name):
    return collect_dicts(
        table.read().filter(
            f"id > {max(row['id'] for row in read_table(sources.folder, table_name))}"
        )
    )


def pair_of(row):
    return row["user_id"], row["prod_id"]


def test_cancel_page_visitors_score_higher(result):
    visitor_mean = fmean(row["score"] for row in result if row["cancel_page_visit_14d"])
    non_visitor_mean = fmean(
        row["score"] for row in result if not row["cancel_page_visit_14d"]
    )
    assert 0 < non_visitor_mean < visitor_mean < 1


def test_every_score_is_recorded_once_with_explanation(result, sources, warehouse):
    events = get_appended_rows(warehouse.score_history, sources, "ai_scored_event")
    assert sorted((*pair_of(row), float(row["score"])) for row in events) == sorted(
        (*pair_of(row), round(row["score"], 4)) for row in result
    )
    assert all(len(json.loads(row["explanation"])) == 3 for row in events)
    assert {row["model_version"] for row in events} <= set(warehouse.models.versions())


def test_issued_actions_are_logged_once_and_linked_to_new_scores(
    result, sources, warehouse
):
    pairs_by_event_id = {
        row["id"]: pair_of(row)
        for row in get_appended_rows(
            warehouse.score_history, sources, "ai_scored_event"
        )
    }
    actions = get_appended_rows(warehouse.action_log, sources, "ai_action_log")
    assert actions and all(
        pairs_by_event_id[row["related_event_id"]] == pair_of(row) for row in actions
    )
    assert sorted(map(pair_of, actions)) == sorted(
        pair_of(row) for row in result if row["outcome"] == "issued"
    )
    assert all(
        (row["outcome"] is None) == (row["action_type"] == "none") for row in result
    )
    assert set(
        Counter(
            row["user_id"] for row in actions if row["action_type"] == "coupon"
        ).values()
    ) == {1}


def test_scorer_rejects_model_with_unknown_features(sources):
    with pytest.raises(ValueError, match="unknown features"):
        Scorer("lab-1", model_from_table(sources.model_registry, "lab-1"))


def test_response_contains_score_factors_and_recommendation(spark):
    responses = [
        json.loads(row["response"])
        for row in collect_dicts(score_response(spark, get_data_dir("sf0.001")))
    ]
    assert {tuple(response) for response in responses} == {
        ("model_version", "score", "risk_level", "top_factors", "recommendation")
    }
    coupon_responses = [
        response
        for response in responses
        if response["recommendation"]["action"] == "coupon"
    ]
    assert coupon_responses and all(
        response["score"] >= 0.7 for response in coupon_responses
    )
    assert coupon_responses[0]["recommendation"]["params"] == {"coupon_id": "SAVE10"}
    lowest_scoring = min(responses, key=lambda response: response["score"])
    assert (
        lowest_scoring["recommendation"] == {"action": "none", "params": {}}
        and len(lowest_scoring["top_factors"]) == 3
    )


@pytest.fixture(scope="module")
def clear_churners(spark, tmp_path_factory):
    """Write synthetic source tables in which every churner visits the cancel page a week before churning.

    Two users are about to churn, one of them on two products. Returns the data directory.
    """
    end_dates = {
        (f"left {n}", "p"): date(2025, 1, 14) + timedelta(days=7 * (n % 24))
        for n in range(240)
    }
    end_dates |= {(f"stays {n}", "p"): None for n in range(300)}
    end_dates |= dict.fromkeys(
        [("one", "p"), ("two", "p"), ("two", "q")], date(2025, 7, 1)
    )
    subscriptions = [
        {
            "sbsc_id": n,
            "user_id": user_id,
            "prod_id": prod_id,
            "sbsc_start_dt": date(2024, 1, 1),
            "sbsc_end_dt": end_date,
        }
        for n, ((user_id, prod_id), end_date) in enumerate(end_dates.items())
    ]
    visit_fields = {"kind": "page_view", "detail": "/cancel"}
    visits = [
        {
            **row,
            **visit_fields,
            "event_id": row["sbsc_id"],
            "ts": utc_midnight(row["sbsc_end_dt"] - timedelta(days=7)),
        }
        for row in subscriptions
        if row["sbsc_end_dt"]
    ]
    rule = {
        "rule_id": 1,
        "rule_set": "live",
        "priority": 1,
        "risk_level": "high",
        "action_type": "coupon",
    }
    data_dir = tmp_path_factory.mktemp("churners")
    return write_sources(
        spark,
        data_dir,
        subscriptions=subscriptions,
        behavior_logs=visits,
        promo_rules=[rule],
    ).folder


def test_pipeline_issues_and_caps_coupons_with_default_settings(spark, clear_churners):
    rows = collect_dicts(churn_end_to_end(spark, clear_churners))
    assert fmean(row["score"] for row in rows) == pytest.approx(3 / len(rows), abs=0.02)
    assert sorted(
        (*pair_of(row), row["risk_level"], row["outcome"])
        for row in rows
        if row["outcome"]
    ) == [
        ("one", "p", "high", "issued"),
        ("two", "p", "high", "issued"),
        ("two", "q", "high", "capped"),
    ]
