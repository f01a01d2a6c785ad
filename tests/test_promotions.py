"""Tests for promotion rules, the coupon cap and experiment assignment, using synthetic data."""

import json
import random
from datetime import timedelta
from decimal import Decimal

import pytest

from stayput.plans.promotion import run_promotions
from stayput.promotions import duckdb_sql, queries
from stayput.promotions.experiments import with_arm
from stayput.promotions.rules import recommend
from stayput.session import session_conf, create_small_df
from stayput.warehouse import Warehouse
from tests.support import (
    NO_BROADCAST,
    assert_tables_equal,
    create_source_df,
    run_sql,
    stopped_before_publishing,
    collect_sorted_tuples,
    utc,
    write_sources,
)

RUN_TIME = utc("2025-06-30 12:00")
SCORED_PAIR_SCHEMA = "user_id string, prod_id string, score decimal(5,4), risk_level string, cancel_page_visit_14d bigint"


def rule(rule_id, priority, action_type, **overrides):
    return {
        "rule_id": rule_id,
        "rule_set": "live",
        "priority": priority,
        "action_type": action_type,
        **overrides,
    }


def coupon(action_id, user_id, created_at, result="success", **overrides):
    action_fields = {
        "action_type": "coupon",
        "result": result,
        "created_at": created_at,
    }
    return {
        "id": action_id,
        "user_id": user_id,
        "prod_id": "p",
        **action_fields,
        **overrides,
    }


@pytest.mark.parametrize("n_idle_rules", [0, 1500])
def test_recommend_applies_first_matching_rule(spark, n_idle_rules):
    rules = [
        rule(
            9,
            10,
            "coupon",
            risk_level="high",
            min_cancel_visits=1,
            coupon_id="it's 10%",
        ),
        rule(3, 20, "message", prod_id="b"),
        rule(2, 20, "plan_offer", min_score=Decimal("0.85")),
        rule(1, 0, "never", rule_set="draft"),
        *[
            rule(100 + n, 0, "never", min_cancel_visits=6 + n, prod_id="ab"[n % 2])
            for n in range(n_idle_rules)
        ],
    ]
    pairs = [
        ("1", "b", None, "high", 1),
        ("2", "b", Decimal("0.85"), "HIGH", 1),
        ("3", "b", None, None, 5),
        ("4", "a", Decimal("0.8499"), "high", 0),
    ]
    pairs, rules = create_small_df(spark, pairs, SCORED_PAIR_SCHEMA), create_source_df(
        spark, "promo_rules", rules
    )
    assert [row[5:] for row in collect_sorted_tuples(recommend(pairs, rules))] == [
        (9, "coupon", "it's 10%"),
        (2, "plan_offer", None),
        (3, "message", None),
        (None, "none", None),
    ]
    assert (
        collect_sorted_tuples(recommend(pairs, rules, "no such set"), "action_type")
        == [("none",)] * 4
    )


def test_coupon_cap_applies_per_user_and_utc_month(spark, tmp_path):
    march_end = utc("2025-03-31 23:59:59")
    april_start = utc("2025-04-01")
    candidates = [
        ("u", march_end, "0.7"),
        ("u", march_end, "0.9"),
        ("u", march_end, "0.9"),
        ("u", april_start, "0.7"),
        ("v", april_start, "1"),
    ]
    score_history = [
        {
            "id": event_id,
            "user_id": user_id,
            "scored_at": scored_at,
            "score": Decimal(score),
            "threshold": Decimal("0.7"),
        }
        for event_id, (user_id, scored_at, score) in enumerate(candidates)
    ]
    action_log = [
        coupon(1, "u", march_end, "fail"),
        coupon(2, "u", None),
        coupon(3, "v", utc("2025-04-30 23:00")),
    ]
    data_dir = write_sources(
        spark, tmp_path, ai_scored_event=score_history, ai_action_log=action_log
    ).folder
    decisions = [
        row[-1] for row in collect_sorted_tuples(queries.coupon_cap(spark, data_dir))
    ]
    assert decisions == ["capped", "granted", "capped", "granted", "already_issued"]


def test_coupon_audit_and_conversion_match_duckdb_on_skewed_data(spark, tmp_path):
    rng, start = random.Random(6), utc("2025-05-01")

    def generate_timestamp():
        return start + timedelta(
            days=rng.choice([0, 0, rng.randrange(60)]), microseconds=rng.randrange(2)
        )

    action_ids = rng.sample(range(2**23), 900)
    action_log = [
        coupon(
            action_id,
            rng.choice(["hot", str(rng.randrange(200))]),
            generate_timestamp(),
        )
        for action_id in action_ids
    ]
    payments = [
        {
            "payment_id": n,
            "user_id": "hot",
            "prod_id": "p",
            "status": "success",
            "coupon_amt": Decimal(1),
            "ts": ts,
        }
        for n, ts in enumerate(
            [
                start,
                start + timedelta(days=14, microseconds=1),
                start + timedelta(days=50),
            ]
        )
    ]
    data_dir = write_sources(
        spark, tmp_path, ai_action_log=action_log, payments=payments
    ).folder
    with session_conf(spark, NO_BROADCAST):
        assert_tables_equal(
            queries.coupon_cap_audit(spark, data_dir),
            run_sql(data_dir, duckdb_sql.COUPON_CAP_AUDIT_SQL),
        )
        assert_tables_equal(
            queries.coupon_conversion(spark, data_dir),
            run_sql(data_dir, duckdb_sql.COUPON_CONVERSION_SQL),
        )


def test_rerun_does_not_issue_duplicate_actions(spark, tmp_path):
    rules = [
        rule(1, 1, "coupon", risk_level="high", coupon_id="SAVE10"),
        rule(2, 2, "message"),
    ]
    sources = write_sources(
        spark,
        tmp_path,
        promo_rules=rules,
        ai_action_log=[coupon(4, "had", utc("2025-06-01"))],
    )
    action_log = (
        Warehouse(spark, f"{tmp_path}/out").start_from(sources, "action_log").action_log
    )

    def run_job(product_a_score):
        rows = [
            ("u", "a", product_a_score, "high", 0),
            ("u", "b", Decimal("0.8"), "high", 0),
            ("u", "c", None, "low", 0),
        ]
        pairs_df = create_small_df(
            spark, [*rows, ("had", "a", None, "high", 0)], SCORED_PAIR_SCHEMA
        )
        actions_df = run_promotions(
            pairs_df, sources.promo_rules, sources.score_history, action_log, RUN_TIME
        )
        return [
            outcome
            for *_, outcome in collect_sorted_tuples(
                actions_df, "user_id", "prod_id", "outcome"
            )
        ]

    with stopped_before_publishing("ai_action_log"):
        run_job(None)
    # In the last run, product "a" outscores "b"; this must not issue the user a second coupon.
    for product_a_score in (None, Decimal("0.9")):
        assert run_job(product_a_score) == ["capped", "capped", "issued", "issued"]
    logged_actions = collect_sorted_tuples(
        action_log.read().filter("id > 4"), "prod_id", "result", "created_at", "payload"
    )
    assert [(*row[:3], json.loads(row[3])) for row in logged_actions] == [
        (
            "b",
            "success",
            RUN_TIME,
            {"action": "coupon", "params": {"coupon_id": "SAVE10", "rule_id": 1}},
        ),
        ("c", "success", RUN_TIME, {"action": "message", "params": {"rule_id": 2}}),
    ]


def test_arm_assignment_follows_weights_and_varies_by_experiment(spark):
    users_df = spark.range(3000).selectExpr("string(id) AS user_id")
    pricing_assignments = collect_sorted_tuples(
        with_arm(users_df, "pricing", {"control": 0.1, "unused": 0, "a": 0.6, "b": 0.3})
    )
    assert {row[1:] for row in pricing_assignments} == {
        (bucket, "control" if bucket < 10 else "a" if bucket < 70 else "b")
        for bucket in range(100)
    }
    retention_assignments = collect_sorted_tuples(with_arm(users_df, "retention"))
    assert (
        sum(
            pricing[1] == retention[1]
            for pricing, retention in zip(pricing_assignments, retention_assignments)
        )
        < 60
    )
