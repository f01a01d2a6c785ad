"""Test report queries against hand-computed results for a small synthetic dataset.

User ``a`` churns on 12 May and ``b`` on 13 May, on either side of the label window boundary for the Monday 5 May
snapshot. User ``c`` is retained and has two products.
"""

import hashlib
import math
from datetime import date
from decimal import Decimal
from itertools import count

import pytest

from stayput.evaluation import queries as evaluation
from stayput.features import queries as features
from stayput.ingest import queries as ingest
from stayput.messaging import queries as messaging
from stayput.promotions import queries as promotions
from stayput.reports import queries as reports
from tests.support import assert_rows_equal, collect_sorted_tuples, utc, write_sources


def rows(column_names, *values):
    return [dict(zip(column_names.split(), row, strict=True)) for row in values]


def may(day):
    return date(2025, 5, day)


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    start_date, dec = date(2025, 4, 15), Decimal
    data_dir = write_sources(
        spark,
        tmp_path_factory.mktemp("service"),
        subscriptions=rows(
            "sbsc_id user_id prod_id sbsc_start_dt sbsc_end_dt",
            (1, "a", "p", start_date, may(12)),
            (2, "b", "p", start_date, may(13)),
            (3, "c", "p", start_date, None),
            (4, "c", "q", date(2025, 6, 30), None),
        ),
        payments=rows(
            "payment_id user_id prod_id ts status amount",
            *[(1, "a", "p", utc("2025-04-20"), "success", dec(10))] * 2,
            (2, "a", "p", utc("2025-05-12"), "fail", None),
            (3, "nobody", "p", None, "fail", None),
            (4, None, "p", utc("2025-04-20"), "fail", None),
        ),
        plan_events=rows(
            "plan_event_id user_id prod_id ts plan_price",
            (1, "c", "p", utc("2025-05-01"), dec(5)),
            (2, "c", "p", utc("2025-05-01"), dec(7)),
            (3, "c", "p", utc("2025-05-02"), None),
        ),
        behavior_logs=rows(
            "event_id user_id prod_id ts kind detail",
            (1, "a", "p", utc("2025-05-05"), "search", "Cancel? cancel refund"),
            (2, "b", "p", utc("2025-05-05"), "search", "CANCEL refund"),
            (3, "c", "p", utc("2025-06-23 23:59"), "search", "cancel"),
            (4, "c", "p", utc("2025-06-24"), "search", "refund"),
        ),
        ai_scored_event=rows(
            "id user_id prod_id feature_date model_version score threshold scored_at",
            (
                1,
                "a",
                "p",
                date(2025, 4, 28),
                "m",
                dec("0.4"),
                dec("0.4"),
                utc("2025-04-28"),
            ),
            (2, "a", "p", may(5), "m", dec("0.1"), dec("0.7"), utc("2025-05-05")),
            (3, "a", "p", may(5), "m", dec("0.7"), dec("0.7"), utc("2025-05-05")),
            (4, "b", "p", may(5), "m", dec("0.3999"), dec("0.7"), utc("2025-05-05")),
            (5, "a", "p", may(12), "m", dec(1), dec("0.7"), utc("2025-05-12")),
            (6, "c", "p", may(5), "m", dec(-1), dec("0.7"), utc("2025-05-05")),
        ),
        ai_user_metrics=rows(
            "user_id prod_id score risk_level scored_at",
            ("c", "p", dec("0.7"), "low", utc("2025-06-23")),
            ("c", "q", dec(-1), "high", None),
            ("a", "p", dec("0.5"), "high", None),
        ),
        ai_action_log=rows(
            "id user_id prod_id action_type related_event_id created_at",
            (1, "a", "p", "coupon", None, None),
            (2, "a", None, "coupon", 3, None),
            (3, "a", "p", "coupon", 2, utc("2025-05-04")),
            (4, "a", "p", "coupon", 2, utc("2025-05-05")),
            (5, "a", "p", "message", 2, None),
            (6, "a", "p", "coupon", 3, None),
        ),
        promo_rules=rows(
            "rule_id rule_set priority risk_level min_score action_type",
            (1, "live", 1, "high", None, "message"),
            (2, "draft", 1, None, dec("0.7"), "coupon"),
        ),
        help_docs=rows(
            "doc_id kind prod_id body",
            (1, "faq", None, "cancel"),
            (2, "terms", "p", "refund cancel"),
            (3, "faq", "q", "refund"),
            (4, "question", None, "refund"),
            (5, "faq", "p", "Cancel cancel"),
        ),
    ).folder
    return lambda query: query(spark, data_dir)


def test_source_quality(run):
    assert collect_sorted_tuples(run(ingest.source_quality_report)) == [
        ("behavior_logs", 4, 4, 0, 0, 0, 0),
        ("payments", 5, 4, 1, 1, 1, 1),
        ("plan_events", 3, 3, 0, 0, 0, 0),
    ]


def test_time_split_drops_dates_whose_label_window_overlaps_next_split(run):
    assert collect_sorted_tuples(
        run(features.time_split), "split", "feature_date", "user_id", "label"
    ) == [
        *[("test", date(2025, 6, day), "c", 0) for day in (2, 9, 16, 23)],
        *[("train", date(2025, 4, 21), user, 0) for user in "abc"],
        *[("validation", may(5), user, int(user == "a")) for user in "abc"],
        *[("validation", may(12), user, int(user == "b")) for user in "bc"],
        ("validation", may(19), "c", 0),
    ]


def test_feature_profile(run):
    profile_df = run(features.feature_profile).filter(
        "feature IN ('succ_cnt_30d', 'avg_amt_30d') AND split <> 'test'"
    )
    expected = [
        ("train", "avg_amt_30d", 3, 2, 10.0, 0.0, 10.0, 10.0, None),
        ("train", "succ_cnt_30d", 3, 0, 1 / 3, math.sqrt(2) / 3, 0.0, 1.0, None),
        ("validation", "avg_amt_30d", 6, 5, 10.0, 0.0, 10.0, 10.0, None),
        (
            "validation",
            "succ_cnt_30d",
            6,
            0,
            1 / 6,
            math.sqrt(5) / 6,
            0.0,
            1.0,
            -1 / math.sqrt(8),
        ),
    ]
    assert_rows_equal(collect_sorted_tuples(profile_df), expected)


def test_keyword_discovery_requires_three_labelled_users(run):
    assert_rows_equal(
        collect_sorted_tuples(run(features.cancel_keyword_discovery)),
        [("cancel", 3, 1, 1 / 3, True)],
    )


def test_score_outcomes(run):
    assert collect_sorted_tuples(
        run(evaluation.score_outcomes), "id", "risk_level", "label"
    ) == [
        (1, "medium", 0),
        (3, "high", 1),
        (4, "low", 0),
        (5, "high", None),
    ]


def test_threshold_sweep_uses_inclusive_thresholds(run):
    sweep = {
        float(row[1]): row[2:]
        for row in collect_sorted_tuples(run(evaluation.threshold_sweep))
    }
    assert len(sweep) == 19
    assert [sweep[threshold] for threshold in (0.35, 0.4, 0.7, 0.75)] == [
        (3, 1, 1, 1 / 3, 1),
        (2, 1, 2 / 3, 1 / 2, 1),
        (1, 1, 1 / 3, 1, 1),
        (0, 0, 0, None, 0),
    ]


def test_warning_lead_time_excludes_scores_on_churn_date(run):
    assert collect_sorted_tuples(run(evaluation.warning_lead_time)) == [
        (1, may(12), 2, date(2025, 4, 28), 14),
        (2, may(13), 0, None, None),
    ]


def test_score_drift(run):
    def compute_empty_bin_psi(proportion):
        return (proportion - 0.0001) * math.log(proportion / 0.0001)

    expected = [
        ("m", date(2025, 4, 28), 1, 0.4, 0.0),
        (
            "m",
            may(5),
            2,
            0.54995,
            compute_empty_bin_psi(1) + 2 * compute_empty_bin_psi(0.5),
        ),
        ("m", may(12), 1, 1.0, 2 * compute_empty_bin_psi(1)),
    ]
    assert_rows_equal(collect_sorted_tuples(run(evaluation.score_drift)), expected)


def test_risk_transitions(run):
    assert collect_sorted_tuples(run(evaluation.risk_transitions)) == [
        ("m", "high", "high", 1, 1, None),
        ("m", "medium", "high", 1, 1, 1),
    ]


def test_rule_change_impact(run):
    expected = [("message", "none", 2, 2, 0.5), ("none", "coupon", 1, 1, 0.7)]
    assert_rows_equal(
        collect_sorted_tuples(run(promotions.rule_change_impact)), expected
    )


def test_audit_trail_reports_first_matching_finding(run):
    findings = ["unlinked", "other_pair", "before_score", "below_threshold", "ok", "ok"]
    assert collect_sorted_tuples(
        run(promotions.action_audit_trail), "id", "finding"
    ) == list(enumerate(findings, 1))


def test_retrieval_excludes_passages_for_other_products_or_without_term_overlap(run):
    expected = [
        ("a", 1, 2, 3 / math.sqrt(10)),
        ("a", 2, 1, 2 / math.sqrt(5)),
        ("a", 3, 5, 2 / math.sqrt(5)),
        ("b", 1, 2, 1.0),
        ("b", 2, 1, math.sqrt(0.5)),
        ("b", 3, 5, math.sqrt(0.5)),
        ("c", 1, 2, math.sqrt(0.5)),
    ]
    assert_rows_equal(
        collect_sorted_tuples(
            run(messaging.passage_retrieval), "user_id", "rank", "doc_id", "cosine"
        ),
        expected,
    )


def test_monthly_churn_rate(run):
    expected = [
        ("p", may(1), 3, 2, 2 / 3, None),
        ("p", date(2025, 6, 1), 1, 0, 0.0, -1.0),
    ]
    assert_rows_equal(collect_sorted_tuples(run(reports.monthly_churn_rate)), expected)


def test_risk_dashboard_uses_score_instead_of_stored_risk_level(run):
    assert_rows_equal(
        collect_sorted_tuples(run(reports.risk_dashboard)),
        [("p", "high", 1, 0.7, 0, 7), ("q", "unscored", 1, None, 1, 0)],
    )


def test_ab_readout_and_significance_with_four_users_per_arm(spark, tmp_path):
    def generate_arm_users(in_control):
        buckets = (
            (
                f"user{n}",
                int(hashlib.md5(b"retention:user%d" % n).hexdigest()[:8], 16) % 100,
            )
            for n in count()
        )
        return [
            next(user for user, bucket in buckets if (bucket < 50) == in_control)
            for _ in range(4)
        ]

    def build_rows(users, **values):
        return [{"user_id": user, "prod_id": "p", **values} for user in users]

    control = generate_arm_users(True)
    treatment = generate_arm_users(False)
    event_ts = utc("2025-06-30 23:59")
    data_dir = write_sources(
        spark,
        tmp_path,
        subscriptions=build_rows(
            control[:2] + treatment[:1],
            sbsc_start_dt=may(1),
            sbsc_end_dt=date(2025, 6, 30),
        )
        + build_rows(control[2:] + treatment[1:], sbsc_start_dt=may(1))
        + build_rows(["joined too late"], sbsc_start_dt=may(2)),
        ai_scored_event=build_rows(
            control[:2] + treatment[:2], feature_date=may(31), score=Decimal("0.7")
        ),
        payments=build_rows(
            treatment[:1] + control[3:],
            status="success",
            coupon_amt=Decimal(1),
            ts=event_ts,
        ),
        ai_action_log=build_rows(
            control + treatment[:1],
            action_type="message",
            result="success",
            created_at=event_ts,
        ),
    ).folder
    assert collect_sorted_tuples(promotions.ab_readout(spark, data_dir)) == [
        ("control", 4, 0.5, 2, 0, 4, None, None, None),
        ("treatment", 4, 0.25, 2, 0.5, 1, -0.5, 50, 0.75),
    ]
    churn_margin = 1.959964 * math.sqrt(7 / 64)
    conversion_margin = 1.959964 * math.sqrt(1 / 8)
    assert collect_sorted_tuples(
        promotions.ab_significance(spark, data_dir),
        "kpi",
        "difference",
        "ci_high",
        "significant",
    ) == [
        ("churn_rate", -0.25, pytest.approx(churn_margin - 0.25), False),
        ("conversion_rate", 0.5, pytest.approx(conversion_margin + 0.5), False),
    ]
