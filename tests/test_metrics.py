"""Tests for ranking metrics against hand-computed values and a brute-force reference."""

import random
from decimal import Decimal

import pytest

from stayput.evaluation import approximate, metrics, thresholds
from stayput.session import create_small_df
from tests import brute_force
from tests.support import assert_rows_equal, collect_sorted_tuples

SCORED_ROWS = [
    (0.9, 1, 1),
    (0.8, 2, 0),
    (0.8, 3, 1),
    (0.6, 4, 0),
    (0.4, 5, 1),
    (0.2, 6, 0),
]


def scored(spark, rows):
    return create_small_df(spark, rows, "score double, id bigint, label int")


@pytest.mark.parametrize(
    ("rows", "k", "expected"),
    [
        (SCORED_ROWS, 2, (6, 3, 13 / 18, 34 / 45, 1.0)),
        (SCORED_ROWS, 10, (6, 3, 13 / 18, 34 / 45, 0.5)),
        (
            [(0.5, row_id, int(row_id == 0)) for row_id in range(4)],
            3,
            (4, 1, 0.5, 0.25, 0.0),
        ),
        ([(0.1, 1, 1), (0.2, 2, 1)], 1, (2, 2, None, 1.0, 1.0)),
        ([(0.1, 1, 0)], 1, (1, 0, None, None, 0.0)),
        ([], 1, (0, 0, None, None, None)),
    ],
    ids=[
        "tie at rank k",
        "fewer rows than k",
        "all tied",
        "no negatives",
        "no positives",
        "no rows",
    ],
)
def test_ranking_metrics_match_known_values(spark, rows, k, expected):
    assert_rows_equal(
        collect_sorted_tuples(
            metrics.ranking_metrics(scored(spark, rows), ["id"], k=k)
        ),
        [expected],
    )


def test_grouped_metrics_with_ties_match_brute_force(spark):
    rng = random.Random(2)
    rows = [
        (
            rng.choice([0.5, rng.random(), round(rng.gauss(0, 3), 0)]),
            row_id,
            int(rng.random() < 0.3),
            group,
        )
        for row_id, group in enumerate(rng.choices(["a", "a", "b", None], k=2000))
    ]
    scores_df = create_small_df(
        spark, rows, "score double, id int, label int, g string"
    )
    expected = [
        (g, *brute_force.ranking_metrics([row[:3] for row in rows if row[3] == g]))
        for g in ("a", "b", None)
    ]
    assert_rows_equal(
        collect_sorted_tuples(metrics.ranking_metrics(scores_df, ["id"], ["g"])),
        expected,
    )


def test_curve_has_one_point_per_distinct_score(spark):
    points = collect_sorted_tuples(metrics.curve_points(scored(spark, SCORED_ROWS)))
    assert [point[:3] for point in points] == [
        (0.2, 3, 3),
        (0.4, 3, 2),
        (0.6, 2, 2),
        (0.8, 2, 1),
        (0.9, 1, 0),
    ]
    assert points[3][3:] == pytest.approx((2 / 3, 1 / 3, 2 / 3))


@pytest.mark.parametrize(
    "row", [(None, 1, 1), (float("nan"), 1, 1), (0.5, 1, 2), (0.5, 1, None)]
)
def test_invalid_score_or_label_raises(spark, row):
    with pytest.raises(Exception, match="metrics need a score"):
        metrics.count_by_score(scored(spark, [row])).collect()


@pytest.mark.parametrize("width", [1, 1e-6], ids=["spread out", "crowded into one bin"])
def test_auc_estimates_are_within_error_bounds(spark, width):
    rng = random.Random(4)
    rows = [
        ((probability := rng.random()) * width, row_id, int(rng.random() < probability))
        for row_id in range(3000)
    ]
    n, positives, roc_auc, pr_auc, _ = brute_force.ranking_metrics(rows)
    assert collect_sorted_tuples(approximate.estimate_areas(scored(spark, rows))) == [
        (
            n,
            positives,
            pytest.approx(roc_auc, abs=0.005),
            pytest.approx(pr_auc, abs=0.01),
        )
    ]


def test_kpi_thresholds_are_inclusive_and_null_metrics_fail(spark):
    rows = [
        (10, 5, 0.78, 0.65, 0.35),
        (20, 10, 0.7799, 0.9, 0.9),
        (30, 0, None, None, 0.0),
        (0, 0, None, None, None),
    ]
    metrics_df = create_small_df(
        spark,
        rows,
        "n long, positives long, roc_auc double, pr_auc double, precision_at_k double",
    )
    assert collect_sorted_tuples(
        metrics.with_kpi_checks(metrics_df),
        "n",
        "roc_ok",
        "pr_ok",
        "precision_ok",
        "passed",
    ) == [
        (0, False, False, False, False),
        (10, True, True, True, True),
        (20, False, True, True, False),
        (30, False, False, False, False),
    ]


def test_deciles_break_ties_by_id_but_budget_threshold_never_splits_ties(spark):
    rows = [
        ("v", i << 19, Decimal("0.8"), Decimal("0.7"), int(i >= 27)) for i in range(30)
    ]
    schema = "model_version string, id long, score decimal(5,4), threshold decimal(5,4), label int"
    tied_df = create_small_df(spark, rows, schema)
    assert collect_sorted_tuples(
        thresholds.decile_table(tied_df), "decile", "n", "positives", "gain"
    ) == [(decile, 3, 3 * (decile == 1), 1.0) for decile in range(1, 11)]
    assert collect_sorted_tuples(thresholds.threshold_within_budget(tied_df)) == [
        ("v", 30, 3, None, 0, 0)
    ]
