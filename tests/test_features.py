"""Tests for labels, window boundaries and the feature store, using synthetic rows."""

import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stayput.features import duckdb_sql, events, queries, snapshots
from stayput.features.corrections import backfill_late_arrivals, merge_labels
from stayput.features.labels import LabelRule
from stayput.features.store import FeatureStore, publish_serving, serving_table
from stayput.functions.dates import days_between, utc_midnight
from stayput.operators.constraints import ConstraintError
from stayput.session import create_small_df
from stayput.sources.catalog import Sources
from tests.support import (
    assert_tables_equal,
    get_data_dir,
    get_dirty_data_dir,
    create_source_df,
    get_physical_plan,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
    write_sources,
)

DAY = date(2025, 3, 3)
LABEL_RULE = LabelRule(date(2025, 6, 30))
PAIR = {"user_id": "u", "prod_id": "p"}
SUBSCRIPTIONS = [{**PAIR, "sbsc_id": 1, "sbsc_start_dt": date(2024, 1, 1)}]


def day(offset):
    return None if offset is None else DAY + timedelta(days=offset)


def at(day_offset, microseconds=0):
    return utc_midnight(day(day_offset)) + timedelta(microseconds=microseconds)


def payment(payment_id, ts, status="success", amount=None, **overrides):
    return {
        **PAIR,
        "payment_id": payment_id,
        "ts": ts,
        "status": status,
        "amount": amount,
        "received_at": ts,
        **overrides,
    }


def signal(event_id, ts, kind="search", detail="cancel", **overrides):
    return {
        **PAIR,
        "event_id": event_id,
        "ts": ts,
        "kind": kind,
        "detail": detail,
        "received_at": ts,
        **overrides,
    }


def compute_snapshot_features(spark, folder, features, **tables):
    sources = write_sources(spark, folder, subscriptions=SUBSCRIPTIONS, **tables)
    (row,) = collect_dicts(
        snapshots.build_snapshots_from_sources(sources, [DAY], LABEL_RULE, features)
    )
    return [row[feature.name] for feature in features]


def test_labels_at_subscription_period_and_horizon_boundaries(spark):
    periods_by_user = {
        "ends on the day": [(-5, 0)],
        "ends next day": [(-5, 1)],
        "ends at the horizon": [(0, 7)],
        "ends after it": [(-5, 8)],
        "starts later": [(1, None)],
        "no start": [(None, None)],
        "overlapping": [(-9, 3), (-2, None), (-2, None)],
        "renewed later": [(-9, 3), (3, None)],
        "ends before its start": [(-1, -3)],
    }
    rows = [
        {
            "user_id": user,
            "prod_id": "p",
            "sbsc_start_dt": day(start),
            "sbsc_end_dt": day(end),
        }
        for user, periods in periods_by_user.items()
        for start, end in periods
    ]
    subscriptions_df = create_source_df(spark, "subscriptions", rows)
    expected = {
        "ends next day": 1,
        "ends at the horizon": 1,
        "ends after it": 0,
        "overlapping": 0,
        "renewed later": 1,
    }
    for observed_days, labels in ((7, expected), (6, dict.fromkeys(expected))):
        snapshots_df = snapshots.build_snapshots(
            subscriptions_df, [DAY], LabelRule(day(observed_days))
        )
        assert dict(collect_sorted_tuples(snapshots_df, "user_id", "label")) == labels


def test_payment_windows_exclude_snapshot_date(spark, tmp_path):
    boundaries = [at(-30, -1), at(-30), at(-14, -1), at(-14), at(0, -1), at(0)]
    payments = [
        payment(n, ts, amount=Decimal(2**n), coupon_amt=Decimal(2**n))
        for n, ts in enumerate(boundaries)
    ]
    payments += [
        payments[3],
        payment(10, at(-1)),
        payment(11, at(-20), "refund", Decimal("-1.25")),
        payment(12, at(-1), "SUCCESS "),
        payment(13, None, "fail", received_at=at(-1)),
        payment(14, at(-15), "fail", Decimal(99)),
    ]
    values = compute_snapshot_features(
        spark, tmp_path, snapshots.PAYMENT_FEATURES, payments=payments
    )
    assert values == [0, 1, 3, 5, 24, 30, 0, Decimal("-1.25"), 12.0, 7.5]


def test_signals_use_ascii_only_case_folding_and_populate_sequence(spark, tmp_path):
    details = ["How to\nCANCEL", "구독해지", "ｃａｎｃｅｌ", "해지", "cance l", None]
    signals = [
        signal(event_id, at(-14), detail=detail)
        for event_id, detail in enumerate(details)
    ]
    signals += [
        signals[0],
        signal(10, at(-1), "Search"),
        signal(11, at(0, -1), "page_view"),
        signal(12, at(-15)),
    ]
    features = [*snapshots.BEHAVIOR_FEATURES, snapshots.SEQUENCE]
    *counts, sequence = compute_snapshot_features(
        spark,
        tmp_path,
        features,
        behavior_logs=signals,
        payments=[payment(1, at(-1), "fail")],
    )
    assert counts == [2, 0, 1]
    assert sequence == [[0, 0, 0, 2, 0, 0], *[[0] * 6] * 12, [1, 0, 0, 0, 0, 1]]


def test_plan_changes_for_hot_key_are_ordered_deterministically(spark, tmp_path):
    rng = random.Random(5)
    timestamps = [
        at(rng.randint(-120, 120), rng.choice([0, 1, 10**9, 5 * 10**9]))
        for _ in range(150)
    ]
    plan_events = [
        {
            **PAIR,
            "plan_event_id": event_id,
            "ts": rng.choice([at(-3), rng.choice(timestamps)]),
            "plan_id": rng.choice(["a", "b", "B", None]),
            "plan_price": rng.choice([Decimal(1), Decimal(2), None]),
        }
        for event_id in rng.sample(range(-(2**23), 2**23), 3000)
    ]
    folder = write_sources(
        spark, tmp_path, subscriptions=SUBSCRIPTIONS, plan_events=plan_events
    ).folder
    assert_tables_equal(
        queries.plan_change_features(spark, folder),
        run_sql(folder, duckdb_sql.PLAN_CHANGE_FEATURES_SQL),
    )


def test_snapshot_build_bounds_partition_size(spark, monkeypatch):
    days = [day(-7 * week) for week in range(20)]
    periods = [
        {**SUBSCRIPTIONS[0], "sbsc_id": n, "user_id": f"u{n}"} for n in range(2000)
    ]
    subscriptions_df = create_source_df(spark, "subscriptions", periods)
    expected_df = snapshots.build_snapshots(subscriptions_df, days, LABEL_RULE)
    monkeypatch.setattr(snapshots, "SNAPSHOTS_PER_TASK", 2000)
    actual_df = snapshots.build_snapshots(subscriptions_df, days, LABEL_RULE)
    assert (
        max(n for _, n in actual_df.groupBy(F.spark_partition_id()).count().collect())
        < 3000
    )
    assert_tables_equal(actual_df, expected_df)


@pytest.mark.parametrize(
    ("table", "key", "fields", "measures_of"),
    [
        (
            "payments",
            "payment_id",
            {"status": "success", "amount": Decimal("9.99")},
            events.payment_measures,
        ),
        (
            "behavior_logs",
            "event_id",
            {"kind": "search", "detail": "cancel"},
            events.signal_measures,
        ),
    ],
)
def test_deduplication_bounds_partition_size(
    spark, monkeypatch, table, key, fields, measures_of
):
    noon = datetime(2025, 3, 3, 12, tzinfo=timezone.utc)
    rows = [
        {
            **PAIR,
            **fields,
            key: n % 4000,
            "ts": noon,
            "received_at": noon + timedelta(seconds=n),
        }
        for n in range(5000)
    ]
    source_df = create_source_df(spark, table, rows)
    expected_df = measures_of(create_source_df(spark, table, rows[:4000]), DAY, DAY)
    monkeypatch.setattr(events, "EVENTS_PER_TASK", 250)
    monkeypatch.setattr(events, "SMALL_SOURCE_BYTES", 0)
    actual_df = measures_of(source_df, DAY, DAY)
    assert (
        max(n for _, n in actual_df.groupBy(F.spark_partition_id()).count().collect())
        <= 250
    )
    assert_tables_equal(actual_df, expected_df)


def test_daily_payment_aggregation_bounds_partition_size_without_implicit_shuffle(
    spark, monkeypatch
):
    users = [f"u{n}" for n in range(400)]
    subscriptions_df = create_source_df(
        spark,
        "subscriptions",
        [{**SUBSCRIPTIONS[0], "user_id": user} for user in ["u", *users]],
    )
    hot_key_payments = [payment(n, at(-1), amount=Decimal(n)) for n in range(2000)]
    other_payments = [
        payment(-1 - n, at(-1 - n % 29), amount=Decimal(n), user_id=users[n % 400])
        for n in range(2000)
    ]
    payments_df = create_source_df(
        spark,
        "payments",
        [
            *hot_key_payments,
            *other_payments,
            *hot_key_payments[:50],
            *other_payments[:50],
        ],
    )

    def build_payment_snapshots():
        return snapshots.build_snapshots(
            subscriptions_df,
            [DAY],
            LABEL_RULE,
            snapshots.PAYMENT_FEATURES,
            payments=payments_df,
        )

    expected_df = build_payment_snapshots()
    monkeypatch.setattr(events, "EVENTS_PER_TASK", 250)
    monkeypatch.setattr(events, "SMALL_SOURCE_BYTES", 0)
    actual_df = build_payment_snapshots()
    assert "ENSURE_REQUIREMENTS" not in get_physical_plan(actual_df)
    assert (
        max(n for _, n in actual_df.groupBy(F.spark_partition_id()).count().collect())
        <= 50
    )
    assert_tables_equal(actual_df, expected_df)
    daily_sums_df = events.payment_measures(payments_df, day(-30), DAY, summed=True)
    assert daily_sums_df.filter(
        "user_id = 'u'"
    ).count() <= events.estimate_num_partitions(payments_df, day(-30), DAY)


def test_plan_event_sort_bounds_partition_size(spark, monkeypatch):
    rows = [
        {
            **PAIR,
            "user_id": f"u{n % 1000}",
            "plan_event_id": n,
            "ts": at(n // 1000 - 4),
            "plan_id": f"plan{n % 3}",
        }
        for n in range(5000)
    ]
    source_df = create_source_df(spark, "plan_events", rows)
    expected_df = events.switch_measures(source_df, day(-3), DAY)
    monkeypatch.setattr(events, "EVENTS_PER_TASK", 250)
    monkeypatch.setattr(events, "SMALL_SOURCE_BYTES", 0)
    actual_df = events.switch_measures(source_df, day(-3), DAY)
    partition_sizes = [
        n for _, n in actual_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) <= 350
    assert_tables_equal(actual_df, expected_df)


def test_store_writes_validates_and_publishes_with_bounded_partition_size(
    spark, tmp_path, monkeypatch
):
    periods = [
        {
            **SUBSCRIPTIONS[0],
            "sbsc_id": n,
            "user_id": f"u{n}",
            "sbsc_end_dt": day(-1) if n % 2 else None,
        }
        for n in range(1000)
    ]
    days = [day(-7), DAY, day(7)]
    store = FeatureStore(spark, f"{tmp_path}/store", features=())
    monkeypatch.setattr("stayput.session.ROWS_PER_TASK", 200)
    store.build(write_sources(spark, tmp_path, subscriptions=periods), days, LABEL_RULE)
    assert (
        max(n for _, n in store.read().groupBy(F.input_file_name()).count().collect())
        <= 250
    )
    with pytest.raises(ConstraintError, match="3 null or repeated"):
        store.replace_days(
            store.read().union(store.read().filter("user_id = 'u0'")),
            days,
            len(periods),
        )
    with pytest.raises(ConstraintError, match="outside the days"):
        store.replace_days(store.read(), days[:2], len(periods))

    serving = serving_table(spark, f"{tmp_path}/serving", features=())
    published_dfs = []
    monkeypatch.setattr(serving, "replace", published_dfs.append)
    publish_serving(store, serving, day(2))
    (latest_df,) = published_dfs
    assert (
        max(n for _, n in latest_df.groupBy(F.spark_partition_id()).count().collect())
        <= 200
    )
    assert dict(collect_sorted_tuples(latest_df, "user_id", "age_days")) == {
        f"u{n}": 9 if n % 2 else 2 for n in range(1000)
    }


def test_all_features_match_reference_sql_when_partitioned_by_event_volume(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(3)
    users = [f"u{n}" for n in range(100)]

    def sample_user_and_timestamp():
        user = rng.choice(["u0", rng.choice([*users, None])])
        return {
            "user_id": user,
            "ts": at(rng.randint(-100, 40), rng.choice([0, 5 * 10**9])),
        }

    def sample_price():
        return rng.choice([Decimal("9.99"), Decimal("-0.01"), None])

    statuses = ["success", "fail", "refund", None]
    kinds = [*events.SIGNAL_MEASURES, None]
    payments = [
        payment(
            n,
            status=statuses[n % 4],
            amount=sample_price(),
            **sample_user_and_timestamp(),
        )
        for n in range(2000)
    ]
    signals = [
        signal(n, kind=kinds[n % 4], **sample_user_and_timestamp()) for n in range(2000)
    ]
    plan_events = [
        {
            **PAIR,
            **sample_user_and_timestamp(),
            "plan_event_id": n,
            "plan_id": rng.choice("abc"),
            "plan_price": sample_price(),
        }
        for n in range(2000)
    ]
    folder = write_sources(
        spark,
        tmp_path,
        subscriptions=[
            {**SUBSCRIPTIONS[0], "sbsc_id": n, "user_id": user}
            for n, user in enumerate(users)
        ],
        payments=payments + payments[:200],
        behavior_logs=signals + signals[:200],
        plan_events=plan_events,
    ).folder
    monkeypatch.setattr(events, "EVENTS_PER_TASK", 150)
    monkeypatch.setattr(events, "SMALL_SOURCE_BYTES", 0)
    snapshots_df = queries.weekly_snapshots(spark, folder, snapshots.STATIC_FEATURES)
    partition_sizes = [
        n for _, n in snapshots_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 5
    assert_tables_equal(snapshots_df, run_sql(folder, duckdb_sql.FEATURE_TABLE_SQL))


def test_snapshot_plan_prunes_unused_inputs_and_has_no_joins(spark):
    snapshots_df = snapshots.build_snapshots_from_sources(
        Sources(spark, get_data_dir("sf0.001")),
        [DAY],
        LABEL_RULE,
        snapshots.BEHAVIOR_FEATURES,
    )
    assert sorted(path.rsplit("/", 1)[1] for path in snapshots_df.inputFiles()) == [
        "behavior_logs.parquet",
        "subscriptions.parquet",
    ]
    for forbidden_term in ("Join", "received_at", "holder_name"):
        assert forbidden_term not in get_physical_plan(snapshots_df)


def test_approximate_cancel_intent_counts_are_within_tolerance(spark):
    exact = {
        row[:2]: row[2]
        for row in collect_sorted_tuples(
            run_sql(get_dirty_data_dir(), duckdb_sql.EXACT_CANCEL_INTENT_USERS_SQL)
        )
    }
    estimated = {
        row[:2]: row[2]
        for row in collect_sorted_tuples(
            queries.cancel_intent_users_approx(spark, get_dirty_data_dir())
        )
    }
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_late_arrival_backfill_is_idempotent(spark, tmp_path):
    days = [day(-7), DAY, day(7)]
    on_time_payments = [payment(1, at(-10), amount=Decimal(5))]
    late_payments = [payment(2, at(-2), amount=Decimal(7), received_at=at(8))] * 2
    late_signals = [
        signal(1, at(6), received_at=at(7)),
        signal(2, at(-2), received_at=at(1), user_id="unknown"),
    ]
    store = FeatureStore(spark, f"{tmp_path}/store")
    store.build(
        write_sources(
            spark,
            tmp_path / "then",
            subscriptions=SUBSCRIPTIONS,
            payments=on_time_payments,
        ),
        days,
        LABEL_RULE,
    )
    unaffected_files = store.read(last=day(-7)).inputFiles()
    updated_sources = write_sources(
        spark,
        tmp_path / "now",
        subscriptions=SUBSCRIPTIONS,
        payments=on_time_payments + late_payments,
        behavior_logs=late_signals,
    )
    for _ in range(2):
        corrected_df = backfill_late_arrivals(
            store,
            updated_sources.payments,
            updated_sources.behavior_logs,
            updated_sources.plan_events,
        )
        assert collect_sorted_tuples(
            corrected_df, "feature_date", "late_payments", "late_signals"
        ) == [(DAY, 1, 0), (day(7), 1, 1)]
        assert len(store.commits()) == 2
    assert_tables_equal(
        store.read(),
        snapshots.build_snapshots_from_sources(
            updated_sources, days, LABEL_RULE, store.features
        ),
    )
    assert store.read(last=day(-7)).inputFiles() == unaffected_files


def test_merge_fills_matured_labels_without_overwriting_existing_labels(
    spark, tmp_path
):
    store = FeatureStore(spark, f"{tmp_path}/store", snapshots.BEHAVIOR_FEATURES)
    initial_sources = write_sources(
        spark,
        tmp_path / "then",
        subscriptions=SUBSCRIPTIONS,
        behavior_logs=[signal(1, at(-1))],
    )
    store.build(initial_sources, [day(-1), DAY], LabelRule(day(6)))
    unaffected_files = store.read(last=day(-1)).inputFiles()
    cancelled_df = create_source_df(
        spark, "subscriptions", [{**SUBSCRIPTIONS[0], "sbsc_end_dt": day(3)}]
    )
    labels_df = snapshots.build_snapshots(
        cancelled_df, [day(-1), DAY, day(1)], LabelRule(day(7))
    )

    merged = collect_sorted_tuples(
        merge_labels(store, labels_df), "feature_date", "label", "outcome"
    )
    assert merged == [
        (day(-1), 0, "kept"),
        (DAY, 1, "matured"),
        (day(1), None, "inserted"),
    ]
    stored = collect_sorted_tuples(
        store.read(), "feature_date", "label", "cancel_keyword_search_14d"
    )
    assert stored == [(day(-1), 0, 0), (DAY, 1, 1), (day(1), None, None)]
    assert store.read(last=day(-1)).inputFiles() == unaffected_files
    assert (
        collect_sorted_tuples(merge_labels(store, labels_df), "outcome")
        == [("kept",)] * 3
    )
    assert len(store.commits()) == 2


def test_merge_reports_only_persisted_labels(spark, tmp_path, monkeypatch):
    sources = write_sources(spark, tmp_path, subscriptions=SUBSCRIPTIONS)
    store = FeatureStore(spark, f"{tmp_path}/store", features=())
    store.build(sources, [DAY], LabelRule(DAY))
    monkeypatch.setattr(store, "replace_days", lambda df, days: None)
    labels_df = snapshots.build_snapshots(sources.subscriptions, [DAY], LABEL_RULE)
    assert collect_sorted_tuples(
        merge_labels(store, labels_df), "label", "outcome"
    ) == [(None, "matured")]


def test_days_between_returns_only_snapshot_dates_in_range(spark):
    days = [day(10), DAY, day(3), day(3)]
    date_ranges = [
        (day(start), day(end)) for start in range(-2, 13) for end in range(start, 13)
    ]
    dates_in_range = days_between(days, F.col("start"), F.col("end")).alias("reached")
    assert collect_sorted_tuples(
        create_small_df(spark, date_ranges, "start date, end date").select(
            "*", dates_in_range
        )
    ) == [
        (
            start,
            end,
            sorted(
                {
                    snapshot_date
                    for snapshot_date in days
                    if start <= snapshot_date <= end
                }
            ),
        )
        for start, end in date_ranges
    ]


def test_store_complete_builds_only_missing_snapshots_and_labels(spark, tmp_path):
    sources = write_sources(spark, tmp_path, subscriptions=SUBSCRIPTIONS)
    store = FeatureStore(spark, f"{tmp_path}/store", features=())
    store.complete(sources, [day(-7), DAY], LabelRule(DAY))
    unaffected_files = store.read(last=day(-7)).inputFiles()
    for _ in range(2):
        store.complete(sources, [day(-7), DAY, day(7)], LabelRule(day(7)))
    assert collect_sorted_tuples(store.read(), "feature_date", "label") == [
        (day(-7), 0),
        (DAY, 0),
        (day(7), None),
    ]
    assert (store.read(last=day(-7)).inputFiles(), len(store.commits())) == (
        unaffected_files,
        2,
    )
