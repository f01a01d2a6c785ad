"""Update stored snapshots with matured labels and late-arriving events."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayput.features.events import is_cancel_signal, payment_measures, signal_measures
from stayput.features.labels import LabelRule
from stayput.features.snapshots import (
    BEHAVIOR_FEATURES,
    LONG_WINDOW,
    PAYMENT_FEATURES,
    SEQUENCE,
    SHORT_WINDOW,
    SNAPSHOT_KEY,
    build_snapshots,
    get_feature_names,
)
from stayput.features.store import FeatureStore, get_snapshot_dates
from stayput.functions.dates import is_in_dates, utc_day
from stayput.operators.lookup import lookup_join
from stayput.session import materialized
from stayput.sources.schemas import PAIR_KEY


def merge_labels(store: FeatureStore, labels: DataFrame) -> DataFrame:
    """Upsert labels into the store, filling in null labels that have matured and inserting missing rows.

    Non-null labels are never overwritten, and unchanged date partitions are not rewritten. ``labels`` may include
    features for the inserted rows. Returns the labels read back from the store, each with its merge ``outcome``.
    """
    join_keys = list(SNAPSHOT_KEY)
    stored = store.read()
    merged = materialized(
        stored.selectExpr(*join_keys, "label AS stored_label", "true AS stored")
        .join(labels, join_keys, "full")
        .withColumns(
            {
                "outcome": F.expr("""CASE WHEN stored IS NULL THEN 'inserted'
                            WHEN stored_label IS NULL AND label IS NOT NULL THEN 'matured'
                            ELSE 'kept' END"""),
                "label": F.coalesce("stored_label", "label"),
            }
        )
    )
    changed_dates = get_snapshot_dates(merged.filter("outcome <> 'kept'"))
    if changed_dates:
        date_filter = is_in_dates("feature_date", changed_dates)
        relabelled = (
            stored.filter(date_filter)
            .drop("label")
            .join(merged.filter(date_filter).select(*join_keys, "label"), join_keys)
        )
        inserted = merged.filter("outcome = 'inserted'").select(labels.columns)
        store.replace_days(
            relabelled.unionByName(inserted, allowMissingColumns=True), changed_dates
        )
    return (
        store.read()
        .select(*join_keys, "label")
        .join(merged.select(*join_keys, "outcome"), join_keys, "left")
    )


def backfill_late_arrivals(
    store: FeatureStore,
    payments: DataFrame,
    logs: DataFrame,
    plan_events: DataFrame,
    received_since: datetime | None = None,
) -> DataFrame:
    """Backfill stored rows whose lookback window contains payments or signals that arrived after the snapshot.

    Features are recomputed rather than incremented, so the backfill is idempotent and a rerun writes
    nothing. ``received_since`` limits the search to recent arrivals. ``plan_events`` is read only if
    the store contains sequence features. Returns the affected rows after the update, with
    ``late_payments`` and ``late_signals``.
    """
    late_counts = materialized(
        count_late_arrivals(payments, logs, store.days(), received_since)
    )
    if affected_dates := get_snapshot_dates(late_counts):
        features = [
            feature
            for feature in store.features
            if feature in (*PAYMENT_FEATURES, *BEHAVIOR_FEATURES, SEQUENCE)
        ]
        affected_pairs = late_counts.select(*PAIR_KEY).distinct()
        # Use synthetic one-day subscription periods to rebuild exactly the affected rows.
        recomputed = build_snapshots(
            late_counts.selectExpr(
                *PAIR_KEY,
                "feature_date AS sbsc_start_dt",
                "feature_date + 1 AS sbsc_end_dt",
            ),
            affected_dates,
            LabelRule(max(affected_dates)),
            features,
            payments=lookup_join(payments, affected_pairs, PAIR_KEY, "left_semi"),
            logs=lookup_join(
                logs.filter(is_cancel_signal()), affected_pairs, PAIR_KEY, "left_semi"
            ),
            plan_events=plan_events,
        )
        _update_stored_features(
            store,
            store.read(min(affected_dates), max(affected_dates)),
            materialized(recomputed),
            get_feature_names(features),
        )
    return late_counts.join(store.read(), list(SNAPSHOT_KEY))


def count_late_arrivals(
    payments: DataFrame,
    logs: DataFrame,
    snapshot_dates: Sequence[date],
    received_since: datetime | None = None,
) -> DataFrame:
    """Count ``late_payments`` and ``late_signals`` in the lookback windows of each affected pair and snapshot date."""
    if not snapshot_dates:
        raise ValueError("there are no snapshot days to look at")
    is_late = utc_day("received_at") > utc_day("ts")
    if received_since is not None:
        is_late &= F.col("received_at") >= received_since
    date_range = min(snapshot_dates) - timedelta(days=LONG_WINDOW), max(snapshot_dates)
    late_payments = _flag_late_events(
        payment_measures(payments.filter(is_late), *date_range), LONG_WINDOW, "payment"
    )
    late_signals = _flag_late_events(
        signal_measures(logs.filter(is_late), *date_range), SHORT_WINDOW, "signal"
    )
    return (
        late_payments.unionByName(late_signals, allowMissingColumns=True)
        .filter(is_in_dates("feature_date", snapshot_dates))
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            F.expr("count(payment) AS late_payments"),
            F.expr("count(signal) AS late_signals"),
        )
    )


def _flag_late_events(events: DataFrame, window_days: int, flag_col: str) -> DataFrame:
    """Explode each event into one flagged row per affected feature date.

    A date is affected if its lookback window contains the event but the event had not arrived before that date.
    """
    return events.withColumn("arrival", utc_day("received_at")).selectExpr(
        *PAIR_KEY,
        f"true AS {flag_col}",
        f"explode(sequence(day + 1, least(arrival, day + {window_days}))) AS feature_date",
    )


def _update_stored_features(
    store: FeatureStore, stored: DataFrame, updates: DataFrame, feature_cols: list[str]
) -> None:
    """Update ``feature_cols`` in the stored rows from ``updates``, rewriting only the changed date partitions."""
    merged = (
        stored.join(
            updates.select(*SNAPSHOT_KEY, F.struct(*feature_cols).alias("fresh")),
            list(SNAPSHOT_KEY),
            "left",
        )
        .withColumn("differs", F.col("fresh") != F.struct(*feature_cols))
        .withColumns(
            {
                name: F.expr(f"IF(differs, fresh.{name}, {name})")
                for name in feature_cols
            }
        )
    )
    if changed_dates := get_snapshot_dates(merged.filter("differs")):
        store.replace_days(
            merged.filter(is_in_dates("feature_date", changed_dates)), changed_dates
        )
