"""Point-in-time snapshots: one row per active user-product pair and date, with label and rolling features.

Snapshots are built without joins. Events are deduplicated and pre-aggregated by pair and day in the same tasks,
which mitigates skew from hot keys. The aggregates and subscription periods are shuffled by pair once, reduced to
one row per pair and day, exploded to the snapshot dates they affect, and aggregated without another shuffle.
"""

import math
from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayput.features import events
from stayput.features.labels import PERIOD_END, LabelRule
from stayput.functions.dates import days_between
from stayput.session import estimate_size_bytes
from stayput.sources.catalog import Sources
from stayput.sources.schemas import PAIR_KEY

SNAPSHOT_KEY = (*PAIR_KEY, "feature_date")
SHORT_WINDOW, LONG_WINDOW = 14, 30

# Each task keeps all of its snapshots in memory, at a few hundred bytes per snapshot.
SNAPSHOTS_PER_TASK = 250_000
_SOURCE_BYTES_PER_TASK = 16 << 20


class Feature(NamedTuple):
    """A feature column aggregated from daily ``measures`` over the ``window`` days before the snapshot date.

    ``aggregate`` is a SQL expression over those measures and ``age``, which is 1 for the day before the snapshot.
    """

    name: str
    type: str
    window: int
    measures: tuple[str, ...]
    aggregate: str


def _window_sum_sql(measure: str, window: int) -> str:
    return f"sum({measure}) FILTER (WHERE age BETWEEN 1 AND {window})"


def _count_feature(name: str, measure: str, window: int) -> Feature:
    return Feature(
        f"{name}_{window}d",
        "bigint",
        window,
        (measure,),
        f"coalesce({_window_sum_sql(measure, window)}, 0)",
    )


def _amount_feature(name: str, measure: str, window: int) -> Feature:
    total = f"CAST(coalesce({_window_sum_sql(measure, window)}, 0) AS decimal(28,2))"
    return Feature(f"{name}_{window}d", "decimal(28,2)", window, (measure,), total)


def _flag_feature(name: str, measure: str, window: int) -> Feature:
    return Feature(
        f"{name}_{window}d",
        "int",
        window,
        (measure,),
        f"IF({_window_sum_sql(measure, window)} > 0, 1, 0)",
    )


def _mean_feature(name: str, total: str, count: str, window: int) -> Feature:
    mean_sql = f"try_divide(double({_window_sum_sql(total, window)}), {_window_sum_sql(count, window)})"
    return Feature(f"{name}_{window}d", "double", window, (total, count), mean_sql)


def payment_features(windows: Sequence[int]) -> tuple[Feature, ...]:
    """Define features for failed and successful payments, discounts, refunds and mean payment per window."""
    return (
        *(_count_feature("fail_cnt", "fails", window) for window in windows),
        *(_count_feature("succ_cnt", "successes", window) for window in windows),
        *(_amount_feature("coupon_amt", "discounted", window) for window in windows),
        *(_amount_feature("refund_amt", "refunded", window) for window in windows),
        *(_mean_feature("avg_amt", "paid", "priced", window) for window in windows),
    )


def plan_features(windows: Sequence[int]) -> tuple[Feature, ...]:
    """Define a plan switch count and a price downgrade flag per window."""
    return (
        *(_count_feature("switch_cnt", "switches", window) for window in windows),
        *(_flag_feature("downgraded", "downgrades", window) for window in windows),
    )


def behavior_features(window: int) -> tuple[Feature, ...]:
    """Define counts of cancellation-related searches, FAQ views and page visits over the window."""
    return (
        _count_feature("cancel_keyword_search", "searches", window),
        _count_feature("faq_cancel_views", "faq_views", window),
        _count_feature("cancel_page_visit", "page_visits", window),
    )


def daily_sequence(steps: int) -> Feature:
    """Define ``x_seq``: six daily counts for the last ``steps`` days, oldest first, with gaps zero-filled."""
    measures = (
        "fails",
        "successes",
        "switches",
        "searches",
        "faq_views",
        "page_visits",
    )
    step_sql = (
        f"array({', '.join(f'double(coalesce({measure}, 0))' for measure in measures)})"
    )
    age_map_sql = f"map_from_entries(collect_list(IF(age BETWEEN 1 AND {steps}, struct(age, {step_sql}), NULL)))"
    days = ", ".join(
        f"coalesce(days[{age}], array_repeat(0D, {len(measures)}))"
        for age in range(steps, 0, -1)
    )
    sequence_sql = f"transform(array({age_map_sql}), days -> array({days}))[0]"
    return Feature("x_seq", "array<array<double>>", steps, measures, sequence_sql)


PAYMENT_FEATURES = payment_features([SHORT_WINDOW, LONG_WINDOW])
PLAN_FEATURES = plan_features([SHORT_WINDOW, LONG_WINDOW])
BEHAVIOR_FEATURES = behavior_features(SHORT_WINDOW)
STATIC_FEATURES = (*PAYMENT_FEATURES, *PLAN_FEATURES, *BEHAVIOR_FEATURES)
SEQUENCE = daily_sequence(SHORT_WINDOW)
MODEL_FEATURES = (*STATIC_FEATURES, SEQUENCE)


def get_feature_names(features: Sequence[Feature]) -> list[str]:
    return [feature.name for feature in features]


def build_snapshots_from_sources(
    sources: Sources, days: Sequence[date], rule: LabelRule, features: Sequence[Feature]
) -> DataFrame:
    """Run :func:`build_snapshots` on the source tables of a data directory."""
    return build_snapshots(
        sources.subscriptions,
        days,
        rule,
        features,
        payments=sources.payments,
        plan_events=sources.plan_events,
        logs=sources.behavior_logs,
    )


def build_snapshots(
    subscriptions: DataFrame,
    days: Sequence[date],
    rule: LabelRule,
    features: Sequence[Feature] = (),
    *,
    payments: DataFrame | None = None,
    plan_events: DataFrame | None = None,
    logs: DataFrame | None = None,
    keywords: Sequence[str] = events.CANCEL_KEYWORDS,
) -> DataFrame:
    """Compute the ``label`` and ``features`` of every active pair for each ``feature_date`` in ``days``.

    Each snapshot excludes events on or after its date. Only the sources and date ranges required by
    the requested features are read.
    """
    if not days:
        raise ValueError("at least one snapshot day is needed")
    first, last = min(days), max(days)
    daily_df = periods_df = get_overlapping_periods(subscriptions, first, last)

    event_partitions = 1
    for name, source_df, compute_measures, source_features in (
        (
            "payments",
            payments,
            partial(events.payment_measures, summed=True),
            PAYMENT_FEATURES,
        ),
        ("plan_events", plan_events, events.switch_measures, PLAN_FEATURES),
        (
            "logs",
            logs,
            partial(events.signal_measures, keywords=keywords, summed=True),
            BEHAVIOR_FEATURES,
        ),
    ):
        windows = [
            feature.window
            for feature in features
            if set(feature.measures) & set(_required_measures(source_features))
        ]
        if not windows:
            continue
        if source_df is None:
            raise ValueError(f"the chosen features need {name}")
        date_range = first - timedelta(days=max(windows)), last - timedelta(days=1)
        measures_df = compute_measures(source_df, *date_range)
        event_partitions = max(
            event_partitions, events.estimate_num_partitions(source_df, *date_range)
        )
        daily_df = daily_df.unionByName(
            measures_df.withColumn("reach", F.lit(max(windows))),
            allowMissingColumns=True,
        )

    # A daily row affects later snapshots while its events are in a lookback window or its period is active.
    reach_sql = "max(reach)" if features else "0"
    daily_df = repartition_by_pair(
        daily_df, periods_df.count() * len(days), event_partitions
    )
    daily_df = daily_df.groupBy(*PAIR_KEY, "day").agg(
        F.expr("max(until) AS until"),
        F.expr(f"greatest({reach_sql}, datediff(max(until), day) - 1, 0) AS reach"),
        *[
            F.expr(f"sum({measure}) AS {measure}")
            for measure in _required_measures(features)
        ],
    )
    return (
        daily_df.withColumn(
            "feature_date",
            F.explode(days_between(days, F.col("day"), F.date_add("day", "reach"))),
        )
        .withColumn("age", F.datediff("feature_date", "day"))
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            F.expr("max(until) AS until"),
            *[F.expr(f"{feature.aggregate} AS {feature.name}") for feature in features],
        )
        .filter("until > feature_date")
        .select(
            *SNAPSHOT_KEY,
            rule.label("feature_date", F.col("until")).alias("label"),
            *get_feature_names(features),
        )
    )


def get_overlapping_periods(
    subscriptions: DataFrame, first: date, last: date
) -> DataFrame:
    """Return periods overlapping ``[first, last]``, with start ``day`` (clamped to ``first``) and end ``until``."""
    return subscriptions.filter(
        f"sbsc_start_dt <= DATE '{last}' AND (sbsc_end_dt IS NULL OR sbsc_end_dt > DATE '{first}')"
    ).selectExpr(
        *PAIR_KEY,
        f"greatest(sbsc_start_dt, DATE '{first}') AS day",
        f"{PERIOD_END} AS until",
    )


def repartition_by_pair(
    daily_df: DataFrame, n_snapshots: int, min_partitions: int = 1
) -> DataFrame:
    """Repartition by pair, with enough partitions to explode the rows into up to ``n_snapshots`` snapshots.

    AQE sizes partitions by their bytes before the explode, so it would assign millions of snapshots to one task.
    """
    if n_snapshots <= SNAPSHOTS_PER_TASK and min_partitions == 1:
        return daily_df.repartition(*PAIR_KEY)
    spark = daily_df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    target_partitions = max(
        n_snapshots / SNAPSHOTS_PER_TASK,
        min(
            estimate_size_bytes(daily_df) // _SOURCE_BYTES_PER_TASK, shuffle_partitions
        ),
    )
    return daily_df.repartition(
        max(min_partitions, cores * math.ceil(target_partitions / cores)), *PAIR_KEY
    )


def _required_measures(features: Sequence[Feature]) -> list[str]:
    return sorted({measure for feature in features for measure in feature.measures})
