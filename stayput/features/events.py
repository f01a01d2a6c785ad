"""Feature inputs: deduplicated payments, plan switches and cancel signals by UTC day."""

import math
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayput.functions.dates import is_in_date_range, utc_midnight, utc_day
from stayput.functions.text import contains_any
from stayput.operators.running import ID_BLOCK_BITS
from stayput.session import estimate_size_bytes
from stayput.sources.schemas import PAIR_KEY

# English and Korean keywords that identify a cancellation-related search, FAQ topic or page.
CANCEL_KEYWORDS = ("cancel", "해지")

# Maps each log event kind that can signal cancellation intent to the measure that counts it.
SIGNAL_MEASURES = {
    "search": "searches",
    "faq_view": "faq_views",
    "page_view": "page_visits",
}

# A task keeps every event it sorts or deduplicates in memory, at a few hundred bytes per event.
EVENTS_PER_TASK = 200_000
# Sources up to this size fit in one task, so the count job is skipped.
SMALL_SOURCE_BYTES = 4 << 20

_REQUIRED_FIELDS_FILTER = (
    "user_id IS NOT NULL AND prod_id IS NOT NULL AND ts IS NOT NULL"
)


def is_cancel_signal(keywords: Sequence[str] = CANCEL_KEYWORDS) -> Column:
    """Return a predicate matching cancellation-related searches, FAQ views and page views."""
    return F.expr(
        f"{_REQUIRED_FIELDS_FILTER} AND kind IN {tuple(SIGNAL_MEASURES)}"
    ) & contains_any("detail", keywords)


def payment_measures(
    payments: DataFrame, first: date, last: date, *, summed: bool = False
) -> DataFrame:
    """Return one row of measures per distinct payment dated ``first`` to ``last``.

    With ``summed``, payments for the same pair and day may be pre-aggregated, and ``received_at`` is omitted.
    """
    valid_payments = payments.filter(is_in_date_range("ts", first, last)).filter(
        f"{_REQUIRED_FIELDS_FILTER} AND status IN ('success', 'fail', 'refund')"
    )
    measures = {
        "fails": "int(status = 'fail')",
        "successes": "int(status = 'success')",
        "priced": "int(status = 'success' AND amount IS NOT NULL)",
        "paid": "IF(status = 'success', amount, NULL)",
        "discounted": "IF(status = 'success', coupon_amt, NULL)",
        "refunded": "IF(status = 'refund', amount, NULL)",
    }
    dedup_cols = ["payment_id", "status", "amount", "coupon_amt"]
    return _deduplicate_events(
        valid_payments,
        dedup_cols,
        measures,
        estimate_num_partitions(payments, first, last),
        summed,
    )


def signal_measures(
    logs: DataFrame,
    first: date,
    last: date,
    keywords: Sequence[str] = CANCEL_KEYWORDS,
    *,
    summed: bool = False,
) -> DataFrame:
    """Return one row of measures per distinct cancel signal dated ``first`` to ``last``.

    With ``summed``, signals for the same pair and day may be pre-aggregated, and ``received_at`` is omitted.
    """
    signals = logs.filter(is_in_date_range("ts", first, last)).filter(
        is_cancel_signal(keywords)
    )
    measures = {
        measure: f"int(kind = '{kind}')" for kind, measure in SIGNAL_MEASURES.items()
    }
    return _deduplicate_events(
        signals,
        ["event_id", "kind"],
        measures,
        estimate_num_partitions(logs, first, last),
        summed,
    )


def switch_measures(plan_events: DataFrame, first: date, last: date) -> DataFrame:
    """Count ``switches`` and ``downgrades`` per pair and hour for the dates ``first`` to ``last``.

    A switch is an event whose plan differs from the previous event's, regardless of the time gap. Sorting a
    pair's full history in one task would create a straggler on skewed keys. Instead, adjacent events are
    merged into segments, first per timestamp and then per hour. Each segment keeps only its first plan,
    last plan and internal switch counts. Only the latest plan is needed from the history before ``first``.
    """
    events = plan_events.filter(
        f"{_REQUIRED_FIELDS_FILTER} AND plan_id IS NOT NULL"
    ).selectExpr(
        *PAIR_KEY, "ts", "plan_event_id AS id", "struct(plan_id, plan_price) AS plan"
    )
    segments = events.filter(is_in_date_range("ts", first, last)).selectExpr(
        *PAIR_KEY,
        "ts",
        "id",
        "plan AS first_plan",
        "plan AS last_plan",
        "0L AS switches",
        "0L AS downgrades",
    )
    num_partitions = estimate_num_partitions(plan_events, first, last)
    segments = _merge_segments(
        segments,
        ["unix_micros(ts)", f"shiftright(id, {ID_BLOCK_BITS})"],
        num_partitions,
    )
    segments = _merge_segments(
        segments, ["floor(unix_seconds(ts) / 3600)"], num_partitions
    )
    prior_plans = (
        events.filter(F.col("ts") < utc_midnight(first))
        .groupBy(*PAIR_KEY)
        .agg(F.expr("max_by(plan, struct(ts, id)) AS last_plan"))
    )
    # The prior plan has a null timestamp, so it sorts before the pair's segments.
    return (
        _count_boundary_switches(
            segments.unionByName(prior_plans, allowMissingColumns=True),
            PAIR_KEY,
            num_partitions,
        )
        .filter("switches > 0")
        .select(*PAIR_KEY, utc_day("ts").alias("day"), "switches", "downgrades")
    )


def estimate_num_partitions(events: DataFrame, first: date, last: date) -> int:
    """Estimate partitions for a date range: 1 if its events fit in one task, otherwise a multiple of the core count."""
    events = events.filter(is_in_date_range("ts", first, last))
    if (
        estimate_size_bytes(events) <= SMALL_SOURCE_BYTES
        or (num_events := events.count()) <= EVENTS_PER_TASK
    ):
        return 1
    num_cores = events.sparkSession.sparkContext.defaultParallelism
    return num_cores * math.ceil(num_events / EVENTS_PER_TASK / num_cores)


def _deduplicate_events(
    events: DataFrame,
    dedup_cols: Sequence[str],
    measures: Mapping[str, str],
    num_partitions: int,
    summed: bool,
) -> DataFrame:
    """Deduplicate on pair, ``day`` and ``dedup_cols``, keeping the earliest ``received_at``, and compute ``measures``.

    Repartitioning is explicit because Spark sizes partitions by compressed bytes and would give one task millions
    of events. With ``summed``, measures are pre-aggregated within each partition, which needs no extra shuffle
    and reduces even a heavily skewed pair to one row per day and partition.
    """
    events = events.withColumn("day", utc_day("ts"))
    key_cols = [*dedup_cols, *PAIR_KEY, "day"]
    if num_partitions > 1:
        events = events.withColumn(
            "task", F.pmod(F.hash(*key_cols), F.lit(num_partitions))
        ).repartitionById(num_partitions, "task")
        key_cols.append("task")
    deduped = events.groupBy(*key_cols).agg(F.expr("min(received_at) AS received_at"))
    deduped = deduped.withColumns(
        {name: F.expr(measure) for name, measure in measures.items()}
    )
    if not summed:
        return deduped.select(*PAIR_KEY, "day", "received_at", *measures)
    if num_partitions > 1:
        deduped = deduped.groupBy("task", *PAIR_KEY, "day").agg(
            *[F.sum(name).alias(name) for name in measures]
        )
    return deduped.select(*PAIR_KEY, "day", *measures)


def _merge_segments(
    segments: DataFrame, block_exprs: Sequence[str], num_partitions: int
) -> DataFrame:
    """Merge segments that share the same pair and ``block_exprs`` values."""
    block_cols = {
        f"block{index}": F.expr(expr) for index, expr in enumerate(block_exprs)
    }
    return (
        _count_boundary_switches(
            segments.withColumns(block_cols), [*PAIR_KEY, *block_cols], num_partitions
        )
        .groupBy(*PAIR_KEY, *block_cols)
        .agg(
            F.expr("min(ts) AS ts"),
            F.expr("min(id) AS id"),
            F.expr("min_by(first_plan, struct(ts, id)) AS first_plan"),
            F.expr("max_by(last_plan, struct(ts, id)) AS last_plan"),
            F.expr("sum(switches) AS switches"),
            F.expr("sum(downgrades) AS downgrades"),
        )
        .drop(*block_cols)
    )


def _count_boundary_switches(
    segments: DataFrame, group_cols: Sequence[str], num_partitions: int
) -> DataFrame:
    """Add any switch or downgrade from the previous segment in the group to each segment's counts."""
    if num_partitions > 1:
        segments = segments.repartition(num_partitions, *group_cols)
    previous_plan = F.lag("last_plan").over(
        Window.partitionBy(*group_cols).orderBy("ts", "id")
    )
    is_switch = "first_plan.plan_id <> before.plan_id"
    return segments.withColumn("before", previous_plan).withColumns(
        {
            "switches": F.expr(f"switches + IF({is_switch}, 1, 0)"),
            "downgrades": F.expr(
                f"downgrades + IF({is_switch} AND first_plan.plan_price < before.plan_price, 1, 0)"
            ),
        }
    )
