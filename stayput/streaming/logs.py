"""Streaming log ingestion into the event table and the running behaviour counts.

An event is on time if it arrives within 24 hours before or after its event time. This check does not use processing
time, so results are independent of micro-batch boundaries. Other events are deferred and merged by a batch job.

Events are deduplicated against the stored events for their date instead of watermarked state. Files can therefore
arrive arbitrarily late without data loss, and the streaming and batch jobs deduplicate against each other's events.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from stayput.features.events import SIGNAL_MEASURES, is_cancel_signal
from stayput.features.snapshots import (
    BEHAVIOR_FEATURES,
    SHORT_WINDOW,
    SNAPSHOT_KEY,
    get_feature_names,
)
from stayput.functions.dates import utc_day
from stayput.ingest import logs
from stayput.operators.ranking import first_per_key
from stayput.session import cached, run_concurrently, create_small_df
from stayput.sources.schemas import PAIR_KEY
from stayput.sources.tables import CounterTable, Table
from stayput.streaming.batches import for_each_batch

ARRIVAL_ORDER_COLUMNS = ("received_at", "line_id")

# Maps each kind of cancel signal to the behaviour count column it increments.
COUNT_COLUMN_BY_KIND = dict(
    zip(SIGNAL_MEASURES, get_feature_names(BEHAVIOR_FEATURES), strict=True)
)

_ON_TIME_CONDITION = f"abs({logs.DELAY_HOURS}) <= {logs.ALLOWED_DELAY_HOURS}"
_MERGE_TAG = "deferred-through-"


def behavior_table(spark: SparkSession, path: str) -> CounterTable:
    """Return the table of behaviour counts per pair and day. ``recovered`` counts signals merged by a batch job."""
    count_fields = ", ".join(
        f"{name} bigint" for name in (*COUNT_COLUMN_BY_KIND.values(), "recovered")
    )
    schema = f"user_id string, prod_id string, feature_date date, {count_fields}"
    return CounterTable(spark, path, schema, SNAPSHOT_KEY, day="feature_date")


def compute_window_counts(events: DataFrame, recovered: bool = False) -> DataFrame:
    """Compute behaviour count increments from deduplicated events. A cancel signal counts toward the next 14 days."""
    daily_counts = (
        events.filter(is_cancel_signal())
        .groupBy(*PAIR_KEY, utc_day("ts").alias("day"), "kind")
        .count()
    )
    return (
        daily_counts.withColumn(
            "feature_date", F.expr(f"explode(sequence(day + 1, day + {SHORT_WINDOW}))")
        )
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            *[
                F.expr(f"sum(IF(kind = '{kind}', count, 0)) AS {name}")
                for kind, name in COUNT_COLUMN_BY_KIND.items()
            ],
            (F.sum("count") * int(recovered)).alias("recovered"),
        )
    )


def compute_behavior_counts(events: DataFrame) -> DataFrame:
    """Deduplicate stored log events and compute their behaviour counts."""
    return compute_window_counts(
        first_per_key(events.filter(is_cancel_signal()), ["event_id"], ["received_at"])
    )


class LiveLog:
    """Manages the log stream's tables under one folder. Do not merge while the stream is running.

    ``ledger`` counts every line under one outcome: ``event``, ``repeat``, ``quarantined`` or, until it is merged,
    ``deferred``. Appends are idempotent per batch tag, so a restart applies only the missing writes.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.events = logs.event_table(spark, f"{folder}/events")
        self.quarantine = logs.quarantine_table(spark, f"{folder}/quarantine")
        self.deferred = logs.quarantine_table(spark, f"{folder}/deferred")
        self.counts = behavior_table(spark, f"{folder}/counts")
        self.ledger = CounterTable(
            spark, f"{folder}/ledger", "outcome string, lines bigint", ["outcome"]
        )
        for table in (
            self.events,
            self.quarantine,
            self.deferred,
            self.counts,
            self.ledger,
        ):
            table.create_if_missing()

    def ingest(self, lines: DataFrame, checkpoint: str) -> DataStreamWriter:
        """Return a stream writer that calls :meth:`store` on each micro-batch of raw lines."""
        return for_each_batch(lines, checkpoint, self.store)

    def store(self, lines: DataFrame, tag: str) -> DataFrame:
        """Quarantine invalid lines, defer early or late ones, and deduplicate, append and count on-time events.

        Returns the inserted events, each with its source ``line_id``.
        """
        reason = F.expr(f"coalesce(reason, IF({_ON_TIME_CONDITION}, NULL, 'untimely'))")
        with (
            cached(logs.parse_log_lines(lines).withColumn("reason", reason)) as parsed,
            cached(
                first_per_key(
                    parsed.filter("reason IS NULL"), ["event_id"], ARRIVAL_ORDER_COLUMNS
                )
            ) as deduplicated,
        ):
            counts_by_reason = dict(parsed.groupBy("reason").count().collect())
            inserted, *_ = run_concurrently(
                self.spark,
                [
                    lambda: self._add(deduplicated, tag),
                    lambda: self.deferred.append(
                        parsed.filter("reason = 'untimely'"), tag
                    ),
                    lambda: self.quarantine.append(
                        parsed.filter("reason <> 'untimely'"), tag
                    ),
                ],
            )
        n_on_time = counts_by_reason.pop(None, 0)
        n_deferred = counts_by_reason.pop("untimely", 0)
        self._book(
            tag,
            n_on_time,
            inserted,
            deferred=n_deferred,
            quarantined=sum(counts_by_reason.values()),
        )
        return deduplicated.join(inserted, "event_id", "left_semi")

    def merge_deferred(self) -> None:
        """Complete any interrupted merge, then append and count the events deferred since the last merge."""
        last_merged = max(_get_merge_watermarks(self.ledger), default=0)
        latest_append = [
            commit.number for commit in self.deferred.commits() if commit.kind == "add"
        ][-1:]
        for watermark in sorted(
            watermark
            for watermark in {*_get_merge_watermarks(self.events), *latest_append}
            if watermark > last_merged
        ):
            lines = self.deferred.appended(last_merged, watermark)
            tag = f"{_MERGE_TAG}{watermark}"
            with cached(
                first_per_key(
                    logs.parse_log_lines(lines), ["event_id"], ARRIVAL_ORDER_COLUMNS
                )
            ) as deduplicated:
                inserted = self._add(deduplicated, tag, recovered=True)
            n_lines, last_merged = lines.count(), watermark
            self._book(tag, n_lines, inserted, deferred=-n_lines)

    def _add(self, events: DataFrame, tag: str, recovered: bool = False) -> DataFrame:
        inserted = self.events.append(
            logs.exclude_existing_events(events, self.events), tag
        )
        self.counts.append(compute_window_counts(inserted, recovered), tag)
        return inserted

    def _book(
        self, tag: str, n_valid_lines: int, inserted: DataFrame, **other_counts: int
    ) -> None:
        n_events = inserted.count()
        outcome_counts = {
            "event": n_events,
            "repeat": n_valid_lines - n_events,
            **other_counts,
        }
        self.ledger.append(
            create_small_df(
                self.spark, list(outcome_counts.items()), self.ledger.schema
            ).coalesce(1),
            tag,
        )


def count_signal_stream(
    events: DataFrame, signals: Table, counts: CounterTable, checkpoint: str
) -> DataStreamWriter:
    """Incrementally update the 14-day counts from typed log events, including days whose window is still open.

    ``signals`` is an event table of the cancel signals already counted, used for deduplication.
    """
    counts.create_if_missing()

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        with cached(
            first_per_key(batch_df, ["event_id"], ["received_at"])
        ) as deduplicated:
            inserted = signals.append(
                logs.exclude_existing_events(deduplicated, signals), tag
            )
        counts.append(compute_window_counts(inserted), tag)

    on_time_signals = events.filter(is_cancel_signal()).filter(_ON_TIME_CONDITION)
    return for_each_batch(
        on_time_signals.withColumn("event_date", utc_day("ts")),
        checkpoint,
        process_batch,
    )


def _get_merge_watermarks(table: Table) -> list[int]:
    return [
        int(tag.removeprefix(_MERGE_TAG))
        for tag in table.tags()
        if tag.startswith(_MERGE_TAG)
    ]
