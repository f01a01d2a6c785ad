"""Real-time retention pipeline: update features from streamed behaviour, score requests and issue coupons.

Log lines and score requests share one stream, ordered by arrival. Each request is scored on the day's stored features
plus exactly the signals that arrived before it. Signals from earlier micro-batches come from a counts table, and those
from the current one come from a running total, so results are independent of micro-batch boundaries.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from stayput.features.events import SIGNAL_MEASURES, is_cancel_signal
from stayput.features.labels import LabelRule, active_pairs
from stayput.features.snapshots import (
    MODEL_FEATURES,
    SEQUENCE,
    SHORT_WINDOW,
    build_snapshots,
)
from stayput.features.store import lookup_serving_rows, serving_table
from stayput.functions.dates import utc_midnight, utc_month
from stayput.operators.lookup import lookup_join, exclude_existing_ids
from stayput.operators.running import ID_BLOCK_BITS, running_totals
from stayput.plans.scoring import Scorer
from stayput.promotions.coupons import apply_monthly_cap, read_candidate_months
from stayput.promotions.rules import recommend
from stayput.session import cached
from stayput.sources.catalog import Sources
from stayput.sources.landing import filter_by_feed
from stayput.sources.schemas import PAIR_KEY
from stayput.sources.tables import CounterTable, Table
from stayput.streaming.batches import for_each_batch
from stayput.streaming.coupons import log_coupons
from stayput.streaming.logs import ARRIVAL_ORDER_COLUMNS, COUNT_COLUMN_BY_KIND, LiveLog
from stayput.streaming.scores import REQUEST_KEY, parse_requests
from stayput.warehouse import Warehouse

# A slot is an index into the flattened daily sequence, identifying one kind of signal on one day.
_SIGNAL_SCHEMA = "user_id string, prod_id string, slot int, n bigint"
_MEASURES_PER_STEP = len(SEQUENCE.measures)
_MEASURE_INDEX_BY_KIND = {
    kind: SEQUENCE.measures.index(measure) for kind, measure in SIGNAL_MEASURES.items()
}

_DECISION_SCHEMA = """line_id bigint, user_id string, prod_id string, cancel_page_visit_14d bigint, score double,
                risk_level string, action_type string, coupon_id string, outcome string, scored_at timestamp,
                feature_date date, model_version string, top_factors array<struct<name string, contribution double>>"""


class LiveRetention:
    """Retention pipeline for one ``day``. The feature date is the next day, so signals from ``day`` are included."""

    def __init__(
        self,
        sources: Sources,
        warehouse: Warehouse,
        day: date,
        scorer: Scorer,
        rule_set: str = "live",
    ):
        spark = sources.spark
        folder = f"{warehouse.folder}/live_retention/{day}"
        self.log = LiveLog(spark, f"{folder}/logs")
        self.decisions = Table(spark, f"{folder}/decisions", _DECISION_SCHEMA)
        self._features = serving_table(spark, f"{folder}/features")
        self._signals = CounterTable(
            spark, f"{folder}/signals", _SIGNAL_SCHEMA, [*PAIR_KEY, "slot"]
        )
        self._sources = sources
        self._warehouse = warehouse
        self._day = day
        self._scorer, self._rule_set = scorer, rule_set

    def stream(self, lines: DataFrame, checkpoint: str) -> DataStreamWriter:
        """Write the start-of-day features if they are missing, and return a stream writer for the landing ``lines``."""
        if not self._features.exists():
            self._features.replace(self._opening_features())
        for table in (self.decisions, self._signals):
            table.create_if_missing()
        return for_each_batch(lines, checkpoint, self._handle)

    def _opening_features(self) -> DataFrame:
        """Build next-day features for the pairs active on ``day``, using only events from before ``day``."""
        sources = self._sources
        next_day = self._day + timedelta(days=1)
        active_subscription_columns = {
            "sbsc_start_dt": F.lit(self._day),
            "sbsc_end_dt": F.lit(None).cast("date"),
        }
        before_cutoff = F.col("ts") < utc_midnight(self._day)
        return build_snapshots(
            active_pairs(sources.subscriptions, self._day).withColumns(
                active_subscription_columns
            ),
            [next_day],
            LabelRule(self._day),
            MODEL_FEATURES,
            payments=sources.payments.filter(before_cutoff),
            plan_events=sources.plan_events.filter(before_cutoff),
            logs=sources.behavior_logs.filter(before_cutoff),
        ).withColumn("age_days", F.lit(0))

    def _handle(self, lines: DataFrame, tag: str) -> None:
        """Process one micro-batch. Signal counts are written last, so a retry sees only counts from earlier batches."""
        events = self.log.store(filter_by_feed(lines, "logs"), tag)
        requests = parse_requests(filter_by_feed(lines, "requests")).filter(
            "user_id IS NOT NULL"
        )
        with (
            cached(events),
            cached(self._new_signals(events)) as signals,
            cached(requests),
        ):
            if tag not in self.decisions.tags():
                self._decide(
                    requests.withColumnRenamed("requested_at", "received_at"),
                    signals,
                    tag,
                )
            self._record(self.decisions.tagged(tag), tag)
            self._signals.append(
                signals.groupBy(*PAIR_KEY, "slot").agg(F.count("*").alias("n")), tag
            )

    def _new_signals(self, events: DataFrame) -> DataFrame:
        """Return the cancel signals in the window that are not already in the stored log, each with its slot."""
        step = SHORT_WINDOW - 1 - F.datediff(F.lit(self._day), "event_date")
        measure_index = F.coalesce(
            *[
                F.when(F.col("kind") == kind, index)
                for kind, index in _MEASURE_INDEX_BY_KIND.items()
            ]
        )
        signals = events.filter(is_cancel_signal() & step.between(0, SHORT_WINDOW - 1))
        slot = (step * _MEASURES_PER_STEP + measure_index).alias("slot")
        return exclude_existing_ids(
            signals, self._sources.behavior_logs, "event_id"
        ).select(*PAIR_KEY, *ARRIVAL_ORDER_COLUMNS, slot)

    def _decide(self, requests: DataFrame, signals: DataFrame, tag: str) -> None:
        requested_pairs = requests.select(*PAIR_KEY).distinct()
        # Counts from earlier batches have a null arrival time, so they sort before this batch's lines.
        all_signals = self._signals.read().unionByName(
            signals.withColumn("n", F.lit(1)), allowMissingColumns=True
        )
        with (
            cached(
                all_signals.join(requested_pairs, list(PAIR_KEY), "left_semi")
            ) as matched_signals,
            cached(
                lookup_serving_rows(self._features, requested_pairs)
            ) as base_features,
        ):
            base_features.count()
            slots = [
                slot for (slot,) in matched_signals.select("slot").distinct().collect()
            ]
            enriched_requests = lookup_join(
                _with_prior_signal_counts(requests, matched_signals, slots),
                base_features,
                PAIR_KEY,
                "inner",
            )
            scored = self._scorer.score(
                enriched_requests.withColumns(_build_updated_features(slots)),
                ARRIVAL_ORDER_COLUMNS,
            )
            with cached(
                recommend(scored, self._sources.promo_rules, self._rule_set)
            ) as recommendations:
                self.decisions.append(
                    self._capped(recommendations).withColumnRenamed(
                        "received_at", "scored_at"
                    ),
                    tag,
                )

    def _capped(self, recommendations: DataFrame) -> DataFrame:
        coupons = recommendations.filter("action_type = 'coupon'").withColumn(
            "month_start", utc_month("received_at")
        )
        coupon_decisions = apply_monthly_cap(
            coupons,
            read_candidate_months(self._warehouse.action_log, coupons),
            ARRIVAL_ORDER_COLUMNS,
        )
        coupon_decisions = coupon_decisions.withColumn(
            "outcome", F.expr("IF(decision = 'granted', 'issued', 'capped')")
        )
        return coupon_decisions.unionByName(
            recommendations.filter("action_type <> 'coupon'"), allowMissingColumns=True
        )

    def _record(self, decisions: DataFrame, tag: str) -> None:
        events = self._scorer.as_events(decisions, "realtime")
        stored_events = self._warehouse.score_history.append_with_ids(
            events, tag, REQUEST_KEY
        )
        # Stored events that match on these keys are equivalent, so the coupon can reference any of them.
        join_keys = [*PAIR_KEY, "scored_at", "score", "explanation"]
        event_ids = stored_events.groupBy(join_keys).agg(
            F.min("id").alias("related_event_id")
        )
        cast_score = F.col("score").cast(stored_events.schema["score"].dataType)
        issued = events.filter("outcome = 'issued'").withColumn("score", cast_score)
        log_coupons(self._warehouse.action_log, issued.join(event_ids, join_keys), tag)


def _with_prior_signal_counts(
    requests: DataFrame, signals: DataFrame, slots: list[int]
) -> DataFrame:
    """Add ``slot_<n>`` columns counting the pair's signals in each slot that arrived before the request."""
    if not slots:
        return requests
    combined = requests.unionByName(signals, allowMissingColumns=True)
    sum_exprs = {f"slot_{slot}": f"IF(slot = {slot}, n, 0)" for slot in slots}
    block_exprs = [
        "floor(unix_seconds(received_at) / 60)",
        f"struct(received_at, shiftright(line_id, {ID_BLOCK_BITS}))",
    ]
    return (
        running_totals(combined, PAIR_KEY, ["line_id"], sum_exprs, block_exprs)
        .filter("slot IS NULL")
        .select(*requests.columns, *sum_exprs)
    )


def _build_updated_features(slots: list[int]) -> dict[str, Column]:
    """Build expressions that add the ``slot_<n>`` columns to the behaviour counts and the daily sequence."""
    counts = {
        name: sum(
            (
                F.col(f"slot_{slot}")
                for slot in slots
                if slot % _MEASURES_PER_STEP == _MEASURE_INDEX_BY_KIND[kind]
            ),
            F.col(name),
        )
        for kind, name in COUNT_COLUMN_BY_KIND.items()
    }
    increments_sql = "".join(
        f" + IF(step * {_MEASURES_PER_STEP} + place = {slot}, slot_{slot}, 0)"
        for slot in slots
    )
    sequence_sql = f"transform(x_seq, (counts, step) -> transform(counts, (value, place) -> value{increments_sql}))"
    return {**counts, "x_seq": F.expr(sequence_sql)}
