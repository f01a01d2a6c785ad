"""Streaming coupon issuance triggered by high-risk scores."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from stayput.features.snapshots import SNAPSHOT_KEY
from stayput.features.store import get_snapshot_dates
from stayput.functions.dates import utc_month
from stayput.functions.risk import RiskThresholds
from stayput.operators.ranking import first_per_key
from stayput.promotions.coupons import (
    USER_MONTH_KEYS,
    get_issued_coupons,
    read_candidate_months,
)
from stayput.promotions.rules import VISITS
from stayput.records.actions import action_payload
from stayput.records.scores import exclude_existing_keys
from stayput.session import cached
from stayput.sources.schemas import PAIR_KEY
from stayput.sources.tables import AutoIncrementTable, Table
from stayput.streaming.batches import for_each_batch

DEFAULT_COUPON = "SAVE10"

_EVENT_ORDER_COLUMNS = ("scored_at", "id")


def trigger_coupons(
    events: DataFrame,
    behavior_tables: Sequence[Table],
    action_log: AutoIncrementTable,
    checkpoint: str,
    coupon_id: str = DEFAULT_COUPON,
    thresholds: RiskThresholds = RiskThresholds(),
) -> DataStreamWriter:
    """Issue coupons for high-risk scores whose pair has a cancel-page visit in any of the ``behavior_tables``.

    Each micro-batch re-reads those tables for its feature dates. Only the first table must exist at startup.

    The action log is the only state, so the monthly cap holds across micro-batches and restarts and includes coupons
    from the batch job. No watermark is needed, so late events still trigger coupons. Coupons are dated by event time.
    """

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        feature_dates = get_snapshot_dates(batch_df)
        count_dfs = [
            behavior_tables[0].read(feature_dates),
            *(
                table.read(feature_dates)
                for table in behavior_tables[1:]
                if table.exists()
            ),
        ]
        visitors = reduce(DataFrame.unionByName, count_dfs).filter(f"{VISITS} > 0")
        candidates = first_per_key(
            batch_df, [*SNAPSHOT_KEY, "month_start"], _EVENT_ORDER_COLUMNS
        )
        triggers = first_per_key(
            candidates.join(visitors, list(SNAPSHOT_KEY), "left_semi"),
            USER_MONTH_KEYS,
            _EVENT_ORDER_COLUMNS,
        )
        granted = exclude_existing_keys(
            triggers,
            get_issued_coupons(read_candidate_months(action_log, batch_df)),
            USER_MONTH_KEYS,
        )
        log_coupons(
            action_log,
            granted.withColumns(
                {"related_event_id": F.col("id"), "coupon_id": F.lit(coupon_id)}
            ),
            tag,
        )

    high_risk_events = (
        events.filter(f"score >= {thresholds.high}")
        .select("id", *SNAPSHOT_KEY, "scored_at")
        .dropna()
    )
    return for_each_batch(
        high_risk_events.withColumn("month_start", utc_month("scored_at")),
        checkpoint,
        process_batch,
    )


def log_coupons(action_log: AutoIncrementTable, coupons: DataFrame, tag: str) -> None:
    """Append coupons to the action log. Rows need the pair key, ``coupon_id``, ``related_event_id`` and ``scored_at``."""
    action_columns = {
        "action_type": F.lit("coupon"),
        "result": F.lit("success"),
        "created_at": F.col("scored_at"),
    }
    actions = coupons.withColumns(action_columns).withColumn(
        "payload", action_payload({"coupon_id": F.col("coupon_id")})
    )
    with cached(actions):
        action_log.append_with_ids(actions, tag, [*PAIR_KEY, "created_at"])
