"""Streaming jobs run by replaying the tables in a data folder. Each job returns its output table."""

from pyspark.sql import DataFrame, SparkSession

from stayput import settings
from stayput.features.labels import LabelRule
from stayput.features.store import publish_serving
from stayput.functions.json_values import json_string_at
from stayput.ingest.logs import event_table
from stayput.plans.queries import load_production_scorer
from stayput.promotions.coupons import get_issued_coupons
from stayput.session import run_concurrently, new_scratch_path
from stayput.sources.catalog import Sources
from stayput.sources.landing import filter_by_feed
from stayput.streaming import coupons, logs, scores
from stayput.streaming.batches import replay
from stayput.streaming.retention import LiveRetention
from stayput.warehouse import Warehouse

_ARRIVAL_ORDER_EXPR = "unix_micros(received_at)"


def stream_log_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the deduplicated on-time events written by the log stream."""
    return _replay_log_stream(spark, sf_dir).events.read().drop("received_at")


def deferred_event_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the log stream's behaviour counts after a batch merge of its deferred events."""
    live_log = _replay_log_stream(spark, sf_dir)
    live_log.merge_deferred()
    return live_log.counts.read()


def stream_behavior_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 14-day behaviour counts per pair and day maintained by the log stream."""
    folder = new_scratch_path(spark, "live-behavior")
    signals = event_table(spark, f"{folder}/signals")
    counts = logs.behavior_table(spark, f"{folder}/counts")
    replay(
        Sources(spark, sf_dir).behavior_logs,
        _ARRIVAL_ORDER_EXPR,
        lambda events, checkpoint: logs.count_signal_stream(
            events, signals, counts, checkpoint
        ),
    )
    return counts.read().drop("recovered")


def stream_risk_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a response for each score request, using the production model and the stored serving snapshot."""
    sources = Sources(spark, sf_dir)
    warehouse = Warehouse.scratch(spark)
    day = settings.OBSERVED_THROUGH
    responses = scores.response_table(spark, f"{warehouse.folder}/responses")

    def publish_features() -> None:
        warehouse.features.build(sources, [day], LabelRule(day))
        publish_serving(warehouse.features, warehouse.serving, day)

    scorer, *_ = run_concurrently(
        spark,
        [
            lambda: load_production_scorer(sources),
            lambda: warehouse.start_from(sources, "current_scores", "score_history"),
            publish_features,
        ],
    )
    replay(
        filter_by_feed(sources.landing_lines, "requests"),
        _ARRIVAL_ORDER_EXPR,
        lambda lines, checkpoint: scores.score_request_stream(
            lines, scorer, warehouse, responses, checkpoint
        ),
    )
    return responses.read()


def stream_coupon_trigger(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the coupons that the scored-event stream appends to the action log, at most one per user and month."""
    sources = Sources(spark, sf_dir)
    warehouse = Warehouse.scratch(spark)
    behavior_counts = logs.behavior_table(spark, f"{warehouse.folder}/behavior")
    action_log = warehouse.action_log
    run_concurrently(
        spark,
        [
            lambda: warehouse.start_from(sources, "action_log"),
            lambda: behavior_counts.replace(
                logs.compute_behavior_counts(sources.behavior_logs)
            ),
        ],
    )
    replay(
        sources.score_history,
        "id",
        lambda events, checkpoint: coupons.trigger_coupons(
            events, [behavior_counts], action_log, checkpoint
        ),
    )
    return (
        get_issued_coupons(
            action_log.read().join(sources.action_log, "id", "left_anti")
        )
        .withColumn("coupon_id", json_string_at("payload", "$.params.coupon_id"))
        .select("user_id", "month_start", "coupon_id", "related_event_id", "prod_id")
    )


def stream_user_metrics_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the current scores upserted from the scored-event stream. The result is independent of arrival order."""
    table = scores.live_score_table(spark, new_scratch_path(spark, "live-scores"))
    replay(
        Sources(spark, sf_dir).score_history,
        "id",
        lambda events, checkpoint: scores.upsert_score_stream(
            events, table, checkpoint
        ),
    )
    return table.read()


def stream_live_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the score, action and coupon of each request for an active pair, using behaviour streamed before it."""
    sources = Sources(spark, sf_dir)
    warehouse = Warehouse.scratch(spark).start_from(
        sources, "score_history", "action_log"
    )
    pipeline = LiveRetention(
        sources, warehouse, settings.OBSERVED_THROUGH, load_production_scorer(sources)
    )
    replay(
        sources.landing_lines.filter("feed IN ('logs', 'requests')"),
        _ARRIVAL_ORDER_EXPR,
        pipeline.stream,
    )
    return pipeline.decisions.read().drop(
        "scored_at", "feature_date", "model_version", "top_factors"
    )


def _replay_log_stream(spark: SparkSession, sf_dir: str) -> logs.LiveLog:
    live_log = logs.LiveLog(spark, new_scratch_path(spark, "log-stream"))
    replay(
        filter_by_feed(Sources(spark, sf_dir).landing_lines, "logs"),
        _ARRIVAL_ORDER_EXPR,
        live_log.ingest,
    )
    return live_log
