"""Queries that write to scratch copies of the system-of-record tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayput.functions.dates import utc_day
from stayput.functions.risk import RiskThresholds
from stayput.records.scores import append_events, get_latest_scores, upsert_scores
from stayput.session import materialized
from stayput.sources.catalog import Sources
from stayput.warehouse import Warehouse


def user_metrics_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the latest scores from the history into the current scores and return each row with its outcome."""
    sources = Sources(spark, sf_dir)
    warehouse = Warehouse.scratch(spark).start_from(sources, "current_scores")
    return upsert_scores(
        warehouse.current_scores, materialized(get_latest_scores(sources.score_history))
    )


def scored_event_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill and return events for current scores missing from the history, such as manual loads."""
    sources = Sources(spark, sf_dir)
    warehouse = Warehouse.scratch(spark).start_from(sources, "score_history")
    events = sources.current_scores.filter(
        "model_version IS NOT NULL AND scored_at IS NOT NULL AND score BETWEEN 0 AND 1"
    ).withColumns(
        {
            "event_type": F.lit("batch"),
            "feature_date": utc_day("scored_at"),
            "threshold": F.lit(RiskThresholds().high),
            "explanation": F.lit("[]"),
        }
    )
    return append_events(warehouse.score_history, events)
