"""Maintain the current score for each user-product pair and the full score history."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayput.functions.risk import RiskThresholds, risk_level
from stayput.operators.ranking import first_per_key
from stayput.sources.schemas import PAIR_KEY
from stayput.sources.tables import KeyedTable, AutoIncrementTable

EVENT_KEY = (*PAIR_KEY, "feature_date", "event_type", "model_version")
_SCORE_VALUE_COLUMNS = ("score", "risk_level", "model_version", "scored_at")


def get_latest_scores(
    events: DataFrame, thresholds: RiskThresholds = RiskThresholds()
) -> DataFrame:
    """Return each pair's latest valid scored event as a current-score row, with its ``event_id``."""
    valid_events = events.filter(
        "user_id IS NOT NULL AND prod_id IS NOT NULL AND scored_at IS NOT NULL"
    ).filter("score BETWEEN 0 AND 1")
    return (
        first_per_key(valid_events, PAIR_KEY, [F.desc("scored_at"), F.desc("id")])
        .withColumn("risk_level", risk_level("score", thresholds))
        .selectExpr(*PAIR_KEY, *_SCORE_VALUE_COLUMNS, "id AS event_id")
    )


def merge_scores(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge scores by pair and add an ``outcome``. An incoming row replaces the current one unless that is newer."""
    target = current.select(*PAIR_KEY, F.struct(*_SCORE_VALUE_COLUMNS).alias("old"))
    rounded = incoming.withColumn(
        "score", F.col("score").cast(current.schema["score"].dataType)
    )
    source = rounded.select(*PAIR_KEY, F.struct(*_SCORE_VALUE_COLUMNS).alias("new"))
    outcome = """CASE WHEN old IS NULL THEN 'inserted'
                      WHEN new IS NOT NULL AND old.scored_at IS NULL OR new.scored_at >= old.scored_at THEN 'updated'
                      ELSE 'kept' END"""
    return (
        target.join(source, list(PAIR_KEY), "full")
        .selectExpr(
            *PAIR_KEY,
            f"{outcome} AS outcome",
            "IF(outcome = 'kept', old, new) AS winner",
        )
        .select(*PAIR_KEY, "winner.*", "outcome")
    )


def upsert_scores(table: KeyedTable, incoming: DataFrame) -> DataFrame:
    """Upsert a large batch, one row per pair, into the table and return the merged rows with their ``outcome``."""
    merged = merge_scores(table.read(), incoming)
    table.replace(merged)
    return merged


def append_events(
    history: AutoIncrementTable, events: DataFrame, feature_date: date | None = None
) -> DataFrame:
    """Append events not already in the history and return the stored rows with their generated IDs.

    Events are keyed by user, product, feature date, event type and model version. If all events share one
    ``feature_date``, pass it to avoid scanning the full history.
    """
    existing_events = (
        history.read()
        if feature_date is None
        else history.read().filter(F.col("feature_date") == feature_date)
    )
    return history.append_with_ids(
        exclude_existing_keys(events, existing_events, EVENT_KEY)
    )


def exclude_existing_keys(
    df: DataFrame, existing: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Anti-join ``df`` against ``existing`` on ``key_cols``. ``existing`` may contain duplicate keys."""
    return df.join(existing.select(*key_cols).distinct(), list(key_cols), "left_anti")
