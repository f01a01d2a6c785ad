"""The action audit log, which links each action to the scored event that triggered it."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayput.operators.lookup import lookup_join
from stayput.session import run_concurrently, materialized
from stayput.sources.schemas import PAIR_KEY
from stayput.sources.tables import AutoIncrementTable, Table

# The result is part of the key, so that a retry after a failed attempt is logged too.
ACTION_KEY = ("related_event_id", "action_type", "result")


def action_payload(params: Mapping[str, Column]) -> Column:
    """Build the JSON payload ``{"action": ..., "params": {...}}`` for a row's ``action_type``, omitting null params."""
    params_struct = F.struct(*[value.alias(name) for name, value in params.items()])
    return F.to_json(
        F.struct(F.col("action_type").alias("action"), params_struct.alias("params"))
    )


def link_to_events(actions: DataFrame, history: DataFrame, as_of_col: str) -> DataFrame:
    """Add ``related_event_id``, the user-product pair's highest event ID scored at or before ``as_of_col``.

    Assumes ``actions`` has at most a few rows per pair.
    """
    action_times = actions.select(*PAIR_KEY, as_of_col).distinct()
    links = (
        lookup_join(
            history.selectExpr(*PAIR_KEY, "id", "scored_at AS event_time"),
            action_times,
            PAIR_KEY,
            "inner",
        )
        .filter(f"event_time <= {as_of_col}")
        .groupBy(*PAIR_KEY, as_of_col)
        .agg(F.expr("max(id) AS related_event_id"))
    )
    return actions.join(links, [*PAIR_KEY, as_of_col], "left")


def append_actions(
    log_table: AutoIncrementTable,
    actions: DataFrame,
    history: DataFrame,
    orphan_table: Table,
) -> DataFrame:
    """Append new actions to the log, quarantining those with no matching scored event in ``orphan_table``.

    ``actions`` must have all log columns except ``id``. Returns the actions with an ``outcome`` (``appended``,
    ``duplicate`` or ``orphan``) and, for appended rows, the generated ``id``.
    """
    key_cols = list(ACTION_KEY)
    outcome = "CASE WHEN linked IS NULL THEN 'orphan' WHEN logged THEN 'duplicate' ELSE 'appended' END"
    linked = (
        actions.filter("related_event_id IS NOT NULL")
        .join(
            history.selectExpr("id AS related_event_id", "true AS linked"),
            "related_event_id",
            "left",
        )
        .join(
            log_table.read().selectExpr(*key_cols, "true AS logged").distinct(),
            key_cols,
            "left",
        )
    )
    # Unlinked actions bypass the joins to avoid skew: their null keys would all shuffle to one partition.
    classified = materialized(
        linked.unionByName(
            actions.filter("related_event_id IS NULL"), allowMissingColumns=True
        )
        .withColumn("outcome", F.expr(outcome))
        .drop("linked", "logged")
    )
    new_actions = classified.filter("outcome = 'appended'")
    skipped_actions = classified.filter("outcome <> 'appended'").withColumn(
        "id", F.lit(None).cast("bigint")
    )
    orphan_actions = skipped_actions.filter("outcome = 'orphan'")
    appended, _ = run_concurrently(
        log_table.spark,
        [
            lambda: log_table.append_with_ids(new_actions.dropDuplicates(key_cols)),
            lambda: orphan_table.append_missing(
                orphan_actions, [*PAIR_KEY, "action_type", "created_at"]
            ),
        ],
    )
    return new_actions.join(
        appended.select(*key_cols, "id"), key_cols, "left"
    ).unionByName(skipped_actions)
