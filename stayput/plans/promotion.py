"""Promotion job: apply the rules, enforce the monthly coupon cap and write the audit log."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayput.features.labels import active_pairs
from stayput.functions.dates import is_in_date_range, month_start
from stayput.promotions.coupons import apply_monthly_cap
from stayput.promotions.rules import recommend, with_cancel_visits
from stayput.records.actions import action_payload
from stayput.session import materialized
from stayput.sources.catalog import Sources
from stayput.sources.schemas import PAIR_KEY
from stayput.sources.tables import AutoIncrementTable


def get_eligible_pairs(
    current_scores: DataFrame, sources: Sources, run_time: datetime
) -> DataFrame:
    """Return the scored pairs active on the run date, with the columns the rules require."""
    run_date = run_time.astimezone(timezone.utc).date()
    active_scores = current_scores.join(
        active_pairs(sources.subscriptions, run_date), list(PAIR_KEY), "left_semi"
    )
    return with_cancel_visits(active_scores, sources.behavior_logs, run_date)


def decide_actions(
    pairs: DataFrame,
    rules: DataFrame,
    action_log: DataFrame,
    run_time: datetime,
    rule_set: str = "live",
) -> DataFrame:
    """Return the pairs that match a rule, with their action, ``payload`` and ``outcome`` (``issued`` or ``capped``).

    Within a run, a user's highest-scoring coupon takes priority. ``logged`` flags actions already written
    to the log by a previous attempt of the same run; these count as issued.
    """
    month = month_start(run_time.astimezone(timezone.utc).date())
    month_log = action_log.filter(
        is_in_date_range("created_at", month, month_start(month, 1) - timedelta(days=1))
    )
    run_log = action_log.filter(
        (F.col("created_at") == run_time) & (F.col("result") == "success")
    )
    matched = materialized(
        recommend(pairs, rules, rule_set)
        .filter("rule_id IS NOT NULL")
        .withColumn(
            "payload",
            action_payload({name: F.col(name) for name in ("coupon_id", "rule_id")}),
        )
        .join(
            run_log.selectExpr(*PAIR_KEY, "payload", "true AS logged").distinct(),
            [*PAIR_KEY, "payload"],
            "left",
        )
        .selectExpr(
            *PAIR_KEY,
            "score",
            "rule_id",
            "action_type",
            "coupon_id",
            "payload",
            "logged IS NOT NULL AS logged",
        )
    )
    is_new_coupon = "action_type = 'coupon' AND NOT logged"
    coupons = matched.filter(is_new_coupon).withColumn("month_start", F.lit(month))
    return (
        apply_monthly_cap(coupons, month_log, ["score IS NULL", "-score", "prod_id"])
        .unionByName(matched.filter(f"NOT ({is_new_coupon})"), allowMissingColumns=True)
        .withColumn("outcome", F.expr("IF(decision <> 'granted', 'capped', 'issued')"))
        .drop("score", "month_start", "decision")
    )


def run_promotions(
    pairs: DataFrame,
    rules: DataFrame,
    score_history: DataFrame,
    action_log: AutoIncrementTable,
    run_time: datetime,
    rule_set: str = "live",
) -> DataFrame:
    """Decide actions, link each to its pair's latest score event, log the newly issued ones and return them all."""
    latest_events = score_history.groupBy(*PAIR_KEY).agg(
        F.expr("max(id) AS related_event_id")
    )
    actions = materialized(
        decide_actions(pairs, rules, action_log.read(), run_time, rule_set).join(
            latest_events, list(PAIR_KEY), "left"
        )
    )
    issued = actions.filter("outcome = 'issued' AND NOT logged")
    action_log.append_with_ids(
        issued.withColumns({"result": F.lit("success"), "created_at": F.lit(run_time)})
    )
    return actions.drop("payload", "logged")
