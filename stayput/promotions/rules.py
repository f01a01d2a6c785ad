"""Select a promotion for each scored user-product pair from the configurable rule table."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce
from itertools import product
from operator import and_

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from stayput.features.events import signal_measures
from stayput.features.snapshots import SHORT_WINDOW
from stayput.operators.lookup import lookup_join
from stayput.session import materialized
from stayput.sources.schemas import PAIR_KEY

# The only feature available to rule conditions besides score, risk level and product.
VISITS = "cancel_page_visit_14d"
NO_ACTION = "none"

MAX_INLINED_RULES = 200

# Rule conditions: columns matched by equality, and columns compared against a minimum threshold.
_EQUALITY_COLUMNS = ("risk_level", "prod_id")
_MIN_THRESHOLD_COLUMNS = {"score": "min_score", VISITS: "min_cancel_visits"}
_RULE_COLUMNS = (
    "priority",
    "rule_id",
    "action_type",
    "coupon_id",
    *_EQUALITY_COLUMNS,
    *_MIN_THRESHOLD_COLUMNS.values(),
)
_OUTCOME_TYPE = "struct<rule_id bigint, action_type string, coupon_id string>"


def with_cancel_visits(
    scores: DataFrame, logs: DataFrame, as_of_date: date
) -> DataFrame:
    """Add ``cancel_page_visit_14d`` for ``as_of_date``. Expects one row per user-product pair, active or not."""
    start_date = as_of_date - timedelta(days=SHORT_WINDOW)
    end_date = as_of_date - timedelta(days=1)
    visits = (
        signal_measures(logs.filter("kind = 'page_view'"), start_date, end_date)
        .groupBy(*PAIR_KEY)
        .agg(F.sum("page_visits").alias(VISITS))
    )
    return scores.join(visits, list(PAIR_KEY), "left").fillna({VISITS: 0})


def recommend(scores: DataFrame, rules: DataFrame, rule_set: str = "live") -> DataFrame:
    """Add ``rule_id``, ``action_type`` and ``coupon_id`` from the first matching rule, ordered by priority and ID.

    Unmatched rows get the action ``none``. Small rule sets are inlined as a single CASE expression to avoid a
    join and shuffle. Larger ones use a join, with the same result.
    """
    rules = rules.filter(F.col("rule_set") == rule_set).select(*_RULE_COLUMNS)
    rule_rows = rules.orderBy("priority", "rule_id").take(MAX_INLINED_RULES + 1)
    decisions = (
        _match_rules_by_case(scores, rule_rows)
        if len(rule_rows) <= MAX_INLINED_RULES
        else _match_rules_by_join(scores, rules)
    )
    action = F.coalesce("rule.action_type", F.lit(NO_ACTION)).alias("action_type")
    return decisions.select(*scores.columns, "rule.rule_id", action, "rule.coupon_id")


def compare_rule_sets(
    scores: DataFrame, rules: DataFrame, baseline: str = "live", proposed: str = "draft"
) -> DataFrame:
    """Compute pair count, user count and mean score for each combination of actions from two rule sets."""
    for name in (baseline, proposed):
        scores = recommend(scores, rules, name).select(
            *scores.columns, F.col("action_type").alias(f"{name}_action")
        )
    return scores.groupBy(scores.columns[-2:]).agg(
        F.expr("count(*) AS n_pairs"),
        F.expr("count(DISTINCT user_id) AS n_users"),
        F.expr("avg(IF(score BETWEEN 0 AND 1, double(score), NULL)) AS mean_score"),
    )


def _match_rules_by_case(scores: DataFrame, rules: Sequence[Row]) -> DataFrame:
    case_expr = F.when(F.lit(False), F.lit(None).cast(_OUTCOME_TYPE))
    for rule in rules:
        conditions = [
            F.col(name) == rule[name]
            for name in _EQUALITY_COLUMNS
            if rule[name] is not None
        ]
        conditions += [
            F.col(name) >= rule[min_col]
            for name, min_col in _MIN_THRESHOLD_COLUMNS.items()
            if rule[min_col] is not None
        ]
        outcome = F.struct(
            F.lit(rule.rule_id), F.lit(rule.action_type), F.lit(rule.coupon_id)
        )
        case_expr = case_expr.when(
            reduce(and_, conditions, F.lit(True)), outcome.cast(_OUTCOME_TYPE)
        )
    return scores.withColumn("rule", case_expr)


def _match_rules_by_join(scores: DataFrame, rules: DataFrame) -> DataFrame:
    """Join distinct rule inputs to rules on risk level and product (null is a wildcard) and keep the first match."""
    rule_inputs = F.struct(*_EQUALITY_COLUMNS, *_MIN_THRESHOLD_COLUMNS).alias(
        "situation"
    )
    keyed_scores = materialized(scores).select("*", rule_inputs)
    key_combinations = product(
        *[(F.col(f"situation.{name}"), F.lit(None)) for name in _EQUALITY_COLUMNS]
    )
    join_key = F.explode(F.array(*[F.array(*values) for values in key_combinations]))
    grouped_rules = rules.groupBy(
        F.array(*_EQUALITY_COLUMNS).alias("scope"), *_MIN_THRESHOLD_COLUMNS.values()
    )
    deduplicated_rules = materialized(
        grouped_rules.agg(F.min(F.struct(*_RULE_COLUMNS)).alias("rule"))
    )
    first_matches = (
        lookup_join(
            keyed_scores.select("situation").distinct().withColumn("scope", join_key),
            deduplicated_rules,
            ["scope"],
            "inner",
        )
        .filter(
            " AND ".join(
                f"({min_col} IS NULL OR situation.{name} >= {min_col})"
                for name, min_col in _MIN_THRESHOLD_COLUMNS.items()
            )
        )
        .groupBy("situation")
        .agg(F.min("rule").alias("rule"))
    )
    return lookup_join(keyed_scores, materialized(first_matches), ["situation"])
