"""Enforce the cap of one coupon per user per UTC calendar month, across products, and measure coupon conversion."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayput.features.labels import collect_subscription_periods, covered_until
from stayput.functions.dates import month_number, utc_day, utc_month
from stayput.functions.json_values import json_string_at
from stayput.operators.lookup import lookup_join
from stayput.operators.running import ID_BLOCK_BITS, running_totals
from stayput.session import materialized
from stayput.sources.schemas import PAIR_KEY
from stayput.sources.tables import Table

USER_MONTH_KEYS = ("user_id", "month_start")
DISCOUNTED_PAYMENT = "status = 'success' AND coupon_amt > 0"
CONVERSION_DAYS = 14
RETENTION_DAYS = 30


def get_issued_coupons(action_log: DataFrame) -> DataFrame:
    """Return coupons that count toward the cap, with their ``month_start``. Failed and pending ones are excluded."""
    return action_log.filter(
        "action_type = 'coupon' AND result = 'success' AND user_id IS NOT NULL AND created_at IS NOT NULL"
    ).withColumn("month_start", utc_month("created_at"))


def read_candidate_months(log_table: Table, candidates: DataFrame) -> DataFrame:
    """Read the action log for only the months in the candidates' ``month_start`` column."""
    return log_table.read(
        [
            month
            for (month,) in candidates.select(month_number("month_start"))
            .distinct()
            .collect()
        ]
    )


def apply_monthly_cap(
    candidates: DataFrame, action_log: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Add a ``decision`` column to ``candidates``, which must have ``user_id`` and ``month_start``.

    The decision is ``already_issued`` if the log has a coupon for that user and month. Otherwise the first
    candidate by ascending ``order_by`` is ``granted`` and the rest are ``capped``. The expressions must break
    all ties. Aggregation is used to avoid sorting the rows of a user with many candidates.
    """
    ranked = candidates.withColumn(
        "_preference", F.expr(f"struct({', '.join(order_by)})")
    )
    user_months = (
        ranked.select(*USER_MONTH_KEYS, "_preference")
        .unionByName(
            get_issued_coupons(action_log).selectExpr(
                *USER_MONTH_KEYS, "true AS _used"
            ),
            allowMissingColumns=True,
        )
        .groupBy(*USER_MONTH_KEYS)
        .agg(F.expr("min(_preference) AS _best"), F.expr("max(_used) AS _used"))
    )
    decision = "CASE WHEN _used THEN 'already_issued' WHEN _preference = _best THEN 'granted' ELSE 'capped' END"
    return lookup_join(ranked, user_months, USER_MONTH_KEYS).selectExpr(
        *candidates.columns, f"{decision} AS decision"
    )


def find_cap_violations(action_log: DataFrame) -> DataFrame:
    """Return coupons issued after a user's first of the month, with ``issue_no`` and ``first_id``."""
    issued_coupons = get_issued_coupons(action_log).select(
        "id", *USER_MONTH_KEYS, "created_at"
    )
    months_over_cap = (
        issued_coupons.groupBy(*USER_MONTH_KEYS)
        .agg(
            F.expr("count(*) AS issues"),
            F.expr("min_by(id, struct(created_at, id)) AS first_id"),
        )
        .filter("issues > 1")
    )
    block_exprs = [
        "floor(unix_seconds(created_at) / 60)",
        f"struct(created_at, shiftright(id, {ID_BLOCK_BITS}))",
    ]
    candidates = materialized(
        lookup_join(issued_coupons, months_over_cap, USER_MONTH_KEYS, "inner")
    )
    return (
        running_totals(
            candidates, USER_MONTH_KEYS, ["id"], {"issue_no": "1"}, block_exprs
        )
        .filter("issue_no > 1")
        .selectExpr("id", *USER_MONTH_KEYS, "int(issue_no) AS issue_no", "first_id")
    )


def conversion_by_coupon(
    action_log: DataFrame,
    payments: DataFrame,
    subscriptions: DataFrame,
    observed_through: date,
) -> DataFrame:
    """Compute issuance, conversion and retention metrics per month and coupon.

    A coupon converts if a discounted payment falls within the conversion window. The window is longer than
    a day, so checking each day's first and last payment is sufficient. This leaves few timestamps per
    user-product pair and avoids joining coupons to individual payments.
    """
    payment_times = (
        payments.filter(
            f"{DISCOUNTED_PAYMENT} AND user_id IS NOT NULL AND prod_id IS NOT NULL AND ts IS NOT NULL"
        )
        .groupBy(*PAIR_KEY, utc_day("ts"))
        .agg(F.expr("array(min(ts), max(ts)) AS ends"))
        .groupBy(*PAIR_KEY)
        .agg(F.expr("flatten(collect_list(ends)) AS paid_at"))
    )
    issued_coupons = (
        get_issued_coupons(action_log)
        .filter("prod_id IS NOT NULL")
        .withColumn(
            "coupon_id",
            F.coalesce(json_string_at("payload", "$.params.coupon_id"), F.lit("")),
        )
        .select("id", *PAIR_KEY, "created_at", "month_start", "coupon_id")
    )
    in_window = f"ts >= created_at AND unix_micros(ts) - unix_micros(created_at) < {CONVERSION_DAYS} * 86400000000"
    is_mature = f"check_day <= DATE '{observed_through}'"
    return (
        lookup_join(
            issued_coupons,
            payment_times.join(
                collect_subscription_periods(subscriptions), list(PAIR_KEY), "full"
            ),
            PAIR_KEY,
        )
        .withColumn("check_day", utc_day("created_at") + RETENTION_DAYS)
        .withColumn("covered_until", covered_until("check_day"))
        .groupBy("month_start", "coupon_id")
        .agg(
            F.expr("count(*) AS issued"),
            F.expr(f"count_if(exists(paid_at, ts -> {in_window})) AS converted"),
            F.expr("converted / issued AS conversion_rate"),
            F.expr(f"count_if({is_mature}) AS matured"),
            F.expr(f"count_if({is_mature} AND covered_until IS NOT NULL) AS retained"),
        )
    )
