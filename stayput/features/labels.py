"""Subscription activity and churn labels.

A subscription period is the half-open date interval [start, end). A user-product pair is active on a date
if any of its periods contains that date, and its coverage lasts until the latest end among those periods.
Periods that start after that date are ignored, even if they are contiguous.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayput.sources.schemas import PAIR_KEY

HORIZON_DAYS = 7

# Period end date, with a far-future sentinel for open-ended periods.
PERIOD_END = "coalesce(sbsc_end_dt, DATE '9999-12-31')"


@dataclass(frozen=True)
class LabelRule:
    """Labels a pair as churned if its coverage ends within ``horizon_days``, given data up to ``observed_through``."""

    observed_through: date
    horizon_days: int = HORIZON_DAYS

    def __post_init__(self) -> None:
        if self.horizon_days < 1:
            raise ValueError(
                f"the label horizon must be at least one day, got {self.horizon_days}"
            )

    @property
    def last_labelled_day(self) -> date:
        return self.observed_through - timedelta(days=self.horizon_days)

    def label(self, date_expr: str, coverage_end: Column) -> Column:
        """Return the 0/1 churn label on ``date_expr``, or null if the pair is inactive or the label has not matured."""
        is_churn = F.datediff(coverage_end, F.expr(date_expr)) <= self.horizon_days
        return F.when(
            F.expr(f"{date_expr} <= DATE '{self.last_labelled_day}'"),
            is_churn.cast("int"),
        )


def is_active_on(day: date) -> Column:
    """Return a predicate matching subscriptions active on ``day``. Both null and false mean inactive."""
    return F.expr(
        f"sbsc_start_dt <= DATE '{day}' AND (sbsc_end_dt IS NULL OR sbsc_end_dt > DATE '{day}')"
    )


def active_pairs(subscriptions: DataFrame, day: date) -> DataFrame:
    """Return the distinct user-product pairs active on ``day``."""
    return subscriptions.filter(is_active_on(day)).select(*PAIR_KEY).distinct()


def collect_subscription_periods(subscriptions: DataFrame) -> DataFrame:
    """Collect each pair's subscriptions into a ``periods`` array for point-in-time lookups.

    Only the longest period per start date is kept, so the number of distinct dates bounds the array size.
    Periods contained in an earlier one are also dropped, keeping the array small even for heavily skewed pairs.
    """
    is_contained = "exists(periods, earlier -> earlier.start < period.start AND earlier.until >= period.until)"
    return (
        subscriptions.groupBy(*PAIR_KEY, "sbsc_start_dt")
        .agg(F.expr(f"max({PERIOD_END}) AS until"))
        .groupBy(*PAIR_KEY)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(sbsc_start_dt AS start, until))) AS periods"
            )
        )
        .withColumn(
            "periods",
            F.expr(f"filter(periods, period -> NOT coalesce({is_contained}, false))"),
        )
    )


def covered_until(date_expr: str) -> Column:
    """Return the exclusive coverage end date, or null if the pair is inactive on ``date_expr``.

    Requires the ``periods`` column from :func:`collect_subscription_periods`.
    """
    return F.expr(
        f"array_max(filter(periods, period -> period.start <= {date_expr} AND period.until > {date_expr}).until)"
    )


def with_label(
    df: DataFrame, subscriptions: DataFrame, date_expr: str, rule: LabelRule
) -> DataFrame:
    """Add the churn ``label`` for each row's pair on ``date_expr``. Assumes only a few rows per pair and day."""
    return (
        df.join(collect_subscription_periods(subscriptions), list(PAIR_KEY), "left")
        .withColumn("label", rule.label(date_expr, covered_until(date_expr)))
        .drop("periods")
    )
