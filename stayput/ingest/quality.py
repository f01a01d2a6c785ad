"""Data quality checks for the event sources, to review before building features."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayput.features.labels import collect_subscription_periods, covered_until
from stayput.functions.dates import utc_day
from stayput.operators.lookup import lookup_join
from stayput.session import create_small_df
from stayput.sources.schemas import PAIR_KEY

_QUALITY_CHECKS = {
    "null_key": "user_id IS NULL OR prod_id IS NULL",
    "null_ts": "day IS NULL",
    "unknown_pair": "user_id IS NOT NULL AND prod_id IS NOT NULL AND periods IS NULL",
    "inactive": "periods IS NOT NULL AND day IS NOT NULL AND covered_until IS NULL",
}


def check_sources(
    sources: Mapping[str, DataFrame], subscriptions: DataFrame
) -> DataFrame:
    """Count rows, distinct events and events failing each quality check, per source.

    The checks flag null keys, null timestamps, unknown pairs and subscriptions inactive on the event date.
    The first column of each source must be the event ID.
    """
    events = reduce(
        DataFrame.unionByName,
        [
            df.select(
                F.lit(name).alias("source"),
                df[0].alias("event"),
                *PAIR_KEY,
                utc_day("ts").alias("day"),
            )
            for name, df in sources.items()
        ],
    )
    # Evaluate the checks before deduplicating so that only IDs and flags are shuffled.
    check_results = (
        lookup_join(events, collect_subscription_periods(subscriptions), PAIR_KEY)
        .withColumn("covered_until", covered_until("day"))
        .groupBy(
            "source",
            "event",
            *[
                F.expr(f"({condition}) AS {name}")
                for name, condition in _QUALITY_CHECKS.items()
            ],
        )
        .count()
    )
    zero_counts = create_small_df(
        subscriptions.sparkSession,
        [(name, 0) for name in sources],
        "source string, count long",
    )
    return (
        check_results.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("source")
        .agg(
            F.expr("sum(count) AS n_rows"),
            F.expr("count(event) AS n_events"),
            *[F.expr(f"count_if({name}) AS {name}") for name in _QUALITY_CHECKS],
        )
    )
