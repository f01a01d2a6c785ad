"""The date-partitioned feature store and the serving table derived from it."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayput.features.labels import LabelRule
from stayput.features.snapshots import (
    MODEL_FEATURES,
    SNAPSHOT_KEY,
    Feature,
    get_overlapping_periods,
    build_snapshots_from_sources,
)
from stayput.operators.ranking import first_per_key
from stayput.session import repartition_by_row_count
from stayput.sources.catalog import Sources
from stayput.sources.schemas import PAIR_KEY
from stayput.sources.tables import DatePartitionedTable, Table

SERVING_BUCKETS = 16

_KEY_SCHEMA = "user_id string, prod_id string, feature_date date"


class FeatureStore(DatePartitionedTable):
    """Label and feature snapshots, stored as Parquet partitioned by ``feature_date``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        features: Sequence[Feature] = MODEL_FEATURES,
    ):
        super().__init__(
            spark,
            path,
            _build_schema("label int", features),
            "feature_date",
            SNAPSHOT_KEY,
        )
        self.features = tuple(features)

    def build(self, sources: Sources, days: Sequence[date], rule: LabelRule) -> None:
        """Compute snapshots for ``days`` from the raw tables and overwrite those partitions."""
        snapshots = build_snapshots_from_sources(sources, days, rule, self.features)
        self.replace_days(
            snapshots,
            days,
            get_overlapping_periods(
                sources.subscriptions, min(days), max(days)
            ).count(),
        )

    def complete(self, sources: Sources, days: Sequence[date], rule: LabelRule) -> None:
        """Backfill any of ``days`` that are missing or were written before their labels became available."""
        backfill_days = set(days) - set(self.days())
        if self.exists():
            unlabelled_df = self.read(min(days), rule.last_labelled_day).filter(
                "label IS NULL"
            )
            backfill_days |= set(days) & set(get_snapshot_dates(unlabelled_df))
        if backfill_days:
            self.build(sources, sorted(backfill_days), rule)


def serving_table(
    spark: SparkSession,
    path: str,
    features: Sequence[Feature] = MODEL_FEATURES,
    num_buckets: int = SERVING_BUCKETS,
) -> Table:
    """Return the serving table: one unlabelled row per pair, bucketed by user. Readers must match ``num_buckets``."""
    return Table(
        spark,
        path,
        _build_schema("age_days int", features),
        F.pmod(F.xxhash64("user_id"), F.lit(num_buckets)),
    )


def lookup_serving_rows(serving: Table, pairs: DataFrame) -> DataFrame:
    """Look up serving rows for the given distinct pairs, reading only their buckets."""
    buckets = [bucket for (bucket,) in pairs.select(serving.part).distinct().collect()]
    return serving.read(buckets).join(pairs, list(PAIR_KEY), "left_semi")


def publish_serving(store: FeatureStore, serving: Table, as_of: date) -> None:
    """Overwrite the serving table with each pair's latest snapshot on or before ``as_of``."""
    latest_df = first_per_key(
        repartition_by_row_count(store.read(last=as_of), PAIR_KEY),
        PAIR_KEY,
        [F.desc("feature_date")],
    )
    serving.replace(
        latest_df.withColumn("age_days", F.datediff(F.lit(as_of), "feature_date"))
    )


def get_snapshot_dates(df: DataFrame) -> list[date]:
    """Return the distinct snapshot dates in ascending order."""
    return sorted(
        row.feature_date for row in df.select("feature_date").distinct().collect()
    )


def _build_schema(extra_fields: str, features: Sequence[Feature]) -> str:
    return ", ".join(
        [
            _KEY_SCHEMA,
            extra_fields,
            *(f"{feature.name} {feature.type}" for feature in features),
        ]
    )
