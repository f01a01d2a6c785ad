"""Label and feature queries over a data directory, with a snapshot for every Monday of the reporting period."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stayput import settings
from stayput.features import snapshots
from stayput.features.intent import churn_share_by_token, estimate_intent_users
from stayput.features.labels import LabelRule
from stayput.features.splits import profile_features, with_split
from stayput.features.store import FeatureStore, publish_serving, serving_table
from stayput.functions.dates import mondays_between
from stayput.session import new_scratch_path
from stayput.sources.catalog import Sources

SNAPSHOT_DAYS = mondays_between(settings.PERIOD_START, settings.OBSERVED_THROUGH)
LABEL_RULE = LabelRule(settings.OBSERVED_THROUGH)


def weekly_snapshots(
    spark: SparkSession, sf_dir: str, features: Sequence[snapshots.Feature]
) -> DataFrame:
    """Compute the label and the given features for every snapshot date."""
    return snapshots.build_snapshots_from_sources(
        Sources(spark, sf_dir), SNAPSHOT_DAYS, LABEL_RULE, features
    )


def split_snapshots(
    spark: SparkSession, sf_dir: str, features: Sequence[snapshots.Feature]
) -> DataFrame:
    """Assign the labelled weekly snapshots to training, validation and test splits."""
    return with_split(
        weekly_snapshots(spark, sf_dir, features),
        settings.VALIDATION_START,
        settings.TEST_START,
    )


def churn_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label each active pair on each snapshot date by whether it churns within seven days."""
    return weekly_snapshots(spark, sf_dir, ())


def payment_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate each pair's payment counts and amounts over the 14 and 30 days before each snapshot."""
    return weekly_snapshots(spark, sf_dir, snapshots.PAYMENT_FEATURES).drop("label")


def plan_change_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each pair's plan switches and flag downgrades in the 14 and 30 days before each snapshot."""
    return weekly_snapshots(spark, sf_dir, snapshots.PLAN_FEATURES).drop("label")


def behavior_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each pair's cancellation searches, FAQ views and page visits in the 14 days before each snapshot."""
    return weekly_snapshots(spark, sf_dir, snapshots.BEHAVIOR_FEATURES).drop("label")


def sequence_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the recurrent model's input: six daily counts for the 14 days before each snapshot, oldest first."""
    return weekly_snapshots(spark, sf_dir, [snapshots.SEQUENCE]).drop("label")


def feature_store_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the training table (label and 17 features) to the date-partitioned feature store and read it back."""
    return _build_feature_store(spark, sf_dir).read(SNAPSHOT_DAYS[0], SNAPSHOT_DAYS[-1])


def serving_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish each pair's latest stored feature row and its age for real-time scoring, and return the table."""
    serving = serving_table(
        spark, new_scratch_path(spark, "serving"), snapshots.STATIC_FEATURES
    )
    publish_serving(_build_feature_store(spark, sf_dir), serving, settings.SERVING_DAY)
    return serving.read()


def time_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split labelled snapshots chronologically, with gaps between splits to prevent label leakage."""
    return split_snapshots(spark, sf_dir, ())


def feature_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute summary statistics for the 17 features per time split, and their drift from the training split."""
    features = snapshots.STATIC_FEATURES
    return profile_features(
        split_snapshots(spark, sf_dir, features), snapshots.get_feature_names(features)
    )


def cancel_keyword_discovery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the share of users who churned soon after searching each token, to maintain the keyword list."""
    sources = Sources(spark, sf_dir)
    return churn_share_by_token(
        sources.behavior_logs, sources.subscriptions, LABEL_RULE
    )


def cancel_intent_users_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct users with cancellation intent in the 14 days before each date."""
    logs = Sources(spark, sf_dir).behavior_logs
    return estimate_intent_users(logs, settings.PERIOD_START, settings.OBSERVED_THROUGH)


def _build_feature_store(spark: SparkSession, sf_dir: str) -> FeatureStore:
    store = FeatureStore(
        spark, new_scratch_path(spark, "features"), snapshots.STATIC_FEATURES
    )
    store.build(Sources(spark, sf_dir), SNAPSHOT_DAYS, LABEL_RULE)
    return store
