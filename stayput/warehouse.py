"""Output tables for all jobs, stored under one root folder."""

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import SparkSession

from stayput.features.store import FeatureStore, serving_table
from stayput.functions.dates import month_number, utc_day
from stayput.ingest.logs import event_table, quarantine_table
from stayput.messaging.compose import message_table
from stayput.messaging.passages import passage_table
from stayput.models.registry import ModelRegistry
from stayput.session import run_concurrently, new_scratch_path
from stayput.sources.catalog import Sources
from stayput.sources.schemas import PAIR_KEY, SCHEMAS
from stayput.sources.tables import KeyedTable, AutoIncrementTable, Table

RECORD_TABLES = ("current_scores", "score_history", "action_log")


@dataclass(frozen=True)
class Warehouse:
    """Catalog of the output tables under ``folder``. Each table is created on first write."""

    spark: SparkSession
    folder: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch folder."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def start_from(self, sources: Sources, *table_names: str) -> "Warehouse":
        """Seed the named record tables from ``sources``, skipping any that already exist."""

        def seed_table(name: str) -> None:
            table = getattr(self, name)
            if not table.exists():
                table.replace(getattr(sources, name))

        run_concurrently(
            self.spark, [partial(seed_table, name) for name in table_names]
        )
        return self

    @cached_property
    def current_scores(self) -> KeyedTable:
        """The latest score for each pair."""
        path = f"{self.folder}/ai_user_metrics"
        return KeyedTable(
            self.spark,
            path,
            SCHEMAS["ai_user_metrics"],
            PAIR_KEY,
            version=["scored_at"],
        )

    @cached_property
    def score_history(self) -> AutoIncrementTable:
        """The full history of scores and their explanations."""
        return AutoIncrementTable(
            self.spark, f"{self.folder}/ai_scored_event", SCHEMAS["ai_scored_event"]
        )

    @cached_property
    def action_log(self) -> AutoIncrementTable:
        """The audit log of coupons, offers and messages, partitioned by month."""
        month = month_number(utc_day("created_at"))
        return AutoIncrementTable(
            self.spark, f"{self.folder}/ai_action_log", SCHEMAS["ai_action_log"], month
        )

    @cached_property
    def orphan_actions(self) -> Table:
        """Actions excluded from the action log because they have no matching scored event."""
        return Table(
            self.spark, f"{self.folder}/orphan_actions", SCHEMAS["ai_action_log"]
        )

    @cached_property
    def log_events(self) -> Table:
        """Events parsed from raw log lines by batch ingestion."""
        return event_table(self.spark, f"{self.folder}/events")

    @cached_property
    def log_quarantine(self) -> Table:
        """Raw log lines rejected by batch ingestion."""
        return quarantine_table(self.spark, f"{self.folder}/quarantine")

    @cached_property
    def features(self) -> FeatureStore:
        """Snapshots of labels, features and daily sequences by date."""
        return FeatureStore(self.spark, f"{self.folder}/features")

    @cached_property
    def serving(self) -> Table:
        """Each pair's latest snapshot, for real-time scoring."""
        return serving_table(self.spark, f"{self.folder}/serving")

    @cached_property
    def models(self) -> ModelRegistry:
        """The published model versions."""
        return ModelRegistry(self.spark, f"{self.folder}/models")

    @cached_property
    def passages(self) -> Table:
        """The help corpus as encoded passages."""
        return passage_table(self.spark, f"{self.folder}/passages")

    @cached_property
    def outbox(self) -> Table:
        """Messages that passed the guardrails and are pending delivery."""
        return message_table(self.spark, f"{self.folder}/outbox")

    @cached_property
    def rejected_messages(self) -> Table:
        """Messages that failed the guardrails, with the rejection reason."""
        return message_table(self.spark, f"{self.folder}/rejected_messages")
