"""Catalog of the input tables in a data directory."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from stayput.operators.lookup import exclude_existing_ids
from stayput.sources.files import Folder
from stayput.sources.schemas import SCHEMAS
from stayput.sources.tables import Table


def _table_property(name: str) -> property:
    return property(lambda sources: sources.read(name), doc=f"The ``{name}`` table.")


@dataclass(frozen=True)
class Sources:
    """Reads ``<folder>/<table>.parquet``, a file or directory, with its declared schema.

    ``ingested`` maps table names to directories written by log ingestion, the log stream or a database extract.
    Their rows are unioned with the base table, or used alone if it is missing. Rows with existing ids are skipped.
    """

    spark: SparkSession
    folder: str
    ingested: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def with_ingested(self, name: str, path: str) -> "Sources":
        if name not in SCHEMAS:
            raise ValueError(f"there is no input table {name}")
        return Sources(
            self.spark,
            self.folder,
            {**self.ingested, name: [*self.ingested.get(name, ()), path]},
        )

    def read(self, name: str) -> DataFrame:
        dfs = [
            Table(self.spark, path, SCHEMAS[name]).read()
            for path in self.ingested.get(name, ())
        ]
        if not dfs or Folder(self.spark, self.folder).exists(f"{name}.parquet"):
            dfs.insert(
                0,
                self.spark.read.schema(SCHEMAS[name]).parquet(
                    f"{self.folder}/{name}.parquet"
                ),
            )
        combined_df, *remaining_dfs = dfs
        for df in remaining_dfs:
            combined_df = combined_df.unionByName(
                exclude_existing_ids(df, combined_df, combined_df.columns[0])
            )
        return combined_df

    subscriptions = _table_property("subscriptions")
    payments = _table_property("payments")
    plan_events = _table_property("plan_events")
    behavior_logs = _table_property("behavior_logs")
    landing_lines = _table_property("landing_lines")
    current_scores = _table_property("ai_user_metrics")
    score_history = _table_property("ai_scored_event")
    action_log = _table_property("ai_action_log")
    model_examples = _table_property("model_examples")
    model_registry = _table_property("model_registry")
    help_docs = _table_property("help_docs")
    promo_rules = _table_property("promo_rules")
