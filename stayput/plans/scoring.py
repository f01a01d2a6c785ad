"""Daily scoring job: compute scores and explanations for all active pairs, and update current scores and history."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayput.features.labels import LabelRule
from stayput.features.snapshots import (
    MODEL_FEATURES,
    SEQUENCE,
    SNAPSHOT_KEY,
    STATIC_FEATURES,
    get_feature_names,
    build_snapshots_from_sources,
)
from stayput.functions.risk import RiskThresholds, risk_level
from stayput.models.ensemble import Ensemble
from stayput.models.examples import with_static_input
from stayput.models.explain import score_and_explain
from stayput.models.registry import ModelRegistry
from stayput.promotions.rules import VISITS, recommend
from stayput.records.scores import append_events, upsert_scores
from stayput.session import run_concurrently, materialized
from stayput.sources.catalog import Sources
from stayput.sources.schemas import PAIR_KEY
from stayput.warehouse import Warehouse


@dataclass(frozen=True)
class Scorer:
    """A model version validated against the snapshot features, with thresholds that map scores to risk levels."""

    version: str
    model: Ensemble
    thresholds: RiskThresholds = RiskThresholds()

    def __post_init__(self) -> None:
        if unknown_features := sorted(
            set(self.model.trees.feature_names)
            - set(get_feature_names(STATIC_FEATURES))
        ):
            raise ValueError(
                f"model {self.version} needs unknown features: {', '.join(unknown_features)}"
            )
        if self.model.network.input_size != len(SEQUENCE.measures):
            raise ValueError(
                f"model {self.version} does not read steps of {len(SEQUENCE.measures)} daily counts"
            )

    @classmethod
    def in_service(
        cls, registry: ModelRegistry, thresholds: RiskThresholds = RiskThresholds()
    ) -> "Scorer":
        """Create a scorer for the registry's most recently deployed version."""
        version = registry.in_service()
        return cls(version, registry.load(version), thresholds)

    def score(self, snapshots: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return ``score``, ``top_factors``, ``risk_level`` and ``model_version`` with keys, rule inputs and ``keep``."""
        inputs = with_static_input(snapshots, self.model.trees.feature_names)
        return score_and_explain(
            inputs, self.model, list(dict.fromkeys([*SNAPSHOT_KEY, VISITS, *keep]))
        ).withColumns(
            {
                "risk_level": risk_level("score", self.thresholds),
                "model_version": F.lit(self.version),
            }
        )

    def as_events(self, scores: DataFrame, event_type: str) -> DataFrame:
        """Add the remaining score history columns to ``scores``, which must already have ``scored_at``."""
        return scores.withColumns(
            {
                "event_type": F.lit(event_type),
                "threshold": F.lit(self.thresholds.high),
                "explanation": F.to_json("top_factors"),
            }
        )


def build_snapshots_for_day(sources: Sources, day: date) -> DataFrame:
    """Build the model inputs for every pair active on ``day`` directly from the raw tables."""
    return build_snapshots_from_sources(sources, [day], LabelRule(day), MODEL_FEATURES)


def run_scoring(
    snapshots: DataFrame,
    scorer: Scorer,
    warehouse: Warehouse,
    day: date,
    run_time: datetime,
) -> DataFrame:
    """Score the snapshots for ``day``, upsert the current scores, append to the history and return the scores."""
    scores = materialized(
        scorer.score(snapshots).withColumn("scored_at", F.lit(run_time))
    )
    run_concurrently(
        warehouse.spark,
        [
            lambda: upsert_scores(warehouse.current_scores, scores),
            lambda: append_events(
                warehouse.score_history, scorer.as_events(scores, "batch"), day
            ),
        ],
    )
    return scores


def build_score_responses(
    snapshots: DataFrame, scorer: Scorer, rules: DataFrame, rule_set: str = "live"
) -> DataFrame:
    """Build a JSON ``response`` per pair for serving score requests from a key-value cache.

    It contains the model version, score, risk level, top factors and the recommendation before any cap is applied.
    """
    scored = recommend(scorer.score(snapshots), rules, rule_set)
    response_expr = """to_json(struct(model_version, round(score, 4) AS score, risk_level, top_factors,
                                 struct(action_type AS action, struct(coupon_id) AS params) AS recommendation))"""
    return scored.selectExpr(*PAIR_KEY, f"{response_expr} AS response")
