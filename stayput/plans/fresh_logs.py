"""Ingest newly landed raw logs and compare risk scores before and after ingestion."""

from datetime import date

from pyspark.sql import DataFrame

from stayput.features.labels import LabelRule
from stayput.features.snapshots import BEHAVIOR_FEATURES, get_feature_names
from stayput.ingest.logs import ingest_logs
from stayput.plans.scoring import Scorer, build_snapshots_for_day
from stayput.session import run_concurrently, materialized, spread
from stayput.sources.catalog import Sources
from stayput.sources.schemas import PAIR_KEY
from stayput.warehouse import Warehouse


def score_with_new_logs(
    log_lines: DataFrame,
    sources: Sources,
    warehouse: Warehouse,
    day: date,
    scorer: Scorer,
) -> DataFrame:
    """Ingest raw ``log_lines``, store features for ``day`` from the sources and all ingested events, and score them.

    Returns each active pair's behaviour counts and score, the baseline ``score_before`` from the sources alone,
    and ``new_signals``, the increase in those counts. Each event is counted once, even if the job is rerun.
    """
    count_cols = get_feature_names(BEHAVIOR_FEATURES)
    signals_expr = " + ".join(count_cols)

    def ingest_and_build_features() -> None:
        ingest_logs(log_lines, warehouse.log_events, warehouse.log_quarantine)
        updated_sources = sources.with_ingested(
            "behavior_logs", warehouse.log_events.path
        )
        warehouse.features.build(updated_sources, [day], LabelRule(day))

    def score_baseline() -> DataFrame:
        scores = scorer.score(build_snapshots_for_day(sources, day), count_cols)
        return materialized(
            scores.selectExpr(
                *PAIR_KEY, f"{signals_expr} AS signals_before", "score AS score_before"
            )
        )

    _, baseline = run_concurrently(
        sources.spark, [ingest_and_build_features, score_baseline]
    )
    return (
        scorer.score(spread(warehouse.features.read(day, day)), count_cols)
        .join(baseline, list(PAIR_KEY))
        .selectExpr(
            *PAIR_KEY,
            *count_cols,
            f"{signals_expr} - signals_before AS new_signals",
            "score_before",
            "score",
            "risk_level",
        )
    )
