"""End-to-end pipeline for one day: from raw tables to features, model training, scoring and capped promotions."""

from dataclasses import replace
from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame

from stayput.features.labels import LabelRule
from stayput.features.snapshots import SEQUENCE, STATIC_FEATURES, get_feature_names
from stayput.functions.dates import mondays_between
from stayput.functions.risk import RiskThresholds
from stayput.models.boosting import TreeSettings
from stayput.models.ensemble import CONVERGED_NETWORK, NetworkSettings, train_ensemble
from stayput.models.examples import with_static_input
from stayput.plans.promotion import run_promotions
from stayput.plans.scoring import Scorer, run_scoring
from stayput.promotions.rules import NO_ACTION, VISITS
from stayput.session import run_concurrently, spread
from stayput.sources.catalog import Sources
from stayput.sources.schemas import PAIR_KEY
from stayput.warehouse import RECORD_TABLES, Warehouse

# Use a fixed time of day instead of the wall clock, so that a restart is recognised as the same run.
RUN_TIME_OF_DAY = time(12, tzinfo=timezone.utc)


def run_end_to_end(
    sources: Sources,
    warehouse: Warehouse,
    day: date,
    history_start: date,
    tree_settings: TreeSettings = TreeSettings(),
    network_settings: NetworkSettings = CONVERGED_NETWORK,
    thresholds: RiskThresholds = RiskThresholds(),
) -> DataFrame:
    """Train on weekly snapshots since ``history_start``, then run scoring and promotions for pairs active on ``day``.

    Each step checks the warehouse and skips work that a previous attempt completed.
    """
    days = sorted({*mondays_between(history_start, day), day})
    version = str(day)
    feature_names = get_feature_names(STATIC_FEATURES)
    label_rule = LabelRule(day)
    run_time = datetime.combine(day, RUN_TIME_OF_DAY)
    run_concurrently(
        warehouse.spark,
        [
            lambda: warehouse.features.complete(sources, days, label_rule),
            lambda: warehouse.start_from(sources, *RECORD_TABLES),
        ],
    )
    if version not in warehouse.models.versions():
        examples = with_static_input(
            warehouse.features.read(history_start, label_rule.last_labelled_day),
            feature_names,
        )
        network_settings = replace(network_settings, input_size=len(SEQUENCE.measures))
        model = train_ensemble(examples, tree_settings, network_settings, feature_names)
        warehouse.models.publish(
            version, model, {"trees_grown": len(model.trees.trees)}
        )

    scorer = Scorer(version, warehouse.models.load(version), thresholds)
    scores = run_scoring(
        spread(warehouse.features.read(day, day)), scorer, warehouse, day, run_time
    )
    score_history = warehouse.score_history.read()
    actions = run_promotions(
        scores, sources.promo_rules, score_history, warehouse.action_log, run_time
    )
    return (
        scores.select(*PAIR_KEY, VISITS, "score", "risk_level")
        .join(
            actions.select(*PAIR_KEY, "action_type", "outcome"), list(PAIR_KEY), "left"
        )
        .fillna({"action_type": NO_ACTION})
    )
