"""Run the scheduled jobs on a data directory, writing to a scratch warehouse and leaving the input unchanged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayput import settings
from stayput.features.queries import LABEL_RULE, SNAPSHOT_DAYS, weekly_snapshots
from stayput.features.snapshots import (
    MODEL_FEATURES,
    SNAPSHOT_KEY,
    build_snapshots_from_sources,
)
from stayput.functions.dates import mondays_between
from stayput.functions.risk import risk_level
from stayput.ingest.logs import read_log_files
from stayput.messaging.compose import build_message_inputs, write_messages
from stayput.messaging.passages import embed_corpus
from stayput.models.backtests import SnapshotModelAdapter
from stayput.models.examples import filter_labelled
from stayput.models.registry import model_from_table, models_from_table
from stayput.plans.deploy import deploy
from stayput.plans.end_to_end import run_end_to_end
from stayput.plans.fresh_logs import score_with_new_logs
from stayput.plans.promotion import decide_actions, get_eligible_pairs, run_promotions
from stayput.plans.scoring import (
    Scorer,
    run_scoring,
    build_score_responses,
    build_snapshots_for_day,
)
from stayput.promotions.backtest import replay_rule_sets
from stayput.session import run_concurrently, materialized
from stayput.sources import landing
from stayput.sources.catalog import Sources
from stayput.sources.schemas import PAIR_KEY
from stayput.warehouse import Warehouse


def load_production_scorer(sources: Sources) -> Scorer:
    """Load the production model from the registry table as a scorer with the default thresholds."""
    return Scorer(
        settings.CHAMPION_MODEL,
        model_from_table(sources.model_registry, settings.CHAMPION_MODEL),
    )


def batch_risk_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each active pair with the production model and join its stored current score after the run."""
    sources = Sources(spark, sf_dir)
    day = settings.OBSERVED_THROUGH
    warehouse = Warehouse.scratch(spark).start_from(
        sources, "current_scores", "score_history"
    )
    scores = run_scoring(
        build_snapshots_for_day(sources, day),
        load_production_scorer(sources),
        warehouse,
        day,
        settings.RUN_TIME,
    )
    current_scores = warehouse.current_scores.read().selectExpr(
        *PAIR_KEY, "score AS current_score"
    )
    return scores.select(
        *SNAPSHOT_KEY, "score", "risk_level", "model_version", "scored_at"
    ).join(current_scores, list(PAIR_KEY))


def top_factors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the three features that increase each active pair's score the most."""
    sources = Sources(spark, sf_dir)
    return (
        load_production_scorer(sources)
        .score(build_snapshots_for_day(sources, settings.OBSERVED_THROUGH))
        .selectExpr(*PAIR_KEY, "posexplode_outer(top_factors) AS (position, factor)")
        .selectExpr(
            *PAIR_KEY,
            "position + 1 AS rank",
            "factor.name AS factor",
            "factor.contribution",
        )
    )


def score_response(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Precompute each active pair's JSON response to a score request: score, factors and recommendation."""
    sources = Sources(spark, sf_dir)
    snapshots = build_snapshots_for_day(sources, settings.OBSERVED_THROUGH)
    return build_score_responses(
        snapshots, load_production_scorer(sources), sources.promo_rules
    )


def promotion_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the live rules to the active pairs, then issue and log the actions, subject to the coupon cap."""
    sources = Sources(spark, sf_dir)
    action_log = Warehouse.scratch(spark).start_from(sources, "action_log").action_log
    pairs = get_eligible_pairs(sources.current_scores, sources, settings.RUN_TIME)
    return run_promotions(
        pairs, sources.promo_rules, sources.score_history, action_log, settings.RUN_TIME
    )


def message_generation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate a personalized message for each issued action, with its quoted help passage and guardrail verdict."""
    sources = Sources(spark, sf_dir)
    warehouse = Warehouse.scratch(spark)

    def get_issued_actions() -> DataFrame:
        pairs = get_eligible_pairs(sources.current_scores, sources, settings.RUN_TIME)
        actions = decide_actions(
            pairs, sources.promo_rules, sources.action_log, settings.RUN_TIME
        )
        return materialized(actions.filter("outcome = 'issued'"))

    jobs = [
        get_issued_actions,
        lambda: embed_corpus(sources.help_docs, warehouse.passages),
    ]
    issued, passages = run_concurrently(spark, jobs)
    message_inputs = build_message_inputs(
        issued, sources, sources.score_history, passages
    )
    return write_messages(
        message_inputs, warehouse.outbox, warehouse.rejected_messages, settings.RUN_TIME
    )


def churn_end_to_end(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a new ensemble and return each active pair's score and resulting promotion."""
    sources = Sources(spark, sf_dir)
    warehouse = Warehouse.scratch(spark)
    return run_end_to_end(
        sources, warehouse, settings.OBSERVED_THROUGH, settings.PERIOD_START
    )


def ingest_to_risk_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest newly landed logs and return each active pair's behaviour counts, updated score and baseline score."""
    sources = Sources(spark, sf_dir)
    warehouse = Warehouse.scratch(spark)
    landing.write_collected(
        landing.filter_by_feed(sources.landing_lines, "logs"), f"{warehouse.folder}/raw"
    )
    log_lines = read_log_files(spark, f"{warehouse.folder}/raw", collected=True)
    return score_with_new_logs(
        log_lines,
        sources,
        warehouse,
        settings.OBSERVED_THROUGH,
        load_production_scorer(sources),
    )


def model_deploy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run KPI checks on the challenger, its int8 copy and the champion, then score the day with the deployed model."""
    sources = Sources(spark, sf_dir)
    warehouse = Warehouse.scratch(spark)
    day = settings.OBSERVED_THROUGH
    champion = settings.CHAMPION_MODEL
    challenger = settings.CHALLENGER_MODEL
    for version, model in models_from_table(
        sources.model_registry, [champion, challenger]
    ).items():
        warehouse.models.publish(version, model)
    warehouse.models.put_into_service(champion)
    test_days = mondays_between(settings.TEST_START, LABEL_RULE.last_labelled_day)
    evaluation = deploy(
        warehouse.models,
        challenger,
        build_snapshots_from_sources(sources, test_days, LABEL_RULE, MODEL_FEATURES),
    )

    for table in (warehouse.current_scores, warehouse.score_history):
        table.create_if_missing()
    scorer = Scorer.in_service(warehouse.models)
    serving_stats = (
        run_scoring(
            build_snapshots_for_day(sources, day),
            scorer,
            warehouse,
            day,
            settings.RUN_TIME,
        )
        .groupBy("model_version")
        .agg(
            F.expr("count(*) AS pairs"),
            F.expr("count_if(risk_level = 'high') AS high"),
            F.expr("avg(score) AS mean"),
        )
    )
    count_exprs = [
        f"IF(in_service, coalesce({name}, 0), NULL) AS served_{name}"
        for name in ("pairs", "high")
    ]
    return evaluation.join(serving_stats, "model_version", "left").selectExpr(
        *evaluation.columns, *count_exprs, "mean AS served_mean_score"
    )


def promotion_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backtest each rule set on the production model's scores, reporting monthly sends and churners reached."""
    sources = Sources(spark, sf_dir)
    snapshots = filter_labelled(weekly_snapshots(spark, sf_dir, MODEL_FEATURES))
    model = load_production_scorer(sources).model
    scored = SnapshotModelAdapter(model, model.trees.feature_names).transform(snapshots)
    return replay_rule_sets(
        scored.withColumn("risk_level", risk_level()), sources.promo_rules
    )
