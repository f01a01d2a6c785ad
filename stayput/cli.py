"""Command-line entry points for the jobs."""

import argparse
import importlib
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from stayput.evaluation.metrics import DEFAULT_K
from stayput.features.corrections import backfill_late_arrivals, merge_labels
from stayput.features.labels import HORIZON_DAYS, LabelRule, with_label
from stayput.features.snapshots import SNAPSHOT_KEY
from stayput.features.store import publish_serving
from stayput.functions.risk import RiskThresholds
from stayput.ingest import csv_load, database, logs, privacy
from stayput.messaging.compose import build_message_inputs, write_messages
from stayput.messaging.neural import sentence_encoder
from stayput.messaging.passages import Encoder, embed_corpus, lexical_encoder
from stayput.models.assessment import evaluate
from stayput.models.boosting import TreeSettings
from stayput.models.ensemble import (
    CONVERGED_NETWORK,
    Ensemble,
    NetworkSettings,
    train_ensemble,
)
from stayput.models.registry import ModelRegistry, model_from_table
from stayput.models.search import search
from stayput.plans.deploy import deploy
from stayput.plans.end_to_end import RUN_TIME_OF_DAY, run_end_to_end
from stayput.plans.fresh_logs import score_with_new_logs
from stayput.plans.promotion import get_eligible_pairs, run_promotions
from stayput.plans.refresh import refresh_model
from stayput.plans.scoring import Scorer, run_scoring, build_snapshots_for_day
from stayput.session import build_session, job_scratch
from stayput.sources.catalog import Sources
from stayput.sources.jdbc import JdbcTable
from stayput.sources.landing import COLLECTED_LINE_SCHEMA, stream_lines
from stayput.sources.schemas import SCHEMAS
from stayput.streaming import coupons as coupon_stream
from stayput.streaming import logs as log_stream
from stayput.streaming import scores as score_stream
from stayput.streaming.batches import run_available_now
from stayput.streaming.retention import LiveRetention
from stayput.warehouse import RECORD_TABLES, Warehouse

Arguments = argparse.Namespace
Job = Callable[[SparkSession, Arguments], DataFrame | None]
Option = tuple[str, dict[str, Any]]

_COMMANDS: list[tuple[str, Job, Sequence[Option]]] = []


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. Its result, if it has one, is shown or written to ``--result``."""
    parser = argparse.ArgumentParser(
        prog="stayput", description="Subscription-churn jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, job, options in _COMMANDS:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)
        subparser.add_argument(
            "--result", help="a new folder to write the result to as Parquet"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)

    logging.basicConfig()
    logging.getLogger("stayput").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    with job_scratch(spark):
        result = args.job(spark, args)
        if result is not None and args.result:
            result.write.parquet(args.result)
        elif result is not None:
            result.show(truncate=60)


def _register_command(name: str, *options: Option) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        _COMMANDS.append((name, job, options))
        return job

    return register


def _required_option(flag: str, text: str, **kwargs: Any) -> Option:
    return flag, {"required": True, "help": text, **kwargs}


def _optional_option(flag: str, default: Any, text: str, **kwargs: Any) -> Option:
    if default is not None:
        text = f"{text} (default: %(default)s)"
        kwargs = {"type": type(default), **kwargs}
    return flag, {"default": default, "help": text, **kwargs}


def _flag_option(flag: str, text: str) -> Option:
    return flag, {"action": "store_true", "help": text}


def _parse_utc_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(timezone.utc)
        if timestamp.tzinfo
        else timestamp.replace(tzinfo=timezone.utc)
    )


_SOURCES_OPTION = _required_option("--sources", "the folder of input tables")
_INPUT_OPTIONS = (
    _SOURCES_OPTION,
    _optional_option(
        "--ingested",
        None,
        "TABLE=FOLDER: add what an ingest job wrote to an input table",
        action="append",
    ),
)
_COLLECTED_OPTION = _flag_option(
    "--collected", "the lines are wrapped in the collector's format"
)
_RULE_SET_OPTION = _optional_option("--rule-set", "live", "the rules to apply")
_WAREHOUSE_OPTION = _required_option("--warehouse", "the folder of output tables")
_DAY_OPTION = _required_option("--day", "the day to run for", type=date.fromisoformat)
_EXAMPLES_OPTION = _required_option(
    "--examples", "Parquet with x_static, x_seq and label"
)
_CONNECTION_OPTION = _optional_option(
    "--connection-file",
    None,
    "a JSON file of connection properties, such as the password",
)
_DATABASE_OPTIONS = (
    _required_option("--jdbc-url", "the database"),
    _required_option("--table", "the table's name"),
    _CONNECTION_OPTION,
)
_MODEL_OPTIONS = (
    _required_option(
        "--registry",
        "a folder of published models, or a registry table ending in .parquet",
    ),
    _optional_option(
        "--model-version",
        None,
        "the version's name; in a folder, the one in service if left out",
    ),
)
_NEW_MODEL_OPTIONS = (
    _required_option("--registry", "a folder of published models"),
    _required_option("--model-version", "the version"),
)
_THRESHOLD_OPTIONS = (
    _optional_option(
        "--medium", RiskThresholds.medium, "the score at which medium risk begins"
    ),
    _optional_option(
        "--high", RiskThresholds.high, "the score at which high risk begins"
    ),
)
_LABEL_OPTIONS = (
    _required_option(
        "--observed-through",
        "the last day whose cancellations are known",
        type=date.fromisoformat,
    ),
    _optional_option("--horizon", HORIZON_DAYS, "the label horizon in days"),
)
_N_TREES_OPTION = _optional_option(
    "--trees", TreeSettings.n_trees, "the number of trees"
)
_TRAINING_OPTIONS = (
    _N_TREES_OPTION,
    _optional_option("--max-depth", TreeSettings.max_depth, "the depth of the trees"),
    _optional_option(
        "--learning-rate", TreeSettings.learning_rate, "the trees' learning rate"
    ),
    _optional_option(
        "--cell", NetworkSettings.cell, "the network's cell", choices=["lstm", "gru"]
    ),
    _optional_option(
        "--hidden-size", NetworkSettings.hidden_size, "the network's hidden units"
    ),
)
_OPTIMIZER_OPTIONS = (
    _optional_option(
        "--epochs", NetworkSettings.epochs, "the network's gradient steps"
    ),
    _optional_option("--rate", NetworkSettings.rate, "the network's learning rate"),
    _flag_option(
        "--converge",
        "size the steps adaptively, and stop before --epochs if the loss levels off",
    ),
)
_SEARCH_OPTIONS = (
    _optional_option("--trials", 5, "the number of trials"),
    _optional_option("--seed", 0, "the search's seed"),
    _N_TREES_OPTION,
)
_ENCODER_OPTION = _optional_option(
    "--encoder",
    None,
    "the folder of an ONNX sentence encoder; the lexical one if left out",
)
_STREAM_OPTIONS = (
    _required_option("--inbox", "the folder in which input files arrive"),
    _optional_option(
        "--format", "json", "the format of those files", choices=["json", "parquet"]
    ),
    _WAREHOUSE_OPTION,
    _optional_option(
        "--every",
        None,
        "keep running with a batch this often, such as '1 minute'; else drain and stop",
    ),
)


@_register_command("init", _SOURCES_OPTION, _WAREHOUSE_OPTION)
def _init(spark: SparkSession, args: Arguments) -> None:
    """Initialize the warehouse's current scores, score history and action log from the input tables."""
    Warehouse(spark, args.warehouse).start_from(
        Sources(spark, args.sources), *RECORD_TABLES
    )


@_register_command(
    "load-scores",
    _required_option("--folder", "the CSV files"),
    _required_option(
        "--target", "the warehouse, or with --jdbc-url the name of the score table"
    ),
    _optional_option("--jdbc-url", None, "load into this database"),
    _CONNECTION_OPTION,
    _optional_option(
        "--load-time",
        None,
        "the time given to files without one; now if left out",
        type=_parse_utc_timestamp,
    ),
)
def _load_scores(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load each CSV score file atomically and report the files that were not loaded."""
    target = (
        _get_jdbc_table(spark, args, args.target)
        if args.jdbc_url
        else Warehouse(spark, args.target).current_scores
    )
    report = csv_load.load_score_files(
        spark, args.folder, target, args.load_time or datetime.now(timezone.utc)
    )
    return report.filter("reason IS NOT NULL")


@_register_command(
    "load-csv",
    _required_option("--folder", "a CSV file, or a folder of them"),
    *_DATABASE_OPTIONS,
)
def _load_csv(spark: SparkSession, args: Arguments) -> None:
    """Append CSV files to any existing database table in one atomic load."""
    csv_load.load_csv(spark, args.folder, _get_jdbc_table(spark, args, args.table))


@_register_command(
    "load-database",
    _required_option("--rows", "the Parquet rows to load"),
    *_DATABASE_OPTIONS,
)
def _load_database(spark: SparkSession, args: Arguments) -> None:
    """Atomically append Parquet rows to an existing database table."""
    _get_jdbc_table(spark, args, args.table).append(spark.read.parquet(args.rows))


@_register_command(
    "extract-database",
    *_DATABASE_OPTIONS,
    _required_option("--target", "the folder of the extracted table"),
    _required_option(
        "--split-by", "a whole-number column by which to read in parallel"
    ),
    _optional_option(
        "--arrival",
        "received_at",
        "the column that says when a row entered the database",
    ),
    _optional_option(
        "--until",
        None,
        "take only rows that arrived before this time",
        type=_parse_utc_timestamp,
    ),
)
def _extract_database(spark: SparkSession, args: Arguments) -> None:
    """Incrementally extract a database table to Parquet, resuming from the last run."""
    source = _get_jdbc_table(spark, args, args.table)
    target = database.extract_table(source, args.target)
    database.extract_new_rows(source, target, args.split_by, args.arrival, args.until)


@_register_command(
    "ingest-logs",
    _required_option("--source", "the folder of JSON-lines files"),
    _required_option("--target", "the folder for the event and quarantine tables"),
    _COLLECTED_OPTION,
)
def _ingest_logs(spark: SparkSession, args: Arguments) -> None:
    """Ingest raw log files into the event table and quarantine invalid lines."""
    target = Warehouse(spark, args.target)
    logs.ingest_logs(
        logs.read_log_files(spark, args.source, args.collected),
        target.log_events,
        target.log_quarantine,
    )


@_register_command(
    "encrypt",
    _SOURCES_OPTION,
    _required_option("--target", "a new folder"),
    _required_option("--key-file", "a file of 32 key bytes"),
)
def _encrypt(spark: SparkSession, args: Arguments) -> None:
    """Write the subscriptions with their PII columns encrypted."""
    subscriptions = Sources(spark, args.sources).subscriptions
    key = Path(args.key_file).read_bytes()
    privacy.encrypt_columns(
        subscriptions, privacy.PERSONAL_COLUMNS, key, "sbsc_id"
    ).write.parquet(args.target)


@_register_command(
    "build-features",
    *_INPUT_OPTIONS,
    _WAREHOUSE_OPTION,
    _required_option("--days", "the snapshot days", type=date.fromisoformat, nargs="+"),
    *_LABEL_OPTIONS,
)
def _build_features(spark: SparkSession, args: Arguments) -> None:
    """Build or rebuild feature store snapshots for the given days."""
    rule = LabelRule(args.observed_through, args.horizon)
    Warehouse(spark, args.warehouse).features.build(
        _sources(spark, args), args.days, rule
    )


@_register_command(
    "backfill",
    *_INPUT_OPTIONS,
    _WAREHOUSE_OPTION,
    _optional_option(
        "--since", None, "ignore earlier arrivals", type=_parse_utc_timestamp
    ),
)
def _backfill(spark: SparkSession, args: Arguments) -> DataFrame:
    """Backfill stored snapshots with late-arriving payments and log events."""
    sources = _sources(spark, args)
    store = Warehouse(spark, args.warehouse).features
    return backfill_late_arrivals(
        store, sources.payments, sources.behavior_logs, sources.plan_events, args.since
    )


@_register_command("mature-labels", _SOURCES_OPTION, _WAREHOUSE_OPTION, *_LABEL_OPTIONS)
def _backfill_labels(spark: SparkSession, args: Arguments) -> DataFrame:
    """Backfill labels whose outcomes are now known, without recomputing features."""
    store = Warehouse(spark, args.warehouse).features
    rule = LabelRule(args.observed_through, args.horizon)
    unlabelled = store.read().filter("label IS NULL").select(*SNAPSHOT_KEY)
    labels = with_label(
        unlabelled, Sources(spark, args.sources).subscriptions, "feature_date", rule
    )
    return merge_labels(store, labels).groupBy("outcome").count()


@_register_command("publish-serving", _WAREHOUSE_OPTION, _DAY_OPTION)
def _publish_serving(spark: SparkSession, args: Arguments) -> None:
    """Publish the latest snapshot of each user-product pair for real-time scoring."""
    warehouse = Warehouse(spark, args.warehouse)
    publish_serving(warehouse.features, warehouse.serving, args.day)


@_register_command(
    "train",
    _EXAMPLES_OPTION,
    *_NEW_MODEL_OPTIONS,
    *_TRAINING_OPTIONS,
    *_OPTIMIZER_OPTIONS,
)
def _train(spark: SparkSession, args: Arguments) -> None:
    """Train an ensemble and publish it as a model version."""
    network_settings = NetworkSettings(
        args.hidden_size, args.epochs, args.rate, args.cell, converge=args.converge
    )
    model = train_ensemble(
        spark.read.parquet(args.examples), _get_tree_settings(args), network_settings
    )
    ModelRegistry(spark, args.registry).publish(
        args.model_version, model, {"trees_grown": len(model.trees.trees)}
    )


@_register_command(
    "evaluate",
    _EXAMPLES_OPTION,
    *_MODEL_OPTIONS,
    _optional_option("--k", DEFAULT_K, "the size of the top list"),
    _optional_option("--key", "example_id", "the column that breaks ties in it"),
)
def _evaluate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compute a model version's ROC-AUC, average precision and precision at k."""
    model = _load_model(spark, args.registry, _resolve_model_version(spark, args))
    return evaluate(model, spark.read.parquet(args.examples), [args.key], args.k)


@_register_command(
    "search",
    _EXAMPLES_OPTION,
    _optional_option("--validation", None, "held-out examples to measure on"),
    *_SEARCH_OPTIONS,
)
def _search_hyperparameters(spark: SparkSession, args: Arguments) -> DataFrame:
    """Tune tree depth, tree learning rate and network size to maximize ROC-AUC."""
    examples = spark.read.parquet(args.examples)
    validation = spark.read.parquet(args.validation) if args.validation else None
    return search(
        examples, validation, args.trials, args.seed, TreeSettings(args.trees)
    ).to_frame(spark)


@_register_command(
    "refresh",
    _WAREHOUSE_OPTION,
    _required_option(
        "--month", "YYYY-MM", type=lambda text: date.fromisoformat(f"{text}-01")
    ),
    *_SEARCH_OPTIONS,
)
def _refresh(spark: SparkSession, args: Arguments) -> DataFrame:
    """Retune and retrain on the feature store, and publish the monthly model with its KPI check results."""
    warehouse = Warehouse(spark, args.warehouse)
    tree_settings = TreeSettings(args.trees)
    return refresh_model(
        warehouse.features,
        warehouse.models,
        args.month,
        args.trials,
        args.seed,
        tree_settings,
    )


@_register_command(
    "deploy",
    _WAREHOUSE_OPTION,
    *_NEW_MODEL_OPTIONS,
    _required_option(
        "--test-from",
        "the first stored snapshot day to test on",
        type=date.fromisoformat,
    ),
)
def _deploy(spark: SparkSession, args: Arguments) -> DataFrame:
    """Deploy a version, or its 8-bit quantized copy, if it meets the KPIs on the feature store's latest labels."""
    test_df = Warehouse(spark, args.warehouse).features.read(first=args.test_from)
    return deploy(ModelRegistry(spark, args.registry), args.model_version, test_df)


@_register_command("put-into-service", *_NEW_MODEL_OPTIONS)
def _activate_model_version(spark: SparkSession, args: Arguments) -> None:
    """Activate a published model version without KPI checks, for example to roll back."""
    ModelRegistry(spark, args.registry).put_into_service(args.model_version)


@_register_command(
    "score-new-logs",
    _required_option("--logs", "the folder of JSON-lines files"),
    _COLLECTED_OPTION,
    *_INPUT_OPTIONS,
    _WAREHOUSE_OPTION,
    _DAY_OPTION,
    *_MODEL_OPTIONS,
    *_THRESHOLD_OPTIONS,
)
def _score_new_logs(spark: SparkSession, args: Arguments) -> DataFrame:
    """Ingest raw logs, include them in the day's stored features, and show the scores before and after."""
    lines = logs.read_log_files(spark, args.logs, args.collected)
    warehouse = Warehouse(spark, args.warehouse)
    return score_with_new_logs(
        lines, _sources(spark, args), warehouse, args.day, _scorer(spark, args)
    )


@_register_command(
    "score",
    *_INPUT_OPTIONS,
    _WAREHOUSE_OPTION,
    _DAY_OPTION,
    *_MODEL_OPTIONS,
    *_THRESHOLD_OPTIONS,
)
def _score(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score every active user-product pair and update the current scores and score history."""
    snapshots = build_snapshots_for_day(_sources(spark, args), args.day)
    run_time = datetime.combine(args.day, RUN_TIME_OF_DAY)
    return run_scoring(
        snapshots,
        _scorer(spark, args),
        Warehouse(spark, args.warehouse),
        args.day,
        run_time,
    )


@_register_command("embed-corpus", _SOURCES_OPTION, _WAREHOUSE_OPTION, _ENCODER_OPTION)
def _embed_corpus(spark: SparkSession, args: Arguments) -> None:
    """Chunk the help corpus into passages and store them with their embeddings."""
    embed_corpus(
        Sources(spark, args.sources).help_docs,
        Warehouse(spark, args.warehouse).passages,
        _get_encoder(args),
    )


@_register_command(
    "promote",
    *_INPUT_OPTIONS,
    _WAREHOUSE_OPTION,
    _required_option(
        "--run-time",
        "the time of the run; give the same again to repeat a stopped one",
        type=_parse_utc_timestamp,
    ),
    _RULE_SET_OPTION,
    _flag_option(
        "--messages", "also write a message for each issued action; needs embed-corpus"
    ),
    _ENCODER_OPTION,
)
def _promote(spark: SparkSession, args: Arguments) -> DataFrame:
    """Generate and log promotion actions from the current scores, enforcing the monthly coupon cap."""
    sources = _sources(spark, args)
    warehouse = Warehouse(spark, args.warehouse)
    pairs = get_eligible_pairs(warehouse.current_scores.read(), sources, args.run_time)
    history = warehouse.score_history.read()
    actions = run_promotions(
        pairs,
        sources.promo_rules,
        history,
        warehouse.action_log,
        args.run_time,
        args.rule_set,
    )
    if args.messages:
        issued = actions.filter("outcome = 'issued'")
        message_inputs = build_message_inputs(
            issued, sources, history, warehouse.passages.read(), _get_encoder(args)
        )
        write_messages(
            message_inputs, warehouse.outbox, warehouse.rejected_messages, args.run_time
        )
    return actions


@_register_command(
    "end-to-end",
    *_INPUT_OPTIONS,
    _WAREHOUSE_OPTION,
    _DAY_OPTION,
    _optional_option("--history-days", 180, "how far back the training snapshots go"),
    *_TRAINING_OPTIONS,
    *_THRESHOLD_OPTIONS,
)
def _end_to_end(spark: SparkSession, args: Arguments) -> DataFrame:
    """Build features, train, score and run promotions for one day."""
    sources = _sources(spark, args)
    start_date = args.day - timedelta(days=args.history_days)
    network_settings = replace(
        CONVERGED_NETWORK, hidden_size=args.hidden_size, cell=args.cell
    )
    thresholds = RiskThresholds(args.medium, args.high)
    return run_end_to_end(
        sources,
        Warehouse(spark, args.warehouse),
        args.day,
        start_date,
        _get_tree_settings(args),
        network_settings,
        thresholds,
    )


@_register_command("stream-logs", *_STREAM_OPTIONS)
def _stream_logs(spark: SparkSession, args: Arguments) -> None:
    """Parse, deduplicate and count a stream of log lines in raw or collector format."""
    live_log = log_stream.LiveLog(spark, f"{args.warehouse}/live_logs")
    _run_stream(
        spark,
        live_log.ingest(_read_line_stream(spark, args), _checkpoint_path(args, "logs")),
        args,
    )


@_register_command("merge-deferred", _WAREHOUSE_OPTION)
def _merge_deferred(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge the events deferred by stream-logs into its tables and report the reconciliation of all input lines."""
    live_log = log_stream.LiveLog(spark, f"{args.warehouse}/live_logs")
    live_log.merge_deferred()
    return live_log.ledger.read()


@_register_command("stream-behavior", *_STREAM_OPTIONS)
def _stream_behavior(spark: SparkSession, args: Arguments) -> None:
    """Update the 14-day behaviour counts from a stream of log events."""
    signals = logs.event_table(spark, f"{args.warehouse}/live_behavior/signals")
    counts = log_stream.behavior_table(spark, f"{args.warehouse}/live_behavior/counts")
    events = _read_input_stream(spark, args, SCHEMAS["behavior_logs"])
    _run_stream(
        spark,
        log_stream.count_signal_stream(
            events, signals, counts, _checkpoint_path(args, "behavior")
        ),
        args,
    )


@_register_command(
    "stream-requests", *_STREAM_OPTIONS, *_MODEL_OPTIONS, *_THRESHOLD_OPTIONS
)
def _stream_requests(spark: SparkSession, args: Arguments) -> None:
    """Score request lines as they arrive; needs publish-serving."""
    lines = _read_line_stream(spark, args)
    warehouse = Warehouse(spark, args.warehouse)
    responses = score_stream.response_table(spark, f"{args.warehouse}/responses")
    checkpoint = _checkpoint_path(args, "requests")
    _run_stream(
        spark,
        score_stream.score_request_stream(
            lines, _scorer(spark, args), warehouse, responses, checkpoint
        ),
        args,
    )


@_register_command("stream-scores", *_STREAM_OPTIONS)
def _stream_scores(spark: SparkSession, args: Arguments) -> None:
    """Upsert a stream of scored events into a current-score table."""
    table = score_stream.live_score_table(spark, f"{args.warehouse}/live_scores")
    events = _read_input_stream(spark, args, SCHEMAS["ai_scored_event"])
    _run_stream(
        spark,
        score_stream.upsert_score_stream(
            events, table, _checkpoint_path(args, "scores")
        ),
        args,
    )


@_register_command("stream-coupons", *_INPUT_OPTIONS, *_STREAM_OPTIONS)
def _stream_coupons(spark: SparkSession, args: Arguments) -> None:
    """Issue coupons as high scores arrive, using behaviour counts from the stored log and both log streams."""
    table_dirs = "stored_behavior", "live_logs/counts", "live_behavior/counts"
    behavior_tables = [
        log_stream.behavior_table(spark, f"{args.warehouse}/{table_dir}")
        for table_dir in table_dirs
    ]
    behavior_tables[0].replace(
        log_stream.compute_behavior_counts(_sources(spark, args).behavior_logs)
    )
    events = _read_input_stream(spark, args, SCHEMAS["ai_scored_event"])
    action_log = Warehouse(spark, args.warehouse).action_log
    _run_stream(
        spark,
        coupon_stream.trigger_coupons(
            events, behavior_tables, action_log, _checkpoint_path(args, "coupons")
        ),
        args,
    )


@_register_command(
    "stream-retention",
    *_INPUT_OPTIONS,
    *_STREAM_OPTIONS,
    _DAY_OPTION,
    *_MODEL_OPTIONS,
    *_THRESHOLD_OPTIONS,
    _RULE_SET_OPTION,
)
def _stream_retention(spark: SparkSession, args: Arguments) -> None:
    """Count behaviour events, score requests on those counts and issue capped coupons from one landing stream."""
    sources = _sources(spark, args)
    warehouse = Warehouse(spark, args.warehouse).start_from(
        sources, "score_history", "action_log"
    )
    pipeline = LiveRetention(
        sources, warehouse, args.day, _scorer(spark, args), args.rule_set
    )
    lines = _read_input_stream(spark, args, SCHEMAS["landing_lines"])
    _run_stream(
        spark, pipeline.stream(lines, _checkpoint_path(args, "retention")), args
    )


@_register_command(
    "query",
    ("name", {"help": "package and function, such as evaluation.score_drift"}),
    _SOURCES_OPTION,
)
def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run one of the predefined queries."""
    package, _, function = args.name.partition(".")
    return getattr(importlib.import_module(f"stayput.{package}.queries"), function)(
        spark, args.sources
    )


def _get_jdbc_table(spark: SparkSession, args: Arguments, table: str) -> JdbcTable:
    properties = (
        json.loads(Path(args.connection_file).read_text())
        if args.connection_file
        else {}
    )
    return JdbcTable(spark, args.jdbc_url, table, properties)


def _get_encoder(args: Arguments) -> Encoder:
    return sentence_encoder(args.encoder) if args.encoder else lexical_encoder


def _sources(spark: SparkSession, args: Arguments) -> Sources:
    sources = Sources(spark, args.sources)
    for table_spec in args.ingested or ():
        name, _, path = table_spec.partition("=")
        sources = sources.with_ingested(name, path)
    return sources


def _resolve_model_version(spark: SparkSession, args: Arguments) -> str:
    return args.model_version or ModelRegistry(spark, args.registry).in_service()


def _load_model(spark: SparkSession, registry_path: str, version: str) -> Ensemble:
    if registry_path.endswith(".parquet"):
        return model_from_table(spark.read.parquet(registry_path), version)
    return ModelRegistry(spark, registry_path).load(version)


def _scorer(spark: SparkSession, args: Arguments) -> Scorer:
    version = _resolve_model_version(spark, args)
    return Scorer(
        version,
        _load_model(spark, args.registry, version),
        RiskThresholds(args.medium, args.high),
    )


def _get_tree_settings(args: Arguments) -> TreeSettings:
    return TreeSettings(args.trees, args.max_depth, args.learning_rate)


def _read_line_stream(spark: SparkSession, args: Arguments) -> DataFrame:
    return (
        stream_lines(spark, args.inbox)
        if args.format == "json"
        else _read_input_stream(spark, args, COLLECTED_LINE_SCHEMA)
    )


def _read_input_stream(spark: SparkSession, args: Arguments, schema: str) -> DataFrame:
    return spark.readStream.schema(schema).format(args.format).load(args.inbox)


def _checkpoint_path(args: Arguments, stream_name: str) -> str:
    return f"{args.warehouse}/checkpoints/{stream_name}"


def _run_stream(spark: SparkSession, writer: DataStreamWriter, args: Arguments) -> None:
    if args.every:
        writer.trigger(processingTime=args.every).start().awaitTermination()
    else:
        run_available_now(spark, writer)
