"""Ingestion jobs that run on the tables in a data directory. Output is written to the shared scratch directory."""

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayput import settings
from stayput.ingest import logs, privacy
from stayput.ingest.csv_load import SCORE_COLUMNS, load_score_files, cast_score_records
from stayput.ingest.quality import check_sources
from stayput.session import run_concurrently, new_scratch_path, spread
from stayput.sources import landing
from stayput.sources.catalog import Sources
from stayput.sources.csv_files import parse_records, read_csv
from stayput.sources.tables import Table
from stayput.warehouse import Warehouse


def csv_extract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read all records from the CSV score files as strings, resolving columns by header name."""
    return read_csv(spark, _prepare_score_files(spark, sf_dir), SCORE_COLUMNS).select(
        "file_name", *SCORE_COLUMNS
    )


def csv_transform_validate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all CSV score records cast to the score table's schema, each with its validation error, if any."""
    return cast_score_records(
        parse_records(_read_feed(spark, sf_dir, "metrics"), SCORE_COLUMNS),
        settings.RUN_TIME,
    )


def metrics_csv_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Insert each CSV score file atomically and return the resulting current-score table."""
    warehouse, _ = _load_score_files(spark, sf_dir)
    return warehouse.current_scores.read()


def csv_load_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each CSV score file with its rejection reason, so that the sender can correct it."""
    _, report = _load_score_files(spark, sf_dir)
    return report


def log_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the event table from the raw log files, with one row per event. Invalid lines are quarantined."""
    events, _ = _ingest_logs(spark, sf_dir)
    return events.read()


def log_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the quarantined log lines with their source file, raw text and rejection reason."""
    _, quarantine = _ingest_logs(spark, sf_dir)
    return quarantine.read()


def log_ingest_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize line ingestion outcomes per raw log file, to identify broken or late senders."""
    return logs.summarize_ingested_lines(_read_feed(spark, sf_dir, "logs"))


def source_quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report duplicates, missing keys and unknown subscriptions in the payment, plan and log sources."""
    sources = Sources(spark, sf_dir)
    events = {
        name: sources.read(name)
        for name in ("payments", "plan_events", "behavior_logs")
    }
    return check_sources(events, sources.subscriptions)


def pii_encrypt(
    spark: SparkSession, sf_dir: str, key: bytes | None = None
) -> DataFrame:
    """Store subscriptions with PII columns encrypted, and return the ciphertexts with hashes of the decrypted values.

    If ``key`` is omitted, a random key is generated for this run and is not persisted.
    """
    key = secrets.token_bytes(privacy.KEY_BYTES) if key is None else key
    columns = privacy.PERSONAL_COLUMNS
    path = new_scratch_path(spark, "encrypted-subscriptions")
    privacy.encrypt_columns(
        spread(Sources(spark, sf_dir).subscriptions), columns, key, "sbsc_id"
    ).write.parquet(path)
    encrypted_df = spark.read.parquet(path).withColumn(
        "stored", F.struct(*[f"{name}_enc" for name in columns])
    )
    return privacy.decrypt_columns(encrypted_df, columns, key, "sbsc_id").select(
        "sbsc_id",
        "stored.*",
        *[F.sha2(name, 256).alias(f"{name}_sha") for name in columns],
    )


def _read_feed(spark: SparkSession, sf_dir: str, feed: str) -> DataFrame:
    return landing.filter_by_feed(Sources(spark, sf_dir).landing_lines, feed)


def _prepare_score_files(spark: SparkSession, sf_dir: str) -> str:
    folder = new_scratch_path(spark, "score-files")
    landing.unpack_files(_read_feed(spark, sf_dir, "metrics"), folder)
    return folder


def _load_score_files(spark: SparkSession, sf_dir: str) -> tuple[Warehouse, DataFrame]:
    warehouse, folder = run_concurrently(
        spark,
        [
            lambda: Warehouse.scratch(spark).start_from(
                Sources(spark, sf_dir), "current_scores"
            ),
            lambda: _prepare_score_files(spark, sf_dir),
        ],
    )
    return warehouse, load_score_files(
        spark, folder, warehouse.current_scores, settings.RUN_TIME
    )


def _ingest_logs(spark: SparkSession, sf_dir: str) -> tuple[Table, Table]:
    folder = new_scratch_path(spark, "log-ingest")
    landing.write_collected(_read_feed(spark, sf_dir, "logs"), f"{folder}/raw")
    tables = logs.event_table(spark, f"{folder}/events"), logs.quarantine_table(
        spark, f"{folder}/quarantine"
    )
    logs.ingest_logs(
        logs.read_log_files(spark, f"{folder}/raw", collected=True), *tables
    )
    return tables
