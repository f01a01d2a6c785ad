"""Parse raw web and app log lines into typed events and quarantine invalid lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayput.functions.dates import parse_zoned_time, utc_day
from stayput.functions.json_values import parse_json_object, variant_integer
from stayput.operators.lookup import exclude_existing_ids
from stayput.operators.ranking import first_per_key
from stayput.session import cached
from stayput.sources.landing import COLLECTED_LINE_SCHEMA, read_collected
from stayput.sources.lines import read_lines
from stayput.sources.schemas import SCHEMAS
from stayput.sources.tables import Table

# Read event_id as a variant to distinguish the number 7 from the string "7".
EVENT_FIELDS = "event_id variant, ts string, user_id string, prod_id string, kind string, detail string"
REJECTION_REASONS = ("malformed", "bad_id", "bad_time")
_LINE_METADATA_COLUMNS = ("line_id", "received_at", "file_name", "line_no")

# An event is late if it reaches the collector more than this many hours after its event time.
ALLOWED_DELAY_HOURS = 24
DELAY_HOURS = "(unix_micros(received_at) - unix_micros(ts)) / 3600e6"


def event_table(spark: SparkSession, path: str) -> Table:
    """Return the table of typed log events, partitioned by UTC event date."""
    return Table(
        spark,
        path,
        f"{SCHEMAS['behavior_logs']}, event_date date",
        partition_by="event_date",
    )


def quarantine_table(spark: SparkSession, path: str) -> Table:
    """Return the table of rejected raw lines and their rejection reasons."""
    return Table(spark, path, f"{COLLECTED_LINE_SCHEMA}, reason string")


def read_log_files(spark: SparkSession, path: str, collected: bool) -> DataFrame:
    """Read raw lines from collector output, or from plain JSON Lines files without collector metadata."""
    if collected:
        return read_collected(spark, path)
    return read_lines(spark, path).withColumn("line_id", F.lit(None).cast("bigint"))


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Add the parsed event columns and a rejection ``reason`` for invalid lines. Supports streaming DataFrames."""
    parsed_df = lines.withColumn(
        "event", parse_json_object("body", EVENT_FIELDS)
    ).select(
        "*",
        variant_integer("event.event_id").alias("event_id"),
        "event.user_id",
        "event.prod_id",
        parse_zoned_time("event.ts").alias("ts"),
        "event.kind",
        "event.detail",
    )
    reason_sql = """CASE WHEN event IS NULL THEN 'malformed'
                     WHEN event_id IS NULL THEN 'bad_id'
                     WHEN ts IS NULL THEN 'bad_time' END"""
    return parsed_df.withColumns(
        {"event_date": utc_day("ts"), "reason": F.expr(reason_sql)}
    ).drop("event")


def ingest_logs(lines: DataFrame, events: Table, quarantine: Table) -> None:
    """Append new events, deduplicated to the first line per ``event_id``, and quarantine new rejected lines.

    Idempotent: rerunning on the same or overlapping files adds no duplicates, even after an interrupted run.
    """
    # The raw body is only needed for rejected lines.
    parsed_df = parse_log_lines(lines).withColumn(
        "body", F.expr("IF(reason IS NULL, NULL, body)")
    )
    with cached(parsed_df):
        quarantine.append_missing(
            parsed_df.filter("reason IS NOT NULL"), ["file_name", "line_no", "body"]
        )
        with cached(
            first_per_key(
                parsed_df.filter("reason IS NULL"), ["event_id"], _LINE_METADATA_COLUMNS
            )
        ) as deduplicated_df:
            events.append(exclude_existing_events(deduplicated_df, events))


def exclude_existing_events(incoming_df: DataFrame, events: Table) -> DataFrame:
    """Drop events already in the table. Duplicates share an event date, so only matching partitions are read."""
    if not events.exists():
        return incoming_df
    (event_dates,) = incoming_df.agg(F.collect_set("event_date")).first()
    return exclude_existing_ids(incoming_df, events.read(event_dates), "event_id")


def summarize_ingested_lines(lines: DataFrame) -> DataFrame:
    """Count lines per file: total, rejected by reason, accepted, duplicate, and accepted but late."""
    parsed_df = parse_log_lines(lines).selectExpr(
        "file_name",
        "reason",
        "IF(reason IS NULL, event_id, NULL) AS event_id",
        f"struct(line_id, file_name, {DELAY_HOURS} > {ALLOWED_DELAY_HOURS} AS late) AS line",
    )
    # Grouping sets compute the line counts per file and the first line per event in a single pass.
    grouped_df = parsed_df.groupingSets(
        [["file_name", "reason"], ["event_id"]], "file_name", "reason", "event_id"
    ).agg(F.expr("count(*) AS n"), F.expr("min(line) AS first_line"))
    return (
        grouped_df.filter("file_name IS NOT NULL OR event_id IS NOT NULL")
        .groupBy(F.expr("first_line.file_name AS file_name"))
        .agg(
            F.expr("sum(IF(event_id IS NULL, n, 0)) AS n_lines"),
            *[
                F.expr(f"sum(IF(reason = '{reason}', n, 0)) AS {reason}")
                for reason in REJECTION_REASONS
            ],
            F.expr("count(event_id) AS accepted"),
            F.expr(
                "sum(IF(event_id IS NULL AND reason IS NULL, n, 0)) - count(event_id) AS repeated"
            ),
            F.expr("count_if(event_id IS NOT NULL AND first_line.late) AS late"),
        )
    )
