"""Real-time request scoring and streaming upserts of current scores from scored events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from stayput.features.store import lookup_serving_rows
from stayput.functions.json_values import parse_json_object, variant_string
from stayput.operators.lookup import lookup_join
from stayput.plans.scoring import Scorer
from stayput.records.scores import get_latest_scores
from stayput.session import cached, run_concurrently
from stayput.sources.schemas import PAIR_KEY, SCHEMAS
from stayput.sources.tables import KeyedTable, Table
from stayput.streaming.batches import for_each_batch
from stayput.warehouse import Warehouse

# Composite key that identifies a scored request, even if its raw line has no ID.
REQUEST_KEY = ("line_id", *PAIR_KEY, "scored_at")

_RESPONSE_SCHEMA = """line_id bigint, user_id string, prod_id string, requested_at timestamp, status string,
               score double, risk_level string, model_version string"""


def response_table(spark: SparkSession, path: str) -> Table:
    """Return the table that stores one response per request line."""
    return Table(spark, path, _RESPONSE_SCHEMA)


def parse_requests(lines: DataFrame) -> DataFrame:
    """Parse each line's ``user_id`` and ``prod_id``. Both are null unless it is a JSON object with both as strings."""
    user_id, prod_id = (variant_string(f"request.{name}") for name in PAIR_KEY)
    is_valid = user_id.isNotNull() & prod_id.isNotNull()
    return lines.withColumn(
        "request", parse_json_object("body", "user_id variant, prod_id variant")
    ).select(
        "line_id",
        F.when(is_valid, user_id).alias("user_id"),
        F.when(is_valid, prod_id).alias("prod_id"),
        F.col("received_at").alias("requested_at"),
    )


def score_request_stream(
    lines: DataFrame,
    scorer: Scorer,
    warehouse: Warehouse,
    responses: Table,
    checkpoint: str,
) -> DataStreamWriter:
    """Write a response for each request, upsert current scores, and log each score as a ``realtime`` event.

    Each micro-batch re-reads features from the serving table. A pair is scored once per micro-batch,
    regardless of how many times it is requested.
    """
    responses.create_if_missing()
    status_sql = "CASE WHEN user_id IS NULL THEN 'invalid' WHEN score IS NULL THEN 'unknown' ELSE 'scored' END"

    def process_batch(requests: DataFrame, tag: str) -> None:
        requested_pairs = requests.groupBy(*PAIR_KEY).agg(
            F.expr("max(requested_at) AS scored_at")
        )
        with cached(
            scorer.score(lookup_serving_rows(warehouse.serving, requested_pairs))
        ) as scores:
            # Materialize the cache so Spark knows its size and can broadcast it if it is small.
            scores.count()
            response_df = lookup_join(requests, scores, PAIR_KEY).withColumn(
                "status", F.expr(status_sql)
            )
            scored = response_df.filter("status = 'scored'").withColumnRenamed(
                "requested_at", "scored_at"
            )
            events = scorer.as_events(scored, "realtime")
            run_concurrently(
                requests.sparkSession,
                [
                    lambda: responses.append(response_df, tag),
                    lambda: warehouse.current_scores.upsert(
                        scores.join(requested_pairs, list(PAIR_KEY)), tag
                    ),
                    lambda: warehouse.score_history.append_with_ids(
                        events, tag, REQUEST_KEY
                    ),
                ],
            )

    return for_each_batch(parse_requests(lines), checkpoint, process_batch)


def live_score_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return a current-score table that stores ``event_id`` as a tiebreaker for equal timestamps."""
    schema = f"{SCHEMAS['ai_user_metrics']}, event_id bigint"
    return KeyedTable(spark, path, schema, PAIR_KEY, version=["scored_at", "event_id"])


def upsert_score_stream(
    events: DataFrame, table: KeyedTable, checkpoint: str
) -> DataStreamWriter:
    """Upsert the latest score for each pair. A late-arriving older event never overwrites a newer one."""
    table.create_if_missing()
    return for_each_batch(
        events,
        checkpoint,
        lambda batch_df, tag: table.upsert(get_latest_scores(batch_df), tag),
    )
