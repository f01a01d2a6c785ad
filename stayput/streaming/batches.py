"""Shared micro-batch helpers for running streaming jobs and replaying stored tables through them."""

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from stayput.session import (
    ROW_GROUP_BYTES,
    cached,
    estimate_size_bytes,
    new_scratch_path,
    session_conf,
)
from stayput.sources.files import Folder

# A streaming job takes an input stream and a checkpoint directory, and returns an unstarted writer.
StreamingJob = Callable[[DataFrame, str], DataStreamWriter]

REPLAY_BATCHES = 3

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

_query_start_lock = threading.Lock()


def for_each_batch(
    stream_df: DataFrame,
    checkpoint_path: str,
    handler: Callable[[DataFrame, str], None],
) -> DataStreamWriter:
    """Return an unstarted writer that calls ``handler(batch_df, tag)`` for every non-empty micro-batch.

    A batch retried after a restart gets the same tag, which makes table appends idempotent. The tag
    includes the query id, so batches from a query with a new checkpoint are not mistaken for retries.
    """
    checkpoint_dir = Folder(stream_df.sparkSession, checkpoint_path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            if batch_df.count():
                handler(
                    batch_df, f"{checkpoint_dir.read_json('metadata')['id']}-{batch_id}"
                )

    return stream_df.writeStream.option(
        "checkpointLocation", checkpoint_path
    ).foreachBatch(process_batch)


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, partitions: int | None = None
) -> None:
    """Process all available data, then stop. The next call resumes from the checkpoint."""
    # A query copies the session config on start, so the original values can be restored immediately.
    with _query_start_lock, session_conf(
        spark, {_SHUFFLE_PARTITIONS_KEY: partitions} if partitions else {}
    ):
        query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def replay(
    df: DataFrame, order_by: str, job: StreamingJob, num_batches: int = REPLAY_BATCHES
) -> None:
    """Replay ``df`` through a streaming job in the order of ``order_by``, a non-null integer SQL expression.

    Rows are staged once in equal-width ranges of ``order_by``, then moved to the input directory one range at a
    time. After each move, the job resumes from its checkpoint and processes all available data, like a scheduled run.
    """
    spark = df.sparkSession
    replay_dir = Folder(spark, new_scratch_path(spark, "replay"))
    lower, upper = df.selectExpr(
        f"coalesce(min({order_by}), 0)", f"coalesce(max({order_by}), 0)"
    ).first()
    batch_index_col = F.expr(
        f"least(floor((double({order_by}) - {lower}) * {num_batches} / {upper + 1 - lower}), {num_batches - 1})"
    )
    df.withColumn("stretch", batch_index_col).write.partitionBy("stretch").parquet(
        f"{replay_dir.path}/waiting"
    )

    replay_dir.make_folder("inbox")
    stream_df = spark.readStream.schema(df.schema).parquet(
        f"{replay_dir.path}/inbox", recursiveFileLookup=True
    )
    writer = job(stream_df, f"{replay_dir.path}/checkpoint")
    # AQE does not tune streaming shuffle partitions, and each partition adds files to every batch.
    size_bytes = estimate_size_bytes(
        spark.read.schema(df.schema).parquet(f"{replay_dir.path}/waiting")
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        size_bytes // num_batches // ROW_GROUP_BYTES,
    )
    for batch_index in range(num_batches):
        if replay_dir.exists(f"waiting/stretch={batch_index}"):
            replay_dir.rename(f"waiting/stretch={batch_index}", f"inbox/{batch_index}")
            run_available_now(spark, writer, num_partitions)
