"""Adapters between the landing table, which stores raw files line by line, and the file-based loaders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The log collector wraps each raw line in a JSON envelope with its source and arrival time.
COLLECTED_LINE_SCHEMA = "line_id bigint, file_name string, line_no bigint, body string, received_at timestamp"
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def filter_by_feed(landing_lines: DataFrame, feed: str) -> DataFrame:
    """Return the lines that belong to ``feed``."""
    return landing_lines.filter(F.col("feed") == feed).drop("feed")


def unpack_files(lines: DataFrame, output_dir: str) -> None:
    """Restore the raw files in a new directory. Large files are split into part files and written in parallel."""
    (
        lines.repartitionByRange("file_name", "line_no")
        .withColumn("piece", F.expr("lpad(spark_partition_id(), 9, '0')"))
        .sortWithinPartitions("file_name", "piece", "line_no")
        .select("file_name", "piece", "body")
        .write.partitionBy("file_name", "piece")
        .text(output_dir)
    )


def write_collected(lines: DataFrame, output_dir: str) -> None:
    """Write lines to a new directory as JSON Lines files in the collector's format."""
    lines.write.json(output_dir, timestampFormat=_TIMESTAMP_FORMAT)


def stream_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream lines from files arriving in ``input_dir``, using the collector's schema.

    A line without an envelope uses its raw text as ``body`` and the file modification time as ``received_at``.
    """
    has_envelope = (
        F.col("wrapper.body").isNotNull() & F.col("wrapper.received_at").isNotNull()
    )
    raw_line = F.expr(
        "struct(NULL, file.file_name, NULL, value, file.file_modification_time)"
    )
    line = F.when(has_envelope, F.col("wrapper")).otherwise(
        raw_line.cast(f"struct<{COLLECTED_LINE_SCHEMA}>")
    )
    return (
        spark.readStream.text(input_dir, lineSep="\n")
        .select(
            "value",
            F.col("_metadata").alias("file"),
            F.from_json("value", COLLECTED_LINE_SCHEMA).alias("wrapper"),
        )
        .select(F.inline(F.array(line)))
    )


def read_collected(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the collector's JSON Lines files. We generate the envelopes, so a malformed one fails the read."""
    return spark.read.schema(COLLECTED_LINE_SCHEMA).json(input_dir, mode="FAILFAST")
