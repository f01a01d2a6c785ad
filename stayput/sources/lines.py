"""Read text files as numbered lines, in parallel regardless of file size."""

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayput.operators.lookup import lookup_join
from stayput.session import materialized
from stayput.sources.files import Folder, escape_glob

# Spark names partition directories "file_name=<escaped name>".
_PARTITION_PREFIX = "file_name="
_BYTE_ORDER_MARK = "\ufeff"
_COMPRESSED_SUFFIX_PATTERN = r"\.(bz2|deflate|gz|lz4|snappy|zst)$"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read one file, or every file in a directory, as ``file_name, line_no, body, received_at``.

    A subdirectory is treated as one logical file, with its part files concatenated in name order.
    ``received_at`` is the file modification time. A byte-order mark (BOM) is preserved in its line.

    Lines are numbered within each input split. Only the per-split counts are sorted to compute line offsets.
    """
    root = Folder(spark, path).path
    depth = len(re.findall("[^/]+", root))
    entry_sql = _url_decode_sql(
        f"coalesce(get(split(piece, '/+'), {depth}), substring_index(piece, '/', -1))"
    )
    partition_value_sql = _url_decode_sql(
        f"substr(entry, {len(_PARTITION_PREFIX) + 1})"
    )
    lines = materialized(
        spark.read.options(lineSep="\n", recursiveFileLookup=True)
        .text(escape_glob(root))
        .selectExpr(
            "_metadata.file_path AS piece",
            "_metadata.file_block_start AS split",
            "_metadata.file_size AS piece_bytes",
            "_metadata.file_modification_time AS received_at",
            "monotonically_increasing_id() AS position",
            "value AS body",
        )
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("piece", "split")
    )
    # Spark's reader strips the BOM. Detect it as a three-byte gap between the file size and the total line size,
    # or a two-byte gap if the last line has no line feed.
    skipped_bytes = F.col("piece_bytes") - F.sum("bytes").over(
        Window.partitionBy("file_name", "piece")
    )
    has_bom = (
        (F.col("split") == 0)
        & skipped_bytes.isin(2, 3)
        & ~F.col("piece").rlike(_COMPRESSED_SUFFIX_PATTERN)
    )
    splits = materialized(
        lines.groupBy("piece", "split", "piece_bytes")
        .agg(
            *map(
                F.expr,
                [
                    "min(position) AS start",
                    "count(*) AS lines",
                    "sum(octet_length(body) + 1) AS bytes",
                ],
            )
        )
        .withColumn("entry", F.expr(entry_sql))
        .withColumn(
            "file_name",
            F.expr(
                f"IF(startswith(entry, '{_PARTITION_PREFIX}'), {partition_value_sql}, entry)"
            ),
        )
        .withColumns(
            {
                "first_line": cumulative_lines - F.col("lines") + 1,
                "mark": F.when(has_bom, _BYTE_ORDER_MARK),
            }
        )
        .select("piece", "split", "file_name", "start", "first_line", "mark")
    )
    return lookup_join(lines, splits, ["piece", "split"], "inner").selectExpr(
        "file_name",
        "first_line + position - start AS line_no",
        "IF(position = start, concat_ws('', mark, body), body) AS body",
        "received_at",
    )


def _url_decode_sql(sql_expr: str) -> str:
    return f"url_decode(replace({sql_expr}, '+', '%2B'))"
