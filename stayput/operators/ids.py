"""Sequential ID assignment for rows to be appended to a table."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayput.session import checkpoint_rows

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_ROW_BITS = 33


def with_serial_ids(
    df: DataFrame, after: int, key_cols: Sequence[str] = ()
) -> DataFrame:
    """Add a gapless, sequential ``id`` column that starts at ``after + 1`` and is stable across task retries.

    Rows are numbered per bucket and offset by the sizes of all earlier buckets; only one count per bucket is collected.
    If ``key_cols`` gives a unique key, rows are bucketed and ordered by it. This reads the input twice and persists
    nothing, which suits streaming. Otherwise rows are checkpointed and bucketed by partition, with no shuffle or sort.
    """
    if key_cols:
        bucket = F.pmod(
            F.hash(*key_cols),
            F.lit(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))),
        )
        row_index = (
            F.row_number().over(Window.partitionBy(bucket).orderBy(*key_cols)) - 1
        )
    else:
        df = checkpoint_rows(df)
        bucket = F.spark_partition_id()
        row_index = F.monotonically_increasing_id() % (1 << _ROW_BITS)
    sizes = dict(df.groupBy(bucket).count().collect())
    first_ids = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))),
        initial=after + 1,
    )
    first_id = F.from_json(F.lit(json.dumps(list(first_ids))), "array<bigint>")[bucket]
    return df.select((first_id + row_index).alias("id"), "*")
