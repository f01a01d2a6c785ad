"""Helpers for mapping a generator over partitions and filtering a DataFrame by a set of keys."""

from collections.abc import Callable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stayput.session import materialized

OUTPUT_BATCH_ROWS = 256

# Each key is a few numeric values, so this limit keeps the broadcast to tens of megabytes.
MAX_BROADCAST_KEYS = 500_000


def map_rows(
    rows: DataFrame, func: Callable[[Iterator[dict]], Iterator[tuple]], fields: str
) -> DataFrame:
    """Apply ``func`` to each partition's rows, in order. It must yield tuples matching the DDL schema ``fields``.

    Intended for file processing. Rows are transferred as Arrow batches and converted to and from Python objects only
    ``OUTPUT_BATCH_ROWS`` at a time.
    """
    schema = StructType.fromDDL(fields)
    struct_type = pa.struct(to_arrow_schema(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[i : i + OUTPUT_BATCH_ROWS]
            for batch in batches
            for i in range(0, len(batch), OUTPUT_BATCH_ROWS)
        )
        for results in batched(
            func(row for chunk in chunks for row in chunk.to_pylist()),
            OUTPUT_BATCH_ROWS,
        ):
            yield pa.RecordBatch.from_struct_array(pa.array(results, struct_type))

    return rows.mapInArrow(map_partition, schema)


def filter_by_keys(
    rows: DataFrame, key: Column, keys_df: DataFrame, how: str
) -> DataFrame:
    """Semi- or anti-join ``rows`` to the single-column ``keys_df`` on a fixed-width join ``key``.

    The distinct keys are counted first. A small set is broadcast to avoid shuffling ``rows``; a large set uses a
    shuffle join.
    """
    keys = materialized(keys_df.toDF("listed").distinct())
    condition = key == keys["listed"]
    return rows.join(
        F.broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys,
        condition,
        how,
    )
