"""Model input preparation: build examples from snapshots, then deduplicate and partition them for training."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayput.session import estimate_num_partitions

MAX_ROWS_PER_TASK = 2_000_000
# Number of consecutive sequences kept together during round-robin partitioning.
RUN_ROWS = 128


def with_static_input(snapshots: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Add ``x_static``, an array of the named feature columns in the given order."""
    missing_features = sorted(set(feature_names) - set(snapshots.columns))
    if missing_features:
        raise ValueError(
            f"the model needs features that the table lacks: {', '.join(missing_features)}"
        )
    return snapshots.withColumn(
        "x_static", F.array(*feature_names).cast("array<double>")
    )


def filter_labelled(examples: DataFrame) -> DataFrame:
    """Return the rows with a non-null label. A label other than 0 or 1 fails the job that reads it."""
    label_expr = "IF(label IN (0, 1), int(label), raise_error(concat('labels must be 0 or 1, got ', label)))"
    return examples.filter("label IS NOT NULL").withColumn("label", F.expr(label_expr))


def deduplicate_examples(
    examples: DataFrame, column: str, n_rows: int, min_rows_per_task: int
) -> DataFrame:
    """Deduplicate on ``column, label`` with the row count as ``weight``, and partition the result for checkpointing.

    Training makes many passes over the data and count features produce many duplicates, so one shuffle here saves
    most of that work. Partitioning and sorting depend on row content, not input order, which makes training
    reproducible. ``n_rows`` is the number of examples.
    """
    return (
        _deduplicate_in_bounded_partitions(examples, column, n_rows)
        .repartition(
            _choose_num_partitions(examples, n_rows, min_rows_per_task),
            F.xxhash64(column, "label"),
        )
        .sortWithinPartitions(F.xxhash64(column, "label"))
    )


def deduplicate_sequences(
    examples: DataFrame, n_rows: int, min_rows_per_task: int
) -> DataFrame:
    """Like :func:`deduplicate_examples` for ``x_seq``, keeping sequences with a common prefix adjacent in a partition.

    Shared prefixes are then computed once. Prefix overlap varies widely across the sorted sequences, so short runs
    are distributed round-robin to avoid skew. Run boundaries affect sums only through floating-point rounding.
    """
    df = _deduplicate_with_weight(examples, "x_seq")
    n_tasks = _choose_num_partitions(examples, n_rows, min_rows_per_task)
    sort_keys = ["x_seq", "label"]
    if n_tasks == 1:
        return df.repartition(1).sortWithinPartitions(*sort_keys)
    # The lower 33 bits of monotonically_increasing_id() are the row number within the partition.
    bucket = F.expr(
        f"int((spark_partition_id() + monotonically_increasing_id() % {1 << 33} DIV {RUN_ROWS}) % {n_tasks})"
    )
    bucketed_df = (
        df.repartitionByRange(n_tasks, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("turn", bucket)
    )
    return (
        bucketed_df.repartitionById(n_tasks, "turn")
        .drop("turn")
        .sortWithinPartitions(*sort_keys)
    )


def _deduplicate_with_weight(examples: DataFrame, column: str) -> DataFrame:
    return examples.groupBy(column, "label").agg(F.expr("double(count(*)) AS weight"))


def _deduplicate_in_bounded_partitions(
    examples: DataFrame, column: str, n_rows: int
) -> DataFrame:
    """Like :func:`_deduplicate_with_weight`, with enough partitions to hold the examples even if all are distinct.

    By default, Spark sizes partitions by compressed bytes and would put millions of examples in one. Duplicates are
    counted first per source partition and then globally, which avoids skew from very frequent rows.
    """
    n_tasks = estimate_num_partitions(n_rows)
    n_cores = examples.sparkSession.sparkContext.defaultParallelism
    if n_tasks <= 1:
        return _deduplicate_with_weight(examples, column)
    weighted_df = examples.withColumn("weight", F.lit(1.0))
    n_tasks = n_cores * math.ceil(n_tasks / n_cores)
    for salt in (F.spark_partition_id(), F.lit(0)):
        bucket = F.pmod(F.hash(column, "label", salt), F.lit(n_tasks))
        partitioned_df = weighted_df.withColumn("task", bucket).repartitionById(
            n_tasks, "task"
        )
        weighted_df = partitioned_df.groupBy("task", column, "label").agg(
            F.expr("sum(weight) AS weight")
        )
    return weighted_df.drop("task")


def _choose_num_partitions(
    examples: DataFrame, n_rows: int, min_rows_per_task: int
) -> int:
    n_cores = examples.sparkSession.sparkContext.defaultParallelism
    return max(
        1,
        min(n_cores, n_rows // min_rows_per_task),
        math.ceil(n_rows / MAX_ROWS_PER_TASK),
    )
