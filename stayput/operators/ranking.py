"""Top-k row selection per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PRESELECTION_SLICES = 256


def top_per_key(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    k: int,
) -> DataFrame:
    """Return the first ``k`` rows of each group, sorted by ``order_by``, with a 1-based ``rank``.

    Spark pushes small window limits down to the map tasks, so even a huge group shuffles only ``k`` rows per
    task. When ``k`` exceeds that optimization's threshold, the keys are salted to preselect the top rows.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salt = F.pmod(F.xxhash64(*df.columns), F.lit(PRESELECTION_SLICES))
        df = _rank_and_limit(df, [*keys, salt], order_by, k)
    return _rank_and_limit(df, keys, order_by, k)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group, sorted by ``order_by``."""
    return top_per_key(df, keys, order_by, 1).drop("rank")


def _rank_and_limit(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    k: int,
) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(f"rank <= {k}")
