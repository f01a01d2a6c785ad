"""Many-to-one joins that handle skewed keys and tables of very different sizes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayput.session import estimate_size_bytes

HOT_SHARE = 0.005
SAMPLE_FRACTION = 0.05
MIN_SALTS = 64
MAX_SALTS = 2048
MAX_BROADCAST_IDS = 1_000_000


def lookup_join(
    fact_df: DataFrame, dim_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``fact_df``, whose keys may be skewed, to ``dim_df``, which has one or a few rows per key.

    If the dimension fits the session's broadcast threshold, it is broadcast and the facts are not shuffled.
    Otherwise the fact rows of each hot key are salted, and only the dimension rows for those keys
    (at most ``1 / HOT_SHARE`` keys) are replicated. Adaptive query execution cannot handle the skew when
    the dimension comes directly from an aggregation on the join key, as it usually does here.

    Detecting hot keys takes an extra scan of the key columns, so materialize ``fact_df`` if it is expensive.
    The choice of hot keys affects only partition balance, never the result.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    if _fits_broadcast(dim_df):
        return fact_df.join(dim_df, list(join_keys), how)

    is_hot = _hot_key_condition(fact_df, join_keys)
    n_partitions = int(fact_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_salts = min(max(n_partitions, MIN_SALTS), MAX_SALTS)
    hashable_cols = [
        name
        for name, dtype in fact_df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    # Include the partition ID in the hash so that even exact duplicate rows are spread across salts.
    salt = F.when(
        is_hot, F.pmod(F.hash(*hashable_cols, F.spark_partition_id()), F.lit(n_salts))
    ).otherwise(0)
    exploded_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, n_salts - 1).otherwise(0))
    )
    return (
        fact_df.withColumn("_salt", salt)
        .join(dim_df.withColumn("_salt", exploded_salts), [*join_keys, "_salt"], how)
        .drop("_salt")
    )


def exclude_existing_ids(
    df: DataFrame, existing_df: DataFrame, id_col: str
) -> DataFrame:
    """Return the rows of ``df`` whose integer ID is not in ``existing_df``, which may be much larger.

    The incoming ID range is pushed down to that table's scan. Small ID sets are also broadcast to avoid shuffling it.
    """
    incoming_ids = df.select(id_col)
    n_rows, min_id, max_id = incoming_ids.agg(
        F.count("*"), F.min(id_col), F.max(id_col)
    ).first()
    existing_ids = existing_df.select(id_col).filter(
        F.col(id_col).between(min_id, max_id)
    )
    if n_rows <= MAX_BROADCAST_IDS:
        existing_ids = existing_ids.join(F.broadcast(incoming_ids), id_col, "left_semi")
    return df.join(existing_ids.distinct(), id_col, "left_anti")


def _fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the auto-broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def _hot_key_condition(fact_df: DataFrame, join_keys: Sequence[str]) -> Column:
    """Return a predicate that matches the frequent join keys in a sample of ``fact_df``."""
    key_hash = F.xxhash64(*join_keys)
    sample_df = fact_df.select(key_hash.alias("digest")).sample(SAMPLE_FRACTION, seed=0)
    return key_hash.isin(sample_df.freqItems(["digest"], HOT_SHARE).first()[0])
