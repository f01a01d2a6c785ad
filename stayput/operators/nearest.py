"""Exact k-nearest-neighbour join by cosine similarity, globally or within groups of any size."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stayput.operators import similarity
from stayput.operators.lookup import lookup_join
from stayput.operators.ranking import top_per_key
from stayput.session import materialized

# Pickle the similarity module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(similarity)

MAX_TILE_ROWS = 32_768
# A side that fits in one tile is still split into up to _SMALL_CUTS slices to increase parallelism.
_SMALL_CUTS, _SMALL_TILE_ROWS = 4, 2_048


def filter_nonzero_embeddings(df: DataFrame) -> DataFrame:
    """Drop rows whose ``embedding`` is null or all zeros, since their cosine similarity is undefined."""
    return df.filter("array_max(embedding) > 0 OR array_min(embedding) < 0")


def knn_join(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    query_key: Sequence[str],
    item_key: Sequence[str],
    within: Sequence[str] = (),
    max_tile_rows: int = MAX_TILE_ROWS,
    positive_only: bool = False,
) -> DataFrame:
    """Return each query's ``k`` nearest items with ``rank`` and ``cosine``, breaking ties by ascending item key.

    Both inputs need their key columns, a non-zero ``embedding``, and the non-null ``within`` columns, which
    act as equi-join keys. A query may appear in several groups, once per group. ``positive_only`` drops
    matches with a non-positive cosine, which lets sparse queries skip most items.

    Each group's queries and items are split into slices. A task multiplies one query slice by one item slice
    (a tile) and keeps only ``k`` matches per query. The cross join is never materialized, and task memory is
    bounded regardless of group size. Both inputs are read twice, so materialize them if expensive to compute.
    """
    sliced_queries, sliced_items, n_tiles = _with_slice_counts(
        queries, items, within, max_tile_rows
    )
    if n_tiles > _SMALL_CUTS**2:
        # Large groups may be mostly duplicates, and only the first k items per distinct vector can be returned.
        pruned_items = top_per_key(
            items, [F.xxhash64("embedding"), *within, "embedding"], item_key, k
        )
        items = materialized(pruned_items.select(*within, *item_key, "embedding"))
        sliced_queries, sliced_items, n_tiles = _with_slice_counts(
            queries, items, within, max_tile_rows
        )

    match_fn = (
        similarity.best_positive_matches if positive_only else similarity.best_matches
    )

    def match_tile(query_table: pa.Table, item_table: pa.Table) -> pa.Table:
        item_table = item_table.sort_by(
            [(f"item_{name}", "ascending") for name in item_key]
        )
        item_indices, cosines = np.empty((0, 0), dtype=np.int64), np.empty(0)
        if len(query_table) and len(item_table):
            vectors = map(
                similarity.unit_vectors,
                (query_table["query_embedding"], item_table["item_embedding"]),
            )
            item_indices, cosines = match_fn(*vectors, k)
        query_indices = np.repeat(np.arange(len(item_indices)), item_indices.shape[1])
        return pa.table(
            {
                **{
                    name: query_table[f"query_{name}"].take(query_indices)
                    for name in query_key
                },
                **{
                    name: item_table[f"item_{name}"].take(item_indices.ravel())
                    for name in item_key
                },
                "cosine": cosines.ravel(),
            }
        )

    key_fields = [
        *(queries.schema[name] for name in query_key),
        *(items.schema[name] for name in item_key),
    ]
    tiles = _group_by_tile(sliced_queries, "query", query_key, within, n_tiles).cogroup(
        _group_by_tile(sliced_items, "item", item_key, within, n_tiles)
    )
    candidates = tiles.applyInArrow(
        match_tile, StructType(key_fields).add("cosine", "double").toNullable()
    )
    candidates = candidates.filter("cosine > 0") if positive_only else candidates
    order_by = [F.round("cosine", similarity.TIE_DECIMALS).desc(), *item_key]
    return top_per_key(candidates, query_key, order_by, k).select(
        *query_key, "rank", *item_key, "cosine"
    )


def _with_slice_counts(
    queries: DataFrame, items: DataFrame, within: Sequence[str], max_tile_rows: int
) -> tuple[DataFrame, DataFrame, int]:
    """Return both inputs with per-group slice counts (``query_cuts``, ``item_cuts``) and the max tiles per group."""

    def slice_count_sql(row_count: str) -> str:
        return f"int(greatest(ceil({row_count} / {max_tile_rows}), least(ceil({row_count} / {_SMALL_TILE_ROWS}), {_SMALL_CUTS})))"

    slice_counts = (
        queries.selectExpr(*within, "true AS is_query")
        .unionByName(items.selectExpr(*within, "false AS is_query"))
        .groupBy(*within)
        .agg(
            F.expr(f"{slice_count_sql('count_if(is_query)')} AS query_cuts"),
            F.expr(f"{slice_count_sql('count_if(NOT is_query)')} AS item_cuts"),
        )
    )
    if not within:
        n_query_slices, n_item_slices = (
            max(count, 1) for count in slice_counts.first()
        )
        count_cols = {
            "query_cuts": F.lit(n_query_slices),
            "item_cuts": F.lit(n_item_slices),
        }
        return (
            queries.withColumns(count_cols),
            items.withColumns(count_cols),
            n_query_slices * n_item_slices,
        )
    slice_counts = materialized(slice_counts.filter("query_cuts > 0 AND item_cuts > 0"))
    (n_tiles,) = slice_counts.selectExpr(
        "coalesce(max(bigint(query_cuts) * item_cuts), 0)"
    ).first()
    return (
        lookup_join(queries, slice_counts, within, "inner"),
        lookup_join(items, slice_counts, within, "inner"),
        n_tiles,
    )


def _group_by_tile(
    df: DataFrame, side: str, key: Sequence[str], within: Sequence[str], n_tiles: int
) -> GroupedData:
    """Hash rows into slices, replicate per slice of the other side, prefix columns with ``side`` and group by tile."""
    slice_expr = f"pmod(hash({', '.join(key)}), {side}_cuts)"
    axes = {
        f"{side}_on_{axis}": F.expr(
            slice_expr if axis == side else f"explode(sequence(0, {axis}_cuts - 1))"
        )
        for axis in ("query", "item")
    }
    aliases = [f"{name} AS {side}_{name}" for name in (*within, *key, "embedding")]
    tiled = df.withColumns(axes).selectExpr(*axes, *aliases)
    tile_keys = [*(f"{side}_{name}" for name in within), *axes]
    if n_tiles > 1:
        # Full tiles are compute-heavy for their size. Over-partition so that two rarely share a task.
        shuffle_partitions = int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        tiled = tiled.repartition(
            max(shuffle_partitions, min(4 * n_tiles, 16 * shuffle_partitions)),
            *tile_keys,
        )
    return tiled.groupBy(*tile_keys)
