"""Running totals over groups too large for one task."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows that tie on everything but their sequential ID are split into blocks by dropping this many low bits of the ID.
ID_BLOCK_BITS = 13


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    sum_exprs: Mapping[str, str],
    blocks: Sequence[str] = (),
) -> DataFrame:
    """Add the columns ``name`` and ``name_total`` for each ``name: expression`` in ``sum_exprs``.

    ``name`` is the cumulative sum of the integer expression within the group, sorted by ``order_by`` and
    including the current row; ``name_total`` is its sum over the whole group.

    ``blocks`` are SQL expressions that split a group into contiguous ranges, coarsest first; rows are sorted
    by them before ``order_by``. Each block is summed in its own window partition, preceded by an offset row
    holding the sum of all earlier blocks, so no task has to process the whole group. This reads the input
    twice, so materialize it if it is expensive to compute.

    Without ``keys``, the whole table is one group. The first block expression must then be numeric with at
    most a few thousand distinct values, since one sum per value is collected to the driver.
    """
    if not keys and not blocks:
        raise ValueError(
            "a running total over a whole table needs blocks, or it would run in one task"
        )
    block_cols = {f"_block{level}": F.expr(block) for level, block in enumerate(blocks)}
    sum_cols = {
        name: F.expr(f"coalesce(bigint({expr}), 0)") for name, expr in sum_exprs.items()
    }
    prepared = df.withColumns({**block_cols, **sum_cols})
    return _accumulate(
        prepared, list(keys), list(block_cols), order_by, list(sum_exprs)
    ).drop(*block_cols)


def _accumulate(
    df: DataFrame,
    keys: list[str],
    blocks: list[str],
    order_by: Sequence[Column | str],
    sum_cols: list[str],
) -> DataFrame:
    """Replace ``sum_cols`` with their running totals and add the group totals."""
    block_window = Window.partitionBy(*keys, *blocks)
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    if not blocks:
        totals = {f"{name}_total": F.sum(name).over(block_window) for name in sum_cols}
        return df.withColumns(
            {
                **totals,
                **{
                    name: F.sum(name).over(running_window.orderBy(*order_by))
                    for name in sum_cols
                },
            }
        )

    block_sums = df.groupBy(*keys, *blocks).agg(
        *[F.sum(name).alias(name) for name in sum_cols]
    )
    is_global = not keys and len(blocks) == 1
    offsets = (
        _compute_global_offsets(block_sums, blocks[0], sum_cols)
        if is_global
        else _compute_group_offsets(block_sums, keys, blocks, sum_cols)
    )
    running_window = running_window.orderBy(F.desc("_carry"), *order_by)
    totals = {
        f"{name}_total": F.first(f"{name}_total").over(running_window)
        for name in sum_cols
    }
    return (
        df.unionByName(
            offsets.withColumn("_carry", F.lit(True)), allowMissingColumns=True
        )
        .withColumns(
            {**totals, **{name: F.sum(name).over(running_window) for name in sum_cols}}
        )
        .filter("_carry IS NULL")
        .drop("_carry")
    )


def _compute_group_offsets(
    block_sums: DataFrame, keys: list[str], blocks: list[str], sum_cols: list[str]
) -> DataFrame:
    """Compute each block's exclusive prefix sums and group totals by recursing on the next coarser block level."""
    with_own_sums = block_sums.withColumns(
        {f"_own_{name}": F.col(name) for name in sum_cols}
    )
    return _accumulate(
        with_own_sums, keys, blocks[:-1], blocks[-1:], sum_cols
    ).selectExpr(
        *keys,
        *blocks,
        *[f"{name} - _own_{name} AS {name}" for name in sum_cols],
        *[f"{name}_total" for name in sum_cols],
    )


def _compute_global_offsets(
    block_sums: DataFrame, block_col: str, sum_cols: list[str]
) -> DataFrame:
    """Compute exclusive prefix sums and grand totals for a table's few top-level blocks on the driver."""
    sorted_sums = block_sums.toArrow().sort_by(block_col, null_placement="at_start")
    offsets = {block_col: sorted_sums[block_col]}
    for name in sum_cols:
        offsets[name] = pc.subtract(
            pc.cumulative_sum(sorted_sums[name]), sorted_sums[name]
        )
        offsets[f"{name}_total"] = pa.repeat(
            pc.sum(sorted_sums[name]), len(sorted_sums)
        )
    return block_sums.sparkSession.createDataFrame(pa.table(offsets))
