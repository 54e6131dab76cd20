"""Running totals within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from playmix.operators.joins import join_null_safe


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    blocks: Sequence[Column],
    order: Sequence[Column],
    value: Column,
) -> DataFrame:
    """Add ``running``, the inclusive cumulative sum of ``value`` within each group, and the group's ``total``.

    Rows are sorted by ``blocks`` ascending, then by ``order`` within a block. Each block is summed independently and
    offset by the totals of preceding blocks, so no window partition holds more than one block or one row per block.
    ``df`` is read twice.
    """
    block_cols = [f"_block_{i}" for i in range(len(blocks))]
    blocks_df = df.withColumns(dict(zip(block_cols, blocks)))
    group_window = Window.partitionBy(*keys).orderBy(*block_cols)
    offset = F.sum(F.sum(value)).over(
        group_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    total = F.sum(F.sum(value)).over(
        group_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    offsets = blocks_df.groupBy(*keys, *block_cols).agg(
        coalesce(offset, lit(0)).alias("_before"), total.alias("total")
    )

    block_window = (
        Window.partitionBy(*keys, *block_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    block_sums = blocks_df.withColumn(
        "running", coalesce(F.sum(value).over(block_window), lit(0))
    )
    joined_df = join_null_safe(block_sums, offsets, [*keys, *block_cols])
    return joined_df.withColumn("running", expr("_before + running")).drop(
        *block_cols, "_before"
    )
