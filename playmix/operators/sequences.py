"""Pair each row with its predecessor, in sequences of any length."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import collect_set, lag, shiftright, sort_array, struct

BLOCK_BITS = 14


def consecutive_pairs(
    df: DataFrame, keys: Sequence[str], serial_col: str, block_bits: int = BLOCK_BITS
) -> DataFrame:
    """Return ``keys`` and the structs ``earlier`` and ``later`` for each pair of adjacent rows in ``serial_col`` order.

    Rows with the same keys and serial number must be exact duplicates, and are deduplicated. Each sequence is split
    into blocks of ``2 ** block_bits`` serial numbers and paired within each block. Only the first and last row of each
    block are shuffled to a single task, to be paired across block boundaries.
    """
    row = struct(
        serial_col,
        *(column for column in df.columns if column not in (*keys, serial_col))
    )
    blocks = df.groupBy(*keys, shiftright(serial_col, block_bits).alias("block")).agg(
        sort_array(collect_set(row)).alias("rows")
    )
    pairs_sql = "inline(arrays_zip(slice(rows, 1, size(rows) - 1), slice(rows, 2, size(rows) - 1))) AS (earlier, later)"
    boundaries = blocks.selectExpr(
        *keys, "block", "rows[0] AS later", "element_at(rows, -1) AS last"
    )
    lagged = boundaries.withColumn(
        "earlier", lag("last").over(Window.partitionBy(*keys).orderBy("block"))
    )
    return blocks.selectExpr(*keys, pairs_sql).unionByName(
        lagged.filter("earlier IS NOT NULL").drop("block", "last")
    )
