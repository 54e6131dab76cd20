"""Exact counts over serial numbers, such as a game's play ids, with map-side aggregation.

Grouping by a nearly unique id shuffles every row. Packing adjacent ids into one row reduces a game to a few shuffled
rows, and duplicates of a play are combined before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, shiftright

from playmix.functions.sql_text import sql_array

COUNTERS_PER_ROW = 16


def count_serials(df: DataFrame, keys: Sequence[str], serial_col: str) -> DataFrame:
    """Return partial counts of ``rows`` and distinct ``serials`` per group, to be summed at any coarser grain."""
    blocks = df.groupBy(*keys, shiftright(serial_col, 6).alias("_block"))
    distinct_count = expr(
        f"bigint(bit_count(bit_or(shiftleft(1L, int({serial_col} & 63))))) AS serials"
    )
    return blocks.agg(count("*").alias("rows"), distinct_count).drop("_block")


def find_duplicate_serials(
    df: DataFrame, keys: Sequence[str], serial_col: str
) -> DataFrame:
    """Return the serial numbers duplicated within their group, including null, with their count in ``rows``."""
    mask = COUNTERS_PER_ROW - 1
    ids = df.selectExpr(
        *keys,
        f"{serial_col} & ~{mask}L AS _first",
        f"int(coalesce({serial_col} & {mask}, 0)) AS _place",
    )
    counters = sql_array(
        f"count(IF(_place = {offset}, 1, NULL))" for offset in range(COUNTERS_PER_ROW)
    )
    blocks = ids.groupBy(*keys, "_first").agg(expr(f"{counters} AS _counts"))
    duplicates = blocks.selectExpr("*", "posexplode(_counts) AS (_place, rows)").filter(
        "rows > 1"
    )
    return duplicates.selectExpr(*keys, f"_first + _place AS {serial_col}", "rows")
