"""Select wide rows by key without shuffling them.

A semi join shuffles every row by its join key. This module shuffles only the keys, each with its row's *location*: a
file block and a slot within that block. The matches are broadcast as bitmaps with one bit per slot, and a second scan
uses them to filter the rows map-side.

A row is *unresolved* if the bitmaps cannot determine whether it matches: its block has a slot collision, or does not
fit in the broadcast budget. Only those rows fall back to a join, so the result is exact at any size.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    expr,
    floor,
    length,
    lit,
    pmod,
    struct,
    xxhash64,
)

from playmix.operators.joins import join_null_safe
from playmix.workspace import materialize

# Maximum size of the broadcast bitmaps, in bytes. The default is enough for about two billion rows.
MAX_BYTES_CONFIG_KEY = "spark.playmix.selection.maxBytes"
DEFAULT_BUDGET = 256 << 20

# Slots per block, equal to the number of bits in a Spark bitmap.
BLOCK_ROWS = 32_768
# Broadcast size of a block, excluding its bitmap.
BLOCK_OVERHEAD_BYTES = 96
# Blocks are hashed into buckets, and as many whole buckets as fit in the budget are broadcast.
NUM_BUCKETS = 256

IS_MARKED = "getbit(int(conv(hex(substring(_marks, int(_slot DIV 8) + 1, 1)), 16, 10)), int(_slot % 8)) = 1"


class RowLocation(NamedTuple):
    """A row's location: a hash identifying its ``block``, and its ``slot`` within that block."""

    block: Column
    slot: Column


def get_row_location(df: DataFrame) -> RowLocation | None:
    """Return each row's file location, or None unless ``df`` is a file scan with at most filters and projections."""
    plan = source = df._jdf.queryExecution().analyzed()
    while source.nodeName() in ("Project", "Filter", "SubqueryAlias"):
        source = source.child()
    if source.nodeName() != "LogicalRelation" or plan.metadataOutput().isEmpty():
        return None
    metadata = df.metadataColumn("_metadata")
    has_row_index = "row_index" in df.select(metadata).schema[0].dataType.names
    row_index = metadata["row_index"] if has_row_index else lit(0).cast("bigint")
    return RowLocation(
        xxhash64(metadata["file_path"], floor(row_index / BLOCK_ROWS)),
        row_index % BLOCK_ROWS,
    )


def select_rows(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], once: bool = False
) -> DataFrame:
    """Return the rows of ``df`` whose ``keys`` are in ``keys_df`` (null-safe). With ``once``, deduplicate by key.

    The keys of ``df`` are scanned eagerly and the other columns lazily. Rows that are not read directly from files are
    located by key hash, which uses more of the broadcast budget and sends duplicate keys through the fallback join.
    """
    key = struct(*keys).alias("_key")
    location = get_row_location(df) or RowLocation(
        xxhash64(*keys), lit(0).cast("bigint")
    )
    located = df.withColumns(
        {"_key": key, "_block": location.block, "_slot": location.slot}
    )
    locations = candidates = located.select("_key", "_block", "_slot")
    if once:
        candidates = (
            locations.groupBy("_key")
            .agg(expr("min((_block, _slot)) AS first"))
            .select("_key", "first.*")
        )
    hits = materialize(
        join_null_safe(
            candidates, keys_df.select(key).distinct(), ["_key"], "left_semi"
        ),
        "chosen-rows",
    )

    bitmaps = materialize(_build_slot_bitmaps(locations, hits), "row-marks")
    num_buckets, has_unresolved = _count_buckets_within_budget(bitmaps)
    within_budget = _lane() < num_buckets
    joined = located.join(broadcast(bitmaps.filter(within_budget)), "_block", "left")
    matched = joined.filter(f"NOT _shared AND {IS_MARKED}").select(*df.columns)
    if not has_unresolved:
        return matched
    unresolved = joined.filter(~within_budget | expr(f"_shared AND {IS_MARKED}"))
    unresolved = unresolved.dropDuplicates(hits.columns) if once else unresolved
    return matched.unionByName(
        unresolved.join(hits.distinct(), hits.columns, "left_semi").select(*df.columns)
    )


def _build_slot_bitmaps(locations: DataFrame, hits: DataFrame) -> DataFrame:
    """Build a bitmap for each block with a hit, truncated after the last hit. ``_shared`` flags slot collisions."""
    slots = locations.drop("_key").unionByName(
        hits.selectExpr("_block", "_slot AS mark"), allowMissingColumns=True
    )
    bitmap = expr(
        "substring(bitmap_construct_agg(mark), 1, int(max(mark) DIV 8) + 1) AS _marks"
    )
    has_collision = expr(
        "count(_slot) > bitmap_count(bitmap_construct_agg(_slot)) AS _shared"
    )
    return (
        slots.groupBy("_block").agg(bitmap, has_collision).filter("_marks IS NOT NULL")
    )


def _count_buckets_within_budget(bitmaps: DataFrame) -> tuple[int, bool]:
    """Return how many buckets fit in the broadcast budget, and whether any rows need the fallback join."""
    remaining_bytes = int(
        bitmaps.sparkSession.conf.get(MAX_BYTES_CONFIG_KEY, str(DEFAULT_BUDGET))
    )
    sizes = (
        bitmaps.groupBy(_lane())
        .agg(F.sum(length("_marks") + BLOCK_OVERHEAD_BYTES), F.max("_shared"))
        .collect()
    )
    for bucket, size, _ in sorted(sizes):
        remaining_bytes -= size
        if remaining_bytes < 0:
            return bucket, True
    return NUM_BUCKETS, any(has_collision for *_, has_collision in sizes)


def _lane() -> Column:
    return pmod("_block", lit(NUM_BUCKETS))
