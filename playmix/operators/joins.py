"""Null-safe and skew-aware joins.

Null-safe joins also help with hot keys. Adaptive query execution (AQE) splits a skewed partition only if both sides
come directly from a shuffle, and a null-safe join shuffles even a side that was just grouped by the same columns.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, count, explode, expr, lit, pmod, xxhash64


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join on identically named ``keys``, treating nulls as equal."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(
            f"`{key}` <=> `{right_key}`" for key, right_key in right_keys.items()
        )
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def with_group_totals(
    df: DataFrame, keys: Sequence[str], **totals: Column
) -> DataFrame:
    """Add group-level aggregates to every row.

    A window would move an entire group into one task. Here the totals are partially aggregated before the shuffle,
    and AQE splits a skewed group across several tasks when they are joined back.
    """
    totals_df = df.groupBy(*keys).agg(
        *(total.alias(name) for name, total in totals.items())
    )
    return join_null_safe(df, totals_df, keys, "left")


def repartition_for_join(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` across all shuffle partitions ahead of a fan-out join.

    AQE sizes tasks by their input, so it would coalesce a small input into one task even when the output is huge.
    An explicit partition count prevents that coalescing.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def salted_inner_join(
    lookup_df: DataFrame,
    skewed_df: DataFrame,
    keys: Sequence[str],
    salt_col: str,
    bucket_size: int,
) -> DataFrame:
    """Inner join each ``skewed_df`` row to all ``lookup_df`` rows with the same key. Join keys must not be null.

    Both inputs may be small while the output is huge, which AQE cannot predict. A hot key's ``skewed_df`` rows are
    therefore bucketed by ``salt_col``, its lookup rows are replicated to every bucket, and both are repartitioned.
    """
    buckets = skewed_df.groupBy(*keys).agg(
        ceil(count("*") / bucket_size).alias("_lanes")
    )
    replicated_df = join_null_safe(lookup_df, buckets, keys).withColumn(
        "_lane", explode(expr("sequence(0L, _lanes - 1)"))
    )
    salted_df = join_null_safe(skewed_df, buckets, keys).withColumn(
        "_lane", pmod(xxhash64(salt_col), "_lanes")
    )
    left, right = (
        repartition_for_join(df.drop("_lanes"), [*keys, "_lane"])
        for df in (replicated_df, salted_df)
    )
    return left.join(right, [*keys, "_lane"]).drop("_lane")


def salted_left_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_col: str,
    bucket_size: int,
) -> DataFrame:
    """Left join with salting for keys that are skewed on the right side. Null keys never match.

    AQE splits only the left side of a left join, so a hot key's right rows are bucketed by ``salt_col`` and its left
    rows are replicated to every bucket. All other keys use a single bucket.
    """
    buckets = right.groupBy(*keys).agg(ceil(count("*") / bucket_size).alias("_lanes"))
    left, right = (
        join_null_safe(df, buckets.filter("_lanes > 1").dropna(), keys, "left")
        for df in (left, right)
    )
    replicated_df = left.withColumn(
        "_lane", expr("explode(sequence(0L, coalesce(_lanes, 1) - 1))")
    )
    salted_df = right.withColumn(
        "_lane", pmod(xxhash64(salt_col), expr("coalesce(_lanes, 1)"))
    ).drop("_lanes")
    joined_df = replicated_df.join(
        salted_df.withColumn("_found", lit(True)), [*keys, "_lane"], "left"
    )
    # Drop unmatched replicas: a bucket can be empty by chance, but a hot key always has a match in another.
    return joined_df.filter("_found OR _lanes IS NULL").drop(
        "_lanes", "_lane", "_found"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. Mismatched columns raise an error."""
    return reduce(DataFrame.unionByName, dfs)
