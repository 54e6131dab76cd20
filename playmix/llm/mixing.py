"""Resample sources to target mixture weights, with a cap on the number of epochs per source.

The result is a *recipe* with one row per source. It determines a document's copy count from its id alone, so texts
are never sorted or grouped, and a source of any size stays distributed across all tasks.

A null source is treated as a regular source. Rows with the same id (including null) and source get the same copy count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from playmix.llm.corpus import count_words
from playmix.operators.joins import join_null_safe
from playmix.operators.running import running_total
from playmix.workspace import materialize

# Sampling keys have 63 bits. The top 12 bits split each source into 4096 ranges of roughly equal size.
RANGE_SHIFT = 51


def measure_documents(docs: DataFrame) -> DataFrame:
    """Materialize each row's ``doc_id``, ``source`` and ``size`` in words. Null and empty texts have size 0."""
    return materialize(
        docs.select("doc_id", "source", count_words(col("text")).alias("size")), "sizes"
    )


def assign_weights_round_robin(
    doc_sizes: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``weights``, in code point order with nulls last."""
    source_order = asc_nulls_last("source")
    partitioned = doc_sizes.select("source").distinct().repartitionByRange(source_order)
    sources = materialize(
        partitioned.withColumn("range", spark_partition_id()), "sources"
    )
    numbered = running_total(sources, [], [col("range")], [source_order], lit(1))
    weight_index = pmod(col("running") - 1, lit(len(weights))).cast("int")
    return numbered.select(
        "source",
        lit([float(weight) for weight in weights])[weight_index].alias("weight"),
    )


def allocate_word_budget(
    doc_sizes: DataFrame,
    weights: DataFrame,
    max_epochs: float,
    budget: float | None = None,
) -> DataFrame:
    """Allocate ``budget`` words by weight, returning each ``source`` with its ``source_size`` and ``target``.

    Each source is capped at ``max_epochs`` times its size, and the excess is redistributed by weight until no source
    exceeds its cap. The budget defaults to the corpus size and is not met if the caps sum to less. A source with no
    words or no positive weight gets 0. Multiple weights for the same source are summed.
    """
    source_sizes = doc_sizes.groupBy("source").agg(
        coalesce(F.sum("size"), lit(0)).alias("source_size")
    )
    valid_weights = (
        weights.filter("weight > 0 AND NOT isnan(weight)")
        .groupBy("source")
        .agg(F.sum("weight").alias("weight"))
    )
    weight_and_cap = {
        "weight": expr("double(coalesce(weight, 0))"),
        "cap": col("source_size") * float(max_epochs),
    }
    sources = materialize(
        join_null_safe(source_sizes, valid_weights, ["source"], "left").withColumns(
            weight_and_cap
        ),
        "sources",
    )

    # The allocation per unit of weight only increases, so a capped source stays capped.
    words_per_weight = 0.0
    while True:
        is_capped = col("weight") * words_per_weight > col("cap")
        aggregates = (
            F.sum("source_size"),
            F.sum(when(is_capped, col("cap"))),
            F.sum(when(~is_capped, col("weight"))),
        )
        corpus_size, capped_words, uncapped_weight = (
            value or 0 for value in sources.agg(*aggregates).first()
        )
        remaining_budget = (corpus_size if budget is None else budget) - capped_words
        if (
            not uncapped_weight
            or remaining_budget / uncapped_weight <= words_per_weight
        ):
            return sources.select(
                "source",
                "source_size",
                least(col("weight") * words_per_weight, "cap").alias("target"),
            )
        words_per_weight = remaining_budget / uncapped_weight


def plan_repetitions(doc_sizes: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Build the recipe: ``targets`` plus the number of ``whole`` epochs and the sampling ``cutoff`` for an extra copy.

    Each source's documents are ordered by a seeded hash, and the fractional epoch includes a document if more than
    half of it fits. This keeps each source within half a document of its target, unlike Bernoulli sampling.
    """
    epochs = targets.withColumn(
        "whole", expr("coalesce(floor(try_divide(target, source_size)), 0)")
    )
    epochs = epochs.withColumns(
        {"rest": expr("target - whole * source_size"), "seed": lit(seed).cast("bigint")}
    )
    keyed_sizes = doc_sizes.select(
        "source", "size", _sampling_key(col("doc_id"), lit(seed)).alias("draw")
    )
    keyed_sizes = keyed_sizes.filter("size > 0").withColumn(
        "range", shiftright("draw", RANGE_SHIFT)
    )

    # Only the range where the fractional epoch ends needs to be sorted.
    ranges = join_null_safe(
        _cumulative_sizes(keyed_sizes, ["source"], "range"),
        epochs.select("source", "rest"),
        ["source"],
    )
    last_ranges = ranges.filter("before < rest AND rest <= before + size")
    last_ranges = materialize(
        last_ranges.selectExpr("source", "range", "rest - before AS rest"),
        "last-ranges",
    )
    candidates = _cumulative_sizes(
        join_null_safe(keyed_sizes, last_ranges, ["source", "range"]),
        ["source", "range", "rest"],
        "draw",
    )
    candidate_cutoff = expr(
        f"IF(before + size / 2 < rest, draw, shiftleft(range, {RANGE_SHIFT}) - 1)"
    )
    cutoffs = candidates.groupBy("source").agg(F.max(candidate_cutoff).alias("cutoff"))
    return materialize(
        join_null_safe(epochs.drop("rest"), cutoffs, ["source"], "left"), "recipe"
    )


def count_copies(doc_sizes: DataFrame, recipe: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target``, the number of ``copies`` and the total words ``taken`` to each row."""
    rows = _with_copies(doc_sizes, recipe).select(
        "row.doc_id", "row.size", "source_size", "target", "copies", "source"
    )
    return rows.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "source",
    )


def repeat_documents(docs: DataFrame, recipe: DataFrame) -> DataFrame:
    """Build the mix by emitting each row of ``docs``, unchanged, as many times as the recipe specifies."""
    repeats = explode(array_repeat(lit(0), col("copies").cast("int")))
    return _with_copies(docs, recipe).select("row", repeats).select("row.*")


def _sampling_key(doc_id: Column, seed: Column) -> Column:
    return shiftrightunsigned(xxhash64(seed.cast("bigint"), doc_id), 1)


def _cumulative_sizes(
    df: DataFrame, partition_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Sum ``size`` per partition and ``order_col`` value, and add the exclusive running total as ``before``."""
    window = Window.partitionBy(*partition_cols).orderBy(order_col)
    totals = df.groupBy(*partition_cols, order_col).agg(F.sum("size").alias("size"))
    return totals.withColumn("before", F.sum("size").over(window) - col("size"))


def _with_copies(df: DataFrame, recipe: DataFrame) -> DataFrame:
    rows = join_null_safe(
        df.select("source", struct("*").alias("row")), recipe, ["source"]
    )
    has_extra_copy = _sampling_key(col("row.doc_id"), col("seed")) <= col("cutoff")
    return rows.withColumn(
        "copies", col("whole") + when(has_extra_copy, 1).otherwise(0)
    )
