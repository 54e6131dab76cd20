"""Detect benchmark contamination in training documents by n-gram overlap."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    sequence,
    size,
    transform,
)

from playmix.llm.corpus import extract_terms, exclude_documents
from playmix.llm.phrase_index import PhraseIndex
from playmix.workspace import materialize, new_scratch_path


class ContaminationRule(NamedTuple):
    """A document is contaminated if benchmark n-grams of ``window_words`` terms cover at least ``percent`` % of it.

    ``slop`` is the number of extra words allowed within an n-gram match. These also count as covered.
    """

    window_words: int = 13
    percent: float = 5
    slop: int = 0


def build_benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return one row per ``item_id`` and distinct n-gram ``phrase``. An item with too few terms yields one phrase."""
    items = benchmark.select(
        "item_id", extract_terms(col("text")).alias("terms")
    ).filter("size(terms) > 0")
    starts = sequence(lit(1), greatest(size("terms") - ngram_size + 1, lit(1)))
    ngrams = transform(
        starts, lambda start: array_join(F.slice("terms", start, ngram_size), " ")
    )
    return items.select("item_id", explode(ngrams).alias("phrase")).distinct()


def measure_contamination(
    index: PhraseIndex, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return the indexed documents with ``n_hit``, the sorted matching ``items`` and a ``contaminated`` flag.

    ``n_hit`` counts the words covered by any n-gram match, once each even where matches overlap. Null and empty texts
    have no words, in both the corpus and the benchmark. Duplicate items count once, and an item with a null id adds
    hits but is not listed. Each row is evaluated on its own text, even if its id is null or duplicated.
    """
    ngrams = materialize(
        build_benchmark_ngrams(benchmark, rule.window_words), "benchmark-windows"
    )
    matches = materialize(index.search_rows(ngrams, rule.slop), "matches")

    preceding_window = (
        Window.partitionBy("row_id")
        .orderBy("first_word")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    covered_up_to = greatest(
        F.max("last_word").over(preceding_window), col("first_word") - 1
    )
    new_hits = matches.select(
        "row_id", greatest(col("last_word") - covered_up_to, lit(0)).alias("gain")
    )
    hit_counts = new_hits.groupBy("row_id").agg(F.sum("gain").alias("n_hit"))
    matched_ngrams = (
        matches.select("row_id", "phrase").distinct().join(ngrams, "phrase")
    )
    matched_items = matched_ngrams.groupBy("row_id").agg(
        array_sort(collect_set("item_id")).alias("items")
    )

    report = (
        index.documents()
        .join(hit_counts, "row_id", "left")
        .join(matched_items, "row_id", "left")
    )
    report = report.withColumns(
        {"n_hit": coalesce("n_hit", lit(0)), "items": coalesce("items", array())}
    )
    meets_threshold = 100 * col("n_hit") >= rule.percent * col("n_words")
    return report.withColumn("contaminated", (col("n_hit") > 0) & meets_threshold)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Drop contaminated rows from ``docs``, leaving the rest unchanged."""
    index = PhraseIndex.build(docs, new_scratch_path(docs.sparkSession, "phrase-index"))
    return exclude_documents(
        docs, measure_contamination(index, benchmark, rule).filter("contaminated")
    )
