"""Change-point detection on each team's weekly tendencies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_sort,
    col,
    collect_list,
    expr,
    struct,
)

from playmix.functions.sql_text import sql_array, sql_literal
from playmix.operators.joins import union_all
from playmix.operators.segmentation import segment_boundaries
from playmix.operators.tally import Tally, metric_name
from playmix.plans.metrics import Sources
from playmix.plans.trends import TEAM_WEEK_NOT_NULL, TEAM_WEEK_KEY


def segment_seasons(tally: Tally, min_weeks: int) -> DataFrame:
    """Segment a tally keyed by ``TEAM_WEEK_KEY`` into one row per team, season, metric and phase.

    Counts are aggregated across opponents first, so each season is one row with a short array of weeks, even for the
    guest team code, and segmentation runs within that row. Only weeks with plays count towards ``min_weeks``; a bye
    does not end a phase.
    """
    weeks = array_sort(collect_list(struct("week", "counts"))).alias("weeks")
    seasons = (
        tally.mixes()
        .filter(TEAM_WEEK_NOT_NULL)
        .groupBy("team", "seas", "metric")
        .agg(weeks)
    )
    segmented = seasons.withColumn(
        "edges", segment_boundaries(col("weeks.counts"), min_weeks)
    )
    segments = "transform(sequence(1, size(edges) - 1), n -> slice(weeks, edges[n - 1] + 1, edges[n] - edges[n - 1]))"
    phases = segmented.selectExpr(
        "metric", "seas", "team", f"posexplode({segments}) AS (before, weeks)"
    )

    labels = sql_array(
        sql_array(map(sql_literal, metric.labels)) for metric in tally.metrics
    )
    play_count = "aggregate(weeks, 0L, (so_far, week) -> so_far + week.counts[slot])"
    sort_key = f"struct(-{play_count} AS minus_plays, isnull(label), label AS label)"
    categories = f"transform({labels}[metric], (label, slot) -> {sort_key})"
    phase_counts = phases.withColumn("categories", expr(categories)).withColumn(
        "top", array_min("categories")
    )
    total = expr(
        "aggregate(categories, 0L, (so_far, category) -> so_far - category.minus_plays)"
    )
    return phase_counts.select(
        metric_name(tally.metrics).alias("metric_type"),
        "seas",
        "team",
        (col("before") + 1).alias("phase"),
        array_min("weeks.week").alias("first_week"),
        array_max("weeks.week").alias("last_week"),
        total.alias("plays"),
        col("top.label").alias("top_category"),
        (-col("top.minus_plays") / total).alias("top_share"),
    )


def tendency_phases(
    spark: SparkSession, data_dir: str, min_weeks: int = 3
) -> DataFrame:
    """For each stored metric, split team seasons into phases of at least ``min_weeks`` with a stable distribution."""
    return union_all(
        segment_seasons(tally, min_weeks)
        for tally in Sources.read(spark, data_dir).tallies(TEAM_WEEK_KEY)
    )
