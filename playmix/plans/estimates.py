"""Sketch and sample estimates for costly exact queries, and bootstrap estimates of uncertainty."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    percentile_approx,
    pmod,
    size,
    sort_array,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
    when,
    xxhash64,
)

from playmix.catalog import AIR_YARDS, CHARTED_PASS, RUN_GAP
from playmix.operators.bootstrap import bootstrap_standard_errors
from playmix.operators.classify import Metric
from playmix.operators.tally import (
    Tally,
    assign_slots,
    category_plays,
    total_plays,
    unpivot_mixes,
)
from playmix.plans.metrics import Sources
from playmix.plans.plays import CHARTED_TIMES, clean_charts, live_plays
from playmix.sources.tables import read_table

QUANTILES = {"p25": 0.25, "p50": 0.5, "p90": 0.9}
# The relative rank error of the quantiles is 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# A theta sketch keeps the 2 ** 14 lowest hashes: exact below that cardinality, with a 0.8% standard error above it.
SKETCH_BITS = 14

LOOK_COLUMNS = ["qb_pos", "pap", "box", "pru", "shell", "rte"]
SEED = 17


def timing_quantiles(charts: DataFrame) -> DataFrame:
    """Approximate the ``QUANTILES`` of each offence's time to pass and time to pressure using mergeable summaries."""
    plays = (
        clean_charts(charts).filter("off IS NOT NULL").withColumnRenamed("off", "team")
    )
    timings = plays.unpivot("team", CHARTED_TIMES, "measure", "seconds").filter(
        "seconds IS NOT NULL"
    )
    quantiles = percentile_approx(
        "seconds", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantile_cols = [
        quantiles[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return timings.groupBy("team", "measure").agg(count("*").alias("n"), *quantile_cols)


def estimate_distinct(pbp: DataFrame) -> DataFrame:
    """Count rows and estimate distinct plays, games and offences per week, per season and overall.

    Sketches are built once per week, then merged for the season and overall estimates.
    """
    key_exprs = {
        "distinct_plays": xxhash64("game_id", "play_id"),
        "distinct_games": col("game_id"),
        "distinct_teams": when(col("posteam").isNotNull(), xxhash64("posteam")),
    }
    sketches = [
        theta_sketch_agg(expr, SKETCH_BITS).alias(name)
        for name, expr in key_exprs.items()
    ]
    weekly = pbp.groupBy("season", "week").agg(count("*").alias("row_count"), *sketches)
    estimates = [
        theta_sketch_estimate(theta_union_agg(name, SKETCH_BITS)).alias(name)
        for name in key_exprs
    ]
    totals = [coalesce(F.sum("row_count"), lit(0)).alias("row_count"), *estimates]
    by_season = weekly.groupingSets(
        [["season", "week"], ["season"]], "season", "week"
    ).agg(*totals)
    # Unlike a rollup's grand total, a global aggregate returns a row even for empty input.
    return by_season.unionByName(weekly.agg(*totals), allowMissingColumns=True)


def sample_shares(
    pbp: DataFrame, metric: Metric, fraction: float, seed: int, identity: Sequence[str]
) -> DataFrame:
    """Estimate season shares of a play-by-play metric from a random ``fraction`` of rows, including zero counts.

    Rows are sampled by a hash of the ``identity`` columns, so the sample is stable across partitioning and task retries.
    """
    metric.require_play_by_play()
    is_sampled = pmod(xxhash64(lit(seed), *identity), lit(1 << 40)) < fraction * (
        1 << 40
    )
    plays = live_plays(pbp.withColumn("drawn", is_sampled.cast("bigint")))
    season_tally = Tally.of(
        assign_slots(plays, [metric], ["seas", "drawn"]),
        [metric],
        ["seas"],
        weight="drawn",
    )

    def build_category_struct(label: str | None) -> Column:
        return struct(
            lit(label).alias("category"),
            category_plays(metric, label).alias("sample_plays"),
        )

    categories = inline(array(*map(build_category_struct, metric.labels)))
    counts = season_tally.frame.select(
        "seas", categories, total_plays(metric).alias("sample_total")
    )
    return counts.withColumn("est_share", try_divide("sample_plays", "sample_total"))


def resample_weeks(weekly_tally: Tally, seed: int, resamples: int) -> DataFrame:
    """Compute season shares and their bootstrap ``std_error`` from a tally by season, team and week."""
    # Each team has one row per week here, so the collected list is bounded by the length of a season.
    seasons = (
        weekly_tally.mixes()
        .filter("team IS NOT NULL")
        .groupBy("metric", "seas", "team")
        .agg(
            sort_array(collect_list("counts")).alias("weeks"),
            F.sum("total").alias("total"),
        )
    )
    sum_sql = "aggregate(slice(weeks, 2, size(weeks)), weeks[0], (sums, week) -> zip_with(sums, week, (a, b) -> a + b))"
    std_errors = bootstrap_standard_errors(col("weeks"), seed, resamples)
    estimates = seasons.withColumns(
        {"counts": F.expr(sum_sql), "errors": std_errors, "week_count": size("weeks")}
    )
    return unpivot_mixes(estimates, weekly_tally.metrics).selectExpr(
        "metric_type",
        "seas",
        "team",
        "category",
        "week_count",
        "plays / total AS share",
        "errors[slot] AS std_error",
    )


def common_looks(charts: DataFrame, min_share: float) -> DataFrame:
    """Return the looks (``LOOK_COLUMNS`` combinations) that make up at least ``min_share`` of all charted passes.

    Looks have low cardinality and are partially aggregated before the shuffle, so exact counts are as cheap as a sketch.
    """
    look_counts = (
        charts.filter(CHARTED_PASS)
        .groupBy(*LOOK_COLUMNS)
        .agg(count("*").alias("est_plays"))
    )
    with_total = look_counts.withColumn(
        "total_plays", look_counts.agg(F.sum("est_plays")).scalar()
    )
    return with_total.filter(col("est_plays") >= min_share * col("total_plays"))


def approx_timing_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each offence's time-to-pass and time-to-pressure quantiles, for more detail than the fixed buckets."""
    return timing_quantiles(read_table(spark, data_dir, "charts"))


def approx_distinct_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct plays, games and teams per week, per season and across the archive."""
    return estimate_distinct(read_table(spark, data_dir, "pbp"))


def sampled_shares(
    spark: SparkSession,
    data_dir: str,
    metric: Metric = RUN_GAP,
    fraction: float = 0.1,
    seed: int = SEED,
) -> DataFrame:
    """Preview a metric from a sample (10% by default). Duplicate plays are sampled independently, by file row index."""
    pbp = read_table(spark, data_dir, "pbp").withColumn(
        "row_index", col("_metadata.row_index")
    )
    return sample_shares(
        pbp, metric, fraction, seed, identity=["game_id", "play_id", "row_index"]
    )


def share_standard_errors(
    spark: SparkSession,
    data_dir: str,
    metric: Metric = AIR_YARDS,
    seed: int = SEED,
    resamples: int = 4000,
) -> DataFrame:
    """Estimate standard errors for each team's season shares, to distinguish real tendencies from noise."""
    (weekly_tally,) = Sources.read(spark, data_dir, [metric]).tallies(
        by=("seas", "team", "week")
    )
    return resample_weeks(weekly_tally, seed, resamples).drop("metric_type")


def frequent_looks(
    spark: SparkSession, data_dir: str, min_share: float = 0.0015
) -> DataFrame:
    """Return the most common combinations of formation, front, coverage and route on pass plays."""
    return common_looks(read_table(spark, data_dir, "charts"), min_share)
