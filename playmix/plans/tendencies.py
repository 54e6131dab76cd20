"""Offensive play-calling tendencies and efficiency by situation.

Shares use window functions over pre-aggregated counts, so each window partition has one row per label or label pair.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, when

from playmix.catalog import (
    AIR_YARDS,
    DOWNS,
    DROPBACK_RESULT,
    RUN_GAP,
    SHELL_COVERAGES,
    TARGETED_ROUTES,
    YARDS_TO_GO,
)
from playmix.functions.display import game_result
from playmix.operators.classify import Metric, label_plays
from playmix.operators.sequences import consecutive_pairs
from playmix.plans.metrics import Sources
from playmix.plans.plays import (
    PLAY_KEY,
    live_plays,
    offense_plays,
    pass_counts,
    repeated_plays,
    filter_charts_with_both_teams,
    weigh_by_games,
    with_play_log_weight,
)
from playmix.sources.tables import read_table, read_tables

SUBTOTAL = "All"
SUMMED_PASS_COUNTS = (
    "sum(plays) AS plays",
    "sum(dropbacks) AS dropbacks",
    "sum(dropbacks) / sum(plays) AS pass_rate",
)


def pass_rate_by_result(pbp: DataFrame, schedules: DataFrame) -> DataFrame:
    """Compute each offence's pass rate by ``venue`` and ``result`` for games with a final score."""
    game_counts = (
        offense_plays(pbp).groupBy("game_id", "seas", "team").agg(*pass_counts())
    )
    completed_games = schedules.select(
        "game_id", "home_team", "away_team", "home_score", "away_score"
    ).dropna()
    is_home = col("team") == col("home_team")
    home = col("home_score")
    away = col("away_score")
    return (
        game_counts.join(completed_games, "game_id")
        .filter("team IN (home_team, away_team)")
        .withColumn("venue", when(is_home, "home").otherwise("away"))
        .withColumn(
            "result",
            when(is_home, game_result(home, away)).otherwise(game_result(away, home)),
        )
        .groupBy("seas", "team", "venue", "result")
        .agg(count("*").alias("game_count"), *map(expr, SUMMED_PASS_COUNTS))
    )


def pass_rate_by_situation(pbp: DataFrame) -> DataFrame:
    """Compute each offence's pass rate by down and distance. Subtotal rows have 'All' in rolled-up columns."""
    situation_cols = [
        DOWNS.category().alias("down"),
        YARDS_TO_GO.category().alias("to_go"),
    ]
    # Pre-aggregate the plays because the grouping sets expand each input row into four.
    counts = (
        offense_plays(pbp).groupBy("seas", "team", *situation_cols).agg(*pass_counts())
    )
    grouping_sets = [
        ["seas", "team", *keys] for keys in (["down", "to_go"], ["down"], ["to_go"], [])
    ]
    label_exprs = [
        f"IF(grouping(down) = 1, '{SUBTOTAL}', down) AS down_label",
        f"IF(grouping(to_go) = 1, '{SUBTOTAL}', to_go) AS distance",
    ]
    subtotals = counts.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        *map(expr, [*label_exprs, *SUMMED_PASS_COUNTS])
    )
    return subtotals.drop("down", "to_go")


def crosstab_charted_metrics(
    sources: Sources, given: Metric, outcome: Metric
) -> DataFrame:
    """Compute the ``share`` of each ``outcome`` category within each ``given`` category, per offence and season.

    ``lift`` is that share divided by the outcome's share of all plays that pass both metrics' filters.
    """
    labelled = (
        filter_charts_with_both_teams(sources.charts)
        .filter(given.keep)
        .filter(outcome.keep)
        .select(
            *PLAY_KEY,
            col("off").alias("team"),
            given.category().alias("given"),
            outcome.category().alias("outcome"),
        )
    )
    weighted = with_play_log_weight(labelled, repeated_plays(sources.plays))
    game_counts = weighted.groupBy("gid", "team", "given", "outcome").agg(
        F.sum("log_rows").alias("plays")
    )
    with_season = weigh_by_games(game_counts, sources.games).filter("seas IS NOT NULL")
    counts = with_season.groupBy("seas", "team", "given", "outcome").agg(
        expr("sum(plays * listings) AS plays")
    )

    def sum_plays_by(*keys: str):
        return F.sum("plays").over(Window.partitionBy("seas", "team", *keys))

    share = col("plays") / sum_plays_by("given")
    lift = share / (sum_plays_by("outcome") / sum_plays_by())
    return counts.repartition("seas", "team").withColumns(
        {"share": share, "lift": lift}
    )


def efficiency_by_category(plays: DataFrame, metrics: Sequence[Metric]) -> DataFrame:
    """Compute mean expected points added (EPA), success rate and mean yards by offence, season and category."""
    labelled = label_plays(plays, metrics)
    return labelled.groupBy(
        "metric_type", "seas", col("off").alias("team"), "category"
    ).agg(
        count("*").alias("plays"),
        F.round(avg("epa"), 12).alias("mean_epa"),
        expr("count_if(epa > 0) / count(*) AS success_rate"),
        avg("yards_gained").alias("mean_yards"),
    )


def call_transitions(pbp: DataFrame) -> DataFrame:
    """Compute how often each play call follows a successful or failed run or dropback within a drive."""
    drive_plays = offense_plays(pbp).filter("drive IS NOT NULL")
    calls = drive_plays.selectExpr(
        "game_id",
        "drive",
        "team",
        "play_id",
        "seas",
        "rush = 1 AS is_run",
        "epa > 0 AS success",
    )
    pairs = consecutive_pairs(calls, ["game_id", "drive", "team"], "play_id")
    prev_state_cols = ["seas", "team", "prev_call", "prev_success"]
    return (
        pairs.selectExpr(
            "later.seas",
            "team",
            "IF(earlier.is_run, 'Designed Run', 'Dropback') AS prev_call",
            "earlier.success AS prev_success",
            "IF(later.is_run, 'Designed Run', 'Dropback') AS play_call",
        )
        .groupBy(*prev_state_cols, "play_call")
        .agg(count("*").alias("plays"))
        .withColumn(
            "share",
            col("plays") / F.sum("plays").over(Window.partitionBy(*prev_state_cols)),
        )
    )


def shares_by_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each offence's pass rate by venue (home or away) and game result."""
    return pass_rate_by_result(*read_tables(spark, data_dir, "pbp", "schedules"))


def situational_tendencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a scouting report of each offence's pass rate by down and distance, with subtotals."""
    return pass_rate_by_situation(read_table(spark, data_dir, "pbp"))


def routes_by_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each offence's targeted route shares by coverage, with the lift over its overall route shares."""
    metrics = SHELL_COVERAGES, TARGETED_ROUTES
    crosstab = crosstab_charted_metrics(
        Sources.read(spark, data_dir, metrics), *metrics
    )
    return crosstab.withColumnsRenamed({"given": "coverage", "outcome": "route"})


def epa_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each offence's efficiency in each category of pass depth, run gap and dropback result."""
    return efficiency_by_category(
        live_plays(read_table(spark, data_dir, "pbp")),
        [AIR_YARDS, RUN_GAP, DROPBACK_RESULT],
    )


def play_call_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each offence's next call after a successful or failed run or dropback, to assess predictability."""
    return call_transitions(read_table(spark, data_dir, "pbp"))
