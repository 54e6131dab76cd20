"""Season-level shares: league comparisons, team rankings and season-over-season changes.

The functions take *season counts*: one row per ``metric_type``, ``seas``, ``team`` and ``category`` with its
``plays`` and the team's ``total`` for that metric. Each window partition used to compute shares spans the categories
of one metric, so it holds at most 14 rows.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number, try_divide, when

from playmix.catalog import RUN_CONCEPTS, RUN_GAP
from playmix.operators.classify import Metric
from playmix.operators.joins import join_null_safe
from playmix.plans.metrics import Sources
from playmix.sources.tables import read_table

LEADERS = 5
LEADER_MIN_PLAYS = 50

ROLLUP_LEVELS = {
    "team": ["league", "division", "team"],
    "division": ["league", "division"],
    "league": ["league"],
    "all": [],
}


def season_counts(sources: Sources) -> DataFrame:
    """Aggregate season counts directly from plays, skipping the weekly aggregation."""
    return sources.categories(by=("seas", "team")).filter(
        "seas IS NOT NULL AND team IS NOT NULL"
    )


def compare_with_league(counts: DataFrame, teams: DataFrame) -> DataFrame:
    """Compute team and league category shares and their ratio. League columns are null for teams not in ``teams``."""
    enriched = counts.join(
        teams.selectExpr("team_abbr AS team", "league"), "team", "left"
    )
    league_keys = ["metric_type", "seas", "league"]
    share = F.sum("plays") / F.sum(F.sum("plays")).over(
        Window.partitionBy(*league_keys)
    )
    league_share = when(col("league").isNotNull(), share).alias("league_share")
    league_shares = enriched.groupBy(*league_keys, "category").agg(league_share)
    return join_null_safe(
        enriched, league_shares, [*league_keys, "category"], "left"
    ).selectExpr(
        "metric_type",
        "seas",
        "team",
        "category",
        "plays",
        "plays / total AS share",
        "league",
        "league_share",
        "plays / total / league_share AS vs_league",
    )


def top_teams(
    counts: DataFrame,
    teams: DataFrame,
    top_n: int = LEADERS,
    min_plays: int = LEADER_MIN_PLAYS,
) -> DataFrame:
    """Return the ``top_n`` teams by category share, among those in ``teams`` with at least ``min_plays`` in total."""
    eligible = (
        counts.filter(col("category").isNotNull() & (col("total") >= min_plays))
        .join(teams.selectExpr("team_abbr AS team"), "team", "left_semi")
        .withColumn("share", expr("plays / total"))
    )
    window = Window.partitionBy("metric_type", "seas", "category").orderBy(
        desc("share"), desc("total"), "team"
    )
    # Spark pushes the rank limit down into each task before the shuffle, so no task processes all teams.
    leaders = eligible.withColumn("place", row_number().over(window)).filter(
        col("place") <= top_n
    )
    return leaders.selectExpr(
        "metric_type",
        "seas",
        "category",
        "place",
        "team",
        "plays",
        "total AS total_plays",
        "share",
    )


def roll_up(counts: DataFrame, teams: DataFrame) -> DataFrame:
    """Aggregate one metric's season counts at each of the ``ROLLUP_LEVELS``."""
    enriched = counts.join(
        teams.selectExpr("team_abbr AS team", "league", "team_division AS division"),
        "team",
        "left",
    )
    dims = ["seas", "league", "division", "team"]
    level = """
        CASE WHEN grouping(team) = 0 THEN 'team'
             WHEN grouping(division) = 0 THEN 'division'
             WHEN grouping(league) = 0 THEN 'league'
             ELSE 'all' END AS level
    """
    return (
        enriched.groupingSets(
            [["seas", "category", *keys] for keys in ROLLUP_LEVELS.values()],
            *dims,
            "category"
        )
        .agg(expr(level), F.sum("plays").alias("plays"))
        .select("level", *dims, "category", "plays")
        .withColumn(
            "share",
            col("plays") / F.sum("plays").over(Window.partitionBy("level", *dims)),
        )
    )


def compare_with_last_season(counts: DataFrame) -> DataFrame:
    """Compare one metric's season counts with the previous season's, for teams with data in both."""
    team_season_window = Window.partitionBy("seas", "team")
    return (
        counts.selectExpr(
            "team",
            "category",
            "stack(2, seas, plays, 0L, seas + 1, 0L, plays) AS (seas, now, before)",
        )
        .groupBy("seas", "team", "category")
        .agg(F.sum("now").alias("plays"), F.sum("before").alias("prev_plays"))
        .withColumn(
            "share", try_divide("plays", F.sum("plays").over(team_season_window))
        )
        .withColumn(
            "prev_share",
            try_divide("prev_plays", F.sum("prev_plays").over(team_season_window)),
        )
        .filter("share IS NOT NULL AND prev_share IS NOT NULL")
    )


def season_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's play-weighted season share of every stored category, along with its league's share."""
    return compare_with_league(
        season_counts(Sources.read(spark, data_dir)),
        read_table(spark, data_dir, "teams"),
    )


def category_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five teams by season share of each category, across all leagues."""
    return top_teams(
        season_counts(Sources.read(spark, data_dir)),
        read_table(spark, data_dir, "teams"),
    )


def division_rollup(
    spark: SparkSession, data_dir: str, metric: Metric = RUN_GAP
) -> DataFrame:
    """Return one metric's season shares at team, division, league and overall level, in one drill-down table."""
    return roll_up(
        season_counts(Sources.read(spark, data_dir, [metric])),
        read_table(spark, data_dir, "teams"),
    )


def season_over_season(
    spark: SparkSession, data_dir: str, metric: Metric = RUN_CONCEPTS
) -> DataFrame:
    """Compare each team's shares with the previous season's, including categories used in only one of the two."""
    return compare_with_last_season(
        season_counts(Sources.read(spark, data_dir, [metric]))
    )
