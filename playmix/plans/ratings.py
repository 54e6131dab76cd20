"""Opponent-adjusted metrics. Each season is an independent graph, and all seasons are solved together."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, count, explode, expr, lit, when

from playmix.operators.components import connected_components
from playmix.operators.joins import with_group_totals
from playmix.operators.linear import solve
from playmix.plans.plays import pass_counts, scrimmage_plays
from playmix.sources.tables import read_table
from playmix.workspace import materialize

GUEST_TEAM_CODE = "OTH"

# Pseudo-counts for shrinkage towards 0: average plays for each team effect, and tied games for each rating.
PRIOR_PLAYS = 200
PRIOR_GAMES = 4
AVERAGE_RATING = 100


def _node_id(*parts: Column | str) -> Column:
    """Build a graph node ID. Only the last part is free text, so IDs cannot collide."""
    return concat_ws("/", *parts)


def adjust_pass_rates(pbp: DataFrame) -> DataFrame:
    """Fit ``pass = season mean + offence effect + defence effect`` by ridge regression.

    Plays are pre-aggregated by matchup; each matchup is one edge in the graph of the normal equations.
    """
    plays = scrimmage_plays(pbp).filter("off IS NOT NULL AND def IS NOT NULL")
    matchups = materialize(
        plays.groupBy("seas", "off", "def").agg(*pass_counts()), "team-pairs"
    )
    season_means = matchups.groupBy("seas").agg(
        expr("sum(dropbacks) / sum(plays) AS mean")
    )
    unpivot = "stack(2, 'off', off, 'def', def, 'def', def, 'off', off) AS (side, team, other_side, other_team)"
    sides = matchups.selectExpr("seas", "plays", "dropbacks", unpivot).withColumn(
        "node", _node_id("seas", "side", "team")
    )

    equations = (
        sides.join(season_means, "seas")
        .groupBy("node", "seas", "side", "team", "mean")
        .agg(
            F.sum("plays").alias("plays"),
            expr("sum(dropbacks) - mean * sum(plays) AS rhs"),
        )
        .withColumn("diagonal", col("plays") + PRIOR_PLAYS)
    )
    edges = sides.withColumns(
        {"other": _node_id("seas", "other_side", "other_team"), "weight": -col("plays")}
    )

    def sum_for_side(side: str, column: str) -> Column:
        return F.sum(when(col("side") == side, col(column)).otherwise(0))

    return (
        solve(equations, edges)
        .groupBy("seas", "team")
        .agg(
            *(
                sum_for_side(side, "plays").alias(f"{side}_plays")
                for side in ("off", "def")
            ),
            *(
                (F.max("mean") + sum_for_side(side, "value")).alias(f"adj_{side}_rate")
                for side in ("off", "def")
            ),
        )
    )


def _finished_games(schedules: DataFrame) -> DataFrame:
    return schedules.filter(
        "home_score IS NOT NULL AND away_score IS NOT NULL AND home_team <> away_team"
    )


def rate_teams(schedules: DataFrame) -> DataFrame:
    """Rate each team by its mean margin plus its opponents' mean rating, regularized by ``PRIOR_GAMES``."""
    margin = "bigint(home_score) - away_score"
    sides = _finished_games(schedules).selectExpr(
        "season",
        f"stack(2, home_team, away_team, {margin}, away_team, home_team, -({margin})) AS (team, opp, margin)",
    )
    sides = sides.withColumns(
        {"node": _node_id("season", "team"), "other": _node_id("season", "opp")}
    )
    equations = (
        sides.groupBy("node", "season", "team")
        .agg(count("*").alias("game_count"), F.sum("margin").alias("point_diff"))
        .withColumns(
            {"diagonal": col("game_count") + PRIOR_GAMES, "rhs": col("point_diff")}
        )
    )
    edges = sides.groupBy("node", "other").agg(count("*").alias("weight"))
    # Derive the sum of the opponents' values from each team's own equation to avoid another join.
    return solve(equations, edges).selectExpr(
        "season",
        "team",
        "game_count",
        "point_diff",
        f"{AVERAGE_RATING} + value AS rating",
        f"{AVERAGE_RATING} + (diagonal * value - rhs) / game_count AS opp_rating",
    )


def group_teams(schedules: DataFrame) -> DataFrame:
    """Assign each team to its connected component, identified by the component's smallest team code.

    The guest team code represents many teams, so it is excluded from the graph.
    """
    teams = schedules.select(
        "season", explode(array("home_team", "away_team")).alias("team")
    )
    nodes = (
        teams.filter(col("team") != GUEST_TEAM_CODE)
        .distinct()
        .withColumn("node", _node_id("season", "team"))
    )
    games = _finished_games(schedules).filter(
        ~lit(GUEST_TEAM_CODE).isin(col("home_team"), col("away_team"))
    )
    edges = games.select(
        _node_id("season", "home_team").alias("node"),
        _node_id("season", "away_team").alias("other"),
    )
    components = connected_components(nodes, edges)
    team_groups = with_group_totals(
        components, ["component"], group_id=F.min("team"), group_size=count("*")
    )
    return team_groups.select("season", "team", "group_id", "group_size")


def opponent_adjusted_pass_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each offence's pass rate and each defence's pass rate faced, adjusted for opponents."""
    return adjust_pass_rates(read_table(spark, data_dir, "pbp"))


def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate teams around 100 from score margins and strength of schedule, as context for shares and results."""
    return rate_teams(read_table(spark, data_dir, "schedules"))


def schedule_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the schedule graph's connected components. Shares and ratings are only comparable within a component."""
    return group_teams(read_table(spark, data_dir, "schedules"))
