"""Estimate the probability that a series of downs ends in a first down."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from playmix.operators.joins import union_all
from playmix.plans.plays import scrimmage_plays
from playmix.sources.tables import read_table
from playmix.workspace import materialize

# Cap on yards to go; longer distances are too rare to estimate separately.
MAX_DISTANCE = 20


def conversion_odds(pbp: DataFrame) -> DataFrame:
    """Compute the first-down probability for each down and distance by backward induction from fourth down.

    Plays are aggregated to state transition counts (fewer than 2,000 per season) before the chained joins.
    """
    plays = scrimmage_plays(pbp).filter(
        "down BETWEEN 1 AND 4 AND ydstogo >= 1 AND yards_gained IS NOT NULL"
    )
    remaining_yards = (
        f"least(greatest(bigint(ydstogo) - yards_gained, 0), {MAX_DISTANCE})"
    )
    transitions = plays.selectExpr(
        "seas AS season",
        "down",
        f"least(ydstogo, {MAX_DISTANCE}) AS distance",
        f"IF(interception = 1, NULL, {remaining_yards}) AS remaining",
    )
    transitions = materialize(
        transitions.groupBy(*transitions.columns).count(), "moves"
    )

    odds = expr(
        "sum(count * IF(remaining = 0, 1, coalesce(onward_odds, 0))) / sum(count) AS odds"
    )
    next_down_odds = transitions.selectExpr(
        "season", "remaining", "0D AS onward_odds"
    ).limit(0)
    odds_by_down = []
    for down in (4, 3, 2, 1):
        outcomes = transitions.filter(col("down") == down).join(
            next_down_odds, ["season", "remaining"], "left"
        )
        odds_by_down.append(
            outcomes.groupBy("season", "down", "distance").agg(
                F.sum("count").alias("plays"), odds
            )
        )
        next_down_odds = odds_by_down[-1].selectExpr(
            "season", "distance AS remaining", "odds AS onward_odds"
        )
    return union_all(odds_by_down)


def series_conversion_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that a series ends in a first down, by season, down and distance."""
    return conversion_odds(read_table(spark, data_dir, "pbp"))
