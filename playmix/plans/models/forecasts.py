"""Forecast each offence's weekly dropback share using only data from earlier weeks."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, zeroifnull

from playmix.plans.plays import current_season, offense_plays, pass_counts
from playmix.sources.tables import read_table
from playmix.workspace import materialize

# A week with this many plays gets half the maximum weight. The weight halves again for each season back.
HALF_WEIGHT_PLAYS = 60
SEASON_DECAY = 0.5
# The all-team rate has the same weight as one such week. It defaults to 50% if there is no earlier season.
OVERALL_WEIGHT = 0.5
DEFAULT_PASS_RATE = 0.5


def forecast_pass_rates(pbp: DataFrame, season: int | None) -> DataFrame:
    """Return each offence's actual and forecast pass rate for every week of ``season``.

    The forecast is a weighted mean of the team's strictly earlier weeks and the all-team rate from earlier seasons.
    """
    plays = offense_plays(pbp.filter(col("season") <= season))
    team_weeks = materialize(
        plays.groupBy("seas", "week", "team").agg(*pass_counts()), "team-weeks"
    )
    overall_rate = coalesce(
        team_weeks.filter(col("seas") < season).agg(avg("pass_rate")).scalar(),
        lit(DEFAULT_PASS_RATE),
    )

    decay = F.pow(lit(SEASON_DECAY), lit(season) - col("seas"))
    weight = decay * col("plays") / (col("plays") + HALF_WEIGHT_PLAYS)
    history_window = (
        Window.partitionBy("team")
        .orderBy("seas", "week")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    weighted_sum = (
        zeroifnull(F.sum(weight * col("pass_rate")).over(history_window))
        + OVERALL_WEIGHT * overall_rate
    )
    total_weight = zeroifnull(F.sum(weight).over(history_window)) + OVERALL_WEIGHT
    return (
        team_weeks.withColumn("forecast_rate", weighted_sum / total_weight)
        .filter(col("seas") == season)
        .selectExpr(
            "seas", "week", "team", "plays", "pass_rate AS actual_rate", "forecast_rate"
        )
    )


def weekly_share_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offence's actual and forecast dropback share for every week of the current season."""
    pbp = read_table(spark, data_dir, "pbp")
    return forecast_pass_rates(pbp, current_season(pbp))
