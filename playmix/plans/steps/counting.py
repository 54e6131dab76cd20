"""Steps that transform raw plays into weekly shares."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playmix import catalog
from playmix.operators.classify import Metric, label_plays
from playmix.operators.shares import category_shares, weekly_shares
from playmix.plans.metrics import tally_pbp
from playmix.plans.plays import (
    PLAY_KEY,
    attach_games,
    attach_play_log,
    live_plays,
    scrimmage_plays,
    filter_charts_with_both_teams,
    with_standard_team_codes,
)
from playmix.sources.tables import read_table, read_tables

PBP_PLAY_COLUMNS = ["game_id", "play_id", "seas", "week", "off", "def"]
CHARTED_PLAY_COLUMNS = [*PLAY_KEY, "off", "def", "type"]


def _select_play_labels(
    plays: DataFrame, key: list[str], *metrics: Metric
) -> DataFrame:
    return label_plays(plays, metrics).select(*key, "metric_type", "category")


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live play-by-play rows using the column names common to both sources."""
    return live_plays(read_table(spark, data_dir, "pbp")).select(*PBP_PLAY_COLUMNS)


def normalize_team_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the provider's team codes in charted plays to the standard codes."""
    return with_standard_team_codes(read_table(spark, data_dir, "charts")).select(
        *CHARTED_PLAY_COLUMNS
    )


def filter_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to charted runs with both teams present and a non-empty concept, excluding kneel-downs."""
    runs = filter_charts_with_both_teams(read_table(spark, data_dir, "charts")).filter(
        catalog.RUN_CONCEPTS.keep
    )
    return runs.select(*CHARTED_PLAY_COLUMNS, "concept")


def filter_play_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to charted runs and passes, excluding kicks, conversion attempts and cancelled plays."""
    return (
        read_table(spark, data_dir, "charts")
        .filter(catalog.CHARTED_RUN_OR_PASS)
        .select(*CHARTED_PLAY_COLUMNS)
    )


def filter_scrimmage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to play-by-play rows flagged as either a run or a pass, but not both."""
    return scrimmage_plays(read_table(spark, data_dir, "pbp")).select(
        *PBP_PLAY_COLUMNS, "pass", "rush"
    )


def join_charts_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each charted play to all of its matching play log rows."""
    charts, plays = read_tables(spark, data_dir, "charts", "plays")
    return attach_play_log(charts.select(*CHARTED_PLAY_COLUMNS), plays)


def join_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each charted play to every season and week in which its game is listed."""
    charts, games = read_tables(spark, data_dir, "charts", "games")
    return attach_games(charts.select(*CHARTED_PLAY_COLUMNS), games)


def recode_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each charted run's concept to its category label."""
    return _select_play_labels(
        read_table(spark, data_dir, "charts"), PLAY_KEY, catalog.RUN_CONCEPTS
    )


def flag_to_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each charted pass's play action and pressure flags to 'Yes' or 'No'."""
    return _select_play_labels(
        read_table(spark, data_dir, "charts"),
        PLAY_KEY,
        catalog.PLAY_ACTION,
        catalog.PRESSURE_ALLOWED,
    )


def bucket_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each throw to an air yards bucket."""
    return _select_play_labels(
        live_plays(read_table(spark, data_dir, "pbp")),
        PBP_PLAY_COLUMNS,
        catalog.AIR_YARDS,
    )


def classify_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each dropback's outcome by the first flag that is set."""
    return _select_play_labels(
        live_plays(read_table(spark, data_dir, "pbp")),
        PBP_PLAY_COLUMNS,
        catalog.DROPBACK_RESULT,
    )


def category_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count throws by matchup and air yards bucket, before rates are computed."""
    return (
        tally_pbp(read_table(spark, data_dir, "pbp"), [catalog.AIR_YARDS])
        .categories()
        .drop("total")
    )


def tag_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shares in a single scan of the play-by-play, tagging each row with its metric's display name."""
    return weekly_shares(
        tally_pbp(read_table(spark, data_dir, "pbp"), catalog.PBP_METRICS)
    )


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each offence's weekly pass depth shares across all opponents, using the generic share operator."""
    throws = bucket_ranges(spark, data_dir).withColumn("team", col("off"))
    return category_shares(throws, ["seas", "week", "team"], "category")
