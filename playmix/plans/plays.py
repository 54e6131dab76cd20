"""Cleaned plays from either source, with the shared column names ``seas``, ``week``, ``off`` and ``def``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from playmix.catalog import RUN_OR_PASS
from playmix.functions.cleaning import (
    hours_between,
    nan_as_null,
    parse_decimal,
    normalize_team_code,
)
from playmix.operators.joins import join_null_safe, with_group_totals
from playmix.operators.serials import find_duplicate_serials
from playmix.sources.tables import read_table, read_tables
from playmix.workspace import materialize

PLAY_KEY = ["gid", "pid"]
CHARTED_TIMES = ["ttp", "ttpr"]
CHARTED_COLUMNS = [
    "concept",
    "shell",
    "rte",
    "ttp",
    "ttpr",
    "pap",
    "qbp",
    "pru",
    "box",
    "qb_pos",
]
LATE_AFTER_HOURS = 48


def live_plays(pbp: DataFrame) -> DataFrame:
    """Return play-by-play rows with a down and EPA, which excludes timeouts, kickoffs and conversion attempts."""
    return (
        pbp.filter("epa IS NOT NULL AND NOT isnan(epa) AND down IS NOT NULL")
        .withColumns({column: nan_as_null(column) for column in ("air_yards", "wp")})
        .withColumnsRenamed({"season": "seas", "posteam": "off", "defteam": "def"})
    )


def scrimmage_plays(pbp: DataFrame) -> DataFrame:
    """Return live plays flagged as either a run or a pass, but not both."""
    return live_plays(pbp).filter(RUN_OR_PASS)


def offense_plays(pbp: DataFrame) -> DataFrame:
    """Return scrimmage plays with a non-null offence, renaming ``off`` to ``team``."""
    return (
        scrimmage_plays(pbp).filter("off IS NOT NULL").withColumnRenamed("off", "team")
    )


def pass_counts() -> list[Column]:
    """Return the ``plays``, ``dropbacks`` and ``pass_rate`` aggregate expressions for scrimmage plays."""
    plays = count("*")
    dropbacks = count_if(col("pass") == 1)
    return [
        plays.alias("plays"),
        dropbacks.alias("dropbacks"),
        (dropbacks / plays).alias("pass_rate"),
    ]


def is_late() -> Column:
    """Return a predicate for play-by-play rows that arrived too long after kickoff for their game's regular load."""
    return hours_between("kickoff_at", "loaded_at") > LATE_AFTER_HOURS


def current_season(frame: DataFrame) -> int | None:
    """Return the latest ``season`` in ``frame``, or None if there is none."""
    return frame.agg(F.max("season")).first()[0]


def in_gid_range(frame: DataFrame) -> Column:
    """Return a predicate matching the ``gid`` range of ``frame``. Unlike a join, it lets a scan skip whole files."""
    return col("gid").between(*frame.agg(F.min("gid"), F.max("gid")).first())


def with_standard_team_codes(frame: DataFrame) -> DataFrame:
    """Normalize the provider's team codes in ``off`` and ``def``."""
    return frame.withColumns(
        {side: normalize_team_code(side) for side in ("off", "def")}
    )


def clean_charts(charts: DataFrame) -> DataFrame:
    """Normalize team codes in charted plays and parse the timing columns as numbers."""
    return with_standard_team_codes(charts).withColumns(
        {name: parse_decimal(col(name)) for name in CHARTED_TIMES}
    )


def filter_charts_with_both_teams(charts: DataFrame) -> DataFrame:
    """Keep charted plays where both teams are non-null, as every charted metric requires."""
    return charts.filter("off IS NOT NULL AND def IS NOT NULL")


def attach_play_log(charts: DataFrame, plays: DataFrame) -> DataFrame:
    """Left join the play log to add ``off_y``, ``def_y`` and ``type_y``. Duplicate keys cause fan-out."""
    play_log = plays.selectExpr(
        *PLAY_KEY, "off AS off_y", "def AS def_y", "type AS type_y"
    )
    return join_null_safe(charts, play_log, PLAY_KEY, "left")


def attach_games(frame: DataFrame, games: DataFrame) -> DataFrame:
    """Left join ``games`` to add ``seas`` and ``week`` (null if unmatched). Duplicate games cause fan-out."""
    return join_null_safe(frame, games.select("gid", "seas", "week"), ["gid"], "left")


def repeated_plays(plays: DataFrame) -> DataFrame:
    """Return the play log's duplicate keys (about 1% of keys), with their row counts as ``log_rows``.

    The result is materialized before any join. If it is small enough to broadcast, the charted plays avoid a shuffle.
    """
    duplicate_keys = find_duplicate_serials(plays, ["gid"], "pid").withColumnRenamed(
        "rows", "log_rows"
    )
    return materialize(duplicate_keys, "repeated-plays")


def with_play_log_weight(charts: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
    """Add ``log_rows``, each row's fan-out factor in ``attach_play_log``, without duplicating any rows."""
    return join_null_safe(charts, duplicate_keys, PLAY_KEY, "left").fillna(
        {"log_rows": 1}
    )


def weigh_by_games(frame: DataFrame, games: DataFrame) -> DataFrame:
    """Join like ``attach_games``, but collapse a game's duplicates for the same week into a ``listings`` count."""
    game_counts = games.groupBy("gid", "seas", "week").agg(count("*").alias("listings"))
    return join_null_safe(frame, game_counts, ["gid"], "left").fillna({"listings": 1})


def charted_plays(charts: DataFrame, plays: DataFrame, games: DataFrame) -> DataFrame:
    """Join cleaned charted plays to the play log and games, returning one row per combination of matches."""
    joined = attach_games(attach_play_log(clean_charts(charts), plays), games)
    team_and_type_cols = ["off", "def", "type", "off_y", "def_y", "type_y"]
    return joined.select(
        *PLAY_KEY, "seas", "week", *team_and_type_cols, *CHARTED_COLUMNS
    )


def with_weekly_snaps(pbp: DataFrame) -> DataFrame:
    """Return every scrimmage play with ``snaps``, the number of plays its offence ran that week."""
    snaps = scrimmage_plays(pbp).selectExpr(
        "game_id", "play_id", "seas", "week", "off AS team", "def AS opp"
    )
    return with_group_totals(snaps, ["seas", "week", "team"], snaps=count("*"))


def prepare_charted_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned and joined table underlying the charted metrics, for play-level analysis."""
    return charted_plays(*read_tables(spark, data_dir, "charts", "plays", "games"))


def snap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each play with its offence's weekly snap count, the denominator of the weekly shares."""
    return with_weekly_snaps(read_table(spark, data_dir, "pbp"))
