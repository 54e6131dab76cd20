"""Record linkage between the charting provider's games and plays and the public data. The sources share no IDs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    greatest,
    least,
    sort_array,
    struct,
    to_json,
    when,
)

from playmix.catalog import CHARTED_METRICS
from playmix.functions.cleaning import is_present, nan_as_null
from playmix.operators.alignment import align_sequences
from playmix.operators.joins import join_null_safe, with_group_totals
from playmix.plans.corrections import latest_versions
from playmix.plans.plays import (
    PLAY_KEY,
    clean_charts,
    filter_charts_with_both_teams,
    with_standard_team_codes,
)
from playmix.plans.tendencies import efficiency_by_category
from playmix.session import WIDE_ROW_CONF, set_conf_defaults
from playmix.sources.tables import read_tables
from playmix.workspace import materialize

FIXTURE_KEY = ["team_a", "team_b", "seas", "week"]


def match_games(plays: DataFrame, games: DataFrame, schedules: DataFrame) -> DataFrame:
    """Return each provider game with its teams, its number of schedule ``candidates`` and a ``game_id`` if unambiguous.

    Both sides are counted per fixture before the join, to avoid fan-out from the many games between guest teams.
    """
    game_teams = materialize(_most_frequent_team_pair(plays, games), "game-teams")
    provider = (
        games.select("gid", "seas", "week")
        .distinct()
        .join(game_teams.filter("team_a IS NOT NULL"), "gid")
    )
    scheduled = schedules.select(
        *_sort_team_pair("home_team", "away_team"),
        col("season").alias("seas"),
        "week",
        "game_id",
    )
    fixtures = scheduled.groupBy(*FIXTURE_KEY).agg(
        count("*").alias("games"), F.min("game_id").alias("game_id")
    )
    candidates = join_null_safe(
        with_group_totals(provider, FIXTURE_KEY, claimants=count("*")),
        fixtures,
        FIXTURE_KEY,
    )
    matches = candidates.groupBy("gid").agg(
        expr("sum(games) AS candidates"),
        expr("IF(sum(games * claimants) = 1, min(game_id), NULL) AS game_id"),
    )
    return game_teams.join(matches, "gid", "left").selectExpr(
        *game_teams.columns,
        "coalesce(candidates, 0) AS candidates",
        "IF(candidates IS NULL, 'unmatched', IF(game_id IS NULL, 'ambiguous', 'linked')) AS status",
        "game_id",
    )


def match_plays(plays: DataFrame, pbp: DataFrame, links: DataFrame) -> DataFrame:
    """Return each play with a ``pid`` in a linked game, along with its play-by-play match and outcome, if any.

    Two plays can match if they have the same offence, quarter, down and distance. Each game's plays are aligned in
    order to maximize the number of matches. Plays are deduplicated before the shuffle, so a task aligns only a few
    hundred at a time.
    """
    set_conf_defaults(plays.sparkSession, WIDE_ROW_CONF)
    links = materialize(
        links.filter("game_id IS NOT NULL").select("gid", "game_id"), "game-links"
    )
    play_log = with_standard_team_codes(plays.filter("pid IS NOT NULL"))
    versions = play_log.groupBy("gid", "pid").agg(
        collect_set(_situation_key("off", "qtr", "dwn", "ytg")).alias("fits")
    )
    provider = versions.groupBy("gid").agg(
        sort_array(collect_list(struct("pid", "fits"))).alias("provider")
    )

    situation = _situation_key("posteam", "qtr", "down", "ydstogo").alias("situation")
    play = struct("play_id", situation, nan_as_null("epa").alias("epa"), "yards_gained")
    public = pbp.groupBy("game_id").agg(sort_array(collect_set(play)).alias("public"))

    games = provider.join(links, "gid").join(public, "game_id", "left")
    aligned = games.withColumn(
        "places", align_sequences(col("provider.fits"), col("public.situation"))
    )
    pairs_expr = "inline(zip_with(provider.pid, places, (pid, place) -> struct(pid AS pid, get(public, place) AS partner)))"
    matches = aligned.selectExpr("gid", "game_id", pairs_expr)
    return matches.select(
        "gid",
        "pid",
        "game_id",
        "partner.play_id",
        "partner.epa",
        "partner.yards_gained",
    )


def _most_frequent_team_pair(plays: DataFrame, games: DataFrame) -> DataFrame:
    """Return every game in either table with its most frequent team pair, or nulls if no play has both teams."""
    pair = when(
        is_present("off") & is_present("def"), struct(*_sort_team_pair("off", "def"))
    )
    pairs = with_standard_team_codes(plays).select("gid", pair.alias("pair"))
    all_pairs = pairs.unionByName(games.select("gid"), allowMissingColumns=True).select(
        "gid", "pair.*"
    )
    most_frequent = expr(
        "min(IF(team_a IS NULL, NULL, struct(-count, team_a, team_b))) AS winner"
    )
    top_pairs = (
        all_pairs.groupBy(*all_pairs.columns).count().groupBy("gid").agg(most_frequent)
    )
    return top_pairs.select("gid", "winner.team_a", "winner.team_b")


def _sort_team_pair(team: str, other: str) -> list[Column]:
    return [least(team, other).alias("team_a"), greatest(team, other).alias("team_b")]


def _situation_key(*columns: str) -> Column:
    return to_json(array(*(col(column).cast("string") for column in columns)))


def link_source_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the provider's games to the schedule by teams and week. Each scheduled game is linked at most once."""
    return match_games(*read_tables(spark, data_dir, "plays", "games", "schedules"))


def link_source_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the provider's plays with the play-by-play so that charted schemes can be evaluated by outcome."""
    return match_plays(
        *read_tables(spark, data_dir, "plays", "pbp"),
        link_source_games(spark, data_dir),
    )


def scheme_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each offence's efficiency by its own charted schemes and by the coverages and fronts it faced.

    The charts have no outcomes and the play-by-play has no schemes, so only linked plays are included. Each play uses
    its latest charted version and the season of its scheduled game.
    """
    charts, schedules = read_tables(spark, data_dir, "charts", "schedules")
    seasons = schedules.selectExpr("game_id", "season AS seas")
    outcomes = (
        link_source_plays(spark, data_dir)
        .filter("epa IS NOT NULL")
        .join(seasons, "game_id")
    )
    charted = filter_charts_with_both_teams(clean_charts(latest_versions(charts)))
    return efficiency_by_category(charted.join(outcomes, PLAY_KEY), CHARTED_METRICS)
