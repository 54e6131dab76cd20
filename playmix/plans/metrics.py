"""Compute weekly shares of the catalogue's metrics across all teams and weeks."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playmix import catalog
from playmix.operators.classify import Metric
from playmix.operators.joins import join_null_safe, union_all
from playmix.operators.shares import MATCHUP, weekly_shares
from playmix.operators.tally import Tally, assign_slots
from playmix.plans.plays import (
    PLAY_KEY,
    in_gid_range,
    clean_charts,
    live_plays,
    repeated_plays,
    filter_charts_with_both_teams,
    weigh_by_games,
    with_play_log_weight,
)
from playmix.sources.schemas import TABLE_SCHEMAS
from playmix.sources.tables import empty_dataframe, read_table

GAME_SIDE = ("gid", "off", "def")


def tally_pbp(
    pbp: DataFrame, metrics: Sequence[Metric], by: Sequence[str] = MATCHUP
) -> Tally:
    """Count play-by-play metrics in one scan and one pre-aggregated shuffle."""
    return Tally.of(assign_slots(live_plays(pbp), metrics, MATCHUP), metrics, by)


def tally_charts(
    charts: DataFrame, duplicate_counts: DataFrame, metrics: Sequence[Metric]
) -> Tally:
    """Count charted metrics by ``GAME_SIDE`` over cleaned charts, as if they were joined to the play log.

    That join would only duplicate rows, so it is replaced by a weight from the log's ``repeated_plays``. This avoids
    fan-out on duplicate keys.
    """
    slots = assign_slots(
        filter_charts_with_both_teams(charts), metrics, [*PLAY_KEY, "off", "def"]
    )
    return Tally.of(
        with_play_log_weight(slots, duplicate_counts),
        metrics,
        GAME_SIDE,
        weight="log_rows",
    )


def aggregate_games_by_week(
    game_tally: Tally, games: DataFrame, by: Sequence[str] = MATCHUP
) -> Tally:
    """Roll up a ``GAME_SIDE`` tally to the seasons and weeks listed for each game in ``games``."""
    return game_tally.transform(weigh_by_games, games).regroup(by, weight="listings")


@dataclass(frozen=True)
class Sources:
    """A set of metrics and their four source tables. ``charts`` has normalized team codes and numeric times."""

    charts: DataFrame
    plays: DataFrame
    games: DataFrame
    pbp: DataFrame
    metrics: Sequence[Metric] = catalog.STORED_METRICS

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data_dir: str,
        metrics: Sequence[Metric] = catalog.STORED_METRICS,
    ) -> "Sources":
        """Read the source tables from ``data_dir``. Tables that no metric uses may be missing."""

        def read_if_needed(name: str) -> DataFrame:
            needed = any(metric.charted == (name != "pbp") for metric in metrics)
            return (
                read_table(spark, data_dir, name)
                if needed
                else empty_dataframe(spark, TABLE_SCHEMAS[name])
            )

        return cls(
            clean_charts(read_if_needed("charts")),
            read_if_needed("plays"),
            read_if_needed("games"),
            read_if_needed("pbp"),
            metrics,
        )

    def of_season(self, season: int) -> "Sources":
        """Filter the sources to one season. Provider plays have no season column, so they are filtered by game."""
        games = self.games.filter(col("seas") == season)
        pbp = self.pbp.filter(col("season") == season)
        if not any(metric.charted for metric in self.metrics):
            return replace(self, pbp=pbp)
        in_range = in_gid_range(games)
        gids = games.select("gid").distinct()
        charts, plays = (df.filter(in_range) for df in (self.charts, self.plays))
        charts, plays = (
            join_null_safe(df, gids, ["gid"], "left_semi") for df in (charts, plays)
        )
        return replace(self, charts=charts, plays=plays, games=games, pbp=pbp)

    def of_team(self, team: str) -> "Sources":
        """Filter out plays that cannot affect the given team's shares."""
        if any(metric.of_opponent for metric in self.metrics):
            return self
        charts = self.charts.filter((col("off") == team) | (col("def") == team))
        pbp = self.pbp.filter((col("posteam") == team) | (col("defteam") == team))
        return replace(self, charts=charts, pbp=pbp)

    def tallies(self, by: Sequence[str] = MATCHUP) -> list[Tally]:
        """Return one tally per source that the metrics need. Each table is scanned once."""
        tallies = []
        if charted_metrics := [metric for metric in self.metrics if metric.charted]:
            game_tally = tally_charts(
                self.charts, repeated_plays(self.plays), charted_metrics
            )
            tallies.append(aggregate_games_by_week(game_tally, self.games, by))
        if pbp_metrics := [metric for metric in self.metrics if not metric.charted]:
            tallies.append(tally_pbp(self.pbp, pbp_metrics, by))
        return tallies

    def shares(self) -> DataFrame:
        """Return ``plays`` and ``rate`` per metric, season, team, opponent, week and category."""
        return union_all(weekly_shares(tally) for tally in self.tallies())

    def categories(self, by: Sequence[str]) -> DataFrame:
        """Return ``plays`` per group, metric and category, with the group's ``total`` for the metric."""
        return union_all(tally.categories() for tally in self.tallies(by))


def metric_shares(spark: SparkSession, data_dir: str, metric: Metric) -> DataFrame:
    """Compute weekly shares for a single catalogue or custom metric."""
    return Sources.read(spark, data_dir, [metric]).shares()


def defense_faced_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly shares each defence faced by swapping sides in the ten stored play-by-play metrics."""
    return Sources.read(
        spark, data_dir, [metric.from_other_side() for metric in catalog.PBP_METRICS]
    ).shares()


def metric_run_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each offence's weekly shares by run-blocking scheme, excluding kneel-downs."""
    return metric_shares(spark, data_dir, catalog.RUN_CONCEPTS)


def metric_shell_coverages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each defence's weekly coverage shares, relative to the opposing offence's charted plays that week."""
    return metric_shares(spark, data_dir, catalog.SHELL_COVERAGES)


def metric_targeted_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each offence's weekly shares by targeted route. Unknown routes get a null category."""
    return metric_shares(spark, data_dir, catalog.TARGETED_ROUTES)


def metric_time_to_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each offence's weekly shares by time to pass, bucketed in seconds."""
    return metric_shares(spark, data_dir, catalog.TIME_TO_PASS)


def metric_time_to_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each offence's weekly shares by time until its quarterback was pressured, bucketed in seconds."""
    return metric_shares(spark, data_dir, catalog.TIME_TO_PRESSURE)


def metric_play_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each offence's weekly play-action shares. An unflagged pass counts as 'No'."""
    return metric_shares(spark, data_dir, catalog.PLAY_ACTION)


def metric_pressure_allowed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each offence's weekly shares of passes under pressure. An unflagged pass counts as 'No'."""
    return metric_shares(spark, data_dir, catalog.PRESSURE_ALLOWED)


def metric_pass_rushers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each defence's weekly shares by number of pass rushers."""
    return metric_shares(spark, data_dir, catalog.PASS_RUSHERS)


def metric_men_in_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each defence's weekly shares by number of defenders in the box on runs and passes."""
    return metric_shares(spark, data_dir, catalog.MEN_IN_BOX)


def metric_qb_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each offence's weekly shares by quarterback alignment: under center, shotgun or pistol."""
    return metric_shares(spark, data_dir, catalog.QB_POSITION)


def metric_air_yards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each offence's weekly shares by pass depth. Fractional yards between buckets get a null category."""
    return metric_shares(spark, data_dir, catalog.AIR_YARDS)


def metric_downs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each offence's weekly shares by down."""
    return metric_shares(spark, data_dir, catalog.DOWNS)


def metric_yards_to_go(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each offence's weekly shares by yards to go, in four buckets."""
    return metric_shares(spark, data_dir, catalog.YARDS_TO_GO)


def metric_run_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each offence's weekly shares by run side and gap. Runs missing either count as 'Middle'."""
    return metric_shares(spark, data_dir, catalog.RUN_GAP)


def metric_win_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each offence's weekly shares by pre-snap win probability, in 20% buckets."""
    return metric_shares(spark, data_dir, catalog.WIN_PROBABILITY)


def metric_yards_gained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each offence's weekly shares by yards gained or lost."""
    return metric_shares(spark, data_dir, catalog.YARDS_GAINED)


def metric_field_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each offence's weekly shares by field zone."""
    return metric_shares(spark, data_dir, catalog.FIELD_POSITION)


def metric_run_vs_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each offence's weekly shares of designed runs and dropbacks."""
    return metric_shares(spark, data_dir, catalog.RUN_VS_PASS)


def metric_dropback_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each offence's weekly shares by dropback result. Sack and interception flags take precedence."""
    return metric_shares(spark, data_dir, catalog.DROPBACK_RESULT)


def metric_no_huddle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each offence's weekly no-huddle shares."""
    return metric_shares(spark, data_dir, catalog.NO_HUDDLE)


def metric_distance_to_sticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly shares by yards to go in five buckets, one for exactly ten yards. This metric is not stored."""
    return metric_shares(spark, data_dir, catalog.DISTANCE_TO_STICKS)
