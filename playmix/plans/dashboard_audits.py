"""Dashboard audits: requests that return empty charts, and the impact of duplicate rows on shares."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_set, count, expr, struct, when

from playmix.catalog import CHARTED_METRICS, PBP_METRICS, STORED_METRICS
from playmix.operators.joins import join_null_safe, union_all
from playmix.operators.shares import MATCHUP
from playmix.operators.tally import (
    Tally,
    assign_slots,
    metric_name,
    total_variation_distance,
)
from playmix.plans.corrections import latest_versions
from playmix.plans.metrics import Sources
from playmix.plans.plays import clean_charts, live_plays
from playmix.plans.trends import TEAM_WEEK_NOT_NULL, TEAM_WEEK_KEY
from playmix.plans.views import (
    TEAM_METRIC_KEY,
    normalize_requests,
    read_requested_metrics,
)
from playmix.sources.tables import read_tables


def explain_empty_charts(
    available_weeks: DataFrame, requests: DataFrame, teams: DataFrame
) -> DataFrame:
    """Return the requests that match no rows, each with the first ``reason`` that applies.

    ``available_weeks`` has at least one row for each week in which a team has shares of a metric.
    """
    weeks_by_team_metric = available_weeks.groupBy(*TEAM_METRIC_KEY).agg(
        collect_set("week").alias("weeks")
    )
    reason = (
        when(
            ~col("metric_type").isin([metric.name for metric in STORED_METRICS]),
            "metric_not_stored",
        )
        .when(col("week_lo") > col("week_hi"), "reversed_weeks")
        .when(col("weeks").isNull() & col("team_name").isNull(), "unknown_team")
        .when(col("weeks").isNull(), "no_plays_that_season")
        .when(
            expr("NOT exists(weeks, week -> week BETWEEN week_lo AND week_hi)"),
            "no_plays_those_weeks",
        )
    )
    enriched = normalize_requests(requests).join(
        teams.selectExpr("team_abbr AS team", "team_name"), "team", "left"
    )
    with_reason = join_null_safe(
        enriched, weeks_by_team_metric, TEAM_METRIC_KEY, "left"
    ).withColumn("reason", reason)
    return with_reason.filter("reason IS NOT NULL").select(
        "request_id", *TEAM_METRIC_KEY, "reason"
    )


def tally_deduplicated_plays(
    charts: DataFrame, plays: DataFrame, games: DataFrame, pbp: DataFrame
) -> list[Tally]:
    """Tally deduplicated plays by ``TEAM_WEEK_KEY``, using the latest charted versions and no play log weights."""
    latest_charts = latest_versions(charts).unionByName(
        charts.filter("pid IS NULL").distinct()
    )
    charted_sources = Sources(
        clean_charts(latest_charts),
        plays.limit(0),
        games.distinct(),
        pbp,
        CHARTED_METRICS,
    )
    slots = assign_slots(
        live_plays(pbp), PBP_METRICS, ["game_id", "play_id", *MATCHUP]
    ).distinct()
    return [
        *charted_sources.tallies(by=TEAM_WEEK_KEY),
        Tally.of(slots, PBP_METRICS, TEAM_WEEK_KEY),
    ]


def compare_tallies(published: Tally, once: Tally) -> DataFrame:
    """Compare the play counts and weekly mixes of two tallies keyed by ``TEAM_WEEK_KEY``, per metric and season."""
    join_keys = [*TEAM_WEEK_KEY, "metric"]
    deduplicated = once.mixes().select(
        *join_keys, struct("counts", "total").alias("once")
    )
    return (
        published.mixes()
        .filter(TEAM_WEEK_NOT_NULL)
        .join(deduplicated, join_keys, "left")
        .withColumn(
            "shift", total_variation_distance(struct("counts", "total"), col("once"))
        )
        .groupBy(metric_name(published.metrics).alias("metric_type"), "seas")
        .agg(
            count("*").alias("team_weeks"),
            expr("count_if(NOT counts <=> once.counts) AS team_weeks_affected"),
            expr("sum(total) AS plays"),
            expr("sum(total - coalesce(once.total, 0)) AS extra_plays"),
            avg("shift").alias("mean_shift"),
            F.max("shift").alias("max_shift"),
        )
    )


def unanswered_requests(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Report why requests returned an empty chart: either the request is invalid or plays are missing.

    With ``store_dir``, requests are checked against the store, which may be stale. Otherwise the sources are used.
    """
    requests, teams = read_tables(spark, data_dir, "view_requests", "teams")
    if store_dir:
        available_weeks = read_requested_metrics(spark, data_dir, store_dir, requests)
    else:
        tallies = Sources.read(spark, data_dir).tallies(by=TEAM_WEEK_KEY)
        available_weeks = union_all(
            t.mixes().select(
                *TEAM_WEEK_KEY, metric_name(t.metrics).alias("metric_type")
            )
            for t in tallies
        )
    return explain_empty_charts(available_weeks, requests, teams)


def repeat_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the published shares would change if repeated and re-charted plays were deduplicated."""
    published = Sources.read(spark, data_dir).tallies(by=TEAM_WEEK_KEY)
    deduplicated = tally_deduplicated_plays(
        *read_tables(spark, data_dir, "charts", "plays", "games", "pbp")
    )
    return union_all(map(compare_tallies, published, deduplicated))
