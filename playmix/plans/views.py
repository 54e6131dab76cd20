"""Team views: a team's weekly shares of one metric over a range of weeks, with averages, labels and results.

A *view* is identified by the five ``VIEW_KEY`` columns, and its *slice* is the share rows it selects. Many requests
ask for the same view, so each distinct view is computed once and joined back to the requests at the end.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_last,
    avg,
    col,
    count,
    explode,
    isnull,
    lit,
    row_number,
    when,
)

from playmix.catalog import AIR_YARDS, MENU_METRICS, STORED_METRICS
from playmix.functions.display import game_result, percent_label, score_text
from playmix.operators.classify import Metric
from playmix.operators.joins import salted_inner_join, join_null_safe, salted_left_join
from playmix.operators.running import running_total
from playmix.operators.shares import SHARE_COLUMNS
from playmix.plans.metrics import Sources
from playmix.plans.plays import current_season
from playmix.sources.partitioned import PartitionedTable
from playmix.sources.schemas import SHARES_SCHEMA
from playmix.sources.store import MetricStore
from playmix.sources.tables import empty_dataframe, read_table, read_tables
from playmix.workspace import materialize, new_scratch_path

TEAM_METRIC_KEY = ["team", "metric_type", "seas"]
VIEW_KEY = [*TEAM_METRIC_KEY, "week_lo", "week_hi"]
BAR_KEY = [*VIEW_KEY, "week", "opp"]

# Defaults for the dashboard's initial view.
DEFAULT_METRIC = AIR_YARDS
DEFAULT_TEAM = "NYG"
REGULAR_SEASON = (1, 18)

TEAM_DETAILS = [
    "team_name",
    "team_color",
    "team_color2",
    "team_color3",
    "team_division",
    "team_logo_espn",
]
GAME_DETAILS = [
    "home_team",
    "home_score",
    "away_team",
    "away_score",
    "result",
    "score_text",
]
DISPLAY_COLUMNS = [
    "week",
    "opp",
    "category",
    "game_id",
    "plays",
    "rate",
    "avg_rate",
    "rate2",
    *TEAM_DETAILS,
    *GAME_DETAILS,
]

# Round aggregated rates to this precision before ranking, so floating-point summation order cannot change a rank.
RANK_DECIMALS = 9

REQUESTS_PER_SALT_BUCKET = 256
GAMES_PER_SALT_BUCKET = 256

PUBLISHED_VIEWS_SCHEMA = f"""
    {SHARES_SCHEMA}, game_id BIGINT, avg_rate DOUBLE, rate2 STRING, team_name STRING, result STRING, score_text STRING
"""


def games_by_team(schedules: DataFrame) -> DataFrame:
    """Return one row per game and participating team, with that team's ``result`` and the ``score_text``."""
    home_score = col("home_score")
    away_score = col("away_score")
    is_home = col("team") == col("home_team")
    is_away = col("team") == col("away_team")
    # Guest teams share one code, so it can be both home and away in a game. In that case, use the winning side.
    use_home_side = is_home & (~is_away | (home_score >= away_score))
    result = when(use_home_side, game_result(home_score, away_score)).otherwise(
        game_result(away_score, home_score)
    )
    return (
        schedules.withColumn(
            "team", explode(array_distinct(array("home_team", "away_team")))
        )
        .withColumns(
            {"result": result, "score_text": score_text(home_score, away_score)}
        )
        .select("game_id", "team", "season", "week", *GAME_DETAILS)
    )


def normalize_requests(requests: DataFrame) -> DataFrame:
    """Rename the dashboard request columns to match ``VIEW_KEY``."""
    return requests.withColumnsRenamed({"metric": "metric_type", "season": "seas"})


def select_requested_slices(shares: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the slice of each distinct requested view."""
    views = normalize_requests(requests).select(*VIEW_KEY).distinct()
    return shares.join(views, TEAM_METRIC_KEY).filter(
        "week BETWEEN week_lo AND week_hi"
    )


def join_to_requests(view_rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Join each request to the rows of its view. The join is salted to handle skew from popular views."""
    return salted_inner_join(
        view_rows,
        normalize_requests(requests),
        VIEW_KEY,
        "request_id",
        REQUESTS_PER_SALT_BUCKET,
    )


def slice_by_week_range(shares: DataFrame, weeks: tuple[int, int]) -> DataFrame:
    """Return the slices of every metric, season and team for an inclusive range of weeks."""
    week_lo, week_hi = weeks
    in_range = shares.filter(col("week").between(week_lo, week_hi))
    return in_range.withColumns({"week_lo": lit(week_lo), "week_hi": lit(week_hi)})


def summarize_categories(slices: DataFrame) -> DataFrame:
    """Aggregate by view and category: row count, unweighted sum and mean of rates, and the view-level ``top_rate``.

    Weeks in which a category is absent do not count as zeros. A metric has at most fourteen categories, so per-view
    window partitions of the result stay small even if the slice is very large.
    """
    view_window = Window.partitionBy(*VIEW_KEY)
    return slices.groupBy(*VIEW_KEY, "category").agg(
        count("*").alias("row_count"),
        F.sum("rate").alias("total_rate"),
        avg("rate").alias("avg_rate"),
        F.max(F.max("rate")).over(view_window).alias("top_rate"),
    )


def with_rate_labels(slices: DataFrame, summary: DataFrame) -> DataFrame:
    """Join each row to its category's aggregates in ``summary`` and add the percent label ``rate2``."""
    joined = join_null_safe(slices, summary, [*VIEW_KEY, "category"], "left")
    return joined.withColumn("rate2", percent_label(col("rate"), col("top_rate")))


def with_team_details(df: DataFrame, teams: DataFrame) -> DataFrame:
    """Add each team's name, colours, division and logo, or nulls if it is missing from ``teams``."""
    return df.join(
        teams.select(col("team_abbr").alias("team"), *TEAM_DETAILS), "team", "left"
    )


def with_games(
    df: DataFrame, schedules: DataFrame, requested_teams: DataFrame
) -> DataFrame:
    """Left join each row to its team's games that week, giving one row per game, or nulls if there are none.

    ``requested_teams`` must contain every ``team`` in ``df``, because other teams' games are filtered out first.
    The join is salted because the code shared by guest teams can match many games in one week.
    """
    games = join_null_safe(
        games_by_team(schedules),
        requested_teams.select("team").distinct(),
        ["team"],
        "left_semi",
    )
    games = games.withColumnRenamed("season", "seas")
    return salted_left_join(
        df, games, ["team", "seas", "week"], "game_id", GAMES_PER_SALT_BUCKET
    )


def label_slices(slices: DataFrame) -> DataFrame:
    """Add category aggregates and percent labels, materializing the slices first to avoid recomputing them."""
    slices = materialize(slices, "slices")
    return with_rate_labels(slices, summarize_categories(slices))


def build_request_views(
    shares: DataFrame, requests: DataFrame, teams: DataFrame, schedules: DataFrame
) -> DataFrame:
    """Build the requested views, with one row per request, slice row and game in that week."""
    view_rows = with_games(
        label_slices(select_requested_slices(shares, requests)), schedules, requests
    )
    return join_to_requests(with_team_details(view_rows, teams), requests).select(
        "request_id", *DISPLAY_COLUMNS
    )


def rank_category_totals(summary: DataFrame) -> DataFrame:
    """Rank each view's categories by descending total (``total_rank``) and by ascending mean (``mean_rank``)."""
    view_window = Window.partitionBy(*VIEW_KEY)
    tiebreaker = asc_nulls_last("category")
    return summary.withColumns(
        {
            "total_rank": row_number().over(
                view_window.orderBy(
                    F.round("total_rate", RANK_DECIMALS).desc(), tiebreaker
                )
            ),
            "mean_rank": row_number().over(
                view_window.orderBy(F.round("avg_rate", RANK_DECIMALS), tiebreaker)
            ),
        }
    )


def rank_rows(labelled_slices: DataFrame) -> DataFrame:
    """Add ``row_rank``, the row number within each view in ascending order of the category's average rate."""
    block_keys = [
        F.round("avg_rate", RANK_DECIMALS),
        isnull("category"),
        col("category"),
        col("week"),
    ]
    numbered = running_total(
        labelled_slices, VIEW_KEY, block_keys, [asc_nulls_last("opp")], lit(1)
    )
    return numbered.withColumn("row_rank", col("running").cast("int")).drop(
        "running", "total"
    )


def build_season_views(
    shares: DataFrame, teams: DataFrame, schedules: DataFrame
) -> DataFrame:
    """Build the regular-season view of every team in ``teams``, for each metric and season in ``shares``."""
    known_teams = teams.selectExpr("team_abbr AS team", "team_name")
    labelled_slices = label_slices(
        slice_by_week_range(shares, REGULAR_SEASON).join(known_teams, "team")
    )
    display_columns = [
        "game_id",
        "avg_rate",
        "rate2",
        "team_name",
        "result",
        "score_text",
    ]
    return with_games(labelled_slices, schedules, known_teams).select(
        *SHARE_COLUMNS, *display_columns
    )


def open_store(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    metrics: Sequence[Metric] = STORED_METRICS,
) -> MetricStore:
    """Open the store in ``store_dir`` if given, otherwise build a scratch store of ``metrics`` from ``data_dir``."""
    if store_dir:
        return MetricStore.existing(spark, store_dir)
    store = MetricStore(spark, new_scratch_path(spark, "store"))
    store.write_metrics(Sources.read(spark, data_dir, metrics).shares())
    return store


def read_requested_metrics(
    spark: SparkSession, data_dir: str, store_dir: str | None, requests: DataFrame
) -> DataFrame:
    """Read only the requested metrics from the store. Without ``store_dir``, build just those metrics first."""
    supported_requests = requests.filter(
        col("metric").isin([metric.name for metric in STORED_METRICS])
    )
    metric_names = [
        name for (name,) in supported_requests.select("metric").distinct().collect()
    ]
    if not metric_names and not store_dir:
        return empty_dataframe(spark, SHARES_SCHEMA)
    metrics = [metric for metric in STORED_METRICS if metric.name in metric_names]
    return open_store(spark, data_dir, store_dir, metrics).read_metrics(metric_names)


def read_slices(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the slice of every requested view, from the store if given, otherwise computed from the plays."""
    requests = read_table(spark, data_dir, "view_requests")
    if store_dir:
        return select_requested_slices(
            read_requested_metrics(spark, data_dir, store_dir, requests), requests
        )
    return select_requested_slices(Sources.read(spark, data_dir).shares(), requests)


def team_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's games with the result and score displayed under the chart bars."""
    return games_by_team(read_table(spark, data_dir, "schedules"))


def team_view(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build the views for all dashboard requests in one batch from the metric store."""
    requests, teams, schedules = read_tables(
        spark, data_dir, "view_requests", "teams", "schedules"
    )
    shares = read_requested_metrics(spark, data_dir, store_dir, requests)
    return build_request_views(shares, requests, teams, schedules)


def default_team_view(
    spark: SparkSession,
    data_dir: str,
    metric: Metric = DEFAULT_METRIC,
    team: str = DEFAULT_TEAM,
    season: int | None = None,
    weeks: tuple[int, int] = REGULAR_SEASON,
    store_dir: str | None = None,
) -> DataFrame:
    """Build one view with ranked rows, from the store if given or from the plays. Defaults to the initial view."""
    season = (
        current_season(read_table(spark, data_dir, "pbp")) if season is None else season
    )
    if season is None:
        shares = empty_dataframe(spark, SHARES_SCHEMA)
    elif store_dir:
        shares = MetricStore.existing(spark, store_dir).read_season(metric.name, season)
    else:
        shares = (
            Sources.read(spark, data_dir, [metric])
            .of_season(season)
            .of_team(team)
            .shares()
        )
    ranked = rank_rows(
        label_slices(slice_by_week_range(shares.filter(col("team") == team), weeks))
    )
    display_columns = [
        "seas",
        "week",
        "opp",
        "category",
        "plays",
        "rate",
        "avg_rate",
        "rate2",
        "team_name",
        "row_rank",
    ]
    return with_team_details(ranked, read_table(spark, data_dir, "teams")).select(
        *display_columns
    )


def serve_view(
    spark: SparkSession,
    data_dir: str,
    store_dir: str,
    metric: Metric = DEFAULT_METRIC,
    team: str = DEFAULT_TEAM,
    weeks: tuple[int, int] = REGULAR_SEASON,
    season: int | None = None,
) -> DataFrame:
    """Serve one dashboard request from the store, with team details and scores. Defaults to the latest season.

    Reads only the files for one metric and season, plus ``teams`` and ``schedules``, and writes nothing.
    """
    store = MetricStore.existing(spark, store_dir)
    teams, schedules = read_tables(spark, data_dir, "teams", "schedules")
    season = current_season(schedules) if season is None else season
    shares = (
        empty_dataframe(spark, SHARES_SCHEMA)
        if season is None
        else store.read_season(metric.name, season)
    )
    view_slice = slice_by_week_range(shares.filter(col("team") == team), weeks)
    team_games = schedules.filter(
        (col("season") == season) & lit(team).isin(col("home_team"), col("away_team"))
    )
    view_rows = with_games(
        with_rate_labels(view_slice, summarize_categories(view_slice)),
        team_games,
        view_slice,
    )
    return with_team_details(view_rows, teams).select("seas", *DISPLAY_COLUMNS)


def publish_team_views(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Precompute the regular-season views of every team in ``teams``, so serving one reads a single partition."""
    if store_dir:
        shares = MetricStore.existing(spark, store_dir).read_metrics(
            [metric.name for metric in MENU_METRICS]
        )
    else:
        shares = Sources.read(spark, data_dir, MENU_METRICS).shares()
    path = f"{output_dir or new_scratch_path(spark, 'published')}/team_views"
    table = PartitionedTable(
        spark, path, PUBLISHED_VIEWS_SCHEMA, ("metric_type", "seas")
    )
    table.overwrite(
        build_season_views(shares, *read_tables(spark, data_dir, "teams", "schedules"))
    )
    return table.read()


def category_totals(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each category's total and mean rate per request, with its rank by each."""
    requests = read_table(spark, data_dir, "view_requests")
    summary = summarize_categories(read_slices(spark, data_dir, store_dir))
    ranked = join_to_requests(rank_category_totals(summary), requests)
    return ranked.select(
        "request_id",
        "category",
        "row_count",
        "total_rate",
        "avg_rate",
        "total_rank",
        "mean_rank",
    )
