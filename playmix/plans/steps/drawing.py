"""Steps that transform weekly shares into chart data.

Most return one result per distinct requested view. Shares are read from ``store_dir``, or computed if it is not set.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playmix.functions import display
from playmix.plans import charts, views
from playmix.plans.views import (
    VIEW_KEY,
    normalize_requests,
    read_slices,
    summarize_categories,
)
from playmix.sources.tables import read_table, read_tables
from playmix.workspace import materialize

ROW_KEY = [*VIEW_KEY, "week", "opp", "category"]
CATEGORY_KEY = [*VIEW_KEY, "category"]


def _read_row_keys(
    spark: SparkSession, data_dir: str, store_dir: str | None
) -> DataFrame:
    return read_slices(spark, data_dir, store_dir).select(*ROW_KEY)


def _read_category_summary(
    spark: SparkSession, data_dir: str, store_dir: str | None
) -> DataFrame:
    return summarize_categories(read_slices(spark, data_dir, store_dir))


def _read_labelled_slices(
    spark: SparkSession, data_dir: str, store_dir: str | None
) -> DataFrame:
    return views.label_slices(read_slices(spark, data_dir, store_dir))


def filter_team_weeks(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the share rows selected by each view."""
    return read_slices(spark, data_dir, store_dir).select(*ROW_KEY, "plays", "rate")


def filter_team_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the home and away games for each requested team and season."""
    requests = (
        read_table(spark, data_dir, "view_requests").select("team", "season").distinct()
    )
    return views.team_scores(spark, data_dir).join(
        requests, ["team", "season"], "left_semi"
    )


def lookup_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the team details for each request."""
    requests, teams = read_tables(spark, data_dir, "view_requests", "teams")
    return views.with_team_details(requests.select("request_id", "team"), teams)


def join_team_attributes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Join each selected share row to its team's details."""
    return views.with_team_details(
        _read_row_keys(spark, data_dir, store_dir), read_table(spark, data_dir, "teams")
    )


def join_scores(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Join each selected share row to every game its team played that week."""
    schedules, requests = read_tables(spark, data_dir, "schedules", "view_requests")
    return views.with_games(
        _read_row_keys(spark, data_dir, store_dir), schedules, requests
    )


def lookup_opponent_color(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Look up the opponent's colour for each selected share row."""
    return charts.with_opponent_color(
        _read_row_keys(spark, data_dir, store_dir), read_table(spark, data_dir, "teams")
    )


def lookup_category_color(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Look up the category's fill colour for each selected share row."""
    return charts.with_fill(
        _read_row_keys(spark, data_dir, store_dir),
        read_table(spark, data_dir, "palette"),
    )


def lookup_category_total(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each selected share row with the sum of its category's rates in the view."""
    return _read_labelled_slices(spark, data_dir, store_dir).select(
        *ROW_KEY, "total_rate"
    )


def category_avg_rate(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each selected share row with its category's mean rate in the view."""
    return _read_labelled_slices(spark, data_dir, store_dir).select(
        *ROW_KEY, "avg_rate"
    )


def percent_label(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the percentage label for each bar segment."""
    return _read_labelled_slices(spark, data_dir, store_dir).select(*ROW_KEY, "rate2")


def label_size(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the label font size for each bar segment."""
    return charts.with_label_size(read_slices(spark, data_dir, store_dir)).select(
        *ROW_KEY, "label_size"
    )


def sort_by_avg_rate(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rank the rows in each view by their category's mean rate, ascending."""
    return views.rank_rows(_read_labelled_slices(spark, data_dir, store_dir)).select(
        *ROW_KEY, "row_rank"
    )


def stack_offsets(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute the bottom, top and midpoint of each segment in its stacked bar."""
    slices = materialize(read_slices(spark, data_dir, store_dir), "slices")
    category_ranks = charts.with_category_rank(summarize_categories(slices))
    return charts.stack_bars(slices, category_ranks).select(
        *ROW_KEY, "bottom", "top", "mid"
    )


def category_total_rate(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Sum the weekly rates by view and category."""
    return _read_category_summary(spark, data_dir, store_dir).select(
        *CATEGORY_KEY, "total_rate"
    )


def sort_by_total_rate(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rank each view's categories by total rate, descending."""
    return views.rank_category_totals(
        _read_category_summary(spark, data_dir, store_dir)
    ).select(*CATEGORY_KEY, "total_rank")


def distinct_categories(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rank each view's distinct categories by first appearance in its sorted rows."""
    return views.rank_category_totals(
        _read_category_summary(spark, data_dir, store_dir)
    ).select(*CATEGORY_KEY, "mean_rank")


def order_fixed_levels(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each category's rank in its metric's fixed order, or null if the metric has none."""
    return _read_category_summary(spark, data_dir, store_dir).select(
        *CATEGORY_KEY, charts.fixed_rank().alias("fixed_rank")
    )


def order_by_weight(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rank each view's non-null categories by total rate."""
    return _read_category_summary(spark, data_dir, store_dir).select(
        *CATEGORY_KEY, charts.weight_rank().alias("weight_rank")
    )


def order_categories(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the legend order: the metric's fixed order if it has one, otherwise by weight."""
    return charts.with_category_rank(
        _read_category_summary(spark, data_dir, store_dir)
    ).select(*CATEGORY_KEY, "category_rank")


def week_extent(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the first and last week with data in each view."""
    return charts.week_extents(read_slices(spark, data_dir, store_dir))


def game_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's result in each game."""
    return views.team_scores(spark, data_dir).select("game_id", "team", "result")


def result_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the display colour for each team's result."""
    return game_result(spark, data_dir).withColumn(
        "result_color", display.result_color(col("result"))
    )


def score_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each game's score for display."""
    text = display.score_text(col("home_score"), col("away_score"))
    return read_table(spark, data_dir, "schedules").select(
        "game_id", text.alias("score_text")
    )


def view_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart title for each request, including requests with no data."""
    requests, teams = read_tables(spark, data_dir, "view_requests", "teams")
    enriched_requests = views.with_team_details(normalize_requests(requests), teams)
    title = display.chart_title(col("title"), col("team_name"), col("metric_type"))
    return enriched_requests.select("request_id", title.alias("title"))


def view_captions(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the subtitle and export file name for each request that has data."""
    return charts.chart_captions(spark, data_dir, store_dir).select(
        "request_id", "subtitle", "file_name"
    )
