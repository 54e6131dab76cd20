"""Build the four tables needed to render a stacked bar chart: segments, legend, footers and captions."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc_nulls_first,
    expr,
    row_number,
    when,
)

from playmix.catalog import STORED_METRICS
from playmix.concurrency import run_concurrently
from playmix.functions.display import (
    chart_subtitle,
    chart_title,
    export_file_name,
    label_size,
    percent_label,
    result_color,
)
from playmix.functions.sql_text import sql_literal
from playmix.operators.joins import join_null_safe
from playmix.plans.views import (
    BAR_KEY,
    RANK_DECIMALS,
    VIEW_KEY,
    join_to_requests,
    read_requested_metrics,
    read_slices,
    select_requested_slices,
    summarize_categories,
    with_games,
    with_team_details,
)
from playmix.sources.tables import read_tables
from playmix.workspace import materialize, new_scratch_path, write_table

ORDERED_METRICS = [metric for metric in STORED_METRICS if metric.ordered]
LAYER_KEY = [*VIEW_KEY, "week", "category"]


def fixed_rank() -> Column:
    """Rank a label among all ranges of its metric, highest first; null if the metric has no fixed order."""
    cases = []
    for metric in ORDERED_METRICS:
        labels_desc = ", ".join(
            sql_literal(label) for label in reversed(metric.labels) if label is not None
        )
        cases.append(
            f"WHEN {sql_literal(metric.name)} THEN array_position(array({labels_desc}), category)"
        )
    return expr(f"int(nullif(CASE metric_type {' '.join(cases)} END, 0))")


def weight_rank() -> Column:
    """Rank a category within its view by descending ``total_rate``. The null category gets a null rank."""
    is_null = col("category").isNull()
    window = Window.partitionBy(*VIEW_KEY).orderBy(
        is_null, F.round("total_rate", RANK_DECIMALS).desc(), "category"
    )
    return when(~is_null, row_number().over(window))


def with_category_rank(summary: DataFrame) -> DataFrame:
    """Add the legend order ``category_rank``: ranges keep their natural order, other categories rank by total rate."""
    return summary.withColumn("category_rank", coalesce(fixed_rank(), weight_rank()))


def with_fill(df: DataFrame, palette: DataFrame) -> DataFrame:
    """Add the ``fill`` color by exact match on category; null if the palette has no entry."""
    return df.join(palette.withColumnRenamed("color", "fill"), "category", "left")


def with_opponent_color(df: DataFrame, teams: DataFrame) -> DataFrame:
    """Add ``opp_color``; null if the opponent is not in ``teams``."""
    return df.join(
        teams.selectExpr("team_abbr AS opp", "team_color AS opp_color"), "opp", "left"
    )


def view_legends(slices: DataFrame, palette: DataFrame) -> DataFrame:
    """Return the category summary of each view, with ``category_rank`` and ``fill``."""
    return with_fill(with_category_rank(summarize_categories(slices)), palette)


def week_extents(slices: DataFrame) -> DataFrame:
    """Return the first and last week with data for each view."""
    return slices.groupBy(*VIEW_KEY).agg(
        F.min("week").alias("first_week"), F.max("week").alias("last_week")
    )


def stack_bars(slices: DataFrame, legends: DataFrame) -> DataFrame:
    """Add each segment's legend entry, and its ``bottom``, ``top`` and ``mid`` in its week's bar, with rank 1 on top.

    A category's segments in one bar form a *layer*. Only the layer totals are joined to the legend and sorted, so no
    task holds a whole bar. The running total sums plays rather than rates, so a bar ends at exactly 1.
    """
    bar_window = Window.partitionBy(*VIEW_KEY, "week").orderBy(
        desc_nulls_first("category_rank")
    )
    full_bar_window = bar_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    layer_totals = slices.groupBy(*LAYER_KEY).agg(F.sum("plays").alias("height"))
    layers = join_null_safe(layer_totals, legends, [*VIEW_KEY, "category"]).withColumns(
        {
            "base": F.sum("height").over(bar_window) - col("height"),
            "total": F.sum("height").over(full_bar_window),
        }
    )
    cumulative_plays = F.sum("plays").over(
        Window.partitionBy(*LAYER_KEY).orderBy(asc_nulls_last("opp"))
    )
    return (
        join_null_safe(slices.withColumn("rise", cumulative_plays), layers, LAYER_KEY)
        .withColumns(
            {
                "bottom": expr("(base + rise - plays) / total"),
                "top": expr("(base + rise) / total"),
            }
        )
        .withColumn("mid", expr("(bottom + top) / 2"))
        .drop("height", "base", "rise", "total")
    )


def with_label_size(slices: DataFrame) -> DataFrame:
    """Add ``label_size``, based on the requested week range rather than the weeks with data."""
    return slices.withColumn(
        "label_size", label_size(expr("bigint(week_hi) - week_lo"), col("rate"))
    )


def legend_table(legends: DataFrame, requests: DataFrame) -> DataFrame:
    """Return one row per request and category from the output of ``view_legends``."""
    return join_to_requests(legends, requests).select(
        "request_id", "category", "category_rank", "fill"
    )


def caption_table(
    slices: DataFrame, requests: DataFrame, teams: DataFrame
) -> DataFrame:
    """Return one caption row per request with a non-empty slice, including its view key."""
    metric = col("metric_type")
    first_week = col("first_week")
    last_week = col("last_week")
    return join_to_requests(
        with_team_details(week_extents(slices), teams), requests
    ).select(
        "request_id",
        *VIEW_KEY,
        first_week,
        last_week,
        chart_title(col("title"), col("team_name"), metric).alias("title"),
        chart_subtitle(col("seas"), first_week, last_week).alias("subtitle"),
        export_file_name(metric, col("team"), first_week, last_week).alias("file_name"),
        when(col("show_logos"), col("team_logo_espn")).alias("logo"),
    )


def footer_table(
    slices: DataFrame, requests: DataFrame, teams: DataFrame, schedules: DataFrame
) -> DataFrame:
    """Return one row per request, week, opponent and game. Fields hidden by the request's display flags are null."""
    bars = with_opponent_color(
        with_games(slices.select(*BAR_KEY).distinct(), schedules, requests), teams
    )
    result = when(col("show_scores"), col("result"))
    return join_to_requests(bars, requests).select(
        "request_id",
        "week",
        "opp",
        "game_id",
        when(~col("show_logos"), col("opp_color")).alias("opp_color"),
        result.alias("result"),
        when(col("show_scores"), col("score_text")).alias("score_text"),
        result_color(result).alias("result_color"),
    )


def segment_table(
    slices: DataFrame, legends: DataFrame, captions: DataFrame
) -> DataFrame:
    """Return one row per request and bar segment, using the output of ``view_legends`` and ``caption_table``."""
    label = percent_label(col("rate"), col("top_rate"))
    segments = with_label_size(stack_bars(slices, legends)).withColumn("rate2", label)
    data_cols = ["request_id", "week", "opp", "category", "plays", "rate", "rate2"]
    render_cols = [
        "category_rank",
        "fill",
        "bottom",
        "top",
        "mid",
        "label_size",
        "title",
        "subtitle",
    ]
    return join_to_requests(segments, captions).select(*data_cols, *render_cols)


def write_charts(
    shares: DataFrame,
    requests: DataFrame,
    teams: DataFrame,
    schedules: DataFrame,
    palette: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Write ``segments``, ``legend``, ``footers`` and ``captions`` under ``output_dir`` and return the segments."""
    slices = materialize(select_requested_slices(shares, requests), "slices")
    legends, captions, _ = run_concurrently(
        shares.sparkSession,
        lambda: materialize(view_legends(slices, palette), "legends"),
        lambda: write_table(
            caption_table(slices, requests, teams), f"{output_dir}/captions"
        ),
        lambda: write_table(
            footer_table(slices, requests, teams, schedules), f"{output_dir}/footers"
        ),
    )
    segments, _ = run_concurrently(
        shares.sparkSession,
        lambda: write_table(
            segment_table(slices, legends, captions), f"{output_dir}/segments"
        ),
        lambda: write_table(legend_table(legends, requests), f"{output_dir}/legend"),
    )
    return segments


def chart_legend(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the order and color of the categories in every requested chart."""
    requests, palette = read_tables(spark, data_dir, "view_requests", "palette")
    return legend_table(
        view_legends(read_slices(spark, data_dir, store_dir), palette), requests
    )


def chart_captions(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each requested chart's title, subtitle, export name and logo. Week ranges reflect the weeks with data."""
    requests, teams = read_tables(spark, data_dir, "view_requests", "teams")
    return caption_table(read_slices(spark, data_dir, store_dir), requests, teams).drop(
        *VIEW_KEY
    )


def chart_footers(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the opponent, result and score shown under each bar of every requested chart."""
    requests, teams, schedules = read_tables(
        spark, data_dir, "view_requests", "teams", "schedules"
    )
    return footer_table(
        read_slices(spark, data_dir, store_dir), requests, teams, schedules
    )


def chart_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Run the full dashboard job: read the metric store, write the four chart tables and return the segments."""
    requests, *lookup_tables = read_tables(
        spark, data_dir, "view_requests", "teams", "schedules", "palette"
    )
    shares = read_requested_metrics(spark, data_dir, store_dir, requests)
    return write_charts(
        shares,
        requests,
        *lookup_tables,
        output_dir or new_scratch_path(spark, "charts"),
    )
