"""Column expressions for chart text, font sizes and colours."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    format_string,
    length,
    lit,
    lpad,
    replace,
    rint,
    when,
)

# Colours of the game result shown under a bar.
WIN_COLOR = "#0072B2"
NO_WIN_COLOR = "#D55E00"

# Segment labels shrink as the number of bars grows: (max week span, scale factor), with a default for wider spans.
WEEK_SPAN_SCALE_FACTORS = ((5, 1.0), (10, 0.8), (15, 0.7))
DEFAULT_SPAN_SCALE_FACTOR = 0.6
# Larger segments get larger labels: (min rate, font size), with a minimum size for smaller segments.
LABEL_SIZES_BY_RATE = ((0.30, 5), (0.15, 4), (0.02, 3))
MIN_LABEL_SIZE = 2

# Format strings for the subtitle and the exported image's file name.
SUBTITLE_FORMAT = "%d  | Weeks %d - %d"
EXPORT_NAME_FORMAT = "%s_%s_Weeks_%d-%d.png"


def game_result(points_for: Column, points_against: Column) -> Column:
    """Return 'W' for a win, 'L' for a loss, or 'T' for a tie or a missing score."""
    return (
        when(points_for > points_against, "W")
        .when(points_for < points_against, "L")
        .otherwise("T")
    )


def score_text(home_score: Column, away_score: Column) -> Column:
    """Format the score with the home team first, such as '6-28' or 'NA-NA'."""
    return concat_ws(
        "-", *(coalesce(s.cast("string"), lit("NA")) for s in (home_score, away_score))
    )


def result_color(result: Column) -> Column:
    """Return the colour for a game result, or null if there is no game."""
    return when(result == "W", WIN_COLOR).when(result != "W", NO_WIN_COLOR)


def _format_percent(rate: Column) -> Column:
    # rint rounds half to even like bround, but avoids a per-row decimal conversion.
    return rint(rate * 100).cast("int").cast("string")


def percent_label(rate: Column, max_rate: Column) -> Column:
    """Format ``rate`` as a whole percentage, padded to the width of ``max_rate`` so that ' 5%' aligns with '45%'."""
    return concat(
        lpad(_format_percent(rate), length(_format_percent(max_rate)), " "), lit("%")
    )


def label_size(week_span: Column, rate: Column) -> Column:
    """Return the font size of a segment's label."""
    factors = [
        when(week_span <= max_span, factor)
        for max_span, factor in WEEK_SPAN_SCALE_FACTORS
    ]
    sizes = [when(rate >= min_rate, size) for min_rate, size in LABEL_SIZES_BY_RATE]
    return coalesce(*factors, lit(DEFAULT_SPAN_SCALE_FACTOR)) * coalesce(
        *sizes, lit(MIN_LABEL_SIZE)
    )


def chart_title(custom: Column, team_name: Column, metric: Column) -> Column:
    """Return the custom title if it is non-empty, otherwise the team name followed by the metric."""
    return when(custom != "", custom).otherwise(
        concat(coalesce(team_name, lit("")), lit(" "), metric)
    )


def chart_subtitle(season: Column, first_week: Column, last_week: Column) -> Column:
    """Format the chart subtitle, such as '2024  | Weeks 1 - 18'."""
    return format_string(SUBTITLE_FORMAT, season, first_week, last_week)


def export_file_name(
    metric: Column, team: Column, first_week: Column, last_week: Column
) -> Column:
    """Format the file name for a downloaded chart."""
    return format_string(EXPORT_NAME_FORMAT, metric, team, first_week, last_week)


def metric_table_name(metric: Column) -> Column:
    """Return a metric's table name: its display name with spaces replaced by underscores."""
    return replace(metric, lit(" "), lit("_"))
