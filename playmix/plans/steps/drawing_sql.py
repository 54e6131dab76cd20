"""DuckDB SQL for the drawing steps, deduplicated to the first request for each view."""

from playmix.plans.charts_sql import (
    CAPTIONS,
    CATEGORY_RANKS,
    LABEL_SIZE,
    RESULT_COLOR,
    SEGMENTS,
    TITLE,
)
from playmix.plans.views_sql import REQUEST_SLICES, TEAM_SCORES


def select_per_view(columns: str, source: str) -> str:
    """Return SQL selecting ``columns`` once per distinct view. ``source`` must have a ``request_id`` column."""
    return f"""
    SELECT * EXCLUDE (request_id)
    FROM (SELECT metric AS metric_type, season AS seas, team, week_lo, week_hi, min(request_id) AS request_id
          FROM view_requests GROUP BY ALL)
    JOIN (SELECT request_id, {columns} FROM {source}) USING (request_id)
    """


def select_per_row(columns: str, join_clause: str = "") -> str:
    """Return SQL selecting ``columns`` for every share row in each view."""
    return select_per_view(
        f"week, opp, category, {columns}", f"({REQUEST_SLICES}) {join_clause}"
    )


def select_per_category(column: str) -> str:
    """Return SQL selecting ``column`` for every category in each view."""
    return select_per_view(f"category, {column}", f"({CATEGORY_RANKS})")


TEAM_DETAILS = "teams.* EXCLUDE (team_abbr, league)"

SELECTED_ROWS = select_per_row("plays, rate")
ROWS_WITH_TEAM = select_per_row(TEAM_DETAILS, "LEFT JOIN teams ON team = team_abbr")
ROWS_WITH_GAMES = select_per_row(
    "game_id, home_team, home_score, away_team, away_score, result, score_text",
    f"LEFT JOIN ({TEAM_SCORES}) USING (season, team, week)",
)
OPPONENT_COLORS = select_per_row(
    "team_color AS opp_color", "LEFT JOIN teams ON opp = team_abbr"
)
ROW_FILLS = select_per_row("color AS fill", "LEFT JOIN palette USING (category)")
ROW_TOTALS = select_per_row("total_rate")
ROW_MEANS = select_per_row("avg_rate")
PERCENT_LABELS = select_per_row("rate2")
LABEL_SIZES = select_per_row(f"{LABEL_SIZE} AS label_size")
ROW_RANKS = select_per_row(
    """(row_number() OVER (PARTITION BY request_id
                           ORDER BY round(avg_rate, 9), category NULLS LAST, week, opp NULLS LAST))::INT AS row_rank"""
)
STACK_OFFSETS = select_per_view(
    "week, opp, category, bottom, top, mid", f"({SEGMENTS})"
)

TOTAL_RATES = select_per_category("total_rate")
TOTAL_RANKS = select_per_category("total_rank")
MEAN_RANKS = select_per_category("mean_rank")
FIXED_RANKS = select_per_category("fixed_rank")
WEIGHT_RANKS = select_per_category("weight_rank")
LEGEND_RANKS = select_per_category("category_rank")
WEEK_EXTENTS = select_per_view("first_week, last_week", f"({CAPTIONS})")

REQUESTED_GAMES = (
    f"SELECT * FROM ({TEAM_SCORES}) SEMI JOIN view_requests USING (team, season)"
)
REQUESTED_TEAMS = f"SELECT request_id, team, {TEAM_DETAILS} FROM view_requests LEFT JOIN teams ON team = team_abbr"
RESULTS = f"SELECT game_id, team, result FROM ({TEAM_SCORES})"
RESULT_COLORS = f"SELECT *, {RESULT_COLOR} AS result_color FROM ({RESULTS})"
SCORE_TEXTS = f"SELECT DISTINCT game_id, score_text FROM ({TEAM_SCORES})"
TITLES = f"SELECT request_id, {TITLE} AS title FROM view_requests LEFT JOIN teams ON team = team_abbr"
SUBTITLES = f"SELECT request_id, subtitle, file_name FROM ({CAPTIONS})"
