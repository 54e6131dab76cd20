"""DuckDB SQL versions of the team views, computed per request with window functions."""

from playmix.plans.metrics_sql import AIR_YARDS, STORED_SHARES


def with_rate_labels(query: str, per: str) -> str:
    """Return SQL that adds ``avg_rate``, ``total_rate`` and ``rate2``, partitioning by the slice key ``per``."""
    percent = "round_even(rate * 100, 0)::INT::TEXT"
    return f"""
    SELECT *, avg(rate) OVER (PARTITION BY {per}, category) AS avg_rate,
           sum(rate) OVER (PARTITION BY {per}, category) AS total_rate,
           lpad({percent}, (max(length({percent})) OVER (PARTITION BY {per}))::INT, ' ') || '%' AS rate2
    FROM ({query})
    """


TEAM_SCORES = """
SELECT DISTINCT game_id, team, season, week, home_team, home_score, away_team, away_score,
       CASE WHEN home_score = away_score OR home_score IS NULL OR away_score IS NULL THEN 'T'
            WHEN team = if(home_score > away_score, home_team, away_team) THEN 'W' ELSE 'L' END AS result,
       coalesce(home_score::TEXT, 'NA') || '-' || coalesce(away_score::TEXT, 'NA') AS score_text
FROM (SELECT *, unnest([home_team, away_team]) AS team FROM schedules)
"""

REQUEST_SLICES = with_rate_labels(
    f"""SELECT s.*, r.* EXCLUDE (team) FROM view_requests r JOIN ({STORED_SHARES}) s
        ON s.metric_type = r.metric AND s.seas = r.season AND s.team = r.team AND week BETWEEN week_lo AND week_hi""",
    per="request_id",
)

TEAM_VIEW = f"""
SELECT request_id, week, opp, category, game_id, plays, rate, avg_rate, rate2, teams.* EXCLUDE (team_abbr, league),
       home_team, home_score, away_team, away_score, result, score_text
FROM ({REQUEST_SLICES}) LEFT JOIN ({TEAM_SCORES}) USING (season, team, week) LEFT JOIN teams ON team = team_abbr
"""

OPENING_SLICE = f"""
SELECT * FROM ({AIR_YARDS}) WHERE team = 'NYG' AND seas = (SELECT max(season) FROM pbp) AND week BETWEEN 1 AND 18
"""
OPENING_VIEW = f"""
SELECT seas, week, opp, category, plays, rate, avg_rate, rate2, team_name,
       (row_number() OVER (ORDER BY round(avg_rate, 9), category NULLS LAST, week, opp NULLS LAST))::INT AS row_rank
FROM ({with_rate_labels(OPENING_SLICE, per="team")}) LEFT JOIN teams ON team = team_abbr
"""

MENU_SLICES = f"""
SELECT *, seas AS season FROM ({STORED_SHARES}) JOIN teams ON team = team_abbr
WHERE week BETWEEN 1 AND 18 AND metric_type NOT IN ('Field Position', 'Run vs Pass', 'Dropback Result', 'No Huddle')
"""
PUBLISHED_VIEWS = f"""
SELECT seas, team, opp, week, category, plays, rate, metric_type, game_id, avg_rate, rate2, team_name, result,
       score_text
FROM ({with_rate_labels(MENU_SLICES, per="metric_type, seas, team")}) LEFT JOIN ({TEAM_SCORES}) USING (season, team, week)
"""

CATEGORY_TOTALS = f"""
SELECT *,
       (row_number() OVER (request ORDER BY round(total_rate, 9) DESC, category NULLS LAST))::INT AS total_rank,
       (row_number() OVER (request ORDER BY round(avg_rate, 9), category NULLS LAST))::INT AS mean_rank
FROM (SELECT request_id, category, count(*) AS row_count, sum(rate) AS total_rate, avg(rate) AS avg_rate
      FROM ({REQUEST_SLICES}) GROUP BY request_id, category)
WINDOW request AS (PARTITION BY request_id)
"""
