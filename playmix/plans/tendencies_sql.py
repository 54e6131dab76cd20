"""DuckDB SQL for the tendency reports."""

from playmix.plans.metrics_sql import (
    DEPTH_LABEL,
    DOWN_LABEL,
    DROPBACK_LABEL,
    GAP_LABEL,
    ROUTE_LABEL,
    SHELL_LABEL,
    PLAYS_WITH_BOTH_TEAMS,
    TO_GO_LABEL,
)
from playmix.plans.plays_sql import LIVE_PLAYS, OFFENSE_PLAYS

PASS_COUNTS = "count(*) AS plays, count(*) FILTER (pass = 1) AS dropbacks, avg((pass = 1)::INT) AS pass_rate"

PASS_RATE_BY_RESULT = f"""
SELECT seas, team, if(team = home_team, 'home', 'away') AS venue,
       CASE WHEN home_score = away_score THEN 'T' WHEN (team = home_team) = (home_score > away_score) THEN 'W'
            ELSE 'L' END AS result,
       count(DISTINCT game_id) AS game_count, {PASS_COUNTS}
FROM ({OFFENSE_PLAYS}) JOIN schedules USING (game_id)
WHERE team IN (home_team, away_team) AND home_score IS NOT NULL AND away_score IS NOT NULL GROUP BY ALL
"""

PASS_RATE_BY_SITUATION = f"""
SELECT seas, team, down_label, distance, {PASS_COUNTS}
FROM (SELECT *, unnest([{TO_GO_LABEL}, 'All']) AS distance
      FROM (SELECT *, unnest([{DOWN_LABEL}, 'All']) AS down_label FROM ({OFFENSE_PLAYS})))
GROUP BY ALL
"""

ROUTES_BY_COVERAGE = f"""
SELECT *, plays / sum(plays) OVER (PARTITION BY seas, team, coverage) AS share,
       share * sum(plays) OVER (PARTITION BY seas, team) / sum(plays) OVER (PARTITION BY seas, team, route) AS lift
FROM (SELECT seas, off AS team, {SHELL_LABEL} AS coverage, {ROUTE_LABEL} AS route, count(*) AS plays
      FROM ({PLAYS_WITH_BOTH_TEAMS}) WHERE seas IS NOT NULL AND shell <> '' AND rte <> '' GROUP BY ALL)
"""

EFFICIENCY_BY_CATEGORY = f"""
SELECT metric_type, seas, off AS team, category, count(*) AS plays, round(avg(epa), 12) AS mean_epa,
       avg((epa > 0)::INT) AS success_rate, avg(yards_gained) AS mean_yards
FROM (SELECT *, 'Air Yards' AS metric_type, {DEPTH_LABEL} AS category FROM ({LIVE_PLAYS})
      WHERE pass = 1 AND air_yards IS NOT NULL
      UNION ALL SELECT *, 'Run Gap', {GAP_LABEL} FROM ({LIVE_PLAYS}) WHERE rush = 1
      UNION ALL SELECT *, 'Dropback Result', {DROPBACK_LABEL} FROM ({LIVE_PLAYS}) WHERE pass = 1)
GROUP BY ALL
"""

CALL_TRANSITIONS = f"""
SELECT seas, team, prev_call, prev_success, play_call, count(*) AS plays,
       count(*) / sum(count(*)) OVER (PARTITION BY seas, team, prev_call, prev_success) AS share
FROM (SELECT *, lag(play_call) OVER possession AS prev_call, lag(epa > 0) OVER possession AS prev_success
      FROM (SELECT DISTINCT *, if(rush = 1, 'Designed Run', 'Dropback') AS play_call
            FROM ({OFFENSE_PLAYS}) WHERE drive IS NOT NULL)
      WINDOW possession AS (PARTITION BY game_id, drive, team ORDER BY play_id))
WHERE prev_call IS NOT NULL GROUP BY seas, team, prev_call, prev_success, play_call
"""
