"""DuckDB SQL versions of the week-over-week reports, using direct joins between weeks."""

from playmix.plans.metrics_sql import (
    AIR_YARDS,
    NO_HUDDLE,
    RUN_VS_PASS,
    SHELL_COVERAGES,
    STORED_SHARES,
)

ROLLING_SHARES = f"""
WITH shares AS ({SHELL_COVERAGES}),
spans AS (SELECT w.*, s.week AS played_in, category, plays,
                 sum(plays) OVER span AS total, count(DISTINCT s.week) OVER span AS weeks_used
          FROM (SELECT DISTINCT seas, team, week FROM shares) w
          JOIN shares s ON s.seas = w.seas AND s.team = w.team AND s.week BETWEEN w.week - 3 AND w.week
          WINDOW span AS (PARTITION BY w.seas, w.team, w.week))
SELECT seas, team, week, category, sum(if(played_in = week, plays, 0))::BIGINT AS week_plays,
       sum(plays)::BIGINT AS window_plays, sum(plays) / max(total) AS rolling_share, max(weeks_used)::INT AS weeks_used
FROM spans GROUP BY seas, team, week, category
"""

MIX_SHIFTS = f"""
WITH mixes AS (SELECT metric_type, seas, team, week, category,
                      plays / sum(plays) OVER (PARTITION BY metric_type, seas, team, week) AS share
               FROM ({STORED_SHARES}) WHERE week IS NOT NULL),
steps AS (SELECT *, lag(week) OVER (PARTITION BY metric_type, seas, team ORDER BY week) AS prev_week
          FROM (SELECT DISTINCT metric_type, seas, team, week FROM mixes) QUALIFY prev_week IS NOT NULL)
SELECT metric_type, seas, team, week, prev_week, sum(abs(change)) / 2 AS shift
FROM (SELECT s.*, category, sum(if(m.week = s.week, share, -share)) AS change
      FROM steps s JOIN mixes m USING (metric_type, seas, team) WHERE m.week IN (s.week, prev_week) GROUP BY ALL)
GROUP BY ALL
"""


def share_of(metric: str, category: str) -> str:
    """Return a SQL aggregate expression for a category's share of the metric's plays."""
    return f"""sum(if(category = '{category}', plays, 0)) FILTER (metric_type = '{metric}')
               / sum(plays) FILTER (metric_type = '{metric}')"""


WIDE_PROFILES = f"""
SELECT seas, team, week, {share_of("Air Yards", "Behind LOS")} AS air_behind, {share_of("Air Yards", "1-5")} AS air_1_5,
       {share_of("Air Yards", "6-10")} AS air_6_10, {share_of("Air Yards", "11-15")} AS air_11_15,
       {share_of("Air Yards", "16-20")} AS air_16_20, {share_of("Air Yards", "21+")} AS air_21_plus,
       {share_of("Run vs Pass", "Designed Run")} AS designed_run, {share_of("Run vs Pass", "Dropback")} AS dropback,
       {share_of("No Huddle", "Yes")} AS no_huddle
FROM ({AIR_YARDS} UNION ALL {RUN_VS_PASS} UNION ALL {NO_HUDDLE}) WHERE team IS NOT NULL GROUP BY seas, team, week
"""

MATCHUP_PREVIEWS = f"""
WITH sides AS (SELECT game_id, season, week, 'home' AS side, home_team AS team, away_team AS opp FROM schedules
               UNION ALL SELECT game_id, season, week, 'away', away_team, home_team FROM schedules),
depths AS ({AIR_YARDS}),
history AS (SELECT s.*, category, plays AS thrown, 0 AS faced
            FROM sides s JOIN depths d ON d.seas = s.season AND d.team = s.team AND d.week < s.week
            UNION ALL
            SELECT s.*, category, 0, plays
            FROM sides s JOIN depths d ON d.seas = s.season AND d.opp = s.opp AND d.week < s.week)
SELECT game_id, side, category, team, opp, sum(thrown)::BIGINT AS off_plays, sum(faced)::BIGINT AS def_plays,
       off_plays / nullif(sum(off_plays) OVER (PARTITION BY game_id, side), 0) AS off_share,
       def_plays / nullif(sum(def_plays) OVER (PARTITION BY game_id, side), 0) AS def_share
FROM history GROUP BY game_id, side, category, team, opp
"""

EVENT_SHARES = """
SELECT user_id, date_trunc('week', ts)::DATE AS week_start, event_type AS category, count(*) AS event_count,
       count(*) / sum(count(*)) OVER (PARTITION BY user_id, week_start) AS rate
FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL AND event_type <> '' GROUP BY user_id, week_start, event_type
"""
