"""DuckDB SQL for the data-quality reports."""

from playmix.plans.metrics_sql import (
    CONCEPT_LABEL,
    ROUTE_LABEL,
    SHELL_LABEL,
    STORED_SHARES,
)
from playmix.plans.plays_sql import (
    CHARTED_PLAYS,
    OFFENSE_PLAYS,
    parse_seconds,
    standard_code,
)

FANOUT_AUDIT = f"""
SELECT gid, count(*) AS chart_rows, count(*) - count(pid) AS null_pid_rows,
       count(DISTINCT pid) FILTER (copies > 1) AS repeated_keys, count(*) FILTER (NOT logged) AS unmatched_rows,
       (SELECT count(*) FROM games g WHERE g.gid = c.gid) AS game_rows, any_value(joined) AS joined_rows
FROM (SELECT *, count(*) OVER (PARTITION BY gid, pid) AS copies,
             EXISTS (FROM plays p WHERE p.gid = charts.gid AND p.pid IS NOT DISTINCT FROM charts.pid) AS logged
      FROM charts) c
JOIN (SELECT gid, count(*) AS joined FROM ({CHARTED_PLAYS}) GROUP BY gid) USING (gid)
GROUP BY c.gid
"""

FAILED_CHECKS = f"""
SELECT gid, pid, 'no_pid' AS reason FROM charts WHERE pid IS NULL
UNION ALL SELECT gid, pid, 'no_side' FROM charts WHERE coalesce(off, '') = '' OR coalesce(def, '') = ''
UNION ALL SELECT gid, pid, 'no_game' FROM charts ANTI JOIN (FROM games WHERE seas + week IS NOT NULL) USING (gid)
UNION ALL SELECT gid, pid, 'bad_time' FROM charts
          WHERE ttp <> '' AND {parse_seconds("ttp")} IS NULL OR ttpr <> '' AND {parse_seconds("ttpr")} IS NULL
UNION ALL SELECT gid, pid, 'bad_flag' FROM charts WHERE least(pap, qbp) < 0 OR greatest(pap, qbp) > 1
UNION ALL SELECT gid, pid, 'bad_count' FROM charts WHERE least(pru, box) < 0 OR greatest(pru, box) > 11
"""

FILTER_FUNNEL = """
SELECT season, week,
       CASE WHEN coalesce(isnan(epa), true) THEN 'no_epa' WHEN down IS NULL THEN 'no_down'
            WHEN pass::BIGINT + rush IS NULL THEN 'no_flag' WHEN pass = 1 AND rush = 1 THEN 'both'
            WHEN pass::BIGINT + rush <> 1 THEN 'neither' ELSE 'kept' END AS outcome,
       count(*) AS row_count, count(*) - count(DISTINCT (game_id, play_id)) AS repeat_count,
       count(*) / sum(count(*)) OVER (PARTITION BY season, week) AS share
FROM pbp GROUP BY season, week, outcome
"""

UNMAPPED_CODES = f"""
SELECT field, raw_value, count(*) AS row_count, count(DISTINCT gid) AS game_count
FROM (SELECT gid, 'concept' AS field, concept AS raw_value FROM charts
      WHERE {CONCEPT_LABEL} = 'Other' AND concept <> 'Kneel'
      UNION ALL SELECT gid, 'shell', shell FROM charts WHERE {SHELL_LABEL} = 'Other'
      UNION ALL SELECT gid, 'rte', rte FROM charts WHERE {ROUTE_LABEL} IS NULL
      UNION ALL SELECT gid, 'qb_pos', qb_pos FROM charts WHERE qb_pos NOT IN ('U', 'S', 'P'))
WHERE raw_value <> '' GROUP BY ALL
"""

SOURCE_COMPARISON = f"""
SELECT seas, week, team, coalesce(c.n, 0) AS charted_plays, coalesce(p.n, 0) AS pbp_plays,
       CASE WHEN p.n IS NULL THEN 'charts_only' WHEN c.n IS NULL THEN 'pbp_only'
            WHEN c.n = p.n THEN 'equal' ELSE 'different' END AS status
FROM (SELECT seas, week, {standard_code("off")} AS team, count(*) AS n
      FROM charts JOIN (SELECT DISTINCT * FROM games WHERE seas + week IS NOT NULL) USING (gid)
      WHERE type IN ('PASS', 'RUSH') AND off IS NOT NULL GROUP BY ALL) c
FULL JOIN (SELECT seas, week, team, count(*) AS n FROM ({OFFENSE_PLAYS}) GROUP BY ALL) p USING (seas, week, team)
"""

GAME_LOAD_STATUS = """
SELECT game_id, season, week, coalesce(loaded, 0) AS play_count, coalesce(late, 0) AS late_count,
       CASE WHEN season IS NULL THEN 'unscheduled'
            WHEN loaded IS NULL THEN if(coalesce(home_score, away_score) IS NULL, 'unplayed', 'missing')
            WHEN home_score IS NULL OR away_score IS NULL THEN 'no_result'
            ELSE if(late > 0, 'late', 'loaded') END AS status
FROM schedules
FULL JOIN (SELECT game_id, count(DISTINCT play_id) AS loaded,
                  count(DISTINCT play_id) FILTER (epoch_us(loaded_at) - epoch_us(kickoff_at) > 48 * 3600e6) AS late
           FROM pbp GROUP BY game_id) USING (game_id)
"""

PALETTE_GAPS = f"""
WITH used AS (SELECT metric_type, category, sum(plays)::BIGINT AS plays FROM ({STORED_SHARES})
              WHERE category IS NOT NULL GROUP BY ALL)
SELECT metric_type, category, 'no_color' AS problem, plays FROM used ANTI JOIN palette USING (category)
UNION ALL SELECT NULL, category, 'unused', 0 FROM palette ANTI JOIN used USING (category)
"""
