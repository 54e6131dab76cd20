"""The dashboard audits in DuckDB SQL."""

from playmix.catalog import STORED_METRICS
from playmix.plans.corrections_sql import LATEST_VERSIONS
from playmix.plans.metrics_sql import STORED_SHARES
from playmix.plans.views_sql import REQUEST_SLICES

EMPTY_CHART_REQUESTS = f"""
SELECT request_id, team, metric AS metric_type, season AS seas,
       CASE WHEN metric NOT IN {tuple(metric.name for metric in STORED_METRICS)} THEN 'metric_not_stored'
            WHEN week_lo > week_hi THEN 'reversed_weeks'
            WHEN played THEN 'no_plays_those_weeks'
            WHEN team IN (SELECT team_abbr FROM teams) THEN 'no_plays_that_season' ELSE 'unknown_team' END AS reason
FROM view_requests
ANTI JOIN ({REQUEST_SLICES}) USING (request_id)
LEFT JOIN (SELECT DISTINCT metric_type AS metric, seas AS season, team, true AS played FROM ({STORED_SHARES}))
     USING (metric, season, team)
"""

DUPLICATE_IMPACT = f"""
WITH current_charts AS (FROM ({LATEST_VERSIONS}) UNION FROM charts WHERE pid IS NULL),
     no_plays AS (FROM plays LIMIT 0), single_games AS (SELECT DISTINCT * FROM games),
     single_pbp AS (SELECT DISTINCT * FROM pbp),
     once AS (WITH charts AS (FROM current_charts), plays AS (FROM no_plays), games AS (FROM single_games),
                   pbp AS (FROM single_pbp)
              FROM ({STORED_SHARES})),
     cells AS (SELECT metric_type, seas, team, week, category, sum(a) AS a, sum(b) AS b
               FROM (SELECT *, plays AS a, 0 AS b FROM ({STORED_SHARES}) UNION ALL SELECT *, 0, plays FROM once)
               WHERE seas IS NOT NULL AND team IS NOT NULL AND week IS NOT NULL GROUP BY ALL),
     weeks AS (SELECT metric_type, seas, sum(a) AS plays, sum(a - b) AS extra, sum(gap) / 2 AS shift
               FROM (SELECT *, abs(a / sum(a) OVER mix - b / nullif(sum(b) OVER mix, 0)) AS gap
                     FROM cells WINDOW mix AS (PARTITION BY metric_type, seas, team, week))
               GROUP BY metric_type, seas, team, week)
SELECT metric_type, seas, count(*) AS team_weeks, count(*) FILTER (extra > 0) AS team_weeks_affected,
       sum(plays)::BIGINT AS plays, sum(extra)::BIGINT AS extra_plays, avg(shift) AS mean_shift, max(shift) AS max_shift
FROM weeks GROUP BY metric_type, seas
"""
