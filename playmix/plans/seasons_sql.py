"""DuckDB SQL for the season reports, aggregated from the weekly shares."""

from playmix.plans.metrics_sql import RUN_CONCEPTS, RUN_GAP, STORED_SHARES


def season_counts(shares_sql: str) -> str:
    """Return SQL for play counts by metric, season, team and category, with the ``total`` across categories."""
    return f"""
    SELECT metric_type, seas, team, category, sum(plays)::BIGINT AS plays,
           (sum(sum(plays)) OVER (PARTITION BY metric_type, seas, team))::BIGINT AS total
    FROM ({shares_sql}) WHERE seas IS NOT NULL AND team IS NOT NULL GROUP BY metric_type, seas, team, category
    """


SEASON_SHARES = f"""
SELECT metric_type, seas, team, category, plays, plays / total AS share, league,
       if(league IS NULL, NULL, sum(plays) OVER (PARTITION BY metric_type, seas, league, category)
                                / sum(plays) OVER (PARTITION BY metric_type, seas, league)) AS league_share,
       share / league_share AS vs_league
FROM ({season_counts(STORED_SHARES)}) LEFT JOIN teams ON team = team_abbr
"""

CATEGORY_LEADERS = f"""
SELECT metric_type, seas, category, team, plays, total AS total_plays, plays / total AS share,
       (row_number() OVER (PARTITION BY metric_type, seas, category
                           ORDER BY share DESC, total DESC, team))::INT AS place
FROM ({season_counts(STORED_SHARES)}) JOIN teams ON team = team_abbr
WHERE total >= 50 AND category IS NOT NULL QUALIFY place <= 5
"""

DIVISION_ROLLUP = f"""
SELECT *, plays / sum(plays) OVER (PARTITION BY level, seas, league, division, team) AS share
FROM (SELECT level, seas, if(level <> 'all', league, NULL) AS league,
             if(level IN ('team', 'division'), team_division, NULL) AS division, if(level = 'team', team, NULL) AS team,
             category, sum(plays)::BIGINT AS plays
      FROM (SELECT *, unnest(['team', 'division', 'league', 'all']) AS level
            FROM ({season_counts(RUN_GAP)}) LEFT JOIN teams ON team = team_abbr)
      GROUP BY ALL)
"""

SEASON_OVER_SEASON = f"""
WITH counts AS ({season_counts(RUN_CONCEPTS)}),
totals AS (SELECT DISTINCT seas, team, total FROM counts)
SELECT now.seas, now.team, category, sum(if(c.seas = now.seas, c.plays, 0))::BIGINT AS plays,
       sum(if(c.seas = prev.seas, c.plays, 0))::BIGINT AS prev_plays,
       sum(if(c.seas = now.seas, c.plays, 0)) / now.total AS share, prev_plays / prev.total AS prev_share
FROM totals now
JOIN totals prev ON prev.team = now.team AND prev.seas = now.seas - 1
JOIN counts c ON c.team = now.team AND c.seas IN (now.seas, prev.seas)
GROUP BY now.seas, now.team, category, now.total, prev.total
"""
