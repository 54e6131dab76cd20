"""Game linkage between the two sources in DuckDB SQL, enumerating every candidate match."""

from playmix.plans.plays_sql import standard_code

GAME_LINKS = f"""
WITH sides AS (
         SELECT gid, least(a, b) AS team_a, greatest(a, b) AS team_b
         FROM (SELECT gid, {standard_code("off")} AS a, {standard_code("def")} AS b FROM plays)
         WHERE a <> '' AND b <> '' GROUP BY gid, team_a, team_b
         QUALIFY row_number() OVER (PARTITION BY gid ORDER BY count(*) DESC, team_a, team_b) = 1),
     options AS (
         SELECT DISTINCT gid, game_id FROM sides JOIN games g USING (gid)
         JOIN schedules s ON season = seas AND s.week = g.week
          AND [team_a, team_b] IN ([home_team, away_team], [away_team, home_team])),
     found AS (
         SELECT gid, count(*) AS n, if(n = 1 AND max(rivals) = 1, min(game_id), NULL) AS game_id
         FROM (SELECT *, count(*) OVER (PARTITION BY game_id) AS rivals FROM options) GROUP BY gid)
SELECT gid, team_a, team_b, coalesce(n, 0) AS candidates, game_id,
       CASE WHEN game_id IS NOT NULL THEN 'linked' WHEN n > 0 THEN 'ambiguous' ELSE 'unmatched' END AS status
FROM (SELECT gid FROM games UNION SELECT gid FROM plays) LEFT JOIN sides USING (gid) LEFT JOIN found USING (gid)
"""
