"""DuckDB reference queries for the expected final output of the play-level streams."""

from playmix.plans.plays_sql import OFFENSE_PLAYS, standard_code
from playmix.plans.tendencies_sql import PASS_COUNTS

GAME_TOTALS = f"""
SELECT game_id, team, {PASS_COUNTS}, coalesce(sum(yards_gained), 0)::BIGINT AS yards
FROM (SELECT DISTINCT * FROM ({OFFENSE_PLAYS})) GROUP BY game_id, team
"""

CHART_PLAY_PAIRS = f"""
SELECT c.gid, c.pid, {standard_code("c.off")} AS off, {standard_code("c.def")} AS def, c.type, p.type AS type_y,
       dwn, ytg
FROM charts c JOIN plays p ON c.gid = p.gid AND c.pid IS NOT DISTINCT FROM p.pid
WHERE abs(epoch_us(charted_at) - epoch_us(loaded_at)) <= 168 * 3600e6
"""
