"""DuckDB SQL for personnel grouping and defensive front shares."""

from playmix.plans.ingest_sql import GAME_RECORDS, PARTICIPATION_RECORDS
from playmix.plans.metrics_sql import shares
from playmix.plans.plays_sql import standard_code

PARTICIPATION_PLAYS = f"""
SELECT seas, week, {standard_code("offense_team")} AS off, {standard_code("defense_team")} AS def,
       offense_backs || '-' || offense_ends AS package, defense_front_linemen || '-' || defense_front_backers AS front
FROM ({PARTICIPATION_RECORDS}) p LEFT JOIN ({GAME_RECORDS}) g ON p.gid IS NOT DISTINCT FROM g.gid
WHERE offense_team IS NOT NULL AND defense_team IS NOT NULL
"""
GROUPING_LABEL = "if(package IN ('1-0', '1-1', '1-2', '1-3', '2-1', '2-2'), replace(package, '-', ''), 'Other')"
FRONT_LABEL = "if(front IN ('2-4', '3-3', '3-4', '4-2', '4-3'), front, 'Other')"

PERSONNEL_SHARES = f"""
{shares(PARTICIPATION_PLAYS, "Personnel", "package IS NOT NULL", GROUPING_LABEL)}
UNION ALL {shares(PARTICIPATION_PLAYS, "Defensive Front", "front IS NOT NULL", FRONT_LABEL, team="def")}
"""
