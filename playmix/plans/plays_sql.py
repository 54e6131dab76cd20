"""DuckDB SQL for the cleaned play tables. Joins are not pre-aggregated, so duplicate keys cause fan-out."""


def standard_code(column: str) -> str:
    """Return SQL that normalizes a provider's team code."""
    return f"""CASE {column} WHEN 'CLV' THEN 'CLE' WHEN 'BLT' THEN 'BAL' WHEN 'ARZ' THEN 'ARI' WHEN 'HST' THEN 'HOU'
               ELSE {column} END"""


def parse_seconds(column: str) -> str:
    """Return SQL that parses a plain decimal string as a double, yielding null for any other input."""
    return f"CASE WHEN regexp_full_match({column}, ' *[+-]?[0-9]+([.][0-9]+)? *') THEN trim({column})::DOUBLE END"


LIVE_PLAYS = """
SELECT * EXCLUDE (air_yards, wp), season AS seas, posteam AS off, defteam AS def,
       if(isnan(air_yards), NULL, air_yards) AS air_yards, if(isnan(wp), NULL, wp) AS wp
FROM pbp WHERE NOT isnan(epa) AND down IS NOT NULL
"""

SCRIMMAGE_PLAYS = f"SELECT * FROM ({LIVE_PLAYS}) WHERE pass::BIGINT + rush = 1"

OFFENSE_PLAYS = f"SELECT *, off AS team FROM ({SCRIMMAGE_PLAYS}) WHERE off IS NOT NULL"

CHARTED_PLAYS = f"""
SELECT c.gid, c.pid, g.seas, g.week, {standard_code("c.off")} AS off, {standard_code("c.def")} AS def, c.type,
       p.off AS off_y, p.def AS def_y, p.type AS type_y, concept, shell, rte,
       {parse_seconds("ttp")} AS ttp, {parse_seconds("ttpr")} AS ttpr, pap, qbp, pru, box, qb_pos
FROM charts c
LEFT JOIN plays p ON c.gid IS NOT DISTINCT FROM p.gid AND c.pid IS NOT DISTINCT FROM p.pid
LEFT JOIN games g ON c.gid IS NOT DISTINCT FROM g.gid
"""

SNAP_COUNTS = f"""
SELECT game_id, play_id, seas, week, off AS team, def AS opp, count(*) OVER (PARTITION BY seas, week, off) AS snaps
FROM ({SCRIMMAGE_PLAYS})
"""
