"""Ingestion in DuckDB SQL, traversing each download's pages sequentially."""

from playmix.plans.plays_sql import parse_seconds, standard_code

PAGE_STATES = """
SELECT *, len(items) AS records,
       CASE WHEN status IS DISTINCT FROM 200 THEN 'failed'
            WHEN items IS NULL OR len([item FOR item IN items IF json_type(item) = 'OBJECT']) < len(items)
            THEN 'malformed' WHEN len(items) = 0 THEN 'empty' ELSE 'good' END AS state
FROM (SELECT *, CASE WHEN json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]') END AS items
      FROM (SELECT DISTINCT run_id, feed, start, league, season, status, if(json_valid(body), body, NULL) AS document
            FROM feed_pages))
"""


def build_contiguous_pages_sql(key_columns: str) -> str:
    """Build SQL selecting the valid pages that are contiguous from page 0 within each ``key_columns`` group."""
    return f"""
    WITH RECURSIVE good AS (SELECT *, row({key_columns}) AS pull FROM ({PAGE_STATES}) WHERE state = 'good'),
    walk AS (SELECT * FROM good WHERE start = 0
             UNION ALL
             SELECT good.* FROM walk JOIN good ON good.pull IS NOT DISTINCT FROM walk.pull
             WHERE good.start = walk.start + 1000 AND good.feed IN ('charts', 'plays', 'participation'))
    SELECT * FROM walk
    """


CONTIGUOUS_PAGES = build_contiguous_pages_sql("run_id, feed")

CURRENT_PAGES = f"""
SELECT * FROM ({build_contiguous_pages_sql("run_id, feed, league, season")}) k
WHERE run_id = (SELECT max(run_id) FROM feed_pages p
                WHERE p.feed = k.feed AND p.league = k.league AND p.season IS NOT DISTINCT FROM k.season)
"""


def records(feed: str, fields: str) -> str:
    """Build SQL for a feed's records. ``fields`` lists JSON paths and types, e.g. 'gid BIGINT, offense.team TEXT'."""
    columns = [
        f"try_cast(item ->> '$.{path}' AS {data_type}) AS {path.replace('.', '_')}"
        for path, data_type in map(str.split, fields.split(","))
    ]
    return f"""
    SELECT run_id, feed, start, league, season, position, {", ".join(columns)}
    FROM (SELECT * EXCLUDE (items, document), unnest(items) AS item, generate_subscripts(items, 1)::INT AS position
          FROM ({CURRENT_PAGES}) WHERE feed = '{feed}')
    """


CHART_RECORDS = records(
    "charts",
    """gid BIGINT, pid BIGINT, off TEXT, def TEXT, type TEXT, concept TEXT, shell TEXT, rte TEXT, ttp TEXT, ttpr TEXT,
       pap INT, qbp INT, pru INT, box INT, qb_pos TEXT""",
)
PLAY_RECORDS = records(
    "plays",
    "gid BIGINT, pid BIGINT, off TEXT, def TEXT, type TEXT, qtr INT, dwn INT, ytg INT, note TEXT",
)
PARTICIPATION_RECORDS = records(
    "participation",
    """gid BIGINT, pid BIGINT, offense.team TEXT, offense.backs INT, offense.ends INT, defense.team TEXT,
       defense.front.linemen INT, defense.front.backers INT""",
)
GAME_RECORDS = records("games", "gid BIGINT, seas INT, week INT")
PLAYER_RECORDS = records(
    "players",
    """player_id BIGINT, name.first TEXT, name.last TEXT, team TEXT, pos TEXT, draft.year INT, draft.pick.round INT,
       draft.pick.number INT""",
)

INGESTED_CHARTS = f"""
SELECT * EXCLUDE (run_id, feed) REPLACE ({standard_code("off")} AS off, {standard_code("def")} AS def,
                                         {parse_seconds("ttp")} AS ttp, {parse_seconds("ttpr")} AS ttpr)
FROM ({CHART_RECORDS})
"""
INGESTED_PLAYS = f"SELECT * EXCLUDE (run_id, feed) FROM ({PLAY_RECORDS})"
INGESTED_PARTICIPATION = (
    f"SELECT * EXCLUDE (run_id, feed) FROM ({PARTICIPATION_RECORDS})"
)
INGESTED_GAMES = f"SELECT * EXCLUDE (run_id, feed, start) FROM ({GAME_RECORDS})"
INGESTED_PLAYERS = f"SELECT * EXCLUDE (feed, start, season) FROM ({PLAYER_RECORDS})"

RELOADED_PLAYS = """
SELECT gid, pid, nullif(off, 'NA') AS off, nullif(def, 'NA') AS def, nullif(type, 'NA') AS type, qtr, dwn, ytg,
       nullif(note, 'NA') AS note
FROM plays
"""
