"""DuckDB SQL for the counting steps."""

from playmix.plans.metrics_sql import CONCEPT_LABEL, DEPTH_LABEL, DROPBACK_LABEL
from playmix.plans.plays_sql import LIVE_PLAYS, SCRIMMAGE_PLAYS, standard_code

PBP_PLAY_COLUMNS = "game_id, play_id, seas, week, off, def"
CHARTED_PLAY_COLUMNS = "c.gid, c.pid, c.off, c.def, c.type"

RENAMED_PLAYS = f"SELECT {PBP_PLAY_COLUMNS} FROM ({LIVE_PLAYS})"
STANDARD_CODES = f"SELECT gid, pid, {standard_code('off')} AS off, {standard_code('def')} AS def, type FROM charts"
COUNTED_RUNS = f"""
SELECT {CHARTED_PLAY_COLUMNS}, concept FROM charts c WHERE off || def IS NOT NULL AND concept <> '' AND concept <> 'Kneel'
"""
CHARTED_RUNS_AND_PASSES = (
    f"SELECT {CHARTED_PLAY_COLUMNS} FROM charts c WHERE type = 'PASS' OR type = 'RUSH'"
)
PBP_RUNS_AND_PASSES = f"SELECT {PBP_PLAY_COLUMNS}, pass, rush FROM ({SCRIMMAGE_PLAYS})"
CHARTS_WITH_LOG = f"""
SELECT {CHARTED_PLAY_COLUMNS}, p.off AS off_y, p.def AS def_y, p.type AS type_y
FROM charts c LEFT JOIN plays p ON c.gid = p.gid AND c.pid IS NOT DISTINCT FROM p.pid
"""
CHARTS_WITH_WEEKS = f"SELECT {CHARTED_PLAY_COLUMNS}, seas, week FROM charts c LEFT JOIN games USING (gid)"
LABELLED_RUNS = f"""
SELECT gid, pid, 'Run Concepts' AS metric_type, {CONCEPT_LABEL} AS category
FROM charts WHERE concept <> '' AND concept <> 'Kneel'
"""
LABELLED_FLAGS = """
SELECT gid, pid, unnest(['Play Action', 'Pressure Allowed']) AS metric_type,
       unnest([if(pap = 1, 'Yes', 'No'), if(qbp = 1, 'Yes', 'No')]) AS category
FROM charts WHERE type = 'PASS'
"""
LABELLED_THROWS = f"""
SELECT {PBP_PLAY_COLUMNS}, 'Air Yards' AS metric_type, {DEPTH_LABEL} AS category
FROM ({LIVE_PLAYS}) WHERE pass = 1 AND air_yards IS NOT NULL
"""
LABELLED_DROPBACKS = f"""
SELECT {PBP_PLAY_COLUMNS}, 'Dropback Result' AS metric_type, {DROPBACK_LABEL} AS category FROM ({LIVE_PLAYS}) WHERE pass = 1
"""
THROW_COUNTS = f"SELECT * EXCLUDE (game_id, play_id), count(*) AS plays FROM ({LABELLED_THROWS}) GROUP BY ALL"
POOLED_THROW_SHARES = f"""
SELECT seas, week, off AS team, category, count(*) AS plays,
       count(*) / sum(count(*)) OVER (PARTITION BY seas, week, off) AS rate
FROM ({LABELLED_THROWS}) GROUP BY seas, week, off, category
"""
