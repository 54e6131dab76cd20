"""DuckDB SQL for the read and write steps."""

from playmix.plans.ingest_sql import CURRENT_PAGES

PAGES_TO_READ = (
    f"SELECT run_id, feed, start, league, season, records FROM ({CURRENT_PAGES})"
)
PBP_ROWS = "SELECT * EXCLUDE (kickoff_at, loaded_at) FROM pbp"
SCHEDULE_ROWS = "SELECT * EXCLUDE (kickoff_at) FROM schedules"
TEAM_ROWS = "SELECT * EXCLUDE (league) FROM teams"
STORAGE_NAMES = "SELECT request_id, metric, replace(metric, ' ', '_') AS storage_name FROM view_requests"
