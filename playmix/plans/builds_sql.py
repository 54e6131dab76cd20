"""DuckDB reference queries for the store builds."""

from playmix.plans.ingest_sql import CHART_RECORDS, GAME_RECORDS, PLAY_RECORDS
from playmix.plans.metrics_sql import STORED_SHARES

SHARES_FROM_FEEDS = f"""
WITH charts AS MATERIALIZED ({CHART_RECORDS}), plays AS MATERIALIZED ({PLAY_RECORDS}),
     games AS MATERIALIZED ({GAME_RECORDS})
SELECT * FROM ({STORED_SHARES})
"""

STORE_MANIFEST = f"""
SELECT metric_type, seas, replace(metric_type, ' ', '_') AS storage_name, count(*) AS row_count,
       sum(plays)::BIGINT AS plays, count(DISTINCT team) AS team_count, min(week) AS first_week, max(week) AS last_week
FROM ({STORED_SHARES}) GROUP BY metric_type, seas
"""
