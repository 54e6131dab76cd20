"""DuckDB reference query for the expected final output of the feed page stream."""

from playmix.plans.ingest_sql import CONTIGUOUS_PAGES

RELEASED_PAGES = f"""
SELECT run_id, feed, start, records,
       (sum(records) OVER (PARTITION BY run_id, feed ORDER BY start))::BIGINT AS records_so_far
FROM ({CONTIGUOUS_PAGES})
"""
