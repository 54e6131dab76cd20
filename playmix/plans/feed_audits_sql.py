"""The feed audits in DuckDB SQL."""

from playmix.plans.ingest_sql import CONTIGUOUS_PAGES, PAGE_STATES

PULL_REPORT = f"""
WITH landed AS ({PAGE_STATES}),
pulls AS (SELECT run_id, feed, count(k.records) AS pages_kept, coalesce(sum(k.records), 0)::BIGINT AS records_kept,
                 count(*) - pages_kept AS pages_ignored
          FROM landed LEFT JOIN ({CONTIGUOUS_PAGES}) k USING (run_id, feed, start) GROUP BY run_id, feed)
SELECT p.*, if(p.feed NOT IN ('charts', 'plays', 'participation') AND pages_kept = 1, 'unpaged',
               coalesce(bad.state, 'absent')) AS stop_reason,
       if(stop_reason IN ('empty', 'unpaged'), NULL, pages_kept * 1000) AS resume_start
FROM pulls p LEFT JOIN landed bad ON bad.run_id = p.run_id AND bad.feed = p.feed AND bad.start = pages_kept * 1000
"""

VALID_RECORDS = f"SELECT run_id, feed, start, unnest(items) AS item FROM ({PAGE_STATES}) WHERE state = 'good'"

SCHEMA_DRIFT = f"""
WITH shapes AS (SELECT run_id, feed, start, list_distinct(flatten(list(json_keys(item)))) AS fields
                FROM ({VALID_RECORDS}) GROUP BY ALL),
based AS (SELECT *, first(start) OVER pull AS base_start, first(fields) OVER pull AS base
          FROM shapes WINDOW pull AS (PARTITION BY run_id, feed ORDER BY start))
SELECT run_id, feed, start, field, base_start, if(field IN fields, 'added', 'dropped') AS change
FROM (SELECT *, unnest(fields || base) AS field FROM based)
WHERE (field IN fields) <> (field IN base)
"""

FIELD_PROFILE = f"""
WITH RECURSIVE tree AS (
    SELECT feed, NULL::TEXT AS path, item FROM ({VALID_RECORDS})
    UNION ALL
    SELECT feed, concat_ws('.', path, unnest(json_keys(item))), unnest(json_extract(item, '$.*'))
    FROM tree WHERE json_type(item) = 'OBJECT')
SELECT feed, path, count(*) FILTER (kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS number_values,
       count(*) FILTER (kind = 'VARCHAR') AS text_values, count(*) FILTER (kind = 'NULL') AS null_values,
       count(*) FILTER (kind IN ('BOOLEAN', 'ARRAY')) AS other_values
FROM (SELECT *, coalesce(json_type(item), 'NULL') AS kind FROM tree) WHERE kind <> 'OBJECT' GROUP BY ALL
"""
