"""The feed change log in DuckDB SQL, derived from the state of every play after every run."""

from playmix.plans.ingest_sql import (
    CURRENT_PAGES,
    INGESTED_CHARTS,
    INGESTED_PARTICIPATION,
    INGESTED_PLAYS,
    PAGE_STATES,
    build_contiguous_pages_sql,
)

READ_PAGES = build_contiguous_pages_sql("run_id, feed, league, season")

RUNS = f"""
SELECT feed, league, season, run_id, bool_or(state = 'empty' AND start = 1000 * pages_read) AS complete
FROM (SELECT p.*, count(k.start) OVER (PARTITION BY p.feed, p.league, p.season, p.run_id) AS pages_read
      FROM ({PAGE_STATES}) p LEFT JOIN ({READ_PAGES}) k USING (run_id, feed, start))
GROUP BY ALL
"""


def build_changes_sql(feed: str, ingest_sql: str, fields: str) -> str:
    """Build one feed's change log query from the SQL that ingests its latest runs and its field names."""
    all_runs_sql = ingest_sql.replace(CURRENT_PAGES, READ_PAGES).replace(
        "EXCLUDE (run_id, feed)", ""
    )
    diff_exprs = (
        f"if(before.{name} IS DISTINCT FROM after.{name}, '{name}', NULL)"
        for name in sorted(fields.split())
    )
    return f"""
    WITH seen AS (SELECT league, season, run_id, gid, pid, struct_pack({", ".join(fields.split())}) AS record
                  FROM ({all_runs_sql}) WHERE gid IS NOT NULL AND pid IS NOT NULL
                  QUALIFY row_number() OVER (PARTITION BY league, season, run_id, gid, pid
                                             ORDER BY start DESC, position DESC) = 1),
    states AS (SELECT r.feed, r.league, r.season, r.run_id, p.gid, p.pid, s.record AS after,
                      lag(s.record) OVER (PARTITION BY r.league, r.season, p.gid, p.pid ORDER BY r.run_id) AS before
               FROM runs r
               JOIN (SELECT DISTINCT league, season, gid, pid FROM seen) p
                 ON p.league = r.league AND p.season IS NOT DISTINCT FROM r.season
               LEFT JOIN seen s ON s.league = r.league AND s.season IS NOT DISTINCT FROM r.season
                               AND s.run_id = r.run_id AND s.gid = p.gid AND s.pid = p.pid
               WHERE r.feed = '{feed}' AND (r.complete OR s.gid IS NOT NULL))
    SELECT * EXCLUDE (before, after),
           CASE WHEN before IS NULL THEN 'insert' WHEN after IS NULL THEN 'delete' ELSE 'update' END AS action,
           if(action = 'update', concat_ws(',', {", ".join(diff_exprs)}), NULL) AS changed_fields
    FROM states WHERE before IS DISTINCT FROM after
    """


CHANGE_LOG = f"""
WITH runs AS ({RUNS})
FROM ({build_changes_sql("charts", INGESTED_CHARTS, "off def type concept shell rte ttp ttpr pap qbp pru box qb_pos")})
UNION ALL FROM ({build_changes_sql("plays", INGESTED_PLAYS, "off def type qtr dwn ytg note")})
UNION ALL FROM ({
    build_changes_sql(
        "participation",
        INGESTED_PARTICIPATION,
        "offense_team offense_backs offense_ends defense_team defense_front_linemen defense_front_backers",
    )
})
"""
