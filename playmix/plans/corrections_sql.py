"""DuckDB reference query for the latest version of each charted play."""

LATEST_VERSIONS = """
SELECT * FROM charts WHERE pid IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY gid, pid
    ORDER BY charted_at DESC, off DESC NULLS LAST, def DESC NULLS LAST, type DESC NULLS LAST, concept DESC NULLS LAST,
             shell DESC NULLS LAST, rte DESC NULLS LAST, ttp DESC NULLS LAST, ttpr DESC NULLS LAST,
             pap DESC NULLS LAST, qbp DESC NULLS LAST, pru DESC NULLS LAST, box DESC NULLS LAST, qb_pos DESC NULLS LAST)
"""
