"""DuckDB SQL for schedule groups, using the transitive closure of the schedule graph."""

SCHEDULE_GROUPS = """
WITH RECURSIVE sides AS (
    SELECT season, unnest([home_team, away_team]) AS team, unnest([away_team, home_team]) AS opp,
           home_score IS NOT NULL AND away_score IS NOT NULL AS finished
    FROM schedules),
reach AS (
    SELECT season, team, team AS reached FROM sides WHERE team <> 'OTH'
    UNION
    SELECT r.season, r.team, s.opp FROM reach r JOIN sides s ON s.season = r.season AND s.team = r.reached
    WHERE finished AND s.opp <> 'OTH')
SELECT season, team, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY season, team
"""
