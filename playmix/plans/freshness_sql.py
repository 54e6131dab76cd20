"""Chart freshness in DuckDB SQL, which recomputes each week for every day on which rows arrived."""

from playmix.plans.metrics_sql import STORED_SHARES


def utc_date(timestamp: str) -> str:
    """Return a SQL expression for the UTC date of a timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


# Shadow the source tables with CTEs that key each week by (week, day) and hold the rows that had arrived by that day.
DAILY_STORES = f"""
WITH all_pbp AS (SELECT *, {utc_date("loaded_at")} AS day FROM pbp), all_games AS (FROM games),
all_charts AS (SELECT *, {utc_date("charted_at")} AS day FROM charts),
all_plays AS (SELECT *, {utc_date("loaded_at")} AS day FROM plays),
public_days AS (SELECT DISTINCT season, week, day FROM all_pbp),
provider_days AS (SELECT DISTINCT seas, week, day
                  FROM (SELECT gid, day FROM all_charts UNION SELECT gid, day FROM all_plays)
                  JOIN all_games USING (gid)),
game_days AS (SELECT DISTINCT gid, day FROM all_games JOIN provider_days USING (seas, week))
FROM (WITH pbp AS (SELECT p.* REPLACE ({{week: p.week, day: d.day}} AS week)
                   FROM all_pbp p JOIN public_days d ON d.season = p.season AND d.week = p.week AND p.day <= d.day),
      charts AS (SELECT c.* REPLACE (concat(c.gid, ' ', d.day) AS gid)
                 FROM all_charts c JOIN game_days d ON d.gid = c.gid AND c.day <= d.day),
      plays AS (SELECT p.* REPLACE (concat(p.gid, ' ', d.day) AS gid)
                FROM all_plays p JOIN game_days d ON d.gid = p.gid AND p.day <= d.day),
      games AS (SELECT concat(gid, ' ', day) AS gid, seas, {{week: week, day: day}} AS week
                FROM all_games JOIN provider_days USING (seas, week))
      SELECT * REPLACE (s.week.week AS week), s.week.day AS day FROM ({STORED_SHARES}) s)
"""

CHART_FRESHNESS = f"""
WITH seen AS (SELECT request_id, week, opp, category, day, {{plays: plays, rate: rate}} AS figures,
                     {utc_date("requested_at")} AS asked,
                     arg_max(figures, day) FILTER (day < asked) OVER one_row AS served,
                     arg_max(figures, day) OVER one_row AS latest
              FROM (SELECT DISTINCT * FROM view_requests) r
              JOIN ({DAILY_STORES}) s
                ON s.metric_type = r.metric AND s.seas = r.season AND s.team = r.team
               AND s.week BETWEEN week_lo AND week_hi
              WINDOW one_row AS (PARTITION BY request_id, week, opp, category)),
compared AS (SELECT request_id, served, latest,
                    min(day) FILTER (day >= asked AND figures IS DISTINCT FROM served) AS differs_on
             FROM seen GROUP BY request_id, week, opp, category, served, latest)
SELECT request_id, count(served) AS served_rows, count(*) - count(served) AS added_rows,
       count(*) FILTER (served IS NOT NULL AND served <> latest) AS changed_rows,
       max(abs(latest.rate - coalesce(served.rate, 0))) AS max_shift, min(differs_on) AS outdated_on
FROM compared GROUP BY request_id
"""
