"""DuckDB SQL for season phases, using an exhaustive search over all valid segmentations."""

from playmix.plans.metrics_sql import STORED_SHARES

SEASON_PHASES = f"""
WITH RECURSIVE counts AS (
    SELECT metric_type, seas, team, week, category, sum(plays) AS plays,
           dense_rank() OVER (ORDER BY metric_type, seas, team) AS series,
           dense_rank() OVER (PARTITION BY metric_type, seas, team ORDER BY week) AS place
    FROM ({STORED_SHARES}) WHERE seas IS NOT NULL AND team IS NOT NULL AND week IS NOT NULL
    GROUP BY metric_type, seas, team, week, category
), wholes AS (
    SELECT series, metric_type, seas, team, max(place) AS weeks, count(DISTINCT [category]) * ln(sum(plays)) AS penalty
    FROM counts GROUP BY ALL
), places AS (SELECT DISTINCT series, place, week FROM counts),
pooled AS (
    SELECT series, a.place AS first, b.place AS last, a.week AS first_week, b.week AS last_week, category,
           sum(plays) AS c, sum(sum(plays)) OVER (PARTITION BY series, a.place, b.place) AS n
    FROM places a JOIN places b USING (series) JOIN counts x USING (series) JOIN wholes USING (series)
    WHERE x.place BETWEEN a.place AND b.place AND b.place - a.place + 1 >= least(3, weeks)
    GROUP BY series, a.place, b.place, a.week, b.week, category
), phases AS (
    SELECT series, first, last, first_week, last_week, n, penalty + sum(2 * c * ln(n / c)) AS cost, max(c) AS most,
           first(category ORDER BY c DESC, category NULLS LAST) AS top_category
    FROM pooled JOIN wholes USING (series) GROUP BY series, first, last, first_week, last_week, n, penalty
), splits AS (
    SELECT series, [first] AS firsts, [last] AS lasts, cost FROM phases WHERE first = 1
    UNION ALL
    SELECT s.series, list_append(firsts, first), list_append(lasts, last), s.cost + p.cost
    FROM splits s JOIN phases p ON p.series = s.series AND p.first = s.lasts[-1] + 1
), tied AS (
    SELECT * FROM splits JOIN wholes USING (series) WHERE lasts[-1] = weeks
    QUALIFY cost <= min(cost) OVER (PARTITION BY series) + 0.000001
), chosen AS (SELECT * FROM tied QUALIFY row_number() OVER (PARTITION BY series ORDER BY len(firsts), firsts) = 1)
SELECT metric_type, seas, team, list_position(firsts, first)::INT AS phase, first_week, last_week, n::BIGINT AS plays,
       top_category, most / n AS top_share
FROM chosen JOIN phases USING (series) WHERE list_position(firsts, first) = list_position(lasts, last)
"""
