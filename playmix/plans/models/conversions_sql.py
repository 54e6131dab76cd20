"""Conversion probabilities in DuckDB SQL, evaluated per play without pre-aggregation."""

from playmix.plans.plays_sql import SCRIMMAGE_PLAYS


def build_down_odds_sql(down: int) -> str:
    """Build SQL for one down's conversion probabilities from the next down's CTE."""
    return f"""
    SELECT p.season, p.down, least(ydstogo, 20) AS distance, count(*) AS plays,
           avg(CASE WHEN interception = 1 THEN 0 WHEN yards_gained >= ydstogo THEN 1
                    ELSE coalesce(n.odds, 0) END) AS odds
    FROM ({SCRIMMAGE_PLAYS}) p
    LEFT JOIN down{down + 1} n ON n.season = p.season AND n.distance = least(ydstogo::BIGINT - yards_gained, 20)
    WHERE p.down = {down} AND ydstogo >= 1 AND yards_gained IS NOT NULL GROUP BY ALL
    """


CONVERSION_ODDS = f"""
WITH down5 AS (SELECT 0 AS season, 0 AS distance, 0::DOUBLE AS odds WHERE false),
     down4 AS ({build_down_odds_sql(4)}), down3 AS ({build_down_odds_sql(3)}), down2 AS ({build_down_odds_sql(2)}), down1 AS ({build_down_odds_sql(1)})
FROM down1 UNION ALL FROM down2 UNION ALL FROM down3 UNION ALL FROM down4
"""
