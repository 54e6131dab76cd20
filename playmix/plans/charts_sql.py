"""DuckDB reference queries for the chart tables."""

from playmix.plans.views_sql import CATEGORY_TOTALS, REQUEST_SLICES, TEAM_SCORES

# Labels of the range-based metrics, in descending order.
FIXED_ORDER = """
CASE metric
WHEN 'Air Yards' THEN ['21+', '16-20', '11-15', '6-10', '1-5', 'Behind LOS']
WHEN 'Time to Pass' THEN ['Longer than 4s', '3.1s-4s', '2.1s-3s', '1.6s-2s', '1s-1.5s', 'Less than 1s']
WHEN 'Time to Pressure' THEN ['Longer than 4s', '3.1s-4s', '2.5s-3s', '2.1s-2.5s', '1.5s-2.0s', 'Less than 1.5s']
WHEN 'Pass Rushers' THEN ['7 or More', '6', '5', '4', '3 or Fewer']
WHEN 'Men in Box' THEN ['9 or More ', '8 ', '7 ', '6 ', '5 or Fewer ']
WHEN 'Yards to Go' THEN ['11+ yards', '8-10 yards', '4-7 yards', '1-3 yards']
WHEN 'Win Probability' THEN ['More than 80%', '60%-80%', '40%-60%', '20%-40%', 'Less than 20%']
WHEN 'Yards Gained'
THEN ['20+ yards ', '13-19 yards ', '9-12 yards ', '4-8 yards ', '1-3 yards ', 'No Gain ', 'Loss of yards '] END
"""

LABEL_SIZE = """
(CASE WHEN week_hi::BIGINT - week_lo > 15 THEN 0.6 WHEN week_hi::BIGINT - week_lo > 10 THEN 0.7
      WHEN week_hi::BIGINT - week_lo > 5 THEN 0.8 ELSE 1 END)::DOUBLE
* (2 + (rate >= 0.02)::INT + (rate >= 0.15)::INT + (rate >= 0.30)::INT)
"""
RESULT_COLOR = (
    "CASE WHEN result = 'W' THEN '#0072B2' WHEN result IN ('L', 'T') THEN '#D55E00' END"
)
TITLE = "if(length(title) > 0, title, coalesce(team_name, '') || ' ' || metric)"

CATEGORY_RANKS = f"""
SELECT *, list_position({FIXED_ORDER}, category)::INT AS fixed_rank,
       if(category IS NULL, NULL,
          row_number() OVER (PARTITION BY request_id, category IS NULL ORDER BY total_rank))::INT AS weight_rank,
       if({FIXED_ORDER} IS NULL, weight_rank, fixed_rank) AS category_rank
FROM ({CATEGORY_TOTALS}) JOIN view_requests USING (request_id)
"""

LEGEND = f"""
SELECT request_id, category, category_rank, color AS fill FROM ({CATEGORY_RANKS}) LEFT JOIN palette USING (category)
"""

CAPTIONS = f"""
SELECT request_id, first_week, last_week, {TITLE} AS title,
       season || '  | Weeks ' || first_week || ' - ' || last_week AS subtitle,
       metric || '_' || team || '_Weeks_' || first_week || '-' || last_week || '.png' AS file_name,
       if(show_logos, team_logo_espn, NULL) AS logo
FROM (SELECT request_id, min(week) AS first_week, max(week) AS last_week FROM ({REQUEST_SLICES}) GROUP BY request_id)
JOIN view_requests USING (request_id) LEFT JOIN teams ON team = team_abbr
"""

FOOTERS = f"""
SELECT DISTINCT request_id, week, opp, game_id, if(show_logos, NULL, team_color) AS opp_color,
       if(show_scores, result, NULL) AS result, if(show_scores, score_text, NULL) AS score_text,
       if(show_scores, {RESULT_COLOR}, NULL) AS result_color
FROM ({REQUEST_SLICES}) LEFT JOIN ({TEAM_SCORES}) USING (season, team, week) LEFT JOIN teams ON opp = team_abbr
"""

SEGMENTS = f"""
SELECT s.request_id, week, opp, s.category, plays, rate, rate2, category_rank, fill,
       (sum(plays) OVER upwards - plays) / sum(plays) OVER bar AS bottom,
       sum(plays) OVER upwards / sum(plays) OVER bar AS top, (bottom + top) / 2 AS mid,
       {LABEL_SIZE} AS label_size, c.title, subtitle
FROM ({REQUEST_SLICES}) s
JOIN ({LEGEND}) l ON s.request_id = l.request_id AND s.category IS NOT DISTINCT FROM l.category
JOIN ({CAPTIONS}) c ON s.request_id = c.request_id
WINDOW bar AS (PARTITION BY s.request_id, week),
       upwards AS (PARTITION BY s.request_id, week ORDER BY category_rank DESC NULLS FIRST, opp NULLS LAST)
"""
