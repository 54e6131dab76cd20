"""The metrics in DuckDB SQL.

The rules are deliberately duplicated instead of generated from the catalogue, so an error in either causes a mismatch.
Each metric uses the naive approach: a window function adds the weekly total to every play before aggregation.
"""

from playmix.plans.plays_sql import CHARTED_PLAYS, LIVE_PLAYS


def shares(
    plays_sql: str,
    name: str,
    predicate: str,
    category: str,
    team: str = "off",
    total_by: str | None = None,
) -> str:
    """Build SQL for one metric's weekly shares over the ``plays_sql`` query."""
    opp = "def" if team == "off" else "off"
    return f"""
    SELECT seas, {team} AS team, {opp} AS opp, week, category, count(*) AS plays, count(*) / max(snaps) AS rate,
           '{name}' AS metric_type
    FROM (SELECT *, {category} AS category, count(*) OVER (PARTITION BY seas, week, {total_by or team}) AS snaps
          FROM ({plays_sql}) WHERE {predicate})
    GROUP BY seas, off, def, week, category
    """


PLAYS_WITH_BOTH_TEAMS = (
    f"SELECT * FROM ({CHARTED_PLAYS}) WHERE off IS NOT NULL AND def IS NOT NULL"
)
IS_RUN_OR_PASS = "pass::BIGINT + rush = 1"

CONCEPT_LABEL = """
CASE WHEN concept IN ('Inside Zone', 'Outside Zone', 'Man/Duo', 'Power', 'Counter', 'Trap', 'Draw', 'QB Sneak')
     THEN concept WHEN concept IN ('Fullback Run', 'Trick/WR Run') THEN 'WR/FB Run' ELSE 'Other' END
"""
SHELL_LABEL = """
CASE WHEN shell IN ('0', '1', '2', '3', '4', '6', '9') THEN 'Cover ' || shell
     WHEN shell = '2M' THEN 'Cover 2 Man' ELSE 'Other' END
"""
ROUTE_LABEL = """
CASE WHEN rte = '8 - Shallow Cross/Drag' THEN 'Shallow Cross'
     WHEN rte IN ('0 - Screen', '1 - Slant', '2 - Quick Out', '3 - Hitch/Curl', '4 - Deep Out', '5 - In/Dig',
                  '6 - Corner', '7 - Post', '9 - Go', '10 - Swing', '11 - Texas/Angle', '12 - Wheel')
     THEN split_part(rte, ' - ', 2) END
"""
DEPTH_LABEL = """
CASE WHEN air_yards <= 0 THEN 'Behind LOS' WHEN air_yards BETWEEN 1 AND 5 THEN '1-5'
     WHEN air_yards BETWEEN 6 AND 10 THEN '6-10' WHEN air_yards BETWEEN 11 AND 15 THEN '11-15'
     WHEN air_yards BETWEEN 16 AND 20 THEN '16-20' WHEN air_yards >= 21 THEN '21+' END
"""
DOWN_LABEL = "CASE down WHEN 1 THEN '1st' WHEN 2 THEN '2nd' WHEN 3 THEN '3rd' WHEN 4 THEN '4th' END"
TO_GO_LABEL = """
CASE WHEN ydstogo < 4 THEN '1-3 yards' WHEN ydstogo < 8 THEN '4-7 yards' WHEN ydstogo < 11 THEN '8-10 yards'
     WHEN ydstogo > 10 THEN '11+ yards' END
"""
GAP_LABEL = """
coalesce(CASE run_location WHEN 'left' THEN 'Left ' WHEN 'right' THEN 'Right ' END
         || CASE run_gap WHEN 'end' THEN 'End' WHEN 'tackle' THEN 'Tackle' WHEN 'guard' THEN 'Guard' END, 'Middle')
"""
DROPBACK_LABEL = """
CASE 1 WHEN sack THEN 'Sack' WHEN interception THEN 'Interception' WHEN complete_pass THEN 'Complete Pass'
       WHEN incomplete_pass THEN 'Incomplete Pass' WHEN qb_scramble THEN 'QB Scramble' ELSE 'Other' END
"""

RUN_CONCEPTS = shares(
    PLAYS_WITH_BOTH_TEAMS,
    "Run Concepts",
    "concept <> '' AND concept <> 'Kneel'",
    CONCEPT_LABEL,
)
SHELL_COVERAGES = shares(
    PLAYS_WITH_BOTH_TEAMS,
    "Shell Coverages",
    "shell <> ''",
    SHELL_LABEL,
    team="def",
    total_by="off",
)
TARGETED_ROUTES = shares(
    PLAYS_WITH_BOTH_TEAMS, "Targeted Routes", "rte <> ''", ROUTE_LABEL
)
TIME_TO_PASS = shares(
    PLAYS_WITH_BOTH_TEAMS,
    "Time to Pass",
    "ttp IS NOT NULL",
    """CASE WHEN ttp < 1 THEN 'Less than 1s' WHEN ttp <= 1.5 THEN '1s-1.5s' WHEN ttp <= 2 THEN '1.6s-2s'
            WHEN ttp <= 3 THEN '2.1s-3s' WHEN ttp <= 4 THEN '3.1s-4s' ELSE 'Longer than 4s' END""",
)
TIME_TO_PRESSURE = shares(
    PLAYS_WITH_BOTH_TEAMS,
    "Time to Pressure",
    "ttpr IS NOT NULL",
    """CASE WHEN ttpr < 1.5 THEN 'Less than 1.5s' WHEN ttpr <= 2 THEN '1.5s-2.0s' WHEN ttpr <= 2.5 THEN '2.1s-2.5s'
            WHEN ttpr <= 3 THEN '2.5s-3s' WHEN ttpr <= 4 THEN '3.1s-4s' ELSE 'Longer than 4s' END""",
)
PLAY_ACTION = shares(
    PLAYS_WITH_BOTH_TEAMS, "Play Action", "type = 'PASS'", "if(pap = 1, 'Yes', 'No')"
)
PRESSURE_ALLOWED = shares(
    PLAYS_WITH_BOTH_TEAMS,
    "Pressure Allowed",
    "type = 'PASS'",
    "if(qbp = 1, 'Yes', 'No')",
)
PASS_RUSHERS = shares(
    PLAYS_WITH_BOTH_TEAMS,
    "Pass Rushers",
    "type = 'PASS'",
    "CASE WHEN pru < 4 THEN '3 or Fewer' WHEN pru > 6 THEN '7 or More' ELSE pru::VARCHAR END",
    team="def",
)
MEN_IN_BOX = shares(
    PLAYS_WITH_BOTH_TEAMS,
    "Men in Box",
    "type IN ('PASS', 'RUSH')",
    "CASE WHEN box < 6 THEN '5 or Fewer ' WHEN box > 8 THEN '9 or More ' ELSE box || ' ' END",
    team="def",
)
QB_POSITION = shares(
    PLAYS_WITH_BOTH_TEAMS,
    "QB Position",
    "type IN ('PASS', 'RUSH') AND qb_pos <> ''",
    "CASE qb_pos WHEN 'U' THEN 'Under Center' WHEN 'S' THEN 'Shotgun' WHEN 'P' THEN 'Pistol' END",
)

AIR_YARDS = shares(
    LIVE_PLAYS, "Air Yards", "pass = 1 AND air_yards IS NOT NULL", DEPTH_LABEL
)
DOWNS = shares(LIVE_PLAYS, "Downs", IS_RUN_OR_PASS, DOWN_LABEL)
YARDS_TO_GO = shares(LIVE_PLAYS, "Yards to Go", IS_RUN_OR_PASS, TO_GO_LABEL)
RUN_GAP = shares(LIVE_PLAYS, "Run Gap", "rush = 1", GAP_LABEL)
WIN_PROBABILITY = shares(
    LIVE_PLAYS,
    "Win Probability",
    IS_RUN_OR_PASS,
    """CASE WHEN wp < 0.2 THEN 'Less than 20%' WHEN wp < 0.4 THEN '20%-40%' WHEN wp < 0.6 THEN '40%-60%'
            WHEN wp < 0.8 THEN '60%-80%' WHEN wp IS NOT NULL THEN 'More than 80%' END""",
)
YARDS_GAINED = shares(
    LIVE_PLAYS,
    "Yards Gained",
    f"{IS_RUN_OR_PASS} AND yards_gained IS NOT NULL",
    """CASE WHEN yards_gained < 0 THEN 'Loss of yards ' WHEN yards_gained < 1 THEN 'No Gain '
            WHEN yards_gained < 4 THEN '1-3 yards ' WHEN yards_gained < 9 THEN '4-8 yards '
            WHEN yards_gained < 13 THEN '9-12 yards ' WHEN yards_gained < 20 THEN '13-19 yards '
            ELSE '20+ yards ' END""",
)
FIELD_POSITION = shares(
    LIVE_PLAYS,
    "Field Position",
    f"{IS_RUN_OR_PASS} AND yardline_100 IS NOT NULL",
    """CASE WHEN yardline_100 < 21 THEN 'Red Zone' WHEN yardline_100 < 41 THEN 'Opponent 21-40 yard line'
            WHEN yardline_100 < 61 THEN 'Middle of the Field (40-60)'
            WHEN yardline_100 < 81 THEN 'Own 21-40 yard line' ELSE 'Own Red Zone (1-20 yard line)' END""",
)
RUN_VS_PASS = shares(
    LIVE_PLAYS,
    "Run vs Pass",
    f"{IS_RUN_OR_PASS} AND yardline_100 IS NOT NULL",
    "CASE 1 WHEN rush THEN 'Designed Run' WHEN pass THEN 'Dropback' END",
)
DROPBACK_RESULT = shares(LIVE_PLAYS, "Dropback Result", "pass = 1", DROPBACK_LABEL)
NO_HUDDLE = shares(
    LIVE_PLAYS,
    "No Huddle",
    IS_RUN_OR_PASS,
    "CASE no_huddle WHEN 1 THEN 'Yes' WHEN 0 THEN 'No' END",
)
DISTANCE_TO_STICKS = shares(
    LIVE_PLAYS,
    "Distance to Sticks",
    IS_RUN_OR_PASS,
    """CASE WHEN ydstogo > 10 THEN '11+ yards to go' WHEN ydstogo > 9 THEN '10 yards to go'
            WHEN ydstogo > 6 THEN '6-9 yards to go' WHEN ydstogo > 3 THEN '4-6 yards to go'
            WHEN ydstogo IS NOT NULL THEN '1-3 yards to go' END""",
)

CHARTED_SHARES = f"""
{RUN_CONCEPTS} UNION ALL {SHELL_COVERAGES} UNION ALL {TARGETED_ROUTES} UNION ALL {TIME_TO_PASS}
UNION ALL {TIME_TO_PRESSURE} UNION ALL {PLAY_ACTION} UNION ALL {PRESSURE_ALLOWED} UNION ALL {PASS_RUSHERS}
UNION ALL {MEN_IN_BOX} UNION ALL {QB_POSITION}
"""
PBP_SHARES = f"""
{AIR_YARDS} UNION ALL {DOWNS} UNION ALL {YARDS_TO_GO} UNION ALL {RUN_GAP} UNION ALL {WIN_PROBABILITY}
UNION ALL {YARDS_GAINED} UNION ALL {FIELD_POSITION} UNION ALL {RUN_VS_PASS} UNION ALL {DROPBACK_RESULT}
UNION ALL {NO_HUDDLE}
"""
STORED_SHARES = f"{CHARTED_SHARES} UNION ALL {PBP_SHARES}"

FACED_SHARES = f"""
SELECT seas, s.opp AS team, s.team AS opp, week, category, plays,
       plays / sum(plays) OVER (PARTITION BY metric_type, seas, week, s.opp) AS rate, metric_type
FROM ({PBP_SHARES}) s
"""
