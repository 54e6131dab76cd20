"""Definitions of the twenty-one metrics.

Labels are used as keys in the palette and in published tables, so they must be preserved exactly, including those
with a trailing space and the few that do not quite match their range.
"""

from functools import partial

from playmix.operators.classify import DEFENSE, Metric, build_code_rules

# Provider code-to-label mappings for run schemes, coverages, routes and quarterback positions.
CONCEPT_CODES = {
    "Inside Zone": "Inside Zone",
    "Outside Zone": "Outside Zone",
    "Man/Duo": "Man/Duo",
    "Power": "Power",
    "Counter": "Counter",
    "Trap": "Trap",
    "Draw": "Draw",
    "QB Sneak": "QB Sneak",
    "Fullback Run": "WR/FB Run",
    "Trick/WR Run": "WR/FB Run",
}
KNEEL_CODE = "Kneel"
SHELL_CODES = {
    "0": "Cover 0",
    "1": "Cover 1",
    "2": "Cover 2",
    "3": "Cover 3",
    "4": "Cover 4",
    "6": "Cover 6",
    "9": "Cover 9",
    "2M": "Cover 2 Man",
}
ROUTE_CODES = {
    "0 - Screen": "Screen",
    "1 - Slant": "Slant",
    "2 - Quick Out": "Quick Out",
    "3 - Hitch/Curl": "Hitch/Curl",
    "4 - Deep Out": "Deep Out",
    "5 - In/Dig": "In/Dig",
    "6 - Corner": "Corner",
    "7 - Post": "Post",
    "8 - Shallow Cross/Drag": "Shallow Cross",
    "9 - Go": "Go",
    "10 - Swing": "Swing",
    "11 - Texas/Angle": "Texas/Angle",
    "12 - Wheel": "Wheel",
}
QB_POSITION_CODES = {"U": "Under Center", "S": "Shotgun", "P": "Pistol"}

CHARTED_PASS = "type = 'PASS'"
CHARTED_RUN_OR_PASS = "type IN ('PASS', 'RUSH')"
RUN_OR_PASS = "bigint(pass) + rush = 1"

# Metrics computed from hand-charted plays.

charted_metric = partial(Metric, charted=True)

RUN_CONCEPTS = charted_metric(
    "Run Concepts",
    keep=f"concept NOT IN ('', '{KNEEL_CODE}')",
    rules=build_code_rules("concept", CONCEPT_CODES),
    default="Other",
)
SHELL_COVERAGES = charted_metric(
    "Shell Coverages",
    keep="shell <> ''",
    rules=build_code_rules("shell", SHELL_CODES),
    default="Other",
    side=DEFENSE,
    of_opponent=True,
)
TARGETED_ROUTES = charted_metric(
    "Targeted Routes", keep="rte <> ''", rules=build_code_rules("rte", ROUTE_CODES)
)
TIME_TO_PASS = charted_metric(
    "Time to Pass",
    keep="ttp IS NOT NULL",
    rules={
        "Less than 1s": "ttp < 1",
        "1s-1.5s": "ttp <= 1.5",
        "1.6s-2s": "ttp <= 2",
        "2.1s-3s": "ttp <= 3",
        "3.1s-4s": "ttp <= 4",
    },
    default="Longer than 4s",
    ordered=True,
)
TIME_TO_PRESSURE = charted_metric(
    "Time to Pressure",
    keep="ttpr IS NOT NULL",
    rules={
        "Less than 1.5s": "ttpr < 1.5",
        "1.5s-2.0s": "ttpr <= 2",
        "2.1s-2.5s": "ttpr <= 2.5",
        "2.5s-3s": "ttpr <= 3",
        "3.1s-4s": "ttpr <= 4",
    },
    default="Longer than 4s",
    ordered=True,
)
PLAY_ACTION = charted_metric(
    "Play Action", keep=CHARTED_PASS, rules={"Yes": "pap = 1"}, default="No"
)
PRESSURE_ALLOWED = charted_metric(
    "Pressure Allowed", keep=CHARTED_PASS, rules={"Yes": "qbp = 1"}, default="No"
)
PASS_RUSHERS = charted_metric(
    "Pass Rushers",
    keep=CHARTED_PASS,
    rules={
        "3 or Fewer": "pru <= 3",
        "4": "pru = 4",
        "5": "pru = 5",
        "6": "pru = 6",
        "7 or More": "pru >= 7",
    },
    side=DEFENSE,
    ordered=True,
)
MEN_IN_BOX = charted_metric(
    "Men in Box",
    keep=CHARTED_RUN_OR_PASS,
    rules={
        "5 or Fewer ": "box <= 5",
        "6 ": "box = 6",
        "7 ": "box = 7",
        "8 ": "box = 8",
        "9 or More ": "box >= 9",
    },
    side=DEFENSE,
    ordered=True,
)
QB_POSITION = charted_metric(
    "QB Position",
    keep=f"{CHARTED_RUN_OR_PASS} AND qb_pos <> ''",
    rules=build_code_rules("qb_pos", QB_POSITION_CODES),
)

# Metrics computed from play-by-play data.

AIR_YARDS = Metric(
    "Air Yards",
    keep="pass = 1 AND air_yards IS NOT NULL",
    rules={
        "Behind LOS": "air_yards <= 0",
        "1-5": "air_yards BETWEEN 1 AND 5",
        "6-10": "air_yards BETWEEN 6 AND 10",
        "11-15": "air_yards BETWEEN 11 AND 15",
        "16-20": "air_yards BETWEEN 16 AND 20",
        "21+": "air_yards >= 21",
    },
    ordered=True,
)
DOWNS = Metric(
    "Downs",
    keep=RUN_OR_PASS,
    rules=build_code_rules("down", {1: "1st", 2: "2nd", 3: "3rd", 4: "4th"}),
)
YARDS_TO_GO = Metric(
    "Yards to Go",
    keep=RUN_OR_PASS,
    rules={
        "1-3 yards": "ydstogo <= 3",
        "4-7 yards": "ydstogo BETWEEN 4 AND 7",
        "8-10 yards": "ydstogo BETWEEN 8 AND 10",
        "11+ yards": "ydstogo >= 11",
    },
    ordered=True,
)
RUN_GAP = Metric(
    "Run Gap",
    keep="rush = 1",
    rules={
        "Left End": "run_location = 'left' AND run_gap = 'end'",
        "Left Tackle": "run_location = 'left' AND run_gap = 'tackle'",
        "Left Guard": "run_location = 'left' AND run_gap = 'guard'",
        "Right End": "run_location = 'right' AND run_gap = 'end'",
        "Right Tackle": "run_location = 'right' AND run_gap = 'tackle'",
        "Right Guard": "run_location = 'right' AND run_gap = 'guard'",
    },
    default="Middle",
)
WIN_PROBABILITY = Metric(
    "Win Probability",
    keep=RUN_OR_PASS,
    rules={
        "Less than 20%": "wp < 0.2",
        "20%-40%": "wp < 0.4",
        "40%-60%": "wp < 0.6",
        "60%-80%": "wp < 0.8",
        "More than 80%": "wp >= 0.8",
    },
    ordered=True,
)
YARDS_GAINED = Metric(
    "Yards Gained",
    keep=f"{RUN_OR_PASS} AND yards_gained IS NOT NULL",
    rules={
        "Loss of yards ": "yards_gained < 0",
        "No Gain ": "yards_gained = 0",
        "1-3 yards ": "yards_gained <= 3",
        "4-8 yards ": "yards_gained <= 8",
        "9-12 yards ": "yards_gained <= 12",
        "13-19 yards ": "yards_gained <= 19",
    },
    default="20+ yards ",
    ordered=True,
)
FIELD_POSITION = Metric(
    "Field Position",
    keep=f"{RUN_OR_PASS} AND yardline_100 IS NOT NULL",
    rules={
        "Red Zone": "yardline_100 <= 20",
        "Opponent 21-40 yard line": "yardline_100 <= 40",
        "Middle of the Field (40-60)": "yardline_100 <= 60",
        "Own 21-40 yard line": "yardline_100 <= 80",
    },
    default="Own Red Zone (1-20 yard line)",
)
RUN_VS_PASS = Metric(
    "Run vs Pass",
    keep=f"{RUN_OR_PASS} AND yardline_100 IS NOT NULL",
    rules={"Designed Run": "rush = 1", "Dropback": "pass = 1"},
)
DROPBACK_RESULT = Metric(
    "Dropback Result",
    keep="pass = 1",
    rules={
        "Sack": "sack = 1",
        "Interception": "interception = 1",
        "Complete Pass": "complete_pass = 1",
        "Incomplete Pass": "incomplete_pass = 1",
        "QB Scramble": "qb_scramble = 1",
    },
    default="Other",
)
NO_HUDDLE = Metric(
    "No Huddle",
    keep=RUN_OR_PASS,
    rules=build_code_rules("no_huddle", {1: "Yes", 0: "No"}),
)
DISTANCE_TO_STICKS = Metric(
    "Distance to Sticks",
    keep=RUN_OR_PASS,
    rules={
        "11+ yards to go": "ydstogo >= 11",
        "10 yards to go": "ydstogo = 10",
        "6-9 yards to go": "ydstogo BETWEEN 7 AND 9",
        "4-6 yards to go": "ydstogo BETWEEN 4 AND 6",
        "1-3 yards to go": "ydstogo <= 3",
    },
)

# The store holds twenty metrics; Distance to Sticks is only computed on demand.
CHARTED_METRICS = (
    RUN_CONCEPTS,
    SHELL_COVERAGES,
    TARGETED_ROUTES,
    TIME_TO_PASS,
    TIME_TO_PRESSURE,
    PLAY_ACTION,
    PRESSURE_ALLOWED,
    PASS_RUSHERS,
    MEN_IN_BOX,
    QB_POSITION,
)
PBP_METRICS = (
    AIR_YARDS,
    DOWNS,
    YARDS_TO_GO,
    RUN_GAP,
    WIN_PROBABILITY,
    YARDS_GAINED,
    FIELD_POSITION,
    RUN_VS_PASS,
    DROPBACK_RESULT,
    NO_HUDDLE,
)
STORED_METRICS = CHARTED_METRICS + PBP_METRICS

# The dashboard menu lists sixteen of the stored metrics.
MENU_METRICS = tuple(
    m
    for m in STORED_METRICS
    if m not in (FIELD_POSITION, RUN_VS_PASS, DROPBACK_RESULT, NO_HUDDLE)
)


def metric_named(name: str) -> Metric:
    """Look up a metric by its exact display name."""
    metrics_by_name = {
        metric.name: metric for metric in (*STORED_METRICS, DISTANCE_TO_STICKS)
    }
    if name not in metrics_by_name:
        raise ValueError(
            f"Unknown metric {name!r}. Choose one of: {', '.join(metrics_by_name)}."
        )
    return metrics_by_name[name]
