"""Hand-computed cases for the metric rules and the share operator."""

import pytest
from pyspark.sql.functions import expr

from playmix import catalog
from playmix.operators.classify import Metric, build_code_rules, label_plays
from playmix.operators.shares import MATCHUP, weekly_shares
from playmix.operators.tally import Tally, assign_slots
from playmix.plans import metrics
from playmix.plans.plays import (
    clean_charts,
    live_plays,
    prepare_charted_plays,
    repeated_plays,
)
from tests.helpers import frame, values, write_tables

NAN = float("nan")
DROPPED = "dropped"

CHARTED_CASES = [
    (catalog.RUN_CONCEPTS, {"concept": "Trick/WR Run"}, "WR/FB Run"),
    (catalog.RUN_CONCEPTS, {"concept": "power"}, "Other"),
    (catalog.RUN_CONCEPTS, {"concept": "Kneel"}, DROPPED),
    (catalog.SHELL_COVERAGES, {"shell": "2M"}, "Cover 2 Man"),
    (catalog.SHELL_COVERAGES, {"shell": "03"}, "Other"),
    (catalog.SHELL_COVERAGES, {"shell": ""}, DROPPED),
    (catalog.TARGETED_ROUTES, {"rte": "8 - Shallow Cross/Drag"}, "Shallow Cross"),
    (catalog.TARGETED_ROUTES, {"rte": "13 - Fade"}, None),
    (catalog.TIME_TO_PASS, {"ttp": "1.5"}, "1s-1.5s"),
    (catalog.TIME_TO_PASS, {"ttp": " 10.2 "}, "Longer than 4s"),
    (catalog.TIME_TO_PASS, {"ttp": "NaN"}, DROPPED),
    (catalog.TIME_TO_PASS, {"ttp": "2,4"}, DROPPED),
    (catalog.TIME_TO_PASS, {"ttp": "1e0"}, DROPPED),
    (catalog.TIME_TO_PASS, {"ttp": "2\n"}, DROPPED),
    (catalog.TIME_TO_PRESSURE, {"ttpr": "2.5"}, "2.1s-2.5s"),
    (catalog.PLAY_ACTION, {"pap": None}, "No"),
    (catalog.PRESSURE_ALLOWED, {"qbp": 1, "type": "RUSH"}, DROPPED),
    (catalog.PASS_RUSHERS, {"pru": 6}, "6"),
    (catalog.PASS_RUSHERS, {"pru": None}, None),
    (catalog.MEN_IN_BOX, {"box": 6}, "6 "),
    (catalog.QB_POSITION, {"qb_pos": " "}, None),
]
PBP_CASES = [
    (catalog.AIR_YARDS, {"air_yards": 0}, "Behind LOS"),
    (catalog.AIR_YARDS, {"air_yards": 5.5}, None),
    (catalog.AIR_YARDS, {"air_yards": NAN}, DROPPED),
    (catalog.DOWNS, {"down": 5}, None),
    (catalog.DOWNS, {"epa": NAN}, DROPPED),
    (catalog.DOWNS, {"rush": 1}, DROPPED),
    (catalog.DOWNS, {"pass": 2**31 - 1, "rush": 1}, DROPPED),
    (catalog.RUN_GAP, {"rush": 1, "run_location": "Left", "run_gap": "end"}, "Middle"),
    (catalog.WIN_PROBABILITY, {"wp": 0.8}, "More than 80%"),
    (catalog.WIN_PROBABILITY, {"wp": NAN}, None),
    (catalog.YARDS_GAINED, {"yards_gained": 0}, "No Gain "),
    (catalog.FIELD_POSITION, {"yardline_100": 80}, "Own 21-40 yard line"),
    (catalog.DROPBACK_RESULT, {"sack": 1, "complete_pass": 1}, "Sack"),
    (catalog.NO_HUDDLE, {"no_huddle": None}, None),
    (catalog.DISTANCE_TO_STICKS, {"ydstogo": 6}, "4-6 yards to go"),
]


@pytest.mark.parametrize(
    ("table", "key", "clean", "cases"),
    [
        ("charts", "pid", clean_charts, CHARTED_CASES),
        ("pbp", "play_id", live_plays, PBP_CASES),
    ],
)
def test_labels_boundary_and_missing_values(spark, table, key, clean, cases):
    plays = clean(frame(spark, table, [row for _, row, _ in cases]))
    distinct_metrics = list({metric.name: metric for metric, _, _ in cases}.values())
    labels = {
        (row[key], row.metric_type): row.category
        for row in label_plays(plays, distinct_metrics).collect()
    }
    for play_id, (metric, row, expected) in enumerate(cases, start=1):
        assert labels.get((play_id, metric.name), DROPPED) == expected, (
            metric.name,
            row,
        )


def test_coverage_shares_are_reported_by_defense_with_offense_denominator(
    spark, tmp_path
):
    charts = [{"def": "A", "shell": "1"}] * 3 + [{"def": "CLV", "shell": "1"}]
    shares = metrics.metric_shell_coverages(
        spark, write_tables(tmp_path, charts=charts, games=[{}])
    )
    assert values(shares, "team", "opp", "rate") == [
        ("A", "NYG", 0.75),
        ("CLE", "NYG", 0.25),
    ]


@pytest.mark.parametrize("pid", [7, None])
def test_duplicate_join_keys_fan_out_and_unmatched_game_has_null_week(
    spark, tmp_path, pid
):
    duplicates = [{"pid": pid}] * 2
    data_dir = write_tables(
        tmp_path,
        charts=[*duplicates, {"gid": 9}],
        plays=duplicates,
        games=[{"gid": 1}] * 2,
    )
    assert prepare_charted_plays(spark, data_dir).count() == 9
    shares = metrics.metric_play_action(spark, data_dir)
    assert values(shares, "seas", "week", "plays") == [(None, None, 1), (2024, 1, 8)]


def test_hot_key_is_weighted_to_avoid_join_fan_out(spark, tmp_path):
    duplicates = [{"gid": 1, "pid": None}] * 20_000
    shares = metrics.metric_play_action(
        spark,
        write_tables(tmp_path, charts=duplicates, plays=duplicates, games=duplicates),
    )
    assert values(shares, "plays", "rate") == [(20_000**3, 1.0)]


def test_repeated_plays_handles_extreme_ids_without_collisions(spark):
    pids = [-(2**63), -17, -1, 0, 15, 16, 2**63 - 1, None]
    plays = frame(spark, "plays", [{"pid": pid} for pid in [*pids, *pids, None, 1, 17]])
    assert values(repeated_plays(plays), "pid", "log_rows") == [
        (None, 3),
        *((pid, 2) for pid in pids[:-1]),
    ]


def test_weekly_shares_supports_custom_metric(spark):
    custom_metric = Metric(
        "Half (1st/2nd)",
        keep="qtr IS NOT NULL",
        rules=build_code_rules("qtr", {1: "Q1 'n' Q2", 2: "Q1 'n' Q2"}),
        default="\\",
    )
    pbp = frame(spark, "pbp", [{"qtr": quarter} for quarter in (1, 2, 2, 4, None)])
    shares = weekly_shares(metrics.tally_pbp(pbp, [custom_metric]))
    assert values(shares, "metric_type", "category", "rate") == [
        (custom_metric.name, "Q1 'n' Q2", 0.75),
        (custom_metric.name, "\\", 0.25),
    ]


def test_metric_requires_only_its_source_tables(spark, tmp_path):
    frame(spark, "pbp", [{}]).write.parquet(str(tmp_path / "pbp.parquet"))
    assert values(metrics.metric_downs(spark, str(tmp_path)), "category", "rate") == [
        ("1st", 1.0)
    ]


def test_negative_weights_retract_plays(spark):
    plays = live_plays(frame(spark, "pbp", [{"down": 1}, {"down": 2}, {"down": 2}]))
    signed_plays = plays.withColumn("sign", expr("IF(play_id = 3, -1, 1)"))
    tally = Tally.of(
        assign_slots(signed_plays, [catalog.DOWNS], [*MATCHUP, "sign"]),
        [catalog.DOWNS],
        MATCHUP,
        weight="sign",
    )
    assert values(weekly_shares(tally), "category", "plays", "rate") == [
        ("1st", 1, 1.0)
    ]


def test_catalog_contents_and_metric_validation():
    assert (len(catalog.STORED_METRICS), len(catalog.MENU_METRICS)) == (20, 16)
    assert sum(metric.ordered for metric in catalog.STORED_METRICS) == 8
    assert catalog.metric_named("Distance to Sticks") not in catalog.STORED_METRICS
    with pytest.raises(ValueError, match="Unknown metric"):
        catalog.metric_named("air yards")
    with pytest.raises(ValueError, match="default"):
        Metric("Twice", keep="true", rules={"A": "down = 1"}, default="A")
