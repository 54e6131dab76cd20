"""Tests for the trend, tendency and audit jobs, using inputs small enough to verify by hand."""

import json
from datetime import timedelta

import numpy as np
import pytest

from playmix.plans import (
    dashboard_audits,
    personnel,
    seasons,
    styles,
    tendencies,
    trends,
    views,
)
from playmix.plans.models import conversions
from playmix.sources.tables import read_table
from tests.helpers import KICKOFF, values, write_tables


def test_rolling_window_uses_week_range_and_shrinks_on_byes(spark, tmp_path):
    charts = [
        {"gid": gid, "shell": shell}
        for gid, shells in {1: "113", 2: "3", 3: "4"}.items()
        for shell in shells
    ]
    data_dir = write_tables(
        tmp_path, charts=charts, games=[{"week": week} for week in (1, 4, 5)]
    )
    columns = [
        "team",
        "week",
        "category",
        "week_plays",
        "window_plays",
        "rolling_share",
        "weeks_used",
    ]
    assert values(trends.rolling_shares(spark, data_dir), *columns) == [
        ("MIN", 1, "Cover 1", 2, 2, 2 / 3, 1),
        ("MIN", 1, "Cover 3", 1, 1, 1 / 3, 1),
        ("MIN", 4, "Cover 1", 0, 2, 0.5, 2),
        ("MIN", 4, "Cover 3", 1, 2, 0.5, 2),
        ("MIN", 5, "Cover 3", 0, 1, 0.5, 2),
        ("MIN", 5, "Cover 4", 1, 1, 0.5, 2),
    ]


def test_mix_shift_skips_byes_and_aggregates_opponents_within_season(spark, tmp_path):
    downs = {1: [1, 1, 1, 2], 3: [1, 2], 4: [1, 1, 2, 2], 9: [5]}
    pbp = [
        {"week": week, "down": down, "defteam": f"D{down}"}
        for week in downs
        for down in downs[week]
    ]
    shifts_df = trends.weekly_mix_shift(
        spark, write_tables(tmp_path, pbp=[*pbp, {"season": 2023, "week": 2}])
    )
    expected = [(3, 1, 0.25), (4, 3, 0.0), (9, 4, 1.0)]
    assert (
        values(shifts_df.filter("metric_type = 'Downs'"), "week", "prev_week", "shift")
        == expected
    )


def test_matchup_preview_uses_only_prior_weeks_of_same_season(spark, tmp_path):
    offense = [{"defteam": "DAL", "air_yards": depth} for depth in (3, 3, 3, 30)]
    defense = [{"posteam": "DAL", "air_yards": depth} for depth in (30, 8)]
    ignored = [{"week": 2, "air_yards": 0}, {"season": 2023, "air_yards": 0}]
    df = trends.matchup_preview(
        spark,
        write_tables(
            tmp_path, pbp=offense + defense + ignored, schedules=[{"week": 2}]
        ),
    )
    assert values(
        df, "side", "category", "off_plays", "off_share", "def_plays", "def_share"
    ) == [
        ("home", "1-5", 3, 0.75, 0, 0.0),
        ("home", "21+", 1, 0.25, 1, 0.5),
        ("home", "6-10", 0, 0.0, 1, 0.5),
    ]


def test_compares_only_consecutive_seasons_including_added_and_dropped_concepts(
    spark, tmp_path
):
    concepts = {
        1: ["Trap"],
        2: ["Power", "Draw"],
        3: ["Power", "Trap"],
        4: ["Trap", "Trap"],
    }
    charts = [
        {"gid": gid, "concept": concept}
        for gid in concepts
        for concept in concepts[gid]
    ]
    games = [{"seas": 2021}, {"seas": 2023}, {}, {"week": None}]
    comparison_df = seasons.season_over_season(
        spark, write_tables(tmp_path, charts=charts, games=games)
    )
    assert values(
        comparison_df, "seas", "category", "plays", "prev_plays", "share", "prev_share"
    ) == [
        (2024, "Draw", 0, 1, 0.0, 0.5),
        (2024, "Power", 1, 1, 0.25, 0.5),
        (2024, "Trap", 3, 0, 0.75, 0.0),
    ]


def test_conversion_odds_include_subsequent_downs(spark, tmp_path):
    plays = [(4, 2, 2), (4, 2, 1), (3, 5, 5), (3, 5, 3), (3, 5, 0), (2, 25, 20)]
    pbp = [
        {"down": down, "ydstogo": to_go, "yards_gained": gained}
        for down, to_go, gained in plays
    ]
    pbp.append({"down": 3, "ydstogo": 5, "yards_gained": 9, "interception": 1})
    odds_df = conversions.series_conversion_odds(spark, write_tables(tmp_path, pbp=pbp))
    assert values(odds_df, "down", "distance", "plays", "odds") == [
        (2, 20, 1, 0.375),
        (3, 5, 4, 0.375),
        (4, 2, 2, 0.5),
    ]


def test_call_sequences_use_previous_eligible_play_in_drive(spark, tmp_path):
    run = {"pass": 0, "rush": 1}
    pbp = [
        run | {"epa": 0.5},
        {"epa": None},
        {},
        run | {"epa": 0.1},
        run,
        {"drive": 2},
        {"play_id": 3},
    ]
    calls_df = tendencies.play_call_sequences(spark, write_tables(tmp_path, pbp=pbp))
    assert values(
        calls_df, "prev_call", "prev_success", "play_call", "plays", "share"
    ) == [
        ("Designed Run", True, "Designed Run", 1, 0.5),
        ("Designed Run", True, "Dropback", 1, 0.5),
        ("Dropback", False, "Designed Run", 1, 1.0),
    ]


def test_reports_offensive_personnel_and_defensive_fronts(spark, tmp_path):
    defense = {"team": "MIN", "front": {"linemen": 4, "backers": 3}}
    snaps = [
        {
            "gid": 1,
            "offense": {"team": "CLV", "backs": 1, "ends": n},
            "defense": defense,
        }
        for n in (1, 5, None)
    ]
    pages = [
        {"feed": "participation", "start": 0, "body": json.dumps(snaps)},
        {
            "feed": "games",
            "start": 0,
            "body": json.dumps([{"gid": 1, "seas": 2024, "week": 3}]),
        },
    ]
    shares_df = personnel.personnel_shares(
        spark, write_tables(tmp_path, feed_pages=pages)
    )
    assert values(shares_df, "week", "team", "category", "plays", "rate") == [
        (3, "CLE", "11", 1, 0.5),
        (3, "CLE", "Other", 1, 0.5),
        (3, "MIN", "4-3", 3, 1.0),
    ]


def test_reports_all_empty_chart_reasons_including_stale_store(spark, tmp_path):
    stale_store_dir = views.open_store(
        spark, write_tables(tmp_path / "old", pbp=[{"air_yards": 1}])
    ).root
    requests = [
        {},
        {"metric": "x"},
        {"week_hi": 0},
        {"team": "x"},
        {"season": 2023},
        {"week_lo": 3},
        {"week_lo": 2},
    ]
    pbp = [{"air_yards": 1}, {"air_yards": 1, "week": 2}]
    data_dir = write_tables(
        tmp_path / "new", pbp=pbp, teams=[{"team_abbr": "NYG"}], view_requests=requests
    )
    reasons = [
        "metric_not_stored",
        "reversed_weeks",
        "unknown_team",
        "no_plays_that_season",
        "no_plays_those_weeks",
    ]
    for store_dir, expected in [
        (None, reasons),
        (stale_store_dir, [*reasons, "no_plays_those_weeks"]),
    ]:
        unanswered_df = dashboard_audits.unanswered_requests(spark, data_dir, store_dir)
        assert values(unanswered_df, "request_id", "reason") == list(
            enumerate(expected, 2)
        )


def test_measures_impact_of_duplicate_plays_on_shares(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        pbp=[{}, {"down": 2}, {"week": 2}, {"play_id": 1}, {"play_id": 1}],
        charts=[
            {"pap": 1},
            {"pid": 1, "pap": 0, "charted_at": KICKOFF + timedelta(days=1)},
        ],
        plays=[{"pid": 1}] * 2,
        games=[{}],
    )
    impact_df = dashboard_audits.repeat_impact(spark, data_dir).filter(
        "metric_type IN ('Downs', 'Play Action')"
    )
    assert values(impact_df, *impact_df.columns) == [
        ("Downs", 2024, 2, 1, 5, 2, 0.125, 0.25),
        ("Play Action", 2024, 1, 1, 4, 3, 0.5, 0.5),
    ]


def test_similar_teams_is_exact_by_default_across_multiple_cells(spark, tmp_path):
    rng, n_teams = np.random.default_rng(1), 1300
    air_yards = rng.integers(-3, 25, 20 * n_teams).tolist()
    pbp = [
        {"posteam": f"T{n % n_teams}", "air_yards": depth, "yardline_100": 50}
        for n, depth in enumerate(air_yards)
    ]
    runs = zip(
        rng.choice(["left", "right"], 9 * n_teams),
        rng.choice(["end", "tackle", "guard"], 9 * n_teams),
    )
    for n, (side, gap) in enumerate(runs):
        pbp.append(
            {
                "posteam": f"T{n % n_teams}",
                "pass": 0,
                "rush": 1,
                "run_location": side,
                "run_gap": gap,
            }
        )
    data_dir = write_tables(tmp_path, pbp=pbp)

    profiles = {
        team: vector
        for _, team, vector in styles.build_share_profiles(
            read_table(spark, data_dir, "pbp")
        ).collect()
    }
    vectors = np.array([profiles[team] for team in sorted(profiles)])
    expected = np.concatenate(
        [np.sort(np.linalg.norm(vectors - vector, axis=1))[1:6] for vector in vectors]
    )
    actual = [
        distance
        for *_, distance in values(
            styles.similar_teams(spark, data_dir), "team", "place", "distance"
        )
    ]
    assert len(actual) == 5 * n_teams and actual == pytest.approx(expected, abs=1e-9)
