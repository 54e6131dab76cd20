"""Tests for the metric store history, checked against a full rebuild from the data available as of each day."""

import random
from datetime import timedelta

import pytest

from playmix.plans import freshness, freshness_sql, history
from playmix.plans.metrics import Sources
from playmix.plans.metrics_sql import STORED_SHARES
from playmix.session import CONCURRENT_WRITERS_CONF
from playmix.sources.schemas import SHARE_KEY
from tests.helpers import (
    KICKOFF,
    assert_same_rows,
    collect_exchanges,
    list_data_files,
    run_sql,
    values,
    write_tables,
)
from tests.hostile import EdgeCaseGenerator

MIDNIGHT = KICKOFF.replace(hour=0)
ARRIVALS = [
    MIDNIGHT + timedelta(days, microseconds=-micros_early)
    for days, micros_early in [(1, 1), (1, 0), (2, 0), (9, 0)]
]


def test_store_as_of_matches_full_rebuild_for_each_day(spark, tmp_path):
    generator = EdgeCaseGenerator(seed=3)
    rng = random.Random(3)
    source_rows = {
        ("pbp", "loaded_at"): generator.pbp()[:1500],
        ("charts", "charted_at"): [generator.chart() for _ in range(600)],
        ("plays", "loaded_at"): [generator.logged_play() for _ in range(2000)],
    }
    source_rows = {
        key: [row | {key[1]: rng.choice(ARRIVALS)} for row in rows]
        for key, rows in source_rows.items()
    }
    games = [generator.game() for _ in range(45)]

    def write_tables_as_of(day) -> str:
        tables = {
            name: [row for row in rows if row[timestamp_col].date() <= day]
            for (name, timestamp_col), rows in source_rows.items()
        }
        return write_tables(tmp_path / str(day), games=games, **tables)

    output_dir = str(tmp_path / "out")
    history.metric_store_history(
        spark, write_tables(tmp_path / "stale", pbp=[{"season": 1999}]), output_dir
    )
    versions = history.metric_store_history(
        spark, write_tables_as_of(ARRIVALS[-1].date()), output_dir
    )
    for day in (MIDNIGHT.date() + timedelta(days) for days in (-1, 0, 1, 2, 8, 9, 99)):
        assert_same_rows(
            history.store_as_of(spark, output_dir, str(day)),
            run_sql(write_tables_as_of(day), STORED_SHARES),
        )
    assert (
        versions.count()
        == versions.select(*SHARE_KEY, "plays", "rate").distinct().count()
    )


def make_guest_passes(num_games: int) -> list[dict]:
    """Build one week of pass plays for the guest team (OTH), with each game loaded on a different day."""
    return [
        {
            "posteam": "OTH",
            "defteam": f"T{game}",
            "air_yards": air_yards,
            "loaded_at": KICKOFF + timedelta(game),
        }
        for game in range(num_games)
        for air_yards in (1, 30)
    ]


def test_versions_are_expanded_after_last_shuffle(spark, tmp_path):
    versions = history.build_share_versions(
        Sources.read(spark, write_tables(tmp_path, pbp=make_guest_passes(30)))
    )
    exchanges = collect_exchanges(versions)
    assert max(exchange.rows for exchange in exchanges) == 30
    assert not any(exchange.is_broadcast for exchange in exchanges)
    deep_pass_versions = versions.filter("opp = 'T0' AND category = '21+'")
    days = [KICKOFF.date() + timedelta(game) for game in range(30)] + [None]
    assert values(deep_pass_versions, "valid_from", "valid_to", "plays", "rate") == [
        (days[game], days[game + 1], 1, 1 / (2 * game + 2)) for game in range(30)
    ]


def test_versions_are_written_without_repartitioning(spark, tmp_path):
    df = spark.range(0, 60, 1, 3).selectExpr(
        "int(2023 + id % 2) AS seas", "id AS plays"
    )
    table = history.history_table(spark, str(tmp_path))
    table.overwrite(df)
    assert len(list_data_files(tmp_path)) == 3 * 2
    assert values(table.read(), "seas", "plays") == values(df, "seas", "plays")
    assert all(spark.conf.get(key, None) is None for key in CONCURRENT_WRITERS_CONF)


def test_store_as_of_raises_when_history_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no history"):
        history.store_as_of(spark, str(tmp_path), "2024-11-03")


def test_chart_becomes_stale_at_first_arrival_on_or_after_request_date(spark, tmp_path):
    arrivals = [(ARRIVALS[0], 1), (ARRIVALS[1], 1), (ARRIVALS[3], 30), (ARRIVALS[3], 1)]
    passes = [
        {"loaded_at": timestamp, "air_yards": air_yards}
        for timestamp, air_yards in arrivals
    ]
    passes.append({"loaded_at": ARRIVALS[0], "air_yards": 1, "week": 2})
    requests = [
        {"requested_at": timestamp}
        for timestamp in (*ARRIVALS, ARRIVALS[3] + timedelta(1))
    ]
    data_dir = write_tables(
        tmp_path, pbp=passes, view_requests=[*requests, {"week_lo": 3}, {"team": "nyg"}]
    )
    result = freshness.chart_freshness(spark, data_dir)
    days = [timestamp.date() for timestamp in ARRIVALS]
    assert values(result, *result.columns) == [
        (1, 0, 3, 0, 1.0, days[0]),
        (2, 2, 1, 1, 0.25, days[1]),
        (3, 2, 1, 1, 0.25, days[3]),
        (4, 2, 1, 1, 0.25, days[3]),
        (5, 3, 0, 0, 0.0, None),
    ]


def test_freshness_from_saved_history_matches_sql_for_any_request_date(spark, tmp_path):
    generator = EdgeCaseGenerator(seed=4)
    rng = random.Random(4)

    def assign_arrival_times(rows: list[dict], timestamp_col: str) -> list[dict]:
        return [
            row | {timestamp_col: rng.choice(ARRIVALS) + timedelta(rng.randrange(2))}
            for row in rows
        ]

    requests = assign_arrival_times(
        [generator.request() for _ in range(400)], "requested_at"
    )
    data_dir = write_tables(
        tmp_path / "all",
        pbp=assign_arrival_times(generator.pbp()[:1500], "loaded_at"),
        charts=assign_arrival_times(
            [generator.chart() for _ in range(600)], "charted_at"
        ),
        plays=assign_arrival_times(
            [generator.logged_play() for _ in range(2000)], "loaded_at"
        ),
        games=[generator.game() for _ in range(45)],
        view_requests=requests,
    )
    history.metric_store_history(spark, data_dir, str(tmp_path / "out"))
    requests_only_dir = write_tables(tmp_path / "requests", view_requests=requests)
    result = freshness.chart_freshness(spark, requests_only_dir, str(tmp_path / "out"))
    assert_same_rows(result, run_sql(data_dir, freshness_sql.CHART_FRESHNESS))


def test_freshness_does_not_shuffle_unrequested_versions(spark, tmp_path, configure):
    passes = [*make_guest_passes(30), {"air_yards": 1}, {"air_yards": 30}]
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result = freshness.chart_freshness(
        spark, write_tables(tmp_path, pbp=passes, view_requests=[{}])
    )
    assert (
        max(
            exchange.rows
            for exchange in collect_exchanges(result)
            if "category" in exchange.columns
        )
        == 2
    )
    assert [tuple(row) for row in result.collect()] == [
        (1, 0, 2, 0, 0.5, KICKOFF.date())
    ]


def test_share_denominator_includes_plays_of_unrequested_teams(spark, tmp_path):
    late_arrival = KICKOFF + timedelta(3)
    charts = [{"shell": "3"}, {"shell": "3", "def": "DAL", "charted_at": late_arrival}]
    data_dir = write_tables(tmp_path, charts=charts, games=[{}])
    requested_keys = spark.createDataFrame(
        [("MIN", 2024, "Shell Coverages")] * 2,
        "team STRING, seas INT, metric_type STRING",
    )
    versions = history.build_share_versions(
        Sources.read(spark, data_dir), requested_keys
    )
    assert values(versions, "team", "category", "rate", "valid_from", "valid_to") == [
        ("MIN", "Cover 3", 0.5, late_arrival.date(), None),
        ("MIN", "Cover 3", 1.0, KICKOFF.date(), late_arrival.date()),
    ]
