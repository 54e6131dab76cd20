"""Hand-computed cases for team views and chart tables."""

from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from playmix import catalog
from playmix.functions.display import label_size, percent_label
from playmix.plans import charts, charts_sql, metrics_sql, views
from playmix.workspace import get_shared_folder
from tests.helpers import (
    assert_same_rows,
    list_data_files,
    frame,
    run_sql,
    values,
    write_tables,
)

FIRST_WEEK = [{"air_yards": depth} for depth in (-2, 0, 3, 5, 5, 5.5, 10, 21)]
EXCLUDED_PLAYS = [
    {"air_yards": None},
    {"air_yards": 1, "epa": None},
    {"air_yards": 1, "pass": 0},
]
SECOND_WEEK = [{"week": 2, "defteam": "WAS", "air_yards": depth} for depth in (4, 25)]


@pytest.fixture
def two_weeks(tmp_path) -> str:
    return write_tables(
        tmp_path / "in",
        pbp=FIRST_WEEK + EXCLUDED_PLAYS + SECOND_WEEK,
        schedules=[{"home_score": 6, "away_score": 28}],
        teams=[{"team_abbr": "NYG", "team_name": "New York"}],
        palette=[{"category": "21+", "color": "#123456"}],
        view_requests=[
            {},
            {"team": "nyg"},
            {"week_lo": 2, "week_hi": 1},
            {"metric": "Air_Yards"},
        ],
    )


def test_chart_table_matches_hand_computed_values(spark, two_weeks, tmp_path):
    segments = charts.chart_table(spark, two_weeks, str(tmp_path))
    assert values(
        segments, "week", "bottom", "top", "category", "category_rank", "rate2", "fill"
    ) == [
        (1, 0.0, 0.125, None, None, "12%", None),
        (1, 0.125, 0.375, "Behind LOS", 6, "25%", None),
        (1, 0.375, 0.75, "1-5", 5, "38%", None),
        (1, 0.75, 0.875, "6-10", 4, "12%", None),
        (1, 0.875, 1.0, "21+", 1, "12%", "#123456"),
        (2, 0.0, 0.5, "1-5", 5, "50%", None),
        (2, 0.5, 1.0, "21+", 1, "50%", "#123456"),
    ]
    captions = spark.read.parquet(str(tmp_path / "captions"))
    assert values(captions, "request_id", "title", "subtitle", "file_name") == [
        (1, "New York Air Yards", "2024  | Weeks 1 - 2", "Air Yards_NYG_Weeks_1-2.png")
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "legend")),
        run_sql(two_weeks, charts_sql.LEGEND),
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "footers")),
        run_sql(two_weeks, charts_sql.FOOTERS),
    )


def test_default_view_averages_only_weeks_where_category_is_present(spark, two_weeks):
    assert values(
        views.default_team_view(spark, two_weeks),
        "row_rank",
        "category",
        "week",
        "avg_rate",
    ) == [
        (1, "6-10", 1, 0.125),
        (2, None, 1, 0.125),
        (3, "Behind LOS", 1, 0.25),
        (4, "21+", 1, 0.3125),
        (5, "21+", 2, 0.3125),
        (6, "1-5", 1, 0.4375),
        (7, "1-5", 2, 0.4375),
    ]


@pytest.mark.parametrize(
    ("metric", "sql"),
    [
        (catalog.SHELL_COVERAGES, metrics_sql.SHELL_COVERAGES),
        (catalog.MEN_IN_BOX, metrics_sql.MEN_IN_BOX),
    ],
    ids=["shares of the opponent", "shares of the defence"],
)
def test_default_view_accepts_custom_metric_team_and_season(
    spark, hostile_dir, metric, sql
):
    view = views.default_team_view(
        spark, hostile_dir, metric, team="CLE", season=2023, weeks=(2, 19)
    )
    columns = "seas, week, opp, category, plays, rate"
    expected = run_sql(
        hostile_dir,
        f"SELECT {columns} FROM ({sql}) WHERE team = 'CLE' AND seas = 2023 AND week >= 2",
    )
    assert expected.num_rows
    assert_same_rows(view.select(*columns.split(", ")), expected)


@pytest.fixture(scope="module")
def every_metric(spark, tmp_path_factory) -> tuple[str, str]:
    """Return input and store directories where every menu metric has one play per side in each of two seasons."""
    chart_fields = {
        "concept": "Trap",
        "shell": "3",
        "rte": "9 - Go",
        "ttp": "2",
        "ttpr": "2",
        "qb_pos": "S",
    }
    sides = [{"off": "NYG", "def": "MIN"}, {"off": "MIN", "def": "NYG"}]
    pbp_rows = [{"air_yards": 1, "rush": 1}, {"pass": 0, "rush": 1, "yards_gained": 1}]
    data_dir = write_tables(
        tmp_path_factory.mktemp("every_metric"),
        charts=[chart_fields | side | {"gid": gid} for gid in (1, 2) for side in sides],
        games=[{"seas": 2023}, {"week": 5}],
        pbp=[
            play | period
            for play in pbp_rows
            for period in ({"season": 2023}, {"week": 5})
        ],
    )
    return data_dir, views.open_store(spark, data_dir).root


@pytest.mark.parametrize("metric", catalog.MENU_METRICS, ids=lambda metric: metric.name)
def test_every_menu_metric_defaults_to_current_season(spark, every_metric, metric):
    data_dir, store_dir = every_metric
    (row,) = views.default_team_view(spark, data_dir, metric).collect()
    assert (row.seas, row.week, row.opp, row.rate2) == (2024, 5, "MIN", "100%")
    assert views.default_team_view(
        spark, data_dir, metric, store_dir=store_dir
    ).collect() == [row]


def test_view_is_served_from_store_without_source_plays(spark, two_weeks, tmp_path):
    store = views.open_store(spark, two_weeks, metrics=[catalog.AIR_YARDS])
    games = [
        {"home_score": 6, "away_score": 28},
        {"home_team": "DAL", "away_team": "NYG"},
        {"season": 2023, "week": 2},
    ]
    data_dir = write_tables(tmp_path / "no plays", schedules=games)
    files_before = list_data_files(Path(get_shared_folder(spark).removeprefix("file:")))
    view = views.serve_view(spark, data_dir, store.root).filter("category = '21+'")
    assert values(
        view, "seas", "week", "game_id", "avg_rate", "rate2", "result", "team_name"
    ) == [
        (2024, 1, 1, 0.3125, "12%", "L", None),
        (2024, 1, 2, 0.3125, "12%", "T", None),
        (2024, 2, None, 0.3125, "50%", None, None),
    ]
    assert views.serve_view(spark, data_dir, store.root, catalog.DOWNS).isEmpty()
    assert files_before and files_before == list_data_files(
        Path(get_shared_folder(spark).removeprefix("file:"))
    )


def test_games_by_team_returns_results_and_scores(spark):
    games = [
        {"home_score": 6, "away_score": 28},
        {"home_score": 3},
        {"away_team": "NYG", "home_score": 0, "away_score": 1},
    ]
    assert values(
        views.games_by_team(frame(spark, "schedules", games)),
        "game_id",
        "team",
        "result",
        "score_text",
    ) == [
        (1, "MIN", "W", "6-28"),
        (1, "NYG", "L", "6-28"),
        (2, "MIN", "T", "3-NA"),
        (2, "NYG", "T", "3-NA"),
        (3, "NYG", "W", "0-1"),
    ]


def test_labels_round_half_to_even_and_pad_to_max_width(spark):
    rates = [(0.125, 0.5), (23 / 40, 0.6), (0.05, 0.95), (0.05, 0.094), (0.004, 0.996)]
    labels = spark.range(1).select(
        *(percent_label(lit(rate), lit(max_rate)) for rate, max_rate in rates)
    )
    assert list(labels.first()) == ["12%", "57%", " 5%", "5%", "  0%"]
    sizes = spark.range(1).select(
        *(
            label_size(lit(span), lit(rate))
            for span, rate in [(5, 0.3), (6, 0.3), (16, 0.01)]
        )
    )
    assert list(sizes.first()) == [5.0, 4.0, 1.2]


def test_republishing_overwrites_existing_views(spark, two_weeks, tmp_path):
    views.publish_team_views(spark, two_weeks, str(tmp_path))
    assert (
        spark.read.parquet(
            str(tmp_path / "team_views/metric_type=Air Yards/seas=2024")
        ).count()
        == 7
    )
    other_dir = write_tables(
        tmp_path / "other", pbp=[{"season": 2023}], teams=[{"team_abbr": "NYG"}]
    )
    assert values(
        views.publish_team_views(spark, other_dir, str(tmp_path))
        .select("seas")
        .distinct(),
        "seas",
    ) == [(2023,)]


def test_missing_store_raises_file_not_found(spark, two_weeks, tmp_path):
    with pytest.raises(FileNotFoundError, match="no metric store"):
        views.team_view(spark, two_weeks, store_dir=str(tmp_path / "stroe"))
