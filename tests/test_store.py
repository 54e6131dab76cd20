"""Tests for metric store builds, refreshes, backfills and upserts, and for merging charting corrections."""

import random
from datetime import timedelta

import pytest

from playmix.plans import builds
from playmix.plans.builds_sql import STORE_MANIFEST
from playmix.plans.corrections import CurrentChartsTable, merge_charts
from playmix.plans.corrections_sql import LATEST_VERSIONS
from playmix.plans.metrics import Sources
from playmix.plans.metrics_sql import STORED_SHARES
from playmix.sources.schemas import SHARES_SCHEMA
from playmix.sources.store import MetricStore, share_table
from tests.helpers import (
    KICKOFF,
    assert_same_rows,
    list_data_files,
    run_sql,
    values,
    write_tables,
)
from tests.hostile import EdgeCaseGenerator


def read_per_metric_rows(spark, root):
    return spark.read.schema(SHARES_SCHEMA).parquet(str(root / "metrics")).drop("name")


def assert_store_equals(spark, root, expected):
    assert_same_rows(MetricStore(spark, str(root)).combined.read(), expected)
    assert_same_rows(read_per_metric_rows(spark, root), expected)


def test_build_overwrites_store_and_preserves_unrelated_files(
    spark, hostile_dir, tmp_path
):
    root = tmp_path / "my store [1]"
    builds.build_metric_store(spark, hostile_dir, str(root))
    assert_same_rows(
        MetricStore(spark, str(root)).combined.read(),
        run_sql(hostile_dir, STORED_SHARES),
    )
    assert (root / "metrics/name=Men_in_Box").is_dir()

    (root / "notes.txt").write_text("mine")
    one_play_dir = write_tables(tmp_path / "in", pbp=[{}])
    assert_same_rows(
        builds.build_metric_store(spark, one_play_dir, str(root)),
        run_sql(one_play_dir, STORED_SHARES),
    )
    assert MetricStore(spark, str(root)).read_metrics(["Men in Box"]).isEmpty()
    assert (root / "notes.txt").read_text() == "mine"


def test_refresh_drops_stale_partitions_and_preserves_other_seasons(spark, tmp_path):
    root = tmp_path / "store"
    old_play = {"season": 2023, "air_yards": 3}
    before_dir = write_tables(
        tmp_path / "before",
        pbp=[old_play, {"air_yards": 3}, {"week": 2}],
        charts=[{"gid": 9}],
    )
    builds.build_metric_store(spark, before_dir, str(root))
    other_season_files = {
        path for path in list_data_files(root) if "seas=2024" not in str(path)
    }

    after_dir = write_tables(
        tmp_path / "after", pbp=[{"season": 2023, "down": 4}, {"down": 2}]
    )
    expected = run_sql(
        write_tables(
            tmp_path / "both", pbp=[old_play, {"down": 2}], charts=[{"gid": 9}]
        ),
        STORED_SHARES,
    )
    builds.refresh_store(spark, after_dir, str(root))
    assert_store_equals(spark, root, expected)
    builds.build_metric_store(spark, after_dir, str(root), season=2024)
    assert_store_equals(spark, root, expected)
    assert other_season_files <= list_data_files(root)


def test_backfill_resumes_and_rewrites_partially_written_season(
    spark, hostile_dir, tmp_path, monkeypatch
):
    store = MetricStore(spark, str(tmp_path))
    seasons = builds.backfill_seasons(store, Sources.read(spark, hostile_dir))
    assert next(seasons) == 2021
    first_season_files = list_data_files(tmp_path)

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("playmix.sources.store._with_name", lambda shares: 1 / 0)
        next(seasons)
    assert store.finished_seasons() == {2021}
    assert values(store.combined.read().select("seas").distinct(), "seas") == [(2021,)]

    assert_same_rows(
        builds.backfill_store(spark, hostile_dir, str(tmp_path)),
        run_sql(hostile_dir, STORE_MANIFEST),
    )
    assert_store_equals(spark, tmp_path, run_sql(hostile_dir, STORED_SHARES))
    assert first_season_files <= list_data_files(tmp_path)
    assert store.finished_seasons() == {2021, 2023, 2024, None}


def test_late_play_upsert_recomputes_team_week_rates_idempotently(spark, tmp_path):
    root = tmp_path / "store"
    on_time = [
        {},
        {"week": 2},
        {"posteam": "DAL"},
        {"down": 3, "loaded_at": KICKOFF + timedelta(hours=48)},
    ]
    late = [
        {
            "down": 2,
            "defteam": None,
            "loaded_at": KICKOFF + timedelta(hours=48, microseconds=1),
        }
    ] * 2
    charting_tables = {"charts": [{}], "games": [{}]}
    builds.build_metric_store(
        spark,
        write_tables(tmp_path / "before", pbp=on_time, **charting_tables),
        str(root),
    )
    other_week_files = list_data_files(root / "combined/seas=2024/week=2")
    charted_metric_files = list_data_files(root / "metrics/name=Play_Action")

    data_dir = write_tables(tmp_path / "after", pbp=on_time + late, **charting_tables)
    changes = builds.upsert_store(spark, data_dir, str(root)).filter(
        "metric_type = 'Downs'"
    )
    assert values(
        changes, "category", "action", "old_plays", "plays", "old_rate", "rate"
    ) == [
        ("1st", "update", 1, 1, 0.5, 0.25),
        ("2nd", "insert", None, 2, None, 0.5),
        ("3rd", "update", 1, 1, 0.5, 0.25),
    ]
    combined_files = list_data_files(root / "combined")
    assert other_week_files <= combined_files
    assert builds.upsert_store(
        spark, data_dir, str(root), loaded_since="2024-11-03"
    ).isEmpty()
    assert combined_files == list_data_files(root / "combined")
    assert_store_equals(spark, root, run_sql(data_dir, STORED_SHARES))
    assert charted_metric_files and charted_metric_files <= list_data_files(root)


def test_upsert_resumes_from_last_watermark(spark, tmp_path):
    root, rows = tmp_path / "store", [{}]
    builds.build_metric_store(spark, write_tables(tmp_path / "0", pbp=rows), str(root))
    for run, delays in enumerate([{2022: 5, 2023: 6}, {2024: 7}], 1):
        existing_files = list_data_files(root / "metrics/name=Downs/seas=2022")
        rows += [
            {"season": season, "loaded_at": KICKOFF + timedelta(days)}
            for season, days in delays.items()
        ]
        data_dir = write_tables(tmp_path / str(run), pbp=rows)
        builds.upsert_store(spark, data_dir, str(root))
    assert existing_files and existing_files <= list_data_files(root)
    assert_store_equals(spark, root, run_sql(data_dir, STORED_SHARES))


def test_failed_job_preserves_existing_partition(spark, tmp_path):
    table = share_table(spark, str(tmp_path / "shares"))
    df = spark.createDataFrame(
        [(2024, "NYG", "MIN", 1, "1st", 1, 1.0, "Downs")], SHARES_SCHEMA
    )
    table.overwrite(df)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(df.withColumn("rate", df.rate / (df.plays - 1)), [{"seas": 2024}])
    assert_same_rows(table.read(), df)


def test_merge_charts_is_order_independent_and_idempotent(spark, tmp_path):
    generator = EdgeCaseGenerator(seed=5)
    charts = generator.delivered(generator.chart, "charted_at", 2500)
    random.Random(5).shuffle(charts)
    table_dir = str(tmp_path / "table")
    for batch_id, batch in enumerate([charts[:1000], charts[1000:], charts[:1500]]):
        current = merge_charts(
            spark, write_tables(tmp_path / str(batch_id), charts=batch), table_dir
        )
    all_charts_dir = write_tables(tmp_path / "all", charts=charts)
    assert_same_rows(current, run_sql(all_charts_dir, LATEST_VERSIONS))
    null_key_rows = run_sql(
        all_charts_dir, "SELECT DISTINCT * FROM charts WHERE pid IS NULL"
    )
    assert_same_rows(CurrentChartsTable(spark, table_dir).read_unkeyed(), null_key_rows)


def test_correction_clears_old_week_partition_and_preserves_others(spark, tmp_path):
    def make_chart_row(pid: int, days: int, shell: str | None) -> dict:
        return {
            "pid": pid,
            "charted_at": KICKOFF + timedelta(days=days),
            "shell": shell,
        }

    table = tmp_path / "table"
    merge_charts(
        spark,
        write_tables(
            tmp_path / "first",
            charts=[make_chart_row(1, 0, "3"), make_chart_row(2, 30, "4")],
        ),
        str(table),
    )
    other_week_files = list_data_files(table / "current/charted_week=2024-12-02")
    current = merge_charts(
        spark,
        write_tables(tmp_path / "second", charts=[make_chart_row(1, 60, None)]),
        str(table),
    )
    assert values(current, "pid", "shell") == [(1, None), (2, "4")]
    assert other_week_files and other_week_files <= list_data_files(table)
