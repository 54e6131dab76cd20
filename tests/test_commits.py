"""Fault injection tests verifying that committed data stays readable when a load or snapshot fails at any point."""

import csv
import itertools
import json
import time
from functools import partial

import pytest
from pyspark.sql.functions import expr, lit

from playmix.concurrency import run_concurrently
from playmix.plans import ingest
from playmix.sources import commits, feeds
from playmix.sources.commits import OutputFolder
from playmix.sources.snapshots import read_snapshot, stage_snapshot, write_snapshot
from tests.helpers import list_data_files, frame, values, write_tables


class SimulatedCrash(BaseException):
    """Simulates an application crash that bypasses cleanup handlers."""


def make_notes_df(spark, **note_by_season):
    values_sql = ", ".join(
        f"('{note}', int({season[1:]}))" for season, note in note_by_season.items()
    )
    return spark.sql(
        f"SELECT * FROM VALUES {values_sql} AS rows(note, season)"
    ).coalesce(1)


def read_notes(spark, folder, table: str = "notes") -> list[tuple]:
    return values(
        read_snapshot(spark, str(folder), table, "note STRING, season INT"),
        "season",
        "note",
    )


def visible_files(folder) -> set:
    return {path for path in list_data_files(folder) if "_commits" not in path.parts}


def fail_after(patch, num_moves: int, exc_type: type[BaseException]) -> None:
    call_counter = itertools.count()
    original_move = commits.move

    def failing_move(*args):
        if next(call_counter) == num_moves:
            raise exc_type
        original_move(*args)

    patch.setattr(commits, "move", failing_move)


@pytest.mark.parametrize(
    "options",
    [{}, {"partition_by": ["season"]}, {"partition_by": ["season"], "season": 2024}],
)
def test_task_failure_mid_write_preserves_previous_snapshot(spark, tmp_path, options):
    write_snapshot(
        make_notes_df(spark, s2023="a", s2024="b"),
        str(tmp_path),
        "notes",
        options.get("partition_by", ()),
    )
    files_before = visible_files(tmp_path)
    failing_df = spark.range(0, 100, 1, 4).selectExpr(
        "string(1 / (id - 90)) AS note", "2024 AS season"
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        write_snapshot(failing_df, str(tmp_path), "notes", **options)
    assert visible_files(tmp_path) == files_before and read_notes(spark, tmp_path) == [
        (2023, "a"),
        (2024, "b"),
    ]

    write_snapshot(failing_df.limit(0), str(tmp_path), "notes", **options)
    assert read_notes(spark, tmp_path) == ([(2023, "a")] if "season" in options else [])


@pytest.mark.parametrize("failure", [SimulatedCrash, OSError])
def test_commit_interrupted_at_any_rename_leaves_tables_unchanged(
    spark, tmp_path, monkeypatch, failure
):
    folder = tmp_path / "my [out]"
    output = OutputFolder(spark, str(folder))

    def load(df, seasons) -> None:
        with output.commit() as commit:
            stage_snapshot(commit, df, "by/season", ["season"], seasons)
            stage_snapshot(commit, df, "whole", [])

    load(make_notes_df(spark, sNULL="old", s2022="old", s2023="old"), None)
    files_before = visible_files(folder)
    new_df = make_notes_df(spark, sNULL="new", s2024="new")
    # Eight renames: two for each of the three replaced paths, one for the new partition, then the commit marker.
    for num_moves in range(8 if failure is SimulatedCrash else 7):
        with monkeypatch.context() as patch, pytest.raises(failure):
            fail_after(patch, num_moves, failure)
            load(new_df, [None, 2023, 2024])
        if failure is SimulatedCrash:
            old_rows = [(None, "old"), (2022, "old"), (2023, "old")]
            assert (
                read_notes(spark, folder, "by/season")
                == read_notes(spark, folder, "whole")
                == old_rows
            )
            assert output.recover("whole")
        assert visible_files(folder) == files_before

    with monkeypatch.context() as patch, pytest.raises(failure):
        fail_after(patch, 4, failure)
        load(new_df, [None, 2023, 2024])
    load(new_df, [None, 2023, 2024])
    assert read_notes(spark, folder, "by/season") == [
        (None, "new"),
        (2022, "old"),
        (2024, "new"),
    ]
    assert read_notes(spark, folder, "whole") == [(None, "new"), (2024, "new")]


def test_undo_rolls_back_commits_in_reverse_order_despite_interruptions(
    spark, tmp_path, monkeypatch
):
    output = OutputFolder(spark, str(tmp_path))
    for note in "abcde":
        write_snapshot(
            make_notes_df(spark, s2024=note), str(tmp_path), "notes", season=2024
        )
    for num_moves, note in enumerate("dcb", 1):
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            fail_after(patch, num_moves, SimulatedCrash)
            output.undo()
        assert read_notes(spark, tmp_path) == [(2024, note)]
        output.undo()
        assert read_notes(spark, tmp_path) == [(2024, note)]
    output.undo()
    output.undo()
    assert read_notes(spark, tmp_path) == []
    with pytest.raises(FileNotFoundError, match="no commit"):
        output.undo()


def test_concurrent_staging_recovers_crashed_commit_once(spark, tmp_path, monkeypatch):
    output = OutputFolder(spark, str(tmp_path))
    tables = ["first", "second"]
    original_move = commits.move

    def load(note: str) -> None:
        df = make_notes_df(spark, s2024=note)
        with output.commit() as commit:
            run_concurrently(
                spark,
                *(partial(stage_snapshot, commit, df, table, []) for table in tables),
            )

    def slow_move(*args):
        time.sleep(0.1)
        original_move(*args)

    load("old")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        fail_after(patch, 4, SimulatedCrash)
        load("lost")
    monkeypatch.setattr(commits, "move", slow_move)
    load("new")
    assert [read_notes(spark, tmp_path, table) for table in tables] == [
        [(2024, "new")]
    ] * 2
    output.undo()
    assert [read_notes(spark, tmp_path, table) for table in tables] == [
        [(2024, "old")]
    ] * 2


def test_undo_rolls_back_latest_commit_despite_earlier_crashed_commit(
    spark, tmp_path, monkeypatch
):
    write_snapshot(make_notes_df(spark, s2024="old"), str(tmp_path), "notes")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        fail_after(patch, 1, SimulatedCrash)
        write_snapshot(make_notes_df(spark, s2024="lost"), str(tmp_path), "other")
    write_snapshot(make_notes_df(spark, s2024="new"), str(tmp_path), "notes")
    OutputFolder(spark, str(tmp_path)).undo()
    assert read_notes(spark, tmp_path) == [(2024, "old")]


def test_season_overwrite_requires_snapshot_partitioned_by_season(spark, tmp_path):
    write_snapshot(make_notes_df(spark, s2023="a", s2024="b"), str(tmp_path), "notes")
    with pytest.raises(ValueError, match="not divided by season"):
        write_snapshot(
            make_notes_df(spark, s2024="c"), str(tmp_path), "notes", season=2024
        )
    assert read_notes(spark, tmp_path) == [(2023, "a"), (2024, "b")]


def test_season_overwrite_preserves_subpartition_layout_and_ignores_other_seasons(
    spark, tmp_path
):
    def write(df, **options) -> None:
        write_snapshot(
            df.withColumn("league", lit("A")),
            str(tmp_path),
            "notes",
            ["season", "league"],
            **options,
        )

    write(make_notes_df(spark, s2023="a", s2024="b"))
    write(make_notes_df(spark, s2023="c", s2024="d"), season=2024)
    assert read_notes(spark, tmp_path) == [(2023, "a"), (2024, "d")]
    assert len(list_data_files(tmp_path)) == 3


def make_pull(run_id: int, season: int, feed: str, **overrides) -> dict:
    body = json.dumps([{"gid": run_id, "pid": 1}])
    return {
        "run_id": run_id,
        "season": season,
        "feed": feed,
        "start": 0,
        "body": body,
        **overrides,
    }


@pytest.mark.parametrize("season", [2024, None])
def test_failure_in_last_snapshot_leaves_all_feed_outputs_unchanged(
    spark, tmp_path, monkeypatch, season
):
    selected_feeds = [feeds.GAMES, feeds.PLAYS]
    old_pages = [
        make_pull(1, 2023, "plays"),
        make_pull(2, 2024, "plays"),
        make_pull(2, 2024, "games"),
    ]
    ingest.ingest_feeds(
        frame(spark, "feed_pages", old_pages), selected_feeds, str(tmp_path)
    )
    files_before = visible_files(tmp_path)

    def failing_snapshot(commit, df, table, *args):
        stage_snapshot(
            commit,
            df.withColumn("pid", expr("int(raise_error('made-up failure'))")),
            table,
            *args,
        )

    monkeypatch.setattr(ingest, "stage_snapshot", failing_snapshot)
    new_pages_df = frame(
        spark, "feed_pages", [make_pull(3, 2024, "plays"), make_pull(3, 2024, "games")]
    )
    with pytest.raises(Exception, match="made-up failure"):
        ingest.ingest_feeds(new_pages_df, selected_feeds, str(tmp_path), season)
    assert visible_files(tmp_path) == files_before
    stored = [
        ingest.read_stored_records(OutputFolder(spark, str(tmp_path)), feed)
        for feed in selected_feeds
    ]
    assert values(ingest.list_records(stored), "feed", "gid") == [
        ("games", 2),
        ("plays", 1),
        ("plays", 2),
    ]


def test_undo_load_restores_emptied_season(spark, tmp_path):
    output_dir = tmp_path / "out"
    pages = [make_pull(1, 2024, "plays"), make_pull(2, 2024, "plays", status=503)]
    for count in (1, 2):
        data_dir = write_tables(tmp_path / str(count), feed_pages=pages[:count])
        assert (
            ingest.ingest_season(
                spark, data_dir, str(output_dir), feed_names=("plays",)
            ).count()
            == 2 - count
        )
    assert values(ingest.undo_load(spark, str(output_dir)), "feed", "run_id") == [
        ("plays", 1)
    ]
    csv_by_dir = {
        path.parts[-4]: path.read_text()
        for path in visible_files(output_dir)
        if path.suffix == ".csv"
    }
    assert [
        row["gid"] for row in csv.DictReader(csv_by_dir.pop("snapshots").splitlines())
    ] == ["1"] and not csv_by_dir
