"""Tests for the feed change log: hand-computed cases and incremental loads with late pages. All pages are synthetic."""

import json
import random

import pytest

from playmix.plans import feed_changes, feed_changes_sql
from playmix.sources import feeds
from tests.helpers import (
    assert_same_rows,
    list_data_files,
    run_sql,
    values,
    write_tables,
)


def make_run_pages(run_id: int, *pages: list[dict], **columns) -> list[dict]:
    return [
        {
            "run_id": run_id,
            "start": 1000 * page_index,
            "body": json.dumps(records),
            **columns,
        }
        for page_index, records in enumerate(pages)
    ]


def make_play(pid: int | None, **fields) -> dict:
    return {"gid": 1, "pid": pid, **fields}


def test_only_complete_runs_emit_deletes_and_values_are_compared_after_normalization(
    spark, tmp_path
):
    pages = make_run_pages(
        1,
        [make_play(1, off="NYG"), make_play(2), make_play(None)],
        [make_play(1, off="CLV", ttp="2.50"), make_play(3)],
        [],
    )
    pages += make_run_pages(
        2, [make_play(1, off="CLE", ttp=2.5), make_play(2, shell=3, box=7)]
    )
    pages += (
        make_run_pages(3, [make_play(2, shell="3")], [])
        + make_run_pages(4, [make_play(3)])
        + make_run_pages(5, [], league="B")
    )
    pages += make_run_pages(6, [make_play(1)], season=None) + make_run_pages(
        7, [], season=None
    )
    output_dir = tmp_path / "out"
    change_log = feed_changes.feed_change_log(
        spark, write_tables(tmp_path, feed_pages=pages), str(output_dir)
    )
    assert values(change_log, "run_id", "pid", "action", "changed_fields") == [
        *[(1, pid, "insert", None) for pid in (1, 2, 3)],
        (2, 2, "update", "box,shell"),
        (3, 1, "delete", None),
        (3, 2, "update", "box"),
        (3, 3, "delete", None),
        (4, 3, "insert", None),
        (6, 1, "insert", None),
        (7, 1, "delete", None),
    ]
    changes = spark.read.parquet(str(output_dir / "changes/charts"))
    assert values(
        changes.filter("pid = 2").selectExpr("run_id", "before.box a", "after.box b"),
        "run_id",
        "a",
        "b",
    ) == [
        (1, None, None),
        (2, None, 7),
        (3, 7, None),
    ]
    current = spark.read.parquet(str(output_dir / "current/charts"))
    assert values(current, "season", "pid", "shell") == [
        (2024, 2, "3"),
        (2024, 3, None),
    ]


def test_change_log_is_independent_of_page_arrival_order(spark, tmp_path):
    rng, pages = random.Random(4), []
    for run_id in range(24):
        data_pages = [
            [
                make_play(rng.randrange(6), dwn=rng.choice([1, 2, None]))
                for _ in range(3)
            ]
            for _ in range(2)
        ]
        run_columns = {
            "league": rng.choice("AB"),
            "season": rng.choice([None, 2024]),
            "feed": "plays",
        }
        pages += make_run_pages(
            run_id, *[*data_pages, []][: rng.randint(1, 3)], **run_columns
        )
    rng.shuffle(pages)
    for page_count in (len(pages) // 2, len(pages) - 2, len(pages)):
        data_dir = write_tables(
            tmp_path / str(page_count), feed_pages=pages[:page_count] + pages[:3]
        )
        change_log = feed_changes.feed_change_log(
            spark, data_dir, str(tmp_path / "out")
        )
        assert_same_rows(change_log, run_sql(data_dir, feed_changes_sql.CHANGE_LOG))

    replayed_state = {}
    for change in (
        spark.read.parquet(str(tmp_path / "out/changes/plays"))
        .orderBy("run_id")
        .collect()
    ):
        key = change.league, change.season, change.pid
        assert replayed_state.get(key) == change.before
        replayed_state[key] = change.after
    current = spark.read.parquet(str(tmp_path / "out/current/plays"))
    expected = {(*key, after.dwn) for key, after in replayed_state.items() if after}
    assert sorted(values(current, "league", "season", "pid", "dwn"), key=str) == sorted(
        expected, key=str
    )


def test_incremental_load_parses_only_new_runs_and_rewrites_only_their_partitions(
    spark, tmp_path, monkeypatch
):
    output_dir = tmp_path / "out"
    initial_pages = make_run_pages(1, [make_play(1)], season=2023) + make_run_pages(
        3, [make_play(1)]
    )
    first_dir = write_tables(tmp_path / "first", feed_pages=initial_pages)
    feed_changes.feed_change_log(spark, first_dir, str(output_dir))
    files_before = list_data_files(output_dir)
    assert (
        feed_changes.feed_change_log(spark, first_dir, str(output_dir)).count() == 2
        and list_data_files(output_dir) == files_before
    )

    parsed_run_ids = []
    original_page_log = feeds.page_log
    monkeypatch.setattr(
        feeds,
        "page_log",
        lambda pages: parsed_run_ids.extend(values(pages, "run_id"))
        or original_page_log(pages),
    )
    second_dir = write_tables(
        tmp_path / "second", feed_pages=initial_pages + make_run_pages(4, [])
    )
    change_log = feed_changes.feed_change_log(spark, second_dir, str(output_dir))
    assert parsed_run_ids == [(4,)] and values(change_log, "run_id", "action") == [
        (1, "insert"),
        (3, "insert"),
        (4, "delete"),
    ]
    assert {
        path for path in files_before if "season=2023" in path.parts
    } <= list_data_files(output_dir)

    late_dir = write_tables(
        tmp_path / "late",
        feed_pages=make_run_pages(2, [make_play(1)]) + make_run_pages(4, []),
    )
    with pytest.raises(ValueError, match="Run 3 of charts has to be applied again"):
        feed_changes.feed_change_log(spark, late_dir, str(output_dir))
