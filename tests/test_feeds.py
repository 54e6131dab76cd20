"""Tests for ingestion, snapshots and feed audits. The malformed page bodies are synthetic."""

import csv
import json
import random

import pytest
from pyspark.sql.functions import col

from playmix.functions.json_text import record_count
from playmix.plans import feed_audits, ingest
from playmix.sources import feeds
from playmix.sources.snapshots import read_snapshot, write_snapshot
from tests.helpers import (
    arrow_table,
    assert_same_rows,
    list_data_files,
    frame,
    values,
    write_tables,
)


def make_page(*records: dict, **columns) -> dict:
    return {"body": json.dumps(records), **columns}


def read_csv_rows(folder) -> list[dict]:
    return [
        row
        for path in folder.rglob("*.csv")
        for row in csv.DictReader(path.read_text().splitlines())
    ]


def test_record_count_accepts_only_json_arrays_of_objects(spark):
    valid_bodies = {
        "[]": 0,
        " [ ]\n": 0,
        "[{}]": 1,
        '[{"a": 1, "a": 2}, {"b": [1, {"c": "]"}]}]': 2,
        '[{"end of page": {}}]': 1,
    }
    malformed_bodies = [
        "",
        "null",
        "{}",
        "[1]",
        "[null]",
        "[[{}]]",
        '[""]',
        "[{}",
        "[{},]",
        "[{}]]",
        "[{}] x",
        "[{}],[{}]",
        "[{}][{}]",
    ]
    malformed_bodies += [
        "[{'a': 1}]",
        '[{"a": NaN}]',
        '[{"a": 01}]',
        '[{"a": "two\nlines"}]',
        '[{"a": "\\q"}]',
        "[{a: 1}]",
        None,
    ]
    pages = frame(
        spark,
        "feed_pages",
        [{"body": body} for body in [*valid_bodies, *malformed_bodies]],
    )
    assert dict(
        pages.select("body", record_count(col("body"))).collect()
    ) == valid_bodies | dict.fromkeys(malformed_bodies)


def test_values_are_cast_to_declared_schema(spark, tmp_path):
    body = """[
        {"pid": 9007199254740993, "shell": 3, "ttp": 2.50, "pru": 4.0, "off": "CLV", "motion": 1},
        {"pid": 2.0, "shell": "03", "ttp": 1e-5, "pru": 4.5, "off": "clv"},
        {"pid": 2.5, "shell": "", "ttp": "1e1", "pru": 3000000000},
        {"pid": 1e30, "shell": null, "ttp": " +2 ", "pru": "many", "off": "NYG"},
        {"pid": [1], "ttp": 1.5E20, "pru": {"n": 1}, "PRU": 5, "off": ""},
        {"pid": true, "ttp": true, "pru": ""},
        {"pid": 900000156886.0, "shell": 3.0, "ttp": 3, "pru": "4"},
        {"pid": " 7 ", "shell": 3e1, "pru": 1e1},
        {"pid": "1e1", "shell": "3.0", "pru": 10.00}
    ]"""
    result = ingest.ingest_charts_feed(
        spark, write_tables(tmp_path, feed_pages=[{"body": body}])
    )
    assert values(result, "position", "pid", "shell", "ttp", "pru", "off") == [
        (1, 9007199254740993, "3", 2.5, 4, "CLE"),
        (2, 2, "03", 1e-5, None, "clv"),
        (3, None, "", None, None, None),
        (4, None, None, 2.0, None, "NYG"),
        (5, None, None, 1.5e20, None, ""),
        (6, None, None, None, None, None),
        (7, 900000156886, "3", 3.0, None, None),
        (8, None, "30", None, 10, None),
        (9, None, "3.0", None, 10, None),
    ]


def test_ingestion_stops_at_bad_page_reports_it_and_overwrites_snapshot(
    spark, tmp_path
):
    output_dir = tmp_path / "out"
    first_batch = [
        make_page({"pid": 1, "off": "CLV"}),
        make_page({"pid": 2}, status=500),
        make_page({"pid": 3}),
        {"body": "[{"},
    ]
    first_batch += [
        make_page({"pid": 1, "off": "CLV"}, start=0),
        make_page({"pid": 8}, run_id=0, season=2023, start=0),
    ]
    result = ingest.ingest_charts_feed(
        spark, write_tables(tmp_path / "first", feed_pages=first_batch), str(output_dir)
    )
    assert values(result, "season", "pid", "off") == [(2023, 8, None), (2024, 1, "CLE")]
    (snapshot_row,) = read_csv_rows(output_dir / "snapshots/charts/season=2024")
    assert (snapshot_row["off"], snapshot_row["def"]) == ("CLV", "NA")
    bad_pages = {
        (row["start"], row["status"], row["state"])
        for row in read_csv_rows(output_dir / "bad_pages/charts")
    }
    assert bad_pages == {("1000", "500", "failed"), ("3000", "200", "malformed")}

    ingest.ingest_charts_feed(
        spark,
        write_tables(tmp_path / "second", feed_pages=[make_page({"pid": 5})]),
        str(output_dir),
    )
    assert [row["pid"] for row in read_csv_rows(output_dir / "snapshots")] == ["5"]
    assert not read_csv_rows(output_dir / "bad_pages")


def test_ingest_season_overwrites_only_its_partition_even_when_empty(spark, tmp_path):
    def make_first_page(run_id: int, season: int | None, feed: str, **columns) -> dict:
        return make_page(
            {"gid": run_id, "pid": 1},
            run_id=run_id,
            season=season,
            feed=feed,
            start=0,
            **columns,
        )

    output_dir = tmp_path / "out"
    initial_pages = [
        make_first_page(1, 2023, "charts"),
        make_first_page(2, None, "charts"),
        make_first_page(3, 2024, "charts"),
        make_first_page(3, 2024, "games"),
    ]
    pages = frame(
        spark,
        "feed_pages",
        [*initial_pages, make_first_page(1, 2023, "games", status=404)],
    )
    ingest.ingest_feeds(pages, [feeds.CHARTS, feeds.GAMES], str(output_dir))
    other_season_files = {
        path for path in list_data_files(output_dir) if "season=2024" not in str(path)
    }

    new_pages = [
        make_first_page(4, 2023, "charts"),
        make_first_page(5, 2024, "charts", status=500),
        make_first_page(5, 2024, "games"),
    ]
    data_dir = write_tables(tmp_path / "in", feed_pages=initial_pages + new_pages)
    for _ in range(2):
        result = ingest.ingest_season(
            spark, data_dir, str(output_dir), feed_names=("charts", "games")
        )
        expected = [
            ("charts", None, 2, 1),
            ("charts", 2023, 1, 1),
            ("games", 2024, 5, None),
        ]
        assert values(result, "feed", "season", "gid", "pid") == expected
    assert other_season_files <= list_data_files(output_dir)
    assert sorted(row["gid"] for row in read_csv_rows(output_dir / "snapshots")) == [
        "1",
        "2",
    ]
    assert sorted(row["status"] for row in read_csv_rows(output_dir / "bad_pages")) == [
        "404",
        "500",
    ]


def test_failed_run_does_not_fall_back_to_earlier_run(spark):
    pages = [
        make_page({"gid": 1}, run_id=1),
        make_page({"gid": 2}, run_id=2, status=None),
        make_page({"gid": 3}, run_id=3, league="B"),
    ]
    pages = frame(
        spark, "feed_pages", [row | {"feed": "games", "start": 0} for row in pages]
    )
    assert values(feeds.read_feed(pages, feeds.GAMES), "gid") == [(3,)]


def test_page_with_different_season_leaves_pagination_gap(spark):
    pages = frame(
        spark,
        "feed_pages",
        [
            make_page({"pid": 1}),
            make_page({"pid": 2}, season=None),
            make_page({"pid": 3}),
        ],
    )
    assert values(feeds.read_feed(pages, feeds.CHARTS), "pid") == [(1,)]


def test_nested_fields_are_flattened_with_dots_in_snapshot_and_underscores_in_table(
    spark, tmp_path
):
    records = (
        {"id": 1, "draft": {"pick": {"number": 3}}},
        {"id": 2, "draft": None},
        {"id": 3, "draft": {"pick": 7}},
    )
    data_dir = write_tables(
        tmp_path, feed_pages=[make_page(*records, feed="players", season=None)]
    )
    result = ingest.ingest_players_feed(
        spark,
        data_dir,
        str(tmp_path),
        "id INT, draft STRUCT<pick: STRUCT<number: INT>>",
    )
    assert values(result, "id", "draft_pick_number") == [(1, 3), (2, None), (3, None)]
    assert [
        row["draft.pick.number"]
        for row in read_csv_rows(tmp_path / "snapshots/players")
    ] == ["3", "NA", "NA"]


def test_ingests_pages_from_partitioned_json_files(spark, tmp_path):
    run_dir = tmp_path / "feed_pages/feed=plays/league=007/season=2024/run_id=5"
    run_dir.mkdir(parents=True)
    for start in (0, 1000, 3000):
        (run_dir / f"{start}.json").write_text(json.dumps([{"pid": start}], indent=2))
    result = ingest.ingest_plays_feed(spark, str(tmp_path))
    assert values(result, "league", "season", "pid") == [
        ("007", 2024, 0),
        ("007", 2024, 1000),
    ]


def test_summarize_pulls_reports_every_stop_reason(spark):
    valid_page = make_page({}, {})
    pages_by_run = {
        1: [valid_page | {"start": 1000}],
        2: [
            valid_page | {"start": 0},
            valid_page | {"start": 1000, "status": None},
            valid_page | {"start": 2000},
        ],
        3: [{"start": 0, "body": None}],
        4: [
            valid_page | {"start": 0},
            valid_page | {"start": 0},
            valid_page | {"start": 500},
            {"start": 1000, "body": "[ ]"},
        ],
        5: [
            valid_page | {"start": 0, "feed": "games"},
            valid_page | {"start": 1000, "feed": "games"},
        ],
    }
    pages = frame(
        spark,
        "feed_pages",
        [
            row | {"run_id": run_id}
            for run_id, rows in pages_by_run.items()
            for row in rows
        ],
    )
    report = feed_audits.summarize_pulls(pages)
    assert values(
        report, "run_id", "stop_reason", "records_kept", "pages_ignored", "resume_start"
    ) == [
        (1, "absent", 0, 1, 0),
        (2, "failed", 2, 2, 1000),
        (3, "malformed", 0, 1, 0),
        (4, "empty", 2, 2, None),
        (5, "unpaged", 2, 1, None),
    ]


def test_profile_fields_handles_deeply_nested_objects(spark):
    nested_record = {"a": {"b": {"c": {"d": {"e": 1}}}}}
    pages = frame(
        spark,
        "feed_pages",
        [
            make_page(
                nested_record,
                nested_record,
                {"a": None},
                {"a": {}},
                {"a": "{}"},
                {"a": [nested_record]},
                {"a": -1},
            )
        ],
    )
    counts = values(
        feed_audits.profile_fields(pages),
        "path",
        "number_values",
        "text_values",
        "null_values",
        "other_values",
    )
    assert counts == [("a", 1, 1, 1, 1), ("a.b.c.d.e", 2, 0, 0, 0)]


def test_profile_fields_handles_duplicate_keys_and_heavy_escaping(spark):
    escaped_page = make_page({'q"\\': '\\"' * 50_000, "": {"": ""}})
    pages = frame(
        spark, "feed_pages", [{"body": '[{"o": {"a": 1, "a": "1"}}]'}, escaped_page]
    )
    counts = values(
        feed_audits.profile_fields(pages), "path", "number_values", "text_values"
    )
    assert counts == [(".", 0, 1), ("o.a", 1, 1), ('q"\\', 0, 1)]


def test_profile_fields_uses_source_json_types(spark):
    body = '[{"a": 1e400, "o": {"b": -1e999}}, {"a": "Infinity", "o": {"b": "~"}}]'
    profile = feed_audits.profile_fields(frame(spark, "feed_pages", [{"body": body}]))
    assert values(profile, "path", "number_values", "text_values") == [
        ("a", 1, 1),
        ("o.b", 1, 1),
    ]


def test_snapshot_round_trips_arbitrary_text(spark, tmp_path):
    fragments = [
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "'",
        "é",
        "😀",
        " ",
        "﻿",
        "\0",
        "N",
        "x",
        "null",
    ]
    rng = random.Random(3)
    texts = [
        None,
        "",
        "x" * 100_000,
        *fragments,
        *("".join(rng.choices(fragments, k=rng.randint(2, 5))) for _ in range(3000)),
    ]
    rows = [{"off": rng.choice(texts), "note": text} for text in texts]
    plays = frame(spark, "plays", rows).select("off", "pid", "note")
    write_snapshot(plays, str(tmp_path), "plays")
    assert_same_rows(
        read_snapshot(spark, str(tmp_path), "plays", plays.schema),
        arrow_table("plays", rows).select(plays.columns),
    )


def test_read_snapshot_rejects_schema_mismatch(spark, tmp_path):
    write_snapshot(frame(spark, "games", [{}]), str(tmp_path), "games")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_snapshot(
            spark, str(tmp_path), "games", "gid BIGINT, week INT, seas INT"
        ).collect()


@pytest.mark.parametrize("name", ["", ".", "../other"])
def test_write_snapshot_rejects_unsafe_names(spark, tmp_path, name):
    with pytest.raises(ValueError, match="plain word"):
        write_snapshot(spark.range(1), str(tmp_path / "snapshots"), name)
