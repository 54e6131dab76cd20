"""Every stream, fed shuffled files over several runs, must end where the batch SQL does."""

import json
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from playmix.plans import metrics_sql
from playmix.session import SKEW_JOIN_CONF, LARGE_STATE_CONF
from playmix.sources.tables import stream_table
from playmix.streaming import (
    batches,
    feeds,
    feeds_sql,
    games,
    games_sql,
    shares,
    shares_sql,
)
from tests.helpers import (
    KICKOFF,
    arrow_table,
    assert_same_rows,
    list_data_files,
    frame,
    run_sql,
    values,
)

STREAMS = {
    feeds.stream_feed_ingest: (feeds, ["feed_pages"], feeds_sql.RELEASED_PAGES),
    shares.stream_pbp_metrics: (shares, ["pbp"], metrics_sql.PBP_SHARES),
    shares.stream_charted_metrics: (shares, ["charts"], metrics_sql.CHARTED_SHARES),
    shares.stream_corrected_shares: (shares, ["charts"], shares_sql.CORRECTED_SHARES),
    games.stream_game_totals: (games, ["pbp"], games_sql.GAME_TOTALS),
    games.stream_charts_plays_join: (
        games,
        ["charts", "plays"],
        games_sql.CHART_PLAY_PAIRS,
    ),
}


def append_input_file(data_dir: Path, name: str, rows) -> None:
    folder = data_dir / f"{name}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    table = arrow_table(name, rows) if isinstance(rows, list) else rows
    pq.write_table(table, folder / f"{len(list(folder.iterdir()))}.parquet")


def crash_before_commit(stream, handle, *args, **options):
    def handle_and_crash(batch, batch_id):
        handle(batch, batch_id)
        raise RuntimeError("made-up crash")

    batches.run_batches(stream, handle_and_crash, *args, **options)


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_any_order_of_arrival_with_a_stop_and_a_crash(
    spark, hostile_dir, tmp_path, monkeypatch, job
):
    module, streamed, sql = STREAMS[job]
    data_dir = tmp_path / "in"
    arguments = (spark, str(tmp_path / "in"), str(tmp_path / "out"))
    tables = {
        name: pq.read_table(f"{hostile_dir}/{name}.parquet")
        for name in {"plays", "games", *streamed}
    }
    for name in tables.keys() - streamed:
        append_input_file(data_dir, name, tables[name])

    def deliver_half(half: int) -> None:
        for name in streamed:
            order = random.Random(name).sample(
                range(len(tables[name])), len(tables[name])
            )
            append_input_file(data_dir, name, tables[name].take(order[half::2]))

    deliver_half(0)
    job(*arguments)
    deliver_half(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(module, "run_batches", crash_before_commit)
        job(*arguments)
    assert_same_rows(job(*arguments), run_sql(hostile_dir, sql))


def test_pages_wait_for_the_ones_before_them_and_are_appended_once(spark, tmp_path):
    def land(*starts: int) -> list[tuple]:
        append_input_file(
            tmp_path,
            "feed_pages",
            [
                {"start": start, "body": json.dumps([{"pid": start}] * 2)}
                for start in starts
            ],
        )
        return values(
            feeds.stream_feed_ingest(spark, str(tmp_path), str(tmp_path / "out")),
            "start",
            "records_so_far",
        )

    assert land(2000) == []
    assert land(0, 2000, 4000) == [(0, 2)]
    assert land(1000, 0) == [(0, 2), (1000, 4), (2000, 6)]
    records = values(
        spark.read.parquet(str(tmp_path / "out/records")), "start", "position", "record"
    )
    assert records == [
        (start, position, f'{{"pid":{start}}}')
        for start in (0, 1000, 2000)
        for position in (1, 2)
    ]


def test_a_blank_correction_takes_back_a_whole_week_and_no_other(spark, tmp_path):
    append_input_file(tmp_path, "games", [{"gid": 1, "week": 1}, {"gid": 2, "week": 2}])
    arguments = spark, str(tmp_path), str(tmp_path / "out")
    append_input_file(
        tmp_path,
        "charts",
        [{"gid": 1, "pid": 1, "shell": "3"}, {"gid": 2, "pid": 1, "shell": "4"}],
    )
    assert values(shares.stream_corrected_shares(*arguments), "week", "category") == [
        (1, "Cover 3"),
        (2, "Cover 4"),
    ]
    second_week = list_data_files(tmp_path / "out/shares/seas=2024/week=2")

    append_input_file(
        tmp_path,
        "charts",
        [{"gid": 1, "pid": 1, "shell": "", "charted_at": KICKOFF.replace(day=9)}],
    )
    assert values(shares.stream_corrected_shares(*arguments), "week", "category") == [
        (2, "Cover 4")
    ]
    assert second_week == list_data_files(tmp_path / "out/shares/seas=2024/week=2")


def test_a_late_play_rewrites_only_its_teams_bucket_of_its_week(spark, tmp_path):
    output = tmp_path / "out"
    append_input_file(
        tmp_path,
        "pbp",
        [
            {"posteam": f"T{team}", "week": week}
            for team in range(30)
            for week in (1, 2, 3)
        ],
    )
    shares.stream_pbp_metrics(spark, str(tmp_path), str(output))
    before = {name: list_data_files(output / name) for name in ("shares", "ledger")}

    append_input_file(tmp_path, "pbp", [{"posteam": "T7", "down": 2}])
    downs = shares.stream_pbp_metrics(spark, str(tmp_path), str(output)).filter(
        "metric_type = 'Downs'"
    )
    assert (
        values(downs.filter("rate < 1"), "team", "rate") == [("T7", 0.5)] * 2
        and downs.count() == 91
    )
    for name, files in before.items():
        (written,) = list_data_files(output / name) - files
        assert len(files) == 3 * shares.DEFAULT_BUCKETS and "week=1" in written.parts


def test_a_ledger_in_another_layout_is_refused(spark, tmp_path):
    append_input_file(tmp_path, "pbp", [{}])
    (tmp_path / "out/ledger/seas=2024/bucket=0/slot=0").mkdir(parents=True)
    with pytest.raises(ValueError, match="not by week and bucket"):
        shares.stream_pbp_metrics(spark, str(tmp_path), str(tmp_path / "out"))


def test_after_fifty_batches_a_ledger_still_opens_two_folders_a_partition(
    spark, tmp_path
):
    ones = spark.createDataFrame([(1, 1), (None, 1)], "week INT, plays BIGINT")
    ledger = batches.VersionedStateTable(spark, str(tmp_path), ones.schema, ["week"])
    weeks = [{"week": 1}, {"week": None}]
    ledger.save(ones, 0, weeks)
    # The last batch comes twice, as it would after a crash.
    for batch_id in [*range(1, 50), 49]:
        ledger.save(
            ledger.before(batch_id, weeks[:1]).selectExpr("week", "plays + 1 AS plays"),
            batch_id,
            weeks[:1],
        )
    assert values(ledger.before(50, weeks), "week", "plays") == [(None, 1), (1, 50)]
    assert (
        len(ledger.before(50, weeks[:1]).inputFiles()) == 2
        and len(list_data_files(tmp_path)) == 3
    )


def test_a_backlog_is_worked_off_in_several_batches_with_safe_settings_in_a_plain_session(
    spark, tmp_path
):
    for play_id in (1, 2, 1):
        append_input_file(tmp_path, "pbp", [{"play_id": play_id, "yards_gained": 5}])
    plain = spark.newSession()
    totals = games.run_game_totals_stream(
        stream_table(plain, str(tmp_path), "pbp", batch_bytes=1), str(tmp_path / "out")
    )
    assert values(totals, "plays", "yards") == [(2, 10)]
    assert (tmp_path / "out/checkpoint/commits/2").exists()
    assert all(
        plain.conf.get(key) == value
        for key, value in (SKEW_JOIN_CONF | LARGE_STATE_CONF).items()
    )
    assert "RocksDB" in (tmp_path / "out/checkpoint/offsets/2").read_text()


def test_a_history_opens_only_the_batches_that_hold_a_key(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "FULL_INDEX_EVERY", 2)
    history = batches.IndexedHistory(spark, str(tmp_path), ["gid"])
    gids = [None, 7, 8, None, 7, None]
    for batch_id, gid in enumerate(gids):
        rows = history.append(
            frame(spark, "games", [{"gid": gid, "week": batch_id}]).coalesce(1),
            batch_id,
        )
        earlier = history.before(batch_id, rows)
        expected = [before for before in range(batch_id) if gids[before] == gid]
        assert [week for (week,) in values(earlier, "week")] == expected
        assert len(set(earlier.inputFiles()) - set(rows.inputFiles())) == len(expected)
