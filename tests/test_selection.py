"""Test that selecting rows by location matches a join and shuffles bodies only when the match is ambiguous."""

import random
from collections import Counter

import pytest

from playmix.operators import selection
from playmix.operators.selection import (
    MAX_BYTES_CONFIG_KEY,
    get_row_location,
    select_rows,
)
from playmix.plans import ingest_sql
from playmix.plans.steps import storage
from playmix.sources import feeds
from tests.helpers import (
    assert_same_rows,
    collect_exchanges,
    frame,
    run_sql,
    count_shuffled_rows,
    values,
)

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
FEEDS = {
    storage.scan_paged_json: ingest_sql.CHART_RECORDS,
    storage.union_pages: ingest_sql.PLAY_RECORDS,
    storage.flatten_json: ingest_sql.PARTICIPATION_RECORDS,
}


@pytest.mark.parametrize("job", FEEDS, ids=lambda job: job.__name__)
def test_page_bodies_are_not_shuffled_even_with_duplicate_pages(
    spark, small_dir, configure, job
):
    configure(NO_BROADCASTS)
    records = job(spark, small_dir)
    assert_same_rows(records, run_sql(small_dir, FEEDS[job]))
    (exchange,) = collect_exchanges(records)
    assert exchange.is_broadcast and "body" not in exchange.columns


def test_page_bodies_from_json_files_are_not_shuffled(spark, tmp_path, configure):
    configure(NO_BROADCASTS)
    for run_id in (1, 2):
        run_dir = (
            tmp_path / f"feed_pages/feed=plays/league=A/season=2024/run_id={run_id}"
        )
        run_dir.mkdir(parents=True)
        (run_dir / "0.json").write_text(f'[{{"pid": {run_id}}}]')
    assert get_row_location(feeds.read_pages(spark, str(tmp_path)))
    records = storage.union_pages(spark, str(tmp_path))
    assert (
        values(records, "pid") == [(2,)] and count_shuffled_rows(records, "body") == 0
    )


def test_in_memory_pages_shuffle_only_selected_duplicates(spark, configure):
    configure(NO_BROADCASTS)
    page_keys = [(2, 0), (2, 1000), (2, 2000), (2, 9000), (1, 0), (1, 0), (2, 1000)]
    pages = frame(
        spark,
        "feed_pages",
        [{"run_id": run, "start": start, "body": "[{}]"} for run, start in page_keys],
    )
    records = feeds.read_feed(pages, feeds.CHARTS)
    assert values(records, "run_id", "start") == [(2, 0), (2, 1000), (2, 2000)]
    assert count_shuffled_rows(records, "body") == 2


@pytest.mark.parametrize("once", [False, True])
@pytest.mark.parametrize(
    "from_files, budget",
    [(True, 10**6), (True, 2000), (True, 0), (False, 10**6), (False, 2000)],
)
def test_select_rows_matches_join_and_respects_broadcast_budget(
    spark, tmp_path, configure, monkeypatch, from_files, budget, once
):
    configure(NO_BROADCASTS)
    monkeypatch.setattr(selection, "DEFAULT_BUDGET", budget)
    monkeypatch.setattr(selection, "BLOCK_ROWS", 20)
    rng = random.Random(budget)
    keys = [
        (rng.choice([None, "a"]), rng.choice([None, *range(300)])) for _ in range(600)
    ] + [("a", 0)] * 300
    lookup_keys = [*rng.sample(keys, 200), (None, None), ("absent", 1)]
    df = spark.createDataFrame(
        [(*key, str(key)) for key in keys], "name STRING, number INT, body STRING"
    )
    if from_files:
        df.write.parquet(str(tmp_path / "rows"))
        df = spark.read.parquet(str(tmp_path / "rows"))
    assert bool(get_row_location(df)) == from_files and not get_row_location(
        df.repartition(2)
    )

    selected = select_rows(
        df,
        spark.createDataFrame(lookup_keys, "name STRING, number INT"),
        ["name", "number"],
        once,
    )
    expected = [(*key, str(key)) for key in keys if key in lookup_keys]
    assert Counter(map(tuple, selected.collect())) == Counter(
        set(expected) if once else expected
    )
    broadcast_row_counts = [
        exchange.rows
        for exchange in collect_exchanges(selected)
        if exchange.is_broadcast
    ]
    assert all(
        count * selection.BLOCK_OVERHEAD_BYTES <= budget
        for count in broadcast_row_counts
    )
    if from_files and budget:
        assert count_shuffled_rows(selected, "body") < (
            len(keys) if budget == 2000 else 1
        )


def test_broadcast_budget_is_read_from_session_config(spark):
    session = spark.newSession()
    session.conf.set(MAX_BYTES_CONFIG_KEY, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    selected = select_rows(
        session.range(9).selectExpr("id", "string(id) AS body"),
        session.range(3),
        ["id"],
    )
    assert (
        values(selected, "id") == [(0,), (1,), (2,)]
        and count_shuffled_rows(selected, "body") == 9
    )
