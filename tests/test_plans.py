"""Tests for the physical plan properties that determine how the jobs scale."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from playmix.operators.serials import find_duplicate_serials
from playmix.plans import (
    builds,
    charts,
    estimates,
    feed_audits,
    metrics,
    plays,
    quality,
    seasons,
    tendencies,
    trends,
    views,
)
from playmix.plans.steps import storage
from playmix.sources.store import MetricStore
from playmix.sources.tables import read_table, read_tables
from playmix.workspace import write_table
from tests.helpers import assert_same_rows, executed_operators, values, write_tables

# The plays table is reduced to its duplicate keys up front, so a metric's own plan must not scan it again.
SOURCES = ["charts", "games", "pbp"]
LARGE_TABLES = [*SOURCES, "plays", "events", "feed_pages"]
SINGLE_PASS_JOBS = {
    metrics.metric_air_yards: ["pbp"],
    metrics.metric_shell_coverages: ["charts", "games"],
    storage.union_metrics: SOURCES,
    views.category_totals: SOURCES,
    charts.chart_footers: SOURCES,
    seasons.season_shares: SOURCES,
    trends.matchup_preview: ["pbp"],
    trends.event_weekly_shares: ["events"],
    tendencies.play_call_sequences: ["pbp"],
    feed_audits.feed_pull_report: ["feed_pages"],
    quality.join_fanout_audit: ["charts", "plays", "games"],
    estimates.frequent_looks: ["charts"],
}


def executed_nodes(df) -> list[str]:
    """Run a query and return a description of each executed operator."""
    return [node.simpleString(100) for node in executed_operators(df)]


@pytest.mark.parametrize("job", SINGLE_PASS_JOBS, ids=lambda job: job.__name__)
def test_large_tables_are_scanned_once_without_broadcasts(
    spark, tiny_dir, configure, job
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )
    plan = "\n".join(executed_nodes(job(spark, tiny_dir)))
    scans = [
        table
        for table in re.findall(r"FileScan parquet .*/(\w+)\.parquet", plan)
        if table in LARGE_TABLES
    ]
    assert Counter(scans) == Counter(SINGLE_PASS_JOBS[job])
    assert not re.search("Broadcast|CartesianProduct|EvalPython", plan)


def test_metric_scan_uses_column_pruning_and_predicate_pushdown(
    spark, tiny_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    (scan,) = (
        node
        for node in executed_nodes(metrics.metric_air_yards(spark, tiny_dir))
        if "FileScan" in node
    )
    assert "EqualTo(pass,1)" in scan
    assert set(re.findall(r"(\w+):", scan.split("ReadSchema: ")[1])) == {
        *("season", "week", "posteam", "defteam"),
        *("epa", "down", "pass", "air_yards"),
    }


def test_stored_metric_read_uses_partition_pruning(spark, tmp_path):
    builds.build_metric_store(
        spark, write_tables(tmp_path, pbp=[{"air_yards": 1}]), str(tmp_path / "store")
    )
    metric_df = MetricStore(spark, str(tmp_path / "store")).read_metrics(["Air Yards"])
    (scan,) = (node for node in executed_nodes(metric_df) if "FileScan" in node)
    assert re.search(r"PartitionFilters: \[[^\]]*Air_Yards", scan)


def test_category_leaders_applies_window_group_limit_before_shuffle(spark, small_dir):
    assert any(
        re.match("WindowGroupLimit.*Partial", node)
        for node in executed_nodes(seasons.category_leaders(spark, small_dir))
    )


def test_skewed_team_is_split_across_tasks(spark, tmp_path, configure):
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        *(
            "xxhash64(id) AS game_id",
            "id AS play_id",
            "2024 AS season",
            "1 AS week",
            "'B' AS defteam",
        ),
        *(
            "IF(id % 3 = 0, 'OTH', string(id % 999)) AS posteam",
            "0D AS epa",
            "1 AS down",
            "1 AS pass",
            "0 AS rush",
        ),
    )
    skewed_df.write.parquet(str(tmp_path / "pbp.parquet"))
    expected = plays.snap_counts(spark, str(tmp_path)).toArrow()
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        }
    )
    snaps = plays.with_weekly_snaps(read_table(spark, str(tmp_path), "pbp"))
    assert any("skew=true" in node for node in executed_nodes(snaps))
    assert_same_rows(snaps, expected)


def test_frequently_requested_view_is_distributed_without_broadcasts(
    spark, tmp_path, configure
):
    pass_plays = [{"week": week, "air_yards": 1} for week in range(1, 9)]
    data_dir = write_tables(tmp_path, pbp=pass_plays, view_requests=[{}] * 20_000)
    requests, teams, schedules, palette = read_tables(
        spark, data_dir, "view_requests", "teams", "schedules", "palette"
    )
    shares = metrics.metric_air_yards(spark, data_dir)
    slices = views.select_requested_slices(shares, requests)
    captions = charts.caption_table(slices, requests, teams)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "8",
        }
    )
    for df in (
        views.build_request_views(shares, requests, teams, schedules),
        charts.footer_table(slices, requests, teams, schedules),
        charts.segment_table(slices, charts.view_legends(slices, palette), captions),
    ):
        rows_per_task = [
            count for _, count in df.groupBy(spark_partition_id()).count().collect()
        ]
        assert sum(rows_per_task) == 160_000 and max(rows_per_task) < 40_000


def test_stack_bars_scans_legends_once(spark, tmp_path, configure):
    data_dir = write_tables(
        tmp_path, pbp=[{"air_yards": 1}, {"air_yards": 30}], view_requests=[{}]
    )
    requests, palette = read_tables(spark, data_dir, "view_requests", "palette")
    slices = views.select_requested_slices(
        views.read_requested_metrics(spark, data_dir, None, requests), requests
    )
    legends = write_table(
        charts.view_legends(slices, palette), str(tmp_path / "legends")
    )
    configure(
        {
            "spark.sql.exchange.reuse": "false",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )
    stacked = charts.stack_bars(slices, legends)
    assert (
        sum(
            "FileScan" in node and "/legends" in node
            for node in executed_nodes(stacked)
        )
        == 1
    )
    assert values(stacked, "bottom", "top") == [(0, 0.5), (0.5, 1)]


@pytest.mark.parametrize(
    "job", [views.team_view, charts.chart_table], ids=lambda job: job.__name__
)
def test_sources_are_not_read_when_no_stored_metric_is_requested(
    spark, tmp_path, monkeypatch, job
):
    monkeypatch.delattr(metrics.Sources, "read")
    assert (
        job(
            spark, write_tables(tmp_path, view_requests=[{"metric": "No Such Metric"}])
        ).collect()
        == []
    )


def test_games_of_unrequested_teams_are_filtered_before_join(spark, tmp_path):
    schedules = read_table(
        spark, write_tables(tmp_path, schedules=[{"away_team": "OTH"}]), "schedules"
    )
    df = spark.createDataFrame(
        [("NYG", 2024, 1), ("OTH", 2024, 1)], "team STRING, seas INT, week INT"
    )
    joined = views.with_games(df, schedules, df.filter("team = 'NYG'"))
    assert values(joined, "team", "game_id") == [("NYG", 1), ("OTH", None)]


def test_games_join_distributes_skewed_team_week_across_tasks(
    spark, tmp_path, configure
):
    schedules = read_table(
        spark,
        write_tables(tmp_path, schedules=[{"away_team": "OTH"}] * 10_000),
        "schedules",
    )
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    df = spark.createDataFrame(
        [("OTH", 2024, 1), ("OTH", 2024, 2)], "team STRING, seas INT, week INT"
    )
    joined = views.with_games(df, schedules, df)
    rows_per_task = [
        count
        for (count,) in values(joined.groupBy(spark_partition_id()).count(), "count")
    ]
    assert sum(rows_per_task) == 10_001 and max(rows_per_task) < 5000


def test_season_filter_is_applied_before_aggregation(spark, tmp_path, configure):
    rows = [{"gid": gid, "pid": 1} for gid in (1, 2, 3, 4)] * 2
    games = [{"seas": season} for season in (2023, 2024, 2023, 2024)]
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )
    sources = metrics.Sources.read(
        spark, write_tables(tmp_path, charts=rows, plays=rows, games=games)
    ).of_season(2024)
    for table in (sources.charts, sources.plays):
        duplicates = find_duplicate_serials(table, ["gid"], "pid")
        plan = "\n".join(executed_nodes(duplicates))
        assert "GreaterThanOrEqual(gid,2)" in plan and plan.index(
            "partial_count"
        ) < plan.index("LeftSemi")
        assert values(duplicates, "gid") == [(2,), (4,)]
