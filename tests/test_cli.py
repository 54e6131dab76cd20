"""Tests for the CLI, scratch directories and validation output tables."""

from types import SimpleNamespace

import pytest

from playmix import catalog
from playmix.cli import build_parser, find_jobs, main
from playmix.sources.tables import read_table
from playmix.workspace import SHARED_FOLDER_SETTING, new_scratch_path
from tests.helpers import assert_same_rows, values, write_tables


def fake_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    """Return a stub SparkSession that reports a YARN master."""
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_option_types_match_job_parameters():
    args = build_parser().parse_args(
        [
            "default_team_view",
            "in",
            "--metric",
            "Run Gap",
            "--weeks",
            "3",
            "9",
            "--season",
            "2023",
        ]
    )
    assert (args.metric, list(args.weeks), args.season, args.team) == (
        catalog.RUN_GAP,
        [3, 9],
        2023,
        "NYG",
    )


def test_help_lists_all_jobs():
    help_text = build_parser().format_help()
    assert len(find_jobs()) > 100 and all(name in help_text for name in find_jobs())


def test_builds_metric_store_for_single_season(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", pbp=[{"season": 2023}, {}])
    main(
        [
            "build_metric_store",
            data_dir,
            "--output-dir",
            str(tmp_path),
            "--season",
            "2023",
            "--result",
            str(tmp_path / "result"),
        ],
    )
    assert values(
        spark.read.parquet(str(tmp_path / "metrics/name=Downs")), "seas", "category"
    ) == [(2023, "1st")]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "result")),
        spark.read.parquet(str(tmp_path / "combined")),
    )


def test_validation_writes_each_row_to_exactly_one_table(
    spark, hostile_dir, tmp_path, capsys
):
    main(["validate_charts", hostile_dir, "--output-dir", str(tmp_path)])
    assert "reason" in capsys.readouterr().out
    clean_df, quarantine_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("clean", "quarantine")
    )
    assert not clean_df.isEmpty()
    assert_same_rows(
        clean_df.unionByName(quarantine_df.drop("reasons")),
        read_table(spark, hostile_dir, "charts"),
    )


def test_scratch_paths_are_unique_and_under_shared_directory():
    session = fake_cluster_session({SHARED_FOLDER_SETTING: "hdfs:///shared/"})
    assert new_scratch_path(session, "x").startswith("hdfs:///shared/playmix/x-")
    assert new_scratch_path(session, "x") != new_scratch_path(session, "x")


def test_scratch_path_requires_shared_directory_on_cluster():
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        new_scratch_path(fake_cluster_session({}), "x")
