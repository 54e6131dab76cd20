"""Test that the store commits both tables and its progress markers atomically. All failures are simulated."""

import itertools
from datetime import timedelta

import pytest

from playmix.plans import builds
from playmix.sources.commits import OutputFolder
from playmix.sources.snapshots import write_snapshot
from playmix.sources.store import MetricStore
from tests.helpers import KICKOFF, list_data_files, values, write_tables
from tests.test_commits import SimulatedCrash, fail_after, read_notes, make_notes_df

METRICS = ["Downs", "20+ Yards"]
INITIAL_ROWS = [(None, "Downs", 1), (2023, "Downs", 1), (2024, "20+ Yards", 1)]


def shares(spark, *rows):
    values_sql = ", ".join(
        f"(int({season or 'NULL'}), '{metric}', {plays}L)"
        for season, metric, plays in rows
    )
    columns = "seas, 'NYG' AS team, 'MIN' AS opp, 1 AS week, '1st' AS category, plays, 1D AS rate, metric_type"
    return spark.sql(
        f"SELECT {columns} FROM VALUES {values_sql} AS rows(seas, metric_type, plays)"
    )


def held(spark, root) -> list[tuple]:
    """Return the rows visible to readers, asserting that the combined and per-metric tables match."""
    store = MetricStore.existing(spark, str(root))
    columns = ("seas", "metric_type", "plays")
    combined = values(store.combined.read(), *columns)
    assert values(store.read_metrics(METRICS), *columns) == combined
    return combined


def live_files(root) -> set:
    return {path for path in list_data_files(root) if "_builds" not in path.parts}


@pytest.mark.parametrize(
    "change, kept, marks",
    [
        (lambda store, df: store.write(df), [], (set(), None)),
        (
            lambda store, df: store.replace_season(df, 2024, finished=True),
            INITIAL_ROWS[:2],
            ({2024}, None),
        ),
        (lambda store, df: store.upsert(df, up_to=7), INITIAL_ROWS, (set(), 7)),
    ],
    ids=["build", "season", "merge"],
)
def test_crash_at_any_rename_preserves_previous_store_state(
    spark, tmp_path, monkeypatch, change, kept, marks
):
    root = tmp_path / "my [store]"
    updates = shares(spark, (2024, "Downs", 2))
    store = MetricStore(spark, str(root))
    store.write(shares(spark, *INITIAL_ROWS))
    files_before = live_files(root)
    for num_renames in itertools.count():
        try:
            with monkeypatch.context() as patch:
                fail_after(patch, num_renames, SimulatedCrash)
                change(store, updates)
            break
        except SimulatedCrash:
            assert held(spark, root) == INITIAL_ROWS
            assert [store.read_season(name, 2024).count() for name in METRICS] == [0, 1]
            assert (store.finished_seasons(), store.merged_up_to()) == (set(), None)
            assert (
                store.combined.output.recover("combined")
                and live_files(root) == files_before
            )
    assert num_renames > 4 and held(spark, root) == [*kept, (2024, "Downs", 2)]
    assert (store.finished_seasons(), store.merged_up_to()) == marks

    assert builds.undo_build(spark, str(root)).count() == len(INITIAL_ROWS)
    assert live_files(root) == files_before and (
        store.finished_seasons(),
        store.merged_up_to(),
    ) == (set(), None)


def test_late_plays_are_upserted_again_after_crash_or_rollback(
    spark, tmp_path, monkeypatch
):
    root = str(tmp_path / "store")
    late_play = {"down": 2, "loaded_at": KICKOFF + timedelta(days=5)}
    builds.build_metric_store(spark, write_tables(tmp_path / "before", pbp=[{}]), root)
    data_dir = write_tables(tmp_path / "after", pbp=[{}, late_play])

    def read_down_rates() -> list[tuple]:
        return values(
            MetricStore.existing(spark, root).read_season("Downs", 2024),
            "category",
            "rate",
        )

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        fail_after(patch, 9, SimulatedCrash)
        builds.upsert_store(spark, data_dir, root)
    for _ in range(2):
        assert read_down_rates() == [("1st", 1.0)]
        builds.upsert_store(spark, data_dir, root)
        assert read_down_rates() == [("1st", 0.5), ("2nd", 0.5)]
        # A no-op upsert must not become the rollback target.
        assert builds.upsert_store(spark, data_dir, root).isEmpty()
        builds.undo_build(spark, root)


def test_builds_and_loads_in_same_directory_roll_back_independently(spark, tmp_path):
    store = MetricStore(spark, str(tmp_path))
    for plays, note in enumerate("ab", 1):
        write_snapshot(make_notes_df(spark, s2024=note), str(tmp_path), "notes")
        store.write(shares(spark, (2024, "Downs", plays)))
    OutputFolder(spark, str(tmp_path)).undo()
    assert read_notes(spark, tmp_path) == [(2024, "a")] and held(spark, tmp_path) == [
        (2024, "Downs", 2)
    ]
    store.undo()
    assert read_notes(spark, tmp_path) == [(2024, "a")] and held(spark, tmp_path) == [
        (2024, "Downs", 1)
    ]
    assert builds.undo_build(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileNotFoundError, match="no metric store"):
        MetricStore.existing(spark, str(tmp_path))
