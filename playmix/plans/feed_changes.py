"""Change data capture (CDC) for plays, derived from repeated full downloads of the paginated feeds.

Ingestion treats the latest download as the season's snapshot, so an interrupted one loses plays. Here the downloads,
or *runs*, are applied in order, and only a complete run can delete plays. An output folder contains::

    changes/FEED/season=2024/    every change, with the play's values ``before`` and ``after`` it
    current/FEED/season=2024/    the current snapshot, built by replaying those changes
    runs/                        the applied runs, with their page counts when they were applied
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_distinct,
    desc,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.types import StructType

from playmix.concurrency import run_concurrently
from playmix.operators.joins import join_null_safe, union_all
from playmix.operators.selection import select_rows
from playmix.plans.ingest import with_flattened_names
from playmix.plans.plays import PLAY_KEY, clean_charts
from playmix.sources import feeds
from playmix.sources.commits import Commit, OutputFolder, Seasons
from playmix.sources.feeds import PAGE_COLUMNS, PAGED_FEEDS, SEASONAL_FEEDS, Feed
from playmix.sources.files import literal
from playmix.sources.tables import empty_dataframe
from playmix.workspace import materialize, new_scratch_path

# Identifies the dataset that a run downloads.
FEED_SEASON_KEY = ["feed", "league", "season"]
RUN_KEY = [*FEED_SEASON_KEY, "run_id"]
SEASON_PLAY_KEY = [*PLAY_KEY, "league", "season"]


def plays_by_run(pages: DataFrame, feed: Feed) -> DataFrame:
    """Given valid pages, return the last record per play and run, with its ingested fields in the ``after`` struct."""
    records = with_flattened_names(feeds.flat_records(pages, feed)).filter(
        "gid IS NOT NULL AND pid IS NOT NULL"
    )
    records = clean_charts(records) if feed == feeds.CHARTS else records
    fields = [
        column
        for column in records.columns
        if column not in (*PAGE_COLUMNS, "position", *PLAY_KEY)
    ]
    last_record = max_by(struct(*fields), struct("start", "position"))
    return records.groupBy(*SEASON_PLAY_KEY, "run_id").agg(last_record.alias("after"))


def find_changes(
    snapshot: DataFrame, incoming_plays: DataFrame, runs: DataFrame
) -> DataFrame:
    """Compute the changes made by the given runs of one feed, each with its ``run_id``, ``before`` and ``after``.

    No per-run snapshot is built. A play is deleted by the first complete run after one that contains it, unless it
    reappears by then. Each record therefore needs only the play's previous and next records, and a window partition
    holds at most one row per run.

    Args:
        snapshot: The state of the plays before these runs, with their values in ``after``.
        incoming_plays: The output of ``plays_by_run``.
        runs: ``league``, ``season``, ``run_id`` and whether the run is ``complete``.
    """
    # Treat the existing snapshot as a run with a null id, which sorts before all others.
    runs = runs.unionByName(
        runs.select("league", "season").distinct(), allowMissingColumns=True
    )
    later_runs_window = (
        Window.partitionBy("league", "season")
        .orderBy(desc("run_id"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_complete = (
        F.min(when(col("complete"), col("run_id")))
        .over(later_runs_window)
        .alias("next_complete")
    )
    join_keys = ["league", "season", "run_id"]
    records = incoming_plays.unionByName(snapshot, allowMissingColumns=True)
    records = join_null_safe(records, runs.select(*join_keys, next_complete), join_keys)

    play_window = Window.partitionBy(*SEASON_PLAY_KEY).orderBy("run_id")
    is_missing = coalesce(
        col("next_complete") < lead("run_id").over(play_window), lit(True)
    )
    records = records.withColumn("withdrawn_by", when(is_missing, col("next_complete")))
    records = records.withColumn(
        "before", lag(when(isnull("withdrawn_by"), col("after"))).over(play_window)
    )
    changes_sql = "stack(2, run_id, before, after, withdrawn_by, after, NULL) AS (run_id, before, after)"
    return records.selectExpr(*SEASON_PLAY_KEY, changes_sql).filter(
        "run_id IS NOT NULL AND before IS DISTINCT FROM after"
    )


def describe_changes(changes: DataFrame) -> DataFrame:
    """Add each change's ``action`` and, for an update, the names of its ``changed_fields``."""
    before, after = col("before"), col("after")
    fields = sorted(changes.schema["after"].dataType.names)
    changed_fields = concat_ws(
        ",", *(when(~before[name].eqNullSafe(after[name]), name) for name in fields)
    )
    action = (
        when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    return changes.withColumns(
        {"action": action, "changed_fields": when(action == "update", changed_fields)}
    )


def replay_change_log(changes: DataFrame) -> DataFrame:
    """Replay a change log into a snapshot with values in ``after``. Filter the log up to a run for a past snapshot."""
    latest_changes = changes.groupBy(*SEASON_PLAY_KEY).agg(
        max_by("after", "run_id").alias("after")
    )
    return latest_changes.filter("after IS NOT NULL")


def apply_runs(pages: DataFrame, output: OutputFolder) -> DataFrame:
    """Incrementally update the tables in ``output`` in one commit and return the full change log without play values.

    Only the pages of new runs are parsed, and only their season partitions are rewritten. If a run arrives late or
    gains pages, it and all later runs are reapplied, so the log does not depend on when this function was called.
    """
    spark, pages = pages.sparkSession, pages.filter(col("feed").isin(*PAGED_FEEDS))
    landed_runs = materialize(
        pages.groupBy(*RUN_KEY).agg(count_distinct("start").alias("pages")),
        "landed-runs",
    )
    applied_runs = _read_or_empty(output, "runs", landed_runs.schema)
    new_or_changed_runs = join_null_safe(
        landed_runs, applied_runs, landed_runs.columns, "left_anti"
    )
    restarts = materialize(
        new_or_changed_runs.groupBy(*FEED_SEASON_KEY).agg(
            F.min("run_id").alias("first_run")
        ),
        "restarts",
    )
    pending_runs = (
        join_null_safe(landed_runs, restarts, FEED_SEASON_KEY)
        .filter("run_id >= first_run")
        .drop("first_run")
    )
    partitions = restarts.select("feed", "season").distinct().collect()

    if partitions:
        if not applied_runs.isEmpty():
            runs_to_reapply = join_null_safe(
                applied_runs, restarts, FEED_SEASON_KEY
            ).filter("run_id >= first_run")
            _require_pages(
                runs_to_reapply.withColumnRenamed("pages", "pages_then"), landed_runs
            )
            pages = select_rows(pages, pending_runs, RUN_KEY)
        pages_with_cutoffs = materialize(
            feeds.with_pull_cutoffs(feeds.page_log(pages), RUN_KEY), "walked-runs"
        )
        with output.commit() as commit:
            update = partial(
                _update_feed, output, commit, pages, pages_with_cutoffs, restarts
            )
            seasons_by_feed = {
                name: [season for feed, season in partitions if feed == name]
                for name, _ in partitions
            }
            run_concurrently(
                spark,
                *(
                    partial(update, SEASONAL_FEEDS[name], seasons)
                    for name, seasons in seasons_by_feed.items()
                ),
            )
            _filter_unaffected_runs(
                applied_runs, restarts, FEED_SEASON_KEY
            ).unionByName(pending_runs).write.parquet(commit.stage("runs"))

    logs = {
        name: _read_stored_changes(output, pages, SEASONAL_FEEDS[name])
        for name in PAGED_FEEDS
    }
    output_cols = [*RUN_KEY, *PLAY_KEY, "action", "changed_fields"]
    return union_all(
        log.withColumn("feed", lit(name)).select(*output_cols)
        for name, log in logs.items()
    )


def _update_feed(
    output: OutputFolder,
    commit: Commit,
    pages: DataFrame,
    walked: DataFrame,
    restarts: DataFrame,
    feed: Feed,
    seasons: Seasons,
) -> None:
    pages, walked, restarts = (
        df.filter(col("feed") == feed.name) for df in (pages, walked, restarts)
    )
    in_seasons = col("season").isin(seasons) | (isnull("season") & lit(None in seasons))
    retained_log = _filter_unaffected_runs(
        _read_stored_changes(output, pages, feed).filter(in_seasons),
        restarts,
        ["league", "season"],
    )

    runs = walked.selectExpr(
        "league", "season", "run_id", "stop_state = 'empty' AS complete"
    ).distinct()
    incoming_plays = plays_by_run(
        feeds.select_pages_by_key(pages, walked.filter("kept")), feed
    )
    log = retained_log.unionByName(
        describe_changes(
            find_changes(replay_change_log(retained_log), incoming_plays, runs)
        )
    )
    staging_path = commit.stage(f"changes/{feed.name}", seasons)
    log.write.partitionBy("season").parquet(staging_path)

    snapshot = replay_change_log(
        output.spark.read.schema(log.schema).parquet(literal(staging_path))
    ).select(*SEASON_PLAY_KEY, "after.*")
    snapshot.write.partitionBy("season").parquet(
        commit.stage(f"current/{feed.name}", seasons)
    )


def _filter_unaffected_runs(
    df: DataFrame, restarts: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Return the rows of runs that do not need to be reapplied."""
    with_first_run = join_null_safe(
        df, restarts.select(*join_keys, "first_run"), join_keys, "left"
    )
    return with_first_run.filter("first_run IS NULL OR run_id < first_run").drop(
        "first_run"
    )


def _require_pages(runs_to_reapply: DataFrame, landed_runs: DataFrame) -> None:
    if (
        run := join_null_safe(runs_to_reapply, landed_runs, RUN_KEY, "left")
        .filter("coalesce(pages, 0) < pages_then")
        .first()
    ):
        raise ValueError(
            f"Run {run.run_id} of {run.feed} has to be applied again, but some of its pages are gone."
        )


def _read_stored_changes(
    output: OutputFolder, pages: DataFrame, feed: Feed
) -> DataFrame:
    schema_template = plays_by_run(pages, feed).selectExpr(
        *SEASON_PLAY_KEY, "run_id", "after AS before", "after"
    )
    return _read_or_empty(
        output, f"changes/{feed.name}", describe_changes(schema_template).schema
    )


def _read_or_empty(output: OutputFolder, table: str, schema: StructType) -> DataFrame:
    reader = output.spark.read.format("parquet").schema(schema)
    return (
        output.read(table, reader)
        if output.recover(table)
        else empty_dataframe(output.spark, schema)
    )


def feed_change_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the plays each download inserted, updated or deleted. Reruns on ``output_dir`` apply only new runs."""
    output = OutputFolder(spark, output_dir or new_scratch_path(spark, "feed-changes"))
    return apply_runs(feeds.read_pages(spark, data_dir), output)
