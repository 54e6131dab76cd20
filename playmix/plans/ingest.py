"""Ingest raw API pages into typed tables, raw CSV snapshots and a report of bad pages."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from playmix.concurrency import run_concurrently
from playmix.operators.joins import union_all
from playmix.plans.plays import clean_charts, current_season
from playmix.sources import feeds
from playmix.sources.commits import Commit, OutputFolder, Seasons
from playmix.sources.feeds import (
    PAGE_COLUMNS,
    SEASONAL_FEEDS,
    Feed,
    flat_records,
    page_log,
    read_feed,
    read_pages,
)
from playmix.sources.files import literal, validate_table_name
from playmix.sources.schemas import TABLE_SCHEMAS
from playmix.sources.snapshots import read_snapshot, stage_snapshot, write_snapshot
from playmix.sources.tables import empty_dataframe, read_table
from playmix.workspace import materialize, new_scratch_path


def ingest_feeds(
    pages: DataFrame,
    selected_feeds: Sequence[Feed],
    output_dir: str,
    season: int | None = None,
) -> list[DataFrame]:
    """Ingest the selected feeds and return all their stored records, with nested fields named ``parent_child``.

    For each feed this overwrites three outputs under ``output_dir``, each partitioned by season:

    - ``records/FEED``: the records as Parquet, to avoid reparsing response bodies;
    - ``snapshots/FEED``: the records as received, in CSV;
    - ``bad_pages/FEED``: every failed or malformed page with its HTTP status, in CSV.

    If ``season`` is given, only its pages are read and only its partitions are overwritten, even if the result is
    empty. All outputs of all feeds are written in a single commit, so a failed load leaves them all unchanged.
    """
    pages, seasons = (
        pages.filter(
            col("feed").isin(
                [validate_table_name(feed.name) for feed in selected_feeds]
            )
        ),
        None,
    )
    if season is not None:
        if not all(feed.seasonal for feed in selected_feeds):
            raise ValueError(
                "A feed without seasons cannot be ingested for one season."
            )
        pages, seasons = pages.filter(col("season") == season), [season]
    log = materialize(page_log(pages), "page-log")
    output = OutputFolder(pages.sparkSession, output_dir)
    with output.commit() as commit:
        import_tasks = [
            partial(_import_records, pages, log, feed, commit, seasons)
            for feed in selected_feeds
        ]
        report_tasks = [
            partial(_report_bad_pages, log, feed, commit, seasons)
            for feed in selected_feeds
        ]
        schemas = run_concurrently(pages.sparkSession, *import_tasks, *report_tasks)
    return [
        read_stored_records(output, feed, schema)
        for feed, schema in zip(selected_feeds, schemas)
    ]


def _report_bad_pages(
    log: DataFrame, feed: Feed, commit: Commit, seasons: Seasons
) -> None:
    bad_pages = log.filter(
        (col("feed") == feed.name) & col("state").isin("failed", "malformed")
    )
    stage_snapshot(
        commit,
        bad_pages.drop("records"),
        f"bad_pages/{feed.name}",
        feed.folders,
        seasons,
    )


def _import_records(
    pages: DataFrame, log: DataFrame, feed: Feed, commit: Commit, seasons: Seasons
) -> StructType:
    parsed = read_feed(pages, feed, log)
    staging_path = commit.stage(f"records/{feed.name}", seasons)
    parsed.write.partitionBy(*feed.folders).parquet(staging_path)
    if feed.snapshot:
        staged = pages.sparkSession.read.schema(parsed.schema).parquet(
            literal(staging_path)
        )
        metadata_columns = [
            column
            for column in (*PAGE_COLUMNS, "position")
            if column not in ("league", *feed.folders)
        ]
        stage_snapshot(
            commit,
            staged.drop(*metadata_columns),
            f"snapshots/{feed.name}",
            feed.folders,
            seasons,
        )
    return parsed.schema


def read_stored_records(
    output: OutputFolder, feed: Feed, schema: StructType | None = None
) -> DataFrame:
    """Read a feed's records as of the last committed load. Pass ``schema``, if known, to avoid deriving it."""
    schema = (
        schema
        or flat_records(
            empty_dataframe(output.spark, TABLE_SCHEMAS["feed_pages"]), feed
        ).schema
    )
    return with_flattened_names(
        output.read(
            f"records/{feed.name}", output.spark.read.format("parquet").schema(schema)
        )
    )


def list_records(records: Sequence[DataFrame]) -> DataFrame:
    """Union the records of several feeds, keeping the lineage columns, game ID and play ID (null if absent)."""
    null_pid = lit(None).cast("bigint").alias("pid")
    common_columns = ["feed", "league", "season", "start", "position", "run_id", "gid"]
    return union_all(
        df.select(*common_columns, "pid" if "pid" in df.columns else null_pid)
        for df in records
    )


def with_flattened_names(records: DataFrame) -> DataFrame:
    """Rename ``parent.child`` columns to ``parent_child``, which SQL can use without quoting."""
    return records.toDF(*(column.replace(".", "_") for column in records.columns))


def _ingest(
    spark: SparkSession,
    data_dir: str,
    feed: Feed,
    output_dir: str | None,
    season: int | None,
) -> DataFrame:
    pages = read_pages(spark, data_dir)
    return ingest_feeds(
        pages, [feed], output_dir or new_scratch_path(spark, "ingest"), season
    )[0]


def _select_key_first(records: DataFrame, *key: str) -> DataFrame:
    fields = [
        column
        for column in records.columns
        if column not in (*PAGE_COLUMNS, "position")
    ]
    return records.select(*key, "position", *fields)


def ingest_charts_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: int | None = None,
) -> DataFrame:
    """Ingest charted plays and return them with normalized team codes and numeric times. The snapshot stays raw."""
    records = _ingest(spark, data_dir, feeds.CHARTS, output_dir, season)
    return clean_charts(_select_key_first(records, "league", "season", "start"))


def ingest_plays_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: int | None = None,
) -> DataFrame:
    """Ingest the provider's play log. An interrupted download is loaded up to the point where it stopped."""
    records = _ingest(spark, data_dir, feeds.PLAYS, output_dir, season)
    return _select_key_first(records, "league", "season", "start")


def ingest_participation_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: int | None = None,
) -> DataFrame:
    """Ingest the on-field personnel for each play, flattening nested objects."""
    records = _ingest(spark, data_dir, feeds.PARTICIPATION, output_dir, season)
    return _select_key_first(records, "league", "season", "start")


def ingest_games_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: int | None = None,
) -> DataFrame:
    """Ingest each season's games from a single unpaginated response. A failed request yields no rows."""
    records = _ingest(spark, data_dir, feeds.GAMES, output_dir, season)
    return _select_key_first(records, "league", "season")


def ingest_players_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    record: str = feeds.PLAYERS.record,
) -> DataFrame:
    """Ingest each league's players, flattening nested objects. ``record`` is the schema of the fields to read."""
    feed = Feed(feeds.PLAYERS.name, record, seasonal=False)
    return _select_key_first(
        _ingest(spark, data_dir, feed, output_dir, None), "league", "run_id"
    )


def ingest_season(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    season: int | None = None,
    feed_names: tuple[str, ...] = tuple(SEASONAL_FEEDS),
) -> DataFrame:
    """Run the weekly load: overwrite one season (default: latest) of the feeds and list all their stored records."""
    pages = read_pages(spark, data_dir)
    season = current_season(pages) if season is None else season
    if season is None:
        raise ValueError(f"No page in {data_dir} has a season.")
    return list_records(
        ingest_feeds(
            pages, [SEASONAL_FEEDS[name] for name in feed_names], output_dir, season
        )
    )


def undo_load(
    spark: SparkSession,
    data_dir: str,
    feed_names: tuple[str, ...] = tuple(SEASONAL_FEEDS),
) -> DataFrame:
    """Roll back the last load into ``data_dir`` and list the given feeds' records after the rollback.

    An interrupted download overwrites a full season with partial data. This restores the previous records, snapshots
    and reports by renaming their directories, so the source pages are not needed.
    """
    output = OutputFolder(spark, data_dir)
    selected_feeds = [SEASONAL_FEEDS[name] for name in feed_names]
    output.undo()
    stored = [
        read_stored_records(output, feed)
        for feed in selected_feeds
        if output.recover(f"records/{feed.name}")
    ]
    return list_records(
        stored
        or [
            flat_records(
                empty_dataframe(spark, TABLE_SCHEMAS["feed_pages"]), feeds.GAMES
            )
        ]
    )


def csv_snapshot_reload(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Round-trip the play log through a CSV snapshot, including its free-text notes."""
    plays = read_table(spark, data_dir, "plays").drop("loaded_at")
    snapshot_dir = output_dir or new_scratch_path(spark, "snapshots")
    write_snapshot(plays, snapshot_dir, "plays")
    return read_snapshot(spark, snapshot_dir, "plays", plays.schema)
