"""Steps that read feeds and tables, or write snapshots and the metric store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playmix.catalog import STORED_METRICS
from playmix.functions.display import metric_table_name
from playmix.operators.classify import Metric
from playmix.plans.ingest import with_flattened_names
from playmix.plans.metrics import Sources
from playmix.plans.views import DEFAULT_METRIC, TEAM_DETAILS, open_store
from playmix.sources import feeds
from playmix.sources.feeds import (
    PAGE_COLUMNS,
    current_pages,
    page_log,
    read_feed,
    read_pages,
)
from playmix.sources.snapshots import read_snapshot, write_snapshot
from playmix.sources.store import MetricStore
from playmix.sources.tables import read_table
from playmix.workspace import new_scratch_path


def _read_feed_records(
    spark: SparkSession, data_dir: str, feed: feeds.Feed
) -> DataFrame:
    return with_flattened_names(read_feed(read_pages(spark, data_dir), feed))


def _filter_season(df: DataFrame, season: int | None) -> DataFrame:
    return df if season is None else df.filter(col("season") == season)


def scan_page_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages to ingest: those before the first invalid page of each latest pull."""
    return current_pages(page_log(read_pages(spark, data_dir))).select(
        *PAGE_COLUMNS, "records"
    )


def scan_paged_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the charting feed's raw records, before team codes and timestamps are normalized."""
    return _read_feed_records(spark, data_dir, feeds.CHARTS)


def union_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the play log's pages by field name, regardless of each page's field order."""
    return _read_feed_records(spark, data_dir, feeds.PLAYS)


def flatten_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the participation feed's nested objects into top-level columns."""
    return _read_feed_records(spark, data_dir, feeds.PARTICIPATION)


def scan_games_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the games feed, which has one JSON document per season."""
    return _read_feed_records(spark, data_dir, feeds.GAMES)


def scan_entity_json(
    spark: SparkSession,
    data_dir: str,
    name: str = feeds.PLAYERS.name,
    record: str = feeds.PLAYERS.record,
) -> DataFrame:
    """Read a non-seasonal feed with the schema ``record``. Defaults to the players feed."""
    return _read_feed_records(spark, data_dir, feeds.Feed(name, record, seasonal=False))


def scan_pbp(
    spark: SparkSession, data_dir: str, season: int | None = None
) -> DataFrame:
    """Read the play-by-play with its declared schema, optionally filtered to one season."""
    return _filter_season(read_table(spark, data_dir, "pbp"), season).drop(
        "kickoff_at", "loaded_at"
    )


def scan_schedules(
    spark: SparkSession, data_dir: str, season: int | None = None
) -> DataFrame:
    """Read games and their scores, optionally filtered to one season."""
    return _filter_season(read_table(spark, data_dir, "schedules"), season).drop(
        "kickoff_at"
    )


def scan_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the team details displayed in views."""
    return read_table(spark, data_dir, "teams").select("team_abbr", *TEAM_DETAILS)


def union_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the twenty stored metrics as one long-format table, as a dry run of the build."""
    return Sources.read(spark, data_dir).shares()


def sink_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write only the combined table to a new store and read it back."""
    store = MetricStore(spark, new_scratch_path(spark, "store"))
    store.write_combined(union_metrics(spark, data_dir))
    return store.combined.read()


def sink_per_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write only the per-metric tables to a new store and read them all back."""
    return open_store(spark, data_dir).read_metrics(
        [metric.name for metric in STORED_METRICS]
    )


def scan_metric(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    metric: Metric = DEFAULT_METRIC,
) -> DataFrame:
    """Read one stored metric by its display name."""
    return open_store(spark, data_dir, store_dir, [metric]).read_metrics([metric.name])


def metric_slug(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name of the metric table that would serve each request."""
    requests = read_table(spark, data_dir, "view_requests")
    return requests.select(
        "request_id", "metric", metric_table_name(col("metric")).alias("storage_name")
    )


def sink_csv_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the schedules as a CSV snapshot partitioned by season and read it back."""
    games = scan_schedules(spark, data_dir)
    snapshot_dir = new_scratch_path(spark, "snapshots")
    write_snapshot(games, snapshot_dir, "schedules", ["season"])
    return read_snapshot(spark, snapshot_dir, "schedules", games.schema).select(
        *games.columns
    )
