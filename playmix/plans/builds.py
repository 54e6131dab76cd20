"""Jobs that build, backfill and incrementally update the metric store."""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    lit,
    timestamp_micros,
    to_timestamp,
    unix_micros,
)

from playmix.catalog import PBP_METRICS
from playmix.concurrency import run_concurrently
from playmix.functions.display import metric_table_name
from playmix.operators.joins import join_null_safe, union_all
from playmix.operators.shares import SHARE_COLUMNS, weekly_shares
from playmix.plans.ingest import ingest_feeds
from playmix.plans.metrics import Sources, tally_pbp
from playmix.plans.plays import clean_charts, current_season, is_late
from playmix.sources import feeds
from playmix.sources.committed import CommittedTable
from playmix.sources.partitioned import PartitionedTable
from playmix.sources.schemas import SHARE_KEY
from playmix.sources.store import MetricStore
from playmix.sources.tables import read_table
from playmix.workspace import materialize, new_scratch_path, write_table


def refresh_season(
    store: MetricStore, sources: Sources, season: int | None = None
) -> None:
    """Rebuild one season, by default the current one, without rewriting the files of other seasons."""
    season = current_season(sources.pbp) if season is None else season
    if season is not None:
        store.replace_season(sources.of_season(season).shares(), season)


def backfill_seasons(store: MetricStore, sources: Sources) -> Iterator[int | None]:
    """Backfill the pending seasons, oldest first, yielding each once it is marked as finished.

    The caller may stop at any point. Each season is committed atomically with its completion marker, so the next run
    resumes with the rest. The sources are scanned once for all seasons, as charted plays cannot be pruned by season.
    """

    def materialize_pending(df: DataFrame) -> DataFrame:
        for finished_season in store.finished_seasons():
            df = df.filter(~col("seas").eqNullSafe(finished_season))
        return materialize(df, "tally")

    tallies = run_concurrently(
        store.spark,
        *(partial(t.transform, materialize_pending) for t in sources.tallies()),
    )
    pending_seasons = union_all(
        tally.frame.select("seas") for tally in tallies
    ).distinct()
    for (season,) in pending_seasons.orderBy(asc_nulls_last("seas")).collect():
        season_tallies = [
            tally.transform(DataFrame.where, col("seas").eqNullSafe(season))
            for tally in tallies
        ]
        store.replace_season(
            union_all(map(weekly_shares, season_tallies)), season, finished=True
        )
        yield season


def backfill(store: MetricStore, sources: Sources) -> DataFrame:
    """Backfill all seasons, resuming where an earlier run stopped, then write and return the store's manifest."""
    list(backfill_seasons(store, sources))
    return write_table(build_manifest(store.combined.read()), f"{store.root}/manifest")


def build_manifest(shares: DataFrame) -> DataFrame:
    """Return one row per metric and season with its table name, counts and week range."""
    return shares.groupBy("metric_type", "seas").agg(
        metric_table_name(col("metric_type")).alias("storage_name"),
        count("*").alias("row_count"),
        F.sum("plays").alias("plays"),
        count_distinct("team").alias("team_count"),
        F.min("week").alias("first_week"),
        F.max("week").alias("last_week"),
    )


def merge_late_plays(
    table: PartitionedTable, pbp: DataFrame, late_df: DataFrame
) -> DataFrame:
    """Upsert the shares affected by ``late_df``, the late-arriving rows of ``pbp``, and return the changed rows."""
    changes = compute_late_changes(table, pbp, late_df)
    table.upsert(changes.select(*SHARE_COLUMNS), SHARE_KEY)
    return changes


def compute_late_changes(
    table: PartitionedTable | CommittedTable, pbp: DataFrame, late_df: DataFrame
) -> DataFrame:
    """Materialize the share rows that ``late_df``, the late-arriving rows of ``pbp``, would change in ``table``.

    The affected team-weeks are recomputed rather than incremented, so applying a batch is idempotent. Only the
    affected weeks are read from ``pbp`` and from the table.
    """
    keys_df = materialize(
        late_df.selectExpr("posteam AS team", "season AS seas", "week").distinct(),
        "late-team-weeks",
    )
    partitions = table.partitions_of(keys_df)
    seasons, weeks = (
        {partition[column] for partition in partitions} for column in ("seas", "week")
    )

    pruned_pbp = pbp.filter(col("season").isin(seasons) & col("week").isin(weeks))
    new_df = weekly_shares(
        tally_pbp(pruned_pbp, PBP_METRICS).only(
            keys_df.withColumnRenamed("team", "off")
        )
    )
    old_df = join_null_safe(
        table.read(partitions), keys_df, keys_df.columns, "left_semi"
    )
    return materialize(diff_shares(old_df, new_df), "changes")


def diff_shares(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the inserts and updates in ``new_df`` relative to ``old_df``, with ``action`` and the previous values."""
    return (
        join_null_safe(
            new_df,
            old_df.withColumnsRenamed({"plays": "old_plays", "rate": "old_rate"}),
            SHARE_KEY,
            "left",
        )
        .filter("NOT (plays <=> old_plays AND rate <=> old_rate)")
        .selectExpr(
            *SHARE_COLUMNS,
            "IF(old_plays IS NULL, 'insert', 'update') AS action",
            "old_plays",
            "old_rate",
        )
    )


def build_metric_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: int | None = None,
) -> DataFrame:
    """Write the twenty per-metric tables and the combined table, and return the combined table.

    Overwrites only ``season`` if given, otherwise the whole store.
    """
    return _build(
        MetricStore(spark, output_dir or new_scratch_path(spark, "store")),
        Sources.read(spark, data_dir),
        season,
    )


def build_store_from_feeds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: int | None = None,
) -> DataFrame:
    """Ingest and snapshot the provider's raw responses, then build the store.

    If ``season`` is given, only its pages are parsed and only its rows in the store are overwritten.
    """
    output_dir = output_dir or new_scratch_path(spark, "store")
    pages = feeds.read_pages(spark, data_dir)
    pbp = read_table(spark, data_dir, "pbp")
    charts, plays, games = ingest_feeds(
        pages, [feeds.CHARTS, feeds.PLAYS, feeds.GAMES], output_dir, season
    )
    return _build(
        MetricStore(spark, output_dir),
        Sources(clean_charts(charts), plays, games, pbp),
        season,
    )


def _build(store: MetricStore, sources: Sources, season: int | None) -> DataFrame:
    if season is None:
        store.write(sources.shares())
    else:
        refresh_season(store, sources, season)
    return store.combined.read()


def refresh_store(
    spark: SparkSession, data_dir: str, store_dir: str, season: int | None = None
) -> DataFrame:
    """Run the weekly refresh: rebuild the current or given season in an existing store and return its shares."""
    store = MetricStore.existing(spark, store_dir)
    refresh_season(store, Sources.read(spark, data_dir), season)
    return store.combined.read()


def backfill_store(spark: SparkSession, data_dir: str, store_dir: str) -> DataFrame:
    """Backfill a store season by season and return its manifest. Rerun to resume after an interruption."""
    return backfill(MetricStore(spark, store_dir), Sources.read(spark, data_dir))


def upsert_store(
    spark: SparkSession, data_dir: str, store_dir: str, loaded_since: str | None = None
) -> DataFrame:
    """Merge late-arriving plays into a store and return the changed rows.

    The store keeps a high watermark, so each run processes only the late plays loaded since the previous run. With
    ``loaded_since``, it processes all plays loaded at or after that time, late or not.
    """
    store = MetricStore.existing(spark, store_dir)
    pbp = read_table(spark, data_dir, "pbp")
    late_df = pbp.filter(
        col("loaded_at") >= to_timestamp(lit(loaded_since))
        if loaded_since
        else is_late()
    )
    if not loaded_since and (watermark := store.merged_up_to()) is not None:
        late_df = late_df.filter(col("loaded_at") >= timestamp_micros(lit(watermark)))
    new_watermark = (
        None
        if loaded_since
        else late_df.agg(F.max(unix_micros("loaded_at"))).first()[0]
    )
    changes = compute_late_changes(store.combined, pbp, late_df)
    store.upsert(changes.select(*SHARE_COLUMNS), new_watermark)
    return changes


def undo_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the last build, refresh or merge of the store in ``data_dir``, and return its shares.

    A refresh from an incomplete or incorrect batch publishes bad shares to the dashboard. This restores the previous
    version by renaming directories, so the source plays are not needed. Rerun to roll back further.
    """
    store = MetricStore(spark, data_dir)
    store.undo()
    return store.combined.read()
