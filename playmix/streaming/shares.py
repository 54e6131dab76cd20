"""Shares tables that are incrementally updated from a stream of plays.

Each micro-batch is aggregated into counts and merged with the running totals in a state table (``ledger``). The state
and shares tables are partitioned by week and team bucket, and a batch reads and overwrites only the affected
partitions. Shares are always derived from the state, so replaying a batch after a crash is idempotent.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from playmix.catalog import CHARTED_METRICS, PBP_METRICS, SHELL_COVERAGES
from playmix.concurrency import run_concurrently
from playmix.operators.shares import (
    OWNER_WEEK,
    explode_by_owner,
    owner_shares,
    share_owner,
)
from playmix.operators.tally import Tally, assign_slots
from playmix.plans.corrections import version
from playmix.plans.metrics import (
    GAME_SIDE,
    aggregate_games_by_week,
    tally_charts,
    tally_pbp,
)
from playmix.plans.plays import (
    PLAY_KEY,
    clean_charts,
    repeated_plays,
    filter_charts_with_both_teams,
)
from playmix.sources.files import glob, literal, touch
from playmix.sources.partitioned import PartitionedTable
from playmix.sources.schemas import SHARES_SCHEMA
from playmix.sources.tables import read_table, read_tables, stream_table
from playmix.streaming.batches import IndexedHistory, VersionedStateTable, run_batches
from playmix.workspace import new_scratch_path, write_table

# The number of team hash buckets per week for a new stream. Increase it as the number of leagues grows.
BUCKETS_SETTING = "spark.playmix.stream.buckets"
DEFAULT_BUCKETS = 4


def run_shares_stream(
    stream_df: DataFrame,
    aggregate_batch: Callable[[DataFrame, int], Tally],
    folder: str,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``folder/shares`` from the cumulative counts per ``MATCHUP``, and return the table."""
    spark = stream_df.sparkSession
    shares_table = PartitionedTable(
        spark,
        f"{folder}/shares",
        f"{SHARES_SCHEMA}, bucket INT",
        ("seas", "week", "bucket"),
    )
    num_buckets = _bucket_count(spark, folder)

    def with_bucket(df: DataFrame, owner: Column) -> DataFrame:
        return df.withColumn("bucket", pmod(F.hash(owner), lit(num_buckets)))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deltas = explode_by_owner(aggregate_batch(batch_df, batch_id)).transform(
            with_bucket, col("owner")
        )
        deltas = deltas.transform(write_table, f"{folder}/last_batch")
        affected_partitions = shares_table.partitions_of(deltas.frame)
        state_table = VersionedStateTable(
            spark, f"{folder}/ledger", deltas.frame.schema, shares_table.partition_by
        )
        totals = deltas.transform(
            DataFrame.unionByName, state_table.before(batch_id, affected_partitions)
        )
        totals = totals.regroup([*OWNER_WEEK, "off", "def", "bucket"]).transform(
            write_table, f"{folder}/last_totals"
        )
        run_concurrently(
            spark,
            lambda: state_table.save(totals.frame, batch_id, affected_partitions),
            lambda: shares_table.replace(
                with_bucket(owner_shares(totals), share_owner(totals.metrics)),
                affected_partitions,
            ),
        )

    run_batches(stream_df, process_batch, folder, every)
    return shares_table.read().drop("bucket")


def _bucket_count(spark: SparkSession, folder: str) -> int:
    """Return the bucket count, persisting it on the first run because the state table's layout depends on it."""
    seasons_glob = f"{literal(folder)}/ledger/[^._]*"
    if glob(spark, seasons_glob, at_most=1) and not glob(
        spark, f"{seasons_glob}/week=*/bucket=*", at_most=1
    ):
        raise ValueError(
            f"The ledger in {folder} is not by week and bucket. Start the stream again in a new folder."
        )
    if markers := glob(spark, f"{literal(folder)}/buckets/*"):
        return int(markers[0].rpartition("/")[2])
    num_buckets = int(spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))
    touch(spark, f"{folder}/buckets/{num_buckets}")
    return num_buckets


def run_pbp_stream(pbp: DataFrame, folder: str, every: str | None = None) -> DataFrame:
    """Compute the stored play-by-play metrics from a stream. Late plays still update the rates for their week."""
    return run_shares_stream(
        pbp, lambda batch_df, _: tally_pbp(batch_df, PBP_METRICS), folder, every
    )


def run_charts_stream(
    charts: DataFrame,
    plays: DataFrame,
    games: DataFrame,
    folder: str,
    every: str | None = None,
) -> DataFrame:
    """Compute the charted metrics from a raw charting stream. The play log is aggregated once, not per batch."""
    duplicate_plays = repeated_plays(plays)

    def aggregate_batch(batch_df: DataFrame, _: int) -> Tally:
        return aggregate_games_by_week(
            tally_charts(clean_charts(batch_df), duplicate_plays, CHARTED_METRICS),
            games,
        )

    return run_shares_stream(charts, aggregate_batch, folder, every)


def run_corrections_stream(
    charts: DataFrame, games: DataFrame, folder: str, every: str | None = None
) -> DataFrame:
    """Compute coverage shares from a raw charting stream, counting only the latest version of each play."""
    version_history = IndexedHistory(charts.sparkSession, f"{folder}/versions", ["gid"])
    metrics = [SHELL_COVERAGES]

    def aggregate_changes(batch_df: DataFrame, batch_id: int) -> Tally:
        incoming_df = (
            batch_df.filter("pid IS NOT NULL")
            .groupBy(*PLAY_KEY)
            .agg(F.max(version()).alias("version"))
        )
        incoming_df = version_history.append(incoming_df, batch_id)
        previous_df = (
            version_history.before(batch_id, incoming_df)
            .groupBy(*PLAY_KEY)
            .agg(F.max("version").alias("held"))
        )
        changes_df = (
            incoming_df.join(previous_df, PLAY_KEY, "left")
            .filter("held IS NULL OR version > held")
            .selectExpr("gid", "stack(2, version, 1L, held, -1L) AS (play, sign)")
            .select("gid", "sign", "play.*")
        )
        slots = assign_slots(
            filter_charts_with_both_teams(clean_charts(changes_df)),
            metrics,
            [*GAME_SIDE, "sign"],
        )
        return aggregate_games_by_week(
            Tally.of(slots, metrics, GAME_SIDE, weight="sign"), games
        )

    return run_shares_stream(charts, aggregate_changes, folder, every)


def stream_pbp_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the ten stored play-by-play metrics as new play files arrive."""
    return run_pbp_stream(
        stream_table(spark, data_dir, "pbp"),
        output_dir or new_scratch_path(spark, "pbp-stream"),
        every,
    )


def stream_charted_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the ten charted metrics as charting data arrives, joining it to the static play log and games tables."""
    plays, games = read_tables(spark, data_dir, "plays", "games")
    folder = output_dir or new_scratch_path(spark, "charts-stream")
    return run_charts_stream(
        stream_table(spark, data_dir, "charts"), plays, games, folder, every
    )


def stream_corrected_shares(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update weekly coverage shares, retracting a play's previous counts when it is re-charted."""
    folder = output_dir or new_scratch_path(spark, "corrections-stream")
    return run_corrections_stream(
        stream_table(spark, data_dir, "charts"),
        read_table(spark, data_dir, "games"),
        folder,
        every,
    )
