"""Maintain the latest version of each charted play as corrections supersede earlier records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from playmix.concurrency import run_concurrently
from playmix.functions.cleaning import utc_day, week_start
from playmix.plans.plays import CHARTED_COLUMNS, PLAY_KEY, in_gid_range
from playmix.sources.partitioned import PartitionedTable
from playmix.sources.schemas import TABLE_SCHEMAS
from playmix.sources.tables import read_table
from playmix.workspace import materialize

# Versions of a play are ordered by these columns, with nulls lowest. The columns after the timestamp are tie-breakers,
# which make the result independent of the order in which batches arrive.
VERSION_ORDER = ["charted_at", "off", "def", "type", *CHARTED_COLUMNS]


def version() -> Column:
    """Return a charted row's non-key columns as a struct that sorts highest for the latest version."""
    return struct(*VERSION_ORDER)


def latest_versions(charts: DataFrame) -> DataFrame:
    """Return the full row of each play's latest version. Rows with a null ``pid`` identify no play and are dropped."""
    latest = (
        charts.filter("pid IS NOT NULL")
        .groupBy(*PLAY_KEY)
        .agg(F.max(version()).alias("winner"))
    )
    return latest.select(*PLAY_KEY, "winner.*").select(*charts.columns)


class CurrentChartsTable:
    """A table with one row per charted play, and a quarantine table for rows with a null ``pid``.

    Both are partitioned by the week of charting. New plays go to the latest week and corrections follow within days,
    so a merge rewrites only a few recent partitions, regardless of how the provider's ids are distributed.
    """

    def __init__(self, spark: SparkSession, root: str):
        schema = f"{TABLE_SCHEMAS['charts']}, charted_week DATE"
        self._current = PartitionedTable(
            spark, f"{root}/current", schema, ("charted_week",)
        )
        self._unkeyed = PartitionedTable(
            spark, f"{root}/without_pid", schema, ("charted_week",)
        )

    def read(self) -> DataFrame:
        """Return the current version of every play, with its raw values."""
        return self._current.read().drop("charted_week")

    def read_unkeyed(self) -> DataFrame:
        """Return the deduplicated rows with a null ``pid``."""
        return self._unkeyed.read().drop("charted_week")

    def merge(self, batch: DataFrame) -> None:
        """Upsert a batch. Rows that are older than the stored version, or were already merged, have no effect."""
        batch = _with_week(batch)
        run_concurrently(
            batch.sparkSession,
            lambda: self._upsert(batch.filter("pid IS NOT NULL")),
            lambda: self._set_aside(batch.filter("pid IS NULL")),
        )

    def _upsert(self, updates: DataFrame) -> None:
        keys_df = updates.select(*PLAY_KEY).distinct()
        existing = self._current.read().filter(in_gid_range(updates))
        matched = materialize(
            existing.join(keys_df, PLAY_KEY, "left_semi"), "contested-plays"
        )
        candidates = updates.unionByName(matched)
        partitions = self._current.partitions_of(candidates)
        unchanged = self._current.read(partitions).join(matched, PLAY_KEY, "left_anti")
        latest = _with_week(latest_versions(candidates.drop("charted_week")))
        self._current.replace(latest.unionByName(unchanged), partitions)

    def _set_aside(self, df: DataFrame) -> None:
        partitions = self._unkeyed.partitions_of(df)
        self._unkeyed.replace(
            self._unkeyed.read(partitions).unionByName(df).distinct(), partitions
        )


def _with_week(charts: DataFrame) -> DataFrame:
    return charts.withColumn("charted_week", week_start(utc_day("charted_at")))


def merge_charts(spark: SparkSession, data_dir: str, table_dir: str) -> DataFrame:
    """Upsert the charted plays in ``data_dir`` into the table of current versions, and return that table."""
    table = CurrentChartsTable(spark, table_dir)
    table.merge(read_table(spark, data_dir, "charts"))
    return table.read()
