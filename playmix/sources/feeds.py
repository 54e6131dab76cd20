"""Parse the provider's landed API responses into records.

A *pull* is one download of one feed (``run_id``, ``feed``). Its pages are valid from offset 0 up to, but excluding,
the first absent, failed, malformed or empty page. Valid pages are identified from a lightweight log of page metadata.
Only their bodies are then parsed into records, in the same tasks that read them.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    lit,
    min_by,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import StructType

from playmix.functions.json_text import flatten_record, parse_records, record_count
from playmix.operators.joins import join_null_safe, with_group_totals
from playmix.operators.selection import select_rows
from playmix.session import SKEW_JOIN_CONF, set_conf_defaults
from playmix.sources.files import exists, literal
from playmix.sources.tables import read_table

PAGE_SIZE = 1000
PAGED_FEEDS = ("charts", "plays", "participation")
HTTP_OK = 200

PULL_KEY = ["run_id", "feed"]
PAGE_KEY = [*PULL_KEY, "start"]
PAGE_COLUMNS = [*PAGE_KEY, "league", "season"]


@dataclass(frozen=True)
class Feed:
    """The definition of a provider feed.

    Attributes:
        name: The feed's value in the ``feed`` column.
        record: The record schema as a DDL string. VARIANT marks a field that can be a number or a string.
        seasonal: Whether the feed is pulled per season.
        snapshot: Whether ingestion keeps a CSV snapshot of the feed.
    """

    name: str
    record: str
    seasonal: bool = True
    snapshot: bool = True

    @property
    def folders(self) -> list[str]:
        """The partition columns of the feed's outputs."""
        return ["season"] if self.seasonal else []


CHARTS = Feed(
    "charts",
    """gid BIGINT, pid BIGINT, off STRING, def STRING, type STRING, concept STRING, shell VARIANT, rte STRING,
    ttp VARIANT, ttpr VARIANT, pap INT, qbp INT, pru INT, box INT, qb_pos STRING""",
)
PLAYS = Feed(
    "plays",
    "gid BIGINT, pid BIGINT, off STRING, def STRING, type STRING, qtr INT, dwn INT, ytg INT, note STRING",
)
PARTICIPATION = Feed(
    "participation",
    """gid BIGINT, pid BIGINT, offense STRUCT<team: STRING, backs: INT, ends: INT>,
    defense STRUCT<team: STRING, front: STRUCT<linemen: INT, backers: INT>>""",
)
GAMES = Feed("games", "gid BIGINT, seas INT, week INT", snapshot=False)
PLAYERS = Feed(
    "players",
    """player_id BIGINT, name STRUCT<first: STRING, last: STRING>, team STRING, pos STRING,
    draft STRUCT<year: INT, pick: STRUCT<round: INT, number: INT>>""",
    seasonal=False,
)
SEASONAL_FEEDS = {feed.name: feed for feed in (CHARTS, PLAYS, PARTICIPATION, GAMES)}


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed pages from the ``feed_pages`` table, falling back to the files in ``feed_pages/``."""
    if exists(spark, f"{data_dir}/feed_pages.parquet"):
        return read_table(spark, data_dir, "feed_pages")
    return read_page_files(spark, f"{data_dir}/feed_pages")


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read pages saved as ``feed=F/league=L/season=S/run_id=R/START.json`` into the ``feed_pages`` schema.

    A downloader that saves only successful responses needs no table, since a failed request is just a missing file.
    """
    set_conf_defaults(spark, SKEW_JOIN_CONF)
    schema = "value STRING, feed STRING, league STRING, season STRING, run_id BIGINT"
    return (
        spark.read.schema(schema)
        .text(literal(folder), wholetext=True, pathGlobFilter="*.json")
        .selectExpr(
            "run_id",
            "league",
            "feed",
            "try_cast(season AS INT) AS season",
            "bigint(substring_index(_metadata.file_name, '.', 1)) AS start",
            f"{HTTP_OK} AS status",
            "value AS body",
            "_metadata.file_modification_time AS fetched_at",
        )
    )


def page_record_count() -> Column:
    """Return the number of records on a page, or null if the request failed or the body is malformed."""
    return when(col("status") == HTTP_OK, record_count(col("body")))


def has_valid_offset() -> Column:
    """Return whether a page's offset is 0 or, for paginated feeds, a positive multiple of ``PAGE_SIZE``."""
    is_paginated = col("feed").isin(*PAGED_FEEDS)
    return (col("start") == 0) | (
        is_paginated & expr(f"start > 0 AND start % {PAGE_SIZE} = 0")
    )


def page_log(pages: DataFrame) -> DataFrame:
    """Return one metadata row per page: ``status``, ``records`` and ``state`` (good, empty, malformed, failed)."""
    state_sql = f"""
        CASE WHEN status IS DISTINCT FROM {HTTP_OK} THEN 'failed'
             WHEN records IS NULL THEN 'malformed'
             WHEN records = 0 THEN 'empty'
             ELSE 'good' END
    """
    page_stats = pages.select(
        *PAGE_COLUMNS, "status", page_record_count().cast("bigint").alias("records")
    )
    return page_stats.distinct().withColumn("state", expr(state_sql))


def with_pull_cutoffs(log: DataFrame, pull_key: Sequence[str] = PULL_KEY) -> DataFrame:
    """Add each pull's cutoff (``stop``, ``stop_state``) and a ``kept`` flag for valid pages to a page log.

    The cutoff is the smallest candidate offset without a good page. The candidates are 0, each landed page's offset
    and the following page's offset. Finding it takes two aggregations and no sort, so it scales to pulls of any length.
    """
    offset = when(has_valid_offset(), col("start"))
    null_state = lit(None).cast("string")
    candidates = [
        (lit(0).cast("bigint"), null_state),
        (offset, col("state")),
        (offset + PAGE_SIZE, null_state),
    ]
    cutoffs = (
        log.select(
            *pull_key,
            inline(
                array(
                    *(struct(o.alias("stop"), s.alias("state")) for o, s in candidates)
                )
            ),
        )
        .groupBy(*pull_key, "stop")
        .agg(coalesce(F.max("state"), lit("absent")).alias("stop_state"))
        .filter("stop IS NOT NULL AND stop_state <> 'good'")
        .groupBy(*pull_key)
        .agg(
            F.min("stop").alias("stop"),
            min_by("stop_state", "stop").alias("stop_state"),
        )
    )
    return join_null_safe(log, cutoffs, pull_key, "left").withColumn(
        "kept", has_valid_offset() & expr("start < stop")
    )


def current_pages(log: DataFrame) -> DataFrame:
    """Return the valid pages of the latest pull per feed, league and season, with no fallback to earlier pulls."""
    group_key = ["feed", "league", "season"]
    latest_pages = with_group_totals(log, group_key, latest_run=F.max("run_id")).filter(
        "run_id = latest_run"
    )
    return with_pull_cutoffs(
        latest_pages.drop("latest_run"), ["run_id", *group_key]
    ).filter("kept")


def select_pages_by_key(pages: DataFrame, page_keys: DataFrame) -> DataFrame:
    """Return the deduplicated pages matching ``page_keys``, selected by row position to avoid shuffling bodies."""
    return select_rows(
        pages.select(*PAGE_COLUMNS, "body"), page_keys, PAGE_KEY, once=True
    )


def explode_records(pages: DataFrame, records: Column) -> DataFrame:
    """Explode the ``records`` array into rows with the page columns, a 1-based ``position`` and ``record``."""
    exploded = pages.select(
        *PAGE_COLUMNS, posexplode(records).alias("position", "record")
    )
    return exploded.withColumn("position", col("position") + 1)


def flat_records(pages: DataFrame, feed: Feed) -> DataFrame:
    """Parse well-formed pages into typed rows with the page columns, ``position`` and the flattened record fields."""
    record_schema = StructType.fromDDL(feed.record)
    exploded = explode_records(pages, parse_records(col("body"), record_schema))
    return exploded.select(
        *PAGE_COLUMNS, "position", *flatten_record(col("record"), record_schema)
    )


def read_feed(pages: DataFrame, feed: Feed, log: DataFrame | None = None) -> DataFrame:
    """Read the raw records of a feed's ``current_pages``. Pass an existing ``page_log`` to avoid recomputing it."""
    feed_filter = col("feed") == feed.name
    log = (
        page_log(pages.filter(feed_filter)) if log is None else log.filter(feed_filter)
    )
    successful_pages = pages.filter(feed_filter & (col("status") == HTTP_OK))
    return flat_records(select_pages_by_key(successful_pages, current_pages(log)), feed)
