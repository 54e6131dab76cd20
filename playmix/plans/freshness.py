"""Freshness of served charts: which are stale, since when, and by how much."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, max_by

from playmix.functions.cleaning import utc_day
from playmix.operators.joins import join_null_safe
from playmix.plans.history import read_history, build_share_versions
from playmix.plans.metrics import Sources
from playmix.plans.views import TEAM_METRIC_KEY, VIEW_KEY, normalize_requests
from playmix.sources.schemas import SHARE_KEY
from playmix.sources.tables import read_table


def bar_periods(versions: DataFrame) -> DataFrame:
    """Summarize each week's rows as shown in a chart served between ``since`` (exclusive) and ``until`` (inclusive).

    Each version of a row defines a period, as does the time before its first version, where ``since`` is null. Rows
    with the same period are aggregated into a count (``rows``) and a maximum difference from the current rate
    (``shift``). The number of periods is thus bounded by the calendar, however many opponents a team has in the week.
    """
    share_window = Window.partitionBy(*SHARE_KEY)
    window_cols = {
        "first_day": F.min("valid_from").over(share_window),
        "rate_now": max_by("rate", "valid_from").over(share_window),
    }
    periods_sql = "stack(2, valid_from, valid_to, rate, NULL, valid_from, 0D) AS (since, until, shown)"
    return (
        versions.withColumns(window_cols)
        .selectExpr(*TEAM_METRIC_KEY, "week", *window_cols, periods_sql)
        .filter("since IS NOT NULL OR until = first_day")
        .groupBy(*TEAM_METRIC_KEY, "week", "since", "until")
        .agg(count("*").alias("rows"), expr("max(abs(rate_now - shown)) AS shift"))
    )


def measure_freshness(versions: DataFrame, requests: DataFrame) -> DataFrame:
    """For each request that currently has rows, compare them with the store as of the day before the request.

    Counts only increase, so rows are never deleted and never revert to earlier values: every closed period represents
    a change. Requests for the same view on the same day are computed once.
    """
    dated_requests = normalize_requests(requests).select(
        "request_id", *VIEW_KEY, utc_day("requested_at").alias("day")
    )
    requested_versions = join_null_safe(
        versions,
        dated_requests.select(*TEAM_METRIC_KEY).distinct(),
        TEAM_METRIC_KEY,
        "left_semi",
    )
    served_filter = "week BETWEEN week_lo AND week_hi AND (since IS NULL OR since < day) AND (until IS NULL OR day <= until)"
    freshness = (
        join_null_safe(
            dated_requests.drop("request_id").distinct(),
            bar_periods(requested_versions),
            TEAM_METRIC_KEY,
        )
        .filter(served_filter)
        .groupBy(*VIEW_KEY, "day")
        .agg(
            expr("sum(IF(since IS NULL, 0, rows)) AS served_rows"),
            expr("sum(IF(since IS NULL, rows, 0)) AS added_rows"),
            expr("sum(IF(since IS NULL OR until IS NULL, 0, rows)) AS changed_rows"),
            F.max("shift").alias("max_shift"),
            F.min("until").alias("outdated_on"),
        )
    )
    return join_null_safe(dated_requests, freshness, [*VIEW_KEY, "day"]).drop(
        *VIEW_KEY, "day"
    )


def chart_freshness(
    spark: SparkSession, data_dir: str, history_dir: str | None = None
) -> DataFrame:
    """Report whether, when and by how much each served chart's shares changed, so stale charts can be refreshed.

    If ``history_dir`` points to the output of ``metric_store_history``, no play data is read.
    """
    requests = read_table(spark, data_dir, "view_requests")
    if history_dir:
        return measure_freshness(read_history(spark, history_dir), requests)
    return measure_freshness(
        build_share_versions(
            Sources.read(spark, data_dir), normalize_requests(requests)
        ),
        requests,
    )
