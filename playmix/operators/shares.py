"""Compute shares: the fraction of an entity's events in a period that belong to each category."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from playmix.functions.sql_text import sql_array, sql_literal, sql_rows
from playmix.operators.classify import OFFENSE, Metric
from playmix.operators.joins import join_null_safe, with_group_totals
from playmix.operators.tally import Tally, total_sql, unpivot_mixes

MATCHUP = ("seas", "week", "off", "def")
# Grouping key for a rate's denominator: the team whose plays are totalled (the owner), the week, and the team's side.
OWNER_WEEK = ("owner", "seas", "week", "side")
SHARE_COLUMNS = [
    "seas",
    "team",
    "opp",
    "week",
    "category",
    "plays",
    "rate",
    "metric_type",
]


def category_shares(
    events: DataFrame, keys: Sequence[str], category_col: str, count_name: str = "plays"
) -> DataFrame:
    """Count rows per group and category, and add each category's share of its group as ``rate``.

    Use this when the categories come from the data. When they are declared as metrics, ``weekly_shares`` is cheaper.
    """
    counts = events.groupBy(*keys, category_col).agg(count("*").alias(count_name))
    with_totals = with_group_totals(counts, keys, _total=F.sum(count_name))
    return with_totals.withColumn("rate", col(count_name) / col("_total")).drop(
        "_total"
    )


def weekly_shares(matchups: Tally) -> DataFrame:
    """Compute the share rows for all metrics in a tally grouped by ``MATCHUP``."""
    return owner_shares(explode_by_owner(matchups))


def explode_by_owner(matchups: Tally) -> Tally:
    """Explode each row of a ``MATCHUP`` tally into one row per ``OWNER_WEEK`` that its metrics use as a denominator."""
    # Season and week pass through the generator to block predicate pushdown on them. A filter pushed down on only
    # one side of the join to the totals would prevent Spark from reusing the scan of the plays.
    owners = [
        [side, "seas", "week", f"'{side}'"]
        for side in sorted({m.total_side for m in matchups.metrics})
    ]
    return Tally(
        matchups.frame.selectExpr(
            "* EXCEPT (seas, week)", sql_rows(OWNER_WEEK, owners)
        ),
        matchups.metrics,
    )


def owner_shares(tally: Tally) -> DataFrame:
    """Compute the share rows for each owner and week in a tally from ``explode_by_owner``.

    A rate's denominator is the week's plays across all opponents. Most teams have one opponent per week, so their
    row already holds that total. Only the others are aggregated and joined back, which keeps that side of the join
    small and avoids shuffling the thousands of matchups of a shared guest code to a single task.
    """
    metrics = tally.metrics
    mixes = tally.transform(
        join_null_safe, _multi_matchup_weeks(tally.frame, metrics), OWNER_WEEK, "left"
    ).mixes()
    owner_mixes = mixes.filter(
        f"side = {sql_array(sql_literal(metric.total_side) for metric in metrics)}[metric]"
    )
    total = "coalesce(week_totals[metric], total) AS total"
    team_mixes = owner_mixes.selectExpr(
        "seas", *team_and_opponent(metrics), "week", "metric", "counts", total
    )
    return (
        unpivot_mixes(team_mixes, metrics)
        .withColumn("rate", expr("plays / total"))
        .selectExpr(*SHARE_COLUMNS)
    )


def team_and_opponent(metrics: Sequence[Metric]) -> list[str]:
    """Return SQL for the ``team`` and ``opp`` of a ``MATCHUP`` mix, based on the side that its metric reports."""
    reports_offense = (
        f"{sql_array(metric.side == OFFENSE for metric in metrics)}[metric]"
    )
    return [
        f"IF({reports_offense}, off, def) AS team",
        f"IF({reports_offense}, def, off) AS opp",
    ]


def share_owner(metrics: Sequence[Metric]) -> Column:
    """Return the team whose plays are the denominator of a share row's rate."""
    is_opponent_metric = col("metric_type").isin(
        [metric.name for metric in metrics if metric.of_opponent]
    )
    return when(is_opponent_metric, col("opp")).otherwise(col("team"))


def _multi_matchup_weeks(df: DataFrame, metrics: Sequence[Metric]) -> DataFrame:
    """Return the weeks in which an owner's plays span multiple matchups, with ``week_totals`` per metric."""
    totals = {
        f"total_{index}": total_sql(metric) for index, metric in enumerate(metrics)
    }
    week_totals = expr(f"{sql_array(f'sum({name})' for name in totals)} AS week_totals")
    has_multiple_matchups = expr(
        f"sum({' + '.join(totals)}) > max({' + '.join(totals)}) AS busy"
    )
    matchup_totals = df.selectExpr(
        *OWNER_WEEK, *(f"{sql} AS {name}" for name, sql in totals.items())
    )
    return (
        matchup_totals.groupBy(*OWNER_WEEK)
        .agg(week_totals, has_multiple_matchups)
        .filter("busy")
    )
