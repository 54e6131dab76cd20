"""Version history (SCD Type 2) of every stored share, used to restore the store as of any past day.

No daily snapshots are built. Each incoming record is counted once, on the UTC day it takes effect, and the versions
are derived from running sums over those days.

Versions far outnumber incoming records: one late-arriving play of a guest team changes the rates of all guests' games
that week. Only tallies are therefore shuffled, and they are expanded into versions by the write tasks.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    greatest,
    lit,
    row_number,
    to_date,
    when,
)

from playmix.catalog import CHARTED_METRICS, PBP_METRICS
from playmix.functions.cleaning import utc_day
from playmix.functions.sql_text import sql_array
from playmix.operators.classify import OTHER_SIDE
from playmix.operators.joins import join_null_safe, union_all
from playmix.operators.shares import MATCHUP, SHARE_COLUMNS
from playmix.operators.tally import Tally, assign_slots, total_plays, unpivot_mixes
from playmix.plans.metrics import GAME_SIDE, Sources, aggregate_games_by_week
from playmix.plans.plays import (
    PLAY_KEY,
    live_plays,
    repeated_plays,
    filter_charts_with_both_teams,
)
from playmix.sources.files import exists
from playmix.sources.partitioned import PartitionedTable
from playmix.sources.schemas import SHARES_SCHEMA
from playmix.workspace import materialize, new_scratch_path

MATCHUP_DAY = (*MATCHUP, "day")
# Groups the share rows of a metric that have a common denominator.
DENOMINATOR_KEY = ["seas", "owner", "week"]


def history_table(spark: SparkSession, folder: str) -> PartitionedTable:
    """Return the version history table in ``folder``."""
    schema = f"{SHARES_SCHEMA}, valid_from DATE, valid_to DATE"
    return PartitionedTable(
        spark, f"{folder}/history", schema, ("seas",), rebalance=False
    )


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """Read the history in ``folder``. Raise if it is missing, so a mistyped path is not read as an empty history."""
    table = history_table(spark, folder)
    if not exists(spark, table.path):
        raise FileNotFoundError(f"There is no history in {folder}.")
    return table.read()


def build_share_versions(
    sources: Sources, requested_keys: DataFrame | None = None
) -> DataFrame:
    """Build one row per version of each share, valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).

    Counts only increase, so a row changes on exactly the days its denominator does. Each window partition holds one
    row per day.

    With ``requested_keys``, versions are built only for its combinations of ``team``, ``seas`` and ``metric_type``.
    Their denominators still include all plays.
    """
    pbp_slots = assign_slots(
        live_plays(sources.pbp).withColumn("day", utc_day("loaded_at")),
        PBP_METRICS,
        MATCHUP_DAY,
    )
    tallies = [
        _tally_charts_by_day(sources),
        Tally.of(pbp_slots, PBP_METRICS, MATCHUP_DAY),
    ]
    delta_groups = [
        deltas
        for tally in tallies
        for deltas in _split_by_sides(tally.transform(materialize, "daily-gains"))
    ]
    return union_all(
        _versions(
            _counts(_filter_requested(deltas, requested_keys)),
            _compute_denominators(deltas),
        )
        for deltas in delta_groups
    )


def _tally_charts_by_day(sources: Sources) -> Tally:
    """Tally charted plays by day, counting each once on arrival and once more per duplicate row in the play log."""
    duplicates = join_null_safe(
        sources.plays, repeated_plays(sources.plays), PLAY_KEY, "left_semi"
    )
    daily_counts = duplicates.groupBy(
        *PLAY_KEY, utc_day("loaded_at").alias("logged")
    ).count()
    is_first = row_number().over(Window.partitionBy(*PLAY_KEY).orderBy("logged")) == 1
    duplicate_weights = (
        daily_counts.withColumn("weight", col("count") - is_first.cast("int"))
        .filter("weight > 0")
        .drop("count")
    )

    charts = filter_charts_with_both_teams(sources.charts).withColumn(
        "day", utc_day("charted_at")
    )
    slots = assign_slots(charts, CHARTED_METRICS, [*GAME_SIDE, "pid", "day"])
    duplicate_slots = join_null_safe(
        slots, materialize(duplicate_weights, "extra-log-rows"), PLAY_KEY
    )
    duplicate_slots = duplicate_slots.withColumn("day", greatest("day", "logged")).drop(
        "logged"
    )
    weighted_slots = slots.withColumn("weight", lit(1)).unionByName(duplicate_slots)
    return aggregate_games_by_week(
        Tally.of(weighted_slots, CHARTED_METRICS, [*GAME_SIDE, "day"], "weight"),
        sources.games,
        MATCHUP_DAY,
    )


def _split_by_sides(tally: Tally) -> Iterator[Tally]:
    """Split a tally keyed by ``MATCHUP_DAY`` into groups of metrics with the same ``team``, ``opp`` and ``owner``."""
    for side, total_side in sorted({(m.side, m.total_side) for m in tally.metrics}):
        metrics = [
            m for m in tally.metrics if (m.side, m.total_side) == (side, total_side)
        ]
        team_exprs = [
            f"{side} AS team",
            f"{OTHER_SIDE[side]} AS opp",
            f"{total_side} AS owner",
        ]
        yield Tally(
            tally.frame.selectExpr(
                *team_exprs, "seas", "week", "day", *(f"`{m.name}`" for m in metrics)
            ),
            metrics,
        )


def _filter_requested(deltas: Tally, requested_keys: DataFrame | None) -> Tally:
    """Filter to the requested teams and seasons, and set the metrics not requested for them to null."""
    if requested_keys is None:
        return deltas
    metric_names = [metric.name for metric in deltas.metrics]
    matching_keys = requested_keys.filter(col("metric_type").isin(metric_names))
    requested_metrics = matching_keys.groupBy("team", "seas").agg(
        collect_set("metric_type").alias("wanted")
    )
    masked_cols = {
        name: when(array_contains("wanted", name), col(f"`{name}`"))
        for name in metric_names
    }
    return Tally(
        _merge_join(deltas, requested_metrics, ["team", "seas"])
        .withColumns(masked_cols)
        .drop("wanted"),
        deltas.metrics,
    )


def _counts(deltas: Tally) -> Tally:
    """Compute each matchup's cumulative play counts, valid from ``since`` (inclusive) to ``until`` (exclusive)."""
    window_sql = "OVER (PARTITION BY seas, week, team, opp ORDER BY day)"
    running_counts = [
        f"{sql_array(f'sum(`{m.name}`[{slot}]) {window_sql}' for slot in range(len(m.labels)))} AS `{m.name}`"
        for m in deltas.metrics
    ]
    period_exprs = ["day AS since", f"lead(day) {window_sql} AS until"]
    return Tally(
        deltas.frame.selectExpr(
            *DENOMINATOR_KEY, "team", "opp", *period_exprs, *running_counts
        ),
        deltas.metrics,
    )


def _compute_denominators(deltas: Tally) -> DataFrame:
    """Compute the denominators (``totals``) that take effect on ``valid_from`` and their end dates (``ends``).

    Both arrays are indexed by metric. A metric with no new plays on that day has a null total.
    """
    delta_aggs = {
        f"added_{index}": F.sum(total_plays(metric))
        for index, metric in enumerate(deltas.metrics)
    }
    daily_deltas = deltas.frame.groupBy(*DENOMINATOR_KEY, "day").agg(
        *(expr.alias(name) for name, expr in delta_aggs.items())
    )
    window_sql = f"OVER (PARTITION BY {', '.join(DENOMINATOR_KEY)} ORDER BY day)"
    totals = sql_array(
        f"IF({name} > 0, sum({name}) {window_sql}, NULL)" for name in delta_aggs
    )
    end_dates = sql_array(
        f"lead(IF({name} > 0, day, NULL)) IGNORE NULLS {window_sql}"
        for name in delta_aggs
    )
    return daily_deltas.selectExpr(
        *DENOMINATOR_KEY,
        "day AS valid_from",
        f"{totals} AS totals",
        f"{end_dates} AS ends",
    )


def _versions(counts: Tally, denominators: DataFrame) -> DataFrame:
    """Build share versions by dividing the counts valid on each denominator's start date by that denominator."""
    effective_counts = _merge_join(counts, denominators, DENOMINATOR_KEY).filter(
        "since <= valid_from AND (until IS NULL OR valid_from < until)"
    )
    per_metric_cols = {
        "total": F.expr("totals[metric]"),
        "valid_to": F.expr("ends[metric]"),
    }
    mixes = (
        Tally(effective_counts, counts.metrics)
        .mixes()
        .withColumns(per_metric_cols)
        .filter("total IS NOT NULL")
    )
    versions = unpivot_mixes(mixes, counts.metrics).withColumn(
        "rate", F.expr("plays / total")
    )
    return versions.select(*SHARE_COLUMNS, "valid_from", "valid_to")


def _merge_join(tally: Tally, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    # Force a sort-merge join: Spark would broadcast based on file size, but tallies are many times larger in memory.
    return join_null_safe(tally.frame, other.hint("merge"), keys)


def metric_store_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite ``output_dir/history`` with all versions of all stored shares and return the table."""
    table = history_table(spark, output_dir or new_scratch_path(spark, "store-history"))
    table.overwrite(build_share_versions(Sources.read(spark, data_dir)))
    return table.read()


def store_as_of(spark: SparkSession, data_dir: str, day: str) -> DataFrame:
    """Return the store as of the end of a UTC day such as '2024-11-03', from the history written to ``data_dir``."""
    as_of_date = to_date(lit(day))
    is_effective = (col("valid_from") <= as_of_date) & (
        col("valid_to").isNull() | (col("valid_to") > as_of_date)
    )
    return read_history(spark, data_dir).filter(is_effective).select(*SHARE_COLUMNS)
