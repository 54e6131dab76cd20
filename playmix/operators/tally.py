"""Count the categories of many metrics in a single pass over the plays.

A tally is in wide format: one row per group, and one array column per metric with a count for each category. Each
play therefore costs one hash lookup regardless of the number of metrics, and each group is shuffled as one row. The
long format, with a row per category, has about forty times as many rows and is produced only after the last shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, expr, lit, zip_with

from playmix.functions.sql_text import sql_array, sql_literal, sql_rows
from playmix.operators.classify import Metric, filter_counted_plays
from playmix.operators.joins import join_null_safe


def assign_slots(
    plays: DataFrame, metrics: Sequence[Metric], cols: Sequence[str]
) -> DataFrame:
    """Project each counted play to ``cols`` and one category index (slot) per metric, as input for ``Tally.of``."""
    return filter_counted_plays(plays, metrics).selectExpr(
        *cols, *(f"{m.slot_sql()} AS `{m.name}`" for m in metrics)
    )


def total_sql(metric: Metric) -> str:
    """Return SQL for a tally row's play count across all categories of a metric."""
    return " + ".join(f"`{metric.name}`[{slot}]" for slot in range(len(metric.labels)))


def total_plays(metric: Metric) -> Column:
    """Return a tally row's play count across all categories of a metric."""
    return expr(total_sql(metric))


def category_plays(metric: Metric, label: str | None) -> Column:
    """Return a tally row's play count for one category."""
    return expr(f"`{metric.name}`[{metric.labels.index(label)}]")


@dataclass(frozen=True)
class Tally:
    """Play counts for every category of ``metrics``, one row per group.

    As a grouping key, ``"team"`` resolves to each metric's own side, so one row holds a team's offensive counts for
    some metrics and its defensive counts for others.
    """

    frame: DataFrame
    metrics: Sequence[Metric]

    @classmethod
    def of(
        cls,
        slots: DataFrame,
        metrics: Sequence[Metric],
        keys: Sequence[str],
        weight: str | None = None,
    ) -> "Tally":
        """Aggregate the output of ``assign_slots``. Each row counts as ``weight`` plays; negative weights subtract."""

        def build_count_sql(column: str, slot: int) -> str:
            return (
                f"sum(IF({column} = {slot}, {weight}, 0L))"
                if weight
                else f"count(IF({column} = {slot}, 1, NULL))"
            )

        return cls(_aggregate(slots, metrics, keys, build_count_sql), metrics)

    def regroup(self, keys: Sequence[str], weight: str = "1L") -> "Tally":
        """Re-aggregate the counts by ``keys``, multiplying each row by ``weight``."""

        def build_sum_sql(column: str, slot: int) -> str:
            return f"coalesce(sum({column}[{slot}] * {weight}), 0L)"

        return Tally(
            _aggregate(self.frame, self.metrics, keys, build_sum_sql), self.metrics
        )

    def transform(self, func: Callable[..., DataFrame], *args) -> "Tally":
        """Apply ``func`` to filter, join or materialize the rows, leaving the counts unchanged."""
        return Tally(func(self.frame, *args), self.metrics)

    def only(self, keys_df: DataFrame) -> "Tally":
        """Keep the groups that match a row of ``keys_df`` on all its columns.

        If ``keys_df`` is small enough to broadcast, Spark pushes the semi join below the aggregation. Otherwise it
        runs after the aggregation, where it shuffles counts rather than plays.
        """
        return self.transform(join_null_safe, keys_df, keys_df.columns, "left_semi")

    def mixes(self) -> DataFrame:
        """Return one row per group and metric with plays: ``metric`` (its index), ``counts`` by slot, and ``total``."""
        columns = ", ".join(f"`{metric.name}`" for metric in self.metrics)
        rows = [
            [index, f"`{metric.name}`", total_sql(metric)]
            for index, metric in enumerate(self.metrics)
        ]
        mixes = self.frame.selectExpr(
            f"* EXCEPT ({columns})", sql_rows(["metric", "counts", "total"], rows)
        )
        return mixes.filter("total > 0")

    def categories(self) -> DataFrame:
        """Unpivot to long format: the keys, ``metric_type``, ``category``, its ``plays`` and the metric's ``total``."""
        return unpivot_mixes(self.mixes(), self.metrics).drop("slot")


def metric_name(metrics: Sequence[Metric]) -> Column:
    """Look up the display name for a mix's ``metric`` index."""
    return expr(f"{sql_array(sql_literal(metric.name) for metric in metrics)}[metric]")


def total_variation_distance(left: Column, right: Column) -> Column:
    """Return the total variation distance between two ``(counts, total)`` structs: 0 if identical, 1 if disjoint."""
    diffs = zip_with(
        left["counts"],
        right["counts"],
        lambda a, b: F.abs(a / left["total"] - b / right["total"]),
    )
    return aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff) / 2


def unpivot_mixes(mixes: DataFrame, metrics: Sequence[Metric]) -> DataFrame:
    """Unpivot ``metric`` and ``counts`` into ``metric_type``, ``slot``, ``category`` and ``plays``, dropping zeros."""
    labels = sql_array(sql_array(map(sql_literal, metric.labels)) for metric in metrics)
    slots = mixes.selectExpr("*", "posexplode(counts) AS (slot, plays)").filter(
        "plays > 0"
    )
    labeled = slots.withColumns(
        {
            "metric_type": metric_name(metrics),
            "category": expr(f"{labels}[metric][slot]"),
        }
    )
    return labeled.drop("metric", "counts")


def _aggregate(
    df: DataFrame,
    metrics: Sequence[Metric],
    keys: Sequence[str],
    build_agg_sql: Callable[[str, int], str],
) -> DataFrame:
    if "team" in keys and "team" not in df.columns:
        df = _explode_by_side(df, metrics)
    counts = [
        expr(
            f"{sql_array(build_agg_sql(f'`{m.name}`', slot) for slot in range(len(m.labels)))} AS `{m.name}`"
        )
        for m in metrics
    ]
    return df.groupBy(*keys).agg(*counts)


def _explode_by_side(df: DataFrame, metrics: Sequence[Metric]) -> DataFrame:
    """Explode into one row per side that has metrics, adding its ``team`` and nulling the other side's metrics."""
    sides = sorted({metric.side for metric in metrics})
    if len(sides) == 1:
        return df.withColumn("team", col(sides[0]))
    exploded = df.selectExpr(
        "*", sql_rows(["side", "team"], ([f"'{side}'", side] for side in sides))
    )
    return exploded.withColumns(
        {m.name: expr(f"IF(side = '{m.side}', `{m.name}`, NULL)") for m in metrics}
    )
