"""The metric store: a combined shares table, plus a copy partitioned by metric.

::

    combined/seas=2024/week=3/           all metrics; written by builds and updates
    metrics/name=Air_Yards/seas=2024/    one metric; read by the dashboard
    finished/2024                        backfill completion marker for a season
    merged/1730566800000000              high-water mark for merged late plays, in microseconds
    manifest/                            store contents as of the last backfill
    _builds/                             commit log, including the data each commit replaced

Every change commits both tables and the related markers atomically. The tables therefore stay consistent, a job
that fails at any point leaves the previous state intact, and a successful commit can be rolled back.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from playmix.functions.display import metric_table_name
from playmix.sources.commits import OutputFolder
from playmix.sources.committed import CommittedTable
from playmix.sources.files import glob, literal, make_folder
from playmix.sources.partitioned import Partition, PartitionedTable
from playmix.sources.schemas import SHARE_KEY, SHARES_SCHEMA

NO_SEASON = "none"


def share_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return a shares table partitioned by season and week, so new or late plays rewrite only the affected weeks."""
    return PartitionedTable(spark, path, SHARES_SCHEMA, ("seas", "week"))


class MetricStore:
    """Reads and writes the metric tables under ``root``, leaving other files in that directory untouched."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._output = OutputFolder(spark, root, log="_builds")
        self.combined = CommittedTable(
            self._output, "combined", SHARES_SCHEMA, ("seas", "week")
        )
        self._by_metric = CommittedTable(
            self._output, "metrics", f"{SHARES_SCHEMA}, name STRING", ("name", "seas")
        )

    @classmethod
    def existing(cls, spark: SparkSession, root: str) -> "MetricStore":
        """Open an existing store. Raise if it is missing, so that a mistyped path does not produce an empty chart."""
        store = cls(spark, root)
        if not store._by_metric.exists():
            raise FileNotFoundError(f"There is no metric store in {root}.")
        return store

    def write(self, shares: DataFrame) -> None:
        """Overwrite all rows. ``shares`` is computed once; the per-metric tables are derived from the combined one."""
        with self._output.commit() as commit:
            self._by_metric.stage(
                commit, _with_name(self.combined.stage(commit, shares))
            )

    def write_combined(self, shares: DataFrame) -> None:
        """Overwrite only the combined table, which is sufficient for an export-only store."""
        with self._output.commit() as commit:
            self.combined.stage(commit, shares)

    def write_metrics(self, shares: DataFrame) -> None:
        """Overwrite only the per-metric tables, which is sufficient for a dashboard-only store."""
        with self._output.commit() as commit:
            self._by_metric.stage(commit, _with_name(shares))

    def replace_season(
        self, shares: DataFrame, season: int | None, finished: bool = False
    ) -> None:
        """Overwrite one season of every metric, including metrics that are now empty. None is the unknown season.

        If ``finished`` is true, the same commit adds the season to ``finished_seasons``.
        """
        with self._output.commit() as commit:
            staged_df = self.combined.stage(
                commit,
                shares.filter(col("seas").eqNullSafe(season)),
                [{"seas": season}],
            )
            self._by_metric.stage(commit, _with_name(staged_df), [{"seas": season}])
            if finished:
                commit.stage(f"finished/{NO_SEASON if season is None else season}")
        # Initialize the store even if the first season is empty.
        make_folder(self.spark, f"{self.root}/metrics")

    def upsert(self, shares: DataFrame, up_to: int | None = None) -> None:
        """Upsert a materialized DataFrame of shares, rewriting only the affected partitions.

        The same commit advances ``merged_up_to`` to ``up_to``, a timestamp in microseconds.
        """
        high_water_mark = self.merged_up_to()
        with self._output.commit() as commit:
            self.combined.stage_upsert(commit, shares, SHARE_KEY)
            self._by_metric.stage_upsert(commit, _with_name(shares), SHARE_KEY)
            if up_to is not None and (
                high_water_mark is None or up_to > high_water_mark
            ):
                commit.stage(f"merged/{up_to}")

    def undo(self) -> None:
        """Roll back the latest commit and its markers, so that a later backfill or merge reprocesses that data."""
        self._output.undo()

    def read_metrics(self, metric_names: Sequence[str]) -> DataFrame:
        """Read metrics by display name, pruning the partitions of all other metrics."""
        predicate = col("name").isin(
            [metric_table_name(lit(name)) for name in metric_names]
        ) & col("metric_type").isin(*metric_names)
        return self._by_metric.read().filter(predicate).drop("name")

    def read_season(self, name: str, season: int) -> DataFrame:
        """Read one season of one metric without listing any other partition."""
        return (
            self._by_metric.read([_partition_spec(name, season)])
            .filter(col("metric_type") == name)
            .drop("name")
        )

    def merged_up_to(self) -> int | None:
        """Return the high-water mark of the late plays merged into both tables. For the store's writer only."""
        return max(map(int, self._marks("merged")), default=None)

    def finished_seasons(self) -> set[int | None]:
        """Return the seasons that have been fully backfilled. For the store's writer only."""
        return {
            None if marker == NO_SEASON else int(marker)
            for marker in self._marks("finished")
        }

    def _marks(self, marker_type: str) -> list[str]:
        # An interrupted commit may already have published its marker.
        markers = (
            path.rpartition("/")[2]
            for path in glob(self.spark, f"{literal(self.root)}/{marker_type}/*")
        )
        return [
            marker
            for marker in markers
            if self._output.recover(f"{marker_type}/{marker}")
        ]


def _with_name(shares: DataFrame) -> DataFrame:
    return shares.withColumn("name", metric_table_name(col("metric_type")))


def _partition_spec(name: str, season: int | None) -> Partition:
    return {"name": literal(name.replace(" ", "_")), "seas": season}
