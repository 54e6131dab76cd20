"""A Parquet table with partition-level overwrites and upserts."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from playmix.operators.joins import join_null_safe
from playmix.session import CONCURRENT_WRITERS_CONF, preferring
from playmix.sources.files import exists, glob, literal
from playmix.sources.tables import empty_dataframe

HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# A full or partial partition spec; an omitted column matches any value.
Partition = Mapping[str, object]


@dataclass(frozen=True)
class PartitionedTable:
    """A partitioned Parquet table with an explicit schema. Supports only one writer at a time.

    Every write is a dynamic partition overwrite, so the old files stay in place until the job that replaces them
    has succeeded, and losing an executor only costs a retry.

    Without ``rebalance``, rows are neither shuffled nor sorted, and each task writes a file to every partition that it
    has rows for. That suits a table with a few large partitions.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: tuple[str, ...]
    rebalance: bool = True

    def read(self, partitions: Sequence[Partition] | None = None) -> DataFrame:
        """Read the whole table or the given partitions. A missing table or partition yields no rows."""
        paths = (
            glob(self.spark, literal(self.path))
            if partitions is None
            else self.folders(partitions)
        )
        return self.read_folders(paths)

    def read_folders(self, paths: Sequence[str]) -> DataFrame:
        """Read the given directories of the table."""
        empty_df = empty_dataframe(self.spark, self.schema)
        if not paths:
            return empty_df
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*map(literal, paths)).select(*empty_df.columns)

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Return the distinct partition specs in ``df``. There is one per directory, so they are safe to collect."""
        return [
            row.asDict() for row in df.select(*self.partition_by).distinct().collect()
        ]

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table."""
        self.replace(df, [{}])

    def replace(self, df: DataFrame, partitions: Sequence[Partition]) -> None:
        """Overwrite ``partitions`` with ``df``, truncating those that get no rows. Other partitions are unchanged."""
        sentinel_files = [
            file
            for partition_dir in self.folders(partitions)
            for file in glob(self.spark, f"{literal(partition_dir)}/part-*", at_most=1)
        ]
        self.write(df)
        # Dynamic overwrite skips partitions with no new rows, so a remaining old file indicates a stale partition.
        for file in sentinel_files:
            if exists(self.spark, file):
                empty_df = empty_dataframe(self.spark, self.schema).drop(
                    *self.partition_by
                )
                empty_df.write.mode("overwrite").parquet(file.rpartition("/")[0])

    def upsert(self, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Upsert ``df`` on ``key_cols``, which must include the partition columns.

        ``df`` is evaluated several times, so pass a materialized DataFrame.
        """
        unchanged_df = join_null_safe(
            self.read(self.partitions_of(df)),
            df.select(*key_cols),
            key_cols,
            "left_anti",
        )
        self.write(unchanged_df.unionByName(df))

    def write(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``."""
        # Rebalancing gives a small partition one file and spreads a large one over as many tasks as it needs.
        output_df = df.hint("rebalance", *self.partition_by) if self.rebalance else df
        writer = output_df.write.partitionBy(*self.partition_by)
        with preferring(
            df.sparkSession, {} if self.rebalance else CONCURRENT_WRITERS_CONF
        ):
            writer.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).parquet(self.path)

    def folders(self, partitions: Sequence[Partition]) -> list[str]:
        """Return the full paths of the existing leaf directories that match ``partitions``."""

        def to_glob(partition: Partition) -> str:
            values = {
                column: partition.get(column, "*") for column in self.partition_by
            }
            return "/".join(
                f"{column}={HIVE_DEFAULT_PARTITION if value is None else value}"
                for column, value in values.items()
            )

        pattern = "{" + ",".join(dict.fromkeys(map(to_glob, partitions))) + "}"
        return glob(self.spark, f"{literal(self.path)}/{pattern}") if partitions else []
