"""Shared streaming utilities: a micro-batch runner and tables whose writes are idempotent on replay.

These jobs must never drop late data, so a watermark could never evict their state. State is therefore kept in
Parquet rather than in the executors' state stores. Each micro-batch then runs as a regular batch query, where
adaptive query execution can split skewed keys.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, max_by
from pyspark.sql.types import StructType

from playmix.operators.joins import join_null_safe
from playmix.sources.files import glob, literal
from playmix.sources.partitioned import Partition, PartitionedTable
from playmix.sources.tables import empty_dataframe
from playmix.workspace import write_table

# Number of batches between full index snapshots, which bounds the number of index directories a lookup reads.
FULL_INDEX_EVERY = 20


def run_batches(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    every: str | None = None,
    output_mode: str = "append",
) -> None:
    """Call ``process_batch`` on each micro-batch, resuming from the checkpoint in ``folder``.

    By default, return once all available files are processed. If ``every`` sets a trigger interval, such as
    "5 minutes", keep polling for new files. After a crash Spark replays the unfinished batch with the same id and rows.
    """
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    writer.foreachBatch(process_batch).start().awaitTermination()


@dataclass(frozen=True)
class BatchTable:
    """An append-only table with a directory per micro-batch. Replays overwrite it, giving exactly-once writes."""

    spark: SparkSession
    path: str

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write one batch and return a DataFrame backed by the written files."""
        write_table(df, f"{self.path}/batch={batch_id}")
        return self.read(df.schema, [batch_id])

    def read(
        self, schema: StructType | str, batch_ids: Sequence[int] | None = None
    ) -> DataFrame:
        """Read the given batches, or all batches by default."""
        if batch_ids is None:
            paths = glob(self.spark, f"{literal(self.path)}/batch=*")
        else:
            paths = [f"{self.path}/batch={batch_id}" for batch_id in batch_ids]
        if not paths:
            return empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*map(literal, paths))


class IndexedHistory:
    """A history of micro-batch rows, with an index from ``keys`` to the batches that contain them.

    A game or a week spans only a few batches, so a lookup reads those instead of scanning the full history.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self._keys = list(keys)
        self._rows = BatchTable(spark, f"{path}/rows")
        self._index = BatchTable(spark, f"{path}/index")

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write and index one batch, and return a DataFrame backed by the written files."""
        written_df = self._rows.append(df, batch_id)
        index_df = self._entries(written_df, batch_id)
        if batch_id % FULL_INDEX_EVERY == 0:
            index_df = index_df.unionByName(
                self._index_before(batch_id, index_df.schema)
            )
        self._index.append(index_df, batch_id)
        return written_df

    def before(
        self, batch_id: int, lookup_df: DataFrame, schema: StructType | None = None
    ) -> DataFrame:
        """Return rows from earlier batches whose keys appear in ``lookup_df``, using its schema by default."""
        keys_df = self._entries(lookup_df, batch_id)
        index_df = self._index_before(batch_id, keys_df.schema)
        matching_batches = (
            join_null_safe(index_df, keys_df, self._keys, "left_semi")
            .select("batch_id")
            .distinct()
            .collect()
        )
        history_df = self._rows.read(
            schema or lookup_df.schema, [row.batch_id for row in matching_batches]
        )
        return join_null_safe(history_df, keys_df, self._keys, "left_semi")

    def _index_before(self, batch_id: int, schema: StructType) -> DataFrame:
        last_snapshot_id = max(batch_id - 1, 0) // FULL_INDEX_EVERY * FULL_INDEX_EVERY
        return self._index.read(schema, range(last_snapshot_id, batch_id))

    def _entries(self, df: DataFrame, batch_id: int) -> DataFrame:
        return (
            df.select(*self._keys)
            .distinct()
            .withColumn("batch_id", lit(batch_id).cast("bigint"))
        )


class VersionedStateTable:
    """A partitioned table of running aggregates. Each batch reads and rewrites only the partitions it changes.

    Each partition is double-buffered in two slots. A batch reads the latest earlier version and writes to the other
    slot, so a replay starts from the same state, and neither compute nor storage grows with the number of batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str],
    ):
        schema_ddl = ", ".join(
            f"`{field.name}` {field.dataType.simpleString()}" for field in schema
        )
        self._keys = list(partition_by)
        self._columns = schema.names
        self._table = PartitionedTable(
            spark,
            path,
            f"{schema_ddl}, batch_id BIGINT, slot INT",
            (*partition_by, "slot"),
        )

    def before(self, batch_id: int, partitions: Sequence[Partition]) -> DataFrame:
        """Return the state of ``partitions`` as it was before ``batch_id``."""
        versions_df, latest_slots_df = self._versions(batch_id, partitions)
        return join_null_safe(
            versions_df, latest_slots_df, latest_slots_df.columns, "left_semi"
        ).select(*self._columns)

    def save(
        self, df: DataFrame, batch_id: int, partitions: Sequence[Partition]
    ) -> None:
        """Save ``df`` as this batch's version of the ``partitions`` it covers."""
        _, latest_slots_df = self._versions(batch_id, partitions)
        version_cols = {
            "slot": expr("coalesce(1 - slot, 0)"),
            "batch_id": lit(batch_id).cast("bigint"),
        }
        self._table.write(
            join_null_safe(df, latest_slots_df, self._keys, "left").withColumns(
                version_cols
            )
        )

    def _versions(
        self, batch_id: int, partitions: Sequence[Partition]
    ) -> tuple[DataFrame, DataFrame]:
        """Return the rows written to either slot before ``batch_id``, and each partition's latest slot."""
        versions_df = self._table.read(partitions).filter(col("batch_id") < batch_id)
        return versions_df, versions_df.groupBy(*self._keys).agg(
            max_by("slot", "batch_id").alias("slot")
        )
