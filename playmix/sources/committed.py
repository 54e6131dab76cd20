"""A partitioned Parquet table modified only through commits, so it can be updated atomically with other tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from playmix.operators.joins import join_null_safe
from playmix.sources.commits import Commit, OutputFolder
from playmix.sources.files import exists
from playmix.sources.partitioned import Partition, PartitionedTable


@dataclass(frozen=True)
class CommittedTable:
    """A named table in an output folder. An update stages and swaps only the affected partitions."""

    output: OutputFolder
    name: str
    schema: str
    partition_by: tuple[str, ...]

    def exists(self) -> bool:
        """Return whether the table exists, even if an incomplete commit has moved it to a backup path."""
        displaced_parts, committed_path = self.output.displaced(self.name)
        return exists(
            self.output.spark,
            committed_path if self.name in displaced_parts else self._live.path,
        )

    def read(self, partitions: Sequence[Partition] | None = None) -> DataFrame:
        """Read the table, or only the given partitions, as of the last completed commit, without moving files."""
        displaced_parts, committed_path = self.output.displaced(self.name)
        df = self._at(committed_path).read(partitions)
        if not displaced_parts or self.name in displaced_parts:
            return df
        folders = self._live.folders([{}] if partitions is None else partitions)
        unchanged_folders = [
            folder
            for folder in folders
            if self.name + self._relative(folder) not in displaced_parts
        ]
        return df.unionByName(self._live.read_folders(unchanged_folders))

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Return the partitions that the rows of ``df`` belong to."""
        return self._live.partitions_of(df)

    def stage(
        self,
        commit: Commit,
        df: DataFrame,
        partitions: Sequence[Partition] | None = None,
    ) -> DataFrame:
        """Stage ``df`` to overwrite the table or the given ``partitions``. Listed partitions with no rows are emptied.

        Returns the staged data, which is readable until the commit is published.
        """
        staging_table = self._at(
            commit.stage_folders(self.name, [""] if partitions is None else [])
        )
        staging_table.write(df)
        if partitions is not None:
            folders = staging_table.folders([{}]) + self._live.folders(partitions)
            commit.stage_folders(self.name, set(map(self._relative, folders)))
        return staging_table.read()

    def stage_upsert(
        self, commit: Commit, updates: DataFrame, key_columns: Sequence[str]
    ) -> None:
        """Stage an upsert of ``updates`` on ``key_columns``, which must determine the partition.

        ``updates`` is read several times, so pass a materialized DataFrame.
        """
        self.output.recover(self.name)
        if partitions := self.partitions_of(updates):
            unchanged = join_null_safe(
                self._live.read(partitions),
                updates.select(*key_columns),
                key_columns,
                "left_anti",
            )
            self.stage(commit, unchanged.unionByName(updates), partitions)

    @property
    def _live(self) -> PartitionedTable:
        return self._at(f"{self.output.root}/{self.name}")

    def _at(self, path: str) -> PartitionedTable:
        return PartitionedTable(self.output.spark, path, self.schema, self.partition_by)

    def _relative(self, folder: str) -> str:
        return "/" + "/".join(folder.split("/")[-len(self.partition_by) :])
