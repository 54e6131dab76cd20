"""Atomic commits that replace multiple tables, or their season partitions, in an output folder.

Each job in a commit writes to a staging path. Once all jobs succeed, the staged folders are swapped in by renaming::

    records/plays/season=2024/           a live part (a table or partition), readable by any tool
    _commits/00000007-5f3a9c1e/
        new/records/plays/season=2024/   staged data, until it is swapped in
        old/records/plays/season=2024/   backup of the replaced data
        parts/records+plays+season=2024  one marker for each part in the commit
        swapping, done or reverted       a single state marker, absent during staging

A commit takes effect when its marker becomes ``done``. If the application crashes before then, readers are redirected
to the backups, and the next writer restores them. Nothing is ever deleted, so a completed commit can be rolled back
in the same way.
"""

import re
import threading
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit

from playmix.sources.files import exists, glob, literal, make_folder, move, touch
from playmix.sources.partitioned import HIVE_DEFAULT_PARTITION

SWAPPING = "swapping"
DONE = "done"
REVERTED = "reverted"
SEASON_FOLDER = "/season="

# Season partitions of a table. A None element is the null season; None instead of a sequence means the whole table.
Seasons = Sequence[int | None] | None

# Multiple threads stage a commit's tables. This lock stops them from reverting the same interrupted commit concurrently.
_RECOVERY_LOCK = threading.Lock()


@dataclass(frozen=True)
class Commit:
    """An atomic change to the tables under ``root``, with its staged data and markers in ``folder``."""

    spark: SparkSession
    root: str
    folder: str

    def stage(self, table: str, seasons: Seasons = None) -> str:
        """Add a table, such as ``records/plays``, to the commit and return its staging path.

        With ``seasons``, the staged data must be partitioned by season. Listed seasons with no staged rows are emptied.
        """
        folders = (
            [""]
            if seasons is None
            else [
                f"{SEASON_FOLDER}{HIVE_DEFAULT_PARTITION if s is None else s}"
                for s in seasons
            ]
        )
        return self.stage_folders(table, folders)

    def stage_folders(self, table: str, folders: Iterable[str]) -> str:
        """Like ``stage``, but for arbitrary partitions such as ``/seas=2024/week=3``. Repeated calls add partitions."""
        OutputFolder(self.spark, self.root, log=self.folder.split("/")[-2]).recover(
            table
        )
        for folder in folders:
            touch(
                self.spark,
                f"{self.folder}/parts/{quote(table + folder, safe='/=').replace('/', '+')}",
            )
        return f"{self.folder}/new/{table}"

    def parts(self, table: str | None = None) -> list[str]:
        """List the folders this commit replaces, relative to ``root``, optionally filtered to one table."""
        markers = glob(self.spark, f"{literal(self.folder)}/parts/*")
        parts = (
            unquote(marker.rpartition("/")[2].replace("+", "/")) for marker in markers
        )
        return [part for part in parts if table in (None, re.split(r"/\w+=", part)[0])]

    def publish(self) -> None:
        """Swap all staged parts into their live paths, rolling back if the swap fails."""
        paths = list(map(self._paths, self.parts()))
        for _, staging_path, _ in paths:
            make_folder(self.spark, staging_path)
        touch(self.spark, f"{self.folder}/{SWAPPING}")
        try:
            for live_path, staging_path, backup_path in paths:
                if exists(self.spark, live_path):
                    move(self.spark, live_path, backup_path)
                move(self.spark, staging_path, live_path)
        except Exception:
            self.revert()
            raise
        self.change_state(SWAPPING, DONE)

    def revert(self) -> None:
        """Restore every part to its pre-commit state. Safe to call after a partial swap or a partial rollback."""
        for live_path, staging_path, backup_path in map(self._paths, self.parts()):
            if not exists(self.spark, staging_path):
                move(self.spark, live_path, staging_path)
            if exists(self.spark, backup_path):
                move(self.spark, backup_path, live_path)
        self.change_state(SWAPPING, REVERTED)

    def has_displaced(self, part: str) -> bool:
        """Return whether the part's live path no longer holds its pre-commit contents."""
        _, staging_path, backup_path = self._paths(part)
        return exists(self.spark, backup_path) or not exists(self.spark, staging_path)

    def change_state(self, from_state: str, to_state: str) -> None:
        """Change state by renaming the marker, so the commit is never in two states at once."""
        move(self.spark, f"{self.folder}/{from_state}", f"{self.folder}/{to_state}")

    def _paths(self, part: str) -> tuple[str, str, str]:
        return (
            f"{self.root}/{part}",
            f"{self.folder}/new/{part}",
            f"{self.folder}/old/{part}",
        )


@dataclass(frozen=True)
class OutputFolder:
    """A folder of tables, in any format, modified only through commits. Each table supports one writer at a time.

    Commits are stored in the ``log`` subfolder. Tables with a separate commit log are rolled back independently.
    """

    spark: SparkSession
    root: str
    log: str = "_commits"

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Yield a commit and publish it when the block exits. If the block raises, nothing is published."""
        commit_names = (
            path.rpartition("/")[2]
            for path in glob(self.spark, f"{literal(self.root)}/{self.log}/[0-9]*-*")
        )
        version = (
            max((int(name.partition("-")[0]) for name in commit_names), default=0) + 1
        )
        commit = Commit(
            self.spark,
            self.root,
            f"{self.root}/{self.log}/{version:08d}-{uuid.uuid4().hex[:8]}",
        )
        yield commit
        if commit.parts():
            commit.publish()

    def read(self, table: str, reader: DataFrameReader) -> DataFrame:
        """Read a table as of the last completed commit, without moving files. ``reader`` supplies format and schema."""
        live_path, (displaced_parts, committed_path) = (
            f"{self.root}/{table}",
            self.displaced(table),
        )
        if not displaced_parts or table in displaced_parts:
            return reader.load(literal(committed_path))
        season = coalesce(col("season").cast("string"), lit(HIVE_DEFAULT_PARTITION))
        df = reader.load(literal(live_path)).filter(
            ~concat(lit(table + SEASON_FOLDER), season).isin(displaced_parts)
        )
        return (
            df.unionByName(reader.load(literal(committed_path)))
            if exists(self.spark, committed_path)
            else df
        )

    def displaced(self, table: str) -> tuple[list[str], str]:
        """Return the parts of a table swapped by an incomplete commit, and the folder that holds their backups.

        If there are none, return an empty list and the table's live path.
        """
        for commit in self._commits(SWAPPING):
            if parts := list(filter(commit.has_displaced, commit.parts(table))):
                return parts, f"{commit.folder}/old/{table}"
        return [], f"{self.root}/{table}"

    def recover(self, table: str) -> bool:
        """Revert any commit interrupted while swapping the table, then return whether it exists. For its writer only."""
        with _RECOVERY_LOCK:
            for commit in self._commits(SWAPPING):
                if commit.parts(table):
                    commit.revert()
        return exists(self.spark, f"{self.root}/{table}")

    def undo(self) -> None:
        """Roll back the latest completed or partially applied commit. Repeated calls roll back earlier commits."""
        completed = self._commits(DONE)
        latest = max(
            completed + self._commits(SWAPPING),
            key=lambda commit: commit.folder,
            default=None,
        )
        if latest is None:
            raise FileNotFoundError(f"There is no commit to take back in {self.root}.")
        if latest in completed:
            latest.change_state(DONE, SWAPPING)
        latest.revert()

    def _commits(self, state: str) -> list[Commit]:
        markers = sorted(glob(self.spark, f"{literal(self.root)}/{self.log}/*/{state}"))
        return [
            Commit(self.spark, self.root, marker.rpartition("/")[0])
            for marker in markers
        ]
