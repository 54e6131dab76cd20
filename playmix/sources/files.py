"""Helpers for listing, renaming and creating marker files on Spark's configured file system. None of them delete."""

import re
from itertools import islice

from pyspark.sql import SparkSession


def literal(path: str) -> str:
    """Escape glob metacharacters in ``path``. Spark's readers take glob patterns, while its writers take literal paths."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def validate_table_name(name: str) -> str:
    """Validate and return a table name, so an overwrite can never target the parent folder or a path outside it."""
    if not re.fullmatch(r"\w[\w-]*", name):
        raise ValueError(f"A table's name must be a plain word, not {name!r}.")
    return name


def glob(spark: SparkSession, pattern: str, at_most: int | None = None) -> list[str]:
    """Return the full paths that match a Hadoop glob pattern."""
    file_system, path = _get_fs_and_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in islice(file_system.globStatus(path) or [], at_most)
    ]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.createNewFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and any missing parents, if it does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. ``target`` must not already exist."""
    (file_system, source_path), (_, target_path) = _get_fs_and_path(
        spark, source
    ), _get_fs_and_path(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(f"There is already something at {target}.")
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(source_path, target_path):
        raise OSError(f"Could not rename {source} to {target}.")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including scheme and host, so it resolves the same way on every machine."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def create_empty_folder(spark: SparkSession, path: str) -> str:
    """Create a folder and return its fully qualified path. Raise ``FileExistsError`` if it is not empty."""
    if glob(spark, f"{literal(path)}/*", at_most=1):
        raise FileExistsError(f"The folder {path} is not empty.")
    make_folder(spark, path)
    return qualify_path(spark, path)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
