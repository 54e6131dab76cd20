"""Stream files between tasks and shared storage, for formats that Spark has no writer for.

Tasks access storage through PyArrow, which supports ``file``, ``hdfs``, ``viewfs``, ``s3``, ``gs`` and ``abfs`` paths.
"""

import io
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs
from pyspark import TaskContext

BUFFER_BYTES = 1 << 20


def task_file_name(suffix: str) -> str:
    """Return the current task's file name. Names are stable across task attempts and sort in partition order."""
    return f"part-{TaskContext.get().partitionId():08d}{suffix}"


@contextmanager
def publish(folder: str, name: str) -> Iterator[BinaryIO]:
    """Write to a temporary file and rename it to ``name`` once it is complete.

    A failed attempt leaves a hidden file that readers ignore. A retry overwrites the earlier attempt's output.
    """
    filesystem, path = _resolve_filesystem(folder)
    temp_path = f"{path}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    ) as file:
        yield file
    filesystem.move(temp_path, f"{path}/{name}")


def open_file(path: str) -> io.BufferedReader:
    """Open a file for buffered, seekable reading."""
    filesystem, fs_path = _resolve_filesystem(path)
    return io.BufferedReader(filesystem.open_input_file(fs_path), BUFFER_BYTES)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path (a URI without percent-encoding) to a filesystem and a path within it."""
    scheme, authority, fs_path = re.fullmatch(
        r"(?s)(?:(\w+):)?(?://([^/]*))?(.*)", path
    ).groups("")
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), fs_path
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}{quote(fs_path)}"
    )
