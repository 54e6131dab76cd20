"""Divide large archives into splits that can be read in parallel with the same result as a sequential read.

A record found by scanning from mid-file may be nested in another, since a crawl can contain archives as payloads.
A split boundary is therefore only a candidate until the reader of the previous split stops at exactly that offset.
"""

from collections import deque

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, lead

from playmix.llm.task_files import open_file
from playmix.llm.warc_format import salvage_records
from playmix.workspace import materialize

SPLIT_COLUMNS = ["path", "start", "stop"]
TASK_BYTES = 128 << 20


def plan_file_splits(
    files_df: DataFrame, split_bytes: int, buffer_bytes: int
) -> DataFrame:
    """Return the ``path``, ``start`` and ``stop`` of splits covering the files, partitioned across tasks.

    ``files_df`` has ``path`` and ``length`` columns. A file gets one split per full ``split_bytes``, and at least one
    unless it is empty. Verifying the boundaries reads all but the last split of each file, in parallel.
    """
    end_offset = _reader_end_state(buffer_bytes).alias("end")
    chunks_df = files_df.selectExpr(
        "*", f"explode(sequence(1L, greatest(length DIV {split_bytes}, 1))) AS piece"
    )
    scan_starts_df = chunks_df.filter("piece > 1").withColumn(
        "start", (col("piece") - 1) * split_bytes
    )
    candidates_df = _repartition_splits(
        scan_starts_df.withColumn("stop", col("start") + 1)
    ).select("path", "length", end_offset)
    file_starts_df = files_df.selectExpr("path", "length", "0L AS end")

    splits_df = _splits_from_boundaries(file_starts_df.unionByName(candidates_df))
    scanned_df = splits_df.filter("stop = length").withColumn("end", col("stop"))
    while not (
        unverified_df := splits_df.join(scanned_df, SPLIT_COLUMNS, "left_anti")
    ).isEmpty():
        scanned_df = materialize(
            scanned_df.unionByName(
                _repartition_splits(unverified_df).select("*", end_offset)
            ),
            "walked-stretches",
        )
        end_offsets_df = scanned_df.join(splits_df, SPLIT_COLUMNS, "left_semi").select(
            "path", "length", "end"
        )
        splits_df = _splits_from_boundaries(file_starts_df.unionByName(end_offsets_df))
    return _repartition_splits(splits_df.select(*SPLIT_COLUMNS))


def _splits_from_boundaries(boundaries_df: DataFrame) -> DataFrame:
    """Materialize the splits that run from each ``end`` offset to the next, or to the end of the file."""
    starts_df = (
        boundaries_df.filter("end < length")
        .withColumnRenamed("end", "start")
        .distinct()
    )
    next_start = lead("start").over(Window.partitionBy("path").orderBy("start"))
    return materialize(
        starts_df.withColumn("stop", coalesce(next_start, "length")), "stretches"
    )


def _repartition_splits(splits_df: DataFrame) -> DataFrame:
    """Repartition based on the bytes the splits cover, since Spark would size tasks by these few metadata rows."""
    n_splits, total_bytes = splits_df.agg(
        count("*"), F.sum(col("stop") - col("start"))
    ).first()
    target_partitions = max(
        (total_bytes or 0) // TASK_BYTES,
        splits_df.sparkSession.sparkContext.defaultParallelism,
    )
    return splits_df.repartitionByRange(
        max(min(n_splits, target_partitions), 1), *SPLIT_COLUMNS
    )


def _reader_end_state(buffer_bytes: int) -> Column:
    """Return a column with the file offset at which ``salvage_records`` stops after reading each row's split."""

    def scan_split(path: str, start: int, stop: int) -> int:
        with open_file(path) as file:
            deque(
                salvage_records(file, buffer_bytes, start, stop, largest_kept=-1),
                maxlen=0,
            )
            return file.tell()

    @arrow_udf("BIGINT")
    def find_end_offsets(
        paths: pa.Array, starts: pa.Array, stops: pa.Array
    ) -> pa.Array:
        return pa.array(
            list(
                map(
                    scan_split, paths.to_pylist(), starts.to_pylist(), stops.to_pylist()
                )
            ),
            pa.int64(),
        )

    # Mark the UDF nondeterministic so the optimizer does not inline it into later filters and read the files twice.
    return find_end_offsets.asNondeterministic()(*SPLIT_COLUMNS)
