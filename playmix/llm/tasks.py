"""Helpers for processing bounded batches of data with NumPy inside Spark tasks."""

import ctypes
import itertools
import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, count, explode, expr, pmod, xxhash64

from playmix.workspace import materialize

# Called with a group's build-side rows and a batch of probe-side rows.
CogroupFunction = Callable[[pa.Table, pa.Table], pa.Table]


def apply_cogrouped(
    build_df: DataFrame,
    probe_df: DataFrame,
    keys: Sequence[str],
    probe_rows_per_call: int,
    func: CogroupFunction,
    schema: str,
) -> DataFrame:
    """For each probe key, call ``func`` with its build rows and about ``probe_rows_per_call`` probe rows at a time.

    The caller must bound the number of build rows per key. Probe rows must be distinct but can be any number: they are
    salted into buckets (``lane``) that run in different tasks, and the build rows are replicated to every bucket.
    """
    lane_counts = materialize(
        probe_df.groupBy(*keys).agg(
            ceil(count("*") / probe_rows_per_call).alias("lanes")
        ),
        "lanes",
    )
    replicated_df = build_df.join(lane_counts, list(keys)).withColumn(
        "lane", explode(expr("sequence(0L, lanes - 1)"))
    )
    salted_df = probe_df.join(lane_counts, list(keys)).withColumn(
        "lane", pmod(xxhash64(*probe_df.columns), "lanes")
    )
    # Both sides share lineage, so re-alias their columns to avoid ambiguous references.
    left, right = (
        side.toDF(*side.columns).groupBy(*keys, "lane")
        for side in (replicated_df, salted_df)
    )
    return left.cogroup(right).applyInArrow(
        lambda build_rows, probe_rows: func(build_rows, probe_rows), schema
    )


def split_into_segments(
    batches: Iterator[pa.RecordBatch], max_bytes: int, max_docs: int
) -> Iterator[tuple[int, pa.Table]]:
    """Yield a task's documents as ``(segment_id, table)`` pairs with globally unique ids. A ``text`` is never split."""
    segment_ids = itertools.count(TaskContext.get().partitionId() << 32)
    buffered = []
    n_bytes = 0
    n_docs = 0
    for batch in batches:
        start = 0
        for stop, size in enumerate(
            pc.binary_length(batch["text"]).to_numpy().tolist(), 1
        ):
            n_bytes, n_docs = n_bytes + size, n_docs + 1
            if n_bytes >= max_bytes or n_docs == max_docs:
                yield next(segment_ids), pa.Table.from_batches(
                    [*buffered, batch[start:stop]]
                )
                buffered, n_bytes, n_docs, start = [], 0, 0, stop
        buffered.append(batch[start:])
    if n_docs:
        yield next(segment_ids), pa.Table.from_batches(buffered)


def release_memory() -> None:
    """Return memory freed by Arrow and the C allocator to the OS. A worker would otherwise retain it across jobs."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def build_sparse_batch(
    schema: pa.Schema, constants: dict, columns: dict
) -> pa.RecordBatch:
    """Build a batch from ``columns``, repeating ``constants`` in every row and filling the other fields with null."""
    n_rows = len(next(iter(columns.values())))
    constant_columns = {
        field.name: pa.repeat(pa.scalar(constants.get(field.name), field.type), n_rows)
        for field in schema
    }
    return pa.record_batch(constant_columns | columns, schema=schema)


def sum_counts(
    df: DataFrame, count_batch: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Sum the arrays of ``size`` integers that ``count_batch`` returns for each batch. Only the total is collected."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(map(count_batch, batches), np.zeros(size, np.int64))
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch({"cell": nonzero_indices, "n": counts[nonzero_indices]})

    sums = (
        df.mapInArrow(count_partition, "cell BIGINT, n BIGINT")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    total = np.zeros(size, np.int64)
    total[sums["cell"].to_numpy()] = sums["n"].to_numpy()
    return total


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into parallel arrays ``(range_ids, indices)``, with one entry per index in each range."""
    range_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids))
        + (starts - (np.cumsum(lengths) - lengths))[range_ids],
    )


def split_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Return consecutive slices covering ``weights``. Excluding its last item, each sums to less than ``limit``."""
    starts = np.flatnonzero(
        np.diff((np.cumsum(weights) - weights) // limit, prepend=-1)
    ).tolist()
    return [
        slice(start, stop)
        for start, stop in itertools.pairwise([*starts, len(weights)])
    ]


def flip_masks(n_bits: int, radius: int) -> np.ndarray:
    """Return all ``n_bits``-bit masks with at most ``radius`` bits set."""
    single_bit_masks = [1 << bit for bit in range(n_bits)]
    masks = [
        sum(subset)
        for n_flips in range(radius + 1)
        for subset in itertools.combinations(single_bit_masks, n_flips)
    ]
    return np.array(masks, np.int64)
