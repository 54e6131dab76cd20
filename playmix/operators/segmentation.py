"""Change point detection for series of category counts, using optimal partitioning (Jackson et al., 2005).

A segment's cost is the deviance of its pooled counts plus a Bayesian information criterion (BIC) penalty. The
minimum-cost segmentation is found exactly by dynamic programming over the start and the number of remaining segments.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Segmentations within this tolerance of the minimum cost are treated as ties.
TOLERANCE = 1e-6
CELLS_PER_BATCH = 1 << 21


def segment_boundaries(series: Column, min_length: int) -> Column:
    """Return the optimal segment boundaries, from 0 to the number of periods, given one count array per period.

    Each segment has at least ``min_length`` periods unless it is the only one. Ties are broken by fewest segments,
    then earliest boundaries. Series must not be empty, and every period must have counts.
    """

    @arrow_udf("ARRAY<INT>")
    def find_boundaries(batch: pa.Array) -> pa.Array:
        matrices, boundaries = [
            np.stack(periods) for periods in batch.to_numpy(zero_copy_only=False)
        ], {}
        for shape in {matrix.shape for matrix in matrices}:
            shape_rows = [
                row for row, matrix in enumerate(matrices) if matrix.shape == shape
            ]
            chunk_size = max(CELLS_PER_BATCH // shape[0] ** 2, 1)
            for rows in (
                shape_rows[start : start + chunk_size]
                for start in range(0, len(shape_rows), chunk_size)
            ):
                boundaries |= zip(
                    rows,
                    find_optimal_splits(
                        np.stack([matrices[row] for row in rows]), min_length
                    ),
                )
        return pa.array(
            [boundaries[row] for row in range(len(matrices))], pa.list_(pa.int32())
        )

    # Mark the UDF nondeterministic so that Spark does not duplicate it in the filter it infers before an explode.
    return find_boundaries.asNondeterministic()(series)


def find_optimal_splits(counts: np.ndarray, min_length: int) -> list[list[int]]:
    """Return the optimal segment boundaries of each series, given counts indexed by (series, period, category)."""
    series_ids = np.arange(len(counts))
    num_periods = counts.shape[1]
    costs = _compute_segment_costs(counts, min(min_length, num_periods))
    # dp[n, s, i] is the minimum cost of splitting series s into n segments from period i onwards.
    dp = np.full(
        (max(num_periods // min_length, 1) + 1, len(series_ids), num_periods + 1),
        np.inf,
    )
    dp[0, :, num_periods] = 0
    for n in range(1, len(dp)):
        dp[n] = (costs + dp[n - 1][:, None, :]).min(axis=2)

    max_cost = dp[:, :, 0].min(axis=0) + TOLERANCE
    num_segments = (dp[:, :, 0] <= max_cost).argmax(axis=0)
    slack = max_cost - dp[num_segments, series_ids, 0]
    boundaries = np.zeros((len(series_ids), len(dp)), int)
    for segment in range(num_segments.max()):
        rows = series_ids[num_segments > segment]
        start = boundaries[rows, segment]
        remaining = num_segments[rows] - segment
        excess_costs = (
            costs[rows, start]
            + dp[remaining - 1, rows]
            - dp[remaining, rows, start][:, None]
        )
        boundaries[rows, segment + 1] = earliest_stop = (
            excess_costs <= slack[rows, None]
        ).argmax(axis=1)
        slack[rows] -= excess_costs[np.arange(len(rows)), earliest_stop]
    return [
        series_bounds[: count + 1].tolist()
        for series_bounds, count in zip(boundaries, num_segments)
    ]


def _compute_segment_costs(counts: np.ndarray, min_length: int) -> np.ndarray:
    """Return segment costs indexed by (series, start, stop). Segments shorter than ``min_length`` cost infinity."""
    prefix_sums = np.pad(counts.cumsum(axis=1), ((0, 0), (1, 0), (0, 0)))
    penalty = np.count_nonzero(prefix_sums[:, -1], axis=1) * np.log(
        prefix_sums[:, -1].sum(axis=1)
    )
    costs = np.full((len(counts), prefix_sums.shape[1], prefix_sums.shape[1]), np.inf)
    for start in range(prefix_sums.shape[1] - min_length):
        pooled = prefix_sums[:, start + min_length :] - prefix_sums[:, start, None]
        deviance = (
            2
            * pooled
            * np.log(pooled.sum(axis=2, keepdims=True) / np.maximum(pooled, 1))
        )
        costs[:, start, start + min_length :] = deviance.sum(axis=2) + penalty[:, None]
    return costs
