"""Nearest neighbour search over vectors without a cross join.

Points are partitioned into cells of bounded size, like the leaves of a k-d tree. Each point's own cell is searched
first to bound the distance to its neighbours. Only the other cells within that search radius are then searched.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_size,
    ceil,
    col,
    count,
    expr,
    lit,
    percentile_approx,
    row_number,
    size,
    var_pop,
    when,
)

from playmix.operators.joins import join_null_safe
from playmix.workspace import materialize

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

POINT = ["group", "id"]
CELL = ["group", "cell"]

CELL_SIZE = 1024
VISITORS_PER_SEARCH = 4096
QUARTILES = [0.25, 0.5, 0.75]


def nearest_neighbors(
    points: DataFrame, k: int, slack: float = 0.0, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Find the ``k`` nearest other points within each point's group.

    Args:
        points: ``group``, ``id`` (unique within the group) and ``vector`` (finite doubles, all of the same length).
        k: The number of neighbours to find.
        slack: 0 gives exact results. Otherwise a cell is pruned if it cannot contain a point closer by a factor of
            ``1 + slack``, which avoids most cell searches in high dimensions. Reported distances are always exact.
        cell_size: The maximum number of points per cell.

    Returns:
        A DataFrame with ``group``, ``id``, ``place`` (the rank by distance), ``neighbor`` and ``distance``.
    """
    members, levels = _split_into_cells(points, cell_size)
    neighbors = _search_cells(
        members, members.withColumn("reach", lit(float("inf"))), CELL, k
    )
    if levels:
        neighbors = materialize(neighbors, "neighbors-at-home")
        queries = materialize(
            _find_candidate_cells(
                _with_search_radius(members, neighbors, k), levels, slack
            ),
            "visits",
        )
        neighbors = neighbors.unionByName(
            _search_cells(*_salt_skewed_cells(members, queries), [*CELL, "share"], k)
        )
    distance_window = Window.partitionBy(*POINT).orderBy("distance", "neighbor")
    ranked_df = neighbors.withColumn(
        "place", row_number().over(distance_window)
    ).filter(col("place") <= k)
    return ranked_df.select(*POINT, "place", "neighbor", "distance")


def _split_into_cells(
    points: DataFrame, cell_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Split oversized cells at the quartiles of their highest-variance axis until all fit within ``cell_size``.

    Returns the points with their cell assignments, and the split points of each level.
    """
    members = materialize(
        points.select(*POINT, "vector", lit("").alias("cell")), "cells"
    )
    is_oversized = col("count") > cell_size
    levels = []
    while (
        sample_cell := members.groupBy(*CELL, size("vector").alias("axes"))
        .count()
        .filter(is_oversized)
        .first()
    ):
        variances = array(
            *(var_pop(col("vector")[axis]) for axis in range(sample_cell.axes))
        )
        split_axis = (array_position(variances, array_max(variances)) - 1).cast("int")
        axes = (
            members.groupBy(*CELL)
            .agg(split_axis.alias("axis"), count("*").alias("count"))
            .filter(is_oversized)
        )

        position = _position_on_axis(seed=len(levels))
        quartiles = percentile_approx(position, QUARTILES, accuracy=100)
        splits = materialize(
            members.join(axes, CELL)
            .groupBy(*CELL, "axis")
            .agg(quartiles.alias("cuts")),
            "cuts",
        )
        levels.append(splits)

        child_index = array_size(
            F.filter("cuts", lambda split: split < col("position"))
        )
        assigned_df = (
            members.join(splits, CELL, "left")
            .withColumn("position", position)
            .withColumn("part", child_index)
        )
        members = materialize(
            assigned_df.selectExpr(
                *POINT, "vector", "concat_ws('', cell, part) AS cell"
            ),
            "cells",
        )
    return members, levels


def _position_on_axis(seed: int) -> Column:
    """Return a point's coordinate on the split axis, with negligible jitter so that identical points can be split."""
    return expr(
        f"vector[axis] + (1 + abs(vector[axis])) * 1e-12 * xxhash64(id, {seed}) / pow(2, 63)"
    )


def _with_search_radius(
    members: DataFrame, local_neighbors: DataFrame, k: int
) -> DataFrame:
    """Add ``reach``: the distance to the k-th neighbour in the point's own cell, or infinity if it has fewer."""
    radii = local_neighbors.groupBy(*POINT).agg(
        when(count("*") >= k, F.max("distance")).alias("reach")
    )
    return members.join(radii, POINT, "left").fillna({"reach": float("inf")})


def _find_candidate_cells(
    members: DataFrame, levels: list[DataFrame], slack: float
) -> DataFrame:
    """Traverse the tree and return one row for each point and each other cell within its search radius."""
    # gaps holds the per-axis distance from a point to the cell's bounding box.
    child_gap_sql = "greatest(gap, get(cuts, part - 1) - vector[axis], vector[axis] - get(cuts, part))"
    distance_to_box = expr(
        "sqrt(aggregate(gaps, 0D, (total, gap) -> total + gap * gap))"
    )
    root_cols = {
        "home": col("cell"),
        "cell": lit(""),
        "gaps": expr("array_repeat(0D, size(vector))"),
    }
    candidates = members.withColumns(root_cols)
    for splits in levels:
        candidates = (
            candidates.join(splits, CELL, "left")
            .selectExpr("*", "explode_outer(sequence(0, array_size(cuts))) AS part")
            .withColumn(
                "gaps",
                expr(
                    f"transform(gaps, (gap, i) -> IF(i = axis, {child_gap_sql}, gap))"
                ),
            )
            .withColumn("cell", expr("concat_ws('', cell, part)"))
            .filter(distance_to_box * (1 + slack) < col("reach"))
            .drop("axis", "cuts", "part")
        )
    return candidates.filter("cell <> home").drop("home", "gaps")


def _salt_skewed_cells(
    members: DataFrame, queries: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split a skewed cell's query points into salt buckets, and replicate the cell's members to each bucket."""
    buckets = queries.groupBy(*CELL).agg(
        ceil(count("*") / VISITORS_PER_SEARCH).alias("shares")
    )
    replicated_df = members.join(buckets, CELL).selectExpr(
        "*", "explode(sequence(0L, shares - 1)) AS share"
    )
    return replicated_df, join_null_safe(queries, buckets, CELL).selectExpr(
        "*", "pmod(xxhash64(id), shares) AS share"
    )


def _search_cells(
    members: DataFrame, queries: DataFrame, keys: list[str], k: int
) -> DataFrame:
    schema = members.selectExpr(
        *POINT, "id AS neighbor", "double(NULL) AS distance"
    ).schema
    prefixed_members = members.select(
        *(col(name).alias(f"host_{name}") for name in (*keys, "id", "vector"))
    )
    cogrouped = prefixed_members.groupBy(*(f"host_{key}" for key in keys)).cogroup(
        queries.groupBy(*keys)
    )
    return cogrouped.applyInArrow(
        lambda cell, cell_queries: _nearest_in_cell(cell, cell_queries, k), schema
    )


def _nearest_in_cell(members: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """Return up to ``k`` nearest members of one cell for each query point, limited to its search radius."""
    vectors = _to_matrix(members["host_vector"])
    query_vectors = _to_matrix(queries["vector"])
    # Select k + 1 candidates, since the query point may itself be a member of the cell.
    num_candidates = min(k + 1, len(vectors))
    centroid = vectors.mean(axis=0)
    distance_scores = ((vectors - centroid) ** 2).sum(axis=1) - 2 * (
        query_vectors - centroid
    ) @ (vectors - centroid).T
    candidates = np.argpartition(distance_scores, num_candidates - 1, axis=1)[
        :, :num_candidates
    ]

    distances = np.linalg.norm(vectors[candidates] - query_vectors[:, None, :], axis=2)
    distances[
        members["host_id"].to_numpy()[candidates] == queries["id"].to_numpy()[:, None]
    ] = np.inf
    is_top_k = distances.argsort(axis=1).argsort(axis=1) < k
    rows, cols = np.nonzero(
        is_top_k & (distances < queries["reach"].to_numpy()[:, None])
    )
    pairs = (
        queries.select(POINT)
        .take(rows)
        .append_column("neighbor", members["host_id"].take(candidates[rows, cols]))
    )
    return pairs.append_column("distance", pa.array(distances[rows, cols]))


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)
