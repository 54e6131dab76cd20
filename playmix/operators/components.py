"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64

from playmix.operators.joins import join_null_safe
from playmix.workspace import materialize

HOPS_PER_STEP = 3


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component`` to ``nodes``: the ID of a representative node, shared by all nodes connected by ``edges``.

    ``nodes`` has a ``node`` column, and ``edges`` has ``node`` and ``other`` in either direction. Each step merges
    every node into the nearby node with the lowest hash. This shrinks the graph by a constant factor regardless of
    topology, so even a long chain takes a logarithmic number of steps, each on a smaller table than the last.
    """
    bidirectional_edges = edges.selectExpr(
        "stack(2, node, other, other, node) AS (node, other)"
    )
    edges = materialize(bidirectional_edges.filter("node <> other").distinct(), "edges")
    mappings = []
    for step in itertools.count():
        if edges.isEmpty():
            break
        mapping = materialize(_find_min_hash_neighbor(edges, seed=step), "merges")
        mappings.append(mapping)
        mapped_edges = edges.join(mapping, "node").join(
            mapping.toDF("other", "other_target"), "other"
        )
        contracted_edges = mapped_edges.selectExpr(
            "target AS node", "other_target AS other"
        )
        edges = materialize(
            contracted_edges.filter("node <> other").distinct(), "edges"
        )

    labelled_df = nodes.withColumn("component", col("node"))
    for mapping in mappings:
        joined_df = labelled_df.join(
            mapping.toDF("component", "target"), "component", "left"
        )
        labelled_df = joined_df.withColumn(
            "component", coalesce("target", "component")
        ).drop("target")
    return labelled_df


def _find_min_hash_neighbor(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the ``target`` with the lowest hash within ``HOPS_PER_STEP`` hops, including itself."""
    min_target = min_by("target", xxhash64("target", lit(seed))).alias("target")
    targets = (
        edges.selectExpr("node", "explode(array(node, other)) AS target")
        .groupBy("node")
        .agg(min_target)
    )
    for _ in range(HOPS_PER_STEP - 1):
        candidates = join_null_safe(edges, targets, ["node"]).selectExpr(
            "explode(array(node, other)) AS node", "target"
        )
        targets = candidates.groupBy("node").agg(min_target)
    return targets
