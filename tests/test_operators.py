"""Tests for the generic operators against brute force, with thresholds lowered to exercise large-data code paths."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit

from playmix.operators.components import connected_components
from playmix.operators.joins import salted_left_join, union_all
from playmix.operators.linear import solve
from playmix.operators.logistic import INTERCEPT, fit_logistic
from playmix.operators.neighbors import nearest_neighbors
from playmix.operators.running import running_total
from playmix.operators.sequences import consecutive_pairs
from playmix.operators.serials import count_serials
from playmix.workspace import write_table
from tests.helpers import assert_same_rows, collect_exchanges, values


def test_blockwise_running_total_matches_window_sum(spark):
    df = spark.range(600).selectExpr(
        "IF(id % 3 = 0, NULL, id % 7) AS key",
        "nullif(id * 37 % 601, 0) AS position",
        "id % 5 AS plays",
    )
    running_sum_expr = "sum(plays) OVER (PARTITION BY key ORDER BY position DESC NULLS FIRST) AS running"
    expected = df.selectExpr(
        "*", running_sum_expr, "sum(plays) OVER (PARTITION BY key) AS total"
    )
    blocks = [expr("-(position DIV 50)")]
    assert_same_rows(
        running_total(df, ["key"], blocks, [desc("position")], col("plays")), expected
    )


@pytest.mark.parametrize("rows_per_lane", [1, 7, 1000])
def test_salted_left_join_matches_plain_left_join(spark, rows_per_lane):
    left = spark.range(40).selectExpr("nullif(id % 20, 5) AS key", "id % 30 AS own")
    right = spark.range(90).selectExpr(
        "IF(id % 3 = 0, 0, nullif(id % 11, 4)) AS key", "nullif(id % 80, 3) AS other"
    )
    assert_same_rows(
        salted_left_join(left, right, ["key"], "other", rows_per_lane),
        left.join(right, "key", "left"),
    )


def test_running_total_does_not_trigger_spark_job(spark):
    failing_df = spark.range(1).filter("raise_error('computed too early') IS NULL")
    assert (
        "running"
        in running_total(failing_df, [], [col("id")], [col("id")], lit(1)).columns
    )


def test_consecutive_pairs_span_blocks_and_gaps_and_skip_duplicates(spark):
    serials = [-9, -1, 0, 1, 3, 4, 5, 1000, 2**40]
    df = spark.createDataFrame(
        [("a", n) for n in serials * 2] + [("b", 2), (None, 1), (None, 9)],
        "key STRING, n BIGINT",
    )
    pairs = consecutive_pairs(df, ["key"], "n", block_bits=2).selectExpr(
        "key", "earlier.n AS a", "later.n AS b"
    )
    assert values(pairs, "key", "a", "b") == [
        (None, 1, 9),
        *(("a", a, b) for a, b in itertools.pairwise(serials)),
    ]


def test_counts_distinct_serials_at_block_boundaries(spark):
    serials = [-(2**63), -65, -64, -1, 0, 63, 63, 64, 2**63 - 1, 2**63 - 1]
    counts = count_serials(
        spark.createDataFrame([(1, n) for n in serials], "key INT, n BIGINT"),
        ["key"],
        "n",
    )
    assert tuple(counts.agg(F.sum("rows"), F.sum("serials")).first()) == (10, 8)


def test_union_all_rejects_mismatched_columns(spark):
    with pytest.raises(Exception, match="UNRESOLVED_COLUMN|Cannot resolve"):
        union_all([spark.range(1), spark.range(1).toDF("other")])


def test_connected_components_handles_long_chain_hub_and_isolated_nodes(spark):
    chain = random.Random(1).sample(range(1500), 1500)
    edges = [
        *itertools.pairwise(chain),
        *((2000, spoke) for spoke in range(2001, 2500)),
        (3000, 3000),
        (2001, 2000),
    ]
    nodes = spark.createDataFrame(
        [(n,) for n in [*chain, *range(2000, 2500), 3000, 3001]], "node INT"
    )
    component_by_node = dict(
        values(
            connected_components(
                nodes, spark.createDataFrame(edges, "node INT, other INT")
            ),
            "node",
            "component",
        )
    )
    assert sorted(Counter(component_by_node.values()).values()) == [1, 1, 500, 1500]
    assert all(component_by_node[a] == component_by_node[b] for a, b in edges)


def test_solver_handles_hub_node_and_dominant_edge_weight(spark):
    rng = np.random.default_rng(2)
    weights = np.triu(
        rng.integers(-3, 4, (40, 40)) * (rng.random((40, 40)) < 0.15), 1
    ).astype(float)
    weights[0, 1:], weights[5, 6] = 1, 1e6
    weights[:, 39] = 0
    weights += weights.T
    diagonal = np.abs(weights).sum(axis=1) + 4
    rhs = rng.normal(0, 50, 40)
    unknowns = spark.createDataFrame(
        zip(range(40), diagonal.tolist(), rhs.tolist()), ["node", "diagonal", "rhs"]
    )
    edges = [(int(a), int(b), float(weights[a, b])) for a, b in zip(*weights.nonzero())]
    solution = values(
        solve(unknowns, spark.createDataFrame(edges, ["node", "other", "weight"])),
        "node",
        "value",
    )
    assert [value for _, value in solution] == pytest.approx(
        np.linalg.solve(np.diag(diagonal) - weights, rhs), abs=1e-9
    )


def test_solver_does_not_broadcast_tables(spark, monkeypatch):
    exchanges = []

    def record_exchanges_and_write(df, path):
        exchanges.extend(collect_exchanges(df))
        return write_table(df, path)

    monkeypatch.setattr(
        "playmix.operators.linear.write_table", record_exchanges_and_write
    )
    unknowns = spark.range(6).selectExpr("id AS node", "100 AS diagonal", "99 AS rhs")
    solution = solve(
        unknowns,
        spark.range(6).selectExpr("id AS node", "5 - id AS other", "1 AS weight"),
    )
    assert exchanges and not any(
        exchange.is_broadcast for exchange in exchanges + collect_exchanges(solution)
    )
    assert [value for (value,) in values(solution, "value")] == pytest.approx(
        [1] * 6, abs=1e-9
    )


@pytest.fixture(scope="module")
def cloud(spark):
    """Build three groups of points: random points plus many duplicates, three points, and a single point."""
    rng = np.random.default_rng(4)
    groups = {
        1: np.vstack([rng.random((400, 6)), np.full((200, 6), 0.5)]),
        2: rng.random((3, 6)),
        3: np.ones((1, 6)),
    }
    rows = [
        (group, str(i), vector.tolist())
        for group, vectors in groups.items()
        for i, vector in enumerate(vectors)
    ]
    return groups, spark.createDataFrame(
        rows, "group INT, id STRING, vector ARRAY<DOUBLE>"
    )


@pytest.mark.parametrize("slack", [0.0, 0.5])
def test_nearest_neighbors_across_many_cells(cloud, monkeypatch, slack):
    monkeypatch.setattr("playmix.operators.neighbors.VISITORS_PER_SEARCH", 50)
    groups, points = cloud
    neighbors = nearest_neighbors(points, k=5, slack=slack, cell_size=40).collect()
    assert Counter(row.group for row in neighbors) == {1: 3000, 2: 6}
    assert len(
        {
            (row.group, row.id, row.neighbor)
            for row in neighbors
            if row.id != row.neighbor
        }
    ) == len(neighbors)
    for row in neighbors:
        distances = np.linalg.norm(
            groups[row.group] - groups[row.group][int(row.id)], axis=1
        )
        assert row.distance == pytest.approx(distances[int(row.neighbor)], abs=1e-12)
        assert row.distance <= np.sort(distances)[row.place] * (1 + slack) + 1e-9


def test_logistic_weights_are_recovered_from_counts(spark):
    training_df = spark.range(-3, 4).selectExpr(
        "id AS x", "1e6 AS trials", "1e6 / (1 + exp(-(0.5 + 0.8 * id))) AS hits"
    )
    weights = fit_logistic(training_df, {"x": "x", "never": "x > 9"})
    assert weights == pytest.approx({"x": 0.8, "never": 0, INTERCEPT: 0.5}, abs=0.01)
