"""Sparse symmetric linear systems, solved with joins and aggregations.

Uses the conjugate gradient method with one reduction per step (Chronopoulos and Gear, 1989), preconditioned by
Chebyshev sweeps. Sweeps need no global aggregation, so consecutive sweeps form a single lazy plan. Only the few outer
steps write a table and collect three scalars.

Every join has a shuffle hint, because a broadcast would send one row per node through the driver on every sweep.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmix.workspace import new_scratch_path, write_table

SWEEPS_PER_STEP = 11
MAX_STEPS = 500

# Weighted sum of z over each node's links. Self-loops carry each node's own columns, so the input is referenced once
# and the plan grows linearly with the sweeps. The null-safe join shuffles both sides, letting AQE split skewed nodes.
NEIGHBOR_SUM = """
SELECT /*+ SHUFFLE_HASH(s) */ l.other AS node, sum(l.weight * s.z) AS neighbors, max(l.diagonal) AS diagonal,
       max(IF(l.diagonal > 0, s.residual, NULL)) AS residual, max(IF(l.diagonal > 0, s.z, NULL)) AS z,
       max(IF(l.diagonal > 0, s.last_z, NULL)) AS last_z, max(s.omega) AS omega
FROM (%s) s JOIN {links} l ON l.node <=> s.node
GROUP BY l.other
"""


def solve(unknowns: DataFrame, links: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Solve for each node's ``value`` such that ``diagonal * value = rhs + sum(weight * value of other)``.

    Args:
        unknowns: One row per ``node``, with ``diagonal`` and ``rhs``. Additional columns are passed through.
        links: ``node``, ``other`` and ``weight``, in both directions. A node's diagonal must exceed the sum of its
            absolute weights (strict diagonal dominance), as it does in any pairwise ridge regression.
        tolerance: The maximum error in any value, guaranteed by the residuals and the diagonal dominance margin.
    """
    folder = new_scratch_path(unknowns.sparkSession, "solver")
    unknowns = write_table(unknowns, f"{folder}/unknowns")
    self_loops = unknowns.selectExpr(
        "node", "node AS other", "0D AS weight", "double(diagonal)", "double(rhs)"
    )
    links = write_table(
        self_loops.unionByName(links.select("node", "other", "weight"), True),
        f"{folder}/links",
    )
    return unknowns.join(
        _iterate(links, folder, tolerance).hint("shuffle_hash"), "node"
    )


def _iterate(links: DataFrame, folder: str, tolerance: float) -> DataFrame:
    node_aggs = F.max("diagonal").alias("diagonal"), F.max("rhs").alias("rhs")
    nodes = links.groupBy("node").agg(*node_aggs, F.sum(F.abs("weight")).alias("pull"))
    # Estimate the spectral radius from the mean coupling. A poor estimate slows convergence but never affects accuracy.
    radius = nodes.selectExpr("avg(pull / diagonal)").first()[0] or 0.0

    zeros = ["0D AS value", "0D AS direction", "0D AS image"]
    state = nodes.selectExpr(
        "node", "diagonal", "diagonal - pull AS margin", "rhs AS residual", *zeros
    )
    gamma, alpha = 0.0, 1.0
    for step in range(MAX_STEPS):
        preconditioned_df = _precondition(state, links, radius).hint("shuffle_hash")
        # Alternate between two tables so that a step never overwrites its own input.
        state = write_table(
            state.join(preconditioned_df, "node"), f"{folder}/state-{step % 2}"
        )
        aggregates = state.selectExpr(
            "sum(residual * z)", "sum(az * z)", "max(abs(residual - az) / margin)"
        )
        new_gamma, delta, error = aggregates.first()
        if error is None or error <= tolerance:
            return state.selectExpr("node", "value + z AS value")
        beta = new_gamma / gamma if gamma else 0.0
        gamma = new_gamma
        alpha = new_gamma / (delta - beta * new_gamma / alpha)
        direction = f"(z + {beta}D * direction)"
        image = f"(az + {beta}D * image)"
        updates = [
            f"value + {alpha}D * {direction} AS value",
            f"residual - {alpha}D * {image} AS residual",
        ]
        state = state.selectExpr(
            "node",
            "diagonal",
            "margin",
            *updates,
            f"{direction} AS direction",
            f"{image} AS image",
        )
    raise RuntimeError(f"The system did not converge in {MAX_STEPS} steps.")


def _precondition(state: DataFrame, links: DataFrame, radius: float) -> DataFrame:
    """Compute ``z``, an approximate solution for the current residual, and ``az``, the system matrix times ``z``."""
    damping = radius * radius / 4
    first_omega = 1 / (1 - 2 * damping)
    sweep_sql = f"SELECT node, residual, residual / diagonal AS z, 0D AS last_z, {first_omega}D AS omega FROM {{state}}"
    for _ in range(SWEEPS_PER_STEP):
        sweep_sql = f"""
            SELECT node, residual, n.last_z + n.omega * ((residual + neighbors) / diagonal - n.last_z) AS z,
                   n.z AS last_z, 1 / (1 - n.omega * {damping}D) AS omega
            FROM ({NEIGHBOR_SUM % sweep_sql}) n
        """
    product_sql = f"SELECT node, z, diagonal * z - neighbors AS az FROM ({NEIGHBOR_SUM % sweep_sql})"
    return state.sparkSession.sql(product_sql, state=state, links=links)
