"""PageRank for a weighted, directed graph, using one join and one aggregation per iteration.

Teleportation is uniform, so ranks are proportional to the expected visits of random walks that start
once from every node and stop instead of teleporting. Counting visits needs no global normalization,
so several iterations fit into one Spark job. The next job starts from a linear combination of those
iterates (reduced rank extrapolation), which eliminates most of the iterations.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.operators.frames import BROADCAST_ROW_LIMIT, cut_lineage

_STEPS_PER_JOB = 9

# Each node's pending visit delta at the start of a job and after each iteration.
_DELTA_COLUMNS = [f"change_{step}" for step in range(_STEPS_PER_JOB + 1)]


def pagerank(
    edges_df: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the `rank` of each `node` from distinct (`source`, `target`, `weight`) edges.

    The random walk follows an edge, chosen by weight, with probability `damping`. Otherwise, and
    always from a dangling node, it teleports to a random node. Node IDs are integers. Iteration
    stops when the L1 residual falls below `tolerance` relative to the total rank.
    """
    if not 0 <= damping < 1:
        raise ValueError("The damping must be at least 0 and below 1")
    transitions_df = cut_lineage(_build_transitions(edges_df, damping))
    nodes_df = transitions_df.filter("is_stay").selectExpr(
        "source AS node", "0D AS visits", "1D AS change"
    )
    if not (transition_count := transitions_df.count()):
        return nodes_df.selectExpr("node", "visits AS rank")
    if transition_count <= BROADCAST_ROW_LIMIT:
        transitions_df = F.broadcast(transitions_df)

    while True:
        iterates_df = _run_power_iterations(transitions_df, nodes_df)
        # The last iterate is always a candidate, so a job never does worse than power iteration.
        candidates = [
            _extrapolate_state(w)
            for w in (
                _min_residual_weights(iterates_df),
                np.eye(len(_DELTA_COLUMNS))[-1],
            )
        ]
        metrics = (
            F.array(F.sum(F.abs(delta)), F.sum(visits + delta))
            for visits, delta in candidates
        )
        scored_candidates = zip(iterates_df.select(*metrics).first(), candidates)
        (residual, total), (visits, delta) = min(
            scored_candidates, key=lambda pair: pair[0]
        )
        if residual < tolerance * total:
            return iterates_df.select("node", ((visits + delta) / total).alias("rank"))
        nodes_df = iterates_df.select(
            "node", visits.alias("visits"), delta.alias("change")
        )


def _build_transitions(edges_df: DataFrame, damping: float) -> DataFrame:
    """Return each edge's damped transition probability (`share`) and a unit self-loop per node."""
    stack_args = "false, source, target, weight, true, source, source, null, true, target, target, null"
    transitions_df = edges_df.selectExpr(
        f"stack(3, {stack_args}) AS (is_stay, source, target, weight)"
    ).distinct()
    share = damping * F.expr("weight / sum(weight) OVER (PARTITION BY source)")
    return transitions_df.withColumn(
        "share", F.when(F.col("is_stay"), 1.0).otherwise(share)
    ).drop("weight")


def _run_power_iterations(transitions_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Run one job's iterations and return each `node` with its prior `visits` and `_DELTA_COLUMNS`.

    The latest deltas propagate along edges, while self-loops carry all values forward at `age` + 1.
    Every iteration has the same plan, so Spark reuses the generated code and the transitions exchange.
    """
    state_df = nodes_df.selectExpr(
        "node", "stack(2, 0, change, 1, visits) AS (age, amount)"
    )
    join_condition = F.expr("node = source AND (age = 0 OR is_stay)")
    group_keys = F.expr("target AS node"), F.expr("if(is_stay, age + 1, 0) AS age")
    for _ in range(_STEPS_PER_JOB):
        contributions = state_df.join(transitions_df, join_condition).groupBy(
            *group_keys
        )
        state_df = contributions.agg(F.expr("sum(amount * share) AS amount"))
    names_by_age = enumerate([*reversed(_DELTA_COLUMNS), "visits"])
    pivot_exprs = (
        F.expr(f"sum(if(age = {age}, amount, 0)) AS {name}")
        for age, name in names_by_age
    )
    return cut_lineage(state_df.groupBy("node").agg(*pivot_exprs))


def _extrapolate_state(weights: np.ndarray) -> tuple[Column, Column]:
    """Combine iterates into visits and a pending delta. Each iterate includes all earlier deltas."""
    suffix_sums = np.cumsum(weights[::-1])[::-1][1:]
    return F.col("visits") + _weighted_sum(
        _DELTA_COLUMNS[:-1], suffix_sums
    ), _weighted_sum(_DELTA_COLUMNS, weights)


def _min_residual_weights(iterates_df: DataFrame) -> np.ndarray:
    """Solve for iterate weights that sum to 1 and minimize the L2 norm of the combined delta."""
    *earlier, last = _DELTA_COLUMNS
    diffs = [f"({delta} - {last})" for delta in earlier]
    products_sql = ", ".join(f"sum({a} * {b})" for a in diffs for b in [*diffs, last])
    products = np.reshape(
        iterates_df.selectExpr(f"array({products_sql})").first()[0], (len(diffs), -1)
    )
    # Later deltas are far smaller than earlier ones, so normalize to unit length before solving.
    norms = np.sqrt(products.diagonal())
    norms[norms == 0] = 1
    gram = products[:, :-1] / np.outer(norms, norms)
    rhs = -products[:, -1] / norms
    weights = np.linalg.lstsq(gram, rhs, rcond=1e-15)[0] / norms
    return np.append(weights, 1 - weights.sum())


def _weighted_sum(terms: list[str], weights: np.ndarray) -> Column:
    return F.expr(
        " + ".join(f"{weight:.17e}D * {term}" for weight, term in zip(weights, terms))
    )
