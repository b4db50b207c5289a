"""Iterative graph algorithms that propagate values along directed ``(source, target)`` edges.

A step is one join and one aggregation. The edges are partitioned once, so only values are shuffled.
"""

from collections.abc import Callable
from itertools import count, pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull

from firstlight.functions.fields import weighted_sum
from firstlight.operators.moments import inner_products
from firstlight.operators.sizing import rebind_to_session, clone_session
from firstlight.operators.skew import (
    MAX_ROWS_PER_TASK,
    joined_often,
    estimate_task_count,
)
from firstlight.session import PARTITIONS_SETTING, checkpoint, staged

STEPS_PER_SWEEP = 8

_TERMS = [f"term_{step}" for step in range(STEPS_PER_SWEEP + 1)]

# Plan each sweep once and run it as a single job, keeping values co-partitioned with their edges.
_SWEEP_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def shortest_paths(edges: DataFrame, nodes: DataFrame, start: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from ``start``, its ``depth`` and smallest parent ``via``."""
    null_parent = lit(None).cast(nodes.schema["node"].dataType)
    visited = frontier = checkpoint(
        start.select("node", lit(0).alias("depth"), null_parent.alias("via"))
    )
    with joined_often(edges, "source") as join_edges:
        for depth in count(1):
            if frontier.isEmpty():
                return visited
            frontier = checkpoint(expand_frontier(join_edges, frontier, visited, depth))
            visited = visited.union(frontier)
            if depth % STEPS_PER_SWEEP == 0:
                visited = checkpoint(visited.hint("rebalance"))


def expand_frontier(
    join_edges: Callable[[DataFrame], DataFrame],
    frontier: DataFrame,
    visited: DataFrame,
    depth: int,
) -> DataFrame:
    """Return the frontier's unvisited neighbours, traversing only its outgoing edges."""
    return (
        join_edges(frontier.select(col("node").alias("source")))
        .groupBy(col("target").alias("node"))
        .agg(lit(depth).alias("depth"), F.min("source").alias("via"))
        .join(visited.select("node"), "node", "left_anti")
    )


def solve_fixed_point(
    edges: DataFrame, constants: DataFrame, tolerance: float
) -> DataFrame:
    """Solve ``value[target] = constant[target] + sum(weight * value[source])`` for each ``node``.

    The weight matrix must have a spectral radius below 1. The solution is then a Neumann series,
    where each term is the previous one propagated along the edges. A sweep computes the next few
    terms and approximates the remainder with the linear combination that minimizes the residual
    (reduced rank extrapolation). Sweeps repeat until every residual is within ``tolerance``.

    Each node gets a self-loop, flagged ``own``, that carries its state between steps, so a sweep
    forms one query plan whose size is linear in the step count. The partition count is based on
    the size of the graph, which is often far smaller than the logs the session is configured for.
    """
    self_loops = constants.select(
        col("node").alias("source"), col("node").alias("target"), lit(True).alias("own")
    )
    edges = edges.withColumn("own", lit(False)).unionByName(
        self_loops, allowMissingColumns=True
    )
    session = clone_session(edges.sparkSession, _SWEEP_SETTINGS)
    edges = rebind_to_session(checkpoint(edges), session)
    session.conf.set(PARTITIONS_SETTING, estimate_task_count(session, edges.count()))
    # Salting adds a second shuffle per step, so only salt nodes with too many edges for one task.
    with joined_often(edges, "source", MAX_ROWS_PER_TASK) as join_edges:
        values = staged(
            _run_sweep(join_edges, rebind_to_session(constants, session), tolerance)
        )
    return rebind_to_session(values, constants.sparkSession)


def _run_sweep(
    join_edges: Callable[[DataFrame], DataFrame], constants: DataFrame, tolerance: float
) -> DataFrame:
    state_aggs = [
        F.sum(when(col("own"), col(name))).alias(name) for name in ("value", *_TERMS)
    ]
    term_aggs = [
        F.sum(zeroifnull("weight") * col(term)).alias(next_term)
        for term, next_term in pairwise(_TERMS)
    ]
    state = constants.select(
        "node", lit(0.0).alias("value"), col("constant").alias(_TERMS[0])
    )
    residual = best_residual = _max_residual(state)
    while residual > tolerance:
        for step, term_agg in enumerate(term_aggs):
            edge_states = join_edges(state.withColumnRenamed("node", "source"))
            by_target = edge_states.groupBy(col("target").alias("node"))
            state = by_target.agg(*state_aggs[: step + 2], term_agg)
        terms = checkpoint(state)
        state = _add_terms(terms, _least_squares_corrections(terms))
        residual = _max_residual(state)
        # If extrapolation stalls, fall back to the plain series, which always converges.
        if not residual <= best_residual / 2:
            state = _add_terms(terms, np.zeros(STEPS_PER_SWEEP))
            residual = _max_residual(state)
        best_residual = min(best_residual, residual)
    return state.select("node", (col("value") + col(_TERMS[0])).alias("value"))


def _max_residual(state: DataFrame) -> float:
    return state.agg(F.max(F.abs(_TERMS[0]))).first()[0] or 0.0


def _least_squares_corrections(terms: DataFrame) -> np.ndarray:
    """Return the per-term coefficient corrections that minimize the sum of squared residuals."""
    diff_exprs = [f"{term} - {next_term}" for term, next_term in pairwise(_TERMS)]
    gram_matrix = inner_products(terms.selectExpr(*diff_exprs, _TERMS[-1]))
    return np.linalg.lstsq(gram_matrix[:-1, :-1], gram_matrix[:-1, -1], rcond=1e-14)[0]


def _add_terms(terms: DataFrame, corrections: np.ndarray) -> DataFrame:
    """Add the weighted terms to the values and use the residual as the next sweep's first term."""
    coefficients = 1 + corrections
    value = col("value") + weighted_sum(_TERMS[:-1], coefficients)
    # Adding c * term to the value changes the residual by c * (next_term - term).
    residual = weighted_sum(_TERMS, -np.diff(coefficients, prepend=1, append=0))
    return terms.select("node", value.alias("value"), residual.alias(_TERMS[0]))
