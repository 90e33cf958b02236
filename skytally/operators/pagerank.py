"""Weighted PageRank by power iteration: one join and one aggregation per step."""

import itertools
import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.errors import InvalidArgumentError
from skytally.operators.joins import lookup_join
from skytally.sources.scratch import materialize

_STEPS_PER_CYCLE = 10

# Extrapolation cuts the steps to about a third, but only plain iteration is guaranteed to converge.
_EXTRAPOLATED_CYCLES = 10


def pagerank(edges: DataFrame, damping: float, tolerance: float = 1e-9) -> DataFrame:
    """Return `node`, `score` and `weight_out` for unique edges (`source`, `target`, `weight`).

    The scores sum to 1, with a total error of at most about `tolerance`. A dangling node (one with
    no outgoing edges) distributes its score uniformly, as the random jump does. That only scales
    the solution, so the iteration omits it and the scores are normalised at the end.
    """
    if not 0 <= damping < 1:
        raise InvalidArgumentError(
            f"the iteration does not converge with a damping of {damping}"
        )
    edges = materialize(edges)
    endpoints = edges.selectExpr(
        "stack(2, source, weight, target, 0 * weight) AS (node, weight)"
    )
    nodes = materialize(
        endpoints.groupBy("node").agg(F.sum("weight").alias("weight_out"))
    )
    transitions = materialize(_build_transitions(edges, nodes, damping))
    num_nodes = nodes.count()

    scores = nodes.select("node", F.lit(1.0).alias("score"))
    for cycle in itertools.count() if num_nodes else ():
        history = materialize(_run_iteration_cycle(scores, transitions, damping))
        weights, residual_norm = _extrapolation_weights(
            _residual_gram_matrix(history), cycle < _EXTRAPOLATED_CYCLES
        )
        weighted_score = sum(
            weight * F.col("trail")[step]
            for step, weight in enumerate(weights, start=1)
        )
        scores = history.select("node", weighted_score.alias("score"))
        if residual_norm / math.sqrt(num_nodes) * damping / (1 - damping) <= tolerance:
            break
    total = scores.select(F.sum("score")).scalar()
    return scores.withColumn("score", F.col("score") / total).join(nodes, "node")


def _build_transitions(edges: DataFrame, nodes: DataFrame, damping: float) -> DataFrame:
    """Compute the `share` of its score that each node contributes to each target.

    Every node also gets a self-loop with a null share, which preserves its score history and keeps
    it in the result even if it has no incoming edges.
    """
    out_edges = lookup_join(
        edges.withColumnRenamed("source", "node"), nodes, ["node"], "inner"
    )
    share = damping * F.col("weight") / F.col("weight_out")
    self_loops = nodes.selectExpr("node", "node AS target", "double(NULL) AS share")
    return out_edges.select("node", "target", share.alias("share")).unionByName(
        self_loops
    )


def _run_iteration_cycle(
    scores: DataFrame, transitions: DataFrame, damping: float
) -> DataFrame:
    """Run one cycle, recording each node's initial score and score after each step in `trail`."""
    previous_history = F.max(F.when(F.col("share").isNull(), F.col("trail")))
    incoming_score = F.zeroifnull(F.sum(F.element_at("trail", -1) * F.col("share")))
    updated_history = F.array_append(previous_history, 1 - damping + incoming_score)
    history = scores.select("node", F.array("score").alias("trail"))
    for _ in range(_STEPS_PER_CYCLE):
        contributions = transitions.join(history, "node").groupBy("target")
        history = contributions.agg(updated_history).toDF("node", "trail")
    return history


def _residual_gram_matrix(history: DataFrame) -> np.ndarray:
    """Return the small Gram matrix of a cycle's residuals (the score changes between steps)."""
    steps = f"sequence(1, {_STEPS_PER_CYCLE})"
    residuals = history.selectExpr(
        f"transform({steps}, k -> trail[k] - trail[k - 1]) AS change"
    )
    products = (
        "posexplode(flatten(transform(change, a -> transform(change, b -> a * b))))"
    )
    sums = sorted(residuals.selectExpr(products).groupBy("pos").sum("col").collect())
    return np.array([total for _, total in sums]).reshape(
        _STEPS_PER_CYCLE, _STEPS_PER_CYCLE
    )


def _extrapolation_weights(
    gram_matrix: np.ndarray, extrapolate: bool
) -> tuple[list[float], float]:
    """Return weights for a cycle's iterates that sum to 1, and the norm of the combined residual.

    Reduced rank extrapolation picks the weights that minimise this residual, and hence the error.
    """
    norms = np.sqrt(np.diag(gram_matrix))
    if not extrapolate or not norms.all():
        return np.eye(len(norms))[-1].tolist(), norms[-1]
    # The residuals are nearly collinear; a small ridge term keeps the system solvable.
    cosines = gram_matrix / np.outer(norms, norms) + 1e-13 * np.eye(len(norms))
    weights = np.linalg.solve(cosines, 1 / norms) / norms
    return (weights / weights.sum()).tolist(), abs(weights.sum()) ** -0.5
