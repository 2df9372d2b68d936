"""Weighted PageRank. Vectors are represented as DataFrames of ``node`` and ``score``."""

from __future__ import annotations

from functools import reduce
from math import inf

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit

from spanledger.operators.graph import distinct_nodes
from spanledger.operators.skew import LookupJoin, join_lookup
from spanledger.session import materialize, materialize_counted, materialize_observed

# Number of power iteration steps between extrapolations.
_POWER_ITERATION_STEPS = 8


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute a ``score`` per ``node`` from unique edges with ``source``, ``target`` and ``weight``.

    Dangling nodes use the same teleport distribution as other nodes, so dropping their mass and
    normalizing the result to sum to 1 is exact, and no step needs a global sum. Extrapolating every
    few steps halves the number of iterations on graphs made up of loosely connected clusters.

    Args:
        tolerance: Convergence threshold on the mean change per step, with scores initialized to 1.
    """
    scores, node_count = materialize_counted(
        distinct_nodes(edges).withColumn("score", lit(1.0))
    )
    if not node_count:
        return scores
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    transitions = join_lookup(
        edges, out_weights, ["source"], max_lookup_rows=node_count
    ).selectExpr("source AS node", "target", f"{damping}D * weight / outflow AS share")
    join_transitions = LookupJoin(materialize(transitions), ["node"])

    def propagate(vector: DataFrame) -> DataFrame:
        joined = join_transitions(vector, max_lookup_rows=node_count)
        return joined.selectExpr("target AS node", "score * share AS score")

    min_residual = inf
    while True:
        teleport_minus_scores = scores.withColumn("score", 1 - damping - col("score"))
        residual, metrics = materialize_observed(
            _sum_vectors(propagate(scores), teleport_minus_scores),
            mean=avg(F.abs("score")),
        )
        if metrics["mean"] <= tolerance:
            return _scale_vector(scores, 1 / scores.agg(F.sum("score")).first()[0])
        deltas = [residual]
        for _ in range(_POWER_ITERATION_STEPS):
            deltas.append(materialize(_sum_vectors(propagate(deltas[-1]))))
        # Power iteration always converges, so fall back to it when extrapolation did not help.
        is_converging = metrics["mean"] < damping * min_residual
        min_residual = min(min_residual, metrics["mean"])
        weights = _extrapolate(deltas) if is_converging else [1.0] * len(deltas)
        scores = materialize(_sum_vectors(scores, *map(_scale_vector, deltas, weights)))


def _sum_vectors(*vectors: DataFrame) -> DataFrame:
    return (
        reduce(DataFrame.unionByName, vectors)
        .groupBy("node")
        .agg(F.sum("score").alias("score"))
    )


def _scale_vector(vector: DataFrame, factor: float) -> DataFrame:
    return vector.withColumn("score", col("score") * factor)


def _inner_products(vectors: list[DataFrame]) -> np.ndarray:
    indices = range(len(vectors))
    indexed = (
        vector.withColumn("place", lit(index)) for index, vector in enumerate(vectors)
    )
    pivoted = (
        reduce(DataFrame.unionByName, indexed)
        .groupBy("node")
        .agg(*(expr(f"sum(if(place = {i}, score, 0)) AS score_{i}") for i in indices))
    )
    products = pivoted.selectExpr(
        *(f"sum(score_{i} * score_{j})" for i in indices for j in indices)
    )
    return np.array(products.first()).reshape(len(vectors), -1)


def _extrapolate(deltas: list[DataFrame]) -> list[float]:
    """Compute the weights for successive deltas that minimize the residual.

    This is reduced-rank extrapolation. It needs only the inner products of the deltas.
    """
    gram_matrix = _inner_products(deltas)
    norms = np.sqrt(np.diag(gram_matrix))
    if not norms.all():
        return [1.0] * len(deltas)
    cosines = gram_matrix / np.outer(norms, norms) + 1e-13 * np.eye(len(deltas))
    coefficients = np.linalg.solve(cosines, 1 / norms) / norms
    return np.cumsum((coefficients / coefficients.sum())[::-1])[::-1].tolist()
