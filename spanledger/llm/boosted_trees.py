"""Gradient-boosted trees for binary classification, using only Spark SQL functions."""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    count,
    count_if,
    lit,
    posexplode,
)

from spanledger.llm.columns import nested_literal, sigmoid
from spanledger.session import materialize_as_table

BINS = 64

_TREE = "struct<features: array<int>, cuts: array<int>, values: array<double>>"
_L2 = 1.0
_MIN_GAIN = 1.0

# Gradient and Hessian sums by node, feature and bin.
_Histograms = dict[int, dict[int, list[tuple[int, float, float]]]]


@dataclass
class Tree:
    """A full binary tree stored in arrays. The root is 1, and the children of n are 2n and 2n + 1.

    A row goes to the right child if its bin for the node's feature exceeds the split threshold in
    ``cuts``.
    """

    features: list[int]
    cuts: list[int]
    values: list[float]


@dataclass
class BoostedTrees:
    """A tree ensemble. A row's log odds are ``base`` plus its leaf value from each tree."""

    base: float
    depth: int
    trees: list[Tree]

    def probability(self, bins: Column) -> Column:
        """Predict the positive-class probability from an array of feature bins in [0, ``BINS``)."""
        logit = aggregate(
            nested_literal([asdict(tree) for tree in self.trees], f"array<{_TREE}>"),
            lit(self.base),
            lambda acc, tree: acc
            + tree["values"][_traverse_tree(tree, bins, self.depth)],
        )
        return sigmoid(logit)


def fit_boosted_trees(
    rows: DataFrame, max_trees: int = 12, depth: int = 3, learning_rate: float = 0.5
) -> BoostedTrees:
    """Fit Newton-boosted trees to all ``rows``, using the ``bins`` and boolean ``label`` columns.

    Rows with identical bins are pre-aggregated. Each tree level then takes one Spark aggregation,
    and only its histograms, whose size does not depend on the data, are collected to the driver.
    Training stops early once no split exceeds the minimum gain. Empty input produces a model that
    always predicts 0.5.
    """
    counts = materialize_as_table(
        rows.groupBy("bins").agg(
            count("*").alias("rows"), count_if("label").alias("positives")
        )
    )
    total, positives = (
        n or 0 for n in counts.agg(F.sum("rows"), F.sum("positives")).first()
    )
    # Start from zero log odds so Newton steps do not overshoot, even with severe class imbalance.
    has_both_classes = 0 < positives < total
    base_logit = (
        0.0 if has_both_classes else math.log((positives + 1) / (total - positives + 1))
    )
    model = BoostedTrees(base_logit, depth, [])
    while has_both_classes and len(model.trees) < max_trees:
        model.trees.append(tree := _grow_tree(counts, model, learning_rate))
        if tree.cuts[1] == BINS:
            break
    return model


def _traverse_tree(tree: Column, bins: Column, levels: int) -> Column:
    def select_child(node: Column, _: Column) -> Column:
        return 2 * node + (bins[tree["features"][node]] > tree["cuts"][node]).cast(
            "int"
        )

    return aggregate(array_repeat(lit(0), levels), lit(1), select_child)


def _grow_tree(counts: DataFrame, model: BoostedTrees, learning_rate: float) -> Tree:
    p = col("p")
    derivatives = counts.withColumn("p", model.probability(col("bins"))).select(
        "bins",
        (col("rows") * p - col("positives")).alias("slope"),
        (col("rows") * p * (1 - p)).alias("curvature"),
    )
    array_size = 2 << model.depth
    tree = Tree([0] * array_size, [BINS] * array_size, [0.0] * array_size)
    is_growing = True
    for level in range(model.depth):
        histograms = _compute_histograms(derivatives, tree, level) if is_growing else {}
        is_growing = False
        for node in range(1 << level, 2 << level):
            leaf_values = [tree.values[node]] * 2
            if node in histograms:
                tree.features[node], tree.cuts[node], leaf_values = _find_best_split(
                    histograms[node]
                )
                leaf_values = [learning_rate * value for value in leaf_values]
                is_growing |= tree.cuts[node] < BINS
            tree.values[2 * node : 2 * node + 2] = leaf_values
    return tree


def _compute_histograms(derivatives: DataFrame, tree: Tree, level: int) -> _Histograms:
    node = _traverse_tree(nested_literal(asdict(tree), _TREE), col("bins"), level)
    sums = (
        derivatives.withColumn("node", node)
        .select(
            "node", "slope", "curvature", posexplode("bins").alias("feature", "bin")
        )
        .groupBy("node", "feature", "bin")
        .sum("slope", "curvature")
    )
    histograms: _Histograms = defaultdict(lambda: defaultdict(list))
    for node, feature, *bin_stats in sorted(sums.collect()):
        histograms[node][feature].append(tuple(bin_stats))
    return histograms


def _find_best_split(
    histograms: dict[int, list[tuple]],
) -> tuple[int, int, list[float]]:
    """Return the highest-gain feature and threshold, and the Newton step for each child."""
    _, total_grad, total_hess = map(sum, zip(*histograms[0]))
    best_split = 0, BINS, [-total_grad / (total_hess + _L2)] * 2
    best_score = total_grad**2 / (total_hess + _L2) + _MIN_GAIN
    for feature, histogram in histograms.items():
        left_grad = left_hess = 0.0
        for (left_bin, bin_grad, bin_hess), (right_bin, _, _) in zip(
            histogram, histogram[1:]
        ):
            left_grad = left_grad + bin_grad
            left_hess = left_hess + bin_hess
            child_stats = (left_grad, left_hess), (
                total_grad - left_grad,
                total_hess - left_hess,
            )
            score = sum(g**2 / (h + _L2) for g, h in child_stats)
            # Floating-point sums vary between runs, so use a tolerance to keep ties deterministic.
            if score > best_score * (1 + 1e-9):
                leaf_values = [-g / (h + _L2) for g, h in child_stats]
                best_score = score
                best_split = (feature, (left_bin + right_bin) // 2, leaf_values)
    return best_split
