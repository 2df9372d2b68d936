"""Graph algorithms on an edge DataFrame with ``source`` and ``target`` columns.

Each algorithm repeats a join and an aggregation until convergence, with no iteration limit. The
joins do not shuffle the edges as long as the node table is small enough to broadcast. Edges are
read many times, so pass a stored or materialized DataFrame.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from spanledger.operators.skew import LookupJoin, join_lookup
from spanledger.session import (
    materialize,
    materialize_as_table,
    materialize_counted,
    materialize_observed,
)


def distinct_nodes(edges: DataFrame) -> DataFrame:
    """Return the distinct edge endpoints in a ``node`` column."""
    return edges.select(explode(array("source", "target")).alias("node")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component`` (the smallest node ID in it) and its ``size``.

    Edges are treated as undirected. Each iteration contracts the graph by relabelling every node
    with the first-ranked of itself and its neighbours. Even iterations rank by node ID, which
    collapses a star centred on its smallest node in one step. Odd iterations rank by a reseeded
    hash, so that even a long chain shrinks by a constant factor (randomised contraction; Bögeholz,
    Brand and Todor, ICDE 2020).
    """
    nodes, node_count = materialize_counted(nodes)
    labels = nodes.withColumn("label", col("node"))
    edges = materialize_as_table(_to_undirected(edges))
    for seed in itertools.count():
        if edges.isEmpty():
            break
        endpoints = ("source", "target")
        best_endpoint = least(*(_priority(endpoint, seed) for endpoint in endpoints))
        leaders, leader_count = materialize_counted(
            edges.select(
                explode(array(*endpoints)).alias("member"), best_endpoint.alias("best")
            )
            .groupBy("member")
            .agg(F.min("best")["node"].alias("leader"))
        )
        for endpoint in endpoints:
            edges = _relabel(edges, endpoint, leaders, leader_count)
        edges = materialize_as_table(_to_undirected(edges))
        labels = materialize(_relabel(labels, "label", leaders, leader_count))
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return join_lookup(labels, components, ["label"], max_lookup_rows=node_count).drop(
        "label"
    )


def _to_undirected(edges: DataFrame) -> DataFrame:
    endpoints = ("source", "target")
    non_loop_edges = edges.filter(col("source") != col("target"))
    return non_loop_edges.select(
        least(*endpoints).alias("source"), greatest(*endpoints).alias("target")
    ).distinct()


def _priority(node_col: str, seed: int) -> Column:
    rank = xxhash64(node_col, lit(seed)) if seed % 2 else lit(0)
    return struct(rank.alias("rank"), col(node_col).alias("node"))


def _relabel(
    df: DataFrame, node_col: str, leaders: DataFrame, leader_count: int
) -> DataFrame:
    lookup = leaders.withColumnRenamed("member", node_col)
    joined = join_lookup(df, lookup, [node_col], "left", leader_count)
    return joined.withColumn(node_col, coalesce("leader", node_col)).drop("leader")


def shortest_paths(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return the minimum total ``cost`` from any origin to each reachable ``node``.

    Ties are broken by the fewest ``hops``. Edge costs must be positive. Each iteration relaxes
    only the outgoing edges of nodes that improved in the previous one.
    """
    edges = edges.select(
        col("source").alias("node"), "target", col("cost").alias("toll")
    )
    join_out_edges = LookupJoin(edges, ["node"])
    zero = lit(0).cast("bigint")
    distances, frontier_size = materialize_counted(
        origins.select(
            "node", zero.alias("cost"), zero.alias("hops"), lit(True).alias("improved")
        )
    )
    while frontier_size:
        candidates = join_out_edges(
            distances.filter("improved"), max_lookup_rows=frontier_size
        ).select(
            col("target").alias("node"),
            (col("cost") + col("toll")).alias("cost"),
            (col("hops") + 1).alias("hops"),
            "improved",
        )
        distances, metrics = materialize_observed(
            distances.withColumn("improved", lit(False))
            .unionByName(candidates)
            .groupBy("node")
            .agg(F.min(struct("cost", "hops", "improved")).alias("best"))
            .select("node", "best.*"),
            improved=count_if("improved"),
        )
        frontier_size = metrics["improved"]
    return distances.drop("improved")
