"""Connected components by local contraction.

Based on Łącki, Mirrokni and Włodarczyk, "Connected components at scale via local contractions" (2018). In each
iteration, every node merges into the node within two hops that has the lowest pseudo-random rank. This shrinks
any graph by a constant factor, so even a long chain takes a logarithmic number of iterations. A high-degree node
and all its neighbours are contracted in one step, using only a min aggregate and never collecting them into a list.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchtrail.runtime import write_and_reread


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each connected `node` with its `component`, identified by the id of one of its members.

    Args:
        edges: Two non-null columns of the same type. Direction, duplicates and self-loops are ignored.
    """
    edges = write_and_reread(_normalize_edges(edges))
    node_mappings = []
    for seed in count():
        node_mappings.append(write_and_reread(_min_within_two_hops(edges, seed)))
        edges = write_and_reread(_contract_edges(edges, node_mappings[-1]))
        if edges.isEmpty():
            break
    labels = node_mappings.pop().toDF("node", "component")
    for node_mapping in reversed(node_mappings):
        labels = node_mapping.join(
            labels.withColumnRenamed("node", "into"), "into", "left"
        ).select("node", F.coalesce("component", "into").alias("component"))
    return labels


def _min_within_two_hops(edges: DataFrame, seed: int) -> DataFrame:
    def rank_node(col_name: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), col_name).alias("rank"),
            F.col(col_name).alias("name"),
        )

    symmetric_edges = edges.union(edges.select("neighbour", "node"))
    one_hop_min = symmetric_edges.groupBy("neighbour").agg(
        F.min(F.least(rank_node("node"), rank_node("neighbour"))).alias("first")
    )
    # Write out the aggregate first: AQE only splits skewed keys in a join of two fresh shuffles.
    two_hop_candidates = symmetric_edges.join(
        write_and_reread(one_hop_min), "neighbour"
    )
    return two_hop_candidates.groupBy("node").agg(F.min("first")["name"].alias("into"))


def _contract_edges(edges: DataFrame, node_mapping: DataFrame) -> DataFrame:
    mapped_edges = edges.join(node_mapping.toDF("node", "a"), "node").join(
        node_mapping.toDF("neighbour", "b"), "neighbour"
    )
    return _normalize_edges(mapped_edges.select("a", "b"))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.toDF("a", "b").filter(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.least("a", "b").alias("node"), F.greatest("a", "b").alias("neighbour")
    ).distinct()
