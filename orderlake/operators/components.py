"""Connected components of an undirected graph."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from orderlake.operators.joins import join_aggregate
from orderlake.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its connected ``component``.

    ``edges`` has two columns of node ids. The graph is contracted until no edges remain: each node
    merges into the node with the lowest hash among itself and its neighbours. Reseeding the hash on
    each iteration shrinks any graph, including long chains, by a constant fraction on average, so the
    expected number of iterations is logarithmic (Bögeholz, Brand and Todor, "In-database connected
    component analysis", 2020).
    """
    edges = _deduplicate_edges(edges.toDF("a", "b"))
    labels = representatives = _lowest_neighbours(edges, seed=0)
    for iteration in count(1):
        partially_relabelled = join_aggregate(
            edges, representatives.toDF("a", "new_a"), "a"
        )
        relabelled = join_aggregate(
            partially_relabelled, representatives.toDF("b", "new_b"), "b"
        )
        edges = _deduplicate_edges(
            relabelled.select(col("new_a").alias("a"), col("new_b").alias("b"))
        )
        if edges.isEmpty():
            return labels
        representatives = _lowest_neighbours(edges, seed=iteration)
        joined_labels = join_aggregate(
            labels,
            representatives.toDF("component", "merged_into"),
            "component",
            "left",
        )
        labels = joined_labels.select(
            "node", coalesce("merged_into", "component").alias("component")
        )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Drop duplicate edges and self-loops. Materialize the result so the plan does not grow across iterations."""
    canonical_edges = edges.filter(col("a") != col("b")).select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize(canonical_edges.distinct())


def _lowest_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(node_col: str):
        return struct(
            xxhash64(lit(seed), node_col).alias("hash"), col(node_col).alias("id")
        )

    endpoints = edges.select(
        explode(array("a", "b")).alias("node"),
        least(build_sort_key("a"), build_sort_key("b")).alias("lower"),
    )
    return endpoints.groupBy("node").agg(F.min("lower")["id"].alias("component"))
