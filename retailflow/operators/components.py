"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.operators.joins import lookup_join
from retailflow.workspace import discard, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` in the (``a``, ``b``) edges, ignoring self-loops.

    A component is labelled with one of its node ids. Each iteration merges every node into the
    nearby node with the lowest hash. This shrinks any graph by a constant fraction, so even a long
    chain takes a logarithmic number of iterations, and no component is collected into one task.
    """
    edges = materialize(edges.filter("a <> b").select("a", "b"))
    mappings = []
    while not edges.isEmpty():
        mappings.append(materialize(_choose_representatives(edges, seed=len(mappings))))
        previous_edges = edges
        edges = materialize(_contract_edges(edges, mappings[-1]))
        discard(previous_edges)
    labels = (mappings.pop() if mappings else edges).toDF("node", "component")
    for representatives in reversed(mappings):
        joined = lookup_join(
            representatives, labels.toDF("leader", "component"), "leader", "left"
        )
        labels = joined.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return labels


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node: str) -> Column:
        return F.xxhash64(F.lit(seed), node)

    min_hash_node = F.when(hash_node("a") < hash_node("b"), F.col("a")).otherwise(
        F.col("b")
    )
    next_hops = (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"), min_hash_node.alias("via")
        )
        .groupBy("node")
        .agg(F.min_by("via", hash_node("via")).alias("via"))
    )
    return lookup_join(next_hops, next_hops.toDF("via", "leader"), "via").select(
        "node", "leader"
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    mapped = lookup_join(edges, representatives.toDF("a", "new_a"), "a")
    mapped = lookup_join(mapped, representatives.toDF("b", "new_b"), "b").filter(
        "new_a <> new_b"
    )
    endpoints = "new_a", "new_b"
    return mapped.select(
        F.least(*endpoints).alias("a"), F.greatest(*endpoints).alias("b")
    ).distinct()
