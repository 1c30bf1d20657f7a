"""Connected components by iterative graph contraction."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, min_by

from scoreloom.llm.arrays import hash_int64
from scoreloom.llm.spread import salted_join
from scoreloom.llm.tasks import Batches, map_batches
from scoreloom.runtime import materialize

EDGES_IN_MEMORY = 1_000_000

Edges = tuple[np.ndarray, np.ndarray]


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list (``left``, ``right``) with its smallest reachable node, as ``component``.

    In each iteration, every task contracts its edges into star graphs. Stars that share a node form the edges of the
    next iteration, so the node count shrinks by a constant fraction and no task has to hold an entire large component.
    Broadcast joins are avoided: ids use far more driver memory than Spark's file-based size estimates suggest.
    """
    levels = []
    edges = materialize(edges.select("left", "right"))
    while edge_count := edges.count():
        stars = materialize(
            _contract_partitions(
                edges.coalesce(math.ceil(edge_count / EDGES_IN_MEMORY)),
                seed=len(levels),
            )
        )
        levels.append(
            materialize(
                stars.groupBy("node").agg(min_by("centre", "rank").alias("label"))
            )
        )
        cross_edges = salted_join(stars, levels[-1], "node", "centre").filter(
            col("centre") != col("label")
        )
        edges = materialize(
            cross_edges.select(
                col("centre").alias("left"), col("label").alias("right")
            ).distinct()
        )
    if not levels:
        return edges.toDF("node", "component")

    labels = levels.pop()
    for level in reversed(levels):
        joined = salted_join(
            level, labels.toDF("label", "final"), "label", "node", "left"
        )
        labels = materialize(
            joined.select("node", coalesce("final", "label").alias("label"))
        )
    component_ids = materialize(
        labels.groupBy("label").agg(F.min("node").alias("component"))
    )
    return salted_join(labels, component_ids, "label", "node").select(
        "node", "component"
    )


def contract_to_stars(edges: Iterable[Edges], seed: int = 0) -> Iterator[Edges]:
    """Contract a stream of edges into node-to-centre edges with the same connectivity, including centre self-loops."""
    buffer, edge_count = [], 0
    for batch in edges:
        buffer.append(batch)
        edge_count += len(batch[0])
        if edge_count >= EDGES_IN_MEMORY:
            yield _assign_centres(np.concatenate(buffer, axis=1), seed)
            buffer, edge_count = [], 0
    if edge_count:
        yield _assign_centres(np.concatenate(buffer, axis=1), seed)


def _contract_partitions(edges: DataFrame, seed: int) -> DataFrame:
    def contract(batches: Batches) -> Iterator[tuple]:
        for nodes, centres in contract_to_stars(
            ((b["left"].to_numpy(), b["right"].to_numpy()) for b in batches), seed
        ):
            yield nodes, centres, hash_int64(centres, seed).view(np.int64)

    return map_batches(edges, contract, "node long, centre long, rank long")


def _assign_centres(endpoints: np.ndarray, seed: int) -> Edges:
    """Map each node to the lowest-hash node in its component. Random ordering avoids slow contraction of long paths."""
    _, first_indices, inverse_indices = np.unique(
        hash_int64(endpoints, seed).view(np.int64),
        return_index=True,
        return_inverse=True,
    )
    nodes, (left, right) = endpoints.ravel()[first_indices], inverse_indices.reshape(
        2, -1
    )
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[left] != parent[right]
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
    return nodes, nodes[parent]
