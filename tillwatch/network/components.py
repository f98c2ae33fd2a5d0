"""Connected components by iterative graph contraction, in a number of iterations logarithmic in the graph's size.

The method follows Bögeholz, Brand and Todor, "In-database connected component analysis" (2020): each node
merges into the neighbour with the smallest random priority, and the process repeats on the contracted graph.
Each iteration is one aggregation and two joins over the remaining edges, so long chains and high-degree nodes
are both cheap, and no iteration needs to collect a whole component in one task.
"""

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillwatch.operators.shaping import skew_join
from tillwatch.session import checkpoint_to_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` of an undirected graph with its `component`, the smallest node ID connected to it.

    `edges` has two integer columns, the endpoints of each edge. Use a self-loop to include an isolated node.
    """
    remaining_edges = _compress_paths(edges.toDF("a", "b"), 0)
    leader_mappings = []
    for iteration in count():
        leader_mappings.append(_select_leaders(remaining_edges, iteration))
        remaining_edges = _compress_paths(
            _contract_edges(remaining_edges, leader_mappings[-1]), iteration + 1
        )
        if remaining_edges.isEmpty():
            break

    labels = leader_mappings.pop()
    for mapping in reversed(leader_mappings):
        joined = skew_join(mapping, labels.toDF("leader", "final"), "leader", "left")
        labels = checkpoint_to_parquet(
            joined.selectExpr("node", "coalesce(final, leader) AS leader")
        )
    component_ids = labels.groupBy("leader").agg(F.min("node").alias("component"))
    return skew_join(labels, component_ids, "leader").select("node", "component")


def _node_priority_expr(node_column: str, iteration: int) -> str:
    """Return SQL for a node's priority in this iteration. Hashing one integer is injective, so there are no ties."""
    return f"xxhash64({iteration}, {node_column})"


def _select_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    neighbours = edges.selectExpr(
        "stack(4, a, b, b, a, a, a, b, b) AS (node, neighbour)"
    )
    return neighbours.groupBy("node").agg(
        expr(
            f"min_by(neighbour, {_node_priority_expr('neighbour', iteration)}) AS leader"
        )
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = skew_join(edges, leaders.toDF(endpoint, f"leader_{endpoint}"), endpoint)
    cross_edges = edges.filter("leader_a != leader_b")
    return cross_edges.selectExpr(
        "least(leader_a, leader_b) AS a", "greatest(leader_a, leader_b) AS b"
    ).distinct()


def _compress_paths(edges: DataFrame, iteration: int) -> DataFrame:
    """Compress paths within each Arrow batch, preserving connectivity. This saves iterations without a shuffle.

    The edges are checkpointed first: a small edge set is read back as a few full batches, which compress far better.
    """
    prioritized_edges = checkpoint_to_parquet(edges).selectExpr(
        "a",
        "b",
        _node_priority_expr("a", iteration),
        _node_priority_expr("b", iteration),
    )
    return checkpoint_to_parquet(
        prioritized_edges.mapInArrow(_compress_batch_paths, edges.schema)
    )


def _compress_batch_paths(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run union-find on each batch, linking every node to the smallest-priority node in its batch-local component."""
    for batch in batches:
        endpoints = np.concatenate(batch.columns[:2])
        priorities = np.concatenate(batch.columns[2:])
        _, first_indices, ranks = np.unique(
            priorities, return_index=True, return_inverse=True
        )
        a, b = ranks.reshape(2, -1)
        root = np.arange(len(first_indices))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        yield pa.record_batch(
            {"a": endpoints[first_indices], "b": endpoints[first_indices[root]]}
        )
