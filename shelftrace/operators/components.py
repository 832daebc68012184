"""Connected components of many independent graphs, any of which may be large."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftrace.operators.joins import KeySet, lookup_join, union_all
from shelftrace.runtime import materialize

MAX_EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame,
    graph_cols: Sequence[str],
    max_task_edges: int = MAX_EDGES_PER_TASK,
) -> DataFrame:
    """Label each `node` connected to another node with a `component`, the ID of one node in that component.

    `edges` contains `graph_cols` and the integer columns `node` and `neighbour`. A graph with at most
    `max_task_edges` edges is processed in a single task. Larger graphs are first contracted by merging each node
    into the lowest-hash node in its neighbourhood, which removes a constant fraction of nodes for any topology
    (Lacki, Mirrokni and Wlodarczyk, "Connected Components at Scale via Local Contractions", 2018).
    """
    return _label_recursively(edges, list(graph_cols), max_task_edges, depth=0)


def _label_recursively(
    edges: DataFrame, graph_cols: list[str], max_task_edges: int, depth: int
) -> DataFrame:
    node_cols = ("node", "neighbour")
    edges = materialize(
        edges.filter(F.col("node") != F.col("neighbour"))
        .select(
            *graph_cols,
            F.greatest(*node_cols).alias("node"),
            F.least(*node_cols).alias("neighbour"),
        )
        .distinct()
    )
    large_graphs = KeySet.of(
        edges.groupBy(*graph_cols).count().filter(F.col("count") > max_task_edges),
        graph_cols,
    )
    small_graph_labels = _label_in_tasks(large_graphs.outside(edges), graph_cols)
    if not large_graphs.size:
        return small_graph_labels

    edges = large_graphs.inside(edges)
    min_hash_node = F.least(
        *(
            F.struct(
                F.xxhash64(name, F.lit(depth)).alias("draw"),
                F.col(name).alias("leader"),
            )
            for name in node_cols
        )
    )
    leaders = materialize(
        edges.select(
            *graph_cols,
            min_hash_node.alias("candidate"),
            F.explode(F.array(*node_cols)).alias("member"),
        )
        .groupBy(*graph_cols, "member")
        .agg(F.min("candidate")["leader"].alias("leader"))
    )
    for node_col in node_cols:
        joined = edges.join(
            leaders.withColumnRenamed("member", node_col), [*graph_cols, node_col]
        )
        edges = joined.drop(node_col).withColumnRenamed("leader", node_col)

    leader_labels = _label_recursively(
        edges, graph_cols, max_task_edges, depth + 1
    ).withColumnRenamed("node", "leader")
    large_graph_labels = lookup_join(
        leaders, leader_labels, [*graph_cols, "leader"], "left"
    ).select(
        *graph_cols,
        F.col("member").alias("node"),
        F.coalesce("component", "leader").alias("component"),
    )
    return materialize(union_all(small_graph_labels, large_graph_labels))


def _label_in_tasks(edges: DataFrame, graph_cols: list[str]) -> DataFrame:
    def label_components(group: pa.Table) -> pa.Table:
        endpoints = np.stack([group["node"].to_numpy(), group["neighbour"].to_numpy()])
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        roots = union_find(
            np.arange(len(nodes)), *node_indices.reshape(endpoints.shape)
        )
        keys = group.select(graph_cols).take(np.zeros(len(nodes), np.int64))
        return keys.append_column("node", pa.array(nodes)).append_column(
            "component", pa.array(nodes[roots])
        )

    schema = edges.select(*graph_cols, "node", F.col("node").alias("component")).schema
    return edges.groupBy(*graph_cols).applyInArrow(label_components, schema)


def union_find(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the lowest node index in each node's component after merging the `left`-`right` edges into `roots`."""
    roots = roots.copy()
    while not np.array_equal(roots[left], roots[right]):
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots
