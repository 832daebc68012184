"""Connected components and tree traversal in a logarithmic number of joins, without loading a graph into one task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftrace.functions.numbers import null_to_zero
from shelftrace.llm.corpus import join_by_lookup_size
from shelftrace.operators.joins import lookup_join, union_all
from shelftrace.operators.running import with_row_numbers
from shelftrace.runtime import (
    materialize_with_count,
    materialize,
    materialize_with_metrics,
)

_EDGE_COLUMNS = ("node", "neighbour")
_SUM_COLUMNS = ("entered", "descent")
_STEP_BYTES = 256


def label_components(edges: DataFrame) -> DataFrame:
    """Label each `node` that has an edge to another node with its connected `component`, identified by a member node.

    Each round contracts every node into the lowest-hash node among itself and its neighbours, until no edges remain.
    """
    contractions = []
    edges, n_edges = materialize_with_count(_normalize_edges(edges))
    while n_edges:
        hashed_endpoints = (
            F.struct(
                F.xxhash64(endpoint, F.lit(len(contractions))).alias("draw"),
                F.col(endpoint).alias("end"),
            )
            for endpoint in _EDGE_COLUMNS
        )
        representatives = materialize(
            edges.select(
                F.least(*hashed_endpoints).alias("lower"),
                F.explode(F.array(*_EDGE_COLUMNS)).alias("node"),
            )
            .groupBy("node")
            .agg(F.min_by("lower.end", "lower.draw").alias("component"))
        )
        contractions.append(representatives)
        edges, n_edges = materialize_with_count(
            _normalize_edges(
                _relabel_nodes(
                    _relabel_nodes(edges, "node", representatives),
                    "neighbour",
                    representatives,
                )
            )
        )

    labels = contractions.pop() if contractions else edges.toDF("node", "component")
    while contractions:
        labels = materialize(_relabel_nodes(contractions.pop(), "component", labels))
    return labels.select("node", "component")


def compute_preorder(nodes: DataFrame) -> DataFrame:
    """Return each `node` of a forest with its zero-based preorder `position` within its tree and its `depth`.

    `nodes` has the columns `node` and `parent`, each a small numeric key, and `is_top`. The parent of top-level nodes
    only identifies their tree and has no row. Siblings are visited in `node` order. The traversal is represented as a
    linked list of enter and exit steps, whose prefix sums are computed by pointer jumping (Tarjan and Vishkin's Euler
    tour technique).
    """
    child_counts = nodes.groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children")
    )
    ranked = with_row_numbers(nodes, ["parent"], ["node"], "rank").join(
        child_counts, "node", "left"
    )

    def make_state(node_col: str, children_done: Column) -> Column:
        return F.struct(
            F.col(node_col).alias("node"),
            children_done.cast("long").alias("children_done"),
        )

    def make_step(
        start: Column, end: Column, position_delta: int, depth_delta: int
    ) -> Column:
        deltas = (
            F.lit(position_delta).cast("long").alias("entered"),
            F.lit(depth_delta).cast("long").alias("descent"),
        )
        return F.struct(start.alias("start"), end.alias("end"), *deltas)

    rank = F.col("rank")
    enter_step = make_step(
        F.when(~F.col("is_top") | (rank > 1), make_state("parent", rank - 1)),
        make_state("node", F.lit(0)),
        1,
        1,
    )
    exit_step = make_step(
        make_state("node", null_to_zero("n_children")),
        make_state("parent", rank),
        0,
        -1,
    )
    steps = ranked.select(F.inline(F.array(enter_step, exit_step)))
    resolved_steps = []
    while True:
        # A step with a null start already spans back to the beginning of its tree, so it is only used for lookups.
        steps, metrics = materialize_with_metrics(steps, n_open=F.count("start"))
        if not metrics["n_open"]:
            break
        all_steps = union_all(steps, *resolved_steps)
        resolved_steps.append(steps.filter(F.isnull("start")))
        steps = _pointer_jump(
            steps.filter(F.isnotnull("start")), metrics["n_open"], all_steps
        )
    enter_steps = union_all(steps, *resolved_steps).filter(
        F.col("end.children_done") == 0
    )
    return enter_steps.select(
        "end.node",
        (F.col("entered") - 1).alias("position"),
        (F.col("descent") - 1).alias("depth"),
    )


def _pointer_jump(steps: DataFrame, n_steps: int, all_steps: DataFrame) -> DataFrame:
    """Merge each of `steps` with its predecessor in `all_steps`, the step that ends where it starts."""
    predecessors = all_steps.select(
        F.col("end").alias("start"), F.struct("start", *_SUM_COLUMNS).alias("earlier")
    )
    sums = ((F.col(name) + F.col("earlier")[name]).alias(name) for name in _SUM_COLUMNS)
    extended = join_by_lookup_size(
        predecessors, steps, ["start"], _STEP_BYTES * n_steps
    ).select("earlier.start", "end", *sums)
    # A broadcast join preserves the partitioning of `all_steps`, so the partition count would double every iteration.
    return extended.hint("rebalance")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("node") != F.col("neighbour"))
    return non_loop_edges.select(
        F.greatest(*_EDGE_COLUMNS).alias("node"),
        F.least(*_EDGE_COLUMNS).alias("neighbour"),
    ).distinct()


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    lookup = labels.select(
        F.col("node").alias(column), F.col("component").alias("label")
    )
    return (
        lookup_join(df, lookup, [column], "left")
        .withColumn(column, F.coalesce("label", column))
        .drop("label")
    )
