"""Connected components by iterative graph contraction.

In each iteration, every task finds the local components (groups) of its edge partition, each node
is assigned to its lowest-ranked group, and the edges between groups form the next, smaller graph.
Ranks are random, so an iteration removes a constant fraction of the nodes even on a long chain
(Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions", 2018).
The edges of a high-degree node are distributed across tasks like any others.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    least,
    min_by,
)

from hyeto.operators.salting import salted_join
from hyeto.workspace import Workspace

MAX_EDGES_PER_TASK = 2_000_000
_MIN_EDGES_PER_TASK = 20_000
_MAX_BROADCAST_NODES = 50_000


def with_component(
    df: DataFrame,
    node: str,
    edges: DataFrame,
    workspace: Workspace,
    edges_per_task: int = MAX_EDGES_PER_TASK,
    bundle: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Add ``component``: the smallest node ID in the connected component of the row's ``node``.

    ``edges`` is undirected, with long columns ``a`` and ``b``. An isolated node forms its own
    component. ``bundle`` maps small sets of nodes with similar rows to a shared shuffle key, so
    that those rows stay co-located and compress better in shuffles and files.
    """
    contractions = []
    edges, num_edges = workspace.keep_counted(_normalise_edges(edges))
    while num_edges:
        num_tasks = _choose_task_count(
            num_edges, edges_per_task, df.sparkSession.sparkContext.defaultParallelism
        )
        merge = partial(_merge_locally, seed=len(contractions))
        groups = workspace.keep(
            edges.repartitionByRange(num_tasks, "a", "b").mapInArrow(
                merge, "a long, b long, rank long"
            )
        )
        if num_tasks == 1:
            contractions.append(groups)
            break
        agg_exprs = min_by("b", "rank").alias("b"), (count("*") > 1).alias("shared")
        contractions.append(workspace.keep(groups.groupBy("a").agg(*agg_exprs)))
        shared = workspace.keep(contractions[-1].where("shared"))
        edges, num_edges = workspace.keep_counted(
            _normalise_edges(_cross_group_edges(groups, shared))
        )

    labelled = df.withColumn("component", col(node))
    if not contractions:
        return labelled
    # Compose the mappings from the smallest graph backwards, so large tables are joined only once.
    mapping = contractions[-1]
    for next_contraction, contraction in pairwise(reversed(contractions)):
        if next_contraction.count() <= _MAX_BROADCAST_NODES:
            mapping = _relabel_nodes(contraction, "b", broadcast(mapping))
        else:
            mapping = _relabel_nodes(contraction, "b", mapping, "a")
    if bundle:
        return _relabel_nodes_by_bundle(labelled, "component", mapping, bundle)
    return _relabel_nodes(labelled, "component", mapping)


def _choose_task_count(num_edges: int, edges_per_task: int, num_cores: int) -> int:
    min_tasks = math.ceil(num_edges / edges_per_task)
    target_parallelism = min(num_cores, math.ceil(num_edges / _MIN_EDGES_PER_TASK))
    return max(min_tasks, target_parallelism)


def _normalise_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return ordered.where(col("a") != col("b")).distinct()


def _cross_group_edges(groups: DataFrame, shared: DataFrame) -> DataFrame:
    """Return the edges between groups.

    Only ``shared`` nodes, which appear in several groups, can have been reassigned to another one.
    """
    reassigned = groups.join(shared.select("a", col("b").alias("_group")), "a", "left")
    edges = reassigned.select(coalesce("_group", "b").alias("a"), "b").distinct()
    return _relabel_nodes(edges, "b", shared, "a")


def _relabel_nodes(
    df: DataFrame, column: str, contraction: DataFrame, salt_by: str | None = None
) -> DataFrame:
    """Replace each node in ``column`` with the group it was merged into.

    Pass ``salt_by`` to salt the join by that column when one node may represent a very large group.
    """
    groups = contraction.select(col("a").alias(column), col("b").alias("_group"))
    if salt_by:
        joined = salted_join(df, groups, column, salt_by, "left")
    else:
        joined = df.join(groups, column, "left")
    return joined.withColumn(column, coalesce("_group", column)).select(*df.columns)


def _relabel_nodes_by_bundle(
    df: DataFrame,
    column: str,
    contraction: DataFrame,
    bundle: Callable[[Column], Column],
) -> DataFrame:
    groups = contraction.select(col("a").alias("_node"), col("b").alias("_group"))
    left, right = col(column), col("_node")
    # Use between(): an equality would add the node to the shuffle key and split up the bundles.
    joined = df.join(
        groups, (bundle(left) == bundle(right)) & left.between(right, right), "left"
    )
    return joined.withColumn(column, coalesce("_group", column)).select(*df.columns)


def _merge_locally(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    """Yield each node ``a`` of a partition with its group's smallest node ``b`` and lowest rank."""
    edge_arrays = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not edge_arrays:
        return
    endpoints = np.concatenate(edge_arrays, axis=1).ravel()
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = find_component_roots(*node_indices.reshape(2, -1), len(nodes))
    ranks = _hash_nodes(nodes, seed)
    np.minimum.at(ranks, roots, ranks.copy())
    yield pa.record_batch({"a": nodes, "b": nodes[roots], "rank": ranks[roots]})


def _hash_nodes(nodes: np.ndarray, seed: int) -> np.ndarray:
    """Apply a bijective 64-bit hash that is identical across all tasks of an iteration."""
    hashes = nodes.view(np.uint64)
    for multiplier in np.random.default_rng(seed).integers(
        2**64, size=3, dtype=np.uint64
    ):
        hashes = hashes * (multiplier | np.uint64(1))
        hashes ^= hashes >> np.uint64(32)
    return hashes.view(np.int64)


def find_component_roots(src: np.ndarray, dst: np.ndarray, size: int) -> np.ndarray:
    """Return, for each of ``size`` indexed nodes, the smallest index in its connected component."""
    roots = np.arange(size)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots
