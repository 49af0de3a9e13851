"""Candidate generation for similar sets using the Chosen Path algorithm.

Implements the set similarity join of Christiani, Pagh and Sivertsen (2018). Each set is represented
by a 128-token MinHash sketch. A bucket samples ``1 / threshold`` sketch positions on average and is
split by the token at each, so a pair at the threshold is expected to share one child bucket, while
less similar pairs are quickly separated. Small buckets are compared by brute force, and large ones
are split recursively. The search is repeated with different seeds as many times as needed to reach
the target recall.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sort_array,
    struct,
    substring,
)

from hyeto.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    mix64,
    slices_by_weight,
    concat_ranges,
    runs,
    stable_argsort,
)
from hyeto.llm.scratch import ScratchSpace
from hyeto.llm.shards import (
    apply_per_group,
    receive_records,
    gather_replies,
    send_records,
    cogroup_with_blocks,
)
from hyeto.operators.components import find_component_roots

SKETCH_SIZE = 128

# Number of splits between bucket size checks.
_STRIDE = 4
# Two sets are considered dissimilar if the Hamming distance between their 64-bit sketch
# fingerprints exceeds this value.
_FAR_BITS = 12
_HASH_MULTIPLIERS = (
    mix64(np.arange(1, SKETCH_SIZE + 1, dtype=np.uint64)) >> 32
).astype(np.uint32) | 1

_NODES_PER_SHARD = 8192
# A bucket is keyed by its path, and its head is its smallest node ID.
_BUCKET_DTYPE = np.dtype(
    [("path", "u8"), ("size", "i8"), ("head", "i8"), ("bits", "u8")]
)
_BUCKET_ASSIGNMENT_SCHEMA = "path long, node long, size long, head long, far boolean"


@dataclass(frozen=True)
class SearchPlan:
    """Parameters of a Chosen Path search.

    The search is repeated ``runs`` times with paths up to ``max_depth``. A candidate pair must
    match in at least ``min_agreement`` sketch positions.
    """

    threshold: float
    max_depth: int
    bucket_size: int
    runs: int
    min_agreement: int


def plan_search(
    threshold: float, recall: float, bucket_size: int = 128, max_depth: int = 12
) -> SearchPlan:
    """Plan enough runs to find a pair at the threshold with probability ``recall``.

    The bound holds even if all of the pair's buckets remain oversized until ``max_depth``.
    """
    if not (0.5 <= threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            "the threshold must be from 0.5 to 1, and the recall between 0 and 1"
        )
    max_depth = _STRIDE * math.ceil(max_depth / _STRIDE)
    agreements = np.arange(SKETCH_SIZE + 1)
    probabilities = np.array([float(math.comb(SKETCH_SIZE, k)) for k in agreements])
    probabilities *= threshold**agreements * (1 - threshold) ** (
        SKETCH_SIZE - agreements
    )
    min_agreement = int(np.searchsorted(np.cumsum(probabilities), (1 - recall) / 2))

    extra_branch_prob, num_branches = math.modf(1 / threshold)
    survival = np.ones(SKETCH_SIZE + 1)
    for _ in range(max_depth):
        miss_prob = 1 - survival * agreements / SKETCH_SIZE
        survival = 1 - miss_prob**num_branches * (
            1 - extra_branch_prob + extra_branch_prob * miss_prob
        )
    num_runs = 1
    while (probabilities * (1 - (1 - survival) ** num_runs))[
        min_agreement:
    ].sum() < recall:
        num_runs += 1
    return SearchPlan(threshold, max_depth, bucket_size, num_runs, min_agreement)


def compute_sketches(sets: RaggedArray) -> pa.Array:
    """Compute a MinHash sketch per set of hashes, stored as four byte planes, lowest byte first."""
    tokens = sets.values.astype(np.uint32)
    non_empty = sets.lengths > 0
    min_hashes = np.zeros((SKETCH_SIZE, len(sets)), np.uint64)
    starts = sets.starts[non_empty]
    min_hashes[:, non_empty] = [
        np.minimum.reduceat(tokens * factor, starts) for factor in _HASH_MULTIPLIERS
    ]
    sketch_bytes = (
        mix64(min_hashes.T + GOLDEN_RATIO_64).astype("<u4", order="C").view(np.uint8)
    )
    planes = sketch_bytes.reshape(len(sets), SKETCH_SIZE, 4).transpose(0, 2, 1)
    return RaggedArray.of_lengths(
        planes.ravel(), np.full(len(sets), 4 * SKETCH_SIZE)
    ).to_binary()


def find_candidate_edges(
    sketches: DataFrame, plan: SearchPlan, scratch: ScratchSpace
) -> DataFrame:
    """Return edges (``a``, ``b``) connecting the candidate pairs in ``sketches`` (node, sketch).

    Each bucket emits at most one edge per member rather than all pairs. An oversized bucket that
    is a dense cluster of near duplicates, or has reached the maximum depth, has every member
    linked to its head, since further splitting would only replicate it.
    """
    frontier = sketches.withColumn(
        "paths", lit(list(range(plan.runs))).cast("array<long>")
    )
    num_shards = math.ceil(sketches.count() / _NODES_PER_SHARD) or 1
    leaves, clusters = [], []
    for depth in range(_STRIDE, plan.max_depth + 1, _STRIDE):
        assignments = scratch.keep(
            _assign_buckets(frontier, plan.threshold, num_shards)
        )
        leaves.append(assignments.where(col("size") <= plan.bucket_size))
        oversized = assignments.where(col("size") > plan.bucket_size)
        dissimilar_counts = oversized.where("far").groupBy("path").count()
        buckets_to_split = dissimilar_counts.where(col("count") > plan.bucket_size)
        if depth == plan.max_depth or buckets_to_split.isEmpty():
            clusters.append(oversized)
            break
        oversized = scratch.lookup(oversized, buckets_to_split, "path", spread="node")
        clusters.append(oversized.where(col("count").isNull()))
        active_by_node = oversized.where(col("count").isNotNull()).groupBy("node")
        paths = active_by_node.agg(collect_list("path").alias("paths"))
        frontier = scratch.lookup(sketches, paths, "node", "inner")

    edges = [
        _compare_leaf_buckets(reduce(DataFrame.unionByName, leaves), sketches, plan)
    ]
    edges += [
        df.select(col("node").alias("a"), col("head").alias("b")) for df in clusters
    ]
    return reduce(DataFrame.unionByName, edges)


def _assign_buckets(
    frontier: DataFrame, threshold: float, num_shards: int
) -> DataFrame:
    """Extend each node's ``paths`` and return one row per node and non-singleton bucket.

    Most buckets are singletons, so shards first exchange only partial aggregates (size and head),
    one record per bucket per shard, and then emit rows only for buckets with multiple nodes.
    """

    def send_partial_buckets(nodes: pa.Table) -> pa.Table:
        buckets = _merge_partial_buckets(_extend_paths(nodes, threshold))[0]
        return send_records(
            buckets, buckets["path"] % num_shards, nodes["shard"][0].as_py()
        )

    def aggregate_buckets(blocks: pa.Table) -> pa.Table:
        partials, senders = receive_records(blocks, _BUCKET_DTYPE)
        buckets, bucket_indices = _merge_partial_buckets(partials)
        buckets[buckets["size"] == 1] = 0
        return send_records(
            buckets.take(bucket_indices), senders, blocks["receiver"][0].as_py()
        )

    def build_assignments(nodes: pa.Table, blocks: pa.Table) -> pa.Table:
        node_paths = _extend_paths(nodes, threshold)
        partials, partial_indices = _merge_partial_buckets(node_paths)
        buckets = gather_replies(blocks, _BUCKET_DTYPE, partials["path"] % num_shards)
        is_shared = buckets["size"][partial_indices] > 1
        node_paths = node_paths.compress(is_shared)
        buckets = buckets.take(partial_indices[is_shared])
        is_far = np.bitwise_count(node_paths["bits"] ^ buckets["bits"]) > _FAR_BITS
        node_columns = {
            "path": node_paths["path"].astype(np.int64),
            "node": node_paths["head"],
        }
        return pa.table(
            node_columns
            | {"size": buckets["size"], "head": buckets["head"], "far": is_far}
        )

    shard = pmod(F.hash("node"), lit(num_shards))
    by_shard = frontier.withColumn("shard", shard).repartition("shard").groupBy("shard")
    totals = apply_per_group(
        apply_per_group(by_shard, send_partial_buckets).groupBy("receiver"),
        aggregate_buckets,
    )
    return cogroup_with_blocks(
        by_shard, totals, build_assignments, _BUCKET_ASSIGNMENT_SCHEMA
    )


def _merge_partial_buckets(partials: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the merged buckets sorted by path, and the bucket index of each partial aggregate."""
    order = stable_argsort(partials["head"])
    order = order[stable_argsort(partials["path"][order])]
    groups = RaggedArray.of_lengths(order, runs(partials["path"][order])[1])
    buckets = partials.take(order[groups.starts])
    bucket_indices = np.empty_like(order)
    buckets["size"] = groups.sums(partials["size"][order])
    bucket_indices[order] = groups.row_numbers()
    return buckets, bucket_indices


def _compare_leaf_buckets(
    leaves: DataFrame, sketches: DataFrame, plan: SearchPlan
) -> DataFrame:
    """Deduplicate leaf buckets across runs and compare their members by brute force."""
    members = (
        leaves.groupBy("path")
        .agg(sort_array(collect_list("node")).alias("nodes"))
        .groupBy("nodes")
        .agg(F.min("path").alias("path"))
        .select("path", explode("nodes").alias("node"))
    )
    lowest_bytes = sketches.select(
        "node", substring("sketch", 1, SKETCH_SIZE).alias("tokens")
    )
    return (
        members.join(lowest_bytes, "node")
        .groupBy("path")
        .agg(collect_list(struct("node", "tokens")).alias("members"))
        .select("members")
        .mapInArrow(
            partial(_compare_all_pairs, min_agreement=plan.min_agreement),
            "a long, b long",
        )
    )


def _extend_paths(nodes: pa.Table, threshold: float) -> np.ndarray:
    """Extend paths by ``_STRIDE`` splits and return a singleton bucket per node and new path."""
    extra_branch_prob, num_branches = math.modf(1 / threshold)
    planes = RaggedArray.of_bytes(nodes["sketch"]).values.reshape(-1, 4, SKETCH_SIZE)
    tokens = np.ascontiguousarray(planes.transpose(0, 2, 1)).view("<u4")[:, :, 0]
    bits = np.packbits(planes[:, 0, :64] & 1, axis=1).view(np.uint64)[:, 0]
    current_paths = nodes["paths"].combine_chunks()
    paths = current_paths.flatten().to_numpy().view(np.uint64)
    rows = np.repeat(np.arange(len(nodes)), current_paths.value_lengths())
    for _ in range(_STRIDE):
        paths = mix64(paths + GOLDEN_RATIO_64)
        fanout = int(num_branches) + (paths < extra_branch_prob * 2.0**64)
        rows = np.repeat(rows, fanout)
        paths = mix64(
            np.repeat(paths, fanout) + concat_ranges(0, fanout).view(np.uint64)
        )
        paths = mix64(paths ^ tokens[rows, paths % SKETCH_SIZE])
    buckets = np.ones(len(paths), _BUCKET_DTYPE)
    buckets["path"], buckets["head"], buckets["bits"] = (
        paths,
        nodes["node"].to_numpy()[rows],
        bits[rows],
    )
    return buckets


def _compare_all_pairs(
    batches: Iterator[pa.RecordBatch], min_agreement: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy().astype(np.int64)
        for chunk in slices_by_weight(sizes**2, 1 << 15):
            members = batch["members"][chunk].flatten()
            nodes = members.field("node").to_numpy()
            tokens = RaggedArray.of_bytes(members.field("tokens")).values.reshape(
                -1, SKETCH_SIZE
            )
            offsets = concat_ranges(0, sizes[chunk])
            indices = np.arange(len(nodes))
            left = concat_ranges(indices - offsets, offsets)
            right = np.repeat(indices, offsets)
            agreements = np.bitwise_count(
                (tokens[left] == tokens[right]).view(np.uint64)
            ).sum(axis=1)
            is_similar = agreements >= min_agreement
            roots = find_component_roots(
                left[is_similar], right[is_similar], len(nodes)
            )
            non_root = roots != indices
            yield pa.record_batch({"a": nodes[non_root], "b": nodes[roots[non_root]]})
