"""Near-duplicate detection using a Jaccard similarity self-join on word n-gram sets.

Documents with identical sets are deduplicated into one node. The Chosen Path algorithm
(``hyeto.llm.chosen_path``) builds groups of candidate nodes, and exact similarity is computed
within each group, so there are no false positives. Pairs are never materialised as rows: each task
counts the links per node and emits only enough edges to preserve its connected components.

A group too large for one task is split into tiles, which are compared pairwise. Its *core* members
are close enough to the group's consensus set that any two are guaranteed to be similar, so they
are linked without being compared.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
)

from hyeto.llm.arrays import RaggedArray, runs
from hyeto.llm.chosen_path import find_candidate_edges, plan_search, compute_sketches
from hyeto.llm.corpus import load
from hyeto.llm.scratch import ScratchSpace, materialise_result
from hyeto.llm.texts import ngram_hashes, iter_text_slices, word_hashes
from hyeto.operators.components import find_component_roots, with_component

# Minimum weight of a member, in n-grams. This also bounds the number of members per tile.
_MIN_WEIGHT = 1024
_LINKS_SCHEMA = "node long, root long, links long"


def cluster_near_duplicates(
    docs_df: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
    bucket_size: int = 128,
    tile_ngrams: int = 1 << 19,
) -> DataFrame:
    """Return each row's doc_id, cluster (``class_id``) and near-duplicate count (``n_links``).

    Two rows are linked if the Jaccard similarity of their ``width``-word n-gram sets is at least
    ``threshold``. Text is tokenised on whitespace, and ASCII letters are lower-cased. A pair
    exactly at the threshold is found with probability ``recall``, more similar pairs with higher
    probability, and exact duplicates always. Each cluster is a connected component of the links,
    identified by its minimum doc_id.

    A text with fewer than ``width`` words forms a single n-gram. Null and empty texts are never
    linked. Repeated rows count as exact duplicates, rows with a null doc_id are dropped, and other
    columns are ignored. Empty input produces an empty result.
    """
    search_plan = plan_search(threshold, recall, bucket_size)
    docs_df = docs_df.select(col("doc_id").cast("long"), col("text").cast("string"))
    docs_df = docs_df.where(col("doc_id").isNotNull())
    with ScratchSpace(docs_df.sparkSession, "similarity") as scratch:
        sketches_df = scratch.keep(
            docs_df.mapInArrow(
                partial(_sketch_batches, width=width),
                "doc_id long, fingerprint binary, weight long, sketch binary",
            )
        )
        nodes_df = scratch.keep(
            sketches_df.where(col("fingerprint").isNotNull())
            .groupBy("fingerprint", "weight", "sketch")
            .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
            .withColumn("node", monotonically_increasing_id())
        )
        edges_df = find_candidate_edges(
            nodes_df.select("node", "sketch"), search_plan, scratch
        )
        members_df = _get_group_members(
            nodes_df.drop("sketch"), edges_df, docs_df, width, scratch
        )
        tiled_df = _assign_tiles(members_df, width, threshold, tile_ngrams, scratch)
        links_df = scratch.keep(
            _compute_tile_links(tiled_df, width, threshold).unionByName(
                _compute_core_links(tiled_df)
            )
        )

        fingerprints_df = sketches_df.select("doc_id", "fingerprint")
        clustered_df = scratch.lookup(
            fingerprints_df,
            _assign_clusters(nodes_df, links_df, scratch),
            "fingerprint",
            spread="doc_id",
        )
        class_id = coalesce("class_id", "doc_id")
        n_links = coalesce("n_links", lit(0))
        result_df = clustered_df.select(
            "doc_id", class_id.alias("class_id"), n_links.alias("n_links")
        )
        return materialise_result(result_df, "classes")


def drop_near_duplicates(
    docs_df: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the minimum doc_id in each near-duplicate cluster, with all its columns.

    If several rows share that doc_id, keep the one whose text sorts last.
    """
    clusters_df = cluster_near_duplicates(docs_df, width, threshold)
    canonical_ids_df = clusters_df.where(col("doc_id") == col("class_id")).select(
        "doc_id"
    )
    rows_df = docs_df.select("doc_id", "text", struct("*").alias("row"))
    canonical_row = max_by("row", coalesce("text", lit(""))).alias("row")
    return (
        rows_df.join(canonical_ids_df, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(canonical_row)
        .select("row.*")
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count, using word 5-grams and a 0.8 threshold."""
    return cluster_near_duplicates(load(spark, data_dir, "documents"))


def _get_group_members(
    nodes_df: DataFrame,
    edges_df: DataFrame,
    docs_df: DataFrame,
    width: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the nodes in non-singleton groups with their text, ``group`` and ``group_weight``."""
    grouped_df = with_component(nodes_df, "node", edges_df, scratch).withColumnRenamed(
        "component", "group"
    )
    grouped_df = scratch.keep(grouped_df)
    group_stats_df = (
        grouped_df.groupBy("group")
        .agg(count("*").alias("size"), F.sum("weight").alias("group_weight"))
        .where(col("size") > 1)
    )
    members_df = scratch.lookup(
        grouped_df, group_stats_df.drop("size"), "group", "inner", spread="node"
    )
    members_by_doc_df = members_df.groupBy("doc_id").agg(
        collect_list(struct(*members_df.columns)).alias("all")
    )
    texts_df = docs_df.join(members_by_doc_df, "doc_id").select("text", inline("all"))

    @arrow_udf("binary")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(ngrams) for ngrams in _iter_ngram_sets(texts, width)],
            pa.binary(),
        )

    # doc_id may not be unique, so match on the fingerprint to select each node's text.
    matched_df = texts_df.where(fingerprint_udf("text") == col("fingerprint"))
    return scratch.keep(
        matched_df.drop("doc_id", "fingerprint").dropDuplicates(["node"])
    )


def _assign_tiles(
    members_df: DataFrame,
    width: int,
    threshold: float,
    tile_ngrams: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Assign each member a ``tile``. A group's first ``rim_tiles`` tiles hold non-core members."""
    small_groups_df = members_df.where(col("group_weight") <= tile_ngrams)
    small_groups_df = small_groups_df.withColumns(
        {"tile": lit(0), "rim_tiles": lit(1), "tiles": lit(1)}
    )
    large_groups_df = members_df.where(col("group_weight") > tile_ngrams)

    def count_tiles(weight: Column) -> Column:
        return ceil(weight / tile_ngrams).cast("int")

    def hash_to_tile(num_tiles: Column) -> Column:
        return pmod(F.hash("node"), greatest(num_tiles, lit(1)))

    @arrow_udf("boolean")
    def is_in_core_udf(texts: pa.Array, consensus: pa.Array) -> pa.Array:
        consensus_sets = (
            np.frombuffer(encoded.as_py() or b"", np.uint64) for encoded in consensus
        )
        core_flags = [
            _is_in_core(*pair, threshold)
            for pair in zip(_iter_ngram_sets(texts, width), consensus_sets)
        ]
        return pa.array(core_flags, pa.bool_())

    consensus_df = (
        large_groups_df.where(hash_to_tile(count_tiles(col("group_weight"))) == 0)
        .groupBy("group")
        .applyInArrow(
            lambda tile: _majority_ngrams(tile, width), "group long, consensus binary"
        )
    )
    large_groups_df = scratch.lookup(
        large_groups_df, consensus_df, "group", spread="node"
    )
    large_groups_df = scratch.keep(
        large_groups_df.withColumn("core", is_in_core_udf("text", "consensus")).drop(
            "consensus"
        )
    )
    is_core = col("core")
    rim_tiles = col("rim_tiles")
    core_tiles = col("core_tiles")
    layouts_df = large_groups_df.groupBy("group").agg(
        count_tiles(F.sum(when(~is_core, col("weight")).otherwise(0))).alias(
            "rim_tiles"
        ),
        count_tiles(F.sum(when(is_core, col("weight")).otherwise(0))).alias(
            "core_tiles"
        ),
        F.sum(when(is_core, col("copies"))).alias("core_copies"),
        F.min(when(is_core, col("node"))).alias("core_root"),
    )
    tile = when(is_core, rim_tiles + hash_to_tile(core_tiles)).otherwise(
        hash_to_tile(rim_tiles)
    )
    large_groups_df = scratch.lookup(
        large_groups_df, layouts_df, "group", "inner", spread="node"
    )
    large_groups_df = large_groups_df.withColumns(
        {"tile": tile, "tiles": rim_tiles + core_tiles}
    )
    return small_groups_df.unionByName(large_groups_df, allowMissingColumns=True)


def _compute_tile_links(tiled_df: DataFrame, width: int, threshold: float) -> DataFrame:
    """Compare each non-core (rim) tile with every tile in its group."""
    num_paired_tiles = when(col("core"), col("rim_tiles")).otherwise(col("tiles"))
    return (
        tiled_df.where(num_paired_tiles > 0)
        .withColumn("other", explode(sequence(lit(0), num_paired_tiles - 1)))
        .withColumns({"low": least("tile", "other"), "high": greatest("tile", "other")})
        .select("group", "low", "high", "tile", "node", "copies", "text")
        .groupBy("group", "low", "high")
        .applyInArrow(
            lambda members: _compare_tiles(members, width, threshold), _LINKS_SCHEMA
        )
    )


def _compute_core_links(tiled_df: DataFrame) -> DataFrame:
    link_count = col("core_copies") - col("copies")
    core_df = tiled_df.where("core")
    return core_df.select(
        "node", col("core_root").alias("root"), link_count.alias("links")
    )


def _assign_clusters(
    nodes_df: DataFrame, links_df: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return ``class_id`` and ``n_links`` for each fingerprint with at least one link."""
    link_counts_df = links_df.groupBy("node").agg(F.sum("links").alias("links"))
    n_links = col("copies") - 1 + coalesce("links", lit(0))
    linked_df = (
        scratch.lookup(nodes_df, link_counts_df, "node")
        .select("node", "fingerprint", "doc_id", n_links.alias("n_links"))
        .where(col("n_links") > 0)
    )
    edges_df = links_df.select(col("node").alias("a"), col("root").alias("b"))
    linked_df = scratch.keep(with_component(linked_df, "node", edges_df, scratch))
    cluster_ids_df = linked_df.groupBy("component").agg(
        F.min("doc_id").alias("class_id")
    )
    clustered_df = scratch.lookup(
        linked_df, cluster_ids_df, "component", "inner", spread="node"
    )
    return clustered_df.select("fingerprint", "class_id", "n_links")


def _iter_ngram_sets(
    texts: pa.Array | pa.ChunkedArray, width: int
) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct n-gram hashes of each text."""
    for chunk in iter_text_slices(texts):
        ngrams = ngram_hashes(word_hashes(texts[chunk]), width)
        for row in range(len(ngrams)):
            hashes = np.sort(ngrams.row(row))
            is_new = np.ones(len(hashes), bool)
            is_new[1:] = hashes[1:] != hashes[:-1]
            yield hashes[is_new]


def _build_ngram_sets(texts: pa.Array | pa.ChunkedArray, width: int) -> RaggedArray:
    ngram_sets = list(_iter_ngram_sets(texts, width))
    return RaggedArray.of_lengths(
        np.concatenate(ngram_sets), [len(ngrams) for ngrams in ngram_sets]
    )


def _fingerprint(ngrams: np.ndarray) -> bytes | None:
    return xxhash.xxh3_128_digest(ngrams) if len(ngrams) else None


def _sketch_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_text_slices(batch["text"], 1 << 19):
            ngram_sets = _build_ngram_sets(batch["text"][chunk], width)
            fingerprints = [
                _fingerprint(ngram_sets.row(row)) for row in range(len(ngram_sets))
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][chunk],
                    "fingerprint": pa.array(fingerprints, pa.binary()),
                    "weight": np.maximum(ngram_sets.lengths, _MIN_WEIGHT),
                    "sketch": compute_sketches(ngram_sets),
                }
            )


def _majority_ngrams(tile: pa.Table, width: int) -> pa.Table:
    """Return the consensus set: the n-grams present in more than half of a tile's members.

    Any set would give correct results; the majority set is chosen to maximise the core size.
    """
    ngrams, doc_freqs = np.unique(
        _build_ngram_sets(tile["text"], width).values, return_counts=True
    )
    consensus = ngrams[2 * doc_freqs > len(tile)].tobytes()
    return pa.table({"group": tile["group"][:1], "consensus": [consensus]})


def _is_in_core(ngrams: np.ndarray, consensus: np.ndarray, threshold: float) -> bool:
    """Return whether a set differs from the consensus by less than half the pairwise tolerance.

    The intersection of two sets includes every consensus n-gram that neither is missing, and their
    union is at most the consensus plus their extra n-grams. Any two sets that pass this check
    therefore meet the threshold.
    """
    num_shared = len(np.intersect1d(ngrams, consensus, assume_unique=True))
    num_missing = len(consensus) - num_shared
    num_extra = len(ngrams) - num_shared
    return 2 * (num_missing + threshold * num_extra) + 1e-6 < (1 - threshold) * len(
        consensus
    )


def _intersection_sizes(
    ngram_sets: RaggedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the matrix of intersection sizes between the ``left`` and ``right`` sets.

    Entries that pair a set with itself are not valid, as n-grams unique to one set are skipped.
    """
    order = np.argsort(ngram_sets.values)
    doc_freqs = runs(ngram_sets.values[order])[1]
    rows = ngram_sets.row_numbers()[order[np.repeat(doc_freqs > 1, doc_freqs)]]
    postings = RaggedArray.of_lengths(rows, doc_freqs[doc_freqs > 1])
    columns = postings.row_numbers()
    chunk_size = max(1, (1 << 22) // len(ngram_sets))
    overlaps = np.zeros((len(left), len(right)))
    for start in range(0, len(postings), chunk_size):
        end = min(start + chunk_size, len(postings))
        chunk = slice(postings.offsets[start], postings.offsets[end])
        incidence = np.zeros((len(ngram_sets), end - start), np.float32)
        incidence[rows[chunk], columns[chunk] - start] = 1
        overlaps += incidence[left] @ incidence[right].T
    return overlaps


def _compare_tiles(members: pa.Table, width: int, threshold: float) -> pa.Table:
    """Compare two tiles, or one with itself, and return each linked node's root and link count."""
    nodes, copies, tile_ids = (
        members[name].to_numpy() for name in ("node", "copies", "tile")
    )
    low_tile = members["low"][0].as_py()
    high_tile = members["high"][0].as_py()
    left = np.flatnonzero(tile_ids == low_tile)
    right = np.flatnonzero(tile_ids == high_tile)
    ngram_sets = _build_ngram_sets(members["text"], width)
    overlaps = _intersection_sizes(ngram_sets, left, right)
    sizes = ngram_sets.lengths
    is_similar = overlaps / (sizes[left, None] + sizes[right] - overlaps) >= threshold
    rows, columns = np.nonzero(
        np.triu(is_similar, 1) if low_tile == high_tile else is_similar
    )
    left, right = left[rows], right[columns]
    link_counts = np.zeros(len(nodes), np.int64)
    np.add.at(link_counts, left, copies[right])
    np.add.at(link_counts, right, copies[left])
    roots = nodes[find_component_roots(left, right, len(nodes))]
    has_links = link_counts > 0
    return pa.table(
        {
            "node": nodes[has_links],
            "root": roots[has_links],
            "links": link_counts[has_links],
        }
    )
