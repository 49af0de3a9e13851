"""Exact top-k inner product search using a table of precomputed pivot distances.

By the triangle inequality, the distance between two vectors is at least the difference of their
distances to any pivot. The largest such difference, together with the two norms, gives an upper
bound on their inner product. A query scores candidates in descending order of this bound and stops
once no remaining bound reaches its k-th best score (Micó, Oncina and Vidal, 1994). Pruning is most
effective on data of low intrinsic dimension, but the result is always exact.

Queries and candidates are hash-partitioned into blocks. Each task searches one candidate block for
one query block and emits only the local top k per query.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    xxhash64,
)

from hyeto.llm.arrays import RaggedArray
from hyeto.llm.corpus import load
from hyeto.llm.scratch import ScratchSpace, materialise_result

BEST_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
"""

# Relative tolerance used to loosen the bounds, well above any floating-point rounding error.
_TOLERANCE = 1e-9


def quantise(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and ``vector``, computed element-wise as ``floor(scale * embedding)``.

    Rows are dropped if their id or embedding is null, if a component is null or not finite, or
    if their inner products could overflow a long. Other columns are ignored.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm_bound = aggregate(
        scaled, lit(0.0), lambda acc, x: acc + F.pow(F.abs(x) + 1, 2)
    )
    valid_df = embeddings.where(
        col("vec_id").isNotNull() & (squared_norm_bound < 2.0**63)
    )
    vector = transform(scaled, lambda x: floor(x))
    return valid_df.select(col("vec_id").cast("long"), vector.alias("vector"))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    num_pivots: int = 32,
    pivot_sample_size: int = 2048,
    block_rows: int = 8192,
) -> DataFrame:
    """Return the top ``k`` candidates for each query: query_id, rank, vec_id and score.

    Both inputs must come from ``quantise``. A candidate with the query's own id is excluded, and
    all others are returned if there are fewer than ``k``. Ties go to the smaller id. Inputs are
    deduplicated by id, keeping the maximum vector. Short and empty vectors are zero-padded. An
    empty input returns no rows. Pivots are selected from ``pivot_sample_size`` candidates and
    affect only performance.
    """
    spark = candidates.sparkSession
    with ScratchSpace(spark, "pivots") as scratch:
        queries, candidates = (
            scratch.keep(df.groupBy("vec_id").agg(F.max("vector").alias("vector")))
            for df in (queries, candidates)
        )
        shapes = [
            df.agg(
                count("*").alias("rows"), F.max(size("vector")).alias("width")
            ).first()
            for df in (queries, candidates)
        ]
        width = max(shape.width or 1 for shape in shapes)
        num_query_blocks, num_candidate_blocks = (
            math.ceil(s.rows / block_rows) or 1 for s in shapes
        )
        num_query_blocks = max(
            num_query_blocks,
            spark.sparkContext.defaultParallelism // num_candidate_blocks,
        )

        sample = (
            candidates.orderBy(xxhash64("vec_id")).limit(pivot_sample_size).toArrow()
        )
        pivots = _select_farthest_pivots(
            _to_matrix(sample["vector"], width), num_pivots
        )
        queries, candidates = (
            scratch.keep(
                df.withColumn("distances", _pivot_distances(col("vector"), pivots))
            )
            for df in (queries, candidates)
        )
        block_keys = ["query_block", "candidate_block"]
        replicated_queries = _replicate_to_block_pairs(
            queries,
            block_keys[0],
            num_query_blocks,
            block_keys[1],
            num_candidate_blocks,
        )
        replicated_candidates = _replicate_to_block_pairs(
            candidates,
            block_keys[1],
            num_candidate_blocks,
            block_keys[0],
            num_query_blocks,
        )
        local_top_k_df = (
            replicated_queries.groupBy(*block_keys)
            .cogroup(replicated_candidates.groupBy(*block_keys))
            .applyInArrow(
                lambda left, right: _search_block(left, right, k, width),
                "query_id long, vec_id long, score long",
            )
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        ranked_df = local_top_k_df.withColumn("rank", row_number().over(rank_window))
        top_k_df = ranked_df.where(col("rank") <= k).select(
            "query_id", "rank", "vec_id", "score"
        )
        return materialise_result(top_k_df, "neighbours")


def best_matching_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by integer inner product for each vec_id divisible by 50."""
    vectors_df = quantise(load(spark, data_dir, "embeddings"))
    return top_inner_products(
        vectors_df.where(col("vec_id") % 50 == 0), vectors_df, k=5
    )


class PivotTable:
    """A block of vectors and their pivot distance matrix, which has one row per pivot."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray):
        self.ids = ids
        self.vectors = vectors
        self.distances = np.ascontiguousarray(distances)
        self.squares = np.square(vectors, dtype=float).sum(axis=1)
        self.evaluations = 0
        self._reach = distances.max()

    def search(
        self, query_id: int, vector: np.ndarray, distances: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` ids and scores for a query vector, given its pivot ``distances``."""
        distance_bounds = np.zeros(len(self.ids))
        for candidate_distances, query_distance in zip(self.distances, distances):
            np.maximum(
                distance_bounds,
                np.abs(candidate_distances - query_distance),
                out=distance_bounds,
            )
        distance_bounds = np.maximum(
            distance_bounds - _TOLERANCE * (self._reach + distances.max()), 0
        )
        squared_norm_sums = self.squares + np.square(vector, dtype=float).sum()
        score_bounds = ((1 + _TOLERANCE) * squared_norm_sums - distance_bounds**2) / 2

        pending = np.argsort(-score_bounds)
        pending = pending[self.ids[pending] != query_id]
        ids = scores = np.zeros(0, np.int64)
        threshold = np.iinfo(np.int64).min
        batch_size = 4 * k
        while len(pending) and score_bounds[pending[0]] >= threshold:
            rows = pending[:batch_size]
            pending = pending[batch_size:]
            rows = rows[score_bounds[rows] >= threshold]
            products = self.vectors.take(rows, axis=0) @ vector
            meets_threshold = products >= threshold
            ids = np.append(ids, self.ids[rows[meets_threshold]])
            scores = np.append(scores, products[meets_threshold])
            top_k = np.lexsort((ids, -scores))[:k]
            ids = ids[top_k]
            scores = scores[top_k]
            batch_size = 2 * batch_size
            threshold = scores[-1] if len(top_k) == k else threshold
            self.evaluations += len(rows)
        return ids, scores


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    value_mask = np.arange(width) < np.asarray(pc.list_value_length(vectors))[:, None]
    matrix = np.zeros(value_mask.shape, np.int64)
    matrix[value_mask] = pc.list_flatten(vectors)
    return matrix


def _select_farthest_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal, starting with the origin."""
    pivots = [np.zeros(sample.shape[1])]
    min_distances = np.full(len(sample), np.inf)
    for _ in range(min(num_pivots - 1, len(sample))):
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - pivots[-1], axis=1)
        )
        pivots.append(sample[min_distances.argmax()].astype(float))
    return np.array(pivots)


def _pivot_distances(vector: Column, pivots: np.ndarray) -> Column:
    @arrow_udf("binary")
    def pivot_distances(vectors: pa.Array) -> pa.Array:
        matrix = _to_matrix(vectors, pivots.shape[1])
        row_norms = partial(np.linalg.norm, axis=1)
        distances = np.stack([row_norms(matrix - pivot) for pivot in pivots], axis=1)
        return RaggedArray.of_lengths(
            distances.ravel(), np.full(len(distances), len(pivots))
        ).to_binary()

    return pivot_distances(vector)


def _replicate_to_block_pairs(
    df: DataFrame,
    block_col: str,
    num_blocks: int,
    other_block_col: str,
    num_other_blocks: int,
) -> DataFrame:
    """Hash each row to a block and replicate it for every block on the other side."""
    other_block_ids = explode(sequence(lit(0), lit(num_other_blocks - 1)))
    block_id = pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int")
    # Block pairs are compute-heavy for their size, so their partitions must not be coalesced.
    return (
        df.withColumn(block_col, block_id)
        .withColumn(other_block_col, other_block_ids)
        .repartition(
            2 * num_blocks * num_other_blocks, "query_block", "candidate_block"
        )
    )


def _build_pivot_table(block: pa.Table, width: int) -> PivotTable:
    distances = (
        RaggedArray.of_bytes(block["distances"])
        .values.view(float)
        .reshape(len(block), -1)
    )
    return PivotTable(
        block["vec_id"].to_numpy(), _to_matrix(block["vector"], width), distances.T
    )


def _search_block(
    queries: pa.Table, candidates: pa.Table, k: int, width: int
) -> pa.Table:
    results = [np.zeros((3, 0), np.int64)]
    if len(queries) and len(candidates) and k > 0:
        query_table = _build_pivot_table(queries, width)
        candidate_table = _build_pivot_table(candidates, width)
        for query_id, vector, distances in zip(
            query_table.ids, query_table.vectors, query_table.distances.T
        ):
            ids, scores = candidate_table.search(query_id, vector, distances, k)
            results.append(np.stack([np.full(len(ids), query_id), ids, scores]))
    return pa.table(
        list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
    )
