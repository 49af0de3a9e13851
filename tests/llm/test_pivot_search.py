import math

import numpy as np
import pyarrow as pa

from hyeto.llm.pivot_search import (
    BEST_INNER_PRODUCTS_SQL,
    PivotTable,
    best_matching_embeddings,
    quantise,
    top_inner_products,
)
from tests.llm.helpers import assert_matches_sql, create_df, collect_sorted_rows


def create_quantised_vectors_df(spark, rows):
    return quantise(
        create_df(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))
    )


def test_sample_matches_sql(spark, sample_dir):
    result_df = best_matching_embeddings(spark, sample_dir)
    assert_matches_sql(result_df, BEST_INNER_PRODUCTS_SQL, sample_dir)


def test_bounds_prune_most_candidates_without_losing_matches():
    vectors = np.random.default_rng(0).integers(-500, 500, (5000, 3))
    distances = np.linalg.norm(vectors - vectors[:16, None], axis=2)
    pivots = PivotTable(np.arange(5000), vectors, distances)
    for query_id in range(100, 150):
        scores = vectors @ vectors[query_id]
        expected = [
            row for row in np.argsort(-scores, kind="stable")[:6] if row != query_id
        ][:5]
        assert (
            pivots.search(query_id, vectors[query_id], distances[:, query_id], 5)[
                0
            ].tolist()
            == expected
        )
    assert pivots.evaluations < 0.05 * 50 * 5000


def test_ties_and_edge_case_vectors_match_brute_force_in_small_blocks(spark):
    valid_vectors = dict(
        enumerate(np.random.default_rng(1).integers(-2, 3, (90, 3)).tolist())
    )
    valid_vectors |= {
        90: [],
        91: [0.001, -0.001],
        92: [5e6, 1.0, 1.0, 1.0],
        93: [5e6, 1.0, 1.0, 1.004],
    }
    invalid_rows = [
        (94, None),
        (95, [1.0, None]),
        (96, [math.nan]),
        (97, [-math.inf]),
        (98, [1e30]),
    ]
    rows = [
        *valid_vectors.items(),
        *invalid_rows,
        (None, [9.0]),
        (0, valid_vectors[0]),
        (1, [-9.0]),
    ]
    vectors_df = create_quantised_vectors_df(spark, rows)

    def brute_force_top_k(query_id):
        quantised = {
            vec_id: [math.floor(256 * x) for x in vector]
            for vec_id, vector in valid_vectors.items()
        }
        query = quantised.pop(query_id)
        scores = {
            vec_id: sum(a * b for a, b in zip(vector, query))
            for vec_id, vector in quantised.items()
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:4]
        return [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]

    result_df = top_inner_products(vectors_df, vectors_df, 4, block_rows=32)
    assert collect_sorted_rows(result_df) == [
        row for query_id in valid_vectors for row in brute_force_top_k(query_id)
    ]


def test_few_or_no_candidates(spark):
    pair_df = create_quantised_vectors_df(spark, [(1, [1.0]), (2, [-1.0])])
    empty_df = create_quantised_vectors_df(spark, [])
    assert collect_sorted_rows(top_inner_products(pair_df, pair_df, 5)) == [
        (1, 1, 2, -65536),
        (2, 1, 1, -65536),
    ]
    assert collect_sorted_rows(top_inner_products(empty_df, empty_df, 5)) == []
