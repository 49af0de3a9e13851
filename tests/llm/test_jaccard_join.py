from collections import Counter, defaultdict
from itertools import combinations

import pytest

from hyeto.llm.chosen_path import plan_search
from hyeto.llm.jaccard_join import (
    drop_near_duplicates,
    similar_documents,
    cluster_near_duplicates,
)
from tests.llm.helpers import (
    create_documents_df,
    sort_rows,
    generate_text,
    read_table_rows,
    collect_sorted_rows,
)


def brute_force_jaccard_join(rows):
    rows = [row for row in rows if row[0] is not None]
    inverted_index, sizes = defaultdict(list), []
    for row_index, (_, text) in enumerate(rows):
        tokens = (text or "").encode().lower().split()
        ngrams = {
            tuple(tokens[n : n + 5]) for n in range(max(len(tokens) - 4, bool(tokens)))
        }
        sizes.append(len(ngrams))
        for ngram in ngrams:
            inverted_index[ngram].append(row_index)
    overlaps = Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    )
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if 5 * n >= 4 * (sizes[a] + sizes[b] - n)
    ]
    cluster_ids = [doc_id for doc_id, _ in rows]
    while unmerged_edges := [
        (a, b) for a, b in edges if cluster_ids[a] != cluster_ids[b]
    ]:
        for a, b in unmerged_edges:
            cluster_ids[a] = cluster_ids[b] = min(cluster_ids[a], cluster_ids[b])
    degrees = Counter(node for edge in edges for node in edge)
    return sort_rows(
        (doc_id, cluster_ids[n], degrees[n]) for n, (doc_id, _) in enumerate(rows)
    )


def words(start, count):
    return " ".join(f"w{n}" for n in range(start, start + count))


def make_edge_case_documents():
    """Build edge cases for near-duplicate clustering.

    Covers a dense cluster with peripheral members, a transitive chain, a shared passage, and
    pairs at the similarity threshold.
    """
    texts = [f"{words(0, 100)} tail{n}" for n in range(40)]
    texts += [
        words(0, 100).replace(f"w{n} ", "x ", 1).replace(f"w{n + 9} ", "")
        for n in range(60)
    ]
    texts += [words(1000 + 6 * n, 90) for n in range(12)]
    texts += [f"{words(2000, 40)} {generate_text(n, 12)}" for n in range(80)]
    for start in range(10_000, 30_000, 200):
        texts += [words(start, 94), words(start + 10, 94), words(start - 11, 94)]
    texts += [
        generate_text(1, 9000),
        generate_text(1, 8800),
        *[generate_text(2, 50)] * 30,
    ]
    texts += [None, None, "", " \n", "Two words", "two  WORDS", "two words more"]
    rows = [(900 - index, text) for index, text in enumerate(texts)]
    return [*rows, rows[0], (None, texts[0])]


def test_edge_cases_match_brute_force_with_small_buckets_and_tiles(
    spark, no_broadcasts
):
    rows = make_edge_case_documents()
    clusters = cluster_near_duplicates(
        create_documents_df(spark, rows), bucket_size=4, tile_ngrams=20_000
    )
    assert collect_sorted_rows(clusters) == brute_force_jaccard_join(rows)


def test_sample_matches_brute_force(spark, sample_dir):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(sample_dir, "documents")
    ]
    assert collect_sorted_rows(
        similar_documents(spark, sample_dir)
    ) == brute_force_jaccard_join(rows)


def test_keeps_one_complete_row_per_cluster(spark):
    rows = [
        (1, words(0, 50)),
        (4, None),
        (5, None),
        (1, words(0, 50)),
        (2, words(1, 50)),
    ]
    deduplicated = drop_near_duplicates(create_documents_df(spark, rows))
    assert collect_sorted_rows(deduplicated) == collect_sorted_rows(
        create_documents_df(spark, rows[:3])
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(cluster_near_duplicates(create_documents_df(spark, [])))
        == []
    )


def test_higher_recall_requires_more_runs():
    assert plan_search(0.8, 0.9).runs < plan_search(0.8, 0.999).runs
    assert plan_search(1.0, 0.999).runs == 1
    with pytest.raises(ValueError):
        plan_search(0.8, 1.0)
