import hashlib
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hyeto.llm.arrays import RaggedArray
from hyeto.llm.substring_dedup import (
    documents_without_repeats,
    remove_duplicate_substrings,
)
from hyeto.llm.suffix_array import build_suffix_arrays
from tests.llm.helpers import (
    create_documents_df,
    sort_rows,
    generate_text,
    read_table_rows,
    collect_sorted_rows,
)

REPETITIVE_BYTES = st.lists(st.sampled_from(b"\0a\xff"), max_size=60).map(bytes)


@settings(deadline=None)
@given(st.lists(REPETITIVE_BYTES | st.binary(max_size=40), max_size=8))
def test_suffix_arrays_equal_sorted_suffixes(rows):
    texts = RaggedArray.of_bytes(pa.array(rows, pa.binary()))
    suffix_arrays = build_suffix_arrays(texts)
    for i, row in enumerate(rows):
        expected = sorted(range(len(row)), key=lambda start: row[start:])
        assert (suffix_arrays.row(i) - texts.starts[i]).tolist() == expected


def brute_force_dedup(rows, window_size):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    ranks = [float("inf") if doc_id is None else doc_id for doc_id, _ in rows]
    min_rank_by_window = {}
    for rank, (_, text) in zip(ranks, texts):
        for start in range(len(text) - window_size + 1):
            window = text[start : start + window_size]
            min_rank_by_window[window] = min(min_rank_by_window.get(window, rank), rank)
    for rank, (doc_id, text) in zip(ranks, texts):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - window_size + 1):
            if min_rank_by_window[text[start : start + window_size]] < rank:
                duplicate_mask[start : start + window_size] = b"\1" * window_size
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        yield doc_id, len(text), spans, bytes(
            b for b, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


def make_edge_case_documents():
    line = generate_text(0, 14)
    long_text = generate_text(1, 15_000)
    rows = [
        (100 + n, f"{generate_text(n, 9)}\n{line}\n{generate_text(-n, 5, 'south')}")
        for n in range(2, 80)
    ]
    rows += [(300 - n, generate_text(99, 60)) for n in range(40)]
    rows += [
        (400 + n, f"#{n}" + long_text[1000 * n :][: 45 + n] + "#") for n in range(10)
    ]
    rows += [
        (1, None),
        (2, ""),
        (3, "short"),
        (4, "short"),
        (5, long_text),
        (6, long_text[7:]),
    ]
    rows += [
        (7, "a" * 500),
        (8, "a" * 49),
        (9, "b" + "a" * 50),
        (10, "ab" * 99),
        (11, "ba" * 30),
    ]
    rows += [(12, "x" * 30), (13, "y" * 30), (14, "x" * 30 + "y" * 30), (15, "\0" * 70)]
    rows += [(16, "\0" * 55), (17, "é" * 40 + "è"), (18, "é" * 41), (-5, line)]
    rows += [(19, "za" * 200_000), (21, "!" + "za" * 40 + "?")]
    rows += [(20, generate_text(5, 30, "east"))] * 2 + [
        (None, generate_text(5, 30, "east"))
    ]
    return rows


@pytest.mark.parametrize("size, shard_bytes", [(50, 20_000), (17, 1 << 20)])
def test_edge_case_documents_match_brute_force(spark, size, shard_bytes):
    rows = make_edge_case_documents()
    actual = [
        (
            row.doc_id,
            row.n_bytes,
            [tuple(span) for span in row.removed],
            bytes(row.kept),
        )
        for row in remove_duplicate_substrings(
            create_documents_df(spark, rows), size, shard_bytes
        ).collect()
    ]
    assert sort_rows(actual) == sort_rows(brute_force_dedup(rows, size))


@pytest.mark.parametrize("shard_bytes", [2_000, 1 << 20])
def test_duplicate_substrings_are_kept_only_for_lowest_doc_id(spark, shard_bytes):
    doc_id_groups = [[1, 2], [3, 3], [4, 4, 5, 5, 6], [7, None, None], range(100, 160)]
    rows = [
        (doc_id, f"{generate_text(seed, 20)} {doc_id} {generate_text(seed, 20)}")
        for seed, doc_ids in enumerate(doc_id_groups)
        for doc_id in doc_ids
    ]
    actual = remove_duplicate_substrings(
        create_documents_df(spark, rows), shard_bytes=shard_bytes
    ).collect()
    expected = [
        (doc_id, deduped_text)
        for doc_id, _, _, deduped_text in brute_force_dedup(rows, 50)
    ]
    assert sort_rows((row.doc_id, bytes(row.kept)) for row in actual) == sort_rows(
        expected
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_tables_without_text(spark, rows):
    assert collect_sorted_rows(
        remove_duplicate_substrings(create_documents_df(spark, rows))
    ) == [(n, 0, [], b"") for n, _ in rows]


def test_sample_matches_brute_force_and_is_scanned_once(spark, sample_dir):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(sample_dir, "documents")
    ]
    expected = [
        (
            doc_id,
            size,
            size - len(deduped_text),
            len(spans),
            hashlib.sha256(deduped_text).hexdigest(),
        )
        for doc_id, size, spans, deduped_text in brute_force_dedup(rows, 50)
    ]
    result_df = documents_without_repeats(spark, sample_dir)
    assert sort_rows(map(tuple, result_df.collect())) == sort_rows(expected)
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert final_plan.count("FileScan") == 1
