import random

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from hyeto.llm.decontamination import (
    find_benchmark_leaks,
    contaminated_documents,
    drop_contaminated,
    iter_edit_distances,
)
from tests.llm.helpers import (
    create_documents_df,
    generate_text,
    read_table_rows,
    create_df,
    collect_sorted_rows,
)


def reference_substring_edit_distance(pattern, text):
    """Compute the minimum substring edit distance at each end position by dynamic programming."""
    chars = np.array(list(text), "U1")
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for char in pattern:
        row = np.append(row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (chars != char)))
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[1:].tolist()


def normalise_text(text):
    return " ".join(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()))


def create_benchmark_df(spark, rows):
    return create_df(spark, rows, item_id=pa.int64(), text=pa.string())


@settings(deadline=None)
@given(st.text("abc", min_size=1, max_size=150), st.text("abc", max_size=100))
def test_bit_parallel_edit_distances_match_reference(pattern, text):
    match_masks = [
        sum((char == text_char) << n for n, char in enumerate(pattern))
        for text_char in text
    ]
    assert list(
        iter_edit_distances(match_masks, len(pattern))
    ) == reference_substring_edit_distance(pattern, text)
    if len(pattern) <= 64:
        array_args = np.array(match_masks, np.uint64)[:, None], np.array(
            [len(pattern)], np.uint64
        )
        assert [
            distances[0] for distances in iter_edit_distances(*array_args)
        ] == reference_substring_edit_distance(pattern, text)


def apply_random_edits(text, num_edits, rng):
    for _ in range(num_edits):
        position = rng.randrange(len(text))
        inserted, num_deleted = rng.choice([("", 1), ("z", 0), ("z", 1)])
        text = text[:position] + inserted + text[position + num_deleted :]
    return text


def test_items_match_iff_within_max_edit_distance(spark):
    rng = random.Random(1)
    items = [
        (n, generate_text(n, 4 + 3 * n, rng.choice(["north", "east"])))
        for n in range(8)
    ]
    texts = [
        f"{generate_text(num_edits, 9)} {apply_random_edits(item, num_edits, rng)}, {generate_text(-num_edits, 9)}"
        for _, item in items
        for num_edits in range(len(item) // 10 + 6)
    ]
    texts += [
        None,
        "",
        items[3][1].upper().replace(" ", "!! "),
        items[4][1][2:-2],
        "ab " * 900,
    ]
    texts += [
        f"{generate_text(50, 8000)} {items[5][1]}",
        items[6][1][:60],
        items[6][1][60:],
    ]
    items += [(20, None), (21, ""), (22, "ka"), (23, "ab " * 30), items[0]]
    rows = [*enumerate(texts), (0, texts[0])]

    leaks = find_benchmark_leaks(
        col("text"), create_benchmark_df(spark, items), block_chars=500
    )
    actual = create_documents_df(spark, rows).select("doc_id", leaks).collect()
    valid_items = sorted(
        {
            (item_id, normalise_text(item))
            for item_id, item in items
            if len(normalise_text(item)) >= 20
        }
    )
    assert len(actual) == len(rows) and sum(bool(leaks) for _, leaks in actual) > 60
    for doc_id, leaks in actual:
        text = f" {normalise_text(texts[doc_id])} "
        best_matches = [
            (
                item_id,
                min(reference_substring_edit_distance(item, text)),
                len(item) // 10,
            )
            for item_id, item in valid_items
        ]
        assert leaks == [
            (item_id, distance)
            for item_id, distance, max_edits in best_matches
            if distance <= max_edits
        ]


def test_drop_contaminated_preserves_columns_and_handles_empty_tables(spark):
    docs = create_documents_df(spark, [(1, generate_text(1, 20)), (2, None)])
    benchmark = create_benchmark_df(spark, [(1, generate_text(1, 10))])
    assert (
        collect_sorted_rows(drop_contaminated(docs, benchmark))
        == collect_sorted_rows(docs)[1:]
    )
    for invalid_items in ([], [(1, "!?")]):
        assert collect_sorted_rows(
            drop_contaminated(docs, create_benchmark_df(spark, invalid_items))
        ) == collect_sorted_rows(docs)
    assert (
        collect_sorted_rows(
            drop_contaminated(create_documents_df(spark, []), benchmark)
        )
        == []
    )


def test_sample_leaks_match_substring_search(spark, sample_dir):
    items = [
        (item["item_id"], normalise_text(item["text"]))
        for item in read_table_rows(sample_dir, "benchmark")
    ]
    texts = {
        doc["doc_id"]: normalise_text(doc["text"])
        for doc in read_table_rows(sample_dir, "documents")
    }
    actual = collect_sorted_rows(contaminated_documents(spark, sample_dir))
    assert len(actual) == len(texts) and any(row[1] for row in actual)
    for doc_id, contaminated, item_ids, _ in actual:
        assert item_ids == [item_id for item_id, item in items if item in texts[doc_id]]
        assert contaminated == bool(item_ids)
