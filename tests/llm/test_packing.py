from collections import defaultdict

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from hyeto.llm.packing import (
    best_fit_decreasing,
    build_sequences,
    plan_packing,
    packed_documents,
    count_tokens,
)
from hyeto.llm.tokenizer import SPLIT_PATTERN, Tokenizer
from tests.llm.helpers import (
    create_documents_df,
    generate_text,
    read_table_rows,
    create_df,
    collect_sorted_rows,
)

COSTS = {8: 10.0, 16: 17.0, 32: 40.0}


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file()


@pytest.fixture(scope="module")
def encode_at_once(tokenizer):
    reference_encoding = tiktoken.Encoding(
        "plain",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    )
    eot_token = tokenizer.end_of_text
    return lambda text: [*reference_encoding.encode_ordinary(text or ""), eot_token]


@settings(deadline=None)
@given(st.lists(st.integers(1, 32), max_size=40))
def test_best_fit_matches_brute_force(sizes):
    sizes = sorted(sizes, reverse=True)
    bin_sizes = []
    bin_loads = []
    expected = []
    for size in sizes:
        free_space = [
            (capacity - used, n)
            for n, (capacity, used) in enumerate(zip(bin_sizes, bin_loads))
        ]
        _, bin_id = min(
            (fit for fit in free_space if fit[0] >= size), default=(0, len(bin_sizes))
        )
        if bin_id == len(bin_sizes):
            bin_sizes.append(16 if size <= 16 else 32)
            bin_loads.append(0)
        expected.append((bin_id, bin_loads[bin_id]))
        bin_loads[bin_id] += size
    bins, offsets, capacities = best_fit_decreasing(sizes, COSTS)
    assert list(zip(bins, offsets)) == expected
    assert capacities == [
        min(capacity for capacity in COSTS if capacity >= used) for used in bin_loads
    ]


def test_chunked_encoding_preserves_tokens_and_handles_long_words(
    tokenizer, encode_at_once
):
    text = (
        generate_text(1, 9000, "south").replace("a ", "a  \n\n ").replace("o ", "o's\n")
    )
    assert tokenizer.encoder()(text) == encode_at_once(text)
    token_by_rank = {rank: token for token, rank in tokenizer.ranks.items()}
    for text in ("é" * 50_000, " " * 50_000):
        assert (
            b"".join(map(token_by_rank.get, tokenizer.encoder()(text)[:-1]))
            == text.encode()
        )


def test_sequences_contain_every_token_exactly_once(spark, tokenizer, encode_at_once):
    rows = [(n, generate_text(n, n)) for n in range(1, 40)] + [
        (50, None),
        (51, ""),
        (None, "no id"),
    ]
    rows += [(52, generate_text(0, 3000)), rows[0]]
    docs_df = create_documents_df(spark, rows)
    placements_df = plan_packing(
        count_tokens(docs_df, tokenizer), COSTS, group_pieces=100
    )
    sequences = {
        row[0]: row
        for row in collect_sorted_rows(
            build_sequences(docs_df, placements_df, tokenizer)
        )
    }

    tokens_by_doc = defaultdict(list)
    for doc_id, _, size, sequence_id, offset, _ in collect_sorted_rows(placements_df):
        tokens_by_doc[doc_id] += sequences[sequence_id][2][offset : offset + size]
    assert tokens_by_doc == {
        row[0]: encode_at_once(row[1]) * rows.count(row) for row in rows
    }
    assert sum(len(row[2]) for row in sequences.values()) == sum(
        map(len, tokens_by_doc.values())
    )
    for _, capacity, tokens, _, _ in sequences.values():
        assert capacity == min(
            bin_size for bin_size in COSTS if bin_size >= len(tokens)
        )


def test_packing_plan_is_empty_without_tokens(spark, tokenizer):
    assert (
        collect_sorted_rows(
            plan_packing(count_tokens(create_documents_df(spark, []), tokenizer))
        )
        == []
    )
    token_counts_df = create_df(
        spark, [(1, 0), (2, None)], doc_id=pa.int64(), n_tokens=pa.int64()
    )
    assert collect_sorted_rows(plan_packing(token_counts_df)) == []


def test_sample_packing_efficiency_exceeds_98_percent(
    spark, sample_dir, encode_at_once
):
    total_tokens = sum(
        len(encode_at_once(doc["text"]))
        for doc in read_table_rows(sample_dir, "documents")
    )
    placements = collect_sorted_rows(packed_documents(spark, sample_dir))
    assert sum(row[2] for row in placements) == total_tokens
    assert total_tokens > 0.98 * sum({row[3]: row[5] for row in placements}.values())
