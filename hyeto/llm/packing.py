"""Pack documents into training sequences of several allowed lengths using best-fit decreasing.

A document is split into chunks only if it exceeds the maximum sequence length. Chunks are placed
longest first, each in the open sequence with the tightest fit, regardless of capacity. If none has
room, a new sequence is opened with the lowest cost per token among the lengths that fit the chunk.
Finally, every sequence is shrunk to the cheapest length that fits its contents.

Chunks are hash-partitioned into groups that are packed independently. Each group has the length
distribution of the corpus, so the overhead is about one partially filled sequence per group. Only
lengths are shuffled to plan the packing.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from hyeto.llm.corpus import load
from hyeto.llm.scratch import materialise_result
from hyeto.llm.texts import decode_texts, iter_text_slices
from hyeto.llm.tokenizer import Tokenizer

_PLACEMENT_SCHEMA = (
    "doc_id long, start long, n_tokens int, sequence_id long, offset int, capacity int"
)


def training_costs(
    lengths: Iterable[int] = (512, 1024, 2048, 4096),
    overhead: int = 128,
    model_width: int = 4096,
) -> dict[int, float]:
    """Return each sequence length's cost in tokens: fixed overhead, length and attention cost."""
    return {
        length: overhead + length * (1 + length / (6 * model_width))
        for length in lengths
    }


def count_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return doc_id and ``n_tokens`` per row, counting end-of-text (1 for null or empty text)."""

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, tokens in _tokenise_batches(batches, tokenizer):
            yield pa.record_batch(
                {"doc_id": doc_ids, "n_tokens": [len(row) for row in tokens]}
            )

    return _select_texts(docs).mapInArrow(
        count_batch_tokens, "doc_id long, n_tokens long"
    )


def plan_packing(
    lengths_df: DataFrame,
    costs: Mapping[int, float] | None = None,
    group_pieces: int = 4096,
) -> DataFrame:
    """Assign every token in ``lengths_df`` (doc_id, n_tokens) to exactly one sequence position.

    ``costs`` maps sequence length to cost. Each output row places ``n_tokens`` of a document,
    beginning at token ``start``, at ``offset`` in sequence ``sequence_id`` of length ``capacity``.
    Equal-sized chunks are placed in id order, and ties between sequences go to the one opened
    first. Duplicate rows are placed separately, and null ids are placed normally. Rows with a null
    or zero length are skipped. Other columns are ignored, and empty input returns no rows.
    """
    costs = dict(training_costs() if costs is None else costs)
    if not costs or min(costs) < 1:
        raise ValueError("there must be sequence lengths, and they must be positive")
    lengths_df = lengths_df.select(
        col("doc_id").cast("long"), col("n_tokens").cast("long")
    )
    chunk_starts = explode(sequence(lit(0), col("n_tokens") - 1, lit(max(costs))))
    chunk_size = least(col("n_tokens") - col("start"), lit(max(costs))).cast("int")
    indexed_df = lengths_df.withColumn("row", monotonically_increasing_id())
    chunks_df = (
        materialise_result(indexed_df, "lengths")
        .where(col("n_tokens") > 0)
        .withColumn("start", chunk_starts)
        .withColumn("n_tokens", chunk_size)
    )
    num_groups = max(1, math.ceil(chunks_df.count() / group_pieces))
    group_id = pmod(xxhash64(coalesce("doc_id", "row"), "start"), lit(num_groups))
    return (
        chunks_df.select("doc_id", "start", "n_tokens", group_id.alias("group"))
        .groupBy("group")
        .applyInArrow(lambda chunks: _pack_group(chunks, costs), _PLACEMENT_SCHEMA)
    )


def build_sequences(
    docs: DataFrame, placements_df: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Build the planned sequences: sequence_id, capacity, unpadded tokens, doc_ids and offsets.

    Documents are deduplicated by doc_id; rows that share an id are assumed to be identical.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, tokens in _tokenise_batches(batches, tokenizer):
            yield pa.record_batch(
                {"doc_id": doc_ids, "tokens": pa.array(tokens, pa.list_(pa.int32()))}
            )

    texts_df = _select_texts(docs).dropDuplicates(["doc_id"])
    encoded_df = texts_df.mapInArrow(
        encode_batches, "doc_id long, tokens array<int>"
    ).toDF("id", "tokens")
    tokens = F.slice("tokens", (col("start") + 1).cast("int"), "n_tokens").alias(
        "tokens"
    )
    return (
        placements_df.join(encoded_df, col("doc_id").eqNullSafe(col("id")))
        .groupBy("sequence_id", "capacity")
        .agg(
            sort_array(collect_list(struct("offset", "doc_id", tokens))).alias("pieces")
        )
        .select(
            "sequence_id",
            "capacity",
            flatten("pieces.tokens").alias("tokens"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of every document chunk in sequences of 512 to 4,096 tokens."""
    return plan_packing(
        count_tokens(load(spark, data_dir, "documents"), Tokenizer.from_file())
    )


def best_fit_decreasing(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Return each item's bin and offset, and each bin's capacity. ``sizes`` must be descending."""
    by_unit_cost = sorted(
        costs, key=lambda capacity: (costs[capacity] / capacity, -capacity)
    )
    by_cost = sorted(costs, key=lambda capacity: (costs[capacity], capacity))
    open_bins = []
    bin_loads = []
    bin_ids = []
    offsets = []
    for size in sizes:
        best_fit_index = bisect_left(open_bins, (size, 0))
        if best_fit_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_index)
        else:
            free_space = _first_fitting_capacity(by_unit_cost, size)
            bin_id = len(bin_loads)
            bin_loads.append(0)
        bin_ids.append(bin_id)
        offsets.append(bin_loads[bin_id])
        bin_loads[bin_id] += size
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    return (
        bin_ids,
        offsets,
        [_first_fitting_capacity(by_cost, bin_load) for bin_load in bin_loads],
    )


def _first_fitting_capacity(capacities: Sequence[int], size: int) -> int:
    return next(capacity for capacity in capacities if capacity >= size)


def _pack_group(chunks: pa.Table, costs: Mapping[int, float]) -> pa.Table:
    sort_keys = [
        ("n_tokens", "descending"),
        ("doc_id", "ascending"),
        ("start", "ascending"),
    ]
    chunks = chunks.sort_by(sort_keys)
    bin_ids, offsets, capacities = best_fit_decreasing(
        chunks["n_tokens"].to_pylist(), costs
    )
    return (
        chunks.drop_columns("group")
        .append_column("sequence_id", [chunks["group"].to_numpy() << 32 | bin_ids])
        .append_column("offset", [np.array(offsets, np.int32)])
        .append_column("capacity", [np.array(capacities, np.int32)[bin_ids]])
    )


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))


def _tokenise_batches(
    batches: Iterator[pa.RecordBatch], tokenizer: Tokenizer
) -> Iterator[tuple[pa.Array, list[list[int]]]]:
    encode = None
    for batch in batches:
        encode = encode or tokenizer.encoder()
        for row_slice in iter_text_slices(batch["text"], 1 << 20):
            yield batch["doc_id"][row_slice], [
                encode(text) for text in decode_texts(batch["text"][row_slice])
            ]
