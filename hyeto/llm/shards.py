"""Shuffling many small records as compressed blocks.

A corpus averages one word per six bytes, so a Spark row per word would be several times the size
of the text. Instead, documents are partitioned into task-sized shards, and all records from one
shard to one receiver are packed into a single row. Replies preserve request order, so they need
no join keys.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, xxhash64

from hyeto.llm.arrays import RaggedArray, runs

BLOCK_SCHEMA = "receiver int, sender int, block binary"

# A task needs about fifty times this much memory. Larger shards make larger, cheaper blocks.
SHARD_BYTES = 8 << 20
_ROW_BYTES = 64


def shard_count(docs: DataFrame, shard_bytes: int) -> int:
    row_bytes = coalesce(octet_length("text"), lit(0)) + _ROW_BYTES
    total_bytes = docs.agg(F.sum(row_bytes)).first()[0] or 0
    return max(
        math.ceil(total_bytes / shard_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )


def group_by_shard(docs: DataFrame, num_shards: int, *extra_cols: str) -> GroupedData:
    """Hash-partition documents evenly into shards, even when their text is duplicated.

    All uses of the result within a query plan share one shuffle.
    """
    df = docs.select(
        col("doc_id").cast("long"), col("text").cast("string"), *extra_cols
    )
    shard_id = pmod(xxhash64("doc_id", "text"), lit(num_shards)).cast("int")
    return df.withColumn("shard", shard_id).repartition("shard").groupBy("shard")


def apply_per_group(
    groups: GroupedData,
    func: Callable[[pa.Table], pa.Table],
    schema: str = BLOCK_SCHEMA,
) -> DataFrame:
    """Apply ``func`` to the rows of each shard or receiver."""
    return groups.applyInArrow(lambda rows: func(rows), schema)


def cogroup_with_blocks(
    groups: GroupedData,
    blocks: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str = BLOCK_SCHEMA,
) -> DataFrame:
    """Apply ``func`` to each group's rows and the blocks whose receiver matches the group key."""
    cogrouped = groups.cogroup(blocks.groupBy("receiver"))
    return cogrouped.applyInArrow(
        lambda rows, group_blocks: func(rows, group_blocks), schema
    )


def sort_shard(shard: pa.Table) -> pa.Table:
    """Sort a shard's documents so their order is deterministic across passes and retries."""
    return shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def serialise_block(records: np.ndarray) -> bytes:
    """Serialise records into one compressed block.

    Numeric fields are split into byte planes so that their unused high bytes compress away. A
    trailing ``text`` field is not transposed.
    """
    rows = _as_bytes(np.ascontiguousarray(records))
    numeric_bytes = _numeric_bytes(records.dtype)
    planes = np.ascontiguousarray(rows[:, :numeric_bytes].T)
    text = rows[:, numeric_bytes:]
    return zstandard.compress(np.concatenate([planes.ravel(), text.ravel()]), 1)


def deserialise_blocks(blocks: list[bytes], dtype: np.dtype) -> RaggedArray:
    """Deserialise blocks into a ragged array with one row of records per block."""
    dtype = np.dtype(dtype)
    counts = [zstandard.frame_content_size(block) // dtype.itemsize for block in blocks]
    records = np.empty(sum(counts), dtype)
    numeric_bytes = _numeric_bytes(dtype)
    decompressor = zstandard.ZstdDecompressor()
    rows = _as_bytes(records)
    for block, count in zip(blocks, counts):
        raw = np.frombuffer(decompressor.decompress(block), np.uint8)
        rows[:count, :numeric_bytes] = (
            raw[: count * numeric_bytes].reshape(numeric_bytes, count).T
        )
        rows[:count, numeric_bytes:] = raw[count * numeric_bytes :].reshape(
            count, dtype.itemsize - numeric_bytes
        )
        rows = rows[count:]
    return RaggedArray.of_lengths(records, counts)


def send_records(records: np.ndarray, receivers: np.ndarray, sender: int) -> pa.Table:
    """Pack records into one block per receiver, preserving input order within each block."""
    order = _receiver_order(receivers)
    starts, lengths = runs(receivers[order])
    blocks = [
        serialise_block(records.take(order[start : start + count]))
        for start, count in zip(starts, lengths)
    ]
    return pa.table(
        {
            "receiver": receivers[order[starts]].astype(np.int32),
            "sender": np.full(len(blocks), sender, np.int32),
            "block": pa.array(blocks, pa.binary()),
        }
    )


def receive_records(blocks: pa.Table, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Unpack blocks in sender order, returning the records and the sender of each."""
    blocks = blocks.sort_by("sender")
    records = deserialise_blocks(blocks["block"].to_pylist(), dtype)
    return records.values, np.repeat(blocks["sender"].to_numpy(), records.lengths)


def gather_replies(
    blocks: pa.Table, dtype: np.dtype, receivers: np.ndarray
) -> np.ndarray:
    """Return the reply to each record sent to ``receivers``, in request order."""
    replies = np.empty(len(receivers), dtype)
    replies[_receiver_order(receivers)] = receive_records(blocks, dtype)[0]
    return replies


def _receiver_order(receivers: np.ndarray) -> np.ndarray:
    downcast_ids = receivers.astype(np.min_scalar_type(receivers.max(initial=0)))
    return np.argsort(downcast_ids, kind="stable")


def _as_bytes(records: np.ndarray) -> np.ndarray:
    return records.view(np.uint8).reshape(len(records), records.dtype.itemsize)


def _numeric_bytes(dtype: np.dtype) -> int:
    return dtype.fields["text"][1] if "text" in (dtype.names or ()) else dtype.itemsize
