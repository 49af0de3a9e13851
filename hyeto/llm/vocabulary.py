"""Build a corpus vocabulary with word counts, and encode documents as sequences of word ids.

Texts are split on ASCII whitespace, with ASCII letters lower-cased and an end-of-text token
appended. Tokens are identified by 64-bit hashes. The vocabulary grows with the corpus, so it is
never collected on one machine: it is hash-partitioned into buckets, and each document shard looks
up its distinct words in those buckets.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from hyeto.llm.arrays import RaggedArray, runs, stable_argsort, iter_partial_counts
from hyeto.llm.scratch import materialise
from hyeto.llm.shards import (
    BLOCK_SCHEMA,
    group_by_shard,
    apply_per_group,
    serialise_block,
    receive_records,
    gather_replies,
    send_records,
    deserialise_blocks,
    cogroup_with_blocks,
)
from hyeto.llm.texts import iter_text_slices, word_hashes

BEGIN, UNKNOWN, _FIRST_WORD = range(3)
_END_HASH = 0

_COUNT_DTYPE = np.dtype([("hash", np.uint64), ("count", np.int64)])
_ENTRY_DTYPE = np.dtype([*_COUNT_DTYPE.descr, ("id", np.int64)])
_REPLY_DTYPE = np.dtype([("count", np.int64), ("id", np.int64)])

_BUCKET_SCHEMA = f"{BLOCK_SCHEMA}, words long, tokens long"
DOC_STATS_SCHEMA = "doc_id long, n_tokens long, n_known long, base_score double"
_ENCODED_SHARD_SCHEMA = f"shard int, ids binary, codes binary, marks binary, docs array<struct<{DOC_STATS_SCHEMA}>>"


@dataclass(frozen=True)
class Vocabulary:
    """A stored vocabulary, with its number of ``buckets``, distinct ``words`` and ``tokens``."""

    path: str
    buckets: int
    words: int
    tokens: int
    id_limit: int

    @property
    def unseen_probability(self) -> float:
        """The add-one smoothed probability of an unseen word, treating all such words as one."""
        return 1 / (self.tokens + self.words + 1)

    def encode(self, docs: DataFrame, num_shards: int, flag: Column) -> DataFrame:
        """Encode ``docs`` as one ``EncodedShard`` row per shard, with per-document statistics."""
        sharded = group_by_shard(
            docs.withColumn("mark", coalesce(flag, lit(False))), num_shards, "mark"
        )
        buckets = (
            docs.sparkSession.read.schema(_BUCKET_SCHEMA)
            .parquet(self.path)
            .groupBy("receiver")
        )
        replies = cogroup_with_blocks(
            buckets, apply_per_group(sharded, self._ask), _look_up_words
        )
        return cogroup_with_blocks(
            sharded, replies, self._encoded, _ENCODED_SHARD_SCHEMA
        )

    def _ask(self, shard: pa.Table) -> pa.Table:
        hashes = np.sort(_hash_tokens(shard["text"]).values)
        unique_hashes = hashes[runs(hashes)[0]]
        return send_records(
            unique_hashes, unique_hashes % self.buckets, shard["shard"][0].as_py()
        )

    def _encoded(self, shard: pa.Table, blocks: pa.Table) -> pa.Table:
        tokens = _hash_tokens(shard["text"])
        encoded = pa.array(tokens.values).dictionary_encode()
        unique_hashes = encoded.dictionary.to_numpy()
        codes = encoded.indices.to_numpy()
        order = stable_argsort(unique_hashes)
        entries = np.empty(len(unique_hashes), _REPLY_DTYPE)
        entries[order] = gather_replies(
            blocks, _REPLY_DTYPE, unique_hashes[order] % self.buckets
        )
        log_probs = np.log10((entries["count"] + 1) * self.unseen_probability)
        doc_stats = {
            "doc_id": shard["doc_id"].combine_chunks(),
            "n_tokens": tokens.lengths,
            "n_known": tokens.sums((entries["count"] > 0)[codes]),
            "base_score": tokens.sums(log_probs[codes]),
        }
        docs = pa.ListArray.from_arrays(
            [0, len(shard)], pa.record_batch(doc_stats).to_struct_array()
        )
        ids, ranks = np.unique(np.append(entries["id"], BEGIN), return_inverse=True)
        flags = shard["mark"].to_numpy()
        arrays = {"ids": ids, "codes": ranks.astype(np.uint32)[codes], "marks": flags}
        serialised = {
            name: [serialise_block(values)] for name, values in arrays.items()
        }
        return pa.table({"shard": shard["shard"][:1], **serialised, "docs": docs})


class EncodedShard:
    """A shard's documents as ``codes`` indexing its sorted ``ids``, each prefixed by ``BEGIN``."""

    def __init__(self, row: pa.Table | pa.RecordBatch):
        def read_array(column: str, dtype: type) -> np.ndarray:
            return deserialise_blocks([row[column][0].as_py()], dtype).values

        self.number = row["shard"][0].as_py()
        self.figures = row["docs"][0].values
        self.ids = read_array("ids", np.int64)
        self.marks = read_array("marks", bool)
        tokens = RaggedArray.of_lengths(
            read_array("codes", np.uint32), self.figures.field("n_tokens")
        )
        prefixed_codes = np.insert(tokens.values, tokens.starts, BEGIN)
        self.codes = RaggedArray.of_lengths(prefixed_codes, tokens.lengths + 1)


def build_vocabulary(docs: DataFrame, path: str, buckets: int) -> Vocabulary:
    """Count all tokens in the ``text`` column and write the vocabulary to a new path."""
    texts = docs.select(col("text").cast("string"))
    counts = texts.mapInArrow(partial(_send_counts, buckets=buckets), BLOCK_SCHEMA)
    vocab_df = apply_per_group(
        counts.groupBy("receiver"),
        partial(_assign_word_ids, buckets=buckets),
        _BUCKET_SCHEMA,
    )
    sizes = (
        materialise(vocab_df, path)
        .agg(F.sum("words"), F.sum("tokens"), F.max("words"))
        .first()
    )
    num_words, num_tokens, max_bucket_size = (size or 0 for size in sizes)
    return Vocabulary(
        path, buckets, num_words, num_tokens, _FIRST_WORD + buckets * max_bucket_size
    )


def _hash_tokens(texts: pa.Array | pa.ChunkedArray) -> RaggedArray:
    chunks = [word_hashes(texts[text_slice]) for text_slice in iter_text_slices(texts)]
    return RaggedArray.of_lengths(
        np.concatenate(
            [np.insert(words.values, words.offsets[1:], _END_HASH) for words in chunks]
        ),
        np.concatenate([words.lengths + 1 for words in chunks]),
    )


def _send_counts(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    text_arrays = (batch["text"] for batch in batches)
    hashes = (
        _hash_tokens(texts[text_slice]).values
        for texts in text_arrays
        for text_slice in iter_text_slices(texts)
    )
    for unique_hashes, counts in iter_partial_counts(hashes):
        records = np.rec.fromarrays([unique_hashes, counts], _COUNT_DTYPE)
        yield from send_records(
            np.asarray(records), unique_hashes % buckets, 0
        ).to_batches()


def _assign_word_ids(blocks: pa.Table, buckets: int) -> pa.Table:
    """Build a bucket's entries. Ids interleave across buckets, so frequent words get small ids."""
    partial_counts = receive_records(blocks, _COUNT_DTYPE)[0]
    bucket = blocks["receiver"][0].as_py()
    hashes, word_indices = np.unique(partial_counts["hash"], return_inverse=True)
    entries = np.zeros(len(hashes), _ENTRY_DTYPE)
    entries["hash"] = hashes
    np.add.at(entries["count"], word_indices, partial_counts["count"])
    frequency_order = np.argsort(-entries["count"], kind="stable")
    entries["id"][frequency_order] = (
        _FIRST_WORD + bucket + buckets * np.arange(len(entries))
    )
    return (
        send_records(entries, np.full(len(entries), bucket), bucket)
        .append_column("words", [[len(entries)]])
        .append_column("tokens", [[int(entries["count"].sum())]])
    )


def _look_up_words(bucket: pa.Table, blocks: pa.Table) -> pa.Table:
    entries, (query_hashes, senders) = receive_records(bucket, _ENTRY_DTYPE)[
        0
    ], receive_records(blocks, np.uint64)
    replies = np.zeros(len(query_hashes), _REPLY_DTYPE)
    replies["id"] = UNKNOWN
    if len(entries):
        candidates = entries.take(
            np.searchsorted(entries["hash"], query_hashes), mode="clip"
        )
        is_known = candidates["hash"] == query_hashes
        replies[is_known] = candidates[list(_REPLY_DTYPE.names)][is_known]
    return send_records(
        replies, senders, (blocks if len(blocks) else bucket)["receiver"][0].as_py()
    )
