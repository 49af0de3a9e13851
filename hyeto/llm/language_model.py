"""Score documents with an n-gram language model stored as an Elias-Fano trie.

The model keeps every n-gram of its training texts. It is smoothed by interpolated absolute
discounting, down to add-one unigrams:

    P(w | u v) = (count(u v w) - D + D * followers(u v) * P(w | v)) / count(u v)

The trie grows with the corpus, so the sorted n-grams are range-partitioned, with the partition
boundaries stored in ``fences``. Partitions stay balanced under skew: a frequent context spans
several, and only the totals of such contexts are exchanged between them. Document shards shuffle
their distinct n-grams to the partitions, and each partition's task memory-maps its trie file and
returns the quantised probability codes. During training the n-grams carry counts, from which the
task first writes the file, so one shuffle serves both training and scoring.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, sequence, spark_partition_id

from hyeto import folders
from hyeto.files import new_file, open_file
from hyeto.llm.arrays import RaggedArray, concat_ranges, runs, stable_argsort
from hyeto.llm.corpus import in_fold, load
from hyeto.llm.ngram_trie import PROBABILITIES, TrieLevel, Trie, quantise, write_trie
from hyeto.llm.scratch import ScratchSpace, materialise_result
from hyeto.llm.shards import (
    BLOCK_SCHEMA,
    SHARD_BYTES,
    apply_per_group,
    receive_records,
    send_records,
    shard_count,
    cogroup_with_blocks,
)
from hyeto.llm.vocabulary import (
    BEGIN,
    DOC_STATS_SCHEMA,
    EncodedShard,
    Vocabulary,
    build_vocabulary,
)

UNIGRAM_SCORES_SQL = r"""
WITH texts AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                             'abcdefghijklmnopqrstuvwxyz') AS text,
           xor(list_reduce(
               flatten([[ascii(c), 0, 0, 0, 0, 0, 0, 0] FOR c IN split(doc_id::VARCHAR, '')]),
               lambda crc, byte: xor(xor(crc, byte) >> 1, (xor(crc, byte) & 1) * 3988292384),
               4294967295), 4294967295) AS crc32
    FROM documents
), tokens AS (
    SELECT doc_id, crc32 % 7 = 2 AS held_out,
           unnest(regexp_extract_all(text, '[^\x20\x09-\x0D]+') || [' ']) AS token
    FROM texts
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT sum(c)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, n
"""

_SCORES_SCHEMA = f"{DOC_STATS_SCHEMA}, score double"
_BOUNDARY_TOTALS_SCHEMA = (
    "receiver int, context array<long>, count long, followers long"
)
_SAMPLES_PER_PARTITION = 256


@dataclass(frozen=True)
class LanguageModel:
    """Metadata for a trained model whose trie and vocabulary are stored in ``folder``."""

    folder: str
    order: int
    discount: float
    vocabulary: Vocabulary
    fences: list[list[int]]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        folder = folders.qualify_path(spark, folder)
        with open_file(f"{folder}/model.json") as stream:
            metadata = json.loads(stream.read())
        vocabulary = Vocabulary(
            **metadata["vocabulary"] | {"path": f"{folder}/vocabulary"}
        )
        return cls(**metadata | {"folder": folder, "vocabulary": vocabulary})

    def score(self, docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
        """Return doc_id, n_tokens, n_known, base_score and score for each document.

        ``score`` is the log10 probability of the full text, including the end-of-text token.
        ``base_score`` is the same under add-one unigrams alone. Null or empty text is scored as
        just the end-of-text token. Duplicate rows and null ids are scored normally, other columns
        are ignored, and empty input returns no rows.
        """
        with ScratchSpace(docs.sparkSession, "scoring") as scratch:
            num_shards = shard_count(docs, shard_bytes)
            encoded_df = scratch.keep(
                self.vocabulary.encode(docs, num_shards, lit(False))
            )
            partitions = encoded_df.mapInArrow(self._send_ngrams, BLOCK_SCHEMA).groupBy(
                "receiver"
            )
            return self._scores(
                encoded_df, scratch.keep(apply_per_group(partitions, self._look_up))
            )

    def _scores(self, encoded_df: DataFrame, codes_df: DataFrame) -> DataFrame:
        scores_df = cogroup_with_blocks(
            encoded_df.groupBy("shard"), codes_df, self._interpolate, _SCORES_SCHEMA
        )
        return materialise_result(scores_df, "scores")

    def _part_path(self, partition_id: int) -> str:
        return f"{self.folder}/trie/{partition_id:07d}.bin"

    def _ngram_type(self) -> np.dtype:
        word_dtype = np.uint32 if self.vocabulary.id_limit < 1 << 32 else np.int64
        return np.dtype(
            [
                *((f"word{n}", word_dtype) for n in range(self.order)),
                ("count", np.uint32),
            ]
        )

    def _code_type(self) -> np.dtype:
        names = [
            f"{kind}{level}"
            for level in range(self.order)
            for kind in ("weight", "backoff")
        ]
        return np.dtype([(name, np.uint8) for name in names])

    def _send_ngrams(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Route each shard's distinct n-grams and their training counts to the trie partitions."""
        for shard in _iter_encoded_shards(batches):
            columns = _ngrams_at_each_token(shard.codes, self.order)
            groups = _group_rows_by_ngram(columns)
            first_rows, train_mask = groups.values[groups.starts], shard.marks.repeat(
                shard.codes.lengths
            )
            columns = [shard.ids.take(column[first_rows]) for column in columns]
            ngrams = np.empty(len(groups), self._ngram_type())
            ngrams["count"] = groups.sums(train_mask[groups.values])
            for name, column in zip(ngrams.dtype.names, columns):
                ngrams[name] = column
            offsets = [
                0,
                *(_ngram_lower_bound(columns, boundary) for boundary in self.fences),
                len(ngrams),
            ]
            partition_ids = np.arange(len(offsets) - 1, dtype=np.int32).repeat(
                np.diff(offsets)
            )
            yield from send_records(ngrams, partition_ids, shard.number).to_batches()

    def _fenced(self, ngrams: np.ndarray, partition_id: int) -> "_Counts":
        """Filter merged n-grams to nonzero counts and append the upper boundary with count 0.

        This makes a context that starts at the boundary available in this partition too, where
        unseen n-grams that sort before the boundary are looked up.
        """
        boundary = np.array(
            [(*words, 0) for words in self.fences[partition_id : partition_id + 1]],
            ngrams.dtype,
        )
        train_ngrams = ngrams.compress(ngrams["count"] > 0)
        *columns, counts = (
            np.append(train_ngrams[name], boundary[name]) for name in ngrams.dtype.names
        )
        return _Counts(columns, counts, ends_in_fence=len(boundary) > 0)

    def _border_totals(self, blocks: pa.Table) -> pa.Table:
        """Compute partial totals for a partition's first and last contexts."""
        partition_id = blocks["receiver"][0].as_py()
        ngrams = receive_records(blocks, self._ngram_type())[0]
        first_words = [
            words[0]
            for words in self.fences[max(partition_id - 1, 0) : partition_id + 1]
        ]
        boundary_ngrams = ngrams.compress(np.isin(ngrams["word0"], first_words))
        counts = self._fenced(_merged(boundary_ngrams)[0], partition_id)
        rows = []
        for length in range(1, self.order):
            nodes = counts.nodes(length)
            totals = nodes.sums(nodes.values)
            followers = counts.followers(length)
            for node in {0, len(nodes) - 1} if len(nodes) else ():
                context = counts.prefix(nodes.starts[node], length)
                rows.append(
                    (
                        partition_id,
                        list(context),
                        int(totals[node]),
                        int(followers[node]),
                    )
                )
        fields = [("receiver", pa.int32()), ("context", pa.list_(pa.int64()))]
        fields += [("count", pa.int64()), ("followers", pa.int64())]
        return pa.Table.from_struct_array(pa.array(rows, pa.struct(fields)))

    def _levels(
        self, counts: "_Counts", boundary_totals: dict[tuple, dict]
    ) -> Iterator[TrieLevel]:
        contexts = context_totals = None
        for length in range(1, self.order + 1):
            nodes = counts.nodes(length)
            totals = nodes.sums(nodes.values)
            backoffs = np.zeros(0)
            if length < self.order:
                followers = counts.followers(length)
                for node in (0, -1) if len(nodes) else ():
                    if global_totals := boundary_totals.get(
                        counts.prefix(nodes.starts[node], length)
                    ):
                        totals[node], followers[node] = (
                            global_totals["count"],
                            global_totals["followers"],
                        )
                backoffs = self.discount * followers / totals
            if contexts is None:
                parents = np.zeros(len(nodes), np.int64)
                weights = totals * self.vocabulary.unseen_probability
            else:
                parents = contexts.row_at(nodes.starts)
                weights = (totals - self.discount) / context_totals[parents]
            words = counts.columns[length - 1][nodes.starts].astype(np.int64)
            yield TrieLevel(parents, words, quantise(weights), quantise(backoffs))
            contexts, context_totals = nodes, totals

    def _write_part(
        self, partition_id: int, ngrams: np.ndarray, boundary_totals: list[dict]
    ) -> None:
        totals_by_context = {tuple(row["context"]): row for row in boundary_totals}
        with new_file(self._part_path(partition_id)) as stream:
            write_trie(
                stream,
                self._levels(self._fenced(ngrams, partition_id), totals_by_context),
            )

    def _look_up(
        self, blocks: pa.Table, boundary_totals: pa.Table | None = None
    ) -> pa.Table:
        """Look up a partition's n-grams, writing its trie first if ``boundary_totals`` is given."""
        partition_id = blocks["receiver"][0].as_py()
        ngrams, senders = receive_records(blocks, self._ngram_type())
        ngrams, groups = _merged(ngrams)
        if boundary_totals is not None:
            self._write_part(partition_id, ngrams, boundary_totals.to_pylist())
        with open_file(self._part_path(partition_id)) as stream:
            trie = Trie(stream.read_buffer())
        codes = np.empty(len(ngrams), self._code_type())
        batch_size = 1 << 14
        for rows in (
            slice(start, start + batch_size)
            for start in range(0, len(ngrams), batch_size)
        ):
            prefix_codes = trie.walk(
                [ngrams[name][rows] for name in ngrams.dtype.names[:-1]]
            )
            for level, (weight, backoff) in enumerate(prefix_codes):
                codes[f"weight{level}"][rows], codes[f"backoff{level}"][rows] = (
                    weight,
                    backoff,
                )
        return send_records(_expand_to_duplicates(codes, groups), senders, partition_id)

    def _interpolate(self, shard_row: pa.Table, blocks: pa.Table) -> pa.Table:
        shard = EncodedShard(shard_row)
        tokens = shard.codes
        groups = _group_rows_by_ngram(_ngrams_at_each_token(tokens, self.order))
        codes = _expand_to_duplicates(
            receive_records(blocks, self._code_type())[0], groups
        )

        positions = concat_ranges(0, tokens.lengths)
        probs = PROBABILITIES[codes["weight0"]] + self.vocabulary.unseen_probability
        for context_len in range(1, self.order):
            weights = PROBABILITIES[codes[f"weight{context_len}"][:-context_len]]
            backoffs = PROBABILITIES[codes[f"backoff{context_len - 1}"][:-context_len]]
            interpolated = weights + backoffs * probs[context_len:]
            np.copyto(
                probs[context_len:],
                interpolated,
                where=positions[context_len:] >= context_len,
            )
        probs[tokens.starts] = 1
        scores = tokens.sums(np.log10(np.minimum(probs, 1)))
        return pa.Table.from_struct_array(shard.figures).append_column(
            "score", [scores]
        )

    def _build_and_score(
        self, encoded_df: DataFrame, scratch: ScratchSpace
    ) -> DataFrame:
        ngrams_df = encoded_df.mapInArrow(self._send_ngrams, BLOCK_SCHEMA)
        partitions = ngrams_df.repartition("receiver").groupBy("receiver")
        boundary_totals_df = (
            apply_per_group(partitions, self._border_totals, _BOUNDARY_TOTALS_SCHEMA)
            .groupBy("context")
            .agg(
                F.sum("count").alias("count"),
                F.sum("followers").alias("followers"),
                explode(sequence(F.min("receiver"), F.max("receiver"))).alias(
                    "receiver"
                ),
            )
        )
        scores_df = self._scores(
            encoded_df,
            scratch.keep(
                cogroup_with_blocks(partitions, boundary_totals_df, self._look_up)
            ),
        )
        if not self.vocabulary.tokens:
            self._write_part(0, np.zeros(0, self._ngram_type()), [])
        with new_file(f"{self.folder}/model.json") as stream:
            stream.write(json.dumps(asdict(self)).encode())
        return scores_df

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        folder: str,
        learn_from: Column | None = None,
        order: int = 3,
        discount: float = 0.9,
        shard_bytes: int = SHARD_BYTES,
    ) -> tuple[Self, DataFrame]:
        """Train a model, save it to a new folder, and return it with the scores of all ``docs``.

        Training uses the full ``text`` of every row matching ``learn_from`` (all rows by default),
        without deduplication. If no rows match, the model contains only the out-of-vocabulary
        token and every text scores 0.
        """
        if order < 1 or not 0 < discount < 1:
            raise ValueError(
                "the order must be positive, and the discount between 0 and 1"
            )
        spark = docs.sparkSession
        num_shards = shard_count(docs, shard_bytes)
        folder = folders.qualify_path(spark, folder)
        learn_from = lit(True) if learn_from is None else learn_from
        vocabulary = build_vocabulary(
            docs.where(learn_from), f"{folder}/vocabulary", num_shards
        )
        with ScratchSpace(spark, "training") as scratch:
            encoded_df = scratch.keep(vocabulary.encode(docs, num_shards, learn_from))
            model = cls(
                folder,
                order,
                discount,
                vocabulary,
                _sample_range_bounds(encoded_df, order, num_shards, scratch),
            )
            return model, model._build_and_score(encoded_df, scratch)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on six of seven folds."""
    docs = load(spark, data_dir, "documents")
    held_out = in_fold(2, 7)
    with ScratchSpace(spark, "model") as scratch:
        model, scores_df = LanguageModel.train(
            docs, scratch.path("model"), learn_from=~held_out
        )
    return scores_df.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.vocabulary.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


@dataclass(frozen=True)
class _Counts:
    """A partition's sorted, distinct n-grams (one column per word position) and their counts."""

    columns: Sequence[np.ndarray]
    counts: np.ndarray
    ends_in_fence: bool

    def prefix(self, row: int, length: int) -> tuple[int, ...]:
        return tuple(int(column[row]) for column in self.columns[:length])

    def nodes(self, length: int) -> RaggedArray:
        """Group the counts into one row per distinct prefix of the given length."""
        return RaggedArray.of_lengths(self.counts, runs(*self.columns[:length])[1])

    def followers(self, length: int) -> np.ndarray:
        """Count distinct words after each prefix, excluding the one the next partition counts."""
        is_child_start = np.zeros(len(self.counts), bool)
        child_starts = self.nodes(length + 1).starts
        is_child_start[child_starts[: len(child_starts) - self.ends_in_fence]] = True
        return self.nodes(length).sums(is_child_start)


def _iter_encoded_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[EncodedShard]:
    return (
        EncodedShard(batch.slice(row, 1))
        for batch in batches
        for row in range(len(batch))
    )


def _ngrams_at_each_token(tokens: RaggedArray, order: int) -> list[np.ndarray]:
    """Return the n-gram starting at each token in columnar form, right-padded with ``BEGIN``."""
    columns = [tokens.values]
    for _ in range(1, order):
        columns.append(np.roll(columns[-1], -1))
        columns[-1][tokens.offsets[1:] - 1] = BEGIN
    return columns


def _group_rows_by_ngram(columns: Sequence[np.ndarray]) -> RaggedArray:
    """Return the row indices of each distinct n-gram, sorted by n-gram."""
    keys = np.zeros(len(columns[0]), np.int64)
    for column in columns if len(keys) else ():
        min_id = column.min()
        radix = int(np.ptp(column)) + 1
        if (int(keys.max()) + 1) * radix >= 1 << 63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys *= radix
        keys += column - min_id
    sort_order = stable_argsort(keys)
    return RaggedArray.of_lengths(sort_order, runs(keys[sort_order])[1])


def _merged(ngrams: np.ndarray) -> tuple[np.ndarray, RaggedArray]:
    """Return sorted, deduplicated n-grams with summed counts, and the input row indices of each."""
    word_fields = ngrams.dtype.descr[:-1]
    groups = _group_rows_by_ngram([ngrams[name].copy() for name, _ in word_fields])
    merged = ngrams.take(groups.values[groups.starts]).astype(
        [*word_fields, ("count", np.int64)]
    )
    merged["count"] = groups.sums(ngrams["count"][groups.values])
    return merged, groups


def _expand_to_duplicates(codes: np.ndarray, groups: RaggedArray) -> np.ndarray:
    inverse_indices = np.empty(len(groups.values), np.int32)
    inverse_indices[groups.values] = groups.row_numbers()
    return codes.take(inverse_indices)


def _ngram_lower_bound(columns: Sequence[np.ndarray], ngram: Sequence[int]) -> int:
    """Return the leftmost insertion index of ``ngram`` in the sorted n-grams."""
    low, high = 0, len(columns[0])
    for column, word in zip(columns, ngram):
        low, high = low + column[low:high].searchsorted([word, word + 1])
    return low


def _sample_range_bounds(
    encoded_df: DataFrame, order: int, num_partitions: int, scratch: ScratchSpace
) -> list[list[int]]:
    """Sample n-gram boundaries for balanced range partitions. They do not affect scores."""

    def sample_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (
            shard for shard in _iter_encoded_shards(batches) if shard.marks.any()
        ):
            train_rows = np.flatnonzero(shard.marks.repeat(shard.codes.lengths))
            rows = np.random.default_rng(shard.number).choice(
                train_rows, _SAMPLES_PER_PARTITION
            )
            columns = _ngrams_at_each_token(shard.codes, order)
            ngrams = np.stack([shard.ids[column[rows]] for column in columns], axis=1)
            yield pa.record_batch({"ngram": np.unique(ngrams, axis=0).tolist()})

    sample_df = scratch.keep(encoded_df.mapInArrow(sample_ngrams, "ngram array<long>"))
    sample_df = sample_df.repartitionByRange(num_partitions, "ngram").withColumn(
        "range", spark_partition_id()
    )
    lower_bounds_df = sample_df.groupBy("range").agg(F.min("ngram").alias("ngram"))
    return sorted(lower_bounds_df.toArrow()["ngram"].to_pylist())[1:]
