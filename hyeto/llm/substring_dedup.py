"""Exact substring deduplication across documents, using partitioned suffix arrays.

A *window* is a substring of ``min_bytes`` bytes. Its *anchor* (minimiser) is the smallest hash
among its substrings of about half that length, so equal windows have equal anchors and consecutive
windows usually share one. A run of windows with the same anchor is a *passage*. Suffixes only need
to be sorted within an anchor, which partitions the corpus suffix array into small, independent
arrays:

1. Shards send their anchors to buckets, which report the anchors that occur more than once.
2. Shards send the passages for those anchors. Each bucket builds a suffix array per anchor, in
   which equal windows are adjacent, and reports every occurrence outside the earliest document.
3. Shards remove the reported spans from their documents.

Skew is bounded in two ways. For identical passages, shards send and buckets sort only those from
the first two documents; later duplicates reuse the result of the second. An anchor with many
distinct passages is split by re-keying each window on its own hash. This happens within the bucket,
where equal windows are then grouped without a sort, or before the shuffle if the anchor would
overload its bucket. Hashes only determine which bytes are compared, so the result is exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size

from hyeto.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    mix64,
    slices_by_weight,
    concat_ranges,
    runs,
    stable_argsort,
)
from hyeto.llm.corpus import load
from hyeto.llm.shards import (
    SHARD_BYTES,
    group_by_shard,
    sort_shard,
    apply_per_group,
    receive_records,
    send_records,
    shard_count,
    cogroup_with_blocks,
)
from hyeto.llm.suffix_array import build_suffix_arrays
from hyeto.llm.texts import uint64_windows

_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"

_SINGLE, _SHARED, _CROWDED = range(3)
_PASSAGES_PER_ARRAY = 16
_SPAN_DTYPE = np.dtype([("start", np.uint32), ("size", np.uint16)])


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 50, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` that also occur under a smaller doc_id.

    Each output row holds the doc_id, ``n_bytes``, the maximal ``removed`` UTF-8 byte ranges and
    the ``kept`` bytes. A range boundary may split a multi-byte character. Matches are computed on
    the original input and never span documents. Null text is treated as empty, and text shorter
    than ``min_bytes`` is unchanged. Rows with the same doc_id are not deduplicated against each
    other, and a null doc_id sorts last. Other columns are ignored. Empty input gives empty output.
    """
    if not 16 <= min_bytes <= 1024:
        raise ValueError("min_bytes must be between 16 and 1024")
    skew_threshold = shard_bytes // (10 * min_bytes)
    stages = _DedupStages(min_bytes, shard_count(docs, shard_bytes), skew_threshold)
    shards = group_by_shard(docs, stages.buckets)
    anchors = apply_per_group(shards, stages.send_anchors)
    states = apply_per_group(anchors.groupBy("receiver"), stages.judge_anchors)
    passages = cogroup_with_blocks(shards, states, stages.send_passages)
    spans = apply_per_group(passages.groupBy("receiver"), stages.find_repeats)
    return cogroup_with_blocks(shards, spans, stages.cut_spans, _RESULT_SCHEMA)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's deduplication stats (50-byte minimum) and a digest of what remains."""
    return remove_duplicate_substrings(load(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


@dataclass(frozen=True)
class _DedupStages:
    """The per-shard and per-bucket stages of substring deduplication.

    ``crowd`` is the skew threshold: an anchor with more passages would overload its bucket.
    A passage's key is 48 bits of its anchor, followed by 16 bits of its content hash.
    """

    window: int
    buckets: int
    crowd: int

    @property
    def anchor_bytes(self) -> int:
        return 8 * (self.window // 16)

    @property
    def passage_bytes(self) -> int:
        return 2 * self.window - self.anchor_bytes

    @property
    def passage_type(self) -> np.dtype:
        fields = [
            ("anchor", np.uint32),
            ("doc_id", np.int64),
            *_SPAN_DTYPE.descr,
            ("is_copy", bool),
        ]
        return np.dtype([*fields, ("text", np.uint8, self.passage_bytes)])

    def send_anchors(self, shard: pa.Table) -> pa.Table:
        keys = np.sort(
            self._passages(RaggedArray.of_bytes(sort_shard(shard)["text"]))[0]
        )
        buckets, anchors = self._addresses(keys[_first_two_per_key(keys)])
        return send_records(anchors, buckets, shard["shard"][0].as_py())

    def judge_anchors(self, blocks: pa.Table) -> pa.Table:
        anchors, senders = receive_records(blocks, np.uint32)
        counts = _count_occurrences(anchors)
        states = np.select(
            [counts > self.crowd, counts > 1], [_CROWDED, _SHARED], _SINGLE
        )
        return send_records(
            states.astype(np.uint8), senders, blocks["receiver"][0].as_py()
        )

    def send_passages(self, shard: pa.Table, blocks: pa.Table) -> pa.Table:
        shard, shard_id = sort_shard(shard), shard["shard"][0].as_py()
        texts = RaggedArray.of_bytes(shard["text"])
        doc_ids = shard["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        keys, starts, sizes = self._passages(texts)
        order = stable_argsort(keys)
        states = np.empty(len(keys), np.uint8)
        states[order] = receive_records(blocks, np.uint8)[0][
            np.cumsum(_first_two_per_key(keys[order])) - 1
        ]
        candidates = np.flatnonzero(states != _SINGLE)
        passages = self._records(texts.values, starts[candidates], sizes[candidates])
        buckets, passages["anchor"] = self._addresses(keys[candidates])
        passages["doc_id"] = doc_ids[texts.row_at(starts[candidates])]
        _mark_duplicates(passages)

        def route_passages(passages: np.ndarray, buckets: np.ndarray) -> pa.Table:
            # Known duplicates only need to be returned as spans, so any bucket can handle them.
            return send_records(
                passages, np.where(passages["is_copy"], shard_id, buckets), shard_id
            )

        is_skewed = (states[candidates] == _CROWDED) & ~passages["is_copy"]
        output_blocks = [
            route_passages(passages.compress(~is_skewed), buckets[~is_skewed])
        ]
        passages = passages.compress(is_skewed)
        for batch_slice in slices_by_weight(
            passages["size"] - self.window + 1, 1 << 17
        ):
            windows, buckets, _ = self._windows(
                passages[batch_slice], repeated_only=False
            )
            _mark_duplicates(windows)
            output_blocks.append(route_passages(windows, buckets))
        return pa.concat_tables(output_blocks)

    def find_repeats(self, blocks: pa.Table) -> pa.Table:
        passages, senders = receive_records(blocks, self.passage_type)
        first, last = self._repeated_windows(passages)
        # All windows in a passage overlap, so its duplicate windows form a single span.
        spans = np.empty(len(passages), _SPAN_DTYPE)
        has_duplicates = first <= last
        spans["start"], spans["size"] = (
            passages["start"] + first,
            last - first + self.window,
        )
        return send_records(
            spans.compress(has_duplicates),
            senders[has_duplicates],
            blocks["receiver"][0].as_py(),
        )

    def cut_spans(self, shard: pa.Table, blocks: pa.Table) -> pa.Table:
        shard = sort_shard(shard)
        spans = receive_records(blocks, _SPAN_DTYPE)[0]
        texts = RaggedArray.of_bytes(shard["text"])
        spans = spans[np.argsort(spans["start"])]
        starts = spans["start"].astype(np.int64)
        max_ends = np.maximum.accumulate(starts + spans["size"])
        rows = texts.row_at(starts)
        island_ids = np.cumsum(starts > np.roll(max_ends, 1))
        run_starts, counts = runs(rows, island_ids)
        starts = starts[run_starts]
        ends = max_ends[run_starts + counts - 1]
        rows = rows[run_starts]

        edges = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(texts.values)]]
        )
        keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
        removed_sizes = RaggedArray(
            ends - starts, np.searchsorted(rows, np.arange(len(texts) + 1))
        )
        kept_sizes = texts.lengths - removed_sizes.sums(removed_sizes.values)
        bounds = [starts - texts.starts[rows], ends - texts.starts[rows]]
        removed_ranges = pa.StructArray.from_arrays(bounds, ["start", "end"])
        return pa.table(
            {
                "doc_id": shard["doc_id"],
                "n_bytes": texts.lengths,
                "removed": pa.ListArray.from_arrays(
                    removed_sizes.offsets.astype(np.int32), removed_ranges
                ),
                "kept": RaggedArray.of_lengths(
                    texts.values[keep_mask], kept_sizes
                ).to_binary(),
            }
        )

    def _passages(
        self, texts: RaggedArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the keys, starts and sizes of passages that cover every window exactly once."""
        words64 = uint64_windows(texts.values)
        chunks = [np.zeros((3, 0), np.int64)]
        max_windows = self.window - self.anchor_bytes + 1
        chunk_size = 1 << 15
        window_stops = np.maximum(texts.offsets[1:] - self.window + 1, texts.starts)
        doc_bounds = np.column_stack([texts.starts, window_stops]).ravel()
        for chunk_start in range(0, len(words64) - self.window + 1, chunk_size):
            anchors = self._anchors(
                words64[chunk_start : chunk_start + chunk_size + self.window - 1].copy()
            )
            is_boundary = np.ones(len(anchors) + 1, bool)
            is_boundary[1:-1] = anchors[1:] != anchors[:-1]
            low, high = np.searchsorted(
                doc_bounds, [chunk_start, chunk_start + len(anchors)]
            )
            is_boundary[doc_bounds[low:high] - chunk_start] = True
            edges = chunk_start + np.flatnonzero(is_boundary)
            in_document = np.searchsorted(doc_bounds, edges[:-1], side="right") % 2 == 1
            starts = edges[:-1][in_document]
            ends = edges[1:][in_document]
            # Anchors recur in periodic text, so split runs that exceed the maximum passage size.
            passage_counts = -((starts - ends) // max_windows)
            starts = np.repeat(starts, passage_counts) + max_windows * concat_ranges(
                0, passage_counts
            )
            sizes = (
                np.minimum(np.repeat(ends, passage_counts) - starts, max_windows)
                + self.window
                - 1
            )
            content_hashes = self._content_hashes(words64, starts, sizes) >> 48
            keys = mix64(anchors[starts - chunk_start]) << 16 | content_hashes
            chunks.append(np.stack([keys.view(np.int64), starts, sizes]))
        keys, starts, sizes = np.concatenate(chunks, axis=1)
        return keys.view(np.uint64), starts, sizes

    def _anchors(self, words64: np.ndarray) -> np.ndarray:
        """Compute the anchor of each window fully contained in a chunk of text."""
        hashes = np.zeros(len(words64) - self.anchor_bytes + 1, np.uint64)
        for offset in range(0, self.anchor_bytes, 8):
            hashes ^= (hashes >> 29) ^ words64[offset : offset + len(hashes)]
            hashes *= GOLDEN_RATIO_64
        covered = 1
        hashes_per_window = self.window - self.anchor_bytes + 1
        while covered < hashes_per_window:
            shift = min(covered, hashes_per_window - covered)
            hashes = np.minimum(hashes[:-shift], hashes[shift:])
            covered = covered + shift
        return hashes

    def _content_hashes(
        self, words64: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        hashes = sizes.astype(np.uint64)
        last_word_starts = starts + sizes - 8
        for offset in range(0, self.passage_bytes, 8):
            hashes ^= (hashes >> 29) ^ words64[
                np.minimum(starts + offset, last_word_starts)
            ]
            hashes *= GOLDEN_RATIO_64
        return hashes

    def _addresses(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's bucket (monotonic in the key) and its anchor ID within that bucket."""
        anchor_ids = (keys >> 16) * self.buckets >> 16
        return (keys >> 32) * self.buckets >> 32, anchor_ids.astype(np.uint32)

    def _records(
        self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        padded = np.concatenate([data, np.zeros(self.passage_bytes, np.uint8)])
        records = np.zeros(len(starts), self.passage_type)
        records["start"], records["size"] = starts, sizes
        text_mask = np.tri(
            self.passage_bytes + 1, self.passage_bytes, -1, np.uint8
        ).take(sizes, 0)
        records["text"] = (
            sliding_window_view(padded, self.passage_bytes)[starts] * text_mask
        )
        return records

    def _windows(
        self, passages: np.ndarray, repeated_only: bool
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Explode passages into single-window records, each anchored on its own hash.

        Return the records, their buckets and the indices of their source passages.
        """
        data = passages["text"].ravel()
        counts = passages["size"].astype(int) - self.window + 1
        starts = concat_ranges(self.passage_bytes * np.arange(len(passages)), counts)
        keys = self._content_hashes(
            uint64_windows(data), starts, np.full(len(starts), self.window)
        )
        if repeated_only:
            is_repeated = _count_occurrences(keys) > 1
            starts = starts[is_repeated]
            keys = keys[is_repeated]
        source_rows, offsets = np.divmod(starts, self.passage_bytes)
        windows = self._records(data, starts, np.full(len(starts), self.window))
        buckets, windows["anchor"] = self._addresses(mix64(keys))
        windows["doc_id"] = passages["doc_id"][source_rows]
        windows["start"] = passages["start"][source_rows] + offsets
        return windows, buckets, source_rows

    def _repeated_windows(self, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets of each passage's first and last window seen in an earlier document."""
        representatives = _select_representatives(passages)
        first = np.ones(len(passages), int)
        last = np.zeros(len(passages), int)
        distinct_rows = np.flatnonzero(
            (representatives == np.arange(len(representatives))) & ~passages["is_copy"]
        )
        for rows_by_anchor in _iter_anchor_batches(passages, distinct_rows):
            batch = passages.take(rows_by_anchor.values)
            if (
                rows_by_anchor.lengths[0] > _PASSAGES_PER_ARRAY
                and batch["size"].max() > self.window
            ):
                windows, _, source_rows = self._windows(batch, repeated_only=True)
                is_duplicate = _has_earlier_document(
                    _assign_variant_ids(windows), windows["doc_id"]
                )
                rows = source_rows[is_duplicate]
                offsets = windows["start"][is_duplicate] - batch["start"][rows]
            else:
                rows, offsets = self._later_windows(batch, rows_by_anchor.offsets)
            starts, counts = runs(rows)
            matched_rows = rows_by_anchor.values[rows[starts]]
            first[matched_rows], last[matched_rows] = (
                offsets[starts],
                offsets[starts + counts - 1],
            )
        is_copy = passages["is_copy"]
        last_window = passages["size"] - self.window
        return np.where(is_copy, 0, first[representatives]), np.where(
            is_copy, last_window, last[representatives]
        )

    def _later_windows(
        self, passages: np.ndarray, anchor_bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted passage indices and offsets of windows seen in an earlier document."""
        sizes = passages["size"].astype(np.int64)
        text_mask = np.arange(self.passage_bytes) < sizes[:, None]
        text = RaggedArray.of_lengths(passages["text"][text_mask], sizes)
        suffixes = build_suffix_arrays(
            RaggedArray(text.values, text.offsets[anchor_bounds])
        ).values

        window_counts = sizes - self.window + 1
        passage_at = np.full(len(suffixes), -1, np.int32)
        passage_at[concat_ranges(text.starts, window_counts)] = np.arange(
            len(text)
        ).repeat(window_counts)
        windows = suffixes[passage_at[suffixes] >= 0]
        words64 = uint64_windows(text.values)
        offsets = [*range(0, self.window - 8, 8), self.window - 8]
        run_starts, counts = runs(*(words64[windows + offset] for offset in offsets))
        doc_ids = passages["doc_id"][passage_at[windows]]
        duplicates = np.sort(
            windows[doc_ids > np.minimum.reduceat(doc_ids, run_starts).repeat(counts)]
        )
        return passage_at[duplicates], duplicates - text.starts[passage_at[duplicates]]


def _first_two_per_key(keys: np.ndarray) -> np.ndarray:
    """Flag the first two occurrences of each sorted key, which is enough to detect duplicates."""
    mask = np.ones(len(keys), bool)
    mask[2:] = keys[2:] != keys[:-2]
    return mask


def _count_occurrences(values: np.ndarray) -> np.ndarray:
    order = stable_argsort(values)
    counts = np.empty(len(values), np.int64)
    lengths = runs(values[order])[1]
    counts[order] = np.repeat(lengths, lengths)
    return counts


def _assign_variant_ids(passages: np.ndarray) -> np.ndarray:
    """Dictionary-encode passages so that identical content gets the same zero-based ID."""
    sizes = passages["size"].copy()[:, None].view(np.uint8)
    row_bytes = np.concatenate([passages["text"], sizes], axis=1)
    contents = RaggedArray(
        row_bytes.ravel(), row_bytes.shape[1] * np.arange(len(row_bytes) + 1)
    ).to_binary()
    return contents.dictionary_encode().indices.to_numpy()


def _has_earlier_document(group_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Flag the rows whose group also contains a smaller doc_id."""
    min_doc_ids = np.full(group_ids.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    return doc_ids > min_doc_ids[group_ids]


def _select_representatives(passages: np.ndarray) -> np.ndarray:
    """Map each passage to the index of an identical one with the same deduplication result.

    Among identical passages, one represents those in the earliest document, and one from the
    second document represents all the rest.
    """
    rows = np.flatnonzero(~passages["is_copy"])
    representatives = np.arange(len(passages))
    variant_ids = _assign_variant_ids(passages.take(rows))
    doc_ids = passages["doc_id"][rows]
    group_ids = 2 * variant_ids + _has_earlier_document(variant_ids, doc_ids)
    is_earliest = ~_has_earlier_document(group_ids, doc_ids)
    row_by_group = np.empty(2 * len(rows), rows.dtype)
    row_by_group[group_ids[is_earliest]] = rows[is_earliest]
    representatives[rows] = row_by_group[group_ids]
    return representatives


def _mark_duplicates(passages: np.ndarray) -> None:
    """Flag passages duplicated in two earlier documents, in place, keeping only their spans."""
    is_redundant = (
        passages["doc_id"] > passages["doc_id"][_select_representatives(passages)]
    )
    for field, fill_value in (
        ("is_copy", True),
        ("anchor", 0),
        ("doc_id", 0),
        ("text", 0),
    ):
        passages[field][is_redundant] = fill_value


def _iter_anchor_batches(
    passages: np.ndarray, rows: np.ndarray
) -> Iterator[RaggedArray]:
    """Yield ``rows`` grouped by anchor in similar-sized batches, skipping single-document anchors."""
    rows = rows[stable_argsort(passages["anchor"][rows])]
    rows_by_anchor = RaggedArray.of_lengths(rows, runs(passages["anchor"][rows])[1])
    doc_ids = passages["doc_id"][rows]
    counts = rows_by_anchor.lengths
    is_shared = (
        rows_by_anchor.sums(doc_ids != doc_ids[rows_by_anchor.starts].repeat(counts))
        > 0
    )
    sizes = rows_by_anchor.sums(passages["size"][rows])
    for count_mask in (counts <= _PASSAGES_PER_ARRAY, counts > _PASSAGES_PER_ARRAY):
        anchors = np.flatnonzero(is_shared & count_mask)
        anchors = anchors[np.argsort(-sizes[anchors])]
        for batch_slice in slices_by_weight(sizes[anchors], 1 << 18):
            indices = concat_ranges(
                rows_by_anchor.starts[anchors[batch_slice]],
                counts[anchors[batch_slice]],
            )
            yield RaggedArray.of_lengths(rows[indices], counts[anchors[batch_slice]])
