"""Detect benchmark contamination in training documents with approximate string matching.

If an item occurs with at most k edits, at least one of its k + 1 pieces must match exactly. An
Aho-Corasick automaton finds all exact piece matches in one pass. The same pigeonhole argument
applies to a section of a few pieces, so each hit is verified first against its section, which fits
in a machine word, and only then against the full item (Navarro and Baeza-Yates, "Very fast and
simple approximate string matching", 1999). Both checks use the bit-parallel edit distance of
Myers (1999). Documents are never shuffled.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    array_sort,
    arrow_udf,
    col,
    concat,
    size,
)

from hyeto.llm.arrays import RaggedArray, slices_by_weight, concat_ranges
from hyeto.llm.corpus import load
from hyeto.llm.texts import code_points_to_string, normalise_texts, iter_text_slices

_LEAKS_TYPE = "array<struct<item_id: long, distance: int>>"
_LEAKS_ARROW_TYPE = pa.list_(
    pa.struct([("item_id", pa.int64()), ("distance", pa.int32())])
)

_PIECES_PER_SECTION = 3
_WORD_BITS = 64
# Sections compare code points modulo this value. Collisions can only lower the edit distance, so
# they cause no false negatives.
_CHARACTER_CLASSES = 64

_PIECE_DTYPE = np.dtype([("section", np.int64), ("end", np.int64)])
_SECTION_DTYPE = np.dtype(
    [(name, np.int64) for name in ("item", "start", "length", "budget")]
)

BitVector = int | np.ndarray


def find_benchmark_leaks(
    text: Column,
    benchmark_df: DataFrame,
    error_rate: float = 0.1,
    min_chars: int = 20,
    block_chars: int = 2_000_000,
) -> Column:
    """Return the benchmark items found in ``text`` and their edit distances, sorted by item_id.

    ``benchmark_df`` must have item_id and text columns. Both sides are lower-cased, and each run
    of non-alphanumeric characters is collapsed to one space. An item of n characters matches if a
    substring of the text is within ``error_rate * n`` insertions, deletions and substitutions of
    it. Null items are ignored, as are items shorter than ``min_chars``, which are
    indistinguishable from ordinary prose. Null or empty text, or an empty benchmark, produces an
    empty array. Duplicate items are reported once.

    The benchmark is sent to tasks in blocks of about ``block_chars`` characters, and each text is
    scanned in full once per block.
    """
    text = text.cast("string")
    block_leaks = [
        _search_block(text, block, error_rate, min_chars)
        for block in _iter_benchmark_blocks(benchmark_df, block_chars)
    ]
    return array_sort(concat(array().cast(_LEAKS_TYPE), *block_leaks))


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, error_rate: float = 0.1
) -> DataFrame:
    """Drop rows whose ``text`` contains a benchmark item, leaving the other rows unchanged."""
    return docs_df.where(
        size(find_benchmark_leaks(col("text"), benchmark_df, error_rate)) == 0
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched item IDs and minimum edit distance."""
    leaks = find_benchmark_leaks(col("text"), load(spark, data_dir, "benchmark"))
    return (
        load(spark, data_dir, "documents")
        .select("doc_id", leaks.alias("leaks"))
        .select(
            "doc_id",
            (size("leaks") > 0).alias("contaminated"),
            col("leaks.item_id").alias("item_ids"),
            array_min("leaks.distance").alias("min_distance"),
        )
    )


def iter_edit_distances(
    match_masks: Iterable[BitVector], pattern_length: BitVector
) -> Iterator[BitVector]:
    """Yield the pattern's minimum edit distance to a substring ending at each text position.

    ``match_masks`` has one bitmask per text character, marking the pattern positions it matches.
    Use Python integers for one pattern of any length, or unsigned arrays for many short patterns.
    """
    top_bit = pattern_length - 1
    full_mask = ((1 << top_bit) - 1) * 2 + 1
    vert_pos = full_mask
    vert_neg = 0
    distance = pattern_length
    for match_mask in match_masks:
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance = distance + (horiz_pos >> top_bit & 1) - (horiz_neg >> top_bit & 1)
        horiz_pos = horiz_pos << 1
        horiz_neg = horiz_neg << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
        yield distance


class _BenchmarkMatcher:
    """Approximate matcher that indexes the pieces and sections of one block of benchmark items."""

    def __init__(
        self, items: Sequence[tuple[int, str]], error_rate: float, min_chars: int
    ):
        normalised = normalise_texts(
            pa.array([text for _, text in items], pa.string()), "LMN"
        )
        normalised_items = [
            (item_id, normalised.row(row)[1:-1])
            for row, (item_id, _) in enumerate(items)
        ]
        self._items = [
            (item_id, item)
            for item_id, item in normalised_items
            if len(item) >= max(min_chars, 1)
        ]
        self._budgets = [int(error_rate * len(item)) for _, item in self._items]

        sections, piece_postings = [], defaultdict(list)
        for item_idx, (_, item) in enumerate(self._items):
            for bounds in _iter_section_bounds(len(item), self._budgets[item_idx]):
                for start, end in pairwise(bounds):
                    piece_postings[code_points_to_string(item[start:end])].append(
                        (len(sections), end)
                    )
                sections.append(
                    (item_idx, bounds[0], bounds[-1] - bounds[0], len(bounds) - 2)
                )
        self._sections = np.array(sections, _SECTION_DTYPE)
        self._pieces = RaggedArray.of_lengths(
            np.array(
                [
                    posting
                    for postings in piece_postings.values()
                    for posting in postings
                ],
                _PIECE_DTYPE,
            ),
            [len(postings) for postings in piece_postings.values()],
        )
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece_id, piece in enumerate(piece_postings):
            self._automaton.add_word(piece, piece_id)
        self._automaton.make_automaton()

        self._matches = np.zeros((len(sections), _CHARACTER_CLASSES), np.uint64)
        for match_masks, (item_idx, start, length, max_edits) in zip(
            self._matches, sections
        ):
            if max_edits:
                char_classes = (
                    self._items[item_idx][1][start : start + length]
                    % _CHARACTER_CLASSES
                )
                np.bitwise_or.at(
                    match_masks, char_classes, 1 << np.arange(length, dtype=np.uint64)
                )

    def leaks(self, texts: pa.Array) -> list[list[tuple[int, int]]]:
        normalised = normalise_texts(texts, "LMN")
        leaks_by_row = [[] for _ in range(len(texts))]
        for (row, item_idx), item_starts in self._candidates(normalised).items():
            (item_id, item), max_edits = self._items[item_idx], self._budgets[item_idx]
            distance = _min_edit_distance(
                item, normalised.row(row), sorted(item_starts), max_edits
            )
            if distance <= max_edits:
                leaks_by_row[row].append((item_id, distance))
        return leaks_by_row

    def _candidates(self, texts: RaggedArray) -> dict[tuple[int, int], set[int]]:
        """Map (row, item index) to the start offsets implied by hits that pass the section check."""
        candidates = defaultdict(set)
        hits = (
            self._automaton.iter(code_points_to_string(texts.values))
            if self._items
            else ()
        )
        hit_ends, piece_ids = np.fromiter(hits, np.dtype((np.int64, 2))).T
        posting_counts = self._pieces.lengths[piece_ids]
        for chunk in slices_by_weight(posting_counts, 1 << 13):
            postings = self._pieces.values[
                concat_ranges(
                    self._pieces.starts[piece_ids[chunk]], posting_counts[chunk]
                )
            ]
            end_positions = np.repeat(hit_ends[chunk], posting_counts[chunk])
            item_starts = end_positions + 1 - postings["end"]
            is_candidate = self._section_fits(
                texts.values, postings["section"], item_starts
            )
            rows = texts.row_at(end_positions[is_candidate])
            item_indices = self._sections["item"][postings["section"][is_candidate]]
            item_starts = item_starts[is_candidate] - texts.starts[rows]
            for row, item_idx, item_start in zip(
                rows.tolist(), item_indices.tolist(), item_starts.tolist()
            ):
                candidates[row, item_idx].add(item_start)
        return candidates

    def _section_fits(
        self, text: np.ndarray, section_ids: np.ndarray, item_starts: np.ndarray
    ) -> np.ndarray:
        is_match = self._sections["budget"][section_ids] == 0
        section_ids, item_starts = section_ids[~is_match], item_starts[~is_match]
        if len(section_ids):
            sections = self._sections[section_ids]
            window_starts = item_starts + sections["start"] - sections["budget"]
            match_masks = (
                self._matches[
                    section_ids,
                    text.take(window_starts + offset, mode="clip") % _CHARACTER_CLASSES,
                ]
                for offset in range((sections["length"] + 2 * sections["budget"]).max())
            )
            distances = iter_edit_distances(
                match_masks, sections["length"].astype(np.uint64)
            )
            is_match[~is_match] = reduce(np.minimum, distances) <= sections["budget"]
        return is_match


def _iter_section_bounds(length: int, max_edits: int) -> Iterator[list[int]]:
    """Split an item evenly into ``max_edits + 1`` pieces and yield each section's piece bounds."""
    num_pieces = max_edits + 1
    bounds = [length * piece // num_pieces for piece in range(num_pieces + 1)]
    max_piece_length = -(-length // num_pieces)
    num_sections = -(
        -num_pieces // max(1, min(_PIECES_PER_SECTION, _WORD_BITS // max_piece_length))
    )
    for section in range(num_sections):
        yield bounds[
            num_pieces
            * section
            // num_sections : num_pieces
            * (section + 1)
            // num_sections
            + 1
        ]


def _min_edit_distance(
    item: np.ndarray, text: np.ndarray, item_starts: list[int], max_edits: int
) -> int:
    """Return the item's minimum edit distance over the text windows around ``item_starts``.

    ``item_starts`` must be sorted. Overlapping windows are merged so no character is read twice.
    """
    match_masks = defaultdict(int)
    for position, code_point in enumerate(item.tolist()):
        match_masks[code_point] |= 1 << position
    windows = []
    for item_start in item_starts:
        if not windows or item_start - max_edits > windows[-1][1]:
            windows.append([max(item_start - max_edits, 0), 0])
        windows[-1][1] = item_start + len(item) + max_edits
    return min(
        min(
            iter_edit_distances(
                (match_masks[code_point] for code_point in text[start:end].tolist()),
                len(item),
            )
        )
        for start, end in windows
    )


def _iter_benchmark_blocks(
    benchmark_df: DataFrame, block_chars: int
) -> Iterator[list[tuple[int, str]]]:
    items_df = benchmark_df.select(
        col("item_id").cast("long"), col("text").cast("string")
    )
    block, num_chars = [], 0
    for item_id, text in items_df.where(col("text") != "").distinct().toLocalIterator():
        if block and num_chars + len(text) > block_chars:
            yield block
            block, num_chars = [], 0
        block.append((item_id, text))
        num_chars += len(text)
    if block:
        yield block


def _search_block(
    text: Column, items: Sequence[tuple[int, str]], error_rate: float, min_chars: int
) -> Column:
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and below 1")

    @arrow_udf(_LEAKS_TYPE)
    def find_leaks_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = _BenchmarkMatcher(items, error_rate, min_chars)
        for texts in batches:
            chunk_results = (
                matcher.leaks(texts[chunk])
                for chunk in iter_text_slices(texts, 1 << 19)
            )
            yield pa.array(
                [leaks for chunk in chunk_results for leaks in chunk], _LEAKS_ARROW_TYPE
            )

    return find_leaks_udf(text)
