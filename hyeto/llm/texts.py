"""Convert a task's texts to arrays of code points, words and n-grams, treating nulls as empty."""

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hyeto.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    mix64,
    slices_by_weight,
    concat_ranges,
)

SPACE = ord(" ")

# Bytes of text processed at a time, sized so that intermediate arrays fit in the CPU cache.
_CHUNK_BYTES = 128 << 10


def iter_text_slices(
    texts: pa.Array, chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of whole texts totalling about ``chunk_bytes`` bytes each."""
    return slices_by_weight(
        np.asarray(pc.binary_length(texts).fill_null(0)) + 64, chunk_bytes
    )


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings, substituting replacement characters for invalid UTF-8."""
    rows = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    return [row.decode(errors="replace") for row in rows]


def normalise_texts(texts: pa.Array, categories: str) -> RaggedArray:
    """Return each text's lower-cased code points, with one space around and between its words.

    Words consist of characters in the given Unicode ``categories``, such as ``LN``.
    """
    rows = [f" {text} " for text in decode_texts(texts)]
    code_points = np.frombuffer("".join(rows).encode("utf-32-le"), np.uint32).astype(
        np.intp
    )
    char_map = np.zeros(code_points.max(initial=0) + 1, np.uint32)
    char_map[code_points] = SPACE
    for character in map(chr, np.flatnonzero(char_map)):
        if unicodedata.category(character)[0] in categories:
            char_map[ord(character)] = ord(character.lower()[0])
    normalised = RaggedArray.of_lengths(
        char_map[code_points], [len(row) for row in rows]
    )
    keep_mask = normalised.values != SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[normalised.starts] = True
    return normalised.where(keep_mask)


def code_points_to_string(code_points: np.ndarray) -> str:
    return code_points.tobytes().decode("utf-32-le")


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each offset as a uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash over all bytes of each span. Spans must not be empty."""
    windows = uint64_windows(data)

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        remaining = remaining.view(np.uint64)
        return mix64(
            (windows[positions] << 64 - 8 * np.minimum(remaining, 8))
            + remaining * GOLDEN_RATIO_64
        )

    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_spans] - 1) >> 3
    span_ids = np.repeat(long_spans, extra_blocks)
    offsets = 8 * concat_ranges(1, extra_blocks)
    np.add.at(
        hashes,
        span_ids,
        hash_blocks(starts[span_ids] + offsets, lengths[span_ids] - offsets),
    )
    return hashes


def word_hashes(texts: pa.Array) -> RaggedArray:
    """Lower-case ASCII letters, split on ASCII whitespace and hash each word."""
    text_bytes = RaggedArray.of_bytes(pc.ascii_lower(texts))
    in_word = (text_bytes.values != SPACE) & (
        (text_bytes.values < 0x09) | (text_bytes.values > 0x0D)
    )
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_bytes.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    hashes = span_hashes(text_bytes.values, starts, ends - starts)
    return RaggedArray(hashes, np.searchsorted(starts, text_bytes.offsets))


def ngram_hashes(rows: RaggedArray, width: int) -> RaggedArray:
    """Hash each n-gram of ``width`` values. Shorter rows produce one hash, or none if empty."""
    counts = np.maximum(rows.lengths - width + 1, rows.lengths > 0)
    padded = np.insert(rows.values, np.repeat(rows.offsets[1:], width), 0).astype(
        np.uint64
    )
    hashes = np.zeros(max(len(padded) - width, 0), np.uint64)
    for shift in range(width):
        hashes *= GOLDEN_RATIO_64
        hashes += padded[shift : shift + len(hashes)]
    starts = concat_ranges(rows.starts + width * np.arange(len(rows)), counts)
    return RaggedArray.of_lengths(mix64(hashes[starts]), counts)
