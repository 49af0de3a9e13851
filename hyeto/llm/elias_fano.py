"""Elias-Fano encoding of sorted integers, with vectorised lookups by position or value.

For n values below u, the low ``log2(u / n)`` bits are bit-packed and the high bits are stored as
unary-coded gaps. This takes about ``log2(u / n) + 2`` bits per value.
"""

import numpy as np

_HEADER_WORDS = 2

# Lookup table of the set-bit positions in each byte value, least significant first.
_SET_BITS = np.argsort(
    1
    - np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"),
    kind="stable",
).ravel()


def encode(values: np.ndarray) -> np.ndarray:
    """Encode non-negative, non-decreasing values as 64-bit words: header, low bits, high bits."""
    size = len(values)
    max_value = int(values.max(initial=0))
    width = min(56, max(0, (max_value // max(size, 1)).bit_length() - 1))
    high_bits = np.zeros(((size + (max_value >> width)) // 64 + 1) * 64, bool)
    high_bits[(values >> width) + np.arange(size)] = True

    low_bits = (values & ((1 << width) - 1)).astype(np.uint64)
    bit_offsets = width * np.arange(size)
    word_idx = bit_offsets >> 6
    shift = (bit_offsets & 63).view(np.uint64)
    low_words = np.zeros(_low_word_count(size, width), np.uint64)
    np.add.at(low_words, word_idx, low_bits << shift)
    np.add.at(low_words, word_idx + 1, low_bits >> 1 >> (63 - shift))
    header = np.array([size, width], np.uint64)
    return np.concatenate(
        [header, low_words, np.packbits(high_bits, bitorder="little").view(np.uint64)]
    )


class EliasFano:
    """Zero-copy view of encoded words, which may be memory-mapped. Allocates only a rank index."""

    def __init__(self, words: np.ndarray):
        self._size, self._width = words[:_HEADER_WORDS].tolist()
        low_words = words[_HEADER_WORDS:][: _low_word_count(self._size, self._width)]
        self._low = np.ndarray(8 * len(low_words) - 7, "<i8", low_words, strides=(1,))
        self._high = words[_HEADER_WORDS + len(low_words) :]
        popcounts = np.bitwise_count(self._high)
        self._ones_before = np.cumsum(popcounts, dtype=np.int64) - popcounts
        self._zeros_before = 64 * np.arange(len(popcounts)) - self._ones_before

    def __len__(self) -> int:
        return self._size

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (self._select(positions, 1) - positions) << self._width | self._low_bits(
            positions
        )

    def successor(self, values: np.ndarray) -> np.ndarray:
        """Return the index of the first element >= each value, or ``len(self)`` if none exists."""
        last_bucket = 64 * len(self._high) - self._size - 1
        high_bits = np.minimum(values >> self._width, last_bucket)
        low_bits = values & ((1 << self._width) - 1)
        low_bits[values >> self._width > last_bucket] = 1 << self._width
        starts = np.where(
            high_bits > 0,
            self._select(np.maximum(high_bits - 1, 0), 0) - high_bits + 1,
            0,
        )
        ends = self._select(high_bits, 0) - high_bits
        active = np.flatnonzero(starts < ends)
        while len(active):
            left, right = starts[active], ends[active]
            middle = (left + right) >> 1
            too_small = self._low_bits(middle) < low_bits[active]
            left = np.where(too_small, middle + 1, left)
            right = np.where(too_small, right, middle)
            starts[active], ends[active] = left, right
            active = active[left < right]
        return starts

    def _low_bits(self, positions: np.ndarray) -> np.ndarray:
        bit_offsets = positions * self._width
        return self._low[bit_offsets >> 3] >> (bit_offsets & 7) & (
            (1 << self._width) - 1
        )

    def _select(self, ranks: np.ndarray, bit: int) -> np.ndarray:
        """Return the position of the k-th ``bit`` in the high bits for each zero-based rank k."""
        rank_index = self._ones_before if bit else self._zeros_before
        if len(ranks):
            # Fast path: for densely spaced ranks, unpack the whole range of words they span.
            first_word, last_word = (
                np.searchsorted(rank_index, [ranks.min(), ranks.max()], side="right")
                - 1
            )
            if last_word - first_word < len(ranks) // 8:
                span_bytes = self._high[first_word : last_word + 1].view(np.uint8)
                bit_positions = np.flatnonzero(
                    np.unpackbits(span_bytes, bitorder="little") == bit
                )
                return 64 * first_word + bit_positions[ranks - rank_index[first_word]]
        word_idx = np.searchsorted(rank_index, ranks, side="right") - 1
        bits = self._high[word_idx] if bit else ~self._high[word_idx]
        local_ranks = (ranks - rank_index[word_idx]).astype(np.uint8)
        bit_offsets = np.zeros(len(ranks), np.uint8)
        for half_dtype in (np.uint32, np.uint16, np.uint8):
            low_popcounts = np.bitwise_count(bits.astype(half_dtype))
            in_high_half = (low_popcounts <= local_ranks).view(np.uint8)
            shift = in_high_half * np.iinfo(half_dtype).bits
            bits = (bits >> shift).astype(half_dtype)
            local_ranks = local_ranks - in_high_half * low_popcounts
            bit_offsets += shift
        return (
            64 * word_idx
            + bit_offsets
            + _SET_BITS[8 * bits.astype(np.intp) + local_ranks]
        )


def _low_word_count(size: int, width: int) -> int:
    return size * width // 64 + 2
