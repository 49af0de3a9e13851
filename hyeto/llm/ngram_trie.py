"""An n-gram trie whose levels are Elias-Fano sequences in one memory-mapped file.

The layout follows Pibiri and Venturini, "Efficient Data Structures for Massive N-Gram Datasets"
(2017). Each level groups its nodes by context. It stores monotone pointers to each context's first
child, and the children's word ids, offset by the previous context's last value so that they are
also monotone. A child is found by a successor search for its id plus that offset. Every node has
two probabilities quantised to one byte each: its weight and its back-off.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

from hyeto.llm.arrays import runs
from hyeto.llm.elias_fano import EliasFano, encode

# Codes 0 to 254 map to probabilities 1 down to 1e-16, with the finest steps near 1. 255 maps to 0.
CERTAIN, IMPOSSIBLE = 0, 255
_DECADES = 16
PROBABILITIES = np.append(10.0 ** (-_DECADES * np.linspace(0, 1, IMPOSSIBLE) ** 2), 0.0)

_SECTIONS_PER_LEVEL = 4


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Return the nearest codes. The scale is fixed, so they do not depend on trie partitioning."""
    neg_log_probs = -np.log10(np.clip(probabilities, 10.0**-_DECADES, 1))
    return np.rint((IMPOSSIBLE - 1) * np.sqrt(neg_log_probs / _DECADES)).astype(
        np.uint8
    )


@dataclass(frozen=True)
class TrieLevel:
    """Nodes sorted by parent and word. Every node in the previous level must have a child."""

    parents: np.ndarray
    words: np.ndarray
    weights: np.ndarray
    backoffs: np.ndarray


def write_trie(stream: BinaryIO, levels: Iterator[TrieLevel]) -> None:
    """Write each level's sections, 8-byte aligned, then a footer with their sizes and count."""
    section_sizes = []
    for level in levels:
        starts, child_counts = runs(level.parents)
        id_spans = level.words[starts + child_counts - 1] + 1
        values = (
            np.repeat(np.cumsum(id_spans) - id_spans, child_counts) + level.words + 1
        )
        pointers = np.append(starts, len(values))
        words = np.append(0, values)
        for section in (encode(pointers), encode(words), level.weights, level.backoffs):
            stream.write(section.tobytes() + bytes(-section.nbytes % 8))
            section_sizes.append(section.nbytes)
    stream.write(np.array([*section_sizes, len(section_sizes)], "<i8").tobytes())


class Trie:
    def __init__(self, buffer: memoryview):
        data = np.frombuffer(buffer, np.uint8)
        sections, offset = [], 0
        for size in data.view("<i8")[-1 - data.view("<i8")[-1] : -1].tolist():
            sections.append(data[offset : offset + size])
            offset += size + -size % 8
        self._levels = [
            (
                EliasFano(pointers.view(np.uint64)),
                EliasFano(words.view(np.uint64)),
                *codes,
            )
            for pointers, words, *codes in zip(*[iter(sections)] * _SECTIONS_PER_LEVEL)
        ]

    def walk(
        self, columns: Sequence[np.ndarray]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the weight and back-off codes for each prefix length of the columnar n-grams.

        A prefix missing from the trie gets the codes for weight 0 and back-off 1.
        """
        num_ngrams = len(columns[0])
        rows = np.arange(num_ngrams)
        nodes = np.zeros(num_ngrams, np.int64)
        for column, (pointers, words, weights, backoffs) in zip(columns, self._levels):
            run_starts, run_lengths = runs(nodes, column[rows])
            nodes = _find_children(
                pointers, words, nodes[run_starts], column[rows[run_starts]]
            ).repeat(run_lengths)
            rows, nodes = rows[nodes >= 0], nodes[nodes >= 0]
            weight = np.full(num_ngrams, IMPOSSIBLE, np.uint8)
            backoff = np.full(num_ngrams, CERTAIN, np.uint8)
            weight[rows] = weights[nodes]
            if len(backoffs):
                backoff[rows] = backoffs[nodes]
            yield weight, backoff


def _find_children(
    pointers: EliasFano, words: EliasFano, contexts: np.ndarray, word_ids: np.ndarray
) -> np.ndarray:
    """Return the child node index for each (context, word id) pair, or -1 if not found."""
    run_starts, run_lengths = runs(contexts)
    # Contexts are mostly consecutive and so share a bound; deduplicate to decode it only once.
    bounds = np.column_stack([contexts[run_starts], contexts[run_starts] + 1]).ravel()
    bound_starts, bound_counts = runs(bounds)
    bounds = pointers.at(np.minimum(bounds[bound_starts], len(pointers) - 1)).repeat(
        bound_counts
    )
    targets = words.at(bounds[::2]).repeat(run_lengths) + word_ids + 1
    ends = bounds[1::2].repeat(run_lengths)
    positions = np.minimum(words.successor(targets), ends)
    return np.where(words.at(positions) == targets, positions - 1, -1)
