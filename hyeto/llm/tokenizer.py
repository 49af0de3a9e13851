"""A BPE tokenizer, loaded from a public ranks file and serialised with the tasks that use it."""

import base64
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import regex
import tiktoken

FOLDER_VARIABLE = "TOKENIZER_DIR"
DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization pattern expected by these vocabularies, applied before the BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# BPE merging is quadratic in word length, so texts are encoded in chunks.
_CHUNK_CHARS = 8192
_LAST_WORD_END = r"(?r)(?<=\S)[ \n]"


@dataclass(frozen=True)
class Tokenizer:
    ranks: dict[bytes, int]

    @classmethod
    def from_file(cls, path: str | None = None) -> Self:
        """Load a ranks file, defaulting to the multilingual one in ``$TOKENIZER_DIR``."""
        ranks_file = (
            Path(path) if path else Path(os.environ[FOLDER_VARIABLE], DEFAULT_RANKS)
        )
        entries = (line.split() for line in ranks_file.read_bytes().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    @property
    def end_of_text(self) -> int:
        return max(self.ranks.values()) + 1

    def encoder(self) -> Callable[[str], list[int]]:
        """Return a function that encodes a text as token ids followed by ``end_of_text``.

        Chunks end at word boundaries, so chunking does not affect the tokens. Only a run of more
        than 8,192 characters without such a boundary is split at the chunk size limit.
        """
        encoding = tiktoken.Encoding(
            "ranks",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )
        eot_id = self.end_of_text

        def encode(text: str) -> list[int]:
            token_ids = []
            for chunk in _iter_chunks(text):
                token_ids += encoding.encode_ordinary(chunk)
            token_ids.append(eot_id)
            return token_ids

        return encode


def _iter_chunks(text: str) -> Iterator[str]:
    start = 0
    while len(text) - start > _CHUNK_CHARS:
        word_end = regex.search(_LAST_WORD_END, text[start : start + _CHUNK_CHARS])
        stop = start + (word_end.start() if word_end else _CHUNK_CHARS)
        yield text[start:stop]
        start = stop
    yield text[start:]
