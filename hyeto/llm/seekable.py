"""The Zstandard seekable format: independent frames, followed by a seek table of their sizes.

The seek table is stored in a skippable frame, so any Zstandard tool reads the file as one stream.
"""

import struct
from typing import BinaryIO

import numpy as np
import zstandard

# Magic numbers and struct layouts from the format specification, all little-endian.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_TABLE_HEADER = "<II"
_TABLE_ENTRY = "<II"
_TABLE_FOOTER = "<IBI"
_CHECKSUM_FLAG = 0x80


class SeekableWriter:
    def __init__(self, stream: BinaryIO, level: int):
        self._stream, self._entries = stream, []
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)

    def add_frame(self, content: bytes) -> int:
        """Write a compressed frame and return its index."""
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._entries.append(struct.pack(_TABLE_ENTRY, len(frame), len(content)))
        return len(self._entries) - 1

    def finish(self) -> None:
        footer = struct.pack(_TABLE_FOOTER, len(self._entries), 0, _SEEKABLE_MAGIC)
        seek_table = b"".join(self._entries) + footer
        self._stream.write(
            struct.pack(_TABLE_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )


class SeekableReader:
    def __init__(self, stream: BinaryIO):
        footer_size = struct.calcsize(_TABLE_FOOTER)
        stream.seek(-footer_size, 2)
        num_frames, flags, magic = struct.unpack(
            _TABLE_FOOTER, stream.read(footer_size)
        )
        if magic != _SEEKABLE_MAGIC:
            raise ValueError("the file does not end in a seek table")
        num_fields = 3 if flags & _CHECKSUM_FLAG else 2
        stream.seek(-footer_size - 4 * num_fields * num_frames, 2)
        sizes = np.frombuffer(stream.read(4 * num_fields * num_frames), "<u4")[
            ::num_fields
        ]
        self._stream = stream
        self._offsets = [0, *np.cumsum(sizes, dtype=np.int64).tolist()]

    def __len__(self) -> int:
        return len(self._offsets) - 1

    def frame(self, index: int) -> bytes:
        """Decompress a single frame without reading the rest of the file."""
        start, end = self._offsets[index : index + 2]
        self._stream.seek(start)
        return zstandard.decompress(self._stream.read(end - start))
