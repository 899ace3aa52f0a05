"""The Zstandard seekable format: independent frames followed by a skippable frame with a seek table of their sizes.

Any Zstandard decoder can read the file as a single stream, while the seek table allows random access to each frame.
"""

import io
import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard

# Magic numbers and layouts from the format's specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")


class SeekableWriter:
    def __init__(self, file: BinaryIO, level: int = 3) -> None:
        self._file, self._entries = file, []
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)

    def write_frame(self, content: bytes) -> int:
        """Compress and append one frame, and return its index."""
        frame = self._compressor.compress(content)
        self._file.write(frame)
        self._entries.append(_ENTRY.pack(len(frame), len(content)))
        return len(self._entries) - 1

    def finish(self) -> None:
        """Append the seek table. Checksums are omitted because every frame has its own."""
        seek_table = b"".join(self._entries) + _FOOTER.pack(
            len(self._entries), 0, _SEEKABLE_MAGIC
        )
        self._file.write(_HEADER.pack(_SKIPPABLE_MAGIC, len(seek_table)) + seek_table)


class SeekableReader:
    """Reads files written by ``SeekableWriter``. Raises an error if the file is truncated or corrupt."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        file_size = file.seek(0, io.SEEK_END)
        num_frames, descriptor, magic = _FOOTER.unpack(
            self._read(file_size - _FOOTER.size, _FOOTER.size)
        )
        if (descriptor, magic) != (0, _SEEKABLE_MAGIC):
            raise ValueError("The file does not end in a seek table.")
        table_start = file_size - _FOOTER.size - num_frames * _ENTRY.size
        entries = _ENTRY.iter_unpack(self._read(table_start, num_frames * _ENTRY.size))
        self._starts = [
            0,
            *accumulate(compressed_size for compressed_size, _ in entries),
        ]
        if self._starts[-1] + _HEADER.size != table_start:
            raise ValueError("The seek table does not match the size of the file.")

    def __len__(self) -> int:
        return len(self._starts) - 1

    def frame(self, index: int) -> bytes:
        start, end = self._starts[index : index + 2]
        return zstandard.decompress(self._read(start, end - start))

    def _read(self, offset: int, length: int) -> bytes:
        if offset < 0:
            raise ValueError("The file is too short to hold its seek table.")
        self._file.seek(offset)
        return self._file.read(length)
