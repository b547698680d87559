"""Reader and writer for the Zstandard seekable format.

A file consists of independent Zstandard frames followed by a seek table with per-frame checksums.
A skippable frame just before the table stores a 64-bit key for each data frame. Any Zstandard
decoder can read the file sequentially and will output only the data frames' contents.
"""

import struct
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

# Magic numbers for the keys frame, the seek table frame and the seek table footer.
_KEYS_MAGIC = 0x184D2A50
_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80

_HEADER, _HEADER_BYTES = "<II", 8
_FOOTER, _FOOTER_BYTES = "<IBI", 9
_ENTRY_DTYPE = np.dtype([("compressed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
_KEY_DTYPE = np.dtype("<i8")


class CorruptFileError(ValueError):
    """Raised when a file is truncated or a frame fails checksum validation."""


class SeekableWriter:
    def __init__(self, stream: BinaryIO, level: int = 3):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._keys, self._entries = [], []

    def __len__(self) -> int:
        return len(self._keys)

    def add(self, key: int, content: bytes) -> None:
        self._keys.append(key)
        self._write(self._compressor.compress(content), content)

    def finish(self) -> None:
        keys = np.array(self._keys, _KEY_DTYPE).tobytes()
        self._write(
            _build_skippable_frame(_KEYS_MAGIC, keys + xxhash.xxh64_digest(keys)), b""
        )
        footer = struct.pack(_FOOTER, len(self._entries), _CHECKSUM_FLAG, _FOOTER_MAGIC)
        seek_table = np.array(self._entries, _ENTRY_DTYPE).tobytes()
        self._stream.write(_build_skippable_frame(_TABLE_MAGIC, seek_table + footer))

    def _write(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._entries.append((len(frame), len(content), _checksum(content)))


class SeekableReader:
    """Random-access reader that loads only the frame `keys` and uncompressed `sizes` on open."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        end = stream.seek(0, 2) - _FOOTER_BYTES
        n_frames, flags, magic = struct.unpack(_FOOTER, self._read(end, _FOOTER_BYTES))
        if (flags, magic) != (_CHECKSUM_FLAG, _FOOTER_MAGIC):
            raise CorruptFileError("the file does not end in a seek table")
        table_start = end - n_frames * _ENTRY_DTYPE.itemsize
        self._entries = np.frombuffer(
            self._read(table_start, end - table_start), _ENTRY_DTYPE
        )
        self._ends = np.cumsum(self._entries["compressed"], dtype=np.int64)
        if not n_frames or self._ends[-1] != table_start - _HEADER_BYTES:
            raise CorruptFileError("the seek table does not add up to the file")
        keys_payload = self._frame(-1)[_HEADER_BYTES:]
        if xxhash.xxh64_digest(keys_payload[:-8]) != keys_payload[-8:]:
            raise CorruptFileError("the keys do not match their checksum")
        self.keys = np.frombuffer(keys_payload[:-8], _KEY_DTYPE)
        self.sizes = self._entries["size"][:-1].astype(np.int64)

    def contents(self, frame_indices: Iterable[int]) -> Iterator[bytes]:
        """Decompress, validate and yield only the frames at the given indices."""
        decompressor = zstandard.ZstdDecompressor()
        for index in frame_indices:
            try:
                content = decompressor.decompress(self._frame(index))
            except zstandard.ZstdError as error:
                raise CorruptFileError(
                    f"frame {index} cannot be decompressed"
                ) from error
            if (len(content), _checksum(content)) != self._entries[index].item()[1:]:
                raise CorruptFileError(f"frame {index} does not match its checksum")
            yield content

    def _frame(self, index: int) -> bytes:
        size = int(self._entries["compressed"][index])
        return self._read(int(self._ends[index]) - size, size)

    def _read(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise CorruptFileError("the file is shorter than its seek table")
        self._stream.seek(offset)
        return self._stream.read(size)


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_HEADER, magic, len(content)) + content


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
