"""Read and write the Zstandard seekable format: independent frames followed by a seek table.

The seek table stores frame sizes in a skippable frame, so any Zstandard decoder can read the file
as a single stream.
"""

import struct
from itertools import accumulate

import pyarrow as pa
import zstandard

from tunemill.errors import DataQualityError

# Binary layouts and magic numbers defined by the seekable format specification.
_TABLE_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1


class SeekableWriter:
    """Groups records into frames of about ``frame_bytes``. No record spans two frames."""

    def __init__(self, sink: pa.NativeFile, frame_bytes: int) -> None:
        self.content_bytes = 0
        self._sink = sink
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._frame = bytearray()
        self._entries: list[bytes] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and offset within that frame."""
        position = len(self._entries), len(self._frame)
        self._frame += record
        self.content_bytes += len(record)
        if len(self._frame) >= self._frame_bytes:
            self._end_frame()
        return position

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        if self._frame:
            self._end_frame()
        table = b"".join(
            [*self._entries, _FOOTER.pack(len(self._entries), 0, _SEEKABLE_MAGIC)]
        )
        self._sink.write(_TABLE_HEADER.pack(_SKIPPABLE_MAGIC, len(table)) + table)

    def _end_frame(self) -> None:
        compressed = self._compressor.compress(self._frame)
        self._sink.write(compressed)
        self._entries.append(_ENTRY.pack(len(compressed), len(self._frame)))
        self._frame.clear()


class SeekableReader:
    """Reads individual frames. Raises ``DataQualityError`` on truncated or corrupt data."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        table_end = source.size() - _FOOTER.size
        footer = (
            source.read_at(_FOOTER.size, table_end)
            if table_end > 0
            else bytes(_FOOTER.size)
        )
        frame_count, descriptor, magic = _FOOTER.unpack(footer)
        table_start = table_end - frame_count * _ENTRY.size
        if magic != _SEEKABLE_MAGIC or descriptor or table_start < _TABLE_HEADER.size:
            raise DataQualityError("The bundle does not end in a seek table.")
        entries = _ENTRY.iter_unpack(
            source.read_at(table_end - table_start, table_start)
        )
        self._bounds = list(accumulate((size for size, _ in entries), initial=0))

    def __len__(self) -> int:
        return len(self._bounds) - 1

    def frame(self, index: int) -> bytes:
        """Read and decompress the frame at ``index``."""
        start, end = self._bounds[index : index + 2]
        try:
            return self._decompressor.decompress(
                self._source.read_at(end - start, start)
            )
        except zstandard.ZstdError as error:
            raise DataQualityError(
                f"Frame {index} of the bundle is damaged: {error}"
            ) from error
