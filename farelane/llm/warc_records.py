"""Locate and validate the records in a WARC file (ISO 28500), uncompressed or gzipped per record.

Records are detected by their start marker rather than the previous record's length, so a task can
start at any offset and corruption does not hide later records. A record's extent runs to the next
marker, so each byte belongs to exactly one extent. In an uncompressed file, a WARC file nested in a
payload is parsed as additional records, consistently across replicas.
"""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

_CHUNK_BYTES = 2**20
_MAX_HEADER_BYTES = 2**20

# Large enough to cover a gzip header and the Huffman tables before the first decompressed byte.
_LOOKAHEAD_BYTES = 2048

_BLANK_LINE = b"\r\n\r\n"
_GZIP_START_PATTERN = re.compile(rb"\x1f\x8b\x08")
_PLAIN_START_PATTERN = re.compile(rb"WARC/(?<=\r\n\r\nWARC/)\d\.\d+\r\n")
_HEADER_FIELD_PATTERN = re.compile(r"^([\w-]+):[ \t]*(.*?)\s*$", re.MULTILINE)


class Inspection(NamedTuple):
    """A record's header identifiers and condition: ``sound``, ``corrupt`` or ``stray_bytes``."""

    record_id: str | None
    target_uri: str | None
    condition: str


def hash_records(
    file: pa.NativeFile, gzipped: bool, start: int, end: int
) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, length and raw-byte SHA-256 of each extent starting in ``[start, end)``."""
    size, digest = file.size(), hashlib.sha256()
    record_start = 0 if start == 0 else None
    for position in range(start, size, _CHUNK_BYTES):
        base = max(0, position - len(_BLANK_LINE))
        stop = min(position + _CHUNK_BYTES, size)
        buffer = memoryview(
            file.read_at(min(stop + _LOOKAHEAD_BYTES, size) - base, base)
        )
        for boundary in _find_record_offsets(
            buffer, gzipped, max(position, 1) - base, stop - base
        ):
            if record_start is not None:
                digest.update(buffer[position - base : boundary])
                yield record_start, base + boundary - record_start, digest.digest()
            if base + boundary >= end:
                return
            record_start = position = base + boundary
            digest = hashlib.sha256()
        if record_start is None and stop >= end:
            return
        digest.update(buffer[position - base : stop - base])
    if record_start is not None:
        yield record_start, size - record_start, digest.digest()


def inspect_record(
    file: pa.NativeFile, gzipped: bool, offset: int, length: int
) -> Inspection:
    """Validate an extent against its own gzip checksum, Content-Length and WARC-Block-Digest."""
    extent = _Extent(file, gzipped, offset, length)
    fields = {}
    try:
        prefix = extent.read(_MAX_HEADER_BYTES)
        header, _, rest = prefix.partition(_BLANK_LINE)
        field_pairs = _HEADER_FIELD_PATTERN.findall(header.decode(errors="replace"))
        fields = {name.lower(): value for name, value in field_pairs}
        extent.put_back(rest)
        is_valid = header.startswith(b"WARC/") and _is_valid_block(extent, fields)
        condition = (
            "corrupt"
            if not is_valid
            else "sound" if extent.is_used_up() else "stray_bytes"
        )
    except (zlib.error, EOFError):
        condition = "corrupt"
    return Inspection(
        fields.get("warc-record-id"), fields.get("warc-target-uri"), condition
    )


def _find_record_offsets(
    buffer: memoryview, gzipped: bool, start: int, end: int
) -> Iterator[int]:
    for match in (_GZIP_START_PATTERN if gzipped else _PLAIN_START_PATTERN).finditer(
        buffer, start
    ):
        pos = match.start()
        if pos < end and (
            not gzipped or _is_gzipped_warc_header(buffer[pos : pos + _LOOKAHEAD_BYTES])
        ):
            yield pos


def _is_gzipped_warc_header(prefix: memoryview) -> bool:
    try:
        return zlib.decompressobj(wbits=31).decompress(prefix, 5) == b"WARC/"
    except zlib.error:
        return False


def _is_valid_block(extent: "_Extent", fields: dict[str, str]) -> bool:
    if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
        return False
    algorithm, _, expected_digest = (
        fields.get("warc-block-digest", "").lower().partition(":")
    )
    supported = algorithm in ("md5", "sha1", "sha256", "sha512")
    digest = hashlib.new(algorithm if supported else "sha1")
    unread = int(fields["content-length"])
    while unread and (chunk := extent.read(min(unread, _CHUNK_BYTES))):
        digest.update(chunk)
        unread -= len(chunk)
    encodings = digest.hexdigest(), base64.b32encode(
        digest.digest()
    ).decode().lower().rstrip("=")
    digest_ok = not supported or expected_digest.rstrip("=") in encodings
    return digest_ok and extent.read(len(_BLANK_LINE)) == _BLANK_LINE


class _Extent:
    """A streaming extent reader that decompresses incrementally to support records of any size."""

    def __init__(self, file: pa.NativeFile, gzipped: bool, offset: int, length: int):
        self._stored = file.get_stream(offset, length)
        self._member = zlib.decompressobj(wbits=31) if gzipped else None
        self._ahead = b""

    def read(self, size: int) -> bytes:
        """Read ``size`` bytes, returning fewer only at the end of the stream."""
        while len(self._ahead) < size and (chunk := self._next_chunk()) is not None:
            self._ahead += chunk
        content, self._ahead = self._ahead[:size], self._ahead[size:]
        return content

    def put_back(self, content: bytes) -> None:
        self._ahead = content + self._ahead

    def is_used_up(self) -> bool:
        unread = self.read(1) or self._stored.read(1)
        return not (unread or (self._member and self._member.unused_data))

    def _next_chunk(self) -> bytes | None:
        if not self._member:
            return self._stored.read(_CHUNK_BYTES) or None
        if self._member.eof:
            return None
        if not (
            compressed := self._member.unconsumed_tail
            or self._stored.read(_CHUNK_BYTES)
        ):
            raise EOFError("the gzip member is cut short")
        return self._member.decompress(compressed, _CHUNK_BYTES)
