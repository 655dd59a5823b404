"""Serialize and parse WARC 1.1 records, and recover them from possibly corrupt archives."""

import base64
import hashlib
import re
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import chain

import pyarrow as pa

from genestrata.sources.compression import find_first_gzip_member

RECORD_END = b"\r\n\r\n"
GZIP = 16 + zlib.MAX_WBITS

_RECORD_START = re.compile(rb"WARC/\d{1,2}\.\d{1,2}\r?\n")
_HEAD_END = re.compile(rb"\n(?:(\r?\n)|(?=%s))" % _RECORD_START.pattern)
_BLOCK_END = re.compile(rb"\r?\n\r?\n|[\r\n]*(?:WARC/|\Z)")
# Maximum number of bytes needed to match any of the patterns above.
_PATTERN_BYTES = 16
_BLOCK_BYTES = 2**18

# Called with an error message for each corrupt section, before reading resumes after it.
CorruptionHandler = Callable[[str], None]


def format_sha1_base32(sha1: bytes) -> str:
    """Encode a SHA-1 digest in base32, as used in WARC headers."""
    return base64.b32encode(sha1).decode()


def payload_digest(payload: bytes) -> str:
    """Return the base32-encoded SHA-1 digest of ``payload``."""
    return format_sha1_base32(hashlib.sha1(payload).digest())


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting ``None`` fields. Values must not contain line breaks."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    header = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n"
    return b"".join((header.encode(), block, RECORD_END))


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse the fields after the first line of a WARC or HTTP header, keyed by lowercase name."""
    fields, name = {}, ""
    for line in header.decode(errors="replace").split("\n")[1:]:
        if name and line.startswith((" ", "\t")):
            fields[name] += " " + line.strip(" \t\r")
        elif ":" in line:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip(" \t\r")
    return fields


def parse_member(member: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a gzip member from ``iter_record_members`` into header fields and a content block."""
    record = zlib.decompress(member, GZIP)
    header_size = _HEAD_END.search(record).end()
    return parse_fields(record[:header_size]), record[header_size : -len(RECORD_END)]


def _decompress_members(
    source: pa.NativeFile, on_corruption: CorruptionHandler
) -> Iterator[bytes]:
    """Yield the decompressed content of all gzip members, resyncing after a corrupt member."""
    pending, size = b"", source.size()
    while pending := pending or source.read(_BLOCK_BYTES):
        if not (pending := pending.lstrip(b"\0")):
            continue
        member_offset = source.tell() - len(pending)
        decompressor = zlib.decompressobj(GZIP)
        try:
            while not decompressor.eof:
                pending = pending or source.read(_BLOCK_BYTES)
                if (
                    not (block := decompressor.decompress(pending, _BLOCK_BYTES))
                    and not pending
                ):
                    raise zlib.error("it is cut short")
                pending = (
                    decompressor.unused_data
                    if decompressor.eof
                    else decompressor.unconsumed_tail
                )
                yield block
        except zlib.error as exc:
            on_corruption(f"the gzip member at byte {member_offset} is damaged: {exc}")
            source.seek(find_first_gzip_member(source, member_offset + 1, size) or size)
            pending = b""


def _read_content(
    source: pa.NativeFile, on_corruption: CorruptionHandler
) -> Iterator[bytes]:
    is_compressed = source.read(2) == b"\x1f\x8b"
    source.seek(0)
    raw_blocks = iter(lambda: source.read(_BLOCK_BYTES), b"")
    return _decompress_members(source, on_corruption) if is_compressed else raw_blocks


class _PushbackBuffer:
    """A read buffer over a stream of blocks that supports pushing consumed bytes back."""

    def __init__(self, blocks: Iterator[bytes]) -> None:
        self.data, self._blocks = bytearray(), blocks

    def extend(self) -> bool:
        block = next(self._blocks, None)
        self.data += block or b""
        return block is not None

    def take(self, size: int) -> Iterator[bytearray]:
        while size and (self.data or self.extend()):
            chunk = self.data[:size]
            del self.data[:size]
            size -= len(chunk)
            yield chunk

    def give_back(self, blocks: Iterable[bytes]) -> None:
        self.data, self._blocks = bytearray(), chain(blocks, [self.data], self._blocks)


def _skip_to_record(window: _PushbackBuffer, on_corruption: CorruptionHandler) -> bool:
    """Discard bytes up to the start of the next record, and return whether one was found."""
    skipped_bytes, has_more = 0, True
    while not (match := _RECORD_START.search(window.data)) and has_more:
        skipped_bytes += len(window.data[:-_PATTERN_BYTES].strip())
        del window.data[:-_PATTERN_BYTES]
        has_more = window.extend()
    skipped_bytes += len(
        b"".join(window.take(match.start() if match else len(window.data))).strip()
    )
    if skipped_bytes:
        on_corruption(f"{skipped_bytes} bytes belong to no record")
    return bool(match)


def _read_header(window: _PushbackBuffer) -> bytes | None:
    """Read a header of any length; return ``None`` if EOF or the next record truncates it."""
    search_start = 0
    while not (terminator := _HEAD_END.search(window.data, search_start)):
        search_start = len(window.data) - _PATTERN_BYTES
        if not window.extend():
            window.data.clear()
            return None
    is_complete = terminator.lastindex is not None
    header = b"".join(window.take(terminator.end()))
    return header if is_complete else None


def _read_member(
    window: _PushbackBuffer, header: bytes, length: int, level: int
) -> bytes | None:
    """Read a record's content block and return the whole record as a gzip member.

    If the record does not end after ``length`` bytes, push them back and return ``None``.
    """
    compressor = zlib.compressobj(level, wbits=GZIP)
    compressed_chunks = [compressor.compress(header)]
    for chunk in window.take(length):
        compressed_chunks.append(compressor.compress(chunk))
        length -= len(chunk)
    while len(window.data) < _PATTERN_BYTES and window.extend():
        pass
    if not length and _BLOCK_END.match(window.data):
        return b"".join(
            [*compressed_chunks, compressor.compress(RECORD_END), compressor.flush()]
        )
    consumed = pa.BufferReader(b"".join([*compressed_chunks, compressor.flush()]))
    replay_stream = pa.CompressedInputStream(consumed, "gzip")
    replay_stream.read(len(header))
    window.give_back(iter(lambda: replay_stream.read(_BLOCK_BYTES), b""))
    return None


def iter_record_members(
    source: pa.NativeFile, level: int, on_corruption: CorruptionHandler
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Decompress an archive in one pass, yielding each record's fields and its own gzip member."""
    window = _PushbackBuffer(_read_content(source, on_corruption))
    while _skip_to_record(window, on_corruption):
        fields = parse_fields(header := _read_header(window) or b"")
        if not re.fullmatch("[0-9]{1,18}", length := fields.get("content-length", "")):
            on_corruption("a record's head does not end or gives no length")
        elif member := _read_member(window, header, int(length), level):
            yield fields, member
        else:
            on_corruption(f"a record does not end after its {length} bytes")
