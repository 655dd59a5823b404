"""Read byte ranges of compressed files.

A gzip file can consist of multiple concatenated *members*, as produced by ``bgzip`` or ``cat``.
Each member decompresses independently, so the file can be split at any member boundary. Boundaries
are not indexed, so they are detected by searching for the magic bytes and attempting to decompress.
"""

import zlib
from collections.abc import Iterator

import pyarrow as pa

from genestrata.operators.blocks import runs_on_executors

GZIP_SUFFIX = ".gz"
CODECS = {GZIP_SUFFIX: "gzip", ".bz2": "bz2", ".zst": "zstd"}

# Magic bytes at the start of every gzip member.
_GZIP_MAGIC = b"\x1f\x8b\x08"
_PROBE_BYTES = 2**17
_SEARCH_BYTES = 2**20


@runs_on_executors
def content(
    file: pa.NativeFile, path: str, start: int, stop: int, block_bytes: int
) -> Iterator[bytes]:
    """Yield the byte range ``[start, stop)`` in blocks, decompressed based on the ``path`` suffix.

    Raises ``OSError`` if a compressed range is not made up of whole members with valid checksums.
    """
    stream = file.get_stream(start, stop - start)
    if codec := next(
        (name for suffix, name in CODECS.items() if path.endswith(suffix)), None
    ):
        stream = pa.CompressedInputStream(stream, codec)
    while block := stream.read(block_bytes):
        yield block


def _can_decompress(data: bytes) -> bool:
    try:
        zlib.decompressobj(16 + zlib.MAX_WBITS).decompress(data, 8 * _PROBE_BYTES)
    except zlib.error:
        return False
    return True


def find_first_gzip_member(file: pa.NativeFile, start: int, stop: int) -> int | None:
    """Return the offset of the first candidate gzip member in ``[start, stop)``, or ``None``.

    False positives are possible, e.g. when one gzip file is stored inside another. An offset is
    confirmed once ``content`` has read up to it from an already confirmed offset without error.
    """
    for block_start in range(start, stop, _SEARCH_BYTES):
        block = file.read_at(
            min(_SEARCH_BYTES, stop - block_start) + len(_GZIP_MAGIC) - 1, block_start
        )
        match_index = -1
        while (match_index := block.find(_GZIP_MAGIC, match_index + 1)) >= 0:
            if _can_decompress(file.read_at(_PROBE_BYTES, block_start + match_index)):
                return block_start + match_index
    return None
