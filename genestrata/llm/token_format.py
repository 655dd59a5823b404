"""The file format for token ids. Each file is self-contained and supports random access.

All values are little-endian. A file contains, in order: the header; one code length per token id in
the vocabulary; the id, null flag and token count of each document; the bit offset of each block and
of the end of the stream; and the Huffman-coded token ids.
"""

import struct
from functools import cached_property

import numpy as np
import pyarrow as pa

from genestrata.llm.huffman import CanonicalCode

SUFFIX = ".tokens"

_MAGIC = b"GSTOKEN1"
# Magic, tokens per block, vocabulary size, document count, token count, tokens in preceding files.
_HEADER = struct.Struct("<8sIIQQQ")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("n_tokens", "<u4")])
_CHECKPOINT_DTYPE = np.dtype("<i8")


def encode_file(
    doc_ids: pa.Array,
    doc_lengths: np.ndarray,
    ids: np.ndarray,
    start: int,
    code: CanonicalCode,
    block_ids: int,
) -> list[bytes]:
    """Serialize documents into ordered file sections. ``doc_lengths`` gives their token counts."""
    doc_index = np.empty(len(doc_lengths), _DOCUMENT_DTYPE)
    doc_index["doc_id"] = doc_ids.fill_null(0).to_numpy()
    doc_index["is_null"] = doc_ids.is_null().to_numpy(zero_copy_only=False)
    doc_index["n_tokens"] = doc_lengths
    stream, checkpoints = code.encode(ids, block_ids)
    header = _HEADER.pack(
        _MAGIC, block_ids, len(code.lengths), len(doc_lengths), len(ids), start
    )
    tables = (code.lengths, doc_index, checkpoints.astype(_CHECKPOINT_DTYPE))
    return [header, *(table.tobytes() for table in tables), stream]


class TokenFile:
    """Reader for an open file of ``token_count`` ids, beginning at corpus offset ``start``."""

    def __init__(self, file: pa.NativeFile) -> None:
        magic, self._block_ids, vocab_size, doc_count, self.token_count, self.start = (
            _HEADER.unpack(file.read(_HEADER.size))
        )
        if magic != _MAGIC:
            raise ValueError("this is no token file")

        def read_array(dtype: np.dtype, count: int) -> np.ndarray:
            return np.frombuffer(file.read(count * dtype.itemsize), dtype, count)

        self.code = CanonicalCode(read_array(np.dtype(np.uint8), vocab_size))
        self._listed = read_array(_DOCUMENT_DTYPE, doc_count)
        self._checkpoints = read_array(
            _CHECKPOINT_DTYPE, -(-self.token_count // self._block_ids) + 1
        )
        self._file = file
        self._stream_offset = file.tell()

    @cached_property
    def doc_ids(self) -> pa.Array:
        """The document ids, in file order."""
        return pa.array(
            self._listed["doc_id"].copy(), mask=self._listed["is_null"].copy()
        )

    @cached_property
    def bounds(self) -> np.ndarray:
        """The token offset of each document in this file, followed by the end offset."""
        return np.r_[0, np.cumsum(self._listed["n_tokens"], dtype=np.int64)]

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return this file's token ids in ``[start, stop)``, reading only the blocks needed."""
        if not 0 <= start <= stop <= self.token_count:
            raise IndexError(f"the file has no ids {start} to {stop}")
        start_block = start // self._block_ids
        stop_block = -(-stop // self._block_ids)
        checkpoints = self._checkpoints[start_block : stop_block + 1]
        byte_offset = int(checkpoints[0]) // 8
        byte_count = (int(checkpoints[-1]) + 7) // 8 - byte_offset
        stream = self._file.read_at(byte_count, self._stream_offset + byte_offset)
        if len(stream) < byte_count:
            raise ValueError("the token file is cut short")
        ids = self.code.decode(
            stream, checkpoints[:-1] - 8 * byte_offset, self._block_ids
        )
        return ids[start - start_block * self._block_ids :][: stop - start]
