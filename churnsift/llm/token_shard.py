"""The file format for bit-packed token ids.

All numbers are little-endian. A shard contains these sections, in order:

=================  ==============================================================================
blocks             ``block_tokens`` ids each (last may be shorter), ``bits`` bits per id, LSB first
block offsets      int64: the byte offset of each block, followed by the end of the last block
document offsets   int64: the token offset of each document, followed by the total token count
document ids       int64, ascending; the first ``n_unnamed`` are null and stored as 0
footer             `FOOTER`: magic, bits, block_tokens, n_blocks, n_documents, n_unnamed
=================  ==============================================================================
"""

import struct

import numpy as np
import pyarrow as pa

from churnsift.llm.arrays import lengths_to_offsets
from churnsift.llm.task_files import open_file
from churnsift.llm.tokenization import TOKEN_DTYPE

MAGIC = b"TOKBITS1"
FOOTER = struct.Struct("<8s5q")
INDEX_DTYPE = np.dtype("<i8")
# Eight ids of any bit width end on a byte boundary, so each lane has a fixed shift.
LANES = 8


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Pack each id into ``bits`` bits, where ``bits`` is between 1 and 32."""
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"id {ids.max()} does not fit in {bits} bits")
    rows = np.pad(ids, (0, -len(ids) % LANES)).reshape(-1, LANES)
    packed = np.zeros((len(rows), bits), np.uint8)
    for lane in range(LANES):
        byte_offset, shift = divmod(lane * bits, 8)
        shifted = rows[:, lane].astype(np.uint64) << shift
        for byte in range(-(-(shift + bits) // 8)):
            packed[:, byte_offset + byte] |= (shifted >> 8 * byte).astype(np.uint8)
    return packed.tobytes()[: -(-len(ids) * bits // 8)]


def unpack_bits(packed: bytes, bits: int, count: int) -> np.ndarray:
    """Unpack the first ``count`` ids from the output of `pack_bits`."""
    rows = np.empty((-(-count // LANES), LANES), TOKEN_DTYPE)
    padded = packed + bytes(bits + 8)
    for lane in range(LANES):
        byte_offset, shift = divmod(lane * bits, 8)
        words = np.ndarray(len(rows), "<u8", padded, byte_offset, strides=bits)
        rows[:, lane] = (words >> shift) & (2**bits - 1)
    return rows.ravel()[:count]


class ShardWriter:
    """Appends documents to a shard, buffering only the index and one partial block in memory."""

    def __init__(self, stream: pa.NativeFile, bits: int, block_tokens: int):
        self.stream = stream
        self.bits = bits
        self.block_tokens = block_tokens
        self.n_tokens = 0
        self._unfinished = np.empty(0, TOKEN_DTYPE)
        self._block_offsets = [0]
        self._doc_ids: list[pa.Array] = []
        self._lengths: list[np.ndarray] = []

    def append(
        self, doc_ids: pa.Array, tokens: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Append documents. Their ids must be non-decreasing across calls, with nulls first."""
        self._doc_ids.append(pa.concat_arrays([doc_ids]))
        self._lengths.append(lengths)
        self.n_tokens += len(tokens)
        buffer = np.concatenate([self._unfinished, tokens])
        flush_count = len(buffer) - len(buffer) % self.block_tokens
        self._write_blocks(buffer[:flush_count])
        self._unfinished = buffer[flush_count:]

    def close(self) -> pa.Array:
        """Write the last block, index and footer, close the file, and return the document ids."""
        self._write_blocks(self._unfinished)
        doc_ids = pa.concat_arrays(self._doc_ids)
        doc_offsets = lengths_to_offsets(np.concatenate(self._lengths))
        for index in (
            self._block_offsets,
            doc_offsets,
            doc_ids.fill_null(0).to_numpy(),
        ):
            self.stream.write(np.asarray(index, INDEX_DTYPE).tobytes())
        counts = len(self._block_offsets) - 1, len(doc_ids), doc_ids.null_count
        self.stream.write(FOOTER.pack(MAGIC, self.bits, self.block_tokens, *counts))
        self.stream.close()
        return doc_ids

    def _write_blocks(self, tokens: np.ndarray) -> None:
        for start in range(0, len(tokens), self.block_tokens):
            block = pack_bits(tokens[start : start + self.block_tokens], self.bits)
            self.stream.write(block)
            self._block_offsets.append(self._block_offsets[-1] + len(block))


class TokenShard:
    """Random-access shard reader. Needs no Spark session, so training data loaders can use it."""

    def __init__(self, location: str):
        self._file = open_file(location)
        footer_offset = self._file.size() - FOOTER.size
        footer = (
            self._file.read_at(FOOTER.size, footer_offset)
            if footer_offset >= 0
            else b""
        )
        if not footer.startswith(MAGIC):
            self._file.close()
            raise ValueError(f"{location} is not a complete token shard")
        _, self.bits, self.block_tokens, n_blocks, n_docs, self.n_unnamed = (
            FOOTER.unpack(footer)
        )
        size = (n_blocks + 2 * n_docs + 2) * INDEX_DTYPE.itemsize
        index = np.frombuffer(
            self._file.read_at(size, footer_offset - size), INDEX_DTYPE
        )
        self.block_offsets, self.doc_offsets, self.doc_ids = np.split(
            index, [n_blocks + 1, n_blocks + n_docs + 2]
        )

    def __enter__(self) -> "TokenShard":
        return self

    def __exit__(self, *_) -> None:
        self._file.close()

    def __len__(self) -> int:
        return int(self.doc_offsets[-1])

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, reading only the blocks that contain them."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError(
                f"tokens {start} to {stop} are outside a shard of {len(self)}"
            )
        first_block = start // self.block_tokens
        bounds = self.block_offsets[first_block : -(-stop // self.block_tokens) + 1]
        data = self._file.read_at(bounds[-1] - bounds[0], bounds[0])
        base_offset = first_block * self.block_tokens
        ids = np.empty(stop - base_offset, TOKEN_DTYPE)
        for block, offset in enumerate(range(0, len(ids), self.block_tokens)):
            block_view = ids[offset : offset + self.block_tokens]
            packed = data[bounds[block] - bounds[0] : bounds[block + 1] - bounds[0]]
            block_view[:] = unpack_bits(packed, self.bits, len(block_view))
        return ids[start - base_offset :]

    def document(self, doc_id: int) -> np.ndarray:
        """Return the token ids of the first document with the given ``doc_id``."""
        row = self.n_unnamed + np.searchsorted(self.doc_ids[self.n_unnamed :], doc_id)
        if row == len(self.doc_ids) or self.doc_ids[row] != doc_id:
            raise KeyError(doc_id)
        return self.tokens(self.doc_offsets[row], self.doc_offsets[row + 1])
