"""Conversions between Arrow string columns and flat byte arrays."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A, C, G and T are encoded as 0 to 3, so codes sort lexicographically and 3 - code is the complement.
UNKNOWN_BASE = 4
LETTERS = np.frombuffer(b"ACGTN", np.uint8)
_BASE_CODES = bytes(b"ACGT".find(letter) % 5 for letter in range(256))
# Each packed byte holds three base-6 digits. The digit 5 pads the last byte of a row.
_PADDING_CODE = 5
_UNPACK_TABLE = np.array(
    [(byte // 36, byte // 6 % 6, byte % 6) for byte in range(6**3)], np.uint8
)
_PACKED_TYPES = (pa.binary(), pa.large_binary())
_CHUNK_BYTES = 1 << 17
_COMPLEMENT = str.maketrans("ACGT", "TGCA")


class RaggedArray(NamedTuple):
    """Variable-length rows stored contiguously: row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        """The start offset of each row in `values`."""
        return self.offsets[:-1]

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    def row_of_values(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.starts), dtype=np.int32), self.lengths)


def iter_batch_chunks(
    batch: pa.RecordBatch, chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices of about `chunk_bytes`, so that per-base arrays fit in the CPU cache."""
    step = max(1, len(batch) * chunk_bytes // max(batch.nbytes, 1))
    return (batch.slice(start, step) for start in range(0, len(batch), step))


def iter_column_chunks(column: pa.Array | pa.ChunkedArray) -> Iterator[pa.Array]:
    """Apply `iter_batch_chunks` to one column, with the same number of bases per chunk whether packed or not."""
    size = _CHUNK_BYTES // 3 if column.type in _PACKED_TYPES else _CHUNK_BYTES
    return (
        chunk[0]
        for batch in pa.table({"column": column}).to_batches()
        for chunk in iter_batch_chunks(batch, size)
    )


def run_starts(batch: pa.RecordBatch, keys: list[str]) -> np.ndarray:
    """Return the first row index of each run of equal `keys`. The key columns must be non-null."""
    is_new = np.arange(len(batch)) == 0
    for key in keys:
        is_new[1:] |= np.asarray(pc.not_equal(batch[key][1:], batch[key][:-1]))
    return np.flatnonzero(is_new)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> RaggedArray:
    """Return the bytes of a string or binary column. Nulls become empty rows."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = (column.fill_null("") if column.null_count else column).cast(
        pa.large_binary()
    )
    _, offset_buffer, value_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(value_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    return RaggedArray(values, offsets - offsets[0])


def base_codes(column: pa.Array | pa.ChunkedArray) -> RaggedArray:
    """Convert a column of uppercase sequences, or a binary column from `pack_bases`, to base codes."""
    if column.type in _PACKED_TYPES:
        packed, offsets = text_bytes(column)
        codes = _UNPACK_TABLE.take(packed, axis=0).ravel()
        padding_idx = np.flatnonzero(codes == _PADDING_CODE)
        return RaggedArray(
            np.delete(codes, padding_idx),
            3 * offsets - np.searchsorted(padding_idx, 3 * offsets),
        )
    letters, offsets = text_bytes(column)
    return RaggedArray(
        np.frombuffer(letters.tobytes().translate(_BASE_CODES), np.uint8), offsets
    )


def pack_bases(column: pa.Array) -> pa.Array:
    """Pack uppercase sequences at three bases per byte."""
    chunks = [pa.array([], pa.binary())]
    for seqs in map(base_codes, iter_column_chunks(column)):
        codes = np.insert(
            seqs.values, np.repeat(seqs.offsets[1:], -seqs.lengths % 3), _PADDING_CODE
        )
        packed = 36 * codes[::3] + 6 * codes[1::3] + codes[2::3]
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(-(-seqs.lengths // 3)).astype(np.int32)),
            pa.py_buffer(packed),
        ]
        chunks.append(pa.Array.from_buffers(pa.binary(), len(seqs.starts), buffers))
    return pa.concat_arrays(chunks)


def unpack_bases(column: pa.Array) -> pa.Array:
    """Decode the output of `pack_bases` back to sequences."""
    chunks = (
        decode_sequences(seqs.values, seqs.lengths)
        for seqs in map(base_codes, iter_column_chunks(column))
    )
    return pa.concat_arrays([pa.array([], pa.string()), *chunks])


def decode_sequences(codes: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build a string column from concatenated base codes and row lengths."""
    offsets = pa.py_buffer(lengths_to_offsets(lengths))
    letters = pa.py_buffer(LETTERS.take(codes))
    return pa.LargeStringArray.from_buffers(len(lengths), offsets, letters).cast(
        pa.string()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `[start, start + length)`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def append_reverse_complement(codes: np.ndarray) -> np.ndarray:
    """Append the reverse complement to `codes`, so that positions i and -1 - i are complementary."""
    return np.concatenate(
        [codes, np.where(codes == UNKNOWN_BASE, codes, codes ^ 3)[::-1]]
    )


def reverse_complement(seq: str) -> str:
    """Return the reverse complement of a single sequence."""
    return seq.translate(_COMPLEMENT)[::-1]
