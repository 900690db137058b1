"""Edit distance for long, similar strings. Runtime scales with the edit count instead of the squared length."""

from itertools import count

import numpy as np
import pyarrow as pa

from strandloom.kernels.ragged import iter_batch_chunks, text_bytes

_CHUNK_BYTES = 1 << 22
_WORD_BYTES = 8
_UNREACHED = -(1 << 30)


def count_edits(first: pa.Array, second: pa.Array, limit: pa.Array) -> pa.Array:
    """Return the Levenshtein distance for each pair of ASCII strings, or null if it exceeds the pair's `limit`."""
    chunks = iter_batch_chunks(
        pa.record_batch({"first": first, "second": second, "limit": limit}),
        _CHUNK_BYTES,
    )
    edits = np.concatenate(
        [np.empty(0, np.int64), *(_count_edits(*chunk.columns) for chunk in chunks)]
    )
    return pa.array(edits, mask=edits < 0)


def _count_edits(first: pa.Array, second: pa.Array, limit: pa.Array) -> np.ndarray:
    """Compute edit distances by extending every diagonal to its next mismatch after each edit (Ukkonen 1985)."""
    left = text_bytes(first)
    right = text_bytes(second)
    limits = limit.to_numpy()
    left_words = _pack_byte_windows(left.values)
    right_words = _pack_byte_windows(right.values)
    left_lengths = left.lengths.astype(np.int32)
    right_lengths = right.lengths.astype(np.int32)
    target_diagonal = right_lengths - left_lengths
    edits = np.full(len(first), -1)
    rows = np.flatnonzero(abs(target_diagonal) <= limits)
    # Furthest offset in the first string reachable with the current edit count, indexed by (row, diagonal).
    wavefront = np.zeros((len(rows), 1), np.int32)
    for n_edits in count():
        if not len(rows):
            return edits
        diagonals = np.arange(-n_edits, n_edits + 1, dtype=np.int32)
        ends = np.minimum(
            left_lengths[rows, None], right_lengths[rows, None] - diagonals
        )
        np.minimum(wavefront, ends, out=wavefront)
        left_pos = left.starts[rows, None] + wavefront
        right_pos = right.starts[rows, None] + wavefront + diagonals
        wavefront += _common_prefix_lengths(
            left_words,
            right_words,
            left_pos.ravel(),
            right_pos.ravel(),
            (ends - wavefront).ravel(),
        ).reshape(ends.shape)

        target_offset = wavefront[
            np.arange(len(rows)), (target_diagonal[rows] + n_edits) % len(diagonals)
        ]
        is_done = (abs(target_diagonal[rows]) <= n_edits) & (
            target_offset == left_lengths[rows]
        )
        edits[rows[is_done]] = n_edits
        is_active = ~is_done & (n_edits < limits[rows])
        rows = rows[is_active]
        previous = np.full((is_active.sum(), len(diagonals) + 4), _UNREACHED, np.int32)
        previous[:, 2:-2] = wavefront[is_active]
        wavefront = np.maximum(
            previous[:, :-2], np.maximum(previous[:, 1:-1], previous[:, 2:]) + 1
        )


def _pack_byte_windows(chars: np.ndarray) -> np.ndarray:
    """Pack the eight bytes starting at each position into a little-endian 64-bit word."""
    padded = np.append(chars, np.zeros(_WORD_BYTES, np.uint8))
    return np.ndarray(len(chars) + 1, "<u8", padded, strides=1).copy()


def _common_prefix_lengths(
    left_words: np.ndarray,
    right_words: np.ndarray,
    left_pos: np.ndarray,
    right_pos: np.ndarray,
    max_lengths: np.ndarray,
) -> np.ndarray:
    """Return the common prefix length starting at each pair of positions, capped at `max_lengths`."""

    def count_matching_bytes(left_idx: np.ndarray, right_idx: np.ndarray) -> np.ndarray:
        diff_bits = left_words.take(left_idx, mode="clip") ^ right_words.take(
            right_idx, mode="clip"
        )
        return np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3

    lengths = count_matching_bytes(left_pos, right_pos).astype(np.int32)
    active = np.flatnonzero(lengths == _WORD_BYTES)
    while len(active):
        n_matched = count_matching_bytes(
            left_pos[active] + lengths[active], right_pos[active] + lengths[active]
        )
        lengths[active] += n_matched
        active = active[
            (n_matched == _WORD_BYTES) & (lengths[active] < max_lengths[active])
        ]
    return np.minimum(lengths, max_lengths)
