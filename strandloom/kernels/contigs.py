"""Splitting and trimming of long sequences, where Spark's `substring` would rescan the string on every call."""

from itertools import pairwise

import pyarrow as pa

from strandloom.kernels.ragged import reverse_complement


def cut_sequences(seqs: pa.Array, bounds: pa.Array, overlap: int) -> pa.Array:
    """Split each sequence into segments between its consecutive bounds, each extended by `overlap` bases."""
    segments = [
        [seq[start : end + overlap] for start, end in pairwise(seq_bounds)]
        for seq, seq_bounds in zip(seqs.to_pylist(), bounds.to_pylist())
    ]
    return pa.array(segments, pa.list_(pa.string()))


def trim_end_overlaps(seqs: pa.Array, min_length: int) -> pa.Array:
    """Trim each sequence's start-end overlap or, if it has none, its hairpin ends."""
    trimmed = []
    for seq in seqs.to_pylist():
        if overlap := _longest_overlap(seq, seq, min_length, len(seq) // 2):
            trimmed.append(("overlap", seq[:-overlap]))
            continue
        remaining = seq
        # A hairpin is an end that equals its own reverse complement. Each pass reverse-complements the sequence,
        # so two passes trim both ends and restore the original orientation.
        for _ in ("end", "start"):
            revcomp = reverse_complement(remaining)
            remaining = revcomp[
                _longest_overlap(
                    remaining, revcomp, 2 * min_length, len(remaining), multiple_of=2
                )
                // 2 :
            ]
        trimmed.append(("hairpin" if len(remaining) < len(seq) else "none", remaining))
    return pa.array(trimmed, pa.struct({"trim_kind": pa.string(), "seq": pa.string()}))


def _longest_overlap(
    left: str, right: str, min_length: int, max_length: int, multiple_of: int = 1
) -> int:
    """Return the longest allowed length at which a suffix of `left` equals a prefix of `right`, or 0 if none."""
    seed = right[:min_length]
    start = left.find(seed, len(left) - max_length) if min_length <= max_length else -1
    while start >= 0:
        length = len(left) - start
        if length % multiple_of == 0 and left.endswith(
            right[length - min_length : length]
        ):
            if right.startswith(left[start:]):
                return length
        start = left.find(seed, start + 1)
    return 0
