"""Vectorized per-read computations that Spark's string functions could only do one character at a time."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from strandloom.kernels.kmers import pack_kmers
from strandloom.kernels.ragged import (
    LETTERS,
    base_codes,
    append_reverse_complement,
    iter_column_chunks,
    lengths_to_offsets,
    run_starts,
    spans,
    text_bytes,
)

PHRED_OFFSET = 33
# Small enough for a batch's packed bases to fit in cache and its candidate overlaps to fit in memory.
_PAIR_BATCH_SIZE = 512


def sum_qualities(quals: pa.Array) -> pa.Array:
    """Sum the Phred scores of each quality string. Runs in chunks because summing upcasts every byte to int64."""
    chunks = [np.empty(0, np.int64)]
    for text in map(text_bytes, iter_column_chunks(quals)):
        sums = np.zeros(len(text.starts), np.int64)
        non_empty = text.lengths > 0
        sums[non_empty] = np.add.reduceat(
            text.values, text.starts[non_empty], dtype=np.int64
        )
        chunks.append(sums - PHRED_OFFSET * text.lengths)
    return pa.array(np.concatenate(chunks))


def compute_base_stats(
    seqs: pa.Array, quals: pa.Array, trimmed_lengths: pa.Array
) -> pa.Array:
    """Count Q20, Q30 and GC bases per non-empty read, `before` and `after` trimming to `trimmed_lengths`."""
    letters = text_bytes(seqs)
    qualities = text_bytes(quals).values
    kept_lengths = trimmed_lengths.to_numpy()
    masks = {
        f"q{threshold}": qualities >= PHRED_OFFSET + threshold for threshold in (20, 30)
    }
    masks["gc"] = (letters.values == ord("G")) | (letters.values == ord("C"))
    removed_idx = spans(letters.starts + kept_lengths, letters.lengths - kept_lengths)
    counts = {}
    for stage in ["before", "after"]:
        for name, mask in masks.items():
            counts[f"{stage}_{name}"] = np.add.reduceat(
                mask, letters.starts, dtype=np.int32
            )
            mask[removed_idx] = False
    return pa.record_batch(counts).to_struct_array()


def compute_cycle_stats(
    reads: pa.RecordBatch, keys: list[str]
) -> Iterator[pa.RecordBatch]:
    """Sum qualities and count bases per position, for each run of rows with equal `keys`.

    Stage `before` covers the untrimmed reads, and stage `after` covers the first `kept` bases of each read.
    """
    group_starts = run_starts(reads, keys)
    seqs = base_codes(reads["seq"])
    widths = np.maximum.reduceat(seqs.lengths, group_starts)
    bins = spans(
        np.repeat(
            lengths_to_offsets(widths)[:-1], np.diff(group_starts, append=len(reads))
        ),
        seqs.lengths,
    )
    qualities = text_bytes(reads["qual"]).values - PHRED_OFFSET
    key_rows = reads.select(keys).take(np.repeat(group_starts, widths))
    read_pos = spans(np.zeros_like(widths), widths).astype(np.int32)
    for stage, selector in [
        ("before", slice(None)),
        ("after", spans(seqs.starts, reads["kept"].to_numpy())),
    ]:
        quality = np.bincount(
            bins[selector], qualities[selector], len(key_rows)
        ).astype(np.int64)
        counts = np.bincount(
            bins[selector] * len(LETTERS) + seqs.values[selector],
            None,
            len(key_rows) * len(LETTERS),
        )
        counts = counts.reshape(-1, len(LETTERS))
        columns = [
            *key_rows.columns,
            pa.repeat(stage, len(key_rows)),
            read_pos,
            quality,
            *counts.T,
        ]
        names = [
            *keys,
            "stage",
            "read_pos",
            "quality",
            *(f"{base}_count" for base in "acgtn"),
        ]
        yield pa.record_batch(columns, names).filter(counts.any(axis=1))


def find_insert_sizes(
    mate1: pa.Array, mate2: pa.Array, min_overlap: int, max_mismatches: int
) -> pa.Array:
    """Estimate each pair's insert size from the longest valid overlap of its mates. Ties go to the largest insert."""
    sizes = np.zeros(len(mate1), np.int32)
    for start in range(0, len(mate1), _PAIR_BATCH_SIZE):
        rows = slice(start, start + _PAIR_BATCH_SIZE)
        sizes[rows] = _insert_sizes(
            mate1[rows], mate2[rows], min_overlap, max_mismatches
        )
    return pa.array(sizes, mask=sizes == 0)


def _insert_sizes(
    mate1: pa.Array, mate2: pa.Array, min_overlap: int, max_mismatches: int
) -> np.ndarray:
    n_pairs = len(mate1)
    mates = base_codes(pa.concat_arrays([mate1, mate2]))
    codes = append_reverse_complement(mates.values)
    length1 = mates.lengths[:n_pairs]
    length2 = mates.lengths[n_pairs:]
    start1 = mates.starts[:n_pairs]
    start2 = len(codes) - mates.offsets[n_pairs + 1 :]
    words = pack_kmers(codes, min(min_overlap, 32))
    long_enough = np.minimum(length1, length2) >= min_overlap

    def find_candidate_shifts(
        start: np.ndarray, length: np.ndarray, other_start: np.ndarray
    ) -> np.ndarray:
        """Return (pair, offset) for each k-mer of this mate within `max_mismatches` of the other mate's first k-mer."""
        n_words = np.where(long_enough, length - min_overlap + 1, 0)
        diff_bits = words[spans(start, n_words)] ^ np.repeat(
            words[other_start[long_enough]], n_words[long_enough]
        )
        hits = np.flatnonzero(
            np.bitwise_count((diff_bits | diff_bits >> 1) & 0x5555555555555555)
            <= max_mismatches
        )
        offsets = lengths_to_offsets(n_words)
        pair = np.searchsorted(offsets, hits, "right") - 1
        return np.stack([pair, hits - offsets[pair]])

    # A shift is the start of the reverse-complemented mate 2, relative to the start of mate 1.
    pair, shift = np.hstack(
        [
            find_candidate_shifts(start1, length1, start2),
            find_candidate_shifts(start2, length2, start1) * [[1], [-1]],
        ]
    )
    insert = shift + length2[pair]
    overlap = np.minimum(length1[pair], insert) - np.maximum(shift, 0)
    bases1 = codes[spans(start1[pair] + np.maximum(shift, 0), overlap)]
    bases2 = codes[spans(start2[pair] - np.minimum(shift, 0), overlap)]
    is_valid = (
        np.add.reduceat(
            bases1 != bases2, lengths_to_offsets(overlap)[:-1], dtype=np.int32
        )
        <= max_mismatches
    )
    best = np.zeros(n_pairs, np.int64)
    np.maximum.at(best, pair[is_valid], (overlap << 32 | insert)[is_valid])
    return best & 0xFFFFFFFF
