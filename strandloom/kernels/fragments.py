"""Sequence comparison on shards partitioned so that all occurrences of a k-mer are in the same shard.

Each row of a shard is a fragment: a run of consecutive k-mers from one `member` sequence, starting at
`offset`. The `fragment` string includes one flanking base on each side, which is N at the ends of the member.
"""

from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa

from strandloom.kernels.kmers import find_kmers, minimizers, kmer_start_mask
from strandloom.kernels.ragged import (
    UNKNOWN_BASE,
    base_codes,
    lengths_to_offsets,
    spans,
    decode_sequences,
)

_BASES_PER_WORD = 31


class KmerOccurrences(NamedTuple):
    """Parallel arrays with one element per k-mer occurrence. `member` and `kmer` index into `names` and `words`."""

    member: np.ndarray
    pos: np.ndarray
    kmer: np.ndarray
    is_canonical: np.ndarray
    base_before: np.ndarray
    base_after: np.ndarray
    names: pa.Array
    words: np.ndarray


def split_into_fragments(padded_seqs: pa.Array, n_shards: pa.Array, k: int) -> pa.Array:
    """Split sequences, padded with N at both ends, wherever consecutive k-mers map to different shards."""
    seqs = base_codes(padded_seqs)
    n_kmers = np.maximum(seqs.lengths - 1 - k, 0)
    kmer_starts = spans(seqs.starts + 1, n_kmers)
    row = np.repeat(np.arange(len(padded_seqs)), n_kmers)
    shard = (
        minimizers(seqs.values, k)[kmer_starts].view(np.int64)
        % n_shards.to_numpy()[row]
    )
    first_kmer = np.flatnonzero(
        (np.diff(shard, prepend=-1) != 0) | (np.diff(row, prepend=-1) != 0)
    )
    lengths = np.diff(first_kmer, append=len(kmer_starts)) + k + 1
    fields = {
        "shard": shard[first_kmer].astype(np.int32),
        "offset": (kmer_starts[first_kmer] - seqs.starts[row[first_kmer]] - 1).astype(
            np.int32
        ),
        "fragment": decode_sequences(
            seqs.values[spans(kmer_starts[first_kmer] - 1, lengths)], lengths
        ),
    }
    row_offsets = lengths_to_offsets(
        np.bincount(row[first_kmer], minlength=len(padded_seqs))
    )
    return pa.ListArray.from_arrays(
        row_offsets, pa.record_batch(fields).to_struct_array()
    )


def find_occurrences(shard: pa.Table, k: int) -> KmerOccurrences:
    """Dictionary-encode the canonical k-mers (k <= 62) of a shard and return their occurrences."""
    fragments = base_codes(shard["fragment"])
    in_shard = kmer_start_mask(fragments, k)
    in_shard[fragments.starts] = in_shard[fragments.offsets[1:] - k] = False
    kmer_starts = np.flatnonzero(in_shard)
    width = min(k, _BASES_PER_WORD)
    end_words = find_kmers(
        fragments, width, np.stack([kmer_starts, kmer_starts + k - width], axis=1)
    )
    forward = end_words.given
    revcomp = end_words.opposite[:, ::-1]
    is_canonical = np.where(
        forward[:, 0] == revcomp[:, 0],
        forward[:, 1] <= revcomp[:, 1],
        forward[:, 0] < revcomp[:, 0],
    )
    words = np.ascontiguousarray(np.where(is_canonical[:, None], forward, revcomp))
    kmers = pa.Array.from_buffers(
        pa.binary(16), len(kmer_starts), [None, pa.py_buffer(words)]
    ).dictionary_encode()
    members = shard["member"].combine_chunks().dictionary_encode()
    row = fragments.row_of_values()[kmer_starts]
    return KmerOccurrences(
        member=members.indices.to_numpy()[row],
        pos=kmer_starts + (shard["offset"].to_numpy() - fragments.starts - 1)[row],
        kmer=kmers.indices.to_numpy().astype(np.int64),
        is_canonical=is_canonical,
        base_before=fragments.values[kmer_starts - 1],
        base_after=fragments.values[kmer_starts + k],
        names=members.dictionary,
        words=np.frombuffer(
            kmers.dictionary.buffers()[1], np.int64, 2 * len(kmers.dictionary)
        ).reshape(-1, 2),
    )


def count_shared_kmers(shard: pa.Table, k: int) -> dict[str, Any]:
    """Count the distinct k-mers shared by each pair of members, including self-pairs.

    K-mers that occur in the same set of members are grouped and counted together.
    """
    occurrences = find_occurrences(shard, k)
    set_members, starts, sizes, weights = _distinct_member_sets(occurrences)
    member_order = np.argsort(set_members, kind="stable")
    sets_by_member = np.split(
        np.repeat(np.arange(len(sizes)), sizes)[member_order],
        np.cumsum(np.bincount(set_members)),
    )
    pair_counts = [np.empty((3, 0), np.int64)]
    for member, set_ids in enumerate(sets_by_member):
        if len(set_ids):
            partners, counts = _sum_by_key(
                set_members[spans(starts[set_ids], sizes[set_ids])],
                np.repeat(weights[set_ids], sizes[set_ids]),
            )
            pair_counts.append(
                np.stack([np.full_like(counts, member), partners, counts])
            )
    member, partner, n_shared = np.hstack(pair_counts)
    return {
        "member": occurrences.names.take(member),
        "partner": occurrences.names.take(partner),
        "n_shared": n_shared,
    }


def find_unitig_cuts(shard: pa.Table, k: int) -> dict[str, Any]:
    """Return the unitig start positions in each member, including the boundary after the member's last k-mer."""
    occurrences = find_occurrences(shard, k)
    side = np.concatenate(
        [
            2 * occurrences.kmer + ~occurrences.is_canonical,
            2 * occurrences.kmer + occurrences.is_canonical,
        ]
    )
    flank = np.concatenate([occurrences.base_before, occurrences.base_after])
    # Compare flanking bases on the k-mer's canonical strand. The end-of-member code stays above all base codes.
    flank = np.where(np.tile(occurrences.is_canonical, 2), flank, flank ^ 3)
    representative_flank = np.zeros(2 * len(occurrences.words), np.uint8)
    representative_flank[side] = flank
    is_branch = np.zeros(2 * len(occurrences.words), bool)
    is_branch[side[(flank != representative_flank[side]) | (flank >= UNKNOWN_BASE)]] = (
        True
    )
    cut_before, cut_after = is_branch[side].reshape(2, -1)
    # Both k-mers of a self-loop map to the same shard, so they are in the same fragment.
    cut_before[1:] |= (
        (np.diff(occurrences.kmer) == 0)
        & (np.diff(occurrences.member) == 0)
        & (np.diff(occurrences.pos) == 1)
    )
    member = np.concatenate(
        [occurrences.member[cut_before], occurrences.member[cut_after]]
    )
    pos = np.concatenate([occurrences.pos[cut_before], occurrences.pos[cut_after] + 1])
    return {"member": occurrences.names.take(member), "pos": pos}


def find_anchor_blocks(shard: pa.Table, k: int) -> dict[str, Any]:
    """Locate the anchors in each member. An anchor is a k-mer that occurs exactly once in each of the `n_members`.

    Anchors that are consecutive in every member are merged into one block, keyed by its first anchor. The shard's
    smallest anchor gets its own block so that a circular sequence can be linearized there.
    """
    occurrences = find_occurrences(shard, k)
    n_members = shard["n_members"][0].as_py()
    candidates = np.flatnonzero(np.bincount(occurrences.kmer) == n_members)
    column_by_kmer = np.full(len(occurrences.words), -1)
    column_by_kmer[candidates] = np.arange(len(candidates))
    candidate_idx = np.flatnonzero(column_by_kmer[occurrences.kmer] >= 0)
    anchor_idx = np.full((len(occurrences.names), len(candidates)), -1)
    anchor_idx[
        occurrences.member[candidate_idx],
        column_by_kmer[occurrences.kmer[candidate_idx]],
    ] = candidate_idx
    anchor_idx = anchor_idx[:, (anchor_idx >= 0).sum(axis=0) == n_members]
    pos = occurrences.pos[anchor_idx]
    strand = occurrences.is_canonical[anchor_idx]
    words = occurrences.words[occurrences.kmer[anchor_idx[0]]]

    direction = np.where(strand == strand[0], 1, -1)
    is_block_start = np.ones(len(words) + 1, bool)
    is_block_start[1:-1] = (
        (np.diff(pos) != direction[:, 1:]) | (np.diff(direction) != 0)
    ).any(axis=0)
    for min_anchor in np.lexsort(words.T[::-1])[:1]:
        is_block_start[min_anchor : min_anchor + 2] = True
    bounds = np.flatnonzero(is_block_start)
    first, last = bounds[:-1], bounds[1:] - 1
    return {
        "member": occurrences.names.take(
            np.repeat(np.arange(len(anchor_idx)), len(first))
        ),
        "anchor_head": np.tile(words[first, 0], len(anchor_idx)),
        "anchor_tail": np.tile(words[first, 1], len(anchor_idx)),
        "n_anchors": np.tile(np.diff(bounds), len(anchor_idx)),
        "pos": np.minimum(pos[:, first], pos[:, last]).ravel(),
        "is_canonical": strand[:, first].ravel(),
    }


def _distinct_member_sets(
    occurrences: KmerOccurrences,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Group k-mers by member set. Return the flattened members and each set's start, size and k-mer count."""
    kmer_member_keys = np.sort(occurrences.kmer << 32 | occurrences.member)
    kmer_member_keys = kmer_member_keys[np.diff(kmer_member_keys, prepend=-1) != 0]
    offsets = 4 * lengths_to_offsets(np.bincount(kmer_member_keys >> 32))
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(kmer_member_keys.astype(np.int32)),
    ]
    sets, weights = (
        pa.Array.from_buffers(pa.large_binary(), len(occurrences.words), buffers)
        .value_counts()
        .flatten()
    )
    offsets = np.frombuffer(sets.buffers()[1], np.int64, len(sets) + 1) // 4
    set_members = np.frombuffer(sets.buffers()[2], np.int32, offsets[-1])
    return set_members, offsets[:-1], np.diff(offsets), weights.to_numpy()


def _sum_by_key(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and the sums of their positive weights. Dense keys use `bincount`; others are sorted."""
    if keys.max(initial=0) < 16 * len(keys):
        sums = np.bincount(keys, weights).astype(np.int64)
        return np.flatnonzero(sums), sums[sums > 0]
    distinct_keys, inverse = np.unique(keys, return_inverse=True)
    return distinct_keys, np.bincount(inverse, weights).astype(np.int64)
