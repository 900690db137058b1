"""Seed extraction for the read-to-contig join, and banded alignment to verify the resulting candidates."""

import re
from collections.abc import Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from strandloom.kernels.kmers import sliding_reduce
from strandloom.kernels.ragged import (
    UNKNOWN_BASE,
    base_codes,
    append_reverse_complement,
    spans,
    decode_sequences,
)
from strandloom.kernels.seeds import SeedIndex, strided_kmers

MAX_EDITS = 10
MIN_EXACT_RUN = 19

_BAND = 2 * MAX_EDITS + 1
# A cost packs edit count, gap count and end position, most significant first, so one comparison orders by all three.
_EDIT, _GAP = 512, 512 + 32
_OVER_LIMIT_COST = (MAX_EDITS + 1) * _EDIT
# Sentinel codes that never match: an N in a read, and a position outside the contig.
_UNMATCHED, _OUTSIDE = 5, 6
_CANDIDATE_BATCH_SIZE = 2048
# Reads are padded to the longest in the batch, so a batch with an unusually long read is split into chunks.
_BASES_PER_BATCH = 2_000_000


def find_seeds(batch: pa.RecordBatch, k: int, stride: int) -> pa.RecordBatch:
    """Return every `stride`-th k-mer of each `seq`, XORed with the row's `salt`, and its flanking base counts."""
    seqs = base_codes(batch["seq"])
    row, offset, kmers = strided_kmers(seqs, k, stride)
    return pa.record_batch(
        {
            "number": batch["number"].to_numpy()[row],
            "seed": kmers.canonical ^ batch["salt"].to_numpy()[row],
            "is_canonical": kmers.given < kmers.opposite,
            "before": (offset + batch["start"].to_numpy()[row]).astype(np.int32),
            "after": (seqs.lengths[row] - k - offset).astype(np.int32),
        }
    )


def place_reads(shard: pa.Table, k: int, stride: int) -> Iterator[dict[str, Any]]:
    """Align a shard's reads to its contigs and yield the placements, with each pair's per-mate counts `n1` and `n2`."""
    for batch in _rebatch_by_pair(
        map(pa.table, _iter_placements(shard.sort_by("read_id"), k, stride))
    ):
        pair, mate = _pair_indices(batch), batch["mate"].to_numpy()
        counts = {
            f"n{m}": np.bincount(pair[mate == m], minlength=len(pair))[pair]
            for m in (1, 2)
        }
        yield dict(zip(batch.column_names, batch.columns)) | counts


def _rebatch_by_pair(batches: Iterable[pa.Table]) -> Iterator[pa.Table]:
    """Rebatch rows sorted by `read_id` so that no read pair is split across batches."""
    pending = []
    for batch in filter(len, batches):
        table = pa.concat_tables([*pending, batch])
        last_pair_start = _pair_indices(table).argmax()
        pending = [table.slice(last_pair_start)]
        if last_pair_start:
            yield table.slice(0, last_pair_start)
    yield from pending


def _pair_indices(table: pa.Table) -> np.ndarray:
    return (
        table["read_id"]
        .combine_chunks()
        .dictionary_encode(null_encoding="encode")
        .indices.to_numpy()
    )


def _iter_placements(shard: pa.Table, k: int, stride: int) -> Iterator[dict[str, Any]]:
    """Yield the locally best alignments on seeded diagonals, in read order."""
    index = SeedIndex(shard, k)
    for reads, hits in index.hits(stride):
        diagonal = hits.pos - np.where(hits.is_forward, hits.before, hits.after)
        group_key = 2 * (hits.read * len(index.contigs) + hits.contig) + hits.is_forward
        hit_idx = _drop_consecutive_duplicates(
            np.arange(len(group_key)), group_key, diagonal
        )
        hit_idx = _drop_consecutive_duplicates(
            hit_idx[np.lexsort((diagonal[hit_idx], group_key[hit_idx]))],
            group_key,
            diagonal,
        )
        diagonal = diagonal[hit_idx]
        contig = hits.contig[hit_idx]
        start = np.maximum(diagonal - MAX_EDITS, 0)
        end = np.minimum(
            diagonal + hits.before[hit_idx] + k + hits.after[hit_idx] + MAX_EDITS,
            index.bases.lengths[contig],
        )
        chunk_matches = []
        for chunk in np.array_split(
            np.arange(len(hit_idx)),
            min((end - start).sum() // _BASES_PER_BATCH + 1, len(hit_idx)),
        ):
            widths = end[chunk] - start[chunk]
            windows = decode_sequences(
                index.bases.values[
                    spans(index.bases.starts[contig[chunk]] + start[chunk], widths)
                ],
                widths,
            )
            seqs = reads["seq"].take(hits.read[hit_idx[chunk]])
            is_forward = pa.array(hits.is_forward[hit_idx[chunk]])
            chunk_matches.append(
                align_candidates(
                    seqs, is_forward, windows, pa.array(diagonal[chunk] - start[chunk])
                )
            )
        matches = pa.concat_arrays(chunk_matches)
        match_idx = np.flatnonzero(matches.is_valid())
        match_idx = match_idx[
            _select_locally_best_matches(
                matches.take(match_idx),
                group_key[hit_idx[match_idx]],
                diagonal[match_idx],
            )
        ]
        matches, aligned_hits = matches.take(match_idx), hit_idx[match_idx]
        start_pos = diagonal[match_idx] + matches.field("shift").to_numpy()
        yield {
            **{
                name: reads[name].take(hits.read[aligned_hits])
                for name in ["read_id", "mate"]
            },
            "contig_id": index.contigs["contig_id"].take(contig[match_idx]),
            "strand": pa.array(["-", "+"]).take(
                hits.is_forward[aligned_hits].astype(np.int8)
            ),
            "start_pos": start_pos,
            "end_pos": start_pos + matches.field("span").to_numpy(),
            **{name: matches.field(name) for name in ["edit_distance", "cigar", "seq"]},
        }


def align_candidates(
    reads: pa.Array, is_forward: pa.Array, windows: pa.Array, lead: pa.Array
) -> pa.Array:
    """Return the best end-to-end alignment of each read within its contig window, or null if there is none.

    `lead` is the read's start offset in the window as predicted by a seed. Alignments containing that seed stay
    within `MAX_EDITS` diagonals of it. `shift` is the start of the best alignment relative to the prediction.
    """
    read_codes = base_codes(reads)
    window_codes = base_codes(windows)
    if len(reads) > 1 and len(reads) * read_codes.lengths.max() > _BASES_PER_BATCH:
        halves = [slice(len(reads) // 2), slice(len(reads) // 2, None)]
        return pa.concat_arrays(
            [
                align_candidates(reads[i], is_forward[i], windows[i], lead[i])
                for i in halves
            ]
        )
    lengths = read_codes.lengths
    codes = append_reverse_complement(read_codes.values)
    starts = np.where(
        is_forward.to_numpy(zero_copy_only=False),
        read_codes.starts,
        len(codes) - read_codes.offsets[1:],
    )
    oriented = codes[spans(starts, lengths)]

    # One column per candidate. Shorter reads are padded at the top so that all reads end in the last row.
    height = max(lengths.max(initial=0), MIN_EXACT_RUN)
    top_pad = height - lengths
    read = _to_padded_columns(
        np.where(oriented == UNKNOWN_BASE, _UNMATCHED, oriented),
        top_pad,
        lengths,
        height,
        _UNMATCHED,
    )
    window_top_pad = top_pad + MAX_EDITS - lead.to_numpy()
    contig = _to_padded_columns(
        window_codes.values,
        window_top_pad,
        window_codes.lengths,
        height + _BAND - 1,
        _OUTSIDE,
    )

    seed_diagonal_bases = contig[MAX_EDITS:-MAX_EDITS]
    is_match = read == seed_diagonal_bases
    is_aligned = sliding_reduce(np.logical_and, is_match, MIN_EXACT_RUN)[
        : height - MIN_EXACT_RUN + 1
    ].any(axis=0)
    edits = lengths - is_match.sum(axis=0)
    span = lengths.copy()
    shift, gaps = np.zeros((2, len(lengths)), np.int64)
    cigar = np.array([f"{length}M" for length in range(height + 1)], object)[lengths]
    has_overhang = (lead.to_numpy() < 0) | (seed_diagonal_bases[-1] == _OUTSIDE)
    # A single substitution needs no dynamic programming: only an exact match beats it, and that has its own seed.
    dp_candidates = np.flatnonzero(is_aligned & ((edits > 1) | has_overhang))
    for chunk_start in range(0, len(dp_candidates), _CANDIDATE_BATCH_SIZE):
        chunk = dp_candidates[chunk_start : chunk_start + _CANDIDATE_BATCH_SIZE]
        step_costs, costs = _fill_band(
            read.take(chunk, axis=1), contig.take(chunk, axis=1)
        )
        start_costs = costs[top_pad[chunk], :, np.arange(len(chunk))] // (_GAP - _EDIT)
        shift[chunk] = start_costs.argmin(axis=1) - MAX_EDITS
        edits[chunk], gaps[chunk] = np.divmod(
            start_costs.min(axis=1), _EDIT // (_GAP - _EDIT)
        )
        is_aligned[chunk] = edits[chunk] <= MAX_EDITS
        traceback_idx = np.flatnonzero(
            is_aligned[chunk] & ((gaps[chunk] > 0) | (shift[chunk] != 0))
        )
        chunk = chunk[traceback_idx]
        cigar[chunk], span[chunk], is_aligned[chunk] = _traceback(
            step_costs, costs, traceback_idx, top_pad[chunk], shift[chunk] + MAX_EDITS
        )
    int_fields = [pa.array(values, pa.int32()) for values in (shift, span, edits, gaps)]
    return pa.StructArray.from_arrays(
        [
            *int_fields,
            pa.array(cigar, pa.string()),
            decode_sequences(oriented, lengths),
        ],
        ["shift", "span", "edit_distance", "gaps", "cigar", "seq"],
        mask=pa.array(~is_aligned),
    )


def _drop_consecutive_duplicates(
    indices: np.ndarray, group_key: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Drop indices with the same `group_key` and `diagonal` as their predecessor. `indices` must not be empty."""
    return indices[
        np.append(
            True, (np.diff(group_key[indices]) != 0) | (np.diff(diagonal[indices]) != 0)
        )
    ]


def _select_locally_best_matches(
    matches: pa.StructArray, group_key: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Return the indices of matches with no better match starting nearby in the same (read, contig, strand) group.

    A competing match more than `MAX_EDITS` bases away is penalized by the gaps needed to bring its start in range.
    """
    shift, span, edits, gaps = (
        matches.field(name).to_numpy()
        for name in ["shift", "span", "edit_distance", "gaps"]
    )
    order = np.lexsort(
        (2 * abs(shift) + (shift > 0), span, diagonal + shift, group_key)
    )
    group_key = group_key[order]
    start = (diagonal + shift)[order]
    cost = (edits * _EDIT + gaps)[order]
    is_dominated = np.zeros(len(order), bool)
    left = np.arange(len(order))
    step = 0
    while len(left):
        step += 1
        left = left[left + step < len(order)]
        distance = start[left + step] - start[left]
        is_near = (group_key[left + step] == group_key[left]) & (
            distance <= 2 * MAX_EDITS
        )
        left = left[is_near]
        gap_penalty = np.maximum(distance[is_near] - MAX_EDITS, 0) * (_EDIT + 1)
        is_dominated[left + step] |= cost[left] + gap_penalty <= cost[left + step]
        is_dominated[left] |= cost[left + step] + gap_penalty < cost[left]
    return order[~is_dominated]


def _to_padded_columns(
    values: np.ndarray, top_pad: np.ndarray, lengths: np.ndarray, height: int, fill: int
) -> np.ndarray:
    matrix = np.full((len(lengths), height), fill, np.uint8)
    matrix.ravel()[spans(height * np.arange(len(lengths)) + top_pad, lengths)] = values
    return np.ascontiguousarray(matrix.T)


def _fill_band(read: np.ndarray, contig: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the substitution costs and remaining alignment costs, both indexed by (row, diagonal, candidate)."""
    contig_band = sliding_window_view(contig, _BAND, axis=0).transpose(0, 2, 1)
    penalty = np.where(contig == _OUTSIDE, _OVER_LIMIT_COST, _EDIT).astype(np.int16)
    step_costs = (contig_band != read[:, None]) * sliding_window_view(
        penalty, _BAND, axis=0
    ).transpose(0, 2, 1)
    costs = np.empty((len(read) + 1, _BAND, read.shape[1]), np.int16)
    costs[-1] = np.arange(_BAND)[:, None]
    for row in reversed(range(len(read))):
        row_costs, next_costs = costs[row], costs[row + 1]
        np.minimum(next_costs + step_costs[row], _OVER_LIMIT_COST, out=row_costs)
        np.minimum(row_costs[1:], next_costs[:-1] + _GAP, out=row_costs[1:])
        for n_deleted in (1, 2, 4, 8):
            np.minimum(
                row_costs[:-n_deleted],
                row_costs[n_deleted:] + n_deleted * _GAP,
                out=row_costs[:-n_deleted],
            )
    return step_costs, costs


def _traceback(
    step_costs: np.ndarray,
    costs: np.ndarray,
    column: np.ndarray,
    row: np.ndarray,
    diagonal: np.ndarray,
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Trace the minimum-cost paths, preferring gaps. Return their CIGARs, spans and whether each has an exact run."""
    height, origin = len(step_costs), row + diagonal
    run_length = np.zeros(len(column), np.int64)
    has_exact_run = np.zeros(len(column), bool)
    steps = []
    for _ in range(height + MAX_EDITS):
        active = row < height
        clamped_row = np.minimum(row, height - 1)
        cost_after_gap = costs[clamped_row, diagonal, column] - _GAP
        is_deletion = active & (
            costs[clamped_row, np.minimum(diagonal + 1, _BAND - 1), column]
            == cost_after_gap
        )
        is_insertion = (
            active
            & ~is_deletion
            & (diagonal > 0)
            & (costs[clamped_row + 1, diagonal - 1, column] == cost_after_gap)
        )
        is_match_op = active & ~is_deletion & ~is_insertion
        run_length = (run_length + 1) * (
            is_match_op & (step_costs[clamped_row, diagonal, column] == 0)
        )
        has_exact_run |= run_length >= MIN_EXACT_RUN
        steps.append(
            ord("M") * is_match_op + ord("I") * is_insertion + ord("D") * is_deletion
        )
        row = row + (is_match_op | is_insertion)
        diagonal = diagonal + is_deletion - is_insertion
    paths = (path.tobytes().decode() for path in np.array(steps, np.uint8).T)
    cigars = [
        "".join(f"{len(ops)}{ops[0]}" for ops in re.findall("M+|I+|D+", path))
        for path in paths
    ]
    return cigars, row + diagonal - origin, has_exact_run
