"""K-mer kernels. K-mers are packed at two bits per base so Spark shuffles and compares integers, not strings."""

from collections.abc import Iterator
from functools import reduce
from itertools import count
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from strandloom.kernels.ragged import (
    UNKNOWN_BASE,
    RaggedArray,
    base_codes,
    iter_column_chunks,
    spans,
    decode_sequences,
)

MINIMIZER_LENGTH = 11
HASH_BITS = 48
_ROW_BATCH_SIZE = 64
_RUN_KMERS = 15
_RUN_TYPES = (np.uint64, np.uint32, np.int64)
# For a k-mer in at least 1/N of the reads, summing a dense indicator row is faster than scanning its posting list.
_DENSE_ONE_IN = 16


class Kmers(NamedTuple):
    """The k-mers of a batch: start positions in the flattened bases, with forward and reverse complement codes."""

    at: np.ndarray
    given: np.ndarray
    opposite: np.ndarray

    @property
    def canonical(self) -> np.ndarray:
        """The smaller of the two strand codes, reinterpreted as int64 to match Spark's bigint."""
        return np.minimum(self.given, self.opposite).view(np.int64)


def pack_kmers(codes: np.ndarray, k: int) -> np.ndarray:
    """Pack the k <= 32 bases starting at each position into one integer. N and bases past the end are encoded as A."""
    packed = np.concatenate([codes & 3, np.zeros(31, np.uint8)])
    for width, dtype in [
        (1, np.uint8),
        (2, np.uint8),
        (4, np.uint16),
        (8, np.uint32),
        (16, np.uint64),
    ]:
        shifted = np.multiply(packed[:-width], 4**width, dtype=dtype)
        packed = np.bitwise_or(shifted, packed[width:], out=shifted)
    return np.right_shift(packed, 64 - 2 * k, out=packed)


def pack_reverse_complement(codes: np.ndarray, k: int) -> np.ndarray:
    """Return the packed reverse complement k-mer for each position with at least k bases remaining."""
    return pack_kmers(codes[::-1] ^ 3, k)[::-1][k - 1 :]


def reverse_complement_packed(packed: np.ndarray, k: int) -> np.ndarray:
    """Return the reverse complements of packed k-mers."""
    bits = (~packed.view(np.uint64)).byteswap()
    for shift, mask in [(4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333)]:
        bits = (bits >> shift) & mask | (bits & mask) << shift
    return bits >> (64 - 2 * k)


def scramble(packed: np.ndarray) -> np.ndarray:
    """Compute a multiplicative hash of packed k-mers."""
    mixed = (packed + 1) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed ^ mixed >> 32) * np.uint64(0x9E3779B97F4A7C15) >> (64 - HASH_BITS)


def sliding_reduce(reduce_fn: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Reduce each sliding window of `width` values with an idempotent function. Windows are truncated at the end."""
    values, covered = values.copy(), 1
    while covered < width:
        step = min(covered, width - covered)
        values[:-step] = reduce_fn(values[:-step], values[step:])
        covered += step
    return values


def kmer_start_mask(seqs: RaggedArray, k: int) -> np.ndarray:
    """Return a mask of the positions that start a valid k-mer: k bases within one row, none of them N."""
    is_invalid = sliding_reduce(np.logical_or, seqs.values == UNKNOWN_BASE, 2)
    is_invalid[seqs.offsets[seqs.offsets > 0] - 1] = True
    return ~sliding_reduce(np.logical_or, is_invalid, k - 1)


def find_kmers(seqs: RaggedArray, k: int, positions: np.ndarray | None = None) -> Kmers:
    """Extract the k-mers (k <= 32) at `positions`, defaulting to all valid positions."""
    positions = (
        np.flatnonzero(kmer_start_mask(seqs, k)) if positions is None else positions
    )
    return Kmers(
        positions,
        pack_kmers(seqs.values, k)[positions],
        pack_reverse_complement(seqs.values, k)[positions],
    )


def canonical_kmers(column: pa.Array | pa.ChunkedArray, k: int) -> np.ndarray:
    """Return the canonical k-mer at every valid position of a sequence column."""
    chunks = (
        find_kmers(base_codes(chunk), k).canonical
        for chunk in iter_column_chunks(column)
    )
    return np.concatenate([np.empty(0, np.int64), *chunks])


def count_kmers(
    column: pa.Array | pa.ChunkedArray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct canonical k-mers of a sequence column and their counts."""
    return np.unique(canonical_kmers(column, k), return_counts=True)


def frequent_kmers(
    kmers: np.ndarray, counts: np.ndarray, min_count: int
) -> dict[str, np.ndarray]:
    """Return `kmer` and count `n` for the k-mers that occur at least `min_count` times."""
    return {"kmer": kmers[counts >= min_count], "n": counts[counts >= min_count]}


def deal_counts(shard: pa.Table, k: int, step: int, n_steps: int) -> dict[str, Any]:
    """Count a shard's super-k-mers, from `seq` or shuffle blocks, and partition them into one block per target shard.

    Shard IDs have `n_steps` digits. Each step replaces one digit with the matching digit of the minimizer hash, which
    limits a shard's fan-out to the radix. After the last step, all occurrences of a k-mer are in the same shard.
    """
    runs = (
        _Runs.in_parcels(shard) if step else _Runs.in_sequences(shard["seq"], k)
    ).merged()
    shard_id = shard["shard"][0].as_py()
    n_shards = shard["n_shards"][0].as_py()
    radix = next(
        radix
        for radix in count(int(n_shards ** (1 / n_steps)))
        if radix**n_steps >= n_shards
    )
    digit = (
        scramble(_packed_minimizers(runs.kmers, k)) // radix**step % radix
    ).astype(np.min_scalar_type(radix))
    order = np.argsort(digit, kind="stable")
    digits, block_starts = np.unique(digit[order], return_index=True)
    blocks = np.split(order, block_starts)[1:]
    return {
        "shard": shard_id
        + (digits.astype(np.int64) - shard_id // radix**step % radix) * radix**step,
        "n_shards": np.full(len(blocks), n_shards),
        "k": np.full(len(blocks), k),
        **{
            name: [values[block].tobytes() for block in blocks]
            for name, values in runs._asdict().items()
        },
    }


def merge_kmer_counts(blocks: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Merge shuffle blocks from `deal_counts` into distinct canonical k-mers and their total counts."""
    if not len(blocks):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    runs = _Runs.in_parcels(blocks)
    k = blocks["k"][0].as_py()
    distinct, totals = np.unique(
        np.concatenate([kmers for kmers, _ in runs.unrolled(k)]), return_counts=True
    )
    for kmers, counts in runs.take(runs.counts > 1).unrolled(k):
        np.add.at(totals, np.searchsorted(distinct, kmers), counts - 1)
    return distinct, totals


class _Runs(NamedTuple):
    """Super-k-mers: runs of consecutive k-mers that share a minimizer (Deorowicz et al. 2015).

    `kmers` holds each run's first k-mer, and every further k-mer takes only two bits. `tails` holds the remaining
    bases in its high bits and their count in the low four bits.
    """

    kmers: np.ndarray
    tails: np.ndarray
    counts: np.ndarray

    @classmethod
    def in_parcels(cls, blocks: pa.Table) -> "_Runs":
        """Deserialize runs from the shuffle blocks produced by `deal_counts`."""
        columns = zip(cls._fields, _RUN_TYPES)
        return cls(
            *(
                np.frombuffer(b"".join(blocks[name].to_pylist()), dtype)
                for name, dtype in columns
            )
        )

    @classmethod
    def in_sequences(cls, column: pa.Array | pa.ChunkedArray, k: int) -> "_Runs":
        """Split sequences into runs that cover each k-mer occurrence exactly once."""
        chunks = [[np.empty(0, dtype) for dtype in _RUN_TYPES]]
        for seqs in map(base_codes, iter_column_chunks(column)):
            pos = np.flatnonzero(kmer_start_mask(seqs, k))
            hashes = minimizers(seqs.values, k)[pos]
            starts = np.flatnonzero(
                (np.diff(pos, prepend=-2) != 1) | (hashes != np.roll(hashes, 1))
            )
            n_runs = -(-np.diff(starts, append=len(pos)) // _RUN_KMERS)
            starts = np.repeat(starts, n_runs) + _RUN_KMERS * spans(
                np.zeros_like(n_runs), n_runs
            )
            n_tail = (np.diff(starts, append=len(pos)) - 1).astype(np.uint64)
            words = pack_kmers(seqs.values, 32)
            tails = (
                words.take(pos[starts] + k, mode="clip")
                >> 32
                >> (32 - 2 * n_tail)
                << (32 - 2 * n_tail)
                | n_tail
            )
            chunks.append(
                [
                    words[pos[starts]] >> (64 - 2 * k),
                    tails.astype(np.uint32),
                    np.ones(len(starts), np.int64),
                ]
            )
        return cls(*map(np.concatenate, zip(*chunks)))

    def take(self, selector: np.ndarray) -> "_Runs":
        """Select runs by index array or boolean mask."""
        return _Runs(*(values[selector] for values in self))

    def merged(self) -> "_Runs":
        """Deduplicate runs, summing their counts."""
        runs = self.take(np.lexsort((self.tails, self.kmers)))
        is_new = np.ones(len(runs.kmers), bool)
        is_new[1:] = (np.diff(runs.kmers) != 0) | (np.diff(runs.tails) != 0)
        return runs.take(is_new)._replace(
            counts=np.add.reduceat(runs.counts, np.flatnonzero(is_new))
        )

    def unrolled(self, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield canonical k-mers and counts by offset: the first k-mer of every run, then the second, and so on."""
        runs = self
        for step in range(_RUN_KMERS):
            runs = runs.take(np.flatnonzero(runs.tails & 15 >= step))
            kmers = (
                runs.kmers << 2 * step | runs.tails.astype(np.uint64) >> (32 - 2 * step)
            ) & (4**k - 1)
            yield np.minimum(kmers, reverse_complement_packed(kmers, k)).view(
                np.int64
            ), runs.counts


def look_up_counts(shard: pa.Table, k: int) -> dict[str, Any]:
    """Build a k-mer count histogram for each sequence or shuffle block that has a `contig_no`.

    `n_positions` is the number of its positions whose k-mer occurs `n` times in the rows with a null `contig_no`.
    """

    def get_kmer_counts(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return (
            count_kmers(rows["seq"], k)
            if "seq" in rows.column_names
            else merge_kmer_counts(rows)
        )

    contigs = shard.filter(shard["contig_no"].is_valid())
    read_kmers, counts = get_kmer_counts(shard.filter(shard["contig_no"].is_null()))
    counts = np.concatenate([[0], np.cumsum(counts)])
    rows = []
    for row, contig_no in enumerate(contigs["contig_no"].to_pylist()):
        kmers = np.repeat(*get_kmer_counts(contigs.slice(row, 1)))
        depth = (
            counts[np.searchsorted(read_kmers, kmers, "right")]
            - counts[np.searchsorted(read_kmers, kmers, "left")]
        )
        rows += [
            (contig_no, *bucket)
            for bucket in zip(*np.unique(depth, return_counts=True))
        ]
    return dict(
        zip(
            ["contig_no", "n", "n_positions"], np.array(rows, np.int64).reshape(-1, 3).T
        )
    )


def match_solid_kmers(shard: pa.Table, k: int, min_count: int) -> dict[str, Any]:
    """Count k-mer `positions`, `unsupported` positions and `solid` k-mers per `version` of the sequences or blocks.

    Reads have a null version and also get an output row. A k-mer is solid if it occurs at least `min_count` times in
    the reads.
    """

    def get_kmer_counts(mask: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        rows = shard.filter(mask)
        return (
            count_kmers(rows["seq"], k)
            if "seq" in rows.column_names
            else merge_kmer_counts(rows)
        )

    solid = frequent_kmers(*get_kmer_counts(shard["version"].is_null()), min_count)[
        "kmer"
    ]
    metrics = [(None, 0, 0, len(solid))]
    for version in shard["version"].drop_null().unique():
        kmers, counts = get_kmer_counts(pc.equal(shard["version"], version))
        is_solid = np.isin(kmers, solid, assume_unique=True)
        metrics.append(
            (
                version.as_py(),
                int(counts.sum()),
                int(counts[~is_solid].sum()),
                int(is_solid.sum()),
            )
        )
    return dict(
        zip(["version", "positions", "unsupported", "solid"], map(list, zip(*metrics)))
    )


def minimizers(codes: np.ndarray, k: int) -> np.ndarray:
    """Return each k-mer's minimizer hash, which is strand-independent and usually shared by adjacent k-mers."""
    length = min(k, MINIMIZER_LENGTH)
    revcomp = pack_reverse_complement(codes, length)
    canonical = np.minimum(pack_kmers(codes, length)[: len(revcomp)], revcomp)
    return sliding_reduce(np.minimum, scramble(canonical), k - length + 1)


def _packed_minimizers(packed: np.ndarray, k: int) -> np.ndarray:
    length = min(k, MINIMIZER_LENGTH)
    revcomp = reverse_complement_packed(packed, k)
    mask = 4**length - 1
    last = 2 * (k - length)
    words = (
        np.minimum(packed >> shift & mask, revcomp >> (last - shift) & mask)
        for shift in range(0, last + 1, 2)
    )
    return reduce(np.minimum, map(scramble, words))


def unpack_kmers(packed: np.ndarray, k: int) -> pa.Array:
    """Decode packed k-mers to strings."""
    packed_bytes = packed.view(np.uint64).astype(">u8").view(np.uint8)
    codes = np.stack(
        [packed_bytes >> shift & 3 for shift in (6, 4, 2, 0)], axis=1
    ).reshape(-1, 32)
    return decode_sequences(codes[:, 32 - k :].ravel(), np.full(len(packed), k))


def edge_endpoints(edges: np.ndarray, k: int) -> pa.Array:
    """Return the canonical first and last k-mer of packed (k + 1)-mers, and whether each was reverse-complemented."""
    fields = {}
    for name, kmer in [
        ("src", edges.view(np.uint64) >> 2),
        ("dst", edges.view(np.uint64) % 4**k),
    ]:
        revcomp = reverse_complement_packed(kmer, k)
        fields |= {
            name: np.minimum(kmer, revcomp).view(np.int64),
            f"{name}_turned": revcomp < kmer,
        }
    return pa.record_batch(fields).to_struct_array()


def solid_edges(shard: pa.Table, k: int, min_count: int) -> Iterator[dict[str, Any]]:
    """Yield the `edge_endpoints` of a complete group, with edge and endpoint counts.

    An edge is kept only if both of its k-mers occur at least `min_count` times.
    """
    nodes = frequent_kmers(*count_kmers(shard["seq"], k), min_count)
    if len(nodes["kmer"]):
        edges, counts = count_kmers(shard["seq"], k + 1)
        graph = pa.RecordBatch.from_struct_array(
            edge_endpoints(edges, k)
        ).append_column("edge_count", pa.array(counts))
        for end in ["src", "dst"]:
            kmers = graph[end].to_numpy()
            idx = np.searchsorted(nodes["kmer"][:-1], kmers)
            graph = graph.append_column(
                f"{end}_count", pa.array(nodes["n"][idx])
            ).filter(nodes["kmer"][idx] == kmers)
        yield dict(zip(graph.column_names, graph.columns))


def count_common_kmers(first: pa.Array, second: pa.Array, k: int) -> pa.Array:
    """Count the distinct canonical k-mers shared by the two sequences in each row."""
    shared_counts = []
    for start in range(0, len(first), _ROW_BATCH_SIZE):
        rows = slice(start, start + _ROW_BATCH_SIZE)
        seqs = pa.concat_arrays([first[rows], second[rows]]).dictionary_encode()
        kmer_sets = list(_iter_kmer_sets(seqs.dictionary, k))
        for left, right in seqs.indices.to_numpy().reshape(2, -1).T:
            shared_counts.append(
                len(
                    np.intersect1d(
                        kmer_sets[left], kmer_sets[right], assume_unique=True
                    )
                )
            )
    return pa.array(shared_counts, pa.int64())


def sample_kmers(column: pa.Array, k: int, sample_mod: int) -> pa.Array:
    """Return each row's distinct canonical k-mer count, `n_kmers`, and a hash-based sample of its k-mers, `seeds`."""
    kmer_sets = _iter_kmer_sets(column, k)
    rows = [
        (len(kmers), kmers[scramble(kmers.view(np.uint64)) % sample_mod == 0])
        for kmers in kmer_sets
    ]
    return pa.array(
        rows, pa.struct({"n_kmers": pa.int64(), "seeds": pa.list_(pa.int64())})
    )


def find_overlap_partners(
    shard: pa.Table,
    k: int,
    sample_mod: int,
    max_postings: int,
    n_candidates: int,
    min_percent: int,
    min_shared: int,
) -> dict[str, Any]:
    """For each read of a complete isolate, return `n_kmers` and a partner sharing at least `min_shared` k-mers, if any.

    Each seed votes for the `max_postings` longest reads that contain it, with ties broken by `lot`. The best of a
    read's `n_candidates` top-voted candidates is accepted if it contains at least `min_percent` percent of the read's
    k-mers. Otherwise, the best match among all reads is used.
    """
    kmer_sets = list(_iter_kmer_sets(shard["seq"], k))
    order = np.lexsort((shard["lot"].to_numpy(), [-len(kmers) for kmers in kmer_sets]))
    read_ids, kmer_sets = shard["read_id"].take(order), [
        kmer_sets[row] for row in order
    ]
    index = _InvertedKmerIndex(kmer_sets)
    id_rank = pc.rank(read_ids).to_numpy().astype(np.int64)
    rows = []
    for read_idx, (shared, votes) in enumerate(
        index.compare_all(sample_mod, max_postings)
    ):
        shared[read_idx] = votes[read_idx] = 0
        scores = shared << 32 | id_rank
        candidates = np.argsort(-votes, kind="stable")[
            : min(n_candidates, np.count_nonzero(votes))
        ]
        partner = max(candidates, key=scores.__getitem__, default=read_idx)
        if shared[partner] < min_shared or 100 * shared[partner] < min_percent * len(
            kmer_sets[read_idx]
        ):
            partner = scores.argmax()
        rows.append((len(kmer_sets[read_idx]), partner, shared[partner]))
    n_kmers, partners, shared_counts = np.array(rows, np.int64).T
    is_unmatched = shared_counts < max(min_shared, 1)
    return {
        "read_id": read_ids,
        "n_kmers": n_kmers,
        "partner_id": read_ids.take(pa.array(partners, mask=is_unmatched)),
        "shared_kmers": pa.array(shared_counts, mask=is_unmatched),
    }


def find_best_partners(shard: pa.Table, k: int) -> dict[str, Any]:
    """Match each query read (`seeks` is true) to the non-query read that shares the most k-mers with it, if any.

    Self-matches (same `number`) are excluded, and ties go to the greatest `read_id`.
    """
    is_query = shard["seeks"].to_numpy()
    queries = shard.filter(is_query)
    targets = shard.filter(~is_query).sort_by([("read_id", "descending")])
    index = _InvertedKmerIndex(list(_iter_kmer_sets(targets["seq"], k)))
    numbers = targets["number"].to_numpy()
    rows = []
    for number, kmers in zip(
        queries["number"].to_pylist(), _iter_kmer_sets(queries["seq"], k)
    ):
        shared = np.where(numbers == number, 0, index.count_shared(kmers))
        if shared.any():
            rows.append((number, shared.max(), shared.argmax()))
    matched_numbers, max_shared, target_idx = np.array(rows, np.int64).reshape(-1, 3).T
    return {
        "number": matched_numbers,
        "shared_kmers": max_shared,
        "partner_id": targets["read_id"].take(target_idx),
    }


class _InvertedKmerIndex:
    """Inverted index from each k-mer to its posting list, the sequences that contain it."""

    def __init__(self, kmer_sets: list[np.ndarray]) -> None:
        kmers = np.concatenate([np.empty(0, np.int64), *kmer_sets])
        self._order = np.argsort(kmers)
        self._sizes = [len(row) for row in kmer_sets]
        self._holders = np.repeat(
            np.arange(len(kmer_sets), dtype=np.int32), self._sizes
        )[self._order]
        self._kmers, self._counts = np.unique(kmers, return_counts=True)
        self._starts = np.cumsum(self._counts) - self._counts
        self._is_dense = self._counts * _DENSE_ONE_IN >= max(
            len(kmer_sets), 2 * _DENSE_ONE_IN
        )
        self._dense = np.flatnonzero(self._is_dense)
        self._flags = np.zeros((len(self._dense), len(kmer_sets)), np.uint8)
        self._flags[
            np.repeat(np.arange(len(self._dense)), self._counts[self._dense]),
            self._holding(self._dense),
        ] = 1

    def count_shared(self, kmers: np.ndarray) -> np.ndarray:
        """Count how many of `kmers` each indexed sequence contains. `kmers` must be sorted and distinct."""
        idx = np.searchsorted(self._kmers, kmers)
        idx = idx[idx < len(self._kmers)]
        return self._count_holders(idx[self._kmers[idx] == kmers[: len(idx)]])

    def compare_all(
        self, sample_mod: int, max_postings: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield `count_shared` and seed vote counts for each indexed sequence.

        Each of the sequence's seeds votes for the first `max_postings` sequences in its posting list.
        """
        is_seed = scramble(self._kmers.view(np.uint64)) % sample_mod == 0
        posting_idx = spans(self._starts[is_seed], self._counts[is_seed])
        sorted_postings = np.empty_like(self._holders)
        posting_seed_ids = np.repeat(np.flatnonzero(is_seed), self._counts[is_seed])
        sorted_postings[posting_idx] = (
            np.sort(posting_seed_ids << 32 | self._holders[posting_idx]) & 0xFFFFFFFF
        )
        all_kmer_ids = np.empty(len(self._order), np.int32)
        all_kmer_ids[self._order] = np.repeat(
            np.arange(len(self._kmers), dtype=np.int32), self._counts
        )
        for kmer_ids in np.split(all_kmer_ids, np.cumsum(self._sizes)[:-1]):
            seeds = kmer_ids[is_seed[kmer_ids]]
            candidates = sorted_postings[
                spans(
                    self._starts[seeds], np.minimum(self._counts[seeds], max_postings)
                )
            ]
            yield self._count_holders(kmer_ids), np.bincount(
                candidates, minlength=len(self._sizes)
            )

    def _count_holders(self, kmer_ids: np.ndarray) -> np.ndarray:
        is_dense = self._is_dense[kmer_ids]
        dense_counts = self._flags[
            np.searchsorted(self._dense, kmer_ids[is_dense])
        ].sum(axis=0, dtype=np.int32)
        return dense_counts + np.bincount(
            self._holding(kmer_ids[~is_dense]), minlength=len(dense_counts)
        )

    def _holding(self, kmer_ids: np.ndarray) -> np.ndarray:
        return self._holders[spans(self._starts[kmer_ids], self._counts[kmer_ids])]


def _iter_kmer_sets(column: pa.Array | pa.ChunkedArray, k: int) -> Iterator[np.ndarray]:
    return (row for chunk in iter_column_chunks(column) for row in _kmer_sets(chunk, k))


def _kmer_sets(column: pa.Array, k: int) -> list[np.ndarray]:
    seqs = base_codes(column)
    kmers = find_kmers(seqs, k)
    rows = map(
        np.sort,
        np.split(kmers.canonical, np.searchsorted(kmers.at, seqs.offsets[1:-1])),
    )
    return [np.concatenate([row[:1], row[1:][row[1:] != row[:-1]]]) for row in rows]
