"""HyperLogLog sketches built from whole arrays of k-mers. Spark's built-in sketches would need one row per k-mer."""

import math
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa

from strandloom.kernels.kmers import HASH_BITS, canonical_kmers, scramble
from strandloom.kernels.ragged import run_starts

# 2^14 registers give a standard error of 0.8%.
_INDEX_BITS = 14
_RANK_BITS = HASH_BITS - _INDEX_BITS


def sketch_groups(
    batches: Iterable[pa.RecordBatch], keys: list[str], k: int
) -> Iterator[pa.RecordBatch]:
    """Sketch the k-mers of `seq`, yielding one `registers` row per run of consecutive rows with equal `keys`."""

    def iter_runs() -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
        for batch in batches:
            starts = run_starts(batch, keys).tolist()
            for start, end in zip(starts, [*starts[1:], len(batch)]):
                yield batch.select(keys).slice(start, 1), batch["seq"][start:end]

    for group_key, runs in groupby(iter_runs(), key=itemgetter(0)):
        registers = np.zeros(1 << _INDEX_BITS, np.uint8)
        for _, seqs in runs:
            index, low_bits = np.divmod(
                scramble(canonical_kmers(seqs, k).view(np.uint64)).view(np.int64),
                1 << _RANK_BITS,
            )
            np.maximum.at(
                registers,
                index,
                (_RANK_BITS + 1 - np.frexp(low_bits)[1]).astype(np.uint8),
            )
        yield group_key.append_column("registers", pa.array([registers.tobytes()]))


def merge_sketches(sketches: pa.Table) -> dict[str, Any]:
    """Union the sketches by taking the element-wise maximum of their `registers`."""
    registers = np.frombuffer(b"".join(sketches["registers"].to_pylist()), np.uint8)
    return {"registers": [registers.reshape(len(sketches), -1).max(axis=0).tobytes()]}


def estimate_distinct(sketches: pa.Table) -> dict[str, Any]:
    """Estimate the cardinality of the union using Ertl's (2017) estimator, which needs no small-range correction."""
    registers = np.frombuffer(merge_sketches(sketches)["registers"][0], np.uint8)
    zero_fraction = np.mean(registers == 0)
    zero_term = zero_fraction + sum(
        zero_fraction ** (2**power) * 2 ** (power - 1) for power in range(1, 60)
    )
    nonzero_term = np.sum(0.5 ** registers[registers > 0].astype(float)) / len(
        registers
    )
    return {
        "distinct_kmers": [
            round(len(registers) / (2 * math.log(2) * (zero_term + nonzero_term)))
        ]
    }
