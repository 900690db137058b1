"""Test the NumPy kernels against plain Python references on short, repetitive and N-rich sequences."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from strandloom.kernels import alignment, contigs, graphs, kmers, reads
from tests.brute_force.consensus import average_linkage, trim_sequence
from tests.brute_force.graphs import label_components
from tests.brute_force.reads import insert_size
from tests.cohort import bases
from tests.support import canonical, count_kmers, other_strand

hypothesis_settings = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)
runs = st.tuples(
    st.text("ACGT", min_size=1, max_size=12) | st.just("N"), st.integers(1, 12)
)
sequences = st.lists(runs, max_size=8).map(
    lambda parts: "".join(unit * n_repeats for unit, n_repeats in parts)
)


def column(values):
    """Build an Arrow string array with a non-zero offset into its buffers."""
    return pa.array(["skipped", *values], pa.string())[1:]


@hypothesis_settings
@given(
    st.lists(sequences, max_size=4),
    st.sampled_from([15, 21, 31, 32]),
    st.integers(1, 5),
)
def test_repartitioning_preserves_kmer_counts(seqs, k, n_shards):
    n_rows = len(seqs) + 1
    shard = pa.table(
        {
            "seq": column([*seqs, "A" * k]),
            "n_shards": [n_shards] * n_rows,
            "shard": [0] * n_rows,
        }
    )
    partial_counts = pa.table(kmers.deal_counts(shard, k, step=0, n_steps=2))
    partial_counts = pa.table(kmers.deal_counts(partial_counts, k, step=1, n_steps=2))
    packed, counts = kmers.merge_kmer_counts(
        pa.concat_tables([partial_counts, partial_counts])
    )
    assert dict(zip(kmers.unpack_kmers(packed, k).to_pylist(), counts)) == count_kmers(
        [*seqs, "A" * k] * 2, k
    )


@hypothesis_settings
@given(
    st.lists(
        st.tuples(
            sequences,
            st.integers(0, 90),
            st.integers(0, 90),
            st.text("ACGTN", max_size=8),
        ),
        min_size=1,
    )
)
def test_insert_sizes_match_reference(fragments):
    r1_seqs = [(seq + extra)[:length] for seq, length, _, extra in fragments]
    r2_seqs = [
        (extra + other_strand(seq))[:length] for seq, _, length, extra in fragments
    ]
    actual = reads.find_insert_sizes(column(r1_seqs), column(r2_seqs), 30, 5)
    assert actual.to_pylist() == list(map(insert_size, r1_seqs, r2_seqs))


@hypothesis_settings
@given(sequences, st.integers(0, 120), st.integers(0, 120), st.booleans())
def test_trim_end_overlaps_matches_reference(seq, start_overlap, end_overlap, hairpin):
    seq = (
        other_strand(seq[:start_overlap]) + seq + other_strand(seq)[:end_overlap]
        if hairpin
        else seq + seq[:end_overlap]
    )
    assert tuple(
        contigs.trim_end_overlaps(column([seq]), 51)[0].as_py().values()
    ) == trim_sequence(seq)


@hypothesis_settings
@given(st.lists(st.tuples(*[st.integers(0, 30).map(str)] * 2), min_size=1, max_size=40))
def test_union_find_matches_reference(edges):
    labels = graphs.label_components(pa.table(dict(zip("ab", zip(*edges)))))
    assert dict(
        zip(*(values.to_pylist() for values in labels.values()))
    ) == label_components(np.ravel(edges).tolist(), edges)


@hypothesis_settings
@given(
    st.lists(
        st.sampled_from([0, 100_000, 200_000, 300_000, 1_000_000]),
        min_size=21,
        max_size=21,
    )
)
def test_average_linkage_with_ties(values):
    distances = dict(zip(combinations("abcdefg", 2), values)) | {("a", "b"): 100_000}
    edges = [
        {"a": a, "b": b, "similarity": 10**6 - d, "size_a": 1, "size_b": 1}
        for (a, b), d in distances.items()
    ]
    labels = graphs.merge_by_average(
        pa.Table.from_pylist([edge for edge in edges if edge["similarity"]]), 800_000
    )
    actual = dict(zip("abcdefg", "abcdefg")) | dict(
        zip(*(values.to_pylist() for values in labels.values()))
    )
    assert actual == average_linkage("abcdefg", lambda a, b: distances[a, b])


def test_aligns_batch_with_skewed_read_lengths():
    contig = bases(random.Random(0), 3000)
    seqs = [contig[:1500] + "N" + contig[1500:], *[contig[:50]] * 1000]
    windows = [contig[: len(seq) + 10] for seq in seqs]
    is_forward = pa.array([True] * len(seqs))
    offsets = pa.array([0] * len(seqs))
    matches = alignment.align_candidates(
        column(seqs), is_forward, column(windows), offsets
    )
    assert matches.field("cigar").to_pylist() == ["1500M1I1500M", *["50M"] * 1000]


def test_sum_qualities_handles_empty_and_null_rows():
    assert reads.sum_qualities(column(["", "I#", None, "~", ""])).to_pylist() == [
        0,
        42,
        0,
        93,
        0,
    ]


def test_minimizers_distribute_kmers_evenly():
    codes = np.random.default_rng(0).integers(0, 4, 200_000, np.uint8)
    bucket_sizes = Counter((kmers.minimizers(codes, 31) % 16).tolist())
    assert max(bucket_sizes.values()) < 1.3 * min(bucket_sizes.values())
