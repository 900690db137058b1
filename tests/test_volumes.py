"""Test that shuffle, storage and memory usage stay small relative to the input reads.

All genomes, reads and sequencing errors are synthetic.
"""

import random
import tracemalloc
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from strandloom.functions.sql import union_all
from strandloom.kernels import kmers
from strandloom.kernels.edits import count_edits
from strandloom.kernels.ragged import unpack_bases
from strandloom.kernels.reads import sum_qualities
from strandloom.operators import alignment, overlaps, placements
from strandloom.operators.kmers import (
    assembly_kmer_accuracy,
    kmer_graph,
    shard_sequences_and_counts,
)
from strandloom.operators.short_qc import run_pair_qc
from strandloom.scaling import limits
from strandloom.scaling.checkpoints import get_checkpoint_dir
from strandloom.schemas import ISOLATE_KEY
from strandloom.sources.folders import Folder
from tests.cohort import bases, mutate, stretch
from tests.support import count_kmers, other_strand

READS_SCHEMA = "library_id string, sample string, read_id string, mate tinyint, seq string, qual string"
GENOME = bases(random.Random(0), 2000)


def make_reads_df(spark, seqs):
    rows = [("lab", "s", str(i), 1, seq, "I" * len(seq)) for i, seq in enumerate(seqs)]
    return spark.createDataFrame(rows, READS_SCHEMA)


@pytest.mark.parametrize("k", [21, 31, 32])
def test_unique_kmers_are_shuffled_in_under_four_bytes_each(k):
    genome = bases(random.Random(k), 20_000)
    shards = (
        pa.table({"seq": [seq], "n_shards": [7], "shard": [0]})
        for seq in [genome, other_strand(genome)]
    )
    blocks = pa.concat_tables(
        pa.table(kmers.deal_counts(shard, k, step=0, n_steps=1)) for shard in shards
    )
    assert blocks.nbytes < 4 * 2 * len(genome)
    merged = (
        kmers.merge_kmer_counts(blocks.filter(blocks["shard"].to_numpy() == shard))
        for shard in range(7)
    )
    actual = [
        pair
        for packed, counts in merged
        for pair in zip(kmers.unpack_kmers(packed, k).to_pylist(), counts)
    ]
    assert sorted(actual) == sorted(count_kmers([genome] * 2, k).items())


def test_sharded_sequences_are_packed_three_bases_per_byte(spark):
    seqs = ["", "N", "AT", "GNC", "TTTT", GENOME]
    sequences_df, _ = shard_sequences_and_counts(
        make_reads_df(spark, seqs), ISOLATE_KEY, 21
    )
    packed_seqs = sequences_df.toArrow()["seq"]
    assert sorted(map(len, packed_seqs.to_pylist())) == [0, 1, 1, 1, 2, 667]
    assert sorted(unpack_bases(packed_seqs).to_pylist()) == sorted(seqs)


def make_contigs_df(spark, seqs):
    rows = [("lab", "s", str(i), "", seq) for i, seq in enumerate(seqs)]
    return spark.createDataFrame(
        rows,
        "library_id string, sample string, contig_id string, header string, seq string",
    )


def session_with_shard_bases(spark, n_bases):
    session = spark.newSession()
    session.conf.set(limits.SHARD_BASES.setting, n_bases)
    return session


def test_alignment_without_seed_rows_matches_seed_join(spark, monkeypatch):
    rng = random.Random(1)
    contigs = [
        GENOME[:600] + "ACG" * 50 + GENOME[300:900] + "A" * 120,
        other_strand(GENOME[:400]) + "N" + GENOME[-99:],
    ]
    seqs = [
        mutate(rng, stretch(rng, rng.choice(contigs), rng.randrange(10, 150)), 0.03)
        for _ in range(300)
    ]

    def collect_alignments(session):
        return sorted(
            alignment.align_reads(
                make_reads_df(session, seqs), make_contigs_df(session, contigs)
            ).collect()
        )

    join_alignments = collect_alignments(session_with_shard_bases(spark, 500))
    monkeypatch.delattr(alignment, "seed_rows")
    assert len(join_alignments) > len(seqs)
    assert collect_alignments(session_with_shard_bases(spark, 5000)) == join_alignments


def test_reads_query_few_regions_of_long_genome(spark):
    rng = random.Random(2)
    genome = bases(rng, 100_000)
    reads_df = make_reads_df(
        session_with_shard_bases(spark, 15_000),
        [stretch(rng, genome, 1000) for _ in range(500)],
    )
    read_regions_df = overlaps.assign_read_regions(
        overlaps.with_kmer_seeds(reads_df).selectExpr(
            "*", "true AS is_open", "200 AS to_reach"
        )
    )
    queried_regions = [row.region for row in read_regions_df.collect() if row.seeks]
    assert len(set(queried_regions)) > 50
    assert len(queried_regions) < 8 * 500


def test_best_overlaps_match_between_single_shard_and_region_sharding(spark):
    rng = random.Random(3)
    genome = bases(rng, 12_000)
    seqs = [
        mutate(rng, stretch(rng, genome, rng.randrange(500, 2000)), 0.015)
        for _ in range(150)
    ] + [GENOME]
    single_shard_df, sharded_df = (
        overlaps.find_best_overlaps(
            make_reads_df(session_with_shard_bases(spark, size), seqs)
        )
        for size in (10**6, 40_000)
    )
    assert sorted(single_shard_df.collect()) == sorted(sharded_df.collect())


def make_reads_across_repeat(repeat):
    genome = GENOME[:700] + repeat + GENOME[700:1400] + repeat + GENOME[1400:]
    return genome, [
        genome[max(start, 0) : start + 400]
        for start in range(-360, len(genome) - 30, 20)
    ]


@pytest.fixture
def draft_and_pairs(spark):
    draft = GENOME[:1000] + other_strand(GENOME[1000]) + GENOME[1001:]
    mate1_df = make_reads_df(
        spark, [GENOME[start : start + 100] for start in range(0, 1701, 5)]
    )
    mate2_df = make_reads_df(
        spark,
        [other_strand(GENOME[start : start + 100]) for start in range(200, 1901, 5)],
    )
    return make_contigs_df(spark, [draft]), mate1_df.union(
        mate2_df.replace(1, 2, "mate")
    )


def make_pairs_df(spark, genome, starts):
    mate1_df = make_reads_df(spark, [genome[start : start + 100] for start in starts])
    mate2_df = make_reads_df(
        spark, [other_strand(genome[start + 200 : start + 300]) for start in starts]
    )
    return mate1_df.union(mate2_df.replace(1, 2, "mate"))


@pytest.fixture
def stored_bytes(spark, monkeypatch):
    """Return a function that measures the total bytes checkpointed by the test.

    References to checkpointed DataFrames are retained so their files are not cleaned up during the test.
    """
    checkpoint_dir = Path(Folder.at(get_checkpoint_dir(spark)).path)
    df_class = type(spark.range(0))
    retained_dfs = []
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df, checkpoint=df_class.checkpoint: retained_dfs.append(checkpoint(df))
        or retained_dfs[-1],
    )
    existing_dirs = set(checkpoint_dir.iterdir())
    return lambda: sum(
        file.stat().st_size
        for rdd_dir in set(checkpoint_dir.iterdir()) - existing_dirs
        for file in rdd_dir.iterdir()
    )


def test_checkpointed_reads_are_packed_when_genome_exceeds_shard_size(
    spark, stored_bytes
):
    session = session_with_shard_bases(spark, 500)
    genome = bases(random.Random(9), 200_000)
    starts = range(0, len(genome), 1000)
    reads_df = make_reads_df(
        session, [genome[start : start + 1000] for start in starts]
    )
    contigs_df = make_contigs_df(session, [genome[:5000]])
    assert sorted(
        row.start_pos for row in alignment.align_reads(reads_df, contigs_df).collect()
    ) == list(starts[:5])
    assert stored_bytes() < len(genome) / 2


@pytest.mark.parametrize("shard_bases", [500, 5000])
def test_alignment_filter_matches_with_precomputed_and_recomputed_counts(
    spark, shard_bases
):
    session = session_with_shard_bases(spark, shard_bases)
    genome = GENOME + GENOME[500:900] + bases(random.Random(8), 500)
    reads_df = make_pairs_df(session, genome, range(0, len(genome) - 300, 9)).where(
        "mate = 1 OR read_id NOT LIKE '%7'"
    )
    contigs_df = make_contigs_df(session, [genome])
    alignments_df = alignment.align_reads(
        reads_df.replace("60", None, "read_id"), contigs_df, with_counts=True
    )
    precomputed, recomputed = (
        placements.filter_alignments(df).collect()
        for df in (alignments_df, alignments_df.drop("n1", "n2"))
    )
    assert Counter(precomputed) == Counter(recomputed)
    assert {row.reason for row in precomputed} == {
        "only_placement",
        "mate_unplaced",
        "paired",
        "no_fit",
    }


@pytest.mark.parametrize("shard_bases", [700, 10**6])
def test_assembly_versions_are_evaluated_without_kmer_rows(
    spark, monkeypatch, shard_bases
):
    monkeypatch.delattr("strandloom.operators.kmers.kmer_counts")
    session = session_with_shard_bases(spark, shard_bases)
    seqs = [GENOME[start : start + 100] for start in range(0, 1500, 20)]
    versions = {
        "whole": GENOME,
        "doubled": other_strand(GENOME[:400]) * 2,
        "tiny": "ACGT",
    }
    assembly_dfs = (
        make_contigs_df(session, [seq]).selectExpr("*", f"'{name}' AS name")
        for name, seq in versions.items()
    )
    accuracy_rows = assembly_kmer_accuracy(
        union_all(*assembly_dfs), make_reads_df(session, seqs), "name"
    ).collect()
    solid_kmers = {kmer for kmer, n in count_kmers(seqs, 21).items() if n >= 3}
    assert sorted(row.name for row in accuracy_rows) == sorted(versions)
    for row in accuracy_rows:
        assembly_counts = count_kmers([versions[row.name]], 21)
        assert (row.assembly_kmers, row.solid_kmers) == (
            sum(assembly_counts.values()),
            len(solid_kmers),
        )
        assert row.unsupported_kmers == sum(
            n for kmer, n in assembly_counts.items() if kmer not in solid_kmers
        )
        assert row.completeness == len(solid_kmers & set(assembly_counts)) / len(
            solid_kmers
        )


def reference_edit_distance(source, target):
    row = list(range(len(target) + 1))
    for source_char in source:
        prev_row, row = row, [row[0] + 1]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def test_edit_distance_is_exact_up_to_limit():
    rng = random.Random(5)
    seqs = ["".join(rng.choices("AAAC", k=rng.randrange(40))) for _ in range(600)]
    cases = [
        (source, target, rng.randrange(45)) for source, target in zip(seqs, seqs[1:])
    ] + [("", "", 0)]
    expected = [
        edits if (edits := reference_edit_distance(source, target)) <= limit else None
        for source, target, limit in cases
    ]
    assert count_edits(*map(pa.array, zip(*cases))).to_pylist() == expected


def test_edit_distance_handles_very_long_read():
    read = bases(random.Random(6), 300_000)
    edited_read = read[:1000] + "N" + read[1000:200_000] + read[200_002:]
    assert count_edits(
        pa.array([read]), pa.array([edited_read]), pa.array([60_000])
    ).to_pylist() == [3]


def test_kmer_graph_avoids_join_when_isolate_fits_one_shard(spark, plans):
    graph_df = kmer_graph(make_reads_df(spark, [GENOME[:100]] * 3 + [GENOME[:200]]))
    assert "Join" not in plans(graph_df)
    assert [
        (row.edge_count, row.src_count, row.dst_count) for row in graph_df.collect()
    ] == [(4, 4, 4)] * 69


def test_sum_qualities_peak_memory_is_below_batch_size():
    quals = pa.array(["I" * 10_000] * 2000 + ["", None])
    tracemalloc.start()
    sums = sum_qualities(quals)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert np.array_equal(sums, [400_000] * 2000 + [0, 0])
    assert peak_bytes < quals.nbytes
