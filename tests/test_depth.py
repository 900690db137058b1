"""Test that work scales linearly with sequencing depth and that no hot read, key or clone family causes data skew."""

import random

import pytest
from pyspark.sql.functions import expr, lit

from strandloom.operators import sketches
from strandloom.operators.alignment import align_reads
from strandloom.operators.kmers import kmer_counts, shard_sequences_and_counts
from strandloom.operators.overlaps import (
    find_best_overlaps,
    find_candidate_partners,
    with_kmer_seeds,
)
from strandloom.operators.placements import decode_sam_records, filter_alignments
from strandloom.scaling import limits
from strandloom.schemas import ISOLATE_KEY
from strandloom.sources.tables import read_table
from tests.cohort import bases, mutate, stretch, write_table
from tests.support import Tables, assert_same_rows, count_kmers, collect_rows

READS_SCHEMA = "library_id string, sample string, read_id string, seq string"
GENOME = bases(random.Random(0), 5000)


def long_reads(n_reads):
    rng = random.Random(n_reads)
    return [
        mutate(rng, stretch(rng, GENOME, rng.randrange(1000, 3000)), 0.01)
        for _ in range(n_reads)
    ]


def make_reads_df(spark, seqs, sample="s"):
    return spark.createDataFrame(
        [("lab", sample, str(i), seq) for i, seq in enumerate(seqs)], READS_SCHEMA
    )


@pytest.mark.parametrize("depth", [40, 1600])
def test_overlaps_meet_accuracy_bound_with_few_candidates_per_read(spark, depth):
    seqs = long_reads(depth * len(GENOME) // 2000)
    reads_df = make_reads_df(spark, seqs)
    assert find_candidate_partners(with_kmer_seeds(reads_df)).count() <= 4 * len(seqs)
    actual = {
        int(row.read_id): row for row in collect_rows(find_best_overlaps(reads_df))
    }
    assert all(row.partner_id for row in actual.values())
    assert len(actual) == len(seqs)
    query_kmers = {i: set(count_kmers([seqs[i]], 21)) for i in range(60)}
    max_shared = dict.fromkeys(query_kmers, 0)
    for j, seq in enumerate(seqs):
        target_kmers = set(count_kmers([seq], 21))
        for i, read_kmers in query_kmers.items():
            n_shared = len(read_kmers & target_kmers) if j != i else 0
            max_shared[i] = max(max_shared[i], n_shared)
            assert actual[i].partner_id != str(j) or actual[i].shared_kmers == n_shared
    assert sum(
        actual[i].shared_kmers >= 0.7 * max_shared[i] for i in query_kmers
    ) >= 0.95 * len(query_kmers)


@pytest.mark.parametrize("shard_bases", [limits.SHARD_BASES.default, 300_000])
def test_long_noisy_reads_do_not_mask_best_overlaps_at_high_depth(spark, shard_bases):
    session = spark.newSession()
    rng = random.Random(0)
    session.conf.set(limits.SHARD_BASES.setting, shard_bases)
    # Synthetic reads and errors, specified as (minimum length, error rate).
    read_specs = [(1000, 0.01)] * 300 + [(2000, 0.03)] * 100
    seqs = [
        mutate(rng, stretch(rng, GENOME, min_length + rng.randrange(1000)), rate)
        for min_length, rate in read_specs
    ]
    kmers_by_read = {str(i): set(count_kmers([seq], 21)) for i, seq in enumerate(seqs)}
    actual = collect_rows(
        find_best_overlaps(
            make_reads_df(session, seqs).union(make_reads_df(session, seqs[:1], "lone"))
        )
    )
    assert [row.partner_id for row in actual if row.sample == "lone"] == [None]
    n_near_best = 0
    for row in (row for row in actual if row.sample == "s"):
        overlaps = {
            read_id: len(kmers_by_read[row.read_id] & other)
            for read_id, other in kmers_by_read.items()
            if read_id != row.read_id
        }
        assert row.shared_kmers == overlaps.get(row.partner_id)
        n_near_best += 10 * (row.shared_kmers or 0) >= 7 * max(overlaps.values())
    assert n_near_best == len(seqs)


def test_partial_counts_scale_linearly_with_depth_and_skip_small_isolates(spark):
    session = spark.newSession()
    session.conf.set(limits.SHARD_BASES.setting, 8500)
    session.conf.set(limits.FAN_OUT.setting, 4)
    n_partial_rows = []
    for seqs in (long_reads(64), long_reads(256)):
        reads_df = make_reads_df(session, seqs).union(
            make_reads_df(session, seqs[:2], "small")
        )
        single_shard_df, partial_counts_df = shard_sequences_and_counts(
            reads_df, ISOLATE_KEY, 21
        )
        [(sample, count)] = partial_counts_df.groupBy("sample").count().collect()
        assert (sample, {row.sample for row in single_shard_df.collect()}) == (
            "s",
            {"small"},
        )
        n_partial_rows.append(count)
    assert n_partial_rows[1] <= 5 * n_partial_rows[0]
    counts = (
        kmer_counts(reads_df, ISOLATE_KEY, min_count=2)
        .where("sample = 's'")
        .toArrow()["n"]
        .to_pylist()
    )
    assert sorted(counts) == sorted(n for n in count_kmers(seqs, 21).values() if n >= 2)


def test_filter_alignments_avoids_window_over_skewed_read_id(
    cramped_spark, cohort, tmp_path, plans
):
    skewed_qname = expr("if(line_no % 3 = 0, '*', qname)")
    records_df = read_table(cramped_spark, cohort.folder, "sam_records").withColumn(
        "qname", skewed_qname
    )
    write_table(tmp_path / "sam_records.parquet", "sam_records", records_df.collect())
    filtered_df = filter_alignments(decode_sam_records(records_df)).select(
        *ISOLATE_KEY, "mate", "line_no", "reason"
    )
    assert not [
        line
        for line in plans(filtered_df).splitlines()
        if "Window [" in line and "read_id" in line
    ]
    assert_same_rows(filtered_df, Tables(tmp_path).filter_alignments)


def test_aligns_very_long_read_without_padding_short_reads(spark):
    contig = bases(random.Random(1), 300_000)
    spans = [
        (100_000, 200_000),
        *((start, start + n) for start in (0, 500, 299_000) for n in (100, 492, 493)),
    ]
    reads_df = make_reads_df(
        spark, [contig[start:end] for start, end in spans]
    ).withColumn("mate", lit(1))
    contigs_df = spark.createDataFrame(
        [("lab", "s", "1", contig)], READS_SCHEMA.replace("read_id", "contig_id")
    )
    assert sorted(
        align_reads(reads_df, contigs_df).select("start_pos", "end_pos").collect()
    ) == sorted(spans)


def test_clone_family_yields_each_pair_once_across_blocks(spark, monkeypatch):
    rng = random.Random(0)
    clones = [mutate(rng, GENOME, 0.001) for _ in range(30)]
    rows = [
        ("lab", str(clone), str(copy), seq)
        for clone, seq in enumerate(clones)
        for copy in range(3)
    ]
    reads_df = spark.createDataFrame(rows, READS_SCHEMA).selectExpr(
        "*", "repeat('I', length(seq)) AS qual"
    )
    monkeypatch.setattr(sketches, "_SIGNATURES_PER_BLOCK", 4)
    pairs = sketches.similar_isolates(reads_df).select("sample_a", "sample_b").collect()
    assert len(pairs) == len(set(pairs)) == 30 * 29 // 2
