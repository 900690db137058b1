"""Test jobs with approximate or implementation-defined results against exact answers and error bounds."""

import math

import pytest

from strandloom.operators.coverage import fit_coverage_model
from strandloom.operators.sketches import approx_distinct_kmers
from strandloom.queries import kmers, reads
from strandloom.sources.tables import read_table
from tests.brute_force.reads import kept_reads
from tests.support import assert_same_rows, count_kmers, group_rows, collect_rows


def test_distinct_kmer_estimate_is_accurate_and_ignores_order_duplicates_and_strand(
    spark, cohort
):
    estimates = collect_rows(kmers.approx_distinct_kmers(spark, cohort.folder))
    reads_by_isolate = group_rows(cohort.well_formed_short_reads, "isolate")
    assert {row.isolate for row in estimates} == reads_by_isolate.keys()
    for row in estimates:
        counts = count_kmers((read.seq for read in reads_by_isolate[row.isolate]), 21)
        assert row.total_kmers == counts.total()
        assert row.distinct_kmers == pytest.approx(len(counts), rel=0.03)
    reads_df = read_table(spark, cohort.folder, "short_reads")
    revcomp_df = reads_df.selectExpr(
        "* EXCEPT (seq)", "reverse(translate(seq, 'ACGT', 'TGCA')) AS seq"
    )
    assert_same_rows(
        approx_distinct_kmers(revcomp_df.union(revcomp_df).repartition(5)), estimates
    )


def test_overrepresented_kmers_meet_error_bounds(spark, cohort):
    counts = count_kmers((read.seq for read in cohort.well_formed_short_reads), 21)
    total = counts.total()
    actual = collect_rows(kmers.overrepresented_kmers(spark, cohort.folder))
    assert (
        {row.kmer for row in actual}
        >= {kmer for kmer, n in counts.items() if n >= total / 10_000}
        >= {"C" * 21}
    )
    for row in actual:
        assert row.total_kmers == total
        assert (
            counts[row.kmer] >= total / 20_000 >= abs(row.est_count - counts[row.kmer])
        )


def test_length_quantiles_are_within_rank_error(spark, cohort):
    reads_by_library = group_rows(cohort.well_formed_long_reads, "library_id")
    actual = collect_rows(reads.approx_read_length_quantiles(spark, cohort.folder))
    assert len(actual) == len(reads_by_library)
    for row in actual:
        lengths = sorted(len(read.seq) for read in reads_by_library[row.library_id])
        assert (row.n_reads, row.under_minimum_reads) == (
            len(lengths),
            sum(n < 1000 for n in lengths),
        )
        for percentile in (10, 50, 90, 99):
            rank = percentile * len(lengths) // 100
            assert row[f"length_p{percentile}"] in lengths[rank - 1 : rank + 2]


@pytest.mark.parametrize("session", ["spark", "cramped_spark"])
def test_best_overlap_is_near_optimal_for_every_read(request, session, cohort):
    actual = group_rows(
        collect_rows(
            reads.long_read_best_overlaps(
                request.getfixturevalue(session), cohort.folder
            )
        ),
        "isolate",
    )
    for isolate, passing_reads in kept_reads(cohort).items():
        kmers_by_read = {
            read.read_id: set(count_kmers([read.seq], 21)) for read in passing_reads
        }
        assert sorted(row.read_id for row in actual[isolate]) == sorted(kmers_by_read)
        for row in actual[isolate]:
            read_kmers = kmers_by_read[row.read_id]
            overlaps = {
                read_id: len(read_kmers & other)
                for read_id, other in kmers_by_read.items()
                if read_id != row.read_id
            }
            max_shared = max(overlaps.values(), default=0)
            assert row.n_kmers == len(read_kmers)
            if max_shared < 200:
                assert row.partner_id is row.shared_kmers is None
            else:
                assert (
                    overlaps[row.partner_id]
                    == row.shared_kmers
                    >= max(200, 0.7 * max_shared)
                )


def test_subsets_are_evenly_spaced_slices_of_a_deterministic_order(
    spark, cramped_spark, cohort, tmp_path
):
    rows = collect_rows(reads.subsample_long_reads(spark, cohort.folder, tmp_path))
    sampled_by_isolate = group_rows(rows, "isolate")
    high_depth_estimates = [
        estimate
        for estimate in cohort.estimate_genome_size
        if (estimate.depth or 0) >= 25
    ]
    assert (
        sampled_by_isolate.keys()
        == {estimate.isolate for estimate in high_depth_estimates}
        != set()
    )
    for estimate in high_depth_estimates:
        n = estimate.read_count
        subset_size = math.floor(
            n * 12.5 * math.log2(4 * estimate.depth / 25) / estimate.depth + 0.5
        )
        expected = [
            (f"0{i + 1}", (i * n // 4 + offset) % n, subset_size)
            for i in range(4)
            for offset in range(subset_size)
        ]
        assert sorted(
            (row.subset, row.read_rank, row.subset_size)
            for row in sampled_by_isolate[estimate.isolate]
        ) == sorted(expected)
        ranks = {
            (row.read_rank, row.read_id) for row in sampled_by_isolate[estimate.isolate]
        }
        assert sorted(read_id for _, read_id in ranks) == sorted(
            read.read_id for read in kept_reads(cohort)[estimate.isolate]
        )
    assert len(list(tmp_path.rglob("sample_0?.fastq"))) == 4 * len(high_depth_estimates)
    assert len(list(tmp_path.rglob("too_shallow*"))) == len(
        cohort.estimate_genome_size
    ) - len(high_depth_estimates)
    assert_same_rows(reads.subsample_long_reads(cramped_spark, cohort.folder), rows)


def test_coverage_model_recovers_parameters_of_synthetic_spectrum(spark):
    def poisson_pmf(mean, n):
        return math.exp(n * math.log(mean) - mean - math.lgamma(n + 1))

    def make_spectrum(depth):
        histogram = {
            n: 3e5 * 0.05 ** (n - 1)
            + 9e4 * poisson_pmf(depth, n)
            + 5e3 * poisson_pmf(2 * depth, n)
            for n in range(1, 900)
        }
        return [
            ("lab", str(depth), n, round(count))
            for n, count in histogram.items()
            if count >= 0.5
        ]

    rows = [
        *make_spectrum(12),
        *make_spectrum(300),
        ("lab", "300", 10**7, 1),
        ("lab", "errors only", 1, 500),
    ]
    spectra_df = spark.createDataFrame(
        rows, "library_id string, sample string, multiplicity bigint, n_kmers bigint"
    )
    fits = {row.sample: row for row in fit_coverage_model(spectra_df).collect()}
    for depth in (12, 300):
        fit = fits[str(depth)]
        assert (fit.kmer_depth, fit.genome_size) == pytest.approx(
            (depth, 100_000), rel=0.04
        )
        assert 2 < fit.min_count <= depth / 2
    assert fits["300"].repeat_share == pytest.approx(0.1, abs=0.01)
    assert (fits["errors only"].has_peak, fits["errors only"].genome_size) == (
        False,
        None,
    )
