"""Test that the assemblers reconstruct the genomes from which the cohort's reads were simulated."""

import random

import pytest
from strandloom.queries.kmers import fit_kmer_coverage_model
from tests.cohort import CHROMOSOME, PLASMID, bases, mutate, stretch, write_table
from tests.support import canonical, canonical_rotation

EXPECTED_GENOME = sorted(
    (canonical_rotation(replicon), True) for replicon in (CHROMOSOME, PLASMID)
)


@pytest.fixture(scope="module")
def results(run_ahead, spark, cohort):
    return run_ahead(spark, cohort)


def rings(contigs):
    return sorted(
        (canonical_rotation(contig.seq), contig.circular) for contig in contigs
    )


def test_coverage_model_recovers_parameters_of_simulated_reads(spark, tmp_path):
    rng = random.Random(0)
    genome = bases(rng, 20_000)
    seqs = (
        mutate(rng, stretch(rng, genome, 100), 0.005, indels=False) for _ in range(8000)
    )
    rows = (("lab", "s", f"r{i}", 1, seq, "I" * 100) for i, seq in enumerate(seqs))
    write_table(tmp_path / "short_reads.parquet", "short_reads", rows)
    [fit] = fit_kmer_coverage_model(spark, str(tmp_path)).collect()
    assert (fit.genome_size, fit.kmer_depth) == pytest.approx(
        (20_000, 8000 * 80 / 20_000 * 0.995**21), rel=0.04
    )
    assert fit.base_error_rate == pytest.approx(0.005, rel=0.15)
