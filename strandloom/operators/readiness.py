"""Validate each hybrid isolate's reads before running the expensive assembly step."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from strandloom.operators.kmers import read_set_concordance
from strandloom.operators.long_qc import (
    MIN_SUBSET_DEPTH,
    estimate_genome_size,
    select_passing_reads,
)
from strandloom.operators.sheets import assembly_targets
from strandloom.operators.short_qc import select_clean_reads, run_pair_qc
from strandloom.scaling.checkpoints import checkpoint
from strandloom.scaling.concurrency import run_concurrently
from strandloom.scaling.skew import semi_join
from strandloom.schemas import ISOLATE_KEY


def hybrid_readiness(
    sheets: DataFrame, short_reads: DataFrame, long_reads: DataFrame
) -> DataFrame:
    """Report whether each hybrid isolate has enough clean short and long reads, and whether their organisms match."""
    targets = checkpoint(assembly_targets(sheets, "hybrid"))
    short_reads, long_reads = (
        semi_join(reads, targets, ISOLATE_KEY) for reads in (short_reads, long_reads)
    )
    clean_bases = expr("sum(octet_length(seq)) AS clean_bases")
    genome_sizes, short_read_yields, concordance = run_concurrently(
        sheets.sparkSession,
        lambda: checkpoint(
            estimate_genome_size(
                checkpoint(select_passing_reads(long_reads).drop("qual"))
            )
        ),
        lambda: checkpoint(
            select_clean_reads(run_pair_qc(short_reads))
            .groupBy(*ISOLATE_KEY)
            .agg(clean_bases)
        ),
        lambda: checkpoint(read_set_concordance(short_reads, long_reads)),
    )
    return (
        targets.join(genome_sizes, ISOLATE_KEY, "left")
        .join(short_read_yields, ISOLATE_KEY, "left")
        .join(concordance, ISOLATE_KEY, "left")
        .fillna(0, "clean_bases")
        .selectExpr(
            *ISOLATE_KEY,
            "genome_size",
            "depth AS long_depth",
            "clean_bases",
            "try_divide(clean_bases, genome_size) AS short_depth",
            f"""CASE WHEN genome_size IS NULL THEN 'no_long_reads'
                     WHEN clean_bases = 0 THEN 'no_short_reads'
                     WHEN depth IS NULL OR depth < {MIN_SUBSET_DEPTH} THEN 'shallow_long'
                     WHEN verdict = 'mismatch' THEN 'mismatch'
                     ELSE 'ready' END AS status""",
        )
    )
