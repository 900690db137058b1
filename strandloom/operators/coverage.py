"""Estimate each isolate's depth, genome size and error rate from its k-mer spectrum."""

from functools import partial

from pyspark.sql import DataFrame

from strandloom.kernels.spectra import fit_spectrum
from strandloom.operators.kmers import COUNTING_K
from strandloom.scaling.skew import apply_per_shard
from strandloom.schemas import ISOLATE_KEY


def fit_coverage_model(spectra: DataFrame, k: int = COUNTING_K) -> DataFrame:
    """Fit a coverage model to the output of `kmer_spectrum`, returning one row per isolate.

    Estimates are null unless the spectrum has a peak distinct from the error k-mers (`has_peak`).
    `kmer_depth` and `depth_sd` describe the single-copy peak. `genome_size` counts repeats once per copy, and
    `min_count` is the lowest count at which a k-mer is more likely genomic than an error. A spectrum of N
    positions has fewer than sqrt(2N) rows, so even the highest-depth isolate fits in a single task.
    """
    return apply_per_shard(
        spectra.selectExpr("*", "0 AS shard"),
        ISOLATE_KEY,
        partial(fit_spectrum, k=k),
        """has_peak boolean, kmer_depth double, depth_sd double, genome_size bigint, repeat_share double,
           base_error_rate double, min_count bigint""",
    )
