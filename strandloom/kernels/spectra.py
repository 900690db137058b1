"""A mixture model of one isolate's k-mer spectrum, fitted by expectation maximization."""

import math
from typing import Any

import numpy as np
import pyarrow as pa

_COPY_NUMBERS = np.array([[1], [2], [3]])
_ITERATIONS = 40
# Counts above this multiple of the depth come from adapters and poly-G tails, not from the genome.
_MAX_COPIES = 8
# Bacterial genomes are mostly single-copy, so a wide peak must not be fitted as repeats of a lower-depth peak.
_MAX_REPEAT_WEIGHT = 0.08


def fit_spectrum(spectrum: pa.Table, k: int) -> dict[str, Any]:
    """Fit a spectrum (`multiplicity`, `n_kmers`) as a mixture of errors and peaks for copy numbers 1, 2 and 3.

    Errors follow a geometric distribution. The peaks are gamma distributions with variance proportional to their
    mean, and a heavy-tailed component absorbs higher multiplicities.
    """
    spectrum = spectrum.sort_by("multiplicity")
    count, n_kmers = (
        spectrum[name].to_numpy().astype(float) for name in ["multiplicity", "n_kmers"]
    )
    n_frequent = n_kmers * (count > 2)
    depth = count[np.searchsorted(np.cumsum(n_frequent), n_frequent.sum() / 2)]
    dispersion = 1.5
    error_decay = 0.02
    weights = np.array([0.5, 0.45, 0.03, 0.01, 0.01])
    for _ in range(_ITERATIONS):
        shape = _COPY_NUMBERS * depth / dispersion
        log_peaks = (
            (shape - 1) * np.log(count)
            - count / dispersion
            - shape * math.log(dispersion)
        )
        log_peaks -= [[math.lgamma(value)] for value in shape[:, 0]]
        log_errors = math.log1p(-error_decay) + (count - 1) * math.log(error_decay)
        log_joint = (
            np.vstack([log_errors, log_peaks, np.log(depth / (depth + count) ** 2)])
            + np.log(weights)[:, None]
        )
        scaled_joint = np.exp(log_joint - log_joint.max(axis=0))
        assigned = n_kmers * scaled_joint / scaled_joint.sum(axis=0) + 1e-9
        weights = assigned.sum(axis=1) / assigned.sum()
        in_peaks = assigned[1:-1]
        weights[2:4] = np.minimum(weights[2:4], _MAX_REPEAT_WEIGHT * weights[1])
        error_decay = min(
            max(1 - assigned[0].sum() / (assigned[0] @ count), 1e-6), 0.95
        )
        depth = (in_peaks * count).sum() / (in_peaks * _COPY_NUMBERS).sum()
        dispersion = max(
            (
                in_peaks
                * (count - _COPY_NUMBERS * depth) ** 2
                / (_COPY_NUMBERS * depth)
            ).sum()
            / in_peaks.sum(),
            1,
        )

    genomic = assigned[1:] * count * (count <= _MAX_COPIES * depth)
    error_fraction = assigned[0] @ count / (n_kmers @ count)
    error_multiplicities = count[(assigned[0] > n_kmers / 2) & (count < depth)]
    metrics = {
        "kmer_depth": depth,
        "depth_sd": math.sqrt(depth * dispersion),
        "genome_size": round(genomic.sum() / depth),
        "repeat_share": 1 - genomic[0].sum() / genomic.sum(),
        "base_error_rate": 1 - max(1 - error_fraction, 0) ** (1 / k),
        "min_count": int(
            max(error_multiplicities.max(initial=1) + 1, math.sqrt(depth) / 2)
        ),
    }
    # Below this depth, the genomic peak is indistinguishable from sequencing errors.
    has_peak = bool(depth >= 4)
    return {"has_peak": [has_peak]} | {
        name: [value if has_peak else None] for name, value in metrics.items()
    }
