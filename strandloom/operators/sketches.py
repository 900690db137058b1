"""Approximate k-mer statistics that shuffle compact sketches instead of the k-mers themselves."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from strandloom.functions.sequences import is_well_formed_read, decode_kmer
from strandloom.kernels.hyperloglog import (
    estimate_distinct,
    merge_sketches,
    sketch_groups,
)
from strandloom.kernels.kmers import count_kmers
from strandloom.operators.kmers import COUNTING_K, SOLID_COUNT, count_read_kmers
from strandloom.operators.reads import distinct_sequences
from strandloom.scaling.checkpoints import checkpoint
from strandloom.scaling.skew import apply_per_shard, attach
from strandloom.schemas import ISOLATE_KEY

# A MinHash signature keeps the minimum hash per bin; two isolates are an LSH candidate pair if a whole band matches.
_BANDS, _BINS_PER_BAND = 128, 8
_SIGNATURES_PER_BLOCK = 256
_SKETCHES_PER_MERGE = 1024


def approx_distinct_kmers(reads: DataFrame, k: int = COUNTING_K) -> DataFrame:
    """Return each isolate's exact number of k-mer positions and a HyperLogLog estimate of its distinct k-mers.

    No sequences are shuffled. Duplicate rows do not affect a sketch, so each input partition is sketched
    locally, and each isolate's sketches are then merged in two stages.
    """
    valid_reads = reads.where(is_well_formed_read())
    positions_sql = f"""if(contains(seq, 'N'),
                       aggregate(split(seq, 'N'), 0, (n, run) -> n + greatest(length(run) - {k - 1}, 0)),
                       greatest(octet_length(seq) - {k - 1}, 0))"""
    totals = (
        valid_reads.selectExpr("* EXCEPT (seq, qual)", f"{positions_sql} AS positions")
        .distinct()
        .groupBy(*ISOLATE_KEY)
        .agg(expr("sum(positions) AS total_kmers"))
    )
    sketches = (
        valid_reads.select(*ISOLATE_KEY, "seq")
        .sortWithinPartitions(*ISOLATE_KEY)
        .mapInArrow(
            partial(sketch_groups, keys=ISOLATE_KEY, k=k),
            "library_id string, sample string, registers binary",
        )
        .selectExpr("*", f"spark_partition_id() div {_SKETCHES_PER_MERGE} AS shard")
    )
    merged = apply_per_shard(
        sketches, ISOLATE_KEY, merge_sketches, "registers binary"
    ).selectExpr("*", "0 AS shard")
    return totals.join(
        apply_per_shard(
            merged, ISOLATE_KEY, estimate_distinct, "distinct_kmers bigint"
        ),
        ISOLATE_KEY,
    )


def overrepresented_kmers(
    reads: DataFrame, k: int = COUNTING_K, one_in: int = 10_000
) -> DataFrame:
    """Find heavy hitters: all k-mers with a cohort frequency of at least 1/`one_in`, and none at half that or less.

    Each batch emits only the k-mers whose local frequency exceeds a quarter of the threshold. The total undercount
    is therefore at most a quarter of the threshold, regardless of how the reads are batched.
    """

    def count_frequent_kmers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kmers, counts = count_kmers(batch["seq"], k)
            is_frequent = counts * 4 * one_in > counts.sum()
            yield pa.record_batch(
                {"kmer": kmers[is_frequent], "n": counts[is_frequent]}
            )
            yield pa.record_batch(
                {
                    "kmer": pa.nulls(1, pa.int64()),
                    "n": np.array([counts[~is_frequent].sum()]),
                }
            )

    partial_counts = (
        distinct_sequences(reads)
        .select("seq")
        .mapInArrow(count_frequent_kmers, "kmer bigint, n bigint")
    )
    counts = checkpoint(partial_counts.groupBy("kmer").agg(expr("sum(n) AS est_count")))
    total = counts.agg(expr("zeroifnull(sum(est_count))")).first()[0]
    return counts.where(
        f"kmer IS NOT NULL AND est_count * {4 * one_in} >= {3 * total}"
    ).select(
        decode_kmer("kmer", k).alias("kmer"),
        "est_count",
        expr(f"{total}L AS total_kmers"),
    )


def similar_isolates(reads: DataFrame, min_similarity: float = 0.55) -> DataFrame:
    """Find isolate pairs whose solid k-mers have an estimated Jaccard similarity of at least `min_similarity`.

    Only MinHash signatures that share an LSH band are compared. This gives 99.9% recall at a similarity of 0.7
    and almost no candidates among isolates that only share a plasmid. Identical signatures are deduplicated
    before the comparison.
    """
    signatures = checkpoint(
        count_read_kmers(reads, min_count=SOLID_COUNT)
        .selectExpr(*ISOLATE_KEY, "xxhash64(kmer) AS hash")
        .groupBy(*ISOLATE_KEY, expr(f"pmod(hash, {_BANDS * _BINS_PER_BAND}) AS bin"))
        .agg(expr("min(hash) AS hash"))
        .groupBy(*ISOLATE_KEY)
        .agg(expr("sort_array(collect_list(struct(bin, hash))) AS minima"))
        .selectExpr(
            "struct(library_id, sample) AS isolate",
            "minima",
            "unhex(md5(string(minima))) AS digest",
        )
    )
    unique_signatures = signatures.dropDuplicates(["digest"]).select("digest", "minima")
    intersection_size = "size(array_intersect(minima_a.hash, minima_b.hash))"
    similar_pairs = (
        _lsh_candidate_pairs(unique_signatures)
        .union(unique_signatures.select("digest", "digest"))
        .join(unique_signatures.toDF("a", "minima_a").hint("merge"), "a")
        .join(unique_signatures.toDF("b", "minima_b").hint("merge"), "b")
        .selectExpr(
            "a",
            "b",
            f"{intersection_size} / size(array_union(minima_a.bin, minima_b.bin)) AS est_similarity",
        )
        .where(col("est_similarity") >= min_similarity)
    )
    isolate_lookup = signatures.select("digest", "isolate").hint("merge")
    return (
        similar_pairs.join(isolate_lookup.toDF("a", "one"), "a")
        .join(isolate_lookup.toDF("b", "other"), "b")
        .where("a != b OR one < other")
        .selectExpr(
            "least(one, other) AS a", "greatest(one, other) AS b", "est_similarity"
        )
        .selectExpr(
            *(
                f"{side}.{name} AS {name}_{side}"
                for side in "ab"
                for name in ISOLATE_KEY
            ),
            "est_similarity",
        )
    )


def _lsh_candidate_pairs(signatures: DataFrame) -> DataFrame:
    """Return digest pairs `a` < `b`, each from its first shared band. Large buckets are salted to limit join skew."""
    bands = checkpoint(
        signatures.selectExpr("digest", "inline(minima)")
        .groupBy("digest", expr(f"bin div {_BINS_PER_BAND}"))
        .agg(expr("bit_xor(hash) AS band"))
        .groupBy("digest")
        .agg(expr("sort_array(collect_list(band)) AS bands"))
    ).selectExpr("*", "posexplode(bands) AS (n_earlier, band)")
    bucket_sizes = bands.groupBy("band").count().where("count > 1")
    members = attach(
        bands,
        bucket_sizes.selectExpr(
            "band", f"ceil(count / {_SIGNATURES_PER_BLOCK}) AS n_blocks"
        ),
        ["band"],
    )
    salt_exprs = {
        "a": "pmod(hash(digest), n_blocks) AS block",
        "b": "explode(sequence(0, n_blocks - 1)) AS block",
    }
    left, right = (
        members.selectExpr(
            f"digest AS {side}",
            f"slice(bands, 1, n_earlier) AS earlier_{side}",
            "band",
            salt_expr,
        )
        for side, salt_expr in salt_exprs.items()
    )
    pairs = left.join(right.hint("merge"), ["band", "block"])
    return pairs.where("a < b AND NOT arrays_overlap(earlier_a, earlier_b)").select(
        "a", "b"
    )
