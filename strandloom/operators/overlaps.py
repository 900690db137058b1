"""Long-read overlap detection: accept a heuristic match if provably good enough, otherwise run an exact search."""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, struct

from strandloom.functions.sequences import seq_length_sql, pack_sequences
from strandloom.functions.sql import exprs, union_all
from strandloom.kernels.kmers import (
    find_overlap_partners,
    count_common_kmers,
    find_best_partners,
    sample_kmers,
)
from strandloom.operators.kmers import COUNTING_K
from strandloom.scaling import limits
from strandloom.scaling.checkpoints import checkpoint
from strandloom.scaling.skew import apply_per_shard, attach, spread, with_shard_count
from strandloom.schemas import ISOLATE_KEY, LONG_READ_KEY

# One in _KMERS_PER_SEED k-mers is sampled as a seed. Each seed votes for up to _HOLDERS reads that contain it, and each
# read is first compared with the _CANDIDATES reads that get the most votes from its seeds.
_KMERS_PER_SEED, _HOLDERS, _CANDIDATES = 16, 8, 4
_MIN_PERCENT_OF_BEST = 70
# Seeds are a random sample of the k-mers. An overlap of _SURELY_SEEDED k-mers has no seed with probability 1/400,000
# (10^-11 at twice that size). Its seed count is _DEVIATIONS standard deviations below the mean with probability < 10^-7.
_SURELY_SEEDED, _DEVIATIONS = 200, 6
# Regions vary in size, so leave headroom for most to fit in the half of a shard reserved for target reads.
_REGIONS_PER_SHARD = 3


def find_best_overlaps(
    long_reads: DataFrame, k: int = COUNTING_K, min_shared: int = 200
) -> DataFrame:
    """For each read sharing `min_shared` k-mers with another, find a partner with at least 70% of its best overlap.

    A read's k-mer count is an upper bound on its overlap, so the top match from `find_candidate_partners` is accepted
    if it reaches 70% of that count. Other reads fall back to an exact search: over all reads if the isolate fits in one
    shard, otherwise over all regions that share enough seeds to contain a better match. Shared k-mer counts are exact.
    """
    reads = checkpoint(pack_sequences(long_reads.select(*LONG_READ_KEY, "seq")))
    sized, any_oversized = with_shard_count(
        reads, ISOLATE_KEY, seq_length_sql(reads), limits.SHARD_BASES.of(reads)
    )
    single_shard = sized.where("n_shards = 1").selectExpr(
        *reads.columns, "0 AS shard", "xxhash64(read_id) AS lot"
    )
    overlaps = apply_per_shard(
        single_shard,
        ISOLATE_KEY,
        lambda shard: find_overlap_partners(
            shard,
            k,
            _KMERS_PER_SEED,
            _HOLDERS,
            _CANDIDATES,
            _MIN_PERCENT_OF_BEST,
            min_shared,
        ),
        "read_id string, n_kmers bigint, partner_id string, shared_kmers bigint",
    )
    return (
        overlaps.union(_overlaps_by_join(sized.where("n_shards > 1"), k, min_shared))
        if any_oversized
        else overlaps
    )


def _overlaps_by_join(long_reads: DataFrame, k: int, min_shared: int) -> DataFrame:
    """Join-based implementation of `find_best_overlaps` that scales to isolates of any size."""

    def count_shared_kmers(seqs: pa.Array, partner_seqs: pa.Array) -> pa.Array:
        return count_common_kmers(seqs, partner_seqs, k)

    reads = with_kmer_seeds(long_reads, k)
    partners = reads.select(
        col("number").alias("partner_no"),
        struct(*LONG_READ_KEY, "seq").alias("partner"),
    )
    top_candidates = (
        spread(
            find_candidate_partners(reads).join(partners.hint("merge"), "partner_no"),
            "number",
        )
        .join(reads.hint("merge"), "number")
        .where("library_id = partner.library_id AND sample = partner.sample")
        .withColumn(
            "shared_kmers",
            arrow_udf(count_shared_kmers, "bigint")("seq", "partner.seq"),
        )
        .groupBy("number")
        .agg(expr("max(struct(shared_kmers, partner.read_id AS partner_id)) AS guess"))
    )
    is_accepted = f"guess.shared_kmers >= {min_shared} AND 100 * guess.shared_kmers >= {_MIN_PERCENT_OF_BEST} * n_kmers"
    screened = checkpoint(
        reads.join(top_candidates, "number", "left").selectExpr(
            "* EXCEPT (guess)",
            f"({is_accepted}) IS NOT TRUE AND n_kmers >= {min_shared} AS is_open",
            f"greatest(guess.shared_kmers, {min_shared}) AS to_reach",
            f"if({is_accepted}, guess, NULL) AS guess",
        )
    )
    assignments = (
        assign_read_regions(screened)
        if min_shared >= _SURELY_SEEDED
        else _assign_single_region(screened)
    )
    exact_matches = _find_exact_partners(screened, assignments, k).where(
        f"best.shared_kmers >= {min_shared}"
    )
    return (
        screened.join(exact_matches, "number", "left")
        .withColumn("best", coalesce("best", "guess"))
        .select(*LONG_READ_KEY, "n_kmers", "best.partner_id", "best.shared_kmers")
    )


def with_kmer_seeds(reads: DataFrame, k: int = COUNTING_K) -> DataFrame:
    """Checkpoint the reads with a unique `number`, the distinct k-mer count `n_kmers`, and hash-sampled `seeds`."""

    def sample_seeds(seqs: pa.Array) -> pa.Array:
        return sample_kmers(seqs, k, _KMERS_PER_SEED)

    sampled = arrow_udf(sample_seeds, "n_kmers bigint, seeds array<bigint>")("seq")
    seeded = spread(reads.select(*LONG_READ_KEY, "seq"), *LONG_READ_KEY).withColumn(
        "sampled", sampled
    )
    return checkpoint(
        seeded.selectExpr(
            *LONG_READ_KEY,
            "seq",
            "sampled.*",
            "monotonically_increasing_id() AS number",
        )
    )


def find_candidate_partners(reads: DataFrame) -> DataFrame:
    """Return the top `partner_no` candidates per read `number`: those most often among its seeds' longest reads.

    The longest reads containing a seed extend furthest on either side of it. They are selected before the shuffle,
    so group sizes stay bounded even with high depth or a very frequent k-mer.
    """
    seeds = reads.selectExpr("*", "explode(seeds) AS kmer").selectExpr(
        "number",
        f"xxhash64({', '.join(ISOLATE_KEY)}, kmer) AS seed",
        "struct(-n_kmers, xxhash64(read_id), number) AS read",
    )
    seed_index = checkpoint(
        seeds.selectExpr(
            "seed",
            "read",
            "row_number() OVER (PARTITION BY seed ORDER BY read) AS place",
        )
        .where(f"place <= {_HOLDERS}")
        .groupBy("seed")
        .agg(expr("collect_list(read) AS holders"))
        .where("size(holders) > 1")
    )
    return (
        spread(seeds.join(seed_index.hint("merge"), "seed"), "number")
        .selectExpr("number", "explode(holders) AS holder")
        .where("holder.number != number")
        .groupBy("number", "holder")
        .count()
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY number ORDER BY count DESC, holder) AS place",
        )
        .where(f"place <= {_CANDIDATES}")
        .selectExpr("number", "holder.number AS partner_no")
    )


def assign_read_regions(reads: DataFrame) -> DataFrame:
    """Assign each seeded read `number` to one `region` as a target and, if `is_open`, to regions as a query (`seeks`).

    Reads are partitioned by their smallest common seed, so reads from the same locus land in a few regions
    regardless of depth. An unresolved (`is_open`) read queries every region that contains enough of its seeds for an
    overlap of `to_reach` k-mers.
    """
    n_regions = f"ceil({_REGIONS_PER_SHARD} * sum({seq_length_sql(reads)}) / {limits.SHARD_BASES.of(reads)}) AS n_regions"
    expected_seeds = f"(to_reach / {_KMERS_PER_SEED})"
    search_params = attach(
        reads, reads.groupBy(*ISOLATE_KEY).agg(expr(n_regions)), ISOLATE_KEY
    ).selectExpr(
        "number",
        "n_regions",
        f"{expected_seeds} - {_DEVIATIONS} * sqrt({expected_seeds}) AS enough",
    )
    seeds = reads.selectExpr("*", "explode(seeds) AS kmer").selectExpr(
        "number", "is_open", f"xxhash64({', '.join(ISOLATE_KEY)}, kmer) AS seed"
    )
    shared_seeds = checkpoint(
        seeds.join(
            seeds.groupBy("seed").count().where("count > 1").hint("merge"), "seed"
        )
    )
    target_regions = checkpoint(
        shared_seeds.groupBy("number")
        .agg(
            expr(
                f"coalesce(min(if(count >= {_HOLDERS}, seed, NULL)), min(seed)) AS home"
            )
        )
        .join(search_params.hint("merge"), "number")
        .selectExpr("number", "pmod(home, n_regions) AS region", "false AS seeks")
    )
    seed_regions = (
        shared_seeds.join(target_regions.hint("merge"), "number")
        .select("seed", "region")
        .distinct()
    )
    return target_regions.union(
        shared_seeds.where("is_open")
        .join(seed_regions.hint("merge"), "seed")
        .groupBy("number", "region")
        .count()
        .join(search_params.hint("merge"), "number")
        .where("count >= enough")
        .selectExpr("number", "region", "true AS seeks")
    )


def _assign_single_region(reads: DataFrame) -> DataFrame:
    return reads.selectExpr(
        "number",
        "0L AS region",
        "explode(array_distinct(array(false, is_open))) AS seeks",
    )


def _find_exact_partners(reads: DataFrame, assignments: DataFrame, k: int) -> DataFrame:
    """Return the `best` partner for each read `number` across the regions it queries.

    A region's query reads are hashed into batches and its target reads into blocks, both of bounded size. Each
    (batch, block) pair is a separate shard, so higher depth increases the shard count rather than the shard size.
    """
    capacity = limits.SHARD_BASES.of(reads)
    bases = seq_length_sql(reads)
    region_key = [*ISOLATE_KEY, "region"]
    region_reads = reads.select(*LONG_READ_KEY, "number", "seq").join(
        checkpoint(assignments).hint("merge"), "number"
    )
    region_sizes = region_reads.groupBy(*region_key).agg(
        *exprs(
            f"ceil(2 * sum(if(seeks, {bases}, 0)) / {capacity}) AS n_batches",
            f"ceil(2 * sum(if(seeks, 0, {bases})) / {capacity}) AS n_blocks",
        )
    )
    sized = attach(
        region_reads, region_sizes.where("n_batches > 0 AND n_blocks > 0"), region_key
    )
    bucket_sql = "pmod(xxhash64(read_id), {}) AS {}".format
    replicate_sql = "explode(sequence(0, {} - 1)) AS {}".format
    queries = sized.where("seeks").selectExpr(
        "*", bucket_sql("n_batches", "batch"), replicate_sql("n_blocks", "block")
    )
    targets = sized.where("NOT seeks").selectExpr(
        "*", replicate_sql("n_batches", "batch"), bucket_sql("n_blocks", "block")
    )
    output_schema = "number bigint, shared_kmers bigint, partner_id string"
    return (
        union_all(queries, targets)
        .selectExpr("*", "batch * n_blocks + block AS shard")
        .transform(
            apply_per_shard, region_key, partial(find_best_partners, k=k), output_schema
        )
        .groupBy("number")
        .agg(expr("max(struct(shared_kmers, partner_id)) AS best"))
    )
