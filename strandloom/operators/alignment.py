"""Short-read alignment against each isolate's contigs, implemented as a join on exact-match seeds.

If an isolate's contigs fit in a shard, its reads are hash-partitioned into shards and the contigs are replicated to
each one. Each read is then shuffled once, and its seeds are never shuffled.

For larger genomes, reads and contigs get surrogate ids so that the seed rows, which outnumber the reads, contain only
integers. The seed join yields candidate diagonals, and only those are joined to their packed read and a contig window
for alignment.

Windows are sliced from tiles whose size is a power of two chosen by read length. Tiles of one size contain each base
at most twice, which bounds the extra data caused by an outlier long read.

Contigs are broadcast only if their measured size is small. Otherwise both joins shuffle, and adaptive query execution
splits partitions skewed by hot seeds and tiles. High-frequency seeds are never dropped.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, explode, expr, lit, struct

from strandloom.functions.cigars import is_end_to_end
from strandloom.functions.sequences import (
    seq_length_sql,
    slice_bases,
    pack_sequences,
    split_into_tiles,
)
from strandloom.functions.sql import partition_by, union_all
from strandloom.kernels.alignment import (
    MAX_EDITS,
    MIN_EXACT_RUN,
    align_candidates,
    find_seeds,
    place_reads,
)
from strandloom.kernels.ragged import iter_batch_chunks
from strandloom.scaling import limits
from strandloom.scaling.checkpoints import checkpoint, checkpoint_with_aggregate
from strandloom.scaling.concurrency import run_concurrently
from strandloom.scaling.skew import attach, measure, spread, stream_per_shard
from strandloom.schemas import CONTIG_KEY, ISOLATE_KEY, PAIR_KEY, SHORT_READ_KEY

# At this stride, the exact run required of every match always contains a complete read seed.
SEED_LENGTH = 15
SEED_STRIDE = MIN_EXACT_RUN - SEED_LENGTH + 1
TILE_BASES = 512
# Columns holding the placement counts of the first and second mate of a pair.
MATE_COUNTS = ["n1", "n2"]

# Upper bound for a contig's seed index, and also for its tiles of all sizes combined.
_INDEX_BYTES_PER_BASE = 64
_PLACEMENT_SCHEMA = "strand string, start_pos bigint, end_pos bigint, edit_distance int, cigar string, seq string"
_MATCH_SCHEMA = "struct<shift: int, span: int, edit_distance: int, gaps: int, cigar: string, seq: string>"


def align_reads(
    reads: DataFrame, contigs: DataFrame, with_counts: bool = False
) -> DataFrame:
    """Return every full-length placement of each read on its isolate's contigs, on both strands and in all repeats.

    A match has at most `MAX_EDITS` edits and at least `MIN_EXACT_RUN` consecutive matching bases, with gaps
    left-aligned. A placement is a match with no better match starting nearby. `seq` is on the contig's strand. Both
    inputs must be deduplicated, well-formed and uppercase. `reads` is scanned several times, so materialize it first.

    `with_counts` adds the `MATE_COUNTS` columns for pairs with a non-null `read_id`. This needs no extra shuffle
    because mates are already co-located.
    """
    reads, contigs = reads.select(*SHORT_READ_KEY, "seq"), checkpoint(
        contigs.select(*CONTIG_KEY, "seq").dropna(subset=ISOLATE_KEY)
    )
    shards, oversized_inputs = shard_with_contigs(reads, contigs, ISOLATE_KEY)
    schema = ", ".join(
        f"{name} {dict(reads.dtypes)[name]}"
        for name in SHORT_READ_KEY[len(ISOLATE_KEY) :]
    )
    schema += f", contig_id {dict(contigs.dtypes)['contig_id']}, {_PLACEMENT_SCHEMA}, n1 bigint, n2 bigint"
    placements = stream_per_shard(
        shards,
        ISOLATE_KEY,
        partial(place_reads, k=SEED_LENGTH, stride=SEED_STRIDE),
        schema,
    )
    if oversized_inputs:
        placements = placements.unionByName(_align_by_join(*oversized_inputs))
    count_exprs = [
        f"nvl2(read_id, {name}, NULL) AS {name}" for name in MATE_COUNTS if with_counts
    ]
    return placements.selectExpr("* EXCEPT (n1, n2)", *count_exprs).withColumn(
        "usable", is_end_to_end()
    )


def shard_with_contigs(
    reads: DataFrame, contigs: DataFrame, keys: Sequence[str], name: str = "read_id"
) -> tuple[DataFrame, tuple[DataFrame, DataFrame] | None]:
    """Hash-partition each group's reads by the `name` column and replicate its contigs to every `shard`.

    Contig rows are flagged with `is_contig`, and sequences are packed. A shard's read capacity is at least twice its
    contig bases, so the replicated data grows no faster than the reads. The second return value holds the reads and
    contigs of groups whose contigs are too large to replicate, or is None if there are no such groups.
    """
    capacity = limits.SHARD_BASES.of(reads)
    sizes = union_all(
        reads.selectExpr(*keys, f"{seq_length_sql(reads)} AS in_reads"),
        contigs.selectExpr(*keys, f"{seq_length_sql(contigs)} AS in_contigs"),
    )
    n_shards_sql = f"int(ceil(greatest(sum(in_reads), 1) / greatest({capacity}, 2 * sum(in_contigs))))"
    sizes = sizes.groupBy(*keys).agg(
        expr(f"if(sum(in_contigs) > {2 * capacity}, 0, {n_shards_sql}) AS n_shards")
    )
    shard_counts, min_shards = checkpoint_with_aggregate(
        sizes.where("n_shards != 1"), "min(n_shards)"
    )
    if min_shards is None:
        reads, contigs = (df.withColumn("n_shards", lit(1)) for df in (reads, contigs))
    else:
        shard_counts = measure(shard_counts)
        reads, contigs = (
            attach(df, shard_counts, keys, "left").fillna(1, "n_shards")
            for df in (reads, contigs)
        )
    hash_shard_sql = f"pmod(xxhash64({name}), n_shards) AS shard"
    all_shards_sql = "explode(sequence(0L, n_shards - 1L)) AS shard"
    shards = union_all(
        pack_sequences(
            reads.where("n_shards > 0").selectExpr(
                "* EXCEPT (n_shards)", "false AS is_contig", hash_shard_sql
            )
        ),
        pack_sequences(contigs.where("n_shards > 0")).selectExpr(
            "* EXCEPT (n_shards)", "true AS is_contig", all_shards_sql
        ),
    )
    oversized_inputs = tuple(
        df.where("n_shards = 0").drop("n_shards") for df in (reads, contigs)
    )
    return shards, oversized_inputs if min_shards == 0 else None


def _align_by_join(reads: DataFrame, contigs: DataFrame) -> DataFrame:
    row_id_sql = "monotonically_increasing_id() AS number"
    packed_reads = pack_sequences(
        reads.selectExpr(
            *SHORT_READ_KEY,
            "seq",
            f"{_tile_size_sql('octet_length(seq)')} AS fitting_size",
        )
    )
    (reads, tile_size_mask), (contigs, contig_bases) = run_concurrently(
        reads.sparkSession,
        lambda: checkpoint_with_aggregate(
            spread(packed_reads, *PAIR_KEY).selectExpr("*", row_id_sql),
            "bit_or(fitting_size)",
        ),
        lambda: checkpoint_with_aggregate(
            contigs.selectExpr(*CONTIG_KEY, "seq", row_id_sql), "sum(octet_length(seq))"
        ),
    )
    can_broadcast = (
        contig_bases or 0
    ) * _INDEX_BYTES_PER_BASE <= limits.BROADCAST_BYTES.of(reads)
    join_hint = "broadcast" if can_broadcast else "merge"
    tile_sizes = lit(
        [1 << bit for bit in range(31) if (tile_size_mask or TILE_BASES) >> bit & 1]
    )
    tiles = contigs.withColumn("tile_size", explode(tile_sizes)).select(
        col("number").alias("contig_no"),
        struct(*CONTIG_KEY).alias("contig"),
        "tile_size",
        split_into_tiles("seq", "tile_size", "tile_size"),
    )
    candidates = (
        _find_candidate_diagonals(reads, contigs, join_hint)
        .selectExpr("*", f"greatest(diagonal - {MAX_EDITS}, 0) AS window_start")
        .selectExpr(
            "*",
            f"{_tile_size_sql('read_length')} AS tile_size",
            "diagonal - window_start AS lead",
        )
        .selectExpr("*", "int(window_start div tile_size) AS tile_no")
        .join(tiles.hint(join_hint), ["contig_no", "tile_size", "tile_no"])
        .withColumn(
            "window",
            slice_bases(
                "tile", "window_start % tile_size", f"lead + read_length + {MAX_EDITS}"
            ),
        )
    )
    # Mark the UDF nondeterministic so the optimizer does not evaluate it for both the filter and the projection.
    align_udf = arrow_udf(align_candidates, _MATCH_SCHEMA).asNondeterministic()
    matches = (
        spread(candidates, "number")
        .join(reads.hint("merge"), "number")
        .withColumn("match", align_udf("seq", "is_forward", "window", "lead"))
        .where(
            "match IS NOT NULL AND library_id = contig.library_id AND sample = contig.sample"
        )
        .selectExpr(
            *SHORT_READ_KEY,
            "contig.contig_id",
            "if(is_forward, '+', '-') AS strand",
            "bigint(diagonal + match.shift) AS start_pos",
            "bigint(diagonal + match.shift + match.span) AS end_pos",
            "match.edit_distance",
            "match.cigar",
            "match.seq",
            "match.gaps",
            "2 * abs(match.shift) + int(match.shift > 0) AS off_centre",
            "number",
        )
    )
    count_exprs = (
        f"count_if(mate = {mate}) OVER ({partition_by(*PAIR_KEY)}) AS n{mate}"
        for mate in (1, 2)
    )
    return _keep_locally_best_matches(matches).selectExpr("*", *count_exprs)


def seed_rows(
    seqs: DataFrame, keys: Sequence[str], k: int, stride: int, start: str = "0"
) -> DataFrame:
    """Return every `stride`-th k-mer of each sequence (identified by `number`), with base counts `before` and `after`.

    `seed` combines the canonical k-mer with a hash of `keys`, so joining on `seed` alone matches within a group.
    `start` is an offset added to `before`, for sequences that are tiles of a longer one.
    """

    def extract_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            find_seeds(chunk, k, stride)
            for batch in batches
            for chunk in iter_batch_chunks(batch)
        )

    return seqs.selectExpr(
        "number", f"xxhash64({', '.join(keys)}) AS salt", f"{start} AS start", "seq"
    ).mapInArrow(
        extract_seeds,
        "number bigint, seed bigint, is_canonical boolean, before int, after int",
    )


def _tile_size_sql(read_length: str) -> str:
    """Return SQL for the smallest power of two, at least `TILE_BASES`, that fits a read plus padding for gaps."""
    return f"shiftleft(1, length(bin(greatest({read_length} + {2 * MAX_EDITS}, {TILE_BASES}) - 1)))"


def _find_candidate_diagonals(
    reads: DataFrame, contigs: DataFrame, join_hint: str
) -> DataFrame:
    """Return the distinct diagonals with a seed hit for each read `number`, `contig_no` and strand."""
    tiles = contigs.select(
        *ISOLATE_KEY, "number", split_into_tiles("seq", TILE_BASES, SEED_LENGTH - 1)
    )
    seed_index = seed_rows(
        tiles.withColumnRenamed("tile", "seq"),
        ISOLATE_KEY,
        SEED_LENGTH,
        1,
        f"tile_no * {TILE_BASES}",
    )
    seed_index = seed_index.selectExpr(
        "seed", "number AS contig_no", "before AS pos", "is_canonical AS as_given"
    )
    return (
        seed_rows(reads, ISOLATE_KEY, SEED_LENGTH, SEED_STRIDE)
        .join(seed_index.hint(join_hint), "seed")
        .selectExpr(
            "number",
            "contig_no",
            "is_canonical = as_given AS is_forward",
            "pos - if(is_canonical = as_given, before, after) AS diagonal",
            f"before + {SEED_LENGTH} + after AS read_length",
        )
        .distinct()
    )


def _keep_locally_best_matches(matches: DataFrame) -> DataFrame:
    """Drop matches for which a better match starts within `MAX_EDITS` bases.

    More distant matches are also compared, penalized by the gaps needed to move their start into range. When
    several seeds produce the same match, the duplicate closest to the centre of its alignment band is kept.
    """
    nearby_matches_sql = f"""collect_list(struct(edit_distance, gaps, start_pos, end_pos, off_centre)) OVER (
        PARTITION BY number, contig_id, strand, {", ".join(PAIR_KEY)} ORDER BY start_pos
        RANGE BETWEEN {2 * MAX_EDITS} PRECEDING AND {2 * MAX_EDITS} FOLLOWING)"""
    gap_penalty = f"int(greatest(abs(rival.start_pos - start_pos) - {MAX_EDITS}, 0))"
    other_sort_key = f"(rival.edit_distance + {gap_penalty}, rival.gaps + {gap_penalty}, rival.start_pos, rival.end_pos, rival.off_centre)"
    sort_key = "(edit_distance, gaps, start_pos, end_pos, off_centre)"
    return (
        spread(matches, *PAIR_KEY)
        .selectExpr("*", f"{nearby_matches_sql} AS rivals")
        .where(
            f"size(rivals) = 1 OR NOT exists(rivals, rival -> {other_sort_key} < {sort_key})"
        )
        .drop("gaps", "off_centre", "number", "rivals")
    )
