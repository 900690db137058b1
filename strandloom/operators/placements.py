"""Decode paired-read placements from SAM and filter out those aligned to the wrong copy of a repeat.

Output from an external aligner can have millions of records with the same read name, so per-read values are
aggregated and joined back instead of being collected in a window.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, length, reverse, when, xxhash64

from strandloom.functions.cigars import sum_cigar_lengths, is_end_to_end, is_valid_cigar
from strandloom.functions.sequences import reverse_complement, ascii_upper
from strandloom.functions.sql import exprs, union_all
from strandloom.kernels.alignment import MAX_EDITS
from strandloom.operators.alignment import MATE_COUNTS
from strandloom.scaling.checkpoints import checkpoint, checkpoint_compressed
from strandloom.scaling.skew import attach
from strandloom.schemas import ISOLATE_KEY, PAIR_KEY, SAM_RECORD_KEY, SHORT_READ_KEY

# SAM flag bits.
UNMAPPED = 4
REVERSE = 16
SECONDARY = 256
SUPPLEMENTARY = 2048

DECODED_COLUMNS = [
    *SAM_RECORD_KEY,
    "read_id",
    "contig_id",
    "start_pos",
    "end_pos",
    "strand",
    "kind",
    "cigar",
    "edit_distance",
    "seq",
    "usable",
]
# Insert size quantiles to report, in thousandths.
_INSERT_QUANTILES = {"low_insert": 1, "middle_insert": 500, "high_insert": 999}
_IS_MAPPED_SQL = f"flag & {UNMAPPED} = 0"
_PLACEMENT_KEY = [*SHORT_READ_KEY, "contig_id", "start_pos", "end_pos", "strand"]


def decode_sam_records(records: DataFrame) -> DataFrame:
    """Deduplicate and decode mapped SAM records into `DECODED_COLUMNS`, keeping the original fields in `record`.

    A secondary record without a sequence inherits it from the read's primary record.
    """
    primary_seq = ascii_upper("lender.seq")
    seq = (
        when(expr("record.seq != '*'"), ascii_upper("record.seq"))
        .when(expr("lender.strand = strand"), primary_seq)
        .otherwise(reverse_complement(primary_seq))
    )
    is_usable = (
        is_end_to_end()
        & (sum_cigar_lengths("MI") == length("seq"))
        & expr(f"edit_distance <= {MAX_EDITS}")
    )
    placements = checkpoint(decode_positions(records))
    first_primary = "min(struct(line_no, strand, record.seq)) FILTER (WHERE kind = 'primary' AND record.seq != '*')"
    primary_records = (
        placements.groupBy(*SHORT_READ_KEY)
        .agg(*exprs(f"{first_primary} AS lender", "any(record.seq = '*') AS is_needed"))
        .where("is_needed AND lender IS NOT NULL")
    )
    return (
        attach(placements, primary_records.drop("is_needed"), SHORT_READ_KEY, "left")
        .withColumn("seq", seq)
        .withColumn("usable", is_usable.eqNullSafe(True))
        .drop("lender")
    )


def decode_positions(records: DataFrame) -> DataFrame:
    """Decode like `decode_sam_records`, but omit `seq` and `usable`, which can depend on other records."""
    return (
        records.dropDuplicates(SAM_RECORD_KEY)
        .where(expr(_IS_MAPPED_SQL) & _has_position())
        .withColumn("span", sum_cigar_lengths("MD"))
        .selectExpr(
            *SAM_RECORD_KEY,
            "qname AS read_id",
            "rname AS contig_id",
            "pos - 1 AS start_pos",
            "pos - 1 + span AS end_pos",
            f"if(flag & {REVERSE} = 0, '+', '-') AS strand",
            f"""CASE WHEN flag & {SECONDARY} != 0 THEN 'secondary'
                     WHEN flag & {SUPPLEMENTARY} != 0 THEN 'supplementary' ELSE 'primary' END AS kind""",
            "cigar",
            r"int(substr(get(filter(tags, tag -> tag RLIKE r'\ANM:i:[0-9]{1,9}\z'), 0), 6)) AS edit_distance",
            "struct(qname, flag, rname, pos, mapq, cigar, seq, qual, tags) AS record",
        )
    )


def find_undecodable_records(records: DataFrame) -> DataFrame:
    """Return the distinct records that are flagged as mapped but lack a contig, a position or a valid CIGAR."""
    return records.where(expr(_IS_MAPPED_SQL) & ~_has_position()).dropDuplicates(
        SAM_RECORD_KEY
    )


def reads_with_placements(reads: DataFrame, placements: DataFrame) -> DataFrame:
    """Add a `hits` array of `align_reads` placements, sorted best first, to each deduplicated read.

    The array size is bounded by the copy number of a repeat in one genome. Rows are range-partitioned by isolate,
    mate and read id, which matches the SAM output order, so writing SAM files needs no further shuffle.
    """
    kept_sql = "kept" if "kept" in placements.columns else "true AS kept"
    hit_sql = (
        f"struct(edit_distance, contig_id, start_pos, strand, cigar, {kept_sql}) AS hit"
    )
    sort_key = [*ISOLATE_KEY, "mate", "read_id"]
    return (
        union_all(
            reads, placements.dropna(subset=sort_key).selectExpr(*sort_key, hit_sql)
        )
        .repartitionByRange(*sort_key)
        .selectExpr(
            "*", f"collect_list(hit) OVER (PARTITION BY {', '.join(sort_key)}) AS hits"
        )
        .where("hit IS NULL")
        .selectExpr(
            "* EXCEPT (hit, hits)", "if(size(hits) > 0, sort_array(hits), NULL) AS hits"
        )
    )


def to_sam_records(reads: DataFrame, only_kept: bool = False) -> DataFrame:
    """Convert `reads_with_placements` output to SAM records: one per hit, numbered by `hit_no`, or one if unmapped.

    The first record is the primary alignment and carries the read's bases and qualities, oriented to the contig's
    strand. `is_thinned` is true if any of the read's hits is not kept.
    """
    is_thinned = "exists(hits, hit -> NOT hit.kept) IS TRUE AS is_thinned"
    hits = "filter(hits, hit -> hit.kept)" if only_kept else "hits"
    is_secondary = col("hit_no") > 1
    is_reverse = expr("hit.strand <=> '-'")
    return (
        reads.selectExpr(
            "* EXCEPT (hits)", is_thinned, f"posexplode_outer({hits}) AS (place, hit)"
        )
        .selectExpr("*", "zeroifnull(place) + 1 AS hit_no")
        .withColumn(
            "seq",
            when(is_secondary, "*")
            .when(is_reverse, reverse_complement("seq"))
            .otherwise(col("seq")),
        )
        .withColumn(
            "qual",
            when(is_secondary, "*")
            .when(is_reverse, reverse("qual"))
            .otherwise(col("qual")),
        )
        .selectExpr(
            *ISOLATE_KEY,
            "mate",
            "read_id AS qname",
            "hit_no",
            f"nvl2(hit, if(hit.strand = '-', {REVERSE}, 0) + if(hit_no > 1, {SECONDARY}, 0), {UNMAPPED}) AS flag",
            "coalesce(hit.contig_id, '*') AS rname",
            "zeroifnull(hit.start_pos + 1) AS pos",
            "coalesce(hit.cigar, '*') AS cigar",
            "hit.edit_distance",
            "seq",
            "qual",
            "nvl2(hit, 255, 0) AS mapq",
            "array('NM:i:' || hit.edit_distance) AS tags",
            "is_thinned",
        )
    )


def insert_size_stats(placements: DataFrame) -> DataFrame:
    """Compute each isolate's most common pair orientation and its insert size quantiles from uniquely mapped pairs."""
    mate_aggs = (
        f"first(struct(contig_id, start_pos, end_pos, strand)) FILTER (WHERE mate = {m}) AS mate{m}"
        for m in "12"
    )
    geometry = [
        f"{_orientation_sql('mate1', 'mate2')} AS orientation",
        f"{_insert_size_sql('mate1', 'mate2')} AS size",
    ]
    # The leading hash key speeds up the sort and keeps an isolate's pairs adjacent, so their names compress well.
    histogram = (
        placements.groupBy(xxhash64(*ISOLATE_KEY), *PAIR_KEY)
        .agg(*exprs("count(*) AS n", *mate_aggs))
        .where("n = 2 AND mate1.contig_id = mate2.contig_id")
        .groupBy(*ISOLATE_KEY, *exprs(*geometry))
        .agg(expr("count(*) AS n"))
    )
    window_spec = "PARTITION BY library_id, sample, orientation"
    ranks = [
        f"sum(n) OVER ({window_spec} ORDER BY size) AS place",
        f"sum(n) OVER ({window_spec}) AS oriented_pairs",
    ]
    quantiles = [
        f"min(size) FILTER (WHERE 1000 * place >= {thousandths} * oriented_pairs) AS {name}"
        for name, thousandths in _INSERT_QUANTILES.items()
    ]
    stats_struct = (
        f"struct(orientation, oriented_pairs, {', '.join(_INSERT_QUANTILES)})"
    )
    most_common = (
        f"min_by({stats_struct}, struct(-oriented_pairs, orientation)) AS commonest"
    )
    return (
        histogram.repartition(*ISOLATE_KEY)
        .selectExpr("*", *ranks)
        .groupBy(*ISOLATE_KEY, "orientation", "oriented_pairs")
        .agg(*exprs(*quantiles))
        .groupBy(*ISOLATE_KEY)
        .agg(*exprs("sum(oriented_pairs) AS unique_pairs", most_common))
        .select(*ISOLATE_KEY, "unique_pairs", "commonest.*")
    )


def filter_alignments(placements: DataFrame) -> DataFrame:
    """Add a `kept` flag and its `reason` to each placement.

    A placement of a multi-mapped read is kept only if its mate is unmapped or forms a concordant pair with it. The
    mate search is binned by the upper insert size bound, and only ambiguous placements are joined with its result.
    Existing `MATE_COUNTS` columns are reused rather than recomputed. The result is backed by checkpoints.
    """
    with_counts = checkpoint_compressed(_with_mate_counts(placements))
    bounds = insert_size_stats(with_counts).select(
        *ISOLATE_KEY, "orientation", "low_insert", "high_insert"
    )
    ambiguous = with_counts.where("least(n1, n2) > 0 AND greatest(n1, n2) > 1")
    binned = attach(
        ambiguous.select(*_PLACEMENT_KEY, *MATE_COUNTS).distinct(), bounds, ISOLATE_KEY
    ).selectExpr(
        "*",
        "start_pos div greatest(high_insert, 1) AS bin",
        "struct(start_pos, end_pos, strand) AS here",
    )
    multi_mapped = binned.where("if(mate = 1, n1, n2) > 1")
    mates = binned.where("if(mate = 1, n2, n1) > 1").selectExpr(
        *PAIR_KEY,
        "tinyint(3 - mate) AS mate",
        "contig_id",
        "explode(array(bin - 1, bin, bin + 1)) AS bin",
        "here AS other",
    )
    join_keys = [*SHORT_READ_KEY, "contig_id", "bin"]
    join_conditions = [
        *(f"own.{name} = mates.{name}" for name in join_keys),
        f"{_orientation_sql('here', 'other')} = orientation",
        f"{_insert_size_sql('here', 'other')} >= low_insert AND {_insert_size_sql('here', 'other')} <= high_insert",
    ]
    paired = multi_mapped.alias("own").join(
        mates.alias("mates"), expr(" AND ".join(join_conditions)), "left_semi"
    )
    reason_sql = """CASE WHEN coalesce(if(mate = 1, n1, n2), 1) = 1 THEN 'only_placement'
                           WHEN least(n1, n2) = 0 THEN 'mate_unplaced' END"""
    labeled = with_counts.withColumn("reason", expr(reason_sql)).drop(*MATE_COUNTS)
    resolved = (
        attach(
            labeled.where("reason IS NULL"),
            paired.selectExpr(*_PLACEMENT_KEY, "true AS is_paired"),
            _PLACEMENT_KEY,
            "left",
        )
        .withColumn("reason", expr("if(is_paired, 'paired', 'no_fit')"))
        .drop("is_paired")
    )
    classified = union_all(
        labeled.where("reason IS NOT NULL"), checkpoint_compressed(resolved)
    )
    return classified.selectExpr("*", "reason != 'no_fit' AS kept")


def _with_mate_counts(placements: DataFrame) -> DataFrame:
    """Add the `MATE_COUNTS` columns if missing. They may be null when neither mate is multi-mapped."""
    if set(MATE_COUNTS) <= set(placements.columns):
        return placements
    checkpointed = checkpoint(placements)
    counts = checkpointed.groupBy(*PAIR_KEY).agg(
        *exprs("count_if(mate = 1) AS n1", "count_if(mate = 2) AS n2")
    )
    return attach(
        checkpointed, counts.where("greatest(n1, n2) > 1"), PAIR_KEY, "left"
    ).select(*placements.columns, *MATE_COUNTS)


def _has_position() -> Column:
    return expr("rname != '*' AND pos > 0") & is_valid_cigar()


def _insert_size_sql(read: str, mate: str) -> str:
    return f"greatest({read}.end_pos, {mate}.end_pos) - least({read}.start_pos, {mate}.start_pos)"


def _orientation_sql(read: str, mate: str) -> str:
    is_inward = f"if({read}.strand = '+', {read}.start_pos < {mate}.end_pos, {mate}.start_pos < {read}.end_pos)"
    return f"CASE WHEN {read}.strand = {mate}.strand THEN 'tandem' WHEN {is_inward} THEN 'fr' ELSE 'rf' END"
