"""Deduplicate raw reads and contigs, drop malformed records, and audit the removed reads."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, octet_length, when

from strandloom.functions.sequences import (
    is_well_formed_contig,
    is_well_formed_read,
    pack_sequences,
    ascii_upper,
)
from strandloom.functions.sql import exprs
from strandloom.schemas import CONTIG_KEY, ISOLATE_KEY, PAIR_KEY, SHORT_READ_KEY


def distinct_sequences(reads: DataFrame, pack: bool = False) -> DataFrame:
    """Return the distinct keys and `seq` of well-formed short or long reads. `pack` packs `seq` before the shuffle."""
    key_columns = [name for name in SHORT_READ_KEY if name in reads.columns]
    valid_reads = reads.where(is_well_formed_read()).select(*key_columns, "seq")
    return (pack_sequences(valid_reads) if pack else valid_reads).distinct()


def distinct_contigs(contigs: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate by contig key and `extra_keys`, drop malformed contigs, uppercase `seq` and add `contig_length`."""
    return (
        contigs.dropDuplicates([*CONTIG_KEY, *extra_keys])
        .where(is_well_formed_contig())
        .withColumns(
            {
                "seq": ascii_upper("seq"),
                "contig_length": expr("bigint(octet_length(seq))"),
            }
        )
    )


def audit_reads(
    short_reads: DataFrame, long_reads: DataFrame, sheets: DataFrame
) -> DataFrame:
    """Count duplicates, malformed reads and orphan mates per isolate and read type, and flag isolates listed in a sheet."""
    valid_bases = when(is_well_formed_read(), octet_length("seq")).alias("bases")
    short_df = short_reads.select(*PAIR_KEY, "mate", valid_bases)
    long_df = long_reads.select(*PAIR_KEY, lit(1).alias("mate"), valid_bases)

    def summarize(reads: DataFrame, kind: str, lone_mates_sql: str) -> DataFrame:
        counts_by_id = reads.groupBy(*PAIR_KEY).agg(
            *exprs(
                "count(*) AS delivered",
                "bit_count(bit_or(mate)) AS different",
                "bit_count(bit_or(nvl2(bases, mate, 0))) AS good",
                "zeroifnull(max(if(mate = 1, bases, 0))) + zeroifnull(max(if(mate = 2, bases, 0))) AS bases",
            )
        )
        return counts_by_id.groupBy(*ISOLATE_KEY).agg(
            *exprs(
                f"'{kind}' AS kind",
                "sum(delivered) AS n_rows",
                "sum(delivered - different) AS repeated_rows",
                "sum(different - good) AS malformed_reads",
                "sum(good) AS good_reads",
                "sum(bases) AS good_bases",
                f"{lone_mates_sql} AS lone_mates",
            )
        )

    listed_isolates = sheets.selectExpr(*ISOLATE_KEY, "true AS listed").distinct()
    summaries = summarize(short_df, "short", "count_if(good = 1)").union(
        summarize(long_df, "long", "bigint(NULL)")
    )
    return summaries.join(listed_isolates, ISOLATE_KEY, "left").fillna(False, "listed")
