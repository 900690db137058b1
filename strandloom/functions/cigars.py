"""Column expressions for alignment CIGAR strings."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def is_valid_cigar(cigar: str = "cigar") -> Column:
    """Check that `cigar` consists of positive lengths of up to nine digits, each followed by M, I, D, S or H."""
    return expr(rf"{cigar} RLIKE r'\A(?:(?!0+[A-Z])[0-9]{{1,9}}[MIDSH])++\z'")


def is_end_to_end(cigar: str = "cigar") -> Column:
    """Check that a valid `cigar` is unclipped and both starts and ends with an M operation."""
    return expr(rf"{cigar} RLIKE r'\A[0-9]+M(?:[0-9MID]*M)?\z'")


def sum_cigar_lengths(operations: str, cigar: str = "cigar") -> Column:
    """Sum the lengths of the given operations: `MD` counts contig bases and `MI` counts read bases."""
    return expr(_sum_cigar_lengths_sql(cigar, operations))


def aligned_blocks(cigar: str, seq: str, start: str) -> Column:
    """Explode an end-to-end alignment into one row (`block_start`, `block_end`, `bases`, `inserted`) per M or D.

    `bases` holds the read bases aligned to the block (empty for D). `inserted` holds any insertion right after it.
    """
    ungapped_sql = f"""array(struct(bigint({start}) AS block_start, bigint({start}) + octet_length({seq}) AS block_end,
                                {seq} AS bases, '' AS inserted))"""
    return expr(
        f"""inline(if({cigar} = octet_length({seq}) || 'M', {ungapped_sql}, aggregate(
              transform(regexp_extract_all({cigar}, '[0-9]+[MD](?:[0-9]+I)*+', 0), block -> struct(
                {_sum_cigar_lengths_sql("block", "MD")} AS spanned,
                int({_sum_cigar_lengths_sql("block", "M")}) AS matched,
                int({_sum_cigar_lengths_sql("block", "I")}) AS inserted)),
              struct(bigint({start}) AS pos, 1 AS base, cast(array() AS array<struct<
                block_start: bigint, block_end: bigint, bases: string, inserted: string>>) AS blocks),
              (done, block) -> struct(
                done.pos + block.spanned AS pos,
                done.base + block.matched + block.inserted AS base,
                done.blocks || array(struct(
                  done.pos AS block_start,
                  done.pos + block.spanned AS block_end,
                  substr({seq}, done.base, block.matched) AS bases,
                  substr({seq}, done.base + block.matched, block.inserted) AS inserted)) AS blocks),
              done -> done.blocks)))"""
    )


def _sum_cigar_lengths_sql(cigar: str, operations: str) -> str:
    lengths_sql = f"regexp_extract_all({cigar}, '([0-9]++)[{operations}]', 1)"
    return f"aggregate({lengths_sql}, 0L, (total, n) -> total + try_cast(n AS bigint))"
