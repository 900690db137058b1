"""Column expressions for DNA sequences and quality scores."""

from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, reverse, translate

from strandloom.kernels.chains import canonical_forms
from strandloom.kernels.contigs import cut_sequences
from strandloom.kernels.kmers import unpack_kmers
from strandloom.kernels.ragged import pack_bases, unpack_bases
from strandloom.kernels.reads import PHRED_OFFSET, sum_qualities


def is_well_formed_read(seq: str = "seq", qual: str = "qual") -> Column:
    """Check that `seq` is uppercase bases and `qual` has one printable character per base. Never returns null."""
    return expr(
        rf"""(octet_length({seq}) = octet_length({qual})
              AND {seq} RLIKE r'\A[ACGTN]++\z' AND {qual} RLIKE r'\A[!-~]++\z') IS TRUE"""
    )


def is_well_formed_contig(seq: str = "seq") -> Column:
    """Check that `seq` consists of one or more bases (case-insensitive). Never returns null."""
    return expr(rf"({seq} RLIKE r'\A[ACGTNacgtn]++\z') IS TRUE")


def ascii_upper(seq: str) -> Column:
    """Uppercase ASCII letters. Avoids `upper`, which spends seconds loading Unicode tables on each executor."""
    return expr(
        f"if({seq} RLIKE '[a-z]', translate({seq}, '{ascii_lowercase}', '{ascii_uppercase}'), {seq})"
    )


def reverse_complement(seq: Column | str) -> Column:
    """Return the reverse complement. Characters other than A, C, G and T are not complemented."""
    return reverse(translate(seq, "ACGT", "TGCA"))


def slice_bases(seq: str, start: str, length: str) -> Column:
    """Return `length` bases from the 0-based `start`. Slices as binary to avoid scanning the string from its start."""
    return expr(f"string(substr(binary({seq}), int({start}) + 1, int({length})))")


def count_gc(seq: str) -> Column:
    """Count the G and C bases in an uppercase sequence."""
    return expr(
        f"octet_length({seq}) - octet_length(replace(replace({seq}, 'G'), 'C'))"
    )


def count_below_quality(qual: str, threshold: int) -> Column:
    """Count the bases with a Phred score below `threshold`."""
    low_quality_pattern = rf"[\x00-\x{threshold + PHRED_OFFSET - 1:02x}]+"
    return expr(
        f"octet_length({qual}) - octet_length(regexp_replace({qual}, r'{low_quality_pattern}', ''))"
    )


def quality_sum(qual: Column | str) -> Column:
    """Sum the Phred scores of a quality string."""
    return arrow_udf(sum_qualities, "bigint")(qual)


def pack_sequences(df: DataFrame) -> DataFrame:
    """Pack `seq` to three bases per byte, as raw bases compress poorly in shuffles. Kernels accept either encoding."""
    return (
        df
        if _is_packed(df)
        else df.withColumn("seq", arrow_udf(pack_bases, "binary")("seq"))
    )


def unpack_sequence(seq: Column | str) -> Column:
    """Decode a sequence encoded by `pack_sequences` back to a string."""
    return arrow_udf(unpack_bases, "string")(seq)


def seq_length_sql(df: DataFrame) -> str:
    """Return a SQL expression for the length of `seq`, rounded up to a multiple of three bases if it is packed."""
    return "3L * octet_length(seq)" if _is_packed(df) else "octet_length(seq)"


def decode_kmer(kmer: Column | str, k: int) -> Column:
    """Decode a packed k-mer to a string of bases."""

    def decode_kmers(kmers: pa.Array) -> pa.Array:
        return unpack_kmers(kmers.to_numpy(), k)

    return arrow_udf(decode_kmers, "string")(kmer)


def canonical_form(seq: Column | str, circular: Column | str) -> Column:
    """Return the lexicographically smaller strand, or the smallest rotation of either strand if `circular`."""
    return arrow_udf(canonical_forms, "string")(seq, circular)


def split_at_bounds(
    seq: Column | str, bounds: Column | str, overlap: int = 0
) -> Column:
    """Split `seq` into segments between consecutive `bounds`, each extending `overlap` bases into the next."""

    def split_batch(seqs: pa.Array, batch_bounds: pa.Array) -> pa.Array:
        return cut_sequences(seqs, batch_bounds, overlap)

    return arrow_udf(split_batch, "array<string>")(seq, bounds)


def split_into_tiles(seq: str, size: int | str, overlap: int | str = 0) -> Column:
    """Explode `seq` into (`tile_no`, `tile`) rows of `size` bases plus `overlap`. Arguments are SQL expressions."""
    pattern = f"concat('(?=(.{{1,', {size} + {overlap}, '}})).{{1,', {size}, '}}')"
    return expr(
        f"posexplode(regexp_extract_all({seq}, {pattern}, 1)) AS (tile_no, tile)"
    )


def concat_in_order(segment: str, order_by: str) -> Column:
    """Aggregate function: concatenate the segments of a sequence in ascending `order_by` order."""
    return expr(
        f"array_join(sort_array(collect_list(struct({order_by}, {segment} AS piece))).piece, '')"
    )


def _is_packed(df: DataFrame) -> bool:
    return ("seq", "binary") in df.dtypes
