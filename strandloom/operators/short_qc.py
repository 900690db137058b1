"""Trimming, filtering and routing of paired reads.

A single shuffle pairs the mates and removes duplicate rows. After that, each pair is one row with the columns
`seq1`, `qual1`, `seq2` and `qual2` (null for a missing mate), and every step is a projection.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from strandloom.functions.sequences import count_below_quality, is_well_formed_read
from strandloom.functions.sql import exprs
from strandloom.kernels.reads import find_insert_sizes
from strandloom.schemas import PAIR_KEY, SHORT_READ_KEY

MATES = (1, 2)
FAIL_REASONS = ["low_quality", "too_many_n", "too_short"]
ROUTED_COLUMNS = [*SHORT_READ_KEY, "route", "fail_reason", "seq", "qual"]


@dataclass(frozen=True)
class ShortReadRules:
    """Thresholds for short-read QC."""

    min_poly_g: int = 10
    min_overlap: int = 30
    max_overlap_differences: int = 5
    min_quality: int = 15
    max_low_quality_percent: int = 40
    max_n: int = 5
    min_length: int = 15


DEFAULT_RULES = ShortReadRules()


def pair_mates(reads: DataFrame) -> DataFrame:
    """Pivot mates into one row per read id. A malformed mate is treated as missing."""
    mate_aggs = [
        f"first({field}) FILTER (WHERE mate = {m}) AS {field}{m}"
        for m in MATES
        for field in ["seq", "qual"]
    ]
    # Filter null keys explicitly: a downstream join would infer this filter on one side only, preventing shuffle reuse.
    raw_pairs = (
        reads.where("library_id IS NOT NULL AND sample IS NOT NULL")
        .groupBy(*PAIR_KEY)
        .agg(*exprs(*mate_aggs))
    )
    validated = raw_pairs.withColumns(
        {f"sound{m}": is_well_formed_read(f"seq{m}", f"qual{m}") for m in MATES}
    )
    return validated.selectExpr(
        *PAIR_KEY,
        *(
            f"if(sound{m}, {field}{m}, NULL) AS {field}{m}"
            for m in MATES
            for field in ["seq", "qual"]
        ),
    )


def trim_pairs(pairs: DataFrame, rules: ShortReadRules = DEFAULT_RULES) -> DataFrame:
    """Add the `insert_size` inferred from the mate overlap, plus each mate's `poly_g` count and trimmed `length`."""

    def infer_insert_size(seqs1: pa.Array, seqs2: pa.Array) -> pa.Array:
        return find_insert_sizes(
            seqs1, seqs2, rules.min_overlap, rules.max_overlap_differences
        )

    poly_g_tail = "G" * rules.min_poly_g
    return (
        pairs.selectExpr(
            "*",
            *(
                f"if(endswith(seq{m}, '{poly_g_tail}'), trim(TRAILING 'G' FROM seq{m}), seq{m}) AS body{m}"
                for m in MATES
            ),
        )
        .withColumn(
            "insert_size", arrow_udf(infer_insert_size, "int")("body1", "body2")
        )
        .selectExpr(
            "* EXCEPT (body1, body2)",
            *(
                f"octet_length(seq{m}) - octet_length(body{m}) AS poly_g{m}"
                for m in MATES
            ),
            *(f"least(octet_length(body{m}), insert_size) AS length{m}" for m in MATES),
        )
    )


def filter_pairs(
    trimmed_pairs: DataFrame, rules: ShortReadRules = DEFAULT_RULES
) -> DataFrame:
    """Add each mate's `fail_reason` (the first QC check its trimmed read fails) and `passes` flag."""
    low_qual_counts = {
        f"low{m}": count_below_quality(
            _truncate_sql(f"qual{m}", f"length{m}"), rules.min_quality
        )
        for m in MATES
    }
    fail_reasons = (
        f"""CASE WHEN 100L * low{m} > {rules.max_low_quality_percent}L * length{m} THEN 'low_quality'
                 WHEN length{m} - octet_length(replace({_truncate_sql(f"seq{m}", f"length{m}")}, 'N')) > {rules.max_n}
                      THEN 'too_many_n'
                 WHEN length{m} < {rules.min_length} THEN 'too_short' END AS fail_reason{m}"""
        for m in MATES
    )
    return (
        trimmed_pairs.withColumns(low_qual_counts)
        .selectExpr("* EXCEPT (low1, low2)", *fail_reasons)
        .selectExpr(
            "*",
            *(
                f"length{m} IS NOT NULL AND fail_reason{m} IS NULL AS passes{m}"
                for m in MATES
            ),
        )
    )


def run_pair_qc(reads: DataFrame, rules: ShortReadRules = DEFAULT_RULES) -> DataFrame:
    """Pair, trim and filter raw reads."""
    return filter_pairs(trim_pairs(pair_mates(reads), rules), rules)


def to_trimmed_reads(trimmed_pairs: DataFrame) -> DataFrame:
    """Return one row per trimmed read, with the number of poly-G and adapter bases removed."""
    return explode_pairs(trimmed_pairs).selectExpr(
        *SHORT_READ_KEY,
        "seq",
        "qual",
        "poly_g AS poly_g_bases",
        "octet_length(uncut_seq) - poly_g - length AS adapter_bases",
        "insert_size",
    )


def route_reads(qc_pairs: DataFrame) -> DataFrame:
    """Explode QC results into one row per read and assign its `route`: clean, unpaired or dropped."""
    return explode_pairs(
        qc_pairs.selectExpr("*", "passes1 AND passes2 AS both_pass")
    ).selectExpr(
        "*",
        "CASE WHEN NOT passes THEN 'dropped' WHEN both_pass THEN 'clean' ELSE 'unpaired' END AS route",
    )


def select_clean_reads(qc_pairs: DataFrame) -> DataFrame:
    """Return the trimmed reads of pairs in which both mates pass QC."""
    return (
        route_reads(qc_pairs)
        .where("route = 'clean'")
        .select(*SHORT_READ_KEY, "seq", "qual")
    )


def explode_pairs(trimmed_pairs: DataFrame) -> DataFrame:
    """Explode pairs into reads. `seq` and `qual` are trimmed; `uncut_seq` and `uncut_qual` hold the raw values."""
    mate_columns = [name[:-1] for name in trimmed_pairs.columns if name.endswith("1")]
    pair_columns = [
        name for name in trimmed_pairs.columns if name[:-1] not in mate_columns
    ]
    raw_aliases = {"seq": "uncut_seq", "qual": "uncut_qual"}
    return (
        trimmed_pairs.selectExpr("*", "explode(array(1Y, 2Y)) AS mate")
        .selectExpr(
            *pair_columns,
            "mate",
            *(
                f"if(mate = 1, {c}1, {c}2) AS {raw_aliases.get(c, c)}"
                for c in mate_columns
            ),
        )
        .where("length IS NOT NULL")
        .selectExpr(
            "*",
            *(
                f"{_truncate_sql(raw_name, 'length')} AS {name}"
                for name, raw_name in raw_aliases.items()
            ),
        )
    )


def _truncate_sql(column: str, length: str) -> str:
    """Build SQL to truncate `column`. `left` scans the string, so it is skipped for the many untrimmed reads."""
    return f"if({length} = octet_length({column}), {column}, left({column}, {length}))"
