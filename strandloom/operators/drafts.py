"""Prepare draft assemblies for consensus building: depth filtering, weighting and summary statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from strandloom.functions.headers import (
    decimal_sort_key,
    extract_depth_text,
    is_circular,
)
from strandloom.functions.sequences import count_gc, is_well_formed_contig
from strandloom.operators.long_qc import length_stats
from strandloom.operators.reads import distinct_contigs
from strandloom.scaling.skew import attach
from strandloom.schemas import DRAFT_KEY

# Assembler-specific contig weights and the header tags that record them.
PLASMID_ASSEMBLER = "plassembler"
CLOSED_PLASMID = "circular=True"
PLASMID_WEIGHT = 3
PLASMID_TAG = " Autocycler_cluster_weight=3"
TRUSTED_ASSEMBLERS = ("canu", "flye")
TRUSTED_WEIGHT = 2
TRUSTED_TAG = " Autocycler_consensus_weight=2"


def with_header_tags(contigs: DataFrame) -> DataFrame:
    """Add `depth` and `circular` columns parsed from each header."""
    return contigs.withColumns(
        {
            "depth": extract_depth_text("header").cast("double"),
            "circular": is_circular("header"),
        }
    )


def filter_contig_depth(drafts: DataFrame) -> DataFrame:
    """Deduplicate contigs and add `kept`, which is false for those below 10% of their draft's maximum depth."""
    with_depth = drafts.withColumn("stated", extract_depth_text("header"))
    max_depths = (
        with_depth.where("stated IS NOT NULL")
        .groupBy(*DRAFT_KEY)
        .agg(
            F.max(when(is_well_formed_contig(), decimal_sort_key("stated"))).alias(
                "deepest"
            )
        )
    )
    is_low_depth = decimal_sort_key("stated", power_of_ten=1) < col("deepest")
    return (
        attach(distinct_contigs(with_depth), max_depths, DRAFT_KEY, "left")
        .withColumn("kept", ~is_low_depth.eqNullSafe(True))
        .drop("stated", "deepest")
    )


def tag_cluster_weights(contigs: DataFrame) -> DataFrame:
    """Increase `cluster_weight` for the plasmid assembler's circular contigs, which other assemblers often miss."""
    is_closed_plasmid = (
        f"assembler = '{PLASMID_ASSEMBLER}' AND contains(header, '{CLOSED_PLASMID}')"
    )
    insert_position = f"instr(header, '{CLOSED_PLASMID}') + {len(CLOSED_PLASMID)}"
    tagged_header = (
        f"overlay(header PLACING '{PLASMID_TAG}' FROM {insert_position} FOR 0)"
    )
    return contigs.selectExpr(
        "* EXCEPT (header)",
        f"if({is_closed_plasmid}, {PLASMID_WEIGHT}, 1) AS cluster_weight",
        f"if({is_closed_plasmid} AND NOT contains(header, '{PLASMID_TAG}'), {tagged_header}, header) AS header",
    )


def tag_consensus_weights(contigs: DataFrame) -> DataFrame:
    """Increase `consensus_weight` for contigs from the most accurate assemblers."""
    is_trusted = f"assembler IN {TRUSTED_ASSEMBLERS}"
    return contigs.selectExpr(
        "* EXCEPT (header)",
        f"if({is_trusted}, {TRUSTED_WEIGHT}, 1) AS consensus_weight",
        f"if({is_trusted} AND NOT contains(header, '{TRUSTED_TAG}'), header || '{TRUSTED_TAG}', header) AS header",
    )


def prepare_drafts(drafts: DataFrame) -> DataFrame:
    """Return deduplicated, well-formed contigs with parsed header tags, a depth filter flag and weight tags."""
    return (
        filter_contig_depth(drafts.select(*DRAFT_KEY, "contig_id", "header", "seq"))
        .transform(with_header_tags)
        .transform(tag_cluster_weights)
        .transform(tag_consensus_weights)
    )


def draft_stats(drafts: DataFrame) -> DataFrame:
    """Compute each draft's size, contiguity, GC content and size relative to the isolate's median draft."""
    contigs = distinct_contigs(drafts).withColumns(
        {"gc": count_gc("seq"), "rings": is_circular("header").cast("int")}
    )
    return length_stats(
        contigs, DRAFT_KEY, "contig_length", ["gc", "rings"]
    ).selectExpr(
        *DRAFT_KEY,
        "n AS n_contigs",
        "bases AS total_bases",
        "longest AS longest_contig",
        "n50",
        "rings AS circular_contigs",
        "gc / bases AS gc_rate",
        "bases / median(bases) OVER (PARTITION BY library_id, sample) AS size_ratio",
    )
