"""Read alignment, pileup and assembly polishing jobs."""

from pyspark.sql import DataFrame, SparkSession

from strandloom.operators import (
    alignment,
    long_mapping,
    long_qc,
    pileup,
    placements,
    polishing,
)
from strandloom.operators.reads import distinct_contigs, distinct_sequences
from strandloom.plans import assembly, exchange
from strandloom.scaling.checkpoints import checkpoint, new_work_dir
from strandloom.scaling.skew import semi_join
from strandloom.schemas import CONTIG_KEY, ISOLATE_KEY, SAM_RECORD_KEY
from strandloom.sources.tables import read_table, read_tables


def decode_sam_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode an external aligner's records into alignments and export them as SAM."""
    records = read_table(spark, data_dir, "sam_records")
    return exchange.export_placements(
        records, output_dir or new_work_dir(spark)
    ).select(*placements.DECODED_COLUMNS)


def align_short_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all alignments of each short read to its isolate's assembly."""
    reads, contigs = read_tables(spark, data_dir, "short_reads", "assemblies")
    reads = checkpoint(distinct_sequences(semi_join(reads, contigs, ISOLATE_KEY)))
    return alignment.align_reads(reads, distinct_contigs(contigs)).drop("seq", "usable")


def export_read_alignments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Align each isolate's clean reads to its assembly and write SAM with a header, qualities and unmapped reads."""
    tables = read_tables(spark, data_dir, "assemblies", "short_reads")
    return exchange.export_read_alignments(*tables, output_dir or new_work_dir(spark))


def map_long_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each filtered long read to its isolate's assembly to identify reads that the assembly does not explain."""
    reads, assemblies = read_tables(spark, data_dir, "long_reads", "assemblies")
    contigs = checkpoint(distinct_contigs(assemblies))
    return long_mapping.map_long_reads(
        long_qc.select_passing_reads(semi_join(reads, contigs, ISOLATE_KEY)), contigs
    )


def insert_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each isolate's pair orientation and insert sizes from its uniquely aligned pairs."""
    return placements.insert_size_stats(
        placements.decode_positions(read_table(spark, data_dir, "sam_records"))
    )


def filter_alignments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Filter out alignments that are discordant with the read's mate and write the rest as SAM."""
    records = read_table(spark, data_dir, "sam_records")
    filtered = exchange.filter_alignments(records, output_dir or new_work_dir(spark))
    return filtered.select(
        *SAM_RECORD_KEY, "read_id", "contig_id", "start_pos", "reason", "kept"
    )


def pileup_alleles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alleles in the filtered reads at every assembly position."""
    return pileup.pileup_alleles(*_load_pileup_inputs(spark, data_dir))


def polish_from_alignments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Polish the assemblies using an external aligner's records and write them as FASTA."""
    tables = read_tables(spark, data_dir, "sam_records", "assemblies")
    return exchange.polish_from_alignments(
        *tables, output_dir or new_work_dir(spark)
    ).selectExpr(
        *CONTIG_KEY,
        "seq",
        "length_before",
        "bigint(length(seq)) AS length_after",
        "changed_positions"
    )


def polish_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the positions changed by polishing and the ambiguous positions left unchanged."""
    return polishing.change_log(
        pileup.pileup_sites(*_load_pileup_inputs(spark, data_dir))
    )


def low_coverage_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the regions where read coverage is too low for polishing."""
    return pileup.low_coverage_regions(*_load_pileup_inputs(spark, data_dir))


def contig_copy_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each contig's depth relative to the chromosome, to distinguish plasmids from spurious contigs."""
    return pileup.contig_copy_number(*_load_pileup_inputs(spark, data_dir))


def polish_assemblies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Align each isolate's clean short reads to its assembly, polish the assembly, and write SAM and FASTA."""
    tables = read_tables(spark, data_dir, "assemblies", "short_reads")
    return assembly.polish_assemblies(*tables, output_dir or new_work_dir(spark))


def polish_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polish each assembly until it converges, for at most five iterations."""
    return polishing.polish_until_stable(
        *_load_contigs_and_clean_reads(spark, data_dir)
    )


def polishing_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much one polishing pass improves each assembly and report which still contain errors."""
    contigs, clean_reads = _load_contigs_and_clean_reads(spark, data_dir)
    polished = polishing.polish_contigs(contigs, clean_reads)
    return polishing.polishing_gain(
        contigs, polished, read_table(spark, data_dir, "short_reads")
    )


def _load_contigs_and_clean_reads(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = read_tables(spark, data_dir, "assemblies", "short_reads")
    return assembly.contigs_and_clean_reads(*tables, with_qualities=False)


def _load_pileup_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the SAM records eligible for pileup and the contigs of isolates with at least one SAM record."""
    records, assemblies = read_tables(spark, data_dir, "sam_records", "assemblies")
    contigs = checkpoint(
        distinct_contigs(assemblies).join(
            records.select(*ISOLATE_KEY).distinct(), ISOLATE_KEY
        )
    )
    return pileup.counted_sam_records(records, contigs), contigs
