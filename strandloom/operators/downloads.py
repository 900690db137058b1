"""Plan the archive downloads required by the sample sheets and convert archive records to reads."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from strandloom.functions.sequences import is_well_formed_read
from strandloom.layout import READS_DIR, join_path
from strandloom.operators.manifest import with_file_status
from strandloom.scaling.skew import attach
from strandloom.schemas import SPOT_KEY

_READ_FILENAME_SQL = "accession || if(mate = 0, '', '_' || mate) || '.fastq.gz'"


def long_accessions(sheets: DataFrame) -> DataFrame:
    """Return the distinct long-read run accessions in the generated hybrid and long sheets."""
    return _select_accessions(sheets, "long", "replace(long_filename, '.fastq.gz')")


def short_accessions(sheets: DataFrame) -> DataFrame:
    """Return the distinct paired-read run accessions in the generated hybrid and short sheets."""
    return _select_accessions(
        sheets, "short", "replace(short_r1_filename, '_1.fastq.gz')"
    )


def validate_accessions(accessions: DataFrame) -> DataFrame:
    """Add `is_valid`: whether the accession contains only uppercase letters and digits."""
    return accessions.withColumn("is_valid", col("accession").rlike(r"\A[A-Z0-9]+\z"))


def read_manifest(accessions: DataFrame, reads_dir: str = READS_DIR) -> DataFrame:
    """Explode each accession into one row per file: mate 0 for long reads, mates 1 and 2 for paired reads."""
    mate_sql = "explode(if(kind = 'long', array(0Y), array(1Y, 2Y))) AS mate"
    return accessions.selectExpr("*", mate_sql).withColumn(
        "path", join_path(reads_dir, expr(_READ_FILENAME_SQL))
    )


def plan_read_downloads(
    sheets: DataFrame, listing: DataFrame, reads_dir: str = READS_DIR
) -> DataFrame:
    """List the read files required by the generated sheets, with status invalid, missing, incomplete or present."""
    files = read_manifest(
        validate_accessions(long_accessions(sheets).union(short_accessions(sheets))),
        reads_dir,
    )
    return with_file_status(files, listing).selectExpr(
        "accession", "mate", "kind", "path", "if(is_valid, status, 'invalid') AS status"
    )


def accessions_to_fetch(plan: DataFrame) -> DataFrame:
    """Return accessions with a missing or incomplete file. All of their files are downloaded again."""
    return (
        plan.where("status IN ('missing', 'incomplete')")
        .select("accession", "kind")
        .distinct()
    )


def select_requested_spots(spots: DataFrame, accessions: DataFrame) -> DataFrame:
    """Return the deduplicated archive records for the given accessions, with an `is_valid` flag."""
    is_splittable = expr("(kind = 'long' OR len1 BETWEEN 0 AND length(seq)) IS TRUE")
    return (
        attach(spots, accessions.withColumnRenamed("accession", "run"), ["run"])
        .dropDuplicates([*SPOT_KEY, "kind"])
        .withColumnRenamed("run", "accession")
        .withColumn("is_valid", is_well_formed_read() & is_splittable)
    )


def split_mates(spots: DataFrame, reads_dir: str = READS_DIR) -> DataFrame:
    """Convert valid records to reads, keeping long records intact and splitting paired ones after `len1` bases."""
    mate_exprs = (
        f"CASE mate WHEN 0 THEN {column} WHEN 1 THEN left({column}, len1) ELSE substr({column}, len1 + 1) END AS {column}"
        for column in ["seq", "qual"]
    )
    return (
        read_manifest(spots, reads_dir)
        .selectExpr(
            "path",
            "spot_no",
            "accession",
            "mate",
            "accession || '.' || spot_no AS read_id",
            *mate_exprs,
        )
        .where("seq != ''")
    )


def _select_accessions(sheets: DataFrame, kind: str, accession_sql: str) -> DataFrame:
    return (
        sheets.where(f"NOT hand_written AND assembly_type IN ('hybrid', '{kind}')")
        .selectExpr(f"{accession_sql} AS accession", f"'{kind}' AS kind")
        .where("accession IS NOT NULL")
        .distinct()
    )
