"""Project directory layout. The names match those that labs already have on disk."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, lit

READS_DIR = "raw_sequencing_reads"
RESULTS_DIR = "results"
SHEETS_DIR = "samples"
EXPORT_SUFFIX = "_SraRunInfo.csv"

ASSEMBLY_TYPES = ["hybrid", "long", "short"]
# External assemblers. Each produces one draft assembly per subset of the long reads.
ASSEMBLERS = [
    "raven",
    "myloasm",
    "miniasm",
    "flye",
    "metamdbg",
    "necat",
    "nextdenovo",
    "plassembler",
    "canu",
    "ilesta",
]
SUBSETS = ["01", "02", "03", "04"]

# Path templates relative to an isolate's results directory. Placeholders are column names.
ARTIFACTS = {
    "r1_clean": "qc/fastp/{sample}_R1_clean.fastq.gz",
    "r2_clean": "qc/fastp/{sample}_R2_clean.fastq.gz",
    "routed_reads": "qc/fastp/{sample}_R{mate}_{route}.fastq.gz",
    "qc_html": "logs/{sample}_fastp_report.html",
    "qc_json": "logs/{sample}_fastp_report.json",
    "assembly": "assembly/Unicycler/assembly.fasta",
    "long_clean": "qc/Filtlong/{sample}_long_clean.fastq.gz",
    "genome_size": "assembly/Autocycler/genome_size.txt",
    "subset_reads": "assembly/Autocycler/subsampled_reads/sample_{subset}.fastq",
    "draft": "assembly/Autocycler/input_assemblies/{assembler}_{subset}.fasta",
    "draft_graph": "assembly/Autocycler/autocycler_out/input_assemblies.gfa",
    "cluster_graph": "assembly/Autocycler/autocycler_out/clustering/qc_pass/{cluster_name}/5_final.gfa",
    "consensus": "assembly/Autocycler/autocycler_out/consensus_assembly.fasta",
    "raw_sam": "qc/Polypolish/{sample}_R{mate}_alignment.sam",
    "filtered_sam": "qc/Polypolish/{sample}_R{mate}_alignment_filtered.sam",
    "polished": "qc/Polypolish/{sample}_polypolish.fasta",
    "metrics": "stats/autocycler_assembly_metrics.tsv",
    "checked_graph": "graphs/{cluster_name}/{stage}.gfa",
    "too_shallow": "logs/too_shallow_to_subsample.json",
    "bad_short_reads": "quarantine/short_reads.jsonl",
    "bad_long_reads": "quarantine/long_reads.jsonl",
    "bad_contigs": "quarantine/contigs.jsonl",
}


class StageFiles(NamedTuple):
    """A stage's input and output files, given as `ARTIFACTS` keys or read path columns of the sample sheet."""

    name: str
    inputs: list[str]
    outputs: list[str]


READ_PATHS = ["r1_path", "r2_path", "long_path"]
_SHORT_QC = StageFiles(
    "short_qc", ["r1_path", "r2_path"], ["r1_clean", "r2_clean", "qc_html", "qc_json"]
)
WORKFLOWS = {
    "short": [
        _SHORT_QC,
        StageFiles("assembly", ["r1_clean", "r2_clean"], ["assembly"]),
    ],
    "hybrid": [
        _SHORT_QC,
        StageFiles("long_qc", ["long_path"], ["long_clean"]),
        StageFiles("consensus", ["long_clean"], ["consensus"]),
        StageFiles("polished", ["consensus", "r1_clean", "r2_clean"], ["polished"]),
        StageFiles("metrics", ["consensus", "polished"], ["metrics"]),
    ],
}


def render_template(template: str) -> Column:
    """Replace each `{column}` placeholder with that column's value. The result is null if any value is null."""
    return expr("concat('" + template.replace("{", "', ").replace("}", ", '") + "')")


def isolate_dir_template(assembly_type: str | None = "{assembly_type}") -> str:
    """Return an isolate's directory template, relative to the results. Jobs outside a workflow have no type."""
    return (
        f"{{library_id}}/{assembly_type}_assembly/{{sample}}/"
        if assembly_type
        else "{library_id}/{sample}/"
    )


def artifact_path(artifact: str, assembly_type: str | None = None) -> Column:
    """Return the path of an `ARTIFACTS` entry, relative to the results directory."""
    return render_template(isolate_dir_template(assembly_type) + ARTIFACTS[artifact])


def join_path(base_dir: str, path: Column) -> Column:
    """Prefix `path` with `base_dir`. The result is null if `path` is null."""
    return concat(lit(f"{base_dir.rstrip('/')}/"), path)


def project_path(
    artifact: str,
    assembly_type: str = "{assembly_type}",
    results_dir: str = RESULTS_DIR,
) -> Column:
    """Return the path of an `ARTIFACTS` entry, relative to the project directory."""
    return join_path(results_dir, artifact_path(artifact, assembly_type))


def curated_sheet(assembly_type: str) -> str:
    """Return a generated sample sheet's path, relative to the sheets directory. All other sheets are hand-written."""
    return f"{assembly_type}_assembly/bioproject_{assembly_type}_samples.csv"
