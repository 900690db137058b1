"""End-to-end CLI tests, from a metadata export and FASTQ files to assemblies in the project directory."""

import gzip

import pytest

from strandloom.cli import get_jobs, main
from strandloom.operators.manifest import pending_stages
from tests.cohort import CHROMOSOME, CLONE, HYBRID, PLASMID, write_table
from tests.support import canonical_rotation, to_fastq_text, group_rows, read_text

# The accessions are synthetic.
EXPORT_CSV = """Run,bases,BioProject,BioSample,SampleName,LibraryStrategy,LibrarySource,LibraryLayout,ReleaseDate
RUN1,900,PRJ1,SAM1,E. coli K-12,WGS,GENOMIC,SINGLE,2020-01-05 10:00:00
RUN2,300,PRJ1,SAM1,E. coli K-12,WGS,GENOMIC,PAIRED,2020-02-01 10:00:00
RUN3,500,PRJ1,SAM1,E. coli K-12,WGS,GENOMIC,PAIRED,2021-03-04 23:59:01
RUN5,400,PRJ1,SAM2,iso-2,WGS,GENOMIC,PAIRED,2020-06-01 00:00:00
RUN4,400,PRJ1,SAM2,iso-2,WGS,GENOMIC,PAIRED,2020-07-01 00:00:00
RUN6,700,PRJ1,SAM3,iso 3,WGS,GENOMIC,SINGLE,2019-12-31 00:00:00
RUN7,999,PRJ1,SAM3,iso 3,RNA-Seq,GENOMIC,PAIRED,2019-12-31 00:00:00
"""


@pytest.fixture
def project(cohort, tmp_path):
    project_dir = tmp_path / "my project"
    short_reads = group_rows(cohort.well_formed_short_reads, "isolate", "mate")
    reads_by_run = {
        f"{run}_{mate}": short_reads[isolate, mate]
        for run, isolate in [("RUN3", HYBRID), ("RUN5", CLONE)]
        for mate in (1, 2)
    }
    files = {
        f"raw_sequencing_reads/{run}.fastq.gz": gzip.compress(
            to_fastq_text(reads).encode()
        )
        for run, reads in reads_by_run.items()
    }
    files["bioproject_metadata/PRJ1_SraRunInfo.csv"] = EXPORT_CSV.encode()
    # Both drafts have the same single-base deletion, so only polishing can correct it.
    draft_fasta = (
        f">1 circular=true\n{CHROMOSOME}\n>2\n{PLASMID[:500]}\n{PLASMID[501:]}\n"
    )
    drafts_dir = "results/20210304-PRJ1/hybrid_assembly/E__coli_K_12/assembly/Autocycler/input_assemblies"
    files |= {
        f"{drafts_dir}/{name}.fasta": draft_fasta.encode()
        for name in ["flye_01", "raven_02"]
    }
    for path, content in files.items():
        (project_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (project_dir / path).write_bytes(content)
    return project_dir


def test_assemble_supports_custom_directories_and_contig_bridging(
    spark, project, tmp_path
):
    reads_dir = (project / "raw_sequencing_reads").rename(tmp_path / "it's {reads}")
    results_dir = tmp_path / "elsewhere"
    main(["curate", str(project)])
    dir_args = [
        "--reads-dir",
        str(reads_dir),
        "--results-dir",
        str(results_dir),
        "--save",
        str(tmp_path / "outcomes"),
    ]
    main(["assemble", str(project), "--bridge", "--outside-drafts", *dir_args])
    hybrid, short = (
        spark.read.parquet(str(tmp_path / "outcomes"))
        .orderBy("assembly_type")
        .collect()
    )
    assert (hybrid.status, short.status, short.n_contigs) == (
        "missing_files",
        "assembled",
        2,
    )
    [assembly_path] = results_dir.rglob("assembly.fasta")
    assert short.assembly_path == str(assembly_path)
    assert read_text(assembly_path).splitlines()[1::2] == [
        canonical_rotation(CHROMOSOME),
        canonical_rotation(PLASMID),
    ]
    assert "RUN1.fastq.gz" in read_text(project / "reports/absent_read_files.jsonl")


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(get_jobs()) <= set(capsys.readouterr().out.split())
