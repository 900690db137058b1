"""A small synthetic cohort with known genomes and many edge-case rows.

All names, accessions and sequences are synthetic test data, and malformed values are intentional.
"""

import random
from datetime import datetime, timedelta
from itertools import groupby
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from strandloom import layout
from strandloom.schemas import TABLE_SCHEMAS
from tests.support import other_strand


def bases(rng: random.Random, length: int) -> str:
    return "".join(rng.choices("ACGT", k=length))


def mutate(rng: random.Random, seq: str, rate: float, indels: bool = True) -> str:
    def mutate_base(base):
        alt_base = rng.choice("ACGT".replace(base, ""))
        return rng.choice([alt_base, "", base + alt_base]) if indels else alt_base

    return "".join(mutate_base(base) if rng.random() < rate else base for base in seq)


def stretch(rng: random.Random, replicon: str, length: int) -> str:
    """Sample a random fragment from either strand of a circular sequence."""
    start = rng.randrange(len(replicon))
    return (
        rng.choice([replicon, other_strand(replicon)]) * (length // len(replicon) + 2)
    )[start : start + length]


_rng = random.Random(1)
REPEAT = bases(_rng, 130)
ARM = bases(_rng, 60)
UNIT = bases(_rng, 13)
CHROMOSOME = bases(_rng, 620) + REPEAT + bases(_rng, 540) + REPEAT
PLASMID = bases(_rng, 1050)
PHAGE = bases(_rng, 600)
# Contains a hairpin, a homopolymer, a dinucleotide repeat and a tandem repeat.
TANGLED_GENOME = "".join(
    bases(_rng, 110) + motif
    for motif in [ARM + other_strand(ARM), "A" * 58, "AT" * 30, UNIT * 9]
)
ADAPTERS = {
    1: "AGATCGGAAGAGCACACGTCTGAACTCCAGTCA",
    2: "AGATCGGAAGAGCGTCGTGTAGGGAAAGAGTGT",
}

HYBRID = ("20240101-LAB", "007")
CLONE = ("20240202-LAB", "007")
TANGLED = ("20240101-LAB", "ward 3/b")
SWAPPED = ("20240202-LAB", "株_1")
SPARSE = ("20240202-LAB", "..")
BROKEN = ("20240202-LAB", "NA")
GENOMES = {
    HYBRID: [CHROMOSOME, PLASMID],
    CLONE: [CHROMOSOME, PLASMID],
    TANGLED: [TANGLED_GENOME],
    SWAPPED: [PHAGE],
}
MALFORMED_READS = [
    (None, "II"),
    ("AC", None),
    ("", ""),
    ("acgt", "IIII"),
    ("ACG", "II"),
    ("AC\n", "III"),
    ("AC", "I "),
    ("AC", "é"),
]
BASE_DATE = datetime(2024, 3, 10)


def runinfo(rng):
    names = [
        "E. coli K-12",
        "a\u00a0b\u2003c\u0085d\u200be\x1cf",
        "007",
        "NA",
        'ward "B", bed\n4',
        "😀-\uffff",
        None,
    ]
    for row_ord in rng.sample(range(10**6), 420):
        export_id = rng.randrange(24)
        layouts = ["PAIRED", "SINGLE"] * 4 + ["paired", "MATE", " SINGLE", None]
        yield (
            *(row_ord, export_id * 7, f"PRJ{export_id % 9}_SraRunInfo.csv", BASE_DATE),
            rng.choice([f"RUN{rng.randrange(40)}"] * 9 + [None]),
            rng.choice([BASE_DATE, datetime(2019, 12, 31, 23, 59, 59), None]),
            *(
                rng.choice([0, 5, None]),
                rng.choice([0, 100, 100, 200, None]),
                rng.choice([0, 3, None]),
            ),
            *(
                rng.choice(["WGS"] * 8 + ["wgs", None]),
                rng.choice(["GENOMIC"] * 8 + ["GENOMIC ", None]),
            ),
            *(
                rng.choice(layouts),
                rng.choice(["ILLUMINA", "OXFORD_NANOPORE", None]),
                rng.choice(["P1", "P2", None]),
            ),
            *(
                rng.choice([f"SAM{rng.randrange(rng.choice([4, 60]))}"] * 9 + [None]),
                rng.choice(names),
                None,
            ),
        )


def sample_sheets(rng):
    rows = [
        (
            kind,
            True,
            None,
            None,
            sample,
            library,
            f"own{i}_1.fastq.gz",
            f"own{i}_2.fastq.gz",
            f"own{i}.fastq.gz",
        )
        for i, (library, sample) in enumerate([*GENOMES, SPARSE, BROKEN, HYBRID])
        for kind in ["hybrid", "short"]
    ]
    for _ in range(110):
        run = rng.choice(
            [f"RUN{rng.randrange(70)}"] * 9
            + ["run 1", "/mnt/RUN1", "RUN1.fastq.gz", "RUN2\n", ""]
        )
        files = [
            rng.choice([f"{run}{suffix}.fastq.gz"] * 9 + [None, "", "same.fastq.gz"])
            for suffix in ["_1", "_2", ""]
        ]
        sample = rng.choice(
            [f"s{rng.randrange(25)}"] * 9 + ["", " s", "a/b", "s \n", None]
        )
        biosample = rng.choice([f"SAM{rng.randrange(90)}"] * 5 + [None])
        library = rng.choice(["L1", "L2"] * 4 + ["L/3", None])
        rows.append(
            (
                rng.choice(layout.ASSEMBLY_TYPES),
                rng.random() < 0.3,
                biosample,
                "P1",
                sample,
                library,
                *files,
            )
        )
    rows.append(rows[0])
    return [
        (10 * i, f"samples/{row[0]}_assembly/sheet.csv", *row)
        for i, row in enumerate(rows)
    ]


def file_listing(rng, sheets):
    files = dict.fromkeys(
        [
            "notes.txt",
            "results/",
            "results/L1/x",
            "results/L1/short_assembly/s1",
            "raw_sequencing_reads/x",
        ],
        0,
    )
    for _, _, kind, _, _, _, sample, library, *filenames in sheets:
        files |= {
            name if name[:1] == "/" else f"raw_sequencing_reads/{name}": 0
            for name in filenames
            if name is not None
        }
        for hour, stage in enumerate(
            layout.WORKFLOWS.get(kind, [])[: rng.randrange(9)], 1
        ):
            suffixes = (
                layout.ARTIFACTS[artifact].format(sample=sample)
                for artifact in stage.outputs
            )
            if (library, sample) not in (HYBRID, SPARSE, BROKEN):
                files |= {
                    f"results/{library}/{kind}_assembly/{sample}/{suffix}": hour
                    for suffix in suffixes
                }
    for path, hour in files.items():
        if "own" in path or rng.random() < 0.94:
            modified_at = rng.choice(
                [BASE_DATE + timedelta(hours=hour)] * 18
                + [BASE_DATE + timedelta(days=1), None]
            )
            yield path, rng.choice(
                [0, 512, None]
            ), modified_at, "own" not in path and rng.choice([False, None] * 9 + [True])


def inbox_files(rng):
    header = "Run,ReleaseDate,bases,LibraryStrategy,LibrarySource,LibraryLayout,BioProject,BioSample,SampleName"
    dates = [
        "2020-02-29",
        "2021-02-29",
        "2020-01-05 10:00:00",
        "2020-01-05 24:00:00",
        "2020-1-5",
        "0000-01-01",
        "",
    ]
    sizes = ["007", "-5", "1e5", " 5", "9" * 18, "9" * 19, "٥"]
    runs = "".join(
        f"RUN{i},{day},{size},WGS,GENOMIC,PAIRED,P1,SAM{i},NA\n"
        for i, (day, size) in enumerate(zip(dates, sizes))
    )
    sheet_header = "sample,library_ID,short_R1_filename,short_R2_filename"
    drafts_dir = "results/L1/hybrid_assembly/007/assembly/Autocycler/input_assemblies"
    contents = {
        "meta/P1_SraRunInfo.csv": (
            f'\ufeff{header}\r\n\r\n{runs}{header}\nRUN8,,5\n,\n""\nR,,,,,,,,"a ""b"",\nc",surplus'
        ),
        "meta/P2_SraRunInfo.csv": (
            f"\nSampleName,other,{header}\n007,x,RUN9,2020-03-01,5,WGS,GENOMIC,SINGLE,P2,SAM9,later\n"
        ),
        "meta/P3_SraRunInfo.csv": header.replace("bases", "Bases") + "\nRUN1\n",
        "meta/P4_SraRunInfo.csv": "",
        "meta/P6_SraRunInfo.csv": f"{header}\nRUN\r6,2020-01-05 10:61:00\n",
        "meta/P5_SraRunInfo.csv": None,
        "meta/P1_SraRunInfo.csv.bak": f"{header}\nRUN1\n",
        "samples/hybrid_assembly/a.csv": (
            f"long_filename,{sheet_header}\nl.fastq.gz,007,L1,1.fastq,2.fastq.gz\nx,007,L1,y,z\n,,L1,1.fastq\n"
        ),
        "samples/hybrid_assembly/b.csv": f"{sheet_header}\nlacks,L1,a,column\n",
        "samples/short_assembly/a.csv": (
            f"{sheet_header},long_filename\r\n NA,L1,1.fastq,1.fastq,l.fastq.gz\r\ns,L1,absent,empty.fastq"
        ),
        "samples/short_assembly/old/a.csv": f"{sheet_header}\nnested,L1,1.fastq,2.fastq.gz\n",
        "samples/long_assembly/a.csv": f"{sheet_header},long_filename\nlong,L1,,,l.fastq.gz\n",
        "raw_sequencing_reads/1.fastq": (
            "@a/1/1 x\nACGT\n+a\n@III\n@b\tx\nAC\n+\nI\n\n\n\n\n@\nN\n+\n!\n@c/3\nA\n+\n+\n\n\n"
        ),
        "raw_sequencing_reads/2.fastq.gz": (
            "@a/2\r\nAC\r\n+\r\nII\r\n@a/2\r\nAC\r\n+\r\nII\r\nb\r\nA\r\n+\r\nI\r\n@cut\r\nAC"
        ),
        "raw_sequencing_reads/l.fastq.gz": "".join(
            f"@r{i}\n{bases(rng, 9)}\n+\n{'@' * 9}\n" for i in range(20)
        ),
        "raw_sequencing_reads/empty.fastq": "\n\r\n",
        "raw_sequencing_reads/lost.fastq": None,
        f"{drafts_dir}/my_tool_01.fasta": (
            "x\n>a depth=1.5\tcircular=TRUE >é\r\nac\r\n\r\nGT\n>empty\n>\nN\n>bad\nA C\n>b depth=1. depth=2\nA"
        ),
        f"{drafts_dir}/flye_1.fasta": ">a\nACGT\n",
        f"{drafts_dir}/flye_02.fasta": None,
        f"{drafts_dir}/flye_03.fasta": "",
    }
    return [(path, BASE_DATE, content) for path, content in contents.items()]


def archive_spots(rng):
    for run in range(0, 80, 2):
        for spot_no in range(12, 0, -1):
            seq, qual = rng.choice([(bases(rng, 8), "ABCDEFGH")] * 30 + MALFORMED_READS)
            yield f"RUN{run}", spot_no, seq, qual, rng.choice(
                [4, 4, 4, 3, 0, 8, 9, -1, None]
            )


def short_reads(rng):
    for isolate, replicons in GENOMES.items():
        templates = [
            replicon for replicon in replicons for _ in range(len(replicon) // 6)
        ]
        for i, template in enumerate(templates):
            insert = stretch(
                rng,
                template,
                rng.randrange(20, 200) if i % 8 == 0 else rng.randrange(280, 340),
            )
            for mate, strand in enumerate([insert, other_strand(insert)], 1):
                seq = mutate(
                    rng,
                    (strand + ADAPTERS[mate] + "G" * 100)[
                        : rng.choice([100] * 5 + [76])
                    ],
                    0.003,
                    False,
                )
                seq = rng.choice(
                    [seq] * 90
                    + [
                        seq[:14],
                        seq[:30],
                        seq[:40] + "NNNNNN" + seq[46:],
                        "N" + seq[1:],
                        "G" * 50,
                    ]
                )
                qual = "".join(
                    rng.choices(rng.choice(["I?5>"] * 30 + ["//000"]), k=len(seq))
                )
                read = rng.choice([(seq, qual)] * 400 + MALFORMED_READS)
                yield from (
                    (*isolate, f"r{i}.{copy}", mate, *read)
                    for copy in range(1 + (i % 50 == 1))
                )
    yield from ((*BROKEN, f"r{i}", 1, *read) for i, read in enumerate(MALFORMED_READS))
    yield from (
        (*SPARSE, f"r{i // 2}", 1 + i % 2, bases(rng, 20), "I" * 20) for i in range(3)
    )


def long_reads(rng):
    sources = {
        HYBRID: [CHROMOSOME, PLASMID] * 40,
        SWAPPED: [PLASMID] * 36,
        TANGLED: [TANGLED_GENOME] * 3,
    }
    for isolate, templates in sources.items():
        for i, template in enumerate(templates):
            seq = mutate(
                rng, stretch(rng, template, rng.choice([1030, 1200, 1400])), 0.006
            )
            start_time = rng.choice(
                [BASE_DATE + timedelta(minutes=30 * rng.randrange(9))] * 5 + [None]
            )
            yield *isolate, f"read{i}", start_time, seq, rng.choice("5?") * len(seq)
    # Boundary cases: tied scores that straddle the cutoff, and reads just below and at the minimum length.
    yield from (
        (*CLONE, f"é{i}", BASE_DATE, bases(rng, 1000), "5" * 1000) for i in range(45)
    )
    yield from (
        (*CLONE, f"n{length}", None, "N" * length, "~" * length)
        for length in [999, 1000]
    )
    yield *SPARSE, "tiny", BASE_DATE, "ACGT", "IIII"
    yield from (
        (*BROKEN, f"read{i}", BASE_DATE, *read)
        for i, read in enumerate(MALFORMED_READS)
    )


def draft_contigs(rng):
    misassemblies = [
        lambda seq: seq + seq[: rng.choice([50, 51, 120])],
        lambda seq: seq * 2,
        lambda seq: seq + other_strand(seq[-70:]),
        lambda seq: other_strand(seq[:51]) + seq + other_strand(seq[-60:]),
        lambda seq: seq[:300] + "NN" + seq[302:].lower(),
        lambda seq: seq[: len(seq) * 9 // 10],
    ]
    tags = [
        "depth=30 circular=True x circular=True",
        "depth=30.0\tcircular=true",
        "depth=x depth=1 circular=TRUE",
        "",
    ]
    tags += ["circular=True Autocycler_cluster_weight=3 Autocycler_consensus_weight=2"]
    for isolate, replicons in {**GENOMES, BROKEN: [PHAGE]}.items():
        for assembler in ["flye", "canu", "plassembler", "raven", "Raven"][
            : 2 if isolate == BROKEN else 5
        ]:
            for subset in ["01", "04"]:
                contigs = [
                    ("bad depth=900", rng.choice(["", "AC-GT", None])),
                    (None, bases(rng, rng.choice([30, 90]))),
                ]
                contigs.append(
                    (
                        "part depth="
                        + rng.choice(["3", "03.0", "2.999999999999999999", "0"]),
                        replicons[0][:200],
                    )
                )
                for seq in replicons:
                    is_linear = isolate in (SWAPPED, TANGLED)
                    if (isolate, assembler, subset) == (CLONE, "raven", "01"):
                        seq = seq[:200] + other_strand(seq[200:400]) + seq[400:]
                    else:
                        seq = (
                            rng.choice([seq, other_strand(seq)])
                            if is_linear
                            else stretch(rng, seq, len(seq))
                        )
                        seq = rng.choice(misassemblies + [str] * 7)(
                            mutate(rng, seq, 0.0008)
                        )
                    contigs.append(
                        (f"tig {'depth=30' if is_linear else rng.choice(tags)}", seq)
                    )
                for i, contig in enumerate(contigs, 8):
                    yield *isolate, assembler, subset, f"{assembler}_{subset}_{i}", *contig
    # Only the last length is an outlier (more than five deviations from the median).
    for i, length in enumerate([401, 401, 400, 399, 399, 395, 394]):
        yield *BROKEN, "necat", f"0{i}", f"necat_0{i}_1", "1", PLASMID[:length]
    # Duplicate contigs: many copies of a fragment, and copies with no valid 51-mer to link them.
    for i, seq in enumerate(
        [PLASMID[:150]] * 5 + [PLASMID[:400]] * 2 + ["ACGTN" * 20] * 2
    ):
        yield *BROKEN, "miniasm", f"0{i % 3}", f"miniasm_{i}", "1", seq
    # Clusters that pass QC on a single contig's weight and have no anchor.
    for i, seq in enumerate(["ACGTTGCA", "N" * 60, "AC" * 110]):
        yield *SPARSE, "plassembler", "01", f"plassembler_01_{i}", "1 circular=True", seq


def assemblies(rng):
    for isolate, replicons in {**GENOMES, BROKEN: [PHAGE], SPARSE: ["ACGTN"]}.items():
        for contig_no, seq in enumerate(
            replicons if isolate != CLONE else [PLASMID[:512], PHAGE], 1
        ):
            seq = mutate(rng, seq, 0.005) if isolate != CLONE else seq
            header = rng.choice([f"{contig_no} length={len(seq)} circular=true", None])
            yield *isolate, str(contig_no), header, seq.capitalize()
        yield *isolate, "9", "9", rng.choice(["", None, "AC GT"])


def sam_records(rng, contigs):
    line_no = 0
    for library, sample, contig_id, _, contig in contigs:
        if contig_id == "9" or (library, sample) not in (HYBRID, CLONE, SWAPPED):
            continue
        contig = contig.upper()
        # Variant sites, as position -> (alternate allele, allele frequency).
        variants = {
            pos: (rng.choice(["", "A", "N", "CT", "GAA"]), rng.choice([0.2, 0.8, 1]))
            for pos in range(0, 2000, 32)
        }
        variants |= {510: ("", 1), 511: rng.choice([("", 1), ("TT", 1)])}
        for pair_no in range(len(contig) // 5):
            fragment_start = rng.randrange(len(contig) - 70)
            for mate in rng.choice([[1, 2]] * 9 + [[1], [2]]):
                primary_start = fragment_start + (mate - 1) * rng.randrange(10, 45)
                for hit in range(rng.choice([1] * 6 + [2, 3, 3])):
                    start = (
                        rng.choice([primary_start + hit, rng.randrange(len(contig))])
                        if hit
                        else primary_start
                    )
                    ops, seq = "", ""
                    for pos in range(start, start + 40):
                        allele, frequency = variants.get(pos, ("", 0))
                        allele = (
                            allele
                            if rng.random() < frequency
                            else contig[pos % len(contig)]
                        )
                        ops, seq = (
                            ops + ("M" + "I" * (len(allele) - 1) if allele else "D"),
                            seq + allele,
                        )
                    cigar = "".join(f"{len(list(run))}{op}" for op, run in groupby(ops))
                    edge_case_cigars = [
                        "*",
                        "0M",
                        "40M\n",
                        "40=",
                        "1234567890M",
                        "5S35M",
                        "10M1D1I2I27M",
                        "040M",
                        "40I",
                    ]
                    flag = 16 * ((mate == 2) != (sample == SWAPPED[1])) + (
                        rng.choice([256, 2048, 2304]) if hit else 0
                    )
                    line_no += 1
                    yield (
                        *(
                            library,
                            sample,
                            mate,
                            line_no,
                            f"q{contig_id}.{pair_no}",
                            flag ^ rng.choice([0] * 30 + [4, 16]),
                        ),
                        *(
                            rng.choice([contig_id] * 60 + ["*", "7"]),
                            rng.choice([start + 1] * 90 + [0]),
                            60,
                        ),
                        *(
                            rng.choice([cigar] * 150 + edge_case_cigars),
                            rng.choice([seq] * (2 if hit else 30) + [seq.lower(), "*"]),
                        ),
                        rng.choice(
                            ["".join(rng.choices("#5I", k=len(seq)))] * 9 + ["*"]
                        ),
                        rng.choice(
                            [["NM:i:1"]] * 40
                            + [
                                None,
                                [],
                                ["NM:i:11"],
                                ["NM:i:x", None, "NM:i:10", "NM:i:99"],
                            ]
                        ),
                    )


def gfa_lines(rng):
    edge_cases = [
        None,
        "",
        "H\tVN:Z:1.0",
        "# note",
        "S",
        "S\t\tA",
        "S\t1\t*",
        "s\t1\tA",
        "L\t1\t+\t2\t+",
        "L\t1\t+\t2\t+\t1M",
    ]
    edge_cases += [
        "P\tp\t",
        "P\tp\t1+,",
        "P\tp\t+",
        "P\tp\t1+,2",
        "S\t1\tAC\r",
        "L\t1\t*\t2\t+\t0M",
    ]
    names = ["1", "2", "10", "a+", "é", "😀", "\uffff", *map(str, range(20, 45))]
    for isolate in [HYBRID, CLONE, TANGLED]:
        for cluster, size in {"cluster_1": 1, "cluster_10": 4, "cluster_2": 32}.items():
            for stage in ["untrimmed", "final"]:
                segments = names[: 1 if isolate == CLONE else size]

                def sample_step(segments=segments):
                    return rng.choice(segments * 9 + ["unknown"]), rng.choice("+++-")

                lines = [
                    f"S\t{name}\t{bases(rng, rng.randrange(1, 4))}n\tDP:f:1"
                    for name in segments + segments[:2]
                ]
                lines += [
                    "\t".join(["L", *sample_step(), *sample_step(), "0M"])
                    for _ in range(size)
                ]
                lines += [
                    f"P\tp{i % 3}\t"
                    + ",".join("".join(sample_step()) for _ in range(1 + 3 * i))
                    for i in range(4)
                ]
                lines += rng.sample(edge_cases, 6)
                yield from (
                    (*isolate, cluster, stage, *line)
                    for line in enumerate(rng.sample(lines, len(lines)), 1)
                )


def write_table(path: Path, name: str, rows) -> None:
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_cohort(folder: Path, seed: int = 0) -> None:
    rng = random.Random(seed)
    sheets = sample_sheets(rng)
    contigs = list(assemblies(rng))
    without_duplicates = {
        "sample_sheets": sheets,
        "file_listing": file_listing(rng, sheets),
    }
    without_duplicates |= {"runinfo": runinfo(rng), "inbox_files": inbox_files(rng)}
    with_duplicates = {"assemblies": contigs, "sam_records": sam_records(rng, contigs)}
    with_duplicates |= {
        factory.__name__: factory(rng)
        for factory in [
            archive_spots,
            short_reads,
            long_reads,
            draft_contigs,
            gfa_lines,
        ]
    }
    for name, generated_rows in (without_duplicates | with_duplicates).items():
        rows = list(generated_rows)
        rows += rng.choices(rows, k=len(rows) // 8) if name in with_duplicates else []
        write_table(folder / f"{name}.parquet", name, rng.sample(rows, len(rows)))
