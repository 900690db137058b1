"""Reference implementations of short-read QC and its downstream reports and readiness checks."""

from collections import Counter
from functools import cache
from operator import ne

from tests.support import Row, group_rows, other_strand


def insert_size(first, second):
    second_revcomp = other_strand(second)
    candidates = []
    for size in range(30, len(first) + len(second) - 29):
        offset = size - len(second_revcomp)
        start, end = max(offset, 0), min(len(first), size)
        if (
            end - start >= 30
            and sum(
                map(ne, first[start:end], second_revcomp[start - offset : end - offset])
            )
            <= 5
        ):
            candidates.append((end - start, size))
    return max(candidates)[1] if candidates else None


@cache
def trim_short_reads(tables):
    rows = []
    for mates in group_rows(
        tables.well_formed_short_reads, "isolate", "read_id"
    ).values():
        stripped_seqs = {
            read.mate: read.seq.rstrip("G") if read.seq.endswith("G" * 10) else read.seq
            for read in mates
        }
        size = (
            insert_size(stripped_seqs[1], stripped_seqs[2]) if len(mates) == 2 else None
        )
        for read in mates:
            stripped = stripped_seqs[read.mate]
            seq = stripped[:size]
            trim_counts = {
                "poly_g_bases": len(read.seq) - len(stripped),
                "adapter_bases": len(stripped) - len(seq),
            }
            rows.append(
                Row(
                    read,
                    uncut=read,
                    seq=seq,
                    qual=read.qual[: len(seq)],
                    insert_size=size,
                    **trim_counts,
                )
            )
    return rows


def fail_reason(read):
    if 10 * sum(ord(char) - 33 < 15 for char in read.qual) > 4 * len(read.seq):
        return "low_quality"
    if read.seq.count("N") > 5:
        return "too_many_n"
    return "too_short" if len(read.seq) < 15 else None


@cache
def short_read_qc(tables):
    rows = []
    for mates in group_rows(trim_short_reads(tables), "isolate", "read_id").values():
        reasons = [fail_reason(read) for read in mates]
        for read, reason in zip(mates, reasons):
            route = (
                "dropped"
                if reason
                else "clean" if reasons == [None, None] else "unpaired"
            )
            rows.append(Row(read, route=route, fail_reason=reason))
    return rows


@cache
def clean_reads(tables):
    return group_rows(
        (read for read in short_read_qc(tables) if read.route == "clean"), "isolate"
    )


@cache
def kept_reads(tables):
    return group_rows(
        (read for read in tables.scored_long_reads if read.status == "kept"), "isolate"
    )


def get_targets(tables, assembly_type):
    return [
        row for row in tables.resolve_read_paths if row.assembly_type == assembly_type
    ]


def _reads_by_qc_stage(reads):
    return {
        "before": [read.uncut for read in reads],
        "after": [read for read in reads if read.route == "clean"],
    }


def qc_summary(tables):
    for reads in group_rows(short_read_qc(tables), "isolate").values():
        row = Row(
            reads[0], unpaired_reads=sum(read.route == "unpaired" for read in reads)
        )
        for stage, stage_reads in _reads_by_qc_stage(reads).items():
            bases, quals = "".join(read.seq for read in stage_reads), "".join(
                read.qual for read in stage_reads
            )
            counts = {
                f"q{q}": sum(ord(char) - 33 >= q for char in quals) for q in (20, 30)
            }
            counts["gc"] = bases.count("G") + bases.count("C")
            row |= {f"{stage}_reads": len(stage_reads), f"{stage}_bases": len(bases)}
            row |= {
                f"{stage}_{name}_rate": n / len(bases) if bases else None
                for name, n in counts.items()
            }
        for reason in ["low_quality", "too_many_n", "too_short"]:
            row[f"{reason}_reads"] = sum(read.fail_reason == reason for read in reads)
        mates = group_rows(reads, "read_id").values()
        pairs = [
            frozenset((read.mate, read.uncut.seq) for read in pair)
            for pair in mates
            if len(pair) == 2
        ]
        yield Row(
            row, duplicate_rate=1 - len(set(pairs)) / len(pairs) if pairs else None
        )


def qc_cycle_profile(tables):
    for reads in group_rows(short_read_qc(tables), "isolate", "mate").values():
        for stage, stage_reads in _reads_by_qc_stage(reads).items():
            for pos in range(max((len(read.seq) for read in stage_reads), default=0)):
                cycle_reads = [read for read in stage_reads if len(read.seq) > pos]
                bases = Counter(read.seq[pos] for read in cycle_reads)
                counts = {f"{base.lower()}_count": bases[base] for base in "ACGTN"}
                quality = sum(ord(read.qual[pos]) - 33 for read in cycle_reads) / len(
                    cycle_reads
                )
                yield Row(
                    reads[0],
                    stage=stage,
                    read_pos=pos,
                    n_reads=len(cycle_reads),
                    mean_quality=quality,
                    **counts,
                )


def adapter_report(tables):
    adapter_reads = (
        read for read in trim_short_reads(tables) if read.adapter_bases >= 12
    )
    for reads in group_rows(adapter_reads, "isolate", "mate").values():
        prefixes = Counter(read.uncut.seq[read.insert_size :][:12] for read in reads)
        for rank, (prefix, n) in enumerate(
            sorted(prefixes.items(), key=lambda item: (-item[1], item[0]))[:5], 1
        ):
            yield Row(
                reads[0],
                adapter_rank=rank,
                adapter_start=prefix,
                n_reads=n,
                read_share=n / len(reads),
            )


def stream_short_read_qc(tables):
    for reads in group_rows(short_read_qc(tables), "isolate").values():
        pairs = [
            mates for mates in group_rows(reads, "read_id").values() if len(mates) == 2
        ]
        pairs_by_pass_count = Counter(
            sum(read.fail_reason is None for read in mates) for mates in pairs
        )
        yield Row(
            reads[0],
            n_pairs=len(pairs),
            clean_pairs=pairs_by_pass_count[2],
            half_pairs=pairs_by_pass_count[1],
            failed_pairs=pairs_by_pass_count[0],
            clean_bases=sum(len(read.seq) for read in reads if read.route == "clean"),
            waiting_reads=len(reads) - 2 * len(pairs),
        )


def hybrid_readiness(tables):
    estimates = {
        row.isolate: (row.genome_size, row.depth) for row in tables.estimate_genome_size
    }
    mismatched = {
        row.isolate for row in tables.read_set_concordance if row.verdict == "mismatch"
    }
    for target in get_targets(tables, "hybrid"):
        size, depth = estimates.get(target.isolate, (None, None))
        clean_bases = sum(len(read.seq) for read in clean_reads(tables)[target.isolate])
        conditions = {
            "no_long_reads": size is None,
            "no_short_reads": not clean_bases,
            "shallow_long": depth is None or depth < 25,
            "mismatch": target.isolate in mismatched,
            "ready": True,
        }
        metrics = {
            "genome_size": size,
            "long_depth": depth,
            "short_depth": clean_bases / size if size else None,
        }
        yield Row(
            target,
            clean_bases=clean_bases,
            status=next(filter(conditions.get, conditions)),
            **metrics,
        )
