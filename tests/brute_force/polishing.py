"""Reference polishing: full dynamic-programming alignment and a per-base pileup with exact fractional depths."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import groupby
from math import ceil

import numpy as np

from tests.brute_force.consensus import consensus_assembly
from tests.brute_force.reads import clean_reads, kept_reads, get_targets
from tests.support import Row, count_kmers, group_rows, other_strand, words

# Costs are packed into one integer that sorts by edit count, then gap count, then end position.
GAP_UNIT, EDIT = 10**8, 10**12
GAP_COST = EDIT + GAP_UNIT


def _find_placements(read, window):
    """Yield (start, end, edits, cigar) for each match, unless a better match starts within ten bases."""
    bases = np.array(list(window))
    ends = np.arange(len(window) + 1)
    costs = [ends]
    for base in reversed(read):
        best = costs[0] + GAP_COST
        best[:-1] = np.minimum(
            best[:-1], costs[0][1:] + EDIT * ((bases != base) | (base == "N"))
        )
        costs.insert(
            0,
            np.minimum.accumulate((best + GAP_COST * ends)[::-1])[::-1]
            - GAP_COST * ends,
        )
    matches = {
        start: cost // GAP_UNIT
        for start, cost in enumerate(costs[0].tolist())
        if cost < 11 * EDIT
    }
    for start, rank in matches.items():
        if any(
            (other_rank, other) < (rank, start) and abs(other - start) <= 10
            for other, other_rank in matches.items()
        ):
            continue
        i, j, ops = 0, start, ""
        while i < len(read):
            if j < len(window) and costs[i][j] == costs[i][j + 1] + GAP_COST:
                j, ops = j + 1, ops + "D"
            elif costs[i][j] == costs[i + 1][j] + GAP_COST:
                i, ops = i + 1, ops + "I"
            else:
                i, j, ops = (
                    i + 1,
                    j + 1,
                    ops + ("M" if read[i] == window[j] != "N" else "m"),
                )
        if "M" * 19 in ops:
            cigar = "".join(f"{len(list(run))}{op}" for op, run in groupby(ops.upper()))
            yield start, j, len(ops) - ops.count("M"), cigar


def align(reads, contigs):
    alignments = []
    for contig in contigs:
        index = defaultdict(list)
        for pos, kmer in enumerate(words(contig.seq, 19)):
            index[kmer].append(pos)
        for read in reads:
            for strand, seq in {"+": read.seq, "-": other_strand(read.seq)}.items():
                diagonals = {
                    pos - offset
                    for offset, kmer in enumerate(words(seq, 19))
                    for pos in index.get(kmer, [])
                }
                windows = []
                for diagonal in sorted(diagonals):
                    begin = max(diagonal - 40, 0)
                    begin = (
                        windows.pop()[0]
                        if windows and windows[-1][1] >= begin
                        else begin
                    )
                    windows.append((begin, diagonal + len(seq) + 40))
                for begin, end in windows:
                    for start, stop, edits, cigar in _find_placements(
                        seq, contig.seq[begin:end]
                    ):
                        hit = {
                            "strand": strand,
                            "start_pos": begin + start,
                            "end_pos": begin + stop,
                            "cigar": cigar,
                        }
                        usable = bool(re.match(r"\d+M", cigar)) and cigar.endswith("M")
                        alignments.append(
                            Row(
                                read | hit,
                                contig_id=contig.contig_id,
                                edit_distance=edits,
                                seq=seq,
                                usable=usable,
                            )
                        )
    return alignments


def align_short_reads(tables):
    reads = group_rows(tables.well_formed_short_reads, "isolate")
    for isolate, contigs in group_rows(
        tables.well_formed_assemblies, "isolate"
    ).items():
        yield from align(reads[isolate], contigs)


def export_read_alignments(tables):
    for isolate, contigs in group_rows(
        tables.well_formed_assemblies, "isolate"
    ).items():
        alignments = group_rows(
            align(clean_reads(tables)[isolate], contigs), "read_id", "mate"
        )
        for read in clean_reads(tables)[isolate]:
            hits = alignments[read.read_id, read.mate]
            hits.sort(
                key=lambda hit: (
                    hit.edit_distance,
                    hit.contig_id,
                    hit.start_pos,
                    hit.strand,
                )
            )
            if not hits:
                yield Row(
                    read,
                    qname=read.read_id,
                    hit_no=1,
                    flag=4,
                    rname="*",
                    pos=0,
                    cigar="*",
                    edit_distance=None,
                )
            for hit_no, hit in enumerate(hits, 1):
                flag = 16 * (hit.strand == "-") + 256 * (hit_no > 1)
                seq_fields = (
                    {"seq": "*", "qual": "*"}
                    if hit_no > 1
                    else {"qual": hit.qual[:: -1 if flag else 1]}
                )
                locus = {"rname": hit.contig_id, "pos": hit.start_pos + 1}
                yield Row(
                    hit | seq_fields | locus,
                    qname=hit.read_id,
                    hit_no=hit_no,
                    flag=flag,
                )


def _pair_geometry(first, second):
    plus, minus = sorted([first, second], key=lambda alignment: alignment.strand)
    orientation = (
        "tandem"
        if plus.strand == minus.strand
        else "fr" if plus.start_pos < minus.end_pos else "rf"
    )
    return orientation, max(first.end_pos, second.end_pos) - min(
        first.start_pos, second.start_pos
    )


def _filter_by_mate_support(alignments):
    hits_by_read = dict(group_rows(alignments, "read_id", "mate"))
    sizes = defaultdict(list)
    for (read_id, mate), hits in hits_by_read.items():
        mate_hits = hits_by_read.get((read_id, 2), [])
        if (
            mate == 1
            and len(hits) == len(mate_hits) == 1
            and hits[0].contig_id == mate_hits[0].contig_id
        ):
            orientation, insert_size = _pair_geometry(hits[0], mate_hits[0])
            sizes[orientation].append(insert_size)
    allowed = set()
    if sizes:
        dominant = min(sizes, key=lambda name: (-len(sizes[name]), name))
        low, high = (
            sorted(sizes[dominant])[ceil(Fraction(n * len(sizes[dominant]), 1000)) - 1]
            for n in (1, 999)
        )
        allowed = {(dominant, insert_size) for insert_size in range(low, high + 1)}
    for hit in alignments:
        mate_hits = hits_by_read.get((hit.read_id, 3 - hit.mate), [])
        is_concordant = any(
            m.contig_id == hit.contig_id and _pair_geometry(hit, m) in allowed
            for m in mate_hits
        )
        if (
            len(hits_by_read[hit.read_id, hit.mate]) == 1
            or not mate_hits
            or is_concordant
        ):
            yield hit


def build_pileup(alignments, contigs):
    """Return the allele counts and depth at each covered (contig id, position) of one isolate."""
    lengths = {contig.contig_id: len(contig.seq) for contig in contigs}
    valid = [
        a
        for a in _filter_by_mate_support(alignments)
        if a.usable and a.end_pos <= lengths.get(a.contig_id, 0)
    ]
    alleles = defaultdict(Counter)
    multiplicities = defaultdict(Counter)
    for read_hits in group_rows(valid, "read_id", "mate").values():
        for hit in read_hits:
            bases, read_alleles = iter(hit.seq), []
            for op in "".join(
                int(n) * op for n, op in re.findall(r"(\d+)(\D)", hit.cigar)
            ):
                read_alleles.append(
                    ""
                    if op == "D"
                    else (read_alleles.pop() if op == "I" else "") + next(bases)
                )
            for pos, allele in enumerate(read_alleles, hit.start_pos):
                alleles[hit.contig_id, pos][allele] += 1
                multiplicities[hit.contig_id, pos][len(read_hits)] += 1
    return {
        site: (
            alleles[site],
            sum(Fraction(c, n) for n, c in multiplicities[site].items()),
        )
        for site in alleles
    }


def _call_allele(counts, depth, draft_base):
    for allele, n in counts.items():
        if (
            n >= 5
            and n >= depth / 2
            and all(m < depth / 5 for other, m in counts.items() if other != allele)
        ):
            return allele
    return draft_base


def polish(contigs, alignments):
    pileup = build_pileup(alignments, contigs)
    for contig in contigs:
        bases = [
            _call_allele(*pileup.get((contig.contig_id, pos), ({}, 0)), base)
            for pos, base in enumerate(contig.seq)
        ]
        n_changed = sum(new != old for new, old in zip(bases, contig.seq))
        seq = "".join(bases)
        yield Row(
            contig,
            seq=seq,
            length_before=len(contig.seq),
            length_after=len(seq),
            changed_positions=n_changed,
        )


def _aligned_isolates(tables):
    alignments = group_rows(tables.decode_sam_records, "isolate")
    return [
        (contigs, alignments[key])
        for key, contigs in group_rows(tables.well_formed_assemblies, "isolate").items()
    ]


def _pileup_sites(tables):
    for contigs, alignments in _aligned_isolates(tables):
        by_id = {contig.contig_id: contig for contig in contigs}
        for (contig_id, pos), (counts, depth) in build_pileup(
            alignments, contigs
        ).items():
            yield Row(
                by_id[contig_id],
                pos=pos,
                draft_base=by_id[contig_id].seq[pos],
                depth=depth,
            ), counts


def pileup_alleles(tables):
    return [
        Row(site, allele=allele, allele_count=n)
        for site, counts in _pileup_sites(tables)
        for allele, n in counts.items()
    ]


def polish_from_alignments(tables):
    return [
        contig
        for contigs, alignments in _aligned_isolates(tables)
        for contig in polish(contigs, alignments)
    ]


def polish_change_log(tables):
    for site, counts in _pileup_sites(tables):
        alt_allele = min(
            counts.keys() - {site.draft_base},
            key=lambda allele: (-counts[allele], allele),
            default=None,
        )
        changed = _call_allele(counts, site.depth, site.draft_base) != site.draft_base
        if changed or counts[alt_allele] >= max(2, site.depth / 5):
            yield Row(
                site,
                allele=alt_allele,
                allele_count=counts[alt_allele],
                draft_count=counts[site.draft_base],
                edit_kind=["deletion", "substitution", "insertion"][
                    min(len(alt_allele), 2)
                ],
                outcome=(
                    "changed"
                    if changed
                    else "too_few" if counts[alt_allele] < 5 else "disputed"
                ),
            )


def polish_assemblies(tables):
    for isolate, contigs in group_rows(
        tables.well_formed_assemblies, "isolate"
    ).items():
        yield from polish(contigs, align(clean_reads(tables)[isolate], contigs))


def polishing_gain(tables):
    solid_by_isolate = group_rows(
        (row for row in tables.short_read_kmer_counts if row.n >= 3), "isolate"
    )
    stages = {
        "before": tables.well_formed_assemblies,
        "after": list(polish_assemblies(tables)),
    }
    for row in map(Row, tables.assembly_kmer_accuracy):
        solid_kmers = {kmer_row.kmer for kmer_row in solid_by_isolate[row.isolate]}
        for stage, contigs in stages.items():
            counts = count_kmers(
                (contig.seq for contig in contigs if contig.isolate == row.isolate), 21
            )
            unsupported = sum(counts[kmer] for kmer in counts.keys() - solid_kmers)
            row[f"unsupported_kmers_{stage}"] = unsupported
            row[f"error_rate_{stage}"] = (
                1 - (1 - unsupported / counts.total()) ** (1 / 21) if counts else None
            )
            row[f"completeness_{stage}"] = (
                len(solid_kmers & counts.keys()) / len(solid_kmers)
                if solid_kmers
                else None
            )
        yield row


def polish_until_stable(tables):
    for isolate, originals in group_rows(
        tables.well_formed_assemblies, "isolate"
    ).items():
        contigs, rounds, converged = originals, 0, False
        while rounds < 5 and not converged:
            polished = list(
                polish(contigs, align(clean_reads(tables)[isolate], contigs))
            )
            converged = [contig.seq for contig in polished] == [
                contig.seq for contig in contigs
            ]
            contigs, rounds = polished, rounds + 1
        for contig, original in zip(contigs, originals):
            yield Row(
                contig,
                length_before=len(original.seq),
                rounds=rounds,
                converged=converged,
            )


def hybrid_assembly(tables):
    consensus = group_rows(consensus_assembly(tables), "isolate")
    for target in get_targets(tables, "hybrid"):
        contigs = [
            Row(contig, contig_id=str(contig.contig_no))
            for contig in consensus[target.isolate]
        ]
        reads = clean_reads(tables)[target.isolate]
        inputs = {
            "no_long_reads": kept_reads(tables)[target.isolate],
            "no_short_reads": reads,
            "no_consensus": contigs,
        }
        if failures := [status for status, rows in inputs.items() if not rows]:
            null_fields = dict.fromkeys(
                ["circular", "resolved", "consensus_length", "seq"]
            )
            yield Row(target | null_fields, contig_no=0, status=failures[0])
        else:
            for contig in polish(contigs, align(reads, contigs)):
                yield Row(
                    contig, status="polished", consensus_length=contig.length_before
                )
