"""Brute-force reference implementations of de Bruijn assembly, unitig compression and GFA graph processing."""

import re
from collections import Counter, defaultdict
from functools import cache
from itertools import pairwise

from tests.brute_force.reads import clean_reads, get_targets
from tests.support import (
    Row,
    canonical,
    canonical_rotation,
    count_kmers,
    group_rows,
    other_strand,
    words,
)


def label_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    neighbours, labels = defaultdict(set), {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for start in sorted(nodes):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in labels:
                labels[node] = start
                stack += neighbours[node]
    return labels


def _maximal_chains(nodes, next_node):
    """Yield `(chain, is_cycle)` for each maximal chain formed by following the `next_node` mapping."""
    nodes_with_predecessor = set(next_node.values())
    visited = set()
    for start in sorted(nodes, key=nodes_with_predecessor.__contains__):
        if start not in visited:
            chain = [start]
            while next_node.get(chain[-1], start) != start:
                chain.append(next_node[chain[-1]])
            visited.update(chain)
            yield chain, start in nodes_with_predecessor


def _chain_sequence(chain):
    return chain[0] + "".join(kmer[-1] for kmer in chain[1:])


def _de_bruijn_chains(kmers):
    nodes = {*kmers, *map(other_strand, kmers)}
    successors = {
        x: [x[1:] + base for base in "ACGT" if x[1:] + base in nodes] for x in nodes
    }
    predecessors = {
        x: [base + x[:-1] for base in "ACGT" if base + x[:-1] in nodes] for x in nodes
    }
    next_node = {
        x: y
        for x in nodes
        for y in successors[x]
        if successors[x] == [y]
        and predecessors[y] == [x]
        and canonical(x) != canonical(y)
    }
    for chain, circular in _maximal_chains(nodes, next_node):
        yield chain, circular, not predecessors[chain[0]] or not successors[chain[-1]]


def assemble_reads(reads):
    solid_kmers = {
        kmer: n
        for kmer, n in count_kmers((read.seq for read in reads), 31).items()
        if n >= 3
    }
    tips = [
        chain
        for chain, _, dead_end in _de_bruijn_chains(solid_kmers)
        if dead_end and len(_chain_sequence(chain)) < 62
    ]
    contigs = {}
    for chain, circular, _ in _de_bruijn_chains(
        solid_kmers.keys() - {canonical(kmer) for tip in tips for kmer in tip}
    ):
        seq = (
            canonical_rotation(_chain_sequence(chain)[: len(chain)])
            if circular
            else canonical(_chain_sequence(chain))
        )
        depth = sum(solid_kmers[canonical(kmer)] for kmer in chain) / len(chain)
        contigs[seq] = Row(
            seq=seq, circular=circular, contig_length=len(seq), depth=depth
        )
    return sorted(contigs.values(), key=lambda contig: (-len(contig.seq), contig.seq))


def assemble_contigs(tables):
    for reads in group_rows(tables.well_formed_short_reads, "isolate").values():
        yield from (Row(reads[0] | contig) for contig in assemble_reads(reads))


def short_assembly(tables):
    for target in get_targets(tables, "short"):
        reads = clean_reads(tables)[target.isolate]
        contigs = assemble_reads(reads)
        for contig_no, contig in enumerate(contigs, 1):
            yield Row(target | contig, contig_no=contig_no, status="assembled")
        if not contigs:
            null_fields = dict.fromkeys(["seq", "contig_length", "circular", "depth"])
            yield Row(
                target | null_fields,
                contig_no=0,
                status="no_contigs" if reads else "no_reads",
            )


@cache
def kept_contigs(tables):
    seqs = {
        (contig.isolate, contig.contig_id): contig.seq
        for contig in tables.well_formed_draft_contigs
    }
    contigs = (
        Row(contig, seq=seqs[contig.isolate, contig.contig_id])
        for contig in tables.prepare_drafts
        if contig.kept
    )
    return group_rows(contigs, "isolate")


@cache
def contig_unitig_paths(tables):
    steps = []
    for contigs in kept_contigs(tables).values():
        contigs = [
            contig
            for contig in contigs
            if len(contig.seq) >= 51 and "N" not in contig.seq
        ]
        successors, predecessors = defaultdict(set), defaultdict(set)
        for strand in (
            strand
            for contig in contigs
            for strand in (contig.seq, other_strand(contig.seq))
        ):
            for x, y in pairwise(["", *words(strand, 51), ""]):
                successors[x].add(y)
                predecessors[y].add(x)
        nodes = successors.keys() - {""}
        next_node = {
            x: y
            for x in nodes
            for y in successors[x]
            if y
            and successors[x] == {y}
            and predecessors[y] == {x}
            and canonical(x) != canonical(y)
        }
        unitigs = sorted(
            {
                canonical(_chain_sequence(chain))
                for chain, _ in _maximal_chains(nodes, next_node)
            },
            key=lambda s: (-len(s), s),
        )
        unitig_by_first_kmer = {}
        for unitig_id, seq in enumerate(unitigs, 1):
            for strand, oriented_seq in {"+": seq, "-": other_strand(seq)}.items():
                unitig_by_first_kmer[oriented_seq[:51]] = Row(
                    unitig_id=unitig_id, strand=strand, seq=seq, unitig_length=len(seq)
                )
        for contig in contigs:
            starts = [
                (pos, kmer)
                for pos, kmer in enumerate(words(contig.seq, 51))
                if kmer in unitig_by_first_kmer
            ]
            steps += [
                Row(contig | unitig_by_first_kmer[kmer], step_no=i, start_pos=pos)
                for i, (pos, kmer) in enumerate(starts)
            ]
    return steps


def compress_unitigs(tables):
    for occurrences in group_rows(
        contig_unitig_paths(tables), "isolate", "unitig_id"
    ).values():
        yield Row(occurrences[0], depth=len(occurrences))


_GFA_LINE_PATTERNS = {
    "S": r"S\t[^\t]+\t[ACGTNacgtn]+",
    "L": r"L\t[^\t]+\t[+-]\t[^\t]+\t[+-]\t0M",
    "P": r"P\t[^\t]+\t[^\t,]+[+-](,[^\t,]+[+-])*",
}


def _validate_graph(lines):
    lines = sorted(
        {line.line_no: line for line in lines}.values(), key=lambda line: line.line_no
    )
    parsed_lines = [(line, *(line.line or "").split("\t")) for line in lines]
    well_formed_line_nos = {
        line.line_no
        for line, record_type, *_ in parsed_lines
        if re.fullmatch(
            rf"(?s){_GFA_LINE_PATTERNS.get(record_type)}(\t.*)?", line.line or ""
        )
    }
    segments = {
        fields[0]
        for line, record_type, *fields in parsed_lines
        if record_type == "S" and line.line_no in well_formed_line_nos
    }
    seen = set()
    for line, record_type, *fields in parsed_lines:
        if record_type not in _GFA_LINE_PATTERNS:
            continue
        row = Row(
            line, record_type=record_type, record_name=fields[0] if fields else None
        )
        row |= dict.fromkeys(["seq", "from_strand", "to_name", "to_strand", "n_steps"])
        if line.line_no not in well_formed_line_nos:
            yield Row(row, status="malformed")
            continue
        if record_type == "S":
            segment_refs = []
            values = {"seq": fields[1].upper()}
        elif record_type == "L":
            segment_refs = fields[0:3:2]
            values = dict(zip(["from_strand", "to_name", "to_strand"], fields[1:]))
        else:
            steps = [(step[:-1], step[-1]) for step in fields[1].split(",")]
            segment_refs = [name for name, _ in steps]
            values = {"steps": steps, "n_steps": len(steps)}
        if record_type != "L" and (record_type, fields[0]) in seen:
            yield Row(row, status="duplicate")
        else:
            yield (
                Row(row | values, status="ok")
                if segments.issuperset(segment_refs)
                else Row(row, status="dangling")
            )
        seen.add((record_type, fields[0]))


@cache
def load_gfa_graphs(tables):
    graphs = group_rows(tables.gfa_lines, "isolate", "cluster_name", "stage")
    return [record for lines in graphs.values() for record in _validate_graph(lines)]


def _valid_graphs(tables):
    valid_records = (
        record for record in load_gfa_graphs(tables) if record.status == "ok"
    )
    for records in group_rows(
        valid_records, "isolate", "cluster_name", "stage"
    ).values():
        by_type = group_rows(records, "record_type")
        yield {segment.record_name: segment for segment in by_type["S"]}, by_type[
            "L"
        ], by_type["P"]


def spell_gfa_paths(tables):
    opposite_strand = {"+": "-", "-": "+"}
    for segments, links, paths in _valid_graphs(tables):
        declared_edges = {
            ((link.record_name, link.from_strand), (link.to_name, link.to_strand))
            for link in links
        }
        edges = declared_edges | {
            ((b, opposite_strand[t]), (a, opposite_strand[s]))
            for (a, s), (b, t) in declared_edges
        }
        for path in paths:
            seq = "".join(
                segments[n].seq if strand == "+" else other_strand(segments[n].seq)
                for n, strand in path.steps
            )
            n_missing = sum(pair not in edges for pair in pairwise(path.steps))
            yield Row(
                path,
                path_name=path.record_name,
                seq=seq,
                path_length=len(seq),
                missing_links=n_missing,
            )


def gfa_components(tables):
    for segments, links, _ in _valid_graphs(tables):
        labels = label_components(
            segments, [(link.record_name, link.to_name) for link in links]
        )
        edges = {
            frozenset(
                [
                    (link.record_name, "RL"[link.from_strand == "-"]),
                    (link.to_name, "LR"[link.to_strand == "-"]),
                ]
            )
            for link in links
        }
        for component_id, size in Counter(labels.values()).items():
            component_edges = [
                edge for edge in edges if labels[min(edge)[0]] == component_id
            ]
            yield Row(
                segments[component_id],
                component_id=component_id,
                n_segments=size,
                total_bases=sum(
                    len(segments[name].seq)
                    for name in segments
                    if labels[name] == component_id
                ),
                n_links=len(component_edges),
                dead_ends=2 * size - len(frozenset().union(*component_edges)),
            )


def combine_cluster_graphs(tables):
    contigs = []
    for segments, links, _ in _valid_graphs(tables):
        for name, segment in segments.items():
            incident_links = [
                link for link in links if name in (link.record_name, link.to_name)
            ]
            only_self_loops = all(
                link.record_name == link.to_name and link.from_strand == link.to_strand
                for link in incident_links
            )
            topology = (
                "linear"
                if not incident_links
                else "circular" if only_self_loops else "tangled"
            )
            contigs.append(
                Row(
                    segment,
                    segment_name=name,
                    topology=topology,
                    alone=len(segments) == 1,
                )
            )
    for rows in group_rows(
        (contig for contig in contigs if contig.stage == "final"), "isolate"
    ).values():
        totals = {
            "assembly_bases": sum(len(row.seq) for row in rows),
            "assembly_unitigs": len(rows),
            "fully_resolved": all(row.alone for row in rows),
        }
        for contig_no, row in enumerate(
            sorted(rows, key=lambda r: (-len(r.seq), r.cluster_name, r.segment_name)), 1
        ):
            yield Row(row | totals, contig_no=contig_no, contig_length=len(row.seq))
