"""Brute-force reference implementations of contig clustering, trimming and consensus voting."""

from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from itertools import combinations, groupby, pairwise
from statistics import median

from tests.brute_force.graphs import label_components, kept_contigs
from tests.brute_force.reads import kept_reads
from tests.support import Row, canonical, count_kmers, group_rows, other_strand, words

DISTANCE_THRESHOLD = Fraction(1, 5)


@cache
def _distances(tables, isolate):
    kmer_sets = {
        contig.contig_id: set(count_kmers([contig.seq], 51))
        for contig in kept_contigs(tables)[isolate]
    }
    return {
        (a, b): 1 - Fraction(len(x & y), len(x) or 1)
        for a, x in kmer_sets.items()
        for b, y in kmer_sets.items()
    }


def _symmetric_distance(tables, isolate, a, b):
    return max(_distances(tables, isolate)[a, b], _distances(tables, isolate)[b, a])


def _with_clusters(contigs, cluster_by_contig):
    sizes = Counter(cluster_by_contig.values())
    for contig in contigs:
        cluster_id = cluster_by_contig[contig.contig_id]
        yield Row(
            contig,
            cluster_id=cluster_id,
            cluster_size=sizes[cluster_id],
            contig_length=len(contig.seq),
        )


@cache
def cluster_contigs(tables):
    rows = []
    for isolate, contigs in kept_contigs(tables).items():
        names = [contig.contig_id for contig in contigs]
        edges = [
            pair
            for pair in combinations(names, 2)
            if _symmetric_distance(tables, isolate, *pair) <= DISTANCE_THRESHOLD
        ]
        rows += _with_clusters(contigs, label_components(names, edges))
    return rows


def average_linkage(names, distance_ppm):
    clusters = {name: [name] for name in names}
    totals = {pair: distance_ppm(*pair) for pair in combinations(sorted(names), 2)}
    while totals:
        mean_distance, a, b = min(
            (Fraction(total, len(clusters[a]) * len(clusters[b])), a, b)
            for (a, b), total in totals.items()
        )
        if mean_distance > 200_000:
            break
        clusters[a] += clusters.pop(b)
        del totals[a, b]
        for other in clusters.keys() - {a}:
            totals[min(a, other), max(a, other)] += totals.pop(
                (min(b, other), max(b, other))
            )
    return {
        name: cluster_id for cluster_id, members in clusters.items() for name in members
    }


def cluster_contigs_average_linkage(tables):
    for isolate, contigs in kept_contigs(tables).items():
        names = [contig.contig_id for contig in contigs]
        clusters = average_linkage(
            names,
            lambda a, b, isolate=isolate: int(
                10**6 * _symmetric_distance(tables, isolate, a, b)
            ),
        )
        yield from _with_clusters(contigs, clusters)


@cache
def qc_clusters(tables):
    rows = []
    for isolate, contigs in group_rows(cluster_contigs(tables), "isolate").items():
        clusters, distances = group_rows(contigs, "cluster_id"), _distances(
            tables, isolate
        )
        n_drafts = len(group_rows(contigs, "assembler", "subset"))
        support = {
            cluster_id: sum(
                max(c.cluster_weight for c in draft)
                for draft in group_rows(members, "assembler", "subset").values()
            )
            for cluster_id, members in clusters.items()
        }
        for cluster_id, members in clusters.items():
            higher_support_ids = [
                contig.contig_id
                for contig in contigs
                if support[contig.cluster_id] > support[cluster_id]
            ]
            n_contained = sum(
                any(
                    distances[member.contig_id, other] <= DISTANCE_THRESHOLD
                    for other in higher_support_ids
                )
                for member in members
            )
            has_low_support = support[cluster_id] < max(2, n_drafts / 4)
            reason = (
                "low_support"
                if has_low_support
                else "contained" if n_contained > len(members) / 2 else None
            )
            metrics = {
                "n_contigs": len(members),
                "isolate_drafts": n_drafts,
                "support": support[cluster_id],
            }
            rows.append(
                Row(
                    members[0] | metrics,
                    members=members,
                    qc_pass=reason is None,
                    fail_reason=reason,
                )
            )
    return rows


def trim_sequence(seq):
    def find_longest_match(predicate):
        return next((m for m in range(len(seq) // 2, 50, -1) if predicate(m)), 0)

    if overlap := find_longest_match(lambda m: seq[-m:] == seq[:m]):
        return "overlap", seq[:-overlap]
    end_hairpin_length = find_longest_match(
        lambda m: seq[-m:] == other_strand(seq[-2 * m : -m])
    )
    seq = seq[: len(seq) - end_hairpin_length]
    start_hairpin_length = find_longest_match(
        lambda m: seq[:m] == other_strand(seq[m : 2 * m])
    )
    return "hairpin" if end_hairpin_length or start_hairpin_length else "none", seq[
        start_hairpin_length:
    ]


def _median_and_mad(contigs):
    median_length = median(len(contig.seq) for contig in contigs)
    return float(median_length), float(
        median(abs(len(contig.seq) - median_length) for contig in contigs)
    )


@cache
def trim_contigs(tables):
    rows = []
    for cluster in filter(lambda cluster: cluster.qc_pass, qc_clusters(tables)):
        trimmed = [
            Row(member | dict(zip(["trim_kind", "seq"], trim_sequence(member.seq))))
            for member in cluster.members
        ]
        median_length, mad = _median_and_mad(trimmed)
        for contig in trimmed:
            is_outlier = mad > 0 and abs(len(contig.seq) - median_length) > 5 * mad
            rows.append(
                Row(contig, trimmed_length=len(contig.seq), kept=not is_outlier)
            )
    return rows


def _is_circular(contigs):
    return (
        sum(contig.circular or contig.trim_kind == "overlap" for contig in contigs)
        > len(contigs) / 2
    )


def _anchor_walks(contigs):
    """Yield each contig, its oriented sequence (rotated if circular) and its anchor k-mers keyed by position."""
    circular = _is_circular(contigs)

    def get_kmers(seq):
        return words(seq + seq[:50] if circular and len(seq) >= 51 else seq, 51)

    counts = [
        Counter(canonical(kmer) for kmer in get_kmers(contig.seq) if "N" not in kmer)
        for contig in contigs
    ]
    anchors = {kmer for kmer in counts[0] if all(count[kmer] == 1 for count in counts)}
    for contig in contigs if anchors else []:
        seq = (
            contig.seq
            if min(anchors) in get_kmers(contig.seq)
            else other_strand(contig.seq)
        )
        start = get_kmers(seq).index(min(anchors)) if circular else 0
        seq = seq[start:] + seq[:start]
        yield contig, seq, {
            pos: kmer
            for pos, kmer in enumerate(get_kmers(seq))
            if canonical(kmer) in anchors
        }


def resolve(contigs):
    circular = _is_circular(contigs)
    anchor_orders = set()
    votes = defaultdict(Counter)
    anchors_by_pos = {}
    for contig, seq, anchors_by_pos in _anchor_walks(contigs):
        anchor_orders.add(tuple(anchors_by_pos.values()))
        for segment_no, (start, end) in enumerate(
            pairwise([0, *anchors_by_pos, len(seq)])
        ):
            votes[segment_no][seq[start:end]] += contig.consensus_weight
    if len(anchor_orders) == 1:
        seq = "".join(
            min((-weight, variant) for variant, weight in tally.items())[1]
            for tally in votes.values()
        )
    else:
        seq = min(
            contigs, key=lambda contig: (-contig.consensus_weight, contig.contig_id)
        ).seq
    metrics = {
        "n_contigs": len(contigs),
        "n_anchors": len(anchors_by_pos),
        "resolved": len(anchor_orders) == 1,
    }
    return Row(contigs[0] | metrics, circular=circular, seq=seq, contig_length=len(seq))


@cache
def _kept_contigs_by_cluster(tables):
    return group_rows(
        (contig for contig in trim_contigs(tables) if contig.kept),
        "isolate",
        "cluster_id",
    )


@cache
def resolve_clusters(tables):
    return [resolve(contigs) for contigs in _kept_contigs_by_cluster(tables).values()]


def cluster_layout_blocks(tables):
    for contigs in _kept_contigs_by_cluster(tables).values():
        walks = [
            Row(contig, shown=anchors, layout=tuple(anchors.values()))
            for contig, _, anchors in _anchor_walks(contigs)
        ]
        if not walks:
            null_fields = dict.fromkeys(
                ["strand", "start_pos", "first_rank", "n_anchors"]
            )
            yield from (Row(contig | null_fields, block_no=0) for contig in contigs)
            continue
        *_, reference_layout = min(
            (
                -sum(walk.consensus_weight for walk in group),
                min(walk.contig_id for walk in group),
                layout,
            )
            for layout, group in group_rows(walks, "layout").items()
        )
        ranks = {kmer: (1, rank) for rank, kmer in enumerate(reference_layout)}
        ranks |= {
            other_strand(kmer): (-1, rank) for rank, kmer in enumerate(reference_layout)
        }
        for walk in walks:
            steps = [(pos, *ranks[kmer]) for pos, kmer in walk.shown.items()]
            runs = groupby(
                enumerate(steps),
                key=lambda step: (step[1][1], step[1][2] - step[1][1] * step[0]),
            )
            for block_no, (_, run) in enumerate(runs, 1):
                (_, (pos, direction, rank)), *remaining_steps = run
                block = {
                    "start_pos": pos,
                    "first_rank": rank,
                    "n_anchors": 1 + len(remaining_steps),
                }
                yield Row(
                    walk | block,
                    block_no=block_no,
                    strand="+" if direction > 0 else "-",
                )


def cluster_stats(tables):
    for cluster in filter(lambda cluster: cluster.qc_pass, qc_clusters(tables)):
        used_contigs = _kept_contigs_by_cluster(tables)[
            cluster.isolate, cluster.cluster_id
        ]
        pairs = combinations([member.contig_id for member in cluster.members], 2)
        distances = [
            _symmetric_distance(tables, cluster.isolate, *pair) for pair in pairs
        ]
        yield Row(
            cluster
            | dict(
                zip(
                    ["trimmed_cluster_median", "trimmed_cluster_mad"],
                    _median_and_mad(used_contigs),
                )
            ),
            distances=distances,
            untrimmed_cluster_size=cluster.n_contigs,
            untrimmed_cluster_distance=float(max(distances, default=0)),
            trimmed_cluster_size=len(used_contigs),
        )


@cache
def consensus_assembly(tables):
    rows = []
    for isolate, contigs in group_rows(resolve_clusters(tables), "isolate").items():
        kmer_counts = count_kmers(
            (read.seq for read in kept_reads(tables)[isolate]), 21
        )
        for contig_no, contig in enumerate(
            sorted(contigs, key=lambda c: (-len(c.seq), c.cluster_id)), 1
        ):
            depths = [
                kmer_counts[kmer] for kmer in count_kmers([contig.seq], 21).elements()
            ]
            rows.append(
                Row(
                    contig,
                    contig_no=contig_no,
                    depth=float(median(depths)) if depths else None,
                )
            )
    return rows


def assembly_metrics(tables):
    """Yield assembly metrics per isolate, omitting the date and assembler name columns."""
    stats = {(row.isolate, row.cluster_id): row for row in cluster_stats(tables)}
    qc_results = group_rows(qc_clusters(tables), "isolate")
    for isolate, contigs in group_rows(consensus_assembly(tables), "isolate").items():
        passing = [stats[isolate, contig.cluster_id] for contig in contigs]
        pass_rate = Fraction(
            sum(row.n_contigs for row in passing),
            sum(row.n_contigs for row in qc_results[isolate]),
        )
        distances = [distance for row in passing for distance in row.distances] or [
            Fraction(0)
        ]
        lengths = [len(read.seq) for read in kept_reads(tables)[isolate]]
        n50_candidates = (
            cutoff
            for cutoff in lengths
            if 2 * sum(n for n in lengths if n >= cutoff) >= sum(lengths)
        )
        yield Row(
            contigs[0]
            | {
                name: [row[name] for row in passing]
                for name in passing[0]
                if "trimmed_cluster" in name
            },
            path="results/{0}/hybrid_assembly/{1}/qc/Polypolish/{1}_polypolish.fasta".format(
                *isolate
            ),
            input_read_count=len(lengths),
            input_read_bases=sum(lengths),
            input_read_n50=max(n50_candidates, default=None),
            pass_cluster_count=len(passing),
            fail_cluster_count=len(qc_results[isolate]) - len(passing),
            overall_clustering_score=pass_rate * (1 - sum(distances) / len(distances)),
            consensus_assembly_bases=sum(len(contig.seq) for contig in contigs),
            consensus_assembly_unitigs=len(contigs),
            consensus_assembly_fully_resolved=all(
                contig.resolved for contig in contigs
            ),
            assembly_type="hybrid",
        )


def assembler_scorecard(tables):
    trimmed = group_rows(trim_contigs(tables), "assembler")
    n_passing = Counter(isolate for isolate, _ in _kept_contigs_by_cluster(tables))
    for assembler, contigs in group_rows(tables.prepare_drafts, "assembler").items():
        n_kept, used_contigs = sum(contig.kept for contig in contigs), [
            contig for contig in trimmed[assembler] if contig.kept
        ]
        drafts = group_rows(used_contigs, "isolate", "subset").items()
        yield Row(
            assembler=assembler,
            n_drafts=len(group_rows(contigs, "isolate", "subset")),
            n_contigs=len(contigs),
            low_depth_contigs=len(contigs) - n_kept,
            failed_cluster_contigs=n_kept - len(trimmed[assembler]),
            outlier_contigs=len(trimmed[assembler]) - len(used_contigs),
            used_contigs=len(used_contigs),
            used_share=len(used_contigs) / len(contigs),
            trimmed_contigs=sum(contig.trim_kind != "none" for contig in used_contigs),
            complete_drafts=sum(
                len(group_rows(rows, "cluster_id")) == n_passing[key[0]]
                for key, rows in drafts
            ),
        )
