"""Test long-read mapping against exhaustive dynamic programming over every contig and strand."""

import random

import numpy as np

from strandloom.operators import long_mapping
from strandloom.queries.polishing import map_long_reads
from tests.cohort import (
    CHROMOSOME,
    PLASMID,
    TANGLED_GENOME,
    bases,
    mutate,
    stretch,
    write_table,
)
from tests.support import other_strand, collect_rows


def min_edit_distance(read, reference, anywhere=False):
    """Return the edit distance from `read` to `reference`, or to its best-matching substring if `anywhere` is set."""
    ref_bases = np.array(list(reference))
    positions = np.arange(len(reference) + 1)
    mismatches = {base: (ref_bases != base) | (base == "N") for base in "ACGTN"}
    costs = positions * (not anywhere)
    for base in read:
        next_costs = costs + 1
        next_costs[1:] = np.minimum(next_costs[1:], costs[:-1] + mismatches[base])
        costs = np.minimum.accumulate(next_costs - positions) + positions
    return costs.min() if anywhere else costs[-1]


def test_alignments_have_exact_edit_distance_and_are_near_optimal(spark, tmp_path):
    rng = random.Random(0)
    linear_seq = bases(rng, 700) + "NNN" + TANGLED_GENOME + bases(rng, 400)
    contigs = {"chromosome": CHROMOSOME, "plasmid": PLASMID, "line": linear_seq}
    error_rates = [0, 0.02, 0.09] * 5
    seqs = [
        mutate(rng, stretch(rng, replicon, 1300), rate)
        for replicon in (CHROMOSOME, PLASMID)
        for rate in error_rates
    ]
    seqs += [
        mutate(rng, linear_seq[start : start + 1100], 0.02) for start in (0, 300, 810)
    ]
    seqs += [
        PLASMID * 3,
        bases(rng, 60) + linear_seq[:1000],
        other_strand(linear_seq[-1000:] + bases(rng, 60)),
    ]
    seqs += [PLASMID[5:] + bases(rng, 120), CHROMOSOME[:600] + CHROMOSOME[680:]]
    seqs += [bases(rng, 1200), "N" * 1000, "A" * 1200]
    # The low-quality reads account for the fraction that quality filtering drops.
    reads = [
        ("lab", "s", str(n), None, seq, "I" * len(seq)) for n, seq in enumerate(seqs)
    ]
    reads += [("lab", "s", f"poor{n}", None, "C" * 1000, "!" * 1000) for n in range(4)]
    reads += [
        ("lab", "without contigs", "0", None, PLASMID, "I" * len(PLASMID)),
        reads[0],
    ]
    write_table(tmp_path / "long_reads.parquet", "long_reads", reads)
    headers = dict.fromkeys(["chromosome", "plasmid"], "1 circular=TRUE")
    rows = [
        ("lab", "s", name, headers.get(name), seq.lower())
        for name, seq in contigs.items()
    ]
    write_table(tmp_path / "assemblies.parquet", "assemblies", rows * 2)

    alignments = collect_rows(
        map_long_reads(spark, str(tmp_path)).where("read_id NOT LIKE 'poor%'")
    )
    unrolled = {
        name: seq if name == "line" else seq * 4 for name, seq in contigs.items()
    }
    assert sorted(int(row.read_id) for row in alignments) == list(range(len(seqs)))
    for row in alignments:
        strands = {
            "+": seqs[int(row.read_id)],
            "-": other_strand(seqs[int(row.read_id)]),
        }
        min_distance = min(
            min_edit_distance(read, ref, anywhere=True)
            for read in strands.values()
            for ref in unrolled.values()
        )
        if min_distance <= 0.1 * row.read_length:
            assert row.edit_distance <= min_distance + 0.005 * row.read_length
        if row.contig_id is None:
            assert (
                row.strand is row.start_pos is row.end_pos is row.edit_distance is None
            )
        else:
            ref_segment = unrolled[row.contig_id][row.start_pos : row.end_pos]
            assert 0 <= row.start_pos < len(contigs[row.contig_id])
            assert len(ref_segment) == row.end_pos - row.start_pos
            assert (
                row.edit_distance
                == min_edit_distance(strands[row.strand], ref_segment)
                <= 0.2 * row.read_length
            )


def test_read_in_high_copy_repeat_maps_to_source_copy(spark):
    def substitute_bases(seq, positions):
        return "".join(
            other_strand(base) if pos in positions else base
            for pos, base in enumerate(seq)
        )

    # Synthetic repeat: the copies differ only where read errors disrupt every seed, so all have equal seed support.
    rng = random.Random(0)
    error_positions = range(500, 701, 10)
    repeat_unit = bases(rng, 1200)
    variant_positions = [pos for pos in range(500, 700) if pos not in error_positions]
    copies = {
        str(i): substitute_bases(repeat_unit, rng.sample(variant_positions, 10))
        for i in range(8)
    }
    contigs = [
        ("lab", "s", name, name, bases(rng, 200) + seq + bases(rng, 200))
        for name, seq in copies.items()
    ]
    reads = [
        ("lab", "s", name, substitute_bases(seq, error_positions))
        for name, seq in copies.items()
    ]
    alignments_df = long_mapping.map_long_reads(
        spark.createDataFrame(
            reads, "library_id string, sample string, read_id string, seq string"
        ),
        spark.createDataFrame(
            contigs,
            "library_id string, sample string, contig_id string, header string, seq string",
        ),
    )
    edit_distances = {
        row.read_id: row.edit_distance
        for row in collect_rows(alignments_df)
        if row.contig_id == row.read_id
    }
    assert edit_distances == {
        name: min_edit_distance(seq, copies[name]) for *_, name, seq in reads
    }
