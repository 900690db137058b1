"""Alignment of both ends of a long read within the contig window identified by its seeds."""

import pyarrow as pa

# Alignment starts this many bases inside the outermost seed, to tolerate a spurious seed match there.
INNER_BASES = 200
_SPAN = pa.struct({"start": pa.int64(), "end": pa.int64()})
_BITMASK_TABLES = {
    base: str.maketrans("ACGTN", "".join("01"[base == other] for other in "ACGTN"))
    for base in "ACGT"
}


def find_spans(candidates: pa.Array) -> pa.Array:
    """Find the best `start` and `end` of each `read` within its `window`.

    The input `start` and `end` are seed-based estimates with tolerance `slack`. `head` and `tail` are the numbers of
    bases outside the outermost seeds.
    """
    spans = []
    for read, window, start, end, head, tail, slack in (
        row.values() for row in candidates.to_pylist()
    ):
        reversed_end = _find_best_end(
            read[: head + INNER_BASES][::-1], window[::-1], len(window) - start, slack
        )
        spans.append(
            (
                len(window) - reversed_end,
                _find_best_end(read[-tail - INNER_BASES :], window, end, slack),
            )
        )
    return pa.array(spans, _SPAN)


def _find_best_end(query: str, window: str, expected_end: int, slack: int) -> int:
    """Find the end position of `query` with minimum edit distance, using Myers' (1999) bit-parallel algorithm."""
    margin = slack + len(query) // 5
    search_start = min(max(expected_end - len(query) - margin, 0), len(window))
    match_masks = {
        base: int(query[::-1].translate(table), 2)
        for base, table in _BITMASK_TABLES.items()
    }
    full_mask = (1 << len(query)) - 1
    high_bit = 1 << len(query) - 1
    v_pos = full_mask
    v_neg = 0
    edit_distance = len(query)
    best = edit_distance, 0, search_start
    for end, base in enumerate(
        window[search_start : max(expected_end + margin, 0)], search_start + 1
    ):
        match_mask = match_masks.get(base, 0)
        diag_zero = ((match_mask & v_pos) + v_pos ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = diag_zero & v_pos
        edit_distance += bool(h_pos & high_bit) - bool(h_neg & high_bit)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = diag_zero & h_pos << 1 & full_mask
        best = min(best, (edit_distance, abs(end - expected_end), end))
    return best[2]
