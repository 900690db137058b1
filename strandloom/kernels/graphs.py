"""In-memory graph algorithms for shards that Spark has already reduced to a bounded number of edges."""

import heapq
from collections import defaultdict
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def label_components(edges: pa.Table) -> dict[str, Any]:
    """Label each node of the edge list (`a`, `b`) with the smallest node in its connected component."""
    nodes, a, b = _index_nodes(edges)
    root = np.arange(len(nodes))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root[root], root):
            root = root[root]
        is_unmerged = root[a] != root[b]
        a, b = root[a[is_unmerged]], root[b[is_unmerged]]
    return {"node": nodes, "component": nodes.take(root)}


def merge_by_average(edges: pa.Table, min_similarity: int) -> dict[str, Any]:
    """Run average-linkage clustering, merging the most similar pair while its mean is at least `min_similarity`.

    Each edge holds the total `similarity` between clusters `a` and `b`, which have `size_a` and `size_b` items.
    Ties are broken by the smallest pair of names, and a merged cluster keeps the smaller name.
    """
    nodes, a, b = _index_nodes(edges)
    size = dict(
        zip(
            [*a.tolist(), *b.tolist()],
            edges["size_a"].to_pylist() + edges["size_b"].to_pylist(),
        )
    )
    similarity: dict[int, dict[int, int]] = defaultdict(dict)
    queue: list[tuple[int, int, int]] = []

    def priority(x: int, y: int) -> tuple[int, int, int]:
        # With 128 fractional bits, distinct means never round to the same fixed-point value.
        return -((similarity[x][y] << 128) // (size[x] * size[y])), min(x, y), max(x, y)

    def upsert_edge(x: int, y: int, total: int) -> None:
        similarity[x][y] = similarity[y][x] = total
        if total >= min_similarity * size[x] * size[y]:
            heapq.heappush(queue, priority(x, y))

    for edge in zip(a.tolist(), b.tolist(), edges["similarity"].to_pylist()):
        upsert_edge(*edge)
    root = list(range(len(nodes)))
    while queue:
        _, target, source = entry = heapq.heappop(queue)
        if (
            root[target] != target
            or root[source] != source
            or entry != priority(target, source)
        ):
            continue
        root[source] = target
        size[target] += size[source]
        for neighbor in similarity[target].keys() | similarity[source].keys():
            if root[neighbor] == neighbor != target:
                upsert_edge(
                    target,
                    neighbor,
                    similarity[target].get(neighbor, 0)
                    + similarity[source].get(neighbor, 0),
                )
    for node, parent in enumerate(root):
        root[node] = root[parent]
    return {"node": nodes, "component": nodes.take(root)}


def _index_nodes(edges: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the sorted distinct node names and both endpoints of each edge as indices into them."""
    nodes = pa.chunked_array(edges["a"].chunks + edges["b"].chunks).unique().sort()
    return (
        nodes,
        pc.index_in(edges["a"], nodes).to_numpy(),
        pc.index_in(edges["b"], nodes).to_numpy(),
    )
