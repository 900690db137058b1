"""Best-fit packing of documents into training sequences, with duplicate separation and per-source limits."""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Hashable, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    struct,
    when,
    xxhash64,
)

from strandloom.llm.columns import WORD_PATTERN, count_words, text_or_empty
from strandloom.llm.documents import left_join_lookup
from strandloom.llm.jaccard import JaccardJoin
from strandloom.llm.shingle_sets import text_digest
from strandloom.llm.storage import materialize_with_aggregate
from strandloom.scaling.skew import spread


@dataclass(frozen=True)
class PackingConfig:
    """Packing limits: a bin holds up to `capacity` tokens, `max_per_source` chunks per source and one per cluster.

    Chunks are packed in pools of about `pool_size`, which bounds task memory and the cost of each bin search.
    """

    capacity: int = 2048
    max_per_source: int = 4
    pool_size: int = 4096

    def __post_init__(self) -> None:
        if min(self.capacity, self.max_per_source, self.pool_size) < 1:
            raise ValueError(
                "The capacity, max_per_source and pool_size must be at least 1."
            )


def pack_documents(
    docs: DataFrame,
    rules: PackingConfig = PackingConfig(),
    size: Column | None = None,
    cluster: Column | None = None,
) -> DataFrame:
    """Pack documents into bins and return one row per document chunk, with its bin assignment.

    `size` is a document's token count and defaults to its word count. `cluster` is a key shared by duplicates. By
    default it groups exact and near duplicates: connected components of texts that share at least 85% of their
    4-word shingles.

    Only documents longer than a bin are split, into full-size chunks plus a remainder. Chunks are hash-partitioned
    into pools, which spreads out a hot source or cluster, and each pool is packed longest first by `pack_best_fit`.

    The output columns are `doc_id`, `text_hash`, `source`, `cluster_id`, `copy` (a 0-based index over duplicate
    rows), the chunk's `start` and `n_tokens` within the document, `bin_id` and `bin_offset`. Other columns are
    dropped.

    A null source or id is treated as a regular value, but a null cluster never conflicts. A document with no tokens,
    such as a null or empty text, yields one row with a null bin. Ties on chunk length are broken by cluster and id,
    so the result is deterministic. Empty input returns an empty DataFrame.
    """
    size = count_words(text_or_empty()) if size is None else size
    doc_metadata = docs.select(
        "doc_id",
        xxhash64("text").alias("text_hash"),
        "source",
        (
            when(col("text").isNotNull(), text_digest()) if cluster is None else cluster
        ).alias("cluster"),
        greatest(size.cast("long"), lit(0)).alias("size"),
    )
    if cluster is None:
        clusters = JaccardJoin(docs, shingle_words=4, percent=85).families()
        doc_metadata = left_join_lookup(
            doc_metadata,
            clusters.withColumnRenamed("family", "cluster"),
            digest=col("cluster"),
        )
    doc_metadata = doc_metadata.selectExpr(
        "* EXCEPT (cluster)",
        "if(cluster IS NULL, NULL, xxhash64(cluster)) AS cluster_id",
    )
    copy_counts = doc_metadata.groupBy(*doc_metadata.columns).agg(
        count("*").alias("copies")
    )
    copy_counts, n_chunks = materialize_with_aggregate(
        copy_counts, f"sum(copies * ceil(greatest(size, 1) / {rules.capacity}))"
    )
    n_pools = (n_chunks or 0) // rules.pool_size + 1

    key_columns = ["cluster_id", "doc_id", "text_hash", "source", "copy", "start"]
    # Explode duplicate rows in batches, because the number of copies of a row is unbounded.
    chunks = (
        copy_counts.selectExpr(
            "*", f"explode(sequence(0, copies - 1, {rules.pool_size})) AS batch"
        )
        .transform(spread, "cluster_id", "doc_id", "batch")
        .selectExpr(
            "*",
            f"explode(sequence(batch, least(batch + {rules.pool_size}, copies) - 1)) AS copy",
        )
        .selectExpr(
            "*",
            f"explode(sequence(0, greatest(size - 1, 0), {rules.capacity})) AS start",
        )
        .withColumn("n_tokens", expr(f"least(size - start, {rules.capacity})"))
        .select(
            "doc_id", "text_hash", "source", "cluster_id", "copy", "start", "n_tokens"
        )
    )
    schema = chunks.withColumns(
        dict.fromkeys(["bin_id", "bin_offset"], lit(None).cast("long"))
    ).schema.toNullable()

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(
            [("n_tokens", "descending"), *((name, "ascending") for name in key_columns)]
        )
        non_empty = pool.filter(pool["n_tokens"].to_numpy() > 0)
        placements = pack_best_fit(
            *(
                non_empty[name].to_pylist()
                for name in ("n_tokens", "source", "cluster_id")
            ),
            rules,
        )
        base_id = pool["pool"][0].as_py() << 32
        null_padding = [None] * (len(pool) - len(non_empty))
        pool = pool.append_column(
            "bin_id",
            pa.array(
                [base_id + bin_index for bin_index, _ in placements] + null_padding,
                "int64",
            ),
        )
        pool = pool.append_column(
            "bin_offset",
            pa.array([offset for _, offset in placements] + null_padding, "int64"),
        )
        return pool.drop_columns("pool")

    pooled_chunks = chunks.withColumn(
        "pool", pmod(xxhash64(*key_columns), lit(n_pools))
    )
    return spread(pooled_chunks, "pool").groupBy("pool").applyInArrow(pack_pool, schema)


def with_piece_text(
    chunks: DataFrame, docs: DataFrame, rules: PackingConfig = PackingConfig()
) -> DataFrame:
    """Add a `text` column to the chunks that `pack_documents` produced from `docs` using word counts.

    Chunks with no words get null. Concatenating a document's chunks reproduces its text without trailing whitespace.
    """
    text_chunks = regexp_extract_all(
        "text", lit(rf"\G(?:\s*+{WORD_PATTERN}+){{1,{rules.capacity}}}+"), 0
    )
    join_key = struct("doc_id", "text_hash", "start").alias("piece")
    texts = (
        docs.select("doc_id", "text", xxhash64("text").alias("text_hash"))
        .select("doc_id", "text_hash", posexplode(text_chunks).alias("number", "text"))
        .withColumn("start", col("number").cast("long") * rules.capacity)
        .select(join_key, "text")
    )
    return (
        chunks.select("*", join_key)
        .join(texts.dropDuplicates(["piece"]), "piece", "left")
        .drop("piece")
    )


@dataclass
class _Bin:
    # Bitmaps of the sources that have reached their quota in this bin, and of the clusters it contains.
    sources: int = 0
    clusters: int = 0
    per_source: Counter = field(default_factory=Counter)


def pack_best_fit(
    sizes: Sequence[int],
    sources: Sequence[Hashable],
    clusters: Sequence[Hashable],
    rules: PackingConfig,
) -> list[tuple[int, int]]:
    """Assign each chunk, in order, to the fullest eligible bin and return its bin index and offset.

    Bins are sorted by free space. The search starts at the first bin with enough space and skips bins whose bitmaps
    show a source or cluster conflict. Ties go to the oldest bin.
    """
    source_bits = {source: 1 << i for i, source in enumerate(dict.fromkeys(sources))}
    repeated_clusters = (
        cluster
        for cluster, n in Counter(clusters).items()
        if n > 1 and cluster is not None
    )
    cluster_bits = {cluster: 1 << i for i, cluster in enumerate(repeated_clusters)}
    bins: list[_Bin] = []
    open_bins: list[tuple[int, int]] = []
    placements = []
    for size, source, cluster in zip(sizes, sources, clusters, strict=True):
        source_bit = source_bits[source]
        cluster_bit = cluster_bits.get(cluster, 0)
        for position in range(bisect_left(open_bins, (size, 0)), len(open_bins)):
            free_space, bin_index = open_bins[position]
            if not (
                bins[bin_index].sources & source_bit
                or bins[bin_index].clusters & cluster_bit
            ):
                del open_bins[position]
                break
        else:
            free_space, bin_index = rules.capacity, len(bins)
            bins.append(_Bin())
        target_bin = bins[bin_index]
        target_bin.clusters |= cluster_bit
        target_bin.per_source[source] += 1
        if target_bin.per_source[source] == rules.max_per_source:
            target_bin.sources |= source_bit
        if free_space > size:
            insort(open_bins, (free_space - size, bin_index))
        placements.append((bin_index, rules.capacity - free_space))
    return placements
