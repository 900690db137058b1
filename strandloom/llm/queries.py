"""Jobs that run the corpus operators on the `documents` table in a data directory, with production settings.

The `sql` directory holds DuckDB reference queries over the same table that define the expected output of some jobs.
"""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    length,
    octet_length,
    sha2,
    size,
    transform,
)

from strandloom.llm import (
    language,
    line_dedup,
    mixing,
    packing,
    pii,
    quality,
    sharding,
    tokens,
)
from strandloom.llm.columns import text_or_empty
from strandloom.llm.documents import read_documents
from strandloom.llm.fingerprints import fingerprint_to_hex, with_fingerprint
from strandloom.llm.jaccard import JaccardJoin
from strandloom.llm.pii_examples import generate_synthetic_examples
from strandloom.llm.storage import compact_partitions, coalesce_to_input_files

TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
N_SHARDS = 256
_DOCUMENT_COLUMNS = ("text", "lang", "source", "n_chars")


def load_reference_sql(name: str) -> str:
    """Return the contents of `sql/<name>.sql`."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text()


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document against language references fitted on the corpus, and flag those suitable for training."""
    docs = read_documents(spark, data_dir)
    return compact_partitions(
        quality.evaluate_quality(docs, quality.fit_references(docs)).drop(
            *_DOCUMENT_COLUMNS
        )
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 20% marked `held_out` are excluded from training, for evaluation."""
    docs = read_documents(spark, data_dir).withColumn(
        "held_out", language.is_held_out()
    )
    dictionaries = language.fit_dictionaries(docs.where("NOT held_out"))
    return compact_partitions(
        language.identify_language(docs, dictionaries).drop(*_DOCUMENT_COLUMNS)
    )


def shard_placement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each document to one of 256 shards, such that adding shards reassigns few documents.

    If `output_dir` is set, the shards are also written there. It must be a new directory.
    """
    slot_table = sharding.build_slot_table(sharding.shard_names(N_SHARDS))
    sharded_docs = sharding.assign_shards(read_documents(spark, data_dir), slot_table)
    if output_dir:
        sharding.write_shards(sharded_docs, output_dir)
    return compact_partitions(sharded_docs.drop("text"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document, with counts and a digest that cover only the rule-based matches."""
    docs_with_spans = pii.detect_pii(
        read_documents(spark, data_dir),
        pii.fit_span_model(generate_synthetic_examples(spark)),
    )

    def filter_spans(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    def serialize_spans(kinds: tuple[str, ...]) -> Column:
        spans = concat(*map(filter_spans, kinds))
        return concat_ws(
            ",",
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
        )

    counts = (
        size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
        for kind in pii.RULE_KINDS
    )
    digest = sha2(serialize_spans(pii.RULE_KINDS), 256).alias("base_sha256")
    return compact_partitions(
        docs_with_spans.select(
            "doc_id", *counts, digest, serialize_spans(pii.KINDS).alias("spans")
        )
    )


def redacted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents with each PII span replaced by a placeholder for its kind."""
    docs_with_spans = pii.detect_pii(
        read_documents(spark, data_dir),
        pii.fit_span_model(generate_synthetic_examples(spark)),
    )
    return (
        pii.redact(docs_with_spans)
        .withColumn("n_chars", length("text").cast("long"))
        .drop("spans")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix of 150% of the corpus, with source weights 5, 2, 1."""
    mix_plan = mixing.plan_mix(read_documents(spark, data_dir))
    return compact_partitions(
        mix_plan.select("doc_id", "size", "source_size", "target", "taken", "source")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of documents that share at least 85% of their 4-word shingles."""
    similarity_join = JaccardJoin(
        read_documents(spark, data_dir), shingle_words=4, percent=85
    )
    return compact_partitions(
        similarity_join.with_components().drop(*_DOCUMENT_COLUMNS)
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 2,048-word sequences, each with no duplicates and a cap on chunks per source."""
    return compact_partitions(packing.pack_documents(read_documents(spark, data_dir)))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each text the runs of lines that already occur earlier in the corpus."""
    docs = read_documents(spark, data_dir)
    deduplicated_docs = coalesce_to_input_files(
        line_dedup.delete_repeated_runs(docs), docs
    )
    return deduplicated_docs.selectExpr(
        "doc_id",
        "text",
        "n_deleted_lines",
        "bigint(size(deleted_runs)) AS n_deleted_runs",
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 128-byte fingerprint for each document, for estimating pairwise similarity."""
    fingerprinted_docs = with_fingerprint(read_documents(spark, data_dir))
    return compact_partitions(
        fingerprinted_docs.select(
            "doc_id", fingerprint_to_hex(col("fingerprint")).alias("fingerprint")
        )
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed a 1,024-token context window."""
    docs_with_counts = tokens.count_tokens(
        read_documents(spark, data_dir), tokens.load_verified_vocabulary(TOKENIZER_FILE)
    )
    n_bytes = octet_length(text_or_empty()).cast("long").alias("n_bytes")
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return compact_partitions(
        docs_with_counts.select("doc_id", n_bytes, "n_tokens", over_limit)
    )
