"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <input folder> <new output folder>

Each stage takes the session, the full output of the previous stage, and the input table directory. Every stage
except the last returns only the `documents` columns. See each stage's underlying operator for how it handles
nulls, empty and very long texts, ties, duplicate rows and empty tables.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, xxhash64

from strandloom.llm import language, mixing
from strandloom.llm.documents import COLUMNS, read_documents
from strandloom.llm.jaccard import JaccardJoin
from strandloom.llm.line_dedup import delete_repeated_runs
from strandloom.llm.packing import pack_documents, with_piece_text
from strandloom.llm.storage import coalesce_to_input_files
from strandloom.scaling.checkpoints import checkpoint
from strandloom.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently classified as one of the labelled languages, and set `lang` to the prediction.

    Texts with no letters are dropped. The result is empty if no document has a `lang` label to train on.
    """
    predictions_df = language.identify_language(docs, language.fit_dictionaries(docs))
    return _to_document_table(
        predictions_df.where("kept").withColumn("lang", col("lang_pred")), docs
    )


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove runs of lines that occur earlier in the corpus, and drop documents that become blank as a result."""
    deduped_df = delete_repeated_runs(docs)
    return _to_document_table(
        deduped_df.where((col("n_deleted_lines") == 0) | col("text").rlike(r"\S")), docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at 80% Jaccard similarity of 5-word shingles and keep one row per cluster, the smallest id."""
    return _to_document_table(
        JaccardJoin(docs, shingle_words=5, percent=80).without_near_duplicates(), docs
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. A document keeps its id and appears once per epoch that samples it."""
    return _to_document_table(mixing.apply_mix(mixing.plan_mix(docs)), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into pieces with their text and sequence position. Duplicates never share a sequence."""
    pieces_df = pack_documents(docs, cluster=coalesce("doc_id", xxhash64("text")))
    return coalesce_to_input_files(with_piece_text(pieces_df, docs), docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", delete_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, checkpointing each result as Parquet in the shared checkpoint directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = checkpoint(stage(spark, docs, sf_dir), as_table=True)
    return docs


def _to_document_table(df: DataFrame, docs: DataFrame) -> DataFrame:
    return coalesce_to_input_files(
        df.withColumn("n_chars", length("text").cast("long")).select(*COLUMNS), docs
    )


if __name__ == "__main__":
    tables, output = sys.argv[1:]
    run(build_session(), tables).write.parquet(output)
