"""Compression-based language identification: predict the language whose dictionary compresses a text best."""

from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    crc32,
    desc,
    explode,
    get,
    greatest,
    lit,
    octet_length,
    pandas_udf,
    pmod,
    row_number,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from strandloom.llm.columns import (
    bind_once,
    typed_literal,
    normalized_words,
    normalize_letters,
    text_or_empty,
)
from strandloom.llm.documents import unique_column_name, with_struct_fields

UNDETERMINED = "und"
_LETTER_PATTERN = r"\p{L}"
_COMPRESSION_LEVEL = 5
# In longer chunks, back-references to the text itself would outweigh the effect of any dictionary.
_CHUNK_BYTES = 1024
# Without compressible padding, very short texts are stored uncompressed and have the same size for every language.
_PADDING = b" " * 48


def is_held_out() -> Column:
    """Return whether a document is in the deterministic 20% holdout set. False if `doc_id` is null."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def fit_dictionaries(
    labelled: DataFrame,
    docs_per_language: int = 1000,
    dictionary_bytes: int = 1 << 17,
    max_languages: int = 500,
) -> dict[str, bytes]:
    """Build a raw-content dictionary per `lang` from `dictionary_bytes` of its top words, most frequent last.

    At most `docs_per_language` distinct texts per language are sampled by hash from the whole table. Rows with a
    null `lang` or no letters are ignored, so the result may be empty. Raises `ValueError` if there are more than
    `max_languages` languages, since the dictionaries are broadcast.
    """
    valid_docs = labelled.select("doc_id", "lang", "text").where(
        col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN)
    )
    doc_counts = dict(
        valid_docs.groupBy("lang").count().limit(max_languages + 1).collect()
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"The documents have more than {max_languages} values of lang."
        )
    sample_bucket = pmod(
        xxhash64("doc_id", "text"),
        typed_literal(doc_counts, "map<string, bigint>")[col("lang")],
    )
    lang_window = Window.partitionBy("lang")
    top_words = (
        valid_docs.where(sample_bucket < docs_per_language)
        .select("lang", "text")
        .distinct()
        .withColumn("place", row_number().over(lang_window.orderBy(xxhash64("text"))))
        .where(col("place") <= docs_per_language)
        .select(
            "lang", explode(array_distinct(normalized_words(col("text")))).alias("word")
        )
        .where(octet_length("word") <= _CHUNK_BYTES)
        .groupBy("lang", "word")
        .count()
        .withColumn(
            "bytes",
            F.sum(octet_length("word") + 1).over(
                lang_window.orderBy(desc("count"), F.hash("word"))
            ),
        )
        .where(col("bytes") < dictionary_bytes)
    )
    rarest_first = sort_array(collect_list(struct("bytes", "word")), asc=False)["word"]
    contents = top_words.groupBy("lang").agg(array_join(rarest_first, " ")).collect()
    return {lang: f" {content} ".encode() for lang, content in sorted(contents)}


def identify_language(
    docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Add `lang_pred`, `score` and `kept`, computed from the full text and no other column.

    `lang_pred` is the language whose dictionary compresses the text's letters best, with ties broken
    alphabetically. `score` is the fraction of bytes saved relative to the runner-up, or relative to no dictionary
    if there is only one language. `kept` is false if that margin is below `min_margin`, as it is for unknown
    languages and evenly mixed texts.

    Texts that are null or have no letters get `und` with score 0 and are not kept, as do all texts if
    `dictionaries` is empty. Long texts are compressed in chunks, so the margin does not shrink with length. Rows
    are scored independently: duplicate rows get the same result, and empty input gives empty output. Output
    columns overwrite existing columns of the same name.
    """
    languages = sorted(dictionaries)
    padded_dictionaries = [dictionaries[lang] for lang in languages] + [b""] * (
        2 - len(languages)
    )
    broadcast_dictionaries = docs.sparkSession.sparkContext.broadcast(
        padded_dictionaries
    )

    @pandas_udf("array<bigint>")
    def compressed_sizes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        compressors = [
            _build_compressor(content) for content in broadcast_dictionaries.value
        ]
        for texts in batches:
            yield texts.map(lambda text: _compressed_sizes(text, compressors))

    sizes_col = unique_column_name(docs, "_sizes")
    sizes = col(sizes_col)
    lang_sizes = F.slice(sizes, 1, len(languages))
    best_lang = get(
        typed_literal(languages, "array<string>"),
        array_position(lang_sizes, array_min(lang_sizes)) - 1,
    )
    margin = bind_once(
        sort_array(sizes)[1],
        lambda runner_up: try_divide(runner_up - array_min(lang_sizes), runner_up),
    )
    is_classifiable = text_or_empty().rlike(_LETTER_PATTERN) & lit(bool(languages))
    score = when(is_classifiable, greatest(margin, lit(0.0))).otherwise(0.0)
    result = struct(
        when(is_classifiable, best_lang).otherwise(UNDETERMINED).alias("lang_pred"),
        score.alias("score"),
        (is_classifiable & (score >= min_margin)).alias("kept"),
    )
    # Mark the UDF nondeterministic so that a filter on the results does not make Spark compress every text twice.
    sizes_udf = compressed_sizes.asNondeterministic()
    return with_struct_fields(
        docs.withColumn(
            sizes_col, sizes_udf(normalize_letters(text_or_empty()).cast("binary"))
        ),
        result,
    ).drop(sizes_col)


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        content.rjust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(level=_COMPRESSION_LEVEL)
    return zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL,
        dict_data=dictionary,
        write_content_size=False,
        write_dict_id=False,
    )


def _compressed_sizes(
    text: bytes, compressors: list[zstandard.ZstdCompressor]
) -> list[int]:
    chunks = [
        b" " + text[start : start + _CHUNK_BYTES] + _PADDING
        for start in range(0, len(text), _CHUNK_BYTES)
    ]
    return [
        sum(map(len, map(compressor.compress, chunks))) for compressor in compressors
    ]
