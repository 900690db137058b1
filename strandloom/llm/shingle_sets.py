"""Shingle sets for the distinct texts in a corpus, with shingles ordered by document frequency.

Exploding to one row per shingle would shuffle many times the corpus size. Instead, texts are hash-partitioned into
blocks. Each block counts its shingles locally and fetches their global counts as packed arrays.
"""

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    collect_set,
    lit,
    pmod,
    sha2,
    unhex,
    xxhash64,
    zeroifnull,
)

from strandloom.kernels.ragged import spans, text_bytes
from strandloom.llm.columns import text_or_empty
from strandloom.llm.totals import COUNT_MESSAGE_SCHEMA, Network, decode_totals
from strandloom.scaling.limits import Limit

# Target bytes of text per block. A Python worker holds one block's shingles in memory at a time.
BLOCK_BYTES = Limit("spark.strandloom.llm.blockBytes", 4 << 20)

_SHINGLE_SET_SCHEMA = "set_id bigint, digest binary, size bigint, prefix array<bigint>, shared array<bigint>"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = 0xFFFFFFFF
_BYTE_PREFIX_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


def text_digest() -> Column:
    """Return the SHA-256 digest of the text, the join key between a document and its shingle set."""
    return unhex(sha2(text_or_empty(), 256))


def build_shingle_sets(
    docs: DataFrame, n_bytes: int, shingle_words: int, threshold_percent: int
) -> DataFrame:
    """Return one row per distinct text in `docs`. `n_bytes` is the approximate total size of those texts.

    Each row has a `set_id`, the text's `digest` and the `size` of its shingle set. Any set that is at least
    `threshold_percent` similar must contain one of this set's rarest shingles (prefix filtering). `prefix` lists
    those that also occur in another text, rarest first. If `prefix` is non-empty, `shared` lists all shingles that
    also occur in another text. Shingles are 64-bit hashes.
    """
    n_blocks = max(
        n_bytes // BLOCK_BYTES.of(docs) + 1,
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    network = Network.between(n_blocks, docs)
    # Texts are deduplicated map-side before the shuffle, and both consumers of the blocks reuse that shuffle.
    blocks = (
        docs.select(text_or_empty().alias("text"))
        .groupBy(zeroifnull(pmod(xxhash64("text"), lit(n_blocks))).alias("block"))
        .agg(collect_set("text").alias("texts"))
    )

    def build_count_messages(block: pa.Table) -> pa.Table:
        hashes, _, hash_indices = hash_shingles(
            _sorted_block_texts(block), shingle_words
        )
        return network.parcels(
            block["block"][0].as_py(), hashes, np.bincount(hash_indices)
        )

    def build_block_sets(block: pa.Table, responses: pa.Table) -> pa.Table:
        return _build_ordered_sets(
            block["block"][0].as_py(),
            _sorted_block_texts(block),
            decode_totals(responses),
            shingle_words,
            threshold_percent,
        )

    # Grouping by block needs no extra shuffle, and passes a worker one block at a time rather than a batch of blocks.
    responses = network.answers(
        blocks.groupBy("block").applyInArrow(build_count_messages, COUNT_MESSAGE_SCHEMA)
    )
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("sender"))
        .applyInArrow(build_block_sets, _SHINGLE_SET_SCHEMA)
    )


class Shingles(NamedTuple):
    """Sorted distinct shingle `hashes` and the (text index, hash index) membership pairs, sorted by text."""

    hashes: np.ndarray
    text_numbers: np.ndarray
    hash_numbers: np.ndarray


def hash_shingles(texts: pa.Array, shingle_words: int) -> Shingles:
    """Hash the word shingles of `texts` after ASCII lowercasing.

    A text with at least one word but fewer than `shingle_words` yields a single shingle.
    """
    text_indices, word_hashes = _hash_words(texts)
    # Release the memory used by the lowercased texts, which Arrow's pool would otherwise keep from NumPy.
    pa.default_memory_pool().release_unused()
    n_words = np.bincount(text_indices, minlength=len(texts))
    words_remaining = np.cumsum(n_words)[text_indices] - np.arange(len(word_hashes))
    shingles = np.zeros_like(word_hashes)
    for offset in range(shingle_words):
        shingles ^= np.roll(word_hashes, -offset) * (words_remaining > offset)
        shingles *= _HASH_MULTIPLIER
        shingles ^= shingles >> 29
    is_shingle_start = (words_remaining >= shingle_words) | (
        words_remaining == n_words[text_indices]
    )
    hashes, hash_indices = np.unique(shingles[is_shingle_start], return_inverse=True)
    packed_pairs = np.sort(text_indices[is_shingle_start] << 32 | hash_indices)
    packed_pairs = packed_pairs[np.diff(packed_pairs, prepend=-1) != 0]
    return Shingles(hashes, packed_pairs >> 32, packed_pairs & _LOW_32_BITS_MASK)


def _sorted_block_texts(block: pa.Table) -> pa.Array:
    return block["texts"][0].values.sort()


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and the hash of each word."""
    data, offsets = text_bytes(pc.ascii_lower(texts))
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    # For each byte boundary, whether the bytes on both sides belong to the same word.
    same_word = np.zeros(len(data) + 1, bool)
    same_word[1:-1] = in_word[:-1] & in_word[1:]
    same_word[offsets] = False
    starts = np.flatnonzero(in_word > same_word[:-1])
    ends = np.flatnonzero(in_word > same_word[1:]) + 1
    uint64_view = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )

    def hash_chunks(positions: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
        return _splitmix64_finalize(
            _splitmix64_finalize(
                uint64_view[positions]
                & _BYTE_PREFIX_MASKS.take(n_remaining, mode="clip")
            )
            + n_remaining.view(np.uint64)
        )

    # A word's hash is the sum of its 8-byte chunk hashes, each mixed with the chunk's distance from the word's end.
    hashes = hash_chunks(starts, ends - starts)
    long_words = np.flatnonzero(ends - starts > 8)
    n_extra_chunks = (ends[long_words] - starts[long_words] - 1) // 8
    word_indices = np.repeat(long_words, n_extra_chunks)
    chunk_starts = starts[word_indices] + 8 * spans(
        np.ones_like(long_words), n_extra_chunks
    )
    np.add.at(
        hashes,
        word_indices,
        hash_chunks(chunk_starts, ends[word_indices] - chunk_starts),
    )
    return (
        np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))),
        hashes,
    )


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to `values` in place and return them."""
    for shift, factor in [(30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)]:
        values ^= values >> shift
        values *= np.uint64(factor)
    values ^= values >> 31
    return values


def _build_ordered_sets(
    block_id: int,
    texts: pa.Array,
    doc_freqs: np.ndarray,
    shingle_words: int,
    threshold_percent: int,
) -> pa.Table:
    hashes, text_indices, hash_indices = hash_shingles(texts, shingle_words)
    sizes = np.bincount(text_indices, minlength=len(texts))
    is_shared = doc_freqs[hash_indices] > 1
    n_shared = np.bincount(text_indices[is_shared], minlength=len(texts))
    min_overlap = np.maximum(-(-sizes * threshold_percent // 100), 1)
    n_prefix = np.maximum(n_shared - min_overlap + 1, 0)
    n_shared *= n_prefix > 0

    output_mask = is_shared & (n_prefix > 0)[text_indices]
    text_indices = text_indices[output_mask]
    hash_indices = hash_indices[output_mask]
    shared = hashes[
        hash_indices[np.lexsort((doc_freqs[hash_indices], text_indices))]
    ].view(np.int64)
    in_prefix = (
        np.arange(len(shared))
        < (np.cumsum(n_shared) - n_shared + n_prefix)[text_indices]
    )

    def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(lengths)).astype(np.int32), values
        )

    return pa.table(
        {
            "set_id": (block_id << 32) + np.arange(len(texts)),
            "digest": [hashlib.sha256(text.as_buffer()).digest() for text in texts],
            "size": sizes,
            "prefix": to_list_array(shared[in_prefix], n_prefix),
            "shared": to_list_array(shared, n_shared),
        }
    )
