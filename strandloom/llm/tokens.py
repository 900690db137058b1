"""Exact token counts for byte-level BPE, skipping the merge step for pre-tokens known to encode as a single token."""

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf
from tokenizers import Tokenizer

from strandloom.llm.columns import text_or_empty

# A pre-token never spans a non-whitespace character followed by a space, so it is safe to split the text there.
_SPACE_AFTER_WORD = re.compile(r" (?<=\S )")
_MEMO_ENTRIES = 400_000
_MAX_CACHED_WORD_LENGTH = 64


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON `definition` and the vocabulary entries verified to encode as a single token."""

    definition: str
    whole_tokens: frozenset[str]


def load_verified_vocabulary(
    file_name: str, directory: str | None = None
) -> Vocabulary:
    """Load a tokenizer from `directory` (default `$TOKENIZER_DIR`) and check which entries encode as one token.

    Being in the vocabulary is not sufficient: the merge order may still split a string into several tokens.
    The file is only needed on the driver. Raises `ValueError` for anything other than plain byte-level BPE.
    """
    definition = Path(directory or os.environ["TOKENIZER_DIR"], file_name).read_text(
        encoding="utf-8"
    )
    if not _is_plain_byte_level(json.loads(definition)):
        raise ValueError(
            f"{file_name} is not a byte-level BPE tokenizer that leaves texts as they are."
        )
    tokenizer = Tokenizer.from_str(definition)
    entries = tokenizer.get_vocab(with_added_tokens=False)
    model = tokenizer.model
    return Vocabulary(
        definition,
        frozenset(entry for entry in entries if len(model.tokenize(entry)) == 1),
    )


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `n_tokens`, the encoded length of the full text without added tokens, truncation or padding.

    A special token that appears literally in the text counts as one token. Null or empty text has zero tokens. Rows
    of any length are counted independently and without a shuffle, so duplicate rows get the same count and an empty
    DataFrame yields an empty result. An existing `n_tokens` column is overwritten.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        (vocabulary.definition, vocabulary.whole_tokens)
    )

    @pandas_udf("long")
    def count_tokens_udf(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(Vocabulary(*broadcast_vocab.value))
        for texts in batches:
            yield texts.map(counter.count)

    return docs.withColumn("n_tokens", count_tokens_udf(text_or_empty()))


class TokenCounter(dict):
    """Per-task token counter. The dict itself is a bounded cache of token counts for space-prefixed words."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        tokenizer = Tokenizer.from_str(vocabulary.definition)
        added_tokens = sorted(
            (token.content for token in tokenizer.get_added_tokens_decoder().values()),
            key=len,
        )
        self._special = re.compile(
            "|".join(map(re.escape, reversed(added_tokens))) or "(?!)"
        )
        self._whole_tokens = vocabulary.whole_tokens
        self._pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self.merge = tokenizer.model.tokenize

    def count(self, text: str) -> int:
        """Return the number of tokens in `text`."""
        parts = self._special.split(text)
        n_tokens = len(parts) - 1
        for part in parts:
            first, *rest = _SPACE_AFTER_WORD.split(part)
            n_tokens += self._count_pre_tokens(first) + sum(map(self.__getitem__, rest))
        return n_tokens

    def _count_pre_tokens(self, segment: str) -> int:
        pre_tokens = self._pre_tokenize(segment)
        return sum(
            1 if pre_token in self._whole_tokens else len(self.merge(pre_token))
            for pre_token, _ in pre_tokens
        )

    def __missing__(self, word: str) -> int:
        n_tokens = self._count_pre_tokens(f" {word}")
        if len(self) >= _MEMO_ENTRIES:
            self.clear()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = n_tokens
        return n_tokens


def _is_plain_byte_level(definition: dict) -> bool:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        model.get("type") == "BPE"
        and not model.get("dropout")
        and definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in definition["added_tokens"]
        )
    )
