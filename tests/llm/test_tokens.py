"""Test token counts against the reference `tokenizers` library."""

import os
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from strandloom.llm import queries, tokens
from strandloom.llm.tokens import TokenCounter, load_verified_vocabulary
from tests.llm.corpus import ALL_DOCS, generate_text
from tests.support import Row, assert_same_rows

EDGE_CASE_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    "\u180e",
    "'",
    "'s",
    "'ll",
    "the",
    "7",
    ".",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def by_library():
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
    )
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(load_verified_vocabulary(queries.TOKENIZER_FILE))


def test_token_counts_for_edge_case_documents(spark, corpus_dir, by_library):
    expected = (
        Row(
            doc_id=doc.doc_id,
            n_bytes=len((doc.text or "").encode()),
            n_tokens=n,
            over_limit=n > 1024,
        )
        for doc in ALL_DOCS
        for n in [by_library(doc.text)]
    )
    assert_same_rows(queries.token_counts(spark, corpus_dir), expected)


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=12
    ).map("".join)
)
def test_count_matches_reference_tokenizer_for_arbitrary_text(
    counter, by_library, text
):
    assert counter.count(text) == by_library(text)


def test_bpe_merge_runs_only_for_unverified_pre_tokens(counter, monkeypatch):
    merge_calls, original_merge = [], counter.merge
    monkeypatch.setattr(
        counter,
        "merge",
        lambda pre_token: merge_calls.append(pre_token) or original_merge(pre_token),
    )
    counter.count("Whole words need no merging, unlike karitomuna.")
    assert merge_calls == ["Whole", "Ġkaritomuna"]


def test_entry_unreachable_by_merges_is_excluded_from_whole_tokens(tmp_path):
    # Synthetic vocabulary: "b" and "c" merge first, after which no merge rule produces "abc".
    token_ids = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "bc", "ab", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(token_ids, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(str(tmp_path / "tiny.json"))
    vocabulary = load_verified_vocabulary("tiny.json", str(tmp_path))
    assert vocabulary.whole_tokens == token_ids.keys() - {"abc"}
    assert TokenCounter(vocabulary).count("abc") == 2


def test_cache_size_is_bounded(counter, by_library, monkeypatch):
    monkeypatch.setattr(tokens, "_MEMO_ENTRIES", 50)
    assert counter.count(generate_text("memo", 2000)) == by_library(
        generate_text("memo", 2000)
    )
    assert len(counter) <= 50


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_verified_vocabulary("word_bpe_49k.json")
