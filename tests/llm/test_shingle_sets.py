"""Test that word hashing uses every byte and creates no per-word Python objects. The texts are synthetic."""

import random
import re

import pyarrow as pa
import xxhash

from strandloom.llm.shingle_sets import hash_shingles


def test_texts_share_hashes_only_for_common_words(monkeypatch):
    monkeypatch.delattr(xxhash, "xxh3_64_intdigest")
    rng = random.Random(0)
    fragments = [
        "a",
        "A",
        "\0",
        "é",
        "É",
        "abcdefgh",
        "12345678",
        "\x1c",
        "\xa0",
        " ",
        " ",
        "\t",
        "\n",
        "\x0b",
        "\r",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(300)]
    shingles = hash_shingles(pa.array(["skipped", *texts])[1:], 1)
    postings_by_word, postings_by_hash = {}, {}
    for text_index, text in enumerate(texts):
        for word in set(re.findall(rb"[^ \t-\r]+", text.encode().lower())):
            postings_by_word.setdefault(word, []).append(text_index)
    for text_index, hash_index in zip(shingles.text_numbers, shingles.hash_numbers):
        postings_by_hash.setdefault(hash_index, []).append(text_index)
    assert sorted(postings_by_hash.values()) == sorted(postings_by_word.values())


def test_blank_texts_have_no_shingles():
    for texts in ([""], [" ", "", "\n"]):
        assert len(hash_shingles(pa.array(texts), 4).hashes) == 0
