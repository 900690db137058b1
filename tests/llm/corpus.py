"""Small test corpora. All text and both languages are synthetic."""

import random
import re
from itertools import accumulate

import pyarrow as pa

from tests.support import Row

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
_SYLLABLES = {
    "ka": "ka ri to mu na shi ro ke sa mi no ya".split(),
    "vo": "vol brä zek dun pfe lor gus öx wem".split(),
}


def _build_vocabulary(lang):
    rng = random.Random(lang)
    return list(
        dict.fromkeys(
            "".join(rng.choices(_SYLLABLES[lang], k=1 + n // 20 % 4))
            for n in range(3000)
        )
    )


VOCABULARIES = {lang: _build_vocabulary(lang) for lang in _SYLLABLES}
_CUM_WEIGHTS = {
    lang: list(accumulate(1 / (n + 2) for n in range(len(vocab))))
    for lang, vocab in VOCABULARIES.items()
}


def generate_text(seed, n_words=120, lang="ka"):
    """Generate seeded random text with ten words per sentence and three sentences per line."""
    words = random.Random(seed).choices(
        VOCABULARIES[lang], cum_weights=_CUM_WEIGHTS[lang], k=n_words
    )
    sentences = [
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, n_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def make_document(doc_id, text, lang="ka", source="web"):
    return Row(
        doc_id=doc_id,
        text=text,
        lang=lang,
        source=source,
        n_chars=text and len(text) or None,
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def to_arrow_table(rows):
    return pa.Table.from_pylist(list(rows), SCHEMA)


def to_dataframe(spark, rows):
    return spark.createDataFrame(to_arrow_table(rows)).repartition(3)


def texts_to_dataframe(spark, texts):
    return to_dataframe(
        spark, (make_document(doc_id, text) for doc_id, text in enumerate(texts))
    )


CLEAN_DOCS = [
    make_document(
        n,
        generate_text(n, 60 + 7 * n, lang),
        lang,
        ["web", "web", "books", "Émigré", "news"][n % 5],
    )
    for n, lang in enumerate(["ka", "vo"] * 30)
]
EDGE_CASE_DOCS = [
    make_document(100, None),
    make_document(101, ""),
    make_document(102, " \t\n\x0b\x0c\r "),
    make_document(103, "12 345 !?"),
    make_document(104, "Ka"),
    make_document(105, "ka\n"),
    make_document(
        106, "\U0001f600 ka\u00a0ri \u2003to\x1cmu İ É\r\n\r\nna <|endoftext|>"
    ),
    make_document(107, generate_text("long", 40_000)),
    make_document(108, generate_text("no lang"), lang=None),
    make_document(109, generate_text("no source"), source=None),
    make_document(None, generate_text("no id")),
    make_document(None, generate_text("no id either")),
    make_document(None, None, None, None),
    *[make_document(110, generate_text("repeated row"))] * 3,
    make_document(111, generate_text("one text of an id")),
    make_document(111, generate_text("another text of that id")),
    make_document(112, CLEAN_DOCS[4].text, source="news"),
    make_document(113, CLEAN_DOCS[20].text + " Kato."),
    make_document(-(2**63), generate_text("least id")),
    make_document(2**63 - 1, generate_text("greatest id")),
]
ALL_DOCS = CLEAN_DOCS + EDGE_CASE_DOCS
