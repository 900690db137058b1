"""Synthetic sentences containing PII or hard negatives, for training when no labelled data is available."""

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    format_string,
    greatest,
    lit,
    overlay,
    pmod,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from strandloom.llm.columns import typed_literal
from strandloom.llm.pii import iban_remainder

# Template placeholders. Each is replaced with a random character from its alphabet.
_ALPHABETS = {
    "#": string.digits,
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "%": string.digits + "abcdef",
    "&": string.digits + string.ascii_uppercase,
    "*": string.digits + string.ascii_letters,
}


class _ExampleFamily(NamedTuple):
    """Value templates for one PII `kind` (None for negatives), with the context that may precede and follow them."""

    kind: str | None
    formats: list[str]
    before: list[str] = [""]
    after: list[str] = [""]


_CARD_TEMPLATES = [
    "#" * 16,
    "#### #### #### ####",
    "####-####-####-####",
    "#### ###### #####",
]
_NUMBER_TEMPLATES = ["#" * length for length in (8, 9, 10, 11, 12, 13)]
_PHONE_TEMPLATES = [
    "(###) ###-####",
    "###-###-####",
    "###.###.####",
    "0# ## ## ## ##",
    "0## #######",
    "0#### ######",
]
_HASH_TEMPLATES = ["%" * 32, "%" * 40, "%" * 64]
_PASSWORD_TEMPLATES = [
    "*" * 8,
    "*" * 12,
    "*" * 32,
    "%" * 12,
    "%" * 18,
    "&" * 18,
    "&" * 40,
    "~" * 8 + "##",
    "^~~~~~#!",
    "~" * 9,
]
_REFERENCE_NUMBER_CUES = [
    "order ",
    "Order #",
    "invoice no. ",
    "tracking ",
    "ref ",
    "SKU ",
    "part no. ",
]
_PHONE_CUES = ["call ", "Phone: ", "Tel. ", "fax ", "mobile ", "Telefon ", "teléfono "]
_ACCOUNT_CUES = [
    "card ",
    "Visa ",
    "account no. ",
    "Account number: ",
    "Konto ",
    "compte ",
    "tarjeta ",
]
_EXAMPLE_FAMILIES = [
    _ExampleFamily("account", _CARD_TEMPLATES),
    _ExampleFamily("account", _CARD_TEMPLATES + _NUMBER_TEMPLATES, _ACCOUNT_CUES),
    _ExampleFamily("telephone", _PHONE_TEMPLATES),
    _ExampleFamily(
        "telephone",
        [*_PHONE_TEMPLATES, "###-####", "### ### ###", "#" * 10],
        _PHONE_CUES,
    ),
    _ExampleFamily("ssn", ["###-##-####"]),
    _ExampleFamily(
        "ssn",
        ["###-##-####", "### ## ####", "#" * 9],
        ["SSN ", "SSN: ", "social security number "],
    ),
    _ExampleFamily(
        "iban",
        [
            "DE00" + "#" * 18,
            "FR00" + " ####" * 5 + " ###",
            "GB00 ^^^^ #### #### #### ##",
        ],
        ["", "IBAN "],
    ),
    _ExampleFamily(
        "host",
        [
            ":".join(["%%%%"] * 8),
            "2001:db8::%%%%:%%",
            "fe80::%%%%:%%%:%%%%",
            ":".join(["%%"] * 6),
        ],
    ),
    _ExampleFamily(
        "mailbox",
        [
            "~~~~ at ~~~~~ dot com",
            "~.~~~~~ [at] ~~~~ [dot] org",
            "~~~##(at)~~~~~~.de",
            "~~[at]~~~.net",
        ],
    ),
    _ExampleFamily(
        "secret",
        [
            "AKIA" + "&" * 16,
            "AKIA" + "^" * 16,
            "ghp_" + "*" * 36,
            "sk-" + "*" * 32,
            "*" * 40,
        ],
    ),
    _ExampleFamily(
        "secret",
        _PASSWORD_TEMPLATES + _HASH_TEMPLATES,
        ["password=", "Password: ", "api_key=", "SECRET=", "pwd: "],
    ),
    _ExampleFamily(
        "secret",
        _PASSWORD_TEMPLATES + _HASH_TEMPLATES,
        ['token = "', '"password": "', 'key="'],
        ['"'],
    ),
    _ExampleFamily("secret", [*_HASH_TEMPLATES, "*" * 24], ["Bearer ", "token "]),
    _ExampleFamily(
        None,
        _CARD_TEMPLATES
        + _NUMBER_TEMPLATES
        + ["###-###-####", "###-##-####", "###-####"],
        _REFERENCE_NUMBER_CUES,
    ),
    _ExampleFamily(
        None,
        [*_NUMBER_TEMPLATES, "#" * 7, "#" * 22, "978-#-###-#####-#"],
        ["", "", "ISBN ", "timestamp "],
    ),
    _ExampleFamily(
        None,
        [
            "20##-0#-1#",
            "1#.0#.20##",
            "19##-20##",
            "20##-0#-2# 1#:3#:0#",
            "0#:4#:1#",
            "19## 19## 20##",
        ],
    ),
    _ExampleFamily(
        None,
        ["# ### ###", "##.###.###", "#.########", "######.##"],
        ["", "total "],
        ["", " EUR", " km", " kg"],
    ),
    _ExampleFamily(
        None,
        ["# # # # # # # #", "## # ### ## # ##", "##.#.#####.###", "3##.4##.5##.6##"],
        ["", "version "],
    ),
    _ExampleFamily(
        None,
        ["^^##" + "#" * 12, "^^##^^^^####", "^^## #### ####"],
        ["", *_REFERENCE_NUMBER_CUES],
    ),
    _ExampleFamily(
        None,
        [
            "look at ~~~~~.com",
            "~~~~~~ at www.~~~~~.org",
            "~~~ at ~~~~.~~~",
            "face::add",
            "a::b::c",
        ],
    ),
    _ExampleFamily(
        None,
        [*_HASH_TEMPLATES, "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%"],
        ["", "commit ", "md5 ", "checksum: ", "sha1="],
    ),
    _ExampleFamily(
        None,
        [
            "^" * 20,
            "^" * 26,
            "~~~~~-~~-~~~~~~-~~~~~~~",
            "/~~~/~~~~~/~~~~~~#/~~~~",
            "~~~~_~~~~~~~_~~~~~~~~~",
        ],
    ),
    _ExampleFamily(
        None,
        [
            "~~~^~~~~~^~~~~~^~~~~~~",
            "^^^^_^^^^^^^_^^^^^^^^^",
            "https://~~~~~.org/~~~~/~~~~~~-~~~~-####",
        ],
    ),
    _ExampleFamily(
        None,
        ["~" * 6, "~" * 10, "^~~~~~~~", "###.###", "~~~~~.~~~"],
        ["Note: ", "name=", 'class="', "size = "],
    ),
]
_PREFIX_TEMPLATES = [
    "",
    "~~~ ~~~~~ ",
    "^~~~ ~~ ~~~~~~~ ~~~ ~~~~ ~~~~~~ ~~ ",
    "~~~~.\n",
    "~~~~~, ",
    "~~~ | ",
]
_SUFFIX_TEMPLATES = ["", " ~~~ ~~~~~", " ~~~~~~~ ~~ ~~~~.", "\n^~~~", ". ^~~", ", ~~~~"]


def generate_synthetic_examples(
    spark: SparkSession, n_texts: int = 12_000, seed: int = 0
) -> DataFrame:
    """Generate `text` and `labels` rows for `fit_span_model`, each with one random value from a random family."""

    def random_index(n_choices: Column, *salts: Column) -> Column:
        return pmod(xxhash64(lit(seed), "id", *salts), n_choices).cast("int")

    def random_choice(choices: Column, salt: str) -> Column:
        return choices[random_index(size(choices), lit(salt))]

    def render_template(templates: Column, salt: str) -> Column:
        def fill_placeholder(placeholder: Column, i: Column) -> Column:
            alphabet = coalesce(
                typed_literal(_ALPHABETS, "map<string, string>")[placeholder],
                placeholder,
            )
            return substr(
                alphabet,
                random_index(greatest(F.length(alphabet), lit(1)), lit(salt), i) + 1,
                lit(1),
            )

        return array_join(
            transform(split(random_choice(templates, salt), ""), fill_placeholder), ""
        )

    families_schema = "array<struct<kind:string, formats:array<string>, before:array<string>, after:array<string>>>"
    families = typed_literal(
        [family._asdict() for family in _EXAMPLE_FAMILIES], families_schema
    )
    kind = col("family.kind")
    value = col("value")
    start = F.length("opening")
    valid_iban = overlay(value, format_string("%02d", 98 - iban_remainder(value)), 3)
    # Skip suffixes that start with punctuation for secrets, since it could be read as part of the password.
    suffixes = when(kind == "secret", lit(_SUFFIX_TEMPLATES[:4])).otherwise(
        lit(_SUFFIX_TEMPLATES)
    )
    label = struct(
        kind.alias("kind"), start.alias("start"), (start + F.length(value)).alias("end")
    )
    return (
        spark.range(n_texts)
        .withColumn("family", random_choice(families, "family"))
        .withColumn("value", render_template(col("family.formats"), "value"))
        .withColumn("value", when(kind == "iban", valid_iban).otherwise(value))
        .withColumn(
            "opening",
            concat(
                render_template(lit(_PREFIX_TEMPLATES), "opening"),
                random_choice(col("family.before"), "before"),
            ),
        )
        .withColumn(
            "closing",
            concat(
                random_choice(col("family.after"), "after"),
                render_template(suffixes, "closing"),
            ),
        )
        .select(
            concat("opening", value, "closing").alias("text"),
            when(kind.isNotNull(), array(label)).otherwise(array()).alias("labels"),
        )
    )
