"""Synthetic labeled sentences for training when no annotated corpus is available.

All values are random. In a format string, ``#`` is a digit, ``%`` a hexadecimal digit, ``~`` a
lowercase letter, ``^`` an uppercase letter or digit, and ``*`` any letter or digit.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    get,
    length,
    lit,
    regexp_extract,
    size,
    struct,
    transform,
    try_element_at,
)

from foldwise.functions.numeric import hash_bucket
from foldwise.llm.expressions import typed_literal, extract_matches

_DIGITS = "0123456789"
_LETTERS = "abcdefghijklmnopqrstuvwxyz"
_ALPHABETS = {
    "#": _DIGITS,
    "%": _DIGITS + _LETTERS[:6],
    "~": _LETTERS,
    "^": _DIGITS + _LETTERS.upper(),
    "*": _DIGITS + _LETTERS + _LETTERS.upper(),
}

_TEXT_PREFIXES = [
    "",
    "~~~~~ ",
    "~~~, ",
    "~~~~ ~~ ",
    "~~~~.\n",
    "~~~~: ",
    "~~~!! ",
    "~~ | ",
]
_TEXT_SUFFIXES = [
    "",
    ".",
    " ~~~~ ~~",
    ", ~~~",
    ".\n~~~",
    "\n~~~~",
    ". ~~~",
    " ~~ ~~~~~",
    "; ~~",
]

_CARD_FORMATS = [
    "#" * 16,
    "#### #### #### ####",
    "####-####-####-####",
    "3### ###### #####",
]
_DIGEST_FORMATS = ["%" * 18, "%" * 32, "%" * 40, "%" * 64]
_ENCODED_KEY_FORMATS = [
    ".".join(["eyJ" + "*" * 33, "*" * 180, "*" * 20 + "-" + "*" * 22]),
    "*" * 30 + "+" + "*" * 25 + "/" + "*" * 31,
]

_NUMERIC_PREFIXES = ["~~~ ", "~~ 20## ", "~~~ #.#.##.### "]
_NUMERIC_SUFFIXES = [" ~~~", " ## ~~~", " 1##.#.##.# ~~", " 1#/2# ~~"]


class _ExampleSpec(NamedTuple):
    """A PII type (``None`` for a hard negative) with its value formats, prefixes and suffixes."""

    kind: str | None
    leads: list[str]
    formats: list[str]
    endings: list[str] = _TEXT_SUFFIXES


_EXAMPLE_SPECS = [
    _ExampleSpec(
        "email",
        [*_TEXT_PREFIXES, "contact ", "write to ", "email: "],
        [
            "~~~~ [at] ~~~~~ [dot] com",
            "~~~.~~~~(at)~~~~.org",
            "~~~~## at ~~~~~ dot net",
        ],
    ),
    _ExampleSpec(
        "ip",
        [*_TEXT_PREFIXES, "host ", "client IP "],
        [":".join(["%%%%"] * 8), "2001:%%%::%%%%:%%"],
    ),
    _ExampleSpec(
        "card",
        [*_TEXT_PREFIXES, "card number ", "Visa ", "paid by card: "],
        _CARD_FORMATS,
    ),
    _ExampleSpec("card", _TEXT_PREFIXES, _CARD_FORMATS[:1]),
    _ExampleSpec("card", _NUMERIC_PREFIXES, _CARD_FORMATS[:1], _NUMERIC_SUFFIXES),
    _ExampleSpec(
        "phone",
        _NUMERIC_PREFIXES,
        ["+# (###) ###-####", "(###) ###-####"],
        _NUMERIC_SUFFIXES,
    ),
    _ExampleSpec(
        "phone",
        [*_TEXT_PREFIXES, "call ", "Tel. ", "phone: "],
        [
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "0# ## ## ## ##",
            "0## #### ####",
        ],
    ),
    _ExampleSpec(
        "phone", _TEXT_PREFIXES, ["+# (###) ###-####", "+## ## #######", "+## ### ####"]
    ),
    _ExampleSpec(
        "phone",
        ["call me on ", "phone: ", "Fax ", "mobile "],
        ["#" * 10, "###-####", "0### ######"],
    ),
    _ExampleSpec("national_id", [*_TEXT_PREFIXES, "SSN "], ["###-##-####"]),
    _ExampleSpec(
        "national_id", ["SSN: ", "social security number "], ["#" * 9, "### ## ####"]
    ),
    _ExampleSpec(
        "iban",
        [*_TEXT_PREFIXES, "IBAN ", "account: "],
        [
            "DE" + "#" * 20,
            "FR## #### #### #### #### #### ###",
            "GB## ^^^^ #### #### #### ##",
        ],
    ),
    _ExampleSpec(
        "secret",
        ['token = "', "api_key: ", "secret='", "password=", "Bearer ", "ACCESS_KEY="],
        [*_DIGEST_FORMATS, "#" + "*" * 23, "*" * 39 + "#"],
    ),
    _ExampleSpec(
        "secret", ["token=", 'token = "', "api_key: ", "secret='"], _ENCODED_KEY_FORMATS
    ),
    _ExampleSpec(
        "secret", ["password: ", "pwd=", 'passwd = "'], ["~~~~~~##", "*" * 10, "%" * 12]
    ),
    _ExampleSpec(
        "secret",
        _TEXT_PREFIXES,
        [
            "AKIA#" + "^" * 15,
            "ghp_#" + "*" * 35,
            "sk-#" + "*" * 31,
            "sk_live_" + "%" * 24,
        ],
    ),
    _ExampleSpec(
        None, ["order ", "invoice no. ", "tracking number: ", "serial "], _CARD_FORMATS
    ),
    _ExampleSpec(
        None,
        ["order ", "part no. ", "SKU: ", "invoice "],
        ["###-###-####", "###-##-####"],
    ),
    _ExampleSpec(
        None,
        _NUMERIC_PREFIXES,
        [" ".join(["####"] * 6), "## ### ## #"],
        _NUMERIC_SUFFIXES,
    ),
    _ExampleSpec(
        None,
        [*_TEXT_PREFIXES, "ISBN "],
        ["978-#-###-#####-#", "978" + "#" * 10, "#-###-#####-#"],
    ),
    _ExampleSpec(
        None,
        _TEXT_PREFIXES,
        ["#" * 7, "#" * 9, "#" * 10, "#" * 12, "#" * 24, "#." + "#" * 16],
    ),
    _ExampleSpec(
        None,
        _TEXT_PREFIXES,
        ["20##-0#-1#", "1#.0#.19##", "19##-20##", "# ### ###", "###.###.###"],
    ),
    _ExampleSpec(
        None,
        _TEXT_PREFIXES,
        ["1#:##:##", "20##-0#-1# 1#:##:##", ":".join(["%%"] * 6), "## ## ## ##"],
    ),
    _ExampleSpec(
        None,
        [*_TEXT_PREFIXES, "version ", "build "],
        ["#.##.####", "##.#.#####.###", "v#.#-~~~~-20######"],
    ),
    _ExampleSpec(
        None,
        ["sha: ", "checksum=", "path=", "~~~~~: "],
        [_ENCODED_KEY_FORMATS[1], "~~~~/~~~#." * 24],
    ),
    _ExampleSpec(
        None, [*_TEXT_PREFIXES, "commit ", "sha256: ", "checksum="], _DIGEST_FORMATS
    ),
    _ExampleSpec(
        None,
        _TEXT_PREFIXES,
        ["%%%%%%%%-%%%%-%%%%-%%%%-" + "%" * 12, "~~~~~~_~~~~~_20##_~~~"],
    ),
    _ExampleSpec(
        None,
        ["Note: ", "name=", 'title = "', "~~~~~: ", "width: "],
        ["~" * 7, "~" * 12, "####px"],
    ),
    _ExampleSpec(
        None,
        _TEXT_PREFIXES,
        ["available at ~~~~~~.com", "look at ~~~~.~~~", "hosted at www.~~~~~.org"],
    ),
]


def generate_synthetic_examples(
    spark: SparkSession, count: int = 12_000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``text`` and its PII ``spans``, deterministic for a given seed."""

    def choose(options: Column, *salts: Column) -> Column:
        return get(options, hash_bucket(size(options), "id", lit(seed), *salts))

    def render_random_format(formats: Column, field_name: str) -> Column:
        def fill_placeholder(char: Column, index: Column) -> Column:
            return coalesce(
                choose(try_element_at(alphabets, char), lit(field_name), index), char
            )

        chars = extract_matches(choose(formats, lit(field_name)), "(?s).")
        return array_join(transform(chars, fill_placeholder), "").alias(field_name)

    alphabets = typed_literal(
        {k: list(v) for k, v in _ALPHABETS.items()}, "map<string, array<string>>"
    )
    fields_ddl = ", ".join(
        f"{name}: array<string>" for name in _ExampleSpec._fields[1:]
    )
    specs = typed_literal(
        [spec._asdict() for spec in _EXAMPLE_SPECS],
        f"array<struct<kind: string, {fields_ddl}>>",
    )
    spec = choose(specs, lit("case"))
    parts = spark.range(count, numPartitions=4).select(
        spec.kind.alias("kind"),
        render_random_format(spec.leads, "lead"),
        render_random_format(spec.formats, "value"),
        render_random_format(spec.endings, "ending"),
    )
    end = length("lead") + length("value")
    span = struct("kind", length("lead").alias("start"), end.alias("end"))
    closing_quote = regexp_extract("lead", """["']$""", 0)
    return parts.select(
        concat("lead", "value", closing_quote, "ending").alias("text"),
        F.filter(array(span), lambda x: x.kind.isNotNull()).alias("spans"),
    )
