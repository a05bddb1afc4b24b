"""Feature extraction for candidate PII spans, based on their format and surrounding text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, greatest, lit, lower, regexp_count

from foldwise.llm.personal_data.generators import KINDS

# Keywords that typically precede each kind of PII, and keywords that suggest a false positive.
_CONTEXT_KEYWORDS = {
    "email": "e-?mail|contact|write|reach",
    "ip": "ip|ipv6|host|client|address",
    "card": "card|visa|mastercard|amex|carte|karte|tarjeta",
    "phone": "phone|tel|telephone|telefon|téléphone|teléfono|call|mobile|fax",
    "national_id": "ssn|social security|taxpayer",
    "iban": "iban|account|konto|compte|cuenta",
    "secret": "password|passwd|pwd|passwort|token|secret|key|apikey|bearer",
}
_NON_PII_KEYWORDS = (
    "order|invoice|isbn|version|build|commit|sha|md5|checksum|tracking|serial|part|sku"
)

# Prefixes of widely used access tokens.
_TOKEN_PREFIXES = "AKIA|AIza|gh[pousr]_|[sp]k[_-]|xox[abp]-"

_COUNT_PATTERNS = {
    "characters": "(?s).",
    "digits": "[0-9]",
    "digit_groups": "[0-9]+",
    "four_digit_groups": "(?<![0-9])[0-9]{4}(?![0-9])",
    "capitals": "[A-Z]",
    "letters_beyond_hex": "[g-zG-Z]",
    "letter_digit_changes": "[A-Za-z][0-9]",
    "spaces": " ",
    "dots": r"\.",
    "dashes": "-",
    "colons": ":",
    "brackets": r"[\[(]",
}

_FLAG_PATTERNS = {
    "starts_with_plus": r"^\+",
    "starts_with_zero": "^0",
    "starts_with_three_digits": r"^\(?[0-9]{3}\b",
    "has_double_colon": "::",
    "spells_out_dot": r"\bdot\b",
    "has_token_prefix": f"^(?:{_TOKEN_PREFIXES})",
}


def extract_features(span: Column) -> dict[str, Column]:
    """Return the span's count and boolean features, keyed by feature name."""
    before = lower(span.before)
    keyword_matches = [
        (span.kind == kind)
        & before.rlike(_preceding_keyword_pattern(_CONTEXT_KEYWORDS[kind]))
        for kind in KINDS
    ]
    return {
        **{f"is_{kind}": span.kind == kind for kind in KINDS},
        **{
            name: regexp_count(span.value, lit(pattern))
            for name, pattern in _COUNT_PATTERNS.items()
        },
        **{name: span.value.rlike(pattern) for name, pattern in _FLAG_PATTERNS.items()},
        "own_cue": greatest(*keyword_matches),
        "harmless_cue": before.rlike(_preceding_keyword_pattern(_NON_PII_KEYWORDS)),
        "is_assigned": before.rlike(r"""[=:] ?["']?\z"""),
        "is_fragment": before.rlike(r"(?:[\p{L}\p{N}][.-]?|[/+(])\z")
        | span.after.rlike(r"^(?:-?[\p{L}\p{N}]|[.:][0-9])"),
        "has_number_beside": before.rlike(r"[0-9]\)? \z") | span.after.rlike("^ [0-9]"),
    }


def feature_array(span: Column) -> Column:
    return array(*[value.cast("double") for value in extract_features(span).values()])


def _preceding_keyword_pattern(keywords: str) -> str:
    """Build a regex matching a keyword followed by at most two words at the end of the text."""
    return rf"(?<!\p{{L}})(?:{keywords})(?:\P{{L}}+\p{{L}}+){{0,2}}\P{{L}}*\z"
