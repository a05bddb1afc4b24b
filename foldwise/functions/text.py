"""String extraction for names and cabin lists. Input is not trimmed or case-folded."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, nullif, regexp_extract, substring

# Name format: "Surname, Title. Given names". The title includes its dot and the surname its comma.
TITLE_PATTERN = r", ([^.]*\.)"
SURNAME_PATTERN = r"^([^,]*,)"


def extract_first_group(text: Column | str, pattern: str) -> Column:
    """Return the first capture group of the first match, or null if it is missing or empty."""
    return nullif(regexp_extract(text, pattern, 1), lit(""))


def first_char(text: Column | str, default: str) -> Column:
    """Return the first code point, or ``default`` if the text is null or empty."""
    return coalesce(nullif(substring(text, 1, 1), lit("")), lit(default))
