"""Column expressions for parsing raw CSV lines.

Spark's CSV reader does not report a line's field count or why it is malformed, and it matches
columns by position. Validation needs field counts, error reasons and matching by name, so it
parses the fields directly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
)

# Field values that are parsed as null.
NULL_TOKENS = ("", "NA", "N/A", "NaN")

INTEGER_PATTERN = r"\A-?[0-9]+\z"
DECIMAL_PATTERN = r"\A-?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_CONTENT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD_AFTER_COMMA = rf',((?:"{_QUOTED_CONTENT}"?)?[^,]*+)'
_QUOTED_FIELD = rf'(?s)\A"({_QUOTED_CONTENT})"?(.*)'


def split_fields(line: Column) -> Column:
    """Split a line into fields, keeping quotes. An unclosed quote consumes the rest of the line."""
    return regexp_extract_all(concat(lit(","), line), lit(_FIELD_AFTER_COMMA), 1)


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape the doubled quotes inside them."""
    content = replace(regexp_replace(field, _QUOTED_FIELD, "$1$2"), lit('""'), lit('"'))
    return when(field.startswith('"'), content).otherwise(field)


def parse_header(header: Column) -> Column:
    """Parse a header line into an array of column names."""
    return transform(split_fields(header), unquote)


def parse_values(line: Column) -> Column:
    """Parse a line into an array of strings, converting ``NULL_TOKENS`` to null."""
    return transform(
        parse_header(line), lambda text: when(~text.isin(*NULL_TOKENS), text)
    )


def parse_as(text: Column, data_type: str) -> Column:
    """Cast text to ``data_type``.

    Numeric casts return null unless the text is a plain decimal number that fits the type.
    """
    if data_type == "string":
        return text
    number = text.try_cast(data_type)
    if data_type in ("double", "float"):
        return when(
            text.rlike(DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number
        )
    return when(text.rlike(INTEGER_PATTERN), number)
