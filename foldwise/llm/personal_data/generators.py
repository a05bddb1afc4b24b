"""Regex generators for PII spans: strict matches are always accepted, lenient ones are candidates.

Repeated groups are possessive or bounded, and character runs are matched only from their start, so
no input can overflow the regex engine's stack or cause quadratic backtracking.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    forall,
    get,
    left,
    length,
    lit,
    regexp_replace,
    reverse,
    right,
    split,
    struct,
    transform,
    when,
)

from foldwise.llm.expressions import bind, extract_matches, prefix_scan

CONTEXT_BEFORE = 40
CONTEXT_AFTER = 12


def extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (1 + index % 2)
        return when(value > 9, value - 9).otherwise(value)

    values = transform(extract_matches(reverse(digits), "."), weight_digit)
    return aggregate(values, lit(0), lambda total, value: total + value) % 10 == 0


def _is_ipv4_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card(value: Column) -> Column:
    digits = extract_digits(value)
    return length(digits).between(14, 19) & passes_luhn(digits)


def _is_phone(value: Column) -> Column:
    return length(extract_digits(value)).between(10, 15)


@dataclass(frozen=True)
class SpanGenerator:
    """Generates spans for the leftmost, non-overlapping matches of ``pattern`` that pass ``check``.

    ``needs`` is a prefilter: every match contains one of its substrings, or a digit if it is empty.
    Texts that fail the prefilter are not searched.
    """

    kind: str
    pattern: str
    check: Callable[[Column], Column] | None = None
    needs: Sequence[str] = ()

    def spans(self, text: Column) -> Column:
        """Return each match's ``kind``, ``start`` and ``end`` (code points), ``value`` and context."""

        def build_spans(parts: Column) -> Column:
            def build_span(end: Column, index: Column) -> Column:
                return struct(
                    lit(self.kind).alias("kind"),
                    (end - length(get(parts.hits, index))).alias("start"),
                    end.alias("end"),
                    get(parts.hits, index).alias("value"),
                    right(get(parts.gaps, index), lit(CONTEXT_BEFORE)).alias("before"),
                    left(get(parts.gaps, index + 1), lit(CONTEXT_AFTER)).alias("after"),
                )

            def get_segment_length(match: Column, index: Column) -> Column:
                return length(get(parts.gaps, index)) + length(match)

            return transform(
                prefix_scan(
                    transform(parts.hits, get_segment_length), lambda a, b: a + b
                ),
                build_span,
            )

        matches = extract_matches(text, self.pattern)
        gaps = split(text, self.pattern)
        spans = bind(struct(matches.alias("hits"), gaps.alias("gaps")), build_spans)
        return (
            F.filter(spans, lambda span: self.check(span.value))
            if self.check
            else spans
        )


_LOCAL_PART = "[A-Za-z0-9._%+-]"

STRICT_GENERATORS = (
    SpanGenerator(
        "email",
        rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs=["@"],
    ),
    SpanGenerator("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ipv4_address),
    SpanGenerator("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    SpanGenerator("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone, needs=["+"]),
)

_SPELLED_DOT = r"(?: ?[\[(]dot[\])] ?| dot )"
_DOT = rf"(?:{_SPELLED_DOT}|\.)"
# A bare "at" is ordinary prose unless the domain spells out a dot.
_AT = rf"(?: ?[\[(]at[\])] ?| at (?=[\w-]++(?:\.[\w-]++)*+{_SPELLED_DOT}[\w-]))"

LENIENT_GENERATORS = (
    SpanGenerator(
        "email",
        rf"(?<![\w.+-])[\w.+-]{{1,64}}+{_AT}[\w-]++(?:{_DOT}[\w-]++)++",
        needs=["at]", "at)", "dot]", "dot)", " dot "],
    ),
    SpanGenerator(
        "ip", r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}", needs=[":"]
    ),
    SpanGenerator(
        "card", r"(?<!\d)\d{4}(?:(?:[ .-]?\d{4}){3}|[ .-]?\d{6}[ .-]?\d{4,5})(?!\d)"
    ),
    SpanGenerator("phone", r"(?<!\d)[+(\d](?:[ ().-]{0,2}\d){6,15}(?!\d)"),
    SpanGenerator(
        "phone",
        r"(?<!\d)(?:\+\d{1,3}[ .-])?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}(?!\d)",
    ),
    SpanGenerator("national_id", r"(?<!\d)\d{3}[ -]?\d{2}[ -]?\d{4}(?!\d)"),
    SpanGenerator(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2}(?: ?[0-9]{4}){0,5}(?: ?[0-9]{1,3})?",
    ),
    SpanGenerator("secret", r"(?<![\w-])(?=[\w-]{16})[A-Za-z_-]*+[0-9][\w-]*+"),
    SpanGenerator(
        "secret", r"""(?<=[=:] ?["']?)[^\s"'=:,;]{5,}[\w!]""", needs=["=", ":"]
    ),
)

KINDS = tuple(
    dict.fromkeys(
        generator.kind for generator in (*STRICT_GENERATORS, *LENIENT_GENERATORS)
    )
)


def generate_candidate_spans(
    text: Column, generators: Sequence[SpanGenerator]
) -> Column:
    """Return the spans from all ``generators`` as one array. Spans may overlap."""

    def run_generators(has_digit: Column) -> Column:
        def run_with_prefilter(generator: SpanGenerator) -> Column:
            may_match = reduce(
                or_,
                [text.contains(substring) for substring in generator.needs]
                or [has_digit],
            )
            return when(may_match, generator.spans(text)).otherwise(array())

        return concat(*map(run_with_prefilter, generators))

    return bind(text.rlike("[0-9]"), run_generators)
