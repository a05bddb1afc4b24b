"""Native Spark expression helpers for per-document text processing."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    floor,
    from_json,
    greatest,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    transform,
    zip_with,
)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def typed_literal(value: object, data_type: str) -> Column:
    """Build a single literal of type ``data_type`` from nested lists and dictionaries."""
    return from_json(lit(json.dumps(value)), data_type)


def extract_matches(text: Column, pattern: str) -> Column:
    """Return all non-overlapping matches of a pattern, from left to right."""
    return regexp_extract_all(text, lit(pattern), 0)


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    return extract_matches(null_to_empty(text), WORD_PATTERN)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate it for each element in a higher-order function that uses it.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def zip_with_next(
    items: Column, combine: Callable[[Column, Column], Column], offset: int = 1
) -> Column:
    """Apply ``combine`` to each pair of elements that are ``offset`` positions apart."""

    def combine_pairs(values: Column) -> Column:
        length = greatest(size(values) - offset, lit(0))
        return zip_with(
            F.slice(values, 1, length), F.slice(values, 1 + offset, length), combine
        )

    return bind(items, combine_pairs)


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of an array of non-negative integers.

    Each step doubles the stride, taking O(n log n) work versus O(n^2) for appending one at a time.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        padding = array_repeat(lit(0), F.pow(lit(2), level).cast("int"))
        return zip_with(acc, F.slice(concat(padding, acc), 1, size(acc)), combine)

    def scan(values: Column) -> Column:
        max_level = floor(log2(size(values) + 1)).cast("int")
        return aggregate(
            sequence(lit(0), max_level), values.cast("array<int>"), scan_step
        )

    return bind(numbers, scan)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add or replace a column for each named struct field, evaluating the struct only once."""
    temp_col = unique_column_name(df, "fields")
    fields = {name: col(temp_col)[name] for name in field_names}
    return df.withColumn(temp_col, struct).withColumns(fields).drop(temp_col)
