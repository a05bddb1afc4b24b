"""Helpers for building, reshaping, rounding and aggregating array columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    bround,
    expr,
    get,
    lit,
    transform,
)

from foldwise.functions.sql_text import quote_identifier


def to_array(columns: Sequence[str]) -> Column:
    """Combine the columns into a single array column."""
    return expr(f"array({', '.join(map(quote_identifier, columns))})")


def reshape_to_matrix(values: Column | str, height: int, width: int) -> Column:
    """Reshape a row-major array into ``height`` rows. This is the inverse of ``flatten``."""
    return array(*[F.slice(values, row * width + 1, width) for row in range(height)])


def round_elements(values: Column | str, decimals: int) -> Column:
    """Round each element using half-even (banker's) rounding."""
    return transform(values, lambda value: bround(value, decimals))


def argmax_label(scores: Column, labels: Sequence) -> Column:
    """Return the label with the highest score, breaking ties by lowest index."""
    return get(lit(list(labels)), array_position(scores, array_max(scores)) - 1)


def elementwise_sum(column: str, length: int) -> Column:
    """Sum fixed-length arrays element-wise across rows, using map-side partial aggregation."""
    sums = ", ".join(f"sum({quote_identifier(column)}[{i}])" for i in range(length))
    return expr(f"array({sums})")
