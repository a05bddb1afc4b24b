"""Stateless transformers that derive a column from other values in the same row."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    raise_error,
    try_divide,
    when,
)

from foldwise.functions.numeric import bin_index, range_label
from foldwise.functions.text import extract_first_group, first_char
from foldwise.operators.stage import Stage


@dataclass
class DerivedColumn(Stage, Transformer):
    """Adds ``output_col``. Subclass it to use any column expression in a persistable pipeline."""

    output_col: str

    @abstractmethod
    def expression(self) -> Column:
        """Return the expression that computes the output column."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.output_col, self.expression())


@dataclass
class RegexExtract(DerivedColumn):
    """Extracts group 1 of the first regex match. No match yields null, or raises if ``strict``."""

    input_col: str
    pattern: str
    strict: bool = False

    def expression(self) -> Column:
        extracted = extract_first_group(self.input_col, self.pattern)
        if not self.strict:
            return extracted
        error_message = concat_ws(" ", lit(f"no {self.output_col} in"), self.input_col)
        return coalesce(extracted, raise_error(error_message))


@dataclass
class FirstChar(DerivedColumn):
    """Extracts the first character of a string, or ``default`` if there is none."""

    input_col: str
    default: str

    def expression(self) -> Column:
        return first_char(self.input_col, self.default)


@dataclass
class ColumnSum(DerivedColumn):
    """Sums the input columns and adds a constant."""

    input_cols: Sequence[str]
    plus: int = 0

    def expression(self) -> Column:
        return sum(map(col, self.input_cols), lit(self.plus))


@dataclass
class Product(DerivedColumn):
    """Multiplies two columns."""

    left_col: str
    right_col: str

    def expression(self) -> Column:
        return col(self.left_col) * col(self.right_col)


@dataclass
class Ratio(DerivedColumn):
    """Divides one column by another, yielding null where the divisor is 0."""

    dividend_col: str
    divisor_col: str

    def expression(self) -> Column:
        return try_divide(self.dividend_col, self.divisor_col)


@dataclass
class RangeLabel(DerivedColumn):
    """Maps a number to the label of its left-closed interval, given each label's lower bound."""

    input_col: str
    lower_bounds: Mapping[str, float]

    def expression(self) -> Column:
        return range_label(col(self.input_col), self.lower_bounds)


@dataclass
class Bin(DerivedColumn):
    """Assigns numbers to right-closed bins, so a value on an edge falls into the lower bin.

    Attributes:
        edges: The inner bin edges. The outermost bins are unbounded.
        first: The index of the lowest bin.
        minimum: If set, smaller values map to null.
        zero_bin: If set, the bin for values that are exactly 0.
    """

    input_col: str
    edges: Sequence[float]
    first: int = 0
    minimum: float | None = None
    zero_bin: int | None = None

    def expression(self) -> Column:
        value = col(self.input_col)
        bin_id = bin_index(self.input_col, self.edges) + self.first
        if self.zero_bin is not None:
            bin_id = when(value == 0, self.zero_bin).otherwise(bin_id)
        return bin_id if self.minimum is None else when(value >= self.minimum, bin_id)
