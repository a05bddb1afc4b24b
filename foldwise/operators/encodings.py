"""Numeric encodings for single columns, fitted and applied by the stages in ``mapper``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, equal_null, lit, stddev_pop, when

from foldwise.functions.arrays import argmax_label
from foldwise.operators.splits import SPLIT_COL, collect_by_split
from foldwise.operators.value_counts import QUARTILES, Quantiles, ValueCounts

# One-hot vectors are dense, so their categories are collected to the driver. Higher-cardinality
# columns need ordinal encoding.
MAX_ONE_HOT_CATEGORIES = 100_000

# Fitted parameters, keyed by column and then by split.
FittedParams = dict[str, dict[int, tuple]]


@dataclass(frozen=True)
class Passthrough:
    """Passes a column through unchanged. Base class for the other encodings."""

    column: str

    @staticmethod
    def learn(df: DataFrame, columns: Sequence[str]) -> FittedParams:
        """Fit all columns that use this encoding in a single scan."""
        return {column: {} for column in columns}

    def encode(self, params: tuple) -> Column:
        """Return the encoded column. ``params`` is empty if there was no data to fit on."""
        return col(self.column)

    def slots(self, params: tuple) -> list[Column]:
        """Return the elements that this encoding contributes to the feature array."""
        return [self.encode(params)]

    def slot_names(self, params: tuple) -> list[str]:
        """Return the feature name for each element of ``slots``."""
        return [self.column]


@dataclass(frozen=True)
class GreaterThan(Passthrough):
    """Encodes values above the threshold as 1 and others as 0, preserving nulls."""

    threshold: float = 0.0

    def encode(self, params: tuple) -> Column:
        return (col(self.column) > self.threshold).cast("int")


@dataclass(frozen=True)
class Equals(Passthrough):
    """Encodes the given value as 1 and everything else as 0."""

    value: str | int

    def encode(self, params: tuple) -> Column:
        return equal_null(self.column, lit(self.value)).cast("int")

    def slot_names(self, params: tuple) -> list[str]:
        return [f"{self.column}_{self.value}"]


@dataclass(frozen=True)
class Standardized(Passthrough):
    """Computes ``(value - mean) / population stddev``. A constant column is divided by 1."""

    @staticmethod
    def learn(df: DataFrame, columns: Sequence[str]) -> FittedParams:
        def get_scale_params(column: str) -> Column:
            constant_params = array(F.min(column).cast("double"), lit(1.0))
            standard_params = array(avg(column), stddev_pop(column))
            value_range = F.max(column).cast("double") - F.min(column)
            return (
                when(value_range == 0, constant_params)
                .when(value_range > 0, standard_params)
                .alias(column)
            )

        stats_by_split = collect_by_split(
            df.groupBy(SPLIT_COL).agg(*map(get_scale_params, columns))
        )
        return {
            column: {
                split: tuple(row[column] or ()) for split, row in stats_by_split.items()
            }
            for column in columns
        }

    def encode(self, params: tuple) -> Column:
        center, divisor = params or (None, None)
        return (col(self.column).cast("double") - lit(center)) / lit(divisor)


@dataclass(frozen=True)
class RobustScaled(Standardized):
    """Computes ``(value - median) / IQR`` from exact quartiles. An IQR of 0 is replaced by 1."""

    @staticmethod
    def learn(df: DataFrame, columns: Sequence[str]) -> FittedParams:
        def get_scale_params(quartiles: list[float] | None) -> tuple:
            return (
                (quartiles[1], quartiles[2] - quartiles[0] or 1.0) if quartiles else ()
            )

        counts = ValueCounts.of(df, [SPLIT_COL], columns)
        aggregates = {column: Quantiles(column, QUARTILES) for column in columns}
        stats_by_split = collect_by_split(counts.summarize(aggregates))
        return {
            column: {
                split: get_scale_params(row[column])
                for split, row in stats_by_split.items()
            }
            for column in columns
        }


@dataclass(frozen=True)
class OneHot(Passthrough):
    """One-hot encodes training categories in ascending order. Null and unseen values are all 0.

    Attributes:
        two_classes: Output format for exactly two categories, where ``y`` indicates the second:
            ``single`` is ``[y]``, ``pair`` is ``[y, 1 - y]`` and ``plain`` is regular one-hot.
    """

    two_classes: str = "single"

    def __post_init__(self) -> None:
        if self.two_classes not in ("single", "pair", "plain"):
            raise ValueError("two_classes must be single, pair or plain")

    @staticmethod
    def learn(df: DataFrame, columns: Sequence[str]) -> FittedParams:
        grouping_sets = [[SPLIT_COL, column] for column in columns]
        distinct_df = df.groupingSets(grouping_sets, SPLIT_COL, *columns).count()
        rows = distinct_df.take(MAX_ONE_HOT_CATEGORIES + 1)
        if len(rows) > MAX_ONE_HOT_CATEGORIES:
            raise ValueError(
                f"too many values in {columns} for indicators; use OrdinalEncoder"
            )

        def get_categories(column: str, split: int) -> tuple:
            return tuple(
                sorted(
                    {row[column] for row in rows if row[SPLIT_COL] == split} - {None}
                )
            )

        splits = {row[SPLIT_COL] for row in rows}
        return {
            column: {split: get_categories(column, split) for split in splits}
            for column in columns
        }

    def encode(self, params: tuple) -> Column:
        return array(*self.slots(params)).cast("array<int>")

    def slots(self, params: tuple) -> list[Column]:
        indicators = [
            Equals(self.column, value).encode(())
            for value in self._slot_classes(params)
        ]
        if self._is_binary(params) and self.two_classes == "pair":
            indicators[1] = 1 - indicators[0]
        return indicators

    def decode(
        self, params: tuple, indicators: Column, threshold: float = 0.5
    ) -> Column:
        """Map indicators or scores back to a category, defaulting to the first on a tie."""
        if self._is_binary(params):
            return when(indicators[0] > threshold, params[1]).otherwise(params[0])
        return argmax_label(indicators, params) if params else lit(None)

    def slot_names(self, params: tuple) -> list[str]:
        return [f"{self.column}_{value}" for value in self._slot_classes(params)]

    def _is_binary(self, categories: tuple) -> bool:
        return len(categories) == 2 and self.two_classes != "plain"

    def _slot_classes(self, categories: tuple) -> tuple:
        if not self._is_binary(categories):
            return categories
        return categories[::-1] if self.two_classes == "pair" else categories[1:]
