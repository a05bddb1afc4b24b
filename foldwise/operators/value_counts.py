"""Exact medians, quantiles and modes for groups of any size.

A single scan aggregates the rows into value counts per group. The shuffle key includes the value
and counts are combined map-side, so skewed groups are not a bottleneck. All statistics are then
computed from the counts. If there are too many distinct values, those far from a target rank are
merged first, which does not change the requested quantiles.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    expr,
    floor,
    get,
    least,
    lit,
    log,
    percentile,
    signum,
    struct,
    try_divide,
    when,
)

from foldwise.operators.lookup import lookup_join
from foldwise.operators.tables import union_all
from foldwise.runtime.limits import TASK_ROWS
from foldwise.runtime.scratch import MaterializedTable, materialize

COUNT_COL = "_times"
QUARTILES = (0.25, 0.5, 0.75)

# Buckets per log unit in each successive pass. For any input, the coarsest resolution yields fewer
# than a million buckets, and the finest has fewer than 50,000 distinct values per bucket.
_RESOLUTIONS = (2.0**8, 2.0**18, 2.0**28, 2.0**38)
_MAX_LOG_MAGNITUDE = 746.0


@dataclass(frozen=True)
class Quantiles:
    """Specifies quantiles interpolated at position ``(n - 1) * p`` of the sorted non-null values.

    A sequence of probabilities yields an array; a single probability yields a scalar.
    """

    column: str
    probabilities: Sequence[float] | float

    @property
    def shares(self) -> list[float]:
        requested = self.probabilities
        return [
            float(p)
            for p in (requested if isinstance(requested, Sequence) else [requested])
        ]

    def of(self, value: Column) -> Column:
        """Return the aggregate over value counts. It holds a group's distinct values in memory."""
        quantiles = percentile(value, self.shares, col(COUNT_COL))
        return (
            quantiles if isinstance(self.probabilities, Sequence) else get(quantiles, 0)
        )


@dataclass(frozen=True)
class ValueCounts:
    """Per-group value counts for a set of columns. Each row counts one value of one column."""

    table: MaterializedTable
    keys: Sequence[str]
    columns: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], columns: Sequence[str]
    ) -> ValueCounts:
        value_cols = {_value_column_name(column): col(column) for column in columns}
        counts_df = (
            df.withColumns(value_cols)
            .groupingSets([[*keys, name] for name in value_cols], *keys, *value_cols)
            .agg(count("*").alias(COUNT_COL))
        )
        return cls(materialize(counts_df), list(keys), list(dict.fromkeys(columns)))

    def rolled_up(self, keys: Sequence[str]) -> ValueCounts:
        """Roll up the counts to a subset of the grouping keys."""
        value_cols = map(_value_column_name, self.columns)
        counts_df = self.table.frame.groupBy(*keys, *value_cols).agg(
            F.sum(COUNT_COL).alias(COUNT_COL)
        )
        return ValueCounts(self.table.view(counts_df), list(keys), self.columns)

    def size(self) -> Column:
        """Return an aggregate for the number of rows in the group."""
        return expr(f"sum({COUNT_COL}) div {len(self.columns)}")

    def non_null(self, column: str) -> Column:
        """Return an aggregate for the number of non-null values."""
        non_null_count = when(self.value(column).isNotNull(), col(COUNT_COL))
        return coalesce(F.sum(non_null_count), lit(0))

    def mean(self, column: str) -> Column:
        """Return an aggregate for the mean."""
        total = F.sum(self.value(column).cast("double") * col(COUNT_COL))
        return try_divide(total, self.non_null(column))

    def mode(self, column: str) -> Column:
        """Return an aggregate for the mode, breaking ties by the smallest value."""
        value = self.value(column)
        sort_key = struct(-col(COUNT_COL), value.alias("value"))
        return F.min(when(value.isNotNull(), sort_key))["value"]

    def median(self, column: str) -> Quantiles:
        """Return the median statistic, which averages the two middle values for an even count."""
        return Quantiles(column, 0.5)

    def value(self, column: str) -> Column:
        """Return the column's distinct values, for aggregates like ``min`` that ignore counts."""
        return col(_value_column_name(column))

    def summarize(self, statistics: Mapping[str, Column | Quantiles]) -> DataFrame:
        """Return one row per group with the grouping keys and the named statistics."""
        counts_df = self.table.frame
        # Wrap the keys in a struct to make the join null-safe.
        join_key = struct(*self.keys or [lit(0)]).alias("_key")
        fits_in_task = self.table.rows <= TASK_ROWS.of(counts_df.sparkSession)
        aggregates, quantile_dfs = [count("*")], []
        for name, statistic in statistics.items():
            if not isinstance(statistic, Quantiles):
                aggregates.append(statistic.alias(name))
                continue
            value = self.value(statistic.column).cast("double")
            if fits_in_task:
                aggregates.append(statistic.of(value).alias(name))
            else:
                column_counts_df = counts_df.select(
                    join_key, value.alias("value"), COUNT_COL
                ).dropna(subset=["value"])
                grouped = _compact_counts(column_counts_df, statistic.shares).groupBy(
                    "_key"
                )
                quantile_dfs.append(grouped.agg(statistic.of(col("value")).alias(name)))

        summary_df = (
            counts_df.groupBy(*self.keys).agg(*aggregates).select("*", join_key)
        )
        for quantile_df in quantile_dfs:
            summary_df = summary_df.join(quantile_df, "_key", "left")
        return summary_df.select(*self.keys, *statistics)


def _value_column_name(column: str) -> str:
    return f"_value_{column}"


def _compact_counts(counts_df: DataFrame, probabilities: list[float]) -> DataFrame:
    """Reduce the number of value-count rows per ``_key`` while preserving the requested quantiles.

    A bucket with no target rank is collapsed into one row with its total count. Other buckets keep
    their values and are refined until those fit in one task. Only the buckets are shuffled.
    """
    group_window = Window.partitionBy("_key")
    bucket_keys = ["_key", "bucket"]

    def contains_target_rank(probability: Column) -> Column:
        position = (col("total") - 1) * probability
        end = col("end")
        return (ceil(position) >= end - col(COUNT_COL)) & (floor(position) < end)

    for resolution in _RESOLUTIONS:
        bucketed_df = counts_df.withColumn(
            "bucket", _log_bucket(col("value"), resolution)
        )
        histogram_df = bucketed_df.groupBy(*bucket_keys).agg(
            F.min("value").alias("value"),
            F.sum(COUNT_COL).alias(COUNT_COL),
            count("*").alias("values"),
        )
        cumulative_df = histogram_df.withColumns(
            {
                "end": F.sum(COUNT_COL).over(group_window.orderBy("bucket")),
                "total": F.sum(COUNT_COL).over(group_window),
            }
        )
        needs_refinement = (col("values") > 1) & exists(
            lit(probabilities), contains_target_rank
        )
        buckets = materialize(cumulative_df.withColumn("is_open", needs_refinement))

        target_buckets_df = buckets.frame.filter("is_open")
        flagged_df = lookup_join(
            bucketed_df,
            buckets.view(target_buckets_df.select(*bucket_keys, "is_open")),
            bucket_keys,
        )
        parts = (buckets.frame.filter("not is_open"), flagged_df.filter("is_open"))
        counts_df = union_all(part.select("_key", "value", COUNT_COL) for part in parts)
        remaining_df = target_buckets_df.groupBy("_key").agg(
            F.sum("values").alias("values")
        )
        if remaining_df.filter(
            col("values") > TASK_ROWS.of(counts_df.sparkSession)
        ).isEmpty():
            break
        counts_df = materialize(counts_df).frame
    return counts_df


def _log_bucket(value: Column, resolution: float) -> Column:
    """Return a log-scale bucket ID that is monotonically non-decreasing in ``value``."""
    log_magnitude = (
        least(log(F.abs(value)), lit(_MAX_LOG_MAGNITUDE)) + _MAX_LOG_MAGNITUDE
    )
    return floor(signum(value) * log_magnitude * resolution)
