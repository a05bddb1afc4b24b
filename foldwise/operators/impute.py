"""Missing value imputation using group statistics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    coalesce,
    col,
    concat,
    explode,
    isnull,
    lit,
    percentile_approx,
    raise_error,
    struct,
    to_json,
    when,
)

from foldwise.functions.numeric import nan_to_null
from foldwise.operators.lookup import lookup_join
from foldwise.operators.splits import (
    SPLIT_COL,
    collect_by_split,
    literal_by_split,
    with_split,
)
from foldwise.operators.stage import SplitEstimator, SplitModel, Stage
from foldwise.operators.value_counts import ValueCounts
from foldwise.runtime.scratch import MaterializedTable, materialize

# The rank error of an approximate median is at most the group size divided by this value.
SKETCH_ACCURACY = 1000

_VALUE_COUNT_STATISTICS = {
    "median": ValueCounts.median,
    "mode": ValueCounts.mode,
    "mean": ValueCounts.mean,
}
_ROW_AGGREGATES = {
    "mean": avg,
    "approx_median": lambda column: percentile_approx(column, 0.5, SKETCH_ACCURACY),
}


@dataclass
class GroupImputer(SplitEstimator):
    """Fits a statistic per group and column for imputing nulls and NaNs.

    Attributes:
        statistics: ``median``, ``mode``, ``mean`` or ``approx_median`` for each column to impute.
            ``approx_median`` keeps a fixed-size sketch per group instead of value counts, and
            cannot be used in the same stage as ``median`` or ``mode``.
        keys: The grouping columns. Rows with a null key belong to no group. Without keys, the
            overall statistic is used.
        on_missing_group: How to handle a missing value whose group has no statistic: ``keep`` it,
            impute the ``overall`` statistic, or raise an ``error`` that names the group.
        output_cols: Output names for imputed columns. By default they are imputed in place.
        mark_origin: Whether to add ``<column>_origin``: ``given``, ``group`` or ``overall``, or
            null if the value is left missing.
    """

    statistics: Mapping[str, str]
    keys: Sequence[str] = ()
    on_missing_group: str = "keep"
    output_cols: Mapping[str, str] = field(default_factory=dict)
    mark_origin: bool = False

    def validate(self) -> None:
        self.require_one_of("on_missing_group", ("keep", "overall", "error"))
        strategies = set(self.statistics.values())
        if not (
            strategies <= _ROW_AGGREGATES.keys()
            or strategies <= _VALUE_COUNT_STATISTICS.keys()
        ):
            raise ValueError(
                f"unknown or incompatible statistics: {sorted(strategies)}"
            )

    @property
    def uses_overall(self) -> bool:
        return self.on_missing_group == "overall" or not self.keys

    def fit_splits(self, df: DataFrame) -> GroupImputerModel:
        df = nan_to_null(df, list(self.statistics))
        keys = [SPLIT_COL, *self.keys]
        needs_counts = not set(self.statistics.values()) <= _ROW_AGGREGATES.keys()
        counts = (
            ValueCounts.of(df, keys, list(self.statistics)) if needs_counts else None
        )

        group_stats, overall_stats = None, {}
        if self.keys:
            summary_df = (
                self._from_counts(counts) if counts else self._from_rows(df, keys)
            )
            group_stats = materialize(
                summary_df.dropna(subset=list(self.keys)).withColumn("_seen", lit(True))
            )
        if self.uses_overall:
            overall_counts = counts and counts.rolled_up([SPLIT_COL])
            summary_df = (
                self._from_counts(overall_counts)
                if overall_counts
                else self._from_rows(df, [SPLIT_COL])
            )
            stats_by_split = collect_by_split(summary_df)
            overall_stats = {
                column: {
                    split: row[_fill_column_name(column)]
                    for split, row in stats_by_split.items()
                }
                for column in self.statistics
            }
        return GroupImputerModel(self, group_stats, overall_stats)

    def _from_counts(self, counts: ValueCounts) -> DataFrame:
        return counts.summarize(
            {
                _fill_column_name(column): _VALUE_COUNT_STATISTICS[strategy](
                    counts, column
                )
                for column, strategy in self.statistics.items()
            }
        )

    def _from_rows(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        aggregates = [
            _ROW_AGGREGATES[strategy](column).alias(_fill_column_name(column))
            for column, strategy in self.statistics.items()
        ]
        return df.groupBy(*keys).agg(*aggregates)


@dataclass
class GroupImputerModel(SplitModel):
    """Imputes missing values with the statistics fitted by a ``GroupImputer``."""

    imputer: GroupImputer
    groups: MaterializedTable | None
    overall: dict[str, dict[int, Any]]

    def transform_splits(self, df: DataFrame) -> DataFrame:
        imputer = self.imputer
        output_exprs = {}
        for column in imputer.statistics:
            output_exprs[imputer.output_cols.get(column, column)] = self._filled(column)
            if imputer.mark_origin:
                output_exprs[f"{column}_origin"] = self._origin(column)
        temp_cols = ["_seen", *map(_fill_column_name, imputer.statistics)]
        return self._with_group_values(df).withColumns(output_exprs).drop(*temp_cols)

    def unfillable(self, df: DataFrame) -> DataFrame:
        """Return one row per missing value that cannot be imputed from its group.

        Adds ``column_name`` and a ``reason`` of ``null_key``, ``unseen_group`` or ``empty_group``.
        These are exactly the values on which the ``error`` policy fails.
        """
        columns = list(self.imputer.statistics)
        joined_df = self._with_group_values(with_split(df))
        missing_cols = [
            when(coalesce(name, _fill_column_name(name)).isNull(), name)
            for name in columns
        ]
        has_null_key = array_contains(array(*map(isnull, self.imputer.keys)), True)
        reason = (
            when(has_null_key, "null_key")
            .when(col("_seen").isNull(), "unseen_group")
            .otherwise("empty_group")
        )
        exploded_df = joined_df.select(
            *df.columns,
            explode(array(*missing_cols)).alias("column_name"),
            reason.alias("reason"),
        )
        return exploded_df.filter(col("column_name").isNotNull())

    def _with_group_values(self, df: DataFrame) -> DataFrame:
        columns = list(self.imputer.statistics)
        df = nan_to_null(df, columns)
        if self.groups is None:
            return df.withColumns(
                {_fill_column_name(column): lit(None) for column in columns}
            )
        return lookup_join(df, self.groups, [SPLIT_COL, *self.imputer.keys])

    def _filled(self, column: str) -> Column:
        candidates = [col(column), col(_fill_column_name(column))]
        if self.imputer.uses_overall:
            candidates.append(literal_by_split(self.overall[column]))
        elif self.imputer.on_missing_group == "error":
            key_json = to_json(
                struct(*self.imputer.keys), {"ignoreNullFields": "false"}
            )
            candidates.append(
                raise_error(concat(lit(f"no {column} for the group "), key_json))
            )
        return coalesce(*candidates)

    def _origin(self, column: str) -> Column:
        return (
            when(col(column).isNotNull(), "given")
            .when(col(_fill_column_name(column)).isNotNull(), "group")
            .otherwise("overall" if self.imputer.uses_overall else None)
        )


@dataclass
class ConstantImputer(Stage, Transformer):
    """Replaces nulls and NaNs with a fixed value per column."""

    values: Mapping[str, Any]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.fillna(dict(self.values))


def impute_from_own_groups(
    df: DataFrame, statistics: Mapping[str, str], keys: Sequence[str]
) -> DataFrame:
    """Impute a DataFrame from its own group statistics.

    Unlike a window function, this never shuffles an entire group into a single task.
    """
    return GroupImputer(statistics, keys).fit(df).transform(df)


def filtered_medians(
    df: DataFrame, column: str, conditions: Sequence[Column]
) -> list[float | None]:
    """Compute the exact median of ``column`` over the rows matching each condition, in one scan."""
    condition_ids = array(
        *[when(condition, i) for i, condition in enumerate(conditions)]
    )
    matches_df = nan_to_null(df, [column]).select(
        explode(condition_ids).alias("_condition"), column
    )
    counts = ValueCounts.of(matches_df.dropna(), ["_condition"], [column])
    medians = dict(counts.summarize({"median": counts.median(column)}).collect())
    return [medians.get(i) for i in range(len(conditions))]


def impute_from_donor_groups(
    df: DataFrame, column: str, rules: Sequence[tuple[Column, Column]]
) -> DataFrame:
    """Overwrite the values of rare groups with the median of a related group.

    Each rule is a ``(recipient, donor)`` pair of row conditions. Rules whose donor rows have no
    values are skipped, and the first matching rule takes precedence.
    """
    medians = filtered_medians(df, column, [donor for _, donor in rules])
    replacements = [
        when(recipient, median) for (recipient, _), median in zip(rules, medians)
    ]
    return df.withColumn(column, coalesce(*replacements, column))


def _fill_column_name(column: str) -> str:
    return f"_fill_{column}"
