"""Splits: multiple independent fits that share the same Spark jobs.

Rows are tagged with a split ID, and each split is fitted and transformed independently.
Cross-validation uses this to refit an entire pipeline for every fold with a single set of
scans and shuffles. Untagged rows belong to ``FULL_SPLIT``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Hashable, Mapping
from typing import TypeVar

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import coalesce, col, get, lit, when

State = TypeVar("State", bound=Hashable)

SPLIT_COL = "_split"
FULL_SPLIT = 0


def with_split(df: DataFrame) -> DataFrame:
    """Add the split column, set to ``FULL_SPLIT``, if it is missing."""
    return df if SPLIT_COL in df.columns else df.withColumn(SPLIT_COL, lit(FULL_SPLIT))


def collect_by_split(summary_df: DataFrame) -> dict[int, Row]:
    """Collect an aggregate with one row per split into a dict keyed by split ID."""
    return {row[SPLIT_COL]: row for row in summary_df.collect()}


def literal_by_split(values: Mapping[int, object], default: object = None) -> Column:
    """Return the literal for each row's split, or ``default`` if the split has no value."""
    split_values = [
        values.get(split) for split in range(max(values, default=FULL_SPLIT) + 1)
    ]
    return coalesce(get(lit(split_values), SPLIT_COL), lit(default))


def expr_by_split(
    states: Mapping[int, State],
    build_expr: Callable[[State], Column],
    default_state: State,
) -> Column:
    """Return the expression ``build_expr(state)`` for the state of each row's split.

    Splits with equal states share a branch, and splits without a state use ``default_state``.
    """
    splits_by_state = defaultdict(list)
    for split, state in sorted(states.items()):
        if state != default_state:
            splits_by_state[state].append(split)
    expr = build_expr(default_state)
    for state, splits in splits_by_state.items():
        expr = when(col(SPLIT_COL).isin(splits), build_expr(state)).otherwise(expr)
    return expr
