"""NaN handling, binning and integer arithmetic."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    isnan,
    lit,
    pmod,
    when,
    xxhash64,
)

from foldwise.functions.sql_text import quote_identifier


def nan_to_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace NaN with null, since Spark treats NaN as greater than any other number."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("double", "float")]
    subset = (
        float_cols
        if columns is None
        else [name for name in columns if name in float_cols]
    )
    return df.withColumns({name: when(~isnan(name), col(name)) for name in subset})


def bin_index(column: str, edges: Sequence[float]) -> Column:
    """Return the 0-based right-closed bin index: the number of edges strictly below the value."""
    value = quote_identifier(column)
    cases = [
        f"WHEN {value} <= double('{edge}') THEN {i}"
        for i, edge in enumerate(sorted(edges))
    ]
    null_case = f"WHEN {value} IS NULL OR isnan({value}) THEN NULL"
    return expr(f"CASE {null_case} {' '.join(cases)} ELSE {len(edges)} END")


def range_label(value: Column, lower_bounds: Mapping[str, float]) -> Column:
    """Return the label of the left-closed range containing the value, or null below all ranges."""
    label_expr = when(value.isNull() | isnan(value), None)
    for label, bound in sorted(lower_bounds.items(), key=lambda item: -item[1]):
        label_expr = label_expr.when(value >= bound, label)
    return label_expr


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, even for operands that exceed double precision."""
    return call_function("div", dividend, lit(divisor))


def hash_bucket(num_buckets: Column | int, *columns: Column | str) -> Column:
    """Hash the columns to a bucket in ``[0, num_buckets)``. Deterministic across task retries."""
    return pmod(xxhash64(*columns), lit(num_buckets)).cast("int")
