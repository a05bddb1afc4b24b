"""Vectorized conversion of feature arrays between Arrow batches and NumPy matrices."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from foldwise.runtime.parcels import (
    deserialize_compressed,
    uncompressed_size,
    serialize_compressed,
)
from foldwise.runtime.sharing import require_broadcastable
from foldwise.runtime.tasks import freeze_worker_gc, ship_package


def to_matrix(
    arrays: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert each array to a matrix row. Arrays must have equal lengths and contain no nulls."""
    if isinstance(arrays, pa.ChunkedArray):
        arrays = arrays.combine_chunks()
    values = arrays.flatten()
    if arrays.null_count or values.null_count:
        raise ValueError("feature arrays hold nulls; fill missing values first")
    lengths = np.diff(arrays.offsets.to_numpy())
    num_features = lengths.max(initial=0)
    if (lengths != num_features).any():
        raise ValueError("feature arrays differ in length")
    return (
        values.to_numpy().astype(dtype, copy=False).reshape(len(arrays), num_features)
    )


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )


def map_matrices(
    spark: SparkSession,
    func: Callable[[Any, np.ndarray], pa.Array],
    return_type_ddl: str,
    states: Mapping[int, Any],
    state_key: Column,
    arrays: Column,
) -> Column:
    """Return a column that evaluates ``func(states[state_key], arrays)`` on batches of rows.

    Rows whose key has no state produce null. The states are model parameters, checked against the
    size limit. They are captured in the UDF closure, so Spark releases them with the plans that
    use it. They are sent compressed, and each task deserializes only those its rows need.
    """
    ship_package(spark)
    serialized_states = {
        key: serialize_compressed(state) for key, state in states.items()
    }
    require_broadcastable(
        spark, sum(map(uncompressed_size, serialized_states.values()))
    )
    state_cache = {}
    result_type = DataType.fromDDL(return_type_ddl)
    arrow_type = to_arrow_type(result_type)

    def evaluate(state_keys: pa.Array, values: pa.Array) -> pa.Array:
        freeze_worker_gc()
        keys = state_keys.to_numpy()
        results = []
        for key in np.unique(keys).tolist():
            mask = keys == key
            group_values = values if mask.all() else values.filter(mask)
            if key in serialized_states:
                if key not in state_cache:
                    state_cache[key] = deserialize_compressed(serialized_states[key])
                results.append(
                    func(state_cache[key], to_matrix(group_values)).cast(arrow_type)
                )
            else:
                results.append(pa.nulls(len(group_values), arrow_type))
        if len(results) == 1:
            return results[0]
        original_order = np.argsort(np.argsort(keys, kind="stable"))
        return pa.concat_arrays(results).take(original_order)

    return arrow_udf(evaluate, result_type)(state_key, arrays)
