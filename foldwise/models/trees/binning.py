"""Feature binning: compute candidate split thresholds and encode each feature as one byte."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    percentile_approx,
    posexplode_outer,
)

from foldwise.operators.splits import SPLIT_COL
from foldwise.runtime.arrow import map_matrices

# A bin index must fit in one byte.
MAX_BIN_EDGES = 255


def compute_bin_edges(df: DataFrame, max_edges: int) -> dict[int, list[np.ndarray]]:
    """Compute up to ``max_edges`` approximate quantiles of distinct values per split and feature.

    A feature with at most ``max_edges`` distinct values can be split between any two, however rare.
    """
    values_df = df.select(
        SPLIT_COL, posexplode_outer("features").alias("slot", "value")
    )
    percentiles = from_json(
        lit(str([i / max_edges for i in range(max_edges)])), "array<double>"
    )
    quantiles_df = (
        values_df.distinct()
        .groupBy(SPLIT_COL, "slot")
        .agg(percentile_approx("value", percentiles))
    )
    table = quantiles_df.toArrow().sort_by("slot")
    edges: dict[int, list[np.ndarray]] = {}
    for split, quantiles in zip(table[SPLIT_COL].to_pylist(), table[2].to_numpy()):
        edges.setdefault(split, []).append(np.unique(quantiles))
    return edges


def with_bins(df: DataFrame, edges: dict[int, list[np.ndarray]]) -> DataFrame:
    """Replace ``features`` with ``bins``. A value's bin index is the number of edges below it."""
    spark = df.sparkSession
    bins = map_matrices(
        spark, _encode_bins, "binary", edges, col(SPLIT_COL), col("features")
    )
    return df.withColumn("bins", bins).drop("features")


def bin_matrix(bins: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode a ``bins`` column into a uint8 matrix with one row per record."""
    return np.frombuffer(b"".join(bins.to_pylist()), np.uint8).reshape(len(bins), -1)


def _encode_bins(edges: Sequence[np.ndarray], matrix: np.ndarray) -> pa.Array:
    bins_by_feature = np.array(list(map(np.searchsorted, edges, matrix.T)), np.uint8)
    return pa.array([row.tobytes() for row in bins_by_feature.T], pa.binary())
