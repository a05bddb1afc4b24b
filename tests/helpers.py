"""Test helpers for comparing results and reading job output."""

from __future__ import annotations

import csv
import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa

from foldwise.operators.tables import create_small_table
from foldwise.sources.schemas import PIXELS, SCHEMAS


def run_sql(query: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(query))


def assert_same_table(found: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point rounding."""
    assert found.column_names == expected.column_names
    assert list(map(_type_name, found.schema.types)) == list(
        map(_type_name, expected.schema.types)
    )
    assert found.num_rows == expected.num_rows
    for row, expected_row in zip(_sorted_rows(found), _sorted_rows(expected)):
        assert _is_close(row, expected_row), f"{row} is not {expected_row}"


def make_column_df(spark, items, column_ddl: str, first_id: int = 0):
    """Create a DataFrame with ``id`` and one other column, specified as ``"name type"``."""
    return create_small_table(
        spark, enumerate(items, first_id), f"id long, {column_ddl}"
    )


def examples(spark, features: np.ndarray, labels: np.ndarray, first_id: int = 0):
    """Create a DataFrame with ``id``, ``features`` and ``label`` columns."""
    ids = np.arange(len(features)) + first_id
    table = pa.table(
        {"id": ids, "features": list(features * 1.0), "label": labels.astype(np.int32)}
    )
    return spark.createDataFrame(table).repartition(3)


def make_blobs(
    n_rows: int, n_classes: int, seed: int, width: int = 6
) -> tuple[np.ndarray, np.ndarray]:
    """Generate one Gaussian cluster per class, with a constant last feature."""
    rng = np.random.default_rng(seed)
    labels = rng.integers(n_classes, size=n_rows)
    features = rng.normal(size=(n_rows, width)) + 4 * np.eye(n_classes, width)[labels]
    features[:, -1] = 1
    return features, labels


def compute_accuracy(predictions_df) -> float:
    return np.mean(
        [row["label"] == row["predicted"] for row in predictions_df.collect()]
    )


def values(df, column: str, order_by: str = "id") -> list:
    """Collect the values of ``column``, sorted by ``order_by``."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[order_by])]


def read_csv_rows(path: Path) -> list[dict[str, str]]:
    """Read records from a CSV file, or from a directory of part files in filename order."""
    parts = sorted(path.glob("part-*")) if path.is_dir() else [path]
    return [
        row for part in parts for row in csv.DictReader(part.read_text().split("\n"))
    ]


def read_pandas(data_dir: str | Path, table_name: str) -> pd.DataFrame:
    pdf = pd.read_parquet(Path(data_dir, f"{table_name}.parquet"))
    return pdf.sort_values(pdf.columns[0], ignore_index=True)


def standardize_pixels(train: pd.DataFrame, images: pd.DataFrame) -> np.ndarray:
    train_pixels = train[PIXELS].to_numpy(float)
    mean = train_pixels.mean(axis=0)
    std = train_pixels.std(axis=0)
    return (images[PIXELS].to_numpy(float) - mean) / np.where(std, std, 1)


def pairwise_distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.array([np.sqrt(((points - query) ** 2).sum(axis=1)) for query in queries])


def _type_name(kind: pa.DataType) -> str:
    if pa.types.is_list(kind) or pa.types.is_large_list(kind):
        return f"list<{_type_name(kind.value_type)}>"
    return str(kind).removeprefix("large_")


def _sorted_rows(table: pa.Table) -> list[list]:
    key_indices = [
        i
        for i, dtype in enumerate(table.schema.types)
        if "double" not in _type_name(dtype)
    ]
    rows = [list(row.values()) for row in table.to_pylist()]
    return sorted(rows, key=lambda row: repr([row[i] for i in key_indices]))


def _is_close(found, expected) -> bool:
    if isinstance(found, list) and isinstance(expected, list):
        return len(found) == len(expected) and all(map(_is_close, found, expected))
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12)
    return found == expected
