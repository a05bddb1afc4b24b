"""Lossless dictionary encoding of numeric rows at about one byte per value.

Pixels, counts and categories have low cardinality per feature, regardless of scaling. Each
feature's most frequent values are replaced by their codebook index. All other values are marked
with an escape code and stored unencoded.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_ESCAPE_CODE = 255


@dataclass(frozen=True)
class Codebook:
    """The most frequent ``values`` of each feature, as one row per feature in ascending order."""

    values: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> Codebook:
        values = np.full((matrix.shape[1], _ESCAPE_CODE + 1), np.inf, matrix.dtype)
        for dictionary, column in zip(values, matrix.T):
            distinct, counts = np.unique(column, return_counts=True)
            most_frequent = distinct[np.argsort(-counts, kind="stable")[:_ESCAPE_CODE]]
            dictionary[: len(most_frequent)] = np.sort(most_frequent)
        return cls(values)

    def encode(self, matrix: np.ndarray) -> EncodedRows:
        if matrix.shape[1] != len(self.values):
            raise ValueError("feature arrays differ in length")
        codes = np.empty(matrix.shape[::-1], np.uint8)
        for feature_codes, dictionary, column in zip(
            codes, self.values, map(np.ascontiguousarray, matrix.T)
        ):
            indices = dictionary[:_ESCAPE_CODE].searchsorted(column)
            feature_codes[:] = np.where(
                dictionary.take(indices) == column, indices, _ESCAPE_CODE
            )
        codes = np.ascontiguousarray(codes.T)
        return EncodedRows(self, codes, matrix[codes == _ESCAPE_CODE])

    def read(self, column: pa.Array | pa.ChunkedArray) -> EncodedRows:
        """Deserialize rows produced by ``EncodedRows.to_arrow``."""
        rows = column.to_pylist()
        num_features = len(self.values)
        codes = np.frombuffer(b"".join(row[:num_features] for row in rows), np.uint8)
        escaped_values = np.frombuffer(
            b"".join(row[num_features:] for row in rows), self.values.dtype
        )
        return EncodedRows(self, codes.reshape(len(rows), num_features), escaped_values)


class EncodedRows:
    """A matrix of codes, plus the values missing from the codebook in row-major order."""

    def __init__(
        self, codebook: Codebook, codes: np.ndarray, escaped_values: np.ndarray
    ) -> None:
        self.book = codebook
        self.codes = codes
        self.unlisted = escaped_values
        self.starts = np.append(
            0, np.count_nonzero(codes == _ESCAPE_CODE, axis=1).cumsum()
        )

    def __len__(self) -> int:
        return len(self.codes)

    def __getitem__(self, rows: np.ndarray | slice) -> np.ndarray:
        """Decode the selected rows to their original values."""
        codes, values = self.codes[rows], self.book.values
        matrix = values.take(
            codes + np.arange(0, values.size, _ESCAPE_CODE + 1), mode="wrap"
        )
        starts = self.starts[:-1][rows]
        ends = self.starts[1:][rows]
        if (escape_counts := ends - starts).any():
            escape_indices = np.repeat(
                ends - escape_counts.cumsum(), escape_counts
            ) + np.arange(escape_counts.sum())
            matrix.put(
                np.flatnonzero(codes == _ESCAPE_CODE), self.unlisted[escape_indices]
            )
        return matrix

    @property
    def shape(self) -> tuple[int, int]:
        return self.codes.shape

    def to_arrow(self) -> pa.Array:
        """Serialize each row as one binary value: its codes followed by its escaped values."""
        escaped_by_row = np.split(self.unlisted, self.starts[1:-1])
        serialized_rows = [
            codes.tobytes() + escaped.tobytes()
            for codes, escaped in zip(self.codes, escaped_by_row)
        ]
        return pa.array(serialized_rows, pa.binary())
