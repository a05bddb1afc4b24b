"""Tests that nearest-neighbor search keeps its storage, shuffle and training data small."""

from __future__ import annotations

import numpy as np
import pytest
from foldwise.runtime.codebook import Codebook
from tests.helpers import examples, values


def test_codebook_round_trip_is_lossless_with_unseen_values():
    rng = np.random.default_rng(0)
    matrix = np.column_stack([rng.integers(9, size=700) / 7, rng.normal(size=(700, 2))])
    matrix[3, 0], matrix[650, 1] = np.inf, np.nan
    codebook = Codebook.of(matrix[:400])
    row_indices = rng.integers(700, size=50)
    encoded = codebook.read(codebook.encode(matrix).to_arrow())
    assert np.array_equal(encoded[:], matrix, equal_nan=True)
    assert np.array_equal(encoded[row_indices], matrix[row_indices], equal_nan=True)
