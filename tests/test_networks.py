"""Tests for neural network scoring against a NumPy reference, and for distributed aggregation."""

from __future__ import annotations

import shutil
from dataclasses import replace

import numpy as np
import pytest
from foldwise.runtime.blocks import sum_by_key
from foldwise.sources.tables import read_table
from foldwise.streaming.digits import stream_digit_scoring
from tests.helpers import examples, read_pandas, standardize_pixels


def reference_predict_proba(data_dir: str, network: str, table: str) -> np.ndarray:
    x = standardize_pixels(
        read_pandas(data_dir, "digits_train"), read_pandas(data_dir, table)
    )
    return reference_forward_pass(
        x, read_pandas(data_dir, "network_layers").query("network == @network")
    )


def reference_forward_pass(x: np.ndarray, layers) -> np.ndarray:
    """Return a saved network's probabilities, convolving channels-first per kernel offset."""
    for layer in layers.sort_values("layer_no").to_dict("records"):
        layer_type, shape, bias = (
            layer["kind"],
            layer["shape"],
            layer["bias"].astype(float),
        )
        weights = layer["weights"].astype(float).reshape(shape) if len(bias) else None
        if layer_type == "scale":
            x = (x - layer["weights"][:784]) / layer["weights"][784:]
        elif layer_type == "dense":
            x = x @ weights.T + bias
        elif layer_type == "conv":
            out_size = x.shape[2] - shape[2] + 1
            x = bias[:, None, None] + sum(
                np.tensordot(
                    weights[:, :, i, j],
                    x[:, :, i : i + out_size, j : j + out_size],
                    (1, 1),
                )
                for i, j in np.ndindex(*shape[2:])
            ).swapaxes(0, 1)
        elif layer_type == "batchnorm":
            gamma, mean, variance = weights[:, :, None, None]
            x = gamma * (x - mean) / np.sqrt(variance + 0.001) + bias[:, None, None]
        elif layer_type in ("reshape", "flatten"):
            x = x.reshape(len(x), *(shape if len(shape) else [-1]))
        elif layer_type == "pad":
            x = np.pad(x, [(0, 0), (0, 0), (*shape, *shape), (*shape, *shape)])
        elif layer_type == "maxpool":
            x = np.max([x[:, :, i::2, j::2] for i, j in np.ndindex(2, 2)], axis=0)
        elif layer_type == "relu":
            x = np.maximum(x, 0)
        elif layer_type == "softmax":
            x = np.exp(x - np.logaddexp.reduce(x, axis=1, keepdims=True))
    return x


@pytest.mark.parametrize(
    ("query", "network"),
    [
        (stream_digit_scoring, "perceptron"),
    ],
)
def test_saved_network_predictions_match_reference(spark, small_data, query, network):
    actual = query(spark, small_data).toPandas().sort_values("scan_id")
    expected = reference_predict_proba(small_data, network, "digits_test")
    assert actual.predicted.tolist() == expected.argmax(axis=1).tolist()
    assert actual.probability.tolist() == pytest.approx(expected.max(axis=1), rel=1e-9)


def test_tree_aggregation_sums_arrays_across_many_partitions(spark):
    pair_rdd = spark.sparkContext.parallelize(range(70), 70).map(
        lambda i: (i % 2, np.full(2, i))
    )
    sums = {key: total.tolist() for key, total in sum_by_key(pair_rdd).items()}
    assert sums == {0: [1190, 1190], 1: [1225, 1225]}
