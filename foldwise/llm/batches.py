"""Arrow helpers for size-bounded UDF batches and vectorized word splitting."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from foldwise.runtime.tasks import ship_package

# Maximum input bytes a task processes at a time. A larger value gets its own slice.
SLICE_BYTES = 2 << 20


def map_arrow_slices(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    values: Column,
) -> Column:
    """Apply ``func`` to ``values`` as an Arrow UDF, in slices of about ``SLICE_BYTES``."""
    ship_package(spark)

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, slices(batch))

    return arrow_udf(evaluate, return_type)(values)


def slices(values: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of an array, each at most ``SLICE_BYTES`` or a single value."""
    if len(values) <= 1 or values.nbytes <= SLICE_BYTES:
        yield values
    else:
        yield from slices(values[: len(values) // 2])
        yield from slices(values[len(values) // 2 :])


@dataclass(frozen=True)
class DictionaryEncodedWords:
    """The words in a batch of texts, in order, as indices into a dictionary of distinct words."""

    spellings: pa.Array
    codes: np.ndarray
    texts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> DictionaryEncodedWords:
        """Split on ASCII whitespace and dictionary-encode the words. Null text yields no words."""
        parts = pc.ascii_split_whitespace(texts.fill_null(""))
        words = parts.flatten()
        is_nonempty = pc.not_equal(words, "")
        encoded = words.filter(is_nonempty).dictionary_encode()
        text_indices = pc.list_parent_indices(parts).filter(is_nonempty)
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), text_indices.to_numpy()
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )
