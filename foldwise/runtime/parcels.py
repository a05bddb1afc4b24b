"""Compressed serialization of NumPy values for transfer between tasks."""

from __future__ import annotations

import pickle
from typing import Any

import pyarrow as pa

_CODEC = "zstd"
_LENGTH_PREFIX_BYTES = 8


def serialize_compressed(value: Any) -> bytes:
    pickled = pickle.dumps(value, pickle.HIGHEST_PROTOCOL)
    return len(pickled).to_bytes(_LENGTH_PREFIX_BYTES) + pa.compress(
        pickled, _CODEC, asbytes=True
    )


def deserialize_compressed(parcel: bytes) -> Any:
    compressed = memoryview(parcel)[_LENGTH_PREFIX_BYTES:]
    return pickle.loads(pa.decompress(compressed, uncompressed_size(parcel), _CODEC))


def uncompressed_size(parcel: bytes) -> int:
    """Return the uncompressed size in bytes, read from the length prefix."""
    return int.from_bytes(parcel[:_LENGTH_PREFIX_BYTES])
