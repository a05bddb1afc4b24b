"""Saving and loading fitted stages and pipelines.

A saved model is a directory. Fitted tables are stored as Parquet, and ``model.npz`` holds the
numeric arrays and JSON metadata for everything else. That file is replaced last and atomically, so
a reader sees either the previous model or the new one. Nothing is pickled.
"""

from __future__ import annotations

import dataclasses
import importlib
import json
import uuid
from collections.abc import Callable
from typing import Any

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from foldwise.runtime import files
from foldwise.runtime.scratch import MaterializedTable, materialize

MODEL_FILE = "model.npz"


def has_model(spark: SparkSession, model_dir: str) -> bool:
    return files.exists(spark, files.join(model_dir, MODEL_FILE))


def save_model(spark: SparkSession, model: Any, model_dir: str) -> None:
    """Save a stage, a ``PipelineModel`` of stages, or any dataclass composed of them."""
    arrays: dict[str, np.ndarray] = {}

    def serialize(value: Any) -> Any:
        if value is None or isinstance(value, (bool, int, float, str)):
            return value
        if isinstance(value, list):
            return [serialize(item) for item in value]
        if isinstance(value, (tuple, range)):
            return {"tuple": [serialize(item) for item in value]}
        if isinstance(value, dict):
            return {
                "pairs": [
                    [serialize(key), serialize(item)] for key, item in value.items()
                ]
            }
        if isinstance(value, np.ndarray):
            name = f"array{len(arrays)}"
            arrays[name] = value
            return {"array": name}
        if isinstance(value, MaterializedTable):
            name = f"table-{uuid.uuid4().hex}"
            saved = materialize(value.frame, files.join(model_dir, name))
            schema = saved.frame.schema.jsonValue()
            return {
                "table": name,
                "schema": schema,
                "rows": saved.rows,
                "bytes": saved.bytes,
            }
        if isinstance(value, PipelineModel):
            return {"pipeline": [serialize(stage) for stage in value.stages]}
        if dataclasses.is_dataclass(value):
            field_names = [
                field.name for field in dataclasses.fields(value) if field.init
            ]
            return {
                "module": type(value).__module__,
                "class": type(value).__name__,
                "fields": {
                    name: serialize(getattr(value, name)) for name in field_names
                },
            }
        raise TypeError(f"cannot save a value of type {type(value).__name__}")

    metadata = np.frombuffer(json.dumps(serialize(model)).encode(), np.uint8)
    with files.open_atomic_write(spark, files.join(model_dir, MODEL_FILE)) as handle:
        np.savez(handle, description=metadata, **arrays)


def load_model(spark: SparkSession, model_dir: str) -> Any:
    """Load a model written by ``save_model``. Fitted tables are read lazily from ``model_dir``."""

    def deserialize(value: Any) -> Any:
        match value:
            case list():
                return [deserialize(item) for item in value]
            case {"tuple": items}:
                return tuple(deserialize(items))
            case {"pairs": pairs}:
                return dict(deserialize(pairs))
            case {"array": name}:
                return arrays[name]
            case {
                "table": name,
                "schema": schema,
                "rows": num_rows,
                "bytes": num_bytes,
            }:
                reader = spark.read.schema(StructType.fromJson(schema))
                return MaterializedTable(
                    reader.parquet(files.join(model_dir, name)), num_rows, num_bytes
                )
            case {"pipeline": stages}:
                return PipelineModel(deserialize(stages))
            case {"module": module, "class": name, "fields": fields}:
                cls = getattr(importlib.import_module(module), name)
                if not dataclasses.is_dataclass(cls):
                    raise ValueError(f"{module}.{name} cannot be part of a saved model")
                return cls(
                    **{field: deserialize(item) for field, item in fields.items()}
                )
        return value

    with (
        files.open_read(spark, files.join(model_dir, MODEL_FILE)) as handle,
        np.load(handle) as arrays,
    ):
        return deserialize(json.loads(arrays["description"].tobytes()))


def load_or_fit(spark: SparkSession, model_dir: str, fit_fn: Callable[[], Any]) -> Any:
    """Load the model from ``model_dir``, fitting and saving it first if it does not exist."""
    if not has_model(spark, model_dir):
        save_model(spark, fit_fn(), model_dir)
    return load_model(spark, model_dir)
