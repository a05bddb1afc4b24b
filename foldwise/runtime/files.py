"""File utilities for any file system accessible to the Spark session."""

from __future__ import annotations

import io
import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

from pyspark.sql import SparkSession

_CHUNK_BYTES = 4 << 20


def join(folder: str, *names: str) -> str:
    return "/".join([str(folder).rstrip("/"), *names])


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    return _resolve(spark, path)[1].toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, join(folder, "_SUCCESS"))


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the recursive size of a folder, in bytes."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_committed_folders(spark: SparkSession, parent: str, prefix: str) -> list[str]:
    """List the names of committed table folders in ``parent`` that start with ``prefix``."""
    fs, pattern = _resolve(spark, join(escape_glob(parent), f"{prefix}*", "_SUCCESS"))
    return [
        marker.getPath().getParent().getName()
        for marker in fs.globStatus(pattern) or []
    ]


def require_replaceable(spark: SparkSession, folder: str) -> None:
    """Raise if the folder contains anything but part files and markers from a previous write."""
    fs, pattern = _resolve(spark, join(escape_glob(folder), "*"))
    for entry in fs.globStatus(pattern) or []:
        if not entry.getPath().getName().startswith(("part-", "_", ".")):
            raise FileExistsError(
                f"{folder} holds files that no job wrote, so it is not replaced"
            )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a new, uniquely named folder that is removed when the application ends."""
    path = join(parent, f"{prefix}-{uuid.uuid4().hex}")
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def remove(spark: SparkSession, folder: str) -> None:
    """Recursively delete a scratch table created by this application."""
    fs, hadoop_path = _resolve(spark, folder)
    fs.delete(hadoop_path, True)


@contextmanager
def open_atomic_write(spark: SparkSession, path: str) -> Iterator[BinaryIO]:
    """Open a file for writing that atomically replaces ``path`` once the write completes."""
    fs, hadoop_path = _resolve(spark, path)
    temp_path = _get_hadoop_class(spark, "fs.Path")(
        hadoop_path.getParent(), f".{uuid.uuid4().hex}.draft"
    )
    if fs.getScheme() == "file":
        os.makedirs(hadoop_path.getParent().toUri().getPath(), exist_ok=True)
        with open(temp_path.toUri().getPath(), "wb") as handle:
            yield handle
        os.replace(temp_path.toUri().getPath(), hadoop_path.toUri().getPath())
        return

    buffer = io.BytesIO()
    yield buffer
    buffer.seek(0)
    stream = fs.create(temp_path)
    try:
        while chunk := buffer.read(_CHUNK_BYTES):
            stream.write(chunk)
    finally:
        stream.close()
    rename_enum = _get_hadoop_class(spark, "fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    file_context = _get_hadoop_class(spark, "fs.FileContext").getFileContext(
        fs.getUri(), fs.getConf()
    )
    file_context.rename(temp_path, hadoop_path, options)


@contextmanager
def open_read(spark: SparkSession, path: str) -> Iterator[BinaryIO]:
    """Open a small file as a seekable binary stream. Remote files are read fully into memory."""
    fs, hadoop_path = _resolve(spark, path)
    if fs.getScheme() == "file":
        with open(hadoop_path.toUri().getPath(), "rb") as handle:
            yield handle
    else:
        content = spark.read.format("binaryFile").load(path).first()["content"]
        yield io.BytesIO(content)


def _get_hadoop_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.{name}")


def _resolve(spark: SparkSession, path: str):
    hadoop_path = _get_hadoop_class(spark, "fs.Path")(str(path))
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)
