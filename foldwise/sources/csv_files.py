"""Readers and writers for round-tripping CSV and text files."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, format_string, monotonically_increasing_id
from pyspark.sql.types import StructType

from foldwise.functions.numeric import nan_to_null
from foldwise.runtime import files
from foldwise.runtime.scratch import materialize

# Quotes are doubled rather than escaped with a backslash, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Format for text files with one number per line.
NUMBER_LINE_FORMAT = "%.18e"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    null_token: str = "",
) -> DataFrame:
    """Read CSV files, failing on malformed records. Use ``raw_lines`` for dirty data.

    Without a schema the types are inferred, which costs an extra scan.
    """
    return spark.read.csv(
        path,
        schema,
        inferSchema=schema is None,
        enforceSchema=False,
        mode="FAILFAST",
        nullValue=null_token,
        **_CSV_OPTIONS,
    )


def write_csv(
    df: DataFrame, path: str, null_token: str = "", mode: str = "error"
) -> None:
    """Write a directory of CSV files with headers. Null and NaN become ``null_token``."""
    nan_to_null(df).write.csv(path, mode, nullValue=null_token, **_CSV_OPTIONS)


def write_small_csv(
    spark: SparkSession, path: str, header: Sequence[str], rows: Iterable[Sequence]
) -> str:
    """Write a small report as a single CSV file and return its contents."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows([header, *rows])
    with files.open_atomic_write(spark, path) as handle:
        handle.write(buffer.getvalue().encode())
    return buffer.getvalue()


def format_number_line(value: Column) -> Column:
    return format_string(NUMBER_LINE_FORMAT, value.cast("double"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``file_name``, 1-based ``line_no`` and ``line_text``.

    File names must be unique. Large files are still read in parallel: each task numbers the lines
    in its own split, and only the per-split line counts are combined to compute the offsets.
    """
    split_keys = ["file_name", "piece_start"]
    lines = materialize(
        spark.read.text(path).select(
            col("_metadata.file_name"),
            col("_metadata.file_block_start").alias("piece_start"),
            monotonically_increasing_id().alias("counter"),
            col("value").alias("line_text"),
        )
    ).frame
    sizes = lines.groupBy(*split_keys).agg(
        count("*").alias("lines"), F.max("counter").alias("last")
    )
    running_total = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("piece_start")
    )
    offsets = materialize(
        sizes.select(*split_keys, (running_total - col("last")).alias("shift"))
    )
    line_no = (col("counter") + col("shift")).alias("line_no")
    return lines.join(offsets.for_join, split_keys).select(
        "file_name", line_no, "line_text"
    )
