"""Validation and ID assignment for raw image files, which have no natural key."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, exists, get, isnull, size, split, when

from foldwise.operators.ordering import ROW_INDEX_COL, compute_row_positions
from foldwise.sources.raw_lines import LoadedFiles, data_lines, build_header_metadata
from foldwise.sources.schemas import MAX_PIXEL_VALUE, DIGIT_CLASSES, PIXELS


def parse_digit_lines(lines: DataFrame, last_ids: Mapping[str, int]) -> DataFrame:
    """Parse each data line into ``source``, ``image_id``, ``label`` and ``pixels``.

    IDs are assigned by file name and line number, continuing from the source's entry in
    ``last_ids``. An invalid line still gets an ID, with null values and a rejection ``reason``.
    """
    headers = build_header_metadata(
        lines,
        width=lambda header: size(split(header, ",")),
        source=lambda header: when(header.startswith("label"), "train").otherwise(
            "test"
        ),
    )
    indexed_df = compute_row_positions(
        data_lines(lines, headers), ["file_name", "line_no"], ["source"]
    ).frame

    text = col("line_text")
    numbers = col("numbers")
    is_labelled = col("source") == "train"
    label = when(is_labelled, get(numbers, 0))
    pixels = F.slice(numbers, 1 + is_labelled.cast("int"), len(PIXELS))
    is_too_large = exists(numbers, isnull) | (array_max(numbers) > MAX_PIXEL_VALUE)
    reason = (
        when(size(numbers) != col("width"), "wrong_width")
        .when(_has_malformed_field(text), "bad_value")
        .when(is_too_large | (label >= DIGIT_CLASSES), "out_of_range")
    )
    last_id = when(is_labelled, last_ids.get("train", 0)).otherwise(
        last_ids.get("test", 0)
    )
    is_valid = col("reason").isNull()
    return (
        indexed_df.withColumn("numbers", split(text, ",").try_cast("array<int>"))
        .withColumn("reason", reason)
        .select(
            "file_name",
            "line_no",
            "source",
            (last_id + col(ROW_INDEX_COL) + 1).alias("image_id"),
            when(is_valid, label).alias("label"),
            when(is_valid, pixels).alias("pixels"),
            "reason",
            "line_text",
        )
    )


def load_digit_files(lines: DataFrame, table_dir: str) -> LoadedFiles:
    """Incrementally load new files into the table in ``table_dir``. Existing IDs never change."""
    columns_ddl = "source string, image_id long, label int, pixels array<int>"
    loaded = LoadedFiles.at(lines.sparkSession, table_dir, columns_ddl)
    last_ids = dict(loaded.table.read().groupBy("source").max("image_id").collect())
    loaded.load(lines, lambda new_lines: parse_digit_lines(new_lines, last_ids))
    return loaded


def _has_malformed_field(text: Column) -> Column:
    has_empty_field = text.contains(",,") | text.startswith(",") | text.endswith(",")
    return has_empty_field | text.rlike("[^0-9,]")
