"""Ingestion of untrusted CSV files, given as ``file_name``, ``line_no`` and ``line_text``.

``csv_files.read_lines`` reads files into that schema. Lines are never grouped by file, so one
huge file parallelizes as well as many small ones.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    lit,
    posexplode,
    posexplode_outer,
    sha2,
    size,
    when,
)

from foldwise.functions.csv_fields import DECIMAL_PATTERN, parse_header, parse_values
from foldwise.operators.lookup import lookup_join
from foldwise.runtime.scratch import MaterializedTable, materialize
from foldwise.sources.batches import AppendTable

# Integers of up to 18 digits, which always fit in 64 bits.
_SAFE_INTEGER_PATTERN = r"\A-?[0-9]{1,18}\z"
_TYPES_BY_WIDTH = ["bigint", "double", "string"]


def extract_header_lines(lines: DataFrame) -> DataFrame:
    """Return one row per file with its ``header``."""
    headers = lines.filter(col("line_no") == 1)
    return headers.select("file_name", col("line_text").alias("header")).distinct()


def build_header_metadata(
    lines: DataFrame, **extractors: Callable[[Column], Column]
) -> MaterializedTable:
    """Materialize each file's header hash and one header-derived column per named extractor."""
    extractors = {"header_digest": lambda header: sha2(header, 256), **extractors}
    metadata_cols = [
        extract(col("header")).alias(name) for name, extract in extractors.items()
    ]
    return materialize(extract_header_lines(lines).select("file_name", *metadata_cols))


def data_lines(lines: DataFrame, headers: MaterializedTable) -> DataFrame:
    """Deduplicate lines, join their file's header metadata, and drop empty and header lines."""
    joined_df = lookup_join(lines.distinct(), headers, ["file_name"])
    text = col("line_text")
    is_data = (text != "") & (sha2(text, 256) != col("header_digest"))
    return joined_df.filter(is_data).drop("header_digest")


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Return the narrowest compatible type and the non-null count for each file and column.

    Lines with more or fewer fields than their header are ignored.
    """
    headers = build_header_metadata(
        lines, width=lambda header: size(parse_header(header))
    )
    parsed_df = data_lines(lines, headers).withColumn(
        "values", parse_values(col("line_text"))
    )
    valid_values = when(size("values") == col("width"), col("values"))
    fields_df = parsed_df.select(
        "file_name", posexplode_outer(valid_values).alias("place", "value")
    )

    value = col("value")
    type_rank = (
        when(value.rlike(_SAFE_INTEGER_PATTERN), 0)
        .when(value.rlike(DECIMAL_PATTERN), 1)
        .when(value.isNotNull(), 2)
    )
    inferred_df = fields_df.groupBy("file_name", "place").agg(
        get(lit(_TYPES_BY_WIDTH), F.max(type_rank)).alias("inferred_type"),
        count(value).alias("non_null"),
    )
    column_names = posexplode(parse_header(col("header"))).alias("place", "column_name")
    columns_df = extract_header_lines(lines).select("file_name", column_names)
    return columns_df.join(inferred_df, ["file_name", "place"], "left").select(
        "file_name",
        (col("place") + 1).alias("column_no"),
        "column_name",
        "inferred_type",
        coalesce("non_null", lit(0)).alias("non_null"),
    )


@dataclass(frozen=True)
class LoadedFiles:
    """The accepted and quarantined lines of all files loaded so far.

    Each load writes both, along with its file manifest, as partitions of a single batch. Every
    line is therefore parsed once, and all three partitions are committed atomically.
    """

    table: AppendTable

    @classmethod
    def at(cls, spark: SparkSession, table_dir: str, columns_ddl: str) -> LoadedFiles:
        """Open the table in ``table_dir``, with parsed columns defined by ``columns_ddl``."""
        schema = f"file_name string, line_no long, {columns_ddl}, reason string, line_text string"
        return cls(AppendTable(spark, table_dir, f"{schema}, status string"))

    def load(self, lines: DataFrame, parse: Callable[[DataFrame], DataFrame]) -> None:
        """Append new files. ``parse`` returns their data lines, with a ``reason`` if invalid."""
        batch_id = self.table.next_batch()
        if batch_id > 0:
            loaded = materialize(
                self._with_status("file").select("file_name", lit(True).alias("known"))
            )
            lines = (
                lookup_join(lines, loaded, ["file_name"])
                .filter("known is null")
                .drop("known")
            )
            if extract_header_lines(lines).isEmpty():
                return
        is_rejected = col("reason").isNotNull()
        parsed_df = parse(lines).withColumns(
            {
                "line_text": when(is_rejected, col("line_text")),
                "status": when(is_rejected, "quarantined").otherwise("accepted"),
            }
        )
        manifest_df = extract_header_lines(lines).select(
            "file_name", lit("file").alias("status")
        )
        batch_df = parsed_df.unionByName(manifest_df, allowMissingColumns=True)
        self.table.append(batch_id, batch_df, partition_by=["status"])

    def accepted(self) -> DataFrame:
        return self._with_status("accepted").drop("reason", "line_text")

    def quarantined(self) -> DataFrame:
        """Return the rejected lines with their ``reason`` and ``line_text``."""
        return self._with_status("quarantined")

    def _with_status(self, status: str) -> DataFrame:
        return self.table.read().filter(col("status") == status).drop("status")
