"""Readers for the input tables, each a Parquet file or directory named ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from foldwise.functions.arrays import to_array
from foldwise.functions.numeric import nan_to_null
from foldwise.runtime import files
from foldwise.runtime.groups import ensure_parallelism
from foldwise.runtime.scratch import MaterializedTable, measure_table
from foldwise.sources.csv_files import read_lines
from foldwise.sources.schemas import PIXELS, SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return files.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's declared columns, validating the schema and converting NaN to null."""
    return nan_to_null(
        _read_validated(spark, data_dir, name).select(*SCHEMAS[name].names)
    )


def read_raw_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw CSV lines from their table, falling back to the files in directory ``name``."""
    if files.exists(spark, table_path(data_dir, name)):
        return read_table(spark, data_dir, name)
    return read_lines(spark, files.join(data_dir, name))


def read_lookup_table(
    spark: SparkSession, data_dir: str, name: str
) -> MaterializedTable:
    """Read a lookup table and measure its size, which determines whether it is broadcast."""
    return measure_table(read_table(spark, data_dir, name))


def read_images(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an image table with packed pixels, in enough partitions for compute-heavy work."""
    size_bytes = files.get_size_bytes(spark, table_path(data_dir, name))
    return ensure_parallelism(
        pack_pixels(_read_validated(spark, data_dir, name)), size_bytes, by=["scan_id"]
    )


def pack_pixels(images: DataFrame) -> DataFrame:
    """Pack the hundreds of pixel columns into one array to keep downstream query plans small."""
    passthrough_cols = [name for name in ("scan_id", "label") if name in images.columns]
    return images.select(*passthrough_cols, to_array(PIXELS).alias("pixels"))


def validate_schema(name: str, actual: StructType, expected: StructType) -> None:
    """Raise ``ValueError`` on missing columns or type mismatches. Extra columns are allowed."""
    types = {field.name: field.dataType.simpleString() for field in actual}
    mismatches = [
        f"{field.name} is {types.get(field.name, 'absent')}, not {field.dataType.simpleString()}"
        for field in expected
        if types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise ValueError(f"{name} does not match its schema: {'; '.join(mismatches)}")


def _read_validated(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    validate_schema(name, df.schema, SCHEMAS[name])
    return df
