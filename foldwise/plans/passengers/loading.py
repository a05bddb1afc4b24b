"""Passenger CSV files: validation, loading and export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from foldwise.operators.tables import union_all
from foldwise.plans.passengers.inputs import read_train
from foldwise.plans.passengers.preparation import MISSING_TEXT
from foldwise.sources.csv_files import read_csv
from foldwise.sources.outputs import JobOutput
from foldwise.sources.passenger_files import (
    REJECT_REASONS,
    load_passenger_files,
    parse_passenger_lines,
)
from foldwise.sources.raw_lines import extract_header_lines, infer_column_types
from foldwise.sources.tables import read_raw_lines


def passenger_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load raw passenger files into a typed table by header name, quarantining invalid lines."""
    lines_df = read_raw_lines(spark, data_dir, "passenger_lines")
    return load_passenger_files(
        lines_df, JobOutput(spark, output_dir).path("passengers")
    ).accepted()


def passenger_csv_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted lines and rejections by reason for each raw passenger file."""
    lines_df = read_raw_lines(spark, data_dir, "passenger_lines")
    outcome = coalesce("reason", lit("accepted")).alias("outcome")
    outcomes_df = parse_passenger_lines(lines_df).select("file_name", outcome)
    counts = [
        count_if(col("outcome") == name).alias(name)
        for name in (*REJECT_REASONS, "accepted")
    ]
    # Include header rows so files with no data lines still appear in the report.
    grouped_by_file = union_all([outcomes_df, extract_header_lines(lines_df)]).groupBy(
        "file_name"
    )
    return grouped_by_file.agg(count("outcome").alias("data_lines"), *counts)


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types for each raw passenger file to expose schema mismatches between files."""
    return infer_column_types(read_raw_lines(spark, data_dir, "passenger_lines"))


def passenger_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the training table as CSV with a null token, then read it back."""
    train_df = read_train(spark, data_dir)
    output = JobOutput(spark, output_dir)
    output.table("passengers_train", train_df, null_token=MISSING_TEXT)
    return read_csv(
        spark, output.path("passengers_train"), train_df.schema, null_token=MISSING_TEXT
    )
