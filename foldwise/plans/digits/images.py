"""Ingestion, ID assignment, profiling and scaling of digit images."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_distinct,
    lit,
    posexplode,
    sqrt,
    when,
)

from foldwise.functions.arrays import reshape_to_matrix
from foldwise.functions.numeric import integer_divide
from foldwise.operators.array_scaler import array_moments
from foldwise.operators.ordering import ROW_INDEX_COL, with_positional_columns
from foldwise.operators.splits import SPLIT_COL, with_split
from foldwise.operators.tables import union_with_source, union_all
from foldwise.operators.validation import is_held_out
from foldwise.plans.digits.inputs import (
    HOLDOUT_FRACTION,
    ID,
    LABEL,
    SCALER,
    read_test,
    read_train,
    with_image_ids,
)
from foldwise.sources.digit_files import load_digit_files
from foldwise.sources.outputs import JobOutput
from foldwise.sources.schemas import IMAGE_SIDE
from foldwise.sources.tables import read_raw_lines, table_path


def digit_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest raw image files, quarantine invalid lines and assign each image a stable ID."""
    lines_df = read_raw_lines(spark, data_dir, "digit_lines")
    load_result = load_digit_files(
        lines_df, JobOutput(spark, output_dir).path("images")
    )
    is_valid = col("reason").isNull().alias("valid")
    images_df = union_all([load_result.accepted(), load_result.quarantined()])
    return images_df.select(
        "source", "image_id", "file_name", "line_no", is_valid, LABEL, "pixels"
    )


def digit_dataset_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the image, feature and class counts used to size a network."""
    train_df, test_df = (
        spark.read.parquet(table_path(data_dir, name))
        for name in ("digits_train", "digits_test")
    )
    pixel_cols, test_pixel_cols = (
        set(df.columns) - {ID, LABEL} for df in (train_df, test_df)
    )
    if pixel_cols != test_pixel_cols:
        raise ValueError(
            f"the tables differ in the pixel columns {sorted(pixel_cols ^ test_pixel_cols)}"
        )
    shape_cols = [count("*").alias("images"), lit(len(pixel_cols)).alias("features")]
    num_classes = count_distinct(LABEL).cast("int").alias("classes")
    return union_with_source(
        {
            "train": train_df.agg(*shape_cols, num_classes),
            "test": test_df.agg(*shape_cols),
        }
    )


def digit_image_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshape each test image into a 28x28 grid, numbering the images in ``scan_id`` order."""
    grid = reshape_to_matrix("pixels", IMAGE_SIDE, IMAGE_SIDE).alias("grid")
    return with_image_ids(read_test(spark, data_dir)).select("image_id", ID, grid)


def digit_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the training images and hold out the last 10% for validation."""
    columns = {
        "image_id": col(ROW_INDEX_COL) + 1,
        "split": when(is_held_out(HOLDOUT_FRACTION), "validation").otherwise("fit"),
    }
    labels_df = read_train(spark, data_dir).select(ID, LABEL)
    return with_positional_columns(labels_df, columns, [ID]).select(
        ID, "image_id", LABEL, "split"
    )


def pixel_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pixel's mean, standard deviation and scaling divisor (1 for constant pixels)."""
    moments_df = array_moments(
        with_split(read_train(spark, data_dir)), "pixels", [SPLIT_COL]
    )
    pixels_df = moments_df.select(
        posexplode(arrays_zip("mean", "variance")).alias("pixel", "of")
    )
    stddev = sqrt("of.variance")
    return pixels_df.select(
        "pixel",
        integer_divide(col("pixel"), IMAGE_SIDE).cast("int").alias("grid_row"),
        (col("pixel") % IMAGE_SIDE).alias("grid_col"),
        "of.mean",
        stddev.alias("deviation"),
        when(stddev > 0, stddev).otherwise(1.0).alias("divisor"),
    )


def standardize_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each test image's pixel array using the training set statistics."""
    scaler_model = SCALER.fit(read_train(spark, data_dir))
    return scaler_model.transform(read_test(spark, data_dir)).select(ID, "features")
