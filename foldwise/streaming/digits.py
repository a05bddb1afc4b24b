"""Streaming jobs for digit images."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from foldwise.operators.persistence import load_or_fit
from foldwise.plans.digits.inputs import ID, LABEL, load_network_pipeline
from foldwise.sources.batches import KeyedTable
from foldwise.sources.outputs import JobOutput
from foldwise.sources.tables import pack_pixels
from foldwise.streaming.runner import (
    run_available_now,
    make_idempotent_handler,
    read_stream,
)


def stream_digit_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score incoming images with the saved perceptron and append the predictions."""
    output = JobOutput(spark, output_dir)
    model = load_or_fit(
        spark,
        output.path("model"),
        lambda: load_network_pipeline(spark, data_dir, "perceptron"),
    )
    images = pack_pixels(read_stream(spark, data_dir, "digits_test"))
    predictions = model.transform(images).select(ID, "predicted", "probability")
    writer = predictions.writeStream.format("parquet").option(
        "path", output.path("predictions")
    )
    run_available_now(writer, output)
    return spark.read.schema(predictions.schema).parquet(output.path("predictions"))


def stream_class_pixel_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a running mean and variance per digit and pixel as labelled images arrive.

    The state is a count and two integer sums per digit and pixel, so it is bounded, and the
    result is bitwise identical regardless of how the images are batched.
    """
    output = JobOutput(spark, output_dir)
    schema = f"{LABEL} int, pixel int, images long, mean double, variance double"
    table = KeyedTable(spark, output.path("pixel_statistics"), schema, [LABEL, "pixel"])

    images = pack_pixels(read_stream(spark, data_dir, "digits_train"))
    pixels_df = images.select(LABEL, posexplode("pixels").alias("pixel", "value"))
    count, total, sum_squares = (
        aggregate.cast("decimal(18, 0)")
        for aggregate in (
            F.count("*"),
            F.sum("value"),
            F.sum(col("value") * col("value")),
        )
    )
    stats_df = pixels_df.groupBy(LABEL, "pixel").agg(
        F.count("*").alias("images"),
        (F.sum("value") / F.count("*")).alias("mean"),
        ((count * sum_squares - total * total).cast("double") / F.pow(count, 2)).alias(
            "variance"
        ),
    )
    upsert = make_idempotent_handler(
        table, lambda df, batch_id: table.upsert(batch_id, df)
    )
    run_available_now(
        stats_df.writeStream.outputMode("update").foreachBatch(upsert), output
    )
    return table.read()
