"""Batch scoring from a checkpoint table of network layers saved per training run and epoch."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, explode, lit

from foldwise.models.model_table import apply_model_table
from foldwise.models.networks.scoring import assemble_network
from foldwise.runtime.arrow import to_matrix
from foldwise.runtime.limits import block_capacity
from foldwise.runtime.scratch import materialize


def get_latest_complete_checkpoints(checkpoints_df: DataFrame) -> DataFrame:
    """Return deduplicated layers for each run's latest epoch with all ``layer_count`` layers."""
    keys = ["run_id", "epoch"]
    layers_df = checkpoints_df.filter(col("layer_no").between(1, col("layer_count")))
    counts_df = layers_df.groupBy(*keys, "layer_count").agg(
        count_distinct("layer_no").alias("saved")
    )
    latest_df = (
        counts_df.filter("saved = layer_count")
        .groupBy("run_id")
        .agg(F.max("epoch").alias("epoch"))
    )
    return layers_df.join(materialize(latest_df).for_join, keys).dropDuplicates(
        [*keys, "layer_no"]
    )


def score_with_checkpoints(
    checkpoints_df: DataFrame, df: DataFrame, num_inputs: int, num_outputs: int
) -> DataFrame:
    """Return the ``epoch``, ``predicted`` label and its ``probability`` per run and row ``id``.

    The networks stay distributed as a table. Each scores blocks of ``features`` in separate tasks.
    """
    spark = df.sparkSession
    checkpoints_df = materialize(checkpoints_df).frame

    def score_batch(layers: pa.Table, batch: pa.Table) -> pa.Table:
        network = assemble_network(
            f"run {layers['run_id'][0]}", layers, num_inputs, num_outputs
        )
        probabilities = network.probabilities(to_matrix(batch["features"]))
        predictions = {
            "epoch": pa.repeat(layers["epoch"][0], len(batch)),
            "predicted": pa.array(probabilities.argmax(axis=1), pa.int32()),
            "probability": probabilities.max(axis=1),
        }
        return pa.table({name: batch[name] for name in ("run_id", "id")} | predictions)

    run_ids = lit(
        [run_id for (run_id,) in checkpoints_df.select("run_id").distinct().collect()]
    )
    per_run_df = df.select(
        "id", "features", explode(run_ids.cast("array<long>")).alias("run_id")
    )
    id_type = dict(df.dtypes)["id"]
    rows_per_task = block_capacity(spark, num_inputs)
    schema = f"run_id long, id {id_type}, epoch int, predicted int, probability double"
    return apply_model_table(
        checkpoints_df, per_run_df, ["run_id"], rows_per_task, score_batch, schema
    )
