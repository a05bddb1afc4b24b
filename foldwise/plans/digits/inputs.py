"""Readers for the image tables and saved networks."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from foldwise.models.networks.network import Network
from foldwise.models.networks.scoring import NetworkModel, load_networks
from foldwise.operators.array_scaler import ArrayScaler
from foldwise.operators.ordering import with_row_numbers
from foldwise.operators.splits import FULL_SPLIT
from foldwise.sources.schemas import DIGIT_CLASSES, PIXELS
from foldwise.sources.tables import read_images, read_table

ID = "scan_id"
LABEL = "label"

# Fraction of the training images (those with the highest IDs) held out for validation.
HOLDOUT_FRACTION = 0.1

SCALER = ArrayScaler("pixels", "features")


def read_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_images(spark, data_dir, "digits_train")


def read_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_images(spark, data_dir, "digits_test")


def with_image_ids(images_df: DataFrame) -> DataFrame:
    """Add ``image_id``, a one-based row number within each source, ordered by ``scan_id``."""
    partition_by = ["source"] if "source" in images_df.columns else []
    return with_row_numbers(images_df, "image_id", [ID], partition_by)


def read_networks(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, Network]:
    """Load the named networks (all by default) and validate their input and output sizes."""
    layers_df = read_table(spark, data_dir, "network_layers")
    selected_df = layers_df.filter(col("network").isin(*names)) if names else layers_df
    networks = load_networks(selected_df, len(PIXELS), DIGIT_CLASSES)
    if missing := set(names) - networks.keys():
        raise ValueError(f"no saved network is called {sorted(missing)}")
    return networks


def load_network_pipeline(
    spark: SparkSession, data_dir: str, name: str
) -> PipelineModel:
    """Build a pipeline of the pixel scaler followed by a frozen, pretrained network.

    The scaler is not saved with the network, so it is refitted on the training set.
    """
    frozen_model = NetworkModel(
        {FULL_SPLIT: read_networks(spark, data_dir, name)[name]}
    )
    return Pipeline(stages=[SCALER, frozen_model]).fit(read_train(spark, data_dir))
