"""Helpers for reading the corpus tables and training the toxicity model on their labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from foldwise.llm.toxicity.classifier import fit_toxicity
from foldwise.llm.toxicity.model import SubwordSoftmax
from foldwise.runtime import files
from foldwise.runtime.groups import ensure_parallelism
from foldwise.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table, repartitioning it across all cores if it is a single small file."""
    path = table_path(data_dir, table_name)
    df = spark.read.parquet(path)
    if len(df.inputFiles()) != 1:
        return df
    return ensure_parallelism(df, files.get_size_bytes(spark, path), by=df.columns[:1])


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return true for the 20% of documents that are held out from model training."""
    return coalesce(crc32(col(id_col).cast("string")) % 5 == 0, lit(False))


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> SubwordSoftmax:
    """Train the toxicity model on the labeled documents that are not held out."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return fit_toxicity(documents, labels.filter(~is_held_out()))
