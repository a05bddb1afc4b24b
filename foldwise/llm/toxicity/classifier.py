"""Train the toxicity model on a bounded sample and score each document's full text."""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, sha2, xxhash64

from foldwise.llm.batches import map_arrow_slices
from foldwise.llm.expressions import null_to_empty
from foldwise.llm.toxicity.model import SubwordSoftmax, SoftmaxTrainer
from foldwise.llm.toxicity.subwords import SubwordHasher
from foldwise.runtime.scratch import materialize, temporary_tables
from foldwise.runtime.sharing import share
from foldwise.runtime.tasks import ship_package


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    sample_rows: int = 20_000,
    sample_bytes: int = 32 << 20,
    hasher: SubwordHasher = SubwordHasher(),
    trainer: SoftmaxTrainer = SoftmaxTrainer(),
) -> SubwordSoftmax:
    """Train a toxicity model on labelled documents, using only their text for features.

    Sampling is hash-based and capped at ``sample_rows`` untruncated texts and ``sample_bytes``
    bytes. Rows with a null id or a label other than 0 or 1 are ignored. Texts are deduplicated and
    treated as toxic if any duplicate is labelled toxic. If there are no labelled texts, the model
    classifies everything as non-toxic.
    """
    spark = documents.sparkSession
    ship_package(spark)
    sampled_labels = (
        labels.select(
            col(id_col).alias("id"), col(label_col).cast("int").alias("label")
        )
        .filter(col("id").isNotNull() & col("label").isin(0, 1))
        .orderBy(xxhash64("id"), "id", "label")
        .limit(sample_rows)
    )
    texts = documents.select(
        col(id_col).alias("id"), null_to_empty(text_col).alias("text")
    )

    def fit(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by("text")
        model = trainer.fit(
            hasher, sample["text"].combine_chunks(), sample["label"].to_numpy()
        )
        return pa.table({"model": [pickle.dumps(model)]})

    with temporary_tables():
        sample = _limit_to_byte_budget(
            texts.join(broadcast(sampled_labels), "id"), sample_bytes
        )
        model_rows = (
            sample.groupBy(lit(0).alias("all"))
            .applyInArrow(fit, "model binary")
            .collect()
        )
    if model_rows:
        return pickle.loads(model_rows[0].model)
    return trainer.fit(hasher, pa.array([""]), np.zeros(1, np.int32))


def with_toxicity(
    documents: DataFrame,
    model: SubwordSoftmax,
    text_col: str = "text",
    output_col: str = "score",
) -> DataFrame:
    """Add or replace ``output_col`` with the probability that each row's text is toxic.

    Null and empty texts get the model's base rate. Identical texts get identical scores.
    """
    return documents.withColumn(output_col, _score(documents, model, text_col))


def drop_toxic(
    documents: DataFrame,
    model: SubwordSoftmax,
    text_col: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    return documents.filter(_score(documents, model, text_col) < threshold)


def _score(documents: DataFrame, model: SubwordSoftmax, text_col: str) -> Column:
    spark = documents.sparkSession
    shared_model = share(spark, model)
    return map_arrow_slices(
        spark,
        lambda texts: pa.array(shared_model.value.probabilities(texts)),
        "double",
        col(text_col),
    )


def _limit_to_byte_budget(labelled: DataFrame, max_bytes: int) -> DataFrame:
    """Deduplicate texts and take them in digest order, up to a total of ``max_bytes``."""
    eligible = labelled.filter(octet_length("text") < max_bytes)
    deduplicated = materialize(
        eligible.groupBy("text")
        .agg(F.max("label").alias("label"))
        .withColumns({"digest": sha2("text", 256), "bytes": octet_length("text")})
    ).frame
    running_totals = deduplicated.select(
        "digest", F.sum("bytes").over(Window.orderBy("digest")).alias("total")
    )
    return deduplicated.filter(
        col("digest")
        <= running_totals.filter(col("total") <= max_bytes)
        .agg(F.max("digest"))
        .scalar()
    )
