"""Pipeline that turns raw documents into packed training sequences.

Run it with ``python corpus_pipeline.py --input FOLDER --output FOLDER``.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
``sf_dir`` is the input table directory. Stages never truncate text, and empty input produces empty
output. Every stage except the last returns its input columns; columns that a stage does not mention
pass through unread, regardless of their names, types or null values.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from foldwise.__main__ import main
from foldwise.llm.near_duplicates.groups import NearDuplicateDetector
from foldwise.llm.packing import pack_documents
from foldwise.llm.personal_data.redaction import redact
from foldwise.llm.personal_data.selector import default_selector
from foldwise.llm.quality import drop_low_quality, plan_cascade
from foldwise.llm.tables import read_corpus_table, fit_toxicity_model
from foldwise.llm.toxicity.classifier import drop_toxic
from foldwise.runtime import files
from foldwise.runtime.scratch import materialize, temporary_tables

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text.

    The filter depends only on ``text``, so duplicate rows are either all kept or all dropped.
    """
    return drop_low_quality(docs, plan_cascade(docs))


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or higher.

    The model is trained on the labelled documents in ``sf_dir``. The score depends only on ``text``
    (null is treated as empty), so duplicate rows are either all kept or all dropped.
    """
    return drop_toxic(docs, fit_toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ``doc_id`` in each near-duplicate group and deduplicate identical rows.

    Rows with null text, no words or a null id are never treated as duplicates and are always kept.
    """
    return NearDuplicateDetector(shingle_words=5, least_percent=80).drop(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace personal data (PII) in ``text`` with placeholders and recompute ``n_chars``.

    All rows are kept, including duplicates. Null text stays null and its ``n_chars`` is unchanged.
    """
    redacted_df = redact(docs, default_selector(spark))
    if "n_chars" not in docs.columns:
        return redacted_df
    text_length = length("text").cast(docs.schema["n_chars"].dataType)
    return redacted_df.withColumn("n_chars", coalesce(text_length, "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk of ``text``, with its ``doc_id`` and position in a packed sequence.

    Duplicate rows and rows with a null id are packed normally. Equal-length chunks are ordered by
    hash. Text that is null or has no words produces a single chunk with no position.
    """
    return pack_documents(docs, with_texts=True)


STAGES: list[tuple[str, Stage]] = [
    ("quality", filter_quality),
    ("toxicity", filter_toxicity),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Filter, deduplicate, redact and pack all documents.

    Each stage's output is materialized as Parquet. If ``output_dir`` is set, outputs are kept there
    and a rerun resumes after the last completed stage. Otherwise they are written to the shared
    checkpoint directory, and each is released as soon as the next stage completes.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_output = None
    for name, stage in STAGES:
        if output_dir and (
            committed := files.list_committed_folders(spark, output_dir, f"{name}-")
        ):
            docs = spark.read.parquet(files.join(output_dir, committed[0]))
            continue
        # Each attempt writes to its own directory, so retries need not clean up partial output.
        path = (
            files.join(output_dir, f"{name}-{uuid.uuid4().hex[:8]}")
            if output_dir
            else None
        )
        with temporary_tables() as scope:
            stage_output = scope.keep(materialize(stage(spark, docs, sf_dir), path))
        if previous_output:
            previous_output.release()
        docs = stage_output.frame
        previous_output = stage_output
    return docs


if __name__ == "__main__":
    main(jobs={"pipeline": run})
