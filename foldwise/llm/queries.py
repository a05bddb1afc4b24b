"""Queries that apply each corpus operator to a full table and summarize the result per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    concat_ws,
    crc32,
    get,
    lit,
    octet_length,
    sha2,
    size,
    transform,
    unhex,
)

from foldwise.llm import quality
from foldwise.llm.bpe import BytePairCodec, with_encoding_and_decoding
from foldwise.llm.expressions import null_to_empty
from foldwise.llm.licenses import with_licenses
from foldwise.llm.near_duplicates.groups import NearDuplicateDetector
from foldwise.llm.packing import pack_documents
from foldwise.llm.personal_data.generators import STRICT_GENERATORS
from foldwise.llm.personal_data.redaction import with_personal_data_spans
from foldwise.llm.personal_data.selector import default_selector
from foldwise.llm.sharding import with_shards
from foldwise.llm.tables import is_held_out, read_corpus_table, fit_toxicity_model
from foldwise.llm.top_k import quantize, top_k
from foldwise.llm.toxicity.classifier import with_toxicity
from foldwise.llm.warc.archives import read_captures, write_archives
from foldwise.llm.warc.index import build_capture_index
from foldwise.runtime import files
from foldwise.runtime.scratch import scratch_path

SHARDS = 40
ROW_OVERHEAD_BYTES = 16
VOCABULARY = "word_bpe_49k.json"


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, and flag those held out from training."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    scored_df = with_toxicity(documents, fit_toxicity_model(spark, data_dir))
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for every document and flag whether it passes the quality rules.

    ``base_failed`` marks the documents that are too short or too repetitive.
    """
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    metric_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated_df = quality.with_quality(
        documents, quality.plan_cascade(documents), report=metric_names
    )
    base_failed = quality.TOO_SHORT.rejects(evaluated_df) | quality.REPETITIVE.rejects(
        evaluated_df
    )
    return evaluated_df.select(
        "doc_id", *metric_names, base_failed.alias("base_failed"), "kept"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with word-bigram Jaccard similarity >= 0.8, and mark one per group as kept."""
    return NearDuplicateDetector(shingle_words=2).groups(
        read_corpus_table(spark, data_dir, "documents")
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching license, if any, and a list of all its matches."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    matches = col("licenses")
    return with_licenses(documents).select(
        "doc_id",
        get(matches, 0).license.alias("license"),
        get(matches, 0).dice.alias("dice"),
        array_join(matches.license, ",").alias("licenses"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbors by inner product for every 50th vector, excluding self-matches."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        col("vec_id").alias("id"), quantize("embedding", 256).alias("vector")
    )
    neighbors = top_k(vectors.filter(col("id") % 50 == 0), vectors, k=5)
    return neighbors.withColumnRenamed("candidate_id", "vec_id")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in every document; count and hash the strict matches."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    annotated_df = with_personal_data_spans(documents, default_selector(spark))
    strict_spans = F.filter("spans", lambda span: span.strict)

    def count_strict_spans(kind: str) -> Column:
        other_count = size(array_remove(strict_spans.kind, kind))
        return (size(strict_spans) - other_count).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(span_strings, ",")

    return annotated_df.select(
        "doc_id",
        *[count_strict_spans(generator.kind) for generator in STRICT_GENERATORS],
        sha2(format_spans(strict_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 512 to 4,096 words."""
    return pack_documents(read_corpus_table(spark, data_dir, "documents"))


def archived_captures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, read them back and index them by URL key and time.

    Files are written to ``archives`` under ``output_dir``, or to a scratch directory by default.
    """
    archive_dir = (
        files.join(output_dir, "archives")
        if output_dir
        else scratch_path(spark, "archives")
    )
    manifest = write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return build_capture_index(read_captures(manifest)).select(
        col("capture_id").alias("page_id"),
        *("payload_bytes", "payload_digest", "record_type", "refers_to"),
        *("url_key", "position", "capture_no", "changed"),
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards balanced by byte size, co-locating identical texts."""
    text = null_to_empty("text")
    sizes_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
        unhex(sha2(text, 256)).alias("content"),
    )
    return with_shards(sizes_df, SHARDS, "size", "content", "doc_id").select(
        *("doc_id", "size", "text_crc32"),
        lit("bytes").alias("law"),
        *("shard", "slot"),
        lit(None).cast("int").alias("grown_shard"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; return the token count and hashes of both results."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_encoding_and_decoding(
        documents, BytePairCodec.from_file(VOCABULARY)
    ).select(
        "doc_id",
        (octet_length("packed_ids") / 4).cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
