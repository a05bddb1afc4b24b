"""End-to-end tests for the five-stage pipeline on a synthetic corpus with a case per stage."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

import corpus_pipeline
from foldwise.runtime.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents_table,
    generate_text,
    write_tables,
)
from tests.llm.test_toxicity import LABELS, TEXTS, make_toxic_text


def write_corpus(data_dir, texts: list[str | None]) -> str:
    table = make_documents_table(texts).append_column(
        "spans", pa.nulls(len(texts), pa.string())
    )
    labels = pa.table({"doc_id": range(len(LABELS)), "toxic": LABELS})
    return write_tables(data_dir, documents=table, labels=labels)


def test_packed_output_reflects_every_stage(spark, tmp_path):
    long_text = generate_text(9000, 500)
    pii_prefix = generate_text(40, 501)
    rejected = [
        *EDGE_CASE_TEXTS,
        generate_text(50, 502).upper(),
        make_toxic_text(503),
        long_text,
        f"{long_text} postscript",
    ]
    texts = [*TEXTS, long_text, f"{pii_prefix} ann@example.org", *rejected]
    chunks = corpus_pipeline.run(spark, write_corpus(tmp_path, texts)).collect()
    reassembled = {}
    for chunk in sorted(chunks):
        reassembled[chunk.doc_id] = reassembled.get(chunk.doc_id, "") + chunk.text
    clean_texts = {
        doc_id: text for doc_id, text in enumerate(TEXTS) if not LABELS[doc_id]
    }
    assert reassembled == clean_texts | {200: long_text, 201: f"{pii_prefix} [EMAIL]"}


def test_stages_preserve_schema_on_edge_cases(spark, tmp_path):
    data_dir = write_corpus(tmp_path, TEXTS)
    texts = [*EDGE_CASE_TEXTS, f"{generate_text(30, 0)} 10.0.0.1"]
    df = documents(spark, texts * 2, [None, *range(len(texts) - 1)] * 2)
    df = df.selectExpr(
        "1 AS kept", "*", "CAST(length(text) AS long) AS n_chars", "2 AS score"
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, df, data_dir)).frame
        assert result_df.dtypes == df.dtypes
        assert all(
            row.text is None or row.n_chars == len(row.text)
            for row in result_df.collect()
        )


def test_empty_corpus_returns_no_chunks(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []


def test_rerun_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    def run_pipeline(first_filter: str, second_filter: str):
        stages = [
            ("first", lambda _spark, docs_df, _data_dir: docs_df.filter(first_filter)),
            (
                "second",
                lambda _spark, docs_df, _data_dir: docs_df.filter(second_filter),
            ),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run(spark, data_dir, str(tmp_path / "stages"))

    data_dir = write_corpus(tmp_path, TEXTS)
    failing_filter = "raise_error('stopped') IS NULL"
    with pytest.raises(PySparkException, match="stopped"):
        run_pipeline("doc_id < 10", failing_filter)
    assert run_pipeline(failing_filter, "doc_id >= 3").count() == 7
