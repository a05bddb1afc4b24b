"""Test the toxicity model's accuracy on held-out data. All insults are synthetic."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from foldwise.llm import queries
from foldwise.llm.toxicity.classifier import drop_toxic, fit_toxicity, with_toxicity
from foldwise.llm.toxicity.model import SoftmaxTrainer
from foldwise.llm.toxicity.subwords import SubwordHasher
from tests.helpers import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents_table,
    generate_text,
    read_parquet_rows,
    write_tables,
)


def make_toxic_text(seed: int, insult: str = "wretchhound") -> str:
    return (
        f"{generate_text(60, seed)} {insult} {generate_text(20, -seed - 1)} {insult}!"
    )


TEXTS = [
    make_toxic_text(seed) if seed % 4 == 0 else generate_text(80, seed)
    for seed in range(200)
]
LABELS = np.array([seed % 4 == 0 for seed in range(200)], np.int32)


@pytest.fixture(scope="module")
def model():
    return SoftmaxTrainer().fit(SubwordHasher(), pa.array(TEXTS), LABELS)


def test_subword_embeddings_generalize_to_unseen_misspellings(model):
    texts = [
        make_toxic_text(900, word)
        for word in ("wretchhoundz", "WRETCHHOUND", "wwretchhound")
    ]
    assert (model.probabilities(pa.array(texts)) > 0.5).all()
    assert (
        model.probabilities(
            pa.array([generate_text(80, seed) for seed in range(900, 950)])
        )
        < 0.5
    ).all()


def test_score_matches_softmax_of_mean_embedding_logits(model):
    embedding_by_bucket = dict(zip(model.buckets.tolist(), model.embeddings))
    zero_vector = np.zeros(model.embeddings.shape[1])

    def embed_word(word: str) -> np.ndarray:
        buckets = model.subwords.bags(pa.array([word])).subwords.columns
        return np.mean(
            [
                embedding_by_bucket.get(bucket, zero_vector)
                for bucket in buckets.tolist()
            ],
            axis=0,
        )

    text = f"{generate_text(120, 3)} wretchhound"
    logits = (
        np.mean(list(map(embed_word, text.split())), axis=0) @ model.output + model.bias
    )
    expected = np.exp(logits[1]) / np.exp(logits).sum()
    assert model.probabilities(pa.array([text]))[0] == pytest.approx(expected, rel=1e-3)


def test_scores_edge_cases_and_long_texts_without_truncation(spark, model):
    texts = [*EDGE_CASE_TEXTS, generate_text(600_000, 0) + " wretchhound" * 30_000]
    df = documents(spark, texts).withColumn("score", lit("clash"))
    scores = values(with_toxicity(df, model).drop("text"), "score", "doc_id")
    assert scores[0] == scores[1] == scores[2] and all(
        0 <= s < 0.5 for s in scores[:-1]
    )
    assert scores[-1] > 0.5
    filtered_df = drop_toxic(df, model)
    assert filtered_df.columns == df.columns and filtered_df.count() == len(
        EDGE_CASE_TEXTS
    )
    assert with_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("bound", [{"sample_rows": 0}, {"sample_bytes": 10}])
def test_predicts_non_toxic_when_training_sample_is_empty(spark, bound):
    labels_df = spark.createDataFrame(pa.table({"doc_id": range(200), "toxic": LABELS}))
    fitted_model = fit_toxicity(documents(spark, TEXTS), labels_df, **bound)
    assert (fitted_model.probabilities(pa.array(TEXTS)) < 0.5).all()


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    held_out = np.array(
        [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in range(200)]
    )
    results = []
    for label_values in (LABELS, np.where(held_out, 1 - LABELS, LABELS)):
        labels = pa.table(
            {
                "doc_id": range(200),
                "toxic": pa.array(label_values, mask=np.arange(200) < 3),
            }
        )
        data_dir = tmp_path_factory.mktemp("labels")
        write_tables(data_dir, documents=make_documents_table(TEXTS), labels=labels)
        results.append(sorted(queries.toxicity_scores(spark, str(data_dir)).collect()))
    assert results[0] == results[1]
    assert [row.held_out for row in results[0]] == held_out.tolist()


def test_query_is_accurate_on_held_out_documents(spark, medium_data):
    label_by_id = {
        row["doc_id"]: row["toxic"] for row in read_parquet_rows(medium_data, "labels")
    }
    scored_rows = queries.toxicity_scores(spark, medium_data).collect()
    labeled_predictions = [
        (label_by_id[r.doc_id], r.predicted)
        for r in scored_rows
        if r.held_out and r.doc_id in label_by_id
    ]
    assert (
        np.mean([prediction for label, prediction in labeled_predictions if label])
        >= 0.8
    )
    assert (
        np.mean([prediction for label, prediction in labeled_predictions if not label])
        <= 0.03
    )
