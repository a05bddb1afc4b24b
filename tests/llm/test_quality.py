"""Test quality metrics against a brute-force reference, plus rule ordering and short-circuiting."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql.functions import assert_true, lit, struct

from foldwise.llm import quality, queries, queries_sql
from foldwise.llm.quality import RULES, QualityRule
from tests.helpers import assert_same_table, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_native_without_shuffle,
    documents,
    generate_text,
    run_sql_on_table,
    split_words,
)


def reference_quality_metrics(text: str | None) -> dict[str, int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_echoed_words": sum(
            word == next_word for word, next_word in zip(words, words[1:])
        ),
        "n_repeat_words": len(repeated_positions),
    }


def test_metrics_match_brute_force(spark):
    rng = random.Random(0)
    noisy_texts = [
        "".join(rng.choices(["a ", "b\n", "# "], [9, 2, 1], k=n)) for n in range(70)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *noisy_texts,
        "a " * 8,
        "a " * 9,
        f"{generate_text(30_000, 1)} {generate_text(20_000, 1)}",
    ]
    metric_names = list(reference_quality_metrics(""))
    metrics_df = quality.with_quality(
        documents(spark, texts), RULES, report=metric_names
    )
    rows = values(metrics_df.withColumn("all", struct(*metric_names)), "all", "doc_id")
    assert [row.asDict() for row in rows] == list(map(reference_quality_metrics, texts))


def test_each_rule_rejects_matching_low_quality_text(spark):
    clean_text = generate_text(80, 0)
    text_by_rule = {
        None: clean_text,
        "too_short": generate_text(19, 0),
        "repetitive": f"{clean_text} {clean_text}",
        "symbols": clean_text.replace(" ", "## "),
        "shouting": clean_text.upper(),
        "stutter": " ".join(f"{word} {word}" for word in clean_text.split()),
        "repeated_lines": clean_text + "\nmenu" * 6,
        "word_length": " ".join(word * 8 for word in clean_text.split()),
    }
    result_df = quality.with_quality(
        documents(spark, list(text_by_rule.values())), RULES
    )
    assert values(result_df, "rejected_by", "doc_id") == list(text_by_rule)
    assert_native_without_shuffle(result_df)


def test_orders_rules_by_marginal_rejections_per_cost():
    outcome_counts = {
        (True, True, False): 50,
        (False, False, True): 10,
        (False, False, False): 40,
    }
    assert quality.order_by_rejections_per_cost(outcome_counts, [2, 1, 1]) == [1, 2, 0]
    assert quality.order_by_rejections_per_cost(outcome_counts, [20, 10, 1]) == [
        2,
        1,
        0,
    ]
    assert quality.order_by_rejections_per_cost({}, [3, 1, 2]) == [1, 2, 0]


def test_cascade_starts_with_most_selective_rule(spark):
    df = documents(spark, [generate_text(40, seed).upper() for seed in range(20)])
    cascade = quality.plan_cascade(df)
    assert cascade[0].name == "shouting" and set(cascade) == set(RULES)


def test_cascade_short_circuits_after_rejection(spark):
    raising_rule = QualityRule(
        "trap", lambda metrics: assert_true(metrics["n_words"] >= 20).isNotNull()
    )
    df = documents(spark, ["short", None, generate_text(30, 0)])
    filtered_df = quality.drop_low_quality(df, [quality.TOO_SHORT, raising_rule])
    assert values(filtered_df, "doc_id", "doc_id") == [2]


def test_handles_empty_input_duplicates_and_column_collisions(spark):
    empty_df = documents(spark, [])
    assert quality.with_quality(empty_df, quality.plan_cascade(empty_df)).count() == 0
    df = documents(spark, [generate_text(30, 0)] * 3, [7, 7, None])
    df = df.withColumns({"kept": lit("no"), "n_words": lit(0)})
    assert [row.kept for row in quality.with_quality(df, RULES).collect()] == [True] * 3
    assert quality.drop_low_quality(df, RULES).collect() == df.collect()


def test_query_matches_reference_sql(spark, small_data):
    expected = run_sql_on_table(queries_sql.QUALITY_VERDICTS, small_data, "documents")
    assert_same_table(queries.quality_verdicts(spark, small_data).toArrow(), expected)
