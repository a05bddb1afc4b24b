"""Tests for SuperMinHash signatures and near-duplicate groups against an all-pairs comparison."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from foldwise.llm import queries, queries_sql
from foldwise.llm.near_duplicates.components import connected_components, union_find
from foldwise.llm.near_duplicates.groups import NearDuplicateDetector
from foldwise.llm.near_duplicates.signatures import LshBanding, ShingleSets
from foldwise.runtime.scratch import materialize
from tests.helpers import assert_same_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    run_sql_on_table,
    split_words,
)


def brute_force_clusters(texts: list[str | None], width: int) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        words = split_words((text or "").encode().lower().decode())
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    labels = list(range(len(texts)))
    for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2):
        if (
            left
            and labels[i] != labels[j]
            and 100 * len(left & right) >= 80 * len(left | right)
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(labels)
    ]


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


def make_overlapping_sets(
    n_shared: int, n_extra: int, n_pairs: int
) -> tuple[ShingleSets, ShingleSets]:
    elements = np.random.default_rng(0).integers(
        1 << 63, size=(n_pairs, n_shared + n_extra), dtype="u8"
    )
    return (
        ShingleSets(elements.ravel(), np.full(n_pairs, n_shared + n_extra)),
        ShingleSets(elements[:, :n_shared].ravel(), np.full(n_pairs, n_shared)),
    )


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    left, right = make_overlapping_sets(40, 10, 3000)
    estimates = (left.signatures(293) == right.signatures(293)).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.8, abs=0.002)
    assert estimates.var() < 0.65 * 0.8 * 0.2 / 293


@pytest.mark.parametrize("size", [5, 50, 1000])
def test_pairs_at_threshold_share_an_lsh_bucket(size):
    left, right = make_overlapping_sets(size * 4 // 5, size // 5, 3000)
    assert (LshBanding().buckets(left) == LshBanding().buckets(right)).any(axis=1).all()
    assert LshBanding().miss_chance(0.8) < 1e-6


def test_early_termination_does_not_change_signature():
    full_set = ShingleSets.of(pa.array([generate_text(200, 0)]), 2)
    singletons = ShingleSets(full_set.values, np.ones(len(full_set.values), np.int64))
    assert (full_set.signatures(31)[0] == singletons.signatures(31).min(axis=0)).all()


@pytest.mark.parametrize("width", [2, 5])
def test_groups_match_brute_force(spark, width):
    base_text = generate_text(150, 0)
    prefix = generate_text(100, 1)
    edit_chain = itertools.accumulate(
        range(25),
        lambda text, seed: apply_random_edits(text, 2, seed),
        initial=generate_text(120, 2),
    )
    borderline_texts = [
        apply_random_edits(base_text, 1 + seed % 9, seed) for seed in range(300)
    ]
    prefixed_texts = [
        f"{prefix} {generate_text(10 + seed % 12, seed)}" for seed in range(10, 90)
    ]
    short_texts = ["a b c d e", "A B C D E F", "one", "ONE", "É", "é"]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *short_texts,
        *edit_chain,
        *borderline_texts,
        *prefixed_texts,
        *[base_text] * 100,
    ]
    random.Random(0).shuffle(texts)
    groups_df = NearDuplicateDetector(shingle_words=width).groups(
        documents(spark, texts)
    )
    assert sorted(map(tuple, groups_df.collect())) == brute_force_clusters(texts, width)


def test_groups_match_brute_force_without_broadcast(spark, tight_limits):
    texts = (
        [apply_random_edits(generate_text(100, 0), 1, seed) for seed in range(30)]
        + [generate_text(50, 1)] * 30
        + [None]
    )
    groups_df = NearDuplicateDetector().groups(documents(spark, texts))
    assert sorted(map(tuple, groups_df.collect())) == brute_force_clusters(texts, 5)


def test_connected_components_of_chain_and_star_across_partitions(spark, tight_limits):
    edges = [(node, node + 1) for node in range(90)] + [
        (140, node) for node in range(100, 140)
    ]
    edge_table = materialize(
        spark.createDataFrame(pa.table(dict(zip("ab", map(list, zip(*edges))))))
    )
    roots = union_find(141, edges)
    assert set(roots) == {0, *range(91, 101)}
    expected = {node: roots[node] for edge in edges for node in edge}
    assert dict(connected_components(edge_table).frame.collect()) == expected


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(100, 0)
    texts = [
        text,
        text,
        apply_random_edits(text, 1, 1),
        text,
        None,
        None,
        generate_text(9, 5),
    ]
    df = documents(spark, texts, [3, 3, 4, None, 5, 6, -1])
    df = df.select(*[lit("x").alias(name) for name in ("kept", "id", "n_rows")], "*")
    deduplicated_df = NearDuplicateDetector().drop(df)
    assert deduplicated_df.columns == df.columns
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == [
        -1,
        3,
        5,
        6,
        None,
    ]
    assert NearDuplicateDetector().drop(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, medium_data):
    expected = run_sql_on_table(
        queries_sql.NEAR_DUPLICATE_GROUPS, medium_data, "documents"
    )
    assert_same_table(
        queries.near_duplicate_groups(spark, medium_data).toArrow(), expected
    )
