"""Test histogram-based top-k selection against a full sort of the scores."""

from __future__ import annotations

import math
import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from foldwise.llm import queries, queries_sql
from foldwise.llm.top_k import top_k
from tests.helpers import assert_same_table
from tests.llm.corpus import run_sql_on_table, write_tables


def make_vectors_df(spark, rows: list[tuple]):
    schema = pa.schema({"id": pa.int64(), "vector": pa.list_(pa.int64())})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).withColumns(
        {"score": lit("x"), "row": lit("x")}
    )


def brute_force_top_k(
    query_rows: list[tuple], candidate_rows: list[tuple], k: int
) -> list[tuple]:
    neighbors = []
    for query_id, query_vector in query_rows:
        scores = [
            (-sum(a * b for a, b in zip(query_vector, v)), i)
            for i, v in candidate_rows
            if i != query_id
        ]
        neighbors += [
            (query_id, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(neighbors)


@pytest.mark.parametrize("reach", [2, 10**9])
def test_multiple_tiles_with_ties_or_scores_exceeding_double_precision(
    spark, tight_limits, reach
):
    rng = random.Random(0)
    rows = [
        (i, [rng.randint(-reach, reach) for _ in range(3)]) for i in range(-20, 220)
    ]
    rows += [(i, [reach] * 3) for i in range(300, 420)]
    result_df = top_k(
        make_vectors_df(spark, rows[::3]),
        make_vectors_df(spark, rows),
        7,
        bits_per_pass=3 + reach % 13,
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        rows[::3], rows, 7
    )


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    valid_rows = [(1, [1, -2]), (2, [3]), (3, []), (4, [-5, 1, 9])]
    df = make_vectors_df(
        spark, [*valid_rows, valid_rows[1], (5, None), (6, [1, None]), (None, [1, 1])]
    )
    expected = brute_force_top_k(valid_rows, [*valid_rows, valid_rows[1]], 9)
    assert sorted(map(tuple, top_k(df, df, 9).collect())) == expected


def test_empty_input_or_single_vector_returns_no_neighbors(spark):
    empty_df = make_vectors_df(spark, [])
    single_row_df = make_vectors_df(spark, [(1, [2])])
    assert [
        top_k(*inputs, 3).count()
        for inputs in [
            (empty_df, single_row_df),
            (single_row_df, empty_df),
            (single_row_df, single_row_df),
        ]
    ] == [0] * 3


def test_raises_on_potential_score_overflow(spark):
    large_values_df = make_vectors_df(spark, [(1, [1 << 40]), (2, [1 << 40])])
    with pytest.raises(ValueError, match="64-bit"):
        top_k(large_values_df, large_values_df, 1)


def test_query_matches_reference_sql(spark, small_data, tmp_path):
    edge_case_vectors = [
        [0.5, -0.001],
        None,
        [math.nan, 1],
        [math.inf, 1],
        [None, 1],
        [1, 1],
        [-1, 0.25],
    ]
    columns = {
        "vec_id": range(0, 175, 25),
        "embedding": pa.array(edge_case_vectors, pa.list_(pa.float32())),
    }
    for data_dir in (small_data, write_tables(tmp_path, embeddings=pa.table(columns))):
        expected = run_sql_on_table(
            queries_sql.NEAREST_EMBEDDINGS, data_dir, "embeddings"
        )
        assert_same_table(
            queries.nearest_embeddings(spark, data_dir).toArrow(), expected
        )
