"""Tests for multi-capacity best-fit packing: bin selection and packing each token exactly once."""

from __future__ import annotations

import random
from collections import defaultdict

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from foldwise.llm import queries
from foldwise.llm.packing import (
    SEQUENCE_COSTS,
    assemble_sequences,
    pack_best_fit,
    pack_items,
    pack_documents,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents_table,
    generate_text,
    read_parquet_rows,
    split_words,
)

COSTS = {8: 10.0, 16: 17.0, 32: 40.0}


def reference_best_fit(lengths: list[int]) -> list[int]:
    """Return the bin loads from a naive best-fit packing that scans all bins for each item."""
    bins = []
    for i, length in enumerate(lengths):
        candidate_bins = [b for b in bins if b["room"] >= length]
        if not candidate_bins:
            sizes = [size for size in COSTS if size >= length]
            size = min(
                sizes, key=lambda size: COSTS[size] / min(size, sum(lengths[i:]))
            )
            bins.append({"room": size, "load": 0, "used_at": i})
        best_bin = min(
            candidate_bins or bins[-1:], key=lambda b: (b["room"], -b["used_at"])
        )
        best_bin.update(
            room=best_bin["room"] - length, load=best_bin["load"] + length, used_at=i
        )
    return [b["load"] for b in bins]


def assert_well_packed(pieces: list, costs: dict) -> float:
    """Assert that each sequence is contiguous and uses the cheapest capacity that fits.

    Return the packing efficiency: the fraction of total capacity that is not padding.
    """
    sequences = defaultdict(list)
    for piece in sorted(
        (piece for piece in pieces if piece.n_tokens), key=lambda p: p.offset
    ):
        assert piece.offset == sum(
            previous.n_tokens for previous in sequences[piece.sequence_id]
        )
        sequences[piece.sequence_id].append(piece)
    for sequence in sequences.values():
        candidate_sizes = [
            size
            for size in costs
            if size >= sequence[-1].offset + sequence[-1].n_tokens
        ]
        assert {piece.capacity for piece in sequence} == {
            min(candidate_sizes, key=costs.get)
        }
    return sum(p.n_tokens for p in pieces) / sum(
        sequence[0].capacity for sequence in sequences.values()
    )


@given(st.lists(st.integers(1, 32), max_size=60))
def test_indexed_search_matches_linear_scan(lengths):
    bin_ids, _, capacities = pack_best_fit(lengths, COSTS)
    loads = [
        sum(n for n, bin_id in zip(lengths, bin_ids) if bin_id == i)
        for i in range(len(capacities))
    ]
    assert loads == reference_best_fit(lengths)
    assert all(load <= capacity for load, capacity in zip(loads, capacities))


def test_selects_cheapest_capacity_and_downsizes_bins():
    bin_ids, offsets, capacities = pack_best_fit([20, 13, 13, 12, 7], COSTS)
    assert (bin_ids, offsets, capacities) == (
        [0, 1, 2, 0, 3],
        [0, 0, 0, 20, 0],
        [32, 16, 16, 8],
    )
    assert pack_best_fit([6, 6, 6], {6: 7.0, 10: 10.0})[2] == [6, 6, 6]


def test_multi_group_packing_is_efficient_and_independent_of_partitioning(spark):
    rng = random.Random(0)
    lengths = [int(rng.lognormvariate(5.5, 1.2)) for _ in range(6000)]
    items_df = spark.createDataFrame(pa.table({"key": range(6000), "length": lengths}))
    pieces, repartitioned_pieces = (
        sorted(pack_items(items_df.repartition(n), group_pieces=900).collect())
        for n in (1, 7)
    )
    assert pieces == repartitioned_pieces and sum(
        piece.n_tokens for piece in pieces
    ) == sum(lengths)
    assert assert_well_packed(pieces, SEQUENCE_COSTS) > 0.99


def test_pieces_reconstruct_edge_case_documents(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        " " * 99,
        f"\n {generate_text(5000, 0)} ",
        generate_text(32, 1),
        generate_text(33, 2),
    ]
    texts += ["a b", "a b"]
    ids = [*range(len(texts) - 2), None, None]
    df = documents(spark, texts, ids).withColumns({"key": lit(1), "piece": lit("x")})
    pieces = pack_documents(df, COSTS, with_texts=True).collect()
    assert_well_packed(pieces, COSTS)
    reconstructed = defaultdict(str)
    for piece in sorted(pieces, key=lambda piece: piece.piece):
        assert (piece.start, piece.n_tokens) == (
            32 * piece.piece,
            len(split_words(piece.text)),
        )
        assert (piece.sequence_id is None) == (piece.n_tokens == 0)
        reconstructed[piece.doc_id, piece["copy"]] += piece.text or ""
    assert reconstructed == {(i, 0): text or "" for i, text in zip(ids, texts)} | {
        (None, 1): "a b"
    }
    assert pack_documents(documents(spark, []), with_texts=True).collect() == []


def test_assemble_sequences_orders_pieces_by_offset(spark):
    pieces_df = pack_documents(
        documents(spark, ["a", None, "b c"]), COSTS, with_texts=True
    )
    assert assemble_sequences(pieces_df).collect() == [
        (0, 8, 3, [(0, 2, 2, "b c"), (2, 1, 0, "a")])
    ]


def test_texts_are_shuffled_only_once(spark, tight_limits):
    df = spark.createDataFrame(make_documents_table(["a b", "c"]))
    plan = (
        pack_documents(df, with_texts=True)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange") == 2, plan


def test_query_packs_every_token(spark, medium_data):
    pieces = queries.packed_sequences(spark, medium_data).collect()
    token_counts = defaultdict(int)
    for piece in pieces:
        token_counts[piece.doc_id] += piece.n_tokens
    corpus = read_parquet_rows(medium_data, "documents")
    assert token_counts == {
        row["doc_id"]: len(split_words(row["text"])) for row in corpus
    }
    assert assert_well_packed(pieces, SEQUENCE_COSTS) > 0.99
