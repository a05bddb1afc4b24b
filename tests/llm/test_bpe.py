"""Tests for BPE encoding and decoding against the tokenizers library and a naive merge loop."""

from __future__ import annotations

import hashlib
import json
import os
import struct
import sys
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from foldwise.llm import bpe, queries
from foldwise.llm.bpe import (
    BytePairCodec,
    merge_symbols,
    build_merge_table,
    with_decoded_text,
    with_token_ids,
)
from tests.helpers import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents_table,
    generate_text,
    read_parquet_rows,
    write_tables,
)

BYTE_VOCABULARY = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "'s",
    "'LL",
    " ",
    "  ",
    "\n",
    "\x1c",
    "\x85",
    "Σ",
    "́",
]


def get_tokenizer_path(file_name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], file_name)


@pytest.fixture(scope="module", params=[queries.VOCABULARY, BYTE_VOCABULARY])
def both(request) -> tuple[BytePairCodec, Tokenizer]:
    return BytePairCodec.from_file(request.param), Tokenizer.from_file(
        str(get_tokenizer_path(request.param))
    )


def assert_same_ids(tokenizer_pair: tuple[BytePairCodec, Tokenizer], text: str) -> None:
    expected_ids = tokenizer_pair[1].encode(text, add_special_tokens=False).ids
    assert tokenizer_pair[0].encode(pa.array([text])) == [
        struct.pack(f"<{len(expected_ids)}I", *expected_ids)
    ]


@given(st.lists(st.integers(0, 2), max_size=40))
def test_priority_queue_merge_matches_naive_merge(symbols):
    pairs = [(0, 0), (1, 2), (3, 0), (0, 1), (3, 3), (4, 6), (2, 3), (6, 2)]
    merges = {pair: (rank, rank + 3) for rank, pair in enumerate(pairs)}
    expected = list(symbols)
    while candidates := [
        (merges[p], i) for i, p in enumerate(zip(expected, expected[1:])) if p in merges
    ]:
        (_, merged), i = min(candidates)
        expected[i : i + 2] = [merged]
    merge_table = build_merge_table(
        [(*pair, merged) for pair, (_, merged) in merges.items()], 3 + len(pairs)
    )
    assert merge_symbols(symbols, merge_table) == expected


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text(max_size=6) | st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12
    ).map("".join)
)
def test_encode_matches_reference_tokenizer(both, text):
    assert_same_ids(both, text)


def test_encodes_unicode_scripts_and_very_long_word(both):
    code_points = [*range(0x3400), *range(0xE000, sys.maxunicode, 97)]
    assert_same_ids(both, " ".join(f"a{chr(code_point)}" for code_point in code_points))
    assert_same_ids(both, generate_text(20_000, 0).replace(" ", ""))


def test_encodes_every_bmp_character_in_multiple_contexts(both):
    chars = map(chr, [*range(0xD800), *range(0xE000, 0x10000)])
    assert_same_ids(
        both, " ".join(f"A{char}1{char}!{char}\u0301\u0323" for char in chars)
    )


def test_normalizer_fallback_matches_reference_tokenizer():
    config = json.loads(get_tokenizer_path(queries.VOCABULARY).read_bytes())
    config["normalizer"] = {"type": "NFKD"}
    assert_same_ids(
        (BytePairCodec(config), Tokenizer.from_str(json.dumps(config))), "Éﬁ ½"
    )


def test_cache_eviction_does_not_change_token_ids(both, monkeypatch):
    monkeypatch.setattr(bpe, "_REMEMBERED", 50)
    assert_same_ids(
        both, f"{generate_text(3000, 1)}, {generate_text(3000, 1).title()}."
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(49_000, 51_000), max_size=9))
def test_decode_matches_reference_tokenizer(both, ids):
    decoded = both[0].decode(pa.array([ids], pa.list_(pa.int32()))).to_pylist()
    assert decoded == [both[1].decode(ids, skip_special_tokens=False)]


def test_byte_level_vocabulary_round_trips_text(spark):
    codec = BytePairCodec.from_file(BYTE_VOCABULARY)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    df = documents(spark, texts).withColumns({"token_ids": lit(0), "decoded": lit(0)})
    decoded_df = with_decoded_text(with_token_ids(df, codec), codec)
    assert values(decoded_df, "decoded", "doc_id") == [text or "" for text in texts]
    assert with_token_ids(documents(spark, []), codec).collect() == []
    assert codec.decode(pa.array([None, [None, -1, 64]])).to_pylist() == ["", "a"]


def test_rejects_unsupported_tokenizer_config():
    config = json.loads(get_tokenizer_path(BYTE_VOCABULARY).read_bytes())
    config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        BytePairCodec(config)


def test_token_digests_match_reference_tokenizer(spark, small_data, tmp_path):
    texts = (
        [row["text"] for row in read_parquet_rows(small_data, "documents")]
        + EDGE_CASE_TEXTS
        + EDGE_CASE_FRAGMENTS
    )
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(queries.VOCABULARY)))
    expected = []
    for doc_id, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *[hashlib.sha256(payload).hexdigest() for payload in payloads],
            )
        )
    data_dir = write_tables(tmp_path, documents=make_documents_table(texts))
    assert sorted(queries.token_digests(spark, data_dir).collect()) == expected
