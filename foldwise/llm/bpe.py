"""Byte-pair encoding (BPE) and decoding with a vocabulary in the ``tokenizer.json`` format.

Text is encoded within each partition, without a shuffle. Only the vocabulary is sent to workers.
"""

from __future__ import annotations

import itertools
import json
import os
import re
import struct
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import cached_property
from heapq import heapify, heappop, heappush
from typing import AnyStr

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from foldwise.llm.batches import to_list_array, map_arrow_slices
from foldwise.llm.bpe_pieces import PreTokenizer, byte_alphabet
from foldwise.llm.expressions import with_struct_fields
from foldwise.runtime.sharing import share

# Maximum entries in each of a worker's word and piece caches. Only short keys are cached.
_REMEMBERED = 600_000
_MAX_CACHED_WORD_LENGTH = 48

# Matches a word and its leading whitespace. U+001C-U+001F are whitespace in Python but not Unicode.
_WORD_WITH_SPACE_PATTERN = re.compile(r"[^\S\x1c-\x1f]*+[\S\x1c-\x1f]+|\s+")

_REMOVED_SYMBOL = -1

# table[left][right] holds the (rank, merged symbol) for a pair of symbols.
MergeTable = Sequence[Mapping[int, tuple[int, int]]]


def build_merge_table(
    merges: Iterable[tuple[int, int, int]], symbols: int
) -> MergeTable:
    """Build a lookup table from ``(left, right, merged)`` triples in rank order.

    The table has ``symbols`` entries plus a trailing empty entry for ``_REMOVED_SYMBOL``.
    """
    table: list[dict] = [{} for _ in range(symbols + 1)]
    for rank, (left, right, merged) in enumerate(merges):
        table[left][right] = (rank, merged)
    return table


def merge_symbols(symbols: list[int], merges: MergeTable) -> list[int]:
    """Apply all merges, lowest rank first, breaking ties by leftmost position.

    Symbols are stored in a doubly linked list and candidate pairs in a min-heap. Stale heap entries
    are skipped when popped, so merging n symbols takes O(n log n) time.
    """
    pairs = enumerate(itertools.pairwise(symbols))
    heap = [(merge[0], i, merge) for i, (a, b) in pairs if (merge := merges[a].get(b))]
    heapify(heap)
    # The trailing sentinel also serves as the first symbol's predecessor, at index -1.
    symbols = [*symbols, _REMOVED_SYMBOL]
    prev_links = list(range(-1, len(symbols) + 1))
    next_links = prev_links[2:]
    while heap:
        _, left, merge = heappop(heap)
        right = next_links[left]
        if merges[symbols[left]].get(symbols[right]) is not merge:
            continue
        symbols[left] = merged = merge[1]
        symbols[right] = _REMOVED_SYMBOL
        prev_index = prev_links[left]
        next_index = next_links[right]
        next_links[left], prev_links[next_index] = next_index, left
        if merge := merges[symbols[prev_index]].get(merged):
            heappush(heap, (merge[0], prev_index, merge))
        if merge := merges[merged].get(symbols[next_index]):
            heappush(heap, (merge[0], left, merge))
    return [symbol for symbol in symbols if symbol != _REMOVED_SYMBOL]


class BytePairCodec:
    """Byte-level BPE tokenizer with an optional end-of-word suffix. Tokens never span words.

    Special tokens are recognized anywhere in the text. No extra tokens are inserted, and no
    truncation or padding is applied.
    """

    def __init__(self, config: Mapping) -> None:
        model = config["model"]
        added_tokens = config["added_tokens"]
        _require_supported(config)
        self._vocabulary: dict[str, int] = model["vocab"]
        byte_chars = sorted(byte_alphabet(), key=byte_alphabet().get)
        word_suffix = model.get("end_of_word_suffix") or ""
        self._byte_ids = [self._vocabulary[char] for char in byte_chars]
        self._last_byte_ids = [
            self._vocabulary[char + word_suffix] for char in byte_chars
        ]
        self._special = {token["content"]: token["id"] for token in added_tokens}
        self._decodes_bytes = config["decoder"] is not None
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        vocab = self._vocabulary
        ranked_merges = (
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        )
        self._merges = build_merge_table(ranked_merges, max(vocab.values()) + 1)
        self._rules = {name: config[name] for name in ("normalizer", "pre_tokenizer")}

    @classmethod
    def from_file(cls, name: str, directory: str | None = None) -> BytePairCodec:
        """Load a tokenizer file from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        with open(
            os.path.join(directory or os.environ["TOKENIZER_DIR"], name), "rb"
        ) as file:
            return cls(json.load(file))

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Encode each text as packed little-endian uint32 token ids. Null text yields no ids."""
        encode_word = self._known_words.__getitem__
        split = self._word_splitter
        raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return [b"".join(map(encode_word, split(text))) for text in raw_texts]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list, skipping null and unknown ids. A null list decodes to empty text."""
        flat_ids = ids.flatten().fill_null(_REMOVED_SYMBOL).to_numpy()
        is_valid = (flat_ids >= 0) & (flat_ids < len(self._strings))
        lengths = np.bincount(
            pc.list_parent_indices(ids).to_numpy()[is_valid], minlength=len(ids)
        )
        tokens = to_list_array(self._strings.take(flat_ids[is_valid]), lengths)
        if not self._decodes_bytes:
            return pc.binary_join(tokens, " ")
        raw_texts = pc.binary_join(tokens, b"").to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in raw_texts], pa.string()
        )

    @cached_property
    def _known_words(self) -> _BoundedCache:
        return _BoundedCache(self._encode_word)

    @cached_property
    def _known_pieces(self) -> _BoundedCache:
        """Piece-level cache, so words that differ in case or punctuation reuse merge results."""
        return _BoundedCache(self._encode_piece)

    @cached_property
    def _word_splitter(self) -> Callable[[bytes], Iterable[bytes]]:
        if not self._encode_word(b" \t\n\v\f\r"):
            return bytes.split
        return lambda text: map(
            str.encode, _WORD_WITH_SPACE_PATTERN.findall(text.decode(errors="replace"))
        )

    @cached_property
    def _special_splitter(self) -> Callable[[str], list[str]]:
        longest_first = sorted(self._special, key=len, reverse=True)
        return re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split

    @cached_property
    def _piece_splitter(self) -> PreTokenizer:
        return PreTokenizer(self._rules)

    @cached_property
    def _strings(self) -> pa.Array:
        """Lookup array from token id to token string, or to raw bytes for a byte-level decoder."""
        by_id = {
            token_id: token
            for token, token_id in (self._vocabulary | self._special).items()
        }
        tokens = [by_id.get(token_id, "") for token_id in range(max(by_id) + 1)]
        if not self._decodes_bytes:
            return pa.array(tokens)
        char_to_byte = byte_alphabet()
        return pa.array(
            [
                t.encode() if t in self._special else bytes(map(char_to_byte.get, t))
                for t in tokens
            ]
        )

    def _encode_word(self, word: bytes) -> bytes:
        packed = []
        for part in self._special_splitter(word.decode(errors="replace")):
            if part in self._special:
                packed.append(_pack_ids([self._special[part]]))
            elif part:
                packed += map(
                    self._known_pieces.__getitem__, self._piece_splitter(part)
                )
        return b"".join(packed)

    def _encode_piece(self, piece: bytes) -> bytes:
        symbols = list(map(self._byte_ids.__getitem__, piece))
        symbols[-1] = self._last_byte_ids[piece[-1]]
        return _pack_ids(merge_symbols(symbols, self._merges))


def with_token_ids(
    rows: DataFrame,
    codec: BytePairCodec,
    text_col: str = "text",
    output_col: str = "token_ids",
) -> DataFrame:
    """Add or replace a column of untruncated token ids. Null or empty text yields no ids."""
    encode = _make_codec_mapper(
        rows, codec, lambda bpe, texts: _unpack_ids(bpe.encode(texts)), "array<int>"
    )
    return rows.withColumn(output_col, encode(text_col))


def with_decoded_text(
    rows: DataFrame,
    codec: BytePairCodec,
    ids_col: str = "token_ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Add or replace a column of text decoded from token ids by the tokenizer's decoder."""
    decode = _make_codec_mapper(rows, codec, BytePairCodec.decode, "string")
    return rows.withColumn(output_col, decode(ids_col))


def with_encoding_and_decoding(
    rows: DataFrame, codec: BytePairCodec, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``packed_ids`` and ``decoded`` in a single Python UDF pass.

    ``packed_ids`` holds the token ids as little-endian uint32 values, the format that training code
    memory-maps. ``decoded`` holds the text decoded from those ids.
    """

    def round_trip(bpe: BytePairCodec, texts: pa.Array) -> pa.Array:
        packed = bpe.encode(texts)
        fields = [pa.array(packed, pa.binary()), bpe.decode(_unpack_ids(packed))]
        return pa.StructArray.from_arrays(fields, ["packed_ids", "decoded"])

    result = _make_codec_mapper(
        rows, codec, round_trip, "packed_ids binary, decoded string"
    )(text_col)
    return with_struct_fields(rows, result, ["packed_ids", "decoded"])


class _BoundedCache(dict):
    """Size-limited cache that computes missing values on demand.

    When full, it evicts the newest half of its entries, since frequent words tend to appear early.
    """

    def __init__(self, compute: Callable[[AnyStr], bytes]) -> None:
        self._compute = compute

    def __missing__(self, key: AnyStr) -> bytes:
        value = self._compute(key)
        if len(self) >= _REMEMBERED:
            for _ in range(_REMEMBERED // 2):
                self.popitem()
        if len(key) <= _MAX_CACHED_WORD_LENGTH:
            self[key] = value
        return value


def _make_codec_mapper(
    rows: DataFrame,
    codec: BytePairCodec,
    func: Callable[[BytePairCodec, pa.Array], pa.Array],
    return_type: str,
) -> Callable[[str], Column]:
    spark = rows.sparkSession
    handle = share(spark, codec)
    return lambda name: map_arrow_slices(
        spark, lambda v: func(handle.value, v), return_type, col(name)
    )


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _unpack_ids(packed: list[bytes]) -> pa.ListArray:
    lengths = np.fromiter(map(len, packed), np.int64) // 4
    return to_list_array(np.frombuffer(b"".join(packed), "<i4"), lengths)


def _require_supported(config: Mapping) -> None:
    model = config["model"]
    decoder = config["decoder"]
    options = "dropout unk_token continuing_subword_prefix byte_fallback ignore_merges".split()
    flags = ("single_word", "lstrip", "rstrip", "normalized")
    unsupported = [name for name in options if model.get(name)]
    unsupported += [
        flag for flag in flags if any(token[flag] for token in config["added_tokens"])
    ]
    if model["type"] != "BPE" or "ByteLevel" not in json.dumps(config["pre_tokenizer"]):
        unsupported.append("a model other than byte-level BPE")
    if decoder and decoder["type"] != "ByteLevel":
        unsupported.append(f"the decoder {decoder['type']}")
    if '"add_prefix_space": true' in json.dumps(config["pre_tokenizer"]):
        unsupported.append("add_prefix_space")
    if unsupported:
        raise ValueError(
            f"this vocabulary uses what is not supported: {', '.join(unsupported)}"
        )
