"""Encode texts as bags of hashed subwords: whole words and their character n-grams."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foldwise.functions.hashing import mix64
from foldwise.llm.batches import DictionaryEncodedWords, lengths_to_offsets, slices

# Leading and trailing punctuation and symbols. Inner ones are kept, as they may replace letters.
_TRIM_PATTERN = r"^[^\pL\pN]+|[^\pL\pN\pM]+$"


@dataclass(frozen=True)
class SparseMeanMatrix:
    """A sparse matrix whose rows compute weighted means. Entries are stored in row-major order."""

    lengths: np.ndarray
    columns: np.ndarray
    weights: np.ndarray
    width: int

    def times(self, vector: np.ndarray) -> np.ndarray:
        product = np.zeros(len(self.lengths), np.float32)
        non_empty = self.lengths > 0
        terms = vector.astype(np.float32).take(self.columns) * self.weights
        product[non_empty] = np.add.reduceat(
            terms, lengths_to_offsets(self.lengths[non_empty])[:-1]
        )
        return product

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        product = np.zeros(self.width, np.float32)
        terms = np.repeat(vector.astype(np.float32), self.lengths) * self.weights
        np.add.at(product, self.columns, terms)
        return product

    def restricted_to(self, columns: np.ndarray) -> SparseMeanMatrix:
        """Select ``columns`` and reindex them in the order given."""
        index_map = np.full(self.width, -1, np.int32)
        index_map[columns] = np.arange(len(columns))
        entry_idx = np.flatnonzero((index_map >= 0)[self.columns])
        lengths = np.diff(np.searchsorted(entry_idx, lengths_to_offsets(self.lengths)))
        return SparseMeanMatrix(
            lengths,
            index_map[self.columns[entry_idx]],
            self.weights[entry_idx],
            len(columns),
        )


@dataclass(frozen=True)
class SubwordBags:
    """Represents each text as the mean of its words, and each word as the mean of its buckets.

    Using two matrices means a word's n-grams are hashed and looked up once, not per occurrence.
    """

    words: SparseMeanMatrix
    subwords: SparseMeanMatrix

    def average(self, bucket_values: np.ndarray) -> np.ndarray:
        """Average the per-bucket values for each text, returning 0 for texts with no words."""
        return self.words.times(self.subwords.times(bucket_values))

    def distribute(self, text_values: np.ndarray) -> np.ndarray:
        """Propagate per-text values back to the buckets. This is the transpose of ``average``."""
        return self.subwords.transposed_times(self.words.transposed_times(text_values))

    def unweighted(self) -> SubwordBags:
        """Give each distinct word in a text and each of its subwords weight 1, making means sums."""
        unit_weight = np.ones(1, np.float32)
        return SubwordBags(
            replace(self.words, weights=unit_weight),
            replace(self.subwords, weights=unit_weight),
        )

    def restricted_to(self, buckets: np.ndarray) -> SubwordBags:
        """Select ``buckets`` without renormalizing, as if all other buckets were zero."""
        subwords = self.subwords.restricted_to(buckets)
        matched_words = np.flatnonzero(subwords.lengths)
        subwords = replace(subwords, lengths=subwords.lengths[matched_words])
        return SubwordBags(self.words.restricted_to(matched_words), subwords)


@dataclass(frozen=True)
class SubwordHasher:
    """Lowercases words, wraps them in ``<`` and ``>``, and hashes each word and its n-grams."""

    shortest: int = 3
    longest: int = 6
    buckets: int = 1 << 22

    def bags(self, texts: pa.Array) -> SubwordBags:
        lengths, vocabularies, local_codes, frequencies = zip(
            *map(_compute_term_frequencies, slices(texts))
        )
        raw_words = pa.concat_arrays(vocabularies).dictionary_encode()
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(raw_words.dictionary), _TRIM_PATTERN, ""
        )
        delimited = pc.binary_join_element_wise(
            "<", normalized.cast("string"), ">", ""
        ).dictionary_encode()
        codes = delimited.indices.take(raw_words.indices).to_numpy()
        offsets = lengths_to_offsets(np.array([len(vocab) for vocab in vocabularies]))
        columns = np.concatenate(
            [codes[offset + indices] for offset, indices in zip(offsets, local_codes)]
        )
        words = delimited.dictionary
        tf_matrix = SparseMeanMatrix(
            np.concatenate(lengths), columns, np.concatenate(frequencies), len(words)
        )
        return SubwordBags(tf_matrix, self._hashed(words))

    def _hashed(self, words: pa.Array) -> SparseMeanMatrix:
        code_points = np.frombuffer(
            "".join(words.to_pylist()).encode("utf-32-le"), np.uint32
        )
        word_lengths = pc.utf8_length(words).to_numpy()
        word_offsets = lengths_to_offsets(word_lengths)[:-1]
        word_idx = np.repeat(np.arange(len(word_lengths), dtype=np.int32), word_lengths)
        char_pos = (np.arange(len(code_points)) - word_offsets[word_idx]).astype(
            np.int32
        )

        ngram_sizes = range(self.shortest, self.longest + 1)
        counts = 1 + sum(np.maximum(word_lengths - n + 1, 0) for n in ngram_sizes)
        buckets = np.empty(counts.sum(), np.int32)
        write_pos = lengths_to_offsets(counts)[:-1]
        positional_hashes = mix64(char_pos.astype(np.uint64) << 32 | code_points)
        buckets[write_pos] = (
            np.add.reduceat(positional_hashes, word_offsets) % self.buckets
        )
        write_pos += 1

        hashes = np.zeros(len(code_points), np.uint64)
        for n in range(1, self.longest + 1):
            hashes = mix64(hashes + np.roll(code_points, 1 - n))
            if n in ngram_sizes:
                in_bounds = char_pos + n <= word_lengths[word_idx]
                buckets[write_pos[word_idx[in_bounds]] + char_pos[in_bounds]] = (
                    hashes[in_bounds] % self.buckets
                )
                write_pos += np.maximum(word_lengths - n + 1, 0)
        weights = np.repeat(1 / counts.astype(np.float32), counts)
        return SparseMeanMatrix(counts, buckets, weights, self.buckets)


def _compute_term_frequencies(
    texts: pa.Array,
) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """Return (distinct word count per text, vocabulary, word codes, relative term frequencies)."""
    words = DictionaryEncodedWords.of(texts)
    packed_keys, counts = np.unique(words.texts << 32 | words.codes, return_counts=True)
    text_idx = packed_keys >> 32
    frequencies = counts / np.bincount(words.texts, minlength=len(texts))[text_idx]
    distinct_counts = np.bincount(text_idx, minlength=len(texts))
    return (
        distinct_counts,
        words.spellings,
        packed_keys.astype(np.int32),
        frequencies.astype(np.float32),
    )
