"""Compute shingle sets and SuperMinHash signatures (Ertl 2017) for batches of texts."""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from foldwise.functions.hashing import mix64
from foldwise.llm.batches import DictionaryEncodedWords, lengths_to_offsets

PARITY_WORDS = 16

_EMPTY_SLOT = np.iinfo(np.uint64).max
_FRACTION_BITS = 48


@dataclass(frozen=True)
class ShingleSets:
    """The distinct 64-bit shingle hashes for a batch of texts, sorted within each text."""

    values: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Build shingles of ``width`` words, lowercasing ASCII letters only.

        A shorter text yields a single shingle, or none if it has no words.
        """
        words = DictionaryEncodedWords.of(pc.ascii_lower(texts))
        vocabulary = words.spellings.cast(pa.large_binary()).to_pylist()
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            words.codes
        ]
        offsets = lengths_to_offsets(np.bincount(words.texts, minlength=len(texts)))
        positions = np.arange(len(hashes))
        remaining_words = offsets[1:][words.texts] - positions

        shingles = np.zeros(len(hashes), np.uint64)
        for shift in range(width):
            shingles = mix64(
                shingles + np.roll(hashes, -shift) * (shift < remaining_words)
            )
        is_valid = (remaining_words >= width) | (positions == offsets[words.texts])
        shingles = shingles[is_valid]
        text_indices = words.texts[is_valid]

        for start, end in itertools.pairwise(
            lengths_to_offsets(np.bincount(text_indices)).tolist()
        ):
            shingles[start:end].sort()
        is_distinct = np.ones(len(shingles), bool)
        is_distinct[1:] = (shingles[1:] != shingles[:-1]) | (
            text_indices[1:] != text_indices[:-1]
        )
        return cls(
            shingles[is_distinct],
            np.bincount(text_indices[is_distinct], minlength=len(texts)),
        )

    @property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def fingerprints(self) -> list[bytes | None]:
        """Return a 128-bit hash of each set, or ``None`` for an empty set."""
        return [
            xxhash.xxh3_128_digest(self.values[start:end]) if start < end else None
            for start, end in itertools.pairwise(
                lengths_to_offsets(self.sizes).tolist()
            )
        ]

    def parities(self) -> np.ndarray:
        """Return a bitmap of ``PARITY_WORDS`` integers per set, where each element toggles one bit.

        The Hamming distance between two bitmaps is a lower bound on the size of the sets'
        symmetric difference.
        """
        num_bits = 64 * PARITY_WORDS
        bit_indices = self.owners * num_bits + (self.values % num_bits).astype(np.int64)
        parity_bits = np.bincount(bit_indices, minlength=len(self.sizes) * num_bits) & 1
        return (
            np.packbits(parity_bits.astype(bool))
            .view(np.int64)
            .reshape(-1, PARITY_WORDS)
        )

    def signatures(self, num_slots: int) -> np.ndarray:
        """Return one signature of ``num_slots`` minima per set. ``num_slots`` must be prime.

        Each element ranks the slots using its own permutation, and its hash value for a slot is
        that rank plus a random fraction. One element is thus unlikely to be the minimum in many
        slots, which reduces variance. A set terminates early once all its slots are filled,
        because later ranks cannot produce a smaller value.

        Permutations step through the slots with a random stride. This is stateless and gives any
        two slots the same joint rank distribution as a full shuffle.
        """
        minima = np.full((len(self.sizes), num_slots), _EMPTY_SLOT)
        elements, text_indices = self.values, self.owners
        slot = (elements.astype(np.uint32) % num_slots).astype(np.int32)
        stride = ((elements >> 32).astype(np.uint32) % (num_slots - 1) + 1).astype(
            np.int32
        )
        is_active = self.sizes > 0
        for rank in range(num_slots):
            fractions = mix64(elements + rank) >> (64 - _FRACTION_BITS)
            np.minimum.at(
                minima.ravel(),
                text_indices * num_slots + slot,
                fractions | rank << _FRACTION_BITS,
            )
            is_active[is_active] = minima[is_active].max(axis=1) == _EMPTY_SLOT
            active_indices = np.flatnonzero(is_active[text_indices])
            if not len(active_indices):
                break
            elements = elements[active_indices]
            text_indices = text_indices[active_indices]
            stride = stride[active_indices]
            slot = (slot[active_indices] + stride) % num_slots
        return minima


@dataclass(frozen=True)
class LshBanding:
    """LSH banding: two sets are candidates if all ``rows`` minima match in any of the ``bands``."""

    bands: int = 48
    rows: int = 6

    @property
    def slots(self) -> int:
        """The signature length: the smallest prime that is at least ``bands * rows``."""
        candidates = itertools.count(max(self.bands * self.rows, 2))
        return next(
            n for n in candidates if all(n % divisor for divisor in range(2, n))
        )

    def miss_chance(self, similarity: float) -> float:
        """Estimate the false negative probability for two sets with the given similarity."""
        return (1 - similarity**self.rows) ** self.bands

    def buckets(self, sets: ShingleSets) -> np.ndarray:
        """Return a bucket key for each set and band.

        Slots are assigned to bands at random; otherwise a single stride could hit every band.
        """
        permutation = np.argsort(mix64(np.arange(self.slots, dtype=np.uint64)))
        signatures = sets.signatures(self.slots)[
            :, permutation[: self.bands * self.rows]
        ]
        keys = np.arange(self.bands, dtype=np.uint64)
        for minima in signatures.reshape(-1, self.bands, self.rows).transpose(2, 0, 1):
            keys = mix64(keys + minima)
        return keys.view(np.int64)
