"""Shingle sets and their fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017).

A sketch has t bins. In each of t rounds every element is hashed into a random bin, and in each of t further rounds all
elements go to one fixed bin, so no bin can stay empty. A bin keeps the minimum hash from its earliest round. Two sets
then match in a bin with probability equal to their Jaccard similarity, and the number of matching bins obeys the same
Chernoff bounds as t independent MinHashes. A set of n elements, however, costs about n + t log t hashes instead of n t.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from playmix.llm.tasks import expand_ranges
from playmix.llm.words import TokenizedTexts, hash_words, splitmix64_mix

HASH_BITS = 48
EMPTY_BIN = np.uint64(2**64 - 1)
ROUND_STEP = 0x9E3779B97F4A7C15


class SimilarityConfig(NamedTuple):
    """Settings for matching texts whose ``shingle_words``-word shingles have at least ``percent`` % Jaccard similarity.

    Sketches are compared in LSH bands of ``band_size`` bins. The number of bands is chosen so that the false negative
    probability is at most ``miss_chance`` for a pair exactly at the threshold, and far lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    band_size: int = 8
    miss_chance: float = 1e-6

    @property
    def bands(self) -> int:
        """The number of LSH bands."""
        mismatch_probability = 1 - (self.percent / 100) ** self.band_size
        return (
            math.ceil(math.log(self.miss_chance, mismatch_probability))
            if mismatch_probability
            else 1
        )


def compute_sketch(elements: np.ndarray, n_bins: int) -> np.ndarray:
    """Sketch a non-empty set of 64-bit hashes. Each bin packs a round number (high bits) and a hash (low bits)."""

    def hash_to_bins(rounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rounds = rounds.astype(np.uint64)[:, None]
        hashes = splitmix64_mix(elements + rounds * ROUND_STEP)
        return ((hashes >> 32) * n_bins >> 32).view(
            np.int64
        ), rounds << HASH_BITS | hashes & ((1 << HASH_BITS) - 1)

    # A later round never overwrites an earlier one, so the expected number of rounds can be computed in one batch.
    bins = np.full(n_bins, EMPTY_BIN)
    rounds_per_batch = math.ceil(n_bins * (math.log(n_bins) + 1) / len(elements))
    for first_round in range(0, n_bins, rounds_per_batch):
        bin_indices, values = hash_to_bins(
            np.arange(first_round, min(first_round + rounds_per_batch, n_bins))
        )
        np.minimum.at(bins, bin_indices.ravel(), values.ravel())
        if bins.max() < EMPTY_BIN:
            return bins
    empty_indices = np.flatnonzero(bins == EMPTY_BIN)
    bins[empty_indices] = hash_to_bins(n_bins + empty_indices)[1].min(axis=1)
    return bins


def compute_band_keys(
    sets: Sequence[np.ndarray], config: SimilarityConfig
) -> np.ndarray:
    """Return a hash for each LSH band of each set's sketch."""
    n_bins = config.bands * config.band_size
    sketches = np.array(
        [compute_sketch(elements, n_bins) for elements in sets], np.uint64
    ).reshape(len(sets), n_bins)
    mixed = splitmix64_mix(sketches + np.arange(n_bins, dtype=np.uint64) * ROUND_STEP)
    return (
        mixed.reshape(len(sets), config.bands, config.band_size)
        .sum(axis=2)
        .view(np.int64)
    )


def hashed_shingle_sets(words: TokenizedTexts, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes that are stable across tasks."""
    hashes = hash_words(words.vocabulary)[words.numbers]
    return _shingle_sets(
        hashes,
        words.lengths,
        shingle_words,
        lambda prefix, word: splitmix64_mix(prefix) + word,
    )


def exact_shingle_sets(words: TokenizedTexts, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as collision-free integer ids no larger than the total word count."""

    def extend_shingles(prefix: np.ndarray, word: np.ndarray) -> np.ndarray:
        encoded = pa.array(
            prefix * (len(words.vocabulary) + 1) + word
        ).dictionary_encode()
        return encoded.indices.to_numpy().astype(np.int64)

    return _shingle_sets(
        words.numbers + 1, words.lengths, shingle_words, extend_shingles
    )


def _shingle_sets(
    codes: np.ndarray,
    lengths: np.ndarray,
    shingle_words: int,
    extend_shingles: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> list[np.ndarray]:
    """Build each text's shingle set. A non-empty text shorter than a shingle yields one shingle, padded with code 0."""
    ends = np.cumsum(lengths)
    counts = np.maximum(lengths - shingle_words + 1, lengths > 0)
    text_indices, starts = expand_ranges(ends - lengths, counts)
    shingles, text_lengths = codes[starts], lengths[text_indices]
    for offset in range(1, shingle_words):
        shingles = extend_shingles(
            shingles, codes.take(starts + offset, mode="clip") * (offset < text_lengths)
        )
    return [
        _sorted_unique(text_shingles)
        for text_shingles in np.split(shingles, np.cumsum(counts))[:-1]
    ]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
