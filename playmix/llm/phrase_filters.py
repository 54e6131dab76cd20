"""Bloom filters for pruning index segments that cannot contain a phrase.

Nearly every segment contains most of a phrase's words, but few have them adjacent, so each filter stores the segment's
bigrams as well as its terms. About 20% of the bits are set, so each term or bigram missing from the segment rejects the
phrase with about 80% probability. There are no false negatives.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from playmix.llm.words import TokenizedTexts, hash_words, splitmix64_mix

BITS_PER_WORD = 4


def term_ids(terms: Column) -> Column:
    """Hash each term in an array to a 32-bit id. These ids are sufficient to probe a filter for the phrase."""

    @arrow_udf("ARRAY<INT>")
    def hash_terms(phrases: pa.Array) -> pa.Array:
        words = phrases.flatten().dictionary_encode()
        ids = _hash_vocabulary(words.dictionary)[words.indices.to_numpy()].astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(phrases.value_lengths())), ids
        )

    return hash_terms(terms)


def build_filter(words: TokenizedTexts) -> bytes:
    """Build the Bloom filter of a segment's terms and bigrams."""
    vocab_ids = _hash_vocabulary(words.vocabulary)
    bits = np.zeros((BITS_PER_WORD * len(words.numbers) // 8 + 1) * 8, bool)
    token_ids = vocab_ids[words.numbers]
    bits[_keys(0, vocab_ids) * len(bits) >> 32] = bits[
        _keys(token_ids[:-1], token_ids[1:]) * len(bits) >> 32
    ] = True
    return np.packbits(bits, bitorder="little").tobytes()


def passing_phrases(filters: pa.Table, phrases: pa.Table, slop: int) -> pa.Table:
    """Return the (``segment``, ``phrase_id``) pairs where the phrase's ``ids`` pass the segment's filter ``bits``.

    Every term must be present. Each intervening word can break one bigram, so up to ``slop`` bigrams may be missing.
    """
    ids = phrases["ids"].combine_chunks()
    candidates = []
    lengths = ids.value_lengths().to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        id_matrix = (
            ids.take(rows)
            .flatten()
            .to_numpy()
            .view(np.uint32)
            .reshape(-1, length)
            .T.astype(np.uint64, order="C")
        )
        probes = [(keys, 1) for keys in _keys(id_matrix[:-1], id_matrix[1:])] + [
            (keys, slop + 1) for keys in _keys(0, id_matrix)
        ]
        for segment, bits in zip(filters["segment"].to_pylist(), filters["bits"]):
            passing_rows = rows[
                _probe_filter(np.frombuffer(bits.as_buffer(), np.uint8), probes, slop)
            ]
            candidates.append(
                np.stack([np.full(len(passing_rows), segment), passing_rows])
            )
    segments, rows = np.hstack(candidates)
    return pa.table({"segment": segments, "phrase_id": phrases["phrase_id"].take(rows)})


def _probe_filter(
    bits: np.ndarray, probes: list[tuple[np.ndarray, int]], max_penalty: int
) -> np.ndarray:
    """Return the indices of phrases whose total penalty for missing keys is at most ``max_penalty``.

    Each probe holds one key per phrase and the penalty for a miss.
    """
    candidates = np.arange(len(probes[0][0]))
    penalties = np.zeros(len(candidates), np.int64)
    for keys, miss_penalty in probes:
        bit_indices = keys[candidates] * (8 * len(bits)) >> 32
        penalties += miss_penalty * (
            1 - (bits[bit_indices >> 3] >> (bit_indices & 7) & 1)
        )
        candidates = candidates[penalties <= max_penalty]
        penalties = penalties[penalties <= max_penalty]
        if not len(candidates):
            break
    return candidates


def _hash_vocabulary(vocabulary: pa.Array) -> np.ndarray:
    return hash_words(vocabulary) >> 32


def _keys(previous_ids: np.ndarray | int, ids: np.ndarray) -> np.ndarray:
    """Hash each bigram to a 32-bit filter key. Pass 0 as ``previous_ids`` for single terms."""
    return (splitmix64_mix(previous_ids << 32 | ids) >> 32).view(np.int64)
