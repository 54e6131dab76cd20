"""Tokenization of text batches into arrays of token IDs, for operators that process them within a task."""

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from playmix.llm.corpus import TERM_PATTERN

# Both translation tables lowercase A to Z. TERM_BYTES also maps every byte that cannot be part of a term to a space.
WORD_BYTES = bytes(range(256)).lower()
TERM_BYTES = bytes(
    byte if re.match(TERM_PATTERN, chr(byte)) else ord(" ") for byte in WORD_BYTES
)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: flattened ``vocabulary`` indices in ``numbers``, and token counts in ``lengths``."""

    vocabulary: pa.Array
    numbers: np.ndarray
    lengths: np.ndarray


def split_words(texts: Sequence[bytes], translation_table: bytes) -> TokenizedTexts:
    """Split UTF-8 texts on ASCII whitespace, after translating them with ``WORD_BYTES`` or ``TERM_BYTES``."""
    normalized = pa.array(
        [text.translate(translation_table).strip() or None for text in texts],
        pa.binary(),
    )
    tokens = pc.ascii_split_whitespace(normalized.view(pa.string()))
    encoded = tokens.flatten().dictionary_encode()
    lengths = tokens.value_lengths().fill_null(0)
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy().astype(np.int64),
        lengths.to_numpy().astype(np.int64),
    )


def hash_words(vocabulary: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is stable across tasks."""
    encoded = vocabulary.view(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixing function to unsigned 64-bit integers to decorrelate related values."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31
