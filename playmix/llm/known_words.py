"""Per-worker cache of tokenized words, backed by arrays that use a third of the memory of a dict."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playmix.llm.words import splitmix64_mix

# Longer words are not cached. Shorter words are padded with spaces, which never occur within a word.
KEY_BYTES = 24
# Average number of bytes reserved for each word's token ids.
ID_BYTES = 20


class WordTokenCache:
    """A linear-probing hash table that maps words to token ids, using at most 56 bytes per word.

    Each slot holds an entry index, or 0 if it is empty. Entries are indexed in insertion order.
    """

    def __init__(self, capacity: int):
        self.slots = np.zeros(2 * capacity, np.int32)
        self.keys = np.zeros((capacity, KEY_BYTES // 8), np.uint64)
        self.edges = np.zeros(capacity + 1, np.int32)
        self.ids = np.zeros(capacity * ID_BYTES, np.uint8)
        self.count = 1

    def look_up(
        self,
        words: pa.BinaryArray,
        tokenize: Callable[[pa.BinaryArray], pa.BinaryArray],
    ) -> pa.BinaryArray:
        """Return the token ids of ``words``, which must be distinct. Only cache misses are passed to ``tokenize``."""
        cacheable = np.flatnonzero(pc.binary_length(words).to_numpy() <= KEY_BYTES)
        padded = pc.ascii_rpad(words.take(cacheable).view(pa.string()), KEY_BYTES)
        keys = _value_bytes(padded).view(np.uint64).reshape(-1, KEY_BYTES // 8)
        slots = self._probe(keys)
        entries = np.zeros(len(words), np.int32)
        entries[cacheable] = self.slots[slots]

        cached = pa.Array.from_buffers(
            pa.binary(), self.count, [None, *map(pa.py_buffer, (self.edges, self.ids))]
        )
        token_ids = pc.replace_with_mask(
            cached.take(entries), entries == 0, tokenize(words.filter(entries == 0))
        )
        is_miss = entries[cacheable] == 0
        self._learn(slots[is_miss], keys[is_miss], token_ids.take(cacheable[is_miss]))
        return token_ids

    def _probe(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot that holds each key, or the empty slot where it would be inserted."""
        hashes = np.zeros(len(keys), np.uint64)
        for key_part in keys.T:
            hashes = splitmix64_mix(hashes + key_part)
        slots = (hashes % len(self.slots)).astype(np.int64)
        pending = np.arange(len(keys))
        while len(pending):
            entries = self.slots[slots[pending]]
            pending = pending[
                (entries > 0) & (self.keys[entries] != keys[pending]).any(axis=1)
            ]
            slots[pending] = (slots[pending] + 1) % len(self.slots)
        return slots

    def _learn(
        self, slots: np.ndarray, keys: np.ndarray, token_ids: pa.BinaryArray
    ) -> None:
        """Insert a batch of entries. If it does not fit, skip it and evict the newest entries instead.

        When several words collide on a slot, one takes it and the others are cached on a later lookup.
        """
        start = self.count
        stop = self.count + len(keys)
        offset = self.edges[self.count]
        packed = _value_bytes(token_ids)
        if stop > len(self.keys) or len(packed) > len(self.ids) - offset:
            # Frequent words appear early, so evict the newest entries. No older entry's probe sequence crosses them.
            self.count = max(self.count * 4 // 5, 1)
            self.slots[self.slots >= self.count] = 0
            return
        self.slots[slots], self.keys[start:stop], self.count = (
            np.arange(start, stop),
            keys,
            stop,
        )
        self.edges[start + 1 : stop + 1] = offset + np.cumsum(
            pc.binary_length(token_ids)
        )
        self.ids[offset : offset + len(packed)] = packed


def _value_bytes(values: pa.Array) -> np.ndarray:
    """Return the concatenated bytes of a binary array, which must not be a slice of another array."""
    return np.frombuffer(values.buffers()[2] or b"", np.uint8)[
        : pc.sum(pc.binary_length(values), min_count=0).as_py()
    ]
