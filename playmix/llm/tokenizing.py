"""Encode texts as token ids using a pretrained tokenizer from the ``tokenizers`` library."""

import itertools
import re
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from playmix.llm.known_words import WordTokenCache

KNOWN_WORDS = 1_000_000
NEW_WORDS_PER_BATCH = 256

# Split before punctuation that follows a letter, so that "end" and "end." are not cached separately.
PUNCTUATION_AFTER_LETTER = re.compile(rb"([.,:;!?)*#$%&])(?<=[A-Za-z].)")
WORD_SPLIT_TEST_TEXT = (
    " Two  words,\tit's 42\r\n\x0b\x0cÉté: 中文 a:b;c!!d?e)f*g#h$i%j&k end.\n"
)

Encoder = Callable[[list[bytes]], list[bytes]]


def load_encoder(spark: SparkSession, tokenizer_file: str, by_word: bool) -> Encoder:
    """Return a function that tasks can use to encode UTF-8 texts as little-endian 32-bit ids, without special tokens.

    The tokenizer is loaded on the driver and broadcast, so executors do not need the file. ``by_word`` enables a
    per-worker cache so that only unseen words are tokenized, which produces the same ids several times faster. It
    requires a tokenizer that discards whitespace and splits on whitespace and before punctuation.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    sample_texts = [WORD_SPLIT_TEST_TEXT.encode()]
    if by_word and _encode_words(
        sample_texts, tokenizer, WordTokenCache(1)
    ) != _encode_texts(sample_texts, tokenizer):
        raise ValueError(
            f"White space matters to the tokenizer in {tokenizer_file}, so it cannot go word by word."
        )
    # Workers reuse broadcast values across tasks, so the word cache stored in this one persists too.
    broadcast_state = spark.sparkContext.broadcast({"tokenizer": tokenizer})

    def encode(texts: list[bytes]) -> list[bytes]:
        if by_word and "known" not in broadcast_state.value:
            broadcast_state.value["known"] = WordTokenCache(KNOWN_WORDS)
        return (_encode_words if by_word else _encode_texts)(
            texts, **broadcast_state.value
        )

    return encode


def _encode_texts(texts: list[bytes], tokenizer: Tokenizer) -> list[bytes]:
    encodings = (
        tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False)
        for text in texts
    )
    return [np.array(encoding.ids, "<u4").tobytes() for encoding in encodings]


def _encode_words(
    texts: list[bytes], tokenizer: Tokenizer, known: WordTokenCache
) -> list[bytes]:
    spaced_texts = pa.array(
        [PUNCTUATION_AFTER_LETTER.sub(rb" \1", text) for text in texts], pa.binary()
    )
    word_lists = pc.ascii_split_whitespace(spaced_texts.view(pa.string()))
    words = word_lists.flatten().view(pa.binary()).dictionary_encode()
    ids = known.look_up(words.dictionary, partial(_tokenize_words, tokenizer)).take(
        words.indices
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(word_lists.offsets, ids), b""
    ).to_pylist()


def _tokenize_words(tokenizer: Tokenizer, words: pa.BinaryArray) -> pa.BinaryArray:
    ids, token_counts = [], [[0]]
    for batch in itertools.batched(
        words.to_numpy(zero_copy_only=False), NEW_WORDS_PER_BATCH
    ):
        decoded = [word.decode(errors="replace") for word in batch]
        encoding = tokenizer.encode(
            decoded, is_pretokenized=True, add_special_tokens=False
        )
        ids.append(np.array(encoding.ids, "<u4").tobytes())
        token_counts.append(
            np.bincount(np.array(encoding.word_ids, int), minlength=len(batch))
        )
    offsets = 4 * np.cumsum(np.concatenate(token_counts), dtype=np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(words), [None, *map(pa.py_buffer, (offsets, b"".join(ids)))]
    )
