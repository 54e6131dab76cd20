"""Test that blocks and token files round-trip losslessly and that token IDs match the tokenizer's output."""

import io
import itertools
import struct

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playmix.llm import jobs, tokenizing
from playmix.llm.known_words import KEY_BYTES, WordTokenCache
from playmix.llm.pfor import BLOCK_SIZE, decode_blocks, encode_blocks
from playmix.llm.token_files import (
    TokenFile,
    read_token_files,
    with_shuffle_key,
    write_token_files,
)
from playmix.llm.tokenizing import load_encoder
from tests.helpers import values
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    frame,
    read_rows,
    expected_token_index,
    tokenizer_file,
    write_corpus,
)

COLUMNS = ["doc_id", "start", "n_tokens", "ids_crc32"]
EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x0c\x1c\x85\xa0\u2003\u0301\u0323\u1100\u1161Σİß.,!#'a7",
    "'s",
    "<|endoftext|>",
    "x" * 50,
]


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(*[st.integers(0, 32)] * 3), min_size=1, max_size=5),
    st.sampled_from([0, 50, 90, 100]),
)
def test_arbitrary_blocks_round_trip(block_specs, percentile):
    rng, blocks = np.random.default_rng(0), []
    for bit_width, outlier_bits, n_outliers in block_specs:
        block = rng.integers(0, 2**bit_width, BLOCK_SIZE) + rng.integers(
            0, 2**32 - 2**bit_width + 1
        )
        block[rng.choice(BLOCK_SIZE, n_outliers)] = 2**outlier_bits - 1
        blocks.append(block)
    data, lengths = encode_blocks(np.concatenate(blocks), percentile)
    assert np.array_equal(
        decode_blocks(data, np.cumsum(lengths) - lengths), np.concatenate(blocks)
    )


def test_byte_layout_of_block_with_one_outlier():
    block = np.array([1000, 1001, 1002, 1003] * 64)
    block[8] += 0x1234 << 2
    header = struct.pack("<IBBB", 1000, 2, 1, 2)
    bit_planes = b"\xaa" * 32 + b"\xcc" * 32
    assert (
        encode_blocks(block, 90)[0].tobytes()
        == header + bit_planes + b"\x08" + b"\x34\x12"
    )
    assert encode_blocks(np.full(BLOCK_SIZE, 7), 90)[0].tobytes() == struct.pack(
        "<IBBB", 7, 0, 0, 0
    )


@pytest.mark.parametrize("capacity", [1, 64, 4096])
def test_word_cache_matches_dict_and_retains_earliest_entries_when_full(capacity):
    rng = np.random.default_rng(0)
    cache = WordTokenCache(capacity)
    misses = []
    edge_cases = [
        b"",
        b"\0",
        b"\0" * KEY_BYTES,
        b"\xff",
        b"x" * KEY_BYTES,
        b"x" * (KEY_BYTES + 1),
    ]
    ids = {
        word: rng.bytes(4 * rng.integers(12))
        for word in [*edge_cases, *(b"w%d" % n for n in range(300))]
    }

    def tokenize(words: pa.Array) -> pa.Array:
        misses.extend(words.to_pylist())
        return pa.array([ids[word] for word in words.to_pylist()], pa.binary())

    for count in [0, *rng.integers(0, 30, 200)]:
        words = [
            b"",
            *(list(ids)[1 + i] for i in rng.choice(len(ids) - 1, count, replace=False)),
        ]
        assert cache.look_up(pa.array(words, pa.binary()), tokenize).to_pylist() == [
            ids[word] for word in words
        ]
    assert misses.count(b"") == (201 if capacity == 1 else 1)
    assert (len(misses) < 2 * len(ids)) == (capacity > len(ids))


def test_per_word_encoding_matches_full_text_encoding(spark, monkeypatch):
    monkeypatch.setattr(tokenizing, "KNOWN_WORDS", 20)
    encode_by_word, encode_full_text = (
        load_encoder(spark, tokenizer_file(), by_word) for by_word in (True, False)
    )
    fragments = st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(
        exclude_categories=["Cs"]
    )

    @settings(deadline=None, database=None, derandomize=True, max_examples=300)
    @given(
        st.lists(
            st.lists(fragments, max_size=30).map("".join).map(str.encode), max_size=3
        )
    )
    def assert_encodings_match(texts):
        assert encode_by_word(texts) == encode_full_text(texts)

    assert_encodings_match()
    with pytest.raises(ValueError, match="White space matters"):
        load_encoder(spark, tokenizer_file("byte_bpe_50k.json"), by_word=True)


def test_token_stream_is_ordered_across_multiple_files(
    spark, tiny_dir, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs = read_rows(tiny_dir, "documents")[::-1] + list(
        enumerate(EDGE_CASE_TEXTS, -20)
    )
    token_index = jobs.tokenize_documents(
        spark, write_corpus(tmp_path, documents=docs), str(tmp_path / "my [out]")
    )
    assert values(token_index, *COLUMNS) == expected_token_index(docs)
    assert len(list((tmp_path / "my [out]/tokens").glob("*.pfor"))) > 1


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    rows = [
        (5, "b"),
        (None, "no id"),
        (5, "a a"),
        (5, "b"),
        (0, None),
        (2**63 - 1, "last"),
    ]
    token_index = jobs.export_tokens(
        frame(spark, "documents", rows, "ids", "start", "file")
    )
    assert values(token_index, *COLUMNS) == expected_token_index(rows)


def test_task_rolls_over_to_new_file_at_token_limit(spark, tmp_path):
    docs = [(n, "word " * (n * 37 % 700)) for n in range(60)]
    df = frame(spark, "documents", docs)
    encode = load_encoder(spark, tokenizer_file(), by_word=True)
    manifest = write_token_files(
        df, str(tmp_path), encode, end_id=2, file_tokens=1000
    ).collect()
    assert len(manifest) > 15 and all(
        file.n_tokens < 1700 and file.n_docs <= 4 for file in manifest
    )
    result = read_token_files(spark, str(tmp_path)).selectExpr(
        "*", "length(ids) DIV 4 n_tokens", "crc32(ids) ids_crc32"
    )
    assert values(result, *COLUMNS) == expected_token_index(docs)


def test_seeded_shuffle_separates_duplicates_and_is_independent_of_input_layout(spark):
    docs = frame(
        spark,
        "documents",
        [
            (doc_id, f"text {doc_id}")
            for doc_id in (None, *range(200))
            for _ in range(3)
        ],
    )
    baseline, same_seed, other_seed = (
        [doc_id for _, doc_id in values(with_shuffle_key(df, seed), "draw", "doc_id")]
        for df, seed in [(docs, 1), (docs.orderBy("doc_id").coalesce(1), 1), (docs, 2)]
    )
    assert (
        baseline == same_seed != other_seed
        and len(baseline) == 603
        and sum(a == b for a, b in itertools.pairwise(baseline)) < 9
    )


def test_range_reads_depend_only_on_overlapping_blocks(spark, tmp_path):
    text = " ".join(map(str, range(2000)))
    path = tokenizer_file("byte_bpe_50k.json")
    expected = [*Tokenizer.from_file(path).encode(text).ids, 50256]
    write_token_files(
        frame(spark, "documents", [(1, text)]),
        str(tmp_path),
        load_encoder(spark, path, False),
        50256,
    )
    assert (
        np.frombuffer(
            read_token_files(spark, str(tmp_path)).first().ids, "<u4"
        ).tolist()
        == expected
    )

    (data,) = (file.read_bytes() for file in tmp_path.glob("*.pfor"))
    # Deliberately corrupt the first block: later blocks must not depend on it.
    token_file = TokenFile(io.BytesIO(bytes(100) + data[100:]))
    for start, stop in [
        (256, 257),
        (300, 300),
        (511, 513),
        (700, 1500),
        (len(expected) - 1, 10**9),
    ]:
        assert token_file.ids(start, stop).tolist() == expected[start:stop]
    with pytest.raises(ValueError, match="not a complete"):
        TokenFile(io.BytesIO(data[:-1]))
