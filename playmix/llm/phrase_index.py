"""A positional inverted index for exact phrase and proximity search over a corpus.

The index is partitioned by document. A *segment* holds a bounded amount of text and one posting list per term, so even
the most frequent word causes no skew, and building the index needs no shuffle. Each segment also has a Bloom filter of
its terms and bigrams. A phrase is routed only to the segments whose filter it passes, and false positives are rare.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from playmix.llm.corpus import TEXT_KEY_COLUMNS, select_keyed_texts, extract_terms
from playmix.llm.phrase_filters import build_filter, passing_phrases, term_ids
from playmix.llm.query_blocks import map_index_segments
from playmix.llm.tasks import (
    split_by_weight,
    split_into_segments,
    apply_cogrouped,
    release_memory,
    build_sparse_batch,
    expand_ranges,
)
from playmix.llm.words import TERM_BYTES, split_words
from playmix.sources.files import literal
from playmix.workspace import materialize, write_table

SEGMENT_BYTES = 8 << 20
SEGMENT_DOCS = 1 << 17
PHRASES_PER_CALL = 50_000
CANDIDATES_AT_ONCE = 1 << 19
# Target input sizes per routing call: Bloom filter bytes (covering about 400 MB of text) and phrase terms.
FILTER_BYTES_PER_CALL = 32 << 20
TERMS_PER_CALL = 1 << 22

# Each row holds a term's posting list or, if the term is null, a document or the segment's filter. Positions are
# relative to the segment and delta-encoded as little-endian 32-bit integers. Each document has a unique `row_id`,
# regardless of its `doc_id`.
INDEX_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "term": pa.string(),
        "n_words": pa.int64(),
        "gaps": pa.binary(),
        "row_id": pa.int64(),
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "first_position": pa.int64(),
        "bits": pa.binary(),
        "n_bytes": pa.int64(),
    }
)
MATCH_SCHEMA = "row_id BIGINT, doc_id BIGINT, phrase_id BIGINT, first_word BIGINT, last_word BIGINT"

POSITION_BITS = 32
SENTINEL_POSITION = 1 << (POSITION_BITS - 1)


class PhraseIndex(NamedTuple):
    """A persisted phrase index that can be built once and searched for any number of test sets."""

    postings: DataFrame
    segments: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, folder: str, segment_bytes: int = SEGMENT_BYTES
    ) -> "PhraseIndex":
        """Index the terms of each ``text`` by ``doc_id``, writing to ``folder/postings`` and ``folder/segments``.

        A null text has no terms, and a text is never split across segments. Every row is indexed, including
        duplicates and rows with a null id.
        """
        texts = select_keyed_texts(docs).withColumn(
            "row_id", monotonically_increasing_id()
        )
        index_rows = texts.mapInArrow(
            partial(_index_texts, segment_bytes), from_arrow_schema(INDEX_SCHEMA)
        )
        index_table = write_table(index_rows, f"{folder}/postings")
        # Copy documents and filters to a separate table so that reading them never scans the postings.
        write_table(
            index_table.where("term IS NULL").drop("term", "gaps"), f"{folder}/segments"
        )
        return cls.open(docs.sparkSession, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "PhraseIndex":
        """Open an existing index in ``folder``."""
        reader = spark.read.schema(from_arrow_schema(INDEX_SCHEMA))
        postings, segments = (
            reader.parquet(literal(f"{folder}/{name}")) for name in cls._fields
        )
        return cls(
            postings.where("term IS NOT NULL").select(
                "segment", "term", "n_words", "gaps"
            ),
            segments,
        )

    def documents(self) -> DataFrame:
        """Return the ``row_id``, ``TEXT_KEY_COLUMNS`` and ``n_words`` of each indexed row."""
        return self.segments.where("row_id IS NOT NULL").select(
            "row_id", *TEXT_KEY_COLUMNS, "n_words"
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Return ``doc_id``, ``phrase``, ``first_word`` and ``last_word`` for every match of each distinct ``phrase``.

        The phrase's terms must appear in order within one document, with at most ``slop`` intervening words in total.
        A match that contains a shorter one is omitted. Word positions are zero-based. A phrase without terms never
        matches.
        """
        return self.search_rows(phrases, slop).drop("row_id")

    def search_rows(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Like ``search``, but include ``row_id`` to distinguish documents with duplicate or null ids."""
        tokenized = (
            phrases.select("phrase")
            .distinct()
            .withColumn("terms", extract_terms(col("phrase")))
            .where("size(terms) > 0")
        )
        phrases = materialize(
            tokenized.withColumn("phrase_id", monotonically_increasing_id()), "phrases"
        )
        visits = materialize(self.route(phrases, slop), "visits")
        routed_phrases = phrases.join(
            visits.select("phrase_id").distinct(), "phrase_id"
        ).select("phrase_id", "terms")
        query_terms = materialize(
            routed_phrases.select(explode("terms").alias("term")).distinct(),
            "phrase-terms",
        )

        documents = self.segments.where("row_id IS NOT NULL").drop(
            "bits", "n_bytes", "text_hash"
        )
        index_rows = self.postings.join(query_terms, "term", "left_semi").unionByName(
            documents, allowMissingColumns=True
        )
        queries = visits.join(phrases, "phrase_id").drop("phrase")
        matches = apply_cogrouped(
            index_rows,
            queries,
            ["segment"],
            PHRASES_PER_CALL,
            partial(_search_segment, slop),
            MATCH_SCHEMA,
        )
        return matches.join(phrases, "phrase_id").select(
            "row_id", "doc_id", "phrase", "first_word", "last_word"
        )

    def route(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Pair each ``phrase_id`` in a materialized table with every ``segment`` that may match its ``terms``.

        The filters are shuffled once into groups of bounded size, with at least one group per core. Each group then
        reads the stored phrase blocks sequentially, so neither side needs another shuffle.
        """
        parallelism = phrases.sparkSession.sparkContext.defaultParallelism
        filters = self.segments.where("n_bytes IS NOT NULL")
        num_groups = max(
            math.ceil(
                (filters.agg(F.sum("n_bytes")).first()[0] or 0) / FILTER_BYTES_PER_CALL
            ),
            parallelism,
        )
        num_blocks = math.ceil(
            (phrases.agg(F.sum(size("terms"))).first()[0] or 1) / TERMS_PER_CALL
        )
        filters = filters.select(
            "segment", "bits", pmod(xxhash64("segment"), lit(num_groups)).alias("group")
        )
        hashed_phrases = phrases.select(
            "phrase_id", term_ids(col("terms")).alias("ids")
        )
        probe_filters = partial(passing_phrases, slop=slop)
        schema = "segment BIGINT, phrase_id BIGINT"
        return map_index_segments(
            filters,
            num_groups,
            hashed_phrases,
            num_blocks,
            probe_filters,
            schema,
            by="group",
        )


def _index_texts(
    segment_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for segment, docs in split_into_segments(batches, segment_bytes, SEGMENT_DOCS):
        for columns in _build_segment_rows(docs):
            release_memory()
            yield build_sparse_batch(INDEX_SCHEMA, {"segment": segment}, columns)
    release_memory()


def _build_segment_rows(docs: pa.Table) -> Iterator[dict]:
    words = split_words(docs["text"].to_pylist(), TERM_BYTES)
    key_columns = {
        name: docs[name].combine_chunks() for name in ("row_id", *TEXT_KEY_COLUMNS)
    }
    yield key_columns | {
        "n_words": words.lengths,
        "first_position": np.cumsum(words.lengths) - words.lengths,
    }

    bits = build_filter(words)
    yield {"bits": [bits], "n_bytes": [len(bits)]}

    positions = np.sort(
        words.numbers << POSITION_BITS | np.arange(len(words.numbers))
    ).astype("<u4")
    counts = np.bincount(words.numbers)
    offsets = np.concatenate([[0], np.cumsum(counts)])
    gaps = np.diff(positions, prepend=np.uint32(0))
    gaps[offsets[:-1]] = positions[offsets[:-1]]
    buffers = [None, pa.py_buffer((4 * offsets).astype(np.int32)), pa.py_buffer(gaps)]
    packed_gaps = pa.Array.from_buffers(pa.binary(), len(counts), buffers)
    yield {"n_words": counts, "term": words.vocabulary, "gaps": packed_gaps}


class _Postings:
    """Posting lists from one segment as a sorted key array: list index in the high bits, position in the low bits."""

    def __init__(self, rows: pa.Table):
        self.counts = rows["n_words"].to_numpy()
        self.starts = np.cumsum(self.counts) - self.counts
        gaps = np.frombuffer(b"".join(rows["gaps"].to_pylist()), "<u4")
        prefix_sums = np.cumsum(gaps, dtype=np.int64)
        bases = (np.arange(len(rows)) << POSITION_BITS) - (prefix_sums - gaps)[
            self.starts
        ]
        # Append a sentinel key that sorts after every list. Index -1 wraps around to it, so it guards both ends.
        self.keys = np.append(
            prefix_sums + np.repeat(bases, self.counts),
            (len(rows) + 1) << POSITION_BITS,
        )

    def positions(self, lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all postings of the given lists as parallel arrays: index into ``lists``, and position."""
        list_indices, key_indices = expand_ranges(
            self.starts[lists], self.counts[lists]
        )
        return list_indices, self.keys[key_indices] % (1 << POSITION_BITS)

    def step(
        self, lists: np.ndarray, positions: np.ndarray, direction: int
    ) -> np.ndarray:
        """Return the next (``direction=1``) or previous (``direction=-1``) position in each posting list.

        The result is ``direction * SENTINEL_POSITION`` where no such position exists.
        """
        base = lists << POSITION_BITS
        nearest = (
            self.keys[
                np.searchsorted(self.keys, base + positions + (direction > 0))
                - (direction < 0)
            ]
            - base
        )
        return np.where(
            (nearest >= 0) & (nearest < SENTINEL_POSITION),
            nearest,
            direction * SENTINEL_POSITION,
        )


def _search_segment(slop: int, segment: pa.Table, visits: pa.Table) -> pa.Table:
    term_rows, documents = (
        segment.filter(predicate)
        for predicate in (pc.field("term").is_valid(), pc.field("term").is_null())
    )
    documents = documents.filter(pc.field("n_words") > 0).sort_by("first_position")
    postings = _Postings(term_rows)
    phrases = visits["terms"].combine_chunks()
    lengths = phrases.value_lengths().to_numpy()

    occurrences = [np.zeros((3, 0), np.int64)]
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        term_indices = pc.index_in(
            phrases.take(rows).flatten(), term_rows["term"].combine_chunks()
        ).fill_null(-1)
        lists = term_indices.to_numpy().astype(np.int64).reshape(-1, length)
        has_all_terms = (lists >= 0).all(axis=1)
        rows = rows[has_all_terms]
        lists = lists[has_all_terms]
        for chunk in split_by_weight(
            postings.counts[lists].min(axis=1), CANDIDATES_AT_ONCE
        ):
            phrase_idx, first, last = _find_occurrences(postings, lists[chunk], slop)
            occurrences.append(np.stack([rows[chunk][phrase_idx], first, last]))

    phrase_idx, first, last = np.hstack(occurrences)
    doc_starts = documents["first_position"].to_numpy()
    doc_idx = np.searchsorted(doc_starts, first, side="right") - 1
    matches = {name: documents[name].take(doc_idx) for name in ("row_id", "doc_id")}
    matches["phrase_id"] = visits["phrase_id"].take(phrase_idx)
    spans = {
        "first_word": first - doc_starts[doc_idx],
        "last_word": last - doc_starts[doc_idx],
    }
    return pa.table(matches | spans).filter(
        spans["last_word"] < documents["n_words"].to_numpy()[doc_idx]
    )


def _find_occurrences(postings: _Postings, lists: np.ndarray, slop: int) -> np.ndarray:
    """Return the phrase index, first position and last position of each occurrence.

    Each row of ``lists`` holds the posting list indices of one phrase's terms.
    """
    length = lists.shape[1]
    rarest_first = np.argsort(postings.counts[lists], axis=1, kind="stable")
    phrase_idx, positions = postings.positions(
        lists[np.arange(len(lists)), rarest_first[:, 0]]
    )
    # Subtracting a term's offset in the phrase from its positions gives the candidate start positions.
    start = positions - rarest_first[phrase_idx, 0]
    for offsets in rarest_first.T[1:]:
        expected = start + offsets[phrase_idx]
        within_slop = (
            postings.step(
                lists[phrase_idx, offsets[phrase_idx]], expected - slop - 1, 1
            )
            <= expected + slop
        )
        phrase_idx = phrase_idx[within_slop]
        start = start[within_slop]
    if not slop:
        return np.stack([phrase_idx, start, start + length - 1])

    # Find a minimal span by scanning forward from the rarest term to the last, back to the first, then forward again.
    anchor = rarest_first[phrase_idx, 0]
    end = start + anchor
    for offset in range(1, length):
        end = np.where(
            offset > anchor, postings.step(lists[phrase_idx, offset], end, 1), end
        )
    phrase_idx = phrase_idx[end < SENTINEL_POSITION]
    first = end[end < SENTINEL_POSITION]
    for offset in reversed(range(length - 1)):
        first = postings.step(lists[phrase_idx, offset], first, -1)
    phrase_idx = phrase_idx[first >= 0]
    first = first[first >= 0]
    last = first
    for offset in range(1, length):
        last = postings.step(lists[phrase_idx, offset], last, 1)
    return np.unique(
        np.stack([phrase_idx, first, last])[:, last - first < length + slop], axis=1
    )
