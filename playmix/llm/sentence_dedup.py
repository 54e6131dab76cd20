"""Deduplicate passages across a corpus by hashing sliding windows of sentences."""

import bisect
import heapq
import itertools
import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, collect_set, struct

from playmix.llm.corpus import TEXT_KEY_COLUMNS, select_keyed_texts, text_key_exprs
from playmix.llm.sidecars import join_annotations
from playmix.workspace import materialize

# A sentence includes its closing punctuation and trailing whitespace. A line break also ends a sentence.
SENTENCE_END = re.compile(r"""[.!?…؟۔]["')\]”’»]*\s+|[。｡！？।။។\n]\s*""")

# Scripts without spaces between words. A word is approximated as two kana or Han characters, or five Thai, Lao,
# Tibetan, Myanmar or Khmer characters.
WIDE_SCRIPTS = (
    r"\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff"
)
NARROW_SCRIPTS = r"\u0e00-\u109f\u1780-\u17ff"
UNSPACED_CHAR = re.compile(f"[{WIDE_SCRIPTS}{NARROW_SCRIPTS}]")
UNSPACED_WORD = re.compile(f"[{WIDE_SCRIPTS}]{{1,2}}|[{NARROW_SCRIPTS}]{{1,5}}")
# In any script, this many characters count as a word even without a space.
MAX_WORD_LENGTH = 16

SPAN_HASH_COLUMNS = ["hash_high", "hash_low"]
SPAN_SCHEMA = "doc_id BIGINT, text_hash BIGINT, hash_high BIGINT, hash_low BIGINT, start INT, stop INT, again BOOLEAN"
SPANS_PER_BATCH = 50_000


class SpanRule(NamedTuple):
    """Length thresholds at which a span of sentences is too long to repeat by chance.

    A span needs at least ``sentences`` sentences totaling ``words`` words, or else at least ``long_words`` words. Word
    counts for text without spaces are estimated from its characters, so the thresholds are comparable across languages.
    """

    sentences: int = 3
    words: int = 20
    long_words: int = 30


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove every sentence in a span that satisfies ``rule`` and duplicates an earlier span.

    The first occurrence is kept, ordered by ``doc_id`` and then by position within the text. Spans are compared by a
    128-bit hash after normalizing case and whitespace.

    Returns one row per input row with ``doc_id``, the remaining ``text``, ``removed_chars`` and ``removed_spans``
    (``start`` and ``stop`` character offsets into the original). A null text stays null, and a full duplicate becomes
    empty. Removals are matched to each row's own text, and rows that share an id are not deduplicated against each
    other. Rows with a null id are left unchanged.
    """
    texts = select_keyed_texts(docs).filter("doc_id IS NOT NULL")
    spans = materialize(
        texts.mapInArrow(partial(_hash_spans, rule), SPAN_SCHEMA), "sentence-spans"
    )

    # Partial aggregation reduces a frequent span to one row per task before the shuffle, and AQE handles the join skew.
    unique_spans = spans.filter("NOT again")
    doc_id_ranges = unique_spans.groupBy(*SPAN_HASH_COLUMNS).agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    shared_spans = materialize(
        doc_id_ranges.filter("first_id < last_id").drop("last_id"), "shared-spans"
    )
    duplicate_spans = (
        unique_spans.join(shared_spans, SPAN_HASH_COLUMNS)
        .filter("doc_id > first_id")
        .drop("first_id")
        .unionByName(spans.filter("again"))
    )
    removals = duplicate_spans.groupBy(*TEXT_KEY_COLUMNS).agg(
        collect_set(array("start", "stop")).alias("note")
    )

    keyed_docs = docs.select("doc_id", "text").withColumns(text_key_exprs())
    annotated = join_annotations(
        keyed_docs,
        struct(*TEXT_KEY_COLUMNS),
        removals.select(struct(*TEXT_KEY_COLUMNS).alias("key"), "note"),
    )
    docs_with_removals = annotated.selectExpr(
        "row.doc_id", "binary(row.text) AS text", "note AS cuts"
    )
    output_schema = "doc_id BIGINT, text STRING, removed_chars BIGINT, removed_spans ARRAY<STRUCT<start: INT, stop: INT>>"
    return docs_with_removals.mapInArrow(_remove_spans_from_batches, output_schema)


def find_sentence_boundaries(text: str) -> list[int]:
    """Return each sentence's start offset, followed by the last one's end offset. A blank text has no sentences."""
    boundaries = [len(text) - len(text.lstrip())]
    boundaries += [match.end() for match in SENTENCE_END.finditer(text, boundaries[0])]
    return boundaries if boundaries[-1] == len(text) else [*boundaries, len(text)]


def _find_shortest_runs(
    word_counts: list[int], rule: SpanRule
) -> Iterator[tuple[int, int]]:
    """Yield the shortest span starting at each sentence that satisfies ``rule``, given per-sentence word counts."""
    prefix_sums = [0, *itertools.accumulate(word_counts)]
    for start in range(len(word_counts)):
        multi_sentence_stop = max(
            bisect.bisect_left(prefix_sums, prefix_sums[start] + rule.words),
            start + rule.sentences,
        )
        stop = min(
            multi_sentence_stop,
            bisect.bisect_left(prefix_sums, prefix_sums[start] + rule.long_words),
        )
        if stop > len(word_counts):
            return
        yield start, stop


def _extract_spans(text: str, rule: SpanRule) -> Iterator[tuple[bytes, int, int, bool]]:
    """Yield ``(hash, start, stop, is_repeat)`` for the shortest qualifying spans that start or end at each sentence.

    Any longer span is covered by the shortest spans it contains, so it need not be hashed. Repeats within the same text
    are always removed, so they get a placeholder hash and are merged into as few intervals as possible.
    """
    boundaries = find_sentence_boundaries(text)
    sentences = [
        " ".join(text[start:stop].lower().split())
        for start, stop in itertools.pairwise(boundaries)
    ]
    word_counts = [
        max(sentence.count(" ") + 1, len(sentence) // MAX_WORD_LENGTH)
        for sentence in sentences
    ]
    if not text.isascii() and UNSPACED_CHAR.search(text):
        word_counts = [
            max(count, len(UNSPACED_WORD.findall(sentence)))
            for count, sentence in zip(word_counts, sentences)
        ]
    backward_spans = [
        (len(word_counts) - stop, len(word_counts) - first)
        for first, stop in _find_shortest_runs(word_counts[::-1], rule)
    ]
    seen, repeats = set(), []
    for (first, stop), _ in itertools.groupby(
        heapq.merge(_find_shortest_runs(word_counts, rule), reversed(backward_spans))
    ):
        digest = xxhash.xxh3_128_digest("\n".join(sentences[first:stop]).encode())
        if digest in seen:
            _append_interval(repeats, boundaries[first], boundaries[stop])
        else:
            seen.add(digest)
            yield digest, boundaries[first], boundaries[stop], False
    for start, stop in repeats:
        yield bytes(16), start, stop, True


def _hash_spans(
    rule: SpanRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    docs = (
        doc
        for batch in batches
        for doc in zip(
            *(batch[name].to_pylist() for name in ("text", *TEXT_KEY_COLUMNS))
        )
    )
    rows = (
        (*key, *span)
        for text, *key in docs
        for span in _extract_spans(text.decode(errors="replace"), rule)
    )
    for chunk in itertools.batched(rows, SPANS_PER_BATCH):
        *keys, digests, starts, stops, is_repeat = zip(*chunk)
        hashes = dict(
            zip(
                SPAN_HASH_COLUMNS,
                np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T,
            )
        )
        offsets = {
            "start": pa.array(starts, pa.int32()),
            "stop": pa.array(stops, pa.int32()),
        }
        yield pa.record_batch(
            {
                **dict(zip(TEXT_KEY_COLUMNS, keys)),
                **hashes,
                **offsets,
                "again": is_repeat,
            }
        )


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    interval_type = pa.struct([("start", pa.int32()), ("stop", pa.int32())])
    for batch in batches:
        intervals_by_doc = [
            _merge_intervals(intervals or []) for intervals in batch["cuts"].to_pylist()
        ]
        texts = [
            _remove_intervals(text, intervals)
            for text, intervals in zip(batch["text"].to_pylist(), intervals_by_doc)
        ]
        removed_chars = [
            sum(stop - start for start, stop in intervals)
            for intervals in intervals_by_doc
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": pa.array(texts, pa.string()),
                "removed_chars": pa.array(removed_chars, pa.int64()),
                "removed_spans": pa.array(intervals_by_doc, pa.list_(interval_type)),
            }
        )


def _merge_intervals(intervals: list[list[int]]) -> list[tuple[int, int]]:
    merged = []
    for start, stop in sorted(intervals):
        _append_interval(merged, start, stop)
    return merged


def _append_interval(intervals: list[tuple[int, int]], start: int, stop: int) -> None:
    """Append an interval, merging it with the last one if they overlap or touch. Starts must be non-decreasing."""
    if intervals and start <= intervals[-1][1]:
        intervals[-1] = intervals[-1][0], max(intervals[-1][1], stop)
    else:
        intervals.append((start, stop))


def _remove_intervals(
    encoded: bytes | None, intervals: list[tuple[int, int]]
) -> str | None:
    """Decode the text and remove the intervals, keeping a line break wherever a removal would join two lines."""
    if encoded is None:
        return None
    text = encoded.decode(errors="replace")
    parts = []
    position = 0
    for start, stop in intervals:
        prefix = text[position:start]
        joins_lines = (
            prefix.strip()
            and "\n" not in prefix[len(prefix.rstrip()) :]
            and "\n" in text[start:stop]
        )
        parts.append(prefix.rstrip() + "\n" if joins_lines else prefix)
        position = stop
    return "".join([*parts, text[position:]])
