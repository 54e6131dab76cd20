"""Test license name matching against a brute-force scan, and notice matching with synthetic edits."""

import random

import pytest

from playmix.llm import jobs, licenses
from playmix.llm.license_templates import NOTICE_TEXTS
from playmix.llm.licenses import Template, scan_licenses
from tests.helpers import values
from tests.llm.helpers import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    frame,
    read_rows,
    terms,
    write_corpus,
)

NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def test_counts_every_license_name_occurrence(spark, small_dir, tmp_path):
    rng = random.Random(1)
    vocabulary = [
        "GNU general",
        "public",
        "License",
        "license,",
        "apache",
        "cc",
        "CC-BY",
        "by",
        "mit",
        "MİT",
        "gnu",
    ]
    texts = [
        " ".join(rng.choices(vocabulary, k=rng.randint(0, 60))) for _ in range(300)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        LONG_TEXT + " MIT license",
        "cc by " * 3000,
        *NOTICE_TEXTS.values(),
        "Under CC BY-NC 4.0.",
    ]
    docs = read_rows(small_dir, "documents") + list(enumerate(texts, 5000))
    results = {
        row.doc_id: row
        for row in jobs.find_licenses(
            spark, write_corpus(tmp_path, documents=docs)
        ).collect()
    }

    assert len(results) == len(docs)
    for doc_id, text, *_ in docs:
        tokens, row = terms(text), results[doc_id]
        ngrams = (
            (start, " ".join(tokens[start : start + n]))
            for n in (2, 4)
            for start in range(len(tokens) - n + 1)
        )
        matches = [(start, NAMES[ngram]) for start, ngram in ngrams if ngram in NAMES]
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        expected = (
            len(tokens),
            len(matches),
            min(starts, default=None),
            max(starts, default=None),
            ",".join(labels),
        )
        assert row[1:6] == expected
        assert set(labels) <= set(row.labels.split(",")) and row.score == (
            1 if row.labels else 0
        )
    assert results[docs[-1][0]].labels == "cc-by,cc-by-nc"
    assert all(
        label in results[5000 + texts.index(text)].labels
        for label, text in NOTICE_TEXTS.items()
    )


@pytest.mark.parametrize("k, broadcast_chars", [(2, 10**6), (3, 0)])
def test_span_matching_tolerates_edits_that_shift_the_alignment(
    spark, monkeypatch, k, broadcast_chars
):
    monkeypatch.setattr(licenses, "BROADCAST_CHARS", broadcast_chars)
    notice = [f"t{n}" for n in range(20)]
    cases = [
        (["x", *notice, *notice], [(1, 20, 1.0), (21, 40, 1.0)]),
        ([*notice[:7], "x", "y", *notice[7:14], "z", *notice[14:]], [(0, 22, 20 / 23)]),
        (notice[:8] + notice[11:], [(0, 16, 17 / 20)]),
        ([*notice[:9], "x", *notice[10:]], [(0, 19, 19 / 20)]),
        (notice[:10] + ["x"] * 5 + notice[10:], [(0, 24, 0.8)]),
        (notice[:4] * 2 + notice + notice[-4:], [(8, 27, 1.0)]),
        (notice[:16], [(0, 15, 0.8)]),
        (notice[:15], []),
        (notice[10:] + notice[:10], []),
        (notice[:10] + ["x"] * 9 + notice[10:], []),
    ]
    docs = frame(
        spark,
        "documents",
        [(n, " ".join(tokens)) for n, (tokens, _) in enumerate(cases)],
    )
    result_df = scan_licenses(
        docs, [Template("it's {made} up", " ".join(notice), 0.8)], k
    )
    actual = [
        [(s.first_word, s.last_word, s.similarity) for s in row.spans]
        for row in sorted(result_df.collect())
    ]
    assert actual == [spans for _, spans in cases]


def aligned_spans(tokens: list[str], notice: list[str]) -> list[tuple[int, int, float]]:
    """Find reference spans by running a longest common subsequence alignment from every start position."""
    spans = []
    for first in range(len(tokens)):
        row, scored_spans = [0] * (len(notice) + 1), []
        for last, token in enumerate(tokens[first : first + 2 * len(notice)], first):
            prev_row, row = row, [0]
            for position, notice_token in enumerate(notice):
                row.append(
                    prev_row[position] + 1
                    if token == notice_token
                    else max(prev_row[position + 1], row[-1])
                )
            scored_spans.append(
                (first, last, row[-1] / max(len(notice), last - first + 1))
            )
        spans.append(max(scored_spans, key=lambda span: span[2]))
    candidates = [span for span in spans if span[2] >= 0.8]
    nearby_scores = {
        span: [
            other[::-2]
            for other in candidates
            if abs(other[0] - span[0]) <= len(notice) // 2
        ]
        for span in candidates
    }
    return [
        span
        for span in candidates
        if span[2] == 1 or span[::-2] == max(nearby_scores[span])
    ]


def test_random_edits_and_fragments_match_reference_alignment(spark, tmp_path):
    rng = random.Random(5)
    notices = [
        terms(text) for text in [*NOTICE_TEXTS.values(), "a b a b b a a b a b b b"]
    ]

    def random_fragment(notice: list[str]) -> list[str]:
        split_at = rng.randrange(len(notice))
        edited = list(notice)
        for _ in range(rng.randint(0, len(notice) // 3)):
            position = rng.randrange(len(edited))
            edited[position : position + rng.randint(0, 1)] = rng.choices(
                [*notice, "x", "y"], k=rng.randint(0, 2)
            )
        return rng.choice(
            [
                notice,
                edited,
                edited,
                edited,
                notice[:split_at],
                notice[split_at:],
                ["x"] * split_at,
            ]
        )

    texts = [
        [word for _ in range(rng.randint(1, 4)) for word in random_fragment(notice)]
        for notice in notices * 30
    ]
    data_dir = write_corpus(tmp_path, documents=list(enumerate(map(" ".join, texts))))
    templates = [Template("any", " ".join(notice), 0.8) for notice in notices]
    similarities = set()
    for doc_id, _, spans in scan_licenses(
        spark.read.parquet(f"{data_dir}/documents.parquet"), templates
    ).collect():
        actual = [
            (s.first_word, s.last_word, s.similarity)
            for s in spans
            if s.template == doc_id % len(notices)
        ]
        assert actual == aligned_spans(texts[doc_id], notices[doc_id % len(notices)])
        similarities |= {similarity for *_, similarity in actual}
    assert len(similarities) > 20


def test_verbatim_notice_among_fragments_scores_one_and_duplicate_ids_are_scanned_separately(
    spark, tmp_path
):
    docs = [
        (n, f"{text[:40]}. " * 2 + f"{text} {text[-40:]}")
        for n, text in enumerate(NOTICE_TEXTS.values())
    ]
    docs += [(9, "GNU General Public x"), (9, "x x Public License too")]
    result_df = jobs.find_licenses(spark, write_corpus(tmp_path, documents=docs))
    *notices, first_duplicate, second_duplicate = values(
        result_df, "doc_id", "n_words", "labels", "score"
    )
    assert all(
        label in labels.split(",") and score == 1
        for label, (*_, labels, score) in zip(NOTICE_TEXTS, notices)
    )
    assert (first_duplicate, second_duplicate) == ((9, 4, "", 0), (9, 5, "", 0))


def test_scan_handles_duplicates_null_ids_and_column_collisions(spark):
    docs = frame(
        spark,
        "documents",
        [(1, "a cc by"), (1, "a cc by"), (None, "cc by")],
        "hash",
        "label",
        "position",
    )
    result_df = scan_licenses(docs, [Template("cc", "CC BY")]).selectExpr(
        "doc_id", "n_words", "spans.first_word AS at"
    )
    assert values(result_df, "doc_id", "n_words", "at") == [(None, 2, [0]), (1, 3, [1])]
    with pytest.raises(ValueError, match="at least 2 words"):
        scan_licenses(docs, [Template("short", "GPL")])
