"""Test the inverted index against a full scan, and the contamination rule against hand-computed and SQL results."""

import hashlib
import random

import pytest

from playmix.llm import jobs, jobs_sql, phrase_index
from playmix.llm.corpus import read_corpus
from playmix.llm.decontamination import ContaminationRule, drop_contaminated
from playmix.llm.phrase_index import PhraseIndex
from tests.helpers import assert_same_rows, count_shuffled_rows, values
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    frame,
    read_rows,
    run_sql,
    terms,
    write_corpus,
)


def find_minimal_spans(
    tokens: list[str], phrase: list[str], slop: int
) -> list[tuple[int, int]]:
    def contains_phrase(first: int, last: int) -> bool:
        remaining = iter(tokens[first : last + 1])
        return all(term in remaining for term in phrase)

    spans = (
        (first, first + len(phrase) - 1 + gap)
        for first in range(len(tokens))
        for gap in range(slop + 1)
    )
    return [
        (a, b)
        for a, b in spans
        if b < len(tokens)
        and contains_phrase(a, b)
        and not contains_phrase(a + 1, b)
        and not contains_phrase(a, b - 1)
    ]


@pytest.mark.parametrize("slop", [0, 3])
def test_search_covers_all_segments_and_respects_document_boundaries(
    spark, tmp_path, monkeypatch, slop
):
    monkeypatch.setattr(phrase_index, "PHRASES_PER_CALL", 15)
    monkeypatch.setattr(phrase_index, "CANDIDATES_AT_ONCE", 50)
    rng = random.Random(slop)

    def random_text(max_words: int) -> str:
        return " ".join(
            rng.choices(
                ["a", "B,", "c-", "é", "É", "7"],
                [9, 5, 3, 2, 1, 1],
                k=rng.randint(0, max_words),
            )
        )

    docs = list(
        enumerate([*(random_text(40) for _ in range(80)), *EDGE_CASE_TEXTS[:-1]])
    )
    phrases = [random_text(6) for _ in range(60)] + [None, "absent a", "two words"]
    PhraseIndex.build(frame(spark, "documents", docs), str(tmp_path), segment_bytes=900)
    index = PhraseIndex.open(spark, str(tmp_path))
    assert values(index.documents(), "doc_id", "n_words") == [
        (doc_id, len(terms(text))) for doc_id, text in docs
    ]

    matches_df = index.search(
        spark.createDataFrame([(phrase,) for phrase in phrases], "phrase STRING"), slop
    )
    assert sorted(matches_df.collect()) == sorted(
        (doc_id, phrase, *span)
        for doc_id, text in docs
        for phrase in filter(terms, set(phrases))
        for span in find_minimal_spans(terms(text), terms(phrase), slop)
    )


def test_contamination_report_matches_expected_values_and_sql(
    spark, tiny_dir, tmp_path
):
    item = " ".join(f"q{n}" for n in range(15))
    items = [
        (900, item),
        (1000, item),
        (1000, item),
        (None, "no id"),
        (901, None),
        (902, "?"),
        (903, "v59998 V59999"),
    ]
    docs = [
        (-1, item.upper() + " x" * 285),
        (-2, item + " x" * 286),
        (-3, item[9:]),
        (-4, "No, ID!"),
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=read_rows(tiny_dir, "documents")
        + docs
        + list(enumerate(EDGE_CASE_TEXTS[:-1], 1000)),
        benchmark=read_rows(tiny_dir, "benchmark") + items,
    )
    report = jobs.find_contamination(spark, data_dir)
    both_ids_hash, empty_hash = (
        hashlib.sha256(ids).hexdigest() for ids in (b"1000,900", b"")
    )
    assert values(report.filter("doc_id < 0"), *report.columns) == [
        (-4, 2, 2, 0, empty_hash, True),
        (-3, 12, 0, 0, empty_hash, False),
        (-2, 301, 15, 2, both_ids_hash, False),
        (-1, 300, 15, 2, both_ids_hash, True),
    ]
    assert_same_rows(report, run_sql(data_dir, jobs_sql.CONTAMINATION_REPORT_SQL))


def test_drop_contaminated_handles_long_text_duplicates_null_ids_and_column_collisions(
    spark,
):
    rows = [
        (1, "v59998 x v59999"),
        (2, "clean"),
        (2, "clean"),
        (None, "v59998 v59999"),
        (3, None),
        (4, EDGE_CASE_TEXTS[-1]),
    ]
    docs = frame(
        spark, "documents", rows + rows[:1], "n_words", "contaminated", "term", "row"
    )
    benchmark = frame(spark, "benchmark", [(1, "v59998 v59999")], "phrase", "terms")
    clean_df = drop_contaminated(docs, benchmark, ContaminationRule(percent=0, slop=1))
    assert clean_df.columns == docs.columns and values(clean_df, "doc_id") == [
        (2,),
        (2,),
        (3,),
    ]


def test_rows_with_duplicate_or_null_ids_are_evaluated_independently(spark, tmp_path):
    item = " ".join(f"q{n}" for n in range(15))
    docs = [(doc_id, text) for doc_id in (None, 1) for text in ("clean", item)]
    data_dir = write_corpus(tmp_path, documents=docs, benchmark=[(1, item)])
    report = values(
        jobs.find_contamination(spark, data_dir), "doc_id", "n_words", "n_hit"
    )
    assert report == [(None, 1, 0), (None, 15, 15), (1, 1, 0), (1, 15, 15)]
    docs, benchmark = (
        read_corpus(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    clean_df = drop_contaminated(docs, benchmark, ContaminationRule())
    assert values(clean_df, "doc_id", "text") == [(None, "clean"), (1, "clean")]


@pytest.mark.parametrize("absent", [50, 5000])
def test_routing_common_word_phrases_yields_few_false_positives(
    spark, tmp_path, monkeypatch, absent
):
    monkeypatch.setattr(phrase_index, "FILTER_BYTES_PER_CALL", 9000)
    monkeypatch.setattr(phrase_index, "TERMS_PER_CALL", 20_000)
    rng = random.Random(0)
    vocabulary = [f"w{n}" for n in range(300)]
    texts = [rng.choices(vocabulary, k=2000) for _ in range(40)]
    index = PhraseIndex.build(
        frame(spark, "documents", list(enumerate(map(" ".join, texts)))),
        str(tmp_path),
        1,
    )
    phrases = [text[50:63] for text in texts] + [
        rng.choices(vocabulary, k=13) for _ in range(absent)
    ]
    routed_df = index.route(
        spark.createDataFrame(
            enumerate(phrases), "phrase_id BIGINT, terms ARRAY<STRING>"
        )
    )
    routed_ids = [phrase_id for (phrase_id,) in values(routed_df, "phrase_id")]
    assert (
        set(routed_ids) >= set(range(len(texts))) and len(routed_ids) <= len(texts) + 2
    )
    assert count_shuffled_rows(routed_df, "bits") == len(texts)
