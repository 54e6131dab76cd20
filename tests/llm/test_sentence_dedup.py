"""Test passage deduplication against a brute-force search over sentence spans of every length."""

import itertools
import random

import pytest

from playmix.llm import jobs
from playmix.llm.sentence_dedup import (
    SpanRule,
    remove_repeated_spans,
    find_sentence_boundaries,
)
from tests.helpers import values
from tests.llm.helpers import LONG_TEXT, EDGE_CASE_TEXTS, frame, write_corpus


def test_finds_sentence_boundaries():
    text = ' \nOne 3.5 two. "Three?!"  Four\n\nfive…\t中文。六'
    sentences = [
        text[start:stop]
        for start, stop in itertools.pairwise(find_sentence_boundaries(text))
    ]
    assert sentences == [
        "One 3.5 two. ",
        '"Three?!"  ',
        "Four\n\n",
        "five…\t",
        "中文。",
        "六",
    ]
    assert find_sentence_boundaries("") == [0] and find_sentence_boundaries(" \n") == [
        2
    ]


@pytest.mark.parametrize(
    "word, between, end",
    [("{}", " ", ". "), ("{}字", "", "。")],
    ids=["spaced", "unspaced"],
)
def test_removes_exactly_the_sentences_in_repeated_spans(spark, word, between, end):
    rng = random.Random(3)
    rule = SpanRule(sentences=3, words=7, long_words=10)
    sentence_pool = list(
        zip("abcdef" if between else "甲乙丙あいカ", [1, 1, 2, 3, 4, 6])
    )
    doc_ids = rng.sample(range(999), 120)
    docs = {
        n: rng.choices([*sentence_pool, (f"own{n}", 1)], k=rng.randint(0, 14))
        for n in doc_ids
    }

    def render_text(sentences) -> str:
        return "".join(
            between.join([word.format(stem)] * count) + end for stem, count in sentences
        )

    seen, expected = set(), []
    for doc_id, sentences in sorted(docs.items()):
        removed_indices = set()
        for start, stop in itertools.combinations(range(len(sentences) + 1), 2):
            span = tuple(sentences[start:stop])
            n_words = sum(count for _, count in span)
            if span in seen and (
                (len(span) >= rule.sentences and n_words >= rule.words)
                or n_words >= rule.long_words
            ):
                removed_indices.update(range(start, stop))
            seen.add(span)
        expected.append(
            (
                doc_id,
                render_text(
                    s for i, s in enumerate(sentences) if i not in removed_indices
                ),
            )
        )

    rows = [(doc_id, render_text(sentences)) for doc_id, sentences in docs.items()]
    assert (
        values(
            remove_repeated_spans(frame(spark, "documents", rows), rule),
            "doc_id",
            "text",
        )
        == expected
    )
    assert 10 < len(set(rows) - set(expected)) < 110


def test_removes_unspaced_duplicates_and_keeps_distinct_text_with_same_id(
    spark, tmp_path
):
    templates = [
        "这是为了测试而编写的第{}个句子。",
        "これはテストのための{}番目の文です。",
        "นี่คือประโยคที่แต่งขึ้น{}\n",
        "/made/up/{}" * 9 + "\n",
    ]
    texts = [
        "".join(template.replace("{}", str(n)) for n in range(6))
        for template in templates
    ]
    docs = [
        *enumerate(texts),
        *enumerate(texts, 10),
        (10, "A text of its own."),
        (20, "好。"),
        (21, "好。"),
    ]
    data_dir = write_corpus(tmp_path, documents=docs)
    expected = sorted(
        (doc_id, "" if doc_id >= 10 and text in texts else text)
        for doc_id, text in docs
    )
    assert (
        values(jobs.remove_repeated_passages(spark, data_dir), "doc_id", "text")
        == expected
    )
    assert values(
        jobs.remove_repeated_passages(spark, data_dir, (1, 1, 1)),
        "doc_id",
        "removed_chars",
    )[-1] == (21, 2)


def test_keeps_shared_passage_only_in_first_document(spark, tmp_path):
    passage = " ".join(
        f"Sentence {n} of the made-up passage goes on for a while, é." for n in range(5)
    )
    docs = [
        (n, f"Opening {n}. {passage.upper() if n % 2 else passage}\nClosing {n}.")
        for n in range(1, 400)
    ]
    docs += [*enumerate(EDGE_CASE_TEXTS, 1000), *enumerate(EDGE_CASE_TEXTS, 2000)]
    result = jobs.remove_repeated_passages(
        spark, write_corpus(tmp_path, documents=docs)
    )
    rows_by_id = {row.doc_id: row for row in result.collect()}

    expected = (
        dict(docs)
        | {n: f"Opening {n}.\nClosing {n}." for n in range(2, 400)}
        | {docs[-1][0]: ""}
    )
    assert {doc_id: row.text for doc_id, row in rows_by_id.items()} == expected
    assert rows_by_id[2].removed_spans == [(11, 11 + len(passage) + 1)]
    assert (rows_by_id[1].removed_chars, rows_by_id[docs[-1][0]].removed_chars) == (
        0,
        len(LONG_TEXT),
    )


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    text = "A b. C d. E f."
    rows = [
        (1, text),
        (1, text),
        (None, text),
        (2, f"{text} G."),
        (2, f"{text} G."),
        (3, "Ha. " * 9),
    ]
    docs = frame(spark, "documents", rows, "cuts", "start", "again")
    actual = values(remove_repeated_spans(docs, SpanRule(3, 3, 99)), "doc_id", "text")
    assert actual == [
        (None, text),
        (1, text),
        (1, text),
        (2, "G."),
        (2, "G."),
        (3, "Ha. "),
    ]
