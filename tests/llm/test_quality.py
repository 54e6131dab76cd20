"""Test the compression-based quality classifier on held-out labels and degenerate training data."""

import math
import random
import zlib

import numpy as np
import pytest
import zstandard
from pyspark.sql.functions import col

from playmix.llm import jobs
from playmix.llm.corpus import read_corpus
from playmix.llm.quality import filter_by_quality, train_quality_model
from tests.helpers import values
from tests.llm.helpers import EDGE_CASE_TEXTS, frame, read_rows, write_corpus


def held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.fixture(scope="module")
def scored(spark, small_dir):
    return {row.doc_id: row for row in jobs.score_quality(spark, small_dir).collect()}


def test_held_out_predictions_are_accurate_and_calibrated(scored, small_dir):
    assert all(
        row.held_out == held_out(row.doc_id) and row.predicted == (row.score >= 0.7)
        for row in scored.values()
    )
    holdout = [
        (label, scored[doc_id].score)
        for doc_id, label, _ in read_rows(small_dir, "labels")
        if held_out(doc_id)
    ]
    labels, scores = np.array(holdout).T
    assert np.mean((scores >= 0.7) == labels) >= 0.95
    assert np.mean(scores[labels == 0] < 0.7) >= 0.85
    assert np.mean((scores - labels) ** 2) <= labels.var() / 4


def test_scores_match_reference_compression_with_both_dictionaries(
    spark, scored, small_dir
):
    model = jobs.fit_quality_classifier(
        *(read_corpus(spark, small_dir, name) for name in ("documents", "labels"))
    )
    good_compressor, bad_compressor = (
        zstandard.ZstdCompressor(
            3, zstandard.ZstdCompressionDict(dictionary), write_dict_id=False
        )
        for dictionary in (model.good, model.bad)
    )
    for doc_id, text, *_ in read_rows(small_dir, "documents"):
        data = text.encode()
        n_chunks = math.ceil(len(data) / 1024)
        chunks = [
            data[n * len(data) // n_chunks : (n + 1) * len(data) // n_chunks]
            for n in range(n_chunks)
        ]
        bytes_saved = sum(len(bad_compressor.compress(c)) for c in chunks) - sum(
            len(good_compressor.compress(c)) for c in chunks
        )
        log_odds = (model.margin_slope * bytes_saved + model.shortness_slope * 256) / (
            len(data) + 256
        ) + model.intercept
        assert scored[doc_id].score == pytest.approx(
            1 / (1 + math.exp(-log_odds)), rel=1e-9
        )


def test_scores_depend_only_on_text_and_training_labels(
    spark, scored, small_dir, tmp_path
):
    texts = {doc_id: text for doc_id, text, *_ in read_rows(small_dir, "documents")}
    docs = [
        *reversed(texts.items()),
        (5000, texts[0]),
        *enumerate(EDGE_CASE_TEXTS, 6000),
    ]
    labels = [
        (doc_id, 1 - label if held_out(doc_id) else label)
        for doc_id, label, _ in read_rows(small_dir, "labels")
    ]
    data_dir = write_corpus(tmp_path, documents=docs, labels=labels)
    rescored = dict(values(jobs.score_quality(spark, data_dir), "doc_id", "score"))
    assert all(rescored[doc_id] == row.score for doc_id, row in scored.items())
    assert rescored[5000] == rescored[0] and rescored[6000] == rescored[6001]
    assert all(0 <= score <= 1 for score in rescored.values())


def test_long_texts_are_scored_in_full_and_passing_rows_are_unchanged(spark):
    good, bad = (
        "the quick brown fox jumps over the lazy dog ",
        "BUY!! NOW!! $$$ CHEAP!! ### CLICK!! HERE!! %%% ",
    )
    rows = [(n, f"{n} {(bad, good)[n % 2]}") for n in range(40)]
    labels = frame(spark, "labels", [(n, n % 2) for n in range(40)])
    model = train_quality_model(frame(spark, "documents", rows), labels)
    rows = [
        (None, good),
        (1, good),
        (1, good),
        (2, bad),
        (3, good * 3000),
        (4, good * 3000 + bad * 9000),
    ]
    docs = frame(spark, "documents", rows, "score", "quality")
    filtered = filter_by_quality(
        docs.filter("doc_id IS NULL OR doc_id < 3"), model, 0.7
    )
    assert filtered.columns == docs.columns and values(filtered, "doc_id") == [
        (None,),
        (1,),
        (1,),
    ]
    margins = dict(docs.select("doc_id", model.margin(col("text"))).collect())
    assert margins[3] > 0 > margins[4]


@pytest.mark.parametrize("label_of_short", [0, 1])
def test_short_texts_get_the_label_of_short_training_texts(spark, label_of_short):
    rng = random.Random(1)
    vocabs = [[rng.randbytes(4).hex() for _ in range(50)] for _ in range(2)]
    rows = [(n, " ".join(rng.choices(vocabs[n % 2], k=200)), n % 2) for n in range(100)]
    rows += [(n, f"{n}", label_of_short) for n in range(100, 130)]
    docs = frame(spark, "documents", [row[:2] for row in rows])
    model = train_quality_model(
        docs, frame(spark, "labels", [row[::2] for row in rows]), sample_bytes=40_000
    )
    test_docs = frame(
        spark,
        "documents",
        [(0, " ".join(vocabs[0] * 4)), (1, " ".join(vocabs[1] * 4)), (2, "xyz")],
    )
    assert (
        values(filter_by_quality(test_docs, model, 0.7), "doc_id")
        == [(1,), (2,)][: 1 + label_of_short]
    )


@pytest.mark.parametrize(
    "labels, score",
    [
        ([], 0.5),
        ([(None, 1), (1, None), (2, 7), (3, 0), (3, 1), (99, 0)], 0.5),
        ([(0, 1), (4, 1), (4, 1), (5, 1)], (3 + 1) / (3 + 2)),
    ],
    ids=["none", "unusable", "one class"],
)
def test_scores_fall_back_to_prior_with_fewer_than_two_classes(spark, labels, score):
    docs = frame(
        spark,
        "documents",
        list(enumerate(EDGE_CASE_TEXTS)) * 2,
        "quality",
        "fold",
        "teaches",
    )
    model = train_quality_model(docs, frame(spark, "labels", labels, "text"))
    scores = docs.select(model.score(col("text"))).distinct().collect()
    assert [value for (value,) in scores] == pytest.approx([score])
