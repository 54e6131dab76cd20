"""Test ranked search against brute-force scoring of every query-document pair. All texts are synthetic."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from playmix.llm import jobs, jobs_sql, ranked_search
from playmix.llm.query_blocks import map_index_segments
from playmix.llm.range_maxima import (
    SEGMENT_DOCS,
    ImpactLists,
    QueryBatch,
    find_top_k_documents,
)
from playmix.llm.ranked_search import RankedIndex, BM25Params
from tests.helpers import assert_same_rows, count_shuffled_rows
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    frame,
    read_rows,
    run_sql,
    terms,
    write_corpus,
)


def build_impact_lists(impacts: np.ndarray) -> ImpactLists:
    list_ids, docs = np.nonzero(impacts)
    return ImpactLists(
        np.bincount(list_ids, minlength=len(impacts)),
        docs.copy(),
        impacts[list_ids, docs],
    )


@pytest.mark.parametrize("n_docs", [1, 63, 64, 200, SEGMENT_DOCS])
def test_range_maxima_and_top_k_with_many_ties(n_docs):
    rng = np.random.default_rng(n_docs)
    densities = np.array([1, 0.5, 0.1, 0.01, 0])
    impacts = rng.choice([1, 2, 10**6], (5, n_docs)) * (
        rng.random((5, n_docs)) < densities[:, None]
    )
    list_ids, (starts, ends) = rng.integers(5, size=500), np.sort(
        rng.integers(n_docs + 1, size=(2, 500)), axis=0
    )
    for row, start, end, impact, doc in zip(
        impacts[list_ids],
        starts,
        ends,
        *build_impact_lists(impacts).peaks(list_ids, starts, ends),
    ):
        assert impact == row[start:end].max(initial=0) and (
            not impact or doc == start + row[start:end].argmax()
        )

    weights = rng.integers(3, size=(30, 5))
    min_scores = rng.choice([1, 1, 2 * 10**6], 30)
    queries = QueryBatch(
        np.count_nonzero(weights, axis=1),
        np.nonzero(weights)[1],
        weights[weights > 0],
        min_scores,
    )
    expected = [
        [query, doc, scores[doc]]
        for query, scores in enumerate(weights @ impacts)
        for doc in np.argsort(-scores, kind="stable")[:7]
        if scores[doc] >= min_scores[query]
    ]
    assert (
        find_top_k_documents(build_impact_lists(impacts), queries, n_docs, 7).T.tolist()
        == expected
    )


def test_prunes_intervals_without_the_rare_term(monkeypatch):
    impacts = np.random.default_rng(0).integers(1, 10**6, (2, 4000))
    impacts[1] = 900_000 * (np.arange(4000) % 400 == 7)
    impact_lists = build_impact_lists(impacts)
    lookup_counts = []
    peaks = impact_lists.peaks
    monkeypatch.setattr(
        impact_lists,
        "peaks",
        lambda *args: lookup_counts.append(len(args[0])) or peaks(*args),
    )
    _, docs, _ = find_top_k_documents(
        impact_lists,
        QueryBatch(*map(np.array, ([2], [0, 1], [10, 5000], [1]))),
        4000,
        5,
    )
    assert set(docs % 400) == {7} and sum(lookup_counts) < 200


@pytest.mark.parametrize(
    "n_segments, copies", [(6, 1), (2, 2)], ids=["more segments than cores", "fewer"]
)
def test_processes_each_query_segment_pair_once_without_replicating_index_per_block(
    spark, n_segments, copies
):
    def emit_pairs(segment: pa.Table, block: pa.Table) -> pa.Table:
        segment_info = {"segment": segment["segment"][0].as_py(), "lists": len(segment)}
        return pa.Table.from_pylist(
            [segment_info | {"query": query} for query in block["id"].to_pylist()]
        )

    index = spark.range(5 * n_segments).selectExpr(
        "id DIV 5 AS segment", "id AS postings"
    )
    # There are more blocks than queries, so some blocks are empty.
    pairs = map_index_segments(
        index,
        n_segments,
        spark.range(20),
        30,
        emit_pairs,
        "segment BIGINT, lists BIGINT, query BIGINT",
    )
    assert count_shuffled_rows(pairs, "postings") == 5 * n_segments * copies
    assert sorted(pairs.collect()) == [
        (segment, 5, query) for segment in range(n_segments) for query in range(20)
    ]


def test_benchmark_rankings_match_sql_reference(spark, tiny_dir, tmp_path):
    edge_cases = list(enumerate([*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS], 1000))
    items = (
        read_rows(tiny_dir, "benchmark")
        + edge_cases[: len(EDGE_CASE_TEXTS)]
        + [(None, "the"), (0, "one"), (0, "one")]
    )
    data_dir = write_corpus(
        tmp_path,
        documents=read_rows(tiny_dir, "documents") + edge_cases,
        benchmark=items,
    )
    assert_same_rows(
        jobs.rank_documents(spark, data_dir),
        run_sql(data_dir, jobs_sql.DOCUMENT_RANKINGS_SQL),
    )


def test_many_segments_and_blocks_with_duplicates_null_ids_and_column_collisions(
    spark, tmp_path, monkeypatch
):
    for name, value in {
        "TERMS_PER_BLOCK": 40,
        "TERMS_AT_ONCE": 9,
        "PILOT_STEP": 2,
        "SEGMENT_DOCS": 25,
    }.items():
        monkeypatch.setattr(ranked_search, name, value)
    rng = random.Random(2)

    def generate_text(max_words: int) -> str:
        word_weights = {
            "a": 30,
            "B,": 9,
            "c": 5,
            "é": 3,
            "É": 2,
            "7": 1,
            "x": 1,
            "y": 0.1,
        }
        return " ".join(
            rng.choices(
                list(word_weights), word_weights.values(), k=rng.randint(0, max_words)
            )
        )

    docs = [
        (doc_id, rng.choice([generate_text(12), generate_text(12), "a c"]))
        for doc_id in rng.sample(range(-500, 500), 400)
    ]
    docs += docs[:9] + [(None, "y"), (3, "y")]
    items = list(enumerate([*(generate_text(9) for _ in range(40)), "y", "absent"]))
    RankedIndex.build(
        frame(spark, "documents", docs, "kind", "term", "score"),
        str(tmp_path),
        segment_bytes=300,
    )
    queries = frame(
        spark, "benchmark", items, "term", "number", "rank"
    ).withColumnRenamed("item_id", "query_id")
    result = RankedIndex.open(spark, str(tmp_path)).search(
        queries, 6, BM25Params(k1_tenths=12, b_percent=75)
    )

    term_freqs = [
        (doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)
    ]
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)
    total_terms = sum(tf.total() for _, tf in term_freqs)
    idf = {
        term: math.floor(1000 * math.log((2 * len(term_freqs) + 2) / (2 * df + 1)))
        for term, df in doc_freqs.items()
    }
    expected = []
    for query_id, query in items:
        scored = []
        for doc_id, tf in term_freqs:
            length_norm = 25 + 75 * tf.total() * len(term_freqs) // total_terms
            impacts = {
                term: 10**9 * tf[term] // (1000 * tf[term] + 12 * length_norm)
                for term in terms(query)
            }
            if score := sum(
                idf.get(term, 0) * impact for term, impact in impacts.items()
            ):
                scored.append((-score, doc_id is None, doc_id))
        expected += [
            (query_id, rank, doc, -neg_score)
            for rank, (neg_score, _, doc) in enumerate(sorted(scored)[:6], 1)
        ]
    assert sorted(result.collect()) == expected
