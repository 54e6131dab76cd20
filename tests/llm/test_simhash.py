"""Test SimHash fingerprints and near-duplicate clusters against brute-force pairwise comparison."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from playmix.llm import jobs, pigeonhole
from playmix.llm.simhash import drop_near_duplicates
from tests.helpers import values
from tests.llm.helpers import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    components,
    fingerprint,
    frame,
    read_rows,
    write_corpus,
)


def to_int64(fingerprints: list[int]) -> np.ndarray:
    return np.array(fingerprints, np.uint64).view(np.int64)


def test_document_clusters_match_brute_force(spark, tiny_dir, tmp_path):
    docs = read_rows(tiny_dir, "documents") + list(
        enumerate([*EDGE_CASE_TEXTS, LONG_TEXT + " and a new end"], 1000)
    )
    docs += [(2000 + n, f"{docs[0][1]} edition {n}") for n in range(100)]
    fingerprints = {doc_id: fingerprint(text) for doc_id, text, *_ in docs}
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root_id)
        for doc_id, root_id in sorted(components(fingerprints, 3).items())
    ]
    result = jobs.find_near_duplicates(spark, write_corpus(tmp_path, documents=docs))
    assert values(result, "doc_id", "fingerprint", "component_id") == expected
    assert any(
        fingerprints[doc_id] != fingerprints[root_id] for doc_id, _, root_id in expected
    )


@pytest.mark.parametrize(
    "parts, max_distance", [(2, 3), (3, 3), (5, 3), (3, 5), (2, 0)]
)
def test_edges_preserve_connectivity_in_chains_and_dense_clusters(
    spark, monkeypatch, parts, max_distance
):
    monkeypatch.setattr(pigeonhole, "BLOCK_SIZE", 16)
    rng = random.Random(parts)
    fingerprints, current = {0, 2**64 - 1}, rng.getrandbits(64)
    for _ in range(300):
        current ^= sum(
            1 << bit
            for bit in rng.sample(range(64), max_distance + rng.choice([0, 0, 1]))
        )
        fingerprints.add(current)
    variable_bits = rng.sample(range(64), 10)
    fingerprints |= {
        current ^ sum(rng.getrandbits(1) << bit for bit in variable_bits)
        for _ in range(400)
    }
    signed_to_unsigned = dict(zip(to_int64(list(fingerprints)).tolist(), fingerprints))

    df = spark.createDataFrame(pa.table({"fingerprint": list(signed_to_unsigned)}))
    edges = pigeonhole.link_fingerprints(df, max_distance, parts).collect()
    roots = dict(
        pigeonhole.spanning_forest(
            np.array(edges, np.int64).reshape(-1, 2).T
        ).T.tolist()
    )
    assert {
        value: roots.get(value, value) for value in signed_to_unsigned
    } == components(signed_to_unsigned, max_distance)
    assert len(edges) <= 4 * len(fingerprints)


def test_threshold_allocation_minimizes_cost():
    costs = np.random.default_rng(1).random((50, 3, 5)).cumsum(axis=2)
    valid = [
        choice
        for choice in itertools.product(range(-1, 4), repeat=3)
        if sum(choice) == 3 - 3 + 1
    ]
    expected = [
        min(valid, key=lambda choice: row[range(3), np.add(choice, 1)].sum())
        for row in costs
    ]
    assert (
        list(map(tuple, pigeonhole.allocate_thresholds(costs, 3).tolist())) == expected
    )


def test_groups_correlated_bits_into_one_part_and_skips_it_for_hot_keys():
    rng = np.random.default_rng(2)
    correlated_bits = list(range(1, 64, 3))
    bits = rng.integers(0, 2, (60_000, 64))
    bits[:30_000, correlated_bits] = 1
    augmented_bits = np.column_stack([bits, np.ones(len(bits))])
    groups = pigeonhole.group_bits(augmented_bits.T @ augmented_bits, 3)
    assert sorted(groups[0]) == correlated_bits and sorted(
        np.concatenate(groups)
    ) == list(range(64))

    fingerprints = (bits << np.arange(64)).sum(axis=1)
    estimator = pigeonhole.CandidateEstimator(groups, 3)
    estimator.fit(estimator.count(pa.record_batch({"fingerprint": fingerprints})))
    dense_thresholds, sparse_thresholds = pigeonhole.allocate_thresholds(
        estimator.costs(fingerprints[[0, -1]]), 3
    ).tolist()
    assert dense_thresholds == [-1, 1, 1] and sorted(sparse_thresholds) == [0, 0, 1]


def test_part_count_decreases_with_corpus_size():
    assert [
        pigeonhole.choose_part_count(count, 3) for count in (0, 10**6, 10**10)
    ] == [3, 3, 2]


def test_keeps_one_document_per_cluster(spark):
    rows = [
        (3, "a b c d"),
        (2, "A  b c D"),
        (2, "A  b c D"),
        (None, "a b c d"),
        (5, None),
        (4, ""),
        (6, "other"),
    ]
    docs = frame(spark, "documents", rows, "fingerprint", "component_id", "row")
    deduped = drop_near_duplicates(docs, 3, 3)
    assert deduped.columns == docs.columns
    assert values(deduped, "doc_id", "row") == [
        (doc_id, "mine") for doc_id in (None, 2, 2, 4, 6)
    ]
