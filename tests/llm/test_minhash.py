"""Test sketches against a round-by-round reference, and clusters against all-pairs comparison of synthetic texts."""

import random
from collections import Counter

import numpy as np
import pytest

from playmix.llm import jobs, jobs_sql, minhash
from playmix.llm.minhash import cluster_similar_documents
from playmix.llm.similarity_sketch import (
    HASH_BITS,
    ROUND_STEP,
    SimilarityConfig,
    compute_band_keys,
    compute_sketch,
)
from playmix.llm.words import splitmix64_mix
from tests.helpers import assert_same_rows, values
from tests.llm.helpers import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    frame,
    read_rows,
    run_sql,
    words,
    write_corpus,
)


def brute_force(rows: list[tuple], shingle_words: int) -> list[tuple]:
    tokenized = [words(text) for _, text in rows]
    shingle_sets = [
        set(zip(*(tokens[i:] for i in range(min(shingle_words, len(tokens))))))
        for tokens in tokenized
    ]
    clusters = [{i} for i in range(len(rows))]
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            if (
                left
                and j not in clusters[i]
                and 100 * len(left & right) >= 80 * len(left | right)
            ):
                for member in (merged := clusters[i] | clusters[j]):
                    clusters[member] = merged
    min_ids = [
        min((rows[i][0] for i in cluster if rows[i][0] is not None), default=None)
        for cluster in clusters
    ]
    return [
        (doc_id, len(shingles), min_id)
        for (doc_id, _), shingles, min_id in zip(rows, shingle_sets, min_ids)
    ]


@pytest.mark.parametrize("count", [1, 2, 7, 60, 900])
def test_sketch_matches_sequential_reference(count):
    elements = np.random.default_rng(count).integers(2**64, size=count, dtype=np.uint64)
    size = 40
    bins = {}
    for round_index in range(2 * size):
        for hash_value in splitmix64_mix(
            elements + np.uint64(round_index * ROUND_STEP % 2**64)
        ).tolist():
            bin_index = (
                (hash_value >> 32) * size >> 32
                if round_index < size
                else round_index - size
            )
            bins[bin_index] = min(
                bins.get(bin_index, 2**64),
                round_index << HASH_BITS | hash_value % 2**HASH_BITS,
            )
    assert compute_sketch(elements, size).tolist() == [
        bins[bin_index] for bin_index in range(size)
    ]


@pytest.mark.parametrize("union", [5, 100, 5000])
def test_jaccard_estimate_is_unbiased_with_variance_no_higher_than_independent_minhash(
    union,
):
    config, size = SimilarityConfig(), 608
    full_sets = np.random.default_rng(union).integers(
        2**64, size=(300, union), dtype=np.uint64
    )
    subsets = full_sets[:, : union * 4 // 5]
    estimates = [
        np.mean(compute_sketch(full_set, size) == compute_sketch(subset, size))
        for full_set, subset in zip(full_sets, subsets)
    ]
    assert (
        abs(np.mean(estimates) - 0.8) < 0.004
        and np.var(estimates) < 1.2 * 0.8 * 0.2 / size
    )
    band_matches = (
        compute_band_keys(full_sets, config) == compute_band_keys(subsets, config)
    ).sum(axis=1)
    assert band_matches.min() > 0 and band_matches.mean() == pytest.approx(
        config.bands * 0.8**config.band_size, rel=0.06
    )


def test_clusters_match_sql_for_edge_case_texts_and_pairs_near_the_threshold(
    spark, tiny_dir, tmp_path
):
    boundary_texts = [
        "a b c d e f",
        "a b c d e",
        "p q r s t",
        "p q r s",
        "ONE",
        "one one",
        LONG_TEXT[9000:],
    ]
    docs = read_rows(tiny_dir, "documents") + list(
        enumerate([*boundary_texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS], 1000)
    )
    data_dir = write_corpus(tmp_path, documents=docs)
    actual = jobs.find_similar_documents(spark, data_dir).toArrow()
    assert_same_rows(actual, run_sql(data_dir, jobs_sql.SIMILAR_DOCUMENTS_SQL))
    component_ids = dict(
        zip(actual["doc_id"].to_pylist(), actual["component_id"].to_pylist())
    )
    assert [component_ids[doc_id] for doc_id in range(1000, 1006)] == [
        1000,
        1000,
        1002,
        1003,
        1004,
        1005,
    ]
    assert component_ids[docs[-1][0]] == 1006


@pytest.mark.parametrize(
    "likeness, visits",
    [(SimilarityConfig(), 10**9), (SimilarityConfig(shingle_words=2), 5)],
    ids=["five", "two"],
)
def test_dense_and_chained_clusters_across_tiles_with_duplicate_and_null_ids(
    spark, monkeypatch, likeness, visits
):
    monkeypatch.setattr(minhash, "TILE_BYTES", 40 * minhash.MIN_DOC_WEIGHT)
    monkeypatch.setattr(minhash, "VISITS_PER_BUCKET", visits)
    rng = random.Random(1)
    length = 25 * likeness.shingle_words

    def make_variant(prefix: str, num_edits: int) -> str:
        edited_positions = rng.sample(range(length), num_edits)
        return " ".join(
            str(rng.random()) if i in edited_positions else f"{prefix}{i}"
            for i in range(length)
        )

    texts = [make_variant("dense", rng.choice([0, 1, 1, 4])) for _ in range(200)] + [
        make_variant("loose", 2) for _ in range(90)
    ]
    texts += [
        " ".join(f"chain{i}" for i in range(start, start + length))
        for start in range(0, 400, 4)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(0, 7))) for _ in range(40)]
    rows = list(zip(rng.sample(range(9999), len(texts)), texts))
    rows += [
        rows[0],
        (rows[1][0], texts[-50]),
        (None, texts[2]),
        (None, "alone"),
        (None, None),
        (5, None),
    ]
    clusters_df = cluster_similar_documents(
        frame(spark, "documents", rows, "node", "text_hash", "weight", "row", "note"),
        likeness,
    )
    assert Counter(map(tuple, clusters_df.collect())) == Counter(
        brute_force(rows, likeness.shingle_words)
    )


def test_texts_sharing_only_boilerplate_generate_few_candidates(spark, monkeypatch):
    monkeypatch.setattr(minhash, "TILE_BYTES", 50 * minhash.MIN_DOC_WEIGHT)
    tables, materialize = {}, minhash.materialize

    def materialize_and_capture(df, purpose):
        tables[purpose] = materialize(df, purpose)
        return tables[purpose]

    monkeypatch.setattr(minhash, "materialize", materialize_and_capture)
    boilerplate = " ".join(f"shared{i}" for i in range(80))
    rows = [
        (n, " ".join([boilerplate, *(f"own{n}-{i}" for i in range(15))]))
        for n in range(3000)
    ]
    rows += [
        (3000 + n, text.replace("-10 ", "-x ").replace("shared9 ", ""))
        for n, text in rows[:40]
    ]
    clusters_df = cluster_similar_documents(
        frame(spark, "documents", rows), SimilarityConfig(shingle_words=2)
    )
    assert values(clusters_df, "doc_id", "component_id") == [
        (doc_id, doc_id % 3000) for doc_id, _ in rows
    ]
    assert tables["visits"].count() < 1000
