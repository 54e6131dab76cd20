"""Test water-filling allocation against exact arithmetic, and check how closely the sampled mix meets its targets."""

from collections import Counter, defaultdict

import pytest

from playmix.llm import jobs, mixing
from tests.helpers import values
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    frame,
    mix_targets,
    read_rows,
    words,
    write_corpus,
)


def test_each_source_is_sampled_to_within_half_a_document_of_its_target(
    spark, tiny_dir, tmp_path
):
    sources = [None, "", "Zeta", "é", "\uffff", "😀", "hot"]
    docs = read_rows(tiny_dir, "documents") + [(999, None, "en", "silent")]
    docs += [
        (1000 + n, text, None, sources[n % 7])
        for n, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    docs += [(2000 + n, "word " * (n % 9), "en", "hot") for n in range(30_000)]
    rows = jobs.mix_sources(spark, write_corpus(tmp_path, documents=docs)).collect()

    assert sorted((row.doc_id, row.size) for row in rows) == sorted(
        (doc[0], len(words(doc[1]))) for doc in docs
    )
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    for source, target in mix_targets(docs).items():
        source_rows = rows_by_source[source]
        ((reported_size, reported_target),) = {
            (row.source_size, row.target) for row in source_rows
        }
        assert reported_size == sum(row.size for row in source_rows)
        assert reported_target == pytest.approx(float(target), rel=1e-12)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        copy_counts = {row.copies for row in source_rows}
        assert max(copy_counts) <= min(3, min(copy_counts) + 1)


def test_clamping_one_source_can_push_the_next_over_its_cap(spark):
    sizes = {"tiny": 1, "small": 16, "large": 83, "unweighted": 50, "refused": 50}
    sizes_df = spark.createDataFrame(
        [(1, source, size) for source, size in sizes.items()],
        ["doc_id", "source", "size"],
    )
    weights = [
        ("tiny", 1.0),
        ("small", 1.0),
        ("large", 0.5),
        ("large", 0.5),
        ("refused", None),
        ("absent", 9.0),
    ]
    weights = spark.createDataFrame(weights, ["source", "weight"])

    def compute_targets(budget: int) -> list[float]:
        targets = dict(
            values(
                mixing.allocate_word_budget(sizes_df, weights, 2, budget),
                "source",
                "target",
            )
        )
        return [targets[source] for source in sizes]

    assert compute_targets(90) == [2, 32, 56, 0, 0]
    assert compute_targets(900) == [2, 32, 166, 0, 0]


def test_mix_is_deterministic_per_seed_and_keeps_rows_unchanged(spark):
    rows = [(n, "a b", "en", "s") for n in range(200)] + [
        (7, "a b", "en", "s"),
        (None, "a b", "en", "s"),
    ]
    docs = frame(
        spark, "documents", rows, "row", "copies", "size", "seed", "whole", "col"
    )
    sizes_df = mixing.measure_documents(docs)
    targets = spark.createDataFrame(
        [("s", 404, 606.0)], ["source", "source_size", "target"]
    )
    plan = mixing.plan_repetitions(sizes_df, targets, seed=1)

    mixed_df = mixing.repeat_documents(docs, plan)
    assert mixed_df.columns == docs.columns and set(mixed_df.collect()) == set(
        docs.collect()
    )
    copy_counts = Counter(row.doc_id for row in mixed_df.collect())
    assert abs(copy_counts.total() - 303) <= 1 and copy_counts[7] in (2, 4)
    assert copy_counts == dict(
        mixing.count_copies(sizes_df, plan).groupBy("doc_id").sum("copies").collect()
    )

    assert (
        mixing.plan_repetitions(sizes_df.repartition(5), targets, seed=1).collect()
        == plan.collect()
    )
    reseeded_df = mixing.repeat_documents(
        docs, mixing.plan_repetitions(sizes_df, targets, seed=2)
    )
    assert Counter(row.doc_id for row in reseeded_df.collect()) != copy_counts
