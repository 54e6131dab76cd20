"""Test each pipeline stage against its own input, and every job on empty tables."""

import itertools
from collections import Counter

import pytest

import corpus_pipeline
from playmix.cli import find_jobs
from playmix.llm import jobs
from playmix.llm.token_files import read_token_files
from playmix.workspace import materialize
from tests.helpers import collect_exchanges, values
from tests.llm import helpers


def test_each_stage_processes_full_output_of_previous_stage(spark, small_dir):
    rows = helpers.read_rows(small_dir, "documents")[:500]
    rows += [
        (5000 + n, text, None, None, None)
        for n, text in enumerate(helpers.EDGE_CASE_TEXTS)
    ]
    rows += [(6000 + n, *row[1:]) for n, row in enumerate(rows[:20])] + rows[20:30]
    docs = helpers.frame(
        spark, "documents", rows, "score", "fingerprint", "n_words", "copies", "row"
    )
    columns, outputs = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, small_dir)
        if outputs:
            assert not any(
                {"text", "row"} & set(exchange.columns)
                for exchange in collect_exchanges(result)
            )
        docs = materialize(result, name)
        outputs.append(docs)
    assert all(output.columns == columns for output in outputs[:-1])
    filtered, deduped, clean, mix = (
        sorted(row[:5] for row in output.collect()) for output in outputs[:-1]
    )

    labels = {row[0]: row[1] for row in helpers.read_rows(small_dir, "labels")}
    passed_ids = {row[0] for row in filtered}
    confusion = Counter(
        (labels[row[0]], row[0] in passed_ids) for row in rows if row[0] in labels
    )
    assert set(filtered) <= set(rows)
    assert (
        confusion[1, True] >= 20 * confusion[1, False]
        and confusion[0, False] >= 4 * confusion[0, True]
    )

    component_ids = helpers.components(
        {row[0]: helpers.fingerprint(row[1]) for row in filtered}, 3
    )
    assert (
        deduped
        == [row for row in filtered if component_ids[row[0]] == row[0]]
        != filtered
    )

    items = [text for _, text in helpers.read_rows(small_dir, "benchmark")]
    assert (
        clean
        == [row for row in deduped if not helpers.is_contaminated(row[1], items)]
        != deduped
    )

    assert set(mix) < set(clean) and all(
        count <= 3 * clean.count(row) for row, count in Counter(mix).items()
    )
    for source, target in helpers.mix_targets(clean).items():
        word_counts = {
            row: len(helpers.words(row[1])) for row in clean if row[3] == source
        }
        max_words = max(
            n_words * clean.count(row) for row, n_words in word_counts.items()
        )
        assert (
            abs(sum(word_counts.get(row, 0) for row in mix) - target) <= max_words / 2
        )

    token_index = outputs[-1].orderBy("start").collect()
    texts = {row[0]: row[1] for row in mix}
    doc_ids = [row.doc_id for row in token_index]
    assert sorted(doc_ids) == [row[0] for row in mix]
    assert token_index == helpers.expected_token_index(
        [(doc_id, texts[doc_id]) for doc_id in doc_ids], by_id=False
    )
    assert (
        sum(a == b for a, b in itertools.pairwise(doc_ids))
        < (len(doc_ids) - len(texts)) / 10
    )


def test_interrupted_run_resumes_and_writes_token_files_to_output_dir(
    spark, tmp_path, monkeypatch
):
    data_dir = helpers.write_corpus(
        tmp_path, documents=[(n, f"text {n}") for n in range(9)]
    )
    output = tmp_path / "out"
    calls = []

    def filter_even_ids(_, docs, __):
        calls.append(None)
        return docs.filter("doc_id % 2 = 0")

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("even", filter_even_ids), corpus_pipeline.STAGES[-1]],
    )
    # Inject a failure after the token files are written but before their stage completes.
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(jobs, "read_token_files", lambda *_: 1 / 0)
        corpus_pipeline.run(spark, data_dir, str(output))
    assert (output / "even").exists() and not (output / "tokens").exists()

    token_index = values(
        corpus_pipeline.run(spark, data_dir, str(output)), "doc_id", "start"
    )
    assert len(calls) == 1 and [doc_id for doc_id, _ in token_index] == [0, 2, 4, 6, 8]
    assert (
        values(read_token_files(spark, str(output / "tokens")), "doc_id", "start")
        == token_index
    )
    with pytest.raises(ValueError, match="another input folder or seed"):
        corpus_pipeline.run(spark, data_dir, str(output), seed=1)


@pytest.mark.parametrize(
    "job",
    [*find_jobs([jobs]).values(), corpus_pipeline.run],
    ids=lambda job: job.__name__,
)
def test_empty_tables_give_empty_results(spark, tmp_path, job):
    assert job(spark, helpers.write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "job", [jobs.find_contamination, jobs.rank_documents], ids=lambda job: job.__name__
)
@pytest.mark.parametrize(
    "text, items",
    [("one word", []), (None, [(1, "one word")])],
    ids=["no items", "no words"],
)
def test_search_finds_no_matches_for_empty_benchmark_or_null_text(
    spark, tmp_path, job, text, items
):
    result = job(
        spark, helpers.write_corpus(tmp_path, documents=[(1, text)], benchmark=items)
    ).collect()
    assert [row.n_hit for row in result] == (
        [0] if job is jobs.find_contamination else []
    )
