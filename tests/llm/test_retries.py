"""Test that tasks retried after an injected mid-task failure produce the same files and rows."""

from pathlib import Path

from pyspark import TaskContext
from pyspark.sql import DataFrame

from playmix.llm import token_files, warc
from playmix.llm.phrase_index import PhraseIndex
from playmix.llm.tokenizing import load_encoder
from tests.helpers import values
from tests.llm.helpers import frame, expected_token_index, tokenizer_file

DOCS = [(number, f"text number {number} of sixty") for number in range(60)]


def fail_first_attempt(func, after_calls: int):
    """Wrap ``func`` to raise on a task's first attempt after ``after_calls`` calls."""
    calls = []

    def wrapper(*args, **kwargs):
        calls.append(None)
        if TaskContext.get().attemptNumber() == 0 and len(calls) > after_calls:
            raise RuntimeError("made-up loss of an executor")
        return func(*args, **kwargs)

    return wrapper


def with_task_failures(df: DataFrame) -> DataFrame:
    slice_row = fail_first_attempt(lambda batch, i: batch.slice(i, 1), after_calls=10)
    return df.mapInArrow(
        lambda batches: (slice_row(b, i) for b in batches for i in range(len(b))),
        df.schema,
    )


def list_orphaned_temp_files(folder: Path) -> list[Path]:
    return list(folder.glob(".part-*"))


def test_token_files_contain_each_document_exactly_once(spark, tmp_path, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "4"})
    encode = fail_first_attempt(
        load_encoder(spark, tokenizer_file(), by_word=True), after_calls=2
    )
    token_files.write_token_files(
        frame(spark, "documents", DOCS), str(tmp_path), encode, end_id=2
    )
    tokens = token_files.read_token_files(spark, str(tmp_path))
    token_index = tokens.selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS checksum"
    )
    assert list_orphaned_temp_files(tmp_path) and values(
        token_index, *token_index.columns
    ) == expected_token_index(DOCS)


def test_archives_contain_each_page_exactly_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        warc, "_page_record", fail_first_attempt(warc._page_record, after_calls=5)
    )
    warc.write_archives(
        frame(spark, "pages", [(page_id, "u", text) for page_id, text in DOCS]),
        str(tmp_path),
    )
    pages = warc.scan_archives(spark, str(tmp_path)).selectExpr(
        "page_id", "string(payload) AS text"
    )
    assert (
        list_orphaned_temp_files(tmp_path) and values(pages, "page_id", "text") == DOCS
    )


def test_index_contains_each_posting_exactly_once(spark, tmp_path):
    index = PhraseIndex.build(
        with_task_failures(frame(spark, "documents", DOCS)),
        str(tmp_path),
        segment_bytes=200,
    )
    matches = index.search(spark.sql("SELECT 'of sixty' AS phrase"))
    assert values(matches, "doc_id", "first_word") == [
        (doc_id, 3) for doc_id, _ in DOCS
    ]
