"""Tests for writing WARC archives and recovering records, using synthetic pages and deliberately corrupted files."""

import base64
import gzip
import hashlib
import io
import itertools
import random
import tracemalloc
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from playmix.llm import jobs, jobs_sql
from playmix.llm.task_files import publish
from playmix.llm.warc import (
    quarantine_gaps,
    scan_archives,
    with_originals,
    write_archives,
)
from playmix.llm.warc_format import (
    GZIP_MAGIC,
    READ_BYTES,
    Gap,
    WarcRecord,
    serialize_record,
    salvage_records,
)
from tests.helpers import assert_same_rows, values
from tests.llm.helpers import EDGE_CASE_TEXTS, frame, read_rows, run_sql, write_corpus

PAYLOADS = [
    b"first",
    b"a false marker WARC/1.1\r\n and " + GZIP_MAGIC + b" too",
    b"",
    b"last",
]
CODECS = {"plain": bytes, "gzip": gzip.compress}


def record(payload: bytes) -> bytes:
    return serialize_record(
        {"WARC-Type": "resource", "WARC-Record-ID": "<urn:x>", "WARC-Date": "2024"},
        payload,
    )


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def read(data: bytes, buffer_bytes: int = 1 << 20) -> tuple[list[bytes], list[Gap]]:
    entries = list(salvage_records(io.BufferedReader(io.BytesIO(data)), buffer_bytes))
    return [e.payload for e in entries if isinstance(e, WarcRecord)], [
        e for e in entries if isinstance(e, Gap)
    ]


@pytest.mark.parametrize("packing", CODECS)
def test_truncated_record_does_not_affect_other_records(packing):
    first, target, *rest = (CODECS[packing](record(payload)) for payload in PAYLOADS)
    for length in range(1, len(target)):
        payloads, gaps = read(b"".join([first, target[:length], *rest]))
        assert payloads == [PAYLOADS[0], *PAYLOADS[2:]]
        assert [gap[:2] for gap in gaps] == [(len(first), length)]
        assert read(first + target[:length])[1][0][:2] == (len(first), length)


@pytest.mark.parametrize("packing", CODECS)
def test_corrupt_byte_never_yields_incorrect_payload(packing):
    first, target, *rest = (CODECS[packing](record(payload)) for payload in PAYLOADS)
    for offset in range(len(target)):
        corrupted = (
            target[:offset] + bytes([target[offset] ^ 0x55]) + target[offset + 1 :]
        )
        payloads, gaps = read(b"".join([first, corrupted, *rest]))
        assert payloads == ([PAYLOADS[0], *PAYLOADS[2:]] if gaps else PAYLOADS)
        assert [gap[:2] for gap in gaps] in ([], [(len(first), len(target))])


@pytest.mark.parametrize(
    "length", [1, *range(READ_BYTES - 10, READ_BYTES + 3), 200_000]
)
def test_contiguous_garbage_is_reported_as_single_gap(length):
    garbage = random.Random(length).randbytes(length)
    payloads, gaps = read(
        garbage + record(b"a") + gzip.compress(record(b"b")) + garbage
    )
    assert payloads == [b"a", b"b"]
    assert [gap.length for gap in gaps] == [length, length]


def test_recovers_records_within_single_gzip_member():
    first, target, *rest = map(record, PAYLOADS)
    for length in range(1, len(target)):
        payloads, gaps = read(
            b"?"
            + gzip.compress(b"".join([first, target[:length], *rest, bytes(50_000)]))
        )
        assert payloads == [PAYLOADS[0], *PAYLOADS[2:]]
        inner_end = len(first) + length + len(b"".join(rest))
        actual = [(gap.offset, gap.inner_offset, gap.length) for gap in gaps]
        assert actual == [(0, None, 1), (1, len(first), length), (1, inner_end, 50_000)]

    truncated = gzip.compress(first + record(random.Random(1).randbytes(9000)))[:-4000]
    assert read(truncated) == (
        [PAYLOADS[0]],
        [Gap(0, len(truncated), "gzip member is cut off")],
    )


def test_reads_third_party_archives():
    large = random.Random(1).randbytes(100_000) + bytes(300_000)
    assert read(gzip.compress(record(b"a") + record(large) + record(b"c"))) == (
        [b"a", large, b"c"],
        [],
    )
    header = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <a>\r\nWARC-Date: 2024\r\nNote: two\r\n lines\r\n"
    digest = (
        b"WARC-Payload-Digest: sha256:%s\r\nContent-Length: 2\r\n\r\n"
        % hashlib.sha256(b"ok").hexdigest().encode()
    )
    assert read(header + digest + b"ok\r\n\r\n") == ([b"ok"], [])
    assert read(header + digest + b"no\r\n\r\n")[1][0].reason == "digest does not match"
    assert read(record(large) + record(b"c"), buffer_bytes=9) == ([large, b"c"], [])
    assert read(b"") == ([], [])


@pytest.mark.parametrize("packing", [*CODECS, "one member"])
def test_records_larger_than_buffer_round_trip(packing):
    fields = {
        "warc-type": "response",
        "warc-record-id": "<x>",
        "warc-date": "2024",
        "content-type": "application/http",
    }
    cases = []
    for size in (0, *range(READ_BYTES - 9, READ_BYTES + 2), 200_000):
        payload = random.Random(size).randbytes(size)
        headers = {"url": "u" * size, **fields}
        cases.append(
            (
                headers,
                payload,
                serialize_record(headers, b"H" * size + b"\r\n\r\n" + payload),
            )
        )
    records = [serialized for *_, serialized in cases]
    data = (
        b"".join(map(CODECS[packing], records))
        if packing in CODECS
        else gzip.compress(b"".join(records))
    )
    for buffer_bytes, size_limit in itertools.product(
        [9, READ_BYTES, 1 << 20], [-1, READ_BYTES, 1 << 20]
    ):
        entries = salvage_records(
            io.BufferedReader(io.BytesIO(data)), buffer_bytes, largest_kept=size_limit
        )
        for entry, (headers, payload, _) in zip(entries, cases, strict=True):
            assert headers.items() <= entry.fields.items()
            assert entry[2:] == (
                payload if len(payload) <= size_limit else None,
                len(payload),
                digest_of(payload),
            )


@pytest.mark.parametrize(
    "pack",
    [bytes, gzip.compress, lambda data: gzip.compress(data + bytes(99_999))[:-9]],
)
@pytest.mark.parametrize(
    "forged",
    [b"X: ", *(b"Content-Length: %d\r\n\r\n" % size for size in (30 << 20, 10**17))],
)
def test_forged_size_uses_bounded_memory_and_preserves_later_records(pack, forged):
    data = pack(
        record(b"x").partition(b"Content-Length")[0]
        + forged
        + bytes(32 << 20)
        + record(b"after")
    )
    tracemalloc.start()
    payloads, gaps = read(data)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert payloads == [b"after"] and gaps and peak < 8 << 20


def make_corrupt_archive(seed: int) -> bytes:
    """Build an archive of plain and gzipped records mixed with garbage, including truncated and nested records."""
    rng, parts = random.Random(seed), []
    for i in range(40):
        encode = rng.choice([bytes, gzip.compress, lambda data: gzip.compress(data, 0)])
        nested_archive = b"".join(
            encode(record(b"quoted %d" % j)) for j in range(rng.choice([0, 0, 0, 9]))
        )
        encoded = encode(record(b"%d %s" % (i, nested_archive)))
        parts.append(
            rng.choice(
                [
                    encoded,
                    encoded,
                    encoded,
                    encoded[: len(encoded) // 2],
                    rng.randbytes(900),
                ]
            )
        )
    return b"".join(parts)


@pytest.mark.parametrize("step", [1, 50, 333, 4000])
def test_read_resumes_after_any_stop_offset(step):
    data, entries = make_corrupt_archive(step), []
    file = io.BufferedReader(io.BytesIO(data))
    while (start := file.tell()) < len(data):
        entries += salvage_records(file, 1 << 20, start, start + step)
    assert (
        entries
        == list(salvage_records(file, 1 << 20))
        == list(salvage_records(file, step))
    )


def test_splitting_large_file_across_tasks_preserves_results(spark, tmp_path):
    (tmp_path / "large.warc").write_bytes(make_corrupt_archive(7))
    (tmp_path / "one-member.warc.gz").write_bytes(
        gzip.compress(make_corrupt_archive(8))
    )
    (tmp_path / "junk.warc").write_bytes(bytes(5000))
    (tmp_path / "empty.warc").touch()
    columns = [
        "file",
        "offset",
        "inner_offset",
        "gap_bytes",
        "damage",
        "payload_digest",
    ]
    split_df = scan_archives(spark, str(tmp_path), stretch_bytes=1000)
    assert values(split_df, *columns) == values(
        scan_archives(spark, str(tmp_path)), *columns
    )
    assert (
        split_df.filter("endswith(file, 'large.warc')")
        .select(spark_partition_id())
        .distinct()
        .count()
        >= 3
    )


def test_archived_pages_match_reference_sql(spark, tiny_dir, tmp_path):
    urls = itertools.cycle([None, "", "http://a.example/é x\r\nWARC-Type: forged"])
    edge_cases = [
        (1000 + i, next(urls), html)
        for i, html in enumerate([*EDGE_CASE_TEXTS, "\r\n\r\n"] * 3)
    ]
    data_dir = write_corpus(tmp_path, pages=read_rows(tiny_dir, "pages") + edge_cases)
    archived_df = jobs.archive_pages(spark, data_dir, str(tmp_path / "my [out] 100%"))
    assert_same_rows(archived_df, run_sql(data_dir, jobs_sql.ARCHIVED_PAGES_SQL))


def test_max_page_id_per_payload_is_response_and_duplicates_are_revisits(
    spark, tmp_path
):
    rng = random.Random(3)
    texts = [None, "", "a", "A", "\xe9", "e\u0301", *map(str, range(40))]
    pages = [
        (page_id, "https://example.com/", rng.choice(texts))
        for page_id in rng.sample(range(-99, 999), 200)
    ]
    payloads = {page_id: (html or "").encode() for page_id, _, html in pages}
    expected = []
    for page_id, payload in sorted(payloads.items()):
        response_id = max(
            other_id
            for other_id, other_payload in payloads.items()
            if other_payload == payload
        )
        type_and_ref = (
            ("response", None) if page_id == response_id else ("revisit", response_id)
        )
        expected.append((page_id, len(payload), digest_of(payload), *type_and_ref))
    assert (
        sorted(jobs.archive_pages(spark, write_corpus(tmp_path, pages=pages)).collect())
        == expected
    )


def test_revisits_resolve_with_oversized_header_or_block(spark, tmp_path):
    rng = random.Random(0)
    large_text = "x" * (17 << 20)
    pages = [
        (page_id, "u", rng.choice([None, "", "a", "é", str(page_id)]))
        for page_id in range(-50, 50)
    ]
    pages += [(100, large_text, "a"), (101, "u", large_text), (102, "u", large_text)]
    payloads = {page_id: (html or "").encode() for page_id, _, html in pages}
    expected = []
    for page_id, payload in payloads.items():
        response_id = max(
            other_id for other_id in payloads if payloads[other_id] == payload
        )
        type_and_ref = (
            ("response", None) if response_id == page_id else ("revisit", response_id)
        )
        expected.append((page_id, len(payload), digest_of(payload), *type_and_ref))
    assert (
        sorted(jobs.archive_pages(spark, write_corpus(tmp_path, pages=pages)).collect())
        == expected
    )


def test_raises_if_newly_written_archives_are_corrupt(spark, tmp_path, monkeypatch):
    def write_and_truncate(pages_df, archive_dir):
        files = write_archives(pages_df, archive_dir)
        for path in Path(archive_dir).glob("*.warc.gz"):
            path.write_bytes(path.read_bytes()[:-20])
        return files

    monkeypatch.setattr(jobs, "write_archives", write_and_truncate)
    with pytest.raises(OSError, match="lack 1 records"):
        jobs.archive_pages(
            spark,
            write_corpus(tmp_path, pages=[(1, "u", "a"), (2, "u", "b")]),
            str(tmp_path / "out"),
        )


def test_handles_small_payloads_duplicate_rows_and_null_ids(spark, tmp_path):
    rows = [
        (1, "u", "long"),
        (2, "u", "long"),
        (2, "u", "long"),
        (None, "u", "long"),
        (3, "a b", "x"),
        (4, None, "x"),
    ]
    write_archives(
        frame(spark, "pages", rows, "owner", "payload", "content"),
        str(tmp_path),
        min_revisit_bytes=2,
    )
    resolved_df = with_originals(scan_archives(spark, str(tmp_path)), "payload")
    result_df = resolved_df.selectExpr(
        "page_id", "url", "record_type", "string(original.payload) AS borrowed"
    )
    assert values(result_df, *result_df.columns) == [
        (None, "u", "response", None),
        (1, "u", "revisit", "long"),
        *[(2, "u", "response", None)] * 2,
        (3, "a%20b", "response", None),
        (4, "about:blank", "response", None),
    ]


def test_corrupt_response_is_quarantined_and_its_revisit_is_unresolved(spark, tmp_path):
    pages_df = frame(
        spark, "pages", [(1, "u", "same"), (2, "u", "same"), (3, "u", "other")]
    )
    archive_dir = str(tmp_path / "warc")
    write_archives(pages_df.coalesce(1), archive_dir)
    response = scan_archives(spark, archive_dir).filter("page_id = 2").first()
    with Path(response.file.removeprefix("file:")).open("r+b") as file:
        file.seek(response.offset + 40)
        file.write(b"corrupted")

    records_df, quarantine_df = quarantine_gaps(
        scan_archives(spark, archive_dir), str(tmp_path / "out")
    )
    assert values(with_originals(records_df, "url"), "page_id", "original") == [
        (1, None),
        (3, None),
    ]
    assert values(quarantine_df, "file", "offset") == [(response.file, response.offset)]
    with pytest.raises(FileExistsError):
        write_archives(pages_df, archive_dir)


def test_failed_task_attempt_leaves_no_visible_output(spark, tmp_path):
    with pytest.raises(RuntimeError), publish(str(tmp_path), "part.warc") as file:
        file.write(record(b"half"))
        raise RuntimeError("made-up loss of an executor")
    assert scan_archives(spark, str(tmp_path)).isEmpty()
    for _ in range(2):
        with publish(tmp_path.as_uri(), "part.warc") as file:
            file.write(record(b"whole"))
    assert values(scan_archives(spark, str(tmp_path)), "payload") == [(b"whole",)]
