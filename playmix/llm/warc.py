"""Write pages to WARC archives with deduplicated payloads, and read archives that may be corrupt."""

import gzip
import itertools
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, sha2, struct, unhex
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playmix.llm.corpus import encode_utf8
from playmix.llm.task_files import open_file, publish, task_file_name
from playmix.llm.warc_format import (
    Gap,
    WarcRecord,
    serialize_record,
    salvage_records,
    sha1_base32,
)
from playmix.llm.warc_stretches import plan_file_splits
from playmix.operators.joins import join_null_safe
from playmix.sources.files import create_empty_folder, literal
from playmix.workspace import materialize, write_table

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
GZIP_LEVEL = 6

ENTRY_SCHEMA = """
    file STRING, offset BIGINT, inner_offset BIGINT, gap_bytes BIGINT, damage STRING,
    record_type STRING, record_id STRING, url STRING, page_id BIGINT, original_id STRING, payload_digest STRING,
    payload_bytes BIGINT, payload BINARY, fields MAP<STRING, STRING>
"""
GAP_COLUMNS = ["inner_offset", "gap_bytes", "damage"]
BATCH_BYTES = 8 << 20
BATCH_ROWS = 2048
# A single Spark value must be smaller than 2 GiB.
MAX_VALUE_BYTES = 2000 << 20


class SalvageResult(NamedTuple):
    """The recovered ``records`` and a ``quarantine`` log of unrecoverable byte ranges."""

    records: DataFrame
    quarantine: DataFrame


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per row to a new folder, and return each ``file`` with its ``records`` count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as
    a response and the others as revisits. Each record is a separate gzip member, and each task streams one file.

    Null HTML becomes an empty payload. A null or empty URL becomes ``about:blank``, and spaces and control characters
    in URLs are percent-encoded. A row with a null id is a response that no revisit refers to. Duplicate rows are kept.

    Args:
        pages: DataFrame with ``page_id``, ``url`` and ``html`` columns.
        folder: Output directory for the ``.warc.gz`` files. Must be empty if it exists.
        min_revisit_bytes: Minimum payload size to deduplicate. Smaller payloads are always stored.
        captured_at: Capture timestamp for the records. Defaults to the current time.
    """
    folder = create_empty_folder(pages.sparkSession, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    encoded_df = pages.select(
        "page_id",
        encode_utf8(col("url")).alias("url"),
        encode_utf8(col("html")).alias("payload"),
    )
    encoded_df = encoded_df.withColumn("content", unhex(sha2("payload", 256)))
    payload_groups = encoded_df.where(length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    duplicates_df = payload_groups.agg(
        F.max("page_id").alias("owner"), F.min("page_id").alias("least")
    ).where("least < owner")
    with_owner_df = encoded_df.join(
        materialize(duplicates_df.drop("least"), "shared-payloads"), "content", "left"
    ).drop("content")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _page_record(date, **row) for batch in batches for row in batch.to_pylist()
        )
        if first_record := next(records, None):
            file_name, count = task_file_name(".warc.gz"), 0
            with publish(folder, file_name) as file:
                for record in itertools.chain([first_record], records):
                    file.write(gzip.compress(record, GZIP_LEVEL, mtime=0))
                    count += 1
            yield pa.record_batch(
                {"file": [f"{folder}/{file_name}"], "records": [count]}
            )

    return materialize(
        with_owner_df.mapInArrow(write_partition, "file STRING, records BIGINT"),
        "archives",
    )


def scan_archives(
    spark: SparkSession,
    folder: str,
    buffer_bytes: int = 16 << 20,
    stretch_bytes: int = 1 << 30,
    payloads: bool = True,
) -> DataFrame:
    """Return one row per valid record or gap in the ``.warc`` and ``.warc.gz`` files under ``folder``.

    A gap has ``file``, ``offset``, ``gap_bytes`` and a failure reason in ``damage``, which is null for records. A gap
    between records in the same gzip member also has an ``inner_offset`` and is measured in decompressed bytes.

    There is no record size limit. Until a record is validated, a task buffers only a few times ``buffer_bytes`` of it.
    Every record has ``payload_bytes`` and ``payload_digest``. The ``payload`` is null if ``payloads`` is false or it
    exceeds Spark's maximum value size; it can then be streamed from ``file`` at ``offset``.

    Large files are read in parallel in splits of about ``stretch_bytes``, which does not affect the result. Only an
    individual gzip member is not splittable.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    schema = to_arrow_schema(StructType.fromDDL(ENTRY_SCHEMA))
    max_payload_bytes = MAX_VALUE_BYTES if payloads else -1

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, pending_bytes = [], 0
        for path, start, stop in (
            split.values() for batch in batches for split in batch.to_pylist()
        ):
            with open_file(path) as file:
                for entry in salvage_records(
                    file, buffer_bytes, start, stop, max_payload_bytes
                ):
                    rows.append(
                        {"file": path, "offset": entry.offset, **_entry_columns(entry)}
                    )
                    if isinstance(entry, WarcRecord):
                        pending_bytes += len(entry.payload or b"") + sum(
                            map(len, entry.fields.values())
                        )
                    if pending_bytes >= BATCH_BYTES or len(rows) >= BATCH_ROWS:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, pending_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    files_df = reader.load(literal(folder)).select("path", "length")
    return plan_file_splits(files_df, stretch_bytes, buffer_bytes).mapInArrow(
        read_partition, ENTRY_SCHEMA
    )


def quarantine_gaps(entries: DataFrame, output_dir: str) -> SalvageResult:
    """Materialize ``scan_archives`` output to ``output_dir/entries`` and log its gaps to ``output_dir/quarantine``."""
    entries = write_table(entries, f"{output_dir}/entries")
    gaps_df = entries.where("damage IS NOT NULL").select("file", "offset", *GAP_COLUMNS)
    records_df = entries.where("damage IS NULL").drop(*GAP_COLUMNS)
    return SalvageResult(records_df, write_table(gaps_df, f"{output_dir}/quarantine"))


def with_originals(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct of ``columns`` from the record a revisit refers to. Null for non-revisits and orphans."""
    original = struct(*columns).alias("original")
    originals_df = records.where("record_type <> 'revisit'").select(
        col("record_id").alias("original_id"), original
    )
    revisits_df = records.drop("original").where("original_id IS NOT NULL")
    resolved_df = join_null_safe(
        revisits_df,
        originals_df.dropDuplicates(["original_id"]),
        ["original_id"],
        "left",
    )
    return resolved_df.unionByName(
        records.drop("original").where("original_id IS NULL"), allowMissingColumns=True
    )


def _page_record(
    date: str, page_id: int | None, url: bytes, payload: bytes, owner: int | None
) -> bytes:
    digest = sha1_base32(payload)
    is_revisit = None not in (page_id, owner) and page_id != owner
    escaped_url = re.sub(
        rb"[\x00-\x20\x7f]", lambda match: b"%%%02X" % match[0][0], url
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": escaped_url.decode(errors="replace") or "about:blank",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        fields["Page-ID"] = page_id
    if is_revisit:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(owner, digest, date),
        }
    return serialize_record(
        fields, HTTP_HEADER_TEMPLATE % len(payload) + (b"" if is_revisit else payload)
    )


def _record_id(page_id: int | None, digest: str, date: str) -> str:
    """Build a deterministic record id, so a task writing a revisit can derive the response's id without reading it."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest} {date}').urn}>"


def _entry_columns(entry: WarcRecord | Gap) -> dict:
    if isinstance(entry, Gap):
        return {
            "inner_offset": entry.inner_offset,
            "gap_bytes": entry.length,
            "damage": entry.reason,
        }
    fields = entry.fields
    declared_digest = fields.get("warc-payload-digest", "").rpartition(":")[2] or None
    page_id = re.fullmatch(r"-?[0-9]{1,19}", fields.get("page-id", ""))
    return {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "url": fields.get("warc-target-uri"),
        "page_id": (
            int(page_id[0]) if page_id and -(2**63) <= int(page_id[0]) < 2**63 else None
        ),
        "original_id": (
            fields.get("warc-refers-to") if fields["warc-type"] == "revisit" else None
        ),
        "payload_digest": (
            declared_digest
            if fields["warc-type"] == "revisit"
            else entry.payload_digest
        ),
        "payload_bytes": entry.payload_bytes,
        "payload": entry.payload,
        "fields": list(fields.items()),
    }
