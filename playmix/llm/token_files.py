"""Store the corpus as a single stream of token ids, in compressed files that support random access for training.

A folder contains ``part-N-M.pfor`` files in stream order and a Parquet ``manifest``, which is written last. Each
file is little-endian and has four sections:

    blocks      token ids in patched frame-of-reference (PFOR) blocks, the last one padded with its final id
    offsets     the byte offset of each block, plus the end offset of the last one, as 64-bit integers
    documents   each document's id, its token count, and whether the id is non-null
    footer      the block count, the document count and the magic bytes
"""

import io
import itertools
import struct
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from playmix.llm.corpus import select_encoded_texts
from playmix.llm.pfor import BLOCK_SIZE, decode_blocks, encode_blocks
from playmix.llm.sidecars import join_annotations
from playmix.llm.task_files import open_file, publish, task_file_name
from playmix.llm.tasks import split_by_weight, release_memory
from playmix.llm.tokenizing import Encoder
from playmix.operators.joins import repartition_for_join
from playmix.operators.running import running_total
from playmix.operators.selection import get_row_location
from playmix.sources.files import create_empty_folder, literal, qualify_path
from playmix.workspace import materialize, write_table

DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<i8"), ("has_id", "?")])
FOOTER_FORMAT = "<qq8s"
FOOTER_BYTES = struct.calcsize(FOOTER_FORMAT)
FORMAT_MAGIC = b"PFORIDS1"

MANIFEST_SCHEMA = "file STRING, n_docs BIGINT, n_tokens BIGINT"
# Number of text bytes or tokens that a task processes at a time.
CHUNK_SIZE = 1 << 20
# Roll over to a new file after this many tokens, counting each document as at least one block. This limits a file's
# indexes, which writers and readers keep in memory, to about 25 MB.
TOKENS_PER_FILE = 1 << 28

# The index entries and token ids for a chunk of documents.
TokenChunk = tuple[np.ndarray, np.ndarray]


def write_token_files(
    docs: DataFrame,
    folder: str,
    encode: Encoder,
    end_id: int,
    percentile: float = 90,
    seed: int | None = None,
    file_tokens: int = TOKENS_PER_FILE,
) -> DataFrame:
    """Write the token ids of each ``text`` followed by ``end_id``, in ``doc_id`` order, and return the manifest.

    The manifest lists each ``file`` with its ``n_docs``, ``n_tokens`` and ``start`` offset in the stream. A null or
    empty text produces only ``end_id``, and a long text can span multiple blocks. Null ids sort first. Rows with
    duplicate ids, such as repeated documents in a data mix, are all written, ordered by text.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns.
        folder: Output directory. Must be empty if it exists.
        encode: Encoder returned by ``load_encoder``.
        end_id: End-of-document token id.
        percentile: Percentage of a block's ids that fit its bit width. The rest are stored as exceptions.
        seed: If set, rows are shuffled using ``with_shuffle_key`` instead of sorted by id.
        file_tokens: Target tokens per file. A file ends with the document that reaches this count.
    """
    folder, texts_df, sort_columns = (
        create_empty_folder(docs.sparkSession, folder),
        select_encoded_texts(docs),
        ["doc_id"],
    )
    if seed is not None:
        texts_df = with_shuffle_key(texts_df, seed)
        sort_columns = ["draw", "doc_id"]
    sorted_df = texts_df.repartitionByRange(sort_columns[0]).sortWithinPartitions(
        *sort_columns, "text"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        assigned_chunks = _assign_chunks_to_files(
            _tokenize(batches, encode, end_id.to_bytes(4, "little")), file_tokens
        )
        for file_index, chunks in itertools.groupby(
            assigned_chunks, key=lambda pair: pair[0]
        ):
            file_name = task_file_name(f"-{file_index:06d}.pfor")
            with publish(folder, file_name) as file:
                lengths = _write_sections(
                    file, (chunk for _, chunk in chunks), percentile
                )
            yield pa.record_batch(
                {
                    "file": [file_name],
                    "n_docs": [len(lengths)],
                    "n_tokens": [lengths.sum()],
                }
            )
        release_memory()

    # An unpartitioned window is safe here because there is only one row per file.
    start = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    return write_table(
        sorted_df.mapInArrow(write_partition, MANIFEST_SCHEMA).withColumn(
            "start", start
        ),
        f"{folder}/manifest",
    )


def with_shuffle_key(texts_df: DataFrame, seed: int) -> DataFrame:
    """Add a ``draw`` shuffle key, hashed from the seed, the ``doc_id`` and the row's occurrence number for that id.

    Sorting by this key spreads the copies of a document across the stream, regardless of the input file layout.
    Occurrences are numbered by row location to avoid shuffling the text.
    """
    texts_df = (
        texts_df if get_row_location(texts_df) else materialize(texts_df, "texts")
    )
    location = F.struct(
        *(
            column.alias(name)
            for name, column in get_row_location(texts_df)._asdict().items()
        )
    )
    ids_df = texts_df.select("doc_id", location.alias("key"))
    numbered_df = running_total(
        ids_df, ["doc_id"], [col("key.block")], [col("key.slot")], lit(1)
    )
    annotated_df = join_annotations(
        texts_df,
        location,
        numbered_df.filter("running > 1").selectExpr("key", "running AS note"),
    )
    shuffle_key = xxhash64(
        lit(seed).cast("bigint"), "row.doc_id", coalesce("note", lit(1))
    )
    return annotated_df.select("row.*", shuffle_key.alias("draw"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the stream, and ``ids`` as little-endian 32-bit integers."""
    folder = qualify_path(spark, folder)
    manifest_df = spark.read.schema(f"{MANIFEST_SCHEMA}, start BIGINT").parquet(
        literal(f"{folder}/manifest")
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with open_file(f"{folder}/{entry['file']}") as file:
                yield from _read_document_batches(TokenFile(file), entry["start"])
        release_memory()

    return repartition_for_join(manifest_df, ["file"]).mapInArrow(
        read_partition, "doc_id BIGINT, start BIGINT, ids BINARY"
    )


class TokenFile:
    """Reader for an open token file. Loads both indexes eagerly and reads blocks on demand."""

    def __init__(self, file: BinaryIO):
        file.seek(max(file.seek(0, io.SEEK_END) - FOOTER_BYTES, 0))
        n_blocks, n_docs, magic = struct.unpack(
            FOOTER_FORMAT, file.read(FOOTER_BYTES).rjust(FOOTER_BYTES)
        )
        if magic != FORMAT_MAGIC:
            raise ValueError("This is not a complete token file.")
        file.seek(
            -(8 * (n_blocks + 1) + DOCUMENT_DTYPE.itemsize * n_docs + FOOTER_BYTES),
            io.SEEK_END,
        )
        self.file = file
        self.block_starts = np.frombuffer(file.read(8 * (n_blocks + 1)), "<i8")
        self.documents = np.frombuffer(
            file.read(DOCUMENT_DTYPE.itemsize * n_docs), DOCUMENT_DTYPE
        )
        self.n_tokens = int(self.documents["n_tokens"].sum())

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``, clamping ``stop`` to the end of the file."""
        stop = min(stop, self.n_tokens)
        if start >= stop:
            return np.zeros(0, "<u4")
        offsets = self.block_starts[start // BLOCK_SIZE : (stop - 1) // BLOCK_SIZE + 2]
        self.file.seek(offsets[0])
        data = np.frombuffer(self.file.read(offsets[-1] - offsets[0]), np.uint8)
        return decode_blocks(data, offsets[:-1] - offsets[0])[start % BLOCK_SIZE :][
            : stop - start
        ]


def _tokenize(
    batches: Iterable[pa.RecordBatch], encode: Encoder, end_token: bytes
) -> Iterator[TokenChunk]:
    for batch in batches:
        for row_slice in split_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), CHUNK_SIZE
        ):
            doc_ids, encoded = batch["doc_id"][row_slice].to_pylist(), encode(
                batch["text"][row_slice].to_pylist()
            )
            entries = [
                (doc_id or 0, len(ids) // 4 + 1, doc_id is not None)
                for doc_id, ids in zip(doc_ids, encoded)
            ]
            yield np.array(entries, DOCUMENT_DTYPE), np.frombuffer(
                end_token.join([*encoded, b""]), "<u4"
            )


def _assign_chunks_to_files(
    chunks: Iterable[TokenChunk], file_tokens: int
) -> Iterator[tuple[int, TokenChunk]]:
    """Split chunks at file boundaries and yield ``(file_index, chunk)`` pairs. Deterministic across task retries."""
    total_weight = 0
    for documents, ids in chunks:
        weights = np.maximum(documents["n_tokens"], BLOCK_SIZE)
        offsets = np.append(0, np.cumsum(documents["n_tokens"]))
        file_indices, starts = np.unique(
            (total_weight + np.cumsum(weights) - weights) // file_tokens,
            return_index=True,
        )
        for file_index, (start, stop) in zip(
            file_indices.tolist(), itertools.pairwise([*starts, len(documents)])
        ):
            yield file_index, (
                documents[start:stop],
                ids[offsets[start] : offsets[stop]],
            )
        total_weight += weights.sum()


def _write_sections(
    file: BinaryIO, chunks: Iterable[TokenChunk], percentile: float
) -> np.ndarray:
    """Write all sections of a token file and return the token count of each document."""
    entries = []
    block_lengths = [[0]]
    pending_ids = np.zeros(0, "<u4")

    def write_blocks(ids: np.ndarray) -> None:
        if len(ids):
            data, lengths = encode_blocks(ids, percentile)
            file.write(data)
            block_lengths.append(lengths)

    for documents, ids in chunks:
        entries.append(documents)
        pending_ids = np.concatenate([pending_ids, ids])
        full_blocks, pending_ids = np.split(
            pending_ids, [len(pending_ids) // BLOCK_SIZE * BLOCK_SIZE]
        )
        write_blocks(full_blocks)
    write_blocks(np.pad(pending_ids, (0, -len(pending_ids) % BLOCK_SIZE), mode="edge"))

    block_offsets = np.cumsum(np.concatenate(block_lengths), dtype="<i8")
    documents = np.concatenate(entries)
    footer = struct.pack(
        FOOTER_FORMAT, len(block_offsets) - 1, len(documents), FORMAT_MAGIC
    )
    file.write(block_offsets.tobytes() + documents.tobytes() + footer)
    return documents["n_tokens"]


def _read_document_batches(
    token_file: TokenFile, file_start: int
) -> Iterator[pa.RecordBatch]:
    doc_offsets = np.concatenate([[0], np.cumsum(token_file.documents["n_tokens"])])
    for doc_slice in split_by_weight(token_file.documents["n_tokens"], CHUNK_SIZE):
        documents = token_file.documents[doc_slice]
        offsets = doc_offsets[doc_slice.start : doc_slice.stop + 1]
        buffers = [
            (4 * (offsets - offsets[0])).astype(np.int32),
            token_file.ids(offsets[0], offsets[-1]),
        ]
        ids = pa.Array.from_buffers(
            pa.binary(), len(documents), [None, *map(pa.py_buffer, buffers)]
        )
        doc_ids = pa.array(documents["doc_id"].copy(), mask=~documents["has_id"])
        yield pa.record_batch(
            {"doc_id": doc_ids, "start": file_start + offsets[:-1], "ids": ids}
        )
