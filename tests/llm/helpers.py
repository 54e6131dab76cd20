"""Builders for small corpus tables and naive reference implementations of the operators. All texts are synthetic."""

import os
import re
import string
import struct
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from playmix.llm.corpus import TABLE_SCHEMAS

LONG_TEXT = " ".join(
    f"w{number * number % 50021}." if number % 9 == 0 else f"v{number}"
    for number in range(60_000)
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "two words",
    "?!... ---",
    "\0nul\x1cand\x85no\xa0break\u2003spaces",
    "ÉTÉ İstanbul ΟΔΟΣ Kelvin e\u0301 \u0301x 😀 中文。",
    "<|endoftext|> it's 42",
    LONG_TEXT,
]


def table(name: str, rows: list[tuple]) -> pa.Table:
    """Create an Arrow table with a corpus table's schema. Omitted trailing columns are null."""
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def frame(
    spark: SparkSession, name: str, rows: list[tuple], *extra_columns: str
) -> DataFrame:
    """Create a multi-partition corpus DataFrame, adding ``extra_columns`` to test for column name collisions."""
    df = spark.createDataFrame(
        table(name, rows), StructType.fromDDL(TABLE_SCHEMAS[name])
    ).repartition(3)
    return df.withColumns(dict.fromkeys(extra_columns, lit("mine")))


def write_corpus(folder: Path, **tables: list[tuple]) -> str:
    """Write all corpus tables to ``folder`` as Parquet and return its path. Unspecified tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(table(name, tables.get(name, [])), folder / f"{name}.parquet")
    return str(folder)


def read_rows(data_dir: str, name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def words(text: str | None) -> list[str]:
    return re.findall("[^ \t\n\x0b\x0c\r]+", lower(text))


def terms(text: str | None) -> list[str]:
    return re.findall("[0-9a-z\x80-\U0010ffff]+", lower(text))


def fingerprint(text: str | None) -> int:
    tokens = words(text)
    shingles = (
        [
            " ".join(tokens[start : start + 3])
            for start in range(max(len(tokens) - 2, 1))
        ]
        if tokens
        else []
    )
    hashes = [
        f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def components(fingerprints: dict[int, int], max_distance: int) -> dict[int, int]:
    """Map each id to the smallest id in its connected component, using pairwise Hamming distances."""
    component_ids = {}
    for root_id in sorted(fingerprints):
        queue = [] if root_id in component_ids else [root_id]
        for current in queue:
            unvisited = fingerprints.keys() - component_ids.keys()
            neighbors = [
                other
                for other in unvisited
                if (fingerprints[other] ^ fingerprints[current]).bit_count()
                <= max_distance
            ]
            component_ids |= dict.fromkeys(neighbors, root_id)
            queue += neighbors
    return component_ids


def is_contaminated(text: str | None, items: list[str]) -> bool:
    tokens = terms(text)
    benchmark_ngrams = _ngrams_by_length(tuple(items))
    matched_positions = {
        position
        for length, ngrams in benchmark_ngrams.items()
        for start in range(len(tokens) - length + 1)
        if tuple(tokens[start : start + length]) in ngrams
        for position in range(start, start + length)
    }
    return bool(matched_positions) and 20 * len(matched_positions) >= len(tokens)


@cache
def _ngrams_by_length(items: tuple[str, ...]) -> dict[int, set]:
    ngrams = defaultdict(set)
    for tokens in filter(None, map(terms, items)):
        ngrams[min(len(tokens), 13)] |= {
            tuple(tokens[start : start + 13])
            for start in range(max(len(tokens) - 12, 1))
        }
    return ngrams


def mix_targets(docs: list[tuple]) -> dict[str | None, Fraction]:
    """Compute each source's target word count in exact arithmetic, with weights 5, 2 and 1 and a three-epoch cap."""
    sizes = Counter()
    for _, text, _, source, *_ in docs:
        sizes[source] += len(words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    targets = {}
    while True:
        remaining_budget = Fraction(sizes.total() - sum(targets.values()))
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source in shares if shares[source] > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = Fraction(3 * sizes[source])
            del weights[source]


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_token_index(docs: list[tuple], by_id: bool = True) -> list[tuple]:
    """Return each document's id, token offset, token count and checksum, tokenizing its text without chunking."""
    tokenizer = Tokenizer.from_file(tokenizer_file())
    entries = []
    offset = 0
    ordered_docs = (
        sorted(docs, key=lambda row: (row[0] is not None, row[0], row[1] or ""))
        if by_id
        else docs
    )
    for doc_id, text, *_ in ordered_docs:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        entries.append(
            (
                doc_id,
                offset,
                len(token_ids),
                zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids)),
            )
        )
        offset += len(token_ids)
    return entries
