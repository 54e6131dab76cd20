"""Near-duplicate detection with SimHash (Charikar, 2002), which groups texts whose fingerprints differ in a few bits."""

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from playmix.llm.corpus import select_encoded_texts, exclude_documents
from playmix.llm.pigeonhole import link_fingerprints
from playmix.operators.components import connected_components
from playmix.operators.joins import join_null_safe, with_group_totals
from playmix.workspace import materialize

HASH_SEED = 42
SHINGLES_PER_BATCH = 50_000


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the text's fingerprint as a signed integer: the bits set in more than half of its XXH64 shingle hashes.

    Words are split on ASCII whitespace, only A to Z are lowercased, and repeated shingles count every time. A text with
    fewer than ``shingle_words`` words is a single shingle. A text without words hashes to 0.
    """
    words = text.lower().split()
    shifted = (
        itertools.islice(words, offset, None)
        for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), itertools.repeat(HASH_SEED)
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for batch in itertools.batched(hashes, SHINGLES_PER_BATCH):
        bit_counts += (
            np.unpackbits(np.frombuffer(b"".join(batch), np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def group_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. They are deduplicated before the
    search, so any number of identical, null or empty texts costs the same as one. Duplicate rows are preserved. A row
    with a null id is grouped like any other, but cannot supply the ``component_id``.
    """

    @arrow_udf("BIGINT")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    fingerprints = materialize(
        select_encoded_texts(docs).select(
            "doc_id", compute_fingerprints("text").alias("fingerprint")
        ),
        "fingerprints",
    )
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
        "distinct-prints",
    )
    nodes = distinct_fingerprints.withColumnRenamed("fingerprint", "node")
    components = materialize(
        connected_components(
            nodes, link_fingerprints(distinct_fingerprints, max_distance)
        ),
        "components",
    )
    labeled_nodes = with_group_totals(
        components, ["component"], component_id=F.min("first_id")
    )
    return join_null_safe(
        fingerprints,
        labeled_nodes.selectExpr("node AS fingerprint", "component_id"),
        ["fingerprint"],
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Keep the rows with the smallest id in each near-duplicate group. Rows with a null id are also kept."""
    return exclude_documents(
        docs,
        group_near_duplicates(docs, shingle_words, max_distance).filter(
            "doc_id <> component_id"
        ),
    )
