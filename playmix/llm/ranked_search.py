"""Exact BM25 ranking over a persisted inverted index, using integer scores so that ties never depend on rounding.

The index is partitioned by document. A *segment* covers a bounded amount of text and has one posting list per term, so
building it needs no shuffle and even the most frequent term causes no skew. Only raw counts are stored: impacts depend
on corpus statistics and the scoring parameters, and are computed at search time.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_last,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    floor,
    ln,
    monotonically_increasing_id,
    row_number,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from playmix.llm.corpus import select_encoded_texts, extract_terms
from playmix.llm.query_blocks import map_index_segments
from playmix.llm.range_maxima import (
    DOC_BITS,
    MAX_DOC_INDEX,
    SEGMENT_DOCS,
    ImpactLists,
    QueryBatch,
    find_top_k_documents,
)
from playmix.llm.tasks import split_by_weight, split_into_segments, build_sparse_batch
from playmix.llm.words import TERM_BYTES, split_words
from playmix.operators.joins import join_null_safe
from playmix.sources.files import literal
from playmix.sources.tables import empty_dataframe
from playmix.workspace import materialize

SEGMENT_BYTES = 8 << 20
# The number of query terms a task reads per block, and the number it searches for in one vectorized batch.
TERMS_PER_BLOCK = 200_000
TERMS_AT_ONCE = 2048
# One in every PILOT_STEP segments is searched first. Their scores set thresholds that prune most of the remaining work.
PILOT_STEP = 8

# "postings" rows hold a term's document indices as 16-bit integers and its term frequencies as 32-bit integers, both
# little-endian. Each segment has one "documents" row, which maps those indices to document ids and lengths.
INDEX_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "n_docs": pa.int64(),
        "term": pa.string(),
        "docs": pa.binary(),
        "counts": pa.binary(),
        "n_terms": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "kind": pa.string(),
    }
)
HIT_SCHEMA = "number BIGINT, doc_id BIGINT, score BIGINT"


class BM25Params(NamedTuple):
    """Fixed-point BM25 parameters: k1 in tenths, b in hundredths. Weights are in thousandths, impacts in millionths."""

    k1_tenths: int = 12
    b_percent: int = 75

    def weight(self, n_docs: int, holders: Column) -> Column:
        """Return the IDF weight of a term that occurs in ``holders`` of the ``n_docs`` documents."""
        return floor(1000 * ln((2.0 * n_docs + 2) / (2 * holders + 1)))

    def norms(self, lengths: list[int], n_docs: int, n_terms: int) -> np.ndarray:
        """Return each document's length normalization factor, which is 100 for a document of average length."""
        return np.array(
            [
                100 - self.b_percent + self.b_percent * length * n_docs // n_terms
                for length in lengths
            ]
        )

    def impacts(self, counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return the score contribution per unit of weight for the given term frequencies and length norms."""
        return 10**9 * counts // (1000 * counts + self.k1_tenths * norms)


class RankedIndex(NamedTuple):
    """A persisted inverted index. Build it once, then search it with any queries and scoring parameters."""

    postings: DataFrame
    documents: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, folder: str, segment_bytes: int = SEGMENT_BYTES
    ) -> "RankedIndex":
        """Index every term of every ``text``, regardless of length, by ``doc_id`` and write to ``folder/ranked``.

        Each row is a document, even if it is a duplicate or has a null id. Documents without terms, such as null or
        empty texts, never match and are excluded from the corpus statistics.
        """
        index_df = select_encoded_texts(docs).mapInArrow(
            partial(_index_texts, segment_bytes), from_arrow_schema(INDEX_SCHEMA)
        )
        writer = (
            index_df.write.partitionBy("kind")
            .mode("overwrite")
            .option("partitionOverwriteMode", "static")
        )
        writer.parquet(f"{folder}/ranked")
        return cls.open(docs.sparkSession, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "RankedIndex":
        """Load the index previously built in ``folder``."""
        index_df = spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(
            literal(f"{folder}/ranked")
        )
        postings = index_df.where("kind = 'postings'").select(
            "segment", "term", "n_docs", "docs", "counts"
        )
        documents = index_df.where("kind = 'documents'").select(
            "segment", "n_docs", "n_terms", "doc_ids", "lengths"
        )
        return cls(postings, documents)

    def search(
        self, queries: DataFrame, k: int, scoring: BM25Params = BM25Params()
    ) -> DataFrame:
        """Return the top ``k`` hits for each query's ``text`` as ``query_id``, ``rank``, ``doc_id`` and ``score``.

        Query terms are deduplicated, and rows that share an id, including null, form one query. Only positive scores
        are returned, so a query with no indexed terms yields no rows. Ties are broken by ascending id, nulls last.
        """
        is_pilot = xxhash64("segment") % PILOT_STEP == 0
        totals = self.documents.agg(
            F.sum("n_docs"), F.sum("n_terms"), count_if(is_pilot), count_if(~is_pilot)
        )
        n_docs, n_terms, *segment_counts = (total or 0 for total in totals.first())
        query_terms = queries.select(
            "query_id",
            explode(array_distinct(extract_terms(col("text")))).alias("term"),
        ).distinct()
        distinct_terms = materialize(
            query_terms.select("term").distinct(), "query-terms"
        )
        postings = materialize(
            self.postings.join(distinct_terms, "term", "left_semi"), "posting-lists"
        )
        weights = (
            postings.groupBy("term")
            .agg(scoring.weight(n_docs, F.sum("n_docs")).alias("weight"))
            .where("weight > 0")
        )
        terms_by_query = join_null_safe(query_terms, weights, ["term"]).groupBy(
            "query_id"
        )
        weighted_queries = terms_by_query.agg(
            collect_list(struct("term", "weight")).alias("terms")
        )
        weighted_queries = materialize(
            weighted_queries.withColumn("number", monotonically_increasing_id()),
            "queries",
        )
        n_blocks = (
            weighted_queries.agg(F.sum(size("terms"))).first()[0] or 0
        ) // TERMS_PER_BLOCK + 1

        search_func = partial(
            _search_segment, k=k, scoring=scoring, n_docs=n_docs, n_terms=n_terms
        )
        segments = postings.unionByName(self.documents, allowMissingColumns=True)
        rank = row_number().over(
            Window.partitionBy("number").orderBy(
                desc("score"), asc_nulls_last("doc_id")
            )
        )
        top_hits = empty_dataframe(queries.sparkSession, f"{HIT_SCHEMA}, rank INT")
        for in_phase, n_segments in zip((is_pilot, ~is_pilot), segment_counts):
            min_scores = top_hits.where(col("rank") == k).selectExpr(
                "number", "score AS floor"
            )
            phase_queries = weighted_queries.join(
                min_scores, "number", "left"
            ).selectExpr("number", "terms", "coalesce(floor, 1) AS floor")
            hits = top_hits.drop("rank").union(
                map_index_segments(
                    segments.where(in_phase),
                    n_segments,
                    phase_queries,
                    n_blocks,
                    search_func,
                    HIT_SCHEMA,
                )
            )
            top_hits = materialize(
                hits.withColumn("rank", rank).where(col("rank") <= k), "best-documents"
            )
        return weighted_queries.join(top_hits, "number").select(
            "query_id", "rank", "doc_id", "score"
        )


def _index_texts(
    segment_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for segment, docs in split_into_segments(batches, segment_bytes, SEGMENT_DOCS):
        # Sort by id so that an interval's first document is also the one that wins a tie-break.
        docs = docs.sort_by("doc_id")
        words = split_words(docs["text"].to_pylist(), TERM_BYTES)
        totals = {
            "n_docs": [np.count_nonzero(words.lengths)],
            "n_terms": [len(words.numbers)],
        }
        doc_columns = {
            "doc_ids": [docs["doc_id"].to_pylist()],
            "lengths": [words.lengths],
        }
        yield build_sparse_batch(
            INDEX_SCHEMA,
            {"segment": segment, "kind": "documents"},
            totals | doc_columns,
        )

        pairs = np.sort(
            words.numbers << DOC_BITS | np.repeat(np.arange(len(docs)), words.lengths)
        )
        run_starts = np.flatnonzero(np.diff(pairs, prepend=-1))
        sizes = np.bincount(pairs[run_starts] >> DOC_BITS)
        counts = np.diff(run_starts, append=len(pairs))
        packed = {
            "docs": _pack(pairs[run_starts] & MAX_DOC_INDEX, "<u2", sizes),
            "counts": _pack(counts, "<u4", sizes),
        }
        posting_columns = {"n_docs": sizes, "term": words.vocabulary, **packed}
        yield build_sparse_batch(
            INDEX_SCHEMA, {"segment": segment, "kind": "postings"}, posting_columns
        )


def _pack(values: np.ndarray, kind: str, sizes: np.ndarray) -> pa.Array:
    offsets = np.append(0, np.cumsum(sizes)) * np.dtype(kind).itemsize
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(values.astype(kind)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def _unpack(packed: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), kind).astype(np.int64)


def _search_segment(
    segment: pa.Table,
    asked: pa.Table,
    k: int,
    scoring: BM25Params,
    n_docs: int,
    n_terms: int,
) -> pa.Table:
    postings, documents = (
        segment.filter(predicate)
        for predicate in (pc.field("term").is_valid(), pc.field("term").is_null())
    )
    norms = scoring.norms(documents["lengths"][0].as_py(), n_docs, n_terms)
    query_terms = asked["terms"].combine_chunks()
    min_scores = asked["floor"].to_numpy()
    posting_rows = (
        pc.index_in(
            query_terms.flatten().field("term"), postings["term"].combine_chunks()
        )
        .fill_null(-1)
        .to_numpy()
    )
    matched_terms = np.stack(
        [
            query_terms.value_parent_indices(),
            posting_rows,
            query_terms.flatten().field("weight"),
        ]
    )[:, posting_rows >= 0]
    sizes = np.bincount(matched_terms[0], minlength=len(asked))

    hits = [np.zeros((3, 0), np.int64)]
    for chunk in split_by_weight(sizes, TERMS_AT_ONCE):
        _, posting_rows, weights = matched_terms[
            :, slice(*np.searchsorted(matched_terms[0], [chunk.start, chunk.stop]))
        ]
        if len(posting_rows):
            unique_rows, list_indices = np.unique(posting_rows, return_inverse=True)
            chunk_postings = postings.take(unique_rows)
            docs = _unpack(chunk_postings["docs"], "<u2")
            counts = _unpack(chunk_postings["counts"], "<u4")
            impact_lists = ImpactLists(
                chunk_postings["n_docs"].to_numpy(),
                docs,
                scoring.impacts(counts, norms[docs]),
            )
            hits.append(
                find_top_k_documents(
                    impact_lists,
                    QueryBatch(sizes[chunk], list_indices, weights, min_scores[chunk]),
                    len(norms),
                    k,
                )
            )
            hits[-1][0] += chunk.start
    query_indices, doc_indices, scores = np.hstack(hits)
    doc_ids = documents["doc_ids"][0].values
    return pa.table(
        {
            "number": asked["number"].take(query_indices),
            "doc_id": doc_ids.take(doc_indices),
            "score": scores,
        }
    )
