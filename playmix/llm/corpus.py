"""Corpus table schemas, plus the document and tokenization helpers shared by all operators."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_count,
    regexp_extract_all,
    struct,
    translate,
    xxhash64,
)

from playmix.llm.sidecars import join_annotations
from playmix.session import SKEW_JOIN_CONF, WIDE_ROW_CONF, set_conf_defaults
from playmix.sources.files import literal

TABLE_SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>",
}

# Words are delimited by ASCII whitespace. A term is a run of digits, lowercase letters and non-ASCII characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Composite key that distinguishes rows even when their ids are duplicated or null.
TEXT_KEY_COLUMNS = ["doc_id", "text_hash"]


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    set_conf_defaults(spark, SKEW_JOIN_CONF | WIDE_ROW_CONF)
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{literal(data_dir)}/{table_name}.parquet"
    )


def encode_utf8(text: Column) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def select_encoded_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and UTF-8 encoded ``text``, configuring the session to limit batches to a few megabytes."""
    set_conf_defaults(docs.sparkSession, SKEW_JOIN_CONF | WIDE_ROW_CONF)
    return docs.select(
        col("doc_id").cast("bigint"), encode_utf8(col("text")).alias("text")
    )


def text_key_exprs() -> dict[str, Column]:
    """Return the expressions that compute ``TEXT_KEY_COLUMNS`` for a documents table."""
    return {
        "doc_id": col("doc_id").cast("bigint"),
        "text_hash": xxhash64(encode_utf8(col("text").cast("string"))),
    }


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Return the result of ``select_encoded_texts`` with ``TEXT_KEY_COLUMNS`` added."""
    return select_encoded_texts(docs).withColumns(text_key_exprs())


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only. Unlike ``lower``, this is independent of locale and Unicode version."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def count_words(text: Column) -> Column:
    """Count the words in a text, returning 0 for null."""
    return regexp_count(coalesce(text, lit("")), lit(WORD_PATTERN)).cast("bigint")


def extract_terms(text: Column) -> Column:
    """Extract terms in order after applying ``lower_ascii``. Null text yields an empty array."""
    return regexp_extract_all(
        lower_ascii(coalesce(text, lit(""))), lit(TERM_PATTERN), 0
    )


def exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` with no match in ``excluded_keys``, without modifying or shuffling them.

    Rows are matched on whichever of ``TEXT_KEY_COLUMNS`` are present in ``excluded_keys``.
    """
    return (
        _flag_matching_documents(docs, excluded_keys)
        .filter("note IS NULL")
        .select("row.*")
    )


def only(docs: DataFrame, included_keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that match ``included_keys``; the complement of ``exclude_documents``."""
    return _flag_matching_documents(docs, included_keys).filter("note").select("row.*")


def _flag_matching_documents(docs: DataFrame, lookup: DataFrame) -> DataFrame:
    keys = {
        name: column.alias(name)
        for name, column in text_key_exprs().items()
        if name in lookup.columns
    }
    annotations = (
        lookup.select(*keys)
        .distinct()
        .select(struct(*keys).alias("key"), lit(True).alias("note"))
    )
    return join_annotations(docs, struct(*keys.values()), annotations)
