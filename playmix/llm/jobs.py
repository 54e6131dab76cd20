"""Corpus jobs that apply each operator to a full table in an input directory, using the production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, lower, lpad, posexplode

from playmix.llm.corpus import read_corpus
from playmix.llm.decontamination import ContaminationRule, measure_contamination
from playmix.llm.hamming_search import find_nearest_neighbors, binarize_embedding
from playmix.llm.license_templates import FAMILY_TEMPLATES, TEMPLATES
from playmix.llm.licenses import scan_licenses
from playmix.llm.minhash import cluster_similar_documents
from playmix.llm.mixing import (
    count_copies,
    allocate_word_budget,
    measure_documents,
    plan_repetitions,
    assign_weights_round_robin,
)
from playmix.llm.phrase_index import PhraseIndex
from playmix.llm.quality import QualityModel, train_quality_model
from playmix.llm.ranked_search import RankedIndex, BM25Params
from playmix.llm.sentence_dedup import SpanRule, remove_repeated_spans
from playmix.llm.simhash import group_near_duplicates
from playmix.llm.similarity_sketch import SimilarityConfig
from playmix.llm.token_files import read_token_files, write_token_files
from playmix.llm.tokenizing import load_encoder
from playmix.llm.url_filter import ALLOW, BLOCK, Rule, apply_url_rules
from playmix.llm.warc import (
    quarantine_gaps,
    scan_archives,
    with_originals,
    write_archives,
)
from playmix.llm.whitening import fit_whitening, identity_error, quantize
from playmix.workspace import materialize, new_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
MIX_SEED = 0

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)

QUALITY_THRESHOLD = 0.7
FOLDS, HELD_OUT_FOLD = 4, 2

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
SHUFFLE_SEED = 0

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3

CONTAMINATION_RULE = ContaminationRule(window_words=13, percent=5)

SIMILARITY_CONFIG = SimilarityConfig(shingle_words=2, percent=80)

BM25_PARAMS = BM25Params(k1_tenths=8, b_percent=90)

EMBEDDING_SCALE, EMBEDDING_OFFSET = 1024, 100_000


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the fold held out to evaluate the classifier."""
    return crc32(col("doc_id").cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD


def fit_quality_classifier(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the quality classifier on the labels that are not held out."""
    return train_quality_model(docs, labels.filter(~is_held_out()))


def build_sampling_plan(doc_sizes: DataFrame) -> DataFrame:
    """Build the sampling plan for a corpus-sized mix, assigning weights to sources round-robin."""
    targets = allocate_word_budget(
        doc_sizes, assign_weights_round_robin(doc_sizes, SOURCE_WEIGHTS), MAX_EPOCHS
    )
    return plan_repetitions(doc_sizes, targets, MIX_SEED)


def export_tokens(
    docs: DataFrame,
    folder: str | None = None,
    tokenizer_dir: str | None = None,
    seed: int | None = None,
) -> DataFrame:
    """Write ``docs`` as token files in ``folder``, then read them back and return per-document metadata.

    Documents are ordered by id, or shuffled if ``seed`` is given. The tokenizer is loaded from ``tokenizer_dir``,
    which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    spark = docs.sparkSession
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"Pass the folder that holds {TOKENIZER_FILE}, or set TOKENIZER_DIR to it."
        )
    encode = load_encoder(spark, f"{tokenizer_dir}/{TOKENIZER_FILE}", by_word=True)
    folder = folder or new_scratch_path(spark, "tokens")
    write_token_files(docs, folder, encode, EOS_TOKEN_ID, seed=seed)
    return read_token_files(spark, folder).selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive every page as a WARC record and return the records that the salvage reader recovers.

    Newly written files should be intact, so a gap or a missing record raises ``OSError``.
    """
    output_dir = output_dir or new_scratch_path(spark, "archived")
    files = write_archives(read_corpus(spark, data_dir, "pages"), f"{output_dir}/warc")
    entries = scan_archives(spark, f"{output_dir}/warc", payloads=False)
    recovered = quarantine_gaps(entries.drop("payload", "fields"), output_dir)
    n_missing = (
        files.agg(F.sum("records")).first()[0] or 0
    ) - recovered.records.count()
    if n_missing or not recovered.quarantine.isEmpty():
        raise OSError(
            f"The new archives are damaged and lack {n_missing} records; see {output_dir}/quarantine."
        )
    return with_originals(recovered.records, "page_id", "payload_bytes").selectExpr(
        "page_id",
        "IF(record_type = 'revisit', original.payload_bytes, payload_bytes) AS payload_bytes",
        "payload_digest",
        "record_type",
        "original.page_id AS refers_to",
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-document copy and word counts that bring each source to its target weight."""
    doc_sizes = measure_documents(read_corpus(spark, data_dir, "documents"))
    return count_copies(doc_sizes, build_sampling_plan(doc_sizes))


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest rule matching its URL. Pages with no matching rule are allowed."""
    verdicts = apply_url_rules(
        read_corpus(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    )
    return verdicts.drop("url")


def search_embeddings(
    spark: SparkSession, data_dir: str, k: int = 10, query_step: int = 20
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each embedding whose id is a multiple of ``query_step``.

    All embeddings are searched, using the Hamming distance between their sign bits.
    """
    embeddings = read_corpus(spark, data_dir, "embeddings")
    codes = embeddings.select(
        col("vec_id").alias("id"), binarize_embedding(col("embedding")).alias("code")
    )
    return find_nearest_neighbors(codes, codes.filter(col("id") % query_step == 0), k)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, and flag those that meet the threshold."""
    docs = read_corpus(spark, data_dir, "documents")
    model = fit_quality_classifier(docs, read_corpus(spark, data_dir, "labels"))
    scored = docs.select(
        "doc_id",
        is_held_out().alias("held_out"),
        model.score(col("text")).alias("score"),
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def tokenize_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token files, then read back each document's offset, token count and checksum."""
    tokens_dir = f"{output_dir}/tokens" if output_dir else None
    return export_tokens(
        read_corpus(spark, data_dir, "documents"), tokens_dir, tokenizer_dir
    )


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its near-duplicate cluster."""
    clusters = group_near_duplicates(
        read_corpus(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def remove_repeated_passages(
    spark: SparkSession, data_dir: str, rule: tuple[int, int, int] = SpanRule()
) -> DataFrame:
    """Remove passages that occur earlier in the corpus from each document, and report what was removed.

    ``rule`` holds a passage's minimum sentence count, its minimum word count, and a word count that qualifies it
    regardless of the number of sentences.
    """
    return remove_repeated_spans(
        read_corpus(spark, data_dir, "documents"), SpanRule(*rule)
    )


def find_contamination(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index all documents and report which benchmark items each one overlaps, and by how many words."""
    docs, benchmark = (
        read_corpus(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    index = PhraseIndex.build(
        docs, output_dir or new_scratch_path(spark, "phrase-index")
    )
    return measure_contamination(index, benchmark, CONTAMINATION_RULE).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(array_sort(CAST(items AS ARRAY<STRING>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences that each document names or quotes. The base columns count only the four family names."""

    def labels_sql(spans_col: str) -> str:
        return f"array_join(array_sort(array_distinct({spans_col}.label)), ',')"

    scanned = scan_licenses(read_corpus(spark, data_dir, "documents"), TEMPLATES)
    family_ids = [TEMPLATES.index(family) for family in FAMILY_TEMPLATES]
    return scanned.withColumn(
        "base", F.filter("spans", lambda span: span.template.isin(family_ids))
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        f"{labels_sql('base')} AS base_labels",
        f"{labels_sql('spans')} AS labels",
        "coalesce(array_max(spans.similarity), 0D) AS score",
    )


def find_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by word-bigram similarity and flag the representative to keep from each cluster."""
    clusters = cluster_similar_documents(
        read_corpus(spark, data_dir, "documents"), SIMILARITY_CONFIG
    )
    return clusters.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def rank_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Index all documents and return the top ``k`` for each benchmark item by BM25 score."""
    docs, benchmark = (
        read_corpus(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    index = RankedIndex.build(
        docs, output_dir or new_scratch_path(spark, "ranked-index")
    )
    ranked = index.search(
        benchmark.withColumnRenamed("item_id", "query_id"), k, BM25_PARAMS
    )
    return ranked.withColumnRenamed("query_id", "item_id")


def whiten_embeddings(
    spark: SparkSession, data_dir: str, components: int = 8
) -> DataFrame:
    """Project each valid embedding onto the leading principal components, scaled to unit variance.

    ``deviation`` grows quadratically with the row count and is null once it overflows 64 bits. The decimal
    ``exact_deviation`` is wide enough for any table.
    """
    vector = quantize(col("embedding"), EMBEDDING_SCALE, EMBEDDING_OFFSET).alias(
        "vector"
    )
    vectors = materialize(
        read_corpus(spark, data_dir, "embeddings").select("vec_id", vector), "vectors"
    )
    model = fit_whitening(vectors, components)
    whitened = materialize(model.apply(vectors), "whitened")
    return whitened.select("vec_id", "deviation", posexplode("whitened")).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        lit(model.count).cast("bigint").alias("n"),
        col("deviation").try_cast("bigint").alias("deviation"),
        col("col").alias("whitened"),
        lit(model.explained).cast("array<double>")[col("pos")].alias("explained"),
        lit(identity_error(whitened, len(model.variances))).alias("identity_error"),
        col("deviation").alias("exact_deviation"),
    )
