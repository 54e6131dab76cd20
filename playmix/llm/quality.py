"""A compression-based text quality classifier.

One Zstandard dictionary is trained on good texts and one on bad texts. A text's *margin* is the number of bytes that
the good dictionary saves over the bad one, per byte of text. Platt scaling converts the margin to a probability. Short
texts carry little signal, so the shorter a text, the more its score relies on a prior learned from short labelled texts.
"""

import itertools
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, exp, lit, xxhash64

from playmix.llm.corpus import encode_utf8
from playmix.operators.joins import union_all
from playmix.workspace import materialize

DICTIONARY_BYTES = 256 << 10
COMPRESSION_LEVEL = 3
# A long text acts as its own dictionary, which would shrink its margin. Chunking keeps all lengths comparable.
CHUNK_BYTES = 1024
# Length at which a text's own content and the short-text prior have equal weight.
PRIOR_BYTES = 256
CALIBRATION_FOLDS = 4
# Keeps the slope finite when the margins separate the labels perfectly.
L2_PENALTY = 0.1
# Minimum scales for standardizing margin and shortness, so that near-constant features don't get steep slopes.
MIN_FEATURE_SCALES = (0.001, 0.1)

FOLD_ASSIGNMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "fold": pa.int32(), "teaches": pa.bool_()}
)


class QualityModel(NamedTuple):
    """Two dictionaries of at most ``DICTIONARY_BYTES`` each, and a logistic regression on margin and shortness."""

    good: bytes
    bad: bytes
    margin_slope: float = 0.0
    shortness_slope: float = 0.0
    intercept: float = 0.0

    def margin(self, text: Column) -> Column:
        """Return the compression margin over the full, untruncated text, or 0 for a null or empty text."""
        dictionaries = self.good, self.bad

        @arrow_udf("DOUBLE")
        def compression_margin(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            good_compressor, bad_compressor = map(_build_compressor, dictionaries)
            for texts in batches:
                yield pa.array(
                    [
                        _compression_margin(
                            text.as_py(), good_compressor, bad_compressor
                        )
                        for text in texts
                    ],
                    pa.float64(),
                )

        return compression_margin(encode_utf8(text))

    def score(self, text: Column) -> Column:
        """Return the probability that a text is good. Identical texts score the same, and null is treated as empty."""
        log_odds = (
            self.margin(text) * self.margin_slope
            + _prior_weight(text) * self.shortness_slope
            + self.intercept
        )
        return 1 / (1 + exp(-log_odds))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 10_000,
    sample_bytes: int = 8 << 20,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on a seeded sample of the labelled documents. Training is deterministic for the same rows.

    A dictionary overfits its training texts, so the score is calibrated on out-of-fold margins. Labels other than 0
    and 1, conflicting labels, and labels with no matching document are ignored. Duplicate rows count once. If either
    class is missing, every text gets the smoothed fraction of good labels, which is 0.5 if there are no labels.

    Args:
        docs: Documents with ``doc_id`` and ``text``.
        labels: Labels with ``doc_id`` and ``quality``, 1 for good and 0 for bad.
        sample_rows: Maximum number of labelled documents to train on.
        sample_bytes: Maximum bytes of text collected per class to train its dictionary.
        seed: Random seed for sampling.
    """
    sample_order = [xxhash64("doc_id", lit(seed)).alias("draw"), col("doc_id")]
    mean_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
    )
    valid_labels = mean_labels.filter("quality IN (0, 1)").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_docs = docs.select("doc_id", "text").join(
        broadcast(valid_labels.orderBy(*sample_order).limit(sample_rows)), "doc_id"
    )
    sample = materialize(
        sampled_docs.groupBy("doc_id", "quality").agg(F.max("text").alias("text")),
        "labelled-sample",
    )

    doc_lengths = sample.select(
        *sample_order, "quality", F.length(encode_utf8(col("text")))
    ).collect()
    fold_assignments = docs.sparkSession.createDataFrame(
        _assign_stratified_folds(sorted(doc_lengths), sample_bytes)
    )
    sample = sample.join(broadcast(fold_assignments), "doc_id")
    training_rows = sorted(
        sample.filter("teaches")
        .select(*sample_order, "fold", "quality", encode_utf8(col("text")))
        .collect()
    )

    def train_dictionaries(held_out_fold: int | None) -> QualityModel:
        examples = [
            (quality, text)
            for *_, fold, quality, text in training_rows
            if fold != held_out_fold
        ]
        texts_by_class = (
            [text for quality, text in examples if quality == label] for label in (1, 0)
        )
        return QualityModel(*map(_train_dictionary, texts_by_class))

    def compute_out_of_fold_features(fold: int) -> DataFrame:
        features = train_dictionaries(fold).margin(col("text")).alias(
            "margin"
        ), _prior_weight(col("text"))
        return sample.filter(col("fold") == fold).select(*features, "quality")

    calibration_data = np.array(
        sorted(
            union_all(
                map(compute_out_of_fold_features, range(CALIBRATION_FOLDS))
            ).collect()
        ),
        float,
    ).reshape(-1, 3)
    return QualityModel(
        *train_dictionaries(None)[:2],
        *_calibrate(calibration_data[:, :2], calibration_data[:, 2]),
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the rows of ``docs`` whose ``text`` scores at least ``threshold``, unchanged and without a shuffle."""
    return docs.filter(model.score(col("text")) >= threshold)


def _assign_stratified_folds(doc_lengths: list[tuple], sample_bytes: int) -> pa.Table:
    """Assign documents to folds round-robin within each class.

    ``teaches`` marks a text for dictionary training if it fits in its class's remaining ``sample_bytes`` budget.
    """
    assignments = []
    class_counts = Counter()
    class_bytes = Counter()
    for _, doc_id, quality, length in doc_lengths:
        fits_budget = class_bytes[quality] + length <= sample_bytes
        assignments.append(
            {
                "doc_id": doc_id,
                "fold": class_counts[quality] % CALIBRATION_FOLDS,
                "teaches": fits_budget,
            }
        )
        class_counts[quality] += 1
        class_bytes[quality] += length * fits_budget
    return pa.Table.from_pylist(assignments, FOLD_ASSIGNMENT_SCHEMA)


def _split_into_chunks(text: bytes) -> list[bytes]:
    num_chunks = -(-len(text) // CHUNK_BYTES)
    return [
        text[index * len(text) // num_chunks : (index + 1) * len(text) // num_chunks]
        for index in range(num_chunks)
    ]


def _train_dictionary(texts: list[bytes]) -> bytes:
    chunks = list(itertools.chain.from_iterable(map(_split_into_chunks, texts)))
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, chunks, k=200, d=8, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few chunks, so fall back to using them as a raw content dictionary.
        return b"".join(chunks)[-DICTIONARY_BYTES:]


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(
        COMPRESSION_LEVEL, zstd_dict, write_content_size=False, write_dict_id=False
    )


def _compression_margin(
    text: bytes,
    good_compressor: zstandard.ZstdCompressor,
    bad_compressor: zstandard.ZstdCompressor,
) -> float:
    bytes_saved = sum(
        len(bad_compressor.compress(chunk)) - len(good_compressor.compress(chunk))
        for chunk in _split_into_chunks(text)
    )
    return bytes_saved / (len(text) + PRIOR_BYTES)


def _prior_weight(text: Column) -> Column:
    """Return the prior's weight (the shortness feature): 1 for an empty text, approaching 0 as length grows."""
    return PRIOR_BYTES / (F.length(encode_utf8(text)).cast("bigint") + PRIOR_BYTES)


def _calibrate(features: np.ndarray, labels: np.ndarray) -> list[float]:
    """Fit a logistic regression of ``labels`` on ``features`` and return the slopes followed by the intercept."""
    prior = np.append(
        np.zeros(features.shape[1]),
        np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)),
    )
    if len(set(labels)) < 2:
        return prior.tolist()
    center = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), MIN_FEATURE_SCALES)
    design_matrix = np.column_stack([(features - center) / scale, np.ones(len(labels))])
    weights = prior.copy()
    for _ in range(100):
        probs = (1 + np.tanh(design_matrix @ weights / 2)) / 2
        gradient = design_matrix.T @ (probs - labels) + L2_PENALTY * (weights - prior)
        hessian = (
            design_matrix.T * probs * (1 - probs)
        ) @ design_matrix + L2_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        # Newton's method can overshoot far from the optimum, so clip the step norm to 1.
        weights -= step / max(1, np.linalg.norm(step))
    slopes = weights[:-1] / scale
    return [*slopes.tolist(), float(weights[-1] - slopes @ center)]
