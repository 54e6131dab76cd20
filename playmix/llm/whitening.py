"""Embedding whitening based on an exact covariance, so results do not depend on how rows are partitioned.

Vectors hold integers. Each dimension is shifted to start at 0 and decomposed into bit planes, and each plane is packed
across rows into 64-bit words. The dot product of two dimensions is then the popcount of the AND of each pair of their
planes, weighted by the planes' place values. Sums are centred using arbitrary-precision integers, so centring loses
no precision ahead of the eigendecomposition, however far the mean is from 0.
"""

import itertools
import math
from collections.abc import Iterator
from decimal import Decimal
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    col,
    covar_pop,
    desc,
    floor,
    lit,
    posexplode,
    size,
    transform,
    when,
)

from playmix.llm.tasks import split_by_weight, sum_counts

# Exclusive bound on absolute values, so that the difference of any two fits in 64 bits.
QUANTIZED_VALUE_LIMIT = 2**62
# The driver holds a dimensions x dimensions matrix in memory.
MAX_DIMENSIONS = 4096
# Sums are stored as limbs spanning this many bit positions, which avoids int64 overflow for up to 10 ** 14 rows.
LIMB_BITS = 8
WORDS_PER_BATCH = 1 << 17
DEVIATION_DIGITS = 38


class Whitening(NamedTuple):
    """A fitted model: the vectors' ``count`` and ``sums``, and their covariance's ``trace`` and leading eigenpairs.

    ``variances`` is in descending order. ``components`` has a unit column for each, with its largest entry positive.
    """

    count: int
    sums: list[int]
    trace: float
    variances: np.ndarray
    components: np.ndarray

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component, or 0 if the total variance is 0."""
        return (self.variances / (self.trace or 1)).tolist()

    def apply(self, vectors: DataFrame) -> DataFrame:
        """Return ``vec_id``, ``whitened`` and ``deviation`` for each valid ``vector`` of the fitted length.

        Zero-variance components map to 0. The deviation is the exact squared distance from the mean, multiplied by
        ``count`` squared, or null if that exceeds 38 digits.
        """
        schema = f"vec_id BIGINT, whitened ARRAY<DOUBLE>, deviation DECIMAL({DEVIATION_DIGITS}, 0)"
        valid_df = _filter_valid_vectors(vectors).filter(
            size("vector") == len(self.sums)
        )
        return valid_df.mapInArrow(partial(_whiten, self), schema)


def quantize(embedding: Column, scale: float, offset: int = 0) -> Column:
    """Map each element to ``floor(x * scale) + offset``, or null if that is non-finite or reaches +/-2 ** 62."""

    def quantize_element(element: Column) -> Column:
        scaled = element.cast("double") * scale
        return when(
            F.abs(scaled + offset) < float(QUANTIZED_VALUE_LIMIT),
            floor(scaled) + offset,
        )

    return transform(embedding, quantize_element)


def fit_whitening(vectors: DataFrame, num_components: int) -> Whitening:
    """Fit up to ``num_components`` components on the integer ``vector`` column of a materialized table.

    Vectors that are null, empty, contain a null or differ from the most common length are excluded. Ties between
    lengths go to the longer one. Rows are not deduplicated. Without valid vectors, the model has no components.
    """
    length_counts = (
        _filter_valid_vectors(vectors).groupBy(size("vector").alias("length")).count()
    )
    dimensions, _ = length_counts.orderBy(desc("count"), desc("length")).first() or (
        0,
        0,
    )
    if not dimensions:
        return Whitening(0, [], 0.0, np.zeros(0), np.zeros((0, 0)))
    if dimensions > MAX_DIMENSIONS:
        raise ValueError(
            f"Vectors can have {MAX_DIMENSIONS} dimensions, but most of these have {dimensions}."
        )
    valid_df = (
        _filter_valid_vectors(vectors)
        .filter(size("vector") == dimensions)
        .select("vector")
    )
    ranges = sorted(
        valid_df.select(posexplode("vector"))
        .groupBy("pos")
        .agg(F.min("col"), F.max("col"))
        .collect()
    )
    lows = [low for _, low, _ in ranges]
    planes = max(1, *((high - low).bit_length() for _, low, high in ranges))

    # Appending a constant dimension of 1 lets the same cross products yield the sums and the count.
    upper = np.triu_indices(dimensions + 1)
    num_limbs = math.ceil((2 * planes - 1) / LIMB_BITS)
    limbs = sum_counts(
        valid_df,
        partial(_compute_scatter_matrix, np.array(lows), planes),
        num_limbs * len(upper[0]),
    ).reshape(num_limbs, -1)
    scatter = np.zeros((dimensions + 1, dimensions + 1), object)
    scatter[upper] = scatter.T[upper] = sum(
        limb.astype(object) << LIMB_BITS * i for i, limb in enumerate(limbs)
    )
    products = scatter[:-1, :-1]
    sums = scatter[-1, :-1]
    count = scatter[-1, -1]
    covariance = ((count * products - np.outer(sums, sums)) / count**2).astype(float)

    variances, eigenvectors = (
        array[..., ::-1][..., :num_components] for array in np.linalg.eigh(covariance)
    )
    variances = np.where(
        variances > variances[0] * dimensions * np.finfo(float).eps, variances, 0
    )
    signs = np.sign(
        eigenvectors[np.abs(eigenvectors).argmax(axis=0), np.arange(len(variances))]
    )
    unshifted_sums = [total + count * low for total, low in zip(sums, lows)]
    return Whitening(
        count,
        unshifted_sums,
        float(covariance.trace()),
        variances,
        eigenvectors * signs,
    )


def identity_error(whitened_df: DataFrame, num_components: int) -> float:
    """Return the maximum absolute difference between the ``whitened`` column's covariance and the identity matrix."""
    pos, vector = col("pos"), col("whitened")
    errors = (
        covar_pop("col", vector[i]) - (pos == i).cast("int")
        for i in range(num_components)
    )
    by_component = whitened_df.select("whitened", posexplode("whitened")).groupBy("pos")
    max_errors = by_component.agg(
        array_max(F.array(lit(0.0), *map(F.abs, errors))).alias("gap")
    )
    return max_errors.agg(F.max("gap")).first()[0] or 0.0


def bit_planes(values: np.ndarray, planes: int) -> np.ndarray:
    """Pack non-negative integers indexed by (row, dimension) into 64-bit words by (plane, dimension, 64-row block)."""
    padded = np.pad(values, ((0, -len(values) % 64), (0, 0))).T.copy()
    return np.stack(
        [
            np.packbits(padded >> plane & 1 == 1, axis=1).view(np.uint64)
            for plane in range(planes)
        ]
    )


def cross_products(packed: np.ndarray) -> np.ndarray:
    """Compute pairwise dot products of dimensions from their ``bit_planes``, as limbs spaced ``LIMB_BITS`` apart."""
    planes, dimensions, num_words = packed.shape
    limbs = np.zeros(
        (math.ceil((2 * planes - 1) / LIMB_BITS), dimensions, dimensions), np.int64
    )
    chunks = split_by_weight(
        np.full(dimensions, dimensions * num_words), WORDS_PER_BATCH
    )
    for low, high in itertools.combinations_with_replacement(range(planes), 2):
        popcounts = (
            np.bitwise_count(packed[low, chunk, None] & packed[high])
            for chunk in chunks
        )
        products = np.vstack(
            [word_counts.sum(axis=2, dtype=np.int64) for word_counts in popcounts]
        )
        limb, shift = divmod(low + high, LIMB_BITS)
        limbs[limb] += (products if low == high else products + products.T) << shift
    return limbs


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS ARRAY<BIGINT>) AS vector"
    )
    # For a value that cannot occur, array_contains returns null if and only if the array contains a null.
    return typed_df.filter(
        (size("vector") > 0) & ~array_contains("vector", QUANTIZED_VALUE_LIMIT)
    )


def _to_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["vector"].flatten().to_numpy().reshape(len(batch), -1)


def _compute_scatter_matrix(
    lows: np.ndarray, planes: int, batch: pa.RecordBatch
) -> np.ndarray:
    shifted = np.column_stack([_to_matrix(batch) - lows, np.ones(len(batch), np.int64)])
    return cross_products(bit_planes(shifted, planes))[
        :, *np.triu_indices(len(lows) + 1)
    ].ravel()


def _whiten(
    model: Whitening, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Split the mean into integer and fractional parts so that subtracting it loses no precision.
    int_mean, remainders = (
        np.array([divmod(total, model.count) for total in model.sums], np.int64)
        .reshape(-1, 2)
        .T
    )
    weights = model.components / np.sqrt(
        np.where(model.variances > 0, model.variances, np.inf)
    )
    for batch in batches:
        shifted = _to_matrix(batch) - int_mean
        whitened = (shifted - remainders / model.count) @ weights
        max_abs = max(int(np.abs(shifted).max()), 1)
        shifted = shifted.astype(
            object
            if max_abs * max(max_abs, model.count) * len(int_mean) >= 2**63
            else np.int64
        )
        squares, cross_terms = (
            (shifted * factor).sum(axis=1).astype(object)
            for factor in (shifted, remainders)
        )
        deviations = (
            model.count**2 * squares
            - 2 * model.count * cross_terms
            + sum(r**2 for r in remainders.tolist())
        )
        decimals = [
            Decimal(deviation) if deviation < 10**DEVIATION_DIGITS else None
            for deviation in deviations
        ]
        yield pa.record_batch(
            {
                "vec_id": batch["vec_id"],
                "whitened": pa.ListArray.from_arrays(
                    np.arange(len(batch) + 1) * weights.shape[1], whitened.ravel()
                ),
                "deviation": pa.array(decimals, pa.decimal128(DEVIATION_DIGITS, 0)),
            }
        )
