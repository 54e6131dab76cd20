"""Compare bit-sliced products with direct matrix products, and whitening with a NumPy SVD of the centred vectors."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from playmix.llm import jobs
from playmix.llm.whitening import (
    LIMB_BITS,
    bit_planes,
    cross_products,
    fit_whitening,
    identity_error,
)
from tests.helpers import values
from tests.llm.helpers import read_rows, write_corpus

VECTORS_SCHEMA = "vec_id BIGINT, vector ARRAY<BIGINT>"


@pytest.mark.parametrize("rows, planes", [(1, 1), (64, 4), (65, 11), (300, 63)])
def test_weighted_popcounts_match_exact_products(rows, planes):
    matrix = np.random.default_rng(rows).integers(2**planes, size=(rows, 5))
    limbs = cross_products(bit_planes(matrix, planes))
    actual = sum(limb.astype(object) << LIMB_BITS * i for i, limb in enumerate(limbs))
    assert actual.tolist() == (matrix.astype(object).T @ matrix.astype(object)).tolist()


def test_whitening_matches_numpy_and_drops_invalid_embeddings(
    spark, small_dir, tmp_path
):
    valid = sorted(row[:2] for row in read_rows(small_dir, "embeddings"))
    invalid = [
        None,
        [],
        [1.0] * 63,
        *([value] + [0.0] * 63 for value in (None, math.nan, -math.inf, 1e30)),
    ]
    result = jobs.whiten_embeddings(
        spark, write_corpus(tmp_path, embeddings=valid + list(enumerate(invalid, 9000)))
    )
    result = result.toArrow().sort_by(
        [("vec_id", "ascending"), ("component", "ascending")]
    )
    columns = {
        name: np.array(result[name].to_pylist()).reshape(-1, 8)
        for name in result.column_names
    }

    x = (
        np.floor(1024 * np.array([vector for _, vector in valid])).astype(np.int64)
        + 100_000
    )
    centred = x - x.mean(axis=0)
    _, singular, axes = np.linalg.svd(centred, full_matrices=False)
    expected = centred @ axes[:8].T / (singular[:8] / math.sqrt(len(x)))
    assert columns["vec_id"][:, 0].tolist() == [vec_id for vec_id, _ in valid]
    assert (columns["component"] == np.arange(1, 9)).all() and (
        columns["n"] == len(x)
    ).all()
    assert (
        columns["deviation"].T == ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert columns["whitened"] * np.sign(
        columns["whitened"][0] * expected[0]
    ) == pytest.approx(expected, abs=1e-8)
    assert columns["explained"][0] == pytest.approx(
        singular[:8] ** 2 / (singular**2).sum(), rel=1e-10
    )
    assert 0 < columns["identity_error"].max() < 1e-12


def test_whitening_is_invariant_to_large_mean_and_partition_count(spark):
    samples = np.random.default_rng(0).integers(-(2**40), 2**40, (70, 3)).tolist()
    samples += samples[:5]
    results = []
    for offset, num_partitions in [(0, 1), (2**61, 5)]:
        rows = [
            (i or None, [value + offset for value in vector])
            for i, vector in enumerate(samples)
        ]
        df = spark.createDataFrame(rows, VECTORS_SCHEMA).withColumns(
            dict.fromkeys(["pos", "col"], lit("mine"))
        )
        model = fit_whitening(df.repartition(num_partitions), 8)
        results.append(
            (
                model.variances.tolist(),
                values(model.apply(df), "vec_id", "deviation", "whitened"),
            )
        )
    assert results[0] == results[1] and len(model.variances) == 3
    exact = np.array(samples, object)
    assert [row[1] for row in results[1][1]] == (
        (len(exact) * exact - exact.sum(axis=0)) ** 2
    ).sum(axis=1).tolist()


@pytest.mark.parametrize(
    "vectors, whitened, explained",
    [([[3, 4]], [[0, 0]], [0, 0]), ([[0, 0], [6, 8]], [[-1, 0], [1, 0]], [1, 0])],
    ids=["a point", "a line"],
)
def test_zero_variance_component_is_zeroed_and_reflected_in_identity_error(
    spark, vectors, whitened, explained
):
    df = spark.createDataFrame(list(enumerate(vectors)), VECTORS_SCHEMA)
    model = fit_whitening(df, 2)
    actual = [vector for _, vector in values(model.apply(df), "vec_id", "whitened")]
    assert np.array(actual) == pytest.approx(np.array(whitened))
    assert (
        model.explained == pytest.approx(explained)
        and identity_error(model.apply(df), 2) == 1
    )
