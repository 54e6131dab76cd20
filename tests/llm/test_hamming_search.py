"""Test multi-index hashing against brute-force nearest-neighbor search."""

import math
import random
from collections import Counter

from pyspark.sql.functions import col, lit

from playmix.llm import hamming_search, jobs
from playmix.llm.hamming_search import find_nearest_neighbors, binarize_embedding
from tests.helpers import collect_exchanges, values
from tests.llm.helpers import frame, read_rows, write_corpus

COLUMNS = ["query_id", "rank", "neighbor_id", "distance"]
CODES_SCHEMA = "id BIGINT, code ARRAY<BIGINT>"


def brute_force(codes: dict[int, int], queries: dict[int, int], k: int) -> list[tuple]:
    rows = []
    for query_id, query in sorted(queries.items()):
        nearest = sorted(
            ((query ^ code).bit_count(), code_id) for code_id, code in codes.items()
        )[:k]
        rows += [
            (query_id, rank, code_id, distance)
            for rank, (distance, code_id) in enumerate(nearest, 1)
        ]
    return rows


def test_embedding_search_matches_brute_force(spark, small_dir):
    embeddings = read_rows(small_dir, "embeddings")
    codes = {
        vec_id: int("".join("01"[x > 0] for x in vector), 2)
        for vec_id, vector, _ in embeddings
    }
    queries = {vec_id: code for vec_id, code in codes.items() if vec_id % 20 == 0}
    assert values(jobs.search_embeddings(spark, small_dir), *COLUMNS) == brute_force(
        codes, queries, 10
    )


def test_long_codes_with_many_duplicates_match_brute_force_across_cells_shards_and_batches(
    spark, monkeypatch
):
    limits = {
        "CODES_PER_CELL": 120,
        "CODES_PER_SHARD": 150,
        "QUERIES_PER_CALL": 20,
        "QUERIES_AT_ONCE": 7,
    }
    for name, value in limits.items():
        monkeypatch.setattr(hamming_search, name, value)
    rng = random.Random(2)
    center = rng.getrandbits(128)
    near_duplicates = [
        center ^ (1 << rng.randrange(128)) ^ (1 << rng.randrange(128))
        for _ in range(400)
    ]
    code_values = (
        [center] * 400 + near_duplicates + [rng.getrandbits(128) for _ in range(400)]
    )
    codes = dict(zip(rng.sample(range(5000), len(code_values)), code_values))
    queries = dict(list(codes.items())[::25]) | {-1: 0, -2: 2**128 - 1}

    def create_codes_df(codes_by_id: dict[int, int]):
        encoded = {key: code.to_bytes(16) for key, code in codes_by_id.items()}
        rows = [
            (key, [int.from_bytes(part, signed=True) for part in (b[:8], b[8:])])
            for key, b in encoded.items()
        ]
        return spark.createDataFrame(rows, CODES_SCHEMA)

    assert values(
        find_nearest_neighbors(create_codes_df(codes), create_codes_df(queries), 5),
        *COLUMNS,
    ) == brute_force(codes, queries, 5)


def test_search_handles_fewer_than_k_codes_nulls_duplicates_and_column_collisions(
    spark,
):
    rows = [(1, [0]), (1, [0]), (2, [-1]), (None, [1]), (3, None), (4, []), (5, [None])]
    codes = spark.createDataFrame(rows, CODES_SCHEMA).withColumns(
        dict.fromkeys(["distance", "place", "best"], lit("mine"))
    )
    neighbors = find_nearest_neighbors(codes, codes.filter("id IS DISTINCT FROM 2"), 10)
    assert values(neighbors, *COLUMNS) == [(1, 1, 1, 0), (1, 2, 2, 64)]
    assert find_nearest_neighbors(codes, codes.limit(0), 10).isEmpty()
    long_query_neighbors = find_nearest_neighbors(
        codes, spark.createDataFrame([(7, [0, 3])], CODES_SCHEMA), 1
    )
    assert values(long_query_neighbors, *COLUMNS) == [(7, 1, 1, 2)]


def test_vectors_of_different_lengths_are_compared_elementwise(spark, tmp_path):
    base = [1.0, -1.0] * 32
    vectors = {
        0: base,
        1: base[:63],
        2: base[:61],
        3: [*base, 1.0, 1.0],
        4: [-x for x in base[:63]],
    }
    neighbors = jobs.search_embeddings(
        spark, write_corpus(tmp_path, embeddings=list(vectors.items())), k=4
    )
    assert values(neighbors, "neighbor_id", "distance") == [
        (0, 0),
        (1, 0),
        (2, 1),
        (3, 2),
    ]


def test_search_shuffles_codes_once_then_only_query_batches(spark, monkeypatch):
    shuffled_rows = Counter()
    materialize = hamming_search.materialize

    def count_and_materialize(df, purpose):
        if purpose in ("shards", "best-codes"):
            shuffled_rows[purpose] += sum(
                exchange.rows
                for exchange in collect_exchanges(df)
                if not exchange.is_broadcast
            )
        return materialize(df, purpose)

    monkeypatch.setattr(hamming_search, "materialize", count_and_materialize)
    codes = spark.range(20_000).selectExpr("id", "array(xxhash64(id)) AS code")
    assert find_nearest_neighbors(codes, codes.filter("id < 50"), 3).count() == 150
    assert shuffled_rows["shards"] == 5 * 20_000 and shuffled_rows["best-codes"] < 5000


def test_binarize_embedding_encodes_signs_as_bits(spark):
    vectors = [None, [], [1.0, -1.0, 0.0, None, math.nan, math.inf], [1.0] * 65]
    codes = frame(spark, "embeddings", list(enumerate(vectors))).withColumn(
        "code", binarize_embedding(col("embedding"))
    )
    assert [code for _, code in values(codes, "vec_id", "code")] == [
        None,
        None,
        [0b100001],
        [-1, 1],
    ]
