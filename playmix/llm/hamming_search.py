"""Exact nearest-neighbour search over binary codes using multi-index hashing (Norouzi, Punjani and Fleet, 2014).

Codes are split into m segments, each with its own hash table. A code that differs from a query by more than r bits in
every segment is at least m (r + 1) bits away. The search radius r grows each round, and a query is complete as soon as
its k-th verified neighbour is closer than that bound.

The hash tables are distributed: a segment's high bits select a cell and its low bits a bucket within it. Each cell is
shuffled once, sorted by bucket and written to shared storage. After that only queries are shuffled: a cell's queries
are packed into one row and sent to every cell within the radius, where the remaining radius is used to probe buckets.
"""

import itertools
import math
from collections.abc import Iterator
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    dense_rank,
    explode,
    expr,
    flatten,
    inline_outer,
    isnan,
    lit,
    pmod,
    posexplode,
    reverse,
    row_number,
    sequence,
    shiftleft,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from playmix.functions.sql_text import sql_rows
from playmix.llm.task_files import open_file, publish
from playmix.llm.tasks import split_by_weight, flip_masks, expand_ranges
from playmix.operators.joins import join_null_safe, repartition_for_join, union_all
from playmix.session import SKEW_JOIN_CONF, WIDE_ROW_CONF, set_conf_defaults
from playmix.sources.files import create_empty_folder
from playmix.sources.tables import empty_dataframe
from playmix.workspace import materialize, new_scratch_path

# Upper bound on the average number of codes per cell. Heavily skewed cells are split into shards.
CODES_PER_CELL = 32_768
CODES_PER_SHARD = 49_152
# A cell's queries are salted (the ``lane`` column) into groups of about this size. Each reads a shard once per round.
QUERIES_PER_CALL = 32_768
QUERIES_AT_ONCE = 256
CANDIDATES_AT_ONCE = 1 << 17

CELL_KEYS = ["segment", "cell"]
SHARD_KEYS = [*CELL_KEYS, "shard"]
NEIGHBOR_SCHEMA = "query_id BIGINT, rank INT, neighbor_id BIGINT, distance INT"
CANDIDATE_SCHEMA = "code ARRAY<BIGINT>, distance INT, id BIGINT"


class Segment(NamedTuple):
    """A range of ``bits`` bits in one 64-bit ``word``, starting at bit ``low``. The top ``cell_bits`` select a cell."""

    word: int
    low: int
    bits: int
    cell_bits: int

    @property
    def bucket_bits(self) -> int:
        """Number of low bits that select a bucket within a cell."""
        return self.bits - self.cell_bits

    def values(self, codes: np.ndarray) -> np.ndarray:
        """Extract this segment from each code as an integer."""
        return (codes[:, self.word] >> self.low) & ((1 << self.bits) - 1)

    def cell_sql(self) -> str:
        """Return a SQL expression that computes the cell from the ``code`` column."""
        return f"shiftright(code[{self.word}], {self.low + self.bucket_bits}) & {(1 << self.cell_bits) - 1}L"


class Shard(NamedTuple):
    """A subset of a cell's ``codes`` and their ``ids``, sorted by bucket, with bucket offsets in ``edges``."""

    ids: np.ndarray
    codes: np.ndarray
    edges: np.ndarray


def binarize_embedding(vector: Column) -> Column:
    """Convert a vector to a binary code in which bit ``i % 64`` of word ``i // 64`` is set if element ``i`` is > 0.

    Null and NaN elements map to 0, and shorter vectors are zero-padded. An empty vector yields null.
    """

    def pack_word(start: Column) -> Column:
        bits = transform(
            F.slice(vector, start, 64),
            lambda x: when((x > 0) & ~isnan(x), 1).otherwise(0),
        )
        zero = lit(0).cast("bigint")
        return aggregate(
            reverse(bits), zero, lambda acc, bit: shiftleft(acc, 1).bitwiseOR(bit)
        )

    return when(
        size(vector) > 0, transform(sequence(lit(1), size(vector), lit(64)), pack_word)
    )


def find_nearest_neighbors(codes: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Find each query's ``k`` nearest codes: ``query_id``, 1-based ``rank``, ``neighbor_id`` and Hamming ``distance``.

    Both inputs have ``id`` and ``code``, an array of 64-bit words. Shorter codes are zero-padded to match the longest.
    Ties are broken by the smaller id, and a query present in ``codes`` matches itself. If there are fewer than ``k``
    codes, all are returned. Duplicate rows count once. Rows with a null id or an incomplete code are ignored.
    """
    spark = codes.sparkSession
    codes = _filter_valid_codes(codes)
    queries = _filter_valid_codes(queries)
    set_conf_defaults(spark, SKEW_JOIN_CONF | WIDE_ROW_CONF)
    inputs = materialize(
        codes.selectExpr("*", "true AS indexed").union(
            queries.selectExpr("*", "false")
        ),
        "given-codes",
    )
    num_words = inputs.agg(F.max(size("code"))).first()[0] or 0
    inputs = inputs.withColumn(
        "code", expr(f"concat(code, array_repeat(0L, {num_words} - size(code)))")
    )
    # Only the k smallest ids per code can reach the top k, and Spark applies this limit before the shuffle.
    rank = dense_rank().over(Window.partitionBy("code").orderBy("id"))
    eligible_codes = (
        inputs.filter("indexed").withColumn("place", rank).filter(col("place") <= k)
    )
    codes = materialize(eligible_codes.select("id", "code").distinct(), "codes")
    queries = inputs.filter("NOT indexed").select("id", "code").distinct()
    num_codes = codes.count()
    if not num_codes:
        return empty_dataframe(spark, NEIGHBOR_SCHEMA)

    segments = _plan_segments(num_words, num_codes)
    folder = create_empty_folder(spark, new_scratch_path(spark, "hash-tables"))
    shards = _write_shards(codes, segments, folder)
    empty_top_k = expr("CAST(array() AS ARRAY<STRUCT<distance: INT, id: BIGINT>>)")
    pending = materialize(queries.select("code").distinct(), "query-codes").withColumn(
        "best", empty_top_k
    )
    completed = []
    for radius in itertools.count():
        probe = partial(
            _probe_shards, folder=folder, segments=segments, radius=radius, k=k
        )
        candidates = _plan_shard_probes(
            pending, shards, segments, radius, k
        ).mapInArrow(probe, CANDIDATE_SCHEMA)
        state = materialize(_merge_top_k(pending, candidates, k), "best-codes")
        lower_bound = len(segments) * (radius + 1)
        is_complete = expr(
            f"(get(best, {k - 1}).distance < {lower_bound}) IS TRUE OR size(best) = {num_codes}"
        )
        completed.append(state.filter(is_complete))
        pending = state.filter(~is_complete)
        if pending.isEmpty():
            break
    neighbors = join_null_safe(queries, union_all(completed), ["code"]).select(
        "id", posexplode("best")
    )
    return neighbors.selectExpr(
        "id AS query_id", "pos + 1 AS rank", "col.id AS neighbor_id", "col.distance"
    )


def _filter_valid_codes(df: DataFrame) -> DataFrame:
    typed = df.selectExpr("bigint(id) AS id", "CAST(code AS ARRAY<BIGINT>) AS code")
    return typed.filter(
        "id IS NOT NULL AND size(code) > 0 AND forall(code, word -> word IS NOT NULL)"
    )


def _plan_segments(words: int, num_codes: int) -> list[Segment]:
    """Choose segments of about log2(num_codes) bits, so that each bucket holds only a few codes."""
    segments_per_word = math.ceil(64 / max(math.log2(num_codes), 4))
    boundaries = [
        64 * index // segments_per_word for index in range(segments_per_word + 1)
    ]
    cell_bits = ((num_codes - 1) // CODES_PER_CELL).bit_length()
    spans = [
        (low, high - low, min(cell_bits, high - low))
        for low, high in itertools.pairwise(boundaries)
    ]
    return [Segment(word, *span) for word in range(words) for span in spans]


def _explode_cells(df: DataFrame, segments: list[Segment]) -> DataFrame:
    return df.selectExpr(
        "*", sql_rows(CELL_KEYS, enumerate(segment.cell_sql() for segment in segments))
    )


def _write_shards(codes: DataFrame, segments: list[Segment], folder: str) -> DataFrame:
    """Write every code to each of its cells, splitting large cells into shards, and return the shard keys."""

    def write_shard(shard: pa.Table) -> pa.Table:
        shard_key = shard.select(SHARD_KEYS)[:1]
        words = (
            shard["code"].combine_chunks().flatten().to_numpy().reshape(len(shard), -1)
        )
        bucket_order = np.argsort(
            segments[shard_key["segment"][0].as_py()].values(words)
        )
        with publish(
            folder, _shard_file_name(*shard_key.to_pylist()[0].values())
        ) as file:
            file.write(
                np.column_stack([shard["id"].to_numpy(), words])[bucket_order]
                .astype("<i8")
                .tobytes()
            )
        return shard_key

    cell_codes = _explode_cells(codes, segments)
    shard_counts = cell_codes.groupBy(*CELL_KEYS).agg(
        ceil(count("*") / CODES_PER_SHARD).alias("shards")
    )
    skewed_cells = materialize(shard_counts.filter("shards > 1"), "crowded-cells")
    num_shards = lit(1)
    if not skewed_cells.isEmpty():
        cell_codes = cell_codes.join(skewed_cells, CELL_KEYS, "left")
        num_shards = coalesce("shards", num_shards)
    sharded = cell_codes.withColumn(
        "shard", pmod(xxhash64("id", "code"), num_shards)
    ).groupBy(*SHARD_KEYS)
    return materialize(
        sharded.applyInArrow(write_shard, "segment INT, cell BIGINT, shard BIGINT"),
        "shards",
    )


def _shard_file_name(segment: int, cell: int, shard: int) -> str:
    return f"{segment}-{cell}-{shard}.codes"


def _plan_shard_probes(
    pending: DataFrame, shards: DataFrame, segments: list[Segment], radius: int, k: int
) -> DataFrame:
    """Pair each batch of ``queries`` with every shard within the radius of its cell, sorting partitions by shard.

    A batch is a flat array holding each query's code words followed by the maximum distance allowed for a candidate.
    """
    # Parsing the masks from one string keeps them a single literal in the plan, even with 100,000 of them.
    masks_csv = ",".join(
        map(str, flip_masks(max(segment.cell_bits for segment in segments), radius))
    )
    masks = split(lit(masks_csv), ",").cast("array<bigint>")
    query_expr = f"array_append(code, bigint(coalesce(get(best, {k - 1}).distance, 64 * size(code)))) AS query"
    query_cells = _explode_cells(pending.selectExpr("code", query_expr), segments).drop(
        "code"
    )
    salt_counts = query_cells.groupBy(*CELL_KEYS).agg(
        ceil(count("*") / QUERIES_PER_CALL).alias("lanes")
    )
    salted = query_cells.join(materialize(salt_counts, "lanes"), CELL_KEYS).withColumn(
        "lane", pmod(xxhash64("query"), "lanes")
    )
    batches = salted.groupBy(*CELL_KEYS, "lane").agg(
        flatten(collect_list("query")).alias("queries")
    )
    probes = batches.withColumn("mask", explode(masks)).selectExpr(
        "segment", "cell ^ mask AS cell", "lane", "queries"
    )
    return repartition_for_join(
        probes.join(shards, CELL_KEYS), [*SHARD_KEYS, "lane"]
    ).sortWithinPartitions(*SHARD_KEYS)


def _merge_top_k(pending: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    merged = pending.select("code", inline_outer("best")).unionByName(candidates)
    rank = row_number().over(
        Window.partitionBy("code").orderBy(asc_nulls_last("distance"), "id")
    )
    top_k = array_sort(
        collect_list(when(col("id").isNotNull(), struct("distance", "id")))
    )
    return (
        merged.withColumn("place", rank)
        .filter(col("place") <= k)
        .groupBy("code")
        .agg(top_k.alias("best"))
    )


def _probe_shards(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    segments: list[Segment],
    radius: int,
    k: int,
) -> Iterator[pa.RecordBatch]:
    num_words = segments[-1].word + 1

    @lru_cache(maxsize=1)
    def load_shard(segment: int, cell: int, shard_id: int) -> Shard:
        with open_file(f"{folder}/{_shard_file_name(segment, cell, shard_id)}") as file:
            rows = np.frombuffer(file.read(), "<i8").reshape(-1, 1 + num_words)
            shard_segment = segments[segment]
        buckets = (cell << shard_segment.bucket_bits) + np.arange(
            (1 << shard_segment.bucket_bits) + 1
        )
        return Shard(
            rows[:, 0],
            rows[:, 1:].copy(),
            np.searchsorted(shard_segment.values(rows[:, 1:]), buckets),
        )

    for batch in batches:
        for packed, segment, cell, shard_id in zip(
            batch["queries"], *(batch[name].to_pylist() for name in SHARD_KEYS)
        ):
            queries = packed.values.to_numpy().reshape(-1, num_words + 1)
            shard = load_shard(segment, cell, shard_id)
            matches = _probe(shard, queries, segments, segment, cell, radius, k)
            query_idx, distances, neighbor_ids = map(np.concatenate, zip(*matches))
            codes = pa.ListArray.from_arrays(
                np.arange(len(query_idx) + 1) * num_words,
                queries[query_idx, :-1].ravel(),
            )
            yield pa.record_batch(
                {"code": codes, "distance": distances, "id": neighbor_ids}
            )


def _probe(
    shard: Shard,
    queries: np.ndarray,
    segments: list[Segment],
    number: int,
    cell: int,
    radius: int,
    k: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each query's top ``k`` among shard codes that differ by exactly ``radius`` bits in segment ``number``."""
    shard_segment = segments[number]
    query_codes = queries[:, :-1].copy()
    max_distances = queries[:, -1]
    sizes = np.diff(shard.edges)
    buckets = np.arange(len(sizes))
    query_keys = shard_segment.values(query_codes)
    remaining_radius = radius - np.bitwise_count(
        (query_keys >> shard_segment.bucket_bits) ^ cell
    )
    for flips in np.unique(remaining_radius):
        masks = buckets[np.bitwise_count(buckets) == flips]
        active_idx = np.flatnonzero(remaining_radius == flips)
        for batch_idx in np.array_split(
            active_idx, math.ceil(len(active_idx) / QUERIES_AT_ONCE)
        ):
            probed = (query_keys[batch_idx] % len(buckets))[:, None] ^ masks
            candidate_counts = sizes[probed].sum(axis=1)
            for chunk in split_by_weight(candidate_counts, CANDIDATES_AT_ONCE):
                _, code_idx = expand_ranges(
                    shard.edges[probed[chunk].ravel()], sizes[probed[chunk].ravel()]
                )
                query_idx = np.repeat(batch_idx[chunk], candidate_counts[chunk])
                diff_bits = shard.codes.take(code_idx, axis=0) ^ query_codes.take(
                    query_idx, axis=0
                )
                distances = np.bitwise_count(diff_bits.view(np.uint64)).sum(
                    axis=1, dtype=np.int32
                )
                within_bound = np.flatnonzero(distances <= max_distances[query_idx])
                # To avoid duplicates, emit a code only from the first segment in which its distance is smallest.
                segment_distances = [
                    np.bitwise_count(segment.values(diff_bits[within_bound]))
                    for segment in segments
                ]
                hits = within_bound[np.argmin(segment_distances, axis=0) == number]
                hits = hits[
                    np.lexsort(
                        (shard.ids[code_idx[hits]], distances[hits], query_idx[hits])
                    )
                ]
                hits = hits[
                    np.arange(len(hits))
                    - np.searchsorted(query_idx[hits], query_idx[hits])
                    < k
                ]
                yield query_idx[hits], distances[hits], shard.ids[code_idx[hits]]
