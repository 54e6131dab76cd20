"""Near-duplicate clustering by LSH banding of similarity sketches, with every edge verified on the full shingle sets.

Texts with the same key in a band share a *bucket* and are candidates for an edge. Candidate pairs are never
materialized. Instead, texts are partitioned into *tiles* of a few megabytes, and a task verifies the candidates within
each tile and emits only the edges that merge components:

1. Each text is co-located with the texts that have the same *anchor*, the bucket leader they match most often. This
   merges a cluster of any size in linear time.
2. Where a bucket still spans several components, members of the smaller ones are replicated to the tiles of the
   others. This resolves every candidate that could still change the result.

Boilerplate shared by many texts creates skewed buckets of dissimilar texts. Prefix filtering avoids comparing them all:
they are co-located only if they also share one of their rarest shingles, as any similar pair must (Xiao et al., 2008).
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    xxhash64,
)

from playmix.llm.corpus import TEXT_KEY_COLUMNS, select_keyed_texts, only
from playmix.llm.similarity_sketch import (
    SimilarityConfig,
    compute_band_keys,
    exact_shingle_sets,
    hashed_shingle_sets,
)
from playmix.llm.tasks import split_by_weight, expand_ranges
from playmix.llm.words import WORD_BYTES, split_words
from playmix.operators.components import connected_components
from playmix.operators.joins import join_null_safe, with_group_totals
from playmix.workspace import materialize

# A text's weight is its size in bytes, with a lower bound that caps the number of texts per tile.
TILE_BYTES = 2 << 20
MIN_DOC_WEIGHT = 2 << 10
# Groups of texts with the same anchor are hashed to tiles, and are kept small enough for the tiles to be balanced.
ANCHOR_GROUPS_PER_TILE = 4
# Buckets that would replicate more rows across tiles than this are first split by rare shingles.
VISITS_PER_BUCKET = 4096

DIGEST_COLUMNS = ["digest_high", "digest_low"]
SKETCH_SCHEMA = """
    doc_id BIGINT, text_hash BIGINT, weight BIGINT, n_shingles BIGINT, digest_high BIGINT, digest_low BIGINT,
    buckets ARRAY<BIGINT>
"""


def cluster_similar_documents(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Texts are split on ASCII whitespace, with A to Z lowercased, and are never truncated. A text with fewer words than
    the shingle size forms a single shingle. Null or blank texts have no shingles and match nothing.

    Identical shingle sets are deduplicated before the search, so copies add no search cost. Every row is returned and
    clustered by its own text, even if its id is not unique. Rows with a null id are clustered too, but cannot supply
    the ``component_id``.
    """
    texts = select_keyed_texts(docs)
    raw_sketches = texts.mapInArrow(partial(_sketch_texts, likeness), SKETCH_SCHEMA)
    sketches = materialize(
        raw_sketches.withColumn("node", monotonically_increasing_id()), "sketches"
    )
    first_row_aggs = [
        min_by(column, "node").alias(column)
        for column in ("node", *TEXT_KEY_COLUMNS, "weight")
    ]
    distinct_sets = (
        sketches.filter("n_shingles > 0")
        .groupBy(*DIGEST_COLUMNS)
        .agg(*first_row_aggs, F.min("doc_id").alias("least_id"))
    )
    distinct_sets = materialize(distinct_sets, "distinct-sets")

    entries = sketches.join(distinct_sets.select("node"), "node", "left_semi").select(
        "node", explode("buckets").alias("bucket")
    )
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(F.min("node").alias("leader"), count("*").alias("size"))
        .filter("size > 1")
    )
    members = materialize(
        join_null_safe(entries, shared_buckets.drop("size"), ["bucket"]),
        "bucket-members",
    )

    components = with_group_totals(
        _link_candidates(texts, distinct_sets, members, likeness),
        ["component"],
        component_id=F.min("least_id"),
    )
    labeled_sets = join_null_safe(
        distinct_sets, components.select("node", "component_id"), ["node"], "left"
    )
    labeled_sets = labeled_sets.select(
        *DIGEST_COLUMNS, coalesce("component_id", "least_id").alias("component_id")
    )
    clustered = join_null_safe(
        sketches.filter("n_shingles > 0"), labeled_sets, DIGEST_COLUMNS
    ).select("doc_id", "n_shingles", "component_id")
    return clustered.union(
        sketches.filter("n_shingles = 0").select("doc_id", "n_shingles", "doc_id")
    )


def _link_candidates(
    texts: DataFrame,
    distinct_sets: DataFrame,
    members: DataFrame,
    likeness: SimilarityConfig,
) -> DataFrame:
    """Assign a connected ``component``, based on verified edges, to each of ``distinct_sets`` that has a candidate."""
    leader_counts = members.groupBy("node", "leader").count()
    anchors = leader_counts.groupBy("node").agg(
        expr("min_by(leader, struct(leader = node, -count, leader)) AS anchor")
    )
    nodes = materialize(
        anchors.join(distinct_sets.drop(*DIGEST_COLUMNS), "node"), "candidates"
    )
    n_tiles = math.ceil((nodes.agg(F.sum("weight")).first()[0] or 0) / TILE_BYTES)
    if not n_tiles:
        return nodes.withColumn("component", col("node"))
    texts = materialize(
        only(texts, nodes.select("doc_id")).dropDuplicates(TEXT_KEY_COLUMNS),
        "candidate-texts",
    )

    def find_verified_edges(assignments: DataFrame) -> DataFrame:
        tiled_texts = join_null_safe(
            assignments.select("tile", "lane", "label", *TEXT_KEY_COLUMNS),
            texts,
            TEXT_KEY_COLUMNS,
        )
        by_tile = tiled_texts.groupBy("tile", "lane")
        return by_tile.applyInArrow(
            lambda tile: _verify_candidates(tile, likeness), "node BIGINT, other BIGINT"
        )

    assignments = materialize(_assign_tiles_by_anchor(nodes, n_tiles), "seats")
    initial_edges = find_verified_edges(
        assignments.selectExpr(
            *TEXT_KEY_COLUMNS, "node AS label", "0 AS lane", "explode(tiles) AS tile"
        )
    )
    tiled_nodes = assignments.filter("at_home").selectExpr(
        "node", *TEXT_KEY_COLUMNS, "weight", "least_id", "tiles[0] AS tile"
    )
    tiled_nodes = materialize(
        connected_components(tiled_nodes, initial_edges), "first-groups"
    )

    initial_components = tiled_nodes.selectExpr(
        "node AS member", "least_id", "component AS node"
    )
    bucket_assignments = _assign_tiles_by_bucket(
        tiled_nodes, _build_candidate_buckets(tiled_nodes, members, texts, likeness)
    )
    merged = connected_components(
        initial_components, find_verified_edges(bucket_assignments)
    )
    return materialize(
        merged.selectExpr("member AS node", "least_id", "component"), "groups"
    )


def _assign_tiles_by_anchor(nodes: DataFrame, n_tiles: int) -> DataFrame:
    """Assign ``tiles`` that co-locate each node with its anchor group, and each anchor with the group it anchors.

    Large groups are salted with two independent hashes, so their subgroups overlap and merges propagate across them.
    """
    anchor_nodes = nodes.join(
        nodes.selectExpr("anchor AS node").distinct(), "node"
    ).filter("anchor <> node")
    anchor_replicas = anchor_nodes.withColumns(
        {"anchor": col("node"), "at_home": lit(False)}
    )
    anchor_groups = nodes.withColumn("at_home", lit(True)).unionByName(anchor_replicas)
    anchor_groups = with_group_totals(
        anchor_groups, ["anchor"], lanes=_lanes(TILE_BYTES / ANCHOR_GROUPS_PER_TILE)
    )
    salts = (pmod(xxhash64("node", lit(seed)), "lanes") for seed in range(2))
    tile_ids = array(*(pmod(xxhash64("anchor", salt), lit(n_tiles)) for salt in salts))
    return anchor_groups.withColumn("tiles", array_distinct(tile_ids))


def _build_candidate_buckets(
    tiled_nodes: DataFrame,
    members: DataFrame,
    texts: DataFrame,
    likeness: SimilarityConfig,
) -> DataFrame:
    """Build buckets that cover every pair of similar candidates from different components.

    One node of each pair is on the probe side (``guest``) and the other is on the build side (``host``).
    """
    sized_nodes = with_group_totals(tiled_nodes, ["component"], size=count("*"))
    ranked = members.drop("leader").join(
        sized_nodes.selectExpr("node", "tile", "(size, component) AS rank"), "node"
    )
    unresolved = _filter_unresolved_entries(
        ranked.selectExpr("*", "true AS guest", "true AS host")
    )
    fanout = (count_if("guest") * approx_count_distinct("tile")).alias("visits")
    skewed_buckets = materialize(
        unresolved.groupBy("bucket")
        .agg(fanout)
        .filter(f"visits > {VISITS_PER_BUCKET}"),
        "crowds",
    )
    if skewed_buckets.isEmpty():
        return unresolved
    skewed_nodes = (
        unresolved.join(skewed_buckets, "bucket", "left_semi")
        .select("node", "tile", "rank")
        .distinct()
    )
    skewed_nodes = join_null_safe(
        skewed_nodes.join(tiled_nodes.select("node", *TEXT_KEY_COLUMNS), "node"),
        texts,
        TEXT_KEY_COLUMNS,
    )
    prefix_buckets = _filter_unresolved_entries(
        _build_prefix_buckets(skewed_nodes, likeness)
    )
    return materialize(
        unresolved.join(skewed_buckets, "bucket", "left_anti").unionByName(
            prefix_buckets
        ),
        "divided-buckets",
    )


def _filter_unresolved_entries(entries: DataFrame) -> DataFrame:
    """Keep the entries that form a probe/build pair in their bucket in which the build side has the higher ``rank``."""
    rank_bounds = expr("min(IF(guest, rank, NULL)) AS low"), expr(
        "max(IF(host, rank, NULL)) AS high"
    )
    unresolved = join_null_safe(
        entries,
        entries.groupBy("bucket").agg(*rank_bounds).filter("low < high"),
        ["bucket"],
    )
    side_flags = {
        "guest": expr("guest AND rank < high"),
        "host": expr("host AND rank > low"),
    }
    return materialize(
        unresolved.withColumns(side_flags).drop("low", "high").filter("guest OR host"),
        "unsettled-buckets",
    )


def _build_prefix_buckets(nodes: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Bucket nodes by their rarest shingles (prefix filtering).

    With all sets sorted from rare to common, the overlap of two sets starts at their first shared shingle. If they are
    similar, that shingle must lie in a short prefix of both, and in the even shorter ``core`` prefix of the smaller.
    """

    @arrow_udf("ARRAY<BIGINT>")
    def hash_shingles(texts: pa.Array) -> pa.Array:
        shingle_sets = hashed_shingle_sets(
            split_words(texts.to_pylist(), WORD_BYTES), likeness.shingle_words
        )
        return pa.array(
            [shingles.view(np.int64) for shingles in shingle_sets], pa.list_(pa.int64())
        )

    node_shingles = nodes.select(
        "node", "tile", "rank", explode_outer(hash_shingles("text")).alias("shingle")
    )
    with_doc_freq = with_group_totals(
        materialize(node_shingles, "crowd-shingles"), ["shingle"], holders=count("*")
    )
    node_window = Window.partitionBy("node")
    suffix_length = row_number().over(node_window.orderBy(desc("holders"), "shingle"))
    set_size = count("*").over(node_window)
    ranked = with_doc_freq.withColumns(
        {"left": suffix_length.cast("bigint"), "size": set_size}
    )
    prefixes = ranked.filter(f"holders > 1 AND 100 * left >= {likeness.percent} * size")
    prefixes = prefixes.withColumn(
        "core",
        expr(f"{100 + likeness.percent} * left >= {2 * likeness.percent} * size"),
    )
    # Emit two buckets per shingle. In one, nodes with it in their core prefix probe all nodes. In the other, the
    # remaining nodes probe those core nodes.
    stack_expr = "stack(2, xxhash64(shingle, 0), core, true, xxhash64(shingle, 1), NOT core, core) AS (bucket, guest, host)"
    return materialize(
        prefixes.selectExpr("node", "tile", "rank", stack_expr), "rare-shingles"
    )


def _assign_tiles_by_bucket(tiled_nodes: DataFrame, buckets: DataFrame) -> DataFrame:
    """Co-locate each probe node with the higher-ranked build nodes of its bucket, by ``tile`` and salt (``lane``)."""
    build_rows = buckets.filter("host")
    build_tiles = build_rows.groupBy("bucket", "tile").agg(
        F.max("rank").alias("host_rank")
    )
    probe_targets = join_null_safe(
        buckets.filter("guest").drop("tile"), build_tiles, ["bucket"]
    ).filter("rank < host_rank")
    node_attrs = tiled_nodes.selectExpr(
        "node", *TEXT_KEY_COLUMNS, "weight", "component AS label"
    )
    probe_rows = materialize(
        probe_targets.select("node", "tile").distinct().join(node_attrs, "node"),
        "visits",
    )

    salt_counts = probe_rows.groupBy("tile").agg(_lanes(TILE_BYTES).alias("lanes"))
    probe_rows = join_null_safe(probe_rows, salt_counts, ["tile"]).withColumn(
        "lane", pmod(xxhash64("node"), "lanes")
    )
    build_rows = join_null_safe(
        build_rows.select("node", "tile").distinct().join(node_attrs, "node"),
        salt_counts,
        ["tile"],
    )
    return probe_rows.unionByName(
        build_rows.withColumn("lane", explode(expr("sequence(0L, lanes - 1)")))
    )


def _lanes(target_bytes: float) -> Column:
    return ceil(F.sum("weight") / target_bytes)


def _sketch_texts(
    likeness: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        weights = np.maximum(
            pc.binary_length(batch["text"]).to_numpy(), MIN_DOC_WEIGHT, dtype=np.int64
        )
        for chunk in split_by_weight(weights, TILE_BYTES):
            shingle_sets = hashed_shingle_sets(
                split_words(batch["text"][chunk].to_pylist(), WORD_BYTES),
                likeness.shingle_words,
            )
            sizes = np.array([len(shingles) for shingles in shingle_sets])
            digests = np.frombuffer(
                b"".join(map(xxhash.xxh3_128_digest, shingle_sets)), np.int64
            ).reshape(-1, 2)
            band_keys = compute_band_keys(
                [shingles for shingles in shingle_sets if len(shingles)], likeness
            )
            buckets = pa.ListArray.from_arrays(
                np.append(0, np.cumsum(sizes > 0)) * likeness.bands, band_keys.ravel()
            )
            columns = {name: batch[name][chunk] for name in TEXT_KEY_COLUMNS} | {
                "weight": weights[chunk],
                "n_shingles": sizes,
            }
            yield pa.record_batch(
                columns | dict(zip(DIGEST_COLUMNS, digests.T)) | {"buckets": buckets}
            )


def _verify_candidates(tile: pa.Table, likeness: SimilarityConfig) -> pa.Table:
    """Merge the components of the candidates in a tile that meet the Jaccard similarity threshold.

    Return an edge from each ``label`` that changed to its new component.
    """
    words = split_words(tile["text"].to_pylist(), WORD_BYTES)
    initial_labels = tile["label"].to_numpy()
    band_keys = compute_band_keys(
        hashed_shingle_sets(words, likeness.shingle_words), likeness
    )
    shingle_sets = exact_shingle_sets(words, likeness.shingle_words)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    all_shingles = np.concatenate(shingle_sets)
    offsets = np.cumsum(sizes) - sizes
    last_seen_row = np.full(len(words.numbers) + 1, -1)
    labels = initial_labels.copy()

    def merge_similar(row: int, candidates: np.ndarray) -> None:
        candidate_indices, positions = expand_ranges(
            offsets[candidates], sizes[candidates]
        )
        overlap = np.bincount(
            candidate_indices[last_seen_row[all_shingles[positions]] == row],
            minlength=len(candidates),
        )
        matches = candidates[
            100 * overlap
            >= likeness.percent * (sizes[row] + sizes[candidates] - overlap)
        ]
        labels_to_merge = {labels[row], *labels[matches]}
        for label in labels_to_merge:
            labels[labels == label] = min(labels_to_merge)

    for row, shingles in enumerate(shingle_sets):
        candidates = np.flatnonzero(
            (labels[:row] != labels[row])
            & (band_keys[:row] == band_keys[row]).any(axis=1)
        )
        last_seen_row[shingles] = row
        # Check one candidate first: if it matches, the rest of its component can be skipped.
        for subset in (candidates[:1], candidates[1:]):
            if len(subset := subset[labels[subset] != labels[row]]):
                merge_similar(row, subset)
    return pa.table({"node": initial_labels, "other": labels}).filter(
        initial_labels != labels
    )
