"""Link 64-bit fingerprints within a Hamming distance using the general pigeonhole principle (Qin et al., 2018).

The bits are grouped into m parts. If the per-part thresholds, each at least -1, sum to d - m + 1, then two fingerprints
within distance d are within the threshold in at least one part. Each fingerprint gets the thresholds with the lowest
estimated cost, so it can probe a large radius where buckets are sparse and skip a part (threshold -1) where they are
dense. The statistics only affect this choice, so a poor estimate never causes a missed link.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, collect_list, explode, expr, pmod, xxhash64

from playmix.llm.tasks import split_by_weight, flip_masks, sum_counts
from playmix.workspace import materialize

FINGERPRINT_BITS = 64
# Approximate cost of shuffling and joining one probe, relative to verifying one candidate.
PROBE_COST = 32
# Candidate counts are estimated from exact histograms over strips: slices of a part with at most this many bits.
STRIP_BITS = 11
STRIP_VALUES = 1 << STRIP_BITS
BLOCK_SIZE = 256
ITEMS_PER_BATCH = 1 << 19
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

# Maps an array of fingerprints to their per-part thresholds.
Allocator = Callable[[np.ndarray], np.ndarray]


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, num_parts: int | None = None
) -> DataFrame:
    """Return (``node``, ``other``) edges with the same connected components as all pairs within ``max_distance``.

    Each task verifies its candidates and emits only a spanning forest, so a dense cluster yields about one edge per
    member per task instead of one per pair.

    Args:
        fingerprints: A materialized table of distinct ``fingerprint`` values.
        max_distance: Maximum Hamming distance between linked fingerprints.
        num_parts: Number of parts, at least 2. Defaults to the number with the lowest estimated cost.
    """
    fingerprints = fingerprints.select("fingerprint")
    moments = sum_counts(
        fingerprints, _bit_moments, (FINGERPRINT_BITS + 1) ** 2
    ).reshape(FINGERPRINT_BITS + 1, FINGERPRINT_BITS + 1)
    groups = group_bits(
        moments,
        num_parts
        or choose_part_count(
            int(moments[FINGERPRINT_BITS, FINGERPRINT_BITS]), max_distance
        ),
    )
    estimator = CandidateEstimator(groups, max_distance)
    estimator.fit(sum_counts(fingerprints, estimator.count, estimator.size))

    def generate_bucket_keys(allocate: Allocator) -> DataFrame:
        return fingerprints.mapInArrow(
            partial(_keys, groups, allocate), "key BIGINT, fingerprint BIGINT"
        )

    members = generate_bucket_keys(
        lambda values: np.zeros((len(values), len(groups)), int)
    )
    probes = generate_bucket_keys(
        lambda values: allocate_thresholds(estimator.costs(values), max_distance)
    )

    # Salt skewed buckets into blocks to spread them across tasks, and replicate each probe to every block.
    block_counts = members.groupBy("key").agg(
        ceil(F.count("*") / BLOCK_SIZE).alias("blocks")
    )
    skewed_buckets = materialize(block_counts.filter("blocks > 1"), "crowded-buckets")
    members, probes = (
        df.join(skewed_buckets, "key", "left").fillna({"blocks": 1})
        for df in (members, probes)
    )
    members_by_block = members.groupBy(
        "key", pmod(xxhash64("fingerprint"), "blocks").alias("block")
    )
    blocks = materialize(
        members_by_block.agg(collect_list("fingerprint").alias("members")), "buckets"
    )
    replicated_probes = probes.withColumn(
        "block", explode(expr("sequence(0L, blocks - 1)"))
    )
    candidates = replicated_probes.join(blocks, ["key", "block"]).select(
        "fingerprint", "members"
    )
    filtered_candidates = candidates.filter("fingerprint > array_min(members)")
    return filtered_candidates.mapInArrow(
        partial(_verify_candidates, max_distance), "node BIGINT, other BIGINT"
    )


def choose_part_count(num_fingerprints: int, max_distance: int) -> int:
    """Return the cheapest part count for random fingerprints that still leaves room to allocate thresholds."""

    def estimate_cost(num_parts: int) -> float:
        bits = FINGERPRINT_BITS // num_parts
        thresholds = [
            (max_distance + 1 + part) // num_parts - 1 for part in range(num_parts)
        ]
        return sum(_hamming_ball_size(bits, threshold) for threshold in thresholds) * (
            PROBE_COST + num_fingerprints / 2**bits
        )

    return min(range(2, max(max_distance, 2) + 1), key=estimate_cost)


def group_bits(moments: np.ndarray, num_parts: int) -> list[np.ndarray]:
    """Greedily group bit positions into parts by correlation.

    Correlated bits cause skewed buckets. Putting them in one part, which a fingerprint can skip, keeps the other
    parts selective.
    """
    joint_probs = moments[:FINGERPRINT_BITS, :FINGERPRINT_BITS] / max(
        moments[FINGERPRINT_BITS, FINGERPRINT_BITS], 1
    )
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    abs_correlation = (
        np.abs(covariance) / np.outer(stddev, stddev) * (1 - np.eye(FINGERPRINT_BITS))
    )
    unassigned = list(range(FINGERPRINT_BITS))
    groups = []
    for part in range(num_parts):
        group = []
        while len(group) < (FINGERPRINT_BITS + part) // num_parts:
            group.append(
                unassigned.pop(
                    abs_correlation[np.ix_(unassigned, group or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        groups.append(np.array(group))
    return groups


class CandidateEstimator:
    """Estimates a fingerprint's candidate count for each part and threshold from fixed-size histograms.

    The strips of a part are assumed to be independent. This underestimates clusters of near-duplicates, so an extra
    histogram counts hashes of the whole part, and a bin's excess over the mean is treated as candidates at distance 0.
    """

    def __init__(self, groups: list[np.ndarray], max_distance: int):
        self.groups = groups
        self.max_distance = max_distance
        self.strips = math.ceil(max(map(len, groups)) / STRIP_BITS)
        self.size = len(groups) * (self.strips + 1) * STRIP_VALUES
        self.total = 0
        self.shares = None
        self.excess = None

    def count(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the concatenated histograms for one batch of fingerprints."""
        bin_indices = (
            bins
            for group in self.groups
            for bins in self._cells(batch["fingerprint"].to_numpy(), group)
        )
        return np.concatenate(
            [np.bincount(bins, minlength=STRIP_VALUES) for bins in bin_indices]
        )

    def fit(self, counts: np.ndarray) -> None:
        """Compute the fraction of fingerprints at each Hamming distance from each strip value."""
        histograms = counts.reshape(len(self.groups), self.strips + 1, STRIP_VALUES)
        self.total = int(histograms[0, 0].sum())
        self.excess = np.maximum(histograms[:, -1] - self.total / STRIP_VALUES, 0)
        self.shares = np.zeros(
            (len(self.groups), self.strips, STRIP_VALUES, self.max_distance + 1),
            np.float32,
        )
        for mask in flip_masks(STRIP_BITS, self.max_distance).tolist():
            self.shares[..., mask.bit_count()] += histograms[
                :, :-1, np.arange(STRIP_VALUES) ^ mask
            ] / max(self.total, 1)

    def costs(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return estimated costs indexed by fingerprint, part and threshold, with thresholds starting at -1."""
        distances = range(self.max_distance + 1)
        costs = np.zeros((len(fingerprints), len(self.groups), self.max_distance + 2))
        for part, group in enumerate(self.groups):
            *strips, part_hash = self._cells(fingerprints, group)
            counts = np.outer(
                np.ones(len(fingerprints)),
                [self.total * (distance == 0) for distance in distances],
            )
            for strip_probs, strip in zip(self.shares[part], strips):
                distance_probs = strip_probs[strip]
                counts = np.column_stack(
                    [
                        (counts[:, : d + 1] * distance_probs[:, d::-1]).sum(axis=1)
                        for d in distances
                    ]
                )
            counts[:, 0] = np.maximum(counts[:, 0], self.excess[part, part_hash])
            costs[:, part, 1:] = counts.cumsum(axis=1) + [
                PROBE_COST * _hamming_ball_size(len(group), d) for d in distances
            ]
        return costs

    def _cells(self, fingerprints: np.ndarray, group: np.ndarray) -> list[np.ndarray]:
        key = _gather_bits(fingerprints, group)
        part_hash = (
            key.view(np.uint64) * GOLDEN_RATIO
            >> np.uint64(FINGERPRINT_BITS - STRIP_BITS)
        ).view(np.int64)
        return [
            *(
                (key >> (strip * STRIP_BITS)) % STRIP_VALUES
                for strip in range(self.strips)
            ),
            part_hash,
        ]


def allocate_thresholds(costs: np.ndarray, max_distance: int) -> np.ndarray:
    """Return the minimum-cost thresholds per fingerprint and part, using dynamic programming over the parts.

    A threshold of t uses t + 1 units, and the units across all parts must sum to ``max_distance`` + 1.
    """
    num_fingerprints, num_parts, num_thresholds = costs.shape
    min_costs, choices = costs[:, 0], []
    for part in range(1, num_parts):
        options = [
            min_costs[:, units::-1] + costs[:, part, : units + 1]
            for units in range(num_thresholds)
        ]
        choices.append(np.column_stack([option.argmin(axis=1) for option in options]))
        min_costs = np.column_stack([option.min(axis=1) for option in options])
    remaining = np.full(num_fingerprints, max_distance + 1)
    allocated = []
    for choice in reversed(choices):
        allocated.append(choice[np.arange(num_fingerprints), remaining])
        remaining = remaining - allocated[-1]
    return np.column_stack([remaining, *reversed(allocated)]) - 1


def spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Return a minimal edge set linking each node to the smallest in its connected component. Edges are columns."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes, nodes[parent]])[:, parent != np.arange(len(nodes))]


def _hamming_ball_size(bits: int, radius: int) -> int:
    return sum(math.comb(bits, distance) for distance in range(radius + 1))


def _gather_bits(fingerprints: np.ndarray, group: np.ndarray) -> np.ndarray:
    return sum(
        ((fingerprints >> bit) & 1) << position for position, bit in enumerate(group)
    )


def _bit_moments(batch: pa.RecordBatch) -> np.ndarray:
    """Count how often each pair of bits is set together. An extra, always-set bit provides the row count."""
    bits = np.ones((len(batch), FINGERPRINT_BITS + 1))
    bits[:, :FINGERPRINT_BITS] = (
        batch["fingerprint"].to_numpy()[:, None] >> np.arange(FINGERPRINT_BITS)
    ) & 1
    return (bits.T @ bits).astype(np.int64).ravel()


def _keys(
    groups: list[np.ndarray], allocate: Allocator, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each fingerprint with every bucket key within its thresholds.

    A key packs the part index into the high bits and the part's value into the low bits.
    """
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        for part, (group, thresholds) in enumerate(
            zip(groups, allocate(fingerprints).T)
        ):
            base_keys = _gather_bits(fingerprints, group) | (
                part << FINGERPRINT_BITS // 2
            )
            for threshold in np.unique(thresholds[thresholds >= 0]):
                masks = flip_masks(len(group), threshold)
                rows = np.flatnonzero(thresholds == threshold)
                for chunk in split_by_weight(
                    np.full(len(rows), len(masks)), ITEMS_PER_BATCH
                ):
                    keys = (base_keys[rows[chunk], None] ^ masks).ravel()
                    yield pa.record_batch(
                        {
                            "key": keys,
                            "fingerprint": np.repeat(
                                fingerprints[rows[chunk]], len(masks)
                            ),
                        }
                    )


def _verify_candidates(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    forest = np.zeros((2, 0), np.int64)
    for batch in batches:
        block_sizes = batch["members"].value_lengths().to_numpy()
        for chunk in split_by_weight(block_sizes, ITEMS_PER_BATCH):
            probes = np.repeat(
                batch["fingerprint"][chunk].to_numpy(), block_sizes[chunk]
            )
            members = batch["members"][chunk].flatten().to_numpy()
            is_match = (probes > members) & (
                np.bitwise_count((probes ^ members).view(np.uint64)) <= max_distance
            )
            forest = spanning_forest(
                np.hstack([forest, [probes[is_match], members[is_match]]])
            )
            if forest.shape[1] >= ITEMS_PER_BATCH // 8:
                yield pa.record_batch({"node": forest[0], "other": forest[1]})
                forest = forest[:, :0]
    yield pa.record_batch({"node": forest[0], "other": forest[1]})
