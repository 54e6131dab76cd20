"""Tests for phase segmentation: optimal splits checked against brute force, and a hand-computed season."""

import itertools
import math

import numpy as np
import pytest

from playmix.operators import segmentation
from playmix.plans import phases
from tests.helpers import values, write_tables


def brute_force_segmentation(counts: np.ndarray, min_length: int) -> list[int]:
    def compute_segment_cost(start: int, stop: int) -> float:
        segment_counts = counts[start:stop].sum(axis=0)
        penalty = np.count_nonzero(counts.sum(axis=0)) * math.log(counts.sum())
        return penalty + sum(
            2 * count * math.log(segment_counts.sum() / count)
            for count in segment_counts
            if count
        )

    interior_cuts = (
        cuts
        for num_cuts in range(len(counts))
        for cuts in itertools.combinations(range(1, len(counts)), num_cuts)
    )
    splits = ([0, *cuts, len(counts)] for cuts in interior_cuts)
    valid_splits = [
        boundaries
        for boundaries in splits
        if len(boundaries) == 2 or min(np.diff(boundaries)) >= min_length
    ]
    costs = [
        sum(itertools.starmap(compute_segment_cost, itertools.pairwise(boundaries)))
        for boundaries in valid_splits
    ]
    return next(
        boundaries
        for boundaries, cost in zip(valid_splits, costs)
        if cost <= min(costs) + segmentation.TOLERANCE
    )


@pytest.mark.parametrize("tolerance", [1e-6, 9])
@pytest.mark.parametrize(
    "length, min_length", [(1, 3), (2, 3), (5, 3), (7, 3), (11, 3), (7, 1)]
)
def test_optimal_splits_match_brute_force_including_ties(
    monkeypatch, length, min_length, tolerance
):
    monkeypatch.setattr(segmentation, "TOLERANCE", tolerance)
    count_patterns = np.array(
        [[30, 0, 0], [0, 30, 0], [15, 15, 0], [1, 0, 0], [5, 9, 2]]
    )
    counts = count_patterns[
        np.random.default_rng(length).integers(len(count_patterns), size=(40, length))
    ]
    assert segmentation.find_optimal_splits(counts, min_length) == [
        brute_force_segmentation(series, min_length) for series in counts
    ]


def test_detects_phase_change_after_bye_with_pooled_opponents_and_tied_top_category(
    spark, tmp_path
):
    early_plays = [
        {"week": week, "down": down} for week in (1, 2, 4) for down in (4, 5)
    ]
    late_plays = [
        {"week": week, "down": 1, "defteam": opp}
        for week in (6, 7, 8, 9)
        for opp in ("MIN", None)
    ]
    result = phases.tendency_phases(
        spark, write_tables(tmp_path, pbp=(early_plays + late_plays) * 10)
    )
    columns = ["phase", "first_week", "last_week", "plays", "top_category", "top_share"]
    phases_by_metric = {
        name: values(result.filter(result.metric_type == name), *columns)
        for name in ("Downs", "No Huddle")
    }
    assert phases_by_metric["Downs"] == [
        (1, 1, 4, 60, "4th", 0.5),
        (2, 6, 9, 80, "1st", 1.0),
    ]
    assert phases_by_metric["No Huddle"] == [(1, 1, 9, 140, None, 1.0)]
