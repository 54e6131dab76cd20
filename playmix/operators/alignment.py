"""Sequence alignment by longest common subsequence (LCS)."""

import sys
from collections import defaultdict

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def align_sequences(left: Column, right: Column) -> Column:
    """Return the zero-based index of each ``left`` item's match in ``right``, or null if it is unmatched.

    ``right`` is an array of strings, and each ``left`` item is an array of the distinct strings it can match. The
    alignment preserves order and has as many matches as possible. Ties prefer earlier items, then earlier matches.
    """

    @arrow_udf("ARRAY<INT>")
    def align(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        aligned = [
            _align(lhs.as_py(), rhs.as_py() or [])
            for lhs, rhs in zip(left_batch, right_batch)
        ]
        return pa.array(aligned, pa.list_(pa.int32()))

    return align(left, right)


def _align(left: list[list[str]], right: list[str]) -> list[int | None]:
    """Align two sequences with the bit-parallel LCS algorithm (Crochemore et al., 2001).

    Each row of the dynamic programming table is one integer, with bit 0 for the last item of ``right``. The number of
    zeros in the lowest k bits of ``rows[i]`` is the LCS length of ``left[i:]`` and the last k items of ``right``.
    """
    position_masks = defaultdict(int)
    for bit, value in enumerate(reversed(right)):
        position_masks[value] |= 1 << bit
    match_masks = [sum(position_masks[value] for value in values) for values in left]
    rows = [(1 << len(right)) - 1]
    for mask in reversed(match_masks):
        matched = rows[-1] & mask
        rows.append(((rows[-1] + matched) | (rows[-1] - matched)) & rows[0])
    rows.reverse()

    def get_lcs_length(left_index: int, suffix_length: int) -> int:
        return (
            suffix_length - (rows[left_index] & ((1 << suffix_length) - 1)).bit_count()
        )

    alignment, suffix_length = [], len(right)
    for left_index, mask in enumerate(match_masks):
        remaining = (mask & ((1 << suffix_length) - 1)).bit_length() - 1
        if remaining >= 0 and 1 + get_lcs_length(
            left_index + 1, remaining
        ) == get_lcs_length(left_index, suffix_length):
            alignment.append(len(right) - 1 - remaining)
            suffix_length = remaining
        else:
            alignment.append(None)
    return alignment
