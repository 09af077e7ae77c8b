"""SimHash fingerprints (Charikar, 2002) and their multi-index keys (Norouzi et al., 2012).

Uses only built-in column expressions. A fingerprint is a long in which each bit is set if that bit
is set in more than half of the input hashes.
"""

import operator
from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    bit_count,
    call_function,
    coalesce,
    col,
    lit,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    transform,
)

# Each long packs two counters: the lower half counts hash bit i, the upper half bit i + 32.
_LANE_BITS = 32
_LANE_MASK = 1 << _LANE_BITS | 1


def simhash_of_group(hashes: Column) -> Column:
    """Aggregate a column of hashes into a SimHash fingerprint."""
    counters = [
        F.sum(shiftrightunsigned(hashes, bit).bitwiseAND(_LANE_MASK))
        for bit in range(_LANE_BITS)
    ]
    return _majority_bits(counters, F.count(hashes))


def simhash_of_array(hashes: Column) -> Column:
    """Return the SimHash fingerprint of an array of hashes, or 0 if the array is null or empty."""

    def update_counters(counters: Column, value: Column) -> Column:
        def add_bits(counter: Column, bit: Column) -> Column:
            shifted = call_function("shiftrightunsigned", value, bit)
            return counter + shifted.bitwiseAND(_LANE_MASK)

        return transform(counters, add_bits)

    fingerprint = aggregate(
        hashes,
        array_repeat(lit(0).cast("long"), _LANE_BITS),
        update_counters,
        lambda counters: _majority_bits(
            [counters[bit] for bit in range(_LANE_BITS)], size(hashes)
        ),
    )
    # Make the result non-nullable, or a join on it would recompute it in a pushed-down null check.
    return coalesce(fingerprint, lit(0))


def hamming_distance(left: str, right: str) -> Column:
    """Return the number of bits that differ between two fingerprint columns."""
    return bit_count(col(left).bitwiseXOR(col(right)))


def segment_keys(fingerprint: Column, n_segments: int) -> Column:
    """Return an array with one key per fingerprint segment: its index followed by its bits."""
    width = _segment_width(n_segments)
    keys = [
        shiftrightunsigned(fingerprint, index * width)
        .bitwiseAND((1 << width) - 1)
        .bitwiseOR(index << width)
        for index in range(n_segments)
    ]
    return array(*keys)


def hamming_ball_masks(n_segments: int, max_distance: int) -> list[int]:
    """Return the XOR masks that map a segment key to every key in its Hamming ball.

    Fingerprints within ``max_distance`` differ by at most ``max_distance // n_segments`` bits in at
    least one segment, so searching that radius around each key has no false negatives.
    """
    bits = [1 << bit for bit in range(_segment_width(n_segments))]
    distances = range(max_distance // n_segments + 1)
    return [
        sum(flipped)
        for distance in distances
        for flipped in combinations(bits, distance)
    ]


def _segment_width(n_segments: int) -> int:
    if n_segments not in (2, 4, 8, 16, 32):
        raise ValueError(f"segments must be 2, 4, 8, 16 or 32, got {n_segments}.")
    return 64 // n_segments


def _majority_bits(counters: Sequence[Column], n_hashes: Column) -> Column:
    counts = [counter.bitwiseAND((1 << _LANE_BITS) - 1) for counter in counters]
    counts += [shiftrightunsigned(counter, _LANE_BITS) for counter in counters]
    half = shiftright(n_hashes, 1)
    bits = [
        shiftleft((count > half).cast("long"), bit) for bit, count in enumerate(counts)
    ]
    octets = [
        reduce(operator.add, bits[start : start + 8]) for start in range(0, 64, 8)
    ]
    return reduce(operator.add, octets)
