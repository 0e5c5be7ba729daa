"""Bounded-size sketches, built by Spark from a column of hashes and queried inside tasks.

They grow from 8 MB to 64 MB with the number of keys, so they can be broadcast regardless of the
input size. A saturated sketch slows a job down but does not change its result.
"""

from itertools import accumulate

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, expr, floor

MIN_SLOTS, MAX_SLOTS = 1 << 20, 1 << 23
_SAMPLE_BINS = 1000

# Offsets within a hash of its four Bloom filter bit indices, above the bits used for the slot.
_BIT_FIELDS = (23, 29, 35, 41)


def build_slot_table(
    rows: DataFrame, hash_column: str, aggregate: Column, merge: np.ufunc
) -> Broadcast:
    """Broadcast an array with the integer `aggregate` of each hash slot's rows, or 0 if empty.

    Spark aggregates into `MAX_SLOTS` slots, which are then folded down to about one key per slot.
    This avoids a separate pass to count the keys. `merge` must combine two aggregates and treat 0
    as the identity.
    """
    slot = col(hash_column).bitwiseAND(MAX_SLOTS - 1).cast("int").alias("slot")
    slot_values = (
        rows.groupBy(slot).agg(aggregate.cast("long").alias("value")).toArrow()
    )
    table = np.zeros(1 << (max(len(slot_values), MIN_SLOTS) - 1).bit_length(), np.int64)
    merge.at(
        table,
        slot_values["slot"].to_numpy() % len(table),
        slot_values["value"].to_numpy(),
    )
    return rows.sparkSession.sparkContext.broadcast(table.view(np.uint64))


def sample_by_hash(
    rows: DataFrame, row_hash: Column, count: int, limit: int
) -> DataFrame:
    """Sample close to `limit` rows with the lowest hashes, or all if their `count` is within it.

    The threshold comes from a histogram of the 64-bit hashes, so the sample is not shuffled.
    """
    if count <= limit:
        return rows
    normalized_hash = row_hash / 2.0**64 + 0.5
    hash_bin = floor(normalized_hash * (count / limit * _SAMPLE_BINS))
    histogram = (
        rows.where(hash_bin < 2 * _SAMPLE_BINS).groupBy(hash_bin).count().collect()
    )
    histogram.sort()
    running_totals = accumulate(size for _, size in histogram)
    bins_over_limit = (
        bin_idx
        for (bin_idx, _), total in zip(histogram, running_totals)
        if total > limit
    )
    return rows.where(hash_bin < next(bins_over_limit, 2 * _SAMPLE_BINS))


def lookup_slot_values(table: Broadcast, hashes: np.ndarray) -> np.ndarray:
    """Look up each unsigned hash in a table from `build_slot_table`."""
    return table.value[(hashes & (len(table.value) - 1)).view(np.int64)]


def build_bloom_filter(rows: DataFrame, hash_column: str) -> Broadcast:
    """Build and broadcast a blocked Bloom filter from a column of 64-bit hashes."""
    bit_exprs = [
        f"shiftleft(1L, int(shiftright({hash_column}, {shift}) & 63))"
        for shift in _BIT_FIELDS
    ]
    return build_slot_table(
        rows, hash_column, bit_or(expr(" | ".join(bit_exprs))), np.bitwise_or
    )


def might_contain(bloom: Broadcast, hashes: np.ndarray) -> np.ndarray:
    """Test unsigned hashes for membership, with rare false positives and no false negatives."""
    blocks = lookup_slot_values(bloom, hashes)
    is_hit = blocks != 0
    blocks, hashes = blocks[is_hit], hashes[is_hit]
    is_hit[is_hit] = np.all(
        [blocks >> (hashes >> shift & 63) & 1 for shift in _BIT_FIELDS], axis=0
    )
    return is_hit
