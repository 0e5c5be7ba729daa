"""Test that sketches grow with the key count up to a size limit and never produce false negatives."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from skyledger.llm import sketches


@pytest.fixture(autouse=True)
def small_bounds(monkeypatch):
    monkeypatch.setattr(sketches, "MIN_SLOTS", 64)
    monkeypatch.setattr(sketches, "MAX_SLOTS", 8192)


@pytest.mark.parametrize(
    "keys, slots, share", [(0, 64, 0), (2000, 2048, 0.002), (80_000, 8192, 0.1)]
)
def test_bloom_filter_size_scales_with_key_count(spark, keys, slots, share):
    hashes_df = spark.range(keys).select(xxhash64("id").alias("hash"))
    bloom_filter = sketches.build_bloom_filter(hashes_df, "hash")
    assert len(bloom_filter.value) == slots
    assert sketches.might_contain(
        bloom_filter, hashes_df.toArrow()["hash"].to_numpy().view(np.uint64)
    ).all()
    absent_hashes = np.random.default_rng(1).integers(0, 2**64, 100_000, np.uint64)
    assert sketches.might_contain(bloom_filter, absent_hashes).mean() <= share


def test_merged_slots_aggregate_all_colliding_rows(spark):
    df = spark.range(1, 41).selectExpr("id * 16 AS hash", "id")
    slot_table = sketches.build_slot_table(df, "hash", F.max("id"), np.maximum)
    hashes = np.array([0, 16, 32, 48, 80, 5], np.uint64)
    assert sketches.lookup_slot_values(slot_table, hashes).tolist() == [
        40,
        37,
        38,
        39,
        37,
        0,
    ]
