"""Test that the shard lookup table is balanced and stable, and that rows are assigned according to it."""

import hashlib
from collections import Counter

import pytest
import xxhash

from skyledger.llm import jobs
from skyledger.llm.sharding import assign_shards, build_lookup_table
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    count_row_values,
    make_documents,
    with_edge_case_rows,
)


def test_slots_are_evenly_distributed_across_shards():
    lookup_table = build_lookup_table(range(64))
    assert len(lookup_table) == 65_537
    assert sorted(Counter(lookup_table).values()) == [1024] * 63 + [1025]
    assert build_lookup_table([5, 3, 9, 3], 13) == build_lookup_table([3, 5, 9], 13)


def test_lookup_table_matches_round_robin_reference():
    def preference_list(shard):
        digest = hashlib.sha256(str(shard).encode()).hexdigest()
        offset = int(digest[:16], 16)
        step = int(digest[16:32], 16) % 100 + 1
        return [(offset + i * step) % 101 for i in range(101)]

    expected = [None] * 101
    for i in range(101):
        shard = [2, 7, 30][i % 3]
        expected[
            next(slot for slot in preference_list(shard) if expected[slot] is None)
        ] = shard
    assert build_lookup_table([30, 2, 7], 101) == expected


def test_removing_shard_remaps_few_other_slots():
    before = build_lookup_table(range(50))
    after = build_lookup_table(set(range(50)) - {17})
    assert sum(17 != old != new for old, new in zip(before, after)) < 0.01 * len(before)


@pytest.mark.parametrize(
    "shards, size", [([], 7), (range(8), 7), ([1], 49), ([1], 2**31 - 1)]
)
def test_rejects_invalid_lookup_table_arguments(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


def test_shard_assignment_matches_lookup_table(spark):
    rows = with_edge_case_rows(map(str, range(200)))
    lookup_table = build_lookup_table(range(5), 101)

    def compute_slot(doc_id):
        hash_value = (
            42 if doc_id is None else xxhash.xxh64_intdigest(str(doc_id).encode(), 42)
        )
        return (hash_value - (hash_value >> 63 << 64)) % 101

    sharded_df = assign_shards(make_documents(spark, rows), range(5), table_size=101)
    assert_extra_columns_preserved(sharded_df)
    expected = Counter(
        (*row, compute_slot(row[0]), lookup_table[compute_slot(row[0])]) for row in rows
    )
    assert count_row_values(sharded_df, "doc_id", "text", "slot", "shard") == expected
    assert assign_shards(sharded_df, range(3)).columns == sharded_df.columns


def test_handles_empty_input(spark):
    assert assign_shards(make_documents(spark, []), range(5)).isEmpty()


def test_job_assigns_shards_in_jvm_and_writes_partitioned_output(
    spark, sample_dir, target, capsys
):
    sharded_df = jobs.shard_documents(spark, sample_dir, 8, target)
    sharded_df.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan
    assert not any(
        node in plan for node in ("Python", "Arrow", "RDD", "hashpartitioning")
    )
    assert count_row_values(
        spark.read.parquet(target), "doc_id", "shard"
    ) == count_row_values(sharded_df, "doc_id", "shard")
