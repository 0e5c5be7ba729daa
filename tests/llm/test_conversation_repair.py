"""Tests for conversation repair. All chat turns are synthetic."""

import hashlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from skyledger.llm import jobs
from skyledger.llm.conversation_repair import (
    repair_conversations,
    build_repair_report,
    explode_repaired_turns,
)
from skyledger.llm.derivations import Step, find_shortest_paths
from skyledger.sources.literals import literal_table
from tests.llm import repairs
from tests.llm.corpus import CONFLICTING_COLUMNS

ROLES = ["user", "assistant"] * 4 + ["system", "agent", "tool", "User", "", None]
TURN_ENDINGS = [".", "!", "? \n", ".", "", "…", ". "]


def table(spark, conversations):
    rows = [
        (conv_id, *row)
        for conv_id, conv_rows in conversations.items()
        for row in conv_rows
    ]
    turns_df = literal_table(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    extra_columns = [*CONFLICTING_COLUMNS, "conversation", "count", "copies"]
    return turns_df.repartition(3).withColumns(
        {name: lit("mine") for name in extra_columns}
    )


def random_rows(rng, count):
    rows = []
    for turn in range(count):
        text = rng.choice(
            [f"line {rng.randrange(count)}{rng.choice(TURN_ENDINGS)}"] * 9
            + ["", "\t", None]
        )
        row = (rng.choice([turn] * 8 + [turn + 3, None]), rng.choice(ROLES), text)
        rows += [row] * rng.choice([1] * 9 + [3])
    return rows


def collect_report(parts_df, **options):
    return {
        row[0]: row[1:] for row in build_repair_report(parts_df, **options).collect()
    }


def test_shortest_paths_minimize_cost_and_break_ties_by_audit_string():
    steps = [
        Step(0, 1, 0, 1, 0, "b"),
        Step(1, 2, 1, 0, 5, "a"),
        Step(0, 1, 0, 2, 0, "a"),
        Step(1, 2, 2, 0, 5, "z"),
        Step(1, 2, 2, 3, 9, "a"),
        Step(1, 2, 1, 3, 8, "z"),
    ]
    paths = find_shortest_paths(steps, 2, [(0, 0), (0, 3), (1, 0)])
    assert paths == {(0, 0): [steps[2], steps[3]], (0, 3): [steps[0], steps[5]]}


def test_dynamic_programming_reference_matches_brute_force(rng):
    for _ in range(25):
        rows = repairs.sort_turns(random_rows(rng, 3))[:3]
        assert repairs.repair_dynamic_programming(rows) == repairs.repair_brute_force(
            rows
        )


def test_report_matches_hand_computed_values(spark):
    conversations = {
        1: [(0, "system", "Be brief."), (1, "user", "Hi?"), (2, "assistant", "Hi!")],
        2: [(0, "user", "One."), (3, "user", "Two.")],
        3: [(0, "user", "One."), (0, "user", "One."), (1, "assistant", "cut")],
        4: [(0, "system", "Alone.")],
        5: [(None, None, None)],
        6: [(0, "assistant", "First.")],
    }
    parts_df = repair_conversations(table(spark, conversations))
    report = collect_report(parts_df, expected=spark.range(6, 8).toDF("conv_id"))
    assert {conv_id: row[:-1] for conv_id, row in report.items()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 0, 0, 0, 1, 3, "KR"),
        3: (0, 0, 1, 1, 1, 7, "KDK"),
        4: (0, 0, 0, 0, 0, 4, "D"),
        5: (0, 1, 0, 0, 0, 4, "D"),
        6: (0, 0, 0, 0, 0, 3, "IK"),
        7: (0, 0, 0, 0, 0, 0, ""),
    }
    assert report[6][-1] == hashlib.sha256(b"user:\nassistant:First.").hexdigest()
    assert report[4][-1] == report[7][-1] == hashlib.sha256().hexdigest()


@pytest.mark.parametrize("rows_per_part", [4, 512])
def test_repairs_match_reference_regardless_of_part_size(spark, rng, rows_per_part):
    conversations = {
        conv_id: random_rows(rng, rng.randint(1, 14)) for conv_id in range(300)
    }
    conversations[None] = random_rows(rng, 50)
    conversations[-1] = [(7, "user", "Same.")] * 40 + [
        (8, "assistant", "long " * 50_000)
    ]
    conversations[-2] = [(turn, "user", "") for turn in range(9)]
    parts_df = repair_conversations(table(spark, conversations), rows_per_part)
    assert collect_report(parts_df) == {
        key: repairs.expected_report_row(rows) for key, rows in conversations.items()
    }

    repaired_turns = defaultdict(list)
    for row in explode_repaired_turns(parts_df).orderBy("turn").collect():
        assert row.turn == len(repaired_turns[row.conv_id])
        repaired_turns[row.conv_id].append((row.role, row.text))
    for conv_id, rows in conversations.items():
        assert (
            tuple(repaired_turns[conv_id])
            == repairs.repair_dynamic_programming(repairs.sort_turns(rows))[2]
        )


def test_skewed_conversation_is_repaired_in_bounded_parts(spark, rng):
    rows = random_rows(rng, 1500)
    parts_df = repair_conversations(table(spark, {1: rows}), rows_per_part=64)
    assert collect_report(parts_df) == {1: repairs.expected_report_row(rows)}
    assert parts_df.count() >= 20


def test_handles_extreme_turn_numbers_and_empty_input(spark):
    rows = [(-(2**63), "user", "Low."), (2**63 - 1, "assistant", "High.")]
    assert collect_report(repair_conversations(table(spark, {1: rows})))[1][::6] == (
        None,
        "KK",
    )
    parts_df = repair_conversations(table(spark, {}))
    assert collect_report(parts_df) == {} and explode_repaired_turns(parts_df).isEmpty()


def test_job_matches_reference_on_all_sample_conversations(spark, sample_dir):
    conversations = defaultdict(list)
    for row in pq.read_table(f"{sample_dir}/conversations.parquet").to_pylist():
        conversations[row["conv_id"]].append((row["turn"], row["role"], row["text"]))
    report = {
        row[0]: row[1:] for row in jobs.audit_conversations(spark, sample_dir).collect()
    }
    assert report == {
        conv_id: repairs.expected_report_row(rows)
        for conv_id, rows in conversations.items()
    }
