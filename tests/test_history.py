"""Test that row history reconstructs each capture and that diff cost scales with mismatches."""

from collections import Counter

import pytest
from pyspark.sql.functions import array, col, expr, when

from skyledger import Store
from skyledger.jobs import reconciliation
from skyledger.operators.snapshots import differences, history
from skyledger.plans.digests import flag_candidate_mismatches
from skyledger.sources.database import read_table
from tests.support.costs import measured
from tests.support.tables import (
    collect_sorted_tuples,
    collect_unpadded_tuples,
    write_data_dir,
)

SNAPSHOTS = {
    0: ["a", "b", "c", "c"],
    10: ["A ", "c"],
    40: ["a", "b", "c"],
    41: ["b", *"ddddd"],
}


def test_row_version_closes_when_occurrence_count_changes(
    spark, tmp_path, target, monkeypatch
):
    rows = [
        (step, 99, "actual", [cell])
        for step, cells in SNAPSHOTS.items()
        for cell in cells
    ]
    rows += [
        (20, 99, "expected", ["a", None, ""]),
        (20, 98, "actual", []),
        (5, 99, "other", ["a"]),
    ]
    input_dir = write_data_dir(tmp_path / "data", {"snapshot_rows": rows})
    assert collect_unpadded_tuples(
        reconciliation.build_row_history(spark, input_dir, target)
    ) == [
        ("actual", 98, "", 20, None, 1),
        ("actual", 99, "a", 0, 41, 1),
        ("actual", 99, "b", 0, 10, 1),
        ("actual", 99, "b", 40, None, 1),
        ("actual", 99, "c", 0, 10, 2),
        ("actual", 99, "c", 10, 41, 1),
        ("actual", 99, "d", 41, None, 5),
        ("expected", 99, "a", 20, None, 1),
    ]

    monkeypatch.setattr(history, "COPIES_PER_BLOCK", 2)
    history_df = Store(spark, target).current().read("row_history")
    for step, cells in SNAPSHOTS.items():
        actual = collect_unpadded_tuples(
            history.get_capture_as_of(history_df, "actual", 99, step)
        )
        assert actual == [(cell.strip().lower(),) for cell in cells]


@pytest.mark.parametrize("size", [1, 5, 300])
def test_flags_every_row_with_mismatched_counts(spark, size):
    base_df = spark.range(3000).selectExpr(
        "id % 4 AS part", "string(id % 1000) AS text", "id"
    )
    signed_df = base_df.selectExpr("*", "explode(array(1, -1)) AS sign").where(
        "id % 601 + sign > -1"
    )
    result = collect_sorted_tuples(
        flag_candidate_mismatches(signed_df, "part", "text", "sign", size).drop("id")
    )
    net_counts = Counter()
    for part, text, sign, _ in result:
        net_counts[part, text] += sign
    assert len(result) == 5995 and sum(net_counts.values()) == 5
    assert all(
        is_candidate for part, text, _, is_candidate in result if net_counts[part, text]
    )


def test_shuffle_size_scales_with_number_of_differences(spark, tmp_path):
    def run_comparison(count_fn, num_changed):
        change_marker = when(
            (col("side") == "actual") & (col("id") < num_changed), "!"
        ).otherwise("")
        snapshots_df = (
            spark.range(100_000, numPartitions=2)
            .selectExpr(
                "id", "0L AS step_id", "explode(array('expected', 'actual')) AS side"
            )
            .withColumn("dataset", expr("int(id % 2)"))
            .withColumn("cells", array(expr("sha2(string(id), 256)"), change_marker))
        )
        with measured(spark, tmp_path) as metrics:
            results = collect_sorted_tuples(
                differences.compute_capture_results(count_fn(snapshots_df))
            )
        return results, metrics["bytes_shuffled"]

    (_, no_diff_bytes), (_, small_diff_bytes), (results, large_diff_bytes) = (
        run_comparison(differences.tally_differences, num_changed)
        for num_changed in (0, 20, 200)
    )
    expected, full_bytes = run_comparison(differences.tally, 200)
    assert results == expected
    assert (
        no_diff_bytes < small_diff_bytes < full_bytes / 25
        and small_diff_bytes < large_diff_bytes < full_bytes / 3
    )


def test_digests_are_computed_once_for_both_directions(spark, messy_dir, capsys):
    counts_df = differences.tally_differences(
        read_table(spark, messy_dir, "snapshot_rows")
    )
    counts_df.collect()
    counts_df.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert (
        final_plan.count("FileScan") == 2 and final_plan.count("sha2(") == 1
    ), final_plan
