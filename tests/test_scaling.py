"""Test physical plan properties that correctness tests on small data cannot detect."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, lit, spark_partition_id

from skyledger import Database
from skyledger.cli import discover_jobs
from skyledger.operators.changes.verdicts import reject_key_conflicts
from skyledger.operators.routes import get_route_stops
from skyledger.operators.schedule import connection_counts
from skyledger.plans.joins import skew_safe_join
from skyledger.plans.ordering import with_row_number, collect_ordered_lists

NUM_ROWS = 120_000


@pytest.fixture
def plan_of(capsys):
    def explain(rows) -> str:
        capsys.readouterr()
        rows.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark, settings):
    """Return a DataFrame with a third of its rows on one key, and disable auto-broadcast joins."""
    settings(
        {
            "spark.sql.shuffle.partitions": "24",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    return spark.range(NUM_ROWS, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )


def get_max_task_share(rows) -> float:
    """Return the fraction of rows produced by the largest task in the final stage."""
    partition_ids = rows.withColumn("task", spark_partition_id()).toPandas()["task"]
    return partition_ids.value_counts().max() / len(partition_ids)


def test_skew_safe_join_splits_hot_key_unlike_plain_join(skewed):
    counts_df = skewed.groupBy("key").count()
    assert get_max_task_share(skewed.join(counts_df, "key", "left")) > 0.33
    assert get_max_task_share(skew_safe_join(skewed, counts_df, "key")) < 0.1


def test_hot_key_conflicts_are_resolved_across_tasks(skewed):
    requests_df = skewed.selectExpr(
        "id AS request_seq", "key", "string(NULL) AS reason"
    )
    validated_df = reject_key_conflicts(requests_df, {"taken": ["key"]})
    rows_per_file_df = validated_df.groupBy(input_file_name()).count()
    assert rows_per_file_df.agg(F.max("count")).first()[0] < 0.15 * NUM_ROWS
    assert validated_df.where("key = 0 AND reason IS NULL").collect() == [(0, 0, None)]


def test_row_numbering_distributes_hot_key_across_tasks(skewed):
    assert get_max_task_share(with_row_number(skewed, "key", ["id"], "place")) < 0.2


def test_long_list_is_collected_in_small_slices_with_few_partitions(spark, settings):
    settings({"spark.sql.shuffle.partitions": "2"})
    df = spark.range(NUM_ROWS).selectExpr("0 AS key", "string(id) AS name")
    # Sum within each slice, then take the maximum across slices.
    agg_functions = iter([F.sum, F.max])
    aggregations = {
        "largest_slice": (lambda column: next(agg_functions)(column), lit(1))
    }
    result = collect_ordered_lists(
        df, "key", ["name"], {"names": "name"}, aggregations
    ).first()
    assert result.names == ",".join(sorted(map(str, range(NUM_ROWS))))
    assert result.largest_slice < 20_000


def test_route_stops_reuse_exchange_for_final_stop(spark, sample_dir, plan_of):
    stops_df = get_route_stops(Database.open(spark, sample_dir))
    stops_df.collect()
    assert "ReusedExchange" in plan_of(stops_df)


@pytest.mark.parametrize(
    "job",
    [
        "traceable_differences",
        "stranded_passengers",
        "connection_counts",
        "snapshot_changes",
    ],
)
def test_range_joins_avoid_cartesian_products(spark, sample_dir, plan_of, job):
    job_overrides = {
        "connection_counts": lambda *args: connection_counts(Database.open(*args))
    }
    plan = plan_of((discover_jobs() | job_overrides)[job](spark, sample_dir))
    assert not any(
        node in plan for node in ("CartesianProduct", "NestedLoopJoin", "Python")
    )


def test_bucket_coverage_pushes_down_filter_and_prunes_cells_column(
    spark, sample_dir, plan_of
):
    plan = plan_of(discover_jobs()["bucket_coverage"](spark, sample_dir))
    assert "EqualTo(side,expected)" in plan
    assert "cells" not in plan


def test_top_k_limit_is_applied_before_shuffle(spark, sample_dir, plan_of):
    assert "10, Partial" in plan_of(
        discover_jobs()["departure_boards"](spark, sample_dir)
    )
    assert "TakeOrderedAndProject" in plan_of(
        discover_jobs()["next_flight_actions"](spark, sample_dir)
    )
