"""Test approximate aggregates against exact results, and models against holdout data."""

import os
from bisect import bisect_left, bisect_right
from statistics import median

import numpy as np
import pytest
from pyspark.sql.functions import expr

from skyledger import Database
from skyledger.jobs import analytics, reconciliation
from skyledger.jobs.sql import prepend_shared_ctes
from skyledger.operators import models
from skyledger.operators.snapshots.differences import approx_snapshot_overlap
from tests.support.tables import (
    read_rows,
    run_sql,
    collect_sorted_tuples,
    write_data_dir,
)


@pytest.fixture(scope="module")
def larger_dir(samples):
    return os.path.join(samples, "sf0.1")


@pytest.fixture(params=["larger_dir", "messy_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_query(data_dir, query):
    rows = run_sql(data_dir, prepend_shared_ctes(query)).to_pylist()
    return sorted(tuple(row.values()) for row in rows)


def test_traveller_counts_are_within_five_percent(spark, data_dir):
    exact = run_query(
        data_dir,
        """SELECT scope, area, count(*), count(DISTINCT customer) FROM (
               SELECT unnest(['airport', 'state', 'all']) AS scope,
                      unnest([airport_id, lower(state), 'all']) AS area, customer
               FROM tickets JOIN airports ON airport_id = deplane_at
           ) GROUP BY ALL""",
    )
    result = collect_sorted_tuples(
        analytics.approx_travellers_per_airport(spark, data_dir)
    )
    assert [row[:3] for row in result] == [row[:3] for row in exact]
    assert [row[3] for row in result] == pytest.approx(
        [row[3] for row in exact], rel=0.05, abs=2
    )


def test_fare_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    exact = run_query(
        data_dir,
        """SELECT support_airline, list(cost ORDER BY cost)
           FROM tickets JOIN flights ON flight_id = carrier
           WHERE cost IS NOT NULL AND support_airline IS NOT NULL GROUP BY ALL""",
    )
    result = collect_sorted_tuples(analytics.approx_fare_quantiles(spark, data_dir))
    assert [row[:2] for row in result] == [
        (airline, len(fares)) for airline, fares in exact
    ]
    for (_, count, *estimates), (_, fares) in zip(result, exact):
        assert estimates == sorted(estimates)
        for quantile, fare in zip((0.5, 0.9, 0.99), estimates):
            ranks = range(bisect_left(fares, fare) + 1, bisect_right(fares, fare) + 1)
            assert any(
                abs(rank - quantile * count) <= 0.005 * count + 1 for rank in ranks
            )


def test_snapshot_overlap_approximates_jaccard_similarity(spark, data_dir):
    captures = run_query(
        data_dir,
        "SELECT side, step_id, dataset, list(fingerprint) FROM printed GROUP BY ALL",
    )
    baselines = {row[2]: set(row[3]) for row in captures if row[:2] == ("expected", 0)}
    expected = []
    for _, step, dataset, fingerprints in (
        row for row in captures if row[0] == "actual"
    ):
        baseline = baselines.get(dataset, set())
        similarity = len(baseline & set(fingerprints)) / len(
            baseline | set(fingerprints)
        )
        expected.append(
            (step, dataset, len(fingerprints), pytest.approx(similarity, abs=0.02))
        )
    assert (
        collect_sorted_tuples(reconciliation.approx_snapshot_overlap(spark, data_dir))
        == expected
    )


def test_snapshot_overlap_handles_captures_exceeding_sketch_size(spark):
    def make_capture(step, side, start):
        return spark.range(start, start + 150_000, numPartitions=3 + step).selectExpr(
            f"{step}L AS step_id",
            "11 AS dataset",
            f"'{side}' AS side",
            "array(string(id)) AS cells",
        )

    df = make_capture(0, "expected", 0).union(make_capture(1, "actual", 0))
    df = df.union(make_capture(2, "actual", 50_000)).union(
        make_capture(3, "actual", 150_000)
    )
    similarities = [
        row[3] for row in collect_sorted_tuples(approx_snapshot_overlap(df))
    ]
    assert similarities == [1.0, pytest.approx(0.5, abs=0.02), 0.0]


def test_fare_model_outperforms_median_baseline(spark, larger_dir):
    tickets = read_rows(larger_dir, "tickets")
    median_fare = median(
        t["cost"] for t in tickets if t["cost"] and t["ticket_id"][-1] not in "05"
    )
    holdout = collect_sorted_tuples(
        analytics.estimate_fares(spark, larger_dir).where("kind = 'holdout'")
    )
    model_error = median(
        abs(estimate - cost) / cost for _, _, cost, estimate in holdout
    )
    assert len(holdout) >= 1000
    assert model_error <= 0.65 * median(
        abs(median_fare - cost) / cost for _, _, cost, _ in holdout
    )


def test_unpriced_and_holdout_tickets_get_positive_estimates(spark, data_dir):
    expected = [
        (t["ticket_id"], "unpriced" if t["cost"] is None else "holdout", t["cost"])
        for t in read_rows(data_dir, "tickets")
        if t["cost"] is None or (t["cost"] > 0 and t["ticket_id"][-1] in "05")
    ]
    result = collect_sorted_tuples(analytics.estimate_fares(spark, data_dir))
    assert [row[:3] for row in result] == sorted(expected)
    assert all(0 < row[3] < float("inf") for row in result)


def test_holdout_costs_do_not_leak_into_estimates(spark, sample_dir):
    db = Database.open(spark, sample_dir)
    modified_cost = expr(
        "if(cost > 0 AND right(ticket_id, 1) IN ('0', '5'), 1234567, cost)"
    )
    modified_db = db.replace(tickets=db.tickets.withColumn("cost", modified_cost))
    before_df, after_df = (
        models.estimate_fares(database).drop("cost") for database in (db, modified_db)
    )
    assert collect_sorted_tuples(before_df) == collect_sorted_tuples(after_df)


@pytest.mark.parametrize(
    "costs, estimate", [([], None), ([70], 70.0), ([10, 1000], 100.0)]
)
def test_fare_model_handles_minimal_training_data(spark, tmp_path, costs, estimate):
    tickets = [
        (f"t{n + 1}", cost, "gone", "p", "AAA") for n, cost in enumerate([None, *costs])
    ]
    result = analytics.estimate_fares(
        spark, write_data_dir(tmp_path, {"tickets": tickets})
    )
    assert collect_sorted_tuples(result) == [("t1", "unpriced", None, estimate)]


def test_segments_are_compact_and_converged(spark, data_dir):
    exact = run_query(
        data_dir,
        """SELECT person_id, count(ticket_id), count(DISTINCT deplane_at),
                  coalesce(sum(cost) FILTER (cost > 0), 0)::BIGINT, greatest(miles, 0)
           FROM persons LEFT JOIN tickets ON customer = person_id
           WHERE is_passenger GROUP BY ALL""",
    )
    result = collect_sorted_tuples(analytics.traveller_segments(spark, data_dir))
    assert [row[:4] for row in result] == [row[:4] for row in exact]
    if not exact:
        return

    features = np.log1p(np.array([row[1:] for row in exact], float))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row[4] for row in result])
    assert set(segments) == set(range(6))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(6)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(segments)), segments]
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.97
    assert assigned_distances.sum() <= 0.35 * (features**2).sum()


def test_identical_passengers_share_a_segment(spark, tmp_path):
    persons = [(f"p{n}", "Ann", None, "hall", True, 7) for n in range(9)]
    result = analytics.traveller_segments(
        spark, write_data_dir(tmp_path, {"persons": persons})
    )
    assert collect_sorted_tuples(result, "segment") == [(0,)] * 9
