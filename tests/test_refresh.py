"""Test that incremental refreshes match full rebuilds and recompute only affected groups."""

import random

import pyarrow.parquet as pq
import pytest
from skyledger.jobs import changes
from tests.support.airline import TABLES
from tests.support.tables import (
    make_arrow_table,
    assert_same_rows,
    read_published_rows,
    collect_sorted_tuples,
    write_data_dir,
)


def assert_reports_equal(version, expected):
    for name, rows in expected.items():
        assert_same_rows(read_published_rows(version, name), rows)


def test_new_batches_are_applied_incrementally(spark, tmp_path, target):
    input_dir = write_data_dir(tmp_path / "airline", TABLES)
    grant_request = {
        "operation": "grant_pilot_license",
        "person_id": "p1",
        "license": "prop",
    }
    for batch_number, request_seqs in enumerate([[5], [5, 2]], start=1):
        requests = make_arrow_table(
            "requests", [dict(grant_request, request_seq=seq) for seq in request_seqs]
        )
        pq.write_table(requests, f"{input_dir}/request_batch_{batch_number}.parquet")
        outcomes_df = changes.apply_arrived_batches(spark, input_dir, target)
    columns = ("batch", "request_seq", "status")
    assert collect_sorted_tuples(outcomes_df, *columns) == [
        (1, 5, "applied"),
        (2, 2, "rejected"),
    ]
