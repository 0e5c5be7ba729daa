"""Test that batches avoid unnecessary rewrites and shuffles, using synthetic airline data."""

import pyarrow.parquet as pq
import pytest

from skyledger import Store
from skyledger.jobs import changes, streams
from skyledger.sources.tables import Table
from tests.support.airline import TABLES, with_unrelated_flights
from tests.support.costs import measured
from tests.support.model import FULL_ORDER, ReferenceModel, deduplicate_requests
from tests.support.tables import (
    make_arrow_table,
    assert_same_state,
    read_rows,
    collect_sorted_tuples,
    write_data_dir,
)

PURCHASE = {
    "operation": "purchase_ticket_and_seat",
    "person_id": "P8",
    "airport_id": "bra",
}
CALLS = [
    {**PURCHASE, "flight_id": "k_1", "ticket_id": "t9", "seat_number": "9A"},
    {"operation": "retire_flight", "flight_id": "F7"},
    {"operation": "remove_passenger_role", "person_id": "p8"},
    {"operation": "remove_pilot_role", "person_id": "p29"},
    {"operation": "rename_flight", "flight_id": "F8", "new_id": "G8"},
]


@pytest.fixture
def assert_writes_tables_once(spark, tmp_path, target, monkeypatch):
    calls = [dict(call, request_seq=seq) for seq, call in enumerate(CALLS)]
    data_dir = write_data_dir(
        tmp_path / "airline", with_unrelated_flights(50) | {"requests": calls}
    )
    pq.write_table(
        make_arrow_table("requests", calls), f"{data_dir}/request_batch_1.parquet"
    )
    staged_tables, original_staged = [], Table.staged
    monkeypatch.setattr(
        Table,
        "staged",
        lambda table: staged_tables.append(table) or original_staged(table),
    )

    def check(job):
        assert collect_sorted_tuples(job(spark, data_dir, target), "status") == [
            ("applied",)
        ] * len(CALLS)
        model = ReferenceModel(data_dir)
        model.apply(deduplicate_requests(read_rows(data_dir, "requests")), FULL_ORDER)
        assert_same_state(Store(spark, target).current(), model)
        assert len(staged_tables) == 0

    return check


def test_incremental_batch_does_not_stage_edit_only_tables(assert_writes_tables_once):
    assert_writes_tables_once(changes.apply_arrived_batches)


def test_streaming_batch_does_not_stage_edit_only_tables(assert_writes_tables_once):
    assert_writes_tables_once(streams.stream_apply_requests)


def test_batch_shuffles_only_requested_sold_seats(spark, tmp_path):
    tickets = [("t1", 5, "K_1", "p8", "BRA", [f"{row}A" for row in range(5000)])]
    calls = [
        dict(
            PURCHASE,
            request_seq=seq,
            flight_id="k_1",
            ticket_id=f"new{seq}",
            seat_number=seat,
        )
        for seq, seat in enumerate(["7a", "7B"])
    ]
    data_dir = write_data_dir(
        tmp_path / "airline", TABLES | {"tickets": tickets, "requests": calls}
    )
    with measured(spark, tmp_path) as metrics:
        outcomes_df = changes.apply_request_batch(spark, data_dir)
    assert collect_sorted_tuples(outcomes_df, "request_seq", "reason") == [
        (0, "the seat is sold"),
        (1, None),
    ]
    assert metrics["rows_shuffled"] < 500
