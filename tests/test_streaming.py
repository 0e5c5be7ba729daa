"""Test that streams match batch results across arrival orders, batch boundaries and restarts."""

import random
from collections import Counter
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from skyledger import Database, Store
from skyledger.jobs import streams
from skyledger.jobs.sql import get_job_sql
from skyledger.sources.database import read_table
from skyledger.streaming.feeds import FileStreamSource
from skyledger.streaming.flights import FlightStatus
from skyledger.streaming.legs import LegDistances
from skyledger.streaming.reconciliation import StreamingReconciliation
from skyledger.streaming.sales import SeatClaims, TicketDemand
from tests.support.airline import TABLES
from tests.support.model import ReferenceModel, deduplicate_requests
from tests.support.tables import (
    make_arrow_table,
    assert_same_rows,
    read_rows,
    collect_rows,
    run_sql,
    collect_sorted_tuples,
    write_data_dir,
)


class ShuffledFileSource:
    """Writes a table as randomly ordered part files; for requests, each part has duplicate rows."""

    def __init__(self, spark, folder: Path, data_dir: str, table="requests", parts=3):
        rows = read_rows(data_dir, table)
        random.Random(3).shuffle(rows)
        duplicates = rows[: 300 * parts : parts] if table == "requests" else []
        self.parts = [rows[start::parts] + duplicates for start in range(parts)]
        self.folder = folder / "inbox"
        self.table = table
        self.delivered = 0
        self.folder.mkdir()
        self.feed = FileStreamSource(spark, str(self.folder), table, files_per_batch=1)

    def deliver(self, num_files=1):
        for part_index in range(self.delivered, self.delivered + num_files):
            temp_path = self.folder / f"_part-{part_index}.parquet"
            pq.write_table(
                make_arrow_table(self.table, self.parts[part_index]), temp_path
            )
            temp_path.rename(self.folder / f"part-{part_index}.parquet")
        self.delivered += num_files


def run_with_injected_crash(make_job, monkeypatch, after_publishing):
    """Run a job and make its next micro-batch fail just before or just after publishing."""
    original_publish = Store.publish

    def failing_publish(store, *args, **kwargs):
        if after_publishing:
            original_publish(store, *args, **kwargs)
        raise OSError("power cut")

    with monkeypatch.context() as patch:
        patch.setattr(Store, "publish", failing_publish)
        with pytest.raises(StreamingQueryException, match="power cut"):
            make_job().run()


def run_with_restarts(source, make_job, monkeypatch, after_publishing=True):
    source.deliver()
    make_job().run()
    source.deliver(len(source.parts) - 1)
    run_with_injected_crash(make_job, monkeypatch, after_publishing)
    return make_job().run()


def run_batch_query(data_dir, job_name):
    return run_sql(data_dir, get_job_sql(job_name)).to_pylist()


@pytest.mark.parametrize(
    "name, job_class, table",
    [
        ("stream_ticket_demand", TicketDemand, "demand"),
        ("stream_seat_claims", SeatClaims, "seat_map"),
        ("stream_leg_distances", LegDistances, "legs"),
    ],
)
def test_streaming_aggregates_match_batch(
    spark, messy_dir, tmp_path, target, monkeypatch, name, job_class, table
):
    source = ShuffledFileSource(spark, tmp_path, messy_dir)
    db = Database.open(spark, messy_dir)
    job = run_with_restarts(
        source, lambda: job_class(db, source.feed, target), monkeypatch
    )
    result = job.read(table).drop("departure", "arrival")
    assert_same_rows(collect_rows(result), run_batch_query(messy_dir, name))


@pytest.mark.parametrize("after_publishing", [False, True])
def test_streaming_reconciliation_matches_batch(
    spark, messy_dir, tmp_path, target, monkeypatch, after_publishing
):
    source = ShuffledFileSource(spark, tmp_path, messy_dir, "snapshot_rows")
    expected_df = read_table(spark, messy_dir, "snapshot_rows")
    make_job = partial(StreamingReconciliation, expected_df, source.feed, target)
    result = run_with_restarts(source, make_job, monkeypatch, after_publishing).read(
        "verdicts"
    )
    assert_same_rows(
        collect_rows(result), run_batch_query(messy_dir, "stream_reconciliation")
    )


def compute_reference_flight_states(data_dir):
    model = ReferenceModel(data_dir)
    operations = ["flight_takeoff", "flight_landing"]
    requests = deduplicate_requests(read_rows(data_dir, "requests"))
    requests = model.located_calls(
        [req for req in requests if req.operation in operations], bool
    )
    statuses = model.apply_one_by_one(requests, operations)
    counts = Counter(
        (req.at.flight.flight_id, req.operation, statuses[req.request_seq])
        for req in requests
    )
    return [
        {
            "flight_id": flight_id,
            "progress": flight.progress,
            "airplane_status": flight.airplane_status.lower(),
            "next_time": flight.next_time,
            "takeoffs": counts[flight_id, "flight_takeoff", "applied"],
            "landings": counts[flight_id, "flight_landing", "applied"],
            "delays": counts[flight_id, "flight_takeoff", "delayed"],
            "rejected": sum(
                counts[flight_id, operation, "rejected"] for operation in operations
            ),
        }
        for flight_id, flight in {
            req.at.flight.flight_id: req.at.flight for req in requests
        }.items()
    ]


def test_flight_status_matches_sequential_processing(spark, data_dir):
    result = collect_rows(streams.stream_flight_status(spark, data_dir))
    assert_same_rows(result, compute_reference_flight_states(data_dir))
    for column in ("takeoffs", "landings", "delays"):
        assert max(row[column] for row in result) > 1


def test_flight_status_handles_late_requests(
    spark, messy_dir, tmp_path, target, monkeypatch
):
    source = ShuffledFileSource(spark, tmp_path, messy_dir)
    db = Database.open(spark, messy_dir)
    job = run_with_restarts(
        source, lambda: FlightStatus(db, source.feed, target), monkeypatch
    )
    assert_same_rows(
        collect_rows(job.read("states")), compute_reference_flight_states(messy_dir)
    )


def deliver(folder, file_index, *requests):
    folder.mkdir(exist_ok=True)
    rows = [
        dict(req, request_seq=100 * file_index + offset)
        for offset, req in enumerate(requests)
    ]
    pq.write_table(make_arrow_table("requests", rows), folder / f"{file_index}.parquet")
    return str(folder)


def test_stored_tables_are_only_read_before_first_batch(spark, tmp_path):
    db = Database.open(spark, write_data_dir(tmp_path / "airline", TABLES))
    purchase = {"operation": "purchase_ticket_and_seat", "flight_id": "k_1"}
    landing = {"operation": "flight_landing", "flight_id": "k_2"}
    later_requests = [
        purchase | {"seat_number": "1a"},
        purchase | {"seat_number": "9Z"},
        landing,
    ]
    for file_index, (initial_db, requests) in enumerate(
        [(db, []), (None, later_requests)]
    ):
        source = FileStreamSource(
            spark, deliver(tmp_path / "inbox", file_index, *requests)
        )
        seats = (
            SeatClaims(initial_db, source, str(tmp_path / "seats"))
            .run()
            .read("seat_map")
        )
        states = (
            FlightStatus(initial_db, source, str(tmp_path / "states"))
            .run()
            .read("states")
        )
    assert collect_sorted_tuples(seats, "flight_id", "seat_number") == [("K_1", "9z")]
    assert collect_sorted_tuples(states, "flight_id", "airplane_status") == [
        ("K_2", "on_ground")
    ]


def test_state_lookup_pushes_down_bucket_filter_for_batch_keys(
    spark, messy_dir, tmp_path, capsys
):
    source = ShuffledFileSource(spark, tmp_path, messy_dir, "snapshot_rows").feed
    snapshots = read_table(spark, messy_dir, "snapshot_rows")
    job = StreamingReconciliation(snapshots, source, str(tmp_path / "target")).run()
    (matched_df,) = job.concerning(
        spark.sql("SELECT 0L AS step_id, 14 AS dataset"), "expected"
    )
    matched_df.explain("formatted")
    assert "EqualTo(_bucket" in capsys.readouterr().out
    assert (
        matched_df.count()
        == job.read("expected").where("step_id = 0 AND dataset = 14").count()
        > 0
    )


def test_leg_lookup_pushes_down_bucket_filter_for_batch_routes(
    spark, tmp_path, target, capsys
):
    db = Database.open(spark, write_data_dir(tmp_path / "airline", TABLES))
    job = FlightStatus(
        db, FileStreamSource(spark, deliver(tmp_path / "inbox", 0)), target
    ).run()
    flight_df = job.read("flights").where("flight_id = 'K_1'")
    (legs_df,) = job.concerning(flight_df, "legs")
    legs_df.explain("formatted")
    assert "EqualTo(_bucket" in capsys.readouterr().out
    assert 0 < legs_df.count() == job.read("legs").join(flight_df, "route_id").count()


def test_running_job_picks_up_new_files(spark, messy_dir, tmp_path, target):
    source = ShuffledFileSource(spark, tmp_path, messy_dir, parts=2)
    polling_source = FileStreamSource(
        spark, source.feed.path, interval="100 milliseconds"
    )
    job = TicketDemand(Database.open(spark, messy_dir), polling_source, target)
    query, request_counts = job.start(), []
    try:
        for num_files in (0, 1, 1):
            source.deliver(num_files)
            query.processAllAvailable()
            request_counts.append(
                sum(row["num_requests"] for row in collect_rows(job.read("demand")))
            )
    finally:
        query.stop()
    assert 0 == request_counts[0] < request_counts[1] < request_counts[2]
    assert_same_rows(
        collect_rows(job.read("demand")),
        run_batch_query(messy_dir, "stream_ticket_demand"),
    )


def test_missing_source_path_raises_error(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        streams.stream_ingest_requests(spark, str(tmp_path))
