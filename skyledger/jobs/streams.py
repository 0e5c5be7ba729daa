"""Streaming jobs that use a table in the data directory as their source.

Each job processes the available files, stops, and returns its result table. Rerunning with the
same `target` processes only new files. To run a job continuously, pass its class in
`skyledger.streaming` a `FileStreamSource` with a trigger interval.
"""

from pyspark.sql import DataFrame, SparkSession

from skyledger.jobs.targets import resolve_target_store
from skyledger.sources.database import Database, read_table
from skyledger.streaming.feeds import FileStreamSource
from skyledger.streaming.flights import FlightStatus, UnmatchedTakeoffs
from skyledger.streaming.legs import LegDistances
from skyledger.streaming.reconciliation import StreamingReconciliation
from skyledger.streaming.requests import LiveDatabase, RequestArchive
from skyledger.streaming.sales import SeatClaims, TicketDemand


def stream_ingest_requests(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Archive deduplicated requests by day, quarantine invalid ones, and return counts per day and kind."""
    return (
        RequestArchive(*_resolve_source_and_sink(spark, data_dir, target))
        .run()
        .summary()
    )


def stream_apply_requests(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Apply requests to all stored tables in micro-batches and return each request's outcome."""
    job = LiveDatabase(
        Database.open(spark, data_dir),
        *_resolve_source_and_sink(spark, data_dir, target),
    )
    return job.run().read("outcomes")


def stream_ticket_demand(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain hourly purchase request counts and fare totals per destination."""
    job = TicketDemand(
        Database.open(spark, data_dir),
        *_resolve_source_and_sink(spark, data_dir, target),
    )
    return job.run().read("demand")


def stream_seat_claims(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Track the first claimant of each available seat and the contention for it."""
    job = SeatClaims(
        Database.open(spark, data_dir),
        *_resolve_source_and_sink(spark, data_dir, target),
    )
    return job.run().read("seat_map")


def stream_leg_distances(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain a copy of the legs table with the latest distance correction applied to each leg."""
    job = LegDistances(
        Database.open(spark, data_dir),
        *_resolve_source_and_sink(spark, data_dir, target),
    )
    return job.run().read("legs").drop("departure", "arrival")


def stream_flight_status(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update each flight's progress, status and next time from takeoff and landing requests."""
    job = FlightStatus(
        Database.open(spark, data_dir),
        *_resolve_source_and_sink(spark, data_dir, target),
    )
    return job.run().read("states")


def stream_unanswered_takeoffs(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Track takeoff requests not followed by a landing request for the same flight within a day."""
    return (
        UnmatchedTakeoffs(*_resolve_source_and_sink(spark, data_dir, target))
        .run()
        .read("open_takeoffs")
    )


def stream_reconciliation(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update each capture's reconciliation result as its actual rows arrive."""
    expected_df = read_table(spark, data_dir, "snapshot_rows")
    job = StreamingReconciliation(
        expected_df, *_resolve_source_and_sink(spark, data_dir, target, "snapshot_rows")
    )
    return job.run().read("verdicts")


def _resolve_source_and_sink(
    spark: SparkSession, data_dir: str, target: str | None, table: str = "requests"
) -> tuple[FileStreamSource, str]:
    """Return a job's streaming source and output location."""
    source = FileStreamSource(spark, f"{data_dir}/{table}.parquet", table)
    return source, resolve_target_store(spark, data_dir, target).location
