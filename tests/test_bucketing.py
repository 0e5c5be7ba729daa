"""Test that bucketed tables join without a shuffle, even after changes, with identical results."""

import pytest

from skyledger import Database, Store
from skyledger.cli import discover_jobs
from skyledger.jobs import changes, loading
from skyledger.jobs.sql import get_job_sql
from tests.support.airline import TABLES, with_unrelated_flights
from tests.support.model import ReferenceModel, deduplicate_requests
from tests.support.tables import (
    assert_same_rows,
    assert_same_state,
    read_rows,
    collect_rows,
    run_sql,
    collect_sorted_tuples,
    write_data_dir,
)


@pytest.fixture(scope="module")
def bucketed_dir(spark, sample_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("bucketed"))
    layout_df = loading.bucket_tables(spark, sample_dir, output_dir)
    assert collect_sorted_tuples(layout_df, "is_bucketed") == [(True,)] * 4
    return output_dir


@pytest.fixture
def shuffles_in(spark, settings, capsys):
    """Return a function counting shuffles and rows in the ticket-flight and person-pilot joins."""

    def count_shuffles_and_rows(data_dir):
        settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
        db = Database.open(spark, data_dir)
        bookings_df = db.tickets.withColumnRenamed("carrier", "flight_id").join(
            db.flights, "flight_id"
        )
        joins = [bookings_df, db.persons.join(db.pilots, "person_id")]
        capsys.readouterr()
        for joined_df in joins:
            joined_df.explain()
        return capsys.readouterr().out.count("Exchange"), [
            joined_df.count() for joined_df in joins
        ]

    return count_shuffles_and_rows


def test_joins_on_bucket_keys_avoid_shuffle(
    spark, sample_dir, bucketed_dir, shuffles_in
):
    shuffles, row_counts = shuffles_in(sample_dir)
    assert shuffles == 4 and shuffles_in(bucketed_dir) == (0, row_counts)
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_changes_preserve_bucketing(
    spark, sample_dir, bucketed_dir, tmp_path, shuffles_in
):
    changes.purchase_tickets(spark, bucketed_dir, str(tmp_path / "sold"))
    changes.cascade_rekey(spark, str(tmp_path / "sold"), str(tmp_path / "renamed"))

    model = ReferenceModel(sample_dir)
    calls = deduplicate_requests(read_rows(sample_dir, "requests"))
    operations = [
        "purchase_ticket_and_seat",
        "rename_flight",
        "rename_airplane",
        "rename_airport",
    ]
    model.apply(calls, operations)
    assert_same_state(Store(spark, str(tmp_path / "renamed")).current(), model)
    booking_count = sum(
        bool(model.flights.exact(ticket.carrier)) for ticket in model.tickets
    )
    shuffles, row_counts = shuffles_in(str(tmp_path / "renamed"))
    assert (shuffles, row_counts[0]) == (0, booking_count)


@pytest.mark.parametrize("job", ["flight_load", "board_passengers"])
def test_bucketing_preserves_job_results(
    spark, sample_dir, bucketed_dir, settings, job
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    expected = run_sql(sample_dir, get_job_sql(job)).to_pylist()
    assert_same_rows(collect_rows(discover_jobs()[job](spark, bucketed_dir)), expected)


def test_table_with_hot_key_is_not_bucketed(spark, tmp_path, target):
    tables = with_unrelated_flights(1000)
    tables["tickets"] += [(f"hot{i}", *TABLES["tickets"][0][1:]) for i in range(500)]
    data_dir = write_data_dir(tmp_path / "airline", tables)
    layout_df = loading.bucket_tables(spark, data_dir, target, rows_per_bucket=100)
    assert collect_sorted_tuples(layout_df.where("NOT is_bucketed"), "table_name") == [
        ("tickets",)
    ]
    version = Store(spark, target).current()
    assert version.buckets.keys() == {"flights", "persons", "pilots"}
    assert_same_state(version, ReferenceModel(data_dir))


def test_empty_tables_can_be_bucketed_and_changed(spark, empty_dir, tmp_path, target):
    loading.bucket_tables(spark, empty_dir, target)
    assert changes.retire_flights(spark, target, str(tmp_path / "retired")).isEmpty()
    assert Database.open(spark, str(tmp_path / "retired")).tickets.isEmpty()
