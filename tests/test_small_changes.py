"""A small change to a large database shuffles and writes little. The airline is made up."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, isnull

from skyledger import Database, Store
from skyledger.jobs import changes, loading
from skyledger.sources.database import read_table
from skyledger.sources.literals import literal_table
from skyledger.sources.schemas import STORED_TABLES
from tests.support.ahead import started_ahead
from tests.support.airline import TABLES, with_unrelated_flights
from tests.support.costs import measured
from tests.support.model import ReferenceModel, deduplicate_requests
from tests.support.tables import (
    make_arrow_table,
    assert_same_state,
    read_rows,
    rows_written,
    collect_sorted_tuples,
    write_data_dir,
)

BYSTANDERS, FILES = 5000, 20
PURCHASE = {"flight_id": "k_1", "person_id": "P8", "airport_id": "bra", "cost": 5}
NEW_PILOT = {
    "first_name": "Quin",
    "location_id": "hall_a",
    "tax_id": "x50",
    "experience": 1,
}

# Per job: its operation, the arguments of one call that applies, and the tables that it changes.
INSERT_CASES = {
    "add_airplanes": (
        "add_airplane",
        {"airline_id": "kite", "tail_num": "k9", "seat_capacity": 4, "speed": 90},
        "airplanes",
    ),
    "add_airports": (
        "add_airport",
        {"airport_id": "DUN", "city": "Du", "state": "NX"},
        "airports",
    ),
    "add_persons": ("add_person", {"person_id": "p50", **NEW_PILOT}, "persons pilots"),
    "offer_flights": (
        "offer_flight",
        {"flight_id": "K_9", "route_id": "SOUTH"},
        "flights",
    ),
    "purchase_tickets": (
        "purchase_ticket_and_seat",
        {"ticket_id": "t9", "seat_number": "9A", **PURCHASE},
        "tickets",
    ),
    "start_routes": (
        "start_route",
        {"route_id": "north", "leg_id": "ba"},
        "route_paths",
    ),
    "extend_routes": (
        "extend_route",
        {"route_id": "loop", "leg_id": "ab"},
        "route_paths",
    ),
}
REWRITE_CASES = {
    "grant_pilot_licenses": (
        "grant_pilot_license",
        {"person_id": "p1", "license": "x"},
        "pilots",
    ),
    "land_flights": ("flight_landing", {"flight_id": "k_2"}, "flights persons pilots"),
    "take_off_flights": ("flight_takeoff", {"flight_id": "k_1"}, "flights"),
    "board_passengers": ("passengers_board", {"flight_id": "F7"}, "persons"),
    "assign_pilots": (
        "assign_pilot",
        {"flight_id": "k_1", "person_id": "p29"},
        "persons pilots",
    ),
    "recycle_crews": ("recycle_crew", {"flight_id": "k_3"}, "persons pilots"),
    "retire_flights": ("retire_flight", {"flight_id": "F7"}, "flights tickets"),
    "remove_passenger_roles": (
        "remove_passenger_role",
        {"person_id": "p8"},
        "persons tickets",
    ),
    "remove_pilot_roles": ("remove_pilot_role", {"person_id": "p29"}, "pilots"),
    "cascade_rekey": (
        "rename_flight",
        {"flight_id": "F7", "new_id": "G7"},
        "flights tickets",
    ),
}


@pytest.fixture(scope="module")
def large_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("large") / "a b%20é"
    return write_data_dir(folder, with_unrelated_flights(BYSTANDERS), FILES)


@pytest.fixture(scope="module")
def single_calls(request, spark, large_dir, tmp_path_factory):
    """For each job: the folder of its one call, its target, and what it cost."""
    session = spark.newSession()
    folder = tmp_path_factory.mktemp("calls")
    # A batch of one call may be broadcast, but no column of a stored table.
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")

    def run(job):
        operation, arguments, _ = (INSERT_CASES | REWRITE_CASES)[job]
        calls = [dict(arguments, request_seq=1, operation=operation)]
        log = write_data_dir(folder / job, {"requests": calls})
        target = f"{folder}/{job}-target"
        with measured(session, folder) as costs:
            getattr(changes, job)(session, large_dir, target, log)
        return log, target, costs

    with started_ahead(request, run) as runs:
        yield runs


@pytest.mark.parametrize("job", INSERT_CASES | REWRITE_CASES)
def test_one_call_costs_a_row_or_a_file(spark, large_dir, single_calls, job):
    operation, _, tables = (INSERT_CASES | REWRITE_CASES)[job]
    log, target, costs = single_calls[job].result()
    assert 0 < costs["rows_shuffled"] < BYSTANDERS / 10

    version = Store(spark, target).current()
    written = rows_written(version, STORED_TABLES)
    assert written.keys() == set(tables.split())
    assert max(written.values()) <= (
        1 if job in INSERT_CASES else BYSTANDERS // FILES + 1
    )
    model = ReferenceModel(large_dir)
    assert model.apply(
        deduplicate_requests(read_rows(log, "requests")), [operation]
    ) == {1: "applied"}
    assert_same_state(version, model)


def test_a_delete_that_reaches_no_row_writes_nothing(spark, large_dir, target):
    changes.purge_free_tickets(spark, large_dir, target)
    assert Store(spark, target).current().paths["tickets"] == [
        f"file:{large_dir}/tickets.parquet"
    ]


def test_any_series_of_edits_equals_editing_a_list(spark, target):
    rng = random.Random(4)
    store = Store(spark, target)
    expected = {key: key for key in range(60)}
    first = spark.range(60, numPartitions=12).selectExpr("id", "id AS value")
    table = store.publish({"numbers": first}).stored("numbers")
    for step in range(15):
        key, new = rng.choice(sorted(expected)), 100 + step
        named = literal_table(spark, [(key, new)], "id long, new long")
        if step % 5 == 0:
            table, expected[new] = table.insert(named, id="new", value="0"), 0
        elif step % 5 == 1:
            table, expected[new] = table.update(named, "id", id="new"), expected.pop(
                key
            )
        elif step % 5 == 2:
            table = table.update_where(col("id") >= 100, value="value + 1")
            expected = {key: value + (key >= 100) for key, value in expected.items()}
        elif step % 5 == 3:
            table = table.delete(named.select("id")).staged()
            del expected[key]
        else:
            table = table.delete_where(col("value") == 2)
            expected = {key: value for key, value in expected.items() if value != 2}
            assert dict(collect_sorted_tuples(table.rows)) == expected
            table = store.publish({"numbers": table}).stored("numbers")
            assert collect_sorted_tuples(table.rows) == sorted(expected.items())
    assert sum("v000001" in path for path in table.files.paths) >= 5


def test_a_table_partitioned_into_folders_is_edited_twice(spark, tmp_path, target):
    tickets = spark.createDataFrame(make_arrow_table("tickets", TABLES["tickets"]))
    tickets.write.partitionBy("deplane_at").parquet(
        str(tmp_path / "data" / "tickets.parquet")
    )
    stored = Database.open(spark, str(tmp_path / "data")).stored("tickets")
    edited = (
        stored.delete_where(col("cost") == 300).staged().delete_where(isnull("cost"))
    )
    version = Store(spark, target).publish({"tickets": edited})
    assert collect_sorted_tuples(version.read("tickets")) == TABLES["tickets"][1:2]


def test_narrow_stored_and_wide_new_files_are_read_together(
    spark, samples, tmp_path, target
):
    outcomes = changes.add_persons(spark, f"{samples}/sf0.001", target)
    added = outcomes.where("reason IS NULL").count()
    size = len(read_rows(f"{samples}/sf0.001", "persons")) + added
    loading.reset_to_baseline(spark, target, str(tmp_path / "copy"))
    assert (
        len(collect_sorted_tuples(read_table(spark, str(tmp_path / "copy"), "persons")))
        == size
    )
