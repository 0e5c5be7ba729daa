"""Scenario tests on a small synthetic airline dataset, with hand-computed expected values."""

import pytest

from skyledger import Database, Store
from skyledger.jobs import changes, reconciliation, scenarios
from skyledger.operators import schedule
from skyledger.operators.changes import (
    day,
    registry,
)
from skyledger.sources.literals import literal_table
from tests.support.airline import SECONDS_PER_HOUR, TABLES
from tests.support.tables import (
    make_arrow_table,
    collect_sorted_tuples,
    collect_unpadded_tuples,
    write_data_dir,
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("airline"), TABLES)


@pytest.fixture
def db(spark, folder):
    return Database.open(spark, folder)


def apply_batch(operator, db, operation, *request_args):
    """Apply one batch of requests and return the updated database and each request's status."""
    rows = [
        dict(args, request_seq=seq, operation=operation)
        for seq, args in enumerate(request_args)
    ]
    change = operator(db, db.spark.createDataFrame(make_arrow_table("requests", rows)))
    updated_db = db.replace(
        **{name: table.staged() for name, table in change.tables.items()}
    )
    return updated_db, [
        status
        for _, status in collect_sorted_tuples(change.outcomes, "request_seq", "status")
    ]


def get_row(df, key, *columns):
    (row,) = collect_sorted_tuples(df.where(df[0] == key), *columns)
    return row


def test_next_flight_actions_limit_returns_prefix(db):
    all_actions = [
        (1, "K_1", "08:00:00", "depart"),
        (2, "K_3", "09:00:00", "finish"),
        (3, "K_2", "23:30:00", "land"),
    ]
    assert collect_sorted_tuples(schedule.next_flight_actions(db)) == all_actions
    assert (
        collect_sorted_tuples(schedule.next_flight_actions(db, k=1)) == all_actions[:1]
    )


def test_add_persons_ignores_pilot_arguments_without_tax_id(db):
    person_args = {
        "person_id": "p50",
        "first_name": "Quin",
        "location_id": "HALL_B",
        "miles": 3,
    }
    pilot_args = {"experience": 4, "airline_id": "Kite", "tail_num": "unknown"}
    updated_db, statuses = apply_batch(
        registry.add_persons, db, "add_person", person_args | pilot_args
    )
    assert statuses == ["applied"]
    assert get_row(updated_db.persons, "p50") == (
        "p50",
        "Quin",
        None,
        "hall_b",
        True,
        3,
    )
    assert collect_sorted_tuples(updated_db.pilots) == collect_sorted_tuples(db.pilots)


def test_grant_pilot_licenses_is_idempotent(db):
    grants = [
        {"person_id": "p29", "license": license_type}
        for license_type in ("jet", "Prop", "prop")
    ]
    db, statuses = apply_batch(
        registry.grant_pilot_licenses, db, "grant_pilot_license", *grants
    )
    assert statuses == ["rejected", "applied", "rejected"]
    db, statuses = apply_batch(
        registry.grant_pilot_licenses, db, "grant_pilot_license", *grants
    )
    assert statuses == ["rejected"] * 3
    assert get_row(db.pilots, "p29", "licenses") == (["JET", "Prop"],)


def test_route_rekey_cascades_to_flights_unless_route_has_legs(spark, tmp_path, target):
    flights = [
        *TABLES["flights"],
        ("K_5", "charter"),
        ("K_6", "charter"),
        ("K_7", "ferry"),
    ]
    expected = [
        ("airport", "ASH", "ASX", "rejected", None),
        ("route", "charter", "Special", "applied", 2),
        ("route", "ferry", "LOOP", "rejected", None),
        ("route", "ferry", "SPECIAL", "rejected", None),
        ("route", "south", "north", "rejected", None),
        ("ticket", "T1", "t8", "rejected", None),
        ("ticket", "t1", None, "rejected", None),
        ("ticket", "t1", "T2", "rejected", None),
        ("ticket", "t1", "x" * 51, "rejected", None),
        ("ticket", "t2", "special", "applied", 2),
        ("ticket", "t3", "a", "applied", 0),
        ("ticket", "t3", "b", "rejected", None),
    ]
    rename_rows = [row[:3] for row in expected] * 2
    renames_df = literal_table(
        spark, rename_rows, "entity string, old_id string, new_id string"
    )
    data_dir = write_data_dir(tmp_path / "airline", TABLES | {"flights": flights})
    result = changes.rekey_routes_and_tickets(spark, data_dir, renames_df, target)
    assert collect_sorted_tuples(result.drop("reason")) == expected
    db = Database.open(spark, target)
    route_ids = [
        route_id
        for _, route_id in collect_sorted_tuples(db.flights, "flight_id", "route_id")
    ]
    assert route_ids == ["south", "loop", "loop", "loop", "Special", "Special", "ferry"]
    seats_by_ticket = dict(collect_sorted_tuples(db.tickets, "ticket_id", "seats"))
    assert seats_by_ticket == {"t1": ["1A"], "special": ["1B", "1C"], "a": []}


def test_job_output_can_be_used_as_next_job_input(spark, folder, tmp_path):
    first_target = str(tmp_path / "first")
    second_target = str(tmp_path / "second")
    changes.fly_one_leg(spark, folder, first_target)
    assert collect_sorted_tuples(
        changes.fly_one_leg(spark, first_target, second_target)
    ) == [("K_1", "flown", 2, 17 * SECONDS_PER_HOUR, 0, 1, 600)]
    assert get_row(
        Database.open(spark, second_target).persons, "p29", "location_id"
    ) == ("hall_c",)


def write_request_log(tmp_path, *requests):
    """Write (operation, arguments) pairs as an ordered request log and return its directory."""
    rows = [
        dict(args, request_seq=seq, operation=operation)
        for seq, (operation, args) in enumerate(requests)
    ]
    return write_data_dir(tmp_path / "log", {"requests": rows})


def test_change_scenario_chains_four_jobs(spark, folder, tmp_path, target):
    reversed_operations = (
        "passengers_disembark",
        "flight_landing",
        "flight_takeoff",
        "passengers_board",
    )
    requests_dir = write_request_log(
        tmp_path,
        *[(operation, {"flight_id": "k_1"}) for operation in reversed_operations],
    )
    result = scenarios.run_change_scenario(spark, folder, target, requests_dir)
    assert collect_unpadded_tuples(result) == [
        (600, 14, "p29#noa##cabin_1", "added"),
        (600, 14, "p29#noa##hall_a", "removed"),
        (600, 14, "p8#max##cabin_1", "added"),
        (600, 14, "p8#max##hall_a", "removed"),
        (600, 21, "k_1#south#kite#k1#0#on_ground#08:00:00", "removed"),
        (600, 21, "k_1#south#kite#k1#1#in_flight#12:00:00", "added"),
        (601, 14, "p29#noa##cabin_1", "added"),
        (601, 14, "p29#noa##hall_a", "removed"),
        (601, 14, "p8#max##hall_a", "removed"),
        (601, 14, "p8#max##hall_b", "added"),
        (601, 15, "p1#x1#10#kite#k1", "removed"),
        (601, 15, "p1#x1#11#kite#k1", "added"),
        (601, 17, "p29#0", "removed"),
        (601, 17, "p29#800", "added"),
        (601, 17, "p8#100", "removed"),
        (601, 17, "p8#900", "added"),
        (601, 21, "k_1#south#kite#k1#0#on_ground#08:00:00", "removed"),
        (601, 21, "k_1#south#kite#k1#1#on_ground#13:00:00", "added"),
    ]
    takeoff_version = Store(spark, f"{target}/2-take_off_flights").current()
    assert collect_sorted_tuples(
        takeoff_version.read("outcomes"), "request_seq", "status"
    ) == [(2, "applied")]
    assert get_row(takeoff_version.read("flights"), "K_1", "airplane_status") == (
        "in_flight",
    )
    assert collect_sorted_tuples(
        reconciliation.snapshot_changes(spark, target)
    ) == collect_sorted_tuples(result)


def test_advance_until_simulates_full_day(db):
    effects = day.advance_until(db).effects
    assert collect_sorted_tuples(effects.drop("progress", "airplane_status")) == [
        ("flight", "K_1", "deleted", None, None, None, None, None),
        (
            "flight",
            "K_2",
            "updated",
            24 * SECONDS_PER_HOUR + 1800,
            None,
            None,
            None,
            None,
        ),
        ("flight", "K_3", "deleted", None, None, None, None, None),
        ("person", "p1", "updated", None, "hall_c", None, None, None),
        ("person", "p2", "updated", None, "hall_c", None, None, None),
        ("person", "p29", "updated", None, "hall_c", 1400, None, None),
        ("person", "p31", "updated", None, "cabin_2", 840, None, None),
        ("person", "p4", "updated", None, "hall_a", 5, None, None),
        ("person", "p8", "updated", None, "hall_b", 900, None, None),
        ("pilot", "p1", "updated", None, None, None, 12, None),
        ("pilot", "p2", "updated", None, None, None, None, None),
        ("pilot", "p3", "updated", None, None, None, 2, "k2"),
        ("pilot", "p4", "updated", None, None, None, 7, None),
        *[
            ("ticket", f"t{n}", "deleted", None, None, None, None, None)
            for n in (1, 2, 3)
        ],
    ]


def test_replay_reports_rejection_reasons_without_recomputing_per_grant(
    spark, folder, tmp_path, caplog
):
    assignment = ("assign_pilot", {"flight_id": "K_3", "person_id": "p29"})
    licenses = [*[f"type{n}" for n in range(199)], "Prop"]
    grants = [
        ("grant_pilot_license", {"person_id": "P29", "license": license_type})
        for license_type in licenses
    ]
    requests_dir = write_request_log(
        tmp_path,
        assignment,
        *grants,
        grants[0],
        ("flight_landing", {"flight_id": "K_1"}),
    )
    with caplog.at_level("INFO", "skyledger.operators.replay"):
        result = changes.replay_requests_in_order(
            spark, folder, str(tmp_path / "after"), requests_dir
        )
    assert sum("recomputing" in message for message in caplog.messages) <= 6
    assert collect_sorted_tuples(
        result.where("status <> 'applied'"), "request_seq", "reason"
    ) == [
        (0, "the pilot lacks the licence"),
        (201, "the pilot holds this licence"),
        (202, "the flight is not airborne"),
    ]
    pilots = Database.open(spark, str(tmp_path / "after")).pilots
    assert get_row(pilots, "p29", "licenses") == (["JET", *licenses],)
