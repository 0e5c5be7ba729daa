"""Test projection jobs on a synthetic linear network against hand-computed results."""

import pytest

from skyledger.jobs import analytics
from tests.support.airline import SECONDS_PER_HOUR
from tests.support.tables import collect_sorted_tuples, write_data_dir

# At a speed of 100, the legs take one, two and three hours.
NETWORK_TABLES = {
    "airports": [(code, None, code, "NX", f"hall_{code}") for code in "ABCDE"],
    "legs": [("ab", 100, "A", "B"), ("bc", 200, "B", "C"), ("cd", 300, "C", "D")],
    "route_paths": [
        *[("line", leg, n) for n, leg in enumerate(["ab", "bc", "cd"], start=1)],
        ("in", "ab", 1),
        ("out", "bc", 1),
    ],
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a job runner that gives each flight its own jet, or a prop if it is named "prop"."""

    def run_job(job, flights, **tables):
        tables["flights"] = [
            (name, route, "Kite", name, *rest) for name, route, *rest in flights
        ]
        tables["airplanes"] = [
            ("Kite", name, 9, 100, f"on_{name}", "prop" if name == "prop" else "jet")
            for name, *_ in flights
        ]
        return collect_sorted_tuples(
            job(spark, write_data_dir(tmp_path, NETWORK_TABLES | tables))
        )

    return run_job


def test_layover_window_is_inclusive_and_excludes_same_flight(run):
    layovers = (1799, 1800, 3 * SECONDS_PER_HOUR, 3 * SECONDS_PER_HOUR + 1)
    flights = [(f"w{layover}", "out", 0, "on_ground", layover) for layover in layovers]
    flights += [
        ("early", "line", 1, "in_flight", 0),
        ("late", "line", 1, "in_flight", 1),
    ]
    result = run(analytics.connection_counts, flights)
    assert result[:6] == [
        ("early", 1, "B", 3, 1800),
        ("early", 2, "C", 1, 3601),
        ("early", 3, "D", 0, None),
        ("late", 1, "B", 3, 3599),
        ("late", 2, "C", 1, 3599),
        ("late", 3, "D", 0, None),
    ]


def test_back_to_back_turnarounds_do_not_overlap(run):
    times = (
        -SECONDS_PER_HOUR,
        0,
        SECONDS_PER_HOUR,
        2 * SECONDS_PER_HOUR - 1,
        9 * SECONDS_PER_HOUR,
        9 * SECONDS_PER_HOUR,
        None,
    )
    flights = [(f"f{n}", "in", 1, "in_flight", time) for n, time in enumerate(times)]
    flights.append(("night", "out", 0, "on_ground", 23 * SECONDS_PER_HOUR))
    assert run(analytics.airport_peak_occupancy, flights) == [
        ("B", 6, 2, 2 * SECONDS_PER_HOUR - 1),
        ("C", 1, 1, 25 * SECONDS_PER_HOUR),
    ]


def test_classifies_stranded_passengers_by_reason(run):
    trips = {
        "arrived": ("at_c", "hall_B", "B"),
        "origin": ("at_c", "on_at_c", "A"),
        "behind": ("at_c", "on_at_c", "B"),
        "getting_off": ("at_c", "on_at_c", "C"),
        "at_the_gate": ("at_c", "hall_C", "D"),
        "left": ("at_c", "hall_B", "D"),
        "on_the_way": ("to_b", "hall_C", "D"),
        "beyond": ("to_b", "hall_C", "B"),
    }
    result = run(
        analytics.stranded_passengers,
        [("at_c", "line", 2, "on_ground", 0), ("to_b", "line", 1, "in_flight", 0)],
        persons=[
            (name, "Ida", None, location, True)
            for name, (_, location, _) in trips.items()
        ],
        tickets=[
            (name, 1, flight, name, dest) for name, (flight, _, dest) in trips.items()
        ],
    )
    assert {row[0]: row[-1] for row in result} == {
        "origin": "off_route",
        "behind": "passed",
        "left": "not_collected",
        "beyond": "not_collected",
    }


def test_passengers_earn_miles_up_to_first_remaining_destination(run):
    trips = {
        "two": ("to_b", "DC"),
        "none": ("to_b", ""),
        "here": ("at_c", "CD"),
        "past": ("at_c", "B"),
    }
    people = [
        (name, "Ida", None, f"on_{flight}", True, 5)
        for name, (flight, _) in trips.items()
    ]
    people += [
        ("crew", "Jon", None, "on_to_b", False),
        ("new", "Kim", None, "on_at_c", True),
    ]
    assert run(
        analytics.projected_miles,
        [("at_c", "line", 2, "on_ground", 0), ("to_b", "line", 1, "in_flight", 0)],
        persons=people,
        tickets=[
            (n + dest, 1, f, n, dest)
            for n, (f, dests) in trips.items()
            for dest in dests
        ],
    ) == [
        ("at_c", "here", 0, 0, "C", 5),
        ("at_c", "new", 1, 300, "D", None),
        ("at_c", "past", 1, 300, "D", 305),
        ("to_b", "none", 3, 600, "D", 605),
        ("to_b", "two", 2, 300, "C", 305),
    ]


def test_jets_are_staffed_first_and_by_seniority(run):
    pilots = [
        ("both", "x1", 9, None, None, ["JET", "prop"]),
        ("unknown", "x2", None, "Kite", None, ["jet"]),
        ("junior", "x3", 1, None, None, ["jet"]),
        ("busy", "x4", 50, "Kite", "soon", ["jet"]),
        ("away", "x5", 50, None, None, ["jet", "prop"]),
    ]
    times = {"prop": 0, "soon": SECONDS_PER_HOUR, "untimed": None}
    assert run(
        analytics.staff_short_airplanes,
        [(name, "in", 0, "on_ground", time) for name, time in times.items()],
        pilots=pilots,
        persons=[
            (p, "Ida", None, "hall_E" if p == "away" else "hall_A", True)
            for p, *_ in pilots
        ],
    ) == [
        ("prop", 1, "A", None),
        ("soon", 1, "A", "both"),
        ("untimed", 1, "A", "junior"),
        ("untimed", 2, "A", "unknown"),
    ]
