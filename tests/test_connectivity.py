"""Test the network jobs against reference implementations of standard graph algorithms."""

import heapq
from collections import Counter, defaultdict

import numpy as np
import pytest

from skyledger import Database
from skyledger.jobs import analytics
from skyledger.jobs.sql import prepend_shared_ctes
from skyledger.operators import connectivity
from tests.support.graphs import find_connected_components
from tests.support.tables import (
    read_rows,
    run_sql,
    text_order,
    collect_sorted_tuples,
    write_data_dir,
)


@pytest.fixture(scope="module")
def sparse_dir(tmp_path_factory):
    """Write a directed path with an equal-distance shortcut, a two-node cycle and a self-loop."""
    edges = [(f"c{n}", f"c{n + 1}", 100) for n in range(14)] + [("c0", "c3", 300)]
    edges += [("x", "Y", 5), ("Y", "x", 5), ("z", "z", 1)]
    tables = {
        "legs": [
            (f"l{n}", miles, src, dst) for n, (src, dst, miles) in enumerate(edges)
        ],
        "route_paths": [(f"r{n}", f"l{n}", 1) for n in range(len(edges))],
        "airplanes": [("A", "t", 1, 200)],
        "flights": [
            (f"f{n}", f"r{n}", "A", "t", 0, "on_ground", 3600 * n)
            for n in range(len(edges))
        ],
    }
    return write_data_dir(tmp_path_factory.mktemp("sparse"), tables)


@pytest.fixture(params=["sample_dir", "messy_dir", "sparse_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_query(data_dir, statement):
    return [
        tuple(row.values())
        for row in run_sql(data_dir, prepend_shared_ctes(statement)).to_pylist()
    ]


def get_busiest_airports(departures, k):
    counts = Counter(departures)
    return sorted(counts, key=lambda airport: (-counts[airport], text_order(airport)))[
        :k
    ]


def test_shortest_distances_match_dijkstra(spark, data_dir):
    served_legs = run_query(
        data_dir,
        """SELECT DISTINCT leg_id, departure, arrival, distance
           FROM route_path JOIN flights USING (route_id) WHERE distance > 0""",
    )
    adjacency = defaultdict(list)
    for _, departure, arrival, distance in served_legs:
        adjacency[departure].append((arrival, distance))
    expected = []
    for hub in get_busiest_airports([leg[1] for leg in served_legs], 10):
        visited, queue = set(), [(0, 0, hub)]
        while queue:
            total_distance, leg_count, airport = heapq.heappop(queue)
            if airport not in visited:
                visited.add(airport)
                expected += [(hub, airport, total_distance, leg_count)] * (
                    airport != hub
                )
                for arrival, distance in adjacency[airport]:
                    heapq.heappush(
                        queue, (total_distance + distance, leg_count + 1, arrival)
                    )
    assert collect_sorted_tuples(
        analytics.shortest_distances(spark, data_dir)
    ) == sorted(expected)


def test_earliest_arrivals_match_breadth_first_search(spark, data_dir):
    hubs = get_busiest_airports(
        [leg["departure"] for leg in read_rows(data_dir, "legs")], 1
    )
    statement = "SELECT departure, arrival, leaves_at, lands_at FROM timetable WHERE NOT under_way"
    unvisited = set(run_query(data_dir, statement))
    frontier, landings, leg_count = (
        {leg for leg in unvisited if leg[0] in hubs},
        defaultdict(list),
        1,
    )
    while frontier:
        unvisited -= frontier
        for _, arrival, _, lands_at in frontier:
            landings[arrival].append((lands_at, leg_count))
        frontier = {
            b
            for b in unvisited
            if any(a[1] == b[0] and b[2] >= a[3] + 1800 for a in frontier)
        }
        leg_count += 1
    expected = [
        (stop, *min(times)) for stop, times in landings.items() if stop not in hubs
    ]
    assert collect_sorted_tuples(
        analytics.earliest_arrivals(spark, data_dir)
    ) == sorted(expected)


def test_airport_rank_matches_exact_pagerank_within_tolerance(spark, data_dir):
    statement = (
        "SELECT departure, arrival FROM route_path JOIN flights USING (route_id)"
    )
    edges = run_query(data_dir, statement)
    airports = sorted({airport for edge in edges for airport in edge})
    result = collect_sorted_tuples(analytics.airport_rank(spark, data_dir))
    in_degrees = Counter(arrival for _, arrival in edges)
    assert [row[:2] for row in result] == [
        (airport, in_degrees[airport]) for airport in airports
    ]
    if not airports:
        return

    size = len(airports)
    index = {airport: n for n, airport in enumerate(airports)}
    weights = np.zeros((size, size))
    for departure, arrival in edges:
        weights[index[arrival], index[departure]] += 1
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(size) - 0.85 * weights / weights.sum(axis=0)
    scores = [row[2] for row in result]
    assert scores == pytest.approx(
        np.linalg.solve(coefficients, np.full(size, 0.15 / size)), rel=1e-3
    )
    assert sum(scores) == pytest.approx(1, abs=1e-9)


def test_airline_networks_match_connected_components(spark, data_dir):
    edges = run_query(
        data_dir,
        """SELECT support_airline, departure, arrival
           FROM route_path JOIN flights USING (route_id) WHERE support_airline IS NOT NULL""",
    )
    expected = []
    for members in find_connected_components(
        ((airline, src), (airline, dst)) for airline, src, dst in edges
    ):
        component_id = min((airport for _, airport in members), key=text_order)
        expected += [(*member, component_id, len(members)) for member in members]
    assert collect_sorted_tuples(analytics.airline_networks(spark, data_dir)) == sorted(
        expected
    )
    edges_per_task = len(expected) // 4 + 1
    multi_task_df = connectivity.airline_networks(
        Database.open(spark, data_dir), edges_per_task
    )
    assert collect_sorted_tuples(multi_task_df) == sorted(expected)


def test_linked_flight_groups_match_connected_components(spark, data_dir):
    flights = {flight["flight_id"]: flight for flight in read_rows(data_dir, "flights")}
    tickets = read_rows(data_dir, "tickets")
    edges = [
        (t["carrier"], (t["customer"],)) for t in tickets if t["carrier"] in flights
    ]
    for flight_id, flight in flights.items():
        airplane = flight["support_airline"], flight["support_tail"]
        edges.append((flight_id, flight_id if None in airplane else airplane))
    expected = []
    for nodes in find_connected_components(edges):
        members = sorted(nodes & flights.keys(), key=text_order)
        expected += [(member, members[0], len(members)) for member in members]
    assert collect_sorted_tuples(
        analytics.linked_flight_groups(spark, data_dir)
    ) == sorted(expected)
    edges_per_task = len(expected) // 4 + 1
    multi_task_df = connectivity.linked_flight_groups(
        Database.open(spark, data_dir), edges_per_task
    )
    assert collect_sorted_tuples(multi_task_df) == sorted(expected)
