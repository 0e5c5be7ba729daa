"""Analytics jobs for schedules, fleet utilization, travellers and the route network.

Jobs that need intermediate tables publish their result to `target` and drop the intermediates.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skyledger.jobs.targets import publish_result
from skyledger.operators import connectivity, estimates, fleet, models, schedule, travel
from skyledger.sources.database import Database


def next_flight_actions(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """Return the `k` most urgent flights and the next action due for each."""
    return schedule.next_flight_actions(Database.open(spark, data_dir), k)


def departure_boards(spark: SparkSession, data_dir: str, lines: int = 10) -> DataFrame:
    """List the next departures at each airport, up to `lines` rows per airport."""
    return schedule.departure_boards(Database.open(spark, data_dir), lines)


def flight_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project departure and arrival times for the remaining legs of every flight."""
    return schedule.build_flight_timetable(Database.open(spark, data_dir))


def airport_peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each airport's peak number of concurrent flight turnarounds and when it occurs."""
    return schedule.compute_airport_peak_occupancy(Database.open(spark, data_dir))


def connection_counts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count the connecting flights available for each projected arrival."""
    return publish_result(
        spark, data_dir, target, "connection_counts", schedule.connection_counts
    )


def search_flights(
    spark: SparkSession,
    data_dir: str,
    route_patterns: Sequence[str] = fleet.EXPRESS_AND_SHUTTLE_PATTERNS,
    earliest: int = fleet.DAYTIME_WINDOW[0],
    latest: int = fleet.DAYTIME_WINDOW[1],
    plane_types: Sequence[str] = fleet.CREWED_PLANE_TYPES,
    min_speed: int = fleet.DEFAULT_MIN_SPEED,
) -> DataFrame:
    """Filter flights by route pattern, time and airplane (default: daytime express and shuttle)."""
    db = Database.open(spark, data_dir)
    return fleet.search_flights(
        db, route_patterns, earliest, latest, plane_types, min_speed
    )


def idle_airplanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List airplanes with no flight, along with the people still associated with them."""
    return fleet.find_idle_airplanes(Database.open(spark, data_dir))


def flight_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each flight's seats sold and people on board with its capacity."""
    return fleet.flight_load(Database.open(spark, data_dir))


def airline_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each airline's fleet, pilots, flights, fares and reported revenue."""
    return fleet.summarize_airlines(Database.open(spark, data_dir))


def staff_short_airplanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose available pilots for flights that would be delayed by a crew shortage."""
    return fleet.propose_crew_assignments(Database.open(spark, data_dir))


def export_passenger_manifest(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish and return a numbered manifest of all tickets, sorted by line number across files."""
    return publish_result(
        spark, data_dir, target, "manifest", travel.passenger_manifest
    )


def stranded_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickets whose flight can no longer take the passenger to their destination."""
    return travel.stranded_passengers(Database.open(spark, data_dir))


def travel_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tickets and fares by waiting passengers' current location and destination."""
    return travel.compute_travel_demand(Database.open(spark, data_dir))


def projected_miles(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Project each onboard passenger's mileage balance at disembarkation."""
    return publish_result(
        spark, data_dir, target, "projected_miles", travel.projected_miles
    )


def alternative_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a stop in the same city for tickets whose destination the flight does not serve."""
    return travel.find_alternative_destinations(Database.open(spark, data_dir))


def shortest_distances(
    spark: SparkSession, data_dir: str, target: str | None = None, num_hubs: int = 10
) -> DataFrame:
    """Compute the shortest-path flight distance from each main hub to every airport."""
    operator = partial(connectivity.shortest_distances, num_hubs=num_hubs)
    return publish_result(spark, data_dir, target, "shortest_distances", operator)


def earliest_arrivals(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compute the earliest arrival time at each airport, starting from the main hub."""
    return publish_result(
        spark, data_dir, target, "earliest_arrivals", connectivity.earliest_arrivals
    )


def airline_networks(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Group each airline's airports into connected components using only its own flights."""
    return publish_result(
        spark, data_dir, target, "airline_networks", connectivity.airline_networks
    )


def airport_rank(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Score airport centrality using PageRank over all flights."""
    return publish_result(
        spark, data_dir, target, "airport_rank", connectivity.airport_rank
    )


def linked_flight_groups(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Group flights into connected components linked by shared customers or airplanes."""
    operator = connectivity.linked_flight_groups
    return publish_result(spark, data_dir, target, "linked_flight_groups", operator)


def approx_travellers_per_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct traveller counts by destination airport, by state and overall."""
    return estimates.approx_travellers_per_airport(Database.open(spark, data_dir))


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of each airline's fares."""
    return estimates.approx_fare_quantiles(Database.open(spark, data_dir))


def approx_busiest_markets(
    spark: SparkSession, data_dir: str, target: str | None = None, one_in: int = 1000
) -> DataFrame:
    """Find origin-destination pairs that account for at least 1/`one_in` of all tickets."""
    operator = partial(estimates.approx_busiest_markets, one_in=one_in)
    return publish_result(spark, data_dir, target, "approx_busiest_markets", operator)


def estimate_fares(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train a fare model on paid tickets and predict fares for tickets with no cost."""
    return publish_result(
        spark, data_dir, target, "estimate_fares", models.estimate_fares
    )


def traveller_segments(
    spark: SparkSession, data_dir: str, target: str | None = None, num_segments: int = 6
) -> DataFrame:
    """Cluster passengers into segments by bookings, spending and miles."""
    operator = partial(models.traveller_segments, num_segments=num_segments)
    return publish_result(spark, data_dir, target, "traveller_segments", operator)
