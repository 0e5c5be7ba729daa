"""Flight positions and readiness for departure.

A flight is *located* if its airplane exists, its path has a current leg, and it is either
in_flight with progress of at least 1 (*airborne*) or on_ground (*grounded*). A grounded flight
with no remaining legs has *ended*. An airplane's *crew* are the pilots assigned to it,
regardless of their location.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr

from skyledger.functions.clock import HOUR, MINUTE
from skyledger.functions.text import text_sort_keys
from skyledger.operators.routes import get_last_stops, get_route_stops
from skyledger.plans.joins import skew_safe_join, hint_shuffle_join
from skyledger.plans.ordering import top_n_per_group
from skyledger.sources.database import Database

# Operating rules: ground time after a landing, the delay when a flight is short of pilots, and the
# minimum number of pilots per airplane type. Unlisted types need none.
TURNAROUND_TIME = HOUR
CREW_DELAY = 30 * MINUTE
MINIMUM_CREW = {"jet": 2, "prop": 1}

AIRPLANE_KEY = ["airline_id", "tail_num"]


def get_flights_with_airplane_key(db: Database) -> DataFrame:
    """Return `flights` with the airplane key columns renamed to match `airplanes`."""
    return db.flights.withColumnsRenamed(
        {"support_airline": "airline_id", "support_tail": "tail_num"}
    )


def get_assigned_pilots(db: Database) -> DataFrame:
    """Return the assigned pilots with the airplane key columns renamed to match `airplanes`."""
    return db.pilots.withColumnsRenamed(
        {"flying_airline": "airline_id", "flying_tail": "tail_num"}
    ).where("airline_id IS NOT NULL AND tail_num IS NOT NULL")


def get_flights_with_airplanes(db: Database) -> DataFrame:
    """Inner join flights to their airplanes, renaming `location_id` to `airplane_location`."""
    airplanes = db.airplanes.withColumnRenamed("location_id", "airplane_location")
    return skew_safe_join(
        get_flights_with_airplane_key(db),
        hint_shuffle_join(airplanes),
        AIRPLANE_KEY,
        "inner",
    )


def get_located_flights(db: Database) -> DataFrame:
    """Return the located flights with their airplane and `get_route_stops` columns.

    Adds the flags `airborne`, `grounded` and `ended`, and the `current_airport` of grounded
    flights. Spark prunes joins whose columns the caller does not use.
    """
    precomputed = db.derived("located_flights")
    return (
        _join_route_stops(db, "inner").where("airborne OR grounded")
        if precomputed is None
        else precomputed
    )


def _join_route_stops(db: Database, how: str) -> DataFrame:
    flights = get_flights_with_airplanes(db).selectExpr(
        "*",
        "lower(airplane_status) = 'in_flight' AND progress >= 1 AS airborne",
        "lower(airplane_status) = 'on_ground' AS grounded",
    )
    return skew_safe_join(
        flights, hint_shuffle_join(get_route_stops(db)), ["route_id", "progress"], how
    ).selectExpr(
        "*",
        "grounded AND progress = last_sequence AS ended",
        "CASE WHEN grounded THEN if(progress = 0, departure, arrival) END AS current_airport",
    )


def with_airport_location(db: Database, flights: DataFrame) -> DataFrame:
    """Add `airport_location`, the location of each flight's `current_airport`, or null."""
    airports = db.airports.selectExpr(
        "airport_id AS current_airport", "location_id AS airport_location"
    )
    return skew_safe_join(flights, airports, "current_airport")


def with_missing_crew(db: Database, flights: DataFrame) -> DataFrame:
    """Add `missing_crew`, the number of pilots that each flight's airplane still needs."""
    crew_sizes = (
        get_assigned_pilots(db)
        .groupBy(*AIRPLANE_KEY)
        .agg(count("*").alias("crew_size"))
    )
    return skew_safe_join(flights, crew_sizes, AIRPLANE_KEY).withColumn(
        "missing_crew", missing_crew_expr()
    )


def missing_crew_expr() -> Column:
    """Return the number of missing pilots, given `plane_type` and `crew_size` (null means 0)."""
    when_clauses = " ".join(
        f"WHEN '{plane_type}' THEN {min_crew}"
        for plane_type, min_crew in MINIMUM_CREW.items()
    )
    return expr(
        f"int(greatest(CASE lower(plane_type) {when_clauses} END - coalesce(crew_size, 0), 0))"
    )


def get_departing_flights(db: Database) -> DataFrame:
    """Return each airplane's first grounded flight that has a next leg, with `missing_crew`."""
    waiting_flights = get_located_flights(db).where(
        "grounded AND next_stop IS NOT NULL"
    )
    return with_missing_crew(
        db, top_n_per_group(waiting_flights, AIRPLANE_KEY, text_sort_keys("flight_id"))
    )


def due_action_expr() -> Column:
    """Return a located flight's next action: land, finish or depart."""
    return expr(
        "CASE WHEN airborne THEN 'land' WHEN ended THEN 'finish' ELSE 'depart' END"
    )


def get_flight_positions(db: Database) -> DataFrame:
    """Return each flight that has an airplane, with its phase and, if located, route position."""
    flights = skew_safe_join(
        _join_route_stops(db, "left").drop("last_sequence"),
        get_last_stops(db).select("route_id", "last_sequence"),
        "route_id",
    )
    phase = expr("""CASE WHEN departure IS NULL THEN 'unlocated'
                WHEN airborne THEN 'airborne'
                WHEN grounded THEN if(progress = last_sequence, 'ended', 'waiting')
                ELSE 'unlocated' END""")
    leg_columns = ("departure", "arrival", "leg_distance", "next_leg_distance")
    return with_airport_location(db, flights.withColumn("phase", phase)).selectExpr(
        "flight_id",
        "airplane_location",
        "last_sequence",
        "phase",
        *[f"if(phase = 'unlocated', NULL, {name}) AS {name}" for name in leg_columns],
        "current_airport",
        "airport_location",
    )
