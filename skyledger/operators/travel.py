"""Ticket and passenger reports: manifests, stranded passengers, demand and projected miles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    expr,
    lower,
    min_by,
)

from skyledger.functions.text import join_sorted
from skyledger.operators.positions import get_located_flights
from skyledger.operators.routes import get_last_arrivals, get_cumulative_paths, paths
from skyledger.plans.joins import skew_safe_join
from skyledger.plans.ordering import with_row_number
from skyledger.plans.staging import stage
from skyledger.sources.database import Database

# A milestone on a route: cumulative legs and miles from the start, and the airport reached.
_MILESTONE_STRUCT_SQL = (
    "struct(legs_so_far AS legs, miles_so_far AS miles, arrival AS airport)"
)


def passenger_manifest(db: Database) -> DataFrame:
    """Return every ticket with its holder, destination and seats, numbered by flight, then name.

    The result is sorted by `line_number`.
    """
    names = db.persons.selectExpr(
        "person_id AS customer", "concat_ws(', ', last_name, first_name) AS full_name"
    )
    destinations = db.airports.selectExpr(
        "airport_id AS deplane_at", "concat(city, ', ', state) AS destination"
    )
    tickets = db.tickets.join(names, "customer", "left").join(
        destinations, "deplane_at", "left"
    )
    # Precompute sort keys as columns; expressions would be re-evaluated on every comparison.
    keys = ("carrier", "full_name", "ticket_id")
    manifest = tickets.selectExpr(
        *keys,
        "destination",
        "seats",
        *[f"lower({key}) AS folded_{key}" for key in keys],
    )
    order = [asc_nulls_last(name) for key in keys for name in (f"folded_{key}", key)]
    return with_row_number(manifest, [], order, "line_number").select(
        "line_number",
        "carrier",
        "ticket_id",
        "full_name",
        "destination",
        join_sorted("seats").alias("seat_list"),
    )


def stranded_passengers(db: Database) -> DataFrame:
    """Return tickets whose located flight can no longer take the holder to the destination.

    `problem` is `off_route` if the route never arrives at the destination, `passed` if it will not
    arrive there again, and `not_collected` if the holder is neither on board nor at an airport the
    flight departs from on the way. Holders already at their destination are excluded.
    """
    flights = get_located_flights(db).selectExpr(
        "flight_id AS carrier",
        "route_id",
        "progress",
        "airplane_location",
        "coalesce(current_airport, arrival) AS nearest_stop",
    )
    holders = db.persons.selectExpr("person_id AS customer", "location_id")
    destinations = db.airports.selectExpr(
        "airport_id AS deplane_at", "location_id AS goal_location"
    )
    pending_tickets = (
        db.tickets.join(flights, "carrier")
        .join(holders, "customer")
        .join(destinations, "deplane_at", "left")
        .where("NOT location_id <=> goal_location")
    )
    candidates = (
        skew_safe_join(
            pending_tickets, get_last_arrivals(db), ["route_id", "deplane_at"]
        )
        .selectExpr(
            "*",
            """CASE WHEN last_arrival IS NULL THEN 'off_route'
                    WHEN last_arrival <= progress AND deplane_at <> nearest_stop THEN 'passed'
                    WHEN NOT location_id <=> airplane_location THEN 'not_collected'
               END AS problem""",
        )
        .where("problem IS NOT NULL")
    )
    pickups = (
        paths(db)
        .join(db.airports.withColumnRenamed("airport_id", "departure"), "departure")
        .selectExpr(
            "route_id AS pickup_route", "location_id AS pickup_location", "sequence"
        )
    )
    is_upcoming_pickup = expr(
        """route_id = pickup_route AND location_id = pickup_location
           AND sequence > progress AND sequence <= last_arrival"""
    )
    return candidates.join(pickups, is_upcoming_pickup, "left_anti").select(
        "ticket_id", "carrier", "customer", "deplane_at", "problem"
    )


def compute_travel_demand(db: Database) -> DataFrame:
    """Aggregate tickets, customers and fares by the holder's current airport and destination."""
    origins = db.persons.join(db.airports, "location_id").selectExpr(
        "person_id AS customer", "airport_id AS origin"
    )
    min_distances = db.legs.groupBy("departure", "arrival").min("distance")
    direct_distances = min_distances.toDF("origin", "destination", "direct_distance")
    journeys = db.tickets.groupBy(
        "customer", col("deplane_at").alias("destination")
    ).agg(count("*").alias("tickets"), F.sum("cost").alias("fares"))
    return (
        journeys.join(origins, "customer")
        .groupBy("origin", "destination")
        .agg(
            F.sum("tickets").alias("num_tickets"),
            count("*").alias("num_customers"),
            F.sum("fares").alias("fare_total"),
        )
        .join(direct_distances, ["origin", "destination"], "left")
    )


def projected_miles(db: Database) -> DataFrame:
    """Compute the remaining legs and miles for each passenger on board a located flight.

    A passenger deplanes at the first upcoming stop they hold a ticket to, or otherwise at the end
    of the route. The remainder is the difference between the cumulative route totals at that stop
    and at the current position.
    """
    legs = stage(get_cumulative_paths(db))
    flights = stage(_with_milestones(db, legs))
    tickets = db.tickets.selectExpr(
        "carrier AS flight_id", "customer AS person_id", "deplane_at"
    )
    upcoming_stops = (
        skew_safe_join(flights, legs, "route_id", "inner")
        .where("legs_so_far > here.legs")
        .selectExpr("flight_id", f"{_MILESTONE_STRUCT_SQL} AS stop")
        .union(flights.select("flight_id", "here"))
        .groupBy("flight_id", col("stop.airport").alias("deplane_at"))
        .agg(F.min("stop").alias("stop"))
    )
    exit_stops = (
        skew_safe_join(tickets, upcoming_stops, ["flight_id", "deplane_at"], "inner")
        .groupBy("flight_id", "person_id")
        .agg(F.min("stop").alias("stop"))
    )
    return (
        db.persons.where("is_passenger")
        .join(flights, "location_id")
        .join(exit_stops, ["flight_id", "person_id"], "left")
        .withColumn("stop", coalesce("stop", "terminus"))
        .selectExpr(
            "flight_id",
            "person_id",
            "stop.legs - here.legs AS legs_to_fly",
            "stop.miles - here.miles AS miles_to_earn",
            "stop.airport AS exit_airport",
            "miles + miles_to_earn AS projected_balance",
        )
    )


def find_alternative_destinations(db: Database) -> DataFrame:
    """For each off-route ticket, find the flight's first stop in the destination city, if any."""
    city_keys = ["city_key", "state_key"]
    cities = db.airports.select("airport_id", lower("city"), lower("state"))
    bookings = db.tickets.join(
        db.flights.withColumnRenamed("flight_id", "carrier"), "carrier"
    )
    off_route = skew_safe_join(
        bookings, get_last_arrivals(db), ["route_id", "deplane_at"], "left_anti"
    ).join(cities.toDF("deplane_at", *city_keys), "deplane_at")
    first_stops = (
        paths(db)
        .join(cities.toDF("arrival", *city_keys), "arrival")
        .groupBy("route_id", *city_keys)
        .agg(
            min_by("arrival", "sequence").alias("alternative_airport"),
            F.min("sequence").alias("sequence"),
        )
    )
    return skew_safe_join(off_route, first_stops, ["route_id", *city_keys]).select(
        "ticket_id", "deplane_at", "alternative_airport", "sequence"
    )


def _with_milestones(db: Database, legs: DataFrame) -> DataFrame:
    """Return located flights with milestones `here` (completed legs) and `terminus` (route end)."""
    flights = get_located_flights(db).selectExpr(
        "flight_id",
        "route_id",
        "airplane_location AS location_id",
        "current_airport",
        "greatest(progress, 1) AS sequence",
        "airborne OR progress = 0 AS unfinished",
    )
    route_ends = legs.groupBy("route_id").agg(
        expr(f"max({_MILESTONE_STRUCT_SQL}) AS terminus")
    )
    return skew_safe_join(
        skew_safe_join(flights, legs, ["route_id", "sequence"]), route_ends, "route_id"
    ).selectExpr(
        "flight_id",
        "route_id",
        "location_id",
        """struct(legs_so_far - int(unfinished) AS legs,
                  miles_so_far - if(unfinished, distance, 0) AS miles,
                  current_airport AS airport) AS here""",
        "terminus",
    )
