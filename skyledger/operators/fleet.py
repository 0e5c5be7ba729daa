"""Utilization reports for airplanes, crews and airlines."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc_nulls_last,
    expr,
    lit,
    lower,
    posexplode_outer,
)

from skyledger.functions.arithmetic import rounded_ratio
from skyledger.functions.clock import HOUR, format_clock
from skyledger.functions.text import (
    min_by_text_order,
    distinct_lowercase,
    array_contains_ignore_case,
    text_sort_keys,
)
from skyledger.operators.positions import (
    AIRPLANE_KEY,
    MINIMUM_CREW,
    get_assigned_pilots,
    get_departing_flights,
    get_flights_with_airplanes,
    get_flights_with_airplane_key,
)
from skyledger.plans.joins import skew_safe_join, union_by_name
from skyledger.plans.ordering import with_row_number
from skyledger.sources.database import Database

EXPRESS_AND_SHUTTLE_PATTERNS = (r"%\_express\_%", r"%\_shuttle\_%")
DAYTIME_WINDOW = (6 * HOUR, 18 * HOUR)
CREWED_PLANE_TYPES = tuple(MINIMUM_CREW)
DEFAULT_MIN_SPEED = 400


def search_flights(
    db: Database,
    route_patterns: Sequence[str] = EXPRESS_AND_SHUTTLE_PATTERNS,
    earliest: int = DAYTIME_WINDOW[0],
    latest: int = DAYTIME_WINDOW[1],
    plane_types: Sequence[str] = CREWED_PLANE_TYPES,
    min_speed: int = DEFAULT_MIN_SPEED,
) -> DataFrame:
    """Filter flights by route name (case-insensitive LIKE patterns), time and airplane type.

    The airplane must be able to carry people (it has a location), and either reach `min_speed` or
    be known to have no skids.
    """
    return (
        get_flights_with_airplanes(db)
        .where(reduce(or_, map(col("route_id").ilike, route_patterns), lit(False)))
        .where(col("next_time").between(earliest, latest))
        .where(
            lower("plane_type").isin([plane_type.lower() for plane_type in plane_types])
        )
        .where(col("airplane_location").isNotNull())
        .where((col("speed") >= min_speed) | ~col("skids"))
        .select(
            "flight_id",
            "route_id",
            expr("concat(airline_id, '/', tail_num) AS airplane"),
            format_clock("next_time").alias("next_time"),
            expr("coalesce(jet_engines, propellers, 0) AS engines"),
        )
    )


def find_idle_airplanes(db: Database) -> DataFrame:
    """Return the airplanes with no flight, with counts of assigned pilots and people aboard."""
    in_service = get_flights_with_airplane_key(db).select(*AIRPLANE_KEY).distinct()
    crew_sizes = (
        get_assigned_pilots(db).groupBy(*AIRPLANE_KEY).agg(count("*").alias("num_crew"))
    )
    idle = db.airplanes.join(in_service, AIRPLANE_KEY, "left_anti").join(
        crew_sizes, AIRPLANE_KEY, "left"
    )
    return (
        skew_safe_join(idle, _count_people_by_location(db), "location_id")
        .select(*AIRPLANE_KEY, "seat_capacity", "num_crew", "num_aboard")
        .fillna(0, ["num_crew", "num_aboard"])
    )


def flight_load(db: Database) -> DataFrame:
    """Compute each flight's ticket count, distinct seats sold, people aboard and load factor."""
    # Count ticket-level metrics once: on the first exploded seat, or the only row if there is none.
    sales = (
        db.tickets.select(
            "carrier", "cost", posexplode_outer(distinct_lowercase("seats"))
        )
        .selectExpr(
            "carrier AS flight_id",
            "cost",
            "col AS seat",
            "coalesce(pos, 0) = 0 AS first",
        )
        .groupBy("flight_id")
        .agg(
            expr("count_if(first) AS num_tickets"),
            expr("count_if(seat IS NULL) AS seatless_tickets"),
            expr("count(DISTINCT seat) AS seats_sold"),
            expr("sum(if(first, cost, 0)) AS fare_total"),
        )
    )
    metric_columns = sales.columns[1:]
    airplanes = skew_safe_join(
        db.airplanes, _count_people_by_location(db), "location_id"
    ).fillna(0, ["num_aboard"])
    return (
        skew_safe_join(get_flights_with_airplane_key(db), airplanes, AIRPLANE_KEY)
        .join(sales, "flight_id", "left")
        .fillna(0, metric_columns)
        .selectExpr(
            "flight_id",
            *metric_columns,
            "seat_capacity",
            "try_divide(seats_sold, seat_capacity) AS load_factor",
            "seats_sold > seat_capacity AS oversold",
            "num_aboard",
        )
    )


def summarize_airlines(db: Database) -> DataFrame:
    """Summarize each airline's fleet, pilots, flights, ticket income and reported revenue."""
    flights = get_flights_with_airplane_key(db).selectExpr(
        "airline_id", "flight_id AS carrier"
    )
    aggregates = [
        db.airplanes.groupBy("airline_id").agg(
            count("*").alias("num_airplanes"),
            F.sum("seat_capacity").alias("total_capacity"),
        ),
        db.pilots.groupBy("flying_airline").count().toDF("airline_id", "num_pilots"),
        flights.groupBy("airline_id").agg(count("*").alias("num_flights")),
        db.tickets.join(flights, "carrier")
        .groupBy("airline_id")
        .agg(
            count("*").alias("num_tickets"),
            count_distinct("customer").alias("num_customers"),
            F.sum("cost").alias("fare_total"),
            count("cost").alias("num_fares"),
        ),
    ]
    summary = db.airlines
    for aggregate in aggregates:
        summary = summary.join(aggregate, "airline_id", "left").fillna(
            0, aggregate.columns[1:]
        )
    mean_fare = rounded_ratio("fare_total", "num_fares")
    return summary.withColumn("mean_fare", mean_fare).drop("num_fares")


def propose_crew_assignments(db: Database) -> DataFrame:
    """Propose an unassigned, licensed pilot at the airport for each vacancy on a departing flight.

    Jets are staffed first, then props from the remaining pilots. Within a type, the most
    experienced pilot goes to the earliest flight. `person_id` is null if no candidate remains.
    """
    vacancies = (
        get_departing_flights(db)
        .where("missing_crew > 0")
        .selectExpr(
            "current_airport AS airport_id",
            "lower(plane_type) AS plane_type",
            "next_time",
            "flight_id",
            "explode(sequence(1, missing_crew)) AS vacancy",
        )
    )
    urgency_order = [
        asc_nulls_last("next_time"),
        *text_sort_keys("flight_id"),
        "vacancy",
    ]
    ranked_vacancies = with_row_number(
        vacancies, ["airport_id", "plane_type"], urgency_order, "place"
    )

    airports = db.airports.groupBy("location_id").agg(
        min_by_text_order("airport_id").alias("airport_id")
    )
    unassigned_pilots = db.pilots.where("flying_airline IS NULL OR flying_tail IS NULL")
    pilots_at_airports = skew_safe_join(
        unassigned_pilots.join(db.persons, "person_id"),
        airports,
        "location_id",
        "inner",
    )
    candidates = pilots_at_airports.select(
        "airport_id", "person_id", "experience", "licenses"
    )
    seniority_order = [desc_nulls_last("experience"), *text_sort_keys("person_id")]
    proposals = []
    for plane_type in MINIMUM_CREW:
        licensed_pilots = candidates.where(
            array_contains_ignore_case("licenses", lit(plane_type))
        )
        ranked_pilots = with_row_number(
            licensed_pilots.drop("licenses"), "airport_id", seniority_order, "place"
        )
        assignments = ranked_vacancies.where(col("plane_type") == plane_type).join(
            ranked_pilots, ["airport_id", "place"], "left"
        )
        proposals.append(
            assignments.select("flight_id", "vacancy", "airport_id", "person_id")
        )
        candidates = candidates.join(assignments, "person_id", "left_anti")
    return union_by_name(proposals)


def _count_people_by_location(db: Database) -> DataFrame:
    return db.persons.groupBy("location_id").agg(count("*").alias("num_aboard"))
