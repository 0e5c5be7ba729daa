"""Change operators that register new airplanes, airports, people, licenses and flights."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from skyledger.functions.clock import parse_clock
from skyledger.functions.text import distinct_lowercase
from skyledger.operators.changes.verdicts import (
    ChangeResult,
    applied,
    get_operation_requests,
    validate_requests,
    deduplicate_ignore_case,
    with_exists_flag,
    match,
    optional_text_rules,
    outcomes,
    required_text_rules,
)
from skyledger.operators.narrowing import prefilter_by_request_ids
from skyledger.operators.positions import AIRPLANE_KEY
from skyledger.operators.routes import get_route_endpoints
from skyledger.plans.joins import skew_safe_join
from skyledger.sources.database import Database
from skyledger.sources.schemas import (
    MAX_AIRPORT_CODE_LENGTH,
    MAX_AIRPORT_NAME_LENGTH,
    MAX_ID_LENGTH,
    MAX_NAME_LENGTH,
    MAX_STATE_CODE_LENGTH,
)

# Validation rules for request arguments that do not depend on stored data.
AIRPLANE_RULES = {
    **required_text_rules(tail_num=MAX_ID_LENGTH),
    **optional_text_rules(location_id=MAX_ID_LENGTH, plane_type=MAX_NAME_LENGTH),
    "seat capacity and speed must be positive": "seat_capacity > 0 AND speed > 0",
    "a jet needs engines": "(lower(plane_type) = 'jet' AND jet_engines <= 0) IS NOT TRUE",
    "a prop needs propellers": "(lower(plane_type) = 'prop' AND propellers <= 0) IS NOT TRUE",
}
AIRPORT_RULES = {
    **required_text_rules(
        airport_id=MAX_AIRPORT_CODE_LENGTH,
        city=MAX_NAME_LENGTH,
        state=MAX_STATE_CODE_LENGTH,
    ),
    **optional_text_rules(
        airport_name=MAX_AIRPORT_NAME_LENGTH, location_id=MAX_ID_LENGTH
    ),
}
PERSON_RULES = {
    **required_text_rules(person_id=MAX_ID_LENGTH, first_name=MAX_NAME_LENGTH),
    **optional_text_rules(last_name=MAX_NAME_LENGTH),
    f"tax_id is longer than {MAX_ID_LENGTH} characters": f"NOT is_pilot OR length(tax_id) <= {MAX_ID_LENGTH}",
}
FLIGHT_RULES = {
    **required_text_rules(flight_id=MAX_ID_LENGTH),
    "unknown status": "unassigned OR lower(airplane_status) IN ('on_ground', 'in_flight')",
    "progress lies before the route": (
        "unassigned OR progress >= if(lower(airplane_status) = 'in_flight', 1, 0)"
    ),
    "next_time is not H:MM:SS": "unassigned OR seconds IS NOT NULL",
}


def add_airplanes(db: Database, requests: DataFrame) -> ChangeResult:
    """Add airplanes to existing airlines, each with a new tail number and an unused location."""
    op_requests = get_operation_requests(requests, "add_airplane")
    filtered_db = prefilter_by_request_ids(
        db, requests, "add_airplane", airplanes="tail_num"
    )
    locations = _get_owned_locations(db, requests, "add_airplane")
    op_requests = match(op_requests, db.airlines, "airline_id", airline="airline_id")
    op_requests = match(
        op_requests, filtered_db.airplanes, AIRPLANE_KEY, stored_tail="tail_num"
    )
    op_requests = with_exists_flag(
        op_requests, locations, "location_id", "location_taken"
    )
    verdicts = validate_requests(
        op_requests,
        rules={
            "unknown airline": "airline IS NOT NULL",
            **AIRPLANE_RULES,
            "the airplane exists": "stored_tail IS NULL",
            "the location is in use": "NOT location_taken",
        },
        claims={
            "an earlier request adds this airplane": ["airline", "lower(tail_num)"],
            "an earlier request takes this location": ["lower(location_id)"],
        },
    )
    return ChangeResult(
        {
            "airplanes": db.stored("airplanes").insert(
                applied(verdicts), airline_id="airline"
            )
        },
        outcomes(
            verdicts,
            airline_id="airline",
            tail_num="tail_num",
            location_id="location_id",
        ),
    )


def add_airports(db: Database, requests: DataFrame) -> ChangeResult:
    """Add airports, each with a new code, a city and state, and an unused location."""
    op_requests = get_operation_requests(requests, "add_airport")
    locations = _get_owned_locations(db, requests, "add_airport")
    op_requests = match(
        op_requests, db.airports, "airport_id", stored_airport="airport_id"
    )
    op_requests = with_exists_flag(
        op_requests, locations, "location_id", "location_taken"
    )
    verdicts = validate_requests(
        op_requests,
        rules={
            **AIRPORT_RULES,
            "the airport exists": "stored_airport IS NULL",
            "the location is in use": "NOT location_taken",
        },
        claims={
            "an earlier request adds this airport": ["lower(airport_id)"],
            "an earlier request takes this location": ["lower(location_id)"],
        },
    )
    return ChangeResult(
        {"airports": db.stored("airports").insert(applied(verdicts))},
        outcomes(
            verdicts,
            airport_id="airport_id",
            city="city",
            state="state",
            location_id="location_id",
        ),
    )


def add_persons(db: Database, requests: DataFrame) -> ChangeResult:
    """Add people at existing locations.

    A person with `miles` is a passenger. A person with both `tax_id` and `experience` is a pilot;
    if either is null, all pilot arguments are ignored. A partial airplane key leaves the pilot
    unassigned.
    """
    op_requests = get_operation_requests(requests, "add_person").selectExpr(
        "*", "tax_id IS NOT NULL AND experience IS NOT NULL AS is_pilot"
    )
    filtered_db = prefilter_by_request_ids(
        db,
        requests,
        "add_person",
        persons="person_id",
        pilots="person_id",
        airplanes="tail_num",
    )
    tax_id_filtered_db = prefilter_by_request_ids(
        db, requests, "add_person", pilots="tax_id"
    )
    locations = deduplicate_ignore_case(
        _get_owned_locations(db, requests, "add_person"), "location_id"
    )
    op_requests = match(
        op_requests, filtered_db.persons, "person_id", stored_person="person_id"
    )
    op_requests = match(
        op_requests, filtered_db.pilots, "person_id", stored_pilot="person_id"
    )
    op_requests = match(
        op_requests, tax_id_filtered_db.pilots, "tax_id", stored_tax_id="tax_id"
    )
    op_requests = match(op_requests, locations, "location_id", location="location_id")
    op_requests = match(
        op_requests,
        filtered_db.airplanes,
        AIRPLANE_KEY,
        flying_airline="airline_id",
        flying_tail="tail_num",
    )
    verdicts = validate_requests(
        op_requests,
        rules={
            **PERSON_RULES,
            "the person exists": "stored_person IS NULL",
            "unknown location": "location IS NOT NULL",
            "the pilot exists": "NOT is_pilot OR stored_pilot IS NULL",
            "the tax id is in use": "NOT is_pilot OR stored_tax_id IS NULL",
            "unknown airplane": (
                "NOT is_pilot OR airline_id IS NULL OR tail_num IS NULL OR flying_tail IS NOT NULL"
            ),
        },
        claims={
            "an earlier request adds this person": ["lower(person_id)"],
            "an earlier request takes this tax id": [
                "if(is_pilot, lower(tax_id), NULL)"
            ],
        },
    )
    accepted = applied(verdicts)
    return ChangeResult(
        {
            "persons": db.stored("persons").insert(
                accepted, location_id="location", is_passenger="miles IS NOT NULL"
            ),
            "pilots": db.stored("pilots").insert(
                accepted.where("is_pilot"), licenses="array()"
            ),
        },
        outcomes(
            verdicts,
            person_id="person_id",
            is_pilot="is_pilot",
            is_passenger="miles IS NOT NULL",
            flying_tail="if(is_pilot, flying_tail, NULL)",
        ),
    )


def grant_pilot_licenses(db: Database, requests: DataFrame) -> ChangeResult:
    """Append licenses that pilots do not already hold, in request order."""
    filtered_db = prefilter_by_request_ids(
        db, requests, "grant_pilot_license", pilots="person_id"
    )
    pilots = filtered_db.pilots.withColumn("held", distinct_lowercase("licenses"))
    op_requests = match(
        get_operation_requests(requests, "grant_pilot_license"),
        pilots,
        "person_id",
        "held",
        pilot="person_id",
    ).selectExpr(
        "* EXCEPT (held)",
        "array_contains(held, lower(license)) AS is_held",
        "size(held) AS num_held",
    )
    verdicts = validate_requests(
        op_requests,
        rules={
            "unknown pilot": "pilot IS NOT NULL",
            **required_text_rules(license=MAX_NAME_LENGTH),
            "the pilot holds this licence": "NOT is_held",
        },
        claims={"an earlier request grants this licence": ["pilot", "lower(license)"]},
    )
    grants = (
        applied(verdicts)
        .groupBy("pilot")
        .agg(
            expr(
                "sort_array(collect_list(struct(request_seq, license))).license AS granted"
            ),
            expr("count(*) AS num_granted"),
        )
    )
    updated_pilots = db.stored("pilots").update(
        grants.selectExpr("pilot AS person_id", "granted"),
        "person_id",
        licenses="concat(coalesce(licenses, array()), granted)",
    )
    return ChangeResult(
        {"pilots": updated_pilots},
        outcomes(
            skew_safe_join(verdicts, grants.drop("granted"), "pilot"),
            person_id="pilot",
            license="license",
            num_licenses="num_held + num_granted",
        ),
    )


def offer_flights(db: Database, requests: DataFrame) -> ChangeResult:
    """Add flights on existing routes.

    A flight with an airplane requires a status, a time and a progress value within its route. For
    a flight without one, those three fields are stored as null. Flights may share an airplane.
    """
    op_requests = get_operation_requests(requests, "offer_flight").select(
        "*",
        expr("airline_id IS NULL AND tail_num IS NULL AS unassigned"),
        parse_clock("next_time").alias("seconds"),
    )
    filter_keys = {
        "flights": "flight_id",
        "route_paths": "route_id",
        "airplanes": "tail_num",
    }
    filtered_db = prefilter_by_request_ids(db, requests, "offer_flight", **filter_keys)
    routes = deduplicate_ignore_case(
        get_route_endpoints(filtered_db).select("route_id", "last_sequence"), "route_id"
    )
    op_requests = match(
        op_requests, filtered_db.flights, "flight_id", stored_flight="flight_id"
    )
    op_requests = match(
        op_requests, routes, "route_id", "last_sequence", route="route_id"
    )
    op_requests = match(
        op_requests,
        filtered_db.airplanes,
        AIRPLANE_KEY,
        support_airline="airline_id",
        support_tail="tail_num",
    )
    verdicts = validate_requests(
        op_requests,
        rules={
            **FLIGHT_RULES,
            "the flight exists": "stored_flight IS NULL",
            "unknown route": "route IS NOT NULL",
            "unknown airplane": "unassigned OR support_tail IS NOT NULL",
            "progress lies beyond the route": "unassigned OR progress <= last_sequence",
        },
        claims={"an earlier request offers this flight": ["lower(flight_id)"]},
    )
    progress_sql = "if(unassigned, NULL, progress)"
    next_time_sql = "if(unassigned, NULL, seconds)"
    flights = db.stored("flights").insert(
        applied(verdicts),
        route_id="route",
        progress=progress_sql,
        airplane_status="if(unassigned, NULL, airplane_status)",
        next_time=next_time_sql,
    )
    return ChangeResult(
        {"flights": flights},
        outcomes(
            verdicts,
            flight_id="flight_id",
            route_id="route",
            support_tail="support_tail",
            progress=progress_sql,
            next_time=next_time_sql,
        ),
    )


def _get_owned_locations(
    db: Database, requests: DataFrame, operation: str
) -> DataFrame:
    filtered_db = prefilter_by_request_ids(
        db, requests, operation, airports="location_id", airplanes="location_id"
    )
    return filtered_db.airports.select("location_id").union(
        filtered_db.airplanes.select("location_id")
    )
