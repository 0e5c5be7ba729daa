"""Change operators for landings, takeoffs and ground delays."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, lower

from skyledger.functions.clock import (
    HOUR,
    MINUTE,
    format_clock,
    flight_duration_seconds,
)
from skyledger.operators.changes.verdicts import (
    ChangeResult,
    applied,
    get_operation_requests,
    check_rules,
    match,
    outcomes,
)
from skyledger.operators.narrowing import prefilter_for_flight_requests
from skyledger.operators.positions import (
    AIRPLANE_KEY,
    CREW_DELAY,
    TURNAROUND_TIME,
    get_assigned_pilots,
    get_located_flights,
    with_missing_crew,
)
from skyledger.plans.joins import (
    skew_safe_join,
    hint_shuffle_join_if_large,
    union_by_name,
)
from skyledger.plans.staging import stage
from skyledger.sources.database import Database
from skyledger.sources.tables import Table

DUPLICATE_FLIGHT_REASON = "an earlier request is for this flight"
TAKEOFF_PLAN_COLUMNS = ("delayed", "takes_off", "new_progress", "new_time")
MORNING_WINDOW = (7 * HOUR, 12 * HOUR)
GROUND_DELAY = 30 * MINUTE


def get_flight_requests(
    requests: DataFrame, operation: str, flights: DataFrame
) -> DataFrame:
    """Return the requests for `operation`, each joined to its matching row in `flights`.

    `flight_id` is returned with its stored casing, or null if `flights` has no matching row.
    """
    op_requests = get_operation_requests(requests, operation).withColumnRenamed(
        "flight_id", "named_flight"
    )
    return match(op_requests, flights, {"named_flight": "flight_id"}, *flights.columns)


def validate_flight_requests(
    requests: DataFrame, operation: str, flights: DataFrame, rules: Mapping[str, str]
) -> DataFrame:
    """Validate flight requests against `rules` and return the staged verdicts.

    The rules must depend only on the flight. Requests for one flight are then either all valid or
    all invalid, so the first one can be selected from the raw requests, before any lookup.
    """
    first_requests = (
        requests.where(col("operation") == operation)
        .groupBy(lower("flight_id"))
        .agg(expr("min(request_seq) AS request_seq"))
        .selectExpr("request_seq", "true AS is_first")
    )
    op_requests = get_flight_requests(requests, operation, flights).join(
        first_requests, "request_seq", "left"
    )
    return stage(
        check_rules(op_requests, {**rules, DUPLICATE_FLIGHT_REASON: "is_first"})
    )


def land_flights(db: Database, requests: DataFrame) -> ChangeResult:
    """Land airborne flights; see `apply_landings`."""
    filtered_db = prefilter_for_flight_requests(db, requests, "flight_landing")
    airborne = get_located_flights(filtered_db).where("airborne")
    flights = airborne.select(
        "flight_id", *AIRPLANE_KEY, "airplane_location", "leg_distance"
    )
    rules = {"the flight is not airborne": "flight_id IS NOT NULL"}
    verdicts = validate_flight_requests(requests, "flight_landing", flights, rules)
    result = apply_landings(db, applied(verdicts))
    return ChangeResult(result.tables, outcomes(verdicts), result.effects)


def apply_landings(db: Database, landings: DataFrame) -> ChangeResult:
    """Ground the flights in `landings` for a turnaround and credit their crews and passengers.

    Each assigned pilot gains one landing of experience, whether aboard or not. Each passenger
    aboard gains `leg_distance` miles, with or without a ticket. Locations are unchanged, and null
    totals stay null. `effects` lists the increment for every flight, pilot and passenger.
    """
    landings = hint_shuffle_join_if_large(landings)
    turnarounds = landings.selectExpr("flight_id", f"bigint({TURNAROUND_TIME}) AS gain")
    landings_per_airplane = landings.groupBy(*AIRPLANE_KEY).agg(
        count("*").alias("gain")
    )
    miles_per_cabin = (
        landings.groupBy(col("airplane_location").alias("location_id"))
        .agg(F.sum("leg_distance").alias("gain"))
        .selectExpr("*", "true AS is_passenger")
    )
    passenger_join_keys = ["location_id", "is_passenger"]
    tables = {
        "flights": db.stored("flights").update(
            turnarounds,
            "flight_id",
            by_id=True,
            airplane_status="'on_ground'",
            next_time="next_time + gain",
        ),
        "pilots": db.stored("pilots").update(
            landings_per_airplane.toDF("flying_airline", "flying_tail", "gain"),
            ["flying_airline", "flying_tail"],
            experience="experience + gain",
        ),
        "persons": db.stored("persons").update(
            miles_per_cabin, passenger_join_keys, miles="miles + gain"
        ),
    }
    effect_sources = {
        "flight": (db.flights.join(turnarounds, "flight_id"), "flight_id", "next_time"),
        "pilot": (
            skew_safe_join(
                get_assigned_pilots(db), landings_per_airplane, AIRPLANE_KEY, "inner"
            ),
            "person_id",
            "experience",
        ),
        "passenger": (
            skew_safe_join(db.persons, miles_per_cabin, passenger_join_keys, "inner"),
            "person_id",
            "miles",
        ),
    }
    effects = union_by_name(
        df.selectExpr(
            f"'{entity}' AS entity",
            f"{id_column} AS id",
            "gain",
            f"{value_column} AS old_value",
        )
        for entity, (df, id_column, value_column) in effect_sources.items()
    ).selectExpr("entity", "id", "gain", "old_value + gain AS new_value")
    return ChangeResult(tables, effects=effects)


def take_off_flights(db: Database, requests: DataFrame) -> ChangeResult:
    """Start the next leg of grounded flights.

    A flight that lacks pilots is `delayed` instead, even at the end of its route. Only the first
    request for a flight is considered.
    """
    filtered_db = prefilter_for_flight_requests(db, requests, "flight_takeoff")
    takeoff_plans = plan_takeoffs(
        with_missing_crew(
            filtered_db, get_located_flights(filtered_db).where("grounded")
        )
    )
    rules = {
        "the flight is not on the ground": "flight_id IS NOT NULL",
        "the flight has no next leg": "delayed OR takes_off",
    }
    flights = takeoff_plans.select("flight_id", *TAKEOFF_PLAN_COLUMNS)
    verdicts = validate_flight_requests(requests, "flight_takeoff", flights, rules)
    detail_columns = {
        "flight_id": "flight_id",
        "progress": "new_progress",
        "next_time": "new_time",
    }
    results = outcomes(verdicts, delayed="delayed", **detail_columns).selectExpr(
        "request_seq",
        "if(delayed, 'delayed', status) AS status",
        "if(delayed, 'the airplane lacks pilots', reason) AS reason",
        *detail_columns,
    )
    return ChangeResult({"flights": apply_takeoffs(db, applied(verdicts))}, results)


def plan_takeoffs(flights: DataFrame) -> DataFrame:
    """Add `TAKEOFF_PLAN_COLUMNS` to grounded flights, which must have a `missing_crew` column."""
    return flights.withColumn(
        "duration", flight_duration_seconds("next_leg_distance", "speed")
    ).selectExpr(
        "*",
        "missing_crew > 0 AS delayed",
        "NOT delayed AND duration IS NOT NULL AS takes_off",
        "progress + int(takes_off) AS new_progress",
        f"next_time + if(delayed, {CREW_DELAY}, duration) AS new_time",
    )


def apply_takeoffs(db: Database, plans: DataFrame) -> Table:
    """Return the `flights` table with the planned takeoffs and delays applied."""
    return db.stored("flights").update(
        plans.where("delayed OR takes_off").select("flight_id", *TAKEOFF_PLAN_COLUMNS),
        "flight_id",
        by_id=True,
        progress="new_progress",
        airplane_status="if(takes_off, 'in_flight', airplane_status)",
        next_time="new_time",
    )


def delay_departures(
    db: Database,
    airport_id: str | Column | None,
    earliest: int = MORNING_WINDOW[0],
    latest: int = MORNING_WINDOW[1],
    delay: int = GROUND_DELAY,
) -> ChangeResult:
    """Delay the flights waiting at an airport that are due from `earliest` to `latest`, inclusive.

    `airport_id` may be a scalar subquery. `effects` includes every flight, changed or not.
    """
    delays = stage(
        get_located_flights(db)
        .where((col("current_airport") == lit(airport_id)) & ~col("ended"))
        .where(col("next_time").between(earliest, latest))
        .select("flight_id", lit(delay).alias("delay"))
    )
    flights = db.flights.join(delays, "flight_id", "left").withColumn(
        "next_time", expr("next_time + coalesce(delay, 0)")
    )
    effects = flights.select(
        "flight_id",
        expr("delay IS NOT NULL AS delayed"),
        "next_time",
        format_clock("next_time").alias("next_clock"),
    )
    updated_flights = db.stored("flights").update(
        delays, "flight_id", next_time="next_time + delay"
    )
    return ChangeResult({"flights": updated_flights}, effects=effects)
