"""Compute upcoming flight actions, departure boards and the projected timetable."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    desc,
    explode,
    expr,
    lit,
    row_number,
    zeroifnull,
)

from skyledger.functions.arithmetic import floor_div
from skyledger.functions.clock import (
    HOUR,
    MINUTE,
    format_clock,
    flight_duration_seconds,
)
from skyledger.functions.text import text_sort_keys
from skyledger.operators.positions import (
    TURNAROUND_TIME,
    due_action_expr,
    get_located_flights,
)
from skyledger.operators.routes import paths
from skyledger.plans.joins import skew_safe_join, union_by_name
from skyledger.plans.ordering import top_n_per_group, with_running_totals
from skyledger.plans.staging import stage
from skyledger.sources.database import Database

# Inclusive bounds on the time between a landing and a connecting departure.
MIN_LAYOVER = 30 * MINUTE
MAX_LAYOVER = 3 * HOUR


def urgency_sort_keys() -> list[Column]:
    """Return sort keys for located flights: earliest time, then landings first, then flight_id."""
    return [asc("next_time"), desc("airborne"), *text_sort_keys("flight_id")]


def next_flight_actions(db: Database, k: int = 50) -> DataFrame:
    """Return the `k` most urgent flights and the action due for each."""
    sort_keys = urgency_sort_keys()
    most_urgent = (
        get_located_flights(db)
        .where("next_time IS NOT NULL")
        .orderBy(*sort_keys)
        .limit(k)
    )
    return most_urgent.select(
        row_number().over(Window.orderBy(*sort_keys)).alias("urgency"),
        "flight_id",
        format_clock("next_time").alias("next_time"),
        due_action_expr().alias("action"),
    )


def departure_boards(db: Database, max_departures: int = 10) -> DataFrame:
    """Return up to `max_departures` upcoming departures per airport."""
    grounded_flights = (
        get_located_flights(db)
        .where("grounded")
        .dropna(subset=["next_stop", "next_time"])
    )
    sort_keys = ["next_time", *text_sort_keys("flight_id")]
    return top_n_per_group(
        grounded_flights, "current_airport", sort_keys, max_departures
    ).select(
        col("current_airport").alias("airport_id"),
        "place",
        "flight_id",
        format_clock("next_time").alias("departs"),
        "next_stop",
        "final_stop",
    )


def build_flight_timetable(db: Database) -> DataFrame:
    """Project the departure and landing time, in seconds, of each flight's remaining legs.

    next_time is the landing time of an airborne flight and the departure time of a grounded one.
    Each later leg departs one turnaround after the previous landing. Crew shortages are ignored.
    """
    flights = (
        get_located_flights(db)
        .where("next_time IS NOT NULL")
        .select("flight_id", "route_id", "progress", "airborne", "next_time", "speed")
    )
    legs = (
        skew_safe_join(flights, paths(db), "route_id", "inner")
        .where("sequence > progress - int(airborne)")
        .withColumn("under_way", expr("sequence = progress"))
        .withColumn("duration", flight_duration_seconds("distance", "speed"))
    )
    totals = {"spent": expr(f"if(under_way, 0, duration) + {TURNAROUND_TIME}")}
    cumulative_legs = with_running_totals(legs, "flight_id", "sequence", totals)
    landing_time_sql = f"next_time + spent - {TURNAROUND_TIME}"
    return cumulative_legs.selectExpr(
        "flight_id",
        "sequence",
        "departure",
        "arrival",
        f"{landing_time_sql} - duration AS leaves_at",
        f"{landing_time_sql} AS lands_at",
        "under_way",
    )


def compute_airport_peak_occupancy(db: Database) -> DataFrame:
    """Return each airport's peak number of concurrent turnarounds and when it first occurs.

    Time is split into buckets one turnaround long. A flight counts from its landing to the end of
    that bucket, and again from the start of the next until it departs. Each bucket can then be
    summed independently, over at most one row per second however busy the airport is.
    """
    occupancy_deltas = (
        build_flight_timetable(db)
        .withColumn(
            "carried_at", (floor_div("lands_at", TURNAROUND_TIME) + 1) * TURNAROUND_TIME
        )
        .selectExpr(
            "arrival AS airport_id",
            f"""stack(3, lands_at, 1, 1, carried_at, 1, 0, lands_at + {TURNAROUND_TIME}, -1, 0)
                AS (moment, change, landings)""",
        )
        .groupBy("airport_id", "moment")
        .agg(F.sum("change").alias("change"), F.sum("landings").alias("landings"))
    )
    bucket_window = Window.partitionBy(
        "airport_id", floor_div("moment", TURNAROUND_TIME)
    ).orderBy("moment")
    return (
        occupancy_deltas.withColumn("present", F.sum("change").over(bucket_window))
        .groupBy("airport_id")
        .agg(
            F.sum("landings").alias("num_landings"),
            F.max("present").alias("peak_flights"),
            expr("min_by(moment, struct(-present, moment)) AS peak_at"),
        )
    )


def connection_counts(db: Database) -> DataFrame:
    """Count other flights' legs that depart within the layover window of each projected landing.

    To avoid a range join, landings and departures are aggregated to one row per airport and second.
    The flight's own onward legs are counted the same way and subtracted afterwards.
    """
    legs = stage(build_flight_timetable(db))
    landings = legs.selectExpr(
        "flight_id",
        "sequence",
        "arrival AS airport_id",
        f"lands_at + {MIN_LAYOVER} AS moment",
    )
    departures = legs.where("NOT under_way").selectExpr(
        "flight_id", "departure AS airport_id", "leaves_at AS moment"
    )
    airport_stats = _summarize_layover_windows(landings, departures, ["airport_id"])
    same_flight_stats = _summarize_layover_windows(
        landings, departures, ["airport_id", "flight_id"]
    ).selectExpr("airport_id", "flight_id", "moment", "in_window AS own_legs")
    return (
        skew_safe_join(landings, airport_stats, ["airport_id", "moment"])
        .join(same_flight_stats, ["airport_id", "flight_id", "moment"])
        .selectExpr(
            "flight_id",
            "sequence",
            "airport_id",
            "in_window - own_legs AS num_connections",
            f"""CASE WHEN in_window > own_legs
                     THEN if(first.sole_flight = flight_id, handover, first.moment)
                          - moment + {MIN_LAYOVER}
                END AS shortest_layover""",
        )
    )


def _summarize_layover_windows(
    window_starts: DataFrame, departures: DataFrame, keys: list[str]
) -> DataFrame:
    """Summarize the layover window that starts at each distinct `moment` of `window_starts`.

    * `in_window` is the number of departures in the window.
    * `first` is the earliest departure: its `moment`, and `sole_flight` if only one flight departs.
    * `handover` is the next second after that in which a different flight departs.

    A window can extend into the next time bucket, so departures are replicated into the previous
    bucket. Each bucket is then processed independently, with at most one row per second.
    """
    bucket_width = MAX_LAYOVER - MIN_LAYOVER + 1
    bucket = floor_div("moment", bucket_width)
    departure_events = departures.select(
        *keys,
        "moment",
        explode(array(bucket, bucket - 1)).alias("period"),
        col("flight_id").alias("leaving"),
    )
    start_events = window_starts.select(
        *keys, "moment", bucket.alias("period"), lit(True).alias("opens")
    )
    events_per_second = (
        union_by_name([departure_events, start_events])
        .groupBy(*keys, "period", "moment")
        .agg(
            expr("any(opens) AS opens"),
            expr("count(leaving) AS legs"),
            expr("if(min(leaving) = max(leaving), min(leaving), NULL) AS sole_flight"),
        )
        .selectExpr("*", "if(legs > 0, struct(moment, sole_flight), NULL) AS slot")
    )
    desc_window = Window.partitionBy(*keys, "period").orderBy(desc("moment"))
    after_current = desc_window.rangeBetween(Window.unboundedPreceding, -1)
    after_layover = desc_window.rangeBetween(Window.unboundedPreceding, -bucket_width)
    flight_change_time = expr(
        "if(legs > 0 AND NOT next.sole_flight <=> sole_flight, next.moment, NULL)"
    )
    return (
        events_per_second.withColumn("next", F.min("slot").over(after_current))
        .select(
            *keys,
            "moment",
            "opens",
            (
                F.sum("legs").over(desc_window)
                - zeroifnull(F.sum("legs").over(after_layover))
            ).alias("in_window"),
            F.min("slot").over(desc_window).alias("first"),
            F.min(flight_change_time).over(desc_window).alias("handover"),
        )
        .where("opens")
    )
