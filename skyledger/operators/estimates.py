"""Approximate ticket statistics from mergeable sketches and aggregates built before the shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from skyledger.operators.routes import get_route_endpoints
from skyledger.plans.joins import skew_safe_join
from skyledger.plans.staging import stage_and_measure
from skyledger.sources.database import Database

# HyperLogLog with 2 ** 13 registers has a standard error of about 1.2%.
TRAVELLER_SKETCH_BITS = 13
# A quantile's rank error is at most the number of fares divided by this value.
QUANTILE_ACCURACY = 2_000


def approx_travellers_per_airport(db: Database) -> DataFrame:
    """Count tickets and estimate distinct customers by destination airport, by state and overall.

    One HyperLogLog sketch is built per airport, then merged for the state and overall rollups.
    """
    airport_sketches = db.tickets.groupBy(col("deplane_at").alias("airport_id")).agg(
        count("*").alias("tickets"),
        hll_sketch_agg(xxhash64("customer"), TRAVELLER_SKETCH_BITS).alias("sketch"),
    )
    return (
        airport_sketches.join(db.airports, "airport_id")
        .selectExpr(
            "stack(3, 'airport', airport_id, 'state', lower(state), 'all', 'all') AS (scope, area)",
            "tickets",
            "sketch",
        )
        .groupBy("scope", "area")
        .agg(
            F.sum("tickets").alias("num_tickets"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_travellers"),
        )
    )


def approx_fare_quantiles(db: Database) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of each airline's fares."""
    flight_airlines = db.flights.selectExpr(
        "flight_id AS carrier", "support_airline AS airline_id"
    )
    return (
        db.tickets.join(flight_airlines, "carrier")
        .dropna(subset=["cost", "airline_id"])
        .groupBy("airline_id")
        .agg(
            count("*").alias("num_fares"),
            percentile_approx("cost", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("at"),
        )
        .selectExpr(
            "airline_id", "num_fares", "at[0] AS p50", "at[1] AS p90", "at[2] AS p99"
        )
    )


def approx_busiest_markets(db: Database, one_in: int = 1000) -> DataFrame:
    """Return the origin-destination pairs that account for at least 1 / `one_in` of the tickets.

    Tickets are pre-aggregated per flight before the join and summed per airport pair after it. This
    shuffles less than joining raw tickets for a frequency sketch, and happens to give exact counts.
    """
    origins = skew_safe_join(
        db.flights, get_route_endpoints(db), "route_id", "inner"
    ).selectExpr("flight_id AS carrier", "origin")
    ticket_counts = (
        db.tickets.groupBy("carrier", col("deplane_at").alias("destination"))
        .count()
        .join(origins, "carrier")
        .groupBy("origin", "destination")
        .agg(F.sum("count").alias("approx_tickets"))
    )
    markets, metrics = stage_and_measure(ticket_counts, total=F.sum("approx_tickets"))
    return markets.where(col("approx_tickets") * one_in >= lit(metrics["total"]))
