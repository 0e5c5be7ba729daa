"""Derive route paths, endpoints and stops from `route_paths`.

A route's *path* is its rows that match an existing leg, deduplicated per sequence number by keeping
the first leg_id in text order. Paths may have sequence gaps, repeated airports and disconnected
legs, so all lookups use the sequence number. Each table is keyed so that joining it to flights or
tickets never causes fan-out.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from skyledger.plans.joins import skew_safe_join, hint_shuffle_join
from skyledger.plans.ordering import with_running_totals
from skyledger.plans.staging import stage
from skyledger.sources.database import Database

# Pack a leg into a struct so that min() selects the first leg_id in text order.
_LEG_STRUCT_SQL = (
    "struct(lower(leg_id) AS folded, leg_id, distance, departure, arrival)"
)


def get_route_legs(db: Database) -> DataFrame:
    """Inner join `route_paths` to `legs` on leg_id."""
    return db.route_paths.join(db.sized("legs"), "leg_id")


def paths(db: Database) -> DataFrame:
    """The legs of each path: route_id, sequence, leg_id, distance, departure and arrival."""
    return (
        get_route_legs(db)
        .groupBy("route_id", "sequence")
        .agg(expr(f"min({_LEG_STRUCT_SQL}) AS leg"))
        .select("route_id", "sequence", "leg.*")
        .drop("folded")
    )


def get_route_endpoints(db: Database) -> DataFrame:
    """Return the `origin`, `final_stop` and `last_sequence` of each route that has a path."""
    return (
        get_route_legs(db)
        .groupBy("route_id")
        .agg(
            expr("max(sequence) AS last_sequence"),
            expr(
                "min_by(departure, struct(sequence, lower(leg_id), leg_id)) AS origin"
            ),
            expr(
                "min_by(arrival, struct(-sequence, lower(leg_id), leg_id)) AS final_stop"
            ),
        )
    )


def get_last_arrivals(db: Database) -> DataFrame:
    """Return the highest arriving sequence (`last_arrival`) per route and `deplane_at` airport."""
    return (
        paths(db)
        .groupBy("route_id", col("arrival").alias("deplane_at"))
        .agg(F.max("sequence").alias("last_arrival"))
    )


def get_cumulative_paths(db: Database) -> DataFrame:
    """Return `paths` with the inclusive running totals `legs_so_far` and `miles_so_far`."""
    totals = {"legs_so_far": lit(1), "miles_so_far": "distance"}
    return with_running_totals(paths(db), "route_id", "sequence", totals)


def get_route_stops(db: Database) -> DataFrame:
    """Return the current leg, next leg and final stop for each route and `progress` value.

    Progress counts legs started, so the current leg is number max(progress, 1) and the next leg
    is number progress + 1. Progress values without a current leg are excluded.
    """
    materialized = db.derived("route_stops")
    if materialized is not None:
        return materialized
    stops = _compute_route_stops(db).selectExpr(
        "route_id",
        "progress",
        "this_leg.departure",
        "this_leg.arrival",
        "this_leg.distance AS leg_distance",
        "next_leg.arrival AS next_stop",
        "next_leg.distance AS next_leg_distance",
    )
    return skew_safe_join(stops, hint_shuffle_join(get_last_stops(db)), "route_id")


def get_last_stops(db: Database) -> DataFrame:
    """Return the same result as `get_route_endpoints`, without `origin`.

    Reuses the shuffle of `get_route_stops` when both appear in one query plan.
    """
    return (
        _compute_route_stops(db)
        .where("next_leg IS NULL")
        .groupBy("route_id")
        .agg(
            expr("max(progress) AS last_sequence"),
            expr("max_by(this_leg.arrival, progress) AS final_stop"),
        )
    )


def materialize_route_stops(db: Database) -> Database:
    """Return `db` with `route_stops` materialized, for jobs that locate flights repeatedly."""
    if db.derived("route_stops") is not None:
        return db
    return db.replace(route_stops=stage(get_route_stops(db)))


def _compute_route_stops(db: Database) -> DataFrame:
    """Explode each row into current-leg and next-leg candidates; pick both in one aggregation."""
    return (
        get_route_legs(db)
        .selectExpr("*", "explode(array(sequence, sequence - 1)) AS progress")
        .where("route_id IS NOT NULL AND progress IS NOT NULL")
        .groupBy("route_id", "progress")
        .agg(
            expr(
                f"min({_LEG_STRUCT_SQL}) FILTER (WHERE sequence = greatest(progress, 1)) AS this_leg"
            ),
            expr(
                f"min({_LEG_STRUCT_SQL}) FILTER (WHERE sequence > progress) AS next_leg"
            ),
        )
        .where("this_leg IS NOT NULL")
    )
