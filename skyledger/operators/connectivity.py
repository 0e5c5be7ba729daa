"""Graph analytics on the flight network: shortest paths, reachability, components and PageRank."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit

from skyledger.functions.text import min_by_text_order, text_sort_keys
from skyledger.operators.routes import paths
from skyledger.operators.schedule import MIN_LAYOVER, build_flight_timetable
from skyledger.plans.components import EDGES_PER_TASK, connected_components
from skyledger.plans.graphs import find_shortest_paths, page_rank
from skyledger.plans.joins import skew_safe_join
from skyledger.plans.staging import stage
from skyledger.sources.database import Database

_MIN_FLIGHT_NODE_ID = -(2**63)


def get_busiest_airports(legs: DataFrame, k: int) -> DataFrame:
    """Return the top `k` `airport_id`s by number of departing legs, breaking ties by text order."""
    counts = legs.groupBy(col("departure").alias("airport_id")).count()
    return (
        counts.orderBy(desc("count"), *text_sort_keys("airport_id"))
        .limit(k)
        .drop("count")
    )


def get_main_hub(db: Database) -> Column:
    """Return the airport with the most departing legs as a scalar subquery (null if no legs)."""
    return get_busiest_airports(db.legs, 1).scalar()


def shortest_distances(db: Database, num_hubs: int = 10) -> DataFrame:
    """Compute the shortest distance from each hub to every airport, over legs served by flights."""
    flown_routes = db.flights.select("route_id").distinct()
    served_legs = stage(
        skew_safe_join(
            paths(db).where("distance > 0"), flown_routes, "route_id", "left_semi"
        )
        .select("leg_id", "departure", "arrival", "distance")
        .distinct()
    )
    edges = served_legs.withColumnRenamed("departure", "airport_id")

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        return edges.join(frontier, "airport_id").selectExpr(
            "hub", "arrival AS airport_id", "cost + distance AS cost"
        )

    hubs = get_busiest_airports(served_legs, num_hubs).selectExpr(
        "airport_id AS hub", "*", "0L AS cost"
    )
    return find_shortest_paths(hubs, expand_frontier).withColumnRenamed(
        "cost", "total_distance"
    )


def earliest_arrivals(db: Database) -> DataFrame:
    """Compute the earliest arrival at each airport from the main hub, allowing connections."""
    edges = stage(
        build_flight_timetable(db)
        .where("NOT under_way")
        .groupBy(col("departure").alias("airport_id"), "arrival", "leaves_at")
        .agg(F.min("lands_at").alias("lands_at"))
    )

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        return (
            edges.join(frontier, "airport_id")
            .where(f"leaves_at >= cost + {MIN_LAYOVER}")
            .selectExpr("arrival AS airport_id", "lands_at AS cost")
        )

    hub = get_busiest_airports(db.legs, 1).withColumn("cost", lit(_MIN_FLIGHT_NODE_ID))
    return find_shortest_paths(hub, expand_frontier).withColumnRenamed(
        "cost", "arrives_at"
    )


def airport_rank(db: Database) -> DataFrame:
    """Compute each airport's `arrivals` and PageRank `score`, weighting legs by flight count."""
    edges = stage(
        skew_safe_join(
            paths(db), db.flights.groupBy("route_id").count(), "route_id", "inner"
        )
        .groupBy("departure", "arrival")
        .sum("count")
        .toDF("src", "dst", "weight")
    )
    arrivals = edges.groupBy("dst").sum("weight").toDF("node", "arrivals")
    return (
        page_rank(edges)
        .join(arrivals, "node", "left")
        .selectExpr("node AS airport_id", "coalesce(arrivals, 0) AS arrivals", "score")
    )


def airline_networks(db: Database, edges_per_task: int = EDGES_PER_TASK) -> DataFrame:
    """Group each airline's airports into connected components, using only its own flights."""
    airline_routes = (
        db.flights.selectExpr("support_airline AS airline_id", "route_id")
        .dropna()
        .distinct()
    )
    legs = stage(
        skew_safe_join(airline_routes, paths(db), "route_id", "inner")
        .select("airline_id", "departure", "arrival")
        .distinct()
        .selectExpr(
            "*",
            "to_json(array(airline_id, departure)) AS src",
            "to_json(array(airline_id, arrival)) AS dst",
        )
    )
    airports = legs.selectExpr(
        "airline_id", "stack(2, departure, src, arrival, dst) AS (airport_id, node)"
    ).distinct()
    labels = connected_components(legs.select("src", "dst"), edges_per_task)
    return _with_component_stats(airports, "airport_id", labels).selectExpr(
        "airline_id", "airport_id", "first_member AS network_id", "size AS network_size"
    )


def linked_flight_groups(
    db: Database, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Group flights into connected components by shared customers and airplanes.

    Each group shows how far a disruption can spread.
    """
    flights = db.flights.selectExpr("flight_id", "flight_id AS node")
    flight_customers = db.tickets.selectExpr(
        "carrier AS flight_id", "customer"
    ).distinct()
    bookings = flight_customers.join(db.flights, "flight_id", "left_semi")
    edges = _build_star_edges(bookings, ["customer"]).union(
        _build_star_edges(db.flights, ["support_airline", "support_tail"])
    )
    return _with_component_stats(
        flights, "flight_id", connected_components(edges, edges_per_task)
    ).selectExpr("flight_id", "first_member AS group_id", "size AS group_size")


def _build_star_edges(flights: DataFrame, key_columns: list[str]) -> DataFrame:
    """Link flights that share a key to one representative, so the edge count stays linear."""
    representatives = flights.groupBy(*key_columns).agg(F.min("flight_id").alias("dst"))
    return skew_safe_join(flights, representatives, key_columns, "inner").selectExpr(
        "flight_id AS src", "dst"
    )


def _with_component_stats(
    nodes: DataFrame, id_column: str, labels: DataFrame
) -> DataFrame:
    """Add each `node`'s component `size` and `first_member` (first `id_column` in text order)."""
    labelled_nodes = nodes.join(labels, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    component_stats = labelled_nodes.groupBy("component").agg(
        min_by_text_order(id_column).alias("first_member"), count("*").alias("size")
    )
    return skew_safe_join(labelled_nodes, component_stats, "component")
