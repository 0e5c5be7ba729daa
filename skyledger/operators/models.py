"""Spark ML models trained on tickets: fare regression and traveller segmentation."""

import math
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    expr,
    log,
    mean,
    min_by,
    stddev_pop,
)

from skyledger.functions.text import count_non_null
from skyledger.operators.routes import get_cumulative_paths
from skyledger.plans.joins import skew_safe_join
from skyledger.plans.parallel import run_in_parallel
from skyledger.plans.staging import stage_and_measure
from skyledger.sources.database import Database

# Pseudo-count of tickets that shrinks each airline's price level toward the global level.
AIRLINE_PRIOR_TICKETS = 5
# Keeps the fare regression solvable when features are constant or collinear.
RIDGE_PENALTY = 1e-5
# K-means can converge to a poor local optimum, so the best of several runs is kept.
SEGMENT_SEEDS = (1, 2, 3)


def estimate_fares(db: Database) -> DataFrame:
    """Predict fares for unpriced tickets, and for a holdout set of paid ones to measure the error.

    Paid tickets whose id ends in 0 or 5 are held out from training. Log cost is regressed on the
    distance to the destination and the number of seats; the residuals give each airline's price
    level. Predictions are clipped to the range of the training costs.
    """
    training_cost = expr("if(kind = 'training', cost, NULL)")
    tickets, cost_range = stage_and_measure(
        _build_fare_features(db),
        lowest=F.min(training_cost),
        highest=F.max(training_cost),
    )
    tickets = tickets.withColumn("features", array_to_vector("features"))
    scoring_df = tickets.where("kind <> 'training'")
    output_columns = ["ticket_id", "kind", "cost"]
    if cost_range["lowest"] is None:
        return scoring_df.selectExpr(*output_columns, "double(NULL) AS estimated_cost")

    training_df = tickets.where("kind = 'training'").withColumn("label", log("cost"))
    model = LinearRegression(solver="normal", regParam=RIDGE_PENALTY).fit(training_df)
    price_levels = (
        model.transform(training_df)
        .groupBy("airline")
        .agg(
            expr(
                f"sum(label - prediction) / (count(*) + {AIRLINE_PRIOR_TICKETS}) AS level"
            )
        )
    )
    min_log_cost = math.log(cost_range["lowest"])
    max_log_cost = math.log(cost_range["highest"])
    log_cost = f"least(greatest(prediction + coalesce(level, 0), {min_log_cost}D), {max_log_cost}D)"
    return skew_safe_join(
        model.transform(scoring_df), price_levels, "airline"
    ).selectExpr(*output_columns, f"round(exp({log_cost}), 2) AS estimated_cost")


def traveller_segments(db: Database, num_segments: int = 6) -> DataFrame:
    """Cluster passengers by their tickets, destinations, spending and frequent flyer miles.

    Each feature is transformed with ln(1 + x), then standardized to mean 0 and variance 1.
    """
    bookings = db.tickets.groupBy(col("customer").alias("person_id")).agg(
        count("*").alias("num_tickets"),
        count_distinct("deplane_at").alias("num_destinations"),
        expr("sum(greatest(cost, 0)) AS spend"),
    )
    features = {
        name: expr(f"log1p(greatest({name}, 0))")
        for name in [*bookings.columns[1:], "miles"]
    }
    passengers, stats = stage_and_measure(
        db.persons.where("is_passenger")
        .select("person_id", "miles")
        .join(bookings, "person_id", "left")
        .fillna(0),
        count=count("*"),
        **{f"{name}_mean": mean(value) for name, value in features.items()},
        **{f"{name}_deviation": stddev_pop(value) for name, value in features.items()},
    )
    if not stats["count"]:
        return passengers.selectExpr(*bookings.columns, "0 AS segment")

    scaled_features = [
        (value - stats[f"{name}_mean"]) / (stats[f"{name}_deviation"] or math.inf)
        for name, value in features.items()
    ]
    features_df = passengers.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    estimators = [
        KMeans(
            k=num_segments, seed=seed, maxIter=100, tol=0.01, predictionCol="segment"
        )
        for seed in SEGMENT_SEEDS
    ]
    models = run_in_parallel(
        db.spark, [partial(estimator.fit, features_df) for estimator in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).select(*bookings.columns, "segment")


def _build_fare_features(db: Database) -> DataFrame:
    """Return paid and unpriced tickets with their `kind`, `airline` and numeric `features`."""
    legs = get_cumulative_paths(db)
    trip_distances = legs.groupBy("route_id", col("arrival").alias("deplane_at")).agg(
        min_by("miles_so_far", "sequence").alias("trip")
    )
    # Fall back to the route's mean trip distance when the destination is not on the route.
    mean_distances = legs.groupBy("route_id").agg(
        mean("miles_so_far").alias("usual_trip")
    )
    flights = skew_safe_join(db.flights, mean_distances, "route_id").selectExpr(
        "flight_id AS carrier", "route_id", "support_airline AS airline", "usual_trip"
    )
    tickets = db.tickets.where("cost IS NULL OR cost > 0").join(
        flights, "carrier", "left"
    )
    return (
        skew_safe_join(tickets, trip_distances, ["route_id", "deplane_at"])
        .withColumn("num_seats", count_non_null("seats"))
        .selectExpr(
            "ticket_id",
            """CASE WHEN cost IS NULL THEN 'unpriced'
                    WHEN right(ticket_id, 1) IN ('0', '5') THEN 'holdout'
                    ELSE 'training' END AS kind""",
            "cost",
            "airline",
            """array(log1p(greatest(trip, 0)),
                     power(log1p(greatest(trip, 0)), 2),
                     ln(greatest(num_seats, 1)),
                     double(trip IS NULL),
                     double(usual_trip IS NULL),
                     if(trip IS NULL, log1p(greatest(usual_trip, 0)), 0)) AS features""",
        )
    )
