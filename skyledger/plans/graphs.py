"""Iterative graph algorithms using joins and aggregations, truncating lineage between passes."""

from collections.abc import Callable
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from skyledger.plans.joins import skew_safe_join
from skyledger.plans.staging import discard, stage, stage_and_measure

DAMPING = 0.85
STEPS_PER_PASS = 8
# Extrapolation usually halves the step count, but only plain iteration is guaranteed to converge.
EXTRAPOLATED_PASSES = 6


def find_shortest_paths(
    start: DataFrame, extend: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the minimum `cost` of each reachable state and the fewest `num_legs` at that cost.

    `start` contains the state columns and `cost`. `extend` maps such rows to the states one leg
    further and must be monotonic: a higher input cost never gives a lower output cost. Each pass
    extends only the states improved by the previous pass, until no state improves.
    """
    state_cols = [name for name in start.columns if name != "cost"]
    best = start.selectExpr("*", "0 AS num_legs")
    for num_legs in count(1):
        candidates = extend(best.where(f"num_legs = {num_legs - 1}")).selectExpr(
            "*", f"{num_legs} AS num_legs"
        )
        merged = (
            best.unionByName(candidates)
            .groupBy(*state_cols)
            .agg(expr("min(struct(cost, num_legs)) AS least"))
            .selectExpr(*state_cols, "least.*")
        )
        previous_best = best
        best, metrics = stage_and_measure(
            merged, improved=expr(f"count_if(num_legs = {num_legs})")
        )
        discard(previous_best)
        if not metrics["improved"]:
            break
    return best.where("num_legs > 0")


def page_rank(edges: DataFrame, tolerance: float = 1e-3) -> DataFrame:
    """Compute each `node`'s weighted PageRank `score` from distinct `src`, `dst`, `weight` edges.

    Solves mass = 1 + DAMPING * inflow and normalizes the result to sum to 1, which is equivalent
    to redistributing the score of dangling nodes uniformly. If one more step would change every
    mass by an amount between `low` and `high`, then every mass is off by a factor between 1 - high
    and 1 - low. The stopping criterion therefore guarantees that each score's relative error is
    within `tolerance`.
    """
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("total"))
    nodes = edges.selectExpr("explode(array(src, dst)) AS src").distinct()
    # A self-loop with a null share keeps each node in the result and preserves its earlier masses.
    links = stage(
        skew_safe_join(edges, out_weights, "src")
        .selectExpr("src", "dst", f"{DAMPING}D * weight / total AS share")
        .union(nodes.selectExpr("src", "src AS dst", "NULL AS share"))
    )
    deltas = [f"(mass{step + 1} - mass{step})" for step in range(STEPS_PER_PASS)]
    dot_products = [f"sum({left} * {right})" for left in deltas for right in deltas]
    result_col = f"mass{STEPS_PER_PASS - 1}"
    masses = links.where("share IS NULL")
    estimate = f"{1 / (1 - DAMPING)}D"
    for pass_number in count(1):
        previous_masses = masses
        masses, metrics = stage_and_measure(
            _propagate_mass(links, masses.selectExpr("src", f"{estimate} AS mass0")),
            low=expr(f"coalesce(min({deltas[-1]}), 0)"),
            high=expr(f"coalesce(max({deltas[-1]}), 0)"),
            total=F.sum(result_col),
            **{
                f"product{index}": expr(product)
                for index, product in enumerate(dot_products)
            },
        )
        discard(previous_masses)
        if metrics["high"] - metrics["low"] <= tolerance * (1 - metrics["high"]):
            break
        estimate = f"mass{STEPS_PER_PASS}"
        if pass_number <= EXTRAPOLATED_PASSES:
            estimate = _extrapolation_sql(
                [metrics[f"product{index}"] for index in range(len(dot_products))]
            )
    return masses.select("src", col(result_col) / metrics["total"]).toDF(
        "node", "score"
    )


def _propagate_mass(links: DataFrame, masses: DataFrame) -> DataFrame:
    """Run `STEPS_PER_PASS` steps from `mass0`, adding columns `mass1`, `mass2` and so on."""
    for step in range(STEPS_PER_PASS):
        prior_masses = [
            f"max(if(share IS NULL, mass{n}, NULL)) AS mass{n}" for n in range(step + 1)
        ]
        next_mass = f"1 + coalesce(sum(share * mass{step}), 0) AS mass{step + 1}"
        # A shuffle hash join reuses the partitioning of both sides, leaving one shuffle per step.
        masses = (
            links.join(masses.hint("shuffle_hash"), "src")
            .groupBy(col("dst").alias("src"))
            .agg(*map(expr, [*prior_masses, next_mass]))
        )
    return masses


def _extrapolation_sql(dot_products: list[float]) -> str:
    """Build SQL combining a pass's masses to minimize the residual (reduced rank extrapolation)."""
    gram = np.reshape(dot_products, (STEPS_PER_PASS, STEPS_PER_PASS))
    ridge = 1e-12 * np.trace(gram) * np.eye(STEPS_PER_PASS)
    weights = np.linalg.solve(gram + ridge, np.ones(STEPS_PER_PASS))
    coefficients = enumerate(weights / weights.sum(), start=1)
    return " + ".join(
        f"{coefficient}D * mass{step}" for step, coefficient in coefficients
    )
