"""Compact per-step captures into a history table of row validity ranges (SCD Type 2).

Each side and dataset forms a *series*, consisting of the steps at which it has any rows. A
*version* is a maximal run of consecutive steps in which a fingerprint has the same row count.
A table that rarely changes therefore takes little more storage than a single capture.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, coalesce, col, lag, lead, lit, when

from skyledger.operators.snapshots.cells import filter_expected_and_actual
from skyledger.operators.snapshots.differences import with_fingerprint
from skyledger.plans.joins import skew_safe_join

SERIES_KEY = ["side", "dataset"]
COPIES_PER_BLOCK = 10_000


def captured_steps(snapshots: DataFrame) -> DataFrame:
    """Return each `step_id` per series with its `next_step` or null, without reading `cells`."""
    steps = (
        filter_expected_and_actual(snapshots).select(*SERIES_KEY, "step_id").distinct()
    )
    next_step = lead("step_id").over(Window.partitionBy(SERIES_KEY).orderBy("step_id"))
    return steps.withColumn("next_step", next_step)


def row_history(snapshots: DataFrame, steps: DataFrame) -> DataFrame:
    """Return one row per version with its `copies`, `from_step` and exclusive `until_step`.

    `steps` is the output of `captured_steps`; `until_step` is null for a current version.
    Duplicates are counted before the shuffle, so a fingerprint's window has at most one row per step.
    """
    fingerprint_counts = (
        with_fingerprint(snapshots)
        .groupBy(*SERIES_KEY, "step_id", "fingerprint")
        .count()
    )
    step_window = Window.partitionBy(*SERIES_KEY, "fingerprint").orderBy("step_id")
    current_state = array("step_id", "count")
    expected_next_state = array("next_step", "count")
    boundary_flags = {
        "opens": ~lag(expected_next_state).over(step_window).eqNullSafe(current_state),
        "closes": ~lead(current_state)
        .over(step_window)
        .eqNullSafe(expected_next_state),
    }
    until_step = when(col("closes"), col("next_step")).otherwise(
        lead("next_step").over(step_window)
    )
    return (
        skew_safe_join(fingerprint_counts, steps, [*SERIES_KEY, "step_id"], "inner")
        .withColumns(boundary_flags)
        .where("opens OR closes")
        .withColumn("until_step", until_step)
        .where("opens")
        .selectExpr(
            *SERIES_KEY,
            "fingerprint",
            "step_id AS from_step",
            "until_step",
            "count AS copies",
        )
    )


def get_capture_as_of(
    history: DataFrame, side: str, dataset: int, step: int
) -> DataFrame:
    """Reconstruct the `fingerprint` of every row in a capture from `history`, including duplicates.

    If `step` was not captured, return the rows of the latest earlier capture.
    """
    is_valid_at_step = (col("from_step") <= step) & coalesce(
        col("until_step") > step, lit(True)
    )
    return (
        history.where(
            (col("side") == side) & (col("dataset") == dataset) & is_valid_at_step
        )
        .selectExpr(
            "fingerprint", f"explode(sequence(copies, 1, -{COPIES_PER_BLOCK})) AS left"
        )
        .selectExpr(
            f"explode(array_repeat(fingerprint, int(least(left, {COPIES_PER_BLOCK}))))"
        )
        .toDF("fingerprint")
    )
