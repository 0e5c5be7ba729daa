"""Diff the actual side of each capture against the expected side or the baseline.

Rows are compared by fingerprint. Both sides go through one aggregation instead of a join, so
duplicates are combined before the shuffle and a large capture is distributed across all tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    count,
    expr,
    get,
    lit,
    size,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
)

from skyledger.functions.fingerprint import CELL_SEPARATOR, fingerprint, normalize
from skyledger.operators.snapshots.cells import (
    CAPTURE_KEY,
    baseline,
    filter_expected_and_actual,
    with_layout,
)
from skyledger.plans.digests import compute_grid_size, flag_candidate_mismatches
from skyledger.plans.joins import skew_safe_join
from skyledger.sources.layouts import LAYOUTS
from skyledger.sources.literals import literal_table

# Dataset statuses, most severe first. A status applies if any capture meets its condition.
DATASET_STATUSES = {
    "row_count_errors_initial_state": "expected_rows <> actual_rows AND step_id = 0",
    "row_count_errors_test_cases": "expected_rows <> actual_rows",
    "column_errors_initial_state": "NOT passed AND step_id = 0",
    "column_errors_test_cases": "NOT passed",
    "fully_correct": "passed",
}

# Sketches retain 2 ** 14 hashes, giving similarity estimates a standard error of at most 0.004.
OVERLAP_SKETCH_BITS = 14


def with_fingerprint(snapshots: DataFrame) -> DataFrame:
    """Return the expected and actual rows with `cells` replaced by a `fingerprint`."""
    return filter_expected_and_actual(snapshots).select(
        *CAPTURE_KEY, "side", fingerprint("cells").alias("fingerprint")
    )


def tally(snapshots: DataFrame) -> DataFrame:
    """Count `expected_rows` and `actual_rows` per capture and fingerprint."""
    return _count_rows_by_side(
        with_fingerprint(snapshots), [*CAPTURE_KEY, "fingerprint"]
    )


def tally_differences(snapshots: DataFrame) -> DataFrame:
    """Count rows like `tally`, with a shuffle cost that scales with the number of differences.

    Rows whose digests show equal counts on both sides are not shuffled; they are counted per capture
    under a null fingerprint. Capture results and differences are the same as with `tally`.
    """
    grid_size = compute_grid_size(filter_expected_and_actual(snapshots), CAPTURE_KEY)
    sign_sql = "if(side = 'actual', 1, -1)"
    flagged = flag_candidate_mismatches(
        with_fingerprint(snapshots), CAPTURE_KEY, "fingerprint", sign_sql, grid_size
    )
    masked = flagged.withColumn(
        "fingerprint", expr("if(is_suspect, fingerprint, NULL)")
    )
    return _count_rows_by_side(masked, [*CAPTURE_KEY, "fingerprint"])


def count_capture_rows(snapshots: DataFrame) -> DataFrame:
    """Count `expected_rows` and `actual_rows` per capture without reading `cells`."""
    return _count_rows_by_side(filter_expected_and_actual(snapshots), CAPTURE_KEY)


def compute_capture_results(fingerprint_counts: DataFrame) -> DataFrame:
    """Return row counts, distinct `missing` and `extra` counts, and `passed` for each capture."""
    totals = fingerprint_counts.groupBy(*CAPTURE_KEY).agg(
        expr("sum(expected_rows) AS expected_rows"),
        expr("sum(actual_rows) AS actual_rows"),
        expr("count_if(actual_rows = 0) AS missing"),
        expr("count_if(expected_rows = 0) AS extra"),
    )
    return with_passed(totals)


def with_passed(totals: DataFrame) -> DataFrame:
    """Add `passed`, true when both sides have the same row count and the same distinct rows."""
    return totals.selectExpr(
        "*", "expected_rows = actual_rows AND missing + extra = 0 AS passed"
    )


def find_count_differences(counts: DataFrame) -> DataFrame:
    """Return the captures whose row counts differ, reporting zero counts as null.

    Accepts the output of `count_capture_rows` or `compute_capture_results`.
    """
    return counts.where("expected_rows <> actual_rows").selectExpr(
        *CAPTURE_KEY,
        "nullif(expected_rows, 0) AS expected_rows",
        "nullif(actual_rows, 0) AS actual_rows",
    )


def find_content_differences(fingerprint_counts: DataFrame) -> DataFrame:
    """Return the distinct rows `missing` from, or `extra` in, the actual side of each capture."""
    return fingerprint_counts.where("expected_rows = 0 OR actual_rows = 0").selectExpr(
        *CAPTURE_KEY,
        "fingerprint",
        "if(actual_rows = 0, 'missing', 'extra') AS category",
    )


def classify_mismatches(capture_results: DataFrame) -> DataFrame:
    """Label each failing capture as a row count mismatch or, if counts match, a value mismatch."""
    return capture_results.where("NOT passed").selectExpr(
        *CAPTURE_KEY,
        "if(expected_rows = actual_rows, 'attribute_values', 'result_set_size') AS error_category",
    )


def summarize_dataset_status(capture_results: DataFrame) -> DataFrame:
    """Group datasets by their most severe status. Statuses with no datasets appear with nulls."""
    when_clauses = [
        f"WHEN {condition} THEN {rank}"
        for rank, condition in enumerate(DATASET_STATUSES.values())
    ]
    affected = (
        capture_results.groupBy("dataset")
        .agg(expr(f"min(CASE {' '.join(when_clauses)} END) AS rank"))
        .groupBy("rank")
        .agg(
            expr("count(*) AS number_affected"),
            expr(
                "listagg(dataset, ',') WITHIN GROUP (ORDER BY dataset) AS datasets_affected"
            ),
        )
    )
    statuses = literal_table(
        capture_results.sparkSession,
        enumerate(DATASET_STATUSES),
        "rank int, status string",
    )
    return statuses.join(affected, "rank", "left").drop("rank")


def snapshot_changes(
    snapshots: DataFrame, captures: DataFrame | None = None
) -> DataFrame:
    """Return the distinct rows `added` or `removed` in each actual capture versus the baseline.

    A dataset's baseline is replicated for each of its captures. The cost is bounded by the input
    size plus the output size, since every replicated row is either matched or reported. Pass
    `captures` explicitly to include empty captures.
    """
    actual = with_fingerprint(snapshots.where("side = 'actual'"))
    baseline_rows = with_fingerprint(baseline(snapshots)).drop("step_id").distinct()
    captures = actual.select(*CAPTURE_KEY).distinct() if captures is None else captures
    replicated_baseline = skew_safe_join(baseline_rows, captures, "dataset", "inner")
    fingerprint_counts = _count_rows_by_side(
        actual.unionByName(replicated_baseline), [*CAPTURE_KEY, "fingerprint"]
    )
    return find_content_differences(fingerprint_counts).replace(
        {"missing": "removed", "extra": "added"}, subset=["category"]
    )


def approx_snapshot_overlap(snapshots: DataFrame) -> DataFrame:
    """Estimate the Jaccard `similarity` between each actual capture and its dataset's baseline.

    Only theta sketches are shuffled, never rows.
    """
    sketch = theta_sketch_agg("fingerprint", OVERLAP_SKETCH_BITS)
    capture_sketches = (
        with_fingerprint(snapshots.where("side = 'actual'"))
        .groupBy(*CAPTURE_KEY)
        .agg(count("*").alias("actual_rows"), sketch.alias("now"))
    )
    baseline_sketches = (
        with_fingerprint(baseline(snapshots))
        .groupBy("dataset")
        .agg(sketch.alias("original"))
    )
    union_sketch = theta_union("now", "original", OVERLAP_SKETCH_BITS)
    # Restrict the intersection to the union's sample so that equal sets score exactly 1.
    intersection_sketch = theta_intersection(
        theta_intersection("now", "original"), union_sketch
    )
    similarity = theta_sketch_estimate(intersection_sketch) / theta_sketch_estimate(
        union_sketch
    )
    return capture_sketches.join(baseline_sketches, "dataset", "left").select(
        *CAPTURE_KEY, "actual_rows", coalesce(similarity, lit(0.0)).alias("similarity")
    )


def find_changed_cells(snapshots: DataFrame) -> DataFrame:
    """Return the normalized cells that differ between expected and actual rows with the same key.

    A key is only compared if each side has exactly one distinct row for it.
    """
    # Build one expression per cell, because higher-order array functions do not support codegen.
    max_row_width = max(len(layout.cells) for layout in LAYOUTS)
    max_key_length = max(len(layout.key) for layout in LAYOUTS)
    padded_cells = array(
        *[normalize(get("cells", position)) for position in range(max_row_width)]
    )
    key_cells = [
        get("row", get("key_positions", index)) for index in range(max_key_length)
    ]
    rows = (
        with_layout(filter_expected_and_actual(snapshots))
        .withColumn("row", F.slice(padded_cells, 1, size("column_names")))
        .select(
            *CAPTURE_KEY,
            "side",
            "row",
            concat_ws(CELL_SEPARATOR, *key_cells).alias("row_key"),
        )
    )
    changed_rows = (
        rows.groupBy(*CAPTURE_KEY, "row_key")
        .agg(
            *[
                expr(
                    f"{agg_func}(row) FILTER (WHERE side = '{side}') AS {side}_{agg_func}"
                )
                for side in ("expected", "actual")
                for agg_func in ("min", "max")
            ]
        )
        .where("expected_min = expected_max AND actual_min = actual_max")
        .where("expected_min <> actual_min")
    )
    return (
        with_layout(changed_rows)
        .selectExpr(
            *CAPTURE_KEY,
            "row_key",
            """inline(arrays_zip(column_names, expected_min, actual_min))
               AS (column_name, expected_value, actual_value)""",
        )
        .where("expected_value <> actual_value")
    )


def _count_rows_by_side(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        expr("count_if(side = 'expected') AS expected_rows"),
        expr("count_if(side = 'actual') AS actual_rows"),
    )
