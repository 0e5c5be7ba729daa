"""Aggregate capture results by check case and category, and compute a weighted score.

A row of `check_cases` covers `number_of_steps` steps starting at `base_step_id`. A *case* is
identified by a non-null label and name, and covers the union of its rows' step ranges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    substring,
    upper,
    when,
)

from skyledger.functions.arithmetic import rounded_ratio, truncating_div
from skyledger.functions.text import text_sort_keys
from skyledger.operators.snapshots import differences
from skyledger.operators.snapshots.cells import CAPTURE_KEY, with_layout
from skyledger.plans.joins import join_ranges, skew_safe_join, union_by_name
from skyledger.plans.staging import stage
from skyledger.sources.literals import literal_table

CASE_KEY = ["case_label", "case_name"]

# Check categories, keyed by the second character of the case label.
CATEGORIES = {
    "C": "Create Transactions",
    "U": "Use Case Transactions",
    "R": "Remove Transactions",
    "V": "Global Views/Queries",
    "E": "Event Scenarios/Sequences",
}

# Labels of the two summary rows in the score report.
PERFECT_CASES_LABEL = "REMAINING CORRECT CASES"
TOTAL_SCORE_LABEL = "TOTAL SCORE"

# Step IDs are grouped into buckets of 20, or buckets of 50 from step 600 onward.
NARROW_BUCKET = 20
WIDE_BUCKET = 50
FIRST_WIDE_STEP = 600


def label_captures(captures: DataFrame, cases: DataFrame) -> DataFrame:
    """Return one row for each distinct capture and each case that covers its step."""
    labeled = _join_covering_cases(captures, cases.dropna(subset=CASE_KEY))
    return labeled.select(*captures.columns, *CASE_KEY).distinct()


def label_captures_by_case(snapshots: DataFrame, cases: DataFrame) -> DataFrame:
    """Label each capture that has expected rows with every case that covers it."""
    return label_captures(
        snapshots.where("side = 'expected'").select(*CAPTURE_KEY).distinct(), cases
    )


def count_case_passes(capture_results: DataFrame, cases: DataFrame) -> DataFrame:
    """Count total and passed captures per case, considering only captures with expected rows."""
    expected = capture_results.where("expected_rows > 0").select(*CAPTURE_KEY, "passed")
    return (
        label_captures(expected, cases)
        .groupBy(*CASE_KEY)
        .agg(count("*").alias("total_cases"), count_if("passed").alias("passed_cases"))
    )


def sum_by_category(pass_counts: DataFrame) -> DataFrame:
    """Sum pass counts by category, dropping cases with an unknown category."""
    categories = literal_table(
        pass_counts.sparkSession,
        CATEGORIES.items(),
        "score_tag string, score_category string",
    )
    return (
        pass_counts.withColumn("score_tag", upper(substring("case_label", 2, 1)))
        .join(broadcast(categories), "score_tag")
        .groupBy("score_tag", "score_category")
        .agg(
            F.sum("total_cases").alias("total_possible"),
            F.sum("passed_cases").alias("total_passed"),
        )
    )


def compute_weighted_scores(pass_counts: DataFrame, cases: DataFrame) -> DataFrame:
    """Return the score of each case with failures, a perfect-case subtotal and the grand total.

    Each row of `cases` scores its weight times its case's pass rate, rounded to two decimal
    places. The totals are sums of these rounded scores.
    """
    weighted_passes = col("scoring_weight") * col("passed_cases")
    scored = pass_counts.join(cases, CASE_KEY).select(
        *CASE_KEY,
        rounded_ratio(weighted_passes, "total_cases").alias("final_score"),
        "scoring_weight",
        expr("passed_cases = total_cases AS perfect"),
    )
    totals = scored.agg(
        expr("sum(final_score) FILTER (WHERE perfect)").alias(PERFECT_CASES_LABEL),
        F.sum("final_score").alias(TOTAL_SCORE_LABEL),
    ).unpivot([], [PERFECT_CASES_LABEL, TOTAL_SCORE_LABEL], "case_name", "final_score")
    report = union_by_name(
        [scored.where("NOT perfect").drop("perfect").distinct(), totals]
    )
    return report.withColumn("final_score", col("final_score").cast("decimal(20,2)"))


def traceable_differences(content_diffs: DataFrame, cases: DataFrame) -> DataFrame:
    """Label the output of `find_content_differences` with its table name and case, and sort it.

    Each difference appears once per row of `cases` that covers its step.
    """
    step_cases = _join_covering_cases(content_diffs.select("step_id").distinct(), cases)
    return (
        skew_safe_join(with_layout(content_diffs), step_cases, "step_id", "inner")
        .selectExpr(
            *CASE_KEY,
            "step_id",
            "table_name",
            "category AS error_category",
            "fingerprint",
        )
        .orderBy(
            *text_sort_keys("case_label"), "step_id", *text_sort_keys("fingerprint")
        )
    )


def bucket_coverage(snapshots: DataFrame) -> DataFrame:
    """Count the distinct steps with expected rows in each step ID bucket."""
    width = when(col("step_id") < FIRST_WIDE_STEP, NARROW_BUCKET).otherwise(WIDE_BUCKET)
    return (
        snapshots.where("side = 'expected'")
        .groupBy((truncating_div("step_id", width) * width).alias("bucket"))
        .agg(count_distinct("step_id").alias("num_steps"))
    )


def reconcile(snapshots: DataFrame, cases: DataFrame) -> dict[str, DataFrame]:
    """Return all difference and summary tables by name, from a single pass over the snapshots."""
    diff_counts = stage(differences.tally_differences(snapshots))
    capture_results = differences.compute_capture_results(diff_counts)
    pass_counts = stage(count_case_passes(capture_results, cases))
    return {
        "count_differences": differences.find_count_differences(capture_results),
        "content_differences": differences.find_content_differences(diff_counts),
        "case_pass_counts": pass_counts,
        "score_summary": compute_weighted_scores(pass_counts, cases),
        "category_totals": sum_by_category(pass_counts),
        "dataset_status": differences.summarize_dataset_status(capture_results),
    }


def _join_covering_cases(rows: DataFrame, cases: DataFrame) -> DataFrame:
    last_step = f"coalesce(try_add(base_step_id, number_of_steps - 1), {2**63 - 1})"
    ranges = cases.where("number_of_steps > 0")
    return join_ranges(rows, "step_id", ranges, "base_step_id", last_step)
