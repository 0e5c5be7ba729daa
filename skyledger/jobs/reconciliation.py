"""Reconciliation jobs that compare actual snapshots against expected snapshots."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from skyledger.jobs.targets import resolve_target_store
from skyledger.operators.routes import materialize_route_stops
from skyledger.operators.snapshots import capture, differences, history, scoring
from skyledger.plans.joins import union_by_name
from skyledger.plans.parallel import run_in_parallel
from skyledger.plans.staging import scratch_space, stage
from skyledger.sources.database import Database, read_table
from skyledger.sources.literals import literal_table


def reconcile_snapshots(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish all reconciliation differences and summaries, and return the weighted scores."""
    store = resolve_target_store(spark, data_dir, target)
    with scratch_space(spark):
        results = scoring.reconcile(
            _read_snapshots(spark, data_dir), _read_check_cases(spark, data_dir)
        )
        return store.publish(results).read("score_summary")


def compare_databases(
    spark: SparkSession,
    expected_dir: str,
    actual_dir: str,
    target: str | None = None,
    step: int = 0,
) -> DataFrame:
    """Compare the 14 tables and six reports of two databases and return the unmatched rows.

    Both sides are published as `snapshot_rows` for `step`, so the other jobs in this module can
    use the target as input. `count_differences` and `content_differences` are also published.
    """
    store = resolve_target_store(spark, [expected_dir, actual_dir], target)
    table_names_df = literal_table(
        spark, capture.DATASET_NAMES.items(), "dataset int, table_name string"
    )

    def capture_snapshot(side: str, data_dir: str) -> DataFrame:
        db = materialize_route_stops(Database.open(spark, data_dir))
        return stage(capture.snapshot(db, step, side, capture.DATASET_NAMES))

    with scratch_space(spark):
        dirs_by_side = {"expected": expected_dir, "actual": actual_dir}
        snapshots_df = union_by_name(
            run_in_parallel(
                spark,
                [partial(capture_snapshot, *item) for item in dirs_by_side.items()],
            )
        )
        content_diff_df = differences.find_content_differences(
            differences.tally_differences(snapshots_df)
        )
        tables = {
            "snapshot_rows": snapshots_df,
            "count_differences": differences.find_count_differences(
                differences.count_capture_rows(snapshots_df)
            ),
            "content_differences": content_diff_df.join(
                broadcast(table_names_df), "dataset"
            ).select("dataset", "table_name", "fingerprint", "category"),
        }
        return store.publish(tables).read("content_differences")


def count_differences(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish and return the captures whose expected and actual row counts differ."""
    diff_df = differences.find_count_differences(
        differences.count_capture_rows(_read_snapshots(spark, data_dir))
    )
    store = resolve_target_store(spark, data_dir, target)
    return store.publish({"count_differences": diff_df}).read("count_differences")


def content_differences(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish and return the missing and extra rows of each actual capture."""
    diff_df = differences.find_content_differences(_count_differences(spark, data_dir))
    store = resolve_target_store(spark, data_dir, target)
    return store.publish({"content_differences": diff_df}).read("content_differences")


def classify_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each failing capture as a row count mismatch or a value mismatch."""
    return differences.classify_mismatches(_compute_verdicts(spark, data_dir))


def dataset_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the datasets by their most severe error type."""
    return differences.summarize_dataset_status(_compute_verdicts(spark, data_dir))


def changed_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match expected and actual rows by key and report the columns that differ."""
    return differences.find_changed_cells(_read_snapshots(spark, data_dir))


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows added or removed at each step, relative to the baseline."""
    return differences.snapshot_changes(_read_snapshots(spark, data_dir))


def build_row_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish and return `row_history`, the range of steps in which each captured row was valid.

    Use `history.get_capture_as_of` to reconstruct any capture. `captured_steps` is also published.
    """
    store = resolve_target_store(spark, data_dir, target)
    snapshots_df = _read_snapshots(spark, data_dir)
    with scratch_space(spark):
        steps_df = stage(history.captured_steps(snapshots_df))
        tables = {
            "row_history": history.row_history(snapshots_df, steps_df),
            "captured_steps": steps_df,
        }
        return store.publish(tables).read("row_history")


def approx_snapshot_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the overlap between each actual capture and the baseline."""
    return differences.approx_snapshot_overlap(_read_snapshots(spark, data_dir))


def label_captures_by_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each expected capture with the check cases that cover its step."""
    return scoring.label_captures_by_case(
        _read_snapshots(spark, data_dir), _read_check_cases(spark, data_dir)
    )


def case_pass_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and passing captures per check case."""
    return scoring.count_case_passes(
        _compute_verdicts(spark, data_dir), _read_check_cases(spark, data_dir)
    )


def category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the total and passing capture counts per check category."""
    return scoring.sum_by_category(case_pass_counts(spark, data_dir))


def traceable_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing and extra rows labeled by check case and table, sorted for readability."""
    diff_df = differences.find_content_differences(_count_differences(spark, data_dir))
    return scoring.traceable_differences(diff_df, _read_check_cases(spark, data_dir))


def bucket_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the steps that have expected rows in each bucket of step IDs."""
    return scoring.bucket_coverage(_read_snapshots(spark, data_dir))


def _read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "snapshot_rows")


def _read_check_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "check_cases")


def _count_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    return differences.tally_differences(_read_snapshots(spark, data_dir))


def _compute_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return differences.compute_capture_results(_count_differences(spark, data_dir))
