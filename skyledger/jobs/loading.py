"""Database-level jobs for loading dumps, capturing snapshots and restoring baselines."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skyledger.jobs.targets import (
    publish_result,
    count_table_rows,
    resolve_target_store,
)
from skyledger.operators import bucketing
from skyledger.operators.audits import diff_rows
from skyledger.operators.snapshots import capture
from skyledger.operators.snapshots.cells import baseline
from skyledger.operators.snapshots.loading import load_dump
from skyledger.plans.joins import union_by_name
from skyledger.plans.staging import scratch_space
from skyledger.sources.database import (
    Database,
    read_any_table,
    read_table,
    get_table_paths,
)
from skyledger.sources.folders import Folder
from skyledger.sources.schemas import STORED_TABLES


def load_database(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the baseline dump into 14 typed tables and a quarantine table; return counts by outcome."""
    store = resolve_target_store(spark, data_dir, target)
    with scratch_space(spark):
        loaded = load_dump(baseline(read_table(spark, data_dir, "snapshot_rows")))
        tables = {
            **loaded.tables,
            "quarantine": loaded.quarantine,
            "load_summary": loaded.summary,
        }
        return store.publish(tables).read("load_summary")


def restore_from_dump(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Restore the nine stored tables from the baseline dump; return their row counts.

    Every row is either restored or written to `quarantine`. Valid rows that the nine tables cannot
    represent, such as a route without legs, are quarantined as `unstorable`.
    """
    store = resolve_target_store(spark, data_dir, target)
    with scratch_space(spark):
        loaded = load_dump(baseline(read_table(spark, data_dir, "snapshot_rows")))
        unstorable_df = capture.find_unstorable_rows(loaded.tables).selectExpr(
            "*", "'unstorable' AS outcome", "1L AS copies"
        )
        tables = capture.denormalize_tables(loaded.tables)
        version = store.publish(
            {**tables, "quarantine": loaded.quarantine.unionByName(unstorable_df)}
        )
    return count_table_rows({name: version.read(name) for name in STORED_TABLES})


def export_dump(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    step: int = 0,
    side: str = "expected",
    datasets: Sequence[int] = capture.TABLE_DATASETS,
) -> DataFrame:
    """Publish and return a text dump of the database for auditing, loading or comparison.

    By default, exports a baseline of the 14 tables. Datasets 30 to 35 are the six reports.
    """
    operator = partial(capture.snapshot, step=step, side=side, datasets=datasets)
    return publish_result(spark, data_dir, target, "snapshot_rows", operator)


def capture_fingerprints(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish and return a fingerprint of every database row, for reconciliation with a copy."""
    return publish_result(
        spark, data_dir, target, "capture", capture.capture_fingerprints
    )


def bucket_tables(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    rows_per_bucket: int = bucketing.ROWS_PER_BUCKET,
) -> DataFrame:
    """Co-bucket tickets with flights and persons with pilots; return each table's layout.

    Jobs that read the target can join and aggregate these tables on their bucket keys without a
    shuffle. Change jobs preserve the bucketing.
    """
    store = resolve_target_store(spark, data_dir, target)
    db = Database.open(spark, data_dir)
    tables, layout_df = bucketing.bucket_tables(db, rows_per_bucket)
    links = {"requests": get_table_paths(spark, data_dir)["requests"]}
    return store.publish(
        db.all_stored() | tables | {"layout": layout_df}, link=links
    ).read("layout")


def reset_to_baseline(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Overwrite all nine tables of the working database at `target` with those in `data_dir`.

    Tables keep their source schemas and are published atomically. Returns each table's row count
    before and after the reset, and the number of rows that still differ from the baseline, all
    read back from storage.
    """
    store = resolve_target_store(spark, data_dir, target)
    working_db = Database.open(spark, target)
    baseline_tables = {
        name: read_any_table(spark, data_dir, name) for name in STORED_TABLES
    }
    version = store.publish(baseline_tables)

    metric_dfs = []
    for name in STORED_TABLES:
        table_name_expr = f"'{name}' AS table_name"
        after_df = version.read(name)
        table_existed = all(
            Folder(spark, path).exists() for path in working_db.stored(name).files.paths
        )
        before_df = working_db.table(name) if table_existed else after_df.limit(0)
        diff_df = diff_rows(after_df, baseline_tables[name])
        metric_dfs += [
            before_df.selectExpr(table_name_expr, "count(*) AS rows_before"),
            after_df.selectExpr(table_name_expr, "count(*) AS rows_after"),
            diff_df.selectExpr(table_name_expr, "abs(surplus) AS differing_rows"),
        ]
    counts_df = union_by_name(metric_dfs).fillna(0)
    return counts_df.groupBy("table_name").sum().toDF(*counts_df.columns)
