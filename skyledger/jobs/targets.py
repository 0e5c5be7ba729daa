"""Helpers for resolving a job's output location, publishing results and counting rows."""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.columns import Names, to_column_names
from skyledger.plans.joins import union_by_name
from skyledger.plans.staging import new_scratch_path, scratch_space
from skyledger.sources.database import Database
from skyledger.sources.folders import Folder
from skyledger.sources.store import Store

log = logging.getLogger(__name__)


def resolve_target_store(
    spark: SparkSession, data_dirs: Names, target: str | None
) -> Store:
    """Return the store at `target` or a new shared path. It must be outside the input directories."""
    store = Store(spark, target or new_scratch_path(spark, "output"))
    for data_dir in to_column_names(data_dirs):
        if Folder(spark, data_dir).contains(Folder(spark, store.location)):
            raise ValueError(
                f"the target {store.location} would write into the input {data_dir}"
            )
    log.info("publishing to %s", store.location)
    return store


def publish_result(
    spark: SparkSession,
    data_dir: str,
    target: str | None,
    table_name: str,
    operator: Callable[[Database], DataFrame],
) -> DataFrame:
    """Publish an operator's result as `table_name`, read it back, and clean up intermediate data."""
    store = resolve_target_store(spark, data_dir, target)
    with scratch_space(spark):
        return store.publish(
            {table_name: operator(Database.open(spark, data_dir))}
        ).read(table_name)


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `table_name` and `row_count` of each table, including empty tables."""
    return union_by_name(
        df.selectExpr(f"'{name}' AS table_name", "count(*) AS row_count")
        for name, df in tables.items()
    )
