"""Truncate lineage by writing intermediate results to shared storage that survives executor loss.

The shared directory is configured by `spark.checkpoint.dir`.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from skyledger.sources.folders import Folder

_scratch_dir: ContextVar[str | None] = ContextVar("scratch", default=None)
_staged_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="skyledger-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/skyledger-{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[str]:
    """Write tables staged inside the block to a dedicated directory that is deleted on exit.

    Intended for jobs that publish their results before the block exits.
    """
    folder = Folder(spark, new_scratch_path(spark, "scratch"))
    token = _scratch_dir.set(folder.uri)
    try:
        yield folder.uri
    finally:
        _scratch_dir.reset(token)
        folder.remove()


def stage(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize `rows` as Parquet and read the result back.

    Downstream joins then get accurate size statistics and column pruning.
    """
    spark = rows.sparkSession
    scratch_dir = _scratch_dir.get()
    path = (
        f"{scratch_dir}/{uuid.uuid4().hex}"
        if scratch_dir
        else new_scratch_path(spark, "staged")
    )
    rows.write.parquet(path, partitionBy=partition_by)
    staged_df = spark.read.schema(rows.schema).parquet(path)
    _staged_paths[staged_df] = path
    return staged_df


def discard(*tables: DataFrame) -> None:
    """Delete the files of staged tables that are no longer needed. Other DataFrames are ignored."""
    for df in tables:
        if df in _staged_paths:
            Folder(df.sparkSession, _staged_paths.pop(df)).remove()


def stage_and_measure(
    rows: DataFrame, partition_by: str | None = None, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Stage `rows` and compute global aggregate metrics in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return (
        stage(rows.observe(observation, *metric_columns), partition_by),
        observation.get,
    )


def stage_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Stage `rows` and count them in the same pass."""
    staged_df, metrics = stage_and_measure(rows, count=count("*"))
    return staged_df, metrics["count"]


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows`, preserving the partitioning and the order within each partition."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(rows.sparkSession))
    return rows.checkpoint()
