"""Collect input, shuffle and output metrics for Spark tasks from an event log."""

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from tempfile import mkdtemp

from pyspark.sql import SparkSession

_SQL_EVENT_PREFIX = '{"Event":"org.apache.spark.sql.execution.ui.'

_TASK_METRIC_PATHS = {
    "rows_read": ("Input Metrics", "Records Read"),
    "rows_shuffled": ("Shuffle Write Metrics", "Shuffle Records Written"),
    "bytes_shuffled": ("Shuffle Write Metrics", "Shuffle Bytes Written"),
    "rows_written": ("Output Metrics", "Records Written"),
}


@contextmanager
def measured(spark: SparkSession, scratch: Path) -> Iterator[Counter]:
    """Yield a counter that is filled on exit with metrics for the tasks started in the block.

    The metrics in `_TASK_METRIC_PATHS` are summed across tasks. `largest_task` is the maximum
    number of shuffle rows read by one task. `broadcast_ids` is the row count of the largest table
    broadcast on a string key. `broadcast_rows` is the same for any key type, so it also covers
    broadcast prefilters.
    """
    sc = spark.sparkContext
    log_dir = Path(mkdtemp(dir=scratch))
    jvm, scala_context = sc._jvm, sc._jsc.sc()
    conf = scala_context.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
        scala_context.hadoopConfiguration(),
    )
    listener.start()
    scala_context.addSparkListener(listener)
    metrics, tracked_stage_ids = Counter(), set()
    sc.setLocalProperty("measured.by", log_dir.name)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("measured.by", None)
        scala_context.listenerBus().waitUntilEmpty(120_000)
        scala_context.removeSparkListener(listener)
        listener.stop()
    broadcast_accumulators, driver_metrics = set(), {}
    for line in (log_dir / "events").read_text().splitlines():
        if not line.startswith(('{"Event":"SparkListener', _SQL_EVENT_PREFIX)):
            continue
        event = json.loads(line)
        if event.get("Properties", {}).get("measured.by") == log_dir.name:
            tracked_stage_ids.update(event.get("Stage IDs", []))
        if event.get("Stage ID") in tracked_stage_ids and (
            task_metrics := event.get("Task Metrics")
        ):
            metrics.update(
                {
                    name: task_metrics[group][key]
                    for name, (group, key) in _TASK_METRIC_PATHS.items()
                }
            )
            metrics |= {
                "largest_task": task_metrics["Shuffle Read Metrics"][
                    "Total Records Read"
                ]
            }
        if "sparkPlanInfo" in event:
            broadcast_accumulators.update(
                _iter_broadcast_row_metrics(event["sparkPlanInfo"])
            )
        driver_metrics.update(event.get("accumUpdates", []))
    for metric_name, accumulator_id in broadcast_accumulators:
        metrics |= {metric_name: driver_metrics.get(accumulator_id, 0)}


def _iter_broadcast_row_metrics(plan: dict) -> Iterator[tuple[str, int]]:
    if plan["nodeName"] == "BroadcastExchange":
        accumulator_ids = {
            metric["name"]: metric["accumulatorId"] for metric in plan["metrics"]
        }
        yield "broadcast_rows", accumulator_ids["number of output rows"]
        if "string" in plan["simpleString"]:
            yield "broadcast_ids", accumulator_ids["number of output rows"]
    for child in plan["children"]:
        yield from _iter_broadcast_row_metrics(child)
