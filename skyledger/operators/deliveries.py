"""Delivery audit of the call log: late-arriving, duplicate and altered calls."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, isnull, lit, struct, xxhash64

from skyledger.plans.joins import union_by_name


def audit_deliveries(batches: Sequence[DataFrame]) -> DataFrame:
    """Count and classify the `deliveries` per operation and `batch` (numbered from 1).

    `deliveries` is the sum of `new_calls`, calls `redelivered` from an earlier batch, and `repeats`
    within the batch. `late_calls` are new calls below the highest `request_seq` of earlier batches,
    which an incremental job applies out of order. `altered` counts the redelivered calls that
    differ from their first delivery; an incremental job never sees those changes.
    """
    deliveries = union_by_name(
        _summarize_deliveries(rows, batch)
        for batch, rows in enumerate(batches, start=1)
    )
    # The unpartitioned window is safe: it sees one row per batch, regardless of data volume.
    previous_batches = Window.orderBy("batch").rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermarks = deliveries.groupBy("batch").agg(
        F.max(F.max("request_seq")).over(previous_batches).alias("mark")
    )

    # Aggregate duplicates first, so each call has at most one row per batch.
    calls = deliveries.groupBy(deliveries.columns).count()
    first_delivery = F.min(struct("batch", "content")).over(
        Window.partitionBy("request_seq")
    )
    return (
        calls.withColumn("first", first_delivery)
        .join(broadcast(watermarks), "batch")
        .groupBy("batch", "operation")
        .agg(
            expr("sum(count) AS deliveries"),
            expr("count_if(batch = first.batch) AS new_calls"),
            expr("count_if(batch > first.batch) AS redelivered"),
            expr("sum(count - 1) AS repeats"),
            expr("count_if(batch = first.batch AND request_seq < mark) AS late_calls"),
            expr("count_if(content <> first.content) AS altered"),
        )
    )


def _summarize_deliveries(rows: DataFrame, batch: int) -> DataFrame:
    # xxhash64 skips nulls, so hash null flags too to distinguish the same value in another column.
    content_hash = xxhash64(*rows.columns, *map(isnull, rows.columns)).alias("content")
    return rows.select(
        lit(batch).alias("batch"), "request_seq", "operation", content_hash
    )
