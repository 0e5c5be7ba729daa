"""Streaming reconciliation of actual snapshot rows against expected rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull

from skyledger.operators.snapshots.cells import CAPTURE_KEY
from skyledger.operators.snapshots.differences import (
    compute_capture_results,
    with_fingerprint,
    tally,
    with_passed,
)
from skyledger.plans.joins import union_by_name
from skyledger.plans.staging import stage
from skyledger.streaming.feeds import FileStreamSource
from skyledger.streaming.live import LiveTables, Update

_ROW_KEY = [*CAPTURE_KEY, "fingerprint"]


class StreamingReconciliation(LiveTables):
    """Maintains `verdicts`: row counts, missing and extra rows, and pass/fail status per capture.

    Every expected row is initially counted as missing. `seen` stores the fingerprints received so
    far, and each new fingerprint either decrements the missing count or increments the extra count.
    """

    keys = {"verdicts": CAPTURE_KEY}
    subject = CAPTURE_KEY

    def __init__(self, snapshots: DataFrame, source: FileStreamSource, target: str):
        super().__init__(source, target)
        self.expected = snapshots.where("side = 'expected'")

    def stream(self) -> DataFrame:
        return with_fingerprint(self.feed.rows().where("side = 'actual'")).select(
            *_ROW_KEY
        )

    def initial(self) -> dict[str, DataFrame]:
        expected = stage(tally(self.expected))
        row_keys = expected.select(*_ROW_KEY)
        return {
            "expected": row_keys,
            "seen": row_keys.limit(0),
            "verdicts": compute_capture_results(expected),
        }

    def update(self, batch: DataFrame) -> Update:
        batch_counts = batch.groupBy(*CAPTURE_KEY).agg(count("*").alias("actual_rows"))
        expected, seen, stored_results = self.concerning(
            batch, "expected", "seen", "verdicts"
        )
        new_rows = stage(
            batch.distinct()
            .join(seen, _ROW_KEY, "left_anti")
            .join(expected.selectExpr("*", "true AS known"), _ROW_KEY, "left")
        )
        deltas = new_rows.selectExpr(
            *CAPTURE_KEY, "if(known, -1, 0) AS missing", "if(known, 0, 1) AS extra"
        )
        metric_columns = ("expected_rows", "actual_rows", "missing", "extra")
        totals = (
            union_by_name([stored_results, batch_counts, deltas])
            .groupBy(*CAPTURE_KEY)
            .agg(*[zeroifnull(F.sum(name)).alias(name) for name in metric_columns])
        )
        return Update(
            merge={"seen": new_rows.select(*_ROW_KEY), "verdicts": with_passed(totals)}
        )
