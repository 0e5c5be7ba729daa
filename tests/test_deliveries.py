"""Test the delivery audit against hand-computed results and a row-by-row reference."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from skyledger.jobs.audits import delivery_audit
from tests.support.tables import make_arrow_table, read_rows, collect_sorted_tuples

METRIC_COLUMNS = (
    "deliveries",
    "new_calls",
    "redelivered",
    "repeats",
    "late_calls",
    "altered",
)


def make_request(request_seq, operation="flight_landing", **arguments):
    return {"request_seq": request_seq, "operation": operation, **arguments}


def test_counts_late_duplicate_and_altered_requests(spark, tmp_path):
    batches = [
        [
            make_request(5),
            make_request(5),
            make_request(1, flight_id="x"),
            make_request(2),
            make_request(7, "retire_flight"),
        ],
        [],
        [
            make_request(5),
            make_request(6),
            make_request(6),
            make_request(8),
            make_request(1, person_id="x"),
            make_request(2, "retire_flight"),
        ],
        [make_request(1, flight_id="x"), make_request(6), make_request(3)],
    ]
    for batch_number, rows in enumerate(batches, start=1):
        pq.write_table(
            make_arrow_table("requests", rows),
            tmp_path / f"request_batch_{batch_number}.parquet",
        )
    assert collect_sorted_tuples(
        delivery_audit(spark, str(tmp_path)), "batch", "operation", *METRIC_COLUMNS
    ) == [
        (1, "flight_landing", 4, 3, 0, 1, 0, 0),
        (1, "retire_flight", 1, 1, 0, 0, 0, 0),
        (3, "flight_landing", 5, 2, 2, 1, 1, 1),
        (3, "retire_flight", 1, 0, 1, 0, 0, 1),
        (4, "flight_landing", 3, 1, 2, 0, 1, 0),
    ]


def test_sample_batches_match_row_by_row_reference(spark, sample_dir):
    first_deliveries = {}
    metrics_by_key = defaultdict(Counter)
    for batch in (1, 2, 3):
        high_watermark = max(first_deliveries, default=None)
        seen_in_batch = {}
        for row in read_rows(sample_dir, f"request_batch_{batch}"):
            seq, metrics = row["request_seq"], metrics_by_key[batch, row["operation"]]
            metrics["deliveries"] += 1
            if seq in seen_in_batch:
                metrics["repeats"] += 1
            elif seq in first_deliveries:
                metrics.update(redelivered=1, altered=row != first_deliveries[seq])
            else:
                metrics.update(
                    new_calls=1,
                    late_calls=high_watermark is not None and seq < high_watermark,
                )
            seen_in_batch[seq] = row
        first_deliveries = seen_in_batch | first_deliveries
    expected = [
        (*key, *[metrics[name] for name in METRIC_COLUMNS])
        for key, metrics in metrics_by_key.items()
    ]
    assert collect_sorted_tuples(delivery_audit(spark, sample_dir)) == sorted(expected)


def test_raises_when_directory_has_no_batches(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="request_batch_1"):
        delivery_audit(spark, str(tmp_path))
