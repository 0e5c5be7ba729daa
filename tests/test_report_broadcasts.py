"""Test, on synthetic data, that the driver never holds a table that grows with the database."""

import pyarrow.parquet as pq
import pytest
from skyledger.jobs import reconciliation
from skyledger.operators.changes.flying import land_flights
from skyledger.sources.database import read_table
from tests.support.airline import with_unrelated_flights
from tests.support.costs import measured
from tests.support.tables import write_data_dir

NUM_UNRELATED_FLIGHTS = 1000


@pytest.fixture
def airline(tmp_path):
    return write_data_dir(
        tmp_path / "airline", with_unrelated_flights(NUM_UNRELATED_FLIGHTS)
    )


def test_compare_databases_does_not_broadcast_large_tables(spark, airline, tmp_path):
    with measured(spark, tmp_path) as metrics:
        assert reconciliation.compare_databases(spark, airline, airline).isEmpty()
    assert 0 < metrics["broadcast_ids"] < NUM_UNRELATED_FLIGHTS / 2
