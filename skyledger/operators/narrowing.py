"""Prefiltering of tables to the rows a batch references, so join cost scales with batch size.

A prefiltered state contains every requested row and may include false positives. Use it only for
lookups; apply edits to the full state.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from skyledger.functions.columns import Names, to_join_key_mapping
from skyledger.plans.sieves import BloomFilter
from skyledger.sources.database import Database
from skyledger.sources.schemas import OPERATION_ARGUMENTS


def prefilter_tables(
    db: Database, rows: DataFrame, **on: Names | Mapping[str, str]
) -> Database:
    """Prefilter each table in `on` to the keys in `rows`, ignoring case, with one `BloomFilter`.

    `on` gives the key columns of `rows`, mapped to the table's columns where their names differ.
    """
    join_keys = {table: to_join_key_mapping(key) for table, key in on.items()}
    bloom_filter = BloomFilter(rows, *dict.fromkeys(map(tuple, join_keys.values())))
    return db.restricted(
        {
            table: partial(bloom_filter.sift, key=list(key.values()))
            for table, key in join_keys.items()
        }
    )


def prefilter_by_request_ids(
    db: Database, requests: DataFrame, operation: str, **on: str
) -> Database:
    """Prefilter each table in `on` by testing its given column with `build_request_id_filter`."""
    bloom_filter = build_request_id_filter(requests, operation)
    return db.restricted(
        {table: partial(bloom_filter.sift, key=column) for table, column in on.items()}
    )


def build_request_id_filter(requests: DataFrame, operation: str) -> BloomFilter:
    """Return a Bloom filter of all ids in an operation's requests.

    The filter is built only once per query plan, even if the plan uses it several times.
    """
    id_columns = [
        name
        for name in OPERATION_ARGUMENTS[operation]
        if name.endswith(("_id", "tail_num"))
    ]
    return BloomFilter(requests.where(f"operation = '{operation}'"), *id_columns)


def prefilter_for_flights(db: Database) -> Database:
    """Prefilter airplanes, pilots, route paths and route stops to those used by `db.flights`."""
    return prefilter_tables(
        db,
        db.flights,
        airplanes={"support_airline": "airline_id", "support_tail": "tail_num"},
        pilots={"support_airline": "flying_airline", "support_tail": "flying_tail"},
        route_paths="route_id",
        route_stops="route_id",
    )


def prefilter_for_flight_requests(
    db: Database, requests: DataFrame, operation: str
) -> Database:
    """Prefilter to the flights in an operation's requests and the rows needed to locate them."""
    return prefilter_for_flights(
        prefilter_by_request_ids(db, requests, operation, flights="flight_id")
    )


def prefilter_for_airplanes(db: Database, airplanes: DataFrame) -> Database:
    """Prefilter to flights matching `airline_id` and `tail_num`, and the rows that locate them."""
    join_key = {"airline_id": "support_airline", "tail_num": "support_tail"}
    return prefilter_for_flights(prefilter_tables(db, airplanes, flights=join_key))


def prefilter_for_travellers(db: Database, flights: DataFrame) -> Database:
    """Prefilter tickets, ticket holders and route paths by the given `flight_id` and `route_id`."""
    filtered_db = prefilter_tables(
        db, flights, tickets={"flight_id": "carrier"}, route_paths="route_id"
    )
    return prefilter_tables(
        filtered_db, filtered_db.tickets, persons={"customer": "person_id"}
    )
