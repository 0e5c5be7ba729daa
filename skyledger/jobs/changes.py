"""Jobs that modify the database.

Each job publishes its inserted rows and rewritten files, along with its `outcomes` and `effects`.
Unchanged files of the stored tables and the requests are linked into the target, so it can serve
as the next job's data directory. The input is never modified, so an interrupted job can be rerun
without applying any change twice.

Requests are read from the `requests` table in `requests_dir`, which defaults to `data_dir`.
"""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.clock import DAY
from skyledger.jobs.targets import resolve_target_store
from skyledger.operators.changes import (
    actions,
    batches,
    cascades,
    day,
    flying,
    movements,
    network,
    registry,
    removals,
    ticketing,
)
from skyledger.operators.changes.verdicts import ChangeResult, Operator
from skyledger.operators.connectivity import get_main_hub
from skyledger.operators.replay.rebuild import replay_requests
from skyledger.plans.staging import scratch_space
from skyledger.sources.database import (
    Database,
    read_request_batches,
    read_table,
    get_table_paths,
)
from skyledger.sources.schemas import STORED_TABLES
from skyledger.sources.store import Version
from skyledger.sources.tables import Table
from skyledger.streaming.requests import apply_numbered_batch


def add_airplanes(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    requests_dir: str | None = None,
) -> DataFrame:
    """Validate and insert new airplanes; return the request outcomes."""
    return _run_operator(registry.add_airplanes, spark, data_dir, target, requests_dir)


def add_airports(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    requests_dir: str | None = None,
) -> DataFrame:
    """Validate and insert new airports; return the request outcomes."""
    return _run_operator(registry.add_airports, spark, data_dir, target, requests_dir)


def add_persons(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    requests_dir: str | None = None,
) -> DataFrame:
    """Insert new people with their pilot and passenger roles; return the request outcomes."""
    return _run_operator(registry.add_persons, spark, data_dir, target, requests_dir)


def grant_pilot_licenses(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    requests_dir: str | None = None,
) -> DataFrame:
    """Grant pilots licenses they do not already hold; return the request outcomes."""
    return _run_operator(
        registry.grant_pilot_licenses, spark, data_dir, target, requests_dir
    )


def offer_flights(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    requests_dir: str | None = None,
) -> DataFrame:
    """Add flights on existing routes, with or without an airplane; return the request outcomes."""
    return _run_operator(registry.offer_flights, spark, data_dir, target, requests_dir)


def purchase_tickets(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    requests_dir: str | None = None,
) -> DataFrame:
    """Process ticket purchases without double-booking seats; return the request outcomes."""
    return _run_operator(
        ticketing.purchase_tickets, spark, data_dir, target, requests_dir
    )


def purchase_tickets_in_order(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    requests_dir: str | None = None,
) -> DataFrame:
    """Process ticket purchases as if applied sequentially; return the request outcomes."""
    return _run_operator(
        ticketing.purchase_tickets_in_order, spark, data_dir, target, requests_dir
    )


def upsert_legs(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    requests_dir: str | None = None,
) -> DataFrame:
    """Upsert legs, keeping distances equal in both directions; return all resulting legs."""
    return _run_operator(
        network.upsert_legs, spark, data_dir, target, requests_dir, "effects"
    )


def start_routes(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    requests_dir: str | None = None,
) -> DataFrame:
    """Create routes, each with its first leg; return the request outcomes."""
    return _run_operator(network.start_routes, spark, data_dir, target, requests_dir)


def extend_routes(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    requests_dir: str | None = None,
) -> DataFrame:
    """Append legs that start where their route ends; return the request outcomes."""
    return _run_operator(network.extend_routes, spark, data_dir, target, requests_dir)


def build_routes_in_order(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    requests_dir: str | None = None,
) -> DataFrame:
    """Create and extend routes in request order; return the request outcomes."""
    return _run_operator(
        network.build_routes_in_order, spark, data_dir, target, requests_dir
    )


def land_flights(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    requests_dir: str | None = None,
) -> DataFrame:
    """Land airborne flights; return the time, experience and miles added."""
    return _run_operator(
        flying.land_flights, spark, data_dir, target, requests_dir, "effects"
    )


def take_off_flights(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    requests_dir: str | None = None,
) -> DataFrame:
    """Start each flight's next leg, or delay it if short of pilots; return the request outcomes."""
    return _run_operator(flying.take_off_flights, spark, data_dir, target, requests_dir)


def board_passengers(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    requests_dir: str | None = None,
) -> DataFrame:
    """Board waiting ticket holders onto their flights; return the boarded passengers."""
    return _run_operator(
        movements.board_passengers, spark, data_dir, target, requests_dir, "effects"
    )


def disembark_passengers(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    requests_dir: str | None = None,
) -> DataFrame:
    """Disembark passengers at their destination; return the disembarked passengers."""
    return _run_operator(
        movements.disembark_passengers, spark, data_dir, target, requests_dir, "effects"
    )


def assign_pilots(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    requests_dir: str | None = None,
) -> DataFrame:
    """Assign available, licensed pilots to flights on the ground; return the request outcomes."""
    return _run_operator(movements.assign_pilots, spark, data_dir, target, requests_dir)


def recycle_crews(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    requests_dir: str | None = None,
) -> DataFrame:
    """Release the crews of completed flights with no passengers; return the released pilots."""
    return _run_operator(
        movements.recycle_crews, spark, data_dir, target, requests_dir, "effects"
    )


def retire_flights(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    requests_dir: str | None = None,
) -> DataFrame:
    """Delete flights at either end of their route and their tickets; return the request outcomes."""
    return _run_operator(removals.retire_flights, spark, data_dir, target, requests_dir)


def remove_passenger_roles(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    requests_dir: str | None = None,
) -> DataFrame:
    """Remove passenger roles and delete people left with no role; return the request outcomes."""
    return _run_operator(
        removals.remove_passenger_roles, spark, data_dir, target, requests_dir
    )


def remove_pilot_roles(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    requests_dir: str | None = None,
) -> DataFrame:
    """Remove pilot roles and delete people left with no role; return the request outcomes."""
    return _run_operator(
        removals.remove_pilot_roles, spark, data_dir, target, requests_dir
    )


def cascade_delete_airplanes(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    requests_dir: str | None = None,
) -> DataFrame:
    """Delete uncrewed airplanes, cascading to flights and tickets; return the request outcomes."""
    return _run_operator(
        cascades.cascade_delete_airplanes, spark, data_dir, target, requests_dir
    )


def cascade_rekey(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    requests_dir: str | None = None,
) -> DataFrame:
    """Update flight, airplane and airport keys and all references; return the request outcomes."""
    return _run_operator(cascades.cascade_rekey, spark, data_dir, target, requests_dir)


def apply_flight_actions(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    requests_dir: str | None = None,
) -> DataFrame:
    """Land, depart or finish the requested flights; return the changed rows."""
    return _run_operator(
        actions.apply_flight_actions, spark, data_dir, target, requests_dir, "effects"
    )


def apply_request_batch(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    requests_dir: str | None = None,
) -> DataFrame:
    """Apply a mixed batch by request type and write all nine tables; return the request outcomes."""
    operator = _with_all_tables(batches.apply_request_batch)
    return _run_operator(operator, spark, data_dir, target, requests_dir)


def apply_arrived_batches(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Apply batches from `request_batch_1` onward, one version each; return the request outcomes.

    A rerun with the same target resumes from the first unapplied batch.
    """
    store = resolve_target_store(spark, data_dir, target)
    db = Database.open(spark, data_dir)
    for batch_number, batch in enumerate(
        read_request_batches(spark, data_dir), start=1
    ):
        apply_numbered_batch(store, db, batch, batch_number)
    return store.current().read("outcomes")


def replay_requests_in_order(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    requests_dir: str | None = None,
) -> DataFrame:
    """Rebuild all nine tables as if requests were applied sequentially; return their outcomes."""
    return _run_operator(replay_requests, spark, data_dir, target, requests_dir)


def rekey_routes_and_tickets(
    spark: SparkSession,
    data_dir: str,
    renames: str | DataFrame,
    target: str | None = None,
) -> DataFrame:
    """Update route and ticket keys; return the outcome of each rename.

    `renames` is a DataFrame or Parquet path with the columns `entity`, `old_id` and `new_id`.
    """
    renames_df = spark.read.parquet(renames) if isinstance(renames, str) else renames
    operator = partial(cascades.rekey_routes_and_tickets, renames=renames_df)
    return _publish_change(operator, spark, data_dir, target).read("outcomes")


def advance_due_flights(
    spark: SparkSession, data_dir: str, target: str | None = None, k: int | None = None
) -> DataFrame:
    """Apply the next action for all flights, or the `k` most urgent; return the changed rows."""
    operator = partial(actions.advance_due_flights, k=k)
    return _publish_change(operator, spark, data_dir, target).read("effects")


def simulate_day(
    spark: SparkSession, data_dir: str, target: str | None = None, until: int = DAY
) -> DataFrame:
    """Apply all landings, departures and completions before `until` seconds; return changed rows."""
    operator = partial(day.advance_until, until=until)
    return _publish_change(operator, spark, data_dir, target).read("effects")


def fly_one_leg(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Board, fly, land and disembark every waiting flight; return one row per flight."""
    return _publish_change(actions.fly_one_leg, spark, data_dir, target).read("effects")


def delay_departures(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    airport_id: str | None = None,
    earliest: int = flying.MORNING_WINDOW[0],
    latest: int = flying.MORNING_WINDOW[1],
    delay: int = flying.GROUND_DELAY,
) -> DataFrame:
    """Delay an airport's departures within a time window (in seconds); return every flight's time.

    By default, morning departures from the main hub are delayed by 30 minutes.
    """

    def apply_delay(db: Database) -> ChangeResult:
        return flying.delay_departures(
            db, airport_id or get_main_hub(db), earliest, latest, delay
        )

    return _publish_change(apply_delay, spark, data_dir, target).read("effects")


def purge_free_tickets(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Delete free tickets; return a per-flight summary of deleted and retained tickets."""
    return _publish_change(ticketing.purge_free_tickets, spark, data_dir, target).read(
        "effects"
    )


def _run_operator(
    operator: Operator,
    spark: SparkSession,
    data_dir: str,
    target: str | None,
    requests_dir: str | None,
    result: str = "outcomes",
) -> DataFrame:
    bound_operator = partial(
        operator, requests=read_table(spark, requests_dir or data_dir, "requests")
    )
    return _publish_change(bound_operator, spark, data_dir, target, requests_dir).read(
        result
    )


def _publish_change(
    change_of: Callable[[Database], ChangeResult],
    spark: SparkSession,
    data_dir: str,
    target: str | None,
    requests_dir: str | None = None,
) -> Version:
    store = resolve_target_store(spark, data_dir, target)
    db = Database.open(spark, data_dir)
    table_paths = get_table_paths(spark, requests_dir or data_dir)
    with scratch_space(spark):
        change = change_of(db)
        reports = {"outcomes": change.outcomes, "effects": change.effects}
        reports = {name: df for name, df in reports.items() if df is not None}
        tables = db.all_stored() | change.tables | reports
        return store.publish(tables, link={"requests": table_paths["requests"]})


def _with_all_tables(operator: Operator) -> Operator:
    def wrapper(db: Database, requests: DataFrame) -> ChangeResult:
        change = operator(db, requests)
        updated_db = db.replace(**change.tables)
        return replace(
            change,
            tables={name: Table.of(updated_db.table(name)) for name in STORED_TABLES},
        )

    return wrapper
