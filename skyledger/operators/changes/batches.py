"""Apply a log of mixed requests, one operation type at a time."""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from skyledger.operators.changes import (
    actions,
    cascades,
    flying,
    movements,
    network,
    registry,
    removals,
    ticketing,
)
from skyledger.operators.changes.verdicts import (
    ChangeResult,
    Operator,
    with_operation_name,
)
from skyledger.operators.routes import materialize_route_stops
from skyledger.plans.joins import union_by_name
from skyledger.plans.parallel import run_in_parallel
from skyledger.plans.staging import stage_and_measure
from skyledger.sources.database import Database
from skyledger.sources.tables import Table

# A phase maps operations to their operators. No operator reads or writes a table written by an
# earlier operator in the same phase, so a phase's operators can run in parallel.
Phase = Mapping[str, Operator]

SETUP_PHASES: tuple[Phase, ...] = (
    {"add_airplane": registry.add_airplanes},
    {"add_airport": registry.add_airports},
    {"add_person": registry.add_persons, "add_update_leg": network.upsert_legs},
    {
        "grant_pilot_license": registry.grant_pilot_licenses,
        "start_route": network.start_routes,
    },
    {"extend_route": network.extend_routes},
)
TRAFFIC_PHASES: tuple[Phase, ...] = (
    {"offer_flight": registry.offer_flights},
    {
        "purchase_ticket_and_seat": ticketing.purchase_tickets,
        "flight_landing": flying.land_flights,
    },
    {"passengers_disembark": movements.disembark_passengers},
    {"assign_pilot": movements.assign_pilots},
    {
        "passengers_board": movements.board_passengers,
        "flight_takeoff": flying.take_off_flights,
    },
    {"recycle_crew": movements.recycle_crews, "retire_flight": removals.retire_flights},
    {"remove_passenger_role": removals.remove_passenger_roles},
    {"remove_pilot_role": removals.remove_pilot_roles},
)

# Stage a table once it has this many pending updates and deletes, to keep query plans small.
EDITS_PER_CHECKPOINT = 3

# Cascades run last and are validated without reading the two largest tables.
_CASCADE_OPERATIONS = {"delete_airplane", *cascades.RENAMES}
_TABLES_UNUSED_BY_CASCADES = {"persons", "tickets"}


def apply_request_batch(db: Database, requests: DataFrame) -> ChangeResult:
    """Apply a log of mixed requests by operation type, processing parents before dependent rows.

    A ticket can therefore reference a flight offered anywhere in the same log. Requests for
    operations outside the phases are marked `skipped`.
    """
    return _apply_request_log(db, requests, TRAFFIC_PHASES)


def apply_all_requests(db: Database, requests: DataFrame) -> ChangeResult:
    """Run the `apply_request_batch` phases, then flight actions, airplane deletes and renames."""
    maintenance_phases = (
        {"flight_action": partial(actions.apply_flight_actions, with_effects=False)},
        {"delete_airplane": cascades.cascade_delete_airplanes},
        *[
            {name: partial(cascades.cascade_rekey, operations=[name])}
            for name in cascades.RENAMES
        ],
    )
    return _apply_request_log(db, requests, TRAFFIC_PHASES + maintenance_phases)


def _apply_request_log(
    db: Database, requests: DataFrame, later_phases: tuple[Phase, ...]
) -> ChangeResult:
    """Run the setup phases and then `later_phases`, which must not modify legs or routes.

    The log is read once and partitioned by operation, so each operator scans only its own requests.
    Operators with no requests do not run.
    """
    supported_operations = [
        operation for phase in SETUP_PHASES + later_phases for operation in phase
    ]
    partition_col = when(
        col("operation").isin(supported_operations), col("operation")
    ).otherwise("other")
    log, request_counts = stage_and_measure(
        requests.withColumn("shelf", partition_col),
        partition_by="shelf",
        **{
            operation: expr(f"count_if(shelf = '{operation}')")
            for operation in supported_operations
        },
    )
    setup_state = _run_phases(
        db, log, _filter_requested_phases(SETUP_PHASES, request_counts)
    )
    db, later_phases = db.replace(**setup_state.tables), _filter_requested_phases(
        later_phases, request_counts
    )
    later_state = _run_phases(
        materialize_route_stops(db) if len(later_phases) > 1 else db, log, later_phases
    )
    skipped_df = (
        log.where("shelf = 'other'")
        .select("request_seq", "operation")
        .distinct()
        .selectExpr(
            "*", "'skipped' AS status", "'this job has no such operation' AS reason"
        )
    )
    return ChangeResult(
        setup_state.tables | later_state.tables,
        union_by_name([skipped_df, *setup_state.outcomes, *later_state.outcomes]),
    )


def _filter_requested_phases(
    phases: Sequence[Phase], request_counts: Mapping[str, int]
) -> list[Phase]:
    filtered_phases = (
        {name: operator for name, operator in phase.items() if request_counts[name]}
        for phase in phases
    )
    return [phase for phase in filtered_phases if phase]


class _BatchState(NamedTuple):
    tables: dict[str, Table]
    outcomes: list[DataFrame]


def _run_phases(db: Database, log: DataFrame, phases: Sequence[Phase]) -> _BatchState:
    """Run phases sequentially, each against the tables produced by the earlier phases."""
    tables, outcome_dfs = {}, []
    for phase in phases:
        tables_to_stage = _get_tables_to_stage(tables, phase)
        tables |= zip(
            tables_to_stage,
            run_in_parallel(
                db.spark, [tables[name].staged for name in tables_to_stage]
            ),
        )

        current_db = db.replace(**tables)
        tasks = [
            partial(_run_operator, operator, current_db, log, name)
            for name, operator in phase.items()
        ]
        for result in run_in_parallel(db.spark, tasks):
            tables |= result.tables
            outcome_dfs.append(result.outcomes)
    return _BatchState(tables, outcome_dfs)


def _get_tables_to_stage(tables: Mapping[str, Table], phase: Phase) -> list[str]:
    """Return the tables that `phase` may read and whose pending edits would require many joins.

    Other tables are excluded because staging can rewrite a whole table.
    """
    unused_tables = (
        _TABLES_UNUSED_BY_CASCADES if phase.keys() <= _CASCADE_OPERATIONS else ()
    )
    return [
        name
        for name, table in tables.items()
        if name not in unused_tables
        and sum(edit.reach is not None for edit in table.pending)
        >= EDITS_PER_CHECKPOINT
    ]


def _run_operator(
    operator: Operator, db: Database, log: DataFrame, operation: str
) -> ChangeResult:
    """Run one operator on its requests. No table is modified if every request is rejected."""
    result = operator(db, log.where(col("shelf") == operation))
    statuses_df = result.outcomes.select("request_seq", "status", "reason")
    all_rejected = statuses_df.where("status <> 'rejected'").isEmpty()
    return ChangeResult(
        {} if all_rejected else result.tables,
        with_operation_name(statuses_df, operation),
    )
