"""Advance all flights to a given time, with the same result as processing events sequentially.

This uses fixed-point iteration instead of an event loop. A flight's events depend only on its
route, until its airplane loses its crew. A person's moves are derived from those events, as a walk
between locations. Whether a finishing flight releases its crew depends on who is aboard at that
time. So the *crew releases* are estimated, everything else is computed from them in bulk, and this
repeats until the releases converge. An event depends only on earlier events, so each iteration
corrects at least the earliest incorrect release. Events are sorted only once, and later iterations
shuffle and write only the flights, people and cabins affected by a changed release.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    explode,
    expr,
    from_json,
    lit,
    lower,
    max_by,
    struct,
    when,
    zeroifnull,
)

from skyledger.functions.clock import DAY, flight_duration_seconds
from skyledger.operators.audits import diff_rows
from skyledger.operators.changes.actions import net_changes
from skyledger.operators.changes.removals import without_flights
from skyledger.operators.changes.verdicts import ChangeResult
from skyledger.operators.positions import (
    AIRPLANE_KEY,
    CREW_DELAY,
    MINIMUM_CREW,
    TURNAROUND_TIME,
    get_assigned_pilots,
    get_located_flights,
    with_airport_location,
    with_missing_crew,
)
from skyledger.operators.routes import get_last_arrivals, paths
from skyledger.plans.joins import skew_safe_join, union_by_name
from skyledger.plans.ordering import (
    with_row_number,
    with_running_maxima,
    with_running_totals,
)
from skyledger.plans.revisions import MergeOnReadTable
from skyledger.plans.sieves import BloomFilter
from skyledger.plans.staging import discard, stage, stage_and_count
from skyledger.plans.walks import steps_taken
from skyledger.sources.database import Database
from skyledger.sources.tables import Table, Transform

_AIRPLANE_KEY_SQL = f"to_json(array({', '.join(AIRPLANE_KEY)})) AS airplane"

# Sort key that puts all events in processing order.
_EVENT_ORDER_SQL = "struct(urgency, lower(flight_id) AS folded, flight_id, phase, time)"

# True for a departure blocked by missing crew. `released_at` is the `order` of the crew's release.
_CREW_DELAY_CONDITION = (
    "action = 'depart' AND (lacks_crew OR needs_crew AND released_at < order)"
)


def advance_until(db: Database, until: int = DAY) -> ChangeResult:
    """Land, depart and finish flights until none is due before `until`.

    The most urgent flight is always processed first, as in `advance_due_flights` with k = 1. A
    flight that can neither take off nor be delayed is not retried. `effects` has the changed rows.
    """
    plans = stage(_build_flight_plans(db, until))
    bookings = stage(_get_bookings(db, plans))
    people = stage(
        db.persons.select("person_id", "location_id", "is_passenger").join(
            get_assigned_pilots(db).selectExpr("person_id", _AIRPLANE_KEY_SQL),
            "person_id",
            "left",
        )
    )
    previous_releases = _first_finish_per_airplane(plans.limit(0))
    candidates = stage(_build_candidate_events(plans, until))
    events = MergeOnReadTable(candidates.where("delayed OR attempt = 0"), "flight_id")
    moves = MergeOnReadTable(
        stage(_compute_moves(people, bookings, events.rows(), previous_releases)),
        "person_id",
    )
    empty_finishes = MergeOnReadTable(
        stage(
            _find_empty_cabin_finishes(people, _get_finish_events(events.rows()), moves)
        ),
        "cabin",
    )
    releases = stage(_first_finish_per_airplane(empty_finishes.rows()))
    while True:
        changed_releases, num_changed = stage_and_count(
            _key_symmetric_difference(previous_releases, releases, *releases.columns)
        )
        if not num_changed:
            break
        changed_events = _recompute_events(
            events, candidates, releases, changed_releases
        )
        affected_cabins = _recompute_moves(
            moves, people, bookings, events, releases, changed_releases, changed_events
        )
        finishes = stage(
            _get_finish_events(events.rows(_make_key_filter(affected_cabins, "cabin")))
        )
        empty_finishes.revise(
            affected_cabins, _find_empty_cabin_finishes(people, finishes, moves)
        )
        discard(
            previous_releases,
            changed_releases,
            changed_events,
            affected_cabins,
            finishes,
        )
        previous_releases = releases
        releases = stage(_first_finish_per_airplane(empty_finishes.rows()))

    arrivals = stage(events.rows().where("action <> 'depart'"))
    finished = arrivals.where("action = 'finish'")
    updated_db = db.replace(flights=_update_flights(db, plans, events.rows()))
    tables = {
        **without_flights(updated_db, finished),
        "persons": _update_persons(db, arrivals, stage(moves.rows())),
        "pilots": _update_pilots(db, arrivals, _get_release_events(arrivals, releases)),
    }
    return ChangeResult(tables, effects=net_changes(db, db.replace(**tables), finished))


def _build_flight_plans(db: Database, until: int) -> DataFrame:
    """Return each due flight's sequence of states, assuming a full crew, with each next `action`.

    `phase` counts takeoffs and landings from the start of the route. After a leg with zero or
    negative duration the next event is due immediately, so `urgency` never decreases per flight.
    """
    flights = stage(
        with_missing_crew(db, get_located_flights(db).where(col("next_time") < until))
        .withColumn("needs_crew", lower("plane_type").isin(list(MINIMUM_CREW)))
        .selectExpr(
            "flight_id",
            _AIRPLANE_KEY_SQL,
            "airplane_location AS cabin",
            "needs_crew",
            "missing_crew > 0 AS lacks_crew",
            "last_sequence",
            *"route_id progress airborne next_time speed current_airport".split(),
        )
    )
    passthrough_columns = flights.columns[:6]
    legs = skew_safe_join(flights, paths(db), "route_id", "inner")
    legs = legs.where("sequence > progress - int(airborne)")
    leg_duration = when(
        expr("sequence > progress"), flight_duration_seconds("distance", "speed")
    ).otherwise(0)
    totals = {"spent": leg_duration + TURNAROUND_TIME, "legs": lit(1)}
    leg_states = (
        with_running_totals(legs, "flight_id", "sequence", totals)
        .where("sequence = progress - int(airborne) + legs")
        .selectExpr(
            *passthrough_columns,
            "arrival AS current_airport",
            f"""stack(2, 2L * sequence - 1, next_time + spent - {TURNAROUND_TIME}, distance,
                         2L * sequence, next_time + spent, NULL) AS (phase, time, distance)""",
        )
    )
    initial_ground_states = flights.where("NOT airborne").selectExpr(
        *passthrough_columns,
        "current_airport",
        "2L * progress AS phase",
        "next_time AS time",
    )
    states = stage(
        with_airport_location(db, union_by_name([initial_ground_states, leg_states]))
    )
    urgency = expr("struct(time, phase % 2 = 0 AS grounded)")
    return with_running_maxima(
        states, "flight_id", "phase", {"urgency": urgency}
    ).selectExpr(
        "* EXCEPT (airport_location, last_sequence)",
        "airport_location AS gate",
        f"{_EVENT_ORDER_SQL} AS order",
        """CASE WHEN phase % 2 = 1 THEN 'land' WHEN phase = 2L * last_sequence THEN 'finish'
                ELSE 'depart' END AS action""",
    )


def _get_bookings(db: Database, plans: DataFrame) -> DataFrame:
    """Return each ticket holder's destinations on due flights, with the last leg arriving there."""
    due_flights = db.flights.select("flight_id", "route_id").join(
        plans, "flight_id", "left_semi"
    )
    tickets = db.tickets.selectExpr(
        "carrier AS flight_id", "customer AS person_id", "deplane_at"
    )
    bookings = skew_safe_join(tickets.distinct(), due_flights, "flight_id", "inner")
    return skew_safe_join(
        bookings, get_last_arrivals(db), ["route_id", "deplane_at"], "inner"
    ).drop("route_id")


def _build_candidate_events(plans: DataFrame, until: int) -> DataFrame:
    """Return the events possible under any releases, with a `turn` stable across iterations.

    A departure that may lack a crew has one row per zero-based `attempt`. It is marked as
    `delayed` if it lacks a crew even when there are no releases.
    """
    due_events = plans.where(col("urgency.time") < until).withColumn("attempt", lit(0))
    due_events = _resolve_events(
        due_events, _first_finish_per_airplane(plans.limit(0))
    ).drop("attempt")
    earliest_releases = _first_finish_per_airplane(plans.where("action = 'finish'"))
    attempt_times_sql = f"sequence(time, if({_CREW_DELAY_CONDITION}, {until - 1}L, time), {CREW_DELAY}L)"
    events = (
        _with_release_order(due_events, earliest_releases)
        .selectExpr(
            "* EXCEPT (time, released_at)",
            f"posexplode({attempt_times_sql}) AS (attempt, time)",
        )
        .withColumn(
            "urgency",
            expr("greatest(urgency, struct(time, phase % 2 = 0 AS grounded))"),
        )
        .withColumn("order", expr(_EVENT_ORDER_SQL))
    )
    return with_row_number(events.drop("urgency"), [], ["order"], "turn", pin=stage)


def _resolve_events(candidates: DataFrame, releases: DataFrame) -> DataFrame:
    """Return the events given `releases`. Each departure attempt without a crew is `delayed`."""
    first_blocked_phases = (
        _with_release_order(candidates.where("attempt = 0"), releases)
        .where(_CREW_DELAY_CONDITION)
        .groupBy("flight_id")
        .agg(F.min("phase").alias("standstill"))
    )
    return (
        skew_safe_join(candidates, first_blocked_phases, "flight_id")
        .withColumn("delayed", expr("phase <=> standstill"))
        .where("delayed OR attempt = 0 AND (phase > standstill) IS NOT TRUE")
        .drop("standstill")
    )


def _with_release_order(events: DataFrame, releases: DataFrame) -> DataFrame:
    return skew_safe_join(
        events, releases.selectExpr("airplane", "order AS released_at"), "airplane"
    )


def _get_release_events(events: DataFrame, releases: DataFrame) -> DataFrame:
    """Return the finish events at which a crew is released."""
    return events.join(releases.drop("gate"), ["airplane", "order"], "left_semi")


def _recompute_events(
    events: MergeOnReadTable,
    candidates: DataFrame,
    releases: DataFrame,
    changed_releases: DataFrame,
) -> DataFrame:
    """Recompute events for airplanes in `changed_releases`; return the events added or removed."""
    affected_flights = stage(
        _make_key_filter(changed_releases, "airplane")(candidates)
        .select("flight_id")
        .distinct()
    )
    flight_filter = _make_key_filter(affected_flights, "flight_id")
    new_events = stage(_resolve_events(flight_filter(candidates), releases))
    changed_events = stage(
        _key_symmetric_difference(
            events.rows(flight_filter), new_events, "flight_id", "turn", "cabin"
        )
    )
    events.revise(affected_flights, new_events)
    discard(affected_flights, new_events)
    return changed_events


def _recompute_moves(
    moves: MergeOnReadTable,
    people: DataFrame,
    bookings: DataFrame,
    events: MergeOnReadTable,
    releases: DataFrame,
    changed_releases: DataFrame,
    changed_events: DataFrame,
) -> DataFrame:
    """Recompute moves for crews in `changed_releases` and ticket holders on changed flights.

    Returns each `cabin` for which an event or a move was added or removed.
    """
    pilots = _make_key_filter(changed_releases, "airplane")(people).select("person_id")
    ticket_holders = _make_key_filter(changed_events, "flight_id")(bookings).select(
        "person_id"
    )
    affected_ids = stage(pilots.union(ticket_holders).distinct())
    person_filter = _make_key_filter(affected_ids, "person_id")
    affected_people = stage(person_filter(people))
    affected_bookings = stage(person_filter(bookings))
    stops = events.rows(_make_key_filter(affected_bookings, "flight_id")).where(
        "action <> 'finish'"
    )
    relevant_events = stage(
        stops.unionByName(
            _get_finish_events(
                events.rows(_make_key_filter(affected_people, "airplane"))
            )
        )
    )
    new_moves = stage(
        _compute_moves(affected_people, affected_bookings, relevant_events, releases)
    )
    changed_endpoints = diff_rows(moves.rows(person_filter), new_moves).selectExpr(
        "explode(array(origin, target)) cabin"
    )
    affected_cabins = stage(
        changed_endpoints.union(changed_events.select("cabin")).distinct()
    )
    moves.revise(affected_ids, new_moves)
    discard(
        affected_ids, affected_people, affected_bookings, relevant_events, new_moves
    )
    return affected_cabins


def _make_key_filter(keys: DataFrame, column: str) -> Transform:
    """Build a semi-join with `keys` on `column`, using a Bloom filter to reduce the shuffle."""
    bloom_filter = BloomFilter(keys, column)
    distinct_keys = keys.select(column).distinct()
    return lambda df: skew_safe_join(
        bloom_filter.sift(df, column), distinct_keys, column, "left_semi"
    )


def _key_symmetric_difference(
    left: DataFrame, right: DataFrame, *key: str
) -> DataFrame:
    """Return the values of a unique `key` that appear in exactly one of the two DataFrames."""
    return (
        left.unionByName(right).groupBy(*key).count().where("count = 1").drop("count")
    )


def _compute_moves(
    people: DataFrame, bookings: DataFrame, events: DataFrame, releases: DataFrame
) -> DataFrame:
    """Return every change of a person's location, with its `turn`, `origin` and `target`.

    A release relocates a pilot regardless of their current location, so their moves before and
    after it are computed as separate walks.
    """
    stops = events.where("cabin <> gate")
    release_events = _get_release_events(events, releases).selectExpr(
        "airplane", "turn released_at", "gate home"
    )
    crew = people.where("airplane IS NOT NULL").join(release_events, "airplane", "left")
    people = union_by_name([crew, people.where("airplane IS NULL")])
    # Join people to bookings before the bookings fan out over the attempts of a delayed departure.
    trips = stage(bookings.join(people.drop("airplane", "is_passenger"), "person_id"))
    person_columns = ["person_id", "location_id", "released_at", "home"]
    last_booked_legs = trips.groupBy("flight_id", *person_columns).agg(
        F.max("last_arrival").alias("last")
    )
    boardings = (
        skew_safe_join(
            last_booked_legs, stops.where("action = 'depart'"), "flight_id", "inner"
        )
        .where("2L * last > phase")
        .selectExpr(*person_columns, "turn", "gate AS origin", "cabin AS target")
    )
    landings = stops.where("action = 'land'").withColumnRenamed(
        "current_airport", "deplane_at"
    )
    deplanings = trips.join(landings, ["flight_id", "deplane_at"]).selectExpr(
        *person_columns, "turn", "cabin AS origin", "gate AS target"
    )
    candidate_moves = stage(
        boardings.union(deplanings).selectExpr(
            "struct(person_id, (turn > released_at) IS TRUE AS is_released) AS walker",
            "if(turn > released_at, home, location_id) AS start",
            *boardings.columns[len(person_columns) :],
        )
    )
    actual_moves = stage(
        steps_taken(candidate_moves).select("walker.*", "turn", "origin", "target")
    )
    discard(trips, candidate_moves)
    last_location = max_by("target", "turn").alias("reached")
    pre_release_locations = (
        actual_moves.where("NOT is_released").groupBy("person_id").agg(last_location)
    )
    release_moves = (
        people.where("released_at IS NOT NULL")
        .join(pre_release_locations, "person_id", "left")
        .selectExpr(
            "person_id", "released_at", "coalesce(reached, location_id)", "home"
        )
    )
    return actual_moves.drop("is_released").union(release_moves)


def _get_finish_events(events: DataFrame) -> DataFrame:
    return events.where("action = 'finish' AND cabin IS NOT NULL AND gate IS NOT NULL")


def _find_empty_cabin_finishes(
    people: DataFrame, finishes: DataFrame, moves: MergeOnReadTable
) -> DataFrame:
    """Return the `finishes` with no passengers aboard other than the airplane's own crew.

    Running head counts are computed per cabin, both for all passengers and for those in each crew.
    """
    prefilter_by_cabin = partial(BloomFilter(finishes, "cabin").sift, key="cabin")
    unpivot_sql = "stack(2, origin, -1, target, 1) AS (cabin, change)"
    move_endpoints = stage(
        moves.rows(
            lambda df: prefilter_by_cabin(
                df.selectExpr("person_id", "turn", unpivot_sql)
            )
        )
    )
    passengers = people.where("is_passenger")
    candidate_passengers = BloomFilter(move_endpoints, "person_id").sift(
        passengers, "person_id"
    )
    move_deltas = move_endpoints.join(candidate_passengers, "person_id").select(
        "airplane", "turn", "cabin", "change"
    )
    initial_occupancy = prefilter_by_cabin(
        passengers.selectExpr("airplane", "0L turn", "location_id cabin", "1 change")
    )
    finish_markers = finishes.selectExpr(
        "airplane", "turn", "cabin", "0 AS change", "true AS is_asked"
    )
    occupancy_deltas = stage(
        union_by_name(
            [
                union_by_name([move_deltas, initial_occupancy]).join(
                    finishes, "cabin", "left_semi"
                ),
                finish_markers,
            ]
        )
        .withColumn("crew", explode(array_compact(array(lit("anyone"), "airplane"))))
        .groupBy("cabin", "crew", "turn")
        .agg(F.sum("change").alias("change"), bool_or("is_asked").alias("is_asked"))
    )
    discard(move_endpoints)
    empty_cabin_turns = (
        with_running_totals(
            occupancy_deltas, ["cabin", "crew"], "turn", {"heads": "change"}
        )
        .where("is_asked")
        .groupBy("turn")
        .agg(expr("sum(if(crew = 'anyone', 1, -1) * (heads - change)) AS others"))
        .where("others = 0")
    )
    return finishes.join(empty_cabin_turns, "turn").select(
        "cabin", "airplane", "order", "gate"
    )


def _first_finish_per_airplane(finishes: DataFrame) -> DataFrame:
    first_finish = F.min(struct("order", "gate")).alias("first")
    return finishes.groupBy("airplane").agg(first_finish).select("airplane", "first.*")


def _update_flights(db: Database, plans: DataFrame, events: DataFrame) -> Table:
    """Set each flight to its state after its last event; only takeoffs and landings set status."""
    event_summary = events.groupBy("flight_id").agg(
        F.min("phase").alias("first_phase"),
        F.max("phase").alias("last_phase"),
        expr(f"max(time + {CREW_DELAY}) FILTER (WHERE delayed) AS delayed_until"),
    )
    final_states = (
        skew_safe_join(plans, event_summary, "flight_id", "inner")
        .where("phase <= last_phase + int(delayed_until IS NULL)")
        .groupBy("flight_id", "first_phase")
        .agg(
            expr("max(struct(phase, coalesce(delayed_until, time) AS time)) AS reached")
        )
    )
    return db.stored("flights").update(
        stage(final_states),
        "flight_id",
        progress="(reached.phase + 1) div 2",
        airplane_status="""CASE WHEN reached.phase = first_phase THEN airplane_status
                                WHEN reached.phase % 2 = 1 THEN 'in_flight' ELSE 'on_ground' END""",
        next_time="reached.time",
    )


def _update_persons(db: Database, events: DataFrame, moves: DataFrame) -> Table:
    """Update locations and miles; a stay earns the change in its location's cumulative distance."""
    landings = events.where("action = 'land' AND cabin IS NOT NULL").selectExpr(
        "cabin AS location_id", "turn", "distance"
    )
    move_endpoints = moves.selectExpr(
        "person_id",
        "turn",
        "target",
        "stack(2, origin, 1, target, -1) AS (location_id, sign)",
    )
    distance_per_turn = stage(
        union_by_name([landings, move_endpoints])
        .groupBy("location_id", "turn")
        .agg(zeroifnull(F.sum("distance")).alias("distance"))
    )
    cumulative_distances = with_running_totals(
        distance_per_turn, "location_id", "turn", {"reading": "distance"}
    )
    person_updates = stage(
        skew_safe_join(move_endpoints, cumulative_distances, ["location_id", "turn"])
        .groupBy("person_id")
        .agg(
            expr("sum(sign * reading) AS gain"), expr("max_by(target, turn) AS reached")
        )
    )
    new_miles_sql = "if(is_passenger, miles + gain, miles)"
    updated_persons = db.stored("persons").update(
        person_updates, "person_id", location_id="reached", miles=new_miles_sql
    )
    total_distances = landings.groupBy("location_id").agg(
        F.sum("distance").alias("gain")
    )
    return updated_persons.update(total_distances, "location_id", miles=new_miles_sql)


def _update_pilots(db: Database, events: DataFrame, release_events: DataFrame) -> Table:
    """Credit each crew with its airplane's landings until release, and unassign released crews."""
    crew_updates = (
        skew_safe_join(
            events,
            release_events.selectExpr("airplane", "turn AS released_at"),
            "airplane",
        )
        .groupBy(from_json("airplane", "array<string>").alias("key"), "released_at")
        .agg(
            expr(
                "count_if(action = 'land' AND (turn > released_at) IS NOT TRUE) AS gain"
            )
        )
        .selectExpr(
            "key[0] AS flying_airline", "key[1] AS flying_tail", "released_at", "gain"
        )
    )
    assignment_columns = ["flying_airline", "flying_tail"]
    assignment_exprs = {
        name: f"if(released_at IS NULL, {name}, NULL)" for name in assignment_columns
    }
    return db.stored("pilots").update(
        crew_updates,
        assignment_columns,
        experience="experience + gain",
        **assignment_exprs,
    )
