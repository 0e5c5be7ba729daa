"""Flight tracking from a stream of takeoff and landing requests."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    expr,
    lag,
    lit,
    lower,
    shiftright,
    unix_micros,
    when,
)

from skyledger.functions.arithmetic import floor_div
from skyledger.functions.clock import DAY, flight_duration_seconds
from skyledger.operators.positions import (
    CREW_DELAY,
    TURNAROUND_TIME,
    get_located_flights,
    with_missing_crew,
)
from skyledger.operators.routes import get_cumulative_paths
from skyledger.plans.joins import skew_safe_join, union_by_name
from skyledger.plans.staging import stage
from skyledger.sources.database import Database
from skyledger.sources.literals import literal_table
from skyledger.streaming.feeds import FileStreamSource
from skyledger.streaming.live import LiveTables, Update

# Requests are aggregated in blocks of 2 ** 16 sequence numbers, which roll up with the same fan-in.
BLOCK_BITS = 16

_MICROS_PER_DAY = DAY * 1_000_000
_FLIGHT_REQUEST_FILTER = (
    "operation IN ('flight_takeoff', 'flight_landing') AND flight_id IS NOT NULL"
)
_SUMMARY_SCHEMA = (
    "named string, block bigint, calls bigint, takeoff_calls bigint, early_takeoff_calls bigint, "
    "switches bigint, starts_with_takeoff boolean, ends_with_takeoff boolean"
)


class FlightStatus(LiveTables):
    """Maintains `states`: each located flight's state after applying its requests in order.

    A late request can change the effect of all later ones, but the result depends only on a small
    summary: the number of transitions between takeoff and landing, and a few counts. Summaries of
    consecutive blocks are mergeable, so the stream keeps bounded state per flight and block.
    `blocks` stores the summaries, and each micro-batch re-merges those of the flights it affects.
    The initial state of the `flights` and the `legs` of their paths are computed once, and each
    micro-batch reads only the legs of its flights' routes.
    """

    keys = {"states": ["flight_id"], "blocks": ["named", "block"]}
    subject = ["named"]
    other_subjects = {"legs": ["route_id"]}

    def __init__(self, db: Database, source: FileStreamSource, target: str):
        super().__init__(source, target)
        self.db = db

    def stream(self) -> DataFrame:
        request_expr = (
            "struct(request_seq, if(operation = 'flight_takeoff', 'T', 'L') AS kind)"
        )
        return (
            self.feed.rows()
            .where(_FLIGHT_REQUEST_FILTER)
            .groupBy(
                lower("flight_id").alias("named"),
                shiftright("request_seq", BLOCK_BITS).alias("block"),
            )
            .agg(
                expr(
                    f"array_join(sort_array(collect_set({request_expr})).kind, '') AS kinds"
                )
            )
            .selectExpr(
                "named",
                "block",
                "bigint(length(kinds)) AS calls",
                "bigint(length(replace(kinds, 'L'))) AS takeoff_calls",
                "bigint(length(substring_index(kinds, 'L', 1))) AS early_takeoff_calls",
                "bigint(regexp_count(kinds, 'T(?=L)|L(?=T)')) AS switches",
                "startswith(kinds, 'T') AS starts_with_takeoff",
                "endswith(kinds, 'T') AS ends_with_takeoff",
            )
        )

    def initial(self) -> dict[str, DataFrame]:
        states_schema = (
            "flight_id string, progress int, airplane_status string, next_time bigint, "
            "takeoffs bigint, landings bigint, delays bigint, rejected bigint"
        )
        # Gaps and islands: legs in the same `run` have consecutive sequence numbers.
        legs = stage(
            get_cumulative_paths(self.db).selectExpr(
                "route_id", "sequence", "distance", "sequence - legs_so_far AS run"
            )
        )
        flights = with_missing_crew(self.db, get_located_flights(self.db)).selectExpr(
            "lower(flight_id) AS named",
            "flight_id",
            "route_id",
            "greatest(progress, 1) AS sequence",
            "progress",
            "next_time",
            "speed",
            "int(airborne) AS aloft",
            "missing_crew > 0 AS short",
        )
        return {
            "legs": legs,
            "flights": skew_safe_join(flights, legs, ["route_id", "sequence"]).drop(
                "sequence", "distance"
            ),
            "blocks": literal_table(self.spark, [], _SUMMARY_SCHEMA),
            "states": literal_table(self.spark, [], states_schema),
        }

    def update(self, batch: DataFrame) -> Update:
        flights, blocks = self.concerning(batch, "flights", "blocks")
        (legs,) = self.concerning(flights, "legs")
        unchanged_blocks = blocks.join(batch, ["named", "block"], "left_anti")
        summaries = batch.unionByName(unchanged_blocks)
        for _ in range(2 * BLOCK_BITS, 64, BLOCK_BITS):
            summaries = _merge_block_summaries(
                summaries, shiftright("block", BLOCK_BITS)
            )
        states = self._states_after(
            flights.join(_merge_block_summaries(summaries, lit(0)), "named"), legs
        )
        return Update(merge={"blocks": batch, "states": states})

    def _states_after(self, summaries: DataFrame, legs: DataFrame) -> DataFrame:
        # Consecutive requests of the same type are no-ops. The rest alternate between takeoff and
        # landing, starting with the one the flight expects next.
        transitions = summaries.selectExpr(
            "*",
            "switches + int(int(starts_with_takeoff) <> aloft) AS turns",
            "if(short, 0, (turns + 1 - aloft) div 2) AS wanted",
        )
        is_flown = expr("sequence - progress BETWEEN 1 AND wanted")
        return (
            skew_safe_join(transitions, legs, ["route_id", "run"], "inner")
            .groupBy(*transitions.columns)
            .agg(
                count_if(is_flown).alias("takeoffs"),
                F.sum(
                    when(
                        is_flown, flight_duration_seconds("distance", "speed")
                    ).otherwise(0)
                ).alias("flying"),
            )
            .selectExpr(
                "*",
                "least((turns + aloft) div 2, takeoffs + aloft) AS landings",
                "if(short, takeoff_calls - aloft * early_takeoff_calls, 0) AS delays",
            )
            .selectExpr(
                "flight_id",
                "int(progress + takeoffs) AS progress",
                "if(aloft + takeoffs > landings, 'in_flight', 'on_ground') AS airplane_status",
                f"next_time + flying + {TURNAROUND_TIME} * landings + {CREW_DELAY} * delays"
                " AS next_time",
                "takeoffs",
                "landings",
                "delays",
                "calls - takeoffs - landings - delays AS rejected",
            )
        )


def _merge_block_summaries(summaries: DataFrame, parent_block: Column) -> DataFrame:
    """Merge each flight's block summaries that share the same `parent_block`."""
    block_window = Window.partitionBy("named", "parent").orderBy("block")
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    is_transition = lag("ends_with_takeoff").over(block_window) != col(
        "starts_with_takeoff"
    )
    has_prior_landing = F.max(expr("calls > takeoff_calls")).over(preceding_window)
    return (
        summaries.withColumn("parent", parent_block)
        .withColumns({"seam": is_transition, "after_landing": has_prior_landing})
        .groupBy("named", "parent")
        .agg(
            expr("sum(calls) AS calls"),
            expr("sum(takeoff_calls) AS takeoff_calls"),
            expr(
                "sum(if(after_landing, 0, early_takeoff_calls)) AS early_takeoff_calls"
            ),
            expr("sum(switches) + count_if(seam) AS switches"),
            expr("min_by(starts_with_takeoff, block) AS starts_with_takeoff"),
            expr("max_by(ends_with_takeoff, block) AS ends_with_takeoff"),
        )
        .withColumnRenamed("parent", "block")
    )


class UnmatchedTakeoffs(LiveTables):
    """Maintains `open_takeoffs`: takeoff requests with no landing of that flight within 24 hours.

    The 24-hour window after a takeoff ends on the next calendar day, so a takeoff is matched if and
    only if the last landing of the same day or the first of the next day falls within the window.
    `landing_days` stores only those two timestamps per flight and day, so it is idempotent under
    duplicate deliveries.
    """

    keys = {"landing_days": ["flight_id", "day"], "open_takeoffs": ["request_seq"]}
    subject = ["flight_id"]

    def stream(self) -> DataFrame:
        return (
            self.feed.rows()
            .where(f"{_FLIGHT_REQUEST_FILTER} AND requested_at IS NOT NULL")
            .selectExpr(
                "request_seq",
                "lower(flight_id) AS flight_id",
                "requested_at",
                "operation",
            )
        )

    def initial(self) -> dict[str, DataFrame]:
        schemas = {
            "open_takeoffs": "request_seq bigint, flight_id string, requested_at timestamp",
            "landing_days": "flight_id string, day bigint, first bigint, last bigint",
        }
        return {
            name: literal_table(self.spark, [], schema)
            for name, schema in schemas.items()
        }

    def update(self, batch: DataFrame) -> Update:
        stored_days, open_takeoffs = self.concerning(
            batch, "landing_days", "open_takeoffs"
        )
        event_micros = unix_micros("requested_at")
        day = floor_div(event_micros, _MICROS_PER_DAY)
        day_keys = ["flight_id", "day"]
        landings = batch.where("operation = 'flight_landing'").select(
            "flight_id",
            day.alias("day"),
            event_micros.alias("first"),
            event_micros.alias("last"),
        )
        landing_days = (
            landings.withColumn("touched", lit(True))
            .unionByName(stored_days, allowMissingColumns=True)
            .groupBy(*day_keys)
            .agg(
                F.min("first").alias("first"),
                F.max("last").alias("last"),
                bool_or("touched").alias("touched"),
            )
        )
        takeoffs = batch.where("operation = 'flight_takeoff'").drop("operation")
        candidates = takeoffs.distinct().join(open_takeoffs, "request_seq", "left_anti")
        candidates = union_by_name(
            [candidates, open_takeoffs.withColumn("was_open", lit(True))]
        )
        candidates = candidates.withColumn("_gone", lit(False))
        for day_offset, is_matched in enumerate(
            [col("last") > event_micros, col("first") <= event_micros + _MICROS_PER_DAY]
        ):
            candidates = (
                skew_safe_join(
                    candidates.withColumn("day", day + day_offset),
                    landing_days,
                    day_keys,
                )
                .withColumn("_gone", col("_gone") | is_matched.eqNullSafe(True))
                .select(*candidates.columns)
            )
        return Update(
            merge={
                "open_takeoffs": candidates.where("_gone = (was_open IS TRUE)").drop(
                    "was_open"
                ),
                "landing_days": landing_days.where("touched").drop("touched"),
            }
        )
