"""Data quality audits of the stored tables, for constraints that Parquet cannot enforce."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    least,
    lit,
)

from skyledger.functions.text import (
    distinct_lowercase,
    array_contains_ignore_case,
    text_key,
    text_sort_keys,
)
from skyledger.operators.routes import get_cumulative_paths
from skyledger.plans.joins import skew_safe_join, union_by_name
from skyledger.plans.ordering import collect_ordered_lists
from skyledger.plans.staging import stage
from skyledger.plans.totals import sum_by_key
from skyledger.sources.database import Database
from skyledger.sources.schemas import FOREIGN_KEYS


def audit_route_paths(db: Database) -> DataFrame:
    """Find where routes are not a connected, consecutively numbered sequence of existing legs.

    The issues are unknown_leg, repeated_sequence, gap (the previous sequence number is missing) and
    disconnected (the leg does not depart from the previous leg's arrival airport).
    """
    key_cols = ["route_id", "sequence"]
    sequence_counts_df = (
        db.route_paths.join(db.legs, "leg_id", "left")
        .selectExpr(
            "route_id", "sequence", "distance", "explode(array(0L, 1L)) AS ahead"
        )
        .groupBy("route_id", expr("sequence + ahead").alias("sequence"))
        .agg(
            expr("count_if(ahead = 0) AS here"),
            expr("count_if(ahead = 0 AND distance IS NULL) AS unknown"),
            expr("count_if(ahead = 1) AS just_before"),
        )
        .where("here > 0")
        .withColumn("sequence", expr("try_cast(sequence AS int)"))
    )
    issue_conditions = {
        "unknown_leg": "unknown > 0",
        "repeated_sequence": "here > 1",
        "gap": "sequence > 1 AND just_before = 0",
    }
    legs_df = get_cumulative_paths(db)
    previous_legs_df = legs_df.selectExpr(
        "route_id", "legs_so_far + 1 AS legs_so_far", "arrival AS came_to"
    )
    disconnected_df = (
        legs_df.join(previous_legs_df, ["route_id", "legs_so_far"])
        .where("departure <> came_to")
        .selectExpr(*key_cols, "'disconnected' AS issue")
    )
    return (
        _explode_issues(sequence_counts_df, issue_conditions)
        .select(*key_cols, "issue")
        .union(disconnected_df)
    )


def audit_leg_symmetry(db: Database) -> DataFrame:
    """Find airport pairs with inconsistent leg distances and count affected routes and flights."""
    pair_cols = ["airport_a", "airport_b"]
    endpoint_keys = [text_key("departure"), text_key("arrival")]
    legs_df = db.legs.withColumns(
        {
            "airport_a": least(*endpoint_keys)["text"],
            "airport_b": greatest(*endpoint_keys)["text"],
        }
    )
    asymmetric_df = (
        legs_df.groupBy(*pair_cols)
        .agg(
            count("*").alias("num_legs"),
            F.min("distance").alias("min_distance"),
            F.max("distance").alias("max_distance"),
        )
        .where("min_distance < max_distance")
    )
    routes_df = db.route_paths.join(
        legs_df.join(asymmetric_df, pair_cols, "left_semi"), "leg_id"
    )
    flight_counts_df = db.flights.groupBy("route_id").count()
    usage_df = (
        skew_safe_join(
            routes_df.select(*pair_cols, "route_id").distinct(),
            flight_counts_df,
            "route_id",
        )
        .groupBy(*pair_cols)
        .agg(count("*").alias("num_routes"), F.sum("count").alias("num_flights"))
    )
    return asymmetric_df.join(usage_df, pair_cols, "left").fillna(
        0, ["num_routes", "num_flights"]
    )


def seat_conflicts(db: Database) -> DataFrame:
    """Find seats booked on multiple tickets for the same flight, compared case-insensitively."""
    seat_cols = ["carrier", "seat_number"]
    bookings_df = db.tickets.select(
        "carrier",
        explode(distinct_lowercase("seats")).alias("seat_number"),
        "ticket_id",
        "customer",
    )
    duplicate_seats_df = bookings_df.groupBy(*seat_cols).count().where("count > 1")
    conflicts_df = stage(
        skew_safe_join(bookings_df, duplicate_seats_df, seat_cols, "left_semi")
    )
    counts_df = conflicts_df.groupBy(*seat_cols).agg(
        count("ticket_id").alias("num_tickets"),
        count_distinct("customer").alias("num_customers"),
    )
    ticket_lists_df = collect_ordered_lists(
        conflicts_df,
        seat_cols,
        text_sort_keys("ticket_id"),
        {"ticket_list": "ticket_id"},
    )
    return counts_df.join(ticket_lists_df, seat_cols)


def audit_crews(db: Database) -> DataFrame:
    """Find invalid pilot assignments, returning one row per issue."""
    assignment_cols = ["flying_airline", "flying_tail"]
    flight_counts_df = db.flights.groupBy("support_airline", "support_tail").count()
    airplanes_df = (
        db.airplanes.select(
            "airline_id", "tail_num", "plane_type", "location_id", lit(True)
        )
        .toDF(*assignment_cols, "plane_type", "airplane_location", "stored")
        .join(
            flight_counts_df.toDF(*assignment_cols, "num_flights"),
            assignment_cols,
            "left",
        )
    )
    pilots_df = db.pilots.dropna(how="all", subset=assignment_cols).join(
        db.persons, "person_id", "left"
    )
    assignments_df = skew_safe_join(
        pilots_df, airplanes_df, assignment_cols
    ).withColumn("licensed", array_contains_ignore_case("licenses", "plane_type"))
    issue_conditions = {
        "half_assigned": "flying_airline IS NULL OR flying_tail IS NULL",
        "unknown_airplane": "stored IS NULL AND concat(flying_airline, flying_tail) IS NOT NULL",
        "unlicensed": "stored AND NOT licensed",
        "not_aboard": "stored AND (location_id = airplane_location) IS NOT TRUE",
        "several_flights": "num_flights > 1",
    }
    return _explode_issues(assignments_df, issue_conditions).select(
        "person_id", "issue", *assignment_cols
    )


def build_location_directory(db: Database) -> DataFrame:
    """List every referenced location with its `kind`: airport, airplane, shared or unowned."""
    table_names = ("airports", "airplanes", "persons")
    references_df = union_by_name(
        db.table(name).selectExpr("location_id", f"1 AS {name}") for name in table_names
    )
    return (
        references_df.where("location_id IS NOT NULL")
        .groupBy("location_id")
        .agg(*[count(name).alias(f"num_{name}") for name in table_names])
        .selectExpr(
            "location_id",
            """CASE WHEN num_airports + num_airplanes > 1 THEN 'shared'
                    WHEN num_airports = 1 THEN 'airport'
                    WHEN num_airplanes = 1 THEN 'airplane'
                    ELSE 'unowned' END AS kind""",
            *[f"num_{name}" for name in table_names],
        )
    )


def find_orphaned_foreign_keys(db: Database) -> DataFrame:
    """Find foreign key values with no parent row, and count the child rows that hold each one.

    Ids must match exactly. Keys with a null in any column are ignored.
    """

    def select_keys(
        fk_index: int, table_name: str, columns: tuple[str, ...], is_child: bool
    ) -> DataFrame:
        keys_df = db.table(table_name).select(*columns).dropna()
        return keys_df.selectExpr(
            f"{fk_index} AS number",
            *[
                f"string({column}) AS key_{position}"
                for position, column in zip((1, 2), [*columns, "NULL"])
            ],
            f"{int(is_child)} AS row_count",
            f"{int(not is_child)} AS parents",
        )

    key_dfs, row_count_dfs, labels = [], [], []
    for fk_index, fk in enumerate(FOREIGN_KEYS):
        key_dfs.append(select_keys(fk_index, fk.child, fk.columns, is_child=True))
        key_dfs.append(
            select_keys(fk_index, fk.parent, fk.parent_columns, is_child=False)
        )
        row_count_dfs += [
            db.table(name).select(lit(1)) for name in (fk.child, fk.parent)
        ]
        labels.append(f"array('{fk.child}', '{fk.columns[0]}', '{fk.parent}')")
    return (
        sum_by_key(
            union_by_name(key_dfs),
            ["number", "key_1", "key_2"],
            union_by_name(row_count_dfs).count(),
        )
        .where("parents = 0")
        .withColumn("label", expr(f"array({', '.join(labels)})[number]"))
        .selectExpr(
            "label[0] AS table_name",
            "label[1] AS column_name",
            "label[2] AS parent_table",
            "key_1",
            "key_2",
            "row_count",
        )
    )


def diff_rows(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ, with left minus right count as `surplus`."""
    signed_df = left_df.selectExpr("*", "1 AS surplus").unionByName(
        right_df.selectExpr("*", "-1 AS surplus")
    )
    return (
        signed_df.groupBy(*left_df.columns)
        .agg(F.sum("surplus").alias("surplus"))
        .where("surplus <> 0")
    )


def _explode_issues(rows: DataFrame, issue_conditions: dict[str, str]) -> DataFrame:
    issues_sql = ", ".join(
        f"if({condition}, '{issue}', NULL)"
        for issue, condition in issue_conditions.items()
    )
    return rows.selectExpr("*", f"explode(array({issues_sql})) AS issue").where(
        "issue IS NOT NULL"
    )
