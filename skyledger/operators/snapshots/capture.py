"""Convert between the nine stored tables and the 14 normalized tables of a dump."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    lit,
    lower,
    sort_array,
)

from skyledger.functions.clock import format_clock
from skyledger.functions.fingerprint import fingerprint
from skyledger.operators.reports import REPORTS
from skyledger.plans.joins import skew_safe_join, union_by_name
from skyledger.sources.database import Database
from skyledger.sources.layouts import LAYOUTS, LAYOUTS_BY_NAME, ColumnSpec

# Dataset codes in a dump: the 14 tables, then the six reports starting at code 30.
TABLE_DATASETS = tuple(layout.dataset for layout in LAYOUTS)
DATASET_NAMES = {layout.dataset: layout.name for layout in LAYOUTS} | dict(
    enumerate(REPORTS, 30)
)

# Normalized name to stored name, for tables that need no transformation.
_ONE_TO_ONE_TABLES = {
    "airline": "airlines",
    "airplane": "airplanes",
    "airport": "airports",
    "leg": "legs",
    "route_path": "route_paths",
    "flight": "flights",
}


def normalize_tables(db: Database) -> dict[str, DataFrame]:
    """Normalize the stored tables, splitting roles, arrays and shared ids into separate tables."""
    location_sources = (db.airports, db.airplanes, db.persons)
    licenses = db.pilots.selectExpr("person_id", "explode(licenses) AS license")
    seats = db.tickets.selectExpr("ticket_id", "explode(seats) AS seat_number")
    return {
        **{
            name: db.table(stored_name)
            for name, stored_name in _ONE_TO_ONE_TABLES.items()
        },
        "location": union_by_name(
            table.select("location_id") for table in location_sources
        )
        .dropna()
        .distinct(),
        "route": db.route_paths.select("route_id")
        .union(db.flights.select("route_id"))
        .distinct(),
        "person": db.persons.drop("is_passenger", "miles"),
        "passenger": db.persons.where("is_passenger").select("person_id", "miles"),
        "pilot": db.pilots.drop("licenses"),
        "pilot_licenses": licenses.dropna(),
        "ticket": db.tickets.drop("seats"),
        "ticket_seats": seats.dropna(),
    }


def denormalize_tables(normalized: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Reverse `normalize_tables`, assuming foreign keys match their parents case-insensitively.

    Stored ids are case-sensitive, so each foreign key takes the casing of its parent key. License
    and seat arrays are sorted. See `find_unstorable_rows` for the rows that are dropped.
    """
    normalized = _canonicalize_foreign_keys(normalized)

    def with_child_array(parent: str, child: str, array_col: str) -> DataFrame:
        join_key, value_col = normalized[child].columns
        sorted_values = sort_array(collect_list(value_col)).alias(array_col)
        child_arrays = normalized[child].groupBy(join_key).agg(sorted_values)
        joined = normalized[parent].join(child_arrays, join_key, "left")
        return joined.withColumn(array_col, coalesce(array_col, array()))

    passengers = normalized["passenger"].selectExpr(
        "person_id", "true AS is_passenger", "miles"
    )
    persons = normalized["person"].join(passengers, "person_id", "left")
    return {
        **{
            stored_name: normalized[name]
            for name, stored_name in _ONE_TO_ONE_TABLES.items()
        },
        "persons": persons.fillna(False, ["is_passenger"]),
        "pilots": with_child_array("pilot", "pilot_licenses", "licenses"),
        "tickets": with_child_array("ticket", "ticket_seats", "seats"),
    }


def find_unstorable_rows(normalized: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `table_name` and `cells` of rows that the stored tables cannot represent:
    unreferenced locations and routes without legs. Flights on such a route keep their route_id.
    """
    child_tables = {
        "location": ("airport", "airplane", "person"),
        "route": ("route_path",),
    }
    unreferenced = []
    for name, children in child_tables.items():
        (key,) = LAYOUTS_BY_NAME[name].key
        referenced_keys = union_by_name(
            normalized[child].select(lower(key).alias("used")) for child in children
        )
        rows = normalized[name].join(
            referenced_keys.distinct(), lower(key) == col("used"), "left_anti"
        )
        unreferenced.append(
            rows.selectExpr(f"'{name}' AS table_name", f"array({key}) AS cells")
        )
    return union_by_name(unreferenced)


def dump_database(db: Database, datasets: Iterable[int] = TABLE_DATASETS) -> DataFrame:
    """Serialize each row of `datasets` as a `dataset` code and text `cells`, without validation."""
    tables = normalize_tables(db)

    def dump_dataset(dataset: int) -> DataFrame:
        name = DATASET_NAMES[dataset]
        rows = REPORTS[name](db) if name in REPORTS else tables[name]
        column_specs = (
            map(ColumnSpec, rows.columns)
            if name in REPORTS
            else LAYOUTS_BY_NAME[name].cells
        )
        return rows.select(
            lit(dataset), array(*map(_cast_to_string, column_specs))
        ).toDF("dataset", "cells")

    return union_by_name(map(dump_dataset, datasets))


def snapshot(
    db: Database, step: int, side: str, datasets: Iterable[int] = TABLE_DATASETS
) -> DataFrame:
    """Return the output of `dump_database` in the `snapshot_rows` schema."""
    if side not in ("expected", "actual"):
        raise ValueError("the side of a snapshot is expected or actual")
    return dump_database(db, datasets).select(
        lit(step).cast("bigint").alias("step_id"),
        "dataset",
        lit(side).alias("side"),
        "cells",
    )


def capture_fingerprints(db: Database) -> DataFrame:
    """Return the `dataset` code and `fingerprint` of every row in the database."""
    return dump_database(db).select(
        "dataset", fingerprint("cells").alias("fingerprint")
    )


def _canonicalize_foreign_keys(
    normalized: Mapping[str, DataFrame],
) -> dict[str, DataFrame]:
    """Rewrite each foreign key to match the casing of its parent key.

    Layouts list parents first, so a key that is itself a foreign key is rewritten before it is used.
    """
    tables = dict(normalized)
    for layout in LAYOUTS:
        for columns, parent in layout.parents.items():
            parent_key = LAYOUTS_BY_NAME[parent].key
            canonical_keys = tables[parent].select(
                _lowercase_key(parent_key), array(*parent_key).alias("spelling")
            )
            joined = skew_safe_join(
                tables[layout.name].select("*", _lowercase_key(columns)),
                canonical_keys,
                "folded",
            )
            tables[layout.name] = joined.withColumns(
                {
                    name: coalesce(get("spelling", index), name)
                    for index, name in enumerate(columns)
                }
            ).select(*layout.columns)
    return tables


def _lowercase_key(columns: Iterable[str]) -> Column:
    return array(*map(lower, columns)).alias("folded")


def _cast_to_string(cell: ColumnSpec) -> Column:
    if cell.kind == "time":
        return format_clock(cell.name)
    return expr(
        f"string(int({cell.name}))" if cell.kind == "bool" else f"string({cell.name})"
    )
