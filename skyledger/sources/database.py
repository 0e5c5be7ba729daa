"""Table readers and an immutable snapshot of the nine stored tables.

A *data directory* either contains one `<table>.parquet` per table or is an earlier job's output.
"""

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.joins import sized
from skyledger.sources.files import Files
from skyledger.sources.folders import Folder
from skyledger.sources.schemas import SCHEMAS, STORED_TABLES
from skyledger.sources.store import Store, Version
from skyledger.sources.tables import Table, Transform

# Derived tables that can be precomputed and reused, mapped to the stored tables they depend on.
DERIVED_TABLE_DEPENDENCIES = {
    "route_stops": {"legs", "route_paths"},
    "located_flights": {"legs", "route_paths", "airplanes", "flights"},
}


def get_table_paths(spark: SparkSession, data_dir: str) -> dict[str, list[str]]:
    """Return the paths of each declared table in a data directory."""
    version = Store(spark, data_dir).current()
    return {name: list(_get_table_files(version, name).paths) for name in SCHEMAS}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data directory using its declared schema, without schema inference."""
    return _get_table_files(Store(spark, data_dir).current(), name).rows


def read_any_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read any table from a data directory using the schema it was written with."""
    version = Store(spark, data_dir).current()
    if name in version:
        return version.read(name)
    return spark.read.parquet(f"{version.location}/{name}.parquet")


def read_request_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read `request_batch_1`, `request_batch_2` and so on, stopping at the first missing batch."""
    folder, batches = Folder(spark, data_dir), []
    while folder.has(name := f"request_batch_{len(batches) + 1}.parquet"):
        batches.append(
            spark.read.schema(SCHEMAS["requests"]).parquet(f"{folder.uri}/{name}")
        )
    if not batches:
        raise FileNotFoundError(f"{folder.uri} has no {name}")
    return batches


def _get_table_files(version: Version, name: str) -> Files:
    paths = version.paths.get(name, [f"{version.location}/{name}.parquet"])
    return version.files(name, SCHEMAS[name], paths)


def _table_property(name: str) -> property:
    return property(lambda database: database.table(name), doc=f"The `{name}` table.")


class Database:
    """An immutable snapshot of the airline database. Tables are loaded lazily."""

    airlines = _table_property("airlines")
    airports = _table_property("airports")
    legs = _table_property("legs")
    route_paths = _table_property("route_paths")
    airplanes = _table_property("airplanes")
    flights = _table_property("flights")
    persons = _table_property("persons")
    pilots = _table_property("pilots")
    tickets = _table_property("tickets")

    def __init__(
        self,
        spark: SparkSession,
        loader: Callable[[str], Table],
        tables: Mapping[str, Table],
    ):
        self.spark = spark
        self._load = loader
        self._tables = dict(tables)

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> "Database":
        """Open the current snapshot of a data directory."""
        return cls.at(Store(spark, data_dir).current())

    @classmethod
    def at(cls, version: Version) -> "Database":
        """Open the snapshot of a data directory at the given version."""
        return cls(
            version.spark, lambda name: Table(_get_table_files(version, name)), {}
        )

    @classmethod
    def of(cls, spark: SparkSession, **tables: DataFrame) -> "Database":
        """Build a snapshot from arbitrary DataFrames. Omitted tables are empty."""
        return cls(spark, lambda name: Table(Files(spark, SCHEMAS[name])), {}).replace(
            **tables
        )

    def table(self, name: str) -> DataFrame:
        """Return a stored table as a DataFrame."""
        return self.stored(name).rows

    def sized(self, name: str) -> DataFrame:
        """Return a table for lookup joins. It is counted once and broadcast only if it is small."""
        return sized(self.table(name), self.stored(name).row_count)

    def stored(self, name: str) -> Table:
        """Return a stored table with its backing files, for editing or publishing."""
        if name not in self._tables:
            self._tables[name] = self._load(name)
        return self._tables[name]

    def all_stored(self) -> dict[str, Table]:
        """Return all nine tables. Publishing them writes changes and links to unchanged files."""
        return {name: self.stored(name) for name in STORED_TABLES}

    def derived(self, name: str) -> DataFrame | None:
        """Return a derived table if it was precomputed for this snapshot, otherwise None."""
        return self.table(name) if name in self._tables else None

    def replace(self, **tables: DataFrame | Table) -> "Database":
        """Return a new snapshot with `tables` replaced and any tables derived from them dropped."""
        replacements = {name: Table.of(table) for name, table in tables.items()}
        return Database(
            self.spark, self._load, {**self._independent_of(tables), **replacements}
        )

    def restricted(self, filters: Mapping[str, Transform]) -> "Database":
        """Return a snapshot with `filters` applied to the named stored or derived tables."""

        def load_table(name: str) -> Table:
            if name in filters:
                return Table.of(filters[name](self.table(name)))
            return self.stored(name)

        derived_tables = {
            name: load_table(name)
            for name in DERIVED_TABLE_DEPENDENCIES.keys() & filters & set(self._tables)
        }
        return Database(
            self.spark, load_table, {**self._independent_of(filters), **derived_tables}
        )

    def _independent_of(self, table_names: Collection[str]) -> dict[str, Table]:
        return {
            name: table
            for name, table in dict(self._tables).items()
            if {name, *DERIVED_TABLE_DEPENDENCIES.get(name, ())}.isdisjoint(table_names)
        }
