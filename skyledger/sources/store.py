"""Publish multiple Parquet tables in a single atomic commit.

    target/
        v000001-<unique>/flights.parquet/    immutable table data
        _commits/000001.json                 manifest of the files in version 1

Tables are written to a new directory first, and a small commit file referencing them is written
last. A job that fails midway leaves the previous version current and can safely be rerun. Nothing
is deleted or overwritten, so readers of older versions are unaffected. Each target supports only
one writer at a time.
"""

import json
import re
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.parallel import run_in_parallel
from skyledger.sources.files import BucketSpec, Files
from skyledger.sources.folders import Folder
from skyledger.sources.tables import Table


@dataclass(frozen=True)
class Version:
    """A committed snapshot of a store. Version 0 is the empty state before the first commit."""

    spark: SparkSession
    location: str
    number: int = 0
    paths: dict[str, list[str]] = field(default_factory=dict)
    schemas: dict[str, str] = field(default_factory=dict)
    buckets: dict[str, list] = field(default_factory=dict)
    partitions: dict[str, list[str]] = field(default_factory=dict)
    batch_id: int | None = None

    def __contains__(self, table_name: str) -> bool:
        return table_name in self.paths

    def read(self, table_name: str) -> DataFrame:
        """Read a table at this version using the schema it was written with."""
        return self.stored(table_name).rows

    def stored(self, table_name: str) -> Table:
        """Return a table with its backing files, for editing and republishing."""
        paths = tuple(self.paths[table_name])
        schema = (
            self.schemas.get(table_name)
            or self.spark.read.parquet(*paths).schema.toDDL()
        )
        return Table(self.files(table_name, schema, paths))

    def files(self, table_name: str, schema: str, paths: Iterable[str]) -> Files:
        """Return `Files` for `paths` with the table's bucketing or partitioning at this version."""
        partitions = tuple(self.partitions.get(table_name, ())) or None
        return Files(
            self.spark, schema, tuple(paths), self.buckets_of(table_name), partitions
        )

    def buckets_of(self, table_name: str) -> BucketSpec | None:
        """Return the table's bucket spec, or None if it is not bucketed."""
        return (
            BucketSpec(*self.buckets[table_name])
            if table_name in self.buckets
            else None
        )

    def split_at(
        self, table_name: str, version_number: int
    ) -> tuple[list[str], list[str]]:
        """Split a table's paths into those linked or older than `version_number`, and the rest."""
        older_paths, recent_paths = [], []
        for path in self.paths.get(table_name, []):
            version_match = re.match(rf"{re.escape(self.location)}/v(\d+)-", path)
            (
                recent_paths
                if version_match and int(version_match[1]) >= version_number
                else older_paths
            ).append(path)
        return older_paths, recent_paths


class Store:
    """A target directory containing numbered versions of a set of tables."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = Folder(spark, location).uri
        self._commits = Folder(spark, f"{self.location}/_commits")

    def current(self) -> Version:
        """Return the latest version. Read related tables from one `Version` for consistency."""
        return self.version(self._latest_number())

    def version(self, version_number: int) -> Version:
        """Load a committed version by number."""
        commit = (
            json.loads(self._commits.read_text(_commit_filename(version_number)))
            if version_number
            else {}
        )
        return Version(self.spark, self.location, version_number, **commit)

    def publish(
        self,
        tables: Mapping[str, DataFrame | Table],
        *,
        append: Mapping[str, DataFrame] | None = None,
        link: Mapping[str, list[str]] | None = None,
        batch_id: int | None = None,
    ) -> Version:
        """Commit a new version and return it.

        `tables` replaces tables of the same name; for a `Table`, only new rows and files affected
        by its edits are written. `append` adds rows to tables, and `link` references existing files
        without copying them. All other tables are unchanged. Streaming jobs record their `batch_id`
        to detect a micro-batch that is replayed after a restart.
        """
        previous, link = self.current(), link or {}
        version_number = previous.number + 1
        version_dir = f"{self.location}/v{version_number:06d}-{uuid.uuid4().hex[:12]}"
        paths = {**previous.paths, **link}
        tables_to_write = dict(tables)
        for name, df in (append or {}).items():
            base_version = self.version(0) if name in link else previous
            schema = df.schema.toNullable().toDDL()
            tables_to_write[name] = Table(
                base_version.files(name, schema, paths.get(name, ())), df
            )
        write_tasks = [
            partial(
                _write_table, tables_to_write[name], f"{version_dir}/{name}.parquet"
            )
            for name in tables_to_write
        ]
        files_by_table = dict(
            zip(tables_to_write, run_in_parallel(self.spark, write_tasks))
        )

        def merge_metadata(previous_values: dict, attribute: str) -> dict:
            new_values = {
                name: getattr(files, attribute)
                for name, files in files_by_table.items()
            }
            merged = {**previous_values, **dict.fromkeys(link), **new_values}
            return {name: value for name, value in merged.items() if value}

        commit = {
            "paths": paths
            | {name: list(files.paths) for name, files in files_by_table.items()},
            "schemas": merge_metadata(previous.schemas, "schema"),
            "buckets": merge_metadata(previous.buckets, "buckets"),
            "partitions": merge_metadata(previous.partitions, "partitions"),
            "batch_id": batch_id,
        }
        self._commits.create_text(
            _commit_filename(version_number), json.dumps(commit, indent=2)
        )
        return Version(self.spark, self.location, version_number, **commit)

    def _latest_number(self) -> int:
        """Binary search the consecutively numbered commits to avoid listing a long history."""
        low, high = 0, 1
        while self._commits.has(_commit_filename(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if self._commits.has(_commit_filename(mid)):
                low = mid
            else:
                high = mid
        return low


def _write_table(rows: DataFrame | Table, folder: str) -> Files:
    table = Table.of(rows).settled()
    if table.unwritten is not None:
        return table.files.append(table.unwritten, folder)
    return table.files if table.files.paths else table.files.append(table.rows, folder)


def _commit_filename(version_number: int) -> str:
    return f"{version_number:06d}.json"
