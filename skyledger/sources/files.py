"""The Parquet files backing a table, optionally bucketed by a join key or partitioned by column.

Spark reads bucketing metadata from the catalog, so bucketed files are registered as an external
table in the session catalog just long enough to write them or plan their scan.
"""

import os
import re
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cache, cached_property, reduce
from itertools import groupby
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from skyledger.sources.literals import literal_table


class BucketSpec(NamedTuple):
    """Rows are hashed on `key` into `count` buckets and sorted by `key` within each file."""

    key: str
    count: int


@dataclass(frozen=True)
class Files:
    """A lazily loaded set of Parquet directories or individual files that share a schema.

    `partitions` lists the partition columns. If it is omitted and the table is a single directory,
    they are inferred from the file paths.
    """

    spark: SparkSession
    schema: str
    paths: tuple[str, ...] = ()
    buckets: BucketSpec | None = None
    partitions: tuple[str, ...] | None = None

    @cached_property
    def rows(self) -> DataFrame:
        """All rows. Joins on the bucket key avoid a shuffle, and filters prune partitions."""
        if not self.paths:
            return literal_table(self.spark, [], self.schema)
        return self._select()

    def rows_with_file(self, column_name: str) -> DataFrame:
        """Return `rows` with the source file URI in `column_name`. Requires at least one path."""
        return self._select(col("_metadata.file_path").alias(column_name))

    @cached_property
    def listing(self) -> dict[str, list[str]] | None:
        """The files at or under each path, or None if they cannot be read independently.

        The latter happens when the table is partitioned by a column missing from its schema.
        """
        files_by_path = {path: [] for path in self.paths}
        for file in sorted(map(plain_path, self.rows.inputFiles())):
            path = next(
                (
                    path
                    for path in _iter_path_and_parents(file)
                    if path in files_by_path
                ),
                None,
            )
            if path is None or not set(_infer_partition_columns(path, file)) <= set(
                _column_names(self.schema)
            ):
                return None
            files_by_path[path].append(file)
        return files_by_path

    def names(self) -> set[str]:
        """Return the paths of all files in `listing`."""
        return {file for files in (self.listing or {}).values() for file in files}

    def split(self, selected_paths: Collection[str]) -> tuple["Files", "Files"]:
        """Split `listing` into the selected files and directories, and the rest.

        A directory whose files all belong to the same group is kept as a single path.
        """
        selected_paths, paths_by_match = set(selected_paths), {True: [], False: []}

        def classify_path(path: str, files: list[str]) -> None:
            match_results = {
                not selected_paths.isdisjoint(_iter_path_and_parents(file))
                for file in files
            }
            if len(match_results) == 1:
                paths_by_match[match_results.pop()].append(path)
                return
            for child_name, child_files in groupby(
                files, lambda file: file[len(path) :].split("/")[1]
            ):
                classify_path(f"{path}/{child_name}", list(child_files))

        for path, files in self.listing.items():
            classify_path(path, files)
        return self._at(paths_by_match[True]), self._at(paths_by_match[False])

    def append(self, rows: DataFrame, folder: str) -> "Files":
        """Write `rows` to a new directory with the same layout and return the combined file set.

        Partition paths cannot distinguish an empty string from null, so if `rows` has an empty
        string in a partition column, the whole table is rewritten unpartitioned.
        """
        combined_files = self._at([*self.paths, folder])
        if self.buckets:
            bucket_key, num_buckets = self.buckets
            _write_buckets(
                rows.repartition(num_buckets, bucket_key), self.buckets, folder
            )
        elif not combined_files.partitions:
            rows.write.parquet(folder)
        elif _has_empty_strings(rows, combined_files.partitions):
            return Files(self.spark, self.schema).append(
                self.rows.unionByName(rows), folder
            )
        else:
            # Write one file per partition rather than one per task; skewed partitions are split.
            partition_columns = list(combined_files.partitions)
            rows.hint("rebalance", *partition_columns).write.parquet(
                folder, partitionBy=partition_columns
            )
        return combined_files

    def _at(self, paths: list[str]) -> "Files":
        """Return a copy that points to `paths`, with the partition columns set explicitly."""
        partitions = () if self.buckets else self.partitions
        if partitions is None and len(self.paths) == 1 and self.names():
            partitions = _infer_partition_columns(self.paths[0], min(self.names()))
        return replace(self, paths=tuple(paths), partitions=partitions or ())

    def _select(self, *extra_columns: Column) -> DataFrame:
        """Select columns in schema order, since a scan puts partition columns last."""
        column_names = _column_names(self.schema)
        columns = [
            *[f"`{name.replace('`', '``')}`" for name in column_names],
            *extra_columns,
        ]
        scans = [
            df.select(columns) if extra_columns or df.columns != column_names else df
            for df in self._scans
        ]
        return reduce(lambda acc, df: acc.union(df), scans)

    @cached_property
    def _scans(self) -> list[DataFrame]:
        """A single scan of all paths, or one scan per file system for a partitioned table."""
        if self.partitions:
            paths_by_file_system = groupby(
                sorted(self.paths), lambda path: urlsplit(path)[:2]
            )
            return [
                self._scan_partitions(list(paths)) for _, paths in paths_by_file_system
            ]
        location = self.buckets and self._location()
        if not location:
            return [self.spark.read.schema(self.schema).parquet(*self.paths)]
        bucket_key, num_buckets = self.buckets
        with _temp_table_name(self.spark) as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({self.schema}) USING parquet CLUSTERED BY ({bucket_key}) "
                f"SORTED BY ({bucket_key}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
            )
            return [self.spark.table(table_name)]

    def _scan_partitions(self, paths: list[str]) -> DataFrame:
        """Scan partitioned paths. Without these options, partition discovery needs a single root."""
        reader = self.spark.read.schema(self.schema).options(
            basePath=_common_base_path(paths), ignoreInvalidPartitionPaths=True
        )
        return reader.parquet(
            *[re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths]
        )

    def _location(self) -> str | None:
        """Return a single catalog table location covering all paths, or None if there is none.

        Multiple paths require a glob pattern, which cannot span file systems and which a metastore
        would treat as a literal directory name.
        """
        if re.search(r"[',\\{}]", "".join(self.paths)):
            return None
        if len(self.paths) == 1:
            return self.paths[0]
        has_metastore = (
            self.spark.conf.get("spark.sql.catalogImplementation") != "in-memory"
        )
        if has_metastore or len({urlsplit(path)[:2] for path in self.paths}) > 1:
            return None
        root = _parent_dir(os.path.commonprefix(self.paths)) + "/"
        return (
            root + "{" + ",".join(path.removeprefix(root) for path in self.paths) + "}"
        )


def bucket_without_shuffle(
    rows: DataFrame, buckets: BucketSpec, folder: str, **options: str
) -> DataFrame:
    """Write `rows` as a bucketed table without a shuffle and read it back.

    Each task writes one file per bucket it has rows for, so a task should hold few distinct keys.
    """
    _write_buckets(rows, buckets, folder, **options)
    return Files(
        rows.sparkSession, rows.schema.toNullable().toDDL(), (folder,), buckets
    ).rows


def plain_path(uri: str) -> str:
    """Normalize a file URI reported by Spark to the path format that readers accept."""
    return re.sub(r"^([\w+.-]+):///", r"\1:/", unquote(uri))


def _write_buckets(
    rows: DataFrame, buckets: BucketSpec, folder: str, **options: str
) -> None:
    writer = rows.write.bucketBy(buckets.count, buckets.key).sortBy(buckets.key)
    with _temp_table_name(rows.sparkSession) as table_name:
        writer.saveAsTable(table_name, format="parquet", path=folder, **options)


def _parent_dir(path: str) -> str:
    return path.rpartition("/")[0]


def _iter_path_and_parents(path: str) -> Iterator[str]:
    while path:
        yield path
        path = _parent_dir(path)


def _common_base_path(paths: list[str]) -> str:
    """Return the deepest common parent of `paths` that is not a partition directory."""
    return (
        re.sub(r"(/[^/]*=[^/]*)*$", "", _parent_dir(os.path.commonprefix(paths))) + "/"
    )


def _infer_partition_columns(path: str, file: str) -> tuple[str, ...]:
    """Infer partition columns from the directory names between `path` and one of its files."""
    return tuple(
        unquote(dir_name.partition("=")[0])
        for dir_name in file[len(path) :].split("/")[1:-1]
    )


@cache
def _column_names(schema: str) -> list[str]:
    return StructType.fromDDL(schema).names


def _has_empty_strings(rows: DataFrame, columns: Collection[str]) -> bool:
    string_columns = [
        rows[name]
        for name, dtype in rows.dtypes
        if name in columns and dtype == "string"
    ]
    return (
        bool(string_columns) and not rows.where(lit("").isin(*string_columns)).isEmpty()
    )


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit, leaving its files intact."""
    table_name = f"spark_catalog.default.skyledger_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
