"""Helpers for writing, reading and comparing tables as lists of dicts."""

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from skyledger.sources.schemas import SCHEMAS, STORED_TABLES
from skyledger.sources.store import Version

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def make_arrow_table(name: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table with the named schema from tuples or dicts; omitted fields are null."""
    fields = [field.split() for field in SCHEMAS[name].split(", ")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_data_dir(
    folder: Path, tables: dict[str, Iterable[dict | tuple]], files: int = 1
) -> str:
    """Write each table round-robin across up to `files` Parquet files; omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        table = make_arrow_table(name, tables.get(name, []))
        path = folder / f"{name}.parquet"
        if min(files, len(table)) < 2:
            pq.write_table(table, path)
            continue
        path.mkdir()
        for index in range(min(files, len(table))):
            pq.write_table(table[index::files], path / f"part-{index}.parquet")
    return str(folder)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_published_rows(
    version: Version, name: str, columns: list[str] | None = None
) -> list[dict]:
    """Read a published table directly from its Parquet files, without Spark."""
    paths = [path.removeprefix("file:") for path in version.paths[name]]
    return [
        row
        for path in paths
        for row in pq.read_table(path, columns=columns).to_pylist()
    ]


def rows_written(version: Version, names: Iterable[str]) -> dict[str, int]:
    """Count the rows this version wrote per table, omitting tables where it wrote no files."""
    written_paths = {name: version.split_at(name, version.number)[1] for name in names}
    return {
        name: sum(len(pq.read_table(path.removeprefix("file:"))) for path in paths)
        for name, paths in written_paths.items()
        if paths
    }


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples (nulls first) for comparison with a literal list."""
    selected_df = df.select(*columns) if columns else df
    rows = [tuple(row.values()) for row in collect_rows(selected_df)]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_unpadded_tuples(df: DataFrame) -> list[tuple]:
    """Like `collect_sorted_tuples`, but strip trailing empty fields from fingerprints."""
    return [
        tuple(value.rstrip("#") if isinstance(value, str) else value for value in row)
        for row in collect_sorted_tuples(df)
    ]


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run DuckDB SQL over the tables in a data directory."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual: Iterable[dict], expected: Iterable[dict]) -> None:
    """Assert that rows match, including duplicates, ignoring order and the `reason` text."""
    actual = list(actual)
    for row in actual:
        if "reason" in row:
            assert (row["reason"] is None) == (row["status"] == "applied"), row
    actual_counts = Counter(map(_to_comparable_row, actual))
    expected_counts = Counter(map(_to_comparable_row, expected))
    unexpected = list(actual_counts - expected_counts)[:5]
    missing = list(expected_counts - actual_counts)[:5]
    assert (
        actual_counts == expected_counts
    ), f"unexpected: {unexpected}\nmissing: {missing}"


def assert_same_state(version: Version, model) -> None:
    """Assert that all nine published tables match the in-memory model."""
    for name in STORED_TABLES:
        published = read_published_rows(version, name)
        expected = model.rows(name)
        if published != expected:
            assert_same_rows(published, expected)


def text_order(text: str) -> tuple[str, str]:
    return text.lower(), text


def _to_comparable_row(row: dict) -> tuple:
    return tuple(
        (name, tuple(value) if isinstance(value, list) else value)
        for name, value in sorted(row.items())
        if name != "reason"
    )
