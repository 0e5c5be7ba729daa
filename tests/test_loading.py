"""Test loading dumps, exporting databases and restoring baselines."""

import re
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql.functions import reverse

from skyledger import Database, Store
from skyledger.jobs import audits, loading
from skyledger.operators.audits import diff_rows
from skyledger.operators.snapshots.capture import normalize_tables
from skyledger.operators.snapshots.loading import OUTCOMES
from skyledger.sources.layouts import LAYOUTS
from skyledger.sources.literals import literal_table
from skyledger.sources.schemas import STORED_TABLES
from tests.support.airline import TABLES
from tests.support.tables import (
    assert_same_rows,
    read_published_rows,
    read_rows,
    collect_rows,
    collect_sorted_tuples,
    write_data_dir,
)

TYPE_PATTERNS = {
    "int": "-?[0-9]+",
    "bool": "[01]",
    "time": "[0-9]{1,3}(:[0-5][0-9]){2}",
}


def parse_cell(spec, text):
    """Parse a raw cell into a typed value, raising ValueError if it violates a constraint."""
    if text is None:
        if spec.key or spec.required:
            raise ValueError
        return None
    if not re.fullmatch(
        TYPE_PATTERNS.get(spec.kind, f"(?s).{{0,{spec.max_length}}}"), text
    ):
        raise ValueError
    if spec.kind == "time":
        return sum(
            int(part) * unit for part, unit in zip(text.split(":"), (3600, 60, 1))
        )
    if spec.kind == "int":
        if not (1 if spec.positive else -(2**31)) <= int(text) < 2**31:
            raise ValueError
        return int(text)
    return text == "1" if spec.kind == "bool" else text


def load_reference_table(dump, layout, loaded_keys):
    """Return one table's typed rows and each raw row's outcome, updating `loaded_keys` in place."""

    def get_key(cells, columns):
        padded = [*cells, *[None] * len(layout.cells)]
        return tuple(
            padded[index] and padded[index].lower()
            for index in layout.positions(columns)
        )

    outcomes, parsed_rows = [], {}
    for cells in (
        tuple(row["cells"]) for row in dump if row["dataset"] == layout.dataset
    ):
        with_defaults = [*cells, *[spec.default for spec in layout.cells[len(cells) :]]]
        try:
            pairs = zip(layout.cells, with_defaults, strict=True)
            typed_row = {spec.name: parse_cell(spec, text) for spec, text in pairs}
        except ValueError:
            outcomes.append((cells, "malformed"))
            continue
        if cells in parsed_rows:
            outcomes.append((cells, "repeated"))
        parsed_rows[cells] = typed_row

    unique_keys = layout.unique_keys.values()
    key_counts = Counter(
        (columns, get_key(cells, columns))
        for cells in parsed_rows
        for columns in unique_keys
    )
    rows, loaded_keys[layout.name] = [], set()
    for cells, typed_row in parsed_rows.items():
        foreign_keys = [
            (get_key(cells, columns), parent)
            for columns, parent in layout.parents.items()
        ]
        if any(
            key_counts[columns, get_key(cells, columns)] > 1 for columns in unique_keys
        ):
            outcomes.append((cells, "conflicting"))
        elif any(
            None not in value and value not in loaded_keys[parent]
            for value, parent in foreign_keys
        ):
            outcomes.append((cells, "orphaned"))
        else:
            outcomes.append((cells, "loaded"))
            rows.append(typed_row)
            loaded_keys[layout.name].add(get_key(cells, layout.key))
    return rows, outcomes


def test_every_row_is_loaded_or_quarantined(spark, data_dir, target):
    summary = {
        row[0]: row[1:]
        for row in collect_sorted_tuples(loading.load_database(spark, data_dir, target))
    }
    version = Store(spark, target).current()
    rows = read_rows(data_dir, "snapshot_rows")
    dump = [row for row in rows if (row["side"], row["step_id"]) == ("expected", 0)]
    loaded_keys, expected_quarantine = {}, []
    for layout in LAYOUTS:
        expected_rows, outcomes = load_reference_table(dump, layout, loaded_keys)
        assert_same_rows(read_published_rows(version, layout.name), expected_rows)
        counts = Counter(outcome for _, outcome in outcomes)
        assert summary[layout.name] == (
            len(outcomes),
            *[counts[name] for name in OUTCOMES],
        )
        expected_quarantine += [
            {
                "table_name": layout.name,
                "cells": cells,
                "outcome": outcome,
                "copies": copies,
            }
            for (cells, outcome), copies in Counter(outcomes).items()
            if outcome != "loaded"
        ]
    assert_same_rows(read_published_rows(version, "quarantine"), expected_quarantine)
    assert {row["outcome"] for row in expected_quarantine} == set(OUTCOMES) - {"loaded"}


def test_empty_dump_reports_all_tables(spark, empty_dir):
    expected = sorted((layout.name, 0, 0, 0, 0, 0, 0) for layout in LAYOUTS)
    assert collect_sorted_tuples(loading.load_database(spark, empty_dir)) == expected


def test_dump_and_restore_round_trip(spark, tmp_path, target):
    source_dir = write_data_dir(tmp_path / "airline", TABLES)
    dump_dir = str(tmp_path / "dump")
    loading.export_dump(spark, source_dir, dump_dir)
    row_counts_df = loading.restore_from_dump(spark, dump_dir, target)
    assert dict(collect_sorted_tuples(row_counts_df)) == {
        name: len(rows) for name, rows in TABLES.items()
    }
    original = Database.open(spark, source_dir)
    restored = Database.open(spark, target)
    for name in STORED_TABLES:
        assert_same_rows(
            collect_rows(restored.table(name)), collect_rows(original.table(name))
        )
    assert audits.dangling_keys(spark, target).isEmpty()


def test_foreign_keys_resolve_case_insensitively(spark, tmp_path, target):
    dump = {
        11: [["hall"], ["attic"]],
        13: [["ASH", None, "Ashby", "NX", "HALL"]],
        14: [["p1", "Ida", None, "Hall"]],
        15: [["P1", "x1", "3"]],
        16: [["P1", "jet"]],
        17: [["P1", "500"]],
        19: [["legless"]],
        21: [["f1", "LEGLESS"]],
        22: [["t1", "5", "F1", "P1", "ash"]],
        23: [["T1", "1a"]],
    }
    rows = [
        (0, dataset, "expected", cells)
        for dataset, table in dump.items()
        for cells in table
    ]
    dump_dir = write_data_dir(tmp_path / "dump", {"snapshot_rows": rows})
    loading.restore_from_dump(spark, dump_dir, target)
    db = Database.open(spark, target)
    assert collect_sorted_tuples(db.persons) == [("p1", "Ida", None, "hall", True, 500)]
    assert collect_sorted_tuples(db.pilots) == [("p1", "x1", 3, None, None, ["jet"])]
    assert collect_sorted_tuples(db.tickets) == [("t1", 5, "f1", "p1", "ASH", ["1a"])]
    assert collect_sorted_tuples(db.flights, "flight_id", "route_id") == [
        ("f1", "legless")
    ]
    assert collect_sorted_tuples(Store(spark, target).current().read("quarantine")) == [
        ("location", ["attic"], "unstorable", 1),
        ("route", ["legless"], "unstorable", 1),
    ]


def test_every_loaded_row_is_restored_or_quarantined(spark, messy_dir, target):
    def lowercase_strings(values):
        return tuple(
            value.lower() if isinstance(value, str) else value for value in values
        )

    loading.restore_from_dump(spark, messy_dir, target)
    restored = normalize_tables(Database.open(spark, target))
    quarantine = read_published_rows(Store(spark, target).current(), "quarantine")
    unstorable_rows = [row for row in quarantine if row["outcome"] == "unstorable"]
    rows = read_rows(messy_dir, "snapshot_rows")
    dump = [r for r in rows if (r["side"], r["step_id"]) == ("expected", 0)]
    loaded_keys = {}
    for layout in LAYOUTS:
        loaded_rows, _ = load_reference_table(dump, layout, loaded_keys)
        actual = collect_sorted_tuples(restored[layout.name], *layout.columns)
        actual += [
            row["cells"] for row in unstorable_rows if row["table_name"] == layout.name
        ]
        assert set(map(lowercase_strings, actual)) == {
            lowercase_strings(row.values()) for row in loaded_rows
        }, layout.name


def test_reset_restores_rows_and_schemas_idempotently(spark, sample_dir, target):
    db = Database.open(spark, sample_dir)
    store = Store(spark, target)
    corrupted_db = db.replace(
        tickets=db.tickets.limit(3),
        legs=db.legs.union(db.legs),
        pilots=db.pilots.withColumn("licenses", reverse("licenses")),
    )
    store.publish(
        {name: corrupted_db.table(name) for name in STORED_TABLES if name != "airlines"}
    )
    row_counts = {
        name: len(read_rows(sample_dir, name)) for name in sorted(STORED_TABLES)
    }

    for counts_before in (
        row_counts | {"airlines": 0, "tickets": 3, "legs": 2 * row_counts["legs"]},
        row_counts,
    ):
        result = collect_sorted_tuples(
            loading.reset_to_baseline(spark, sample_dir, target)
        )
        assert result == [
            (name, counts_before[name], count, 0) for name, count in row_counts.items()
        ]
    version = store.current()
    for name in STORED_TABLES:
        assert_same_rows(
            read_published_rows(version, name), read_rows(sample_dir, name)
        )
        published_table = pq.read_table(version.paths[name][0].removeprefix("file:"))
        assert published_table.schema.equals(
            pq.read_schema(f"{sample_dir}/{name}.parquet")
        )


def test_diff_rows_counts_duplicates_and_treats_nulls_as_equal(spark):
    schema = "number int, seats array<string>"
    left_df = literal_table(
        spark, [(None, ["a"]), (1, ["a", "b"]), (1, ["a", "b"])], schema
    )
    right_df = literal_table(
        spark, [(None, ["a"]), (1, ["a", "b"]), (1, ["b", "a"])], schema
    )
    assert collect_sorted_tuples(diff_rows(left_df, right_df)) == [
        (1, ["a", "b"], 1),
        (1, ["b", "a"], -1),
    ]
