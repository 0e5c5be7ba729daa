"""Test constraint audits of typed tables against hand-computed results on synthetic data."""

import json

import pytest

from skyledger import Store
from skyledger.jobs import audits
from skyledger.operators.integrity import TableConstraints, find_violations
from tests.support.airline import TABLES
from tests.support.tables import (
    read_published_rows,
    collect_sorted_tuples,
    write_data_dir,
)


def test_valid_database_has_no_violations(spark, tmp_path):
    assert audits.audit_stored_constraints(
        spark, write_data_dir(tmp_path / "data", TABLES)
    ).isEmpty()


def test_reports_violating_rows_for_each_constraint(spark, tmp_path, target):
    invalid_rows = {
        "airports": [
            ("DUNE", "", "Dun", "🙂🙂", "HALL_C"),
            ("ELM", None, None, "", "hall_c "),
        ],
        "legs": [("bc2", 0, "bra", "col")],
        "route_paths": [("Unused", "ab", 1)],
        "airplanes": [
            ("Kite", "k4", 1, 1, None, "JET", None, 0, 0),
            ("Kite", "k5", 1, -1, None, None, None, 0, 0),
        ],
        "flights": [
            ("K_5", "loop", "Kite", "k1", None, "", 0),
            ("k_4", "loop", "Kite"),
        ],
        "pilots": [
            ("p8", "X1", None, None, None, [None, "é" * 100, "é" * 101, "x" * 101])
        ],
    }
    tables = {name: rows + invalid_rows.get(name, []) for name, rows in TABLES.items()}
    violations_df = audits.audit_stored_constraints(
        spark, write_data_dir(tmp_path / "data", tables), target
    )
    assert collect_sorted_tuples(violations_df) == [
        ("airplanes", "Kite", "k4", None, "positive", "jet_engines"),
        ("airplanes", "Kite", "k5", None, "positive", "speed"),
        ("airports", "COL", None, None, "unique", "location_id"),
        ("airports", "DUNE", None, None, "length", "airport_id"),
        ("airports", "DUNE", None, None, "unique", "location_id"),
        ("airports", "ELM", None, None, "not_null", "city"),
        ("flights", "K_4", None, None, "unique", "flight_id"),
        ("flights", "K_5", None, None, "not_null", "progress"),
        ("flights", "k_4", None, None, "unique", "flight_id"),
        ("legs", "bc", None, None, "unique", "departure,arrival"),
        ("legs", "bc2", None, None, "positive", "distance"),
        ("legs", "bc2", None, None, "unique", "departure,arrival"),
        ("pilots", "p1", None, None, "unique", "tax_id"),
        ("pilots", "p8", None, None, "length", "licenses"),
        ("pilots", "p8", None, None, "unique", "tax_id"),
        ("route_paths", "Unused", "ab", "1", "unique", "route_id,sequence"),
        ("route_paths", "unused", "bc", "1", "unique", "route_id,sequence"),
    ]
    assert len(read_published_rows(Store(spark, target).current(), "violations")) == 17


def test_audits_arbitrary_tables_with_constraints_file(spark, tmp_path):
    tables = {
        "shops": "VALUES (1, 'a'), (2, 'A') t (id, `shop.code`)",
        "sales": """VALUES (1, DATE'2020-01-02', 2.50, 3.00), (1, DATE'2020-01-02', 2.50, 1.00),
                           (9, DATE'2020-01-03', NULL, 1.00), (NULL, DATE'2020-01-04', 1.00, 1.00)
                    t (shop, day, price, discount)""",
    }
    constraints = {
        "shops": {"key": "id", "unique": ["shop.code"], "ignore_case": False},
        "sales": {
            "key": ["day", "shop"],
            "not_null": ["price", "quantity"],
            "defaults": {"quantity": "1", "price": "0"},
            "checks": [
                {
                    "rule": "loss",
                    "columns": ["discount", "price"],
                    "holds": "discount <= price",
                }
            ],
            "references": [{"columns": "shop", "parent": "shops"}],
        },
    }
    for name, query in tables.items():
        spark.sql(query).write.parquet(f"{tmp_path}/data/{name}.parquet")
    constraints_file = tmp_path / "rules.json"
    constraints_file.write_text(json.dumps(constraints))
    violations_df = audits.audit_stored_constraints(
        spark, f"{tmp_path}/data", constraints=str(constraints_file)
    )
    assert collect_sorted_tuples(violations_df.drop("table_name", "key_3")) == [
        ("2020-01-02", "1", "loss", "price,discount"),
        ("2020-01-02", "1", "unique", "shop,day"),
        ("2020-01-02", "1", "unique", "shop,day"),
        ("2020-01-03", "9", "not_null", "price"),
        ("2020-01-03", "9", "reference", "shop"),
        ("2020-01-04", None, "not_null", "shop"),
    ]


def test_unique_constraint_handles_skewed_values(spark):
    df = spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id) AS value", "0 AS finding"
    )
    violations_df = find_violations(
        {"t": df}, {"t": TableConstraints("id", unique=["value"])}
    )
    assert sorted(
        int(key) for (key,) in collect_sorted_tuples(violations_df, "key_1")
    ) == list(range(0, 30_000, 3))


def test_rejects_constraint_on_unknown_column(spark):
    with pytest.raises(ValueError, match="no such column: name"):
        find_violations(
            {"t": spark.range(1)}, {"t": TableConstraints("id", unique=["name"])}
        )
