"""Validation of typed tables against user-defined constraints, which Parquet cannot enforce.

Row-level checks compile to column expressions, so they need one table scan and no shuffle.
As in SQL, a null violates only `not_null`, and an empty string is not null.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    explode,
    expr,
    length,
    lit,
    lower,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StringType

from skyledger.functions.columns import Names, to_column_names
from skyledger.plans.joins import skew_safe_join, union_by_name
from skyledger.plans.staging import stage
from skyledger.sources.schemas import (
    MAX_AIRPORT_CODE_LENGTH,
    MAX_AIRPORT_NAME_LENGTH,
    MAX_ID_LENGTH,
    MAX_NAME_LENGTH,
    MAX_STATE_CODE_LENGTH,
    PRIMARY_KEYS,
)

MIN_KEY_COLUMNS = 3


@dataclass(frozen=True)
class CheckConstraint:
    """A row-level check: `columns` violate `rule` if the SQL condition `holds` is false.

    Use Spark's `try_` functions for arithmetic or casts that could fail on an invalid row.
    """

    rule: str
    columns: Names
    holds: str


@dataclass(frozen=True)
class ReferenceConstraint:
    """A foreign key: `columns` must exactly match the key, or `parent_columns`, of `parent`."""

    columns: Names
    parent: str
    parent_columns: Names = ()


@dataclass(frozen=True)
class TableConstraints:
    """The constraints declared for one table.

    `key` is the primary key; it must be unique and not null. `max_length` limits the characters in
    a string or in each array element. `unique` comparisons are case-insensitive unless
    `ignore_case` is false. `defaults` maps optional columns to SQL expressions used when the column
    is missing; explicit nulls are preserved.
    """

    key: Names
    not_null: Sequence[str] = ()
    max_length: Mapping[str, int] = field(default_factory=dict)
    positive: Sequence[str] = ()
    unique: Sequence[Names] = ()
    checks: Sequence[CheckConstraint] = ()
    references: Sequence[ReferenceConstraint] = ()
    defaults: Mapping[str, str] = field(default_factory=dict)
    ignore_case: bool = True


def parse_constraints(text: str) -> dict[str, TableConstraints]:
    """Parse a JSON object that maps table names to the fields of their `TableConstraints`."""
    return {
        table: replace(
            TableConstraints(**fields),
            checks=[CheckConstraint(**check) for check in fields.get("checks", [])],
            references=[
                ReferenceConstraint(**reference)
                for reference in fields.get("references", [])
            ],
        )
        for table, fields in json.loads(text).items()
    }


def with_defaults(table: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    """Add the columns missing from `table`, using their default SQL expressions."""
    missing_columns = {
        name: expr(value)
        for name, value in defaults.items()
        if name not in table.columns
    }
    return table.withColumns(missing_columns) if missing_columns else table


def find_violations(
    tables: Mapping[str, DataFrame], constraints: Mapping[str, TableConstraints]
) -> DataFrame:
    """Return one row per invalid row, `rule` and `column_name`, with its table and key as strings.

    The rules are `not_null`, `length`, `positive`, `unique`, `reference` and any custom checks.
    Multiple column names are comma-separated in schema order. Every row with a duplicate value is
    reported. Key columns are `key_1`, `key_2` and so on (at least three), padded with nulls.
    """
    width = max(
        MIN_KEY_COLUMNS,
        *[len(to_column_names(rules.key)) for rules in constraints.values()],
    )
    audits = {
        name: _Audit(name, tables[name], rules, width)
        for name, rules in constraints.items()
    }

    # Count values before shuffling any rows, so a heavily duplicated value does not cause skew.
    candidates = union_by_name(audit.unique_values() for audit in audits.values())
    value_key = ["table_name", "column_name", "value"]
    duplicates = stage(
        candidates.groupBy(value_key).count().where("count > 1").drop("count")
    )

    violations = [audit.broken_checks() for audit in audits.values()]
    violations.append(skew_safe_join(candidates, duplicates, value_key, "left_semi"))
    for audit in audits.values():
        for reference in audit.rules.references:
            violations.append(audit.orphans(reference, audits[reference.parent]))
    return union_by_name(df.drop("value") for df in violations)


class _Audit:
    """One table's constraints, compiled against its schema."""

    def __init__(
        self, name: str, table: DataFrame, rules: TableConstraints, width: int
    ):
        self.table = with_defaults(table, rules.defaults)
        self.rules = rules
        key_columns = [
            *map(_quoted_col, to_column_names(rules.key)),
            *[lit(None)] * width,
        ][:width]
        self._label = [
            lit(name).alias("table_name"),
            *[
                column.cast("string").alias(f"key_{index}")
                for index, column in enumerate(key_columns, start=1)
            ],
        ]

    def broken_checks(self) -> DataFrame:
        return self._findings(
            when(~condition, self._finding(rule, columns))
            for rule, columns, condition in self._checks()
        )

    def unique_values(self) -> DataFrame:
        """Return each row's `value` for each unique constraint, as a candidate violation."""
        unique_keys = {
            self._in_table_order(key) for key in [self.rules.key, *self.rules.unique]
        }
        return self._findings(
            self._valued("unique", columns, self.rules.ignore_case)
            for columns in sorted(unique_keys)
        )

    def orphans(self, reference: ReferenceConstraint, parent: "_Audit") -> DataFrame:
        children = self._findings([self._valued("reference", reference.columns, False)])
        parent_key = parent._value(reference.parent_columns or parent.rules.key, False)
        return skew_safe_join(
            children, parent.table.select(parent_key).distinct(), "value", "left_anti"
        )

    def _checks(self) -> Iterator[tuple[str, Names, Column]]:
        for name in dict.fromkeys(
            [*to_column_names(self.rules.key), *self.rules.not_null]
        ):
            yield "not_null", name, _quoted_col(name).isNotNull()
        for name, limit in self.rules.max_length.items():
            if isinstance(self.table.schema[name].dataType, ArrayType):
                yield "length", name, array_max(
                    transform(_quoted_col(name), length)
                ) <= limit
            else:
                yield "length", name, length(_quoted_col(name)) <= limit
        for name in self.rules.positive:
            yield "positive", name, _quoted_col(name) > 0
        for check in self.rules.checks:
            yield check.rule, check.columns, expr(check.holds)

    def _findings(self, finding_exprs: Iterator[Column]) -> DataFrame:
        exploded = self.table.select(
            *self._label, explode(array(*finding_exprs)).alias("finding")
        )
        return exploded.where("finding IS NOT NULL").selectExpr(
            "* EXCEPT (finding)", "finding.*"
        )

    def _finding(self, rule: str, columns: Names, *details: Column) -> Column:
        column_name = lit(",".join(self._in_table_order(columns))).alias("column_name")
        return struct(lit(rule).alias("rule"), column_name, *details)

    def _valued(self, rule: str, columns: Names, ignore_case: bool) -> Column:
        all_not_null = " AND ".join(
            f"{_quote_identifier(name)} IS NOT NULL"
            for name in to_column_names(columns)
        )
        finding = self._finding(rule, columns, self._value(columns, ignore_case))
        return when(expr(all_not_null), finding)

    def _value(self, columns: Names, ignore_case: bool) -> Column:
        def to_normalized_string(name: str) -> Column:
            should_lowercase = ignore_case and isinstance(
                self.table.schema[name].dataType, StringType
            )
            return (
                lower(_quoted_col(name))
                if should_lowercase
                else _quoted_col(name).cast("string")
            )

        return array(*map(to_normalized_string, to_column_names(columns))).alias(
            "value"
        )

    def _in_table_order(self, columns: Names) -> tuple[str, ...]:
        if unknown := set(to_column_names(columns)) - set(self.table.columns):
            raise ValueError(f"no such column: {', '.join(sorted(unknown))}")
        return tuple(sorted(to_column_names(columns), key=self.table.columns.index))


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def _quoted_col(name: str) -> Column:
    return col(_quote_identifier(name))


def _id_length_limits(*names: str) -> dict[str, int]:
    return dict.fromkeys(names, MAX_ID_LENGTH)


# Constraints that the change operators enforce on new rows in the nine stored tables. Foreign keys
# are checked by `audits.find_orphaned_foreign_keys` instead, because tables are exported one by one.
STORED_CONSTRAINTS = {
    "airlines": TableConstraints(
        PRIMARY_KEYS["airlines"], max_length=_id_length_limits("airline_id")
    ),
    "airports": TableConstraints(
        PRIMARY_KEYS["airports"],
        not_null=["city", "state"],
        max_length={
            "airport_id": MAX_AIRPORT_CODE_LENGTH,
            "airport_name": MAX_AIRPORT_NAME_LENGTH,
            "city": MAX_NAME_LENGTH,
            "state": MAX_STATE_CODE_LENGTH,
            "location_id": MAX_ID_LENGTH,
        },
        unique=["location_id"],
    ),
    "legs": TableConstraints(
        PRIMARY_KEYS["legs"],
        not_null=["distance", "departure", "arrival"],
        max_length={
            "leg_id": MAX_ID_LENGTH,
            "departure": MAX_AIRPORT_CODE_LENGTH,
            "arrival": MAX_AIRPORT_CODE_LENGTH,
        },
        positive=["distance"],
        unique=[("departure", "arrival")],
    ),
    "route_paths": TableConstraints(
        PRIMARY_KEYS["route_paths"],
        max_length=_id_length_limits("route_id", "leg_id"),
        positive=["sequence"],
        unique=[("route_id", "sequence")],
    ),
    "airplanes": TableConstraints(
        PRIMARY_KEYS["airplanes"],
        not_null=["seat_capacity", "speed"],
        max_length={
            **_id_length_limits("airline_id", "tail_num", "location_id"),
            "plane_type": MAX_NAME_LENGTH,
        },
        positive=["seat_capacity", "speed"],
        unique=["location_id"],
        checks=[
            CheckConstraint(
                "positive",
                "jet_engines",
                "lower(plane_type) <> 'jet' OR jet_engines > 0",
            ),
            CheckConstraint(
                "positive",
                "propellers",
                "lower(plane_type) <> 'prop' OR propellers > 0",
            ),
        ],
    ),
    "flights": TableConstraints(
        PRIMARY_KEYS["flights"],
        not_null=["route_id"],
        max_length={
            **_id_length_limits(
                "flight_id", "route_id", "support_airline", "support_tail"
            ),
            "airplane_status": MAX_NAME_LENGTH,
        },
        checks=[
            CheckConstraint(
                "not_null",
                name,
                f"{name} IS NOT NULL OR support_airline IS NULL OR support_tail IS NULL",
            )
            for name in ("progress", "airplane_status", "next_time")
        ],
    ),
    "persons": TableConstraints(
        PRIMARY_KEYS["persons"],
        not_null=["first_name", "location_id", "is_passenger"],
        max_length={
            **_id_length_limits("person_id", "location_id"),
            "first_name": MAX_NAME_LENGTH,
            "last_name": MAX_NAME_LENGTH,
        },
    ),
    "pilots": TableConstraints(
        PRIMARY_KEYS["pilots"],
        not_null=["tax_id"],
        max_length={
            **_id_length_limits("person_id", "tax_id", "flying_airline", "flying_tail"),
            "licenses": MAX_NAME_LENGTH,
        },
        unique=["tax_id"],
    ),
    "tickets": TableConstraints(
        PRIMARY_KEYS["tickets"],
        not_null=["carrier", "customer", "deplane_at"],
        max_length={
            **_id_length_limits("ticket_id", "carrier", "customer", "seats"),
            "deplane_at": MAX_AIRPORT_CODE_LENGTH,
        },
    ),
}
