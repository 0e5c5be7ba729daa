"""Column order and constraints for the 14 normalized tables in a text dump.

Each dump row consists of a dataset code and an array of string cells. The layouts define
constraints to validate; a dump may violate any of them.
"""

from dataclasses import dataclass, field

from skyledger.sources.schemas import (
    MAX_AIRPORT_CODE_LENGTH,
    MAX_AIRPORT_NAME_LENGTH,
    MAX_ID_LENGTH,
    MAX_NAME_LENGTH,
    MAX_STATE_CODE_LENGTH,
)


@dataclass(frozen=True)
class ColumnSpec:
    """A column definition for a dumped table. `kind` is text, int, bool or time.

    `default` is used when a row is too short to include the column. Key columns are always required.
    """

    name: str
    kind: str = "text"
    max_length: int | None = None
    key: bool = False
    required: bool = False
    unique: bool = False
    positive: bool = False
    default: str | None = None


@dataclass(frozen=True)
class TableLayout:
    """The layout of a dumped table. `parents` maps foreign key columns to the referenced table."""

    dataset: int
    name: str
    cells: tuple[ColumnSpec, ...]
    parents: dict[tuple[str, ...], str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [column.name for column in self.cells]

    @property
    def key(self) -> tuple[str, ...]:
        return tuple(column.name for column in self.cells if column.key)

    @property
    def unique_keys(self) -> dict[str, tuple[str, ...]]:
        """The columns of the primary key and of each unique constraint, by constraint name."""
        unique_constraints = {
            column.name: (column.name,) for column in self.cells if column.unique
        }
        return {"primary": self.key, **unique_constraints}

    def positions(self, column_names: tuple[str, ...]) -> list[int]:
        """Return the zero-based positions of the given columns within a row."""
        return [self.columns.index(name) for name in column_names]


LAYOUTS = (
    TableLayout(
        10,
        "airline",
        (
            ColumnSpec("airline_id", max_length=MAX_ID_LENGTH, key=True),
            ColumnSpec("revenue", "int"),
        ),
    ),
    TableLayout(
        11, "location", (ColumnSpec("location_id", max_length=MAX_ID_LENGTH, key=True),)
    ),
    TableLayout(
        12,
        "airplane",
        (
            ColumnSpec("airline_id", max_length=MAX_ID_LENGTH, key=True),
            ColumnSpec("tail_num", max_length=MAX_ID_LENGTH, key=True),
            ColumnSpec("seat_capacity", "int", required=True, positive=True),
            ColumnSpec("speed", "int", required=True, positive=True),
            ColumnSpec("location_id", max_length=MAX_ID_LENGTH),
            ColumnSpec("plane_type", max_length=MAX_NAME_LENGTH),
            ColumnSpec("skids", "bool"),
            ColumnSpec("propellers", "int"),
            ColumnSpec("jet_engines", "int"),
        ),
        parents={("airline_id",): "airline", ("location_id",): "location"},
    ),
    TableLayout(
        13,
        "airport",
        (
            ColumnSpec("airport_id", max_length=MAX_AIRPORT_CODE_LENGTH, key=True),
            ColumnSpec("airport_name", max_length=MAX_AIRPORT_NAME_LENGTH),
            ColumnSpec("city", max_length=MAX_NAME_LENGTH, required=True),
            ColumnSpec("state", max_length=MAX_STATE_CODE_LENGTH, required=True),
            ColumnSpec("location_id", max_length=MAX_ID_LENGTH),
        ),
        parents={("location_id",): "location"},
    ),
    TableLayout(
        14,
        "person",
        (
            ColumnSpec("person_id", max_length=MAX_ID_LENGTH, key=True),
            ColumnSpec("first_name", max_length=MAX_NAME_LENGTH, required=True),
            ColumnSpec("last_name", max_length=MAX_NAME_LENGTH),
            ColumnSpec("location_id", max_length=MAX_ID_LENGTH, required=True),
        ),
        parents={("location_id",): "location"},
    ),
    TableLayout(
        15,
        "pilot",
        (
            ColumnSpec("person_id", max_length=MAX_ID_LENGTH, key=True),
            ColumnSpec("tax_id", max_length=MAX_ID_LENGTH, required=True, unique=True),
            ColumnSpec("experience", "int", default="0"),
            ColumnSpec("flying_airline", max_length=MAX_ID_LENGTH),
            ColumnSpec("flying_tail", max_length=MAX_ID_LENGTH),
        ),
        parents={
            ("person_id",): "person",
            ("flying_airline", "flying_tail"): "airplane",
        },
    ),
    TableLayout(
        16,
        "pilot_licenses",
        (
            ColumnSpec("person_id", max_length=MAX_ID_LENGTH, key=True),
            ColumnSpec("license", max_length=MAX_NAME_LENGTH, key=True),
        ),
        parents={("person_id",): "pilot"},
    ),
    TableLayout(
        17,
        "passenger",
        (
            ColumnSpec("person_id", max_length=MAX_ID_LENGTH, key=True),
            ColumnSpec("miles", "int", default="0"),
        ),
        parents={("person_id",): "person"},
    ),
    TableLayout(
        18,
        "leg",
        (
            ColumnSpec("leg_id", max_length=MAX_ID_LENGTH, key=True),
            ColumnSpec("distance", "int", required=True),
            ColumnSpec("departure", max_length=MAX_AIRPORT_CODE_LENGTH, required=True),
            ColumnSpec("arrival", max_length=MAX_AIRPORT_CODE_LENGTH, required=True),
        ),
        parents={("departure",): "airport", ("arrival",): "airport"},
    ),
    TableLayout(
        19, "route", (ColumnSpec("route_id", max_length=MAX_ID_LENGTH, key=True),)
    ),
    TableLayout(
        20,
        "route_path",
        (
            ColumnSpec("route_id", max_length=MAX_ID_LENGTH, key=True),
            ColumnSpec("leg_id", max_length=MAX_ID_LENGTH, key=True),
            ColumnSpec("sequence", "int", key=True, positive=True),
        ),
        parents={("route_id",): "route", ("leg_id",): "leg"},
    ),
    TableLayout(
        21,
        "flight",
        (
            ColumnSpec("flight_id", max_length=MAX_ID_LENGTH, key=True),
            ColumnSpec("route_id", max_length=MAX_ID_LENGTH, required=True),
            ColumnSpec("support_airline", max_length=MAX_ID_LENGTH),
            ColumnSpec("support_tail", max_length=MAX_ID_LENGTH),
            ColumnSpec("progress", "int"),
            ColumnSpec("airplane_status", max_length=MAX_NAME_LENGTH),
            ColumnSpec("next_time", "time"),
        ),
        parents={
            ("route_id",): "route",
            ("support_airline", "support_tail"): "airplane",
        },
    ),
    TableLayout(
        22,
        "ticket",
        (
            ColumnSpec("ticket_id", max_length=MAX_ID_LENGTH, key=True),
            ColumnSpec("cost", "int"),
            ColumnSpec("carrier", max_length=MAX_ID_LENGTH, required=True),
            ColumnSpec("customer", max_length=MAX_ID_LENGTH, required=True),
            ColumnSpec("deplane_at", max_length=MAX_AIRPORT_CODE_LENGTH, required=True),
        ),
        parents={
            ("carrier",): "flight",
            ("customer",): "person",
            ("deplane_at",): "airport",
        },
    ),
    TableLayout(
        23,
        "ticket_seats",
        (
            ColumnSpec("ticket_id", max_length=MAX_ID_LENGTH, key=True),
            ColumnSpec("seat_number", max_length=MAX_ID_LENGTH, key=True),
        ),
        parents={("ticket_id",): "ticket"},
    ),
)

LAYOUTS_BY_NAME = {layout.name: layout for layout in LAYOUTS}
