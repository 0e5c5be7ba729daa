"""Schemas, primary keys and foreign keys of the input tables."""

from dataclasses import dataclass

# `miles` and `experience` only increase, so they are stored as bigint; 32-bit exports also load.
STORED_TABLES = {
    "airlines": "airline_id string, revenue int",
    "airports": (
        "airport_id string, airport_name string, city string, state string, location_id string"
    ),
    "legs": "leg_id string, distance int, departure string, arrival string",
    "route_paths": "route_id string, leg_id string, sequence int",
    "airplanes": (
        "airline_id string, tail_num string, seat_capacity int, speed int, location_id string, "
        "plane_type string, skids boolean, propellers int, jet_engines int"
    ),
    "flights": (
        "flight_id string, route_id string, support_airline string, support_tail string, "
        "progress int, airplane_status string, next_time bigint"
    ),
    "persons": (
        "person_id string, first_name string, last_name string, location_id string, "
        "is_passenger boolean, miles bigint"
    ),
    "pilots": (
        "person_id string, tax_id string, experience bigint, flying_airline string, "
        "flying_tail string, licenses array<string>"
    ),
    "tickets": (
        "ticket_id string, cost int, carrier string, customer string, deplane_at string, "
        "seats array<string>"
    ),
}

SCHEMAS = {
    **STORED_TABLES,
    "requests": (
        "request_seq bigint, requested_at timestamp, operation string, flight_id string, "
        "person_id string, airline_id string, tail_num string, airport_id string, "
        "route_id string, leg_id string, ticket_id string, location_id string, new_id string, "
        "seat_capacity int, speed int, plane_type string, skids boolean, propellers int, "
        "jet_engines int, airport_name string, city string, state string, first_name string, "
        "last_name string, tax_id string, experience int, miles int, license string, "
        "progress int, airplane_status string, next_time string, cost int, seat_number string, "
        "distance int, departure string, arrival string, action string"
    ),
    "snapshot_rows": "step_id bigint, dataset int, side string, cells array<string>",
    "check_cases": (
        "base_step_id bigint, number_of_steps int, case_label string, case_name string, "
        "scoring_weight int"
    ),
}

PRIMARY_KEYS = {
    "airlines": ("airline_id",),
    "airports": ("airport_id",),
    "legs": ("leg_id",),
    "route_paths": ("route_id", "leg_id", "sequence"),
    "airplanes": ("airline_id", "tail_num"),
    "flights": ("flight_id",),
    "persons": ("person_id",),
    "pilots": ("person_id",),
    "tickets": ("ticket_id",),
}


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key from `columns` of the `child` table to the `parent` table.

    Renaming or deleting a parent row either cascades to its child rows or is rejected if any exist.
    """

    child: str
    columns: tuple[str, ...]
    parent: str
    cascades_rename: bool = False
    cascades_delete: bool = False

    @property
    def parent_columns(self) -> tuple[str, ...]:
        return PRIMARY_KEYS[self.parent][: len(self.columns)]


FOREIGN_KEYS = (
    ForeignKey("airplanes", ("airline_id",), "airlines"),
    ForeignKey("legs", ("departure",), "airports"),
    ForeignKey("legs", ("arrival",), "airports"),
    ForeignKey("route_paths", ("leg_id",), "legs"),
    ForeignKey("flights", ("route_id",), "route_paths", cascades_rename=True),
    ForeignKey(
        "flights",
        ("support_airline", "support_tail"),
        "airplanes",
        cascades_rename=True,
        cascades_delete=True,
    ),
    ForeignKey("pilots", ("person_id",), "persons"),
    ForeignKey("pilots", ("flying_airline", "flying_tail"), "airplanes"),
    ForeignKey(
        "tickets", ("carrier",), "flights", cascades_rename=True, cascades_delete=True
    ),
    ForeignKey("tickets", ("customer",), "persons"),
    ForeignKey("tickets", ("deplane_at",), "airports", cascades_rename=True),
)

# The request columns that each operation takes as its arguments.
OPERATION_ARGUMENTS = {
    operation: tuple(arguments.split())
    for operation, arguments in {
        "add_airplane": (
            "airline_id tail_num seat_capacity speed location_id plane_type skids propellers "
            "jet_engines"
        ),
        "add_airport": "airport_id airport_name city state location_id",
        "add_person": (
            "person_id first_name last_name location_id tax_id experience airline_id tail_num miles"
        ),
        "grant_pilot_license": "person_id license",
        "offer_flight": "flight_id route_id airline_id tail_num progress airplane_status next_time",
        "purchase_ticket_and_seat": "ticket_id cost flight_id person_id airport_id seat_number",
        "add_update_leg": "leg_id distance departure arrival",
        "start_route": "route_id leg_id",
        "extend_route": "route_id leg_id",
        "flight_landing": "flight_id",
        "flight_takeoff": "flight_id",
        "passengers_board": "flight_id",
        "passengers_disembark": "flight_id",
        "assign_pilot": "flight_id person_id",
        "recycle_crew": "flight_id",
        "retire_flight": "flight_id",
        "flight_action": "flight_id action",
        "remove_passenger_role": "person_id",
        "remove_pilot_role": "person_id",
        "delete_airplane": "airline_id tail_num",
        "rename_airplane": "airline_id tail_num new_id",
        "rename_flight": "flight_id new_id",
        "rename_airport": "airport_id new_id",
    }.items()
}

# Maximum lengths of string fields, in characters.
MAX_ID_LENGTH = 50
MAX_NAME_LENGTH = 100
MAX_AIRPORT_NAME_LENGTH = 200
MAX_AIRPORT_CODE_LENGTH = 3
MAX_STATE_CODE_LENGTH = 2
