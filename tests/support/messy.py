"""A small, deliberately corrupted test database. All values are synthetic.

IDs are drawn from small ranges so that conflicting requests, shared locations and overlapping
routes are far more common than in real data. Only primary key and NOT NULL constraints hold.
"""

import random
from datetime import UTC, datetime, timedelta

from skyledger.sources.layouts import LAYOUTS
from skyledger.sources.schemas import OPERATION_ARGUMENTS

FIRST_DAY = datetime(1969, 12, 30, tzinfo=UTC)
OVERLONG_TEXT = "x" * 201
AIRLINES = ["Aero", "blue", "Éclair"]
AIRPORTS = ["AAA", "bbb", "CCC", "Ddd", "E_E", "FFF", "ggg", "HHH", "III", "JJJ"]
SHARED_LOCATIONS = ["cabin0", "cabin1", "gate2", "Gate2"]
AIRPLANE_TYPES = ["jet", "JET", "prop", "Prop", "rotor", None]
SEATS = ["1A", "1a", "2B", "3c", "4D", "10A", "1A ", "", None]
CELL_VALUES = {
    "text": ["a", "A", "b", "c", "d", "e", "É", "a#", "#b", "b ", ""],
    "int": ["1", "2", "3", "02", "0", "-4", "2147483647"],
    "bool": ["0", "1"],
    "time": ["7:30:00", "100:00:59", "00:00:00"],
}
INVALID_CELLS = [
    None,
    None,
    "",
    " 1",
    "1\n",
    "+1",
    "2147483648",
    "١",
    "7:60:00",
    "ééé",
    OVERLONG_TEXT,
]


def generate_messy_tables(seed: int, num_requests: int = 2600) -> dict[str, list]:
    """Generate all twelve tables deterministically from `seed`."""
    return _MessyDataGenerator(random.Random(seed)).tables(num_requests)


class _MessyDataGenerator:
    def __init__(self, rng: random.Random):
        self.rng = rng
        self.pick = rng.choice

    def maybe(self, value, replace_prob=0.1, replacement=None):
        return replacement if self.rng.random() < replace_prob else value

    def ids(self, prefix: str, count: int) -> list[str]:
        return [f"{self.pick([prefix, prefix.upper()])}{i}" for i in range(count)]

    def some(self, values: list) -> list | None:
        return self.maybe(self.rng.choices(values, k=self.pick([0, 1, 1, 2, 3])))

    def tables(self, num_requests: int) -> dict[str, list]:
        self.make_network()
        self.make_flights()
        self.make_people()
        return {
            "airlines": [(name, self.maybe(5, 0.3)) for name in [*AIRLINES, "Idle"]],
            "airports": self.airports,
            "legs": self.legs,
            "route_paths": self.route_paths,
            "airplanes": self.airplanes,
            "flights": self.flights,
            "persons": self.persons,
            "pilots": self.pilots,
            "tickets": self.tickets,
            "requests": self.requests(num_requests),
            "snapshot_rows": self.snapshot_rows(),
            "check_cases": self.check_cases(),
        }

    def make_network(self):
        pick, maybe = self.pick, self.maybe
        self.gates = {
            code: f"gate{min(index, 7)}" for index, code in enumerate(AIRPORTS)
        }
        self.gates |= {"FFF": None, "Ddd": "gate1"}
        cities = ["Ash", "ASH", "Ash ", "Åby", "åby"]
        names = ["Field, East", "Field", "", None]
        states = ["xx", "XX", "yy"]
        self.airports = [
            (code, pick(names), pick(cities), pick(states), gate)
            for code, gate in self.gates.items()
        ]
        endpoints = [*AIRPORTS[:2], *AIRPORTS[:7] * 2, "???", "ccc"]
        distances = [1, 25, 90, 90, 300, 700, 1200, 0, -50]
        self.legs = [
            (leg, pick(distances), pick(endpoints), pick(endpoints))
            for leg in self.ids("l", 45)
        ]
        self.routes, rows = {}, set()
        for route in [*self.ids("r", 23), "twin", "Twin"]:
            self.routes[route] = route_legs = [pick(self.legs)]
            for _ in range(pick([0, 1, 1, 2, 3, 6])):
                connecting_legs = [
                    leg for leg in self.legs if leg[2] == route_legs[-1][3]
                ]
                route_legs.append(pick(maybe(connecting_legs) or self.legs))
            for sequence, leg in enumerate(route_legs, 1):
                dangling_leg_id = pick(["lost", "z3", "z4", "z5"])
                rows.add(
                    (
                        route,
                        maybe(leg[0], 0.06, dangling_leg_id),
                        maybe(sequence, 0.06, sequence + 1),
                    )
                )
        self.route_paths = [*sorted(rows), ("hollow", "lost", 1)]

    def make_flights(self):
        pick, maybe = self.pick, self.maybe
        self.airplanes = []
        for i, tail in enumerate(self.ids("n", 25) * 3):
            location = maybe(maybe(f"cabin{i}", 0.25, pick(SHARED_LOCATIONS)))
            equipment = [pick([True, False, None]), maybe(2, 0.5), maybe(4, 0.5)]
            speed = pick([160, 350, 400, 800])
            self.airplanes.append(
                (
                    AIRLINES[i // 25],
                    tail,
                    pick([1, 3, 9]),
                    speed,
                    location,
                    pick(AIRPLANE_TYPES),
                    *equipment,
                )
            )
        self.flights = []
        statuses = (
            ["on_ground"] * 8
            + ["in_flight"] * 4
            + ["ON_GROUND", "In_Flight", "lost", None]
        )
        for flight in self.ids("f", 95):
            route = pick(list(self.routes))
            airplane = pick(self.airplanes[:65])
            valid_progress = self.rng.randint(0, len(self.routes[route]))
            progress = maybe(valid_progress, 0.08, pick([None, -1, 9]))
            next_time = maybe(
                1800 * self.rng.randint(10, 26), 0.15, pick([None, -3661, 400_000])
            )
            tail = maybe(airplane[1], 0.06, pick([None, "z1", airplane[1].swapcase()]))
            route = maybe(
                route, 0.05, pick(["a_Express_1", "b_shuttle_", "xexpress_1"])
            )
            self.flights.append(
                (
                    flight,
                    route,
                    maybe(airplane[0], 0.03),
                    tail,
                    progress,
                    pick(statuses),
                    next_time,
                )
            )
        # Add flights that have completed their routes, on airplanes with no passengers assigned.
        for flight in self.ids("e", 14):
            route = pick(list(self.routes))
            airplane = pick(self.airplanes[65:])
            self.flights.insert(
                60,
                (
                    flight,
                    route,
                    *airplane[:2],
                    len(self.routes[route]),
                    "on_ground",
                    30_000,
                ),
            )

    def make_people(self):
        pick, maybe = self.pick, self.maybe
        airplane_locations = {airplane[:2]: airplane[4] for airplane in self.airplanes}
        self.persons, self.pilots, self.tickets, self.flight_of = [], [], [], {}
        for i, person in enumerate(self.ids("p", 400)):
            self.flight_of[person.lower()] = flight = pick(
                self.flights[: 50 if i % 2 else 95]
            )
            legs = self.routes.get(flight[1], self.legs[:2])
            stops = [legs[0][2], *[leg[3] for leg in legs]]
            current_airport = maybe(
                stops[(flight[4] or 0) % len(stops)], 0.3, pick(stops)
            )
            location = (
                pick(
                    [
                        airplane_locations.get(flight[2:4]),
                        self.gates.get(current_airport),
                    ]
                )
                or "nowhere"
            )
            miles = maybe(pick([0, 50, 4000, -7, 2**31 - 1]), 0.2)
            names = pick(["Ann", "ann", "Émile", ""]), pick(["Oak", "oak", "Ōta", None])
            if i % 30:
                self.persons.append(
                    (person, *names, location, self.rng.random() < 0.7, miles)
                )
            if i % 2 == 0:
                airline, tail = maybe(flight[2:4], 0.45, (None, None))
                experience = maybe(pick([0, 3, 3, 8]))
                licences = maybe(self.some(AIRPLANE_TYPES), 0.3, AIRPLANE_TYPES)
                pilot_id = maybe(person, 0.05, person.swapcase())
                self.pilots.append(
                    (
                        pilot_id,
                        f"tax{i}",
                        experience,
                        maybe(airline, 0.05),
                        tail,
                        licences,
                    )
                )
            mismatched_ids = [flight[0].swapcase(), "z2"]
            for _ in range(pick([0, 1, 1, 1, 3])):
                flight_id = maybe(
                    flight[0], 0.2, pick([pick(self.flights)[0], *mismatched_ids])
                )
                destination = maybe(pick(stops), 0.2, pick(AIRPORTS))
                cost = pick([None, 0, -5, 1, 99, 250, 2**31 - 1])
                ticket_id = f"{pick('tT')}{len(self.tickets)}"
                self.tickets.append(
                    (ticket_id, cost, flight_id, person, destination, self.some(SEATS))
                )

    def requests(self, count: int) -> list[dict]:
        frequent_ops = "flight_takeoff flight_landing extend_route assign_pilot flight_action".split()
        operations = [
            *OPERATION_ARGUMENTS,
            *frequent_ops * 2,
            "purchase_ticket_and_seat",
            "Add_Person",
        ]
        rows = []
        for i in range(count):
            operation = self.pick(operations)
            arguments = self.arguments(operation)
            timestamp = FIRST_DAY + timedelta(hours=6 * self.rng.randrange(16))
            argument_names = OPERATION_ARGUMENTS.get(operation, [])
            row = {
                "request_seq": (i - 300) ** 3 * 4001,
                "requested_at": self.maybe(
                    timestamp + timedelta(microseconds=self.pick([0, 0, 1]))
                ),
                "operation": operation,
                **{name: self.typed(arguments[name]) for name in argument_names},
            }
            rows += [row] * self.pick([1, 1, 1, 2])
        self.rng.shuffle(rows)
        return rows

    def arguments(self, operation: str) -> dict:
        pick, maybe = self.pick, self.maybe

        def pick_id(existing_id: str, prefix: str, *create_ops: str) -> str:
            new_id = f"{prefix}{self.rng.randrange(25)}"
            return maybe(existing_id, 0.85 if operation in create_ops else 0.15, new_id)

        airplane = pick(self.airplanes)
        person = pick(self.pilots if "pilot" in operation else self.persons)[0]
        is_unassigned = (
            operation in ("offer_flight", "add_person") and self.rng.random() < 0.2
        )
        location = pick([airplane[4], *self.gates.values()])
        stored_id = pick(
            [pick(self.flights)[0], pick(self.airplanes)[1], pick(AIRPORTS)]
        )
        person_flight = self.flight_of[person.lower()]
        flight = person_flight if operation == "assign_pilot" else pick(self.flights)
        route = pick([*self.routes, "hollow", "b_shuttle_"])
        departure_airports = {self.routes.get(route, self.legs)[-1][3], pick(AIRPORTS)}
        connecting_legs = [
            leg for leg in self.legs if leg[2] in departure_airports
        ] or self.legs
        return {
            "flight_id": pick_id(flight[0], "z", "offer_flight"),
            "person_id": pick_id(person, "z", "add_person"),
            "airline_id": None if is_unassigned else airplane[0],
            "tail_num": (
                None if is_unassigned else pick_id(airplane[1], "z", "add_airplane")
            ),
            "airport_id": pick_id(pick(AIRPORTS), "z", "add_airport"),
            "route_id": pick_id(route, "z", "start_route"),
            "leg_id": pick_id(
                maybe(pick(connecting_legs)[0], 0.05, "lost"), "z", "add_update_leg"
            ),
            "ticket_id": pick_id(
                pick(self.tickets)[0], "z", "purchase_ticket_and_seat"
            ),
            "location_id": pick_id(location, "z", "add_airplane", "add_airport"),
            "new_id": pick_id(stored_id, "z", operation),
            "tax_id": maybe(pick_id("TAX2", "z", operation), 0.3),
            "departure": pick_id(pick(AIRPORTS[:8]), "z"),
            "arrival": pick_id(pick(AIRPORTS[:8]), "z"),
            "seat_capacity": maybe(5, 0.05, 0),
            "speed": maybe(300, 0.05, -1),
            "plane_type": pick(AIRPLANE_TYPES),
            "license": pick([*AIRPLANE_TYPES, "glider"]),
            "skids": pick([True, False]),
            "propellers": pick([0, 2, 2, None]),
            "jet_engines": pick([-1, 2, 2, None]),
            "airport_name": "New Field",
            "city": pick(["Ash", ""]),
            "state": maybe("xx", 0.05, "xyz"),
            "first_name": "New",
            "last_name": "Name",
            "experience": maybe(1, 0.2),
            "miles": maybe(10, 0.4),
            "progress": pick([-1, 0, 0, 1, 1, 1, 2, 5]),
            "airplane_status": pick(
                ["on_ground", "on_ground", "in_flight", "in_flight", "lost"]
            ),
            "next_time": maybe(
                pick(CELL_VALUES["time"]), 0.1, pick(["7:60:00", "1:00:00\n", ""])
            ),
            "cost": pick([0, 80, 2**31 - 1]),
            "seat_number": pick(SEATS),
            "distance": pick([0, 90, 333, 1200]),
            "action": pick(["land", "depart", "finish"]),
        }

    def typed(self, value):
        """Randomly inject input errors: swapped case, a trailing space, overlong text or null."""
        if isinstance(value, str):
            value = self.maybe(value, 0.2, value.swapcase())
            value = self.maybe(value, 0.02, self.pick([f"{value} ", OVERLONG_TEXT]))
        return self.maybe(value, 0.02)

    def snapshot_rows(self) -> list[tuple]:
        rows = [
            (3, 99, "expected", []),
            (3, 99, "actual", [None] * 17),
            (0, 98, "other", ["a"]),
        ]
        for step in (0, -30, 1, 21, 22, 599, 600, 649, 2**40):
            for layout in LAYOUTS if step == 0 else self.rng.sample(LAYOUTS, 6):
                keep_prob = self.pick([1, 1, 1, 0.9, 0])
                for _ in range(self.pick([12, 25]) if step == 0 else 8):
                    cells = self.cells(layout)
                    reformatted = [
                        c and self.maybe(c, 0.1, f" {c.upper()}") for c in cells
                    ]
                    actual = self.maybe(reformatted, 0.03, [*cells[:-1], "changed"])
                    num_copies = self.pick([1, 1, 1, 3])
                    if step != 22:
                        rows += [(step, layout.dataset, "expected", cells)] * num_copies
                    if self.rng.random() < keep_prob:
                        rows += [(step, layout.dataset, "actual", actual)] * num_copies
        self.rng.shuffle(rows)
        return rows

    def cells(self, layout) -> list:
        values = [
            self.maybe(
                self.pick(CELL_VALUES[cell.kind]), 0.06, self.pick(INVALID_CELLS)
            )
            for cell in layout.cells
        ]
        return self.maybe(
            values, 0.2, self.pick([values[:-1], values[:2], [*values, None]])
        )

    def check_cases(self) -> list[tuple]:
        return [
            (0, 1, "(V0)", "start", 0),
            (0, 23, "(c1)", "wide", 7),
            (0, 23, "(c1)", "wide", 7),
            (900, 0, "(c1)", "wide", -3),
            (21, 2, "(U2)", "pair", None),
            (-40, 11, "(R3)", "negative", 1),
            (599, 2, "(X4)", "uncategorized", 5),
            (600, 2**31 - 1, "(E5)", "vast", 2**31 - 1),
            (2**40 - 16, 17, "E", "far", 2),
            (2**63 - 2, 9, "(E6)", "last", 2),
            (1, 1, None, "unlabelled", 4),
            (1, 1, "(V7)", None, 4),
            (None, 5, "(V8)", "unplaced", 4),
            (1, None, "(V9)", "unbounded", 4),
            (5, -9, "(V9)", "backwards", 4),
        ]
