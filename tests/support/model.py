"""Row-by-row Python reference implementation of the change operators, for testing the Spark ones."""

from fractions import Fraction
from heapq import heappop, heappush
from math import floor
from operator import attrgetter
from re import fullmatch
from types import SimpleNamespace as Row

from skyledger.sources.schemas import OPERATION_ARGUMENTS, PRIMARY_KEYS, STORED_TABLES
from tests.support.tables import read_rows, text_order

BATCH_ORDER = (
    "add_airplane add_airport add_person grant_pilot_license add_update_leg start_route "
    "extend_route offer_flight purchase_ticket_and_seat flight_landing passengers_disembark "
    "assign_pilot passengers_board flight_takeoff recycle_crew retire_flight "
    "remove_passenger_role remove_pilot_role"
).split()
RENAMES = ["rename_flight", "rename_airplane", "rename_airport"]
FULL_ORDER = [*BATCH_ORDER, "flight_action", "delete_airplane", *RENAMES]


def fold(value):
    return value.lower() if isinstance(value, str) else value


def is_valid_text(text, max_length, required=True):
    return not required if text is None else len(text) <= max_length


def compute_flight_duration(distance, speed):
    rounded = floor(Fraction(3600 * abs(distance), speed) + Fraction(1, 2))
    return rounded if distance >= 0 else -rounded


def add_nullable(value, increment):
    return None if value is None else value + increment


def deduplicate_requests(requests: list[dict]) -> list[Row]:
    by_seq = {request["request_seq"]: request for request in requests}
    return [Row(**by_seq[seq]) for seq in sorted(by_seq)]


def drop_conflicting_calls(valid_calls, *keys):
    """Return the calls that share no key with an earlier valid call. None keys never conflict."""
    seen, accepted = set(), []
    for call in valid_calls:
        call_keys = {
            (index, key(call))
            for index, key in enumerate(keys)
            if key(call) is not None
        }
        if not call_keys & seen:
            accepted.append(call)
        seen |= call_keys
    return accepted


class Table:
    """In-memory table indexed by case-insensitive primary key."""

    def __init__(self, name: str, rows: list[dict]):
        self.key = PRIMARY_KEYS[name]
        self.rows = {}
        for row in rows:
            self.add(**row)

    def __iter__(self):
        return iter(list(self.rows.values()))

    def key_of(self, row):
        return tuple(getattr(row, column) for column in self.key)

    def named(self, *key):
        return self.rows.get(tuple(map(fold, key)))

    def exact(self, *key):
        row = self.named(*key)
        return row if row and self.key_of(row) == key else None

    def where(self, **values):
        if None in values.values():
            return []
        get_values = attrgetter(*values)
        expected = get_values(Row(**values))
        return [row for row in self.rows.values() if get_values(row) == expected]

    def add(self, **values):
        key = tuple(fold(values[column]) for column in self.key)
        assert key not in self.rows
        self.rows[key] = Row(**values)

    def remove(self, *rows):
        for row in rows:
            del self.rows[tuple(map(fold, self.key_of(row)))]


class ReferenceModel:
    """In-memory database. Each operation takes a batch of calls and returns those it applied."""

    def __init__(self, data_dir: str):
        for name in STORED_TABLES:
            setattr(self, name, Table(name, read_rows(data_dir, name)))
        self.delayed = set()

    def rows(self, table: str) -> list[dict]:
        return [dict(vars(row)) for row in getattr(self, table)]

    def apply(self, calls: list[Row], operations: list[str]) -> dict[int, str]:
        """Run `operations` in order, each on its batch of calls, and return each call's status."""
        statuses = {}
        for operation in operations:
            batch = [call for call in calls if call.operation == operation]
            statuses |= {call.request_seq: "rejected" for call in batch}
            for call in getattr(self, operation)(batch):
                delayed = (
                    operation == "flight_takeoff" and call.request_seq in self.delayed
                )
                statuses[call.request_seq] = "delayed" if delayed else "applied"
        return statuses

    def apply_one_by_one(
        self, calls: list[Row], operations: list[str]
    ) -> dict[int, str]:
        statuses = {}
        for call in calls:
            if call.operation in operations:
                statuses |= self.apply([call], [call.operation])
        return statuses

    def path(self, route_id) -> dict[int, Row]:
        rows = sorted(
            self.route_paths.where(route_id=route_id),
            key=lambda r: text_order(r.leg_id),
        )
        legs = {}
        for row in rows:
            if leg := self.legs.exact(row.leg_id):
                legs.setdefault(row.sequence, leg)
        return legs

    def route_named(self, name):
        matching_ids = {
            row.route_id for row in self.route_paths if fold(row.route_id) == fold(name)
        }
        return min(filter(self.path, matching_ids), default=None)

    def crew(self, airplane):
        return self.pilots.where(
            flying_airline=airplane.airline_id, flying_tail=airplane.tail_num
        )

    def flights_of(self, airline_id, tail_num):
        return self.flights.where(support_airline=airline_id, support_tail=tail_num)

    def locate(self, flight) -> Row | None:
        airplane = flight and self.airplanes.exact(
            flight.support_airline, flight.support_tail
        )
        min_progress = flight and {"in_flight": 1, "on_ground": 0}.get(
            fold(flight.airplane_status)
        )
        if (
            not airplane
            or None in (min_progress, flight.progress)
            or flight.progress < min_progress
        ):
            return None
        path = self.path(flight.route_id)
        leg = path.get(max(flight.progress, 1))
        if not leg:
            return None
        grounded = min_progress == 0
        stop = (
            (leg.departure if flight.progress == 0 else leg.arrival)
            if grounded
            else None
        )
        airport = self.airports.exact(stop)
        remaining = [
            leg for sequence, leg in path.items() if sequence > flight.progress
        ]
        return Row(
            flight=flight,
            airplane=airplane,
            leg=leg,
            next_leg=path.get(flight.progress + 1),
            remaining=remaining,
            grounded=grounded,
            ended=grounded and not remaining,
            at_rest=grounded and (flight.progress == 0 or not remaining),
            stop=stop,
            gate=airport and airport.location_id,
            cabin=airplane.location_id,
        )

    def located_calls(self, calls, condition):
        """Return the calls whose flight has a position meeting `condition`, attached as `at`."""
        positions = [self.locate(self.flights.named(call.flight_id)) for call in calls]
        enriched = [
            Row(**vars(call) | {"at": pos}) for call, pos in zip(calls, positions)
        ]
        return [call for call in enriched if call.at and condition(call.at)]

    def first_per_flight(self, calls, condition):
        return drop_conflicting_calls(
            self.located_calls(calls, condition), lambda c: fold(c.flight_id)
        )

    def owned_locations(self) -> dict[str, str]:
        location_ids = {
            row.location_id for row in [*self.airports, *self.airplanes]
        } - {None}
        return {
            fold(location_id): location_id
            for location_id in sorted(location_ids, reverse=True)
        }

    def delete_flight(self, flight):
        self.tickets.remove(*self.tickets.where(carrier=flight.flight_id))
        self.flights.remove(flight)

    def delete_person(self, person):
        self.tickets.remove(*self.tickets.where(customer=person.person_id))
        self.persons.remove(person)

    def add_airplane(self, calls):
        locations = self.owned_locations()

        def is_valid(c):
            engines = {"jet": c.jet_engines, "prop": c.propellers}.get(
                fold(c.plane_type)
            )
            return (
                self.airlines.named(c.airline_id)
                and is_valid_text(c.tail_num, 50)
                and is_valid_text(c.location_id, 50, False)
                and is_valid_text(c.plane_type, 100, False)
                and not self.airplanes.named(c.airline_id, c.tail_num)
                and min(c.seat_capacity or 0, c.speed or 0) > 0
                and (engines is None or engines > 0)
                and fold(c.location_id) not in locations
            )

        accepted = drop_conflicting_calls(
            filter(is_valid, calls),
            lambda c: (fold(c.airline_id), fold(c.tail_num)),
            lambda c: fold(c.location_id),
        )
        for c in accepted:
            row = {
                name: getattr(c, name) for name in OPERATION_ARGUMENTS["add_airplane"]
            }
            self.airplanes.add(
                **row | {"airline_id": self.airlines.named(c.airline_id).airline_id}
            )
        return accepted

    def add_airport(self, calls):
        locations = self.owned_locations()
        valid = [
            c
            for c in calls
            if is_valid_text(c.airport_id, 3)
            and is_valid_text(c.city, 100)
            and is_valid_text(c.state, 2)
            if is_valid_text(c.airport_name, 200, False)
            and is_valid_text(c.location_id, 50, False)
            if not self.airports.named(c.airport_id)
            and fold(c.location_id) not in locations
        ]
        accepted = drop_conflicting_calls(
            valid, lambda c: fold(c.airport_id), lambda c: fold(c.location_id)
        )
        for c in accepted:
            row = {
                name: getattr(c, name) for name in OPERATION_ARGUMENTS["add_airport"]
            }
            self.airports.add(**row)
        return accepted

    def add_person(self, calls):
        locations = self.owned_locations()
        tax_ids = {fold(pilot.tax_id) for pilot in self.pilots}

        def is_pilot(c):
            return None not in (c.tax_id, c.experience)

        def is_valid_pilot(c):
            return (
                is_valid_text(c.tax_id, 50)
                and fold(c.tax_id) not in tax_ids
                and not self.pilots.named(c.person_id)
                and (
                    None in (c.airline_id, c.tail_num)
                    or self.airplanes.named(c.airline_id, c.tail_num)
                )
            )

        valid = [
            c
            for c in calls
            if is_valid_text(c.person_id, 50)
            and is_valid_text(c.first_name, 100)
            and is_valid_text(c.last_name, 100, False)
            if not self.persons.named(c.person_id) and fold(c.location_id) in locations
            if not is_pilot(c) or is_valid_pilot(c)
        ]
        accepted = drop_conflicting_calls(
            valid,
            lambda c: fold(c.person_id),
            lambda c: fold(c.tax_id) if is_pilot(c) else None,
        )
        for c in accepted:
            self.persons.add(
                person_id=c.person_id,
                first_name=c.first_name,
                last_name=c.last_name,
                location_id=locations[fold(c.location_id)],
                is_passenger=c.miles is not None,
                miles=c.miles,
            )
            if is_pilot(c):
                airplane = self.airplanes.named(c.airline_id, c.tail_num)
                self.pilots.add(
                    person_id=c.person_id,
                    tax_id=c.tax_id,
                    experience=c.experience,
                    flying_airline=airplane and airplane.airline_id,
                    flying_tail=airplane and airplane.tail_num,
                    licenses=[],
                )
        return accepted

    def grant_pilot_license(self, calls):
        granted = []
        for c in calls:
            pilot = self.pilots.named(c.person_id)
            licenses = (pilot and pilot.licenses) or []
            if (
                pilot
                and is_valid_text(c.license, 100)
                and fold(c.license) not in map(fold, licenses)
            ):
                pilot.licenses = [*licenses, c.license]
                granted.append(c)
        return granted

    def add_update_leg(self, calls):
        pairs = {(leg.departure, leg.arrival) for leg in self.legs}
        used_ids = set()
        valid = []
        for c in calls:
            endpoints = self.airports.named(c.departure), self.airports.named(c.arrival)
            is_new_id = is_valid_text(c.leg_id, 50) and not self.legs.named(c.leg_id)
            if (c.distance or 0) > 0 and all(endpoints):
                pair = tuple(airport.airport_id for airport in endpoints)
                if pair in pairs or (is_new_id and fold(c.leg_id) not in used_ids):
                    valid.append((c, pair))
            used_ids.add(fold(c.leg_id))
        for c, pair in valid:
            if pair not in pairs:
                pairs.add(pair)
                self.legs.add(
                    leg_id=c.leg_id, distance=None, departure=pair[0], arrival=pair[1]
                )
        latest_distances = {frozenset(pair): c.distance for c, pair in valid}
        for leg in self.legs:
            leg.distance = latest_distances.get(
                frozenset((leg.departure, leg.arrival)), leg.distance
            )
        return [c for c, _ in valid]

    def start_route(self, calls):
        existing_ids = {
            fold(row.route_id) for row in [*self.route_paths, *self.flights]
        }
        valid = [
            c
            for c in calls
            if is_valid_text(c.route_id, 50)
            and fold(c.route_id) not in existing_ids
            and self.legs.named(c.leg_id)
        ]
        accepted = drop_conflicting_calls(valid, lambda c: fold(c.route_id))
        for c in accepted:
            leg = self.legs.named(c.leg_id)
            self.route_paths.add(route_id=c.route_id, leg_id=leg.leg_id, sequence=1)
        return accepted

    def extend_route(self, calls):
        failed_routes, extended = set(), []
        for c in calls:
            route, leg = self.route_named(c.route_id), self.legs.named(c.leg_id)
            if route is None or not leg or route in failed_routes:
                continue
            path = self.path(route)
            if leg.departure != path[max(path)].arrival:
                failed_routes.add(route)
                continue
            max_sequence = max(
                row.sequence for row in self.route_paths.where(route_id=route)
            )
            self.route_paths.add(
                route_id=route, leg_id=leg.leg_id, sequence=max_sequence + 1
            )
            extended.append(c)
        return extended

    def offer_flight(self, calls):
        offered = []
        for c in calls:
            route = self.route_named(c.route_id)
            if (
                not is_valid_text(c.flight_id, 50)
                or self.flights.named(c.flight_id)
                or route is None
            ):
                continue
            state = dict.fromkeys(
                [
                    "support_airline",
                    "support_tail",
                    "progress",
                    "airplane_status",
                    "next_time",
                ]
            )
            if (c.airline_id, c.tail_num) != (None, None):
                airplane = self.airplanes.named(c.airline_id, c.tail_num)
                min_progress = {"in_flight": 1, "on_ground": 0}.get(
                    fold(c.airplane_status)
                )
                time_match = fullmatch(
                    "([0-9]{1,3}):([0-5][0-9]):([0-5][0-9])", c.next_time or ""
                )
                if None in (airplane, min_progress, time_match, c.progress):
                    continue
                if not min_progress <= c.progress <= max(self.path(route)):
                    continue
                seconds = (
                    3600 * int(time_match[1])
                    + 60 * int(time_match[2])
                    + int(time_match[3])
                )
                values = (
                    *self.airplanes.key_of(airplane),
                    c.progress,
                    c.airplane_status,
                    seconds,
                )
                state = dict(zip(state, values))
            self.flights.add(flight_id=c.flight_id, route_id=route, **state)
            offered.append(c)
        return offered

    def purchase_ticket_and_seat(self, calls):
        def get_sold_seats(flight):
            tickets = self.tickets.where(carrier=flight.flight_id)
            return {fold(seat) for ticket in tickets for seat in ticket.seats or []}

        valid = [
            c
            for c in calls
            if is_valid_text(c.ticket_id, 50) and not self.tickets.named(c.ticket_id)
            if is_valid_text(c.seat_number, 50)
            if self.persons.named(c.person_id) and self.airports.named(c.airport_id)
            if (flight := self.flights.named(c.flight_id))
            if fold(c.seat_number) not in get_sold_seats(flight)
        ]
        accepted = drop_conflicting_calls(
            valid,
            lambda c: fold(c.ticket_id),
            lambda c: (fold(c.flight_id), fold(c.seat_number)),
        )
        for c in accepted:
            self.tickets.add(
                ticket_id=c.ticket_id,
                cost=c.cost,
                carrier=self.flights.named(c.flight_id).flight_id,
                customer=self.persons.named(c.person_id).person_id,
                deplane_at=self.airports.named(c.airport_id).airport_id,
                seats=[c.seat_number],
            )
        return accepted

    def flight_landing(self, calls):
        accepted = self.first_per_flight(calls, lambda pos: not pos.grounded)
        for pos in (c.at for c in accepted):
            pos.flight.airplane_status = "on_ground"
            pos.flight.next_time = add_nullable(pos.flight.next_time, 3600)
            for pilot in self.crew(pos.airplane):
                pilot.experience = add_nullable(pilot.experience, 1)
            for person in self.persons.where(location_id=pos.cabin, is_passenger=True):
                person.miles = add_nullable(person.miles, pos.leg.distance)
        return accepted

    def flight_takeoff(self, calls):
        accepted = []
        for c in self.first_per_flight(calls, lambda pos: pos.grounded):
            flight, airplane = c.at.flight, c.at.airplane
            if len(self.crew(airplane)) < {"jet": 2, "prop": 1}.get(
                fold(airplane.plane_type), 0
            ):
                flight.next_time = add_nullable(flight.next_time, 1800)
                self.delayed.add(c.request_seq)
            elif c.at.next_leg:
                duration = compute_flight_duration(
                    c.at.next_leg.distance, airplane.speed
                )
                flight.next_time = add_nullable(flight.next_time, duration)
                flight.progress, flight.airplane_status = (
                    flight.progress + 1,
                    "in_flight",
                )
            else:
                continue
            accepted.append(c)
        return accepted

    def move_ticket_holders(self, calls, get_transfer):
        accepted = self.first_per_flight(
            calls, lambda pos: None not in (pos.gate, pos.cabin)
        )
        new_locations = {}
        for c in accepted:
            source, target, destinations = get_transfer(c.at)
            for ticket in self.tickets.where(carrier=c.at.flight.flight_id):
                person = self.persons.exact(ticket.customer)
                if (
                    person
                    and person.location_id == source
                    and ticket.deplane_at in destinations
                ):
                    new_locations.setdefault(person.person_id, target)
        for person_id, target in new_locations.items():
            self.persons.exact(person_id).location_id = target
        return accepted

    def passengers_board(self, calls):
        return self.move_ticket_holders(
            calls,
            lambda pos: (pos.gate, pos.cabin, [leg.arrival for leg in pos.remaining]),
        )

    def passengers_disembark(self, calls):
        return self.move_ticket_holders(
            calls, lambda pos: (pos.cabin, pos.gate, [pos.stop])
        )

    def assign_pilot(self, calls):
        assigned = []
        for c in self.located_calls(
            calls, lambda pos: None not in (pos.gate, pos.cabin)
        ):
            person = self.persons.named(c.person_id)
            airplane = c.at.airplane
            pilot = person and self.pilots.exact(person.person_id)
            if not pilot or None not in (pilot.flying_airline, pilot.flying_tail):
                continue
            licenses = {fold(license_type) for license_type in pilot.licenses or []} - {
                None
            }
            if (
                person.location_id == c.at.gate
                and fold(airplane.plane_type) in licenses
            ):
                pilot.flying_airline, pilot.flying_tail = (
                    airplane.airline_id,
                    airplane.tail_num,
                )
                person.location_id = c.at.cabin
                assigned.append(c)
        return assigned

    def recycle_crew(self, calls):
        def can_release_crew(pos):
            aboard = self.persons.where(location_id=pos.cabin, is_passenger=True)
            non_crew = {p.person_id for p in aboard} - {
                p.person_id for p in self.crew(pos.airplane)
            }
            return pos.ended and None not in (pos.gate, pos.cabin) and not non_crew

        accepted = drop_conflicting_calls(
            self.located_calls(calls, can_release_crew), lambda c: id(c.at.airplane)
        )
        for c in accepted:
            for pilot in self.crew(c.at.airplane):
                pilot.flying_airline = pilot.flying_tail = None
                if person := self.persons.exact(pilot.person_id):
                    person.location_id = c.at.gate
        return accepted

    def retire_flight(self, calls):
        accepted = self.first_per_flight(calls, lambda pos: pos.at_rest)
        for c in accepted:
            self.delete_flight(c.at.flight)
        return accepted

    def remove_passenger_role(self, calls):
        removed = []
        for c in calls:
            person = self.persons.named(c.person_id)
            if not person or not person.is_passenger:
                continue
            airplanes = self.airplanes.where(location_id=person.location_id)
            flights = [
                f for a in airplanes for f in self.flights_of(a.airline_id, a.tail_num)
            ]
            flights.sort(key=lambda flight: text_order(flight.flight_id))
            positions = [pos for pos in map(self.locate, flights) if pos]
            if not all(pos.grounded for pos in positions):
                continue
            if pilot := self.pilots.exact(person.person_id):
                gates = [
                    pos.gate
                    for pos in positions
                    if pilot not in self.crew(pos.airplane)
                ]
                location_id = gates[0] if gates else person.location_id
                if location_id is None:
                    continue
                person.location_id, person.is_passenger, person.miles = (
                    location_id,
                    False,
                    None,
                )
            else:
                self.delete_person(person)
            removed.append(c)
        return removed

    def remove_pilot_role(self, calls):
        removed = []
        for c in calls:
            person = self.persons.named(c.person_id)
            pilot = person and self.pilots.exact(person.person_id)
            if not pilot:
                continue
            positions = map(
                self.locate, self.flights_of(pilot.flying_airline, pilot.flying_tail)
            )
            if all(pos and pos.at_rest for pos in positions):
                self.pilots.remove(pilot)
                if not person.is_passenger:
                    self.delete_person(person)
                removed.append(c)
        return removed

    def flight_action(self, calls):
        def get_next_action(pos):
            return "finish" if pos.ended else "depart" if pos.grounded else "land"

        valid = [
            c
            for c in self.located_calls(calls, bool)
            if fold(c.action) == get_next_action(c.at)
        ]
        accepted = drop_conflicting_calls(valid, lambda c: fold(c.flight_id))
        for action, steps in {
            "land": (self.flight_landing, self.passengers_disembark),
            "depart": (self.passengers_board, self.flight_takeoff),
            "finish": (self.recycle_crew, self.retire_flight),
        }.items():
            for step in steps:
                step([c for c in accepted if fold(c.action) == action])
        return accepted

    def take_events_before(self, until):
        """Repeatedly apply the next action of the earliest flight scheduled before `until`."""
        queue = []

        def enqueue(flight):
            pos = self.locate(flight)
            if pos and flight.next_time is not None and flight.next_time < until:
                heappush(
                    queue,
                    (flight.next_time, pos.grounded, *text_order(flight.flight_id)),
                )

        for flight in self.flights:
            enqueue(flight)
        while queue:
            call = {"request_seq": 0, "flight_id": heappop(queue)[-1]}
            before = dict(vars(self.flights.exact(call["flight_id"])))
            self.flight_action(
                [Row(**call, action=action) for action in ("land", "depart", "finish")]
            )
            flight = self.flights.exact(call["flight_id"])
            if flight and vars(flight) != before:
                enqueue(flight)

    def delete_airplane(self, calls):
        deleted = []
        for c in calls:
            airplane = self.airplanes.named(c.airline_id, c.tail_num)
            if airplane and not self.crew(airplane):
                for flight in self.flights_of(airplane.airline_id, airplane.tail_num):
                    self.delete_flight(flight)
                self.airplanes.remove(airplane)
                deleted.append(c)
        return deleted

    def rename(self, calls, table, max_length, is_in_use, get_children, foreign_key):
        def old_key(c):
            return tuple(fold(getattr(c, name)) for name in table.key)

        def new_key(c):
            return (*old_key(c)[:-1], fold(c.new_id))

        valid = [
            c
            for c in calls
            if (row := table.named(*old_key(c))) and not is_in_use(row)
            if is_valid_text(c.new_id, max_length) and not table.named(*new_key(c))
        ]
        accepted = drop_conflicting_calls(valid, old_key, new_key)
        for c in accepted:
            row = table.named(*old_key(c))
            for child in get_children(row):
                setattr(child, foreign_key, c.new_id)
            table.remove(row)
            table.add(**vars(row) | {table.key[-1]: c.new_id})
        return accepted

    def rename_flight(self, calls):
        def get_tickets(flight):
            return self.tickets.where(carrier=flight.flight_id)

        return self.rename(
            calls, self.flights, 50, lambda _: False, get_tickets, "carrier"
        )

    def rename_airplane(self, calls):
        def get_flights(airplane):
            return self.flights_of(airplane.airline_id, airplane.tail_num)

        return self.rename(
            calls, self.airplanes, 50, self.crew, get_flights, "support_tail"
        )

    def rename_airport(self, calls):
        def get_tickets(airport):
            return self.tickets.where(deplane_at=airport.airport_id)

        served_ids = {
            endpoint for leg in self.legs for endpoint in (leg.departure, leg.arrival)
        }
        return self.rename(
            calls,
            self.airports,
            3,
            lambda a: a.airport_id in served_ids,
            get_tickets,
            "deplane_at",
        )
