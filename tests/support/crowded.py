"""A small, dense synthetic airline dataset with frequent ties and conflicts between flights.

Flights share airplanes, airplanes share locations (including one airport location), and some legs
have a zero or negative duration.
"""

import random


def generate_dense_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    airport_ids = "ABCD"
    tail_nums = [f"k{n}" for n in range(30)]
    location_by_tail = {
        tail: rng.choice([*[f"on_{tail}"] * 9, "shared", "hall_A", None])
        for tail in tail_nums
    }
    route_paths = []
    for route in range(15):
        stops = rng.choices(airport_ids, k=rng.randint(2, 5))
        route_paths += [
            (f"r{route}", a + b, n + 1)
            for n, (a, b) in enumerate(zip(stops, stops[1:]))
        ]
    flight_states = [
        (0, "on_ground"),
        (0, "ON_GROUND"),
        (1, "in_flight"),
        (1, "on_ground"),
    ]
    flights = [
        (
            flight_id,
            f"r{rng.randrange(15)}",
            "Kite",
            rng.choice(tail_nums),
            *rng.choice(flight_states),
            next_time,
        )
        for n in range(90)
        for flight_id, next_time in [
            (f"{rng.choice('fF')}{n}", 1800 * rng.randint(-2, 25))
        ]
    ]
    airport_locations = [f"hall_{code}" for code in airport_ids]
    locations = airport_locations * 20 + [
        location for location in location_by_tail.values() if location
    ]
    return {
        "airports": [(code, None, code, "NX", f"hall_{code}") for code in airport_ids],
        "legs": [
            (a + b, 50 * rng.randint(-4, 5), a, b)
            for a in airport_ids
            for b in airport_ids
        ],
        "route_paths": [*route_paths, ("r0", "AB", 9)],
        "airplanes": [
            ("Kite", tail, 9, 100, location, rng.choice(["jet", "prop", "Prop", None]))
            for tail, location in location_by_tail.items()
        ],
        "flights": flights,
        "persons": [
            (
                f"p{n}",
                "Ida",
                None,
                rng.choice(locations),
                rng.random() < 0.7,
                rng.choice([0, 7, None]),
            )
            for n in range(90)
        ],
        "pilots": [
            (f"p{n}", f"x{n}", 0, "Kite", rng.choice(tail_nums)) for n in range(40, 100)
        ],
        "tickets": [
            (
                f"t{n}",
                1,
                rng.choice(flights)[0],
                f"p{rng.randrange(95)}",
                rng.choice(airport_ids),
            )
            for n in range(900)
        ],
    }
