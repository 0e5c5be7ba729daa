"""A small, consistent airline test database. All names and tax IDs are synthetic."""

SECONDS_PER_HOUR = 3600

TABLES = {
    "airlines": [("Kite", 10)],
    "airports": [
        ("ASH", "Zephyr Field", "Ashby", "NX", "hall_a"),
        ("ASK", "Alder Strip", "ASHBY", "nx", None),
        ("BRA", "Bray Field", "Bray", "NX", "hall_b"),
        ("COL", "Cole Field", "Ashby", "SX", "hall_c"),
    ],
    "legs": [
        ("ab", 800, "ASH", "BRA"),
        ("ba", 800, "BRA", "ASH"),
        ("bc", 600, "BRA", "COL"),
    ],
    "route_paths": [
        ("south", "ab", 1),
        ("south", "bc", 2),
        ("loop", "ab", 1),
        ("loop", "ba", 2),
        ("unused", "bc", 1),
    ],
    "airplanes": [
        ("Kite", "k1", 4, 200, "cabin_1", "jet"),
        ("Kite", "k2", 4, 350, "cabin_2", "jet"),
        ("Kite", "k3", 2, 300, "cabin_3", "prop"),
    ],
    "flights": [
        ("K_1", "south", "Kite", "k1", 0, "on_ground", 8 * SECONDS_PER_HOUR),
        ("K_2", "loop", "Kite", "k2", 1, "in_flight", 23 * SECONDS_PER_HOUR + 1800),
        ("K_3", "loop", "Kite", "k3", 2, "on_ground", 9 * SECONDS_PER_HOUR),
        ("K_4", "loop"),
    ],
    "persons": [
        ("p1", "Ida", None, "cabin_1", False),
        ("p2", "Jon", None, "cabin_1", False),
        ("p3", "Kim", None, "cabin_2", False),
        ("p4", "Lee", None, "cabin_3", True, 5),
        ("p8", "Max", None, "hall_a", True, 100),
        ("p29", "Noa", None, "hall_a", True, 0),
        ("p30", "Oli", None, "hall_a", True, None),
        ("p31", "Pat", None, "cabin_2", True, 40),
    ],
    "pilots": [
        ("p1", "x1", 10, "Kite", "k1", ["jet"]),
        ("p2", "x2", None, "Kite", "k1", ["jet"]),
        ("p3", "x3", 1, "Kite", "k2", ["jet"]),
        ("p4", "x4", 7, "Kite", "k3", ["prop"]),
        ("p29", "x29", 2, None, None, ["JET"]),
    ],
    "tickets": [
        ("t1", 300, "K_1", "p8", "BRA", ["1A"]),
        ("t2", 450, "K_1", "p29", "COL", ["1B", "1C"]),
        ("t3", None, "K_1", "p30", "ASH", []),
    ],
}


def with_unrelated_flights(count: int) -> dict[str, list]:
    """Return `TABLES` plus `count` unrelated flights, each with a route, airplane and passenger."""
    extra_rows = {
        "airports": [
            ("FAR", None, "Far", "WX", "hall_f"),
            ("OFF", None, "Off", "WX", "hall_o"),
        ],
        "legs": [("fo", 100, "FAR", "OFF")],
        "route_paths": [(f"r{n}", "fo", 1) for n in range(count)],
        "airplanes": [("Kite", f"n{n}", 4, 200, f"c{n}", "jet") for n in range(count)],
        "flights": [
            (f"F{n}", f"r{n}", "Kite", f"n{n}", 0, "on_ground", n) for n in range(count)
        ],
        "persons": [(f"q{n}", "Ray", None, "hall_f", True, n) for n in range(count)],
        "pilots": [(f"q{n}", f"y{n}", 0, None, None, []) for n in range(count)],
        "tickets": [
            (f"u{n}", 9, f"F{n}", f"q{n}", "OFF", ["1A"]) for n in range(count)
        ],
    }
    return {name: rows + extra_rows.get(name, []) for name, rows in TABLES.items()}
