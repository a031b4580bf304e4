"""Edge-case data for a small fleet: nulls, ties, duplicates, boundary timestamps and a hot key with a third of the rows.

All values, including the malformed log lines, are synthetic.
"""

import math
from datetime import datetime, timedelta
from itertools import count, product
from random import Random

from tests.builders import make_preference_line

# Events cluster around these midnights, which include the bounds of the default reporting periods.
MIDNIGHTS = [
    datetime(2025, 11, 30),
    datetime(2025, 12, 1),
    datetime(2025, 12, 15),
    datetime(2025, 12, 16),
]
REMOVED_AT = datetime(2025, 12, 5)

CHARGERS = [
    (1, "AA1", 10, "DK1", 100, 60.0, None),
    (2, "AA2", 10, "DK2", 100, None, None),
    (3, "AA1", 20, "DK1", 100, 0.0, None),
    (4, "aa2-7 ", 30, None, None, math.nan, None),
    (5, None, 40, "dk1", 100, 77000.0, None),
    (6, "ØR6", 50, "", 200, math.inf, None),
    (7, "ØR6", 20, "DK2", 200, 50.0, REMOVED_AT),
    (8, "", None, "DK1", 200, 50.0, None),
    (9, "X", 60, "DK1", 200, -5.0, None),
    (11, "", 70, "DK1", 200, 50.0, None),
    (12, "OLD", 70, "DK1", 200, 50.0, REMOVED_AT),
    (-1, "AA1", 30, "DK1", 100, 60.0, None),
]
VEHICLES = [
    (1, 10, None),
    (2, 10, None),
    (3, 20, None),
    (4, 30, None),
    (5, 40, None),
    (-1, 50, None),
    (7, 60, REMOVED_AT),
    (8, None, None),
    (2**40, 20, None),
]
STATUSES = ["Available", "Charging", "Faulted"] * 4 + [
    "Unavailable",
    "Unavailable",
    "Available ",
    "",
    "ø",
    None,
]
LOG_FILE_NAMES = [
    "a.log.gz",
    "b c+d%20.gz",
    "_hidden.gz",
    "Z.gz",
    "held/a.log.gz",
    "plain.log",
    "upper.GZ",
]


def make_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)

    def pick(*choices):
        return rng.choice(choices)

    def random_device_id() -> int | None:
        return 1 if rng.random() < 1 / 3 else pick(2, 3, 4, 5, 6, 7, 8, 99, -1, None)

    def random_timestamp() -> datetime:
        block_start = rng.choice(MIDNIGHTS) + timedelta(minutes=15 * rng.randint(-5, 5))
        return block_start + timedelta(
            microseconds=pick(0, 0, -1, 450_000_000, rng.randrange(900_000_000))
        )

    def random_nullable_timestamp() -> datetime | None:
        return None if rng.random() < 0.03 else random_timestamp()

    def random_flag() -> bool | None:
        return pick(True, True, False, None)

    def random_log_line() -> str:
        logged_at = random_timestamp().strftime(
            pick(
                *["%d.%m.%Y %H:%M:%S"] * 8,
                "%-d.%-m.%Y  %-H:%-M:%-S",
                "31.11.%Y %H:%M:%S",
            )
        )
        serial = pick("AA1", "AA1", "AA1", "AA2", "aa2-7", "ØR6", "X", "OLD", "NEW")
        text = make_preference_line(
            logged_at,
            serial,
            pick("0:10", "00:10", "23:45", "25:99", "x"),
            pick(80, 80, 1000, 800),
        )
        return pick(
            *[text] * 10,
            f" {text}",
            text.lower(),
            "",
            f"{text} was (string) 4:10 int32=55",
        )

    def random_sequence_numbers(row_count: int) -> list[int]:
        return rng.sample(range(-row_count, 3 * row_count), row_count)

    capacities = (58.0, 58.0, 74.5, 0.0, math.nan, math.inf, None)
    vehicle_event = [
        (
            seq,
            random_nullable_timestamp(),
            random_device_id(),
            random_flag(),
            random_flag(),
            random_flag(),
            pick(None, 0, *range(0, 101, 9)),
            pick(*capacities),
        )
        for seq in random_sequence_numbers(500)
    ]
    evse_status = [
        (
            seq,
            random_nullable_timestamp(),
            random_device_id(),
            pick(1, 1, 1, 1, 2, 0, None),
            pick(*STATUSES),
        )
        for seq in random_sequence_numbers(500)
    ]
    # One connector's status stays null for a long period while the charger's other connectors have a status.
    evse_status += [
        (2000, MIDNIGHTS[0] - timedelta(hours=3), 2, -1, None),
        (2001, random_timestamp(), 2, -1, "Reserved"),
    ]

    heartbeat = [(1, None), (None, None)]
    for _ in range(90):
        charger_id = random_device_id()
        heartbeat_at = random_timestamp() - timedelta(seconds=30)
        for _ in range(pick(1, 2, 20, 70)):
            heartbeat.append((charger_id, heartbeat_at))
            heartbeat_at += timedelta(
                microseconds=pick(
                    0, 10_000_000, *[30_000_000] * 12, 30_000_001, 200_000_000
                )
            )

    return {
        "charger": CHARGERS,
        "vehicle": VEHICLES,
        "vehicle_event": vehicle_event,
        "evse_status": evse_status,
        "heartbeat": rng.sample(heartbeat, len(heartbeat)),
        "service_log": [
            (file_name, line_number, random_log_line())
            for file_name in LOG_FILE_NAMES
            for line_number in range(1, 50)
        ],
    }


def make_weekly_batches(seed: int, week_count: int) -> list[dict[str, list[tuple]]]:
    """Generate weekly batches of sparse events that require forward-filling across weeks. One batch arrives weeks late."""
    rng, sequence_numbers = Random(seed), count()

    def make_batch(week: int) -> dict[str, list[tuple]]:
        week_start = datetime(2025, 9, 1) + timedelta(weeks=week)

        def random_timestamp() -> datetime:
            return week_start + timedelta(
                days=rng.randrange(7), minutes=rng.randrange(40)
            )

        def pick_or_null(*values):
            return rng.choice([*values, None, None])

        rows = {
            "vehicle_event": [],
            "evse_status": [],
            "heartbeat": [],
            "service_log": [],
        }
        for vehicle_id in rng.sample([1, 2, 3, 4, 5], 3) * 5:
            readings = (
                pick_or_null(True, False),
                pick_or_null(True),
                pick_or_null(False),
                pick_or_null(10, 50),
                pick_or_null(58.0 + week),
            )
            rows["vehicle_event"].append(
                (next(sequence_numbers), random_timestamp(), vehicle_id, *readings)
            )
        for connector_key in rng.sample(list(product([1, 2, 3, 4, 5], [1, 2])), 3) * 3:
            rows["evse_status"].append(
                (
                    next(sequence_numbers),
                    random_timestamp(),
                    *connector_key,
                    pick_or_null("Charging", "Faulted"),
                )
            )
        for serial in rng.sample(["AA1", "AA2", "NEW"], 1) * 2:
            line = make_preference_line(
                f"{random_timestamp():%d.%m.%Y %H:%M:%S}",
                serial,
                "6:00",
                rng.randrange(100),
            )
            rows["service_log"].append(("a.gz", next(sequence_numbers), line))
        # Both chargers connect on Sunday night (one twice within a block) and stay online into the next week.
        for charger_id, offline_ticks in [(1, range(0)), (2, range(-50, -45))]:
            heartbeat_ticks = [
                *range(60),
                *(7 * 2880 + n for n in range(-55, 0) if n not in offline_ticks),
            ]
            rows["heartbeat"] += [
                (charger_id, week_start + timedelta(seconds=30 * n))
                for n in heartbeat_ticks
            ]
        return rows

    return [make_batch(week) for week in (*range(week_count - 1), 0, week_count - 1)]
