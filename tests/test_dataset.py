"""Tests for the dataset and its export, using a small case with hand-computed results."""

from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pytest
from quarterwatt.period import Period
from quarterwatt.plans import fleet, queries
from tests.builders import (
    at,
    make_log_rows,
    make_preference_line,
    make_telemetry,
    write_tables,
)
from tests.comparison import to_arrow_table, collect_sorted_rows

REMOVED_AT = datetime(2025, 1, 1)
# A one-day lookback from this timestamp starts at 10:00 on the day of the events.
REFERENCE_DATE = at("10:00", day=2)


def make_heartbeats(charger_id: int, start: datetime, end: datetime) -> list[tuple]:
    return [
        (charger_id, start + timedelta(seconds=s))
        for s in range(0, (end - start).seconds + 1, 30)
    ]


TABLES = {
    "charger": [
        (1, "SN1", 10, "DK1", 131, 60.0, None),
        (2, "SN2", 20, "DK2", 791, 75.0, None),
        (3, "SN3", 10, "DK1", 131, 60.0, REMOVED_AT),
        (-1, "SN0", 10, "DK1", 131, 60.0, None),
    ],
    "vehicle": [(100, 10, None), (200, 20, None), (300, 20, REMOVED_AT)],
    "vehicle_event": [
        (1, at("09:59:59"), 100, True, True, False, 39, 58.0),
        (2, at("10:01"), 100, True, False, False, 40, 58.0),
        (3, at("10:09"), 100, True, True, False, 42, 58.0),
        (4, at("10:46"), 100, True, True, False, 55, 58.0),
        (5, at("10:50"), 100, True, True, False, None, 58.0),
        (6, at("11:05"), 100, True, False, True, 90, 58.0),
        (7, at("10:20"), 200, False, False, False, 70, None),
        (8, at("10:35"), 200, True, False, False, 69, 74.0),
        (9, at("10:10"), 300, True, True, False, 10, 40.0),
    ],
    "evse_status": [
        (1, at("10:16"), 1, 1, "Preparing"),
        (2, at("10:29"), 1, 1, "Charging"),
        (3, at("10:47"), 1, 1, "SuspendedEV"),
        (4, at("10:20"), 2, None, "Available"),
    ],
    "heartbeat": make_heartbeats(1, at("10:00"), at("10:20"))
    + make_heartbeats(1, at("10:21"), at("10:55")),
    "service_log": make_log_rows(
        "service.log.gz",
        make_preference_line("28.02.2025 22:00:00", "SN1", "6:00", 80),
        make_preference_line("01.03.2025 10:44:59", "SN1", "07:30", 90),
        make_preference_line("01.03.2025 10:31:00", "SN2", "5:45", 100),
    ),
}


def read_csv_parts(directory: Path) -> list[str]:
    return [part.read_text() for part in sorted(directory.glob("part-*.csv"))]


def test_chargers_and_vehicles_join_many_to_many_on_account(spark):
    accounts = {1: 10, 2: 10, 3: 20, 4: 30, 5: None}
    chargers = [
        (charger_id, None, account, None, None, None, None)
        for charger_id, account in accounts.items()
    ]
    data = make_telemetry(
        spark,
        charger=chargers,
        vehicle=[(7, 10, None), (8, 10, None), (9, 30, REMOVED_AT), (6, None, None)],
    )
    pairs = collect_sorted_rows(
        fleet.get_chargers_with_vehicles(data), *fleet.PAIR_KEYS
    )
    assert pairs == [(1, 7), (1, 8), (2, 7), (2, 8), (3, None), (5, None)]


def test_period_has_inclusive_bounds_and_converts_time_zones(spark):
    times = [at("09:59:59.999999"), at("10:00"), at("11:00"), at("11:00:00.000001")]
    period = Period(
        at("10:00"), at("13:00").replace(tzinfo=timezone(timedelta(hours=2)))
    )
    data = make_telemetry(
        spark, heartbeat=[(1, time) for time in [*times, None]]
    ).within(period)
    assert collect_sorted_rows(data.heartbeat) == [(1, time) for time in times[1:3]]


def test_period_defaults_to_full_history_until_now():
    period = Period.looking_back()
    assert period.start is None
    assert abs(period.end - datetime.now(UTC)) < timedelta(minutes=1)


@pytest.mark.parametrize(
    ("query", "time"),
    [
        (queries.extract_vehicle_telemetry, "event_at"),
        (queries.extract_status_events, "event_at"),
    ],
)
def test_extracts_are_sorted_by_event_time(spark, odd_dir, query, time):
    times = to_arrow_table(query(spark, odd_dir))[time].to_pylist()
    assert times == sorted(times)


@pytest.mark.parametrize(
    "period", [Period(at("10:00"), at("11:00")), Period(end=at("11:00")), Period()]
)
def test_period_round_trips_through_string(period):
    assert Period.parse(str(period)) == period


def test_connects_and_disconnects_alternate(spark, tmp_path):
    transitions_df = queries.heartbeat_transitions(
        spark, write_tables(tmp_path, **TABLES)
    )
    assert collect_sorted_rows(transitions_df, "event_at", "is_charger_connected") == [
        (at("10:00"), True),
        (at("10:20:30"), False),
        (at("10:21"), True),
        (at("10:55:30"), False),
    ]
