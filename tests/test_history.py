"""Tests that using weekly digests in place of historical rows leaves later blocks unchanged."""

from datetime import datetime, timedelta

import pytest
from quarterwatt.incremental.vehicle_series import VehicleSeriesStore
from quarterwatt.plans.sql import CHARGING_DATASET_FORWARD_ONLY, VEHICLE_SERIES
from quarterwatt.streaming.queries import stream_charging_dataset
from tests.builders import make_telemetry, write_tables
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql
from tests.odd_rows import CHARGERS, VEHICLES, make_weekly_batches


def september_timestamp(day: int, minutes: float = 0) -> datetime:
    return datetime(2025, 9, day) + timedelta(minutes=minutes)


# Each charger's third week depends on a row from an earlier week that is not the latest in its series.
LONG_LOOKBACK_TABLES = {
    "vehicle_event": [
        (
            100 * vehicle_id + day,
            september_timestamp(day),
            vehicle_id,
            True,
            True,
            True,
            50,
            58.0,
        )
        for vehicle_id in (3, 4, 5)
        for day in (1, 6, 17)
    ],
    "evse_status": [
        # This status is forward-filled only because the vehicle's series had already started.
        (1, september_timestamp(3), 3, 1, "Faulted"),
        # This connector's only non-null status falls between rows with a null status.
        *(
            (10 + day, september_timestamp(day), 4, 1, "Charging" if day == 3 else None)
            for day in (2, 3, 4, 16)
        ),
    ],
    # A brief outage on Sunday night causes a tie in its block, whose value then applies until heartbeats stop on Monday.
    "heartbeat": [
        (5, september_timestamp(15, i / 2)) for i in range(-120, 120) if i != -50
    ],
}


def test_streaming_dataset_stays_correct_when_rows_arrive_weeks_late(spark, tmp_path):
    input_dir = write_tables(tmp_path / "inbox", charger=CHARGERS, vehicle=VEHICLES)
    for batch in make_weekly_batches(seed=3, week_count=3):
        write_tables(tmp_path / "inbox", **batch)
        stored_df = stream_charging_dataset(spark, input_dir, str(tmp_path / "job"))
        assert_same_rows(stored_df, run_sql(CHARGING_DATASET_FORWARD_ONLY, input_dir))


def test_late_event_rebuilds_digest_and_next_batch_skips_old_partitions(
    spark, tmp_path
):
    def make_event(seq: int, day: int, battery_level: int | None) -> tuple:
        return (seq, datetime(2025, 9, day), 3, True, None, None, battery_level, None)

    events = [
        make_event(1, 2, 50),
        make_event(2, 16, None),
        make_event(3, 3, 70),
        make_event(4, 17, None),
    ]
    tables = {"charger": CHARGERS, "vehicle": VEHICLES, "vehicle_event": events}
    data = make_telemetry(spark, **tables)
    store = VehicleSeriesStore(spark, str(tmp_path / "store"), data)
    store.catch_up(data.vehicle_event.where("seq <= 3"), batch_count=3)

    # Corrupt the first week's aggregate files so the job fails if it reads them again.
    old_files = list(tmp_path.glob("store/tallies/block_date=2025-09-0*/part-*"))
    assert old_files
    for old_file in old_files:
        old_file.write_bytes(b"no longer Parquet")
    store.apply(data.vehicle_event)
    assert collect_sorted_rows(store.read(), "time_block", "battery_level_pct")[-1] == (
        datetime(2025, 9, 17),
        70,
    )
    assert_same_rows(
        store.read(),
        run_sql(VEHICLE_SERIES, write_tables(tmp_path / "tables", **tables)),
    )
