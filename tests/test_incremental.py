from datetime import datetime
from pathlib import Path

from pyspark.sql.functions import col

from quarterwatt.incremental import sql
from quarterwatt.incremental.log_ingest import PreferenceArchive
from quarterwatt.incremental.stored_dataset import StoredDataset
from quarterwatt.incremental.vehicle_series import VehicleSeriesStore
from quarterwatt.plans.sql import CHARGING_DATASET, VEHICLE_SERIES, within
from quarterwatt.sources.telemetry import read_telemetry
from tests.builders import (
    at,
    make_log_rows,
    make_preference_line,
    make_telemetry,
    write_logs,
)
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql
from tests.stops import BEFORE_NOTING, parametrize_failure_stages, stopped


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def test_resumed_backfill_writes_only_missing_partitions(spark, odd_dir, tmp_path):
    data = read_telemetry(spark, odd_dir)
    with stopped(BEFORE_NOTING, occurrence=2):
        StoredDataset(spark, str(tmp_path)).backfill(data)
    complete_days = StoredDataset(spark, str(tmp_path)).complete_days
    assert len(complete_days) == 7 < len(list(tmp_path.glob("block_date=*")))
    first_day_mtimes = get_file_mtimes(tmp_path / f"block_date={complete_days[0]}")

    StoredDataset(spark, str(tmp_path)).backfill(data)
    assert (
        get_file_mtimes(tmp_path / f"block_date={complete_days[0]}") == first_day_mtimes
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path)).drop("block_date"),
        run_sql(CHARGING_DATASET, odd_dir),
    )

    mtimes_after_backfill = get_file_mtimes(tmp_path)
    StoredDataset(spark, str(tmp_path)).backfill(data)
    assert get_file_mtimes(tmp_path) == mtimes_after_backfill


def test_vehicle_series_is_correct_after_each_batch_despite_overlaps(
    spark, odd_dir, tmp_path
):
    data = read_telemetry(spark, odd_dir)
    store = VehicleSeriesStore(spark, str(tmp_path), data)
    for min_seq, max_seq in [
        (-500, -480),
        (-479, -440),
        (-479, -440),
        (-460, 1490),
        (1491, 1500),
    ]:
        store.apply(data.vehicle_event.where(col("seq").between(min_seq, max_seq)))
        expected_sql = f"WITH vehicle_event AS (FROM main.vehicle_event WHERE seq <= {max_seq}) FROM ({VEHICLE_SERIES})"
        assert_same_rows(store.read(), run_sql(expected_sql, odd_dir))


def test_recovers_from_failure_before_series_update_with_different_batch_boundaries(
    spark, odd_dir, tmp_path
):
    data = read_telemetry(spark, odd_dir)
    with stopped(BEFORE_NOTING, occurrence=4):
        VehicleSeriesStore(spark, str(tmp_path), data).catch_up(
            data.vehicle_event, batch_count=3
        )
    store = VehicleSeriesStore(spark, str(tmp_path), data)
    store.catch_up(data.vehicle_event, batch_count=1)
    assert_same_rows(store.read(), run_sql(VEHICLE_SERIES, odd_dir))


def test_catch_up_handles_full_int64_sequence_range_and_empty_batch(spark, tmp_path):
    events = [
        (-(2**63), at("12:00"), 1, *[None] * 5),
        (2**63 - 1, at("12:15"), 1, *[None] * 5),
    ]
    data = make_telemetry(
        spark,
        charger=[(1, "A", 1, "DK1", 1, 1.0, None)],
        vehicle=[(1, 1, None)],
        vehicle_event=events,
    )
    store = VehicleSeriesStore(spark, str(tmp_path), data)
    store.catch_up(data.vehicle_event, batch_count=3)
    assert store.applied_seq == 2**63 - 1
    assert collect_sorted_rows(store.read(), "time_block") == [
        (at("12:00"),),
        (at("12:15"),),
    ]


def test_new_event_does_not_rewrite_earlier_partitions(spark, tmp_path):
    def make_event(seq: int, day: int, battery_level: int | None) -> tuple:
        return (seq, at("12:00", day), 1, True, False, False, battery_level, None)

    events = [make_event(1, 1, 50), make_event(2, 2, None), make_event(3, 4, None)]
    data = make_telemetry(
        spark,
        charger=[(1, "A", 1, "DK1", 1, 1.0, None)],
        vehicle=[(1, 1, None)],
        vehicle_event=events,
    )
    store = VehicleSeriesStore(spark, str(tmp_path), data)
    store.apply(data.vehicle_event.where("seq <= 2"))
    first_day_mtimes = get_file_mtimes(tmp_path / "series" / "block_date=2025-03-01")
    store.apply(data.vehicle_event)
    assert (
        first_day_mtimes
        and get_file_mtimes(tmp_path / "series" / "block_date=2025-03-01")
        == first_day_mtimes
    )
    assert collect_sorted_rows(store.read(), "battery_level_pct") == [(50,)] * (
        3 * 96 + 1
    )


def test_late_event_affecting_one_day_rewrites_only_that_partition(spark, tmp_path):
    times = [
        (vehicle_id, at(time_of_day, day))
        for vehicle_id in (1, 2)
        for day in range(1, 22)
        for time_of_day in ("06:00", "18:00")
    ]
    events = [
        (seq, time, vehicle_id, True, False, False, 50, None)
        for seq, (vehicle_id, time) in enumerate(times)
    ]
    dimension_rows = {
        "charger": [(1, "A", 1, "DK1", 1, 1.0, None)],
        "vehicle": [(1, 1, None), (2, 1, None)],
    }
    data = make_telemetry(
        spark,
        **dimension_rows,
        vehicle_event=[*events, (999, at("17:00", 4), 1, *[None] * 3, 70, None)],
    )
    store = VehicleSeriesStore(spark, str(tmp_path), data)
    store.apply(data.vehicle_event.where("seq < 999"))
    mtimes_before = get_file_mtimes(tmp_path / "series")
    store.apply(data.vehicle_event)
    changed_dirs = {
        path.parent.name
        for path, _ in mtimes_before.items()
        ^ get_file_mtimes(tmp_path / "series").items()
    }
    assert changed_dirs == {"block_date=2025-03-04", "_journal"}
    assert store.read().where("battery_level_pct = 70").count() == 4


@parametrize_failure_stages
def test_resumed_purge_deletes_removed_devices_from_all_files(spark, tmp_path, stage):
    def make_fleet(removed_at: datetime | None, **event_tables: list[tuple]):
        chargers = [
            (1, "A", 1, "DK1", 1, 1.0, None),
            (2, "B", 1, "DK1", 1, 1.0, removed_at),
        ]
        return make_telemetry(
            spark,
            charger=chargers,
            vehicle=[(7, 1, None), (8, 1, removed_at)],
            **event_tables,
        )

    events = [
        (10 * vehicle_id + day, at("12:00", day), vehicle_id, *[None] * 5)
        for vehicle_id in (7, 8)
        for day in (1, 2)
    ]
    StoredDataset(spark, str(tmp_path)).backfill(make_fleet(None, vehicle_event=events))
    removal_time = at("09:00", 20)
    with stopped(stage):
        StoredDataset(spark, str(tmp_path)).purge(make_fleet(removal_time))
    assert collect_sorted_rows(
        StoredDataset(spark, str(tmp_path)).purge(make_fleet(removal_time))
    ) == [
        (1, 7, "kept", None, 97, 97),
        (1, 8, "vehicle_removed", removal_time, 97, 0),
        (2, 7, "charger_removed", removal_time, 97, 0),
        (2, 8, "both_removed", removal_time, 97, 0),
    ]
    on_disk_df = spark.read.parquet(*map(str, tmp_path.rglob("block_date=*/part-*")))
    assert set(collect_sorted_rows(on_disk_df, "charger_id", "vehicle_id")) == {(1, 7)}

    mtimes_after_purge = get_file_mtimes(tmp_path)
    assert collect_sorted_rows(
        StoredDataset(spark, str(tmp_path)).purge(make_fleet(removal_time))
    ) == [(1, 7, "kept", None, 97, 97)]
    assert get_file_mtimes(tmp_path) == mtimes_after_purge


@parametrize_failure_stages
def test_archives_are_ingested_exactly_once_despite_failure(spark, tmp_path, stage):
    line, padded_line = (
        make_preference_line("01.03.2025 07:00:00", "SN1", ready_time, 80)
        for ready_time in ("6:00", "06:00")
    )
    log_dir = tmp_path / "logs"
    store_dir = str(tmp_path / "store")
    assert PreferenceArchive(spark, store_dir).ingest(
        write_logs(log_dir, make_log_rows("m.gz", line, line))
    ) == ["m.gz"]

    # Corrupt the first archive so the job fails if it reads it again.
    (log_dir / "m.gz").write_bytes(b"no longer gzip")
    write_logs(
        log_dir,
        make_log_rows("_late.gz", line, padded_line)
        + make_log_rows("skipped.txt", line),
    )
    with stopped(stage):
        PreferenceArchive(spark, store_dir).ingest(str(log_dir))
    write_logs(log_dir, make_log_rows("z.gz", line))
    assert "z.gz" in PreferenceArchive(spark, store_dir).ingest(str(log_dir))
    assert PreferenceArchive(spark, store_dir).ingest(str(log_dir)) == []

    logged_at = datetime(2025, 3, 1, 7)
    assert collect_sorted_rows(PreferenceArchive(spark, store_dir).read()) == [
        (logged_at, "SN1", "06:00", 80, 1, 1, "_late.gz"),
        (logged_at, "SN1", "6:00", 80, 4, 3, "_late.gz"),
    ]
