"""Tests that compare reports with hand-computed values."""

from datetime import datetime

from pyspark.sql.functions import spark_partition_id

from quarterwatt.plans import fleet, queries
from quarterwatt.quality.completeness import count_fill_origins
from quarterwatt.reliability.queries import charger_state_asof
from quarterwatt.settings import MAX_BROADCAST_BYTES
from quarterwatt.utilisation.sessions import compute_idle_times
from tests.builders import (
    at,
    make_log_rows,
    make_preference_line,
    make_telemetry,
    write_tables,
)
from tests.comparison import collect_sorted_rows


def test_fill_report_covers_all_nullable_columns(spark):
    data = make_telemetry(
        spark,
        charger=[(1, "A", 1, "DK1", None, None, None)],
        vehicle=[(1, 1, None)],
        vehicle_event=[
            (1, at("12:00"), 1, True, *[None] * 4),
            (2, at("12:45"), 1, True, False, None, 50, None),
        ],
        evse_status=[(1, at("12:15"), 1, 1, "Charging")],
        service_log=make_log_rows(
            "a.gz", make_preference_line("01.03.2025 12:30:00", "A", "6:00", 80)
        ),
    )
    known_backfilled_missing = {
        (4, 0, 0): ["price_area", "is_plugged_in"],
        (3, 1, 0): ["connector_id", "status"],
        (2, 2, 0): ["ready_time", "target_soc_min", "target_soc_max"],
        (1, 3, 0): ["is_charging", "battery_level_pct"],
        (0, 0, 4): [
            "grid_area",
            "user_battery_kwh",
            "enode_battery_kwh",
            "is_fully_charged",
            "is_charger_connected",
        ],
    }
    expected = sorted(
        (column, *counts)
        for counts, columns in known_backfilled_missing.items()
        for column in columns
    )
    assert collect_sorted_rows(count_fill_origins(data).drop("block_date")) == expected


def test_idle_time_includes_open_sessions_and_reports_unknown_time_separately(spark):
    states = [
        ("10:00", True, True),
        ("10:10", True, False),
        ("10:11", True, None),
        ("10:13", True, False),
        ("10:17", False, False),
        ("11:00", True, False),
        ("11:05", True, False),
    ]
    events = [
        (n, at(time), 1, *flags, None, None, None)
        for n, (time, *flags) in enumerate(states)
    ]
    sessions_df = compute_idle_times(make_telemetry(spark, vehicle_event=events))
    duration_columns = [
        f"{kind}_seconds" for kind in ("charging", "idle", "unknown", "trailing_idle")
    ]
    assert collect_sorted_rows(sessions_df, "is_open", *duration_columns) == [
        (False, 600, 300, 120, 240),
        (True, 0, 300, 0, 300),
    ]


def test_jobs_default_to_full_history_and_current_time(spark, tmp_path):
    statuses = [
        (1, datetime(2019, 1, 1), 1, 1, "Available"),
        (2, datetime(2026, 1, 1), 1, 1, "Faulted"),
    ]
    data_dir = write_tables(
        tmp_path, charger=[(1, "A", 1, "DK1", 1, 1.0, None)], evse_status=statuses
    )
    assert queries.extract_status_events(spark, data_dir).count() == 2
    assert charger_state_asof(spark, data_dir).first().status == "Faulted"


def test_skewed_account_join_is_spread_across_partitions(spark, setting):
    setting(MAX_BROADCAST_BYTES.name, 0)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.shuffle.partitions", 4)
    accounts = list(enumerate(max(n, 199) for n in range(600)))
    chargers = [(n, None, account, None, None, None, None) for n, account in accounts]
    data = make_telemetry(
        spark, charger=chargers, vehicle=[(n, account, None) for n, account in accounts]
    )
    for pairs_df in (fleet.pairs(data), fleet.get_chargers_with_vehicles(data)):
        partition_sizes = [
            size for _, size in pairs_df.groupBy(spark_partition_id()).count().collect()
        ]
        assert (
            sum(partition_sizes) == 200 * 200 + 400
            and max(partition_sizes) < sum(partition_sizes) / 8
        )
