"""A stream's table must not depend on arrival order, batch boundaries or stops."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quarterwatt.plans import sql as plans_sql
from quarterwatt.sinks.tables import StoredTable
from quarterwatt.sources.telemetry import stream_telemetry
from quarterwatt.streaming import queries, sql
from quarterwatt.streaming.chargers import OnlineSpells
from quarterwatt.streaming.dataset import SOURCES
from quarterwatt.streaming.job import Layout
from quarterwatt.streaming.vehicles import VehicleBlocks
from tests.builders import after, at, make_log_rows, make_preference_line, write_tables
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql
from tests.odd_rows import make_edge_case_tables
from tests.stops import BEFORE_FINISHING, BEFORE_NOTING, stopped

SQL_BY_QUERY = {
    queries.stream_vehicle_blocks: plans_sql.VEHICLE_BLOCKS,
    queries.stream_online_spells: plans_sql.ONLINE_SESSIONS,
    queries.stream_current_preferences: sql.CURRENT_PREFERENCES,
    queries.stream_connector_state: sql.CONNECTOR_STATES,
    queries.stream_area_charging: sql.AREA_CHARGING,
    queries.stream_confirm_charging: sql.CONFIRMED_CHARGING,
    queries.stream_charging_dataset: plans_sql.CHARGING_DATASET_FORWARD_ONLY,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_rows_in_any_order_count_once_across_stops(spark, tmp_path, query):
    events = make_edge_case_tables(seed=2)
    inbox = tmp_path / "inbox"
    folder = str(tmp_path / "job")
    write_tables(inbox, charger=events.pop("charger"), vehicle=events.pop("vehicle"))

    def deliver(third: int) -> str:
        return write_tables(
            inbox, **{name: rows[third::3] for name, rows in events.items()}
        )

    with stopped(BEFORE_FINISHING):
        query(spark, deliver(0), folder)
    with stopped(BEFORE_NOTING):
        query(spark, deliver(1), folder)
    assert_same_rows(
        query(spark, deliver(2), folder), run_sql(SQL_BY_QUERY[query], inbox)
    )


def test_a_late_beat_joins_two_spells_across_midnight_in_a_running_stream(
    spark, tmp_path
):
    inbox = write_tables(
        tmp_path / "inbox", heartbeat=[(1, at("23:59:20")), (1, at("00:00:20", day=2))]
    )
    job = OnlineSpells(spark, stream_telemetry(spark, inbox), str(tmp_path / "job"))
    stream = job.start(interval="1 second")
    try:
        stream.processAllAvailable()
        assert job.result().count() == 2
        write_tables(Path(inbox), heartbeat=[(1, at("23:59:50"))])
        stream.processAllAvailable()
    finally:
        stream.stop()
    assert collect_sorted_rows(job.result()) == [
        (1, at("23:59:20"), at("00:00:50", day=2), 3)
    ]


def test_a_late_beat_extends_a_spell_that_is_filed_under_the_next_day(spark, tmp_path):
    inbox = tmp_path / "inbox"
    folder = str(tmp_path / "job")
    queries.stream_online_spells(
        spark, write_tables(inbox, heartbeat=[(1, at("23:59:50"))]), folder
    )
    spells = queries.stream_online_spells(
        spark, write_tables(inbox, heartbeat=[(1, at("23:59:20"))]), folder
    )
    assert collect_sorted_rows(spells) == [
        (1, at("23:59:20"), at("00:00:20", day=2), 2)
    ]


def test_a_late_report_keeps_the_next_days_reports_in_the_periods_across_midnight(
    spark, tmp_path
):
    inbox = tmp_path / "inbox"
    folder = str(tmp_path / "job")
    write_tables(
        inbox,
        charger=[(1, "A", 10, "DK1", 1, 60.0, None)],
        vehicle=[(7, 10, None), (8, 10, None)],
    )
    for vehicle, time in [(7, at("00:05", day=2)), (8, at("23:50"))]:
        write_tables(
            inbox, vehicle_event=[(vehicle, time, vehicle, True, True, False, 50, None)]
        )
        periods = queries.stream_area_charging(spark, str(inbox), folder)
    assert [
        count
        for _, count in collect_sorted_rows(
            periods, "period_start", "charging_vehicles"
        )
    ] == [1, 2, 2, 2, 1]


def test_a_late_confirmation_revises_a_report_of_the_day_before(spark, tmp_path):
    inbox = tmp_path / "inbox"
    folder = str(tmp_path / "job")
    registers = {
        "charger": [(1, "A", 10, "DK1", 1, 60.0, None)],
        "vehicle": [(7, 10, None)],
    }
    reports = [
        (1, at("23:50"), 1, 1, "Charging"),
        (2, at("23:49:59"), 1, 1, "Charging"),
    ]
    unconfirmed = queries.stream_confirm_charging(
        spark, write_tables(inbox, **registers, evse_status=reports), folder
    )
    assert collect_sorted_rows(unconfirmed, "seq", "vehicle_id") == [
        (1, None),
        (2, None),
    ]

    write_tables(
        inbox, vehicle_event=[(1, at("00:05", day=2), 7, True, True, False, 50, None)]
    )
    revised = queries.stream_confirm_charging(spark, str(inbox), folder)
    assert collect_sorted_rows(revised, "seq", "vehicle_id") == [(1, 7), (2, None)]


def test_the_dataset_is_right_after_each_kind_of_late_row(spark, tmp_path):
    def report(seq: int, vehicle_id: int, day: int, level: int | None) -> tuple:
        return (seq, at("12:00", day), vehicle_id, True, False, False, level, None)

    deliveries = [
        {
            "charger": [
                (1, "A", 10, "DK1", 1, 60.0, None),
                (2, "B", 20, "DK1", 1, 60.0, None),
            ],
            "vehicle": [(7, 10, None), (8, 20, None)],
            "vehicle_event": [
                report(1, 7, 2, None),
                report(2, 7, 6, None),
                report(3, 8, 2, 10),
            ],
            "evse_status": [
                (1, at("08:00", 1), 1, 2, "Faulted"),
                (2, at("08:00", 3), 1, 1, "Charging"),
            ],
        },
        # The first heartbeats ever, which also turn the other charger's unknown connectivity to false.
        {"heartbeat": [(1, at("23:59:20", 4)), (1, at("00:00:20", 5))]},
        # A connector's series grows by four days, which adds rows to all of them.
        {"evse_status": [(3, at("08:00", 5), 1, 2, None)]},
        # A beat closes the gap, and an old preference carries in.
        {
            "heartbeat": [(1, at("23:59:50", 4))],
            "service_log": make_log_rows(
                "a.gz", make_preference_line("01.02.2025 07:00:00", "B", "6:00", 80)
            ),
        },
        # One series grows at its start and passes a value on; the other grows at its end.
        {"vehicle_event": [report(4, 7, 1, 55), report(5, 8, 9, None)]},
    ]
    for delivery in deliveries:
        inbox = write_tables(tmp_path / "inbox", **delivery)
        stored = queries.stream_charging_dataset(spark, inbox, str(tmp_path / "job"))
        assert_same_rows(
            stored, run_sql(plans_sql.CHARGING_DATASET_FORWARD_ONLY, inbox)
        )


def test_the_dataset_logs_a_replayed_batch_once_and_its_logs_do_not_grow_with_the_batches(
    spark, tmp_path
):
    def deliver(seq: int) -> str:
        time = at(f"12:00:{seq:02}")
        return write_tables(
            tmp_path / "inbox",
            vehicle_event=[(seq, time, 7, seq > 2, True, False, 50 + seq, None)],
            evse_status=[(seq, time, 1, 1, "Charging")],
            heartbeat=[(1, time)],
            service_log=make_log_rows(
                f"{seq}.gz",
                make_preference_line(
                    f"01.02.2025 07:00:{seq:02}", "A", "6:00", 80 + seq
                ),
            ),
        )

    folder = str(tmp_path / "job")
    write_tables(
        tmp_path / "inbox",
        charger=[(1, "A", 10, "DK1", 1, 60.0, None)],
        vehicle=[(7, 10, None)],
    )
    queries.stream_charging_dataset(spark, deliver(1), folder)
    # All logs have taken the batch by then, and the dataset has not.
    with stopped(BEFORE_FINISHING, occurrence=len(SOURCES)):
        queries.stream_charging_dataset(spark, deliver(2), folder)
    stored = queries.stream_charging_dataset(spark, deliver(3), folder)
    assert_same_rows(
        stored, run_sql(plans_sql.CHARGING_DATASET_FORWARD_ONLY, tmp_path / "inbox")
    )

    logs = {name: spark.read.parquet(f"{folder}/{name}") for name in SOURCES}
    assert all(log.count() == 2 and len(log.inputFiles()) <= 2 for log in logs.values())
    assert (
        collect_sorted_rows(logs["vehicles"], "report_count")
        == collect_sorted_rows(logs["spells"], "signal_count")
        == [(1,), (2,)]
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.stream_vehicle_blocks,
        queries.stream_online_spells,
        queries.stream_connector_state,
        queries.stream_area_charging,
        queries.stream_confirm_charging,
    ],
    ids=lambda query: query.__name__,
)
def test_a_batch_neither_reads_nor_rewrites_the_earlier_hours_of_its_day(
    spark, tmp_path, query
):
    def deliver(seq: int, clock: str) -> str:
        return write_tables(
            tmp_path / "inbox",
            vehicle_event=[(seq, at(clock), 7, True, True, False, 50, None)],
            evse_status=[(seq, at(clock), 1, 1, "Charging")],
            heartbeat=[(1, at(clock))],
        )

    write_tables(
        tmp_path / "inbox",
        charger=[(1, "A", 10, "DK1", 1, 60.0, None)],
        vehicle=[(7, 10, None)],
    )
    query(spark, deliver(1, "03:00"), str(tmp_path / "job"))
    early_files = {
        path: path.read_bytes() for path in tmp_path.glob("job/*/first_hour=*/part-*")
    }
    assert early_files
    # If the early hours were read again, this made-up damage would fail the job.
    for path in early_files:
        path.write_bytes(b"no longer Parquet")
    query(spark, deliver(2, "21:00"), str(tmp_path / "job"))
    assert all(path.read_bytes() == b"no longer Parquet" for path in early_files)


def test_twenty_equal_batches_of_a_day_do_not_read_ever_more_rows_or_files(
    spark, tmp_path, monkeypatch
):
    inbox = tmp_path / "inbox"
    read = StoredTable.read
    work = []

    def recording_read(table: StoredTable, *args, **options):
        rows = read(table, *args, **options)
        work[-1] += [pq.read_metadata(file).num_rows for file in rows.inputFiles()]
        return rows

    job = VehicleBlocks(
        spark, stream_telemetry(spark, write_tables(inbox)), str(tmp_path / "job")
    )
    with monkeypatch.context() as patch:
        patch.setattr(StoredTable, "read", recording_read)
        for hour in range(20):
            reports = [
                (10 * hour + n, after(3600 * hour), n, True, True, False, 50, None)
                for n in range(10)
            ]
            write_tables(inbox, vehicle_event=reports)
            work.append([])
            job.start().awaitTermination()

    assert [sum(files) for files in work] == [
        10 * (hour % job.layout.hours) for hour in range(20)
    ]
    assert max(map(len, work)) <= 2
    assert_same_rows(job.result(), run_sql(plans_sql.VEHICLE_BLOCKS, inbox))


def test_a_folder_keeps_the_layout_that_it_began_with(spark, tmp_path, empty_dir):
    data = stream_telemetry(spark, empty_dir)
    VehicleBlocks(spark, data, str(tmp_path), Layout(hours=1, buckets=512))
    assert VehicleBlocks(spark, data, str(tmp_path)).layout == Layout(
        hours=1, buckets=512
    )
