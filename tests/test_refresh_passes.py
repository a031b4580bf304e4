"""Tests that a refresh writes blocks and change records once, and reads unchanged partitions only for checksums."""

from unittest.mock import Mock

from quarterwatt.incremental.queries import refresh_stored_dataset
from quarterwatt.incremental.stored_dataset import StoredDataset
from quarterwatt.plans import fleet
from tests.builders import (
    at,
    make_log_rows,
    make_preference_line,
    make_telemetry,
    write_tables,
)
from tests.comparison import collect_sorted_rows
from tests.stages import stages_run

DIMENSION_ROWS = {
    "charger": [(1, "A", 1, "DK1", 1, 1.0, None)],
    "vehicle": [(1, 1, None)],
}
REPORTS = [
    (day, at("00:00", day), 1, True, False, False, 50, None) for day in (1, 3, 11)
]
LATE_REPORT = (99, at("12:00", 2), 1, True, False, False, 70, None)
BLOCK_COUNT = 10 * 96 + 1


def get_output_row_counts(stages: list) -> list[int]:
    return sorted(stage.outputRecords() for stage in stages if stage.outputRecords())


def test_blocks_and_changes_are_written_once(spark, tmp_path):
    dataset = StoredDataset(spark, str(tmp_path))
    with stages_run(spark) as stages:
        dataset.backfill(
            make_telemetry(spark, **DIMENSION_ROWS, vehicle_event=REPORTS),
            days_per_step=None,
        )
    assert get_output_row_counts(stages) == [BLOCK_COUNT]

    with stages_run(spark) as stages:
        changes_df = dataset.refresh(
            make_telemetry(
                spark, **DIMENSION_ROWS, vehicle_event=[*REPORTS, LATE_REPORT]
            )
        )
    assert (
        collect_sorted_rows(changes_df, "change_type", "changed_columns")
        == [("update", "battery_level_pct")] * 48
    )
    assert [count for count in get_output_row_counts(stages) if count >= 48] == [48, 96]
    assert sum(stage.inputRecords() for stage in stages) < 1.5 * BLOCK_COUNT


def test_initial_refresh_builds_fleet_pairs_and_scans_logs_once(
    spark, tmp_path, monkeypatch
):
    # These log lines are synthetic.
    lines = make_log_rows(
        "a.gz",
        make_preference_line("01.02.2025 07:00:00", "A", "6:00", 80),
        *["INFO idle"] * 20_000,
    )
    data_dir = write_tables(
        tmp_path / "tables", **DIMENSION_ROWS, vehicle_event=REPORTS, service_log=lines
    )
    monkeypatch.setattr(fleet, "pairs", Mock(wraps=fleet.pairs))
    with stages_run(spark) as stages:
        refresh_stored_dataset(spark, data_dir, str(tmp_path / "store"), at("00:00", 3))
    assert fleet.pairs.call_count == 1
    assert len(lines) < sum(stage.inputRecords() for stage in stages) < 2 * len(lines)
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "store")), "ready_time"
    ) == [("6:00",)] * (2 * 96 + 1)


def test_refresh_of_empty_table_reports_all_rows_as_inserts(spark, tmp_path):
    dataset = StoredDataset(spark, str(tmp_path))
    dataset.backfill(make_telemetry(spark, **DIMENSION_ROWS), days_per_step=None)
    assert not dataset.is_new and dataset.read().isEmpty()
    changes_df = dataset.refresh(
        make_telemetry(spark, **DIMENSION_ROWS, vehicle_event=REPORTS)
    )
    assert collect_sorted_rows(changes_df, "change_type") == [("insert",)] * BLOCK_COUNT
    assert dataset.read().count() == BLOCK_COUNT
