"""New date partitions that a batch adds to the vehicle series skip the merge, diff and copy steps."""

from unittest.mock import Mock

from quarterwatt.incremental.vehicle_series import VehicleSeriesStore
from quarterwatt.plans import vehicles
from quarterwatt.sinks.tables import StoredTable, get_partition_values
from tests.builders import at, make_telemetry
from tests.comparison import assert_same_rows
from tests.stages import stages_run
from tests.stops import parametrize_failure_stages, stopped

DIMENSION_ROWS = {
    "charger": [(1, "A", 1, "DK1", 1, 1.0, None)],
    "vehicle": [(1, 1, None)],
}


def report(
    seq: int, time_of_day: str, day: int, battery_level: int | None = 50
) -> tuple:
    return (seq, at(time_of_day, day), 1, True, False, False, battery_level, None)


def test_new_partitions_are_written_once_and_never_read(spark, tmp_path, monkeypatch):
    events = [
        report(1, "00:00", 3),
        report(2, "23:45", 3),
        report(3, "23:45", 3, 70),
        report(4, "23:45", 13),
    ]
    telemetry = make_telemetry(spark, **DIMENSION_ROWS, vehicle_event=events)
    store = VehicleSeriesStore(spark, str(tmp_path), telemetry)
    store.apply(telemetry.vehicle_event.where("seq <= 2"))
    original_differing_partitions = StoredTable.differing_partitions
    compared_dfs = []

    def spy_differing_partitions(table, old_df, new_df):
        compared_dfs.append(new_df)
        return original_differing_partitions(table, old_df, new_df)

    monkeypatch.setattr(StoredTable, "differing_partitions", spy_differing_partitions)
    with stages_run(spark) as stages:
        store.apply(telemetry.vehicle_event)
    # Only the existing partition is staged and then copied. It is read for the diff, the rewrite and the copy.
    assert sorted(stage.outputRecords() for stage in stages)[-2:] == [96, 11 * 96]
    assert sum(stage.inputRecords() for stage in stages) < 4 * 96
    assert [get_partition_values(df, "block_date") for df in compared_dfs] == [
        ["2025-03-03"]
    ]
    assert_same_rows(store.read(), vehicles.vehicle_series(telemetry))


def test_partial_aggregates_are_not_merged_for_new_partitions_or_weekly_summaries(
    spark, tmp_path, monkeypatch
):
    telemetry = make_telemetry(
        spark,
        **DIMENSION_ROWS,
        vehicle_event=[report(1, "12:00", 3), report(2, "12:00", 11, None)]
    )
    store = VehicleSeriesStore(spark, str(tmp_path), telemetry)
    monkeypatch.setattr(vehicles, "merge_tallies", Mock(wraps=vehicles.merge_tallies))
    store.catch_up(telemetry.vehicle_event, batch_count=2)
    assert [call.args[0].count() for call in vehicles.merge_tallies.call_args_list] == [
        0,
        0,
    ]
    assert spark.read.parquet(str(tmp_path / "tallies_by_week")).count() == 1
    assert_same_rows(store.read(), vehicles.vehicle_series(telemetry))


@parametrize_failure_stages
def test_retry_is_idempotent_with_nulls_and_duplicates_across_existing_and_new_partitions(
    spark, tmp_path, stage
):
    events = [
        report(1, "12:00", 3, None),
        report(2, "06:00", 3, 70),
        report(2, "12:00", 5, None),
    ] * 2
    events += [(1, None, 1, *[None] * 5), (2, at("12:00", 9), None, *[None] * 5)]
    chargers = [(1, None, 1, None, None, None, None)] * 2 + [
        (2, "B", None, "DK1", 1, 1.0, None)
    ]
    telemetry = make_telemetry(
        spark,
        charger=chargers,
        vehicle=[(1, 1, None), (2, None, None)],
        vehicle_event=events,
    )
    with stopped(stage, occurrence=4):
        VehicleSeriesStore(spark, str(tmp_path), telemetry).catch_up(
            telemetry.vehicle_event, batch_count=2
        )
    store = VehicleSeriesStore(spark, str(tmp_path), telemetry)
    store.catch_up(telemetry.vehicle_event, batch_count=2)
    assert_same_rows(store.read(), vehicles.vehicle_series(telemetry))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "series")).drop("block_date"), store.read()
    )
