"""Test that backfilling a stored dataset avoids redundant shuffles of its spans."""

from quarterwatt.incremental.stored_dataset import StoredDataset
from tests.builders import at, make_telemetry
from tests.stages import stages_run


def test_daily_partitions_are_written_from_staged_spans_without_shuffle(
    spark, tmp_path
):
    events = [(day, at("12:00", day), 1, *[None] * 5) for day in (1, 3)]
    telemetry = make_telemetry(
        spark,
        charger=[(1, "A", 1, "DK1", 1, 1.0, None)],
        vehicle=[(1, 1, None)],
        vehicle_event=events,
    )
    with stages_run(spark) as stages:
        StoredDataset(spark, str(tmp_path)).backfill(telemetry)
    assert [
        stage.shuffleReadRecords()
        for stage in stages
        if stage.outputRecords() == 2 * 96 + 1
    ] == [0]
