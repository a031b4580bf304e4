"""Tests for diffing two versions of the dataset."""

from pyspark.sql.functions import col, floor, lit, timestamp_seconds, when

from quarterwatt.functions.clock import utc_date
from quarterwatt.incremental.stored_dataset import VALUE_COLUMNS, diff_datasets
from tests.comparison import collect_sorted_rows
from tests.stages import stages_run


def test_diff_shuffles_only_changed_days_per_series(spark):
    row_id = col("id")
    time_block = timestamp_seconds(row_id % 192 * 900)
    keys = {
        "charger_id": floor(row_id / 192),
        "vehicle_id": lit(1),
        "connector_id": lit(None).cast("int"),
    }
    values = dict.fromkeys(VALUE_COLUMNS, lit(1))
    base_df = spark.range(19_200).withColumns(
        {"time_block": time_block, "block_date": utc_date(time_block), **keys, **values}
    )
    old_df = base_df.where(row_id != 200).withColumn(
        "target_soc_min", when(row_id != 700, 1)
    )
    new_df = base_df.where(row_id != 400).withColumn(
        "target_soc_max", when(row_id != 700, 1)
    )

    with stages_run(spark) as stages:
        changes = collect_sorted_rows(
            diff_datasets(old_df, new_df),
            "charger_id",
            "change_type",
            "changed_columns",
        )
    assert changes == [
        (1, "insert", None),
        (2, "delete", None),
        (3, "update", "target_soc_min,target_soc_max"),
    ]
    assert 0 < sum(stage.shuffleWriteRecords() for stage in stages) < 2000
