"""Daily totals of the charging dataset per grid area, per price area and for the whole fleet.

Each block must count once per device, even if it appears in several rows. To avoid a distinct count over dense rows,
each span is encoded as a bitmap of its day's 96 blocks, and a device's bitmaps are merged with bitwise OR.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    call_function,
    col,
    count,
    count_if,
    greatest,
    grouping,
    isnotnull,
    least,
    lit,
    when,
)

from quarterwatt.functions.charging import FAULTED
from quarterwatt.functions.clock import BLOCK, DAY, HOUR, slot_of_day
from quarterwatt.functions.reducers import sum_where
from quarterwatt.operators.blocks import split_by_date
from quarterwatt.plans.dataset import SourceBlocks, dataset_spans
from quarterwatt.sources.telemetry import Telemetry

AREA_LEVELS = (["price_area", "grid_area"], ["price_area"], [])
DEVICE_ID_COLUMNS = ("vehicle_id", "charger_id")

# A day's 96 blocks do not fit in a 64-bit integer, so use one bitmap per half day.
BLOCKS_PER_BITMAP = DAY // BLOCK // 2
BITMAP_OFFSETS = {"morning": 0, "evening": BLOCKS_PER_BITMAP}


def compute_daily_totals(telemetry: Telemetry) -> DataFrame:
    """Aggregate daily device counts and plugged-in, charging, connected and faulted hours.

    The ``grain`` column gives each row's aggregation level.
    """
    daily_spans_df = split_by_date(dataset_spans(SourceBlocks.of(telemetry)))
    grouping_sets = [
        ["block_date", id_col, *area_cols]
        for id_col in DEVICE_ID_COLUMNS
        for area_cols in AREA_LEVELS
    ]
    grain = (
        when(grouping("price_area") == 1, "fleet")
        .when(grouping("grid_area") == 1, "price_area")
        .otherwise("grid_area")
    )
    device_totals_df = (
        daily_spans_df.withColumns(
            {
                name: _span_bitmap(first_slot)
                for name, first_slot in BITMAP_OFFSETS.items()
            }
        )
        .groupingSets(
            grouping_sets, "block_date", *DEVICE_ID_COLUMNS, "price_area", "grid_area"
        )
        .agg(
            grain.alias("grain"),
            _distinct_hours_where(col("is_plugged_in")).alias("plugged_hours"),
            _distinct_hours_where(col("is_charging")).alias("charging_hours"),
            _distinct_hours_where(col("is_charger_connected")).alias("connected_hours"),
            _distinct_hours_where(col("status") == FAULTED).alias("faulted_hours"),
            bool_or(col("ready_time").isNotNull()).alias("has_preference"),
        )
    )
    is_vehicle, is_charger = map(isnotnull, DEVICE_ID_COLUMNS)
    return device_totals_df.groupBy(
        "block_date", "grain", "price_area", "grid_area"
    ).agg(
        count("charger_id").alias("charger_count"),
        count("vehicle_id").alias("vehicle_count"),
        *(
            sum_where(is_vehicle, hours_col).alias(hours_col)
            for hours_col in ("plugged_hours", "charging_hours")
        ),
        *(
            sum_where(is_charger, hours_col).alias(hours_col)
            for hours_col in ("connected_hours", "faulted_hours")
        ),
        count_if(is_charger & col("has_preference")).alias("chargers_with_preference"),
    )


def _span_bitmap(first_slot: int) -> Column:
    """Encode a span's blocks as a bitmap of the half day starting at ``first_slot``."""

    def bit_at(slot: Column) -> Column:
        position = least(greatest(slot - first_slot, lit(0)), lit(BLOCKS_PER_BITMAP))
        return call_function("shiftleft", lit(1).cast("long"), position)

    return bit_at(slot_of_day("last_block", BLOCK) + 1) - bit_at(
        slot_of_day("time_block", BLOCK)
    )


def _distinct_hours_where(condition: Column) -> Column:
    """Aggregate the hours covered by the distinct blocks in which any row meets ``condition``."""
    n_blocks = sum(
        bit_count(bit_or(when(condition, col(name)).otherwise(0)))
        for name in BITMAP_OFFSETS
    )
    return n_blocks * (BLOCK / HOUR)
