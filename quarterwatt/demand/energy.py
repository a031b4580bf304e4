"""Energy charged and energy still needed, derived from battery levels.

Area totals are partially aggregated in the task that expands the spans, so the dense series is never shuffled.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lag,
    least,
    lit,
    pmod,
    struct,
    try_divide,
    when,
)

from quarterwatt.functions.charging import (
    DEFAULT_READY_TIME,
    DEFAULT_TARGET_SOC,
    battery_kwh,
    minute_of_day,
)
from quarterwatt.functions.clock import (
    BLOCK,
    DAY,
    MINUTE,
    in_units,
    micros_between,
    shift,
    slot_of_day,
)
from quarterwatt.functions.reducers import last_row_by, sum_where
from quarterwatt.operators.blocks import expand_spans, reduce_blocks
from quarterwatt.plans import fleet
from quarterwatt.plans.preferences import build_vehicle_spans_with_preference
from quarterwatt.plans.vehicles import (
    REPORT_ORDER,
    build_primary_pair_spans,
    usable_reports,
)
from quarterwatt.sources.telemetry import Telemetry


def compute_charged_energy(telemetry: Telemetry) -> DataFrame:
    """Sum the energy charged per area and block, as each vehicle's battery level increase times its capacity."""
    level = col("battery_level_pct").cast("long")
    increase = greatest(
        level - lag(level).over(Window.partitionBy("vehicle_id").orderBy("time_block")),
        lit(0),
    )
    spans_df = build_primary_pair_spans(telemetry).withColumns(
        {"risen_in": col("time_block"), "kwh": increase / 100 * battery_kwh()}
    )
    return (
        expand_spans(spans_df)
        .groupBy("price_area", "grid_area", "time_block")
        .agg(
            count("*").alias("vehicle_count"),
            count_if("is_charging").alias("charging_vehicles"),
            sum_where(col("time_block") == col("risen_in"), "kwh").alias("energy_kwh"),
        )
    )


def compute_flexible_demand(telemetry: Telemetry) -> DataFrame:
    """Compute the energy plugged-in vehicles still need and the hours until it is due, per price area and block."""
    target_soc = least(coalesce("target_soc", lit(DEFAULT_TARGET_SOC)), lit(100)).cast(
        "long"
    )
    span_columns = {
        "need": greatest(target_soc - col("battery_level_pct"), lit(0))
        / 100
        * battery_kwh(),
        "ready_minute": coalesce(
            minute_of_day(col("ready_time")), minute_of_day(lit(DEFAULT_READY_TIME))
        ),
    }
    plugged_in_df = (
        build_vehicle_spans_with_preference(
            telemetry, fleet.get_primary_pairs(telemetry)
        )
        .where("is_plugged_in")
        .withColumns(span_columns)
    )

    needed_kwh = col("need")
    hours_left = (
        pmod(
            col("ready_minute") - slot_of_day("time_block", MINUTE), lit(DAY // MINUTE)
        )
        / 60
    )
    return (
        expand_spans(plugged_in_df)
        .groupBy("price_area", "time_block")
        .agg(
            count("*").alias("plugged_vehicles"),
            count_if((needed_kwh > 0) & ~col("is_charging").eqNullSafe(True)).alias(
                "waiting_vehicles"
            ),
            F.sum(needed_kwh).alias("needed_kwh"),
            try_divide(F.sum(needed_kwh * hours_left), F.sum(needed_kwh)).alias(
                "hours_to_ready"
            ),
        )
    )


def interpolate_levels(telemetry: Telemetry) -> DataFrame:
    """Linearly interpolate each vehicle's battery level at every 15-minute block boundary.

    Only a block's first and last readings can be adjacent to a boundary, so the rest are dropped before the shuffle.
    If readings share a timestamp, the latest to arrive is used.
    """
    boundary_aggs = {
        "after": F.min(struct("created_at", bitwise_not("seq"), "battery_level_pct")),
        "closing": last_row_by(REPORT_ORDER, "battery_level_pct"),
    }
    blocks_df = reduce_blocks(
        usable_reports(telemetry, "battery_level_pct"),
        ["vehicle_id"],
        "created_at",
        boundary_aggs,
    )

    # All boundaries after the previous non-empty block, up to this block's start, lie between the same two readings.
    vehicle_window = Window.partitionBy("vehicle_id").orderBy("time_block")
    spans_df = blocks_df.withColumns(
        {
            "before": lag("closing").over(vehicle_window),
            "time_block": coalesce(
                shift(lag("time_block").over(vehicle_window), BLOCK), "time_block"
            ),
            "last_block": col("time_block"),
        }
    )
    prev_level, next_level = (
        col(f"{side}.battery_level_pct").cast("double") for side in ("before", "after")
    )
    gap = micros_between("before.created_at", "after.created_at")
    interpolated = (
        prev_level
        + (next_level - prev_level)
        * micros_between("before.created_at", "time_block")
        / gap
    )
    is_exact = col("after.created_at") == col("time_block")
    return expand_spans(spans_df.where(is_exact | col("before").isNotNull())).select(
        "vehicle_id",
        "time_block",
        when(is_exact, next_level).otherwise(interpolated).alias("level_pct"),
        when(is_exact, 0.0).otherwise(in_units(gap)).alias("gap_seconds"),
    )
