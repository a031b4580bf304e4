"""Charging preference history, target attainment and weekly plug-in profiles."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    lit,
    struct,
)

from quarterwatt.functions.charging import (
    DEFAULT_READY_TIME,
    DEFAULT_TARGET_SOC,
    minute_of_day,
)
from quarterwatt.functions.clock import BLOCK, HOUR, MINUTE, day_of_week, slot_of_day
from quarterwatt.functions.reducers import share_true
from quarterwatt.operators.blocks import expand_spans
from quarterwatt.operators.series import OrderedSeries, next_value, running_count
from quarterwatt.plans import fleet
from quarterwatt.plans.preferences import (
    EVENT_ORDER,
    PREFERENCE_COLUMNS,
    preference_events,
    build_vehicle_spans_with_preference,
)
from quarterwatt.plans.vehicles import build_primary_pair_spans
from quarterwatt.session import checkpoint
from quarterwatt.sources.telemetry import Telemetry


def build_preference_versions(telemetry: Telemetry) -> DataFrame:
    """Build an SCD Type 2 preference history per serial. Consecutive duplicates do not create a new version."""
    events_df = checkpoint(preference_events(telemetry.service_log))
    return (
        OrderedSeries.of(events_df, ["serial_id"], EVENT_ORDER)
        .last_per("event_at")
        .with_runs(struct(*PREFERENCE_COLUMNS))
        .where(col("opens_run"))
        .scan(version_no=running_count(), valid_until=next_value(col("event_at")))
        .rows()
        .select(
            "serial_id",
            "version_no",
            *PREFERENCE_COLUMNS,
            col("event_at").alias("valid_from"),
            "valid_until"
        )
    )


def compute_target_attainment(telemetry: Telemetry) -> DataFrame:
    """Count how often a plugged-in vehicle met its target charge in its ready-time block, per charger-vehicle pair.

    Invalid preferences are excluded; missing ones fall back to the defaults.
    """
    target_soc = coalesce("target_soc", lit(DEFAULT_TARGET_SOC)).cast("long")
    ready_minute = minute_of_day(coalesce("ready_time", lit(DEFAULT_READY_TIME)))
    plugged_in_df = (
        build_vehicle_spans_with_preference(telemetry, fleet.pairs(telemetry))
        .where(
            col("is_plugged_in")
            & col("battery_level_pct").isNotNull()
            & (target_soc <= 100)
        )
        .withColumn("ready_slot", floor(ready_minute / (BLOCK // MINUTE)))
        .withColumn(
            "shortfall", greatest(target_soc - col("battery_level_pct"), lit(0))
        )
    )
    return (
        expand_spans(plugged_in_df)
        .where(slot_of_day("time_block", BLOCK) == col("ready_slot"))
        .groupBy(*fleet.PAIR_KEYS)
        .agg(
            count("*").alias("due_count"),
            count_if(col("shortfall") == 0).alias("met_count"),
            avg("shortfall").alias("mean_shortfall_pct"),
        )
    )


def build_weekly_profiles(telemetry: Telemetry) -> DataFrame:
    """Compute each vehicle's plugged-in share, charging share and mean battery level by hour of the week."""
    return (
        expand_spans(build_primary_pair_spans(telemetry))
        .groupBy(
            "vehicle_id",
            day_of_week("time_block").alias("day_of_week"),
            slot_of_day("time_block", HOUR).alias("hour_of_day"),
        )
        .agg(
            count("*").alias("block_count"),
            share_true("is_plugged_in").alias("plugged_share"),
            share_true("is_charging").alias("charging_share"),
            avg("battery_level_pct").alias("mean_level_pct"),
        )
    )
