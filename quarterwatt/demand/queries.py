"""Predefined demand report queries over a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from quarterwatt.demand import energy, flattening, habits, rollup
from quarterwatt.period import ALL_HISTORY, Period
from quarterwatt.sources.telemetry import read_telemetry


def area_energy_blocks(
    spark: SparkSession, data_dir: str, period: Period = ALL_HISTORY
) -> DataFrame:
    """Return each grid area's load curve as the energy charged (kWh) per block."""
    return energy.compute_charged_energy(read_telemetry(spark, data_dir, period))


def flexible_demand_blocks(
    spark: SparkSession, data_dir: str, period: Period = ALL_HISTORY
) -> DataFrame:
    """Return the shiftable load per price area and block: energy still needed (kWh) and hours until it is due."""
    return energy.compute_flexible_demand(read_telemetry(spark, data_dir, period))


def interpolate_battery_level(
    spark: SparkSession, data_dir: str, period: Period = ALL_HISTORY
) -> DataFrame:
    """Return each vehicle's battery level every 15 minutes, interpolated rather than forward-filled."""
    return energy.interpolate_levels(read_telemetry(spark, data_dir, period))


def preference_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logged preferences as a version history with validity intervals."""
    return habits.build_preference_versions(read_telemetry(spark, data_dir))


def target_attainment(
    spark: SparkSession, data_dir: str, period: Period = ALL_HISTORY
) -> DataFrame:
    """Return how often charge targets were met by their ready time, and the mean shortfall."""
    return habits.compute_target_attainment(read_telemetry(spark, data_dir, period))


def weekly_plug_profile(
    spark: SparkSession, data_dir: str, period: Period = ALL_HISTORY
) -> DataFrame:
    """Return each vehicle's plug-in and charging profile by hour of the week."""
    return habits.build_weekly_profiles(read_telemetry(spark, data_dir, period))


def fleet_daily_rollup(
    spark: SparkSession, data_dir: str, period: Period = ALL_HISTORY
) -> DataFrame:
    """Return daily device counts and hours at grid area, price area and fleet level."""
    return rollup.compute_daily_totals(read_telemetry(spark, data_dir, period))


def flatten_charging_load(
    spark: SparkSession, data_dir: str, period: Period = ALL_HISTORY
) -> DataFrame:
    """Return a charging plan that flattens each grid area's load within the observed plug-in sessions."""
    return flattening.plan_flattened_charging(read_telemetry(spark, data_dir, period))
