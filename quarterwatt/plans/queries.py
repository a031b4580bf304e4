"""Query entry points that build the series and the dataset from a directory of Parquet tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quarterwatt.operators.blocks import expand_spans, to_spans
from quarterwatt.period import ALL_HISTORY, Period
from quarterwatt.plans import connectivity, fleet, preferences, statuses, vehicles
from quarterwatt.sources.telemetry import read_telemetry


def join_charger_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join chargers to vehicles by account, keeping chargers whose account never had a vehicle."""
    return fleet.get_chargers_with_vehicles(read_telemetry(spark, data_dir))


def extract_vehicle_telemetry(
    spark: SparkSession, data_dir: str, period: Period = ALL_HISTORY
) -> DataFrame:
    """Return the period's vehicle reports joined to every charger on the account, oldest first."""
    return vehicles.get_reports_by_charger(read_telemetry(spark, data_dir, period))


def extract_status_events(
    spark: SparkSession, data_dir: str, period: Period = ALL_HISTORY
) -> DataFrame:
    """Return the period's status reports, excluding the placeholder charger, oldest first."""
    return statuses.status_events(read_telemetry(spark, data_dir, period)).orderBy(
        *statuses.STATUS_ORDER
    )


def extract_heartbeats(
    spark: SparkSession, data_dir: str, period: Period = ALL_HISTORY
) -> DataFrame:
    """Return the period's deduplicated heartbeats with previous and next timestamps, for debugging disconnects."""
    return connectivity.get_heartbeats_with_neighbours(
        read_telemetry(spark, data_dir, period)
    )


def heartbeat_transitions(
    spark: SparkSession, data_dir: str, period: Period = ALL_HISTORY
) -> DataFrame:
    """Return the connect and disconnect events for each charger."""
    return connectivity.get_connection_transitions(
        connectivity.build_online_sessions(read_telemetry(spark, data_dir, period))
    )


def resample_vehicle(
    spark: SparkSession, data_dir: str, period: Period = ALL_HISTORY
) -> DataFrame:
    """Resample vehicle telemetry to a dense 15-minute series per charger and vehicle."""
    return vehicles.vehicle_series(read_telemetry(spark, data_dir, period))


def resample_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample logged preferences to a dense 15-minute series per serial."""
    return preferences.build_preference_series(read_telemetry(spark, data_dir))


def resample_status(
    spark: SparkSession, data_dir: str, period: Period = ALL_HISTORY
) -> DataFrame:
    """Return the most frequently reported status per connector and block."""
    return expand_spans(
        to_spans(
            statuses.get_most_frequent_status(read_telemetry(spark, data_dir, period)),
            statuses.CONNECTOR_KEYS,
        )
    )


def status_by_duration(
    spark: SparkSession, data_dir: str, period: Period = ALL_HISTORY
) -> DataFrame:
    """Return the status with the longest duration per connector and block."""
    return expand_spans(
        to_spans(
            statuses.get_longest_held_status(read_telemetry(spark, data_dir, period)),
            statuses.CONNECTOR_KEYS,
        )
    )


def resample_connectivity(
    spark: SparkSession, data_dir: str, period: Period = ALL_HISTORY
) -> DataFrame:
    """Return connectivity per charger and block, by majority vote of connect and disconnect events."""
    sessions = connectivity.build_online_sessions(
        read_telemetry(spark, data_dir, period)
    )
    return expand_spans(
        to_spans(connectivity.connected_by_majority(sessions), ["charger_id"])
    )


def connectivity_by_duration(
    spark: SparkSession, data_dir: str, period: Period = ALL_HISTORY
) -> DataFrame:
    """Return connectivity per charger and block, where connected means offline for at most 7.5 minutes."""
    sessions = connectivity.build_online_sessions(
        read_telemetry(spark, data_dir, period)
    )
    return expand_spans(
        to_spans(connectivity.connected_by_duration(sessions), ["charger_id"])
    )


def join_schedule_asof(
    spark: SparkSession, data_dir: str, period: Period = ALL_HISTORY
) -> DataFrame:
    """Return the effective preference per charger, vehicle and block."""
    return preferences.get_effective_preferences(
        read_telemetry(spark, data_dir, period)
    )


def densify_blocks(
    spark: SparkSession, data_dir: str, period: Period = ALL_HISTORY
) -> DataFrame:
    """Return each vehicle's report counts on a dense time grid, with the staleness of each empty block."""
    return vehicles.count_reports_per_block(read_telemetry(spark, data_dir, period))


def fill_gaps(
    spark: SparkSession, data_dir: str, period: Period = ALL_HISTORY
) -> DataFrame:
    """Forward-fill, then backward-fill, missing readings in the raw vehicle reports."""
    return vehicles.fill_missing_report_values(read_telemetry(spark, data_dir, period))


def resample_custom(
    spark: SparkSession, data_dir: str, period: Period = ALL_HISTORY
) -> DataFrame:
    """Compute hourly battery statistics per vehicle by resampling with a custom block size and aggregations."""
    return vehicles.compute_hourly_battery_statistics(
        read_telemetry(spark, data_dir, period)
    )


def apply_per_series(
    spark: SparkSession, data_dir: str, period: Period = ALL_HISTORY
) -> DataFrame:
    """Clamp implausible battery level jumps by applying a stateful Python function to each vehicle's reports."""
    return vehicles.clamp_battery_level_jumps(read_telemetry(spark, data_dir, period))
