"""Entry points for running the utilisation reports on a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from quarterwatt.period import ALL_HISTORY, Period
from quarterwatt.sources.telemetry import read_telemetry
from quarterwatt.utilisation import connectors, sessions


def status_intervals(
    spark: SparkSession, data_dir: str, period: Period = ALL_HISTORY
) -> DataFrame:
    """Return each connector's history with one row per status change instead of one per report."""
    return connectors.build_status_runs(read_telemetry(spark, data_dir, period)).drop(
        "next_status"
    )


def status_time_daily(
    spark: SparkSession, data_dir: str, period: Period = ALL_HISTORY
) -> DataFrame:
    """Return the time spent in each status per connector and day."""
    return connectors.compute_daily_status_time(read_telemetry(spark, data_dir, period))


def status_transitions(
    spark: SparkSession, data_dir: str, period: Period = ALL_HISTORY
) -> DataFrame:
    """Return fleet-wide status transitions with their frequency and mean dwell time in the preceding status."""
    return connectors.summarise_status_changes(read_telemetry(spark, data_dir, period))


def peak_concurrent_charging(
    spark: SparkSession, data_dir: str, period: Period = ALL_HISTORY
) -> DataFrame:
    """Return the peak number of concurrently charging connectors per grid area and day."""
    return connectors.compute_daily_charging_peaks(
        read_telemetry(spark, data_dir, period)
    )


def plug_sessions(
    spark: SparkSession, data_dir: str, period: Period = ALL_HISTORY
) -> DataFrame:
    """Return one row per vehicle session, from plug-in to unplug."""
    return sessions.build_plug_in_sessions(read_telemetry(spark, data_dir, period))


def session_idle_time(
    spark: SparkSession, data_dir: str, period: Period = ALL_HISTORY
) -> DataFrame:
    """Return each session's idle time (plugged in but not charging), a measure of smart charging flexibility."""
    return sessions.compute_idle_times(read_telemetry(spark, data_dir, period))


def match_sessions_to_chargers(
    spark: SparkSession, data_dir: str, period: Period = ALL_HISTORY
) -> DataFrame:
    """Match each plug-in session to the connector occupied at the time, or null if the vehicle charged elsewhere."""
    return sessions.match_session_connectors(read_telemetry(spark, data_dir, period))


def plug_status_conflicts(
    spark: SparkSession, data_dir: str, period: Period = ALL_HISTORY
) -> DataFrame:
    """Find intervals where a vehicle reports being plugged in but none of its home connectors is occupied."""
    return sessions.find_plug_conflicts(read_telemetry(spark, data_dir, period))
