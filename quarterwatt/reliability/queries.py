"""Query entry points for the charger health reports, reading from a directory of Parquet tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from quarterwatt.period import ALL_HISTORY, Period
from quarterwatt.reliability import faults, outages, report, snapshot, traffic
from quarterwatt.session import new_work_dir
from quarterwatt.sources.telemetry import read_telemetry


def charger_outages(
    spark: SparkSession, data_dir: str, period: Period = ALL_HISTORY
) -> DataFrame:
    """Return each heartbeat outage with the charger's last known status when it began."""
    return outages.get_outages_with_status(read_telemetry(spark, data_dir, period))


def charger_uptime_daily(
    spark: SparkSession, data_dir: str, period: Period = ALL_HISTORY
) -> DataFrame:
    """Return daily availability per charger as the fraction of monitored time spent online."""
    return outages.compute_daily_uptime(read_telemetry(spark, data_dir, period))


def flapping_chargers(
    spark: SparkSession, data_dir: str, period: Period = ALL_HISTORY
) -> DataFrame:
    """Return the 60-minute window with the most disconnections for each charger."""
    return outages.find_peak_outage_hours(read_telemetry(spark, data_dir, period))


def grid_area_outages(
    spark: SparkSession, data_dir: str, period: Period = ALL_HISTORY
) -> DataFrame:
    """Return the intervals in which most of an area's chargers were offline, indicating an external cause."""
    return outages.find_area_outages(read_telemetry(spark, data_dir, period))


def fault_recovery(
    spark: SparkSession, data_dir: str, period: Period = ALL_HISTORY
) -> DataFrame:
    """Return fault counts, interrupted charge counts and recovery times per charger."""
    return faults.summarise_recovery_by_charger(read_telemetry(spark, data_dir, period))


def charger_state_asof(
    spark: SparkSession,
    data_dir: str,
    moment: datetime | None = None,
    period: Period = ALL_HISTORY,
) -> DataFrame:
    """Return each active charger's status, connectivity and preference as of ``moment`` (default: now)."""
    return snapshot.get_charger_states(
        read_telemetry(spark, data_dir, period), moment or datetime.now(UTC)
    )


def approx_active_chargers(
    spark: SparkSession, data_dir: str, period: Period = ALL_HISTORY
) -> DataFrame:
    """Estimate the number of distinct chargers that sent messages per day and trailing seven-day window."""
    return traffic.estimate_active_chargers(read_telemetry(spark, data_dir, period))


def approx_heartbeat_gap_quantiles(
    spark: SparkSession, data_dir: str, period: Period = ALL_HISTORY
) -> DataFrame:
    """Estimate daily quantiles of the time between heartbeats."""
    return traffic.estimate_heartbeat_gap_quantiles(
        read_telemetry(spark, data_dir, period)
    )


def approx_noisy_chargers(
    spark: SparkSession, data_dir: str, period: Period = ALL_HISTORY
) -> DataFrame:
    """Return the chargers that each account for at least 5% of a day's heartbeat rows."""
    return traffic.find_noisy_chargers(read_telemetry(spark, data_dir, period))


def export_charger_report(
    spark: SparkSession,
    data_dir: str,
    csv_path: str | None = None,
    reference_date: datetime | None = None,
    history_days: int | None = None,
) -> DataFrame:
    """Export charger connectivity, faults and usage before ``reference_date`` to one CSV file and return its rows."""
    csv_path = csv_path or f"{new_work_dir(spark, 'charger-report')}/chargers.csv"
    return report.export_charger_report(
        spark, read_telemetry(spark, data_dir), csv_path, history_days, reference_date
    )
