"""Entry points for running the data quality reports on a directory of Parquet tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quarterwatt.period import ALL_HISTORY, Period
from quarterwatt.quality import block_rules, completeness, quarantine, register
from quarterwatt.session import new_work_dir
from quarterwatt.sources.telemetry import read_telemetry


def quarantine_source_rows(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    period: Period = ALL_HISTORY,
) -> DataFrame:
    """Quarantine events that are malformed or match no active pair in ``folder``, and count all rows by verdict."""
    folder = folder or new_work_dir(spark, "quarantined-rows")
    return quarantine.quarantine_rows(read_telemetry(spark, data_dir, period), folder)


def audit_log_archive(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Quarantine unparseable preference log lines in ``folder``, and count each file's lines by outcome."""
    folder = folder or new_work_dir(spark, "quarantined-lines")
    return quarantine.audit_logs(read_telemetry(spark, data_dir), folder)


def reconcile_serials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each logged serial matches zero, one or multiple chargers."""
    return register.count_serial_matches(read_telemetry(spark, data_dir))


def battery_capacity_mismatch(
    spark: SparkSession, data_dir: str, period: Period = ALL_HISTORY
) -> DataFrame:
    """Compare user-entered and vehicle-reported battery capacities to detect guesses and unit errors."""
    return register.compute_capacity_mismatch(read_telemetry(spark, data_dir, period))


def linked_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of accounts linked by shared or transferred serials."""
    return register.find_linked_accounts(read_telemetry(spark, data_dir))


def compare_block_rules(
    spark: SparkSession, data_dir: str, period: Period = ALL_HISTORY
) -> DataFrame:
    """Count blocks per charger where the count-based and duration-based aggregation rules differ."""
    return block_rules.count_rule_disagreements(read_telemetry(spark, data_dir, period))


def dataset_fill_report(
    spark: SparkSession, data_dir: str, period: Period = ALL_HISTORY
) -> DataFrame:
    """Return daily counts of dataset values that are known at block time, backward-filled or missing."""
    return completeness.count_fill_origins(read_telemetry(spark, data_dir, period))
