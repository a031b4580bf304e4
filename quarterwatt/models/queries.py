"""Query entry points that run the models on a directory of Parquet tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quarterwatt.functions.clock import BLOCK, DAY, start_of_current
from quarterwatt.models import (
    anomalies,
    charge_rates,
    forecasts,
    rhythm,
    segments,
    session_length,
    status_chain,
)
from quarterwatt.period import ALL_HISTORY, Period
from quarterwatt.sources.telemetry import read_telemetry


def fit_charge_rates(
    spark: SparkSession, data_dir: str, period: Period = ALL_HISTORY
) -> DataFrame:
    """Estimate each vehicle's charge rate in percentage points per hour, for use in charge scheduling."""
    return charge_rates.estimate_charge_rates(read_telemetry(spark, data_dir, period))


def status_outlook(
    spark: SparkSession, data_dir: str, period: Period = ALL_HISTORY
) -> DataFrame:
    """Forecast each connector's status probabilities for the next four hours."""
    return status_chain.predict_status_probabilities(
        read_telemetry(spark, data_dir, period)
    )


def cluster_plug_habits(
    spark: SparkSession, data_dir: str, period: Period = ALL_HISTORY
) -> DataFrame:
    """Cluster vehicles by hourly plug-in profile into four segments, such as overnight and daytime users."""
    return segments.segment_profiles(
        segments.build_plug_profiles(read_telemetry(spark, data_dir, period))
    )


def plug_rhythm(
    spark: SparkSession, data_dir: str, period: Period = ALL_HISTORY
) -> DataFrame:
    """Measure the daily and weekly periodicity of each vehicle's plug state."""
    return rhythm.detect_plug_periodicity(read_telemetry(spark, data_dir, period))


def forecast_plugged_in(
    spark: SparkSession,
    data_dir: str,
    cut: datetime | None = None,
    period: Period = ALL_HISTORY,
) -> DataFrame:
    """Forecast each vehicle's plugged-in probability per block for 48 hours from ``cut`` (default: now)."""
    return forecasts.predict_plug_in_probabilities(
        read_telemetry(spark, data_dir, period), cut or start_of_current(BLOCK)
    )


def forecast_area_charging(
    spark: SparkSession,
    data_dir: str,
    cut: datetime | None = None,
    period: Period = ALL_HISTORY,
) -> DataFrame:
    """Forecast the number of charging vehicles per price area and block for 48 hours from ``cut`` (default: now)."""
    return forecasts.predict_area_charging(
        read_telemetry(spark, data_dir, period), cut or start_of_current(BLOCK)
    )


def predict_session_length(
    spark: SparkSession,
    data_dir: str,
    cut: datetime | None = None,
    period: Period = ALL_HISTORY,
) -> DataFrame:
    """Predict the duration, as of plug-in, of each session starting at or after ``cut`` (default: start of today)."""
    return session_length.predict_durations(
        read_telemetry(spark, data_dir, period), cut or start_of_current(DAY)
    )


def detect_abnormal_chargers(
    spark: SparkSession, data_dir: str, period: Period = ALL_HISTORY
) -> DataFrame:
    """Rank chargers by how far their heartbeats and statuses deviate from the fleet baseline."""
    return anomalies.rank_abnormal_chargers(read_telemetry(spark, data_dir, period))
