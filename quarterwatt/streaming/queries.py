"""Entry points for running the streaming jobs on a folder of Parquet tables.

Each streams all available files and returns its result table. Pass the same ``folder`` again to resume
from its checkpoint and process only new files; by default, a new folder is created.
"""

from pyspark.sql import DataFrame, SparkSession

from quarterwatt.session import new_work_dir
from quarterwatt.sources.telemetry import stream_telemetry
from quarterwatt.streaming.chargers import (
    ConnectorStates,
    CurrentPreferences,
    OnlineSpells,
)
from quarterwatt.streaming.dataset import LiveDataset
from quarterwatt.streaming.job import StreamJob
from quarterwatt.streaming.vehicles import (
    AreaCharging,
    ConfirmedCharging,
    VehicleBlocks,
)


def stream_vehicle_blocks(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Aggregate vehicle reports into 15-minute blocks, updating them when late reports arrive."""
    return _process_available_data(VehicleBlocks, spark, data_dir, folder)


def stream_online_spells(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Group heartbeats into sessions of continuous connectivity."""
    return _process_available_data(OnlineSpells, spark, data_dir, folder)


def stream_current_preferences(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the current charging preference for each serial ID."""
    return _process_available_data(CurrentPreferences, spark, data_dir, folder)


def stream_connector_state(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return each connector's current status, unaffected by duplicate or out-of-order reports."""
    return _process_available_data(ConnectorStates, spark, data_dir, folder)


def stream_area_charging(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count charging vehicles per grid area over a one-hour sliding window."""
    return _process_available_data(AreaCharging, spark, data_dir, folder)


def stream_confirm_charging(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Cross-check each charger's Charging reports against vehicle reports from the same account."""
    return _process_available_data(ConfirmedCharging, spark, data_dir, folder)


def stream_charging_dataset(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build the charging dataset incrementally, using forward fill only."""
    return _process_available_data(LiveDataset, spark, data_dir, folder)


def _process_available_data(
    job_cls: type[StreamJob], spark: SparkSession, data_dir: str, folder: str | None
) -> DataFrame:
    return job_cls(
        spark,
        stream_telemetry(spark, data_dir),
        folder or new_work_dir(spark, job_cls.__name__),
    ).catch_up()
