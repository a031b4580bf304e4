"""Query entry points that run the table maintenance jobs on a folder of Parquet tables.

Each job writes its tables to ``folder``, which defaults to a new directory. Pass the same folder again to resume.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quarterwatt.functions.clock import DAY
from quarterwatt.incremental.stored_dataset import (
    StoredDataset,
    UncutSources,
    compute_daily_checksums,
)
from quarterwatt.incremental.vehicle_series import VehicleSeriesStore
from quarterwatt.period import ALL_HISTORY, Period
from quarterwatt.session import new_work_dir
from quarterwatt.sources.telemetry import read_telemetry


def backfill_dataset_by_day(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    period: Period = ALL_HISTORY,
) -> DataFrame:
    """Backfill the charging dataset into daily partitions and return checksums of the stored data."""
    dataset = StoredDataset(spark, folder or new_work_dir(spark, "dataset"))
    dataset.backfill(read_telemetry(spark, data_dir, period))
    return compute_daily_checksums(dataset.read())


def refresh_stored_dataset(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    reference_date: datetime | None = None,
    history_days: int | None = None,
) -> DataFrame:
    """Refresh a stored dataset to cover the ``history_days`` before ``reference_date`` and return the changes.

    Defaults to all history up to now. A new table is first backfilled as of the previous day.
    """
    telemetry = read_telemetry(spark, data_dir)
    period = Period.looking_back(reference_date, history_days)
    dataset = StoredDataset(spark, folder or new_work_dir(spark, "rolling-dataset"))
    shared_sources = None
    if dataset.is_new:
        shared_sources = UncutSources.of(telemetry)
        dataset.backfill(
            telemetry.within(Period.looking_back(period.end - DAY, history_days)),
            days_per_step=None,
            uncut=shared_sources,
        )
    return dataset.refresh(telemetry.within(period), shared_sources)


def upsert_vehicle_blocks(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    batch_count: int = 3,
    period: Period = ALL_HISTORY,
) -> DataFrame:
    """Upsert unprocessed vehicle reports into the stored series in batches and return the series."""
    telemetry = read_telemetry(spark, data_dir, period)
    store = VehicleSeriesStore(
        spark, folder or new_work_dir(spark, "vehicle-series"), telemetry
    )
    store.catch_up(telemetry.vehicle_event, batch_count)
    return store.read()


def purge_removed_devices(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Delete the history of removed chargers and vehicles from a stored dataset and return an audit row per series.

    A new table is first backfilled with all history, so it has nothing to purge.
    """
    telemetry = read_telemetry(spark, data_dir)
    dataset = StoredDataset(spark, folder or new_work_dir(spark, "dataset"))
    if dataset.is_new:
        dataset.backfill(telemetry, days_per_step=None)
    return dataset.purge(telemetry)
