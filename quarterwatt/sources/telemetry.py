"""Container for the source tables passed to every job, with batch and streaming Parquet readers."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from quarterwatt.period import ALL_HISTORY, Period
from quarterwatt.sources import schemas
from quarterwatt.sources.schemas import SourceTable


class Telemetry:
    """The six source tables as DataFrames. Tables are loaded lazily, so only those a job reads need to exist."""

    def __init__(self, load_table: Callable[[SourceTable], DataFrame]):
        self.table = cache(load_table)

    @property
    def charger(self) -> DataFrame:
        return self.table(schemas.CHARGER)

    @property
    def vehicle(self) -> DataFrame:
        return self.table(schemas.VEHICLE)

    @property
    def vehicle_event(self) -> DataFrame:
        return self.table(schemas.VEHICLE_EVENT)

    @property
    def evse_status(self) -> DataFrame:
        return self.table(schemas.EVSE_STATUS)

    @property
    def heartbeat(self) -> DataFrame:
        return self.table(schemas.HEARTBEAT)

    @property
    def service_log(self) -> DataFrame:
        return self.table(schemas.SERVICE_LOG)

    def within(self, period: Period) -> "Telemetry":
        """Filter the three event tables to ``period``. Logs are not filtered because older preferences still apply."""

        def load_table(table: SourceTable) -> DataFrame:
            df = self.table(table)
            return (
                df.where(period.contains(table.event_time)) if table.event_time else df
            )

        return Telemetry(load_table)

    def replace(self, **overrides: DataFrame) -> "Telemetry":
        """Return a copy with the named tables replaced by the given DataFrames."""
        if unknown := overrides.keys() - {table.name for table in schemas.ALL_TABLES}:
            raise ValueError(f"No such input: {', '.join(sorted(unknown))}")
        return Telemetry(
            lambda table: (
                overrides[table.name] if table.name in overrides else self.table(table)
            )
        )


def read_telemetry(
    spark: SparkSession, data_dir: str, period: Period = ALL_HISTORY
) -> Telemetry:
    """Read each ``<data_dir>/<table>.parquet`` file or directory, filtering events to ``period``."""
    tables = Telemetry(
        lambda table: spark.read.schema(table.schema).parquet(
            f"{data_dir}/{table.name}.parquet"
        )
    )
    return tables if period == ALL_HISTORY else tables.within(period)


def write_telemetry(data: Telemetry, data_dir: str) -> None:
    """Export all sources to new Parquet tables under ``data_dir``, so jobs can reuse them without database access."""
    for table in schemas.ALL_TABLES:
        data.table(table).write.parquet(f"{data_dir}/{table.name}.parquet")


def stream_telemetry(
    spark: SparkSession, data_dir: str, max_files_per_batch: int = 1000
) -> Telemetry:
    """Read the events and logs under ``data_dir`` as file streams. Dimension tables remain static."""
    static_data = read_telemetry(spark, data_dir)

    def load_table(table: SourceTable) -> DataFrame:
        if table in schemas.DIMENSION_TABLES:
            return static_data.table(table)
        # By default, Spark ignores files modified more than a week before the newest file.
        reader = spark.readStream.options(
            maxFilesPerTrigger=max_files_per_batch, maxFileAge="36500d"
        )
        # A literal streaming path must be a directory; a brace glob can also match a single file.
        return reader.schema(table.schema).parquet(
            f"{data_dir}/{{{table.name}.parquet}}"
        )

    return Telemetry(load_table)
