"""Incrementally ingest log archives into a table of deduplicated preference events, reading each archive once."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from quarterwatt.functions.clock import utc_date
from quarterwatt.plans.preferences import EVENT_COLUMNS, read_preferences
from quarterwatt.sinks.tables import StoredTable
from quarterwatt.sources.log_folder import list_archives


class PreferenceArchive:
    """Two tables under one folder: the deduplicated ``events`` and a manifest of the ``archives`` ingested per run.

    A run writes its manifest before merging the events, but the manifest only takes effect once the events table
    has committed that run. If the job is interrupted in between, the next run picks up the same archives.
    Archives must be immutable once they arrive.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._events = StoredTable(spark, f"{folder}/events", "event_date")
        self._archives = f"{folder}/archives"

    def read(self) -> DataFrame:
        """Return each distinct event with its line count, file count and first source file."""
        return self._events.read().select(
            *EVENT_COLUMNS, "line_count", "file_count", "first_file"
        )

    def ingest(self, log_folder: str) -> list[str]:
        """Ingest the unprocessed archives in ``log_folder`` and return their file names."""
        last_committed_run = self._events.position or 0
        pending_df = self._as_table(list_archives(self._spark, log_folder))
        if last_committed_run:
            manifest_df = self._spark.read.schema("file_name string, run long").parquet(
                self._archives
            )
            pending_df = pending_df.join(
                manifest_df.where(col("run") <= last_committed_run), "file_name", "anti"
            )
        file_names = sorted(row.file_name for row in pending_df.collect())

        if file_names or not last_committed_run:
            run_id = last_committed_run + 1
            self._as_table(file_names).write.parquet(
                f"{self._archives}/run={run_id}", mode="overwrite"
            )
            events = read_preferences(self._spark, log_folder, file_names)
            self._events.merge(
                _count_events_per_file(events), run_id, _merge_event_counts
            )
        return file_names

    def _as_table(self, file_names: list[str]) -> DataFrame:
        return self._spark.createDataFrame(
            pa.table({"file_name": pa.array(file_names, pa.string())})
        )


def _count_events_per_file(events: DataFrame) -> DataFrame:
    return events.groupBy(
        *EVENT_COLUMNS,
        utc_date("event_at").alias("event_date"),
        col("file_name").alias("first_file"),
    ).agg(count("*").alias("line_count"), lit(1).cast("long").alias("file_count"))


def _merge_event_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*EVENT_COLUMNS, "event_date").agg(
        F.sum("line_count").alias("line_count"),
        F.sum("file_count").alias("file_count"),
        F.min("first_file").alias("first_file"),
    )
