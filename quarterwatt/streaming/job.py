"""Base class for streaming jobs, each with its own folder, checkpoint and result table."""

import json
from abc import ABC, abstractmethod
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quarterwatt.files import Folder
from quarterwatt.functions.clock import HOUR
from quarterwatt.session import create_empty_df
from quarterwatt.sinks.tables import StoredTable, bucket_partition, hour_partition
from quarterwatt.sources.telemetry import Telemetry

# Micro-batch IDs start at 0; this sentinel is used to initialise the table when a stream has had no input yet.
EMPTY_BATCH_ID = -1

# Partition column names for tables partitioned by time and by device, respectively.
HOURS, BUCKET = "first_hour", "bucket"


@dataclass(frozen=True)
class Layout:
    """Partition granularity for a job's tables. A micro-batch rewrites only the partitions it affects."""

    hours: int = 6
    buckets: int = 16

    def by_time(self, time_col: Column | str) -> Column:
        return hour_partition(time_col, self.hours * HOUR).alias(HOURS)

    def by_device(self, key: str) -> Column:
        return bucket_partition(key, self.buckets).alias(BUCKET)


class StreamJob(ABC):
    """Base class for jobs that consume the streams in ``data`` and maintain ``<folder>/table``.

    The table records the last committed batch ID. Spark replays an incomplete batch with the same
    ID and rows, which gives exactly-once processing across restarts.
    """

    partition_by: str
    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        data: Telemetry,
        folder: str,
        layout: Layout = Layout(),
    ):
        """Initialise the job. ``layout`` applies only to a new folder; an existing folder keeps its saved layout."""
        self.spark = spark
        self.data = data
        self.folder = folder
        job_folder = Folder(spark, folder)
        if not job_folder.has("layout.json"):
            job_folder.create_text("layout.json", json.dumps(asdict(layout)))
        self.layout = Layout(**json.loads(job_folder.read_text("layout.json")))

    @abstractmethod
    def stream(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to ``apply``."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int, table: StoredTable) -> None:
        """Apply the micro-batch to ``table`` and commit ``batch_id``. Any preceding writes must be idempotent."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval``, such as ``"5 minutes"``.

        Without an interval, the query processes all available data and stops.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.stream()
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._apply_once)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available input and return the result table."""
        self.start().awaitTermination()
        if self._open_table().position is None:
            self._apply_once(
                create_empty_df(self.spark, self.stream().schema), EMPTY_BATCH_ID
            )
        return self.result()

    def result(self) -> DataFrame:
        """Read the current result table. During a write, some partitions may be one micro-batch ahead of others."""
        return self._open_table(read_only=True).read().drop(self.partition_by)

    def totals(self, name: str) -> StoredTable:
        """Open an auxiliary, time-partitioned table holding the state needed to merge late-arriving rows."""
        return StoredTable(self.spark, f"{self.folder}/{name}", HOURS)

    def _open_table(self, read_only: bool = False) -> StoredTable:
        return StoredTable(
            self.spark, f"{self.folder}/table", self.partition_by, read_only
        )

    def _apply_once(self, batch: DataFrame, batch_id: int) -> None:
        table = self._open_table()
        if table.has_applied(batch_id):
            # Force a no-op write, because a stateful stream only commits its state when the batch is evaluated.
            batch.write.save(format="noop", mode="append")
        else:
            self.apply(batch, batch_id, table)
