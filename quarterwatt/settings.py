"""Performance tuning limits, configurable per session through Spark settings. None affects query results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

# A hot key is spread over this many tasks per shuffle partition, so that its tasks are smaller than the others.
TASKS_PER_PARTITION = 4


@dataclass(frozen=True)
class ConfigLimit:
    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# A series is split into chunks if it exceeds this row count, or if it reaches a tenth of it and exceeds
# the per-core share of rows.
MAX_SERIES_ROWS = ConfigLimit("spark.quarterwatt.maxSeriesRows", 1_000_000)
# A join key whose fan-out exceeds this limit is spread across multiple tasks.
MAX_FAN_OUT = ConfigLimit("spark.quarterwatt.maxFanOut", 100)
# A fan-out target table larger than this is not broadcast.
MAX_BROADCAST_BYTES = ConfigLimit("spark.quarterwatt.maxBroadcastBytes", 32 * 2**20)
# Target row count per task when sorting dense rows for export or rewriting them in a table.
ROWS_PER_WRITE_TASK = ConfigLimit("spark.quarterwatt.rowsPerWritingTask", 1_000_000)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_task_count(spark: SparkSession, total_size: int, max_per_task: int) -> int:
    """Return the task count needed to stay within ``max_per_task``, with at least one task per shuffle partition."""
    return max(get_shuffle_partitions(spark), -(-total_size // max_per_task))


def get_hot_key_task_count(spark: SparkSession) -> int:
    """Return the number of tasks for hot keys, which is also the maximum number of keys treated as hot.

    The cap bounds the data collected to the driver. It has no performance cost, since a key outside the top N
    holds less than 1/N of the rows and fits in a regular task.
    """
    return TASKS_PER_PARTITION * get_shuffle_partitions(spark)
