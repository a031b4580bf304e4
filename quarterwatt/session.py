"""Spark session configuration and helpers for materializing intermediate results in shared storage."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    # Results do not depend on the session time zone; this only makes timestamps display in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has Parquet statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Spans are compact but expensive to process, so even small shuffle partitions justify their own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Let AQE coalesce a small cached micro-batch into fewer tasks.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # The dataset alone generates more classes than the default cache holds, and eviction loses JIT optimizations.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every expression makes large plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "quarterwatt") -> SparkSession.Builder:
    """Return a session builder with the recommended settings. The library also works with any other session."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


@contextmanager
def with_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``), which must be accessible to all executors.

    If none is configured, local sessions fall back to a temporary directory and others raise ``ValueError``.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    )
    if not checkpoint_dir and not context.master.startswith("local"):
        raise ValueError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(
            checkpoint_dir or tempfile.mkdtemp(prefix="quarterwatt-")
        )
    return (checkpoint_dir or context.getCheckpointDir()).rstrip("/")


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def staged(rows: DataFrame, prefix: str, partition_by: str | None = None) -> DataFrame:
    """Materialize ``rows`` as a Parquet table in the shared directory and read it back.

    Unlike a checkpoint, the table is compressed, supports pruning on read, and gives the optimizer size statistics.
    """
    path = new_work_dir(rows.sparkSession, prefix)
    rows.write.parquet(path, compression="zstd", partitionBy=partition_by)
    staged_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return staged_df.select(rows.columns) if partition_by else staged_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within the context and unpersist on exit. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so unions and joins with it are optimized away."""
    return (
        spark.range(1)
        .select(*(lit(None).cast(c.dataType).alias(c.name) for c in schema))
        .limit(0)
    )
