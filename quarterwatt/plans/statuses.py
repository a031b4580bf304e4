"""Time series of the status reported by each charger connector."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from quarterwatt.functions.charging import is_identified
from quarterwatt.functions.clock import floor_time, in_units
from quarterwatt.functions.reducers import max_by_weight
from quarterwatt.operators.intervals import compute_block_overlaps, events_to_intervals
from quarterwatt.sources.telemetry import Telemetry

CONNECTOR_KEYS = ("charger_id", "connector_id")
STATUS_ORDER = ("event_at", "seq")


def status_events(data: Telemetry) -> DataFrame:
    """Return timestamped status events for identified chargers. Connector ID and status may be null."""
    return data.evse_status.where(
        col("updated_at").isNotNull() & is_identified()
    ).select(
        "seq",
        col("updated_at").alias("event_at"),
        *CONNECTOR_KEYS,
        col("new_status").alias("status")
    )


def status_reports(data: Telemetry) -> DataFrame:
    """Return status events with a non-null connector ID and status."""
    return status_events(data).where(
        col("connector_id").isNotNull() & col("status").isNotNull()
    )


def build_status_report_intervals(data: Telemetry) -> DataFrame:
    """Build each report's validity interval, ending at the next report or, if none, at the end of its block."""
    return events_to_intervals(status_reports(data), CONNECTOR_KEYS, STATUS_ORDER)


def tally_statuses(events: DataFrame) -> DataFrame:
    """Count events per connector, block and status as ``weight``. A null status only marks the block as present."""
    return (
        events.where(col("connector_id").isNotNull())
        .groupBy(*CONNECTOR_KEYS, floor_time("event_at").alias("time_block"), "status")
        .agg(count("*").alias("weight"))
    )


def merge_tallies(tallies: DataFrame) -> DataFrame:
    return tallies.groupBy(*CONNECTOR_KEYS, "time_block", "status").agg(
        F.sum("weight").alias("weight")
    )


def select_dominant_status(tallies: DataFrame) -> DataFrame:
    """Return each block's highest-weighted status and its weight, breaking ties in ascending code point order."""
    # Repartition by charger so this aggregation and all downstream windows share one shuffle.
    return (
        tallies.repartition("charger_id")
        .groupBy(*CONNECTOR_KEYS, "time_block")
        .agg(
            max_by_weight("status", "weight").alias("status"),
            F.max("weight").alias("weight"),
        )
    )


def get_most_frequent_status(data: Telemetry) -> DataFrame:
    """Return the most frequent status for each block in which a connector reported."""
    return select_dominant_status(tally_statuses(status_events(data))).drop("weight")


def get_longest_held_status(data: Telemetry) -> DataFrame:
    """Return the longest-held status and its ``held_seconds`` per connector and block.

    The result is sparse: an omitted block has the same values as the previous block.
    """
    durations = merge_tallies(
        compute_block_overlaps(build_status_report_intervals(data)).withColumnRenamed(
            "overlap_micros", "weight"
        )
    )
    return (
        select_dominant_status(durations)
        .withColumn("held_seconds", in_units(col("weight")))
        .drop("weight")
    )
