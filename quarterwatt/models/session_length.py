"""Predict at plug-in how long a vehicle will stay connected.

Drivers tend to leave at regular times regardless of when they arrived, so the model learns session end times
rather than durations, separately for each daypart of the plug-in (morning, evening and night).
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, count, greatest, lit, median

from quarterwatt.functions.clock import (
    MINUTE,
    in_units,
    timestamp_literal,
    micros_between,
    micros_into,
    shift,
    slot_of_day,
    whole_units,
)
from quarterwatt.session import checkpoint
from quarterwatt.sources.telemetry import Telemetry
from quarterwatt.utilisation.sessions import SESSION_KEYS, build_plug_in_sessions

# Dayparts start at 06:00, 14:00 and 22:00 UTC.
FIRST_DAYPART_START = timedelta(hours=6)
DAYPART_LENGTH = timedelta(hours=8)


def predict_durations(data: Telemetry, cutoff: datetime) -> DataFrame:
    """Return ``predicted_hours`` for sessions starting at or after ``cutoff``, trained on those that ended before it.

    Each vehicle's median end time is shrunk towards the fleet median, which is weighted as one session.
    """
    shifted_time = shift("plugged_at", -FIRST_DAYPART_START)
    daypart_cols = {
        "part": slot_of_day(shifted_time, DAYPART_LENGTH),
        "into_part": micros_into(shifted_time, DAYPART_LENGTH),
    }
    sessions = checkpoint(
        build_plug_in_sessions(data).select(*SESSION_KEYS, "plugged_at", "unplugged_at")
    ).withColumns(daypart_cols)

    # An exact median buffers one count per distinct value; whole minutes bound the cardinality by the time range.
    duration = micros_between("plugged_at", "unplugged_at")
    training_sessions = sessions.where(col("unplugged_at") < timestamp_literal(cutoff))
    vehicle_stats = training_sessions.groupBy("vehicle_id", "part").agg(
        median(whole_units(col("into_part") + duration, MINUTE)).alias("own_end"),
        count("*").alias("own_sessions"),
    )
    fleet_stats = vehicle_stats.groupBy("part").agg(
        median("own_end").alias("fleet_end")
    )
    fallback_minutes = training_sessions.select(
        median(whole_units(duration, MINUTE))
    ).scalar()

    weighted_end = (col("own_end") * col("own_sessions") + col("fleet_end")) / (
        col("own_sessions") + 1
    )
    minutes = coalesce(
        coalesce(weighted_end, "fleet_end") - in_units(col("into_part"), MINUTE),
        fallback_minutes,
    )
    return (
        sessions.where(col("plugged_at") >= timestamp_literal(cutoff))
        .join(vehicle_stats, ["vehicle_id", "part"], "left")
        # Safe to broadcast: one row per daypart.
        .join(broadcast(fleet_stats), "part", "left")
        .select(
            *SESSION_KEYS,
            "plugged_at",
            greatest(minutes / 60, lit(0.0)).alias("predicted_hours")
        )
    )
