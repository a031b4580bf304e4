"""Connectivity outages per charger and grid area, derived from online sessions rather than raw heartbeats."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, unix_micros

from quarterwatt.functions.clock import HOUR, in_units, to_micros, shift
from quarterwatt.functions.reducers import max_by_weight, sum_where
from quarterwatt.operators.asof import asof_join
from quarterwatt.operators.blocks import union_by_name
from quarterwatt.operators.intervals import (
    compute_concurrency,
    duration_micros,
    split_at_midnight,
)
from quarterwatt.operators.series import next_value, running_count
from quarterwatt.plans import fleet
from quarterwatt.plans.connectivity import (
    HEARTBEAT_TIMEOUT,
    build_connection_intervals,
    next_session_start,
    build_online_sessions,
)
from quarterwatt.plans.statuses import STATUS_ORDER, status_events
from quarterwatt.session import checkpoint
from quarterwatt.sources.telemetry import Telemetry

# An area is down while more than half of its monitored chargers, and at least this many, are offline.
MIN_OFFLINE_CHARGERS = 2


def build_outage_intervals(sessions: DataFrame) -> DataFrame:
    """Return the gaps between online sessions, excluding time before a charger's first session or after its last."""
    gaps = sessions.select(
        "charger_id",
        col("ended_at").alias("lost_at"),
        next_session_start().alias("back_at"),
    )
    return gaps.where(col("back_at").isNotNull()).toDF(
        "charger_id", "started_at", "ended_at"
    )


def get_outages_with_status(data: Telemetry) -> DataFrame:
    """Return each outage with its duration and the charger's latest status on any connector as of its start."""
    outages = checkpoint(build_outage_intervals(build_online_sessions(data)))
    known_statuses = (
        status_events(data).where(col("status").isNotNull()).drop("connector_id")
    )
    return asof_join(
        outages, known_statuses, ["charger_id"], "started_at", STATUS_ORDER
    ).select(
        "charger_id",
        col("started_at").alias("offline_from"),
        col("ended_at").alias("offline_until"),
        in_units(duration_micros()).alias("offline_seconds"),
        col("match.status").alias("last_status"),
    )


def compute_daily_uptime(data: Telemetry) -> DataFrame:
    """Compute monitored time, online time, uptime ratio and the number of new outages per charger and date."""
    closed_intervals = build_connection_intervals(build_online_sessions(data)).where(
        col("ended_at").isNotNull()
    )
    is_online = col("is_charger_connected")
    monitored_micros = F.sum(duration_micros())
    online_micros = sum_where(is_online, duration_micros())
    return (
        split_at_midnight(closed_intervals.withColumn("began_at", col("started_at")))
        .groupBy("charger_id", "event_date")
        .agg(
            in_units(monitored_micros).alias("watched_seconds"),
            in_units(online_micros).alias("online_seconds"),
            (online_micros / monitored_micros).alias("uptime"),
            count_if(~is_online & (col("began_at") == col("started_at"))).alias(
                "outage_count"
            ),
        )
    )


def find_peak_outage_hours(data: Telemetry) -> DataFrame:
    """Find each charger's one-hour window with the most outages, to distinguish flapping from a single outage."""
    # Outages start more than one timeout apart, so this window frame never exceeds 120 rows.
    hour_window = (
        Window.partitionBy("charger_id")
        .orderBy(unix_micros("started_at"))
        .rangeBetween(0, to_micros(HOUR) - 1)
    )
    return (
        build_outage_intervals(build_online_sessions(data))
        .withColumn("drops", count("*").over(hour_window))
        .groupBy("charger_id")
        .agg(
            count("*").alias("drop_count"),
            F.max("drops").alias("worst_hour_drops"),
            max_by_weight("started_at", "drops").alias("worst_hour_start"),
        )
    )


def find_area_outages(data: Telemetry) -> DataFrame:
    """Find the intervals in which most monitored chargers in a grid area were offline simultaneously.

    A charger counts as monitored from its first heartbeat to its last.
    """
    sessions = build_online_sessions(data)
    monitored_intervals = sessions.groupBy("charger_id").agg(
        F.min("started_at").alias("started_at"),
        shift(F.max("ended_at"), -HEARTBEAT_TIMEOUT).alias("ended_at"),
    )
    intervals = union_by_name(
        monitored_intervals.withColumn("outage", lit(0)),
        build_outage_intervals(sessions).withColumn("outage", lit(1)),
    )
    weights = {"watched": 1 - col("outage"), "offline": col("outage")}
    counts = compute_concurrency(
        intervals.join(fleet.get_charger_grid_areas(data), "charger_id"),
        ["grid_area"],
        weights,
    )

    is_down = (col("offline") >= MIN_OFFLINE_CHARGERS) & (
        2 * col("offline") > col("watched")
    )
    return (
        counts.with_runs(is_down)
        .scan(
            run_no=running_count(col("opens_run")),
            next_change=next_value(col("changed_at")),
        )
        .where(is_down)
        .rows()
        .groupBy("grid_area", "run_no")
        .agg(
            F.min("changed_at").alias("started_at"),
            F.max("next_change").alias("ended_at"),
            F.max("offline").alias("peak_offline"),
        )
        .drop("run_no")
    )
