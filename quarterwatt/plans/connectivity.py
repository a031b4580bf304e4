"""The connectivity series: a charger is considered online for 30 seconds after each heartbeat."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, coalesce, col, inline, lead, lit, struct

from quarterwatt.functions.charging import is_identified
from quarterwatt.functions.clock import BLOCK, floor_time, in_units, to_micros, shift
from quarterwatt.functions.reducers import majority_vote, sum_where
from quarterwatt.operators.blocks import reduce_blocks
from quarterwatt.operators.intervals import compute_block_overlaps, ends
from quarterwatt.operators.series import OrderedSeries, previous_value
from quarterwatt.operators.spells import spells
from quarterwatt.sources.telemetry import Telemetry

HEARTBEAT_TIMEOUT = timedelta(seconds=30)
# Under the duration rule, a block counts as connected unless the charger was offline for longer than this.
MAX_OFFLINE_PER_BLOCK = BLOCK / 2


def get_valid_heartbeats(data: Telemetry) -> DataFrame:
    """Return heartbeats with a non-null timestamp and a valid charger ID."""
    return data.heartbeat.where(col("recorded_at").isNotNull() & is_identified())


def get_heartbeats_with_neighbours(data: Telemetry) -> DataFrame:
    """Return deduplicated heartbeats with the charger's previous and next heartbeat timestamps."""
    series = OrderedSeries.of(
        get_valid_heartbeats(data), ["charger_id"], ["recorded_at"]
    ).last_per("recorded_at")
    heartbeats_df = series.scan(previous_at=previous_value(col("recorded_at"))).rows()
    return heartbeats_df.select("charger_id", "recorded_at", "previous_at", "next_at")


def build_online_sessions(
    data: Telemetry, timeout: timedelta = HEARTBEAT_TIMEOUT
) -> DataFrame:
    """Sessionize heartbeats into intervals in which each charger was continuously online.

    A session lasts at least one timeout, so the number of sessions per charger is bounded by the time range.
    A regular window over the result is therefore safe even when the heartbeats are heavily skewed.
    """
    return spells(get_valid_heartbeats(data), "charger_id", "recorded_at", timeout)


def next_session_start() -> Column:
    """Return a window expression for the start of the charger's next session, or null for its last session."""
    return lead("started_at").over(
        Window.partitionBy("charger_id").orderBy("started_at")
    )


def get_connection_transitions(sessions: DataFrame) -> DataFrame:
    """Return a connect event at the start of each session and a disconnect event at its end."""
    is_connect = (col("sign") > 0).alias("is_charger_connected")
    return ends(sessions).select(
        col("changed_at").alias("event_at"), "charger_id", is_connect
    )


def build_connection_intervals(sessions: DataFrame) -> DataFrame:
    """Return each charger's online and offline intervals. The final offline interval has a null ``ended_at``."""

    def make_interval(start_col: str, end_col: str, is_connected: bool) -> Column:
        flag = lit(is_connected).alias("is_charger_connected")
        return struct(
            col(start_col).alias("started_at"), col(end_col).alias("ended_at"), flag
        )

    intervals = array(
        make_interval("started_at", "ended_at", True),
        make_interval("ended_at", "_back_at", False),
    )
    return sessions.withColumn("_back_at", next_session_start()).select(
        "charger_id", inline(intervals)
    )


def connected_by_majority(sessions: DataFrame) -> DataFrame:
    """Return the blocks that contain transitions, marked as connected if connects outnumber disconnects.

    A single brief outage is a tie and evaluates to false, which is then forward-filled through later blocks
    with uninterrupted heartbeats. ``connected_by_duration`` does not have this limitation.
    """
    reducers = {"is_charger_connected": majority_vote("is_charger_connected")}
    return reduce_blocks(
        get_connection_transitions(sessions), ["charger_id"], "event_at", reducers
    )


def connected_by_duration(sessions: DataFrame) -> DataFrame:
    """Derive each block's connectivity from ``disconnected_seconds``. Omitted blocks repeat the previous block."""
    block_end = shift(floor_time("started_at"), BLOCK)
    intervals_df = build_connection_intervals(sessions).withColumn(
        "ended_at", coalesce("ended_at", block_end)
    )
    offline_micros = sum_where(~col("is_charger_connected"), "overlap_micros")
    return (
        compute_block_overlaps(intervals_df)
        .groupBy("charger_id", "time_block")
        .agg(
            in_units(offline_micros).alias("disconnected_seconds"),
            (offline_micros <= to_micros(MAX_OFFLINE_PER_BLOCK)).alias(
                "is_charger_connected"
            ),
        )
    )
