"""Gap-based sessionization: each event in a session follows the previous one within a timeout."""

from collections.abc import Iterator
from datetime import timedelta
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, timestamp_micros, unix_micros

from quarterwatt.functions.clock import floor_time, to_micros

# A task merges buffered events into sessions once it has this many, or as many as it has sessions if that is more.
SIGNALS_PER_FOLD = 65_536
# Sessions far from the current event time are retained only for late events. Flush them above this count.
MAX_IDLE_SPELLS = 8_192
# Flush all sessions above this count to bound task memory regardless of the number of active keys.
MAX_HELD_SPELLS = 600_000


def spells(events: DataFrame, key: str, time_col: str, timeout: timedelta) -> DataFrame:
    """Return one row per session, from its first event (``started_at``) to one timeout after its last (``ended_at``).

    A gap exactly equal to the timeout continues the session. ``key`` must be an integer column.
    """
    return merge_sessions(
        compute_partial_sessions(events, key, time_col, timeout), key, timeout
    )


def compute_partial_sessions(
    events: DataFrame, key: str, time_col: str, timeout: timedelta
) -> DataFrame:
    """Pre-aggregate events into partial sessions within each partition, without a shuffle.

    When a file holds consecutive events for a key, this leaves hundreds of times fewer rows to shuffle than
    ``session_window`` or a lag would. Duplicates and bursts are always reduced, regardless of the data layout.
    """
    sessionize_partition = partial(fold_signals, gap=to_micros(timeout))
    return (
        events.where(col(key).isNotNull() & col(time_col).isNotNull())
        .select(col(key).cast("long"), unix_micros(time_col))
        .mapInArrow(
            sessionize_partition, "sender long, start long, end long, signal_count long"
        )
        .select(
            col("sender").alias(key),
            timestamp_micros("start").alias("started_at"),
            timestamp_micros("end").alias("ended_at"),
            "signal_count",
        )
    )


def merge_sessions(
    partial_sessions: DataFrame, key: str, timeout: timedelta
) -> DataFrame:
    """Merge overlapping or adjacent partial sessions, regardless of which partition or run produced them.

    Partial sessions that start in the same timeout-sized bucket always overlap, so they are aggregated first.
    This leaves at most one row per key and time bucket, however the events were distributed.
    """
    session_aggs = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("signal_count").alias("signal_count"),
    ]
    buckets_df = partial_sessions.groupBy(
        key, floor_time("started_at", timeout).alias("_cell")
    ).agg(*session_aggs)

    window = Window.partitionBy(key).orderBy("_cell")
    prev_max_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = prev_max_end.isNull() | (col("started_at") > prev_max_end)
    tagged_df = buckets_df.withColumn("_opens", is_new_session).withColumn(
        "_spell", count_if("_opens").over(window)
    )
    return tagged_df.groupBy(key, "_spell").agg(*session_aggs).drop("_spell")


def fold_signals(
    batches: Iterator[pa.RecordBatch], gap: int
) -> Iterator[pa.RecordBatch]:
    """Reduce (key, timestamp) batches to partial sessions, keeping session state in memory instead of all events."""
    column_names = ["sender", "start", "end", "signal_count"]
    buffer, num_sessions, num_pending = [], 0, 0
    for batch in batches:
        keys, timestamps = (column.to_numpy() for column in batch.columns)
        buffer.append(
            np.stack([keys, timestamps, timestamps + gap, np.ones_like(timestamps)])
        )
        num_pending += batch.num_rows
        if num_pending >= max(SIGNALS_PER_FOLD, num_sessions):
            buffer = [_merge_overlapping_sessions(buffer)]
            is_idle = _idle_session_mask(buffer[0], timestamps, gap)
            if is_idle.sum() > MAX_IDLE_SPELLS:
                yield pa.record_batch(
                    list(buffer[0].compress(is_idle, axis=1)), names=column_names
                )
                buffer = [buffer[0].compress(~is_idle, axis=1)]
            num_sessions, num_pending = buffer[0].shape[1], 0
            if num_sessions > MAX_HELD_SPELLS:
                yield pa.record_batch(list(buffer.pop()), names=column_names)
                num_sessions = 0
    if num_sessions or num_pending:
        yield pa.record_batch(
            list(_merge_overlapping_sessions(buffer)), names=column_names
        )


def _idle_session_mask(
    sessions: np.ndarray, timestamps: np.ndarray, gap: int
) -> np.ndarray:
    """Flag sessions more than ``gap`` away from the batch's median timestamp. The median is robust to outliers."""
    _, starts, ends, _ = sessions
    median_time = int(np.median(timestamps))
    return (ends < median_time - gap) | (starts > median_time + gap)


def _merge_overlapping_sessions(partial_sessions: list[np.ndarray]) -> np.ndarray:
    """Merge overlapping or adjacent sessions. Each array has four rows: keys, starts, ends and event counts."""
    keys, starts, ends, counts = columns = np.hstack(partial_sessions)
    sort_order = np.lexsort((starts, keys))
    for column in columns:
        column[:] = column[sort_order]
    is_same_key = keys[1:] == keys[:-1]
    if (is_same_key & (ends[1:] < ends[:-1])).any():
        # One session is nested in another. Sorting the ends independently preserves the union of the intervals.
        ends = ends[np.lexsort((ends, keys))]
    first_idx = np.flatnonzero(np.r_[True, ~is_same_key | (starts[1:] > ends[:-1])])
    last_idx = np.r_[first_idx[1:], len(starts)] - 1
    return np.stack(
        [
            keys[first_idx],
            starts[first_idx],
            ends[last_idx],
            np.add.reduceat(counts, first_idx),
        ]
    )
