"""Operators on half-open intervals, from ``started_at`` (inclusive) to ``ended_at`` (exclusive)."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)

from quarterwatt.functions.clock import (
    BLOCK,
    DAY,
    MICROSECOND,
    floor_time,
    micros_between,
    shift,
    time_steps,
    utc_date,
)
from quarterwatt.operators.blocks import union_by_name
from quarterwatt.operators.series import OrderedSeries, running_sum
from quarterwatt.session import checkpoint


def duration_micros() -> Column:
    return micros_between("started_at", "ended_at")


def events_to_intervals(
    events: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    step: timedelta = BLOCK,
) -> DataFrame:
    """Convert each event to an interval ending at the key's next event, or at the end of its block if there is none.

    ``order_cols`` is the time column followed by tie-breakers. Events with the same key and timestamp are
    deduplicated, keeping the last.
    """
    time_col = order_cols[0]
    deduplicated = OrderedSeries.of(events, keys, order_cols).last_per(time_col).rows()
    return deduplicated.select(
        *(name for name in events.columns if name not in order_cols),
        col(time_col).alias("started_at"),
        coalesce("next_at", shift(floor_time(time_col, step), step)).alias("ended_at"),
    )


def split_at_midnight(intervals: DataFrame) -> DataFrame:
    """Split non-empty intervals into one row per UTC date and add an ``event_date`` column."""
    days = time_steps(
        floor_time("started_at", DAY), shift("ended_at", -MICROSECOND), DAY
    )
    day = timestamp_micros("_day")
    daily_cols = {
        "event_date": utc_date(day),
        "started_at": greatest("started_at", day),
        "ended_at": least("ended_at", shift(day, DAY)),
    }
    return (
        intervals.withColumn("_day", explode(days)).withColumns(daily_cols).drop("_day")
    )


def compute_block_overlaps(intervals: DataFrame, step: timedelta = BLOCK) -> DataFrame:
    """Compute ``overlap_micros`` for the first, second and last block that each non-empty interval overlaps.

    Interior blocks are fully covered, so their values can be forward-filled from the second block. This keeps
    the cost per interval independent of its duration.
    """
    first = floor_time("started_at", step)
    last = floor_time(shift("ended_at", -MICROSECOND), step)
    blocks = array_distinct(array(first, least(shift(first, step), last), last))
    overlap = micros_between(
        greatest("started_at", "time_block"),
        least("ended_at", shift("time_block", step)),
    )
    return (
        intervals.withColumn("time_block", explode(blocks))
        .withColumn("overlap_micros", overlap)
        .drop("started_at", "ended_at")
    )


def ends(intervals: DataFrame) -> DataFrame:
    """Explode each interval into its two endpoints (``changed_at``), with ``sign`` 1 for the start and -1 for the end."""
    endpoints = array(
        struct(col("started_at").alias("changed_at"), lit(1).alias("sign")),
        struct(col("ended_at").alias("changed_at"), lit(-1).alias("sign")),
    )
    return intervals.select("*", inline(endpoints))


def compute_weight_deltas(
    intervals: DataFrame, keys: Sequence[str], weights: Mapping[str, Column]
) -> DataFrame:
    """Compute the net change in the total weight of active intervals per key and ``changed_at`` timestamp."""
    deltas = (
        F.sum(col("sign") * weight).alias(name) for name, weight in weights.items()
    )
    return ends(intervals).groupBy(*keys, "changed_at").agg(*deltas)


def compute_concurrency(
    intervals: DataFrame, keys: Sequence[str], weights: Mapping[str, Column]
) -> OrderedSeries:
    """Compute the total weight of each key's active intervals as of every interval endpoint (``changed_at``).

    Uses a sweep line (a running sum of start and end deltas), which avoids a self-join.
    """
    deltas = compute_weight_deltas(
        intervals, keys, {f"{name}_step": weight for name, weight in weights.items()}
    )
    series = OrderedSeries.of(checkpoint(deltas), keys, ["changed_at"])
    return series.scan(**{name: running_sum(col(f"{name}_step")) for name in weights})


def add_covered_time(
    windows: DataFrame, intervals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``covered_micros``, each distinct window's total overlap with the disjoint ``intervals``.

    Cumulative coverage at time t is the sum of sign * (t - changed_at) over all earlier interval endpoints,
    computed from two running sums. A window's overlap is the coverage at its end minus that at its start, which
    avoids a range join. Both inputs are read twice; checkpoint any that is expensive.
    """
    time_micros = unix_micros("changed_at")
    deltas = ends(intervals).select(*keys, "changed_at", col("sign").alias("_step"))
    timeline = OrderedSeries.of(
        union_by_name(ends(windows), deltas), keys, ["changed_at"]
    )
    running_totals = timeline.scan(
        _open=running_sum(col("_step")), _offset=running_sum(col("_step") * time_micros)
    ).rows()
    cumulative_coverage = col("_open") * time_micros - col("_offset")
    return (
        running_totals.where(col("sign").isNotNull())
        .groupBy(*windows.columns)
        .agg(F.sum(-col("sign") * cumulative_coverage).alias("covered_micros"))
    )
