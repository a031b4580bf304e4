"""Resampling of irregular events onto a regular grid.

Most blocks repeat the previous block's values, so these operators work on run-length encoded *spans*: rows valid
from ``time_block`` to ``last_block``, inclusive. Filling, alignment and joins run on this compact form, and
``expand_spans`` explodes it into individual blocks as the final step, without an extra shuffle.

Events are aggregated into blocks before any window function runs, so a series has at most one row per time block
regardless of its key's event volume.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    timestamp_micros,
    when,
)

from quarterwatt.functions.clock import (
    BLOCK,
    DAY,
    floor_time,
    micros_between,
    shift,
    time_steps,
    utc_date,
    whole_units,
)

# Caps the array size in ``expand_spans``, even if a mistyped year produces a span of centuries.
MAX_BLOCKS_PER_ARRAY = 4096


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def reduce_blocks(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    aggregations: Mapping[str, Column],
    step: timedelta = BLOCK,
) -> DataFrame:
    """Aggregate events to one row per key and non-empty block, dropping events with a null timestamp or key."""
    return (
        events.where(reduce(lambda a, b: a & b, map(isnotnull, [*keys, time_col])))
        .groupBy(*keys, floor_time(time_col, step).alias("time_block"))
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )


def to_spans(
    blocks: DataFrame, keys: Sequence[str], step: timedelta = BLOCK
) -> DataFrame:
    """Convert each block to a span that lasts until the key's next block, forward-filling nulls."""
    return blocks.select(*_span_columns(blocks, keys, step))


def align_series(
    spine: DataFrame,
    others: Sequence[DataFrame],
    keys: Sequence[str],
    step: timedelta = BLOCK,
) -> DataFrame:
    """As-of join sparse block series over the time range of ``spine`` in a single shuffle.

    A new span starts wherever any series has a row. Values from before the spine's first block are forward-filled.
    """
    # Repartition each series separately so their stages finish independently; the union preserves the partitioning.
    tagged_spine = spine.withColumn("_spine_block", col("time_block"))
    changes = union_by_name(
        *(series.repartition(*keys) for series in (tagged_spine, *others))
    )
    unbounded_window = _series_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    spine_end = F.max("_spine_block").over(unbounded_window).alias("_spine_end")
    spans = changes.select(*_span_columns(changes, keys, step), spine_end).where(
        col("_spine_block").isNotNull()
    )
    return clip(spans, last=col("_spine_end")).drop("_spine_block", "_spine_end")


def clip(
    spans: DataFrame, first: Column | None = None, last: Column | None = None
) -> DataFrame:
    """Clip spans to the block range from ``first`` to ``last``, inclusive."""
    if first is not None:
        spans = spans.withColumn("time_block", greatest("time_block", first))
    if last is not None:
        spans = spans.withColumn("last_block", least("last_block", last))
    return spans.where(col("last_block") >= col("time_block"))


def split_by_date(spans: DataFrame, step: timedelta = BLOCK) -> DataFrame:
    """Split spans at UTC midnight and add a ``block_date`` column."""
    day = timestamp_micros("_day")
    daily_spans = spans.withColumn(
        "_day", explode(time_steps(floor_time("time_block", DAY), "last_block", DAY))
    )
    return (
        clip(daily_spans, day, shift(day, DAY - step))
        .withColumn("block_date", utc_date(day))
        .drop("_day")
    )


def add_end_markers(
    blocks: DataFrame, keys: Sequence[str], step: timedelta = BLOCK
) -> DataFrame:
    """Append a copy of each series' last row one block later, with ``has_ended`` set to mark where forward fill ends."""
    is_last = lead("time_block").over(_series_window(keys)).isNull()
    end_flags = when(is_last, lit([False, True])).otherwise(lit([False]))
    return (
        blocks.withColumn("has_ended", end_flags)
        .withColumn("has_ended", explode("has_ended"))
        .withColumn(
            "time_block",
            when(col("has_ended"), shift("time_block", step)).otherwise(
                col("time_block")
            ),
        )
    )


def block_count(step: timedelta = BLOCK) -> Column:
    """Return the number of blocks in a span."""
    return whole_units(micros_between("time_block", "last_block"), step) + 1


def expand_spans(spans: DataFrame, step: timedelta = BLOCK) -> DataFrame:
    """Explode each span into one row per block."""
    stride = step * MAX_BLOCKS_PER_ARRAY
    stride_start = timestamp_micros("_stride")
    stride_end = least(shift(stride_start, stride - step), "last_block")
    return (
        spans.withColumn(
            "_stride", explode(time_steps("time_block", "last_block", stride))
        )
        .withColumn("_block", explode(time_steps(stride_start, stride_end, step)))
        .withColumn("time_block", timestamp_micros("_block"))
        .drop("_stride", "_block", "last_block")
    )


def expand_by_date(
    daily_spans: DataFrame, keys: Sequence[str], step: timedelta = BLOCK
) -> DataFrame:
    """Expand ``split_by_date`` output into balanced partitions with few dates each, for date-partitioned writes.

    The spans are read twice, so they should be cached or checkpointed.
    """
    return expand_spans(daily_spans.repartitionByRange("block_date", *keys), step)


def resample(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    aggregations: Mapping[str, Column],
    step: timedelta = BLOCK,
) -> DataFrame:
    """Resample events to one row per key and block, from the key's first event to its last.

    ``aggregations`` maps each output column to an aggregate expression. Nulls and empty blocks are
    forward-filled per key; leading nulls are preserved.
    """
    return expand_spans(
        to_spans(reduce_blocks(events, keys, time_col, aggregations, step), keys, step),
        step,
    )


def densify(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    aggregations: Mapping[str, Column],
    step: timedelta = BLOCK,
) -> DataFrame:
    """Like ``resample``, but for counts and sums: empty blocks are zero-filled instead of forward-filled.

    ``blocks_since_report`` is the number of blocks since the latest block with events.
    """
    observed = reduce_blocks(events, keys, time_col, aggregations, step).withColumn(
        "_observed", col("time_block")
    )
    age = whole_units(micros_between("_observed", "time_block"), step)
    return expand_spans(
        to_spans(observed.fillna(0, list(aggregations)), keys, step), step
    ).select(
        *keys,
        "time_block",
        *(when(age == 0, col(name)).otherwise(0).alias(name) for name in aggregations),
        age.alias("blocks_since_report"),
    )


def _series_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("time_block")


def _span_columns(
    blocks: DataFrame, keys: Sequence[str], step: timedelta
) -> list[Column | str]:
    """Build the span columns. If rows share a block, the last merges their values and the rest become empty spans."""
    window = _series_window(keys)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_block = coalesce(
        shift(lead("time_block").over(window), -step), "time_block"
    ).alias("last_block")
    value_cols = [name for name in blocks.columns if name not in (*keys, "time_block")]
    return [
        *keys,
        "time_block",
        last_block,
        *(F.last(name, True).over(running_window).alias(name) for name in value_cols),
    ]
