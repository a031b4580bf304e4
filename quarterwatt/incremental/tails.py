"""Incremental updates of forward-filled series. A new event only changes a series' tail, from some block onward."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, pmod, unix_date, when, xxhash64

from quarterwatt.functions.clock import BLOCK, DAY, shift
from quarterwatt.operators.blocks import (
    clip,
    expand_spans,
    expand_by_date,
    split_by_date,
)
from quarterwatt.operators.joins import broadcast_if_small
from quarterwatt.plans.fleet import PAIR_KEYS
from quarterwatt.session import cached
from quarterwatt.settings import ROWS_PER_WRITE_TASK, get_shuffle_partitions
from quarterwatt.sinks.tables import (
    StoredTable,
    filter_partitions,
    get_partition_values,
)


def find_first_affected_block(
    blocks: DataFrame, keys: Sequence[str], is_new: Column
) -> DataFrame:
    """For each series with new rows, return the first block that may differ from the stored data as ``since``.

    This is the first block with a new row or, if that is past the previous end of the series, the first block of
    the gap in between.
    """
    return (
        blocks.groupBy(*keys)
        .agg(
            F.min(when(is_new, col("time_block"))).alias("first_new"),
            F.max(when(~is_new, col("time_block"))).alias("last_old"),
        )
        .where(col("first_new").isNotNull())
        .select(*keys, least("first_new", shift("last_old", BLOCK)).alias("since"))
    )


def replace_tails(
    table: StoredTable,
    spans: DataFrame,
    affected_series: DataFrame,
    pairs: DataFrame,
    position: int,
    max_rows_per_day: int | None = None,
) -> None:
    """Replace the stored rows of ``affected_series`` from ``since`` onward with the rows from ``spans``.

    ``affected_series`` holds the series keys and ``since``. Only partitions where a tail differs from the stored data
    are rewritten, so a late report with a short-lived effect rewrites one day. ``pairs`` holds the pairs the spans can
    belong to, and its count sizes the tasks of the initial load. Passing ``max_rows_per_day`` lets later writes skip
    counting the stored rows.
    """
    join_keys = [name for name in affected_series.columns if name != "since"]
    affected_series = broadcast_if_small(
        affected_series, row_bytes=8 + 8 * len(affected_series.columns)
    )
    tails = clip(spans.join(affected_series, join_keys), first=col("since")).select(
        spans.columns
    )
    if table.is_blank:
        # Skip caching: with no stored rows to compare against, the spans are read only once.
        table.fill(
            expand_spans(_repartition_evenly(split_by_date(tails), pairs.count())),
            position,
        )
        return
    with cached(split_by_date(tails)) as daily_spans:
        tail_df = expand_spans(daily_spans)
        is_in_tail = (col("time_block") >= col("since")).eqNullSafe(True)

        def filter_stored_rows(stored_df: DataFrame, condition: Column) -> DataFrame:
            return (
                stored_df.join(affected_series, join_keys, "left")
                .where(condition)
                .select(tail_df.columns)
            )

        days = get_partition_values(daily_spans, "block_date")
        if stored_days := set(days).intersection(table.partitions):
            old_df = filter_stored_rows(table.read(stored_days), is_in_tail)
            new_df = filter_partitions(tail_df, "block_date", stored_days)
            days = [
                day for day in days if day not in stored_days
            ] + table.differing_partitions(old_df, new_df)
        changed_df = expand_by_date(
            filter_partitions(daily_spans, "block_date", days), PAIR_KEYS
        )
        retained_df = filter_stored_rows(
            table.read_for_rewriting(days, tail_df, max_rows_per_day), ~is_in_tail
        )
        table.replace(
            days, retained_df.unionByName(changed_df), position, rebalance=False
        )


def _repartition_evenly(daily_spans: DataFrame, pair_count: int) -> DataFrame:
    """Spread each day's pairs over enough tasks for their blocks, without the sampling of range partitioning."""
    spark = daily_spans.sparkSession
    buckets_per_day = pair_count * (DAY // BLOCK) // ROWS_PER_WRITE_TASK.of(spark) + 1
    num_partitions = buckets_per_day * get_shuffle_partitions(spark)
    bucket_id = unix_date("block_date").cast("long") * buckets_per_day + pmod(
        xxhash64(*PAIR_KEYS), lit(buckets_per_day)
    )
    # Hash partitioning would put several buckets in one task and leave other tasks idle.
    return daily_spans.repartitionById(
        num_partitions, pmod(bucket_id, lit(num_partitions)).cast("int")
    )
