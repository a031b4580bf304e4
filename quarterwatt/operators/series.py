"""Skew-tolerant window functions: lag, lead, forward and backward fill, and running totals.

A regular window processes each series in a single task, and one high-volume device can account for a third of a
table. ``OrderedSeries`` therefore counts the rows per key first. Non-skewed series use a regular window. Skewed
series are range-partitioned into equal-sized chunks that are scanned in parallel, and a one-row summary of each
chunk carries state across chunk boundaries. Both paths produce identical results.

Series already aggregated to one row per block are bounded by the time range and need no skew handling.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    lag,
    last,
    lead,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from quarterwatt.functions.reducers import first_non_null, last_non_null
from quarterwatt.session import checkpoint
from quarterwatt.settings import MAX_SERIES_ROWS, get_hot_key_task_count

CHUNK_COLUMN = "_piece"


@dataclass(frozen=True)
class OrderedWindows:
    """Window specs for a set of partition keys and sort columns."""

    keys: Sequence[str]
    order: Sequence[str]

    @property
    def ascending(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    @property
    def earlier_rows(self) -> WindowSpec:
        return self.ascending.rowsBetween(Window.unboundedPreceding, -1)

    @property
    def later_rows(self) -> WindowSpec:
        """All following rows, sorted descending because an ``unboundedFollowing`` frame takes quadratic time."""
        descending = Window.partitionBy(*self.keys).orderBy(*map(desc, self.order))
        return descending.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class Scan:
    """A window computation over either the preceding or the following rows."""

    value: Column
    # Applies the window function, either to rows or to chunk summaries.
    fold: Callable[[Column, OrderedWindows], Column]
    # Aggregates a chunk to a single value, given the sort columns.
    summarise: Callable[[Column, Sequence[str]], Column]
    # Merges two partial results; the one closer to the current row comes first.
    combine: Callable[[Column, Column], Column] = coalesce
    includes_own_row: bool = False

    def over(self, windows: OrderedWindows) -> Column:
        exclusive_result = self.fold(self.value, windows)
        return (
            self.combine(self.value, exclusive_result)
            if self.includes_own_row
            else exclusive_result
        )


def previous_value(value: Column) -> Scan:
    """Return the previous row's value (lag), or null for the first row. Wrap nullable values in a struct."""
    return Scan(value, lambda value, w: lag(value).over(w.ascending), last_non_null)


def next_value(value: Column) -> Scan:
    """Return the next row's value (lead), or null for the last row. Wrap nullable values in a struct."""
    return Scan(value, lambda value, w: lead(value).over(w.ascending), first_non_null)


def last_known(value: Column) -> Scan:
    """Return the last non-null value before the current row."""
    return Scan(
        value, lambda value, w: last(value, True).over(w.earlier_rows), last_non_null
    )


def next_known(value: Column) -> Scan:
    """Return the first non-null value after the current row."""
    return Scan(
        value, lambda value, w: last(value, True).over(w.later_rows), first_non_null
    )


def max_before(value: Column) -> Scan:
    """Return the maximum value over all preceding rows."""
    return Scan(
        value,
        fold=lambda value, w: F.max(value).over(w.earlier_rows),
        summarise=lambda value, _: F.max(value),
        combine=greatest,
    )


def running_sum(value: Column, backward: bool = False) -> Scan:
    """Return the cumulative sum including the current row, in reverse order if ``backward``. Nulls count as 0."""
    return Scan(
        coalesce(value, lit(0)),
        fold=lambda value, w: coalesce(
            F.sum(value).over(w.later_rows if backward else w.earlier_rows), lit(0)
        ),
        summarise=lambda value, _: F.sum(value),
        combine=lambda a, b: a + b,
        includes_own_row=True,
    )


def running_count(condition: Column | None = None) -> Scan:
    """Count the rows matching ``condition`` up to and including the current row. Defaults to the row number."""
    return running_sum(lit(1) if condition is None else condition.cast("int"))


@dataclass(frozen=True)
class OrderedSeries:
    """Rows partitioned by ``keys`` and sorted by ``order``. Chained scans share one shuffle."""

    keys: Sequence[str]
    order: Sequence[str]
    whole: DataFrame
    # Rows of the skewed series, if any, with a chunk ID that increases with ``order``.
    pieces: DataFrame | None = None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedSeries":
        """Detect the skewed series in ``df`` and split them into chunks.

        This triggers a count job, so checkpoint ``df`` first if it is expensive to compute.
        """
        key_hash = xxhash64(*keys)
        skewed_hashes = _find_skewed_series(df, key_hash)
        if not skewed_hashes:
            return cls(keys, order, df)

        is_skewed = key_hash.isin(skewed_hashes)
        chunked_df = _assign_range_chunks(df.where(is_skewed), [*keys, *order])
        return cls(keys, order, df.where(~is_skewed), chunked_df)

    def scan(self, **scans: Scan) -> "OrderedSeries":
        """Add one column for each scan."""
        windows = OrderedWindows(self.keys, self.order)
        unchunked_df = self.whole.withColumns(
            {name: scan.over(windows) for name, scan in scans.items()}
        )
        return replace(
            self,
            whole=unchunked_df,
            pieces=None if self.pieces is None else self._scan_pieces(scans),
        )

    def where(self, condition: Column) -> "OrderedSeries":
        """Filter rows by ``condition``. Subsequent scans run on the filtered rows."""
        return self._map(lambda df: df.where(condition))

    def last_per(self, time_col: str) -> "OrderedSeries":
        """Deduplicate each series by timestamp, keeping the last row, and add the next timestamp as ``next_at``."""
        return self.scan(next_at=next_value(col(time_col))).where(
            ~col("next_at").eqNullSafe(col(time_col))
        )

    def with_runs(self, value: Column) -> "OrderedSeries":
        """Add an ``opens_run`` flag for rows whose non-null ``value`` differs from the previous row's."""
        lagged = self.scan(opens_run=previous_value(value))
        return lagged._map(
            lambda df: df.withColumn("opens_run", ~col("opens_run").eqNullSafe(value))
        )

    def rows(self) -> DataFrame:
        """Return all rows, in no particular order."""
        return (
            self.whole
            if self.pieces is None
            else self.whole.unionByName(self.pieces.drop(CHUNK_COLUMN))
        )

    def _map(self, func: Callable[[DataFrame], DataFrame]) -> "OrderedSeries":
        return replace(
            self,
            whole=func(self.whole),
            pieces=None if self.pieces is None else func(self.pieces),
        )

    def _scan_pieces(self, scans: dict[str, Scan]) -> DataFrame:
        chunk_keys = [*self.keys, CHUNK_COLUMN]
        within_chunk = OrderedWindows(chunk_keys, self.order)
        across_chunks = OrderedWindows(self.keys, [CHUNK_COLUMN])
        summary_df = self.pieces.groupBy(*chunk_keys).agg(
            *(
                scan.summarise(scan.value, self.order).alias(name)
                for name, scan in scans.items()
            )
        )
        carry_cols = (
            scan.fold(col(name), across_chunks).alias(name)
            for name, scan in scans.items()
        )
        # Safe to broadcast: N series in N range partitions yield fewer than 2N chunks, regardless of data size.
        carry_df = summary_df.select(
            struct(*chunk_keys).alias("_of"), struct(*carry_cols).alias("_beyond")
        )
        scanned_df = self.pieces.withColumns(
            {name: scan.over(within_chunk) for name, scan in scans.items()}
        )
        return (
            scanned_df.join(broadcast(carry_df), struct(*chunk_keys) == col("_of"))
            .withColumns(
                {
                    name: scan.combine(col(name), col("_beyond")[name])
                    for name, scan in scans.items()
                }
            )
            .drop("_of", "_beyond")
        )


def rank_rows(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Add ``rank``, a global 1-based row number, without sorting the table in a single partition."""
    keyed_df = df.withColumns({"_table": lit(0), "_place": struct(*order)})
    global_series = OrderedSeries(
        ["_table"],
        ["_place"],
        keyed_df.limit(0),
        _assign_range_chunks(keyed_df, ["_place"]),
    )
    return global_series.scan(rank=running_count()).rows().drop("_table", "_place")


def _find_skewed_series(df: DataFrame, key_hash: Column) -> list[int]:
    """Return the key hashes of series that are too large for one task or would cause stragglers."""
    spark = df.sparkSession
    max_rows = MAX_SERIES_ROWS.of(spark)
    counts_df = df.groupBy(key_hash).count().where(col("count") > max_rows // 10)
    largest_series = counts_df.orderBy(desc("count")).take(
        get_hot_key_task_count(spark)
    )
    if any(row_count <= max_rows for _, row_count in largest_series):
        max_rows = min(max_rows, df.count() // spark.sparkContext.defaultParallelism)
    return [
        series_hash for series_hash, row_count in largest_series if row_count > max_rows
    ]


def _assign_range_chunks(df: DataFrame, range_cols: Sequence[str]) -> DataFrame:
    """Range-partition by ``range_cols`` into chunks of roughly equal size and add the chunk ID."""
    num_chunks = get_hot_key_task_count(df.sparkSession)
    # Use the source partition ID as the last range key so that even duplicate rows are spread across partitions.
    partitioned_df = df.repartitionByRange(
        num_chunks, *range_cols, spark_partition_id()
    )
    # Range bounds are resampled on every evaluation, so checkpoint to keep the chunk IDs stable.
    chunked_df = checkpoint(
        partitioned_df.withColumn(CHUNK_COLUMN, spark_partition_id())
    )
    # Hash partitioning would assign several chunks to one task and leave other tasks idle.
    return chunked_df.repartitionById(num_chunks, CHUNK_COLUMN)
