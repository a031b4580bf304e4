"""Exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least

from quarterwatt.operators.series import OrderedSeries, running_sum
from quarterwatt.session import checkpoint


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the ``median`` and ``value_count`` of each group's non-null values. Keys must not be null.

    Spark's built-in ``median`` holds all distinct values of a group in one task's memory. This implementation
    counts each value and locates the median from cumulative counts instead.
    """
    counts_df = checkpoint(
        df.where(col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    )
    frequency = col("count")
    at_or_below = col("at_or_below")
    at_or_above = col("at_or_above")
    value_count = at_or_below + at_or_above - frequency
    return (
        OrderedSeries.of(counts_df, keys, [value_col])
        .scan(
            at_or_below=running_sum(frequency),
            at_or_above=running_sum(frequency, backward=True),
        )
        .where(2 * least(at_or_below, at_or_above) >= value_count)
        .rows()
        .groupBy(*keys, value_count.alias("value_count"))
        .agg((F.min(value_col) / 2 + F.max(value_col) / 2).alias("median"))
    )
