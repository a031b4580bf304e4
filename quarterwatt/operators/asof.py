"""As-of join: match each row to the nearest earlier or later row of another table."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from quarterwatt.operators.blocks import union_by_name
from quarterwatt.operators.series import OrderedSeries, last_known, next_known


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_order: Sequence[str],
    direction: Literal["backward", "forward"] = "backward",
) -> DataFrame:
    """Add a ``match`` struct to each left row with the matching right row's non-key columns, or null if unmatched.

    ``right_order`` is the right side's time column followed by any tie-breakers. A backward join matches the
    last right row at or before the left timestamp; a forward join matches the first at or after it. Null join
    keys and null timestamps never match.

    Both sides are unioned and sorted into one series per key, so the scan is linear, whereas a non-equi join would
    pair each row with its key's entire history. Both inputs are read twice; checkpoint any that is expensive.
    """
    fill_fn, left_rank = {"backward": (last_known, 1), "forward": (next_known, -1)}[
        direction
    ]
    right_time, *tie_breakers = right_order
    right_rows = right.dropna(subset=[*keys, right_time]).select(
        *keys,
        col(right_time).alias("_time"),
        lit(0).alias("_rank"),
        struct(lit(0), *tie_breakers).alias("_tie"),
        struct(*(name for name in right.columns if name not in keys)).alias(
            "_candidate"
        ),
    )
    left_rows = left.withColumns({"_time": col(left_time), "_rank": lit(left_rank)})
    timeline = OrderedSeries.of(
        union_by_name(left_rows, right_rows), keys, ["_time", "_rank", "_tie"]
    )
    return (
        timeline.scan(match=fill_fn(col("_candidate")))
        .rows()
        .where(col("_rank") == left_rank)
        .select(
            *left.columns, when(col("_time").isNotNull(), col("match")).alias("match")
        )
    )
