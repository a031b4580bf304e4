"""Dataset completeness metrics: counts of values known at block time, backward-filled or missing."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
)

from quarterwatt.functions.reducers import sum_where
from quarterwatt.operators.blocks import block_count, split_by_date
from quarterwatt.plans.dataset import COLUMNS, SourceBlocks, dataset_spans
from quarterwatt.plans.fleet import PAIR_KEYS
from quarterwatt.sources.telemetry import Telemetry

NULLABLE_COLUMNS = [name for name in COLUMNS if name not in ("time_block", *PAIR_KEYS)]


def count_fill_origins(data: Telemetry) -> DataFrame:
    """Count known, backward-filled and missing values per date and dataset column.

    Backward-filled values (``borrowed_rows``) leak future data into any model trained on them.
    """
    has_value_flags = {
        f"ever_{name}": count(name).over(Window.partitionBy(*PAIR_KEYS)) > 0
        for name in NULLABLE_COLUMNS
    }
    spans = dataset_spans(SourceBlocks.of(data), fill_backward=False).withColumns(
        has_value_flags
    )
    origin_counts = [
        struct(
            lit(name).alias("column_name"),
            sum_where(isnotnull(name), "blocks").alias("known_rows"),
            sum_where(isnull(name) & col(f"ever_{name}"), "blocks").alias(
                "borrowed_rows"
            ),
            sum_where(~col(f"ever_{name}"), "blocks").alias("missing_rows"),
        )
        for name in NULLABLE_COLUMNS
    ]
    return (
        split_by_date(spans)
        .withColumn("blocks", block_count())
        .groupBy("block_date")
        .agg(array(*origin_counts).alias("origins"))
        .select("block_date", inline("origins"))
    )
