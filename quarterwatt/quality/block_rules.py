"""Compare the dataset's count-based and duration-based block aggregation rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quarterwatt.functions.reducers import sum_where
from quarterwatt.operators.blocks import align_series, block_count
from quarterwatt.plans import connectivity, statuses
from quarterwatt.plans.statuses import CONNECTOR_KEYS
from quarterwatt.session import checkpoint
from quarterwatt.sources.telemetry import Telemetry


def count_rule_disagreements(data: Telemetry) -> DataFrame:
    """Count blocks per charger where the count-based and duration-based rules differ on status or connectivity."""
    return (
        _count_status_disagreements(data)
        .join(_count_connectivity_disagreements(data), "charger_id", "full")
        .fillna(0)
    )


def _count_status_disagreements(data: Telemetry) -> DataFrame:
    most_frequent = statuses.get_most_frequent_status(data).withColumnRenamed(
        "status", "counted"
    )
    return (
        align_series(
            statuses.get_longest_held_status(data), [most_frequent], CONNECTOR_KEYS
        )
        .groupBy("charger_id")
        .agg(
            F.sum(block_count()).alias("status_blocks"),
            sum_where(~col("status").eqNullSafe(col("counted")), block_count()).alias(
                "status_differs"
            ),
        )
    )


def _count_connectivity_disagreements(data: Telemetry) -> DataFrame:
    sessions = checkpoint(connectivity.build_online_sessions(data))
    by_majority = connectivity.connected_by_majority(sessions).withColumnRenamed(
        "is_charger_connected", "counted"
    )
    online_by_duration = col("is_charger_connected")
    online_by_majority = col("counted")
    return (
        align_series(
            connectivity.connected_by_duration(sessions), [by_majority], ["charger_id"]
        )
        .groupBy("charger_id")
        .agg(
            F.sum(block_count()).alias("connectivity_blocks"),
            sum_where(online_by_duration & ~online_by_majority, block_count()).alias(
                "wrongly_offline"
            ),
            sum_where(~online_by_duration & online_by_majority, block_count()).alias(
                "wrongly_online"
            ),
        )
    )
