"""Daily metrics on charger message traffic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    when,
)

from quarterwatt.functions.clock import in_units, to_micros, micros_between, utc_date
from quarterwatt.operators.series import OrderedSeries, previous_value
from quarterwatt.plans.connectivity import HEARTBEAT_TIMEOUT, get_valid_heartbeats
from quarterwatt.plans.statuses import status_events
from quarterwatt.sources.telemetry import Telemetry

# A HyperLogLog sketch with 2**14 registers estimates a distinct count with a standard error of 0.8%.
SKETCH_LOG_SIZE = 14
DAYS_PER_WEEK = 7

GAP_QUANTILES = {"p50_seconds": 0.5, "p99_seconds": 0.99, "p999_seconds": 0.999}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def estimate_active_chargers(data: Telemetry) -> DataFrame:
    """Estimate the number of distinct chargers that sent messages per day and trailing seven-day window.

    Messages are scanned only once: weekly counts come from the union of the daily HyperLogLog sketches.
    """
    messages = (
        get_valid_heartbeats(data)
        .select("charger_id", col("recorded_at").alias("event_at"))
        .unionByName(status_events(data).select("charger_id", "event_at"))
    )
    daily_sketches = messages.groupBy(utc_date("event_at").alias("heard_on")).agg(
        count("*").alias("messages"),
        hll_sketch_agg("charger_id", SKETCH_LOG_SIZE).alias("chargers"),
    )
    is_same_day = col("days_later") == 0
    return (
        daily_sketches.withColumn(
            "days_later", explode(lit(list(range(DAYS_PER_WEEK))))
        )
        .groupBy(date_add("heard_on", "days_later").alias("event_date"))
        .agg(
            F.max(when(is_same_day, col("messages"))).alias("message_count"),
            F.max(when(is_same_day, hll_sketch_estimate("chargers"))).alias(
                "day_chargers"
            ),
            hll_sketch_estimate(hll_union_agg("chargers")).alias("week_chargers"),
        )
        .where(col("message_count").isNotNull())
    )


def estimate_heartbeat_gap_quantiles(data: Telemetry) -> DataFrame:
    """Estimate daily quantiles of the time between heartbeats, to check whether the timeout suits the fleet."""
    series = OrderedSeries.of(
        get_valid_heartbeats(data), ["charger_id"], ["recorded_at"]
    )
    gap = micros_between("previous_at", "recorded_at")
    quantiles = percentile_approx(
        in_units(gap), list(GAP_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        series.scan(previous_at=previous_value(col("recorded_at")))
        .where(gap > 0)
        .rows()
        .groupBy(utc_date("recorded_at").alias("event_date"))
        .agg(
            count("*").alias("gap_count"),
            count_if(gap > to_micros(HEARTBEAT_TIMEOUT)).alias("timeout_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(GAP_QUANTILES)),
        )
    )


def find_noisy_chargers(data: Telemetry, min_percent: float = 5) -> DataFrame:
    """Find the chargers that each sent at least ``min_percent`` of a day's heartbeat rows.

    The placeholder charger ID is included because it also adds load. Counts are partially aggregated before
    the shuffle, so exact counts cost no more than a sketch and ``estimated_rows`` is exact.
    """
    heartbeats = data.heartbeat.where(
        col("charger_id").isNotNull() & col("recorded_at").isNotNull()
    )
    charger_counts = heartbeats.groupBy(
        utc_date("recorded_at").alias("event_date"), "charger_id"
    ).count()
    daily_totals = charger_counts.groupBy("event_date").agg(
        F.sum("count").alias("day_rows")
    )
    # The totals are safe to broadcast: one row per day, regardless of fleet size.
    return (
        charger_counts.join(broadcast(daily_totals), "event_date")
        .where(col("count") * 100 >= col("day_rows") * min_percent)
        .select(
            "event_date", "charger_id", "day_rows", col("count").alias("estimated_rows")
        )
    )
