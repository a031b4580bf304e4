"""Connector utilisation metrics: status durations, transitions and peak concurrency."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, lit, when

from quarterwatt.functions.charging import CHARGING
from quarterwatt.functions.clock import in_units
from quarterwatt.functions.reducers import max_by_weight
from quarterwatt.operators.intervals import (
    compute_concurrency,
    duration_micros,
    split_at_midnight,
)
from quarterwatt.operators.series import OrderedSeries, next_value, running_count
from quarterwatt.plans import fleet
from quarterwatt.plans.statuses import (
    CONNECTOR_KEYS,
    STATUS_ORDER,
    build_status_report_intervals,
    status_reports,
)
from quarterwatt.sources.telemetry import Telemetry


def build_status_runs(data: Telemetry) -> DataFrame:
    """Collapse each connector's consecutive reports with the same status into runs.

    The last run has a null ``ended_at`` and ``next_status``.
    """
    numbered_reports = (
        OrderedSeries.of(status_reports(data), CONNECTOR_KEYS, STATUS_ORDER)
        .with_runs(col("status"))
        .scan(
            interval_no=running_count(col("opens_run")),
            next_at=next_value(col("event_at")),
            next_status=next_value(col("status")),
        )
        .rows()
    )
    is_run_end = col("next_status") != col("status")
    return numbered_reports.groupBy(*CONNECTOR_KEYS, "interval_no", "status").agg(
        F.min("event_at").alias("started_at"),
        F.max(when(is_run_end, col("next_at"))).alias("ended_at"),
        count("*").alias("report_count"),
        F.max(when(is_run_end, col("next_status"))).alias("next_status"),
    )


def summarise_status_changes(data: Telemetry) -> DataFrame:
    """Compute the frequency of each status transition and the mean dwell time in the preceding status."""
    transitions = (
        build_status_runs(data)
        .where(col("next_status").isNotNull())
        .groupBy(
            col("status").alias("from_status"), col("next_status").alias("to_status")
        )
        .agg(
            count("*").alias("transition_count"),
            count_distinct("charger_id").alias("charger_count"),
            in_units(avg(duration_micros())).alias("mean_stay_seconds"),
        )
    )
    share = col("transition_count") / F.sum("transition_count").over(
        Window.partitionBy("from_status")
    )
    return transitions.select(
        "from_status",
        "to_status",
        "transition_count",
        "charger_count",
        share.alias("from_share"),
        "mean_stay_seconds",
    )


def compute_daily_status_time(data: Telemetry) -> DataFrame:
    """Compute the time spent in each status per connector and date, and its share of the daily total."""
    connector_day_keys = [*CONNECTOR_KEYS, "event_date"]
    duration = col("held_micros")
    return (
        split_at_midnight(build_status_report_intervals(data))
        .groupBy(*connector_day_keys, "status")
        .agg(F.sum(duration_micros()).alias("held_micros"))
        .select(
            *connector_day_keys,
            "status",
            in_units(duration).alias("held_seconds"),
            (
                duration / F.sum(duration).over(Window.partitionBy(*connector_day_keys))
            ).alias("day_share"),
        )
    )


def compute_daily_charging_peaks(data: Telemetry) -> DataFrame:
    """Compute the peak number of concurrently charging connectors per grid area and date, and its first occurrence."""
    charging_intervals = (
        build_status_report_intervals(data)
        .where(col("status") == CHARGING)
        .join(fleet.get_charger_grid_areas(data), "charger_id")
    )
    area_day_keys = ["grid_area", "event_date"]
    return (
        compute_concurrency(
            split_at_midnight(charging_intervals), area_day_keys, {"charging": lit(1)}
        )
        .rows()
        .groupBy(*area_day_keys)
        .agg(
            F.max("charging").alias("peak_connectors"),
            max_by_weight("changed_at", "charging").alias("peak_at"),
        )
    )
