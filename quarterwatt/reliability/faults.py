"""Connector fault intervals and recovery time metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from quarterwatt.functions.charging import CHARGING, FAULTED, UNAVAILABLE
from quarterwatt.functions.clock import in_units
from quarterwatt.operators.intervals import duration_micros
from quarterwatt.operators.median import exact_median
from quarterwatt.operators.series import OrderedSeries, next_value, previous_value
from quarterwatt.plans.statuses import CONNECTOR_KEYS, STATUS_ORDER, status_reports
from quarterwatt.session import checkpoint
from quarterwatt.sources.telemetry import Telemetry


def build_fault_intervals(data: Telemetry) -> DataFrame:
    """Return one interval per fault, with the preceding status. Open faults have a null ``ended_at``.

    Unavailable neither starts nor clears a fault, because chargers report it while restarting.
    """
    status = col("status")
    is_faulted = status == FAULTED
    return (
        OrderedSeries.of(status_reports(data), CONNECTOR_KEYS, STATUS_ORDER)
        .scan(status_before=previous_value(status))
        .where(status != UNAVAILABLE)
        .with_runs(is_faulted)
        .where(col("opens_run"))
        .scan(ended_at=next_value(col("event_at")))
        .where(is_faulted)
        .rows()
        .select(
            *CONNECTOR_KEYS,
            col("event_at").alias("started_at"),
            "ended_at",
            "status_before"
        )
    )


def summarise_recovery_by_charger(data: Telemetry) -> DataFrame:
    """Return total, open and charge-interrupting fault counts per charger, with median and maximum fault duration."""
    fault_durations = checkpoint(
        build_fault_intervals(data).withColumn("seconds", in_units(duration_micros()))
    )
    totals = fault_durations.groupBy("charger_id").agg(
        count("*").alias("fault_count"),
        count_if(col("ended_at").isNull()).alias("open_faults"),
        count_if(col("status_before") == CHARGING).alias("interrupted_charges"),
        F.max("seconds").alias("max_seconds"),
    )
    return totals.join(
        exact_median(fault_durations, ["charger_id"], "seconds"), "charger_id", "left"
    ).select(*totals.columns[:-1], col("median").alias("median_seconds"), "max_seconds")
