"""Estimate the charge rate of each vehicle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from quarterwatt.functions.clock import HOUR, in_units, to_micros, micros_between
from quarterwatt.operators.series import OrderedSeries, previous_value
from quarterwatt.plans.vehicles import REPORT_ORDER, usable_reports
from quarterwatt.sources.telemetry import Telemetry

# Report pairs further apart than this are excluded because charging may have paused between them.
MAX_SAMPLE_GAP = HOUR


def estimate_charge_rates(telemetry: Telemetry) -> DataFrame:
    """Estimate each vehicle's ``pct_per_hour`` by regressing battery level gain on elapsed time (OLS, no intercept).

    A sample is a pair of consecutive reports that both indicate charging. Reports with the same timestamp are
    deduplicated, keeping the last.
    """
    value_cols = ("is_charging", "battery_level_pct")
    reports = usable_reports(telemetry, *value_cols).select(
        "vehicle_id", *REPORT_ORDER, *value_cols
    )
    gap_micros = micros_between("before.created_at", "created_at")
    gap_hours = in_units(gap_micros, HOUR)
    gain_pct = col("battery_level_pct").cast("double") - col("before.battery_level_pct")
    return (
        OrderedSeries.of(reports, ["vehicle_id"], REPORT_ORDER)
        .last_per("created_at")
        .scan(before=previous_value(struct("created_at", *value_cols)))
        .where(
            col("is_charging")
            & col("before.is_charging")
            & (gap_micros <= to_micros(MAX_SAMPLE_GAP))
        )
        .rows()
        .groupBy("vehicle_id")
        .agg(
            count("*").alias("sample_count"),
            in_units(F.sum(gap_micros), HOUR).alias("observed_hours"),
            (F.sum(gap_hours * gain_pct) / F.sum(gap_hours * gap_hours)).alias(
                "pct_per_hour"
            ),
        )
    )
