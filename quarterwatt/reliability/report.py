"""Operations report with one row of connectivity, fault and usage metrics per charger."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from quarterwatt.functions.charging import CHARGING
from quarterwatt.functions.clock import in_units
from quarterwatt.operators.intervals import duration_micros
from quarterwatt.period import Period
from quarterwatt.plans import fleet
from quarterwatt.plans.statuses import build_status_report_intervals
from quarterwatt.reliability.faults import build_fault_intervals
from quarterwatt.reliability.outages import compute_daily_uptime
from quarterwatt.sinks.csv import read_csv, require_export_path, write_csv
from quarterwatt.sources.telemetry import Telemetry
from quarterwatt.utilisation.sessions import match_session_connectors


def charger_report(data: Telemetry) -> DataFrame:
    """Return metrics for all active chargers, even those without data. Only ``uptime`` and the area can be null."""
    online_seconds = F.sum("online_seconds")
    charging_intervals = build_status_report_intervals(data).where(
        col("status") == CHARGING
    )
    metric_dfs = [
        compute_daily_uptime(data)
        .groupBy("charger_id")
        .agg(
            online_seconds.alias("online_seconds"),
            (online_seconds / F.sum("watched_seconds")).alias("uptime"),
            F.sum("outage_count").alias("outage_count"),
        ),
        charging_intervals.groupBy("charger_id").agg(
            in_units(F.sum(duration_micros())).alias("charging_seconds")
        ),
        build_fault_intervals(data)
        .groupBy("charger_id")
        .agg(count("*").alias("fault_count")),
        match_session_connectors(data)
        .groupBy("charger_id")
        .agg(
            count("*").alias("session_count"),
            count_distinct("vehicle_id").alias("vehicle_count"),
        ),
    ]
    report = fleet.live_chargers(data).select("charger_id", "grid_area")
    for metric_df in metric_dfs:
        report = report.join(metric_df, "charger_id", "left")
    return report.fillna(
        0, [name for name in report.columns if name.endswith(("_seconds", "_count"))]
    )


def export_charger_report(
    spark: SparkSession,
    data: Telemetry,
    csv_path: str,
    history_days: int | None = None,
    reference_date: datetime | None = None,
) -> DataFrame:
    """Write the report for the days before ``reference_date`` to ``csv_path`` and return the written rows.

    Defaults to all history up to the current time. A rerun overwrites the file.
    """
    period = Period.looking_back(reference_date, history_days)
    require_export_path(spark, csv_path, single_file=True)
    report = charger_report(data.within(period))
    # Repartitioning adds a shuffle boundary, so only the write runs in a single task.
    write_csv(report.repartition(1), csv_path, single_file=True)
    return read_csv(spark, csv_path, report.schema)
