"""Quarantine invalid source rows and log lines, and count all records by validation outcome."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    when,
    xxhash64,
)

from quarterwatt.functions.charging import PLACEHOLDER_CHARGER
from quarterwatt.functions.log_fields import has_preference_marker
from quarterwatt.operators.blocks import union_by_name
from quarterwatt.operators.joins import fits_broadcast, look_up, bloom_filter_rows
from quarterwatt.plans import fleet
from quarterwatt.plans.preferences import classify_lines, is_archive
from quarterwatt.session import checkpoint
from quarterwatt.sinks.results import replace_result
from quarterwatt.sources.schemas import EVENT_TABLES, SourceTable
from quarterwatt.sources.telemetry import Telemetry

VALID_VERDICT = "usable"


def quarantine_rows(data: Telemetry, quarantine_dir: str) -> DataFrame:
    """Write each event table's invalid rows to ``<quarantine_dir>/<table>``, with their verdict.

    Returns row and device counts per table and verdict, including valid rows. A rerun overwrites the tables.
    """
    device_verdicts = {
        "vehicle_id": checkpoint(
            _classify_devices(data.vehicle, partners=fleet.live_chargers(data))
        ),
        "charger_id": checkpoint(
            _classify_devices(data.charger, partners=fleet.get_active_vehicles(data))
        ),
    }
    verdict = coalesce("row_verdict", "device_verdict", lit("unknown_device"))

    summaries = []
    for table in EVENT_TABLES:
        events = data.table(table).withColumn(
            "row_verdict", _row_rejection_reason(table)
        )
        devices = device_verdicts[table.device].withColumnRenamed("id", table.device)
        row_counts = events.groupBy(table.device, "row_verdict").count()
        device_summary = checkpoint(
            row_counts.join(devices, table.device, "left").withColumn(
                "verdict", verdict
            )
        )

        invalid_rows = _get_invalid_rows(events, device_summary, table.device).select(
            *table.schema.names, "verdict"
        )
        replace_result(invalid_rows, f"{quarantine_dir}/{table.name}")

        aggregations = F.sum("count").alias("row_count"), count(table.device).alias(
            "device_count"
        )
        summaries.append(
            device_summary.groupBy(lit(table.name).alias("table_name"), "verdict").agg(
                *aggregations
            )
        )
    return union_by_name(*summaries)


def audit_logs(data: Telemetry, quarantine_path: str) -> DataFrame:
    """Quarantine preference log lines that fail to parse, and count each file's lines by outcome."""
    verdict = col("verdict")
    rejected = classify_lines(
        data.service_log.where(has_preference_marker("log_line"))
    ).where(verdict != "event")
    replace_result(
        rejected.select("file_name", "line_no", "log_line", verdict.alias("reason")),
        quarantine_path,
    )

    return (
        classify_lines(data.service_log)
        .groupBy("file_name", is_archive().alias("is_read"))
        .agg(
            count("*").alias("line_count"),
            count_if(verdict != "other").alias("marker_lines"),
            *(
                count_if(verdict == name).alias(f"{name}_lines")
                for name in ("unmatched", "bad_date", "event")
            ),
            F.min("event_at").alias("first_event_at"),
            F.max("event_at").alias("last_event_at"),
        )
    )


def _get_invalid_rows(
    events: DataFrame, device_summary: DataFrame, device_key: str
) -> DataFrame:
    """Return rows that fail row-level or device-level validation.

    Row-level failures need no join, and rows from valid devices are filtered out before any shuffle.
    """
    is_malformed = isnotnull("row_verdict")
    well_formed = events.where(~is_malformed)
    invalid_devices = device_summary.where(
        ~is_malformed & (col("verdict") != VALID_VERDICT)
    ).select(device_key, "verdict")
    if fits_broadcast(invalid_devices, row_bytes=48):
        invalid_device_rows = well_formed.join(broadcast(invalid_devices), device_key)
    else:
        invalid_device_rows = look_up(
            bloom_filter_rows(well_formed, invalid_devices, xxhash64(device_key)),
            invalid_devices,
            device_key,
            "inner",
        )
    return (
        events.where(is_malformed)
        .withColumn("verdict", col("row_verdict"))
        .unionByName(invalid_device_rows)
    )


def _row_rejection_reason(table: SourceTable) -> Column:
    """Return the reason for the first failed row-level check, or null if all checks pass."""
    device_id = col(table.device)
    reason = when(col(table.event_time).isNull(), "no_time").when(
        device_id.isNull(), "no_device"
    )
    if table.device == "charger_id":
        reason = reason.when(device_id == PLACEHOLDER_CHARGER, "placeholder")
    if "connector_id" in table.schema.names:
        reason = reason.when(col("connector_id").isNull(), "no_connector")
    return reason


def _classify_devices(devices: DataFrame, partners: DataFrame) -> DataFrame:
    paired_accounts = partners.select(
        "account_id", lit(True).alias("has_partner")
    ).distinct()
    verdict = when(col("removed_at").isNotNull(), "removed").when(
        col("has_partner"), VALID_VERDICT
    )
    return look_up(devices, paired_accounts, "account_id").select(
        "id", verdict.otherwise("unpaired").alias("device_verdict")
    )
