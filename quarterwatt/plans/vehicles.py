"""Vehicle time series: plug state, charging state and battery readings."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, median

from quarterwatt.functions.clock import HOUR, MINUTE, to_micros
from quarterwatt.functions.reducers import (
    first_non_null,
    last_row_by,
    share_true,
    vote_margin,
)
from quarterwatt.operators.apply import apply_in_order
from quarterwatt.operators.blocks import (
    densify,
    expand_spans,
    reduce_blocks,
    resample,
    to_spans,
)
from quarterwatt.operators.fill import fill_events
from quarterwatt.operators.joins import Recipients
from quarterwatt.plans import fleet
from quarterwatt.sources.telemetry import Telemetry

REPORT_ORDER = ("created_at", "seq")
FLAG_COLUMNS = ("is_plugged_in", "is_charging", "is_fully_charged")
READING_COLUMNS = ("battery_level_pct", "battery_capacity_kwh")
BLOCK_VALUE_COLUMNS = (*FLAG_COLUMNS, "battery_level_pct", "enode_battery_kwh")

# Maximum plausible battery level change per minute, counting each started minute in full.
MAX_PCT_PER_MINUTE = 2


def usable_reports(data: Telemetry, *required: str) -> DataFrame:
    """Return reports where the vehicle ID, timestamp and all ``required`` columns are non-null."""
    reports = data.vehicle_event
    for name in ("vehicle_id", "created_at", *required):
        reports = reports.where(col(name).isNotNull())
    return reports


def get_reports_by_charger(data: Telemetry) -> DataFrame:
    """Join each report to every active charger on the vehicle's account, ordered by event time."""
    return (
        fleet.as_recipients(fleet.pairs(data))
        .receive(usable_reports(data), "vehicle_id")
        .select(
            "seq",
            col("created_at").alias("event_at"),
            "charger_id",
            "serial_id",
            "vehicle_id",
            "price_area",
            "grid_area",
            "user_battery_kwh",
            *FLAG_COLUMNS,
            "battery_level_pct",
            col("battery_capacity_kwh").alias("enode_battery_kwh"),
        )
        .orderBy("event_at", "seq", "charger_id")
    )


def tally_reports(reports: DataFrame) -> DataFrame:
    """Compute partial aggregates per vehicle and block, which can be merged across batches."""
    aggregations = {
        "report_count": count("*"),
        **{f"{flag}_margin": vote_margin(flag) for flag in FLAG_COLUMNS},
        "last_report": last_row_by(REPORT_ORDER, *READING_COLUMNS),
    }
    return reduce_blocks(reports, ["vehicle_id"], "created_at", aggregations)


def merge_tallies(tallies: DataFrame, *further_aggregates: Column) -> DataFrame:
    sum_columns = ["report_count", *(f"{flag}_margin" for flag in FLAG_COLUMNS)]
    return tallies.groupBy("vehicle_id", "time_block").agg(
        *(F.sum(name).alias(name) for name in sum_columns),
        F.max("last_report").alias("last_report"),
        *further_aggregates,
    )


def compute_block_values(tallies: DataFrame, *extra_columns: Column) -> DataFrame:
    """Derive each block's flags by majority vote and its readings from the latest report, even if null."""
    return tallies.select(
        "vehicle_id",
        "time_block",
        "report_count",
        *((col(f"{flag}_margin") > 0).alias(flag) for flag in FLAG_COLUMNS),
        "last_report.battery_level_pct",
        col("last_report.battery_capacity_kwh").alias("enode_battery_kwh"),
        *extra_columns,
    )


def build_vehicle_blocks(data: Telemetry) -> DataFrame:
    """Return flags and readings for each block in which a vehicle reported."""
    return compute_block_values(tally_reports(data.vehicle_event)).drop("report_count")


def build_pair_spans(blocks: DataFrame, pairs: Recipients) -> DataFrame:
    """Build gap-filled spans per charger-vehicle pair, resampling each vehicle once regardless of charger count."""
    spans = pairs.receive(to_spans(blocks, ["vehicle_id"]), "vehicle_id")
    return spans.select(
        *fleet.PAIR_KEYS,
        "time_block",
        "last_block",
        *fleet.CHARGER_DETAIL_COLUMNS,
        *BLOCK_VALUE_COLUMNS,
    )


def vehicle_series(data: Telemetry) -> DataFrame:
    """Return one row per charger, vehicle and block, from the vehicle's first report to its last."""
    return expand_spans(
        build_pair_spans(
            build_vehicle_blocks(data), fleet.as_recipients(fleet.pairs(data))
        )
    )


def build_primary_pair_spans(data: Telemetry) -> DataFrame:
    """Build the vehicle series as spans, pairing each vehicle only with the lowest charger ID on its account."""
    # There is no fan-out and the spans are already sorted by vehicle, so a sort-merge join shuffles only the pairs.
    return build_pair_spans(
        build_vehicle_blocks(data),
        Recipients(fleet.get_primary_pairs(data).hint("merge")),
    )


def count_reports_per_block(data: Telemetry) -> DataFrame:
    """Count reports per vehicle on a dense time grid to show how stale forward-filled blocks are."""
    counts = {"report_count": count("*"), "level_count": count("battery_level_pct")}
    return densify(data.vehicle_event, ["vehicle_id"], "created_at", counts)


def fill_missing_report_values(data: Telemetry) -> DataFrame:
    """Forward-fill, then backward-fill, nulls in each vehicle's raw reports."""
    reports = usable_reports(data).select(
        "seq", "vehicle_id", "created_at", *FLAG_COLUMNS, *READING_COLUMNS
    )
    return fill_events(
        reports, ["vehicle_id"], REPORT_ORDER, [*FLAG_COLUMNS, *READING_COLUMNS]
    )


def compute_hourly_battery_statistics(data: Telemetry) -> DataFrame:
    """Compute battery level range and median, share of charging reports and first capacity per vehicle and hour."""
    level = col("battery_level_pct").cast("long")
    aggregations = {
        "level_range": F.max(level) - F.min(level),
        "level_median": median(level),
        "charging_share": share_true("is_charging"),
        "first_capacity_kwh": first_non_null("battery_capacity_kwh", REPORT_ORDER),
    }
    return resample(
        data.vehicle_event, ["vehicle_id"], "created_at", aggregations, step=HOUR
    )


def clamp_battery_level_jumps(data: Telemetry) -> DataFrame:
    """Clamp battery level jumps, such as a drop to 0 for one report, to a plausible rate of change."""
    levels = usable_reports(data, "battery_level_pct").select(
        "seq", "vehicle_id", "created_at", "battery_level_pct"
    )
    schema = levels.withColumn("limited_level_pct", col("battery_level_pct")).schema
    return apply_in_order(
        levels, ["vehicle_id"], REPORT_ORDER, limit_jumps, schema, forgets=True
    )


def limit_jumps(
    rows: pa.RecordBatch, state: tuple[int, int] | None
) -> tuple[pa.RecordBatch, tuple[int, int]]:
    """Clamp each battery level change to the maximum allowed for the time elapsed since the previous row.

    ``state`` holds the previous row's timestamp and clamped level.
    """
    timestamps = rows["created_at"].cast(pa.int64()).to_numpy()
    raw_levels = rows["battery_level_pct"].to_numpy().astype(np.int64)
    previous_time, previous_level = state or (timestamps[0], raw_levels[0])
    max_deltas = MAX_PCT_PER_MINUTE * (
        1 + np.diff(timestamps, prepend=previous_time) // to_micros(MINUTE)
    )

    # levels[i] is the level before row i. Rows change only from a jump until the clamped and raw levels converge.
    levels = np.concatenate([[previous_level], raw_levels])
    i = 0
    for jump_index in np.flatnonzero(np.abs(np.diff(levels)) > max_deltas).tolist():
        i = max(i, jump_index)
        while (
            i < len(raw_levels)
            and abs(delta := raw_levels[i] - levels[i]) > max_deltas[i]
        ):
            levels[i + 1] = levels[i] + (max_deltas[i] if delta > 0 else -max_deltas[i])
            i += 1
    return rows.append_column("limited_level_pct", pa.array(levels[1:], pa.int32())), (
        int(timestamps[-1]),
        int(levels[-1]),
    )
