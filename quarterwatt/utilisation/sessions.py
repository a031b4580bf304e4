"""Build plug-in sessions from vehicle reports and reconcile them with the account's connector statuses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    lag,
    lit,
    struct,
    when,
)

from quarterwatt.functions.charging import AVAILABLE
from quarterwatt.functions.clock import BLOCK, in_units, micros_between, shift
from quarterwatt.functions.reducers import (
    first_non_null,
    max_by_weight,
    last_non_null,
    sum_where,
)
from quarterwatt.operators.blocks import align_series, block_count, to_spans
from quarterwatt.operators.intervals import add_covered_time, compute_weight_deltas
from quarterwatt.operators.joins import Recipients
from quarterwatt.operators.series import OrderedSeries, next_value, running_count
from quarterwatt.plans import fleet
from quarterwatt.plans.statuses import (
    CONNECTOR_KEYS,
    build_status_report_intervals,
    get_longest_held_status,
)
from quarterwatt.plans.vehicles import (
    REPORT_ORDER,
    usable_reports,
    build_vehicle_blocks,
)
from quarterwatt.session import checkpoint
from quarterwatt.sources.telemetry import Telemetry

SESSION_KEYS = ("vehicle_id", "session_no")


def build_plug_in_sessions(data: Telemetry) -> DataFrame:
    """Return one row per run of consecutive plugged-in reports.

    ``unplugged_at`` is the timestamp of the first report after the run, or null while the session is open.
    """
    is_plugged = col("is_plugged_in")
    battery_level = when(is_plugged, col("battery_level_pct"))
    return (
        _sessionise_reports(
            data, "is_charging", "is_fully_charged", "battery_level_pct"
        )
        .rows()
        .groupBy(*SESSION_KEYS)
        .agg(
            F.min("created_at").alias("plugged_at"),
            F.max(when(~is_plugged, col("created_at"))).alias("unplugged_at"),
            count_if(is_plugged).alias("report_count"),
            first_non_null(battery_level, REPORT_ORDER).alias("start_level_pct"),
            last_non_null(battery_level, REPORT_ORDER).alias("end_level_pct"),
            F.min(when(is_plugged & col("is_charging"), col("created_at"))).alias(
                "first_charging_at"
            ),
            (count_if(is_plugged & col("is_fully_charged")) > 0).alias("reached_full"),
        )
    )


def compute_idle_times(data: Telemetry) -> DataFrame:
    """Split each session's duration into charging, idle (plugged in but not charging) and unknown time.

    Idle time is the slack available for shifting charging to cheaper hours. ``trailing_idle_seconds`` is the
    contiguous idle time at the end of the session. Each report is valid until the next one, so an open session
    (``is_open``) is measured up to its last report.
    """
    valid_until = coalesce("next_at", "created_at")
    is_charging = col("is_charging")
    duration_micros = micros_between("created_at", valid_until)
    is_idle = is_charging.eqNullSafe(False)
    trailing_idle_start = coalesce(
        F.max(when(~is_idle, valid_until)), F.min("created_at")
    )
    return (
        _sessionise_reports(data, "is_charging")
        .scan(next_at=next_value(col("created_at")))
        .where(col("is_plugged_in"))
        .rows()
        .groupBy(*SESSION_KEYS)
        .agg(
            F.min("created_at").alias("plugged_at"),
            bool_or(col("next_at").isNull()).alias("is_open"),
            in_units(sum_where(is_charging, duration_micros)).alias("charging_seconds"),
            in_units(sum_where(is_idle, duration_micros)).alias("idle_seconds"),
            in_units(sum_where(is_charging.isNull(), duration_micros)).alias(
                "unknown_seconds"
            ),
            in_units(micros_between(trailing_idle_start, F.max(valid_until))).alias(
                "trailing_idle_seconds"
            ),
        )
    )


def match_session_connectors(data: Telemetry) -> DataFrame:
    """Match each completed session to the account's connector whose occupied time overlaps it most, if any."""
    sessions = checkpoint(
        build_plug_in_sessions(data)
        .where(col("unplugged_at").isNotNull())
        .join(fleet.get_active_vehicles(data), "vehicle_id")
        .withColumnsRenamed({"plugged_at": "started_at", "unplugged_at": "ended_at"})
        .select(*SESSION_KEYS, "account_id", "started_at", "ended_at")
    )
    occupied_intervals = checkpoint(
        build_status_report_intervals(data)
        .where(col("status") != AVAILABLE)
        .join(fleet.live_chargers(data), "charger_id")
        .select("account_id", *CONNECTOR_KEYS, "started_at", "ended_at")
    )
    connectors = Recipients.measure(
        occupied_intervals.select("account_id", *CONNECTOR_KEYS).distinct(),
        ["account_id"],
    )
    candidates = connectors.receive(sessions, "account_id").drop("account_id")
    best_matches = (
        add_covered_time(candidates, occupied_intervals, CONNECTOR_KEYS)
        .where(col("covered_micros") > 0)
        .groupBy(*SESSION_KEYS)
        .agg(
            max_by_weight(struct(*CONNECTOR_KEYS), "covered_micros").alias("used"),
            F.max("covered_micros").alias("overlap"),
        )
    )
    overlap_seconds = in_units(coalesce("overlap", lit(0))).alias("overlap_seconds")
    return sessions.join(best_matches, list(SESSION_KEYS), "left").select(
        *SESSION_KEYS, "used.*", overlap_seconds
    )


def find_plug_conflicts(data: Telemetry) -> DataFrame:
    """Find runs of time blocks where a vehicle reports being plugged in but all its account's connectors are available.

    A conflict means the vehicle is charging away from home or its telemetry is stale.
    """
    vehicle_flags = build_vehicle_blocks(data).select(
        "vehicle_id", "time_block", "is_plugged_in", "is_charging"
    )
    vehicles = Recipients.measure(fleet.get_active_vehicles(data), ["account_id"])
    availability = vehicles.receive(_compute_account_availability(data), "account_id")
    conflicts = align_series(vehicle_flags, [availability], ["vehicle_id"]).where(
        col("is_plugged_in") & col("all_free")
    )

    vehicle_window = Window.partitionBy("vehicle_id").orderBy("time_block")
    is_contiguous = shift(lag("last_block").over(vehicle_window), BLOCK).eqNullSafe(
        col("time_block")
    )
    return (
        conflicts.withColumn("opens_run", ~is_contiguous)
        .withColumn("run_no", count_if("opens_run").over(vehicle_window))
        .groupBy("vehicle_id", "run_no")
        .agg(
            F.min("time_block").alias("first_block"),
            F.max("last_block").alias("last_block"),
            F.sum(block_count()).alias("block_count"),
            sum_where(col("is_charging"), block_count()).alias("charging_blocks"),
        )
        .drop("run_no")
    )


def _sessionise_reports(data: Telemetry, *value_columns: str) -> OrderedSeries:
    """Return the plugged-in reports and the unplugged report that ends each session, tagged with ``session_no``."""
    reports = usable_reports(data, "is_plugged_in").select(
        "vehicle_id", *REPORT_ORDER, "is_plugged_in", *value_columns
    )
    is_plugged = col("is_plugged_in")
    is_run_start = col("opens_run")
    return (
        OrderedSeries.of(reports, ["vehicle_id"], REPORT_ORDER)
        .with_runs(is_plugged)
        .where(is_plugged | is_run_start)
        .scan(session_no=running_count(is_plugged & is_run_start))
        .where(col("session_no") > 0)
    )


def _compute_account_availability(data: Telemetry) -> DataFrame:
    """Return each account's availability at every time block where it may change.

    ``all_free`` is true when the account has at least one reporting connector and all of them are available.
    """
    intervals = (
        to_spans(get_longest_held_status(data), CONNECTOR_KEYS)
        .join(fleet.live_chargers(data), "charger_id")
        .withColumns(
            {"started_at": col("time_block"), "ended_at": shift("last_block", BLOCK)}
        )
    )
    weights = {
        "reporting": lit(1),
        "occupied": (col("status") != AVAILABLE).cast("int"),
    }
    cumulative_window = Window.partitionBy("account_id").orderBy("changed_at")
    all_free = (F.sum("reporting").over(cumulative_window) > 0) & (
        F.sum("occupied").over(cumulative_window) == 0
    )
    return compute_weight_deltas(intervals, ["account_id"], weights).select(
        "account_id", col("changed_at").alias("time_block"), all_free.alias("all_free")
    )
