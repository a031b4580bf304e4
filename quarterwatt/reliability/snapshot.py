"""Point-in-time snapshot of the charger fleet."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quarterwatt.functions.clock import timestamp_literal, shift
from quarterwatt.functions.reducers import last_row_by
from quarterwatt.operators.joins import look_up
from quarterwatt.period import Period
from quarterwatt.plans import fleet
from quarterwatt.plans.connectivity import HEARTBEAT_TIMEOUT, get_valid_heartbeats
from quarterwatt.plans.preferences import latest_preference, preference_events
from quarterwatt.plans.statuses import STATUS_ORDER, status_reports
from quarterwatt.sources.telemetry import Telemetry


def get_charger_states(data: Telemetry, as_of: datetime) -> DataFrame:
    """Return each active charger's latest status, heartbeat and preference at ``as_of``, with no lookback limit."""
    period = Period(end=as_of)
    history = data.within(period)
    statuses = (
        status_reports(history)
        .groupBy("charger_id")
        .agg(last_row_by(STATUS_ORDER, "status").alias("report"))
    )
    heartbeats = (
        get_valid_heartbeats(history)
        .groupBy("charger_id")
        .agg(F.max("recorded_at").alias("last_beat_at"))
    )
    preferences = preference_events(data.service_log).where(period.contains("event_at"))
    return (
        fleet.live_chargers(data)
        .join(statuses, "charger_id", "left")
        .join(heartbeats, "charger_id", "left")
        .transform(
            look_up,
            preferences.groupBy("serial_id").agg(
                latest_preference().alias("preference")
            ),
            "serial_id",
        )
        .select(
            "charger_id",
            "report.status",
            col("report.event_at").alias("status_at"),
            "last_beat_at",
            (shift("last_beat_at", HEARTBEAT_TIMEOUT) > timestamp_literal(as_of)).alias(
                "is_charger_connected"
            ),
            "preference.ready_time",
            "preference.target_soc",
        )
    )
