"""Charging constants and column expressions: statuses, default preferences, capacities and ready times."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, substring_index, when

# OCPP connector statuses used by the reports. Statuses are always compared by exact match.
AVAILABLE = "Available"
CHARGING = "Charging"
FAULTED = "Faulted"
UNAVAILABLE = "Unavailable"
# All OCPP 1.6 connector statuses.
STATUSES = "Available Preparing Charging SuspendedEVSE SuspendedEV Finishing Reserved Unavailable Faulted".split()

# Defaults for users who have not set a preference.
DEFAULT_READY_TIME = "08:00"
DEFAULT_TARGET_SOC = 80

# Sentinel id for messages from unidentified chargers.
PLACEHOLDER_CHARGER = -1


def is_identified(charger_id_col: str = "charger_id") -> Column:
    """Return a predicate that excludes the placeholder charger and null ids."""
    return col(charger_id_col) != PLACEHOLDER_CHARGER


def valid_capacity_or_null(capacity_col: str) -> Column:
    """Return the capacity if positive and finite, else null. NaN is rejected because Spark orders it above infinity."""
    return when(
        (col(capacity_col) > 0) & (col(capacity_col) < float("inf")), col(capacity_col)
    )


def battery_kwh() -> Column:
    """Return the vehicle-reported capacity if valid, falling back to the user-entered capacity and then to 0."""
    return coalesce(
        valid_capacity_or_null("enode_battery_kwh"),
        valid_capacity_or_null("user_battery_kwh"),
        lit(0.0),
    )


def minute_of_day(ready_time: Column) -> Column:
    """Parse a time string like ``6:30`` into minutes since midnight, or null if it is not a valid time of day."""
    hour = substring_index(ready_time, ":", 1).try_cast("int")
    minute = substring_index(ready_time, ":", -1).try_cast("int")
    return when((hour < 24) & (minute < 60), hour * 60 + minute)
