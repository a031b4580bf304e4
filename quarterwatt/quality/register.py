"""Check the charger registry for internal consistency and reconcile it with logs and vehicle reports."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    substring_index,
    translate,
    trim,
    try_divide,
    when,
)

from quarterwatt.functions.charging import is_identified, valid_capacity_or_null
from quarterwatt.operators.components import connected_components
from quarterwatt.operators.joins import look_up
from quarterwatt.operators.median import exact_median
from quarterwatt.plans import fleet
from quarterwatt.plans.preferences import preference_events
from quarterwatt.sources.telemetry import Telemetry


def count_serial_matches(data: Telemetry) -> DataFrame:
    """Count the chargers that match each logged serial, either exactly or only after normalisation."""
    is_active = col("removed_at").isNull()
    exact_counts = (
        data.charger.where(is_identified("id"))
        .groupBy("serial_id")
        .agg(
            count_if(is_active).alias("live_chargers"),
            count_if(~is_active).alias("removed_chargers"),
        )
    )
    normalised_counts = (
        fleet.live_chargers(data)
        .groupBy(_normalise_serial().alias("stem"))
        .agg(count("*").alias("alike_chargers"))
    )
    event_counts = (
        preference_events(data.service_log)
        .groupBy("serial_id")
        .agg(count("*").alias("event_count"))
    )
    verdict = (
        when(col("live_chargers") > 1, "shared")
        .when(col("live_chargers") == 1, "matched")
        .when(col("near_chargers") > 0, "near")
        .when(col("removed_chargers") > 0, "removed")
        .otherwise("unknown")
    )
    return (
        event_counts.join(exact_counts, "serial_id", "left")
        .join(normalised_counts, _normalise_serial() == col("stem"), "left")
        .fillna(0, ["live_chargers", "removed_chargers", "alike_chargers"])
        .withColumn("near_chargers", col("alike_chargers") - col("live_chargers"))
        .select(
            "serial_id",
            "event_count",
            "live_chargers",
            "removed_chargers",
            "near_chargers",
        )
        .withColumn("verdict", verdict)
    )


def compute_capacity_mismatch(data: Telemetry) -> DataFrame:
    """Compare each pair's user-entered battery capacity with the median reported by the vehicle."""
    readings = data.vehicle_event.select(
        "vehicle_id", valid_capacity_or_null("battery_capacity_kwh").alias("kwh")
    )
    return (
        fleet.pairs(data)
        .join(exact_median(readings, ["vehicle_id"], "kwh"), "vehicle_id", "left")
        .select(
            *fleet.PAIR_KEYS,
            "user_battery_kwh",
            coalesce("value_count", lit(0)).alias("reading_count"),
            col("median").alias("reported_kwh"),
            try_divide(valid_capacity_or_null("user_battery_kwh"), "median").alias(
                "entered_ratio"
            ),
        )
    )


def find_linked_accounts(data: Telemetry) -> DataFrame:
    """Find connected components of accounts linked by shared or transferred serials.

    Preferences are logged per serial, so they can leak between owners within a group.
    """
    owned_chargers = data.charger.where(
        is_identified("id") & col("account_id").isNotNull()
    )
    serial_accounts = (
        owned_chargers.where(col("serial_id") != "")
        .select("serial_id", "account_id")
        .distinct()
    )
    # Link each serial's accounts to its lowest account ID to connect them without generating all pairs.
    min_accounts = serial_accounts.groupBy("serial_id").agg(
        F.min("account_id").alias("anchor")
    )
    components = connected_components(
        look_up(serial_accounts, min_accounts, "serial_id"), "account_id", "anchor"
    )

    serial_counts = min_accounts.groupBy(col("anchor").alias("account_id")).agg(
        count("*").alias("serials")
    )
    accounts = (
        owned_chargers.select("account_id")
        .distinct()
        .join(components.withColumnRenamed("node", "account_id"), "account_id", "left")
        .select("account_id", coalesce("component", "account_id").alias("group_id"))
    )
    groups = (
        accounts.join(serial_counts, "account_id", "left")
        .groupBy("group_id")
        .agg(
            count("*").alias("group_accounts"),
            coalesce(F.sum("serials"), lit(0)).alias("group_serials"),
        )
    )
    return look_up(accounts, groups, "group_id").select("account_id", *groups.columns)


def _normalise_serial() -> Column:
    """Trim the serial, drop any hyphenated suffix and lowercase it to tolerate common data entry errors."""
    return translate(
        substring_index(trim("serial_id"), "-", 1), ascii_uppercase, ascii_lowercase
    )
