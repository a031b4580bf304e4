"""Active chargers and vehicles, and the mapping between them.

The dimension tables hold current state only, so a removed device loses its entire history. The account is the
only link between chargers and vehicles, and the relationship is many-to-many.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct

from quarterwatt.functions.charging import is_identified
from quarterwatt.operators.joins import Recipients, look_up
from quarterwatt.session import checkpoint
from quarterwatt.sources.telemetry import Telemetry

PAIR_KEYS = ("charger_id", "vehicle_id")
CHARGER_DETAIL_COLUMNS = ("serial_id", "price_area", "grid_area", "user_battery_kwh")


def live_chargers(data: Telemetry) -> DataFrame:
    return (
        data.charger.where(col("removed_at").isNull() & is_identified("id"))
        .withColumnsRenamed({"id": "charger_id", "battery_kwh": "user_battery_kwh"})
        .select("charger_id", "account_id", *CHARGER_DETAIL_COLUMNS)
    )


def get_active_vehicles(data: Telemetry) -> DataFrame:
    return data.vehicle.where(col("removed_at").isNull()).select(
        col("id").alias("vehicle_id"), "account_id"
    )


def get_charger_grid_areas(data: Telemetry) -> DataFrame:
    """Return the grid area of each active charger, excluding nulls."""
    return (
        live_chargers(data)
        .where(col("grid_area").isNotNull())
        .select("charger_id", "grid_area")
    )


def pairs(data: Telemetry) -> DataFrame:
    """Join each active charger to every active vehicle on its account. Each pair is one series in the dataset.

    Skewed accounts are spread across multiple tasks. The result is checkpointed eagerly so that all consumers see
    the same snapshot of the dimension tables.
    """
    chargers = Recipients.measure(live_chargers(data), ["account_id"])
    return checkpoint(
        chargers.receive(get_active_vehicles(data), "account_id").select(
            *PAIR_KEYS, *CHARGER_DETAIL_COLUMNS
        )
    )


def as_recipients(pairs_df: DataFrame) -> Recipients:
    """Prepare charger-vehicle pairs for fan-out joins on charger, vehicle or serial ID."""
    return Recipients.measure(pairs_df, [*PAIR_KEYS, "serial_id"])


def get_primary_pairs(data: Telemetry) -> DataFrame:
    """Return one row per paired vehicle, using its account's lowest charger ID, to avoid double counting in totals."""
    primary_charger = F.min(struct("charger_id", *CHARGER_DETAIL_COLUMNS)).alias(
        "lowest"
    )
    primary_df = (
        live_chargers(data)
        .groupBy("account_id")
        .agg(primary_charger)
        .select("account_id", "lowest.*")
    )
    return look_up(get_active_vehicles(data), primary_df, "account_id", "inner").select(
        *PAIR_KEYS, *CHARGER_DETAIL_COLUMNS
    )


def get_chargers_with_vehicles(data: Telemetry) -> DataFrame:
    """Return all pairs, plus a row with a null ``vehicle_id`` for each charger whose account never had a vehicle."""
    vehicle_accounts_df = data.vehicle.select(
        "account_id", lit(True).alias("had_vehicle")
    ).distinct()
    unmatched_df = look_up(
        live_chargers(data), vehicle_accounts_df, "account_id"
    ).where(isnull("had_vehicle"))
    combined_df = pairs(data).unionByName(unmatched_df, allowMissingColumns=True)
    return combined_df.select(
        "charger_id",
        "serial_id",
        "vehicle_id",
        "price_area",
        "grid_area",
        "user_battery_kwh",
    )
