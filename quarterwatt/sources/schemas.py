"""Schemas for all source tables. Timestamps without a time zone are interpreted as UTC."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


@dataclass(frozen=True)
class SourceTable:
    name: str
    schema: StructType
    # Charger or vehicle ID column.
    device: str | None = None
    # Event-time column used for period filtering. Dimension tables and logs have none and are always read in full.
    event_time: str | None = None


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


CHARGER = SourceTable(
    "charger",
    _build_schema(
        id=LongType(),
        serial_id=StringType(),
        account_id=LongType(),
        price_area=StringType(),
        grid_area=IntegerType(),
        battery_kwh=DoubleType(),
        removed_at=TimestampType(),
    ),
    device="id",
)

VEHICLE = SourceTable(
    "vehicle",
    _build_schema(id=LongType(), account_id=LongType(), removed_at=TimestampType()),
    device="id",
)

# In both report tables, ``seq`` records arrival order and is the tiebreaker for equal timestamps.
VEHICLE_EVENT = SourceTable(
    "vehicle_event",
    _build_schema(
        seq=LongType(),
        created_at=TimestampType(),
        vehicle_id=LongType(),
        is_plugged_in=BooleanType(),
        is_charging=BooleanType(),
        is_fully_charged=BooleanType(),
        battery_level_pct=IntegerType(),
        battery_capacity_kwh=DoubleType(),
    ),
    device="vehicle_id",
    event_time="created_at",
)

EVSE_STATUS = SourceTable(
    "evse_status",
    _build_schema(
        seq=LongType(),
        updated_at=TimestampType(),
        charger_id=LongType(),
        connector_id=IntegerType(),
        new_status=StringType(),
    ),
    device="charger_id",
    event_time="updated_at",
)

HEARTBEAT = SourceTable(
    "heartbeat",
    _build_schema(charger_id=LongType(), recorded_at=TimestampType()),
    device="charger_id",
    event_time="recorded_at",
)

SERVICE_LOG = SourceTable(
    "service_log",
    _build_schema(file_name=StringType(), line_no=LongType(), log_line=StringType()),
)

DIMENSION_TABLES = (CHARGER, VEHICLE)
EVENT_TABLES = (VEHICLE_EVENT, EVSE_STATUS, HEARTBEAT)
ALL_TABLES = (*DIMENSION_TABLES, *EVENT_TABLES, SERVICE_LOG)
