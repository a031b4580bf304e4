"""Reference SQL (DuckDB) for the time series and the dataset, used to compute expected results in tests.

The queries favour clarity over performance: dense grids, one window per series and ordinary joins.
"""

from datetime import datetime

from quarterwatt.functions.clock import as_utc
from quarterwatt.period import Period
from quarterwatt.sources.schemas import EVENT_TABLES
from quarterwatt.worked_example import REPORTING_PERIOD

STEP = "INTERVAL 15 MINUTE"
TIMEOUT = "INTERVAL 30 SECOND"
CUMULATIVE_FRAME = "ROWS UNBOUNDED PRECEDING"


def timestamp(dt: datetime) -> str:
    return f"TIMESTAMP '{as_utc(dt).replace(tzinfo=None)}'"


def block(time_col: str) -> str:
    return f"time_bucket({STEP}, {time_col})"


def seconds(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def time_grid_sql(table_name: str, keys: str, step: str = STEP) -> str:
    """Return a subquery that generates every time block between each key's first and last block."""
    series = f"generate_series(min(time_block), max(time_block), {step})"
    return f"(SELECT {keys}, unnest({series}) AS time_block FROM {table_name} GROUP BY {keys})"


def forward_fill_sql(*columns: str) -> str:
    """Return select expressions that forward-fill ``columns`` over the named window ``earlier``."""
    return ", ".join(
        f"last_value({name} IGNORE NULLS) OVER earlier AS {name}" for name in columns
    )


def within(query: str, period: Period) -> str:
    """Wrap ``query`` in CTEs that filter the event tables to ``period``."""
    start = timestamp(period.start or datetime.min)
    end = timestamp(period.end or datetime.max)
    ctes = ", ".join(
        f"{table.name} AS (SELECT * FROM main.{table.name} WHERE {table.event_time} BETWEEN {start} AND {end})"
        for table in EVENT_TABLES
    )
    return f"WITH {ctes} SELECT * FROM ({query})"


ACTIVE_CHARGERS = """
SELECT id AS charger_id, account_id, serial_id, price_area, grid_area, battery_kwh AS user_battery_kwh
FROM charger WHERE removed_at IS NULL AND id <> -1
"""

CHARGERS_WITH_VEHICLES = f"""
SELECT charger_id, serial_id, vehicle.id AS vehicle_id, price_area, grid_area, user_battery_kwh
FROM ({ACTIVE_CHARGERS}) LEFT JOIN vehicle USING (account_id)
WHERE vehicle.removed_at IS NULL
"""

PAIRS = f"SELECT * FROM ({CHARGERS_WITH_VEHICLES}) WHERE vehicle_id IS NOT NULL"

VALID_REPORTS = "SELECT * FROM vehicle_event WHERE vehicle_id IS NOT NULL AND created_at IS NOT NULL"

REPORTS_BY_CHARGER = within(
    f"""
    SELECT seq, created_at AS event_at, pairs.*, is_plugged_in, is_charging, is_fully_charged,
           battery_level_pct, battery_capacity_kwh AS enode_battery_kwh
    FROM ({PAIRS}) pairs JOIN vehicle_event USING (vehicle_id)
    """,
    REPORTING_PERIOD,
)

STATUS_EVENTS = within(
    """
    SELECT seq, updated_at AS event_at, charger_id, connector_id, new_status AS status
    FROM evse_status WHERE charger_id <> -1
    """,
    REPORTING_PERIOD,
)

VEHICLE_BLOCKS = f"""
SELECT vehicle_id, {block("created_at")} AS time_block, count(*) AS report_count,
       avg(is_plugged_in::INT) > 0.5 AS is_plugged_in,
       avg(is_charging::INT) > 0.5 AS is_charging,
       avg(is_fully_charged::INT) > 0.5 AS is_fully_charged,
       last(battery_level_pct ORDER BY created_at, seq) AS battery_level_pct,
       last(battery_capacity_kwh ORDER BY created_at, seq) AS enode_battery_kwh
FROM ({VALID_REPORTS}) GROUP BY 1, 2
"""

VEHICLE_SERIES = f"""
WITH blocks AS ({VEHICLE_BLOCKS})
SELECT charger_id, vehicle_id, time_block, serial_id, price_area, grid_area, user_battery_kwh,
       {forward_fill_sql("is_plugged_in", "is_charging", "is_fully_charged", "battery_level_pct", "enode_battery_kwh")}
FROM {time_grid_sql("blocks", "vehicle_id")}
LEFT JOIN blocks USING (vehicle_id, time_block)
JOIN ({PAIRS}) USING (vehicle_id)
WINDOW earlier AS (PARTITION BY charger_id, vehicle_id ORDER BY time_block {CUMULATIVE_FRAME})
"""

PRIMARY_PAIR_SERIES = f"""
SELECT * FROM ({VEHICLE_SERIES}) QUALIFY charger_id = min(charger_id) OVER (PARTITION BY vehicle_id)
"""

REPORT_COUNTS = f"""
WITH blocks AS (
    SELECT vehicle_id, {block("created_at")} AS time_block, count(*) AS reports, count(battery_level_pct) AS levels
    FROM ({VALID_REPORTS}) GROUP BY 1, 2
)
SELECT vehicle_id, time_block, coalesce(reports, 0) AS report_count, coalesce(levels, 0) AS level_count,
       date_diff('minute', max(if(reports > 0, time_block, NULL)) OVER earlier, time_block) // 15
           AS blocks_since_report
FROM {time_grid_sql("blocks", "vehicle_id")} LEFT JOIN blocks USING (vehicle_id, time_block)
WINDOW earlier AS (PARTITION BY vehicle_id ORDER BY time_block {CUMULATIVE_FRAME})
"""

_REPORT_VALUES = (
    "is_plugged_in",
    "is_charging",
    "is_fully_charged",
    "battery_level_pct",
    "battery_capacity_kwh",
)
_NULL_COUNT = " + ".join(f"({name} IS NULL)::INT" for name in _REPORT_VALUES)

FILLED_REPORTS = f"""
WITH forward AS (
    SELECT seq, vehicle_id, created_at, {_NULL_COUNT} AS nulls_at_first, {forward_fill_sql(*_REPORT_VALUES)}
    FROM ({VALID_REPORTS})
    WINDOW earlier AS (PARTITION BY vehicle_id ORDER BY created_at, seq {CUMULATIVE_FRAME})
), backward AS (
    SELECT seq, vehicle_id, created_at, nulls_at_first, {_NULL_COUNT} AS nulls_between, {forward_fill_sql(*_REPORT_VALUES)}
    FROM forward
    WINDOW earlier AS (PARTITION BY vehicle_id ORDER BY created_at DESC, seq DESC {CUMULATIVE_FRAME})
)
SELECT * EXCLUDE (nulls_at_first, nulls_between),
       nulls_at_first - nulls_between AS filled_forward, nulls_between - ({_NULL_COUNT}) AS filled_backward
FROM backward
"""

HOURLY_BATTERY_STATISTICS = f"""
WITH hours AS (
    SELECT vehicle_id, date_trunc('hour', created_at) AS time_block,
           max(battery_level_pct)::BIGINT - min(battery_level_pct) AS level_range,
           median(battery_level_pct::DOUBLE) AS level_median,
           avg(is_charging::INT) AS charging_share,
           any_value(battery_capacity_kwh ORDER BY created_at, seq) AS first_capacity_kwh
    FROM ({VALID_REPORTS}) GROUP BY 1, 2
)
SELECT vehicle_id, time_block, {forward_fill_sql("level_range", "level_median", "charging_share", "first_capacity_kwh")}
FROM {time_grid_sql("hours", "vehicle_id", "INTERVAL 1 HOUR")} LEFT JOIN hours USING (vehicle_id, time_block)
WINDOW earlier AS (PARTITION BY vehicle_id ORDER BY time_block {CUMULATIVE_FRAME})
"""

# Patterns for Unicode whitespace, the preference log line and its timestamp, in DuckDB's regex syntax.
_WHITESPACE_PATTERN = r"[\t-\r\x85\pZ]"
_LINE_PATTERN = rf"(?s)^\[([\d. :]+)\].*?chid:{_WHITESPACE_PATTERN}([\pL\pN_]+).*?\){_WHITESPACE_PATTERN}(\d\d?:\d\d).*?int32=(\d{{1,3}})"
_TIMESTAMP_PATTERN = r"\d\d?\.\d\d?\.\d{4} +([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d"

PARSED_LINES = f"""
SELECT file_name, line_no, has_marker, fields.logged <> '' AS is_match,
       suffix(file_name, '.gz') AND NOT contains(file_name, '/') AS is_read,
       CASE WHEN has_marker AND regexp_full_match(fields.logged, '{_TIMESTAMP_PATTERN}') AND NOT contains(fields.logged, '.0000')
            THEN try_strptime(fields.logged, '%d.%m.%Y %H:%M:%S') END AS event_at,
       fields.serial AS serial_id, fields.ready AS ready_time, try_cast(fields.target AS INT) AS target_soc
FROM (
    SELECT *, contains(log_line, 'Updated eco mode data fetched successfully') AS has_marker,
           regexp_extract(log_line, '{_LINE_PATTERN}', ['logged', 'serial', 'ready', 'target']) AS fields
    FROM service_log
)
"""

PREFERENCE_EVENTS = f"""
SELECT event_at, serial_id, ready_time, target_soc, file_name, line_no
FROM ({PARSED_LINES}) WHERE is_read AND event_at IS NOT NULL
"""

LATEST_LOGGED_FIRST = "ORDER BY event_at DESC, file_name DESC, line_no DESC"

PREFERENCE_BLOCKS = f"""
SELECT serial_id, {block("event_at")} AS time_block, event_at AS logged_at, ready_time, target_soc
FROM ({PREFERENCE_EVENTS})
QUALIFY row_number() OVER (PARTITION BY serial_id, {block("event_at")} {LATEST_LOGGED_FIRST}) = 1
"""

PREFERENCE_SERIES = f"""
WITH blocks AS ({PREFERENCE_BLOCKS})
SELECT serial_id, time_block, {forward_fill_sql("ready_time", "target_soc")}
FROM {time_grid_sql("blocks", "serial_id")} LEFT JOIN blocks USING (serial_id, time_block)
WINDOW earlier AS (PARTITION BY serial_id ORDER BY time_block {CUMULATIVE_FRAME})
"""

VEHICLE_SERIES_WITH_PREFERENCE = f"""
SELECT series.*, logged_at, ready_time, target_soc
FROM ({VEHICLE_SERIES}) series
ASOF LEFT JOIN ({PREFERENCE_BLOCKS}) logged
    ON series.serial_id = logged.serial_id AND series.time_block >= logged.time_block
"""

EFFECTIVE_PREFERENCES = f"""
SELECT charger_id, vehicle_id, time_block, logged_at, ready_time, target_soc FROM ({VEHICLE_SERIES_WITH_PREFERENCE})
"""

STATUS_REPORTS = """
SELECT seq, updated_at, charger_id, connector_id, new_status AS status FROM evse_status
WHERE updated_at IS NOT NULL AND charger_id <> -1 AND connector_id IS NOT NULL AND new_status IS NOT NULL
"""

CONNECTOR_ORDER = "PARTITION BY charger_id, connector_id ORDER BY updated_at, seq"

STATUS_REPORT_INTERVALS = f"""
SELECT charger_id, connector_id, status, updated_at AS started_at,
       coalesce(lead(updated_at) OVER ({CONNECTOR_ORDER}), {block("updated_at")} + {STEP}) AS ended_at
FROM ({STATUS_REPORTS}) QUALIFY ended_at > started_at
"""

MOST_FREQUENT_STATUS = f"""
WITH blocks AS (
    SELECT charger_id, connector_id, {block("updated_at")} AS time_block, new_status AS status, count(*) AS copies
    FROM evse_status WHERE updated_at IS NOT NULL AND charger_id <> -1 AND connector_id IS NOT NULL
    GROUP BY ALL
), winners AS (
    SELECT charger_id, connector_id, time_block, first(status ORDER BY copies DESC, status) AS status
    FROM blocks WHERE status IS NOT NULL GROUP BY ALL
)
SELECT charger_id, connector_id, time_block, {forward_fill_sql("status")}
FROM {time_grid_sql("blocks", "charger_id, connector_id")} LEFT JOIN winners USING (charger_id, connector_id, time_block)
WINDOW earlier AS (PARTITION BY charger_id, connector_id ORDER BY time_block {CUMULATIVE_FRAME})
"""

LONGEST_HELD_STATUS = f"""
WITH touched AS (
    SELECT *, unnest(range({block("started_at")}, ended_at, {STEP})) AS time_block FROM ({STATUS_REPORT_INTERVALS})
), totals AS (
    SELECT charger_id, connector_id, time_block, status,
           sum(epoch_us(least(ended_at, time_block + {STEP})) - epoch_us(greatest(started_at, time_block))) AS held
    FROM touched GROUP BY ALL
)
SELECT charger_id, connector_id, time_block, first(status ORDER BY held DESC, status) AS status,
       max(held) / 1e6 AS held_seconds
FROM totals GROUP BY ALL
"""

HEARTBEATS = """
SELECT *, lag(beat_at) OVER in_order AS before_at, lead(beat_at) OVER in_order AS after_at
FROM (
    SELECT charger_id, recorded_at AS beat_at, count(*) AS copies
    FROM heartbeat WHERE recorded_at IS NOT NULL AND charger_id <> -1 GROUP BY ALL
)
WINDOW in_order AS (PARTITION BY charger_id ORDER BY beat_at)
"""

HEARTBEATS_WITH_NEIGHBOURS = within(
    f"SELECT charger_id, beat_at AS recorded_at, before_at AS previous_at, after_at AS next_at FROM ({HEARTBEATS})",
    REPORTING_PERIOD,
)

ONLINE_SESSIONS = f"""
SELECT charger_id, min(beat_at) AS online_from, max(beat_at) + {TIMEOUT} AS online_until,
       sum(copies)::BIGINT AS beat_count
FROM (
    SELECT *, count(*) FILTER ({seconds("before_at", "beat_at")} > 30)
                  OVER (PARTITION BY charger_id ORDER BY beat_at) AS spell_no
    FROM ({HEARTBEATS})
)
GROUP BY charger_id, spell_no
"""

CONNECTION_TRANSITIONS = f"""
SELECT unnest([online_from, online_until]) AS event_at, charger_id, unnest([true, false]) AS is_charger_connected
FROM ({ONLINE_SESSIONS})
"""

CONNECTED_BY_MAJORITY = f"""
WITH blocks AS (
    SELECT charger_id, {block("event_at")} AS time_block, avg(is_charger_connected::INT) > 0.5 AS is_charger_connected
    FROM ({CONNECTION_TRANSITIONS}) GROUP BY 1, 2
)
SELECT charger_id, time_block, {forward_fill_sql("is_charger_connected")}
FROM {time_grid_sql("blocks", "charger_id")} LEFT JOIN blocks USING (charger_id, time_block)
WINDOW earlier AS (PARTITION BY charger_id ORDER BY time_block {CUMULATIVE_FRAME})
"""

CONNECTED_BY_DURATION = f"""
WITH spells AS ({ONLINE_SESSIONS}), touched AS (
    SELECT *, unnest(generate_series({block("online_from")}, online_until, {STEP})) AS time_block FROM spells
), blocks AS (
    SELECT charger_id, time_block,
           sum(epoch_us(least(online_until, time_block + {STEP})) - epoch_us(greatest(online_from, time_block)))
               AS online
    FROM touched GROUP BY ALL
)
SELECT charger_id, time_block,
       (epoch_us(time_block + {STEP}) - epoch_us(greatest(first_at, time_block)) - coalesce(online, 0)) / 1e6
           AS disconnected_seconds,
       disconnected_seconds <= 450 AS is_charger_connected
FROM {time_grid_sql("blocks", "charger_id")}
LEFT JOIN blocks USING (charger_id, time_block)
JOIN (SELECT charger_id, min(online_from) AS first_at FROM spells GROUP BY 1) USING (charger_id)
"""


def _build_dataset_sql(
    status_sql: str, connectivity_sql: str, fill_backward: bool
) -> str:
    def fill_nulls_sql(*columns: str) -> str:
        windows = ["earlier", "later"] if fill_backward else ["earlier"]
        return ", ".join(
            f"coalesce({', '.join(f'last_value(joined.{name} IGNORE NULLS) OVER {w}' for w in windows)}) AS {name}"
            for name in columns
        )

    return f"""
    WITH connectivity AS ({connectivity_sql}), joined AS (
        SELECT *, target_soc::DOUBLE AS target_soc_min, target_soc::DOUBLE AS target_soc_max
        FROM ({VEHICLE_SERIES_WITH_PREFERENCE})
        LEFT JOIN ({status_sql}) USING (charger_id, time_block)
        LEFT JOIN connectivity USING (charger_id, time_block)
    )
    SELECT time_block, charger_id, {fill_nulls_sql("connector_id")}, vehicle_id, price_area, grid_area, user_battery_kwh,
           {fill_nulls_sql("enode_battery_kwh", "battery_level_pct", "is_plugged_in", "is_charging", "is_fully_charged")},
           {fill_nulls_sql("ready_time", "target_soc_min", "target_soc_max", "status")},
           coalesce(is_charger_connected, (SELECT false FROM connectivity LIMIT 1)) AS is_charger_connected
    FROM joined
    WINDOW earlier AS (PARTITION BY charger_id, vehicle_id ORDER BY time_block, joined.connector_id {CUMULATIVE_FRAME}),
           later AS (PARTITION BY charger_id, vehicle_id ORDER BY time_block DESC, joined.connector_id DESC {CUMULATIVE_FRAME})
    """


CHARGING_DATASET = _build_dataset_sql(
    MOST_FREQUENT_STATUS, CONNECTED_BY_MAJORITY, fill_backward=True
)
CHARGING_DATASET_BY_DURATION = _build_dataset_sql(
    LONGEST_HELD_STATUS, CONNECTED_BY_DURATION, fill_backward=True
)
CHARGING_DATASET_FORWARD_ONLY = _build_dataset_sql(
    MOST_FREQUENT_STATUS, CONNECTED_BY_MAJORITY, fill_backward=False
)

CHARGING_DATASET_WITH_DEFAULTS = f"""
SELECT * REPLACE (
           coalesce(ready_time, '08:00') AS ready_time,
           coalesce(target_soc_min, 80) AS target_soc_min,
           coalesce(target_soc_max, 80) AS target_soc_max
       ),
       ready_time IS NULL AS is_default
FROM ({CHARGING_DATASET})
"""
