"""Reference SQL (DuckDB) for the data quality reports, used to compute expected results in tests."""

from string import ascii_lowercase, ascii_uppercase

from quarterwatt.plans.sql import (
    CHARGING_DATASET,
    CHARGING_DATASET_FORWARD_ONLY,
    CONNECTED_BY_DURATION,
    CONNECTED_BY_MAJORITY,
    ACTIVE_CHARGERS,
    LONGEST_HELD_STATUS,
    MOST_FREQUENT_STATUS,
    PAIRS,
    PARSED_LINES,
    PREFERENCE_EVENTS,
    STATUS_REPORTS,
    block,
    seconds,
    within,
)
from quarterwatt.worked_example import REPORTING_PERIOD

ROW_VERDICTS = f"""
WITH events AS (
    SELECT 'vehicle_event' AS table_name, 'vehicle' AS kind, vehicle_id AS id, created_at AS event_at, 0 AS connector_id
    FROM vehicle_event
    UNION ALL SELECT 'evse_status', 'charger', charger_id, updated_at, connector_id FROM evse_status
    UNION ALL SELECT 'heartbeat', 'charger', charger_id, recorded_at, 0 FROM heartbeat
), devices AS (
    SELECT 'vehicle' AS kind, id, true AS is_known, removed_at,
           account_id IN (SELECT account_id FROM ({ACTIVE_CHARGERS})) AS is_paired
    FROM vehicle
    UNION ALL
    SELECT 'charger', id, true, removed_at, account_id IN (SELECT account_id FROM vehicle WHERE removed_at IS NULL)
    FROM charger
)
SELECT table_name,
       CASE WHEN event_at IS NULL THEN 'no_time'
            WHEN id IS NULL THEN 'no_device'
            WHEN kind = 'charger' AND id = -1 THEN 'placeholder'
            WHEN connector_id IS NULL THEN 'no_connector'
            WHEN is_known IS NULL THEN 'unknown_device'
            WHEN removed_at IS NOT NULL THEN 'removed'
            WHEN is_paired THEN 'usable'
            ELSE 'unpaired' END AS verdict,
       count(*) AS row_count, count(DISTINCT id) AS device_count
FROM events LEFT JOIN devices USING (kind, id) GROUP BY 1, 2
"""

LOG_AUDIT = f"""
SELECT file_name, is_read, count(*) AS line_count, count(*) FILTER (has_marker) AS marker_lines,
       count(*) FILTER (has_marker AND NOT is_match) AS unmatched_lines,
       count(*) FILTER (has_marker AND is_match AND event_at IS NULL) AS bad_date_lines,
       count(event_at) AS event_lines, min(event_at) AS first_event_at, max(event_at) AS last_event_at
FROM ({PARSED_LINES}) GROUP BY 1, 2
"""

SOURCE_COVERAGE = f"""
SELECT *, least(vehicle_count, vehicle_reports, status_reports, heartbeats, preference_events) > 0 AS has_all_sources
FROM (
    SELECT charger_id,
           (SELECT count(*) FROM ({PAIRS}) WHERE charger_id = c.charger_id) AS vehicle_count,
           (SELECT count(created_at) FROM ({PAIRS}) JOIN vehicle_event USING (vehicle_id)
            WHERE charger_id = c.charger_id) AS vehicle_reports,
           (SELECT count(*) FROM ({STATUS_REPORTS}) WHERE charger_id = c.charger_id) AS status_reports,
           (SELECT count(recorded_at) FROM heartbeat WHERE charger_id = c.charger_id) AS heartbeats,
           (SELECT count(*) FROM ({PREFERENCE_EVENTS}) WHERE serial_id = c.serial_id) AS preference_events
    FROM ({ACTIVE_CHARGERS}) c
)
"""

LATE_ROWS = f"""
WITH arrivals AS (
    SELECT 'vehicle_event' AS table_name, vehicle_id AS device, seq, created_at AS event_at FROM vehicle_event
    UNION ALL SELECT 'evse_status', charger_id, seq, updated_at FROM evse_status WHERE charger_id <> -1
), compared AS (
    SELECT *, max(event_at) OVER (PARTITION BY table_name, device ORDER BY seq) AS newest
    FROM arrivals WHERE device IS NOT NULL AND event_at IS NOT NULL
)
SELECT table_name, event_at::DATE AS event_date, count(*) AS row_count,
       count(*) FILTER (event_at < newest) AS late_rows,
       count(*) FILTER ({block("event_at")} < {block("newest")}) AS closed_block_rows,
       max({seconds("event_at", "newest")}) AS max_late_seconds
FROM compared GROUP BY 1, 2
"""

_FOLD_CASE = f"'{ascii_uppercase}', '{ascii_lowercase}'"

SERIAL_MATCHES = f"""
SELECT *, CASE WHEN live_chargers > 1 THEN 'shared' WHEN live_chargers = 1 THEN 'matched'
               WHEN near_chargers > 0 THEN 'near' WHEN removed_chargers > 0 THEN 'removed'
               ELSE 'unknown' END AS verdict
FROM (
    SELECT *,
           (SELECT count(*) FROM ({ACTIVE_CHARGERS}) WHERE serial_id = logged.serial_id) AS live_chargers,
           (SELECT count(removed_at) FROM charger WHERE id <> -1 AND serial_id = logged.serial_id) AS removed_chargers,
           (SELECT count(*) FROM ({ACTIVE_CHARGERS})
            WHERE serial_id <> logged.serial_id
              AND translate(split_part(trim(serial_id, ' '), '-', 1), {_FOLD_CASE})
                  = translate(logged.serial_id, {_FOLD_CASE})) AS near_chargers
    FROM (SELECT serial_id, count(*) AS event_count FROM ({PREFERENCE_EVENTS}) GROUP BY 1) logged
)
"""

CAPACITY_MISMATCH = f"""
WITH readings AS (
    SELECT vehicle_id, battery_capacity_kwh AS kwh FROM vehicle_event WHERE kwh > 0 AND isfinite(kwh)
)
SELECT charger_id, vehicle_id, user_battery_kwh, count(kwh) AS reading_count, median(kwh) AS reported_kwh,
       if(user_battery_kwh > 0 AND isfinite(user_battery_kwh), user_battery_kwh / median(kwh), NULL) AS entered_ratio
FROM ({PAIRS}) LEFT JOIN readings USING (vehicle_id) GROUP BY 1, 2, 3
"""

LINKED_ACCOUNTS = """
WITH RECURSIVE owned AS (
    SELECT account_id, nullif(serial_id, '') AS serial_id FROM charger WHERE id <> -1 AND account_id IS NOT NULL
), reachable AS (
    SELECT DISTINCT account_id, account_id AS reached FROM owned
    UNION
    SELECT reachable.account_id, there.account_id
    FROM reachable JOIN owned here ON here.account_id = reached JOIN owned there USING (serial_id)
)
SELECT reachable.account_id, min(reached) AS group_id, count(DISTINCT reached) AS group_accounts,
       count(DISTINCT serial_id) AS group_serials
FROM reachable JOIN owned ON owned.account_id = reached GROUP BY 1
"""

RULE_DISAGREEMENTS = f"""
WITH blocks AS (
    SELECT charger_id, timed.status IS DISTINCT FROM counted.status AS differs
    FROM ({LONGEST_HELD_STATUS}) timed
    LEFT JOIN ({MOST_FREQUENT_STATUS}) counted USING (charger_id, connector_id, time_block)
    UNION ALL BY NAME
    SELECT charger_id, timed.is_charger_connected AS by_time, counted.is_charger_connected AS by_count
    FROM ({CONNECTED_BY_DURATION}) timed LEFT JOIN ({CONNECTED_BY_MAJORITY}) counted USING (charger_id, time_block)
)
SELECT charger_id, count(differs) AS status_blocks, count(*) FILTER (differs) AS status_differs,
       count(by_time) AS connectivity_blocks, count(*) FILTER (by_time AND NOT by_count) AS wrongly_offline,
       count(*) FILTER (by_count AND NOT by_time) AS wrongly_online
FROM blocks GROUP BY 1
"""


def _non_null_counts_sql(dataset_sql: str) -> str:
    return f"""
    UNPIVOT (
        SELECT time_block::DATE AS block_date, count(*) AS all_rows,
               count(COLUMNS(* EXCLUDE (time_block, charger_id, vehicle_id)))
        FROM ({dataset_sql}) GROUP BY 1
    ) ON COLUMNS(* EXCLUDE (block_date, all_rows)) INTO NAME column_name VALUE non_nulls
    """


FILL_ORIGINS = f"""
SELECT block_date, column_name, forward.non_nulls AS known_rows, filled.non_nulls - known_rows AS borrowed_rows,
       filled.all_rows - filled.non_nulls AS missing_rows
FROM ({_non_null_counts_sql(CHARGING_DATASET_FORWARD_ONLY)}) forward
JOIN ({_non_null_counts_sql(CHARGING_DATASET)}) filled USING (block_date, column_name)
"""

BAD_VALUES = f"""
SELECT charger_id, vehicle_id, column_name, count(*) AS bad_rows, min(time_block) AS first_block,
       max(time_block) AS last_block
FROM (
    UNPIVOT (
        SELECT charger_id, vehicle_id, time_block, price_area NOT IN ('', 'DK1', 'DK2') AS price_area,
               user_battery_kwh <= 0 OR NOT isfinite(user_battery_kwh) AS user_battery_kwh,
               enode_battery_kwh <= 0 OR NOT isfinite(enode_battery_kwh) AS enode_battery_kwh,
               COLUMNS('battery_level_pct|target_soc_.*') NOT BETWEEN 0 AND 100,
               split_part(ready_time, ':', 1)::INT > 23 OR split_part(ready_time, ':', 2)::INT > 59 AS ready_time,
               status NOT IN (
                   '', 'Available', 'Preparing', 'Charging', 'SuspendedEVSE', 'SuspendedEV', 'Finishing', 'Reserved',
                   'Unavailable', 'Faulted'
               ) AS status
        FROM ({within(CHARGING_DATASET, REPORTING_PERIOD)})
    ) ON COLUMNS(* EXCLUDE (charger_id, vehicle_id, time_block)) INTO NAME column_name VALUE is_bad
) WHERE is_bad GROUP BY ALL
"""
