"""Reference SQL (DuckDB) for the expected final output of the streaming jobs, used in tests."""

from quarterwatt.plans.sql import (
    LATEST_LOGGED_FIRST,
    ACTIVE_CHARGERS,
    PAIRS,
    PREFERENCE_EVENTS,
    STATUS_REPORTS,
    STEP,
    VALID_REPORTS,
    block,
)

CURRENT_PREFERENCES = f"""
SELECT serial_id, event_at AS logged_at, ready_time, target_soc, count(*) OVER (PARTITION BY serial_id) AS event_count
FROM ({PREFERENCE_EVENTS})
QUALIFY row_number() OVER (PARTITION BY serial_id {LATEST_LOGGED_FIRST}) = 1
"""

CONNECTOR_STATES = f"""
SELECT charger_id, connector_id, last(status ORDER BY updated_at, seq) AS status, max(updated_at) AS status_at,
       max(updated_at) FILTER (status = 'Faulted') AS last_fault_at,
       count(DISTINCT (updated_at, status)) AS distinct_reports, count(*) - distinct_reports AS resent_rows
FROM ({STATUS_REPORTS}) GROUP BY 1, 2
"""

AREA_CHARGING = f"""
WITH homes AS (
    SELECT vehicle_id, first(grid_area ORDER BY charger_id) AS grid_area FROM ({PAIRS}) GROUP BY 1
), periods AS (
    SELECT grid_area, vehicle_id, {block("created_at")} - unnest([0, 1, 2, 3]) * {STEP} AS period_start
    FROM ({VALID_REPORTS}) JOIN homes USING (vehicle_id) WHERE is_charging
)
SELECT grid_area, period_start, count(DISTINCT vehicle_id) AS charging_vehicles, count(*) AS report_count
FROM periods GROUP BY 1, 2
"""

CONFIRMED_CHARGING = f"""
WITH confirmations AS (
    SELECT charger_id, vehicle_id, created_at, seq
    FROM vehicle_event JOIN ({PAIRS}) USING (vehicle_id) WHERE is_charging
)
SELECT reports.seq, reports.charger_id, connector_id, updated_at, vehicle_id, created_at AS confirmed_at
FROM evse_status reports
LEFT JOIN confirmations ON reports.charger_id = confirmations.charger_id
    AND created_at BETWEEN updated_at AND updated_at + INTERVAL 15 MINUTE
WHERE new_status = 'Charging' AND updated_at IS NOT NULL
  AND reports.charger_id IN (SELECT charger_id FROM ({ACTIVE_CHARGERS}))
QUALIFY row_number() OVER (PARTITION BY reports.seq ORDER BY created_at, confirmations.seq) = 1
"""
