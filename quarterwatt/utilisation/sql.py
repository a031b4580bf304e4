"""Reference SQL (DuckDB) for the utilisation reports, used by the tests to compute expected results."""

from quarterwatt.plans.sql import (
    CONNECTOR_ORDER,
    STATUS_REPORT_INTERVALS,
    ACTIVE_CHARGERS,
    LONGEST_HELD_STATUS,
    PAIRS,
    STATUS_REPORTS,
    STEP,
    VALID_REPORTS,
    VEHICLE_SERIES,
    seconds,
)

STATUS_RUNS = f"""
WITH islands AS (
    SELECT *, row_number() OVER ({CONNECTOR_ORDER}) AS row_no,
           row_number() OVER (PARTITION BY charger_id, connector_id, status ORDER BY updated_at, seq) AS same_no
    FROM ({STATUS_REPORTS})
), runs AS (
    SELECT charger_id, connector_id, status, min(row_no) AS first_no, min(updated_at) AS started_at,
           count(*) AS report_count
    FROM islands GROUP BY charger_id, connector_id, status, row_no - same_no
)
SELECT charger_id, connector_id, row_number() OVER in_order AS interval_no, status, started_at,
       lead(started_at) OVER in_order AS ended_at, report_count
FROM runs WINDOW in_order AS (PARTITION BY charger_id, connector_id ORDER BY first_no)
"""

STATUS_CHANGES = f"""
SELECT earlier.status AS from_status, later.status AS to_status, count(*) AS transition_count,
       count(DISTINCT charger_id) AS charger_count,
       count(*) / sum(count(*)) OVER (PARTITION BY earlier.status) AS from_share,
       avg({seconds("earlier.started_at", "later.started_at")}) AS mean_stay_seconds
FROM ({STATUS_RUNS}) earlier JOIN ({STATUS_RUNS}) later USING (charger_id, connector_id)
WHERE later.interval_no = earlier.interval_no + 1
GROUP BY 1, 2
"""

STATUS_REPORT_INTERVALS_BY_DATE = f"""
SELECT charger_id, connector_id, status, midnight::DATE AS event_date, greatest(started_at, midnight) AS since,
       least(ended_at, midnight + INTERVAL 1 DAY) AS until
FROM (SELECT *, unnest(range(started_at::DATE::TIMESTAMP, ended_at, INTERVAL 1 DAY)) AS midnight FROM ({STATUS_REPORT_INTERVALS}))
"""

DAILY_STATUS_TIME = f"""
SELECT *, held_seconds / sum(held_seconds) OVER (PARTITION BY charger_id, connector_id, event_date) AS day_share
FROM (
    SELECT charger_id, connector_id, event_date, status, sum({seconds("since", "until")}) AS held_seconds
    FROM ({STATUS_REPORT_INTERVALS_BY_DATE}) GROUP BY ALL
)
"""

DAILY_CHARGING_PEAKS = f"""
WITH charges AS (
    SELECT grid_area, event_date, since, until
    FROM ({STATUS_REPORT_INTERVALS_BY_DATE}) JOIN ({ACTIVE_CHARGERS}) USING (charger_id)
    WHERE status = 'Charging' AND grid_area IS NOT NULL
), loads AS (
    SELECT grid_area, event_date, instant, count(*) AS charging
    FROM (SELECT DISTINCT grid_area, event_date, since AS instant FROM charges)
    JOIN charges USING (grid_area, event_date)
    WHERE since <= instant AND instant < until GROUP BY ALL
)
SELECT grid_area, event_date, max(charging) AS peak_connectors,
       first(instant ORDER BY charging DESC, instant) AS peak_at
FROM loads GROUP BY 1, 2
"""

PLUG_IN_SESSIONS = f"""
WITH reports AS (
    SELECT *, lead(created_at) OVER in_order AS next_at, count(*) FILTER (NOT is_plugged_in) OVER in_order AS run_no
    FROM ({VALID_REPORTS}) WHERE is_plugged_in IS NOT NULL
    WINDOW in_order AS (PARTITION BY vehicle_id ORDER BY created_at, seq)
)
SELECT vehicle_id, row_number() OVER (PARTITION BY vehicle_id ORDER BY run_no) AS session_no,
       min(created_at) AS plugged_at, last(next_at ORDER BY created_at, seq) AS unplugged_at,
       count(*) AS report_count,
       any_value(battery_level_pct ORDER BY created_at, seq) AS start_level_pct,
       any_value(battery_level_pct ORDER BY created_at DESC, seq DESC) AS end_level_pct,
       min(created_at) FILTER (is_charging) AS first_charging_at,
       coalesce(bool_or(is_fully_charged), false) AS reached_full
FROM reports WHERE is_plugged_in GROUP BY vehicle_id, run_no
"""

IDLE_TIMES = f"""
WITH reports AS (
    SELECT *, {seconds("created_at", "lead(created_at) OVER in_order")} AS held,
           count(*) FILTER (NOT is_plugged_in) OVER in_order AS run_no
    FROM ({VALID_REPORTS}) WHERE is_plugged_in IS NOT NULL
    WINDOW in_order AS (PARTITION BY vehicle_id ORDER BY created_at, seq)
), plugged AS (
    SELECT *, dense_rank() OVER (PARTITION BY vehicle_id ORDER BY run_no) AS session_no,
           bool_and(is_charging IS FALSE) OVER (PARTITION BY vehicle_id, run_no ORDER BY created_at DESC, seq DESC)
               AS stays_idle,
           coalesce(held, 0) AS counted
    FROM reports WHERE is_plugged_in
)
SELECT vehicle_id, session_no, min(created_at) AS plugged_at, count(held) < count(*) AS is_open,
       sum(if(is_charging, counted, 0)) AS charging_seconds, sum(if(NOT is_charging, counted, 0)) AS idle_seconds,
       sum(if(is_charging IS NULL, counted, 0)) AS unknown_seconds,
       sum(if(stays_idle, counted, 0)) AS trailing_idle_seconds
FROM plugged GROUP BY 1, 2
"""

SESSION_CONNECTORS = f"""
WITH sessions AS (
    SELECT * FROM ({PLUG_IN_SESSIONS})
    WHERE unplugged_at IS NOT NULL AND vehicle_id IN (SELECT id FROM vehicle WHERE removed_at IS NULL)
), shared AS (
    SELECT vehicle_id, session_no, charger_id, connector_id,
           sum(epoch_us(least(ended_at, unplugged_at)) - epoch_us(greatest(started_at, plugged_at))) AS micros
    FROM sessions JOIN ({PAIRS}) USING (vehicle_id) JOIN ({STATUS_REPORT_INTERVALS}) USING (charger_id)
    WHERE status <> 'Available' AND greatest(started_at, plugged_at) < least(ended_at, unplugged_at)
    GROUP BY ALL
)
SELECT vehicle_id, session_no, charger_id, connector_id, coalesce(micros, 0) / 1e6 AS overlap_seconds
FROM sessions LEFT JOIN shared USING (vehicle_id, session_no)
QUALIFY row_number() OVER (PARTITION BY vehicle_id, session_no ORDER BY micros DESC, charger_id, connector_id) = 1
"""

PLUG_CONFLICTS = f"""
WITH conflicts AS (
    SELECT vehicle_id, time_block, bool_or(is_charging) AS is_charging,
           row_number() OVER (PARTITION BY vehicle_id ORDER BY time_block) AS row_no
    FROM ({VEHICLE_SERIES}) JOIN ({LONGEST_HELD_STATUS}) USING (charger_id, time_block)
    WHERE is_plugged_in GROUP BY 1, 2 HAVING bool_and(status = 'Available')
)
SELECT vehicle_id, min(time_block) AS first_block, max(time_block) AS last_block, count(*) AS block_count,
       count(*) FILTER (is_charging) AS charging_blocks
FROM conflicts GROUP BY vehicle_id, time_block - row_no * {STEP}
"""
