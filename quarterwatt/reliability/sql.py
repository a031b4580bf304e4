"""Reference SQL (DuckDB) for the charger health reports, used by the tests to compute expected results."""

from quarterwatt.plans.sql import (
    HEARTBEATS,
    CONNECTOR_ORDER,
    LATEST_LOGGED_FIRST,
    ACTIVE_CHARGERS,
    PREFERENCE_EVENTS,
    STATUS_REPORTS,
    TIMEOUT,
    seconds,
    timestamp,
    within,
)
from quarterwatt.utilisation.sql import DAILY_STATUS_TIME, SESSION_CONNECTORS
from quarterwatt.worked_example import REFERENCE_DATE, REPORTING_PERIOD

OUTAGES = f"""
SELECT charger_id, beat_at + {TIMEOUT} AS offline_from, after_at AS offline_until
FROM ({HEARTBEATS}) WHERE after_at > beat_at + {TIMEOUT}
"""

HEARTBEAT_TIME_RANGES = f"SELECT charger_id, min(beat_at) AS first_at, max(beat_at) AS last_at FROM ({HEARTBEATS}) GROUP BY 1"

OUTAGES_WITH_STATUS = f"""
SELECT outages.*, {seconds("offline_from", "offline_until")} AS offline_seconds, last_status
FROM ({OUTAGES}) outages
ASOF LEFT JOIN (
    SELECT charger_id, updated_at, arg_max(new_status, seq) AS last_status
    FROM evse_status WHERE new_status IS NOT NULL AND updated_at IS NOT NULL GROUP BY 1, 2
) reports ON outages.charger_id = reports.charger_id AND offline_from >= updated_at
"""

DAILY_UPTIME = f"""
WITH dates AS (
    SELECT *, unnest(range(first_at::DATE::TIMESTAMP, last_at + {TIMEOUT}, INTERVAL 1 DAY)) AS midnight
    FROM ({HEARTBEAT_TIME_RANGES})
), watched AS (
    SELECT charger_id, midnight::DATE AS event_date, greatest(first_at, midnight) AS since,
           least(last_at + {TIMEOUT}, midnight + INTERVAL 1 DAY) AS until
    FROM dates
), summed AS (
    SELECT watched.charger_id, event_date, epoch_us(until) - epoch_us(since) AS watched_micros,
           coalesce(sum(epoch_us(least(until, offline_until)) - epoch_us(greatest(since, offline_from)))
                    FILTER (offline_from IS NOT NULL), 0) AS offline_micros,
           count(*) FILTER (offline_from::DATE = event_date) AS outage_count
    FROM watched LEFT JOIN ({OUTAGES}) outages
        ON watched.charger_id = outages.charger_id AND offline_from < until AND offline_until > since
    GROUP BY 1, 2, 3
)
SELECT charger_id, event_date, watched_micros / 1e6 AS watched_seconds,
       (watched_micros - offline_micros) / 1e6 AS online_seconds, online_seconds / watched_seconds AS uptime,
       outage_count
FROM summed
"""

PEAK_OUTAGE_HOURS = f"""
WITH drops AS ({OUTAGES}), hours AS (
    SELECT charger_id, opening.offline_from, count(*) AS in_hour
    FROM drops opening JOIN drops later USING (charger_id)
    WHERE later.offline_from >= opening.offline_from AND later.offline_from < opening.offline_from + INTERVAL 1 HOUR
    GROUP BY 1, 2
)
SELECT charger_id, count(*) AS drop_count, max(in_hour) AS worst_hour_drops,
       first(offline_from ORDER BY in_hour DESC, offline_from) AS worst_hour_start
FROM hours GROUP BY 1
"""

AREA_OUTAGES = f"""
WITH intervals AS (
    SELECT grid_area, since, until, is_outage
    FROM (
        SELECT charger_id, first_at AS since, last_at AS until, false AS is_outage FROM ({HEARTBEAT_TIME_RANGES})
        UNION ALL SELECT *, true FROM ({OUTAGES})
    ) JOIN ({ACTIVE_CHARGERS}) USING (charger_id)
    WHERE grid_area IS NOT NULL
), instants AS (
    SELECT DISTINCT grid_area, unnest([since, until]) AS instant FROM intervals
), states AS (
    SELECT instants.grid_area, instant, count(*) FILTER (is_outage) AS offline,
           offline >= 2 AND 2 * offline > count(*) FILTER (NOT is_outage) AS is_down
    FROM instants LEFT JOIN intervals
        ON instants.grid_area = intervals.grid_area AND since <= instant AND instant < until
    GROUP BY 1, 2
), runs AS (
    SELECT *, lead(instant) OVER in_order AS next_instant, count(*) FILTER (NOT is_down) OVER in_order AS run_no
    FROM states WINDOW in_order AS (PARTITION BY grid_area ORDER BY instant)
)
SELECT grid_area, min(instant) AS started_at, max(next_instant) AS ended_at, max(offline) AS peak_offline
FROM runs WHERE is_down GROUP BY grid_area, run_no
"""

RECOVERY_BY_CHARGER = f"""
WITH episodes AS (
    SELECT *, lag(status) OVER in_order AS status_before, lead(updated_at) OVER in_order AS next_at,
           count(*) FILTER (status NOT IN ('Faulted', 'Unavailable')) OVER in_order AS episode_no
    FROM ({STATUS_REPORTS}) WINDOW in_order AS ({CONNECTOR_ORDER})
), faults AS (
    SELECT charger_id, min(updated_at) FILTER (status = 'Faulted') AS started_at,
           last(next_at ORDER BY updated_at, seq) AS ended_at,
           first(status_before ORDER BY updated_at, seq) FILTER (status = 'Faulted') AS status_before
    FROM episodes GROUP BY charger_id, connector_id, episode_no HAVING started_at IS NOT NULL
)
SELECT charger_id, count(*) AS fault_count, count(*) - count(ended_at) AS open_faults,
       count(*) FILTER (status_before = 'Charging') AS interrupted_charges,
       median({seconds("started_at", "ended_at")}) AS median_seconds,
       max({seconds("started_at", "ended_at")}) AS max_seconds
FROM faults GROUP BY 1
"""

_AS_OF_TIMESTAMP = timestamp(REFERENCE_DATE)

CHARGER_STATES = f"""
SELECT charger_id, status, updated_at AS status_at, last_beat_at,
       {seconds("last_beat_at", _AS_OF_TIMESTAMP)} < 30 AS is_charger_connected, ready_time, target_soc
FROM ({ACTIVE_CHARGERS})
LEFT JOIN (
    SELECT * FROM ({STATUS_REPORTS}) WHERE updated_at <= {_AS_OF_TIMESTAMP}
    QUALIFY row_number() OVER (PARTITION BY charger_id ORDER BY updated_at DESC, seq DESC) = 1
) USING (charger_id)
LEFT JOIN (
    SELECT charger_id, max(recorded_at) AS last_beat_at FROM heartbeat WHERE recorded_at <= {_AS_OF_TIMESTAMP} GROUP BY 1
) USING (charger_id)
LEFT JOIN (
    SELECT * FROM ({PREFERENCE_EVENTS}) WHERE event_at <= {_AS_OF_TIMESTAMP}
    QUALIFY row_number() OVER (PARTITION BY serial_id {LATEST_LOGGED_FIRST}) = 1
) USING (serial_id)
"""

NOISY_CHARGERS = """
SELECT recorded_at::DATE AS event_date, charger_id,
       sum(count(*)) OVER (PARTITION BY event_date)::BIGINT AS day_rows, count(*) AS estimated_rows
FROM heartbeat WHERE recorded_at IS NOT NULL AND charger_id IS NOT NULL
GROUP BY 1, 2 QUALIFY 20 * estimated_rows >= day_rows
"""

CHARGER_REPORT = within(
    f"""
    SELECT charger_id, grid_area, coalesce(online, 0) AS online_seconds, online / watched AS uptime,
           coalesce(outages, 0)::BIGINT AS outage_count, coalesce(charging, 0) AS charging_seconds,
           coalesce(faults, 0) AS fault_count, coalesce(sessions, 0) AS session_count,
           coalesce(vehicles, 0) AS vehicle_count
    FROM ({ACTIVE_CHARGERS})
    LEFT JOIN (
        SELECT charger_id, sum(online_seconds) AS online, sum(watched_seconds) AS watched, sum(outage_count) AS outages
        FROM ({DAILY_UPTIME}) GROUP BY 1
    ) USING (charger_id)
    LEFT JOIN (
        SELECT charger_id, sum(held_seconds) AS charging FROM ({DAILY_STATUS_TIME}) WHERE status = 'Charging' GROUP BY 1
    ) USING (charger_id)
    LEFT JOIN (SELECT charger_id, fault_count AS faults FROM ({RECOVERY_BY_CHARGER})) USING (charger_id)
    LEFT JOIN (
        SELECT charger_id, count(*) AS sessions, count(DISTINCT vehicle_id) AS vehicles
        FROM ({SESSION_CONNECTORS}) GROUP BY 1
    ) USING (charger_id)
    """,
    REPORTING_PERIOD,
)
