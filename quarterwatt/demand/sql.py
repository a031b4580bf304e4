"""Reference SQL (DuckDB) for the demand reports, used to compute expected results in tests."""

from quarterwatt.plans.sql import (
    CHARGING_DATASET,
    PRIMARY_PAIR_SERIES,
    LATEST_LOGGED_FIRST,
    PREFERENCE_EVENTS,
    STEP,
    VALID_REPORTS,
    VEHICLE_SERIES_WITH_PREFERENCE,
    block,
    seconds,
)

_CAPACITY = """
CASE WHEN enode_battery_kwh > 0 AND isfinite(enode_battery_kwh) THEN enode_battery_kwh
     WHEN user_battery_kwh > 0 AND isfinite(user_battery_kwh) THEN user_battery_kwh ELSE 0 END
"""

# The ready time as a timestamp on the block's date; null if it is not a valid time of day.
_READY_AT = r"""
if(regexp_full_match(ready_time, '([01]?\d|2[0-3]):[0-5]\d'), time_block::DATE + try_cast(ready_time AS TIME), NULL)
"""

CHARGED_ENERGY = f"""
SELECT price_area, grid_area, time_block, count(*) AS vehicle_count,
       count(*) FILTER (is_charging) AS charging_vehicles, sum(greatest(rise, 0) / 100 * {_CAPACITY}) AS energy_kwh
FROM (
    SELECT *, battery_level_pct - lag(battery_level_pct) OVER (PARTITION BY vehicle_id ORDER BY time_block) AS rise
    FROM ({PRIMARY_PAIR_SERIES})
)
GROUP BY 1, 2, 3
"""

FLEXIBLE_DEMAND = f"""
WITH needs AS (
    SELECT *, greatest(least(coalesce(target_soc, 80), 100) - battery_level_pct, 0) / 100 * {_CAPACITY} AS need,
           coalesce({_READY_AT}, time_block::DATE + TIME '08:00') AS ready_today,
           if(ready_today < time_block, ready_today + INTERVAL 1 DAY, ready_today) AS ready_at
    FROM ({VEHICLE_SERIES_WITH_PREFERENCE})
    QUALIFY charger_id = min(charger_id) OVER (PARTITION BY vehicle_id)
)
SELECT price_area, time_block, count(*) AS plugged_vehicles,
       count(*) FILTER (need > 0 AND is_charging IS NOT TRUE) AS waiting_vehicles, sum(need) AS needed_kwh,
       sum(need * {seconds("time_block", "ready_at")} / 3600) / nullif(sum(need), 0) AS hours_to_ready
FROM needs WHERE is_plugged_in GROUP BY 1, 2
"""

INTERPOLATED_LEVELS = f"""
WITH readings AS (
    SELECT vehicle_id, created_at, arg_max(battery_level_pct, seq)::DOUBLE AS pct
    FROM ({VALID_REPORTS}) WHERE battery_level_pct IS NOT NULL GROUP BY 1, 2
), marks AS (
    SELECT vehicle_id, unnest(generate_series({block("min(created_at)")}, max(created_at), {STEP})) AS time_block
    FROM readings GROUP BY 1
), bracketed AS (
    SELECT marks.*, earlier.pct AS from_pct, later.pct AS to_pct,
           {seconds("earlier.created_at", "time_block")} AS elapsed,
           {seconds("earlier.created_at", "later.created_at")} AS gap_seconds
    FROM marks
    ASOF JOIN readings earlier ON marks.vehicle_id = earlier.vehicle_id AND time_block >= earlier.created_at
    ASOF JOIN readings later ON marks.vehicle_id = later.vehicle_id AND time_block <= later.created_at
)
SELECT vehicle_id, time_block,
       if(gap_seconds = 0, from_pct, from_pct + (to_pct - from_pct) * elapsed / gap_seconds) AS level_pct, gap_seconds
FROM bracketed
"""

PREFERENCE_VERSIONS = f"""
WITH kept AS (
    SELECT * FROM ({PREFERENCE_EVENTS})
    QUALIFY row_number() OVER (PARTITION BY serial_id, event_at {LATEST_LOGGED_FIRST}) = 1
), changes AS (
    SELECT * FROM kept WINDOW in_order AS (PARTITION BY serial_id ORDER BY event_at)
    QUALIFY ready_time IS DISTINCT FROM lag(ready_time) OVER in_order OR target_soc <> lag(target_soc) OVER in_order
)
SELECT serial_id, row_number() OVER by_time AS version_no, ready_time, target_soc, event_at AS valid_from,
       lead(event_at) OVER by_time AS valid_until
FROM changes WINDOW by_time AS (PARTITION BY serial_id ORDER BY event_at)
"""

TARGETS_MET = f"""
SELECT charger_id, vehicle_id, count(*) AS due_count, count(*) FILTER (battery_level_pct >= target_soc) AS met_count,
       avg(greatest(target_soc - battery_level_pct, 0)) AS mean_shortfall_pct
FROM (
    SELECT * REPLACE (coalesce(ready_time, '08:00') AS ready_time, coalesce(target_soc, 80) AS target_soc)
    FROM ({VEHICLE_SERIES_WITH_PREFERENCE})
)
WHERE is_plugged_in AND battery_level_pct IS NOT NULL AND target_soc <= 100 AND {block(_READY_AT)} = time_block
GROUP BY 1, 2
"""

WEEKLY_PROFILES = f"""
SELECT vehicle_id, isodow(time_block)::INT AS day_of_week, hour(time_block)::INT AS hour_of_day,
       count(*) AS block_count, avg(is_plugged_in::INT) AS plugged_share, avg(is_charging::INT) AS charging_share,
       avg(battery_level_pct) AS mean_level_pct
FROM ({PRIMARY_PAIR_SERIES}) GROUP BY 1, 2, 3
"""

DAILY_TOTALS = f"""
SELECT block_date,
       CASE grouping(price_area, grid_area) WHEN 0 THEN 'grid_area' WHEN 1 THEN 'price_area' ELSE 'fleet' END AS grain,
       price_area, grid_area, count(DISTINCT charger_id) AS charger_count, count(DISTINCT vehicle_id) AS vehicle_count,
       count(DISTINCT (vehicle_id, time_block)) FILTER (is_plugged_in) / 4 AS plugged_hours,
       count(DISTINCT (vehicle_id, time_block)) FILTER (is_charging) / 4 AS charging_hours,
       count(DISTINCT (charger_id, time_block)) FILTER (is_charger_connected) / 4 AS connected_hours,
       count(DISTINCT (charger_id, time_block)) FILTER (status = 'Faulted') / 4 AS faulted_hours,
       count(DISTINCT charger_id) FILTER (ready_time IS NOT NULL) AS chargers_with_preference
FROM (SELECT *, time_block::DATE AS block_date FROM ({CHARGING_DATASET}))
GROUP BY block_date, ROLLUP (price_area, grid_area)
"""
