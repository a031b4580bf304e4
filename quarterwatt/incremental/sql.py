"""Reference SQL (DuckDB) that the tests use to verify the output of the maintenance jobs."""

from quarterwatt.functions.clock import DAY
from quarterwatt.incremental.stored_dataset import VALUE_COLUMNS
from quarterwatt.period import Period
from quarterwatt.plans.dataset import KEY
from quarterwatt.plans.sql import CHARGING_DATASET, within
from quarterwatt.worked_example import HISTORY_DAYS, REFERENCE_DATE, REPORTING_PERIOD

DAILY_CHECKSUMS = f"""
SELECT time_block::DATE AS block_date, count(*) AS row_count, count(DISTINCT (charger_id, vehicle_id)) AS pair_count,
       count(*) FILTER (is_plugged_in) AS plugged_rows, count(*) FILTER (is_charger_connected) AS connected_rows,
       count(status) AS status_rows, count(ready_time) AS preference_rows,
       coalesce(sum(battery_level_pct), 0)::BIGINT AS level_sum
FROM ({CHARGING_DATASET}) GROUP BY 1
"""

_KEYS = ", ".join(f"coalesce(today.{name}, yesterday.{name}) AS {name}" for name in KEY)
_JOIN_CONDITION = " AND ".join(
    f"today.{name} IS NOT DISTINCT FROM yesterday.{name}" for name in KEY
)
_CHANGED = ", ".join(
    f"if(today.{name} IS DISTINCT FROM yesterday.{name}, '{name}', NULL)"
    for name in VALUE_COLUMNS
)

DAY_OVER_DAY_CHANGES = f"""
SELECT {_KEYS},
       CASE WHEN yesterday.time_block IS NULL THEN 'insert' WHEN today.time_block IS NULL THEN 'delete'
            ELSE 'update' END AS change_type,
       if(change_type = 'update', concat_ws(',', {_CHANGED}), NULL) AS changed_columns
FROM ({within(CHARGING_DATASET, Period.looking_back(REFERENCE_DATE - DAY, HISTORY_DAYS))}) yesterday
FULL JOIN ({within(CHARGING_DATASET, REPORTING_PERIOD)}) today ON {_JOIN_CONDITION}
WHERE changed_columns IS DISTINCT FROM ''
"""
