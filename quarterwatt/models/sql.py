"""Reference SQL (DuckDB) for the models with a unique correct result, used as test oracles."""

from quarterwatt.plans.sql import LONGEST_HELD_STATUS, VALID_REPORTS, seconds

CHARGE_RATES = f"""
WITH reports AS (
    SELECT * FROM ({VALID_REPORTS}) WHERE is_charging IS NOT NULL AND battery_level_pct IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY vehicle_id, created_at)
), samples AS (
    SELECT vehicle_id, {seconds("lag(created_at) OVER in_order", "created_at")} / 3600 AS x,
           battery_level_pct - lag(battery_level_pct) OVER in_order AS y
    FROM reports WINDOW in_order AS (PARTITION BY vehicle_id ORDER BY created_at)
    QUALIFY is_charging AND lag(is_charging) OVER in_order AND x <= 1
)
SELECT vehicle_id, count(*) AS sample_count, sum(x) AS observed_hours, sum(x * y) / sum(x * x) AS pct_per_hour
FROM samples GROUP BY 1
"""

STATUS_PROBABILITIES = f"""
WITH RECURSIVE blocks AS (
    SELECT *, lead(status) OVER (PARTITION BY charger_id, connector_id ORDER BY time_block) AS next_status
    FROM ({LONGEST_HELD_STATUS})
), moves AS MATERIALIZED (
    SELECT charger_id, connector_id, status, next_status,
           count(*) / sum(count(*)) OVER (PARTITION BY charger_id, connector_id, status) AS chance
    FROM blocks WHERE next_status IS NOT NULL GROUP BY 1, 2, 3, 4
), outlook AS (
    SELECT charger_id, connector_id, 0 AS blocks_ahead, status, 1::DOUBLE AS probability
    FROM blocks WHERE next_status IS NULL
    UNION ALL
    SELECT charger_id, connector_id, blocks_ahead + 1, coalesce(next_status, status),
           sum(probability * coalesce(chance, 1))
    FROM outlook LEFT JOIN moves USING (charger_id, connector_id, status)
    WHERE blocks_ahead < 16 GROUP BY 1, 2, 3, 4
)
SELECT * FROM outlook WHERE blocks_ahead > 0
"""
