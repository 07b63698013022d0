-- uses: checked_changes
WITH sightings AS (
    SELECT repair_order_id, started, if(delivered < TIMESTAMP '2025-01-01', 1, 2)::BIGINT AS run
    FROM checked_changes
    WHERE repair_order_id IS NOT NULL
    QUALIFY run = min(run) OVER (PARTITION BY repair_order_id)
)
SELECT
    100000 + row_number() OVER (ORDER BY run, min(started) NULLS FIRST, repair_order_id)
        AS repair_order_key,
    repair_order_id,
    min(started) AS repair_start_date,
    run AS run_number
FROM sightings
GROUP BY repair_order_id, run
