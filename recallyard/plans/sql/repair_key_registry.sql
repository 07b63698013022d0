-- uses: checked_changes
SELECT
    100000 + row_number() OVER (ORDER BY min(started) NULLS FIRST, repair_order_id)
        AS repair_order_key,
    repair_order_id,
    min(started) AS repair_start_date,
    TIMESTAMP '2025-07-01' AS generated_at
FROM checked_changes
WHERE repair_order_id IS NOT NULL
GROUP BY repair_order_id
