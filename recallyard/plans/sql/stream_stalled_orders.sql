-- uses: counting_changes
SELECT
    repair_order_id, last_modified_date AS stalled_since, dealer_id, repair_status,
    lead(last_modified_date) OVER (PARTITION BY repair_order_id ORDER BY last_modified_date)
        AS resumed_at
FROM counting_changes
QUALIFY repair_status IN ('OPEN', 'IN_PROGRESS')
    AND coalesce(resumed_at, max(last_modified_date) OVER ()) > stalled_since + INTERVAL 336 HOUR
