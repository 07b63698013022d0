-- uses: repair_feed_typed repair_latest_state completed_orders
WITH passes AS (
    SELECT repair_order_id, max(last_modified_date) AS last_passed_at
    FROM repair_feed_typed
    WHERE repair_status = 'COMPLETED' AND qc_pass_flag
    GROUP BY repair_order_id
)
SELECT
    repair_order_id, campaign_id, vehicle_id, last_passed_at, repair_status, qc_pass_flag,
    last_modified_date,
    EXISTS (
        FROM completed_orders c
        WHERE c.qc_pass_flag AND c.campaign_id = o.campaign_id AND c.vehicle_id = o.vehicle_id
    ) AS covered_elsewhere
FROM repair_latest_state o
JOIN passes USING (repair_order_id)
WHERE (repair_status = 'COMPLETED' AND qc_pass_flag) IS NOT TRUE
