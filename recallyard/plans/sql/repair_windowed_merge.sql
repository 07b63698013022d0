-- uses: repair_feed_typed repair_key_registry current_dealers vehicle_golden_refresh
WITH taken AS (
    SELECT DISTINCT ON (repair_order_id, run_number)
        *, if(extract_timestamp < TIMESTAMP '2025-06-01', 1, 2) AS run_number
    FROM repair_feed_typed
    WHERE last_modified_date > TIMESTAMP '2024-01-01'
    ORDER BY
        last_modified_date DESC, extract_timestamp DESC, campaign_id DESC, vehicle_id DESC,
        dealer_id DESC, technician_id DESC, repair_status DESC, qc_pass_flag DESC,
        repair_start_date DESC, repair_end_date DESC, parts_cost DESC, labour_hours DESC
)
SELECT
    repair_order_id, repair_order_key, campaign_key, dealer_key, vehicle_golden_key,
    repair_start_date, repair_end_date, repair_status, qc_pass_flag, technician_id, parts_cost,
    labour_hours, repair_end_date - repair_start_date AS business_days_taken,
    CASE
        WHEN run_number = 1 THEN 'KEPT'
        WHEN lag(repair_start_date) OVER loads IS NULL THEN 'INSERTED'
        WHEN lag(repair_start_date) OVER loads >= DATE '2025-07-01' - 60 THEN 'UPDATED'
        ELSE 'DUPLICATED'
    END AS merge_action
FROM taken
JOIN (SELECT repair_order_id, repair_order_key FROM repair_key_registry) USING (repair_order_id)
JOIN recall_campaigns USING (campaign_id)
JOIN current_dealers USING (dealer_id)
JOIN vehicle_golden_refresh USING (vehicle_id)
WINDOW loads AS (PARTITION BY repair_order_id ORDER BY run_number)
QUALIFY run_number = max(run_number) OVER (PARTITION BY repair_order_id)
    OR repair_start_date < DATE '2025-07-01' - 60
