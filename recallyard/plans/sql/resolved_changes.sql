-- uses: counting_changes current_dealers vehicle_golden_refresh
-- The fact columns of every change whose campaign, dealer and vehicle are known.
SELECT
    repair_order_id, last_modified_date, campaign_key, dealer_key, vehicle_golden_key,
    repair_start_date, repair_end_date, repair_status, qc_pass_flag, technician_id, parts_cost,
    labour_hours, repair_end_date - repair_start_date AS business_days_taken
FROM counting_changes
JOIN recall_campaigns USING (campaign_id)
JOIN current_dealers USING (dealer_id)
JOIN vehicle_golden_refresh USING (vehicle_id)
