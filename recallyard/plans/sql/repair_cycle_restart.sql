-- uses: changes_taken_by_runs current_dealers vehicle_golden_refresh
SELECT DISTINCT ON (repair_order_id)
    repair_order_id, campaign_key, dealer_key, vehicle_golden_key, repair_start_date,
    repair_end_date, repair_status, qc_pass_flag, technician_id, parts_cost, labour_hours,
    repair_end_date - repair_start_date AS business_days_taken, run_number
FROM changes_taken_by_runs
JOIN recall_campaigns USING (campaign_id)
JOIN current_dealers USING (dealer_id)
JOIN vehicle_golden_refresh USING (vehicle_id)
ORDER BY run_number DESC
