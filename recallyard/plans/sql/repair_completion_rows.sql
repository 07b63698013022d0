-- uses: repair_fact_load
SELECT
    campaign_key, vehicle_golden_key, repair_status AS status, repair_order_key AS appointment_key,
    business_days_taken AS days_to_repair, repair_end_date AS repair_completion_date,
    last_modified_at
FROM repair_fact_load
WHERE repair_status = 'COMPLETED' AND qc_pass_flag
